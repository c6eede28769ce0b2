"""Skin-lesion study: label table, sampling, mask shape features, superpixel colour features and the
per-image feature table.

Images are decoded rows (flat channel arrays and a 0/1 mask); every feature is computed on the
long pixel table (see :mod:`tessera.operators.images`).  Shape features use lesion pixels only;
colour features work on the lesion's bounding box with the background blacked out.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.color import with_ciede2000
from tessera.operators import images as im
from tessera.operators import sampling, summaries
from tessera.operators.summaries import order_statistics, position_spec
from tessera.sources import storage
from tessera.sources.tables import read_table

EDGE = 50
SAMPLE_SIZE = 100
MELANOMA_SHARE = 0.2
SEED = 42
SHAPE_FEATURES = ["compactness", "asymmetry", "irregularity"]
COLOUR_FEATURES = ["sd_hue", "sd_saturation", "sd_value", "iqr_value"]


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lesion_images")


def class_of(melanoma, keratosis):
    """Diagnosis class from the two 0/1 flags; neither set is healthy, both set is a conflict."""
    m, k = melanoma == 1, keratosis == 1
    return (F.when(m & k, "conflict").when(m, "melanoma").when(k, "keratosis").otherwise("healthy"))


def label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "lesion_labels").dropDuplicates(["image_id"])
    imgs = images(spark, data_dir).select(
        "image_id", "image_name", F.col("acquisition.pixels_x").alias("width"),
        F.col("acquisition.pixels_y").alias("height"))
    names = imgs.groupBy("image_name").agg(F.count(F.lit(1)).alias("__k"))
    imgs = imgs.join(names, "image_name").select("image_id", "width", "height", (F.col("__k") > 1).alias("name_clash"))
    out = labels.join(imgs, "image_id", "left")
    return out.select("image_id", "split", class_of(F.col("melanoma"), F.col("seborrheic_keratosis")).alias("class"),
                      F.col("width").cast("int"), F.col("height").cast("int"),
                      F.col("name_clash").isNotNull().alias("has_image"),
                      F.coalesce("name_clash", F.lit(False)).alias("name_clash"))


def lesion_label_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled image: split, class from the flags, image size, and data flags."""
    return label_table(spark, data_dir)


def class_from_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label row with its two flags turned into one class; rows with both are ``conflict``."""
    labels = read_table(spark, data_dir, "lesion_labels")
    return labels.withColumn("class", class_of(F.col("melanoma"), F.col("seborrheic_keratosis")))


def label_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images whose rows set both diagnosis flags."""
    labels = read_table(spark, data_dir, "lesion_labels")
    return (labels.where(F.col("melanoma") + F.col("seborrheic_keratosis") > 1)
            .select("image_id", "split").dropDuplicates(["image_id"]))


def lesion_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, share: float = MELANOMA_SHARE,
                  seed: int = SEED) -> DataFrame:
    """Exactly floor(n·share) melanoma images (or all there are) and healthy ones for the rest."""
    cand = label_table(spark, data_dir).where(F.col("has_image"))
    have = {r["class"]: r["c"] for r in cand.groupBy("class").agg(F.count(F.lit(1)).alias("c")).collect()}
    n_mel = min(math.floor(n * share), have.get("melanoma", 0))
    n_healthy = min(n - n_mel, have.get("healthy", 0))
    return sampling.exact_sample(cand, "image_id", "class", {"melanoma": n_mel, "healthy": n_healthy}, seed).select(
        "image_id", "class")


class Shapes:
    """Shared intermediate tables of the shape features of one image table."""

    def __init__(self, imgs: DataFrame, edge: int = EDGE):
        self.dims = im.image_dims(imgs)
        self.mask = im.mask_pixels(imgs)
        self.flags = storage.reliable_checkpoint(im.border_flags(self.mask))
        self.box = im.bounds(self.mask, edge)

    def area_perimeter(self) -> DataFrame:
        agg = self.flags.groupBy(im.ID).agg(F.count(F.lit(1)).alias("area"), F.count_if("border").alias("perimeter"))
        return self.dims.select(im.ID).join(agg, im.ID, "left").select(
            im.ID, F.coalesce("area", F.lit(0)).cast("long").alias("area"),
            F.coalesce("perimeter", F.lit(0)).cast("long").alias("perimeter"))

    def border(self) -> DataFrame:
        return self.flags.where("border")

    def features(self) -> DataFrame:
        """image_id, compactness, asymmetry, irregularity, near_edge for images with area > 0."""
        return (im.compactness(self.area_perimeter())
                .join(im.asymmetry(self.mask, self.box), im.ID)
                .join(im.irregularity(self.border(), self.box).select(im.ID, "irregularity"), im.ID)
                .join(self.box.select(im.ID, "near_edge"), im.ID))


def mask_area_perimeter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask area and border length of each image with a mask and a size."""
    return Shapes(images(spark, data_dir)).area_perimeter()


def mask_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each mask, its floored midpoint, and whether the lesion nears the frame."""
    return Shapes(images(spark, data_dir)).box.drop("width", "height")


def shape_compactness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared perimeter over 4π·area."""
    return im.compactness(Shapes(images(spark, data_dir)).area_perimeter())


def shape_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area imbalance across the centre line, minimised over six rotations."""
    s = Shapes(images(spark, data_dir))
    return im.asymmetry(s.mask, s.box)


def border_irregularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of centre-distance outlier shares along border slices."""
    s = Shapes(images(spark, data_dir))
    return im.irregularity(s.border(), s.box)


def border_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower and upper border pieces of each lesion from left to right, and how uneven each is."""
    s = Shapes(images(spark, data_dir))
    return im.border_segments(s.border(), s.box)


def mask_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widest row and tallest column of each mask."""
    return im.extents(im.mask_pixels(images(spark, data_dir)))


def mask_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest row and column runs of mask pixels and the runs through the box midpoint."""
    mp = im.mask_pixels(images(spark, data_dir))
    return im.runs(mp, im.bounds(mp))


def mask_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels of the lesion's bounding box, background blacked out."""
    imgs = images(spark, data_dir)
    box = im.bounds(im.mask_pixels(imgs))
    return im.crop(im.pixel_table(imgs), box).select("image_id", "row", "col", "r", "g", "b", "m")


def pixel_hsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hue, saturation and value of every lesion pixel."""
    return im.hsv_pixels(im.pixel_table(images(spark, data_dir)))


class Colours:
    """Superpixels of the cropped pixels and per-segment colours of one image table."""

    def __init__(self, imgs: DataFrame, n_segments: int = 250, compactness: float = 50.0, rounds: int = 5):
        self.segments = im.superpixels(imgs, n_segments, compactness, rounds)

    @cached_property
    def regions(self) -> DataFrame:
        return storage.write_and_reload(im.segment_colours(self.segments), "region-colours")

    def features(self) -> DataFrame:
        """Population SD of segment hue, saturation and value, and the midpoint IQR of value."""
        hsv = im.with_hsv(self.regions)
        spread = hsv.groupBy(im.ID).agg(F.stddev_pop("h").alias("sd_hue"), F.stddev_pop("s").alias("sd_saturation"),
                                        F.stddev_pop("v").alias("sd_value"))
        iqr = summaries.midpoint_iqr(hsv, "v", [im.ID]).withColumnRenamed("iqr", "iqr_value")
        return spread.join(iqr, im.ID)


def superpixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Superpixel label of every pixel of each lesion's bounding box."""
    return Colours(images(spark, data_dir)).segments.select("image_id", "row", "col", "segment")


def region_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and mean colour of each superpixel over its lesion pixels."""
    return Colours(images(spark, data_dir)).regions.select(
        "image_id", "segment", F.col("area").cast("long"), "r", "g", "b")


def color_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Superpixel colour spread per lesion."""
    return Colours(images(spark, data_dir)).features()


def class_color_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and channel: means over images of the segment-colour minimum, mean and maximum."""
    regions = Colours(images(spark, data_dir)).regions
    long = regions.select("image_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in ("r", "g", "b")])).alias("x"))
    per_image = long.groupBy("image_id", "x.channel").agg(
        F.min("x.value").alias("lo"), F.avg("x.value").alias("mean"), F.max("x.value").alias("hi"))
    labelled = per_image.join(label_table(spark, data_dir).select("image_id", "class"), "image_id")
    return labelled.groupBy("class", "channel").agg(
        F.count(F.lit(1)).alias("images"), F.avg("lo").alias("mean_min"), F.avg("mean").alias("mean_mean"),
        F.avg("hi").alias("mean_max"), F.min("lo").alias("min_min"), F.max("hi").alias("max_max"))


def color_distance_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max − min CIEDE2000 distance from each superpixel's mean colour to the lesion's mean colour."""
    imgs = images(spark, data_dir)
    c = Colours(imgs)
    whole = (im.pixel_table(imgs).where(F.col("m") == 1).groupBy("image_id")
             .agg(*[F.avg(x).alias(f"i{x}") for x in ("r", "g", "b")]))
    pairs = im.with_lab(im.with_lab(c.regions.join(whole, "image_id"), "r", "g", "b", "s_"), "ir", "ig", "ib", "i_")
    dist = with_ciede2000(pairs, ("s_L", "s_A", "s_B"), ("i_L", "i_A", "i_B"), "delta_e").select("image_id", "delta_e")
    return dist.groupBy("image_id").agg(F.count(F.lit(1)).alias("segments"), F.min("delta_e").alias("min_delta_e"),
                                        F.max("delta_e").alias("max_delta_e"),
                                        (F.max("delta_e") - F.min("delta_e")).alias("spread"))


def feature_rows(spark: SparkSession, data_dir: str, edge: int = EDGE, exclude_near_edge: bool = False) -> DataFrame:
    """Every labelled image with its status and, when usable, seven features.

    ``near_edge`` (a lesion pixel within ``edge`` pixels of the frame) is always reported; with
    ``exclude_near_edge`` such images get status 'near_edge' instead of 'ok'.  Exclusion is off by
    default: on small images nearly every lesion comes that close to the frame.
    """
    labels = label_table(spark, data_dir)
    imgs = images(spark, data_dir)
    shapes = Shapes(imgs, edge).features()
    colours = Colours(imgs).features()
    status = (F.when(~F.col("has_image"), "no_image").when(F.col("compactness").isNull(), "no_mask")
              .when(F.col("near_edge") & F.lit(exclude_near_edge), "near_edge")
              .when(F.col("irregularity").isNull(), "short_border").when(F.col("sd_hue").isNull(), "no_colour")
              .otherwise("ok"))
    out = labels.join(shapes, "image_id", "left").join(colours, "image_id", "left").withColumn("status", status)
    return out.select("image_id", "split", "class", "status", "near_edge", *SHAPE_FEATURES, *COLOUR_FEATURES)


def lesion_feature_table(spark: SparkSession, data_dir: str, edge: int = EDGE,
                         exclude_near_edge: bool = False) -> DataFrame:
    """Whole lesion job: writes the per-image status table and returns the usable feature rows."""
    table = storage.write_and_reload(feature_rows(spark, data_dir, edge, exclude_near_edge), "lesion_feature_status")
    return table.where(F.col("status") == "ok").drop("status")


def compactness_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = im.compactness(Shapes(images(spark, data_dir)).area_perimeter())
    labels = label_table(spark, data_dir).where(F.col("class").isin("healthy", "melanoma", "keratosis"))
    return comp.join(labels.select("image_id", "class"), "image_id")


def class_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compactness at 0-based positions floor(n·i/5), i = 1..4, within each class."""
    vals = compactness_by_class(spark, data_dir)
    specs = {f"q{i}": position_spec(lambda n, i=i: F.floor(n * i / 5)) for i in range(1, 5)}
    q = order_statistics(vals, "compactness", specs, ["class"])
    return q.select("class", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f"q{i}").alias("value")) for i in range(1, 5)])).alias("x")).select(
        "class", "x.i", "x.value")


def class_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of compactness per class (Scott bandwidth) on a common grid."""
    vals = compactness_by_class(spark, data_dir)
    rng = vals.agg(F.min("compactness").alias("lo"), F.max("compactness").alias("hi")).first()
    if rng["lo"] is None:
        return vals.select(F.col("class"), F.lit(0).alias("grid_index"), F.lit(0.0).alias("x"),
                           F.lit(0.0).alias("density")).limit(0)
    lo, hi = rng["lo"], rng["hi"]
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    bw = (vals.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("compactness").alias("sd"))
          .where((F.col("n") >= 2) & (F.col("sd") > 0))
          .select("class", "n", (F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)).alias("h")))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")
    pairs = vals.join(bw, "class").select("class", "compactness", "h", "n", grid)
    x = F.lit(lo) + F.col("grid_index") * F.lit(step)
    k = F.exp(-F.pow((x - F.col("compactness")) / F.col("h"), 2) / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    return pairs.groupBy("class", "grid_index").agg(F.avg(k).alias("density")).select(
        "class", F.col("grid_index").cast("int"), x.alias("x"), "density")


# Reference SQL (DuckDB, tables as views under their names).  Neighbours are read straight from the
# flat mask array by index, an independent formulation of the window-based Spark jobs.

_MASK_PIXELS_SQL = """
WITH px AS (
  SELECT image_id, acquisition.pixels_x AS w, acquisition.pixels_y AS h, mask, i, mask[i + 1] AS m
  FROM (SELECT *, unnest(range(len(mask))) AS i FROM lesion_images
        WHERE acquisition IS NOT NULL AND mask IS NOT NULL)),
pos AS (SELECT image_id, w, h, mask, i, i // w AS r, i % w AS c FROM px WHERE m = 1),
mp AS (SELECT *, (c > 0 AND mask[i] = 0) OR (c < w - 1 AND mask[i + 2] = 0)
                 OR (r > 0 AND mask[i + 1 - w] = 0) OR (r < h - 1 AND mask[i + 1 + w] = 0) AS border
       FROM pos),
box AS (SELECT image_id, min(r) AS top, max(r) AS bottom, min(c) AS "left", max(c) AS "right",
               any_value(w) AS w, any_value(h) AS h FROM mp GROUP BY image_id)
"""

MASK_AREA_PERIMETER_SQL = _MASK_PIXELS_SQL + """
SELECT l.image_id, count(mp.i)::BIGINT AS area, count_if(mp.border)::BIGINT AS perimeter
FROM (SELECT image_id FROM lesion_images WHERE acquisition IS NOT NULL AND mask IS NOT NULL) l
LEFT JOIN mp USING (image_id) GROUP BY l.image_id
"""

MASK_BOUNDS_SQL = _MASK_PIXELS_SQL + """
SELECT image_id, top::INTEGER AS top, bottom::INTEGER AS bottom, "left"::INTEGER AS "left",
       "right"::INTEGER AS "right", ((top + bottom) // 2)::INTEGER AS centre_row,
       (("left" + "right") // 2)::INTEGER AS centre_col,
       "left" < 50 OR top < 50 OR "right" >= w - 50 OR bottom >= h - 50 AS near_edge
FROM box
"""

SHAPE_COMPACTNESS_SQL = _MASK_PIXELS_SQL + """
SELECT image_id, count_if(border)::DOUBLE ^ 2 / (4 * pi() * count(*)) AS compactness
FROM mp GROUP BY image_id
"""

SHAPE_ASYMMETRY_SQL = _MASK_PIXELS_SQL + """,
d AS (SELECT mp.image_id, (mp.c - (b."left" + b."right") // 2)::DOUBLE AS dx,
             (mp.r - (b.top + b.bottom) // 2)::DOUBLE AS dy FROM mp JOIN box b USING (image_id)),
a AS (SELECT * FROM (VALUES (30, 0.5, sqrt(3) / 2), (60, sqrt(3) / 2, 0.5), (90, 1.0, 0.0),
                            (120, sqrt(3) / 2, -0.5), (150, 0.5, -sqrt(3) / 2), (180, 0.0, -1.0)) t(deg, s, c)),
per AS (SELECT d.image_id, a.deg, abs(sum(CASE WHEN round(d.dx * a.s + d.dy * a.c) >= 0 THEN 1 ELSE -1 END))
               / count(*)::DOUBLE AS imb FROM d, a GROUP BY d.image_id, a.deg)
SELECT image_id, min(imb) AS asymmetry FROM per GROUP BY image_id
"""

MASK_EXTENTS_SQL = _MASK_PIXELS_SQL + """,
rw AS (SELECT image_id, r, count(*) AS n, row_number() OVER (PARTITION BY image_id ORDER BY count(*) DESC, r) AS k
       FROM mp GROUP BY image_id, r),
cl AS (SELECT image_id, c, count(*) AS n, row_number() OVER (PARTITION BY image_id ORDER BY count(*) DESC, c) AS k
       FROM mp GROUP BY image_id, c)
SELECT rw.image_id, rw.n::INTEGER AS max_width, rw.r::INTEGER AS widest_row, cl.n::INTEGER AS max_height,
       cl.c::INTEGER AS tallest_col
FROM rw JOIN cl ON rw.image_id = cl.image_id AND rw.k = 1 AND cl.k = 1
"""

MASK_RUNS_SQL = _MASK_PIXELS_SQL + """,
hr AS (SELECT image_id, r, c - row_number() OVER (PARTITION BY image_id, r ORDER BY c) AS g, c FROM mp),
hrun AS (SELECT image_id, r, g, count(*) AS len, min(c) AS s, max(c) AS e FROM hr GROUP BY ALL),
vr AS (SELECT image_id, c, r - row_number() OVER (PARTITION BY image_id, c ORDER BY r) AS g, r FROM mp),
vrun AS (SELECT image_id, c, g, count(*) AS len, min(r) AS s, max(r) AS e FROM vr GROUP BY ALL),
ctr AS (SELECT image_id, (top + bottom) // 2 AS cr, ("left" + "right") // 2 AS cc FROM box)
SELECT ctr.image_id,
       (SELECT max(len) FROM hrun WHERE hrun.image_id = ctr.image_id)::INTEGER AS longest_row_run,
       (SELECT max(len) FROM vrun WHERE vrun.image_id = ctr.image_id)::INTEGER AS longest_col_run,
       coalesce((SELECT max(len) FROM hrun WHERE hrun.image_id = ctr.image_id AND hrun.r = ctr.cr
                 AND ctr.cc BETWEEN hrun.s AND hrun.e), 0)::INTEGER AS centre_row_run,
       coalesce((SELECT max(len) FROM vrun WHERE vrun.image_id = ctr.image_id AND vrun.c = ctr.cc
                 AND ctr.cr BETWEEN vrun.s AND vrun.e), 0)::INTEGER AS centre_col_run
FROM ctr
"""

MASK_CROP_SQL = _MASK_PIXELS_SQL + """,
full_px AS (SELECT image_id, i // acquisition.pixels_x AS r, i % acquisition.pixels_x AS c,
                   red[i + 1] AS rr, green[i + 1] AS gg, blue[i + 1] AS bb, mask[i + 1] AS m
            FROM (SELECT *, unnest(range(len(mask))) AS i FROM lesion_images
                  WHERE acquisition IS NOT NULL AND mask IS NOT NULL))
SELECT p.image_id, (p.r - b.top)::INTEGER AS "row", (p.c - b."left")::INTEGER AS col,
       (CASE WHEN p.m = 1 THEN p.rr ELSE 0 END)::INTEGER AS r, (CASE WHEN p.m = 1 THEN p.gg ELSE 0 END)::INTEGER AS g,
       (CASE WHEN p.m = 1 THEN p.bb ELSE 0 END)::INTEGER AS b, p.m::INTEGER AS m
FROM full_px p JOIN box b USING (image_id)
WHERE p.r BETWEEN b.top AND b.bottom AND p.c BETWEEN b."left" AND b."right"
"""

PIXEL_HSV_SQL = """
WITH px AS (
  SELECT image_id, i // acquisition.pixels_x AS r, i % acquisition.pixels_x AS c,
         red[i + 1]::DOUBLE AS rr, green[i + 1]::DOUBLE AS gg, blue[i + 1]::DOUBLE AS bb, mask[i + 1] AS m
  FROM (SELECT *, unnest(range(len(mask))) AS i FROM lesion_images
        WHERE acquisition IS NOT NULL AND mask IS NOT NULL)),
x AS (SELECT *, greatest(rr, gg, bb) AS mx, least(rr, gg, bb) AS mn FROM px WHERE m = 1)
SELECT image_id, r::INTEGER AS "row", c::INTEGER AS col,
       CASE WHEN mx = mn THEN 0.0
            WHEN rr = mx THEN ((60 * (gg - bb) / (mx - mn)) % 360 + 360) % 360
            WHEN gg = mx THEN 60 * (bb - rr) / (mx - mn) + 120
            ELSE 60 * (rr - gg) / (mx - mn) + 240 END AS h,
       CASE WHEN mx = 0 THEN 0.0 ELSE (mx - mn) / mx * 100 END AS s,
       mx / 255 * 100 AS v
FROM x
"""

LESION_LABEL_BUILD_SQL = """
WITH l AS (SELECT DISTINCT ON (image_id) * FROM lesion_labels),
i AS (SELECT image_id, acquisition.pixels_x AS w, acquisition.pixels_y AS h,
             count(*) OVER (PARTITION BY image_name) > 1 AS clash FROM lesion_images)
SELECT l.image_id, l.split,
       CASE WHEN melanoma = 1 AND seborrheic_keratosis = 1 THEN 'conflict' WHEN melanoma = 1 THEN 'melanoma'
            WHEN seborrheic_keratosis = 1 THEN 'keratosis' ELSE 'healthy' END AS class,
       i.w::INTEGER AS width, i.h::INTEGER AS height, i.image_id IS NOT NULL AS has_image,
       coalesce(i.clash, false) AS name_clash
FROM l LEFT JOIN i USING (image_id)
"""

LABEL_EXCLUSIVITY_SQL = """
SELECT DISTINCT ON (image_id) image_id, split FROM lesion_labels WHERE melanoma + seborrheic_keratosis > 1
"""

CLASS_QUINTILES_SQL = _MASK_PIXELS_SQL + """,
comp AS (SELECT image_id, count_if(border)::DOUBLE ^ 2 / (4 * pi() * count(*)) AS v FROM mp GROUP BY image_id),
lab AS (SELECT DISTINCT ON (image_id) image_id,
               CASE WHEN melanoma = 1 AND seborrheic_keratosis = 1 THEN 'conflict' WHEN melanoma = 1 THEN 'melanoma'
                    WHEN seborrheic_keratosis = 1 THEN 'keratosis' ELSE 'healthy' END AS class FROM lesion_labels),
ranked AS (SELECT lab.class, comp.v, row_number() OVER (PARTITION BY lab.class ORDER BY comp.v) - 1 AS p,
                  count(*) OVER (PARTITION BY lab.class) AS n
           FROM comp JOIN lab USING (image_id) WHERE lab.class <> 'conflict')
SELECT class, q.i::INTEGER AS i, v AS value FROM ranked, (VALUES (1), (2), (3), (4)) q(i)
WHERE p = floor(n * q.i / 5)
"""
