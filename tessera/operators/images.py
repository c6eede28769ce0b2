"""Shape and colour features of segmented images, computed on a long pixel table.

An image arrives as one row with flat row-major channel arrays; :func:`pixel_table` turns it into
rows ``(image_id, row, col, ...)``.  From there the steps are relational:

* neighbour tests and runs use windows partitioned by one image *row* or one image *column*, so
  a window never holds more than one line of pixels, however large the image;
* per-image features are aggregates grouped by ``image_id`` (partial aggregation first);
* the superpixel segmentation alone works on whole image rows, many images side by side.

Shape features use mask pixels only, which keeps the volume to the lesion's area.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.color import ROTATIONS, lab_array, rgb_to_hsv, rgb_to_lab
from tessera.operators.ranking import ordered_running

ID = "image_id"


def image_dims(images: DataFrame, need_mask: bool = True) -> DataFrame:
    """(image_id, width, height) of images with a size (and a mask, unless ``need_mask`` is off)."""
    ok = F.col("acquisition").isNotNull()
    if need_mask:
        ok = ok & F.col("mask").isNotNull()
    return images.where(ok).select(ID, F.col("acquisition.pixels_x").alias("width"),
                                   F.col("acquisition.pixels_y").alias("height"))


def pixel_table(images: DataFrame, channels: bool = True, need_mask: bool = True) -> DataFrame:
    """One row per pixel: image_id, width, height, row, col, [r, g, b,] m.

    Pixel i of the flat arrays sits at row i div width and column i mod width.
    """
    ok = F.col("acquisition").isNotNull()
    if need_mask:
        ok = ok & F.col("mask").isNotNull()
    base = images.where(ok).select(ID, F.col("acquisition.pixels_x").alias("width"),
                                   F.col("acquisition.pixels_y").alias("height"), "red", "green", "blue", "mask")
    if channels:
        arr = F.arrays_zip(F.col("red").alias("r"), F.col("green").alias("g"), F.col("blue").alias("b"),
                           F.col("mask").alias("m"))
        px = base.select(ID, "width", "height", F.posexplode(arr).alias("i", "p"))
        cols = [F.col("p.r").cast("int").alias("r"), F.col("p.g").cast("int").alias("g"),
                F.col("p.b").cast("int").alias("b"), F.col("p.m").cast("int").alias("m")]
    else:
        px = base.select(ID, "width", "height", F.posexplode("mask").alias("i", "mv"))
        cols = [F.col("mv").cast("int").alias("m")]
    return px.select(ID, "width", "height", F.floor(F.col("i") / F.col("width")).cast("int").alias("row"),
                     F.pmod(F.col("i"), F.col("width")).cast("int").alias("col"), *cols)


def mask_pixels(images: DataFrame) -> DataFrame:
    """Lesion pixels (mask = 1): image_id, width, height, row, col."""
    return pixel_table(images, channels=False).where(F.col("m") == 1).drop("m")


def border_flags(mp: DataFrame) -> DataFrame:
    """Mask pixels with ``border``: a side neighbour inside the image is background.

    Neighbours outside the image count as mask.  The horizontal test runs in windows over one
    image row, the vertical test over one image column.
    """
    wr = Window.partitionBy(ID, "row").orderBy("col")
    wc = Window.partitionBy(ID, "col").orderBy("row")
    c, r = F.col("col"), F.col("row")
    left = (c == 0) | F.coalesce(F.lag(c).over(wr) == c - 1, F.lit(False))
    right = (c == F.col("width") - 1) | F.coalesce(F.lead(c).over(wr) == c + 1, F.lit(False))
    h = mp.withColumn("__h", left & right)
    up = (r == 0) | F.coalesce(F.lag(r).over(wc) == r - 1, F.lit(False))
    down = (r == F.col("height") - 1) | F.coalesce(F.lead(r).over(wc) == r + 1, F.lit(False))
    return h.withColumn("border", ~(F.col("__h") & up & down)).drop("__h")


def area_perimeter(mp: DataFrame, dims: DataFrame) -> DataFrame:
    """area (mask pixels) and perimeter (border pixels) for every image in ``dims``."""
    agg = border_flags(mp).groupBy(ID).agg(F.count(F.lit(1)).alias("area"), F.count_if("border").alias("perimeter"))
    return dims.select(ID).join(agg, ID, "left").select(
        ID, F.coalesce("area", F.lit(0)).cast("long").alias("area"),
        F.coalesce("perimeter", F.lit(0)).cast("long").alias("perimeter"))


def bounds(mp: DataFrame, edge: int = 50) -> DataFrame:
    """Bounding box, its floored midpoint, and whether the mask comes within ``edge`` of the frame."""
    b = mp.groupBy(ID).agg(F.min("row").alias("top"), F.max("row").alias("bottom"), F.min("col").alias("left"),
                           F.max("col").alias("right"), F.first("width").alias("width"),
                           F.first("height").alias("height"))
    near = ((F.col("left") < edge) | (F.col("top") < edge) | (F.col("right") >= F.col("width") - edge)
            | (F.col("bottom") >= F.col("height") - edge))
    return b.select(ID, "top", "bottom", "left", "right",
                    F.floor((F.col("top") + F.col("bottom")) / 2).cast("int").alias("centre_row"),
                    F.floor((F.col("left") + F.col("right")) / 2).cast("int").alias("centre_col"),
                    near.alias("near_edge"), "width", "height")


def compactness(ap: DataFrame) -> DataFrame:
    """perimeter² / (4π·area) for images with area > 0."""
    return ap.where(F.col("area") > 0).select(
        ID, (F.col("perimeter").cast("double") ** 2 / (4 * math.pi * F.col("area"))).alias("compactness"))


def asymmetry(mp: DataFrame, box: DataFrame) -> DataFrame:
    """Minimum over six rotations of |lower − upper| / area across the rotated centre line."""
    p = mp.join(box.select(ID, "centre_row", "centre_col"), ID)
    dy = (F.col("row") - F.col("centre_row")).cast("double")
    dx = (F.col("col") - F.col("centre_col")).cast("double")
    sides = [F.sum(F.when(F.round(dx * s + dy * c, 0) >= 0, 1).otherwise(-1)).alias(f"__s{a}")
             for a, s, c in ROTATIONS]
    agg = p.groupBy(ID).agg(F.count(F.lit(1)).alias("__area"), *sides)
    return agg.select(ID, (F.least(*[F.abs(F.col(f"__s{a}")) for a, _, _ in ROTATIONS]) / F.col("__area"))
                      .alias("asymmetry"))


def _border_slices(border: DataFrame, box: DataFrame, n_segments: int) -> DataFrame:
    """Border pixels in slices from left to right (``__slice`` from 0), with their distance ``__d`` to the centre.

    Pixels are ordered by (col, row) and cut into slices of count div (n_segments div 2); a final
    slice shorter than |size − 50| is dropped."""
    half = n_segments // 2
    pos = ordered_running(border.select(ID, "row", "col"), [F.col("col"), F.col("row")], [ID], position="__p")
    counts = border.groupBy(ID).agg(F.count(F.lit(1)).alias("__n"))
    sized = counts.withColumn("__size", F.floor(F.col("__n") / half))
    p = (pos.join(sized, ID).join(box.select(ID, "centre_row", "centre_col"), ID)
         .where(F.col("__size") > 0)
         .withColumn("__slice", F.floor((F.col("__p") - 1) / F.col("__size")))
         .withColumn("__last", F.floor((F.col("__n") - 1) / F.col("__size"))))
    last_len = F.col("__n") - F.col("__last") * F.col("__size")
    p = p.where(~((F.col("__slice") == F.col("__last")) & (last_len < F.abs(F.col("__size") - 50))))
    return p.withColumn("__d", F.hypot(F.col("row") - F.col("centre_row"), F.col("col") - F.col("centre_col")))


def border_segments(border: DataFrame, box: DataFrame, n_segments: int = 50, gap: int = 25, z_cut: float = 1.9) -> DataFrame:
    """Lower and upper piece of each border slice: ``slice`` from 1, ``part``, ``pixels``, ``share``.

    A slice, read from its lowest pixel up, is split where it first jumps by more than ``gap`` rows,
    or else in the middle.  ``share`` is the part of a piece's pixels whose distance to the centre is
    more than ``z_cut`` standard deviations from the piece's mean."""
    whole = Window.partitionBy(ID, "__slice")
    upward = whole.orderBy(F.desc("row"), "col")
    p = _border_slices(border, box, n_segments).withColumns({
        "__k": F.row_number().over(upward), "__jump": F.lag("row").over(upward) - F.col("row") > gap})
    split = F.coalesce(F.min(F.when(F.col("__jump"), F.col("__k"))).over(whole), F.floor(F.count(F.lit(1)).over(whole) / 2) + 1)
    p = p.withColumn("part", F.when(F.col("__k") < split, "lower").otherwise("upper"))
    piece = Window.partitionBy(ID, "__slice", "part")
    p = p.withColumns({"__mean": F.avg("__d").over(piece), "__sd": F.stddev_pop("__d").over(piece)})
    far = (F.col("__sd") > 0) & (F.abs(F.col("__d") - F.col("__mean")) > z_cut * F.col("__sd"))
    return p.groupBy(ID, "__slice", "part").agg(F.count(F.lit(1)).cast("int").alias("pixels"), F.avg(far.cast("int")).alias("share")).select(
        ID, (F.col("__slice") + 1).cast("int").alias("slice"), "part", "pixels", "share")


def irregularity(border: DataFrame, box: DataFrame, n_segments: int = 50, z_cut: float = 1.9) -> DataFrame:
    """Border irregularity: 100 × population SD over border slices of the share of |z| > ``z_cut``
    centre distances."""
    p = _border_slices(border, box, n_segments)
    stats = p.groupBy(ID, "__slice").agg(F.avg("__d").alias("__mean"), F.stddev_pop("__d").alias("__sd"))
    z = F.when(F.col("__sd") > 0, (F.col("__d") - F.col("__mean")) / F.col("__sd")).otherwise(F.lit(0.0))
    shares = (p.join(stats, [ID, "__slice"]).groupBy(ID, "__slice")
              .agg(F.avg(F.when(F.abs(z) > z_cut, 1.0).otherwise(0.0)).alias("__share")))
    per = shares.groupBy(ID).agg(F.count(F.lit(1)).cast("int").alias("segments"),
                                 (100.0 * F.stddev_pop("__share")).alias("irregularity"))
    return box.select(ID).join(per, ID, "left").select(
        ID, F.coalesce("segments", F.lit(0)).cast("int").alias("segments"), "irregularity")


def extents(mp: DataFrame) -> DataFrame:
    """Widest row and tallest column (smallest index on ties) and their mask counts."""
    rows = mp.groupBy(ID, "row").agg(F.count(F.lit(1)).alias("__n"))
    cols = mp.groupBy(ID, "col").agg(F.count(F.lit(1)).alias("__n"))
    wr = rows.groupBy(ID).agg(F.max(F.struct("__n", (-F.col("row")).alias("__k"))).alias("w"))
    wc = cols.groupBy(ID).agg(F.max(F.struct("__n", (-F.col("col")).alias("__k"))).alias("h"))
    return wr.join(wc, ID).select(
        ID, F.col("w.__n").cast("int").alias("max_width"), (-F.col("w.__k")).cast("int").alias("widest_row"),
        F.col("h.__n").cast("int").alias("max_height"), (-F.col("h.__k")).cast("int").alias("tallest_col"))


def _runs(mp: DataFrame, line: str, along: str) -> DataFrame:
    w = Window.partitionBy(ID, line).orderBy(along)
    g = mp.withColumn("__g", F.col(along) - F.row_number().over(w))
    return g.groupBy(ID, line, "__g").agg(F.count(F.lit(1)).alias("len"), F.min(along).alias("start"),
                                          F.max(along).alias("end"))


def runs(mp: DataFrame, box: DataFrame) -> DataFrame:
    """Longest row and column runs, and the runs through the box midpoint (0 if not mask)."""
    rr, cr = _runs(mp, "row", "col"), _runs(mp, "col", "row")
    centre = box.select(ID, "centre_row", "centre_col")
    longest = (rr.groupBy(ID).agg(F.max("len").alias("longest_row_run"))
               .join(cr.groupBy(ID).agg(F.max("len").alias("longest_col_run")), ID))
    through_r = (rr.join(centre, ID).where((F.col("row") == F.col("centre_row"))
                                           & F.col("centre_col").between(F.col("start"), F.col("end")))
                 .select(ID, F.col("len").alias("centre_row_run")))
    through_c = (cr.join(centre, ID).where((F.col("col") == F.col("centre_col"))
                                           & F.col("centre_row").between(F.col("start"), F.col("end")))
                 .select(ID, F.col("len").alias("centre_col_run")))
    return (longest.join(through_r, ID, "left").join(through_c, ID, "left")
            .select(ID, F.col("longest_row_run").cast("int"), F.col("longest_col_run").cast("int"),
                    F.coalesce("centre_row_run", F.lit(0)).cast("int").alias("centre_row_run"),
                    F.coalesce("centre_col_run", F.lit(0)).cast("int").alias("centre_col_run")))


def crop(px: DataFrame, box: DataFrame) -> DataFrame:
    """Pixels inside the box, coordinates relative to its corner, background set to black."""
    p = px.join(box.select(ID, "top", "bottom", "left", "right"), ID)
    inside = F.col("row").between(F.col("top"), F.col("bottom")) & F.col("col").between(F.col("left"), F.col("right"))
    lesion = F.col("m") == 1
    return p.where(inside).select(
        ID, (F.col("row") - F.col("top")).cast("int").alias("row"), (F.col("col") - F.col("left")).cast("int").alias("col"),
        *[F.when(lesion, F.col(c)).otherwise(0).cast("int").alias(c) for c in ("r", "g", "b")], "m",
        (F.col("bottom") - F.col("top") + 1).cast("int").alias("box_height"),
        (F.col("right") - F.col("left") + 1).cast("int").alias("box_width"))


def hsv_pixels(px: DataFrame) -> DataFrame:
    """Hue, saturation and value of lesion pixels."""
    h, s, v = rgb_to_hsv(F.col("r"), F.col("g"), F.col("b"))
    return px.where(F.col("m") == 1).select(ID, "row", "col", h.alias("h"), s.alias("s"), v.alias("v"))


def _nearest_centres(lab: np.ndarray, place: np.ndarray, step: float, compactness: float, rounds: int) -> np.ndarray:
    """Home cell (i, j) of each pixel's centre after k-means in colour and position; see :func:`superpixels`."""
    features = np.concatenate([lab, place], axis=1)
    weights = np.array([1.0, 1.0, 1.0, (compactness / step) ** 2, (compactness / step) ** 2])
    cell = np.floor(place / step).astype(np.int64)
    # A frame of empty cells around the grid spares the tests at its edges.
    wide, high = cell.max(axis=0)[::-1] + 3
    own = (cell[:, 0] + 1) * wide + cell[:, 1] + 1
    home = own
    for turn in range(rounds + 1):
        if turn:
            best = np.full(len(own), np.inf)
            home = own.copy()
            for near in [a * wide + b for a in (-1, 0, 1) for b in (-1, 0, 1)]:
                distance = sum(w * (features[:, k] - centres[k][own + near]) ** 2 for k, w in enumerate(weights))
                closer = distance < best
                best[closer], home[closer] = distance[closer], own[closer] + near
        size = np.bincount(home, minlength=wide * high).astype(float)
        # Cells without a centre are infinitely far away.
        centres = [np.where(size > 0, np.bincount(home, f, wide * high) / np.maximum(size, 1), np.inf) for f in features.T]
    return np.stack([home // wide - 1, home % wide - 1], axis=1)


def superpixels(images: DataFrame, n_segments: int = 250, compactness: float = 50.0, rounds: int = 5) -> DataFrame:
    """Pixels of each lesion's bounding box, as :func:`crop` gives them, with their superpixel ``segment``.

    Compact superpixels by k-means in (L*a*b*, position) space, seeded on a regular grid.
    Grid step S = sqrt(box area / n_segments); each centre keeps its home grid cell, and in each
    round a pixel picks, among the centres homed in its own and the 8 surrounding cells, the one
    minimising dLab² + (dxy / S)²·compactness².  Centres are then moved to their pixels' means.
    An image is one row and is segmented where it lies, so no pixel is ever shuffled.
    Returns image_id, row, col, r, g, b, m, segment (an id unique within the image).
    """
    kind = images.schema[ID].dataType.simpleString()
    rows = images.where(F.col("acquisition").isNotNull() & F.col("mask").isNotNull()).select(
        ID, F.col("acquisition.pixels_x").alias("width"), "red", "green", "blue", "mask")
    # Images are dealt out anew, since files hold many of them and segmenting takes longer than reading.
    rows = rows.repartition(int(images.sparkSession.conf.get("spark.sql.shuffle.partitions")), ID)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                width, mask = batch.column("width")[i].as_py(), batch.column("mask")[i].values.to_numpy(zero_copy_only=False)
                at = np.flatnonzero(mask == 1)
                if not len(at):
                    continue
                (top, bottom), (left, right) = [(int(v.min()), int(v.max()) + 1) for v in (at // width, at % width)]
                row, col = (v.ravel() for v in np.mgrid[0:bottom - top, 0:right - left])
                spot = (row + top) * width + col + left
                inside = spot < len(mask)
                row, col, spot = row[inside], col[inside], spot[inside]
                m = mask[spot]
                rgb = [np.where(m == 1, batch.column(c)[i].values.to_numpy(zero_copy_only=False)[spot], 0).astype(np.int32) for c in ("red", "green", "blue")]
                step = max(math.sqrt((bottom - top) * (right - left) / n_segments), 1.0)
                home = _nearest_centres(lab_array(*rgb), np.stack([row, col], axis=1).astype(float), step, compactness, rounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(ID)[i].as_py()] * len(spot), batch.column(ID).type), *[pa.array(v.astype(np.int32)) for v in (row, col, *rgb, m)],
                     pa.array(home[:, 0] * 100000 + home[:, 1])], names=[ID, "row", "col", "r", "g", "b", "m", "segment"])

    return rows.mapInArrow(run, f"{ID} {kind}, row int, col int, r int, g int, b int, m int, segment bigint")


def segment_colours(segments: DataFrame) -> DataFrame:
    """Area and mean r, g, b of each segment over its lesion pixels (segments without lesion drop out)."""
    return segments.where(F.col("m") == 1).groupBy(ID, "segment").agg(F.count(F.lit(1)).alias("area"),
                                                                      *[F.avg(c).alias(c) for c in ("r", "g", "b")])


def with_hsv(df: DataFrame, r: str = "r", g: str = "g", b: str = "b") -> DataFrame:
    h, s, v = rgb_to_hsv(F.col(r), F.col(g), F.col(b))
    return df.withColumns({"h": h, "s": s, "v": v})


def with_lab(df: DataFrame, r: str = "r", g: str = "g", b: str = "b", prefix: str = "") -> DataFrame:
    lab = rgb_to_lab(F.col(r), F.col(g), F.col(b))
    return df.withColumns({f"{prefix}L": lab[0], f"{prefix}A": lab[1], f"{prefix}B": lab[2]})
