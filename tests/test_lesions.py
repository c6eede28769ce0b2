import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.color import ciede2000, rgb_to_hsv, with_ciede2000
from tessera.operators import images as im
from tessera.plans import lesions as L
from tests.oracle import assert_matches

ORACLE = {
    "mask_area_perimeter": L.MASK_AREA_PERIMETER_SQL,
    "mask_bounds": L.MASK_BOUNDS_SQL,
    "shape_compactness": L.SHAPE_COMPACTNESS_SQL,
    "shape_asymmetry": L.SHAPE_ASYMMETRY_SQL,
    "mask_extents": L.MASK_EXTENTS_SQL,
    "mask_runs": L.MASK_RUNS_SQL,
    "mask_crop": L.MASK_CROP_SQL,
    "pixel_hsv": L.PIXEL_HSV_SQL,
    "lesion_label_build": L.LESION_LABEL_BUILD_SQL,
    "label_exclusivity": L.LABEL_EXCLUSIVITY_SQL,
    "class_quintiles": L.CLASS_QUINTILES_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_sql(spark, sf001, name):
    assert_matches(getattr(L, name)(spark, sf001), sf001, ORACLE[name])


@pytest.mark.parametrize("name", ["mask_area_perimeter", "mask_bounds", "lesion_label_build", "label_exclusivity"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_matches(getattr(L, name)(spark, odd), odd, ORACLE[name])


def _image_frame(spark, masks):
    rows = []
    for k, m in enumerate(masks):
        h, w = m.shape
        flat = m.reshape(-1).astype(int).tolist()
        rows.append((f"T{k}", f"N{k}", (w, h), [200] * (w * h), [100] * (w * h), [50] * (w * h), flat))
    schema = ("image_id string, image_name string, acquisition struct<pixels_x:int,pixels_y:int>, "
              "red array<smallint>, green array<smallint>, blue array<smallint>, mask array<tinyint>")
    return spark.createDataFrame(rows, schema)


def test_square_area_perimeter_compactness(spark):
    sq = np.zeros((30, 40), dtype=int)
    sq[10:20, 12:22] = 1
    edge = np.zeros((6, 6), dtype=int)
    edge[0:3, 0:3] = 1  # touches the frame: outside counts as mask
    imgs = _image_frame(spark, [sq, edge, np.zeros((4, 4), dtype=int)])
    s = L.Shapes(imgs)
    ap = {r.image_id: (r.area, r.perimeter) for r in s.area_perimeter().collect()}
    assert ap == {"T0": (100, 36), "T1": (9, 5), "T2": (0, 0)}
    comp = {r.image_id: r.compactness for r in im.compactness(s.area_perimeter()).collect()}
    assert round(comp["T0"], 4) == 1.0313
    box = {r.image_id: r for r in s.box.collect()}
    assert (box["T0"].top, box["T0"].bottom, box["T0"].left, box["T0"].right) == (10, 19, 12, 21)
    assert (box["T0"].centre_row, box["T0"].centre_col) == (14, 16)
    runs = {r.image_id: r for r in im.runs(s.mask, s.box).collect()}
    assert (runs["T0"].longest_row_run, runs["T0"].centre_col_run) == (10, 10)


def _np_irregularity(mask, n=50, z_cut=1.9):
    h, w = mask.shape
    pad = np.pad(mask, 1, constant_values=1)
    core = pad[1:-1, 1:-1] == 1
    nb_zero = (pad[:-2, 1:-1] == 0) | (pad[2:, 1:-1] == 0) | (pad[1:-1, :-2] == 0) | (pad[1:-1, 2:] == 0)
    rr, cc = np.nonzero(core & nb_zero)
    ys, xs = np.nonzero(mask)
    cr, ccn = (ys.min() + ys.max()) // 2, (xs.min() + xs.max()) // 2
    order = np.lexsort((rr, cc))
    rr, cc = rr[order], cc[order]
    size = len(rr) // (n // 2)
    if size == 0:
        return 0, None
    slices = [(rr[i:i + size], cc[i:i + size]) for i in range(0, len(rr), size)]
    if len(slices[-1][0]) < abs(size - 50):
        slices = slices[:-1]
    shares = []
    for r, c in slices:
        d = np.hypot(r - cr, c - ccn)
        sd = d.std()
        z = (d - d.mean()) / sd if sd > 0 else np.zeros_like(d)
        shares.append(np.mean(np.abs(z) > z_cut))
    return len(slices), 100 * np.std(shares)


def test_border_irregularity_matches_numpy(spark, sf001):
    imgs = L.images(spark, sf001).where("acquisition IS NOT NULL AND mask IS NOT NULL").collect()
    got = {r.image_id: r for r in L.border_irregularity(spark, sf001).collect()}
    assert imgs
    for img in imgs:
        w, h = img.acquisition.pixels_x, img.acquisition.pixels_y
        mask = np.array(img.mask, dtype=int).reshape(h, w)
        if mask.sum() == 0:
            continue
        segs, irr = _np_irregularity(mask)
        assert got[img.image_id].segments == segs
        assert math.isclose(got[img.image_id].irregularity, irr, rel_tol=1e-9, abs_tol=1e-9)


def test_hsv_and_ciede2000_hand_worked(spark):
    df = spark.createDataFrame([(255, 0, 0), (0, 0, 255), (10, 10, 10), (0, 0, 0)], "r int, g int, b int")
    h, s, v = rgb_to_hsv(F.col("r"), F.col("g"), F.col("b"))
    got = [tuple(round(x, 6) for x in r) for r in df.select(h, s, v).collect()]
    assert got[:2] == [(0, 100, 100), (240, 100, 100)]
    assert got[2][:2] == (0, 0) and got[3] == (0, 0, 0)
    # Published CIEDE2000 test pairs (Sharma, Wu and Dalal 2005).
    pairs = [((50.0, 2.6772, -79.7751), (50.0, 0.0, -82.7485), 2.0425),
             ((50.0, 0.0, 0.0), (50.0, -1.0, 2.0), 2.3669),
             ((50.0, 2.5, 0.0), (73.0, 25.0, -18.0), 27.1492),
             ((60.2574, -34.0099, 36.2677), (60.4626, -34.1751, 39.4387), 1.2644)]
    lab = spark.createDataFrame([(*a, *b, d) for a, b, d in pairs], "l1 double, a1 double, b1 double, "
                                "l2 double, a2 double, b2 double, d double")
    de = ciede2000(*[F.col(c) for c in ("l1", "a1", "b1", "l2", "a2", "b2")])
    for r in lab.select(de.alias("de"), "d").collect():
        assert round(r.de, 4) == r.d
    staged = with_ciede2000(lab, ("l1", "a1", "b1"), ("l2", "a2", "b2"), "de")
    assert staged.columns == lab.columns + ["de"]
    for r in staged.collect():
        assert round(r.de, 4) == r.d


def test_lesion_sample_is_exact_and_repeatable(spark, sf001):
    a = L.lesion_sample(spark, sf001).toPandas().sort_values("image_id")
    b = L.lesion_sample(spark, sf001).toPandas().sort_values("image_id")
    assert a.image_id.tolist() == b.image_id.tolist()
    labels = L.lesion_label_build(spark, sf001).where("has_image").toPandas()
    n_mel = min(20, (labels["class"] == "melanoma").sum())
    assert (a["class"] == "melanoma").sum() == n_mel
    assert (a["class"] == "healthy").sum() == min(100 - n_mel, (labels["class"] == "healthy").sum())
    assert set(a["class"]) <= {"melanoma", "healthy"}


def _plain_border_segments(mask):
    h, w = mask.shape
    inside = lambda r, c: not (0 <= r < h and 0 <= c < w) or mask[r, c] == 1
    pixels = [(r, c) for r in range(h) for c in range(w) if mask[r, c] == 1]
    border = [(c, r) for r, c in pixels if not all(inside(r + a, c + b) for a, b in ((0, 1), (0, -1), (1, 0), (-1, 0)))]
    centre = [(min(v) + max(v)) // 2 for v in zip(*pixels)]
    border.sort()
    size = len(border) // 25
    if not size:
        return {}
    slices = [border[k:k + size] for k in range(0, len(border), size)]
    if len(slices[-1]) < abs(size - 50):
        slices.pop()
    out = {}
    for k, points in enumerate(slices):
        points = sorted(points, key=lambda p: (-p[1], p[0]))
        cut = next((j for j in range(1, len(points)) if points[j - 1][1] - points[j][1] > 25), len(points) // 2)
        for part, piece in (("lower", points[:cut]), ("upper", points[cut:])):
            if piece:
                d = np.array([math.hypot(r - centre[0], c - centre[1]) for c, r in piece])
                out[k + 1, part] = len(piece), float(np.mean(np.abs(d - d.mean()) > 1.9 * d.std())) if np.ptp(d) > 0 else 0.0
    return out


def test_border_segments_match_plain_version(spark):
    rows, cols = np.mgrid[0:140, 0:160]
    wobble = 50 + 9 * np.sin(7 * np.arctan2(rows - 70, cols - 80))
    large = (np.hypot(rows - 70, cols - 80) < wobble).astype(int)
    bar = np.zeros((40, 90), dtype=int)
    bar[5:35, 3:88] = 1
    dot = np.zeros((12, 12), dtype=int)
    dot[4:7, 4:7] = 1
    masks = [large, bar, dot]
    imgs = _image_frame(spark, masks)
    shapes = L.Shapes(imgs)
    got = {}
    for r in im.border_segments(shapes.border(), shapes.box).collect():
        got[r.image_id, r.slice, r.part] = (r.pixels, pytest.approx(r.share))
    assert got == {(f"T{k}", *key): v for k, m in enumerate(masks) for key, v in _plain_border_segments(m).items()}
    assert len({key[0] for key in got}) == 2 and any(v[1] != 0.0 for v in got.values())


def test_superpixels_cover_the_cropped_lesion_without_shuffling_pixels(spark, sf0001):
    found = im.superpixels(L.images(spark, sf0001))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("MapInArrow") < plan.index("Exchange")
    pixels = [tuple(r) for r in found.drop("segment").collect()]
    assert sorted(pixels) == sorted((r.image_id, r.row, r.col, r.r, r.g, r.b, r.m) for r in L.mask_crop(spark, sf0001).collect())
    # An image of 20 x 20 pixels, half black and half white, in about 4 pieces: none crosses the edge in colour.
    halves = [0 if i % 20 < 9 else 255 for i in range(400)]
    one = spark.createDataFrame([("a", (20, 20), halves, halves, halves, [1] * 400)],
                                "image_id string, acquisition struct<pixels_x:int,pixels_y:int>, red array<smallint>, green array<smallint>, blue array<smallint>, mask array<tinyint>")
    colours = im.segment_colours(im.superpixels(one, n_segments=4)).collect()
    assert len(colours) == 4 and {r.r for r in colours} == {0.0, 255.0} and sum(r.area for r in colours) == 400
