import math
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.geo import connected_components, dbscan, radius_join
from tessera.plans import hotspots as H
from tessera.plans.accidents import clean_accidents
from tessera.sources import storage

EARTH_M = 6_371_009.0


def _dist(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dp, dl = p2 - p1, np.radians(lon2 - lon1)
    a = np.sin(dp / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_M * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def _brute_dbscan(ids, lat, lon, eps, min_pts):
    lat, lon = np.array(lat), np.array(lon)
    d = _dist(lat[:, None], lon[:, None], lat[None, :], lon[None, :])
    nb = d <= eps
    core = nb.sum(axis=1) >= min_pts
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    label = {}
    for i in order:
        if not core[i] or i in label:
            continue
        comp, stack = [], [i]
        label[i] = None
        while stack:
            j = stack.pop()
            comp.append(j)
            for m in np.nonzero(nb[j] & core)[0]:
                if m not in label:
                    label[m] = None
                    stack.append(m)
        name = min(ids[j] for j in comp)
        for j in comp:
            label[j] = name
    out = {ids[i]: (label[i], True) for i in label}
    for i in range(len(ids)):
        if not core[i]:
            near = [label[m] for m in np.nonzero(nb[i] & core)[0]]
            if near:
                out[ids[i]] = (min(near), False)
    return out


def test_yearly_clusters_equal_brute_force(spark, sf001):
    got = {(r.year, r.accident_index): (r.cluster, r.is_core) for r in H.yearly_hotspot_clusters(spark, sf001).collect()}
    pts = H.district_points(clean_accidents(spark, sf001)).toPandas()
    want = {}
    for year, g in pts.groupby("year"):
        res = _brute_dbscan(list(g.accident_index), list(g.latitude), list(g.longitude), H.RADIUS_M, H.YEARLY_MIN_POINTS)
        want.update({(year, k): v for k, v in res.items()})
    assert got == want and got


def test_dbscan_counts_coincident_points_and_labels_border_points(spark):
    # Made-up points: four at one spot, one 50 m north, one 70 m south, one far away.
    rows = [(f"p{i}", 10.0, 20.0) for i in range(4)] + [("q", 10.00045, 20.0), ("b", 9.99937, 20.0),
                                                          ("far", 11.0, 20.0)]
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    got = {r.id: (r.cluster, r.is_core) for r in dbscan(df, "id", 75.0, 6).collect()}
    core = {f"p{i}": ("p0", True) for i in range(4)}
    assert got == {**core, "q": ("p0", False), "b": ("p0", False)}


def test_dbscan_of_a_busy_site_stores_no_pairs_of_points(spark):
    # Made-up points: 3000 different places within 60 m, and a sparse street of points 10 to 110 m apart.
    rng = np.random.default_rng(3)
    lat = np.concatenate([rng.uniform(0, 0.0005, 3000), np.full(60, 0.002)])
    lon = np.concatenate([rng.uniform(0, 0.0005, 3000), np.cumsum(rng.uniform(0.0001, 0.001, 60))])
    ids = [f"{i:05}" for i in rng.permutation(3060)]
    rows = list(zip(ids, (lat + 10).tolist(), (lon + 20).tolist()))
    folder = storage.checkpoint_root(spark).removeprefix("file:")
    stored = lambda: sum(p.stat().st_size for p in Path(folder).rglob("*") if p.is_file())
    before = stored()
    got = {r.id: (r.cluster, r.is_core) for r in dbscan(spark.createDataFrame(rows, "id string, latitude double, longitude double"), "id", 75.0, 3).collect()}
    assert stored() - before < 5_000_000
    assert got == _brute_dbscan(ids, [r[1] for r in rows], [r[2] for r in rows], 75.0, 3)


def test_connected_components_settle_in_few_rounds(spark):
    # Made-up graph: a chain of 300 nodes in random order, a star whose centre comes last, and a node alone.
    order = np.random.default_rng(5).permutation(300).tolist()
    pairs = [*zip(order, order[1:]), *[(399, leaf) for leaf in range(300, 399)]]
    edges = spark.createDataFrame([*pairs, *[(b, a) for a, b in pairs]], "src long, dst long")
    nodes = spark.range(401).withColumnRenamed("id", "n")
    got = {r.n: r.label for r in connected_components(edges, nodes, [], "n", max_rounds=6).collect()}
    assert got == {**{n: 0 for n in range(300)}, **{n: 300 for n in range(300, 400)}, 400: 400}


def test_radius_join_equals_brute_force(spark, sf001):
    acc = clean_accidents(spark, sf001)
    cents = H.centroids_of(H.yearly_clusters(acc))
    got = {(r.year, r.cluster, r.accident_index): r.distance_m for r in H.centroid_pairs(cents, acc).collect()}
    c = cents.toPandas()
    a = acc.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "year", "accident_index", "latitude", "longitude").toPandas()
    want = {}
    for _, row in c.iterrows():
        same = a[a.year == row.year]
        d = _dist(row.latitude, row.longitude, same.latitude.values, same.longitude.values)
        for idx, dist in zip(same.accident_index.values[d <= H.RADIUS_M], d[d <= H.RADIUS_M]):
            want[(row.year, row.cluster, idx)] = dist
    assert got.keys() == want.keys() and got
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-6) for k in want)


def test_recurring_hotspots_and_ranking(spark, sf001):
    acc = clean_accidents(spark, sf001)
    cents = H.centroids_of(H.yearly_clusters(acc)).toPandas()
    ids = [(int(r.year), r.cluster) for r in cents.itertuples()]
    want = _brute_dbscan(ids, list(cents.latitude), list(cents.longitude), H.RADIUS_M, H.RECURRING_MIN_CENTROIDS)
    got = {(r.year, r.cluster): r.hotspot for r in H.recurring_hotspots(spark, sf001).collect()}
    assert got == {k: f"{v[0][0]}:{v[0][1]}" for k, v in want.items()}
    ranking = H.hotspot_ranking(spark, sf001).collect()
    assert [r["rank"] for r in ranking] == list(range(1, len(ranking) + 1)) and len(ranking) <= 3
    assert [r.accidents for r in ranking] == sorted((r.accidents for r in ranking), reverse=True)
    job = H.hotspot_job(spark, sf001).collect()
    assert len(job) == len(ranking)
    for a, b in zip(job, ranking):
        assert (a["rank"], a.hotspot, a.accidents, a.n_years) == (b["rank"], b.hotspot, b.accidents, b.n_years)
        assert all(math.isclose(a[c], b[c], rel_tol=1e-12) for c in ("latitude", "longitude", "lat_min", "lon_max"))
