"""Spatial operators on the sphere: radius join and density-based clustering (DBSCAN).

Both avoid comparing all pairs.  Points are placed in a cubic grid over their 3-D unit vectors
whose edge is the chord of the search radius, so every partner within the radius lies in one of
the 27 cells around a point; the join is an equi-join on (partition keys, cell) followed by an
exact great-circle filter.  Unlike a latitude/longitude grid this has no seam at the poles or
the date line.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import chord_for_distance, great_circle_m, grid_cell, neighbour_cells, unit_vector
from tessera.sources.storage import reliable_checkpoint, write_and_reload


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    partition_by: Sequence[str] = (),
    left_coords: tuple[str, str] = ("latitude", "longitude"),
    right_coords: tuple[str, str] = ("latitude", "longitude"),
    distance_col: str = "distance_m",
) -> DataFrame:
    """Pairs (left row, right row) with equal partition keys and distance <= ``radius_m``.

    The left side is replicated into its 27 neighbouring cells, so pass the smaller side as
    ``left``.  Columns of both sides are kept; clashing names must be renamed by the caller,
    except the partition keys, which appear once.
    """
    cell = chord_for_distance(radius_m) * 1.000001
    part = list(partition_by)
    la, lo = left_coords
    ra, ro = right_coords
    lhs = (left.where(F.col(la).isNotNull() & F.col(lo).isNotNull())
           .withColumn("__cell", F.explode(neighbour_cells(grid_cell(F.col(la), F.col(lo), cell)))))
    rhs = (right.where(F.col(ra).isNotNull() & F.col(ro).isNotNull())
           .withColumn("__cell", grid_cell(F.col(ra), F.col(ro), cell)))
    lhs = lhs.withColumns({"__lat_l": F.col(la), "__lon_l": F.col(lo)})
    rhs = rhs.withColumns({"__lat_r": F.col(ra), "__lon_r": F.col(ro)})
    joined = lhs.join(rhs, on=[*part, "__cell"], how="inner")
    dist = great_circle_m(F.col("__lat_l"), F.col("__lon_l"), F.col("__lat_r"), F.col("__lon_r"))
    return (joined.withColumn(distance_col, dist).where(F.col(distance_col) <= radius_m)
            .drop("__cell", "__lat_l", "__lon_l", "__lat_r", "__lon_r"))


def connected_components(edges: DataFrame, nodes: DataFrame, key: Sequence[str], node: str,
                         max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has columns ``key..., src, dst`` (both directions present); ``nodes`` has
    ``key..., <node>``.  In each round every node points to its smallest neighbour, pointers are
    followed to their ends, and each such tree becomes one node.  Only edges between trees are
    left for the next round, so rounds are few and quickly get smaller, however long a chain is.
    Every step is written as a table and read back, so a lost executor costs one step.  A checkpoint
    would hand on what Spark knows about its columns, and planning would take longer with each
    step.  Raises if edges are left after ``max_rounds``.
    """
    k = list(key)
    links, levels = edges.select(*k, "src", "dst").where(F.col("src") != F.col("dst")), []
    for _ in range(max_rounds):
        if links.isEmpty():
            break
        up = links.groupBy(*k, F.col("src").alias("id")).agg(F.min("dst").alias("up")).select(*k, "id", F.least("id", "up").alias("up"))
        up = write_and_reload(up.withColumn("moved", F.lit(True)), "component-pointers")
        while not up.where("moved").isEmpty():
            further = up.select(*k, F.col("id").alias("up"), F.col("up").alias("next"))
            up = write_and_reload(up.join(further, [*k, "up"]).select(*k, "id", F.col("next").alias("up"), (F.col("next") != F.col("up")).alias("moved")),
                                  "component-pointers")
        up = up.drop("moved")
        levels.append(up)
        for end in ("src", "dst"):
            links = links.join(up.withColumnRenamed("id", end), [*k, end]).drop(end).withColumnRenamed("up", end)
        links = write_and_reload(links.where(F.col("src") != F.col("dst")).distinct(), "component-links")
    else:
        raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
    # Later rounds have few trees, so they are put together before the nodes are looked up.
    ends = nodes.select(*k, F.col(node).alias("id"), F.col(node).alias("up")).limit(0)
    for up in reversed(levels):
        ends = (up.join(ends.select(*k, F.col("id").alias("up"), F.col("up").alias("end")), [*k, "up"], "left")
                .select(*k, "id", F.coalesce("end", "up").alias("up")))
    return (nodes.join(ends.withColumnRenamed("id", node), [*k, node], "left")
            .select(*k, node, F.coalesce("up", node).alias("label")))


def _surface_offsets(cell: Column, edge: float) -> Column:
    """Half of the cells up to two steps away (each pair of cells once) that the unit sphere passes through."""
    steps = [(a, b, c) for a in range(-2, 3) for b in range(-2, 3) for c in range(-2, 3) if (a, b, c) > (0, 0, 0)]
    around = F.array(*[F.struct(*[(cell[n] + d).alias(n) for n, d in zip(("cx", "cy", "cz"), step)]) for step in steps])
    height = lambda c: F.sqrt(sum(((c[n] + 0.5) * edge) ** 2 for n in ("cx", "cy", "cz")))
    return F.filter(around, lambda c: F.abs(height(c) - 1) <= edge)


def _gap(low: Sequence[Column], high: Sequence[Column], other_low: Sequence[Column], other_high: Sequence[Column]) -> Column:
    """Squared distance between two boxes; a point is a box without extent."""
    return sum(F.greatest(a - d, c - b, F.lit(0.0)) ** 2 for a, b, c, d in zip(low, high, other_low, other_high))


def linked_cells(core: DataFrame, part: Sequence[str], id_col: str, coords: tuple[str, str], eps_m: float, edge: float) -> tuple[DataFrame, DataFrame]:
    """Cells of the ``core`` points (``__cell``) with their smallest id ``node``, and the pairs of cells with two points within ``eps_m``.

    Each cell first shows the points that lie furthest out in eight directions, which settles nearly all
    pairs of crowded cells.  For the others, the points near the other cell's box are compared.
    """
    la, lo = coords
    chord = chord_for_distance(eps_m)
    axes = ("x", "y", "z")
    place = F.struct(*[v.alias(n) for n, v in zip(axes, unit_vector(F.col(la), F.col(lo)))])
    core = core.withColumn("__at", place)
    ways = [F.cos(F.lit(k * math.pi / 4)) * F.col(lo) * F.cos(F.radians(la)) + F.sin(F.lit(k * math.pi / 4)) * F.col(la) for k in range(8)]
    cells = write_and_reload(core.groupBy(*part, "__cell").agg(
        F.min(id_col).alias("node"), F.array(*[F.max_by("__at", way) for way in ways]).alias("outer"),
        *[f(F.col("__at")[n]).alias(f"{e}_{n}") for n in axes for e, f in (("low", F.min), ("high", F.max))]), "core-cells")
    other = cells.select(*part, *[F.col(c).alias(f"o_{c}") for c in cells.columns if c not in part])
    box = lambda prefix: ([F.col(f"{prefix}low_{n}") for n in axes], [F.col(f"{prefix}high_{n}") for n in axes])
    reach = (chord * 1.000001) ** 2
    met = (cells.withColumn("o___cell", F.explode(_surface_offsets(F.col("__cell"), edge))).join(other, [*part, "o___cell"])
           .where(_gap(*box(""), *box("o_")) <= reach))
    close = lambda a, b: sum((a[n] - b[n]) ** 2 for n in axes) <= (chord * 0.999999) ** 2
    met = write_and_reload(met.withColumn("linked", F.exists("outer", lambda a: F.exists("o_outer", lambda b: close(a, b)))).drop("outer", "o_outer"), "cell-pairs")
    open_pairs = met.where("NOT linked")

    def near(own: str, far: str, name: str) -> DataFrame:
        points = core.select(*part, F.col("__cell").alias(f"{own}__cell"), "__at", F.struct(F.col(la).alias("la"), F.col(lo).alias("lo")).alias(name)).distinct()
        at = [F.col("__at")[n] for n in axes]
        return open_pairs.join(points, [*part, f"{own}__cell"]).where(_gap(at, at, *box(far)) <= reach).select(*part, "node", "o_node", name)

    a, b = F.col("a"), F.col("b")
    found = (near("", "o_", "a").join(near("o_", "", "b"), [*part, "node", "o_node"])
             .where(great_circle_m(a["la"], a["lo"], b["la"], b["lo"]) <= eps_m).select(*part, "node", "o_node").distinct())
    links = met.where("linked").select(*part, "node", "o_node").unionByName(found)
    return cells.select(*part, "__cell", "node"), links


def dbscan(
    points: DataFrame,
    id_col: str,
    eps_m: float,
    min_points: int,
    partition_by: Sequence[str] = (),
    coords: tuple[str, str] = ("latitude", "longitude"),
) -> DataFrame:
    """DBSCAN on the sphere, separately within each ``partition_by`` group.

    A point's neighbourhood includes itself; a core point has at least ``min_points``
    neighbours within ``eps_m`` metres.  Clusters are the connected groups of core points
    plus the non-core points within ``eps_m`` of a core point.  The cluster label is the
    smallest id among its core points; a non-core point near several clusters takes the
    smallest label.  Noise points and points without coordinates are left out.

    Points are placed in cells so small that all points of a cell are neighbours.  A cell with
    ``min_points`` points needs no counting, and connected groups are groups of cells.  Distances
    are only measured from the few points of other cells, so the work does not grow with the
    square of the points at a busy site.
    Returns ``partition_by..., id, lat, lon, cluster, is_core``.
    """
    part = list(partition_by)
    la, lo = coords
    edge = chord_for_distance(eps_m) / math.sqrt(3) * 0.999999
    # The points are materialized: they are joined back to their locations on the coordinates, and
    # coordinates computed twice (e.g. averages) may differ in the last bit.
    pts = write_and_reload(points.select(*part, id_col, la, lo).where(F.col(la).isNotNull() & F.col(lo).isNotNull())
                           .withColumn("__cell", grid_cell(F.col(la), F.col(lo), edge)), "points")
    locs = pts.groupBy(*part, "__cell", la, lo).agg(F.count(F.lit(1)).alias("__w"))
    full = locs.groupBy(*part, "__cell").agg((F.sum("__w") >= min_points).alias("__full"))
    locs = write_and_reload(locs.join(full, [*part, "__cell"]), "locations")
    right = locs.select(*part, "__w", F.col(la).alias("__rla"), F.col(lo).alias("__rlo"))
    counted = (radius_join(locs.where("NOT __full").select(*part, la, lo), right, eps_m, part, right_coords=("__rla", "__rlo"), left_coords=coords)
               .groupBy(*part, la, lo).agg(F.sum("__w").alias("__n")).where(F.col("__n") >= min_points).select(*part, la, lo, F.lit(True).alias("__counted")))
    locs = locs.join(counted, [*part, la, lo], "left").select(*part, la, lo, (F.col("__full") | F.coalesce("__counted", F.lit(False))).alias("is_core"))
    pts = write_and_reload(pts.join(locs, [*part, la, lo]), "core-points")
    core = pts.where("is_core")
    cells, links = linked_cells(core, part, id_col, coords, eps_m, edge)
    both = F.explode(F.array(F.struct(F.col("node").alias("src"), F.col("o_node").alias("dst")), F.struct(F.col("o_node").alias("src"), F.col("node").alias("dst"))))
    comp = connected_components(reliable_checkpoint(links.select(*part, both.alias("e")).select(*part, "e.*")), cells, part, "node")
    core = core.join(cells.join(comp, [*part, "node"]).select(*part, "__cell", F.col("label").alias("cluster")), [*part, "__cell"])
    sites = core.select(*part, "cluster", F.col(la).alias("__rla"), F.col(lo).alias("__rlo")).distinct()
    border = (radius_join(pts.where("NOT is_core").select(*part, la, lo).distinct(), sites, eps_m, part, right_coords=("__rla", "__rlo"), left_coords=coords)
              .groupBy(*part, la, lo).agg(F.min("cluster").alias("cluster")))
    out = [*part, id_col, la, lo, "cluster", "is_core"]
    return core.select(*out).unionByName(pts.where("NOT is_core").join(border, [*part, la, lo]).select(*out))
