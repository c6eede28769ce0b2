"""Accident hotspot study: yearly density clusters, recurring sites across years, coverage and
ranking of the recurring sites, and a map layer.

Distances are great-circle metres.  Yearly clusters use one district's accidents (radius 75 m,
at least 3 neighbours including the point itself); recurring sites cluster the yearly centroids
of all years together (radius 75 m, at least 4 centroids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.geo import dbscan, radius_join
from tessera.operators.ranking import ordered_running
from tessera.plans.accidents import STUDY_DISTRICT, clean_accidents
from tessera.sources import storage

RADIUS_M = 75.0
YEARLY_MIN_POINTS = 3
RECURRING_MIN_CENTROIDS = 4
MAP_YEAR = 2019
TOP_K = 3
BOX_HALF_DEG = 0.0005


def district_points(accidents: DataFrame, district: int = STUDY_DISTRICT,
                    first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    pts = accidents.where((F.col("local_authority_district") == district)
                          & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if first_year is not None:
        pts = pts.where(F.col("year").between(first_year, last_year))
    return pts.select("year", "accident_index", "latitude", "longitude")


def yearly_clusters(accidents: DataFrame, district: int = STUDY_DISTRICT, **years) -> DataFrame:
    """Yearly DBSCAN memberships: year, accident_index, latitude, longitude, cluster, is_core."""
    return dbscan(district_points(accidents, district, **years), "accident_index", RADIUS_M,
                  YEARLY_MIN_POINTS, ["year"])


def centroids_of(clusters: DataFrame) -> DataFrame:
    """Mean location and size of each (year, cluster)."""
    return clusters.groupBy("year", "cluster").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("n_points"))


def recurring_of(centroids: DataFrame) -> DataFrame:
    """Cluster the centroids of all years; the hotspot id is ``year:cluster`` of its smallest core."""
    pts = centroids.select(F.struct("year", "cluster").alias("cid"), "latitude", "longitude")
    members = dbscan(pts, "cid", RADIUS_M, RECURRING_MIN_CENTROIDS)
    members = members.select(
        F.concat_ws(":", F.col("cluster.year").cast("string"), F.col("cluster.cluster")).alias("hotspot"),
        F.col("cid.year").alias("year"), F.col("cid.cluster").alias("cluster"), "latitude", "longitude")
    years = members.groupBy("hotspot").agg(F.count_distinct("year").cast("int").alias("n_years"))
    return members.join(years, "hotspot").select("hotspot", "year", "cluster", "latitude", "longitude", "n_years")


def centroid_pairs(centroids: DataFrame, accidents: DataFrame) -> DataFrame:
    """Same-year accidents (any district) within the radius of each centroid."""
    left = centroids.select("year", "cluster", "latitude", "longitude")
    right = accidents.select("year", "accident_index", F.col("latitude").alias("alat"),
                             F.col("longitude").alias("alon"))
    return radius_join(left, right, RADIUS_M, ["year"], right_coords=("alat", "alon")).select(
        "year", "cluster", "accident_index", "distance_m")


def ranking_of(recurring: DataFrame, pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k recurring hotspots by distinct accidents covered, with centre and a small box."""
    cover = (recurring.select("hotspot", "year", "cluster").join(pairs, ["year", "cluster"])
             .groupBy("hotspot").agg(F.count_distinct("accident_index").alias("accidents")))
    centre = recurring.groupBy("hotspot").agg(F.avg("latitude").alias("latitude"),
                                              F.avg("longitude").alias("longitude"),
                                              F.first("n_years").alias("n_years"))
    scored = centre.join(cover, "hotspot", "left").withColumn("accidents", F.coalesce("accidents", F.lit(0)))
    top = scored.orderBy(F.col("accidents").desc(), F.col("hotspot").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("accidents").desc(), F.col("hotspot").asc())).cast("int").alias("rank"),
        "hotspot", F.col("accidents").cast("long"), F.col("n_years").cast("int"), "latitude", "longitude",
        (F.col("latitude") - BOX_HALF_DEG).alias("lat_min"), (F.col("latitude") + BOX_HALF_DEG).alias("lat_max"),
        (F.col("longitude") - BOX_HALF_DEG).alias("lon_min"), (F.col("longitude") + BOX_HALF_DEG).alias("lon_max"))


def yearly_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters of the study district's accidents, per year."""
    return yearly_clusters(clean_accidents(spark, data_dir, STUDY_DISTRICT))


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean location and size of each yearly cluster."""
    return centroids_of(yearly_clusters(clean_accidents(spark, data_dir, STUDY_DISTRICT)))


def recurring_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly centroids grouped into sites that recur across years."""
    return recurring_of(centroids_of(yearly_clusters(clean_accidents(spark, data_dir, STUDY_DISTRICT))))


def radius_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-year accidents within 75 m of each yearly cluster centroid."""
    acc = clean_accidents(spark, data_dir)
    return centroid_pairs(centroids_of(yearly_clusters(clean_accidents(spark, data_dir, STUDY_DISTRICT))), acc)


def hotspot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three recurring hotspots covering the most accidents."""
    acc = clean_accidents(spark, data_dir)
    own = clean_accidents(spark, data_dir, STUDY_DISTRICT)
    cents = storage.write_and_reload(centroids_of(yearly_clusters(own)), "hotspot_centroids")
    return ranking_of(recurring_of(cents), centroid_pairs(cents, acc))


def hotspot_map_layer(spark: SparkSession, data_dir: str, year: int = MAP_YEAR) -> DataFrame:
    """One year's clustered points with a colour class and the layer's centre."""
    pts = yearly_clusters(clean_accidents(spark, data_dir, STUDY_DISTRICT), first_year=year, last_year=year)
    pts = storage.write_and_reload(pts, f"map_layer_{year}")
    numbers = ordered_running(pts.select("cluster").distinct(), [F.col("cluster")]).select(
        "cluster", (F.col("position") - 1).cast("int").alias("cluster_number"))
    # The layer's centre is two numbers: fetch them once and attach them as literals.
    lat, lon = pts.agg(F.avg("latitude"), F.avg("longitude")).first()
    out = pts.join(numbers, "cluster")
    return out.select("accident_index", "latitude", "longitude", "cluster_number",
                      F.pmod(F.col("cluster_number"), F.lit(10)).cast("int").alias("colour_class"),
                      F.lit(lat).cast("double").alias("centre_latitude"),
                      F.lit(lon).cast("double").alias("centre_longitude"))


def hotspot_job(spark: SparkSession, data_dir: str, first_year: int = 2015, last_year: int = 2019) -> DataFrame:
    """Whole study from raw accidents, writing each intermediate table, to the ranked hotspots."""
    acc = storage.write_and_reload(clean_accidents(spark, data_dir), "hotspot_clean_accidents", ["year"])
    members = storage.write_and_reload(
        yearly_clusters(acc, first_year=first_year, last_year=last_year), "hotspot_yearly_members", ["year"])
    cents = storage.write_and_reload(centroids_of(members), "hotspot_centroids")
    recurring = storage.write_and_reload(recurring_of(cents), "hotspot_recurring_members")
    return ranking_of(recurring, centroid_pairs(cents, acc))
