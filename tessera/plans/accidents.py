"""Road-accident study: ingest, profiling, association and loading jobs.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the raw tables, and returns a
DataFrame.  Cleaning rules:

* ``accident_date`` must parse as a real ``dd/MM/yyyy`` calendar date; other rows are quarantined.
* ``-1`` in a code column means missing and becomes NULL.
* Rows that share an ``accident_index`` are copies; one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import quality, stats, summaries
from tessera.sources import files, loads, storage
from tessera.sources.tables import SCHEMAS, read_table

ACCIDENT_CODES = [
    "accident_severity", "number_of_vehicles", "number_of_casualties", "day_of_week",
    "local_authority_district", "road_type", "speed_limit", "junction_detail", "light_conditions",
    "weather_conditions", "road_surface_conditions", "urban_or_rural_area",
]
CLEAN_ACCIDENT_COLUMNS = [
    "accident_index", "accident_date", "year", "hour", "latitude", "longitude", "accident_severity",
    "number_of_vehicles", "number_of_casualties", "day_of_week", "local_authority_district",
    "local_authority_highway", "road_type", "speed_limit", "junction_detail", "light_conditions",
    "weather_conditions", "road_surface_conditions", "urban_or_rural_area", "report_year", "late",
]
CASUALTY_SENTINEL_COLUMNS = ["sex_of_casualty", "age_of_casualty", "age_band_of_casualty"]
VEHICLE_SENTINEL_COLUMNS = [
    "vehicle_type", "sex_of_driver", "age_of_driver", "age_of_vehicle", "engine_capacity_cc",
    "first_point_of_impact", "journey_purpose",
]
FREQUENCY_VARIABLES = [
    "accident_severity", "day_of_week", "road_type", "speed_limit", "junction_detail",
    "light_conditions", "weather_conditions", "road_surface_conditions", "urban_or_rural_area",
]
CONDITION_VARIABLES = [
    "road_type", "speed_limit", "junction_detail", "light_conditions", "weather_conditions",
    "road_surface_conditions", "urban_or_rural_area", "day_of_week",
]
STUDY_DISTRICT = 102
STUDY_HIGHWAY = "X07738"
STUDY_YEAR = 2019


def parsed_date(col: str = "accident_date"):
    """The date of a ``dd/MM/yyyy`` string, NULL when it is not a real calendar date."""
    return F.expr(f"try_to_date(`{col}`, 'dd/MM/yyyy')")


def hour_of(col: str = "accident_time"):
    """Hour of an ``HH:mm`` time string, NULL when missing or malformed."""
    c = F.col(col)
    return F.when(c.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]$"), F.substring(c, 1, 2).cast("int"))


def split_accidents(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): typed, deduplicated accidents and the rows whose date does not parse."""
    typed = raw.withColumn("__date", parsed_date())
    quarantine = typed.where(F.col("__date").isNull()).drop("__date")
    good = typed.where(F.col("__date").isNotNull())
    good = quality.sentinel_to_null(good, ACCIDENT_CODES)
    good = good.dropDuplicates(["accident_index"])
    clean = good.select(
        "accident_index", F.col("__date").alias("accident_date"), F.year("__date").alias("year"),
        hour_of().alias("hour"), "latitude", "longitude", *ACCIDENT_CODES[:5], "local_authority_district",
        "local_authority_highway", *ACCIDENT_CODES[5:], "report_year",
    ).withColumn("late", F.col("report_year") > F.col("year"))
    return clean.select(*CLEAN_ACCIDENT_COLUMNS), quarantine


def clean_accidents(spark: SparkSession, data_dir: str, district: int | None = None) -> DataFrame:
    """Clean accidents without writing them (for jobs that only need the rows), of one district if given.

    Copies of an accident share its district, so the scan filters before copies are dropped."""
    raw = read_table(spark, data_dir, "accidents")
    if district is not None:
        raw = raw.where(F.col("local_authority_district") == district)
    return split_accidents(raw)[0]


def accident_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per accident, written partitioned by year; bad-date rows are written aside."""
    clean, quarantine = split_accidents(read_table(spark, data_dir, "accidents"))
    storage.write_and_reload(quarantine, "accidents_quarantine")
    return storage.write_and_reload(clean, "accidents_clean", partition_by=["year"]).select(*CLEAN_ACCIDENT_COLUMNS)


def yearly_rows(raw: DataFrame) -> DataFrame:
    """Raw accident rows with ``year``: the calendar year of the parsed date (null if unparsable)."""
    return raw.withColumn("year", F.year(parsed_date()))


def load_yearly_files(spark: SparkSession, data_dir: str, store: str, files=None) -> list:
    """Load each yearly accident file (one ``report_year``) into ``store`` partitioned by year,
    skipping files already loaded; returns the files written by this call."""
    return loads.load_files(yearly_rows(read_table(spark, data_dir, "accidents")), "report_year", store,
                            ["year"], files)


def yearly_load_report(spark: SparkSession, store: str) -> DataFrame:
    """Per (file, calendar year) of the store: rows, distinct accidents, repeats, late flag."""
    rows = spark.read.parquet(store)
    agg = rows.groupBy(F.col("report_year").cast("int").alias("report_year"), F.col("year").cast("int").alias("year")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("accident_index").alias("accidents"))
    return agg.select("report_year", "year", "rows", "accidents", (F.col("rows") - F.col("accidents")).alias("repeats"),
                      F.coalesce(F.col("year") < F.col("report_year"), F.lit(False)).alias("late"))


def accident_yearly_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load every yearly file into a year-partitioned store (restartable per file) and account
    for rows, repeated records and late rows per file and year."""
    store = store or storage.new_path(spark, "accidents_by_year")
    load_yearly_files(spark, data_dir, store)
    return yearly_load_report(spark, store)


def accident_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw accident table as header CSV, as delivered, and read it back with the
    sentinel-aware CSV reader: every ``-1`` field and every empty field comes back as NULL."""
    path = storage.new_path(spark, "accidents_csv")
    files.write_csv(read_table(spark, data_dir, "accidents"), path)
    return files.read_sentinel_csv(spark, path, SCHEMAS["accidents"])


def casualty_age_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Casualty ages (missing codes left out) in equal-width bins over the observed range, per
    casualty severity, with every bin present: the numbers behind age histograms."""
    cas = quality.sentinel_to_null(read_table(spark, data_dir, "casualties"), ["age_of_casualty"])
    return summaries.histogram(cas, "age_of_casualty", bins, ["casualty_severity"])


def accident_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean accident with each coded condition column's codebook label beside the code
    (NULL where the code is missing or unknown to the codebook)."""
    acc = clean_accidents(spark, data_dir).select("accident_index", *FREQUENCY_VARIABLES)
    return quality.decode_codes(acc, read_table(spark, data_dir, "codebook"), FREQUENCY_VARIABLES)


def _child_ingest(spark: SparkSession, data_dir: str, table: str, sentinels: list[str],
                  key: list[str]) -> DataFrame:
    child = read_table(spark, data_dir, table)
    parents = read_table(spark, data_dir, "accidents").select("accident_index").distinct()
    kept = child.join(parents, on="accident_index", how="left_semi")
    orphans = child.join(parents, on="accident_index", how="left_anti")
    storage.write_and_reload(orphans, f"{table}_quarantine")
    clean = quality.sentinel_to_null(kept, sentinels).dropDuplicates(key)
    return storage.write_and_reload(clean.select(*child.columns), f"{table}_clean")


def casualty_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties whose accident exists, sentinels as NULL; orphans go to a quarantine table."""
    return _child_ingest(spark, data_dir, "casualties", CASUALTY_SENTINEL_COLUMNS,
                         ["accident_index", "casualty_reference"])


def severity_by_casualty_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties of each type by severity, to see which road users are hurt worst."""
    count = lambda severity: F.count_if(F.col("casualty_severity") == severity)
    return (casualty_ingest(spark, data_dir).where("casualty_type <> -1").groupBy("casualty_type")
            .agg(count(1).alias("fatal"), count(2).alias("serious"), count(3).alias("slight"), F.count(F.lit(1)).alias("total")))


def vehicle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose accident exists, sentinels as NULL; orphans go to a quarantine table."""
    return _child_ingest(spark, data_dir, "vehicles", VEHICLE_SENTINEL_COLUMNS,
                         ["accident_index", "vehicle_reference"])


def casualty_parent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each casualty with its accident's date, severity, speed limit and district."""
    cas = quality.sentinel_to_null(read_table(spark, data_dir, "casualties"), CASUALTY_SENTINEL_COLUMNS)
    cas = cas.dropDuplicates(["accident_index", "casualty_reference"])
    acc = clean_accidents(spark, data_dir).select(
        "accident_index", "accident_date", "accident_severity", "speed_limit", "local_authority_district")
    return cas.join(acc, on="accident_index", how="inner").select(
        "accident_index", "casualty_reference", "casualty_severity", "age_of_casualty", "accident_date",
        "accident_severity", "speed_limit", "local_authority_district")


def district_extract(spark: SparkSession, data_dir: str, district: int = STUDY_DISTRICT,
                     year: int = STUDY_YEAR) -> DataFrame:
    """Restrict to one district and year, write the three tables, and summarise from the written copy."""
    acc = clean_accidents(spark, data_dir, district).where(F.col("year") == year)
    acc = storage.write_and_reload(acc, f"district_{district}_{year}_accidents")
    keys = acc.select("accident_index")
    cas = storage.write_and_reload(
        read_table(spark, data_dir, "casualties").join(keys, "accident_index", "left_semi"),
        f"district_{district}_{year}_casualties")
    veh = storage.write_and_reload(
        read_table(spark, data_dir, "vehicles").join(keys, "accident_index", "left_semi"),
        f"district_{district}_{year}_vehicles")
    cc = cas.groupBy("accident_index").agg(F.count(F.lit(1)).alias("casualty_rows"))
    vc = veh.groupBy("accident_index").agg(F.count(F.lit(1)).alias("vehicle_rows"))
    return (acc.join(cc, "accident_index", "left").join(vc, "accident_index", "left")
            .select("accident_index", "accident_date", "accident_severity",
                    F.coalesce("casualty_rows", F.lit(0)).cast("long").alias("casualty_rows"),
                    F.coalesce("vehicle_rows", F.lit(0)).cast("long").alias("vehicle_rows")))


def accident_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per code of each coded column with the codebook label and the code's share."""
    acc = clean_accidents(spark, data_dir)
    stacked = acc.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("code")) for v in FREQUENCY_VARIABLES
    ])).alias("s")).select("s.*").where(F.col("code").isNotNull())
    counts = stacked.groupBy("variable", "code").agg(F.count(F.lit(1)).alias("accidents"))
    counts = counts.withColumn("share", F.col("accidents") / F.sum("accidents").over(Window.partitionBy("variable")))
    labels = (read_table(spark, data_dir, "codebook")
              .groupBy("variable", "code").agg(F.min(F.trim("label")).alias("label")))
    return counts.join(labels, on=["variable", "code"], how="left").select(
        "variable", "code", "label", "accidents", "share")


def severity_by_year(spark: SparkSession, data_dir: str, district: int = STUDY_DISTRICT,
                     first_year: int = 2015, last_year: int = 2019) -> DataFrame:
    """Accidents of one district per year by severity, every year of the range present."""
    acc = clean_accidents(spark, data_dir, district)
    sev = F.col("accident_severity")
    counts = acc.groupBy("year").agg(
        F.count_if(sev == 1).alias("fatal"), F.count_if(sev == 2).alias("serious"),
        F.count_if(sev == 3).alias("slight"), F.count(F.lit(1)).alias("total"))
    years = spark.range(1).select(F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    return years.join(counts, "year", "left").select(
        F.col("year").cast("int"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                     for c in ("fatal", "serious", "slight", "total")])


def accident_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per (severity, hour), all 72 cells, with the share of the severity's total."""
    acc = clean_accidents(spark, data_dir).where(F.col("hour").isNotNull())
    counts = acc.groupBy("accident_severity", "hour").agg(F.count(F.lit(1)).alias("accidents"))
    grid = spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(3))).alias("accident_severity")) \
        .select("accident_severity", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    out = grid.join(counts, ["accident_severity", "hour"], "left") \
        .withColumn("accidents", F.coalesce("accidents", F.lit(0)).cast("long"))
    total = F.sum("accidents").over(Window.partitionBy("accident_severity"))
    return out.select(F.col("accident_severity").cast("int"), F.col("hour").cast("int"), "accidents",
                      F.coalesce(F.try_divide(F.col("accidents").cast("double"), total), F.lit(0.0)).alias("share"))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, column count and column names of the raw accident, casualty and vehicle tables."""
    parts = [quality.table_shape(spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet"), t)
             for t in ("accidents", "casualties", "vehicles")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw accident column: null, -1, NaN or blank."""
    return quality.null_profile(read_table(spark, data_dir, "accidents"))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident keys used by casualty or vehicle rows that no accident row carries."""
    acc = read_table(spark, data_dir, "accidents")
    return quality.orphan_keys(read_table(spark, data_dir, "casualties"), acc, "accident_index", "casualties") \
        .unionByName(quality.orphan_keys(read_table(spark, data_dir, "vehicles"), acc, "accident_index", "vehicles"))


def filter_agreement(spark: SparkSession, data_dir: str, district: int = STUDY_DISTRICT,
                     highway: str = STUDY_HIGHWAY) -> DataFrame:
    """Do the district code and the highway authority code select the same accidents?"""
    acc = read_table(spark, data_dir, "accidents").dropDuplicates(["accident_index"])
    return quality.filter_agreement(acc, F.col("local_authority_district") == district,
                                    F.col("local_authority_highway") == highway, ("by_district", "by_highway"))


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated keys of each input table."""
    pairs = [("accidents", "accident_index"), ("tweets", "tweet_id"), ("lesion_images", "image_id"),
             ("lesion_labels", "image_id"), ("provinces", "region_code")]
    frames = [quality.key_integrity(read_table(spark, data_dir, t), t, k) for t, k in pairs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _age_values(spark: SparkSession, data_dir: str, with_vehicle_age: bool, with_engine: bool) -> DataFrame:
    cas, veh = read_table(spark, data_dir, "casualties"), read_table(spark, data_dir, "vehicles")
    parts = {"age_of_casualty": (cas, "age_of_casualty"), "age_of_driver": (veh, "age_of_driver")}
    if with_vehicle_age:
        parts["age_of_vehicle"] = (veh, "age_of_vehicle")
    if with_engine:
        parts["engine_capacity_cc"] = (veh, "engine_capacity_cc")
    return summaries.long_values(parts)


def five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles by halves, median and max of ages and engine size."""
    return summaries.five_number_summary(_age_values(spark, data_dir, True, True)).withColumn(
        "n", F.col("n").cast("long"))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated quartiles, whisker ends and outlier counts of ages."""
    return summaries.boxplot_stats(_age_values(spark, data_dir, True, False))


def approx_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Deciles of casualty and driver ages from a mergeable quantile sketch (one pass)."""
    ps = [round(0.1 * i, 1) for i in range(1, 10)]
    vals = _age_values(spark, data_dir, False, False)
    q = vals.groupBy("variable").agg(F.percentile_approx("value", ps, accuracy).alias("qs"))
    return q.select("variable", F.posexplode("qs").alias("i", "value")).select(
        "variable", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double"))


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and expected accidents of severity against speed limit, every cell included."""
    return stats.contingency_table(clean_accidents(spark, data_dir), "accident_severity", "speed_limit")


def chi_square_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test and Cramér's V of severity against each road and condition variable."""
    return stats.chi_square_screen(clean_accidents(spark, data_dir), "accident_severity", CONDITION_VARIABLES)


# Reference SQL (DuckDB dialect) stating what some of the jobs above return; the test-suite
# compares each job with its statement over the same tables.
_CLEAN_ACCIDENTS_SQL = """
WITH parsed AS (
  SELECT *, CAST(try_strptime(accident_date, '%d/%m/%Y') AS DATE) AS d FROM accidents
), dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY accident_index ORDER BY accident_index) AS rn
                 FROM parsed WHERE d IS NOT NULL) WHERE rn = 1
)
SELECT accident_index, d AS accident_date, CAST(year(d) AS INTEGER) AS year,
  CASE WHEN regexp_full_match(accident_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
       THEN CAST(substr(accident_time, 1, 2) AS INTEGER) END AS hour,
  latitude, longitude,
  nullif(accident_severity, -1) AS accident_severity, nullif(number_of_vehicles, -1) AS number_of_vehicles,
  nullif(number_of_casualties, -1) AS number_of_casualties, nullif(day_of_week, -1) AS day_of_week,
  nullif(local_authority_district, -1) AS local_authority_district, local_authority_highway,
  nullif(road_type, -1) AS road_type, nullif(speed_limit, -1) AS speed_limit,
  nullif(junction_detail, -1) AS junction_detail, nullif(light_conditions, -1) AS light_conditions,
  nullif(weather_conditions, -1) AS weather_conditions,
  nullif(road_surface_conditions, -1) AS road_surface_conditions,
  nullif(urban_or_rural_area, -1) AS urban_or_rural_area, report_year, report_year > year(d) AS late
FROM dedup
"""

ACCIDENT_INGEST_SQL = _CLEAN_ACCIDENTS_SQL

CASUALTY_INGEST_SQL = """
SELECT DISTINCT accident_index, vehicle_reference, casualty_reference, casualty_class,
  nullif(sex_of_casualty, -1) AS sex_of_casualty, nullif(age_of_casualty, -1) AS age_of_casualty,
  nullif(age_band_of_casualty, -1) AS age_band_of_casualty, casualty_severity, casualty_type
FROM casualties WHERE accident_index IN (SELECT accident_index FROM accidents)
"""

SEVERITY_BY_CASUALTY_TYPE_SQL = f"""
SELECT casualty_type, count_if(casualty_severity = 1)::BIGINT AS fatal, count_if(casualty_severity = 2)::BIGINT AS serious,
  count_if(casualty_severity = 3)::BIGINT AS slight, count(*) AS total
FROM ({CASUALTY_INGEST_SQL}) WHERE casualty_type <> -1 GROUP BY casualty_type
"""

VEHICLE_INGEST_SQL = """
SELECT DISTINCT accident_index, vehicle_reference, nullif(vehicle_type, -1) AS vehicle_type,
  nullif(sex_of_driver, -1) AS sex_of_driver, nullif(age_of_driver, -1) AS age_of_driver,
  nullif(age_of_vehicle, -1) AS age_of_vehicle, nullif(engine_capacity_cc, -1) AS engine_capacity_cc,
  nullif(first_point_of_impact, -1) AS first_point_of_impact, nullif(journey_purpose, -1) AS journey_purpose
FROM vehicles WHERE accident_index IN (SELECT accident_index FROM accidents)
"""

CASUALTY_PARENT_LOOKUP_SQL = f"""
WITH a AS ({_CLEAN_ACCIDENTS_SQL})
SELECT c.accident_index, c.casualty_reference, c.casualty_severity, nullif(c.age_of_casualty, -1) AS age_of_casualty,
  a.accident_date, a.accident_severity, a.speed_limit, a.local_authority_district
FROM (SELECT DISTINCT * FROM casualties) c JOIN a USING (accident_index)
"""

DISTRICT_EXTRACT_SQL = f"""
WITH a AS ({_CLEAN_ACCIDENTS_SQL})
SELECT a.accident_index, a.accident_date, a.accident_severity,
  (SELECT count(*) FROM casualties c WHERE c.accident_index = a.accident_index) AS casualty_rows,
  (SELECT count(*) FROM vehicles v WHERE v.accident_index = a.accident_index) AS vehicle_rows
FROM a WHERE local_authority_district = 102 AND year = 2019
"""

ACCIDENT_FREQUENCY_TABLE_SQL = f"""
WITH a AS ({_CLEAN_ACCIDENTS_SQL}),
s AS (
  UNPIVOT (SELECT accident_severity, day_of_week, road_type, speed_limit, junction_detail, light_conditions,
                  weather_conditions, road_surface_conditions, urban_or_rural_area FROM a)
  ON COLUMNS(*) INTO NAME variable VALUE code
), c AS (SELECT variable, code, count(*) AS accidents FROM s WHERE code IS NOT NULL GROUP BY ALL),
l AS (SELECT variable, code, min(trim(label)) AS label FROM codebook GROUP BY ALL)
SELECT c.variable, CAST(c.code AS INTEGER) AS code, l.label, c.accidents,
  c.accidents / sum(c.accidents) OVER (PARTITION BY c.variable) AS share
FROM c LEFT JOIN l ON l.variable = c.variable AND l.code = c.code
"""

SEVERITY_BY_YEAR_SQL = f"""
WITH a AS ({_CLEAN_ACCIDENTS_SQL}), y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2015, 2020))
SELECT y.year, count(*) FILTER (WHERE accident_severity = 1) AS fatal,
  count(*) FILTER (WHERE accident_severity = 2) AS serious,
  count(*) FILTER (WHERE accident_severity = 3) AS slight, count(a.accident_index) AS total
FROM y LEFT JOIN a ON a.year = y.year AND a.local_authority_district = 102 GROUP BY y.year
"""

ACCIDENT_HOUR_HISTOGRAM_SQL = f"""
WITH a AS ({_CLEAN_ACCIDENTS_SQL}),
g AS (SELECT CAST(s.range AS INTEGER) AS accident_severity, CAST(h.range AS INTEGER) AS hour
      FROM range(1, 4) s, range(0, 24) h),
c AS (SELECT accident_severity, hour, count(*) AS n FROM a WHERE hour IS NOT NULL GROUP BY ALL)
SELECT g.accident_severity, g.hour, coalesce(c.n, 0) AS accidents,
  coalesce(coalesce(c.n, 0) / nullif(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.accident_severity), 0), 0.0) AS share
FROM g LEFT JOIN c USING (accident_severity, hour)
"""

ORPHAN_KEYS_SQL = """
SELECT 'casualties' AS child_table, accident_index, count(*) AS child_rows FROM casualties
WHERE accident_index NOT IN (SELECT accident_index FROM accidents) GROUP BY accident_index
UNION ALL
SELECT 'vehicles', accident_index, count(*) FROM vehicles
WHERE accident_index NOT IN (SELECT accident_index FROM accidents) GROUP BY accident_index
"""

FILTER_AGREEMENT_SQL = """
WITH a AS (SELECT DISTINCT ON (accident_index) * FROM accidents)
SELECT count(*) FILTER (WHERE local_authority_district = 102) AS by_district,
  count(*) FILTER (WHERE local_authority_highway = 'X07738') AS by_highway,
  count(*) FILTER (WHERE local_authority_district = 102 AND local_authority_highway = 'X07738') AS both,
  (count(*) FILTER (WHERE local_authority_district = 102 AND local_authority_highway = 'X07738')
     = count(*) FILTER (WHERE local_authority_district = 102))
  AND (count(*) FILTER (WHERE local_authority_district = 102 AND local_authority_highway = 'X07738')
     = count(*) FILTER (WHERE local_authority_highway = 'X07738')) AS agree
FROM a
"""

KEY_INTEGRITY_SQL = """
SELECT 'accidents' AS table_name, 'accident_index' AS key_column, count(*) AS n_rows,
  count(*) FILTER (WHERE accident_index IS NULL) AS n_null, count(DISTINCT accident_index) AS n_distinct,
  count(*) FILTER (WHERE accident_index IS NULL) = 0 AND count(DISTINCT accident_index) = count(*) AS is_unique
FROM accidents
UNION ALL SELECT 'tweets', 'tweet_id', count(*), count(*) FILTER (WHERE tweet_id IS NULL), count(DISTINCT tweet_id),
  count(*) FILTER (WHERE tweet_id IS NULL) = 0 AND count(DISTINCT tweet_id) = count(*) FROM tweets
UNION ALL SELECT 'lesion_images', 'image_id', count(*), count(*) FILTER (WHERE image_id IS NULL), count(DISTINCT image_id),
  count(*) FILTER (WHERE image_id IS NULL) = 0 AND count(DISTINCT image_id) = count(*) FROM lesion_images
UNION ALL SELECT 'lesion_labels', 'image_id', count(*), count(*) FILTER (WHERE image_id IS NULL), count(DISTINCT image_id),
  count(*) FILTER (WHERE image_id IS NULL) = 0 AND count(DISTINCT image_id) = count(*) FROM lesion_labels
UNION ALL SELECT 'provinces', 'region_code', count(*), count(*) FILTER (WHERE region_code IS NULL), count(DISTINCT region_code),
  count(*) FILTER (WHERE region_code IS NULL) = 0 AND count(DISTINCT region_code) = count(*) FROM provinces
"""

_AGE_VALUES_SQL = """
SELECT 'age_of_casualty' AS variable, CAST(age_of_casualty AS DOUBLE) AS value FROM casualties
  WHERE age_of_casualty IS NOT NULL AND age_of_casualty <> -1
UNION ALL SELECT 'age_of_driver', age_of_driver FROM vehicles WHERE age_of_driver IS NOT NULL AND age_of_driver <> -1
UNION ALL SELECT 'age_of_vehicle', age_of_vehicle FROM vehicles WHERE age_of_vehicle IS NOT NULL AND age_of_vehicle <> -1
"""

FIVE_NUMBER_SUMMARY_SQL = f"""
WITH v AS ({_AGE_VALUES_SQL} UNION ALL SELECT 'engine_capacity_cc', engine_capacity_cc FROM vehicles
           WHERE engine_capacity_cc IS NOT NULL AND engine_capacity_cc <> -1),
o AS (SELECT variable, value, row_number() OVER (PARTITION BY variable ORDER BY value) - 1 AS i,
             count(*) OVER (PARTITION BY variable) AS n FROM v)
SELECT variable, max(n) AS n, min(value) AS min,
  CASE WHEN max(n) >= 2 THEN avg(value) FILTER (WHERE i IN (floor((floor(n / 2) - 1) / 2), floor(floor(n / 2) / 2))) END AS q1,
  avg(value) FILTER (WHERE i IN (floor((n - 1) / 2), floor(n / 2))) AS median,
  avg(value) FILTER (WHERE i IN (floor(n / 2) + floor((n - floor(n / 2) - 1) / 2), floor(n / 2) + floor((n - floor(n / 2)) / 2))) AS q3,
  max(value) AS max
FROM o GROUP BY variable
"""

BOXPLOT_STATS_SQL = f"""
WITH v AS ({_AGE_VALUES_SQL}),
q AS (SELECT variable, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY variable),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.variable, f.n, f.q1, f.median, f.q3,
  min(v.value) FILTER (WHERE v.value >= lo AND v.value <= hi) AS whisker_low,
  max(v.value) FILTER (WHERE v.value >= lo AND v.value <= hi) AS whisker_high,
  count(*) FILTER (WHERE v.value < lo OR v.value > hi) AS n_outliers
FROM f JOIN v USING (variable) GROUP BY ALL
"""

CONTINGENCY_TABLE_SQL = f"""
WITH a AS (SELECT * FROM ({_CLEAN_ACCIDENTS_SQL}) WHERE accident_severity IS NOT NULL AND speed_limit IS NOT NULL),
r AS (SELECT accident_severity, count(*) AS rt FROM a GROUP BY 1),
c AS (SELECT speed_limit, count(*) AS ct FROM a GROUP BY 1),
o AS (SELECT accident_severity, speed_limit, count(*) AS observed FROM a GROUP BY 1, 2)
SELECT r.accident_severity, c.speed_limit, coalesce(o.observed, 0) AS observed,
  rt * ct / (SELECT count(*) FROM a) AS expected,
  coalesce(o.observed, 0) / (rt * ct / (SELECT count(*) FROM a)) AS ratio
FROM r CROSS JOIN c LEFT JOIN o ON o.accident_severity = r.accident_severity AND o.speed_limit = c.speed_limit
"""

ACCIDENT_YEARLY_LOAD_SQL = """
SELECT report_year, year(try_strptime(accident_date, '%d/%m/%Y'))::INTEGER AS year, count(*)::BIGINT AS rows,
       count(DISTINCT accident_index)::BIGINT AS accidents,
       (count(*) - count(DISTINCT accident_index))::BIGINT AS repeats,
       coalesce(year(try_strptime(accident_date, '%d/%m/%Y')) < report_year, false) AS late
FROM accidents GROUP BY ALL
"""

ACCIDENT_CSV_ROUND_TRIP_SQL = """
SELECT accident_index, longitude, latitude, nullif(police_force, -1) AS police_force,
  nullif(accident_severity, -1) AS accident_severity, nullif(number_of_vehicles, -1) AS number_of_vehicles,
  nullif(number_of_casualties, -1) AS number_of_casualties, nullif(accident_date, '') AS accident_date,
  nullif(day_of_week, -1) AS day_of_week, nullif(accident_time, '') AS accident_time,
  nullif(local_authority_district, -1) AS local_authority_district,
  nullif(nullif(local_authority_highway, '-1'), '') AS local_authority_highway, nullif(road_type, -1) AS road_type,
  nullif(speed_limit, -1) AS speed_limit, nullif(junction_detail, -1) AS junction_detail,
  nullif(light_conditions, -1) AS light_conditions, nullif(weather_conditions, -1) AS weather_conditions,
  nullif(road_surface_conditions, -1) AS road_surface_conditions,
  nullif(urban_or_rural_area, -1) AS urban_or_rural_area, nullif(report_year, -1) AS report_year
FROM accidents
"""

CASUALTY_AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT casualty_severity, nullif(age_of_casualty, -1)::DOUBLE AS x FROM casualties
           WHERE nullif(age_of_casualty, -1) IS NOT NULL),
w AS (SELECT min(x) AS lo, CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / 10 ELSE 1.0 END AS width FROM v),
b AS (SELECT casualty_severity, least(floor((x - lo) / width), 9)::INTEGER AS bin FROM v, w),
grid AS (SELECT casualty_severity, unnest(range(10)) AS bin FROM (SELECT DISTINCT casualty_severity FROM v)),
c AS (SELECT casualty_severity, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT grid.casualty_severity, grid.bin::INTEGER AS bin, lo + grid.bin * width AS lower,
       lo + (grid.bin + 1) * width AS upper, coalesce(n, 0)::BIGINT AS count,
       coalesce(n, 0) / sum(coalesce(n, 0)) OVER (PARTITION BY grid.casualty_severity) AS share
FROM grid LEFT JOIN c USING (casualty_severity, bin), w
"""

ACCIDENT_CODE_LABELS_SQL = f"""
WITH c AS ({_CLEAN_ACCIDENTS_SQL}),
book AS (SELECT variable, code, min(trim(label)) AS label FROM codebook GROUP BY ALL)
SELECT c.accident_index, c.accident_severity, c.day_of_week, c.road_type, c.speed_limit, c.junction_detail, c.light_conditions, c.weather_conditions, c.road_surface_conditions, c.urban_or_rural_area,
  b0.label AS accident_severity_label, b1.label AS day_of_week_label, b2.label AS road_type_label, b3.label AS speed_limit_label, b4.label AS junction_detail_label, b5.label AS light_conditions_label, b6.label AS weather_conditions_label, b7.label AS road_surface_conditions_label, b8.label AS urban_or_rural_area_label
FROM c
LEFT JOIN book b0 ON b0.variable = 'accident_severity' AND b0.code = c.accident_severity
LEFT JOIN book b1 ON b1.variable = 'day_of_week' AND b1.code = c.day_of_week
LEFT JOIN book b2 ON b2.variable = 'road_type' AND b2.code = c.road_type
LEFT JOIN book b3 ON b3.variable = 'speed_limit' AND b3.code = c.speed_limit
LEFT JOIN book b4 ON b4.variable = 'junction_detail' AND b4.code = c.junction_detail
LEFT JOIN book b5 ON b5.variable = 'light_conditions' AND b5.code = c.light_conditions
LEFT JOIN book b6 ON b6.variable = 'weather_conditions' AND b6.code = c.weather_conditions
LEFT JOIN book b7 ON b7.variable = 'road_surface_conditions' AND b7.code = c.road_surface_conditions
LEFT JOIN book b8 ON b8.variable = 'urban_or_rural_area' AND b8.code = c.urban_or_rural_area
"""
