"""Incremental versions of three batch jobs, fed by Structured Streaming.

* :func:`daily_accident_counts` — distinct accidents and fatal ones per (district, day).  Records
  are deduplicated across micro-batches by ``accident_index`` in the streaming state, so a
  repeated record arriving in a later batch is not counted twice.
* :func:`current_case_reports` — the current report per (date, region): a later delivery replaces
  an earlier one.  The state per (date, region) is kept until the event-time watermark passes
  the date by the allowed lateness, then dropped; the weekly view is a roll-up of the table.
* :func:`token_frequencies` — token occurrences and documents per (task, token), tweets
  deduplicated by ``tweet_id``.

Every stream ends in :func:`tessera.streaming.runner.run_to_table`, so results do not depend on
batch boundaries, and a restart from the checkpoint neither loses nor double-counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import quality
from tessera.plans import accidents as A
from tessera.plans import panel as P
from tessera.plans import tweets as TW
from tessera.streaming import runner

DAILY_SCHEMA = T.StructType([
    T.StructField("local_authority_district", T.IntegerType()), T.StructField("accident_date", T.DateType()),
    T.StructField("accidents", T.LongType()), T.StructField("fatal", T.LongType())])
CASES_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()), T.StructField("region_code", T.IntegerType()),
    T.StructField("confirmed_addition", T.LongType()), T.StructField("loaded_at", T.TimestampType())])
TOKENS_SCHEMA = T.StructType([
    T.StructField("task", T.StringType()), T.StructField("token", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("documents", T.LongType())])
# Case reports may arrive this long after their date and still count (30 days, plus a day for the
# time of day of the delivery).
CASE_LATENESS = "31 days"


def daily_accident_counts(raw: DataFrame) -> DataFrame:
    """Streaming aggregation: (district, date) → distinct accidents, fatal accidents."""
    dated = raw.withColumn("__date", A.parsed_date()).where(F.col("__date").isNotNull())
    dated = quality.sentinel_to_null(dated, ["local_authority_district", "accident_severity"])
    once = dated.dropDuplicates(["accident_index"])
    return once.groupBy("local_authority_district", F.col("__date").alias("accident_date")).agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(F.col("accident_severity") == 1).alias("fatal"))


def current_case_reports(raw: DataFrame, lateness: str = CASE_LATENESS) -> DataFrame:
    """Streaming aggregation: current report per (date, region) — the delivery with the latest
    loaded_at, ties to the larger cumulative count, as in the batch upsert."""
    dated = raw.withColumn("report_date", F.expr("try_to_date(report_date, 'yyyy-MM-dd')")).where(
        F.col("report_date").isNotNull()).withColumn("__event", F.col("report_date").cast("timestamp"))
    best = F.max(F.struct(F.col("loaded_at"), F.col("confirmed_cumulative").isNotNull().alias("__has"),
                          F.col("confirmed_cumulative"), F.col("confirmed_addition"))).alias("b")
    cur = dated.withWatermark("__event", lateness).groupBy("__event", "report_date", "region_code").agg(best)
    return cur.select("report_date", "region_code", F.col("b.confirmed_addition").alias("confirmed_addition"),
                      F.col("b.loaded_at").alias("loaded_at"))


def token_frequencies(raw: DataFrame) -> DataFrame:
    """Streaming aggregation: (task, token) → occurrences and tweets containing the token."""
    once = raw.dropDuplicates(["tweet_id"])
    toks = TW.tokenized(once).select("task", "tokens")
    marks = F.concat(
        F.transform("tokens", lambda t: F.struct(t.alias("token"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct("tokens"),
                    lambda t: F.struct(t.alias("token"), F.lit(0).alias("o"), F.lit(1).alias("d"))))
    rows = toks.select("task", F.explode(marks).alias("m")).select("task", "m.token", "m.o", "m.d")
    return rows.groupBy("task", "token").agg(F.sum("o").cast("long").alias("count"),
                                             F.sum("d").cast("long").alias("documents"))


def weekly_from_current(cur: DataFrame) -> DataFrame:
    """ISO-week roll-up of the current reports: days and summed confirmed additions."""
    return cur.groupBy(F.expr("extract(YEAROFWEEK FROM report_date)").cast("int").alias("week_year"),
                       F.weekofyear("report_date").cast("int").alias("week"), "region_code").agg(
        F.count(F.lit(1)).alias("days"), F.sum("confirmed_addition").cast("long").alias("confirmed"))


# Jobs over the study tables: (spark, data_dir) → final table after the whole input is streamed.


def accident_daily_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct and fatal accidents per district and day, maintained from a stream of accident rows."""
    sink, ckpt = runner.job_folders(spark, "accident_daily_stream")
    stream = daily_accident_counts(runner.stream_table(spark, data_dir, "accidents", max_files_per_trigger))
    runner.run_to_table(stream, sink, ckpt)
    return runner.current_rows(spark, sink, ["local_authority_district", "accident_date"], DAILY_SCHEMA)


def weekly_cases_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly confirmed cases per region from a stream of case deliveries, revisions replacing."""
    sink, ckpt = runner.job_folders(spark, "case_reports_stream")
    stream = current_case_reports(runner.stream_table(spark, data_dir, "case_reports", max_files_per_trigger))
    runner.run_to_table(stream, sink, ckpt)
    return weekly_from_current(runner.current_rows(spark, sink, ["report_date", "region_code"], CASES_SCHEMA))


def tweet_token_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Token occurrences and documents per task, maintained from a stream of tweets."""
    sink, ckpt = runner.job_folders(spark, "tweet_token_stream")
    stream = token_frequencies(runner.stream_table(spark, data_dir, "tweets", max_files_per_trigger))
    runner.run_to_table(stream, sink, ckpt)
    return runner.current_rows(spark, sink, ["task", "token"], TOKENS_SCHEMA)


ACCIDENT_DAILY_STREAM_SQL = f"""
WITH c AS ({A.ACCIDENT_INGEST_SQL})
SELECT local_authority_district, accident_date, count(*)::BIGINT AS accidents,
       count_if(accident_severity = 1)::BIGINT AS fatal
FROM c GROUP BY ALL
"""

WEEKLY_CASES_STREAM_SQL = f"""
WITH c AS ({P.CASE_REPORTS_UPSERT_SQL})
SELECT isoyear(report_date)::INTEGER AS week_year, week(report_date)::INTEGER AS week, region_code,
       count(*)::BIGINT AS days, sum(confirmed_addition)::BIGINT AS confirmed
FROM c GROUP BY ALL
"""
