import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import accidents as A
from tessera.plans import tweets as TW
from tessera.sources import loads, storage
from tessera.sources.tables import SCHEMAS, read_table
from tessera.streaming import jobs as J
from tessera.streaming import runner
from tests.oracle import assert_matches


def _landing(spark, parts):
    """Write each DataFrame of ``parts`` as one Parquet file of a fresh landing folder (in order)."""
    landing = tempfile.mkdtemp(prefix="tessera-landing-")
    for i, df in enumerate(parts):
        _add_file(spark, landing, df, i)
    return landing


def _add_file(spark, landing, df, i):
    staging = tempfile.mkdtemp(prefix="tessera-staging-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    (part,) = glob.glob(f"{staging}/out/part-*.parquet")
    shutil.move(part, f"{landing}/file-{i:03d}.parquet")


def _run(spark, stream, keys, schema, folders=None):
    sink, ckpt = folders or runner.job_folders(spark, "test_stream")
    runner.run_to_table(stream, sink, ckpt)
    return runner.current_rows(spark, sink, keys, schema), (sink, ckpt)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_accident_stream_matches_sql(spark, data_root, which):
    d = os.path.join(data_root, which)
    assert_matches(J.accident_daily_stream(spark, d), d, J.ACCIDENT_DAILY_STREAM_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_weekly_cases_stream_matches_sql(spark, data_root, which):
    d = os.path.join(data_root, which)
    assert_matches(J.weekly_cases_stream(spark, d), d, J.WEEKLY_CASES_STREAM_SQL)


def test_accident_stream_ignores_batch_boundaries_and_restarts(spark, sf0001):
    raw = read_table(spark, sf0001, "accidents")
    bucket = F.pmod(F.hash("accident_index"), F.lit(3))
    parts = [raw.where(bucket == i) for i in range(3)] + [raw.where(bucket == 0).limit(40)]  # repeats arrive later
    landing = _landing(spark, parts[:2])
    keys = ["local_authority_district", "accident_date"]

    def stream():
        return J.daily_accident_counts(runner.stream_folder(spark, landing, SCHEMAS["accidents"], 1))

    _, folders = _run(spark, stream(), keys, J.DAILY_SCHEMA)
    for i, df in enumerate(parts[2:], start=2):
        _add_file(spark, landing, df, i)
    got, _ = _run(spark, stream(), keys, J.DAILY_SCHEMA, folders)  # resumes from the checkpoint
    assert_matches(got, sf0001, J.ACCIDENT_DAILY_STREAM_SQL)


def test_case_stream_takes_revisions_in_delivery_order(spark, sf001):
    raw = read_table(spark, sf001, "case_reports")
    cuts = raw.select(F.percentile_approx("loaded_at", [0.25, 0.5, 0.75])).first()[0]
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") <= F.lit(hi))
        parts.append(raw.where(cond))
    landing = _landing(spark, parts)
    stream = J.current_case_reports(runner.stream_folder(spark, landing, SCHEMAS["case_reports"], 1))
    cur, _ = _run(spark, stream, ["report_date", "region_code"], J.CASES_SCHEMA)
    assert_matches(J.weekly_from_current(cur), sf001, J.WEEKLY_CASES_STREAM_SQL)


def test_token_stream_equals_batch_counts(spark, sf001):
    got = {(r.task, r.token): (r["count"], r.documents) for r in J.tweet_token_stream(spark, sf001).collect()}
    toks = TW.tokenized(TW.tweets(spark, sf001).dropDuplicates(["tweet_id"])).select("task", "tweet_id", "tokens")
    want = {}
    for r in toks.collect():
        for t in r.tokens:
            c, d = want.get((r.task, t), (0, 0))
            want[(r.task, t)] = (c + 1, d)
        for t in set(r.tokens):
            c, d = want[(r.task, t)]
            want[(r.task, t)] = (c, d + 1)
    assert got == want


def test_yearly_load_is_idempotent_and_resumes(spark, sf001):
    store = tempfile.mkdtemp(prefix="tessera-store-") + "/accidents"
    files = sorted(r[0] for r in read_table(spark, sf001, "accidents").select("report_year").distinct().collect())
    assert A.load_yearly_files(spark, sf001, store, files[:2]) == files[:2]
    # A stop in the middle of the next file: part of its rows written, no completion marker.
    partial = A.yearly_rows(read_table(spark, sf001, "accidents")).where(F.col("report_year") == files[2]).limit(50)
    partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "year", "report_year").parquet(store)
    assert A.load_yearly_files(spark, sf001, store) == files[2:]
    assert A.load_yearly_files(spark, sf001, store) == []
    assert loads.loaded_files(spark, store, "report_year") == {str(f) for f in files}
    assert_matches(A.yearly_load_report(spark, store), sf001, A.ACCIDENT_YEARLY_LOAD_SQL)


def test_yearly_load_job_matches_sql_on_odd_rows(spark, data_root):
    d = os.path.join(data_root, "odd")
    assert_matches(A.accident_yearly_load(spark, d), d, A.ACCIDENT_YEARLY_LOAD_SQL)


def test_small_files_share_a_micro_batch(spark, tmp_path):
    # Made-up tweets, one per file.
    row = {"task": "hate", "split": "train", "line_no": 1, "text": "a word"}
    rows = [tuple({**row, "tweet_id": i}.get(f.name) for f in SCHEMAS["tweets"]) for i in range(6)]
    spark.createDataFrame(rows, SCHEMAS["tweets"]).repartition(6, "tweet_id").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "tweets.parquet"))
    runs = lambda: {d for d in storage.list_dirs(spark, storage.run_dir(spark)) if d.startswith("tweet_token_stream")}
    before = runs()
    got = {(r.token, r["count"], r.documents) for r in J.tweet_token_stream(spark, str(tmp_path)).collect()}
    (run,) = runs() - before
    assert got == {("a", 6, 6), ("word", 6, 6)}
    assert len([d for d in storage.list_dirs(spark, f"{storage.run_dir(spark)}/{run}/table") if d.startswith("batch_id=")]) == 1
