import pytest
from pyspark.sql import functions as F

from tessera.plans import accidents as A
from tests.oracle import assert_matches

ORACLE = {
    "accident_ingest": A.ACCIDENT_INGEST_SQL,
    "casualty_ingest": A.CASUALTY_INGEST_SQL,
    "vehicle_ingest": A.VEHICLE_INGEST_SQL,
    "casualty_parent_lookup": A.CASUALTY_PARENT_LOOKUP_SQL,
    "district_extract": A.DISTRICT_EXTRACT_SQL,
    "accident_frequency_table": A.ACCIDENT_FREQUENCY_TABLE_SQL,
    "severity_by_casualty_type": A.SEVERITY_BY_CASUALTY_TYPE_SQL,
    "severity_by_year": A.SEVERITY_BY_YEAR_SQL,
    "accident_hour_histogram": A.ACCIDENT_HOUR_HISTOGRAM_SQL,
    "orphan_keys": A.ORPHAN_KEYS_SQL,
    "filter_agreement": A.FILTER_AGREEMENT_SQL,
    "key_integrity": A.KEY_INTEGRITY_SQL,
    "five_number_summary": A.FIVE_NUMBER_SUMMARY_SQL,
    "boxplot_stats": A.BOXPLOT_STATS_SQL,
    "contingency_table": A.CONTINGENCY_TABLE_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_sql(spark, sf001, name):
    assert_matches(getattr(A, name)(spark, sf001), sf001, ORACLE[name])


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_matches(getattr(A, name)(spark, odd), odd, ORACLE[name])


def test_chi_square_worked_case(spark):
    # Two rows (10, 20) and (20, 10): chi2 6.6667, p 0.00982, V 0.3333.
    rows = [(1, "a")] * 10 + [(1, "b")] * 20 + [(2, "a")] * 20 + [(2, "b")] * 10
    df = spark.createDataFrame(rows, "sev int, v string")
    from tessera.operators.stats import chi_square_screen
    r = chi_square_screen(df, "sev", ["v"]).collect()[0]
    assert r.n == 60 and r.dof == 1
    assert abs(r.chi2 - 6.6667) < 1e-4 and abs(r.p_value - 0.00982) < 1e-5 and abs(r.cramers_v - 0.3333) < 1e-4


def test_five_number_worked_cases(spark):
    from tessera.operators.summaries import five_number_summary
    rows = [("odd", float(v)) for v in range(1, 6)] + [("even", float(v)) for v in range(1, 7)] + [("one", 7.0)]
    out = {r.variable: r for r in five_number_summary(spark.createDataFrame(rows, "variable string, value double")).collect()}
    assert (out["odd"].q1, out["odd"].median, out["odd"].q3) == (1.5, 3.0, 4.0)
    assert (out["even"].q1, out["even"].median, out["even"].q3) == (2.0, 3.5, 5.0)
    assert out["one"].q1 is None and out["one"].median == 7.0


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = A.approx_age_quantiles(spark, sf001).collect()
    cas = [r[0] for r in spark.read.parquet(f"{sf001}/casualties.parquet")
           .where("age_of_casualty IS NOT NULL AND age_of_casualty <> -1").select("age_of_casualty").collect()]
    cas.sort()
    n = len(cas)
    for r in got:
        if r.variable != "age_of_casualty":
            continue
        lo = sum(1 for v in cas if v < r.value)
        hi = sum(1 for v in cas if v <= r.value)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n


def test_null_profile_counts_sentinels(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (-1, " ", float("nan")), (None, None, None)],
                               "a int, b string, c double")
    from tessera.operators.quality import null_profile
    got = {r.column_name: r.n_missing for r in null_profile(df).collect()}
    assert got == {"a": 2, "b": 2, "c": 2}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_casualty_age_histogram_matches_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_matches(A.casualty_age_histogram(spark, d), d, A.CASUALTY_AGE_HISTOGRAM_SQL)


def test_histogram_closes_the_last_bin_and_fills_empty_bins(spark):
    from tessera.operators.summaries import histogram
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("a", 10.0), ("b", 5.0), ("b", None)], "g string, x double")
    got = {(r.g, r.bin): r["count"] for r in histogram(df, "x", 4, ["g"]).collect()}
    assert got == {("a", 0): 1, ("a", 1): 0, ("a", 2): 0, ("a", 3): 2, ("b", 0): 0, ("b", 1): 0, ("b", 2): 1, ("b", 3): 0}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_accident_code_labels_match_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_matches(A.accident_code_labels(spark, d), d, A.ACCIDENT_CODE_LABELS_SQL)


def test_decode_codes_can_raise_on_unknown_codes(spark):
    from tessera.operators.quality import decode_codes
    # Made-up codebook with a duplicated pair spelled twice and a padded label.
    book = spark.createDataFrame([("road_type", 1, " Roundabout"), ("road_type", 1, "Roundabout "),
                                  ("road_type", 2, "One way")], "variable string, code int, label string")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", None), ("d", 9)], "id string, road_type int")
    got = {r.id: r.road_type_label for r in decode_codes(rows, book, ["road_type"]).collect()}
    assert got == {"a": "Roundabout", "b": "One way", "c": None, "d": None}
    with pytest.raises(ValueError, match="road_type"):
        decode_codes(rows, book, ["road_type"], on_unknown="raise")
