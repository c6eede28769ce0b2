import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import stats
from tessera.plans import panel as P
from tests.oracle import assert_matches

ORACLE = {
    "case_reports_upsert": P.CASE_REPORTS_UPSERT_SQL,
    "panel_build": P.PANEL_BUILD_SQL,
    "null_span": P.NULL_SPAN_SQL,
    "negative_audit": P.NEGATIVE_AUDIT_SQL,
    "snapshot_on_date": P.SNAPSHOT_ON_DATE_SQL,
    "monthly_rollup": P.MONTHLY_ROLLUP_SQL,
    "iso_week_rollup": P.ISO_WEEK_ROLLUP_SQL,
    "mean_sd_band": P.MEAN_SD_BAND_SQL,
    "region_rate_ranking": P.REGION_RATE_RANKING_SQL,
    "choropleth_classes": P.CHOROPLETH_CLASSES_SQL,
    "describe_columns": P.DESCRIBE_COLUMNS_SQL,
    "group_stats": P.GROUP_STATS_SQL,
    "case_total_gaps": P.CASE_TOTAL_GAPS_SQL,
    "reject_outliers": P.REJECT_OUTLIERS_SQL,
    "seven_day_incidence": P.SEVEN_DAY_INCIDENCE_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_sql(spark, sf001, name):
    assert_matches(getattr(P, name)(spark, sf001), sf001, ORACLE[name])


@pytest.mark.parametrize("name", ["case_reports_upsert", "case_total_gaps", "panel_build", "iso_week_rollup", "describe_columns",
                                  "seven_day_incidence"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_matches(getattr(P, name)(spark, odd), odd, ORACLE[name])


def _panel_np(spark, sf001):
    return P.panel_frame(spark, sf001).toPandas()


def test_pearson_and_spearman_agree_with_numpy(spark, sf001):
    pdf = _panel_np(spark, sf001)
    got_p = {r.variable: r for r in P.pearson_screen(spark, sf001).collect()}
    got_s = {r.variable: r for r in P.spearman_screen(spark, sf001).collect()}
    for v in P.SCREEN_VARIABLES:
        sub = pdf[["confirmed_addition", v]].dropna()
        x, y = sub[v].to_numpy(float), sub["confirmed_addition"].to_numpy(float)
        assert got_p[v].n == len(sub)
        assert math.isclose(got_p[v].r, np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
        rx, ry = sub[v].rank().to_numpy(), sub["confirmed_addition"].rank().to_numpy()
        assert math.isclose(got_s[v].rho, np.corrcoef(rx, ry)[0, 1], rel_tol=1e-9)
        assert 0 <= got_p[v].p_value <= 1


def test_t_p_values_match_published_table():
    from tessera.functions.distributions import chi2_sf, t_two_sided
    # Two-sided 5% critical value of t with 10 df is 2.228; chi-square 3.841 with 1 df.
    assert abs(t_two_sided(2.228, 10) - 0.05) < 1e-3
    assert abs(chi2_sf(3.841, 1) - 0.05) < 1e-3


def test_ols_agrees_with_numpy_least_squares(spark, sf001):
    pdf = _panel_np(spark, sf001)
    sub = pdf[["confirmed_addition", *P.OLS_PREDICTORS]].dropna()
    y = np.where(sub.confirmed_addition == 0, 0.0, np.log(sub.confirmed_addition.astype(float).clip(lower=1e-300)))
    X = np.column_stack([np.ones(len(sub)), sub[P.OLS_PREDICTORS].to_numpy(float)])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    got = {r.term: r for r in P.ols_regression(spark, sf001).collect()}
    for i, term in enumerate(["intercept", *P.OLS_PREDICTORS]):
        assert math.isclose(got[term].coef, beta[i], rel_tol=1e-6, abs_tol=1e-9)
    resid = y - X @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(got["intercept"].r2, r2, rel_tol=1e-6)


def test_fixed_effects_flags_population_as_aliased(spark, sf001):
    got = {r.term: r for r in P.ols_fixed_effects(spark, sf001).collect()}
    assert got["population"].aliased
    assert not got["temperature_c"].aliased


@pytest.mark.parametrize("first_is_empty", [False, True])
def test_group_effects_match_indicator_columns(spark, first_is_empty):
    rng = np.random.default_rng(3)
    rows = [(f"g{g}", float(g * g + 5), a, None if first_is_empty and g == 0 or i == 7 else b, 2 * a + g, float(rng.normal() + g + a))
            for g in range(5) for i in range(12) for a, b in [rng.normal(size=2).tolist()]]
    df = spark.createDataFrame(rows, "g string, size double, a double, b double, double_a double, y double")
    predictors = {c: F.col(c) for c in ("a", "b", "double_a", "size")}
    indicators = {f"g[g{g}]": (F.col("g") == f"g{g}").cast("double") for g in range(1, 5)}
    expected, measures = stats.ols(df, F.col("y"), indicators | predictors, names=["intercept", *indicators, *predictors])
    got, own = stats.ols_by_group(df, F.col("y"), predictors, "g", "g")
    for a, b in zip(got.collect(), expected.collect(), strict=True):
        assert (a.term, a.n, a.aliased) == (b.term, b.n, b.aliased)
        assert np.allclose(a[1:10], b[1:10], rtol=1e-6, atol=1e-9, equal_nan=True), (a, b)
    assert own["rank"] == measures["rank"]


def test_fixed_effects_take_many_regions(spark):
    rows = spark.range(6000).select((F.col("id") % 2000).alias("g"), F.sin("id").alias("a"), F.cos(F.col("id") * 3).alias("y"))
    table, measures = stats.ols_by_group(rows, F.col("y"), {"a": F.col("a")}, "g", "g")
    assert table.count() == 2001 and measures["rank"] == 2001


def test_qq_points_are_sorted_and_complete(spark, sf001):
    rows = P.qq_points(spark, sf001).orderBy("position").collect()
    n = P.panel_frame(spark, sf001).count()
    assert [r.position for r in rows] == list(range(1, n + 1))
    assert all(a.sample <= b.sample for a, b in zip(rows, rows[1:]))
    assert abs(rows[n // 2].theoretical) < 0.01


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_case_concentration_matches_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    assert_matches(P.case_concentration(spark, d), d, P.CASE_CONCENTRATION_SQL)


def test_regression_summary_matches_indicator_columns(spark, sf001):
    frame = _panel_np(spark, sf001).dropna(subset=P.SCREEN_VARIABLES).sort_values(["region_code", "obs_date"])
    cases = frame["confirmed_addition"].astype(float)
    y = np.log(cases.where(cases != 0, 1)).to_numpy()
    weather = frame[[*P.SCREEN_VARIABLES, "population"]].astype(float)
    weather = ((weather - weather.mean()) / weather.std()).to_numpy()
    regions = (frame["region_code"].to_numpy()[:, None] == np.unique(frame["region_code"])).astype(float)
    one = np.ones((len(y), 1))
    for model, x in (("weather", np.hstack([one, weather])), ("regions", regions), ("full", np.hstack([regions, weather]))):
        got = {r.model: r for r in P.regression_summary(spark, sf001).collect()}[model]
        weights, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-9)
        e, n = y - x @ weights, len(y)
        s, m = (e ** 2).sum(), lambda k: (e ** k).mean()
        r2, ll = 1 - s / ((y - y.mean()) ** 2).sum(), -n / 2 * (np.log(2 * np.pi * s / n) + 1)
        skew, kurtosis = m(3) / m(2) ** 1.5, m(4) / m(2) ** 2
        want = (n, rank, r2, 1 - (1 - r2) * (n - 1) / (n - rank), ll, 2 * rank - 2 * ll, rank * np.log(n) - 2 * ll, skew, kurtosis,
                n / 6 * (skew ** 2 + (kurtosis - 3) ** 2 / 4), (np.diff(e) ** 2).sum() / s)
        assert np.allclose(got[1:], want, rtol=1e-6)


def test_regional_factors(spark):
    wealth, rural = [1.0, 2.0, 4.0, 8.0, float("nan")], [50.0, 20.0, None, 10.0, 5.0]
    codes = [f"R{k}" for k in range(5)]
    cases = [10, 30, 20, 50, 70]
    panel = spark.createDataFrame([(c, n - 3) for c, n in zip(codes, cases)] + [(c, 3) for c in codes], "region_code string, confirmed_addition long")
    regions = spark.createDataFrame([(c, 100 * (k + 1)) for k, c in enumerate([*codes, "unused"])], "region_code string, population long")
    attributes = spark.createDataFrame(
        [(c, "gdp_per_capita", x) for c, x in zip(codes, wealth)] + [(c, "rural_pct", x) for c, x in zip(codes, rural)]
        + [(c, "very_urban_pct", 7.0) for c in codes], "region_code string, attribute string, value double")
    got = {r.variable: r for r in P.regional_factors(panel, regions, attributes).collect()}
    rate = [n / (100 * (k + 1)) for k, n in enumerate(cases)]
    r = np.corrcoef(rate[:4], wealth[:4])[0, 1]
    assert got["gdp_per_capita"].n == 4 and got["gdp_per_capita"].r == pytest.approx(r)
    assert got["gdp_per_capita"].p_value == pytest.approx(1 - abs(r))  # with two degrees of freedom
    assert got["gdp_per_capita"].passes is False
    keep = [0, 1, 3, 4]
    assert got["non_rural_pct"].r == pytest.approx(np.corrcoef([rate[k] for k in keep], [100 - rural[k] for k in keep])[0, 1])
    assert tuple(got["very_urban_pct"])[1:] == (5, None, None, None)
    none = P.regional_factors(panel, regions, attributes.where("false")).collect()
    assert sorted((r.variable, r.n, r.r, r.passes) for r in none) == [
        (v, 0, None, None) for v in ("gdp_per_capita", "non_rural_pct", "very_urban_pct")]
