"""Regional panel study: case-report upserts, the daily weather-and-cases panel, roll-ups,
correlation screens and regressions.

The panel has one row per (date, region) of the study country.  Case reports arrive as repeated
deliveries; the current figure for a (date, region) is the latest delivery, ties going to the
larger cumulative count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import normal_quantile
from tessera.operators import quality, regression, stats, summaries
from tessera.operators.ranking import ordered_running
from tessera.sources import storage
from tessera.sources.tables import read_table

FIGURES = ["confirmed_addition", "confirmed_cumulative", "hospitalized_addition", "hospitalized_cumulative",
           "deceased_addition", "deceased_cumulative"]
ADDITIONS = ["confirmed_addition", "hospitalized_addition", "deceased_addition"]
CUMULATIVES = ["confirmed_cumulative", "hospitalized_cumulative", "deceased_cumulative"]
WEATHER = ["relative_humidity_surface", "solar_radiation", "surface_pressure", "temperature_above_ground",
           "total_precipitation", "uv_index", "wind_speed"]
SCREEN_VARIABLES = ["relative_humidity_surface", "solar_radiation", "surface_pressure", "temperature_c",
                    "total_precipitation", "uv_index", "wind_speed"]
OLS_PREDICTORS = ["temperature_c", "uv_index", "relative_humidity_surface", "wind_speed"]
PANEL_COLUMNS = ["obs_date", "region_code", "region_name", "population", *ADDITIONS, "cases_per_100k",
                 "relative_humidity_surface", "solar_radiation", "surface_pressure", "temperature_c",
                 "total_precipitation", "uv_index", "wind_speed"]
STUDY_COUNTRY = "ZR"
SNAPSHOT_DATE = "2020-03-14"


def upsert_reports(reports: DataFrame) -> DataFrame:
    """Reduce deliveries to the current row per (report_date, region_code).

    The reduction is a max over a struct ordered by (loaded_at, confirmed_cumulative present,
    confirmed_cumulative, the other figures), plus a count: associative and commutative, so the
    result does not depend on delivery order and partial aggregation runs map-side.
    """
    dated = reports.withColumn("report_date", F.expr("try_to_date(report_date, 'yyyy-MM-dd')")) \
        .where(F.col("report_date").isNotNull())
    best = F.max(F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("confirmed_cumulative").isNotNull().alias("__has_cc"),
        *[F.col(c).alias(c) for c in FIGURES[1:2] + FIGURES[:1] + FIGURES[2:]],
    )).alias("b")
    cur = dated.groupBy("report_date", "region_code").agg(best, F.count(F.lit(1)).alias("version_count"))
    return cur.select("report_date", "region_code", *[F.col(f"b.{c}").alias(c) for c in FIGURES],
                      F.col("b.loaded_at").alias("loaded_at"), "version_count")


def case_reports_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current case figures per day and region, written as the current table."""
    return storage.write_and_reload(upsert_reports(read_table(spark, data_dir, "case_reports")),
                                    "case_reports_current")


def study_weather(spark: SparkSession, data_dir: str, country: str = STUDY_COUNTRY) -> DataFrame:
    """Weather rows of the study country, one per (date, region), NaN read as NULL."""
    w = read_table(spark, data_dir, "weather_daily")
    w = w.where(F.split_part(F.col("region_code"), F.lit("-"), F.lit(1)) == country)
    w = quality.nan_to_null(w, WEATHER).dropDuplicates(["obs_date", "region_code"])
    return w.withColumn("obs_date", F.expr("try_to_date(obs_date, 'yyyy-MM-dd')"))


def _panel_stages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    weather = study_weather(spark, data_dir)
    prov = read_table(spark, data_dir, "provinces").select(
        "region_code", "region_name", "population", "case_region_code")
    cases = upsert_reports(read_table(spark, data_dir, "case_reports")).select(
        F.col("report_date").alias("obs_date"), F.col("region_code").alias("case_region_code"), *ADDITIONS)
    with_prov = weather.join(prov, on="region_code", how="inner")
    joined = with_prov.join(cases, on=["obs_date", "case_region_code"], how="inner")
    ok = F.col("hospitalized_addition").isNotNull()
    for c in ADDITIONS:
        ok = ok & F.col(c).isNotNull() & (F.col(c) >= 0)
    panel = joined.where(ok).select(
        "obs_date", "region_code", "region_name", "population", *ADDITIONS,
        (F.col("confirmed_addition") / F.col("population") * 100000).alias("cases_per_100k"),
        "relative_humidity_surface", (F.col("solar_radiation") / 24).alias("solar_radiation"),
        "surface_pressure", (F.col("temperature_above_ground") - 273).alias("temperature_c"),
        "total_precipitation", (F.col("uv_index") / 24).alias("uv_index"), "wind_speed")
    return {"weather": weather, "cases": cases, "weather_provinces": with_prov, "joined": joined, "panel": panel}


def panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel rows, not written (used by jobs that aggregate it once)."""
    return _panel_stages(spark, data_dir)["panel"]


def panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily panel of weather and cases with population and rate, written as a checkpoint."""
    return storage.write_and_reload(panel_frame(spark, data_dir), "panel").select(*PANEL_COLUMNS)


def panel_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after each join of the panel build (a reconciliation report)."""
    stages = _panel_stages(spark, data_dir)
    parts = [stages[k].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(i).alias("step"), F.lit(k).alias("stage"), "rows")
             for i, k in enumerate(["weather", "cases", "weather_provinces", "joined", "panel"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and first/last missing date of each case figure."""
    cur = upsert_reports(read_table(spark, data_dir, "case_reports"))
    aggs = []
    for c in FIGURES:
        miss = F.col(c).isNull()
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count_if(miss).alias("n_missing"),
                             F.min(F.when(miss, F.col("report_date"))).alias("first_missing_date"),
                             F.max(F.when(miss, F.col("report_date"))).alias("last_missing_date")).alias(c))
    wide = cur.agg(*aggs)
    return wide.select(F.explode(F.array(*FIGURES)).alias("s")).select("s.*")


def negative_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative daily additions: count, sum, net total and their share of the net total."""
    cur = upsert_reports(read_table(spark, data_dir, "case_reports"))
    aggs = []
    for c in ADDITIONS:
        neg = F.col(c) < 0
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count_if(neg).alias("n_negative"),
            F.coalesce(F.sum(F.when(neg, F.col(c))), F.lit(0)).cast("long").alias("negative_sum"),
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("net_total")).alias(c))
    out = cur.agg(*aggs).select(F.explode(F.array(*ADDITIONS)).alias("s")).select("s.*")
    return out.withColumn("negative_pct", F.when(F.col("net_total") != 0,
                                                 F.abs(F.col("negative_sum")) / F.col("net_total") * 100))


def snapshot_on_date(spark: SparkSession, data_dir: str, date: str = SNAPSHOT_DATE) -> DataFrame:
    """Cumulative figures of every region on one date."""
    cur = upsert_reports(read_table(spark, data_dir, "case_reports"))
    return cur.where(F.col("report_date") == F.to_date(F.lit(date))).select("region_code", *CUMULATIVES)


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per (year, month, region), total and per head, with mean weather."""
    p = panel_frame(spark, data_dir)
    return p.groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "region_code").agg(
        F.count(F.lit(1)).alias("days"), F.sum("confirmed_addition").cast("long").alias("confirmed"),
        (F.sum("confirmed_addition") / F.first("population")).alias("cases_per_capita"),
        F.avg("temperature_c").alias("mean_temperature_c"), F.avg("uv_index").alias("mean_uv_index")
    ).select("year", "month", "region_code", "days", "confirmed", "cases_per_capita",
             "mean_temperature_c", "mean_uv_index")


def iso_week_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases and mean weather per ISO week-year, week and region."""
    p = panel_frame(spark, data_dir)
    return p.groupBy(F.expr("extract(YEAROFWEEK FROM obs_date)").cast("int").alias("week_year"),
                     F.weekofyear("obs_date").alias("week"), "region_code").agg(
        F.count(F.lit(1)).alias("days"), F.sum("confirmed_addition").cast("long").alias("confirmed"),
        F.avg("confirmed_addition").alias("mean_confirmed"), F.avg("temperature_c").alias("mean_temperature_c"))


def mean_sd_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample SD across regions of daily confirmed cases, per date."""
    p = panel_frame(spark, data_dir)
    out = p.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("regions"), F.avg("confirmed_addition").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("confirmed_addition")).alias("sd"))
    return out.withColumns({"lower": F.col("mean") - F.col("sd"), "upper": F.col("mean") + F.col("sd")})


def _region_rates(p: DataFrame) -> DataFrame:
    return p.groupBy("region_code").agg(
        F.first("region_name").alias("region_name"), F.first("population").alias("population"),
        F.sum("confirmed_addition").cast("long").alias("confirmed")
    ).withColumn("per_100k", F.col("confirmed") / F.col("population") * 100000)


def case_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel days ordered from most to fewest confirmed cases (ties by date and region), with each
    day's position, the running total and the running share of all cases: how concentrated the
    epidemic is in its worst day-region pairs.  The global order is numbered in range buckets,
    never in one task."""
    p = panel_frame(spark, data_dir).select("obs_date", "region_code", "confirmed_addition")
    total = p.agg(F.sum("confirmed_addition")).first()[0] or 0
    order = [F.col("confirmed_addition").desc(), F.col("obs_date").asc(), F.col("region_code").asc()]
    ranked = ordered_running(p, order, position="position", sums={"running_total": F.col("confirmed_addition")})
    return ranked.select("obs_date", "region_code", "confirmed_addition", F.col("position").cast("long"),
                         F.col("running_total").cast("long"),
                         (F.col("running_total") / F.lit(float(total)) if total else F.lit(None).cast("double"))
                         .alias("running_share"))


def region_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by confirmed cases per 100,000 people over the whole period."""
    rates = _region_rates(panel_frame(spark, data_dir))
    # One row per region: the ranking window runs over a region-sized table, not the panel.
    return rates.withColumn("rank", F.rank().over(Window.orderBy(F.col("per_100k").desc())).cast("int")) \
        .select("region_code", "region_name", "population", "confirmed", "per_100k", "rank")


def choropleth_classes(spark: SparkSession, data_dir: str, classes: int = 6) -> DataFrame:
    """Each region in one of ``classes`` equal-width classes of cases per head."""
    rates = _region_rates(panel_frame(spark, data_dir))
    bounds = rates.agg(F.min("per_100k").alias("lo"), F.max("per_100k").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / classes
    cls = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(classes), 1 + F.floor((F.col("per_100k") - F.col("lo")) / w))).cast("int")
    out = _attach_scalar(rates, bounds).withColumn("class", cls)
    return out.select("region_code", "per_100k", "class",
                      (F.col("lo") + (F.col("class") - 1) * w).alias("lower_bound"),
                      (F.col("lo") + F.col("class") * w).alias("upper_bound"))


def _attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the values of a one-row aggregate to every row as literals, fetched once (a join on
    a constant key would send every row to one partition)."""
    row = one_row.first()
    return df.withColumns({f.name: F.lit(row[f.name]).cast(f.dataType) for f in one_row.schema.fields})


DESCRIBE_COLUMNS = ["confirmed_addition", "hospitalized_addition", "deceased_addition", "temperature_c",
                    "uv_index", "relative_humidity_surface", "wind_speed"]


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample SD, quartiles and extremes of the case and weather columns."""
    p = panel_frame(spark, data_dir)
    long = p.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in DESCRIBE_COLUMNS
    ])).alias("s")).select("s.*")
    return summaries.describe(long, ["column_name"]).withColumn("count", F.col("count").cast("long"))


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """min, mean, median and max of daily confirmed cases per region."""
    p = panel_frame(spark, data_dir).select("region_code", F.col("confirmed_addition").cast("double").alias("value"))
    med = summaries.order_statistics(p, "value", {"median": summaries.median_spec}, ["region_code"])
    base = p.groupBy("region_code").agg(F.min("value").alias("min"), F.avg("value").alias("mean"),
                                        F.max("value").alias("max"))
    return base.join(med.drop("n"), "region_code", "left").select("region_code", "min", "mean", "median", "max")


def pearson_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of daily confirmed cases with each weather variable, p-value, Bonferroni flag."""
    return stats.correlation_screen(panel_frame(spark, data_dir), "confirmed_addition", SCREEN_VARIABLES)


def spearman_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rho of daily confirmed cases with each weather variable, p-value, Bonferroni flag."""
    return stats.spearman_screen(panel_frame(spark, data_dir), "confirmed_addition", SCREEN_VARIABLES)


def log_or_zero(c: Column) -> Column:
    """ln v, and 0 where v is 0."""
    return F.when(c == 0, F.lit(0.0)).otherwise(F.log(c.cast("double")))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of standardized log daily cases."""
    v = panel_frame(spark, data_dir).select(log_or_zero(F.col("confirmed_addition")).alias("v"),
                                            "obs_date", "region_code")
    m = v.agg(F.avg("v").alias("mu"), F.stddev_samp("v").alias("sd"), F.count(F.lit(1)).alias("n"))
    z = _attach_scalar(v, m).withColumn("z", (F.col("v") - F.col("mu")) / F.col("sd"))
    ranked = ordered_running(z, [F.col("z"), F.col("obs_date"), F.col("region_code")])
    return ranked.select(F.col("position").cast("long"),
                         normal_quantile(F.col("position") / (F.col("n") + 1)).alias("theoretical"),
                         F.col("z").alias("sample"))


def ols_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of log daily cases on weather: coefficients, errors, tests and fit measures."""
    p = panel_frame(spark, data_dir)
    table, _ = stats.ols(p, log_or_zero(F.col("confirmed_addition")),
                         {c: F.col(c) for c in OLS_PREDICTORS}, names=["intercept", *OLS_PREDICTORS])
    return table.drop("aliased")


def ols_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of log daily cases on region dummies, weather and population; aliased terms flagged.

    The first region (sorted) is the reference level.  Population is constant within a region, so
    it is aliased with the dummies; the pseudo-inverse still fits and reports it.
    """
    predictors = {c: F.col(c) for c in [*OLS_PREDICTORS, "population"]}
    table, _ = stats.ols_by_group(panel_frame(spark, data_dir), log_or_zero(F.col("confirmed_addition")), predictors, "region_code", "region")
    return table


def regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well weather, regions, and both explain log daily cases, over the same panel rows.

    Region effects are absorbed, so a region more costs no column more.
    """
    measures = [*SCREEN_VARIABLES, "population"]
    rows = panel_frame(spark, data_dir).withColumn("response", log_or_zero(F.col("confirmed_addition"))).dropna(subset=["response", *SCREEN_VARIABLES])
    rows = storage.write_and_reload(rows.select("region_code", "obs_date", "response", *[F.col(c).cast("double") for c in measures]), "regression-rows")
    out = []
    for model, predictors, group in (("weather", measures, None), ("regions", [], "region_code"), ("full", measures, "region_code")):
        fitted, terms = regression.residuals(rows, "response", predictors, group, "residual")
        out.append((model, *regression.fit_summary(fitted, "response", "residual", terms, "region_code", "obs_date").values()))
    scores = ["r2", "adj_r2", "log_likelihood", "aic", "bic", "skew", "kurtosis", "jarque_bera", "durbin_watson"]
    return spark.createDataFrame(out, "model string, n bigint, terms int, " + ", ".join(f"{c} double" for c in scores))


def case_total_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a region's running total is not the previous day's total plus the day's addition."""
    current = upsert_reports(read_table(spark, data_dir, "case_reports"))
    figure = F.explode(F.array(*[F.struct(F.lit(a.removesuffix("_addition")).alias("figure"), F.col(a).alias("addition"), F.col(c).alias("reported"))
                                 for a, c in zip(ADDITIONS, CUMULATIVES)]))
    each = current.select("report_date", "region_code", figure.alias("f")).select("report_date", "region_code", "f.*")
    days = Window.partitionBy("region_code", "figure").orderBy("report_date")
    total = F.when(F.lag("report_date").over(days) == F.date_sub("report_date", 1), F.lag("reported").over(days))
    each = each.withColumn("expected", total + F.col("addition"))
    return each.select("report_date", "region_code", "figure", "expected", "reported", (F.col("reported") - F.col("expected")).alias("gap")).where("gap <> 0")


def seven_day_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per 100,000 people in the seven days up to each day of a region, and the change from a week earlier.

    Windows run over calendar days, so a day without a report doesn't widen them.
    """
    cases = upsert_reports(read_table(spark, data_dir, "case_reports")).select(
        "report_date", F.col("region_code").alias("case_region_code"), "confirmed_addition")
    regions = read_table(spark, data_dir, "provinces").select("case_region_code", "region_code", "region_name", "population")
    days = Window.partitionBy("region_code").orderBy(F.unix_date("report_date"))
    week = days.rangeBetween(-6, 0)
    recent = cases.join(regions, "case_region_code").withColumns({
        "cases_7d": F.coalesce(F.sum("confirmed_addition").over(week), F.lit(0)),
        "days": F.count("confirmed_addition").over(week).cast("int")})
    rated = recent.withColumn("incidence", F.try_divide(F.col("cases_7d").cast("double"), F.col("population")) * 100000)
    change = F.col("incidence") - F.first("incidence").over(days.rangeBetween(-7, -7))
    return rated.select("report_date", "region_code", "region_name", "cases_7d", "days", "incidence", change.alias("change"))


def regional_factors(panel: DataFrame, regions: DataFrame, attributes: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Correlation of the regions' cases per head with their wealth and urbanity, one row per factor.

    ``regions`` holds ``region_code`` and ``population``; ``attributes`` one row per region and
    attribute (``region_code``, ``attribute``, ``value``).  The table of regions with their cases
    per head and attributes is written first.  Null and NaN are missing.  ``passes`` compares the
    p-value with ``alpha`` shared among the factors.
    """
    cases = panel.groupBy("region_code").agg(F.sum("confirmed_addition").alias("cases"))
    value = F.when(~F.isnan("value"), F.col("value"))
    wide = attributes.groupBy("region_code").agg(*[
        F.max(F.when(F.col("attribute") == a, value)).alias(a) for a in ("gdp_per_capita", "rural_pct", "very_urban_pct")])
    table = storage.write_and_reload(
        cases.join(regions.select("region_code", "population"), "region_code").join(wide, "region_code", "left").select(
            "region_code", F.try_divide(F.col("cases").cast("double"), F.col("population")).alias("cases_per_capita"),
            "gdp_per_capita", (100 - F.col("rural_pct")).alias("non_rural_pct"), "very_urban_pct"), "region-factors")
    factors = ["gdp_per_capita", "non_rural_pct", "very_urban_pct"]
    screened = stats.correlation_screen(table, "cases_per_capita", factors, alpha).drop("passes")
    every = panel.sparkSession.createDataFrame([(f,) for f in factors], "variable string")
    return every.join(screened, "variable", "left").select(
        "variable", F.coalesce("n", F.lit(0)).alias("n"), "r", "p_value", (F.col("p_value") < alpha / len(factors)).alias("passes"))


def reject_outliers(spark: SparkSession, data_dir: str, m: float = 2.0) -> DataFrame:
    """Panel rows whose confirmed cases lie within m population SDs of the mean."""
    p = panel_frame(spark, data_dir).select("obs_date", "region_code", "confirmed_addition")
    s = p.agg(F.avg("confirmed_addition").alias("mu"), F.stddev_pop("confirmed_addition").alias("sd"))
    out = _attach_scalar(p, s)
    return out.where(F.abs(F.col("confirmed_addition") - F.col("mu")) < m * F.col("sd")).select(
        "obs_date", "region_code", "confirmed_addition")


# Reference SQL (DuckDB dialect) for the jobs above; the test-suite compares each job with it.
CASE_REPORTS_UPSERT_SQL = """
SELECT d AS report_date, region_code, confirmed_addition, confirmed_cumulative, hospitalized_addition,
  hospitalized_cumulative, deceased_addition, deceased_cumulative, loaded_at, version_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY d, region_code ORDER BY loaded_at DESC,
      confirmed_cumulative DESC NULLS LAST, confirmed_addition DESC NULLS LAST,
      hospitalized_addition DESC NULLS LAST, hospitalized_cumulative DESC NULLS LAST,
      deceased_addition DESC NULLS LAST, deceased_cumulative DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY d, region_code) AS version_count
  FROM (SELECT *, CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) AS d FROM case_reports)
  WHERE d IS NOT NULL)
WHERE rn = 1
"""

CASE_TOTAL_GAPS_SQL = f"""
WITH cur AS ({CASE_REPORTS_UPSERT_SQL}),
f AS (SELECT report_date, region_code, 'confirmed' AS figure, confirmed_addition AS a, confirmed_cumulative AS c FROM cur
      UNION ALL SELECT report_date, region_code, 'hospitalized', hospitalized_addition, hospitalized_cumulative FROM cur
      UNION ALL SELECT report_date, region_code, 'deceased', deceased_addition, deceased_cumulative FROM cur)
SELECT x.report_date, x.region_code, x.figure, y.c + x.a AS expected, x.c AS reported, x.c - y.c - x.a AS gap
FROM f x JOIN f y ON x.region_code = y.region_code AND x.figure = y.figure AND y.report_date = x.report_date - 1
WHERE x.c - y.c - x.a <> 0
"""

SEVEN_DAY_INCIDENCE_SQL = f"""
WITH d AS (SELECT c.report_date, p.region_code, p.region_name, p.population, c.confirmed_addition AS a
  FROM ({CASE_REPORTS_UPSERT_SQL}) c JOIN provinces p ON c.region_code = p.case_region_code),
w AS (SELECT x.report_date, x.region_code, x.region_name, CAST(coalesce(sum(y.a), 0) AS BIGINT) AS cases_7d,
    CAST(count(y.a) AS INTEGER) AS days, coalesce(sum(y.a), 0) / nullif(x.population, 0) * 100000 AS incidence
  FROM d x JOIN d y ON x.region_code = y.region_code AND y.report_date BETWEEN x.report_date - 6 AND x.report_date
  GROUP BY x.report_date, x.region_code, x.region_name, x.population)
SELECT w.*, w.incidence - b.incidence AS change
FROM w LEFT JOIN w b ON b.region_code = w.region_code AND b.report_date = w.report_date - 7
"""

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
PANEL_BUILD_SQL = f"""
WITH w AS (
  SELECT DISTINCT ON (obs_date, region_code) CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) AS obs_date, region_code,
    {', '.join(_NAN.format(c=c) for c in WEATHER)}
  FROM weather_daily WHERE split_part(region_code, '-', 1) = 'ZR'
), cur AS ({CASE_REPORTS_UPSERT_SQL})
SELECT w.obs_date, w.region_code, p.region_name, p.population, c.confirmed_addition, c.hospitalized_addition,
  c.deceased_addition, c.confirmed_addition / p.population * 100000 AS cases_per_100k, w.relative_humidity_surface,
  w.solar_radiation / 24 AS solar_radiation, w.surface_pressure, w.temperature_above_ground - 273 AS temperature_c,
  w.total_precipitation, w.uv_index / 24 AS uv_index, w.wind_speed
FROM w JOIN provinces p ON p.region_code = w.region_code
JOIN cur c ON c.region_code = p.case_region_code AND c.report_date = w.obs_date
WHERE c.hospitalized_addition IS NOT NULL AND c.confirmed_addition >= 0 AND c.hospitalized_addition >= 0
  AND c.deceased_addition >= 0
"""

NULL_SPAN_SQL = f"""
WITH cur AS ({CASE_REPORTS_UPSERT_SQL})
{' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
    f"min(report_date) FILTER (WHERE {c} IS NULL) AS first_missing_date, "
    f"max(report_date) FILTER (WHERE {c} IS NULL) AS last_missing_date FROM cur" for c in FIGURES)}
"""

NEGATIVE_AUDIT_SQL = f"""
WITH cur AS ({CASE_REPORTS_UPSERT_SQL})
{' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0) AS n_negative, "
    f"CAST(coalesce(sum({c}) FILTER (WHERE {c} < 0), 0) AS BIGINT) AS negative_sum, "
    f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS net_total, "
    f"CASE WHEN coalesce(sum({c}), 0) <> 0 THEN abs(coalesce(sum({c}) FILTER (WHERE {c} < 0), 0)) / sum({c}) * 100 END "
    f"AS negative_pct FROM cur" for c in ADDITIONS)}
"""

SNAPSHOT_ON_DATE_SQL = f"""
WITH cur AS ({CASE_REPORTS_UPSERT_SQL})
SELECT region_code, confirmed_cumulative, hospitalized_cumulative, deceased_cumulative
FROM cur WHERE report_date = DATE '{SNAPSHOT_DATE}'
"""

MONTHLY_ROLLUP_SQL = f"""
WITH p AS ({PANEL_BUILD_SQL})
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, region_code,
  count(*) AS days, CAST(sum(confirmed_addition) AS BIGINT) AS confirmed,
  sum(confirmed_addition) / any_value(population) AS cases_per_capita,
  avg(temperature_c) AS mean_temperature_c, avg(uv_index) AS mean_uv_index
FROM p GROUP BY ALL
"""

ISO_WEEK_ROLLUP_SQL = f"""
WITH p AS ({PANEL_BUILD_SQL})
SELECT CAST(isoyear(obs_date) AS INTEGER) AS week_year, CAST(week(obs_date) AS INTEGER) AS week, region_code,
  count(*) AS days, CAST(sum(confirmed_addition) AS BIGINT) AS confirmed, avg(confirmed_addition) AS mean_confirmed,
  avg(temperature_c) AS mean_temperature_c
FROM p GROUP BY ALL
"""

MEAN_SD_BAND_SQL = f"""
WITH p AS ({PANEL_BUILD_SQL}),
g AS (SELECT obs_date, count(*) AS regions, avg(confirmed_addition) AS mean,
             CASE WHEN count(*) >= 2 THEN stddev_samp(confirmed_addition) END AS sd FROM p GROUP BY obs_date)
SELECT obs_date, regions, mean, sd, mean - sd AS lower, mean + sd AS upper FROM g
"""

_RATES_SQL = f"""
SELECT region_code, any_value(region_name) AS region_name, any_value(population) AS population,
  CAST(sum(confirmed_addition) AS BIGINT) AS confirmed,
  sum(confirmed_addition) / any_value(population) * 100000 AS per_100k
FROM ({PANEL_BUILD_SQL}) GROUP BY region_code
"""

REGION_RATE_RANKING_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY per_100k DESC) AS INTEGER) AS rank FROM ({_RATES_SQL})
"""

CHOROPLETH_CLASSES_SQL = f"""
WITH r AS ({_RATES_SQL}), b AS (SELECT min(per_100k) AS lo, max(per_100k) AS hi FROM r),
c AS (SELECT r.region_code, r.per_100k, lo, hi, (hi - lo) / 6 AS w,
        CAST(CASE WHEN hi = lo THEN 1 ELSE least(6, 1 + floor((per_100k - lo) / ((hi - lo) / 6))) END AS INTEGER) AS class
      FROM r, b)
SELECT region_code, per_100k, class, lo + (class - 1) * w AS lower_bound, lo + class * w AS upper_bound FROM c
"""

DESCRIBE_COLUMNS_SQL = f"""
WITH p AS ({PANEL_BUILD_SQL}),
l AS (UNPIVOT (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in DESCRIBE_COLUMNS)} FROM p)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, count(value) AS count, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM l GROUP BY column_name
"""

GROUP_STATS_SQL = f"""
SELECT region_code, CAST(min(confirmed_addition) AS DOUBLE) AS min, avg(confirmed_addition) AS mean,
  CAST(median(confirmed_addition) AS DOUBLE) AS median, CAST(max(confirmed_addition) AS DOUBLE) AS max
FROM ({PANEL_BUILD_SQL}) GROUP BY region_code
"""

REJECT_OUTLIERS_SQL = f"""
WITH p AS ({PANEL_BUILD_SQL}), s AS (SELECT avg(confirmed_addition) AS mu, stddev_pop(confirmed_addition) AS sd FROM p)
SELECT obs_date, region_code, confirmed_addition FROM p, s WHERE abs(confirmed_addition - mu) < 2 * sd
"""

CASE_CONCENTRATION_SQL = f"""
WITH p AS ({PANEL_BUILD_SQL})
SELECT obs_date, region_code, confirmed_addition,
       row_number() OVER w::BIGINT AS position,
       (sum(confirmed_addition) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_total,
       sum(confirmed_addition) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(confirmed_addition) OVER () AS running_share
FROM p
WINDOW w AS (ORDER BY confirmed_addition DESC, obs_date, region_code)
"""
