"""KPI trend views, the governorate user-load series and the baseline forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import forecast as fc
from cellpulse.operators.trends import daily_rollup, daily_series, days_until_full, holdout, kpi_trend, reporting_gaps
from cellpulse.plans.common import HORIZON_DAYS, enriched_readings
from cellpulse.plans.sql import ENRICHED_READINGS_CTE
from cellpulse.sinks.runs import log_runs, run_store
from cellpulse.sinks.workspace import materialize

GOV = ["governorate"]


def user_load_series(readings: DataFrame) -> DataFrame:
    """Daily mean connected users per governorate, gap-filled with NULL: ``(governorate, ds, y)``."""
    return daily_series(readings, GOV, "avg_users")


def daily_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean downlink load and row count per governorate."""
    return kpi_trend(enriched_readings(spark, data_dir), GOV, "prb_load_dl", "day", alias="avg_prb_load_dl")


def weekly_governorate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-based) mean downlink load and row count per governorate."""
    return kpi_trend(enriched_readings(spark, data_dir), GOV, "prb_load_dl", "week", alias="avg_prb_load_dl")


def cell_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and day: rows, mean and max downlink load, mean connected users."""
    df = enriched_readings(spark, data_dir).where(F.col("cell_name").isNotNull() & F.col("day").isNotNull())
    return df.groupBy("cell_name", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("prb_load_dl").alias("avg_prb_load_dl"),
        F.max("prb_load_dl").alias("max_prb_load_dl"),
        F.avg("avg_users").alias("avg_users_mean"),
    )


def network_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic, users and load of the whole network, each governorate, site and
    cell in one table; re-delivered rows count once."""
    levels = ["governorate", "enodeb_name", "cell_name"]
    kpis = ["total_traffic_gb", "avg_users", "prb_load_dl"]
    rows = enriched_readings(spark, data_dir).select("row_id", "day", *levels, *kpis).dropDuplicates(["row_id"])
    return daily_rollup(rows, levels, ["network", "governorate", "site", "cell"]).select(
        "level", "day", *levels, "traffic_gb", "avg_users_mean", "avg_prb_load_dl", "n_rows", "n_cells"
    )


def cell_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that fell silent: each run of days without a report, and whether it lasts."""
    return reporting_gaps(enriched_readings(spark, data_dir), "cell_name")


def governorate_user_load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series every forecast reads: one row per governorate and calendar day."""
    return user_load_series(enriched_readings(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 14 points of each governorate series are 'test', the rest 'train'."""
    return holdout(governorate_user_load_series(spark, data_dir), GOV, HORIZON_DAYS)


def naive_forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the last-value forecast per governorate: the baseline."""
    return fc.naive_holdout_rmse(governorate_user_load_series(spark, data_dir), GOV, HORIZON_DAYS)


def ar1_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(1) slope and intercept of each governorate's series."""
    return fc.fit_ar1(governorate_user_load_series(spark, data_dir), GOV)


def forecast_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-day AR(1) forecast per governorate."""
    return fc.forecast_ar1(governorate_user_load_series(spark, data_dir), GOV, HORIZON_DAYS)


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-day straight-line trend forecast per governorate."""
    return fc.forecast_linear_trend(governorate_user_load_series(spark, data_dir), GOV, HORIZON_DAYS)


def ar1_holdout_evaluation(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit AR(1) on training days, score the 14-day holdout per governorate and
    log one run per governorate (parameters, RMSE, holdout predictions)."""
    series = materialize(governorate_user_load_series(spark, data_dir))
    preds = materialize(fc.ar1_holdout_predictions(series, GOV, HORIZON_DAYS).withColumn("model", F.lit("ar1")))
    scores = fc.rmse_by(preds, GOV).select(*GOV, F.lit("ar1").alias("model"), "rmse", "n")
    log_runs(
        scores,
        store or run_store(spark),
        "forecast_user_load",
        {"model": "ar1", "horizon": str(HORIZON_DAYS), "holdout_days": str(HORIZON_DAYS)},
        ["rmse", "n"],
        predictions=preds.select(*GOV, "model", "ds", "step", "y", "yhat", "status"),
    )
    return scores


_WITH = "WITH " + ENRICHED_READINGS_CTE
DAILY_KPI_TREND_SQL = _WITH + """
SELECT governorate, day, avg(prb_load_dl) AS avg_prb_load_dl, count(*) AS n_rows
FROM enriched WHERE governorate IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""
WEEKLY_GOVERNORATE_TREND_SQL = _WITH + """
SELECT governorate, CAST(date_trunc('week', day) AS DATE) AS week_start,
       avg(prb_load_dl) AS avg_prb_load_dl, count(*) AS n_rows
FROM enriched WHERE governorate IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""
CELL_DAILY_TREND_SQL = _WITH + """
SELECT cell_name, day, count(*) AS n_rows, avg(prb_load_dl) AS avg_prb_load_dl,
       max(prb_load_dl) AS max_prb_load_dl, avg(avg_users) AS avg_users_mean
FROM enriched WHERE cell_name IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""
NETWORK_DAILY_ROLLUP_SQL = _WITH + """
SELECT CASE GROUPING(governorate, enodeb_name, cell_name)
            WHEN 7 THEN 'network' WHEN 3 THEN 'governorate' WHEN 1 THEN 'site' ELSE 'cell' END AS level,
       day, governorate, enodeb_name, cell_name, sum(total_traffic_gb) AS traffic_gb,
       avg(avg_users) AS avg_users_mean, avg(prb_load_dl) AS avg_prb_load_dl,
       count(*) AS n_rows, count(DISTINCT cell_name) AS n_cells
FROM (SELECT DISTINCT ON (row_id) * FROM enriched) WHERE day IS NOT NULL
GROUP BY day, ROLLUP (governorate, enodeb_name, cell_name)
"""
CELL_REPORTING_GAPS_SQL = _WITH + """
, days AS (SELECT DISTINCT cell_name, day FROM enriched WHERE cell_name IS NOT NULL AND day IS NOT NULL),
newest AS (SELECT max(day) AS newest FROM days),
silent AS (
  SELECT f.cell_name, CAST(g.day AS DATE) AS day
  FROM (SELECT cell_name, min(day) AS first FROM days GROUP BY 1) f, newest,
       LATERAL (SELECT unnest(generate_series(f.first, newest, INTERVAL 1 DAY)) AS day) g
  ANTI JOIN days d ON d.cell_name = f.cell_name AND d.day = CAST(g.day AS DATE)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY cell_name ORDER BY day) AS INTEGER) AS run FROM silent)
SELECT cell_name, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS n_days,
       max(day) = (SELECT newest FROM newest) AS is_open
FROM runs GROUP BY cell_name, run
"""
_SERIES = _WITH + """
, daily AS (
  SELECT governorate, day AS ds, avg(avg_users) AS y FROM enriched
  WHERE governorate IS NOT NULL AND day IS NOT NULL AND avg_users IS NOT NULL GROUP BY 1, 2),
span AS (SELECT governorate, min(ds) AS f, max(ds) AS l FROM daily GROUP BY 1),
series AS (
  SELECT s.governorate, CAST(g.ds AS DATE) AS ds, d.y
  FROM span s, LATERAL (SELECT unnest(generate_series(s.f, s.l, INTERVAL 1 DAY)) AS ds) g
  LEFT JOIN daily d ON d.governorate = s.governorate AND d.ds = CAST(g.ds AS DATE)),
split AS (
  SELECT governorate, ds, y,
         CASE WHEN row_number() OVER (PARTITION BY governorate ORDER BY ds DESC) <= 14 THEN 'test' ELSE 'train' END AS split
  FROM series WHERE y IS NOT NULL)
"""
GOVERNORATE_USER_LOAD_SERIES_SQL = _SERIES + "SELECT governorate, ds, y FROM series"
HOLDOUT_SPLIT_SQL = _SERIES + "SELECT governorate, ds, y, split FROM split"
NAIVE_FORECAST_RMSE_SQL = _SERIES + """
, last_train AS (SELECT governorate, arg_max(y, ds) AS yhat FROM split WHERE split = 'train' GROUP BY 1)
SELECT s.governorate, 'last_value' AS model, sqrt(avg(power(s.y - t.yhat, 2))) AS rmse, count(*) AS n
FROM split s JOIN last_train t USING (governorate) WHERE s.split = 'test' GROUP BY 1
"""
AR1_FIT_SQL = _SERIES + """
, pairs AS (
  SELECT governorate, lag(y) OVER (PARTITION BY governorate ORDER BY ds) AS x, y FROM series)
SELECT governorate,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
                 AND var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
            THEN regr_slope(y, x) END AS phi,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
                 AND var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
            THEN regr_intercept(y, x) END AS intercept,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pairs
FROM pairs GROUP BY 1
"""
_FIT_PAIRS = """
, pairs AS (SELECT governorate, lag(y) OVER (PARTITION BY governorate ORDER BY ds) AS x, y FROM series),
fit AS (
  SELECT governorate,
         CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
                   AND var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
              THEN regr_slope(y, x) END AS phi,
         regr_intercept(y, x) AS c0
  FROM pairs GROUP BY 1),
last AS (SELECT governorate, max(ds) AS t, arg_max(y, ds) AS y0 FROM series WHERE y IS NOT NULL GROUP BY 1),
path AS (
  SELECT l.governorate, 0 AS step, l.t, l.y0 AS v, f.phi, f.c0 FROM last l JOIN fit f USING (governorate)
  UNION ALL
  SELECT governorate, step + 1, t, CASE WHEN phi IS NULL THEN v ELSE c0 + phi * v END, phi, c0
  FROM path WHERE step < 14)
"""
FORECAST_AR1_SQL = _SERIES.replace("WITH ", "WITH RECURSIVE ", 1) + _FIT_PAIRS + """
SELECT governorate, 'ar1' AS model, CAST(t + step * INTERVAL 1 DAY AS DATE) AS ds, CAST(step AS INTEGER) AS step,
       v AS yhat, CASE WHEN phi IS NULL THEN 'fallback' ELSE 'ok' END AS status
FROM path WHERE step >= 1
"""
LINEAR_TREND_FORECAST_SQL = _SERIES + """
, first AS (SELECT governorate, min(ds) AS f FROM series GROUP BY 1),
pts AS (SELECT s.governorate, CAST(datediff('day', f.f, s.ds) AS DOUBLE) AS t, s.y
        FROM series s JOIN first f USING (governorate) WHERE s.y IS NOT NULL),
fit AS (
  SELECT governorate, CASE WHEN count(*) >= 2 AND var_pop(t) > 0 THEN regr_slope(y, t) END AS b,
         regr_intercept(y, t) AS a FROM pts GROUP BY 1),
last AS (SELECT governorate, max(ds) AS t, arg_max(y, ds) AS y0 FROM series WHERE y IS NOT NULL GROUP BY 1),
steps AS (SELECT unnest(range(1, 15)) AS step)
SELECT l.governorate, 'linear_trend' AS model, CAST(l.t + s.step * INTERVAL 1 DAY AS DATE) AS ds,
       CAST(s.step AS INTEGER) AS step,
       CASE WHEN f.b IS NULL THEN l.y0
            ELSE f.a + f.b * datediff('day', fi.f, CAST(l.t + s.step * INTERVAL 1 DAY AS DATE)) END AS yhat,
       CASE WHEN f.b IS NULL THEN 'fallback' ELSE 'ok' END AS status
FROM last l JOIN fit f USING (governorate) JOIN first fi USING (governorate), steps s
"""
AR1_HOLDOUT_EVALUATION_SQL = _SERIES.replace("WITH ", "WITH RECURSIVE ", 1) + """
, full_split AS (
  SELECT s.governorate, s.ds, s.y, p.split FROM series s LEFT JOIN split p USING (governorate, ds)),
lagged AS (
  SELECT governorate, ds, y, split,
         lag(y) OVER (PARTITION BY governorate ORDER BY ds) AS x,
         lag(split) OVER (PARTITION BY governorate ORDER BY ds) AS xs
  FROM full_split),
fit AS (
  SELECT governorate,
         CASE WHEN count(*) FILTER (WHERE split = 'train' AND xs = 'train') >= 2
                   AND var_pop(x) FILTER (WHERE split = 'train' AND xs = 'train') > 0
              THEN regr_slope(y, x) FILTER (WHERE split = 'train' AND xs = 'train') END AS phi,
         regr_intercept(y, x) FILTER (WHERE split = 'train' AND xs = 'train') AS c0
  FROM lagged GROUP BY 1),
lt AS (SELECT governorate, max(ds) AS t, arg_max(y, ds) AS yt FROM split WHERE split = 'train' GROUP BY 1),
test AS (
  SELECT s.governorate, s.y, datediff('day', lt.t, s.ds) AS k
  FROM split s JOIN lt USING (governorate) WHERE s.split = 'test'),
path AS (
  SELECT lt.governorate, 0 AS k, lt.yt AS v, f.phi, f.c0,
         (SELECT max(k) FROM test WHERE test.governorate = lt.governorate) AS kmax
  FROM lt JOIN fit f USING (governorate)
  UNION ALL
  SELECT governorate, k + 1, CASE WHEN phi IS NULL THEN v ELSE c0 + phi * v END, phi, c0, kmax
  FROM path WHERE k < kmax)
SELECT t.governorate, 'ar1' AS model, sqrt(avg(power(t.y - p.v, 2))) AS rmse, count(*) AS n
FROM test t JOIN path p USING (governorate, k) GROUP BY 1
"""


def cell_capacity_runout(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each cell runs full: its growth in downlink load over 30 days, apart from the
    weekly pattern, and the first day expected at 100%."""
    loads = enriched_readings(spark, data_dir).where("cell_name IS NOT NULL AND day IS NOT NULL AND prb_load_dl BETWEEN 0 AND 100")
    # Read for the newest day and for the fits, and small: one row per cell and day.
    daily = materialize(loads.groupBy("cell_name", "day").agg(F.avg("prb_load_dl").alias("y")), "daily_loads")
    fits = days_until_full(daily, "cell_name")
    return fits.select("cell_name", "n_days", (30 * F.col("slope")).alias("growth_30d"), "full_on")


CELL_CAPACITY_RUNOUT_SQL = (
    "WITH "
    + ENRICHED_READINGS_CTE
    + """,
daily AS (
  SELECT cell_name, day, isodow(day) AS wd, day - DATE '2024-01-01' AS t, avg(prb_load_dl) AS y
  FROM enriched WHERE cell_name IS NOT NULL AND day IS NOT NULL AND prb_load_dl BETWEEN 0 AND 100
  GROUP BY cell_name, day),
means AS (SELECT cell_name, wd, avg(t) AS mt, avg(y) AS my FROM daily GROUP BY cell_name, wd),
fit AS (
  SELECT cell_name, count(*) AS n_days,
         CASE WHEN count(DISTINCT wd) = 7 AND count(*) > 7
              THEN sum((t - mt) * (y - my)) / sum((t - mt) * (t - mt)) END AS b
  FROM daily JOIN means USING (cell_name, wd) GROUP BY cell_name),
ahead AS (
  SELECT CAST((SELECT max(day) FROM daily) + CAST(k AS INTEGER) AS DATE) AS day FROM range(1, 366) r(k)),
reached AS (
  SELECT cell_name, min(a.day) AS full_on
  FROM fit JOIN means USING (cell_name) JOIN ahead a ON isodow(a.day) = wd
  WHERE my + b * ((a.day - DATE '2024-01-01') - mt) >= 99.999
  GROUP BY cell_name)
SELECT cell_name, n_days, 30 * b AS growth_30d, full_on FROM fit LEFT JOIN reached USING (cell_name)
"""
)
