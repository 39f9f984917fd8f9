"""Forecast daily visit counts per department for the coming weeks."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.money import sum_or_zero
from wardlake.plans import cleaned
from wardlake.plans.cleaned import filter_completed
from wardlake.scratch import materialize, snapshot

log = logging.getLogger(__name__)

FORECAST_START_DATE = date(2025, 12, 4)
# Both lookback windows span whole weeks, so every weekday is equally represented.
YEAR_DAYS, RECENT_DAYS = 364, 56
# Smoothing strength: a ratio based on this many visits has the same weight as its prior.
PRIOR_VISITS = 200
WEEKDAYS = range(7)


def _sum_visits_in_period(start: date, days: int, weekday: int | None = None) -> Column:
    """Sum visits over `days` days from `start`, optionally restricted to one weekday."""
    condition = F.col("event_date").between(start, start + timedelta(days - 1))
    if weekday is not None:
        condition &= F.weekday("event_date") == weekday
    return sum_or_zero(F.when(condition, F.col("visits")))


def _sum_visits_by_weekday(start: date) -> Column:
    """Aggregate visits in the year before `start` into an array of totals per weekday."""
    year_ago = start - timedelta(YEAR_DAYS)
    return F.array(
        *[_sum_visits_in_period(year_ago, YEAR_DAYS, weekday) for weekday in WEEKDAYS]
    )


def _forecast_visits(history_df: DataFrame, start: date, days: int) -> DataFrame:
    """Scale each department's weekday baseline by the network-wide level and seasonality.

    Both factors are pooled across departments, since a single department is too noisy. The level
    compares recent weeks with the past year; seasonality is the change from the recent window to
    the forecast window one year earlier.
    """
    year_ago = start - timedelta(YEAR_DAYS)
    lookback = timedelta(RECENT_DAYS)
    weekday_totals, recent_total, prev_recent, prev_horizon = history_df.agg(
        _sum_visits_by_weekday(start),
        _sum_visits_in_period(start - lookback, RECENT_DAYS),
        _sum_visits_in_period(year_ago - lookback, RECENT_DAYS),
        _sum_visits_in_period(year_ago, days) * RECENT_DAYS / days,
    ).first()
    network_total = max(sum(weekday_totals), 1)
    seasonality = (
        (prev_horizon + PRIOR_VISITS) / (prev_recent + PRIOR_VISITS)
        if prev_recent
        else 1.0
    )
    week_to_year_ratio = seasonality * recent_total / network_total * 7 / RECENT_DAYS

    weekday = F.weekday("event_date")
    department_total = F.col("past_year")
    network_share = F.get(
        F.lit([visits / network_total for visits in weekday_totals]), weekday
    )
    smoothed_visits = F.get("by_weekday", weekday) + PRIOR_VISITS * network_share
    weekday_share = smoothed_visits / (department_total + PRIOR_VISITS)
    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))
    return (
        history_df.groupBy("department")
        .agg(
            _sum_visits_by_weekday(start).alias("by_weekday"),
            _sum_visits_in_period(year_ago, YEAR_DAYS).alias("past_year"),
        )
        .withColumn("event_date", F.explode(horizon))
        .withColumn("expected", department_total * week_to_year_ratio * weekday_share)
    )


def forecast_demand(
    visits: DataFrame, start: date = FORECAST_START_DATE, days: int = 28
) -> DataFrame:
    """Forecast completed visits per department for `days` days from `start`, using earlier data.

    The point forecast is the Poisson median, which minimizes expected absolute error.
    """
    daily_df = materialize(
        filter_completed(visits, "department", "event_date")
        .groupBy("department", "event_date")
        .agg(F.count("*").alias("visits"))
    )
    expected = F.col("expected")
    median = F.floor(expected + 1 / 3 - F.try_divide(F.lit(0.02), expected))
    actual = F.col("actual_visits")
    backtest = snapshot(
        _forecast_visits(daily_df.filter(F.col("event_date") < start), start, days)
        .join(daily_df, ["department", "event_date"], "left")
        .select(
            "department",
            "event_date",
            F.zeroifnull("visits").alias("actual_visits"),
            F.greatest(median, F.lit(0)).cast("double").alias("forecast"),
            (F.col("past_year") / YEAR_DAYS).alias("flat_guess"),
        ),
        model=sum_or_zero(F.abs(F.col("forecast") - actual)),
        flat=sum_or_zero(F.abs(F.col("flat_guess") - actual)),
    )
    log.info(
        "Forecast is off by %(model).0f visits, a flat guess by %(flat).0f",
        backtest.metrics,
    )
    return backtest.rows.drop("flat_guess")


def department_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily visits per department for the 28 days starting on `FORECAST_START_DATE`."""
    return forecast_demand(cleaned.visits(spark, data_dir))
