"""A top-down forecast of daily departing bookings.

Most airports have too few daily bookings to estimate their own weekly or yearly seasonality. Network-wide
demand is therefore forecast first and then allocated to airports by share. The more bookings an airport
has, the more closely its share follows its own recent level and seasonality.

Training uses the full history, with older years down-weighted.
"""

import datetime as dt
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    when,
)

from legwork.scaling.scratch import materialize

# Time windows are whole weeks, so every weekday is weighted equally.
DAYS_PER_WEEK = 7
DAYS_PER_YEAR = 365.2425
MAX_FORECAST_WEEKS = 26

# Days are offsets from the first forecast day, so historical days are negative. The recent window
# determines the current level and the weekday pattern.
RECENT_DAY_OFFSETS = range(-8 * DAYS_PER_WEEK, 0)

# History is aligned into years ending at this offset, so each covers the recent window and the longest horizon.
END_OF_YEAR = 35 * DAYS_PER_WEEK

# Booking pseudo-counts that shrink seasonal factors and airport shares towards no change.
SEASON_PRIOR = 100.0
SHARE_PRIOR = 30.0


def _three_week_window(day: int) -> range:
    """Return the three-week window centred on ``day``."""
    return range(day - 10, day + 11)


def _with_weighted_bookings(history: DataFrame) -> DataFrame:
    """Add ``season_day``, each day's position within its year, and three weighted booking measures.

    ``overall`` weights bookings by age. ``recent`` counts only those in the recent window. ``seasonal`` holds
    the weighted bookings of earlier years, provided the airport was already active at the start of that year's
    recent window, so that an airport opening is not mistaken for seasonality.
    """
    years_back = floor((END_OF_YEAR - col("day")) / DAYS_PER_YEAR)
    shift = DAYS_PER_WEEK * F.round(years_back * DAYS_PER_YEAR / DAYS_PER_WEEK).cast(
        "int"
    )
    weighted_bookings = col("bookings") / greatest(years_back, lit(1)) ** 2
    has_full_season = (
        F.min("day").over(Window.partitionBy("orig_ap_cd")) + shift
        < RECENT_DAY_OFFSETS.start + DAYS_PER_WEEK
    )
    return history.withColumns(
        {
            "season_day": col("day") + shift,
            "overall": weighted_bookings,
            "recent": when(
                col("day") >= RECENT_DAY_OFFSETS.start, col("bookings")
            ).otherwise(0),
            "seasonal": when(
                (years_back > 0) & has_full_season, weighted_bookings
            ).otherwise(0),
        }
    )


@dataclass(frozen=True)
class _Network:
    """Network-wide totals of the weighted history by season day, bounded to one year of entries."""

    first_day: int
    overall: float
    recent: Counter
    seasonal: Counter

    @classmethod
    def of(cls, history: DataFrame) -> "_Network":
        agg_exprs = (
            F.sum(measure).alias(measure)
            for measure in ("overall", "recent", "seasonal")
        )
        daily_totals = (
            history.groupBy("season_day")
            .agg(F.min("day").alias("first_day"), *agg_exprs)
            .collect()
        )
        return cls(
            min((row.first_day for row in daily_totals), default=-1),
            sum(row.overall for row in daily_totals),
            Counter({row.season_day: row.recent for row in daily_totals}),
            Counter({row.season_day: row.seasonal for row in daily_totals}),
        )

    def in_season(self, day_range: range) -> float:
        return sum(self.seasonal[day] for day in day_range)

    def forecast(self, day: int) -> float:
        """Return the weekday's recent mean, scaled by a seasonal factor from the same period in earlier years."""
        same_weekday_offsets = range(
            max(
                RECENT_DAY_OFFSETS.start,
                self.first_day // DAYS_PER_WEEK * DAYS_PER_WEEK,
            )
            + day % DAYS_PER_WEEK,
            0,
            DAYS_PER_WEEK,
        )
        level = sum(self.recent[offset] for offset in same_weekday_offsets) / len(
            same_weekday_offsets
        )
        baseline = (
            self.in_season(RECENT_DAY_OFFSETS)
            / len(RECENT_DAY_OFFSETS)
            * len(_three_week_window(day))
        )
        return (
            level
            * (self.in_season(_three_week_window(day)) + SEASON_PRIOR)
            / (baseline + SEASON_PRIOR)
        )


def _expected_airport_shares(network: _Network, horizon_days: int) -> Column:
    """Aggregate an airport's weighted history into its expected share of network demand on each forecast day."""

    def sum_seasonal(day_range: range) -> Column:
        return expr(
            f"sum(if(season_day >= {day_range.start} AND season_day < {day_range.stop}, seasonal, 0))"
        )

    def smoothed_ratio(observed: Column, expected: Column, prior: float) -> Column:
        return (observed + prior) / (expected + prior)

    overall_share = F.sum("overall") / (network.overall or 1)
    current_share = overall_share * smoothed_ratio(
        F.sum("recent"), overall_share * network.recent.total(), SHARE_PRIOR
    )
    baseline_share = sum_seasonal(RECENT_DAY_OFFSETS) / (
        network.in_season(RECENT_DAY_OFFSETS) or 1
    )
    seasonal_factors = (
        smoothed_ratio(
            sum_seasonal(_three_week_window(day)),
            baseline_share * network.in_season(_three_week_window(day)),
            SEASON_PRIOR,
        )
        for day in range(horizon_days)
    )
    return array(*(current_share * factor for factor in seasonal_factors))


def forecast_departures(
    departures: DataFrame, first_day: dt.date, weeks: int = 4
) -> DataFrame:
    """Return the ``forecast``, ``actual`` and ``baseline`` demand per airport and day, starting at ``first_day``.

    ``departures`` holds the ``bookings`` per ``orig_ap_cd`` and ``flight_date``. Only days before ``first_day``
    are used for training, and the seasonal naive baseline repeats the last training week.
    """
    if not 1 <= weeks <= MAX_FORECAST_WEEKS:
        raise ValueError(
            f"the forecast must cover between 1 and {MAX_FORECAST_WEEKS} weeks, not {weeks}"
        )
    day = col("day")
    offset = datediff("flight_date", lit(first_day)).alias("day")
    daily_bookings = materialize(departures.select("orig_ap_cd", offset, "bookings"))

    history = _with_weighted_bookings(daily_bookings.where(day < 0))
    network = _Network.of(history)
    network_forecast = [
        network.forecast(forecast_day) for forecast_day in range(weeks * DAYS_PER_WEEK)
    ]

    shares = history.groupBy("orig_ap_cd").agg(
        _expected_airport_shares(network, len(network_forecast)).alias("shares")
    )
    actuals = daily_bookings.where(day.between(0, len(network_forecast) - 1)).toDF(
        "orig_ap_cd", "day", "actual"
    )
    last_week = daily_bookings.where(day.between(-DAYS_PER_WEEK, -1)).toDF(
        "orig_ap_cd", "baseline_day", "baseline"
    )
    return (
        shares.select("*", posexplode(lit(network_forecast)).alias("day", "network"))
        .withColumn("baseline_day", day % DAYS_PER_WEEK - DAYS_PER_WEEK)
        .join(actuals, ["orig_ap_cd", "day"], "left")
        .join(last_week, ["orig_ap_cd", "baseline_day"], "left")
        .fillna(0)
        .select(
            "orig_ap_cd",
            date_add(lit(first_day), day).alias("flight_date"),
            "actual",
            "baseline",
            expr("shares[day] * network").alias("forecast"),
        )
    )
