"""Daily traffic forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickledger.operators.calendar import date_array, collect_date_range
from clickledger.operators.totals import union_and_sum, session_counts
from clickledger.scratch import materialize

HORIZON_DAYS = 14

# Trend and weekday seasonality use all training days, with weights decaying at this half-life.
HALF_LIFE_WEEKS = 4


def channel_forecast(
    sessions: DataFrame, held_out_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each channel's sessions for ``HORIZON_DAYS``, holding out the last ``held_out_days``.

    The forecast is a weekly linear trend multiplied by a weekday seasonal factor. The output also
    includes the actual count and a seasonal naive baseline that repeats the last training week.
    With ``held_out_days=0``, the forecast starts after the last stored day and ``actual_sessions``
    is null.
    """
    daily = materialize(
        session_counts(sessions, "channel", F.col("session_date").alias("report_date"))
    )
    stored_dates = collect_date_range(daily, "report_date")
    last_date = stored_dates[-1] if stored_dates else date.today()
    forecast_start = last_date + timedelta(1 - held_out_days)
    days = [forecast_start + timedelta(offset) for offset in range(HORIZON_DAYS)]
    days += [day for day in stored_dates if day < forecast_start]

    is_training = F.col("report_date") < forecast_start
    channels = (
        daily.filter(is_training).select("channel", F.lit(1).alias("used")).distinct()
    )
    date_spine = channels.withColumn("report_date", F.explode(date_array(days)))
    series = union_and_sum([date_spine, daily], ["channel", "report_date"]).filter(
        "used = 1"
    )
    series = series.withColumns(
        {
            "week": F.floor(F.datediff("report_date", F.lit(forecast_start)) / 7),
            "weekday": F.weekday("report_date"),
            "seen": F.when(is_training, F.col("sessions")),
        }
    )
    return (
        _with_forecasts(series.repartition("channel"))
        .filter(~is_training)
        .select(
            "channel",
            "report_date",
            F.when(F.col("report_date") <= last_date, F.col("sessions")).alias(
                "actual_sessions"
            ),
            "naive_sessions",
            "forecast_sessions",
        )
    )


def _with_forecasts(series: DataFrame) -> DataFrame:
    """Add naive and model forecasts for each channel, using only the training counts in ``seen``."""
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", "weekday")
    # Replace outliers (spikes or outages) with the median for the same weekday in nearby weeks.
    median = F.percentile("seen", 0.5).over(
        weekday_window.orderBy("week").rowsBetween(-2, 2)
    )
    tolerance = 3 * F.sqrt(median + 1) + median / 20
    cleaned_count = F.when(F.abs(F.col("seen") - median) > tolerance, median).otherwise(
        F.col("seen")
    )
    count, week = F.col("steady"), F.col("week")
    weight = F.when(count.isNotNull(), F.pow(2, week / HALF_LIFE_WEEKS))

    def weighted_mean(values: Column, window: WindowSpec = channel_window) -> Column:
        return F.try_divide(
            F.sum(weight * values).over(window), F.sum(weight).over(window)
        )

    variance = weighted_mean(week * week) - weighted_mean(week) ** 2
    slope = F.when(
        variance > 1e-9,
        (weighted_mean(count * week) - weighted_mean(count) * weighted_mean(week))
        / variance,
    )
    trend = weighted_mean(count) + F.zeroifnull(slope) * (week - weighted_mean(week))
    seasonal_factor = F.coalesce(
        F.try_divide(weighted_mean(count, weekday_window), weighted_mean(count)),
        F.lit(1.0),
    )
    last_week_count = F.max(F.when(F.col("week") == -1, F.col("seen"))).over(
        weekday_window
    )
    return series.withColumn("steady", cleaned_count).withColumns(
        {
            "naive_sessions": F.zeroifnull(last_week_count),
            "forecast_sessions": F.greatest(trend * seasonal_factor, F.lit(0.0)),
        }
    )
