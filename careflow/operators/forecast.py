"""Moving averages, flat moving-average forecasts and rolling-origin backtests.

Series are DataFrames of ``(keys..., date, value)`` with one row per day. With
no keys there is one series; with keys each series is handled on its own and
Spark runs them in parallel. Every window here sees one row per series day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def moving_average(
    series: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    window: int = 7,
    date_col: str = "date",
    out: str = "moving_avg",
) -> DataFrame:
    """Trailing mean over the day and the ``window - 1`` rows before it.

    Null until ``max(1, window // 2)`` values exist in the frame.
    """
    keys = list(keys)
    min_periods = max(1, window // 2)
    frame = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-(window - 1), Window.currentRow)
    return series.withColumn(
        out, F.when(F.count(value).over(frame) >= min_periods, F.avg(value).over(frame))
    )


def flat_forecast_value(
    with_ma: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    window: int = 7,
    date_col: str = "date",
    ma: str = "moving_avg",
) -> DataFrame:
    """Per series: ``last_date`` and the flat ``forecast`` value.

    The last non-null moving average, raised to 0; if every average is null,
    the mean of the last ``window`` values.
    """
    keys = list(keys)
    rank = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    ranked = with_ma.withColumn("_from_end", F.row_number().over(rank))
    stats = ranked.groupBy(*keys).agg(
        F.max(date_col).alias("last_date"),
        F.max_by(F.col(ma), F.when(F.col(ma).isNotNull(), F.col(date_col))).alias("_last_ma"),
        F.avg(F.when(F.col("_from_end") <= window, F.col(value))).alias("_tail_mean"),
    )
    forecast = F.when(F.col("_last_ma").isNotNull(), F.greatest(F.col("_last_ma"), F.lit(0.0))).otherwise(
        F.col("_tail_mean")
    )
    return stats.select(*keys, "last_date", forecast.alias("forecast"))


def actual_and_forecast(
    series: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    horizon: int = 14,
    window: int = 7,
    date_col: str = "date",
) -> DataFrame:
    """History rows with ``Actual`` and then ``horizon`` future rows with the flat ``Forecast``.

    The date ranges are disjoint, so a union replaces any index lookup.
    """
    keys = list(keys)
    with_ma = moving_average(series, value, keys, window, date_col)
    fc = flat_forecast_value(with_ma, value, keys, window, date_col)
    history = series.select(
        *keys,
        F.col(date_col).alias("Date"),
        F.col(value).cast("double").alias("Actual"),
        F.lit(None).cast("double").alias("Forecast"),
    )
    future = fc.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"),
        "last_date",
        "forecast",
    ).select(
        *keys,
        F.date_add("last_date", F.col("_step")).alias("Date"),
        F.lit(None).cast("double").alias("Actual"),
        F.col("forecast").cast("double").alias("Forecast"),
    )
    return history.unionByName(future)


def rolling_backtest(
    series: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    horizon: int = 14,
    window: int = 7,
    folds: int = 4,
    step: int = 14,
    date_col: str = "date",
) -> DataFrame:
    """Rolling-origin backtest of the flat moving-average forecast.

    Origins are ``last - i * step`` for ``i = folds..1``; when the series is
    shorter than ``window + horizon + folds * step`` days the fold count becomes
    ``max(1, min(folds, trunc((n - window - horizon) / max(1, step))))``. The
    history holds the origin day. A fold with fewer than ``window`` history days
    or no future day is skipped. The moving average is computed once, and each
    fold reads the last non-null value at its origin, which equals recomputing
    it on the history because the average is trailing. Future days are found by
    an equi-join on exploded day offsets rather than a range join.

    Returns ``keys..., fold_origin, horizon_days, MAE, RMSE, sMAPE`` with MAE and
    RMSE rounded half-even to 3 places and sMAPE (percent) to 2.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(date_col)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    indexed = moving_average(series, value, keys, window, date_col).select(
        *keys,
        F.col(date_col).alias("_day"),
        F.col(value).cast("double").alias("_y"),
        F.row_number().over(order).alias("_history_days"),
        F.last("moving_avg", ignorenulls=True).over(upto).alias("_ma_at"),
    )
    sizes = indexed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max("_day").alias("_last"))
    full = window + horizon + folds * step
    shrunk = F.greatest(
        F.lit(1),
        F.least(F.lit(folds), ((F.col("_n") - window - horizon) / F.lit(max(1, step))).cast("long")),
    )
    n_folds = F.when(F.col("_n") >= full, F.lit(folds)).otherwise(shrunk)
    origins = sizes.select(
        *keys, "_last", F.explode(F.sequence(F.lit(1), n_folds.cast("int"))).alias("_i")
    ).select(*keys, F.date_sub("_last", F.col("_i") * step).alias("_day"))

    def keyed_join(left: DataFrame, right: DataFrame, extra_left: str, extra_right: str) -> DataFrame:
        cond = [left[k].eqNullSafe(right[k]) for k in keys] + [left[extra_left] == right[extra_right]]
        return left.join(right, on=cond, how="inner")

    at_origin = keyed_join(origins.alias("o"), indexed.alias("h"), "_day", "_day").select(
        *[F.col(f"o.{k}").alias(k) for k in keys],
        F.col("o._day").alias("fold_origin"),
        F.greatest(F.col("h._ma_at"), F.lit(0.0)).alias("_f"),
        F.col("h._history_days").alias("_history_days"),
    ).where(F.col("_history_days") >= window)

    future_days = at_origin.select(
        *keys, "fold_origin", "_f", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_j")
    ).withColumn("_target", F.date_add("fold_origin", F.col("_j")))
    actual = indexed.select(*keys, F.col("_day").alias("_actual_day"), "_y")
    paired = keyed_join(future_days.alias("f"), actual.alias("a"), "_target", "_actual_day").select(
        *[F.col(f"f.{k}").alias(k) for k in keys], "fold_origin", "_f", "_y"
    )
    err = F.col("_f") - F.col("_y")
    denom = F.abs(F.col("_f")) + F.abs(F.col("_y"))
    return paired.groupBy(*keys, "fold_origin").agg(
        F.count(F.lit(1)).cast("int").alias("horizon_days"),
        F.bround(F.avg(F.abs(err)), 3).alias("MAE"),
        F.bround(F.sqrt(F.avg(err * err)), 3).alias("RMSE"),
        F.bround(
            F.avg(F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.abs(err) / denom)) * 100, 2
        ).alias("sMAPE"),
    )
