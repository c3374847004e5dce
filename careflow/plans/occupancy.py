"""Bed occupancy series for forecasting, overall and per admission type.

The forecasting series counts the discharge day as occupied and raises
negative totals to 0, unlike the star census, which stops counting on the
discharge day and is never clipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from careflow.operators.forecast import actual_and_forecast, moving_average, rolling_backtest
from careflow.operators.occupancy import daily_flow, net_flow, running_census

TYPE_COL = "type_of_admission_emergency_opd"


def daily_net_flow(clean_admissions: DataFrame) -> DataFrame:
    """Admissions and discharges per day and their difference."""
    return net_flow(daily_flow(clean_admissions, "d_o_a", "d_o_d"))


def occupancy_series(conformed: DataFrame, by_type: bool = False) -> DataFrame:
    """Gap-free daily beds, discharge day included, clipped at 0; optionally per admission type."""
    keys = [TYPE_COL] if by_type else []
    series = running_census(conformed, "d_o_a_dt", "d_o_d_dt", keys=keys, end_inclusive=True, clip_at_zero=True)
    if by_type:
        series = series.withColumnRenamed(TYPE_COL, "admission_type")
    return series


def occupancy_moving_average(series: DataFrame, window: int = 7, keys=()) -> DataFrame:
    return moving_average(series, "occupied_beds", keys=list(keys), window=window)


def occupancy_forecast(series: DataFrame, horizon: int = 14, window: int = 7, keys=()) -> DataFrame:
    return actual_and_forecast(series, "occupied_beds", keys=list(keys), horizon=horizon, window=window)


def occupancy_backtest(
    series: DataFrame, horizon: int = 14, window: int = 7, folds: int = 4, step: int = 14, keys=()
) -> DataFrame:
    out = rolling_backtest(
        series, "occupied_beds", keys=list(keys), horizon=horizon, window=window, folds=folds, step=step
    )
    return out.select(*keys, "fold_origin", "horizon_days", "MAE", "RMSE", "sMAPE")


__all__ = [
    "daily_net_flow",
    "occupancy_series",
    "occupancy_moving_average",
    "occupancy_forecast",
    "occupancy_backtest",
]
