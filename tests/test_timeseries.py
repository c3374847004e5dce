"""Census sweeps, moving averages, flat forecasts and backtests on hand-worked series."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from careflow.operators.forecast import actual_and_forecast, moving_average, rolling_backtest
from careflow.operators.occupancy import running_census

D = dt.date


def stays(spark, rows, keyed=False):
    if keyed:
        return spark.createDataFrame(rows, "k string, s date, e date")
    return spark.createDataFrame(rows, "s date, e date")


def test_census_excludes_discharge_day(spark):
    df = stays(spark, [(D(2020, 1, 1), D(2020, 1, 3)), (D(2020, 1, 2), D(2020, 1, 2)), (D(2020, 1, 5), D(2020, 1, 6))])
    got = [r["occupied_beds"] for r in running_census(df, "s", "e").orderBy("date").collect()]
    assert got == [1, 1, 0, 0, 1, 0]


def test_series_counts_discharge_day(spark):
    df = stays(spark, [(D(2020, 1, 1), D(2020, 1, 3)), (D(2020, 1, 2), D(2020, 1, 2)), (D(2020, 1, 5), D(2020, 1, 6))])
    out = running_census(df, "s", "e", end_inclusive=True, clip_at_zero=True).orderBy("date").collect()
    assert [r["occupied_beds"] for r in out] == [1, 2, 1, 0, 1, 1, 0]


def test_clipping_does_not_reset_the_sum(spark):
    df = stays(spark, [(None, D(2020, 1, 1)), (D(2020, 1, 3), D(2020, 1, 4))])
    clipped = running_census(df, "s", "e", end_inclusive=True, clip_at_zero=True).orderBy("date").collect()
    raw = running_census(df, "s", "e", end_inclusive=True).orderBy("date").collect()
    assert [r["occupied_beds"] for r in clipped] == [0, 0, 0, 0]
    assert [r["occupied_beds"] for r in raw] == [-1, 0, 0, -1]


def test_empty_input_gives_no_rows(spark):
    assert running_census(stays(spark, []), "s", "e").count() == 0


def test_census_matches_brute_force_overlap(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(300):
        start = D(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        rows.append((start, start + dt.timedelta(days=rnd.randint(0, 9))))
    got = {r["date"]: r["occupied_beds"] for r in running_census(stays(spark, rows), "s", "e").collect()}
    for day, beds in got.items():
        assert beds == sum(1 for s, e in rows if s <= day < e)


def test_keyed_series_keep_null_key(spark):
    df = stays(spark, [("E", D(2020, 1, 1), D(2020, 1, 2)), (None, D(2020, 1, 5), D(2020, 1, 5))], keyed=True)
    out = running_census(df, "s", "e", keys=["k"], end_inclusive=True, clip_at_zero=True).collect()
    assert sorted((r["k"] or "-", r["date"].day, r["occupied_beds"]) for r in out) == [
        ("-", 5, 1), ("-", 6, 0), ("E", 1, 1), ("E", 2, 1), ("E", 3, 0)
    ]


def series(spark, values, start=D(2020, 1, 1)):
    rows = [(start + dt.timedelta(days=i), int(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, occupied_beds long")


def test_moving_average_min_periods(spark):
    out = moving_average(series(spark, [1, 2, 1, 0, 1, 1, 0]), "occupied_beds").orderBy("date").collect()
    got = [r["moving_avg"] for r in out]
    assert got[:2] == [None, None]
    assert got[2:] == pytest.approx([4 / 3, 1, 1, 1, 6 / 7])


def test_flat_forecast(spark):
    out = actual_and_forecast(series(spark, [1, 2, 1, 0, 1, 1, 0]), "occupied_beds").orderBy("Date").collect()
    future = [r for r in out if r["Forecast"] is not None]
    assert len(out) == 21 and len(future) == 14
    assert future[0]["Date"] == D(2020, 1, 8) and future[-1]["Date"] == D(2020, 1, 21)
    assert all(r["Actual"] is None and r["Forecast"] == pytest.approx(6 / 7) for r in future)
    assert all((r["Actual"] is None) != (r["Forecast"] is None) for r in out)


def test_short_series_forecast_uses_tail_mean(spark):
    out = actual_and_forecast(series(spark, [4, 2]), "occupied_beds", horizon=2).collect()
    assert [r["Forecast"] for r in out if r["Forecast"] is not None] == [3.0, 3.0]


def test_backtest_worked_case(spark):
    out = rolling_backtest(series(spark, range(1, 78)), "occupied_beds").orderBy("fold_origin").collect()
    assert [r["fold_origin"] for r in out] == [D(2020, 1, 21), D(2020, 2, 4), D(2020, 2, 18), D(2020, 3, 3)]
    assert all(r["horizon_days"] == 14 and r["MAE"] == 10.5 and r["RMSE"] == 11.247 for r in out)
    assert [r["sMAPE"] for r in out] == [43.98, 27.68, 20.21, 15.92]


def test_backtest_shrinks_folds(spark):
    assert rolling_backtest(series(spark, range(1, 77)), "occupied_beds").count() == 3
    assert rolling_backtest(series(spark, [1, 2, 1, 0, 1, 1, 0]), "occupied_beds").count() == 0


def test_backtest_per_key_matches_single(spark):
    one = series(spark, range(1, 78)).withColumn("k", F.lit("E"))
    two = series(spark, [5] * 40).withColumn("k", F.lit(None).cast("string"))
    out = rolling_backtest(one.unionByName(two), "occupied_beds", keys=["k"]).collect()
    assert sorted(r["k"] or "-" for r in out).count("E") == 4
    single = rolling_backtest(series(spark, [5] * 40), "occupied_beds").collect()
    assert len([r for r in out if r["k"] is None]) == len(single)
