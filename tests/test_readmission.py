"""Readmission rates on stays worked out by hand."""

from __future__ import annotations

import datetime as dt

from careflow.plans.readmission import readmission_rates


def test_readmitted_within_thirty_days(spark):
    day = lambda month, n: dt.date(2024, month, n)
    stays = [
        (1, "p", day(1, 1), day(1, 3), "E"), (2, "p", day(2, 2), day(2, 5), "E"), (3, "p", day(3, 8), day(3, 9), "E"),
        (4, "q", day(1, 5), day(1, 5), None), (5, "r", day(1, 1), day(1, 2), "O"), (6, "r", day(1, 2), None, "E"),
        (7, None, day(1, 1), day(1, 2), "O"), (8, "s", None, day(1, 2), "O"),
    ]
    table = spark.createDataFrame(stays, "sno long, mrd_no string, d_o_a date, d_o_d date, type_of_admission_emergency_opd string")
    got = {r["admission_type"]: tuple(r)[1:] for r in readmission_rates(table).collect()}
    assert got == {"E": (3, 1, 1 / 3), None: (1, 0, 0.0), "O": (2, 1, 0.5)}
