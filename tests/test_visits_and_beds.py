"""Double-counted beds, restated no-show rates and the forecast by clinic. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from careflow.plans import cleaning, no_show
from careflow.plans.double_counts import census_double_counts

STAYS = "mrd_no string, d_o_a date, d_o_d date"


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n - 1)


def test_overlapping_stays_of_one_patient(spark):
    rows = [("p", _day(1), _day(4)), ("p", _day(2), _day(3)), ("q", _day(10), _day(12)), ("q", _day(12), _day(14))]
    got = [tuple(r) for r in census_double_counts(spark.createDataFrame(rows, STAYS)).orderBy("date").collect()]
    assert got == [(_day(1), 1, 1, 0), (_day(2), 2, 1, 1), (_day(3), 1, 1, 0), *[(_day(n), 1, 1, 0) for n in (10, 11, 12, 13)]]


def test_double_counts_equal_a_count_of_every_day(spark):
    """One patient has most stays; some stays lack a number or a day, or end before they begin."""
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", "b", "c", None]), _day(rng.randint(1, 90)), rng.choice([None, *map(_day, range(1, 100))])) for _ in range(400)]
    rows += [("d", None, _day(3))]
    beds = defaultdict(list)
    for patient, start, end in rows:
        if patient and start and end and end > start:
            for n in range((end - start).days):
                beds[start + dt.timedelta(n)].append(patient)
    got = {r["date"]: tuple(r)[1:] for r in census_double_counts(spark.createDataFrame(rows, STAYS)).collect()}
    assert got == {d: (len(p), len(set(p)), len(p) - len(set(p))) for d, p in beds.items()}
    assert census_double_counts(spark.createDataFrame([], STAYS)).collect() == []


def test_restated_rates(spark):
    """Visit 1 is corrected twice, visit 2 once, visit 3 is only repeated, visit 4 has no day."""
    jan, feb = "2024-01-31T00:00:00Z", "2024-02-01T00:00:00Z"
    rows = [("p", 1, jan, "Yes", 1), ("p", 1, jan, "No", 2), ("p", 1, feb, "Yes", 3), ("p", 2, jan, "No", 1), ("p", 2, jan, "Yes", 2),
            ("q", 2, feb, "Yes", 1), ("q", 2, feb, "Yes", 1), ("q", 4, None, None, 1)]
    frame = spark.createDataFrame([(p, a, d, s, dt.datetime(2024, 3, n), "f", 2) for p, a, d, s, n in rows],
                                  "patientid string, appointmentid long, appointmentday string, no_show string, extracted_at timestamp, source_file string, line_no long")
    got = {r["month_start"]: tuple(r)[1:] for r in cleaning.no_show_restatement(frame).collect()}
    assert got == {dt.date(2024, 1, 1): (2, 1, 2, 1, 0.5, 1.0), dt.date(2024, 2, 1): (1, 1, 1, 0, 1.0, 1.0), None: (1, 0, 0, 0, 0.0, 0.0)}
    cleaned = cleaning.clean_appointments(frame).table
    assert cleaned.where("no_show_flag = 1").count() == sum(row[1] for row in got.values())


def test_forecast_uses_earlier_visits_only(spark):
    """Clinic A misses a quarter of its visits before the forecast days, B none, C is new; missing ages aren't scored."""
    rows = [(_day(1 + i % 20), 30.0 + i % 7, "A" if i % 2 else "B", float(i % 8 == 1 or i % 8 == 5 and i % 16 == 5)) for i in range(1600)]
    ahead = [(_day(30), 30.0, "A", 1.0), (_day(30), None, "A", 1.0), (_day(30), 33.0, "B", 1.0), (_day(34), 30.0, "C", 1.0), (_day(34), 36.0, "A", None)]
    data = [(str(i), i, dt.datetime.combine(d, dt.time()), age, "F", clinic, label) for i, (d, age, clinic, label) in enumerate(rows + ahead)]
    clean = spark.createDataFrame(data, "patientid string, appointmentid long, appointmentday timestamp, age double, gender string, neighbourhood string, no_show_flag double")
    got = {(r["visit_day"], r["neighbourhood"]): tuple(r)[2:] for r in no_show.forecast_by_clinic(clean).collect()}
    share = sum(r[3] for r in rows if r[2] == "A") / 800
    assert got[_day(30), "A"] == (2, 1, pytest.approx(share, abs=0.05)) and got[_day(30), "B"] == (1, 1, 0.0)
    assert got[_day(34), "C"] == (1, 0, 0.0) and got[_day(34), "A"][:2] == (1, 1) and len(got) == 4
