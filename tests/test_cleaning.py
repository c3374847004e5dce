"""Cleaning rules on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from careflow.functions.codes import age_band, normalize_outcome, yes_no_flag
from careflow.functions.dates import day_first_date, iso_timestamp, whole_days_between
from careflow.functions.text import normalize_name, plain_number
from careflow.operators.dedup import drop_repeated_rows, first_by_key
from careflow.plans import cleaning


def test_header_names():
    assert [normalize_name(n) for n in ["D.O.A", "No-show", "MRD No.", "__x__", "Año"]] == [
        "d_o_a",
        "no_show",
        "mrd_no",
        "x",
        "a_o",
    ]


def test_day_first_dates(spark):
    df = spark.createDataFrame([("4/1/2017",), ("4/13/2017",), ("31/2/2017",), ("2017-01-04",), ("00/00/0000",), (None,), ("45123",)], "t string")
    got = [r[0] for r in df.select(day_first_date(F.col("t"))).collect()]
    assert got == [dt.date(2017, 1, 4), None, None, dt.date(2017, 1, 4), None, None, None]


def test_plain_numbers(spark):
    df = spark.createDataFrame([("7",), ("3.0",), ("x",), ("NaN",), ("1d",), (" 34",), ("-1",), (None,), ("3 days",)], "t string")
    got = [r[0] for r in df.select(plain_number(F.col("t"))).collect()]
    assert got == [7.0, 3.0, None, None, None, 34.0, -1.0, None, None]


def test_waiting_days_round_down(spark):
    df = spark.createDataFrame(
        [("2016-04-29T18:38:08Z", "2016-04-29T00:00:00Z"), ("2016-04-27 08:00:00", "2016-04-29T00:00:00Z"), ("N/A", "2016-04-29T00:00:00Z")],
        "s string, a string",
    )
    got = [r[0] for r in df.select(whole_days_between(iso_timestamp(F.col("s")), iso_timestamp(F.col("a")))).collect()]
    assert got == [-1, 1, None]


def test_impossible_timestamp_is_null(spark):
    df = spark.createDataFrame([("2023-02-30T11:00:00Z",), ("tomorrow",), ("",)], "s string")
    assert [r[0] for r in df.select(iso_timestamp(F.col("s"))).collect()] == [None, None, None]


def test_flag_outcome_and_bands(spark):
    df = spark.createDataFrame([("No",), ("Yes",), ("yes",), (None,), ("No ",)], "v string")
    assert [r[0] for r in df.select(yes_no_flag(F.col("v"))).collect()] == [0.0, 1.0, None, None, None]
    outcomes = spark.createDataFrame([("\texpiry  ",), ("LAMA",), ("Transfer",), (None,), ("discharge",)], "o string")
    assert [r[0] for r in outcomes.select(normalize_outcome(F.col("o"))).collect()] == [
        "DEATH",
        "LEFT_AGAINST_ADVICE",
        "TRANSFER",
        None,
        "DISCHARGED",
    ]
    ages = spark.createDataFrame([(-1.0,), (0.0,), (11.0,), (12.0,), (90.0,), (119.0,), (120.0,), (None,)], "a double")
    assert [r[0] for r in ages.select(age_band(F.col("a"))).collect()] == [
        None, "0-11", "0-11", "12-17", "90+", "90+", None, None
    ]


def test_first_by_key_keeps_first_and_groups_null_keys(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (None, 3, "c"), (None, 4, "d")], "k int, o int, v string")
    got = sorted(r["v"] for r in first_by_key(df, ["k"], ["o"]).collect())
    assert got == ["a", "c"]


def test_repeated_rows_and_hot_key(spark):
    rows = [(7, 1, "x")] * 5 + [(7, 2, "y")] + [(8, 1, None), (8, 1, None)]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    assert drop_repeated_rows(df).count() == 3
    first = {r["k"]: r["v"] for r in first_by_key(df.repartition(4), ["k"], ["o"]).collect()}
    assert first == {7: "x", 8: None}


def _appointments(spark, rows):
    schema = (
        "patientid string, appointmentid long, gender string, scheduledday string, appointmentday string, age string, "
        "neighbourhood string, scholarship string, hipertension string, diabetes string, alcoholism string, handcap string, "
        "sms_received string, no_show string, source_file string, line_no long, extracted_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def test_clean_appointments_resent_copy_loses(spark):
    t0 = dt.datetime(2023, 1, 3, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
    base = ("11000000000001", 5, "F", "2023-01-01T10:00:00Z", "2023-01-02T00:00:00Z", "30", "A", "0", "0", "0", "0", "0", "0")
    rows = [
        (*base, "Yes", "appt_resend_20230301_p000.csv", 2, t1),
        (*base, "No", "appt_extract_20230103_p000.csv", 9, t0),
        (*base, "No", "appt_extract_20230103_p000.csv", 9, t0),
        ("11000000000001.0", 5, "F", None, "2023-01-02T00:00:00Z", "x", None, "1.0", None, "0", "0", "4", "1", "maybe", "f", 3, t0),
    ]
    result = cleaning.clean_appointments(_appointments(spark, rows))
    table = {r["patientid"]: r for r in result.table.collect()}
    assert table["11000000000001"]["no_show"] == "No"
    assert table["11000000000001"]["waitingdays"] == 0
    assert table["11000000000001.0"]["age"] is None and table["11000000000001.0"]["no_show_flag"] is None
    assert table["11000000000001.0"]["scholarship"] == 1.0
    assert result.removed_rows() == 2


def test_clean_admissions_los_and_repeats(spark):
    schema = "sno long, mrd_no string, d_o_a string, d_o_d string, age string, gender string, duration_of_stay string, outcome string"
    rows = [
        (1, "9", "1/1/2020", "3/1/2020", "50", " m ", "3", "EXPIRY"),
        (2, "9", "1/1/2020", "3/1/2020", "EMPTY", "F", "x", " DAMA\t"),
        (3, "9", "1/1/2020", "3/1/2020", None, None, None, None),
        (3, "9", "1/1/2020", "3/1/2020", None, None, None, None),
        (4, "9", "2023/13/01", "5/1/2020", "1", "f", None, "lama"),
    ]
    result = cleaning.clean_admissions(spark.createDataFrame(rows, schema))
    got = {r["sno"]: r for r in result.table.collect()}
    assert [got[i]["final_los"] for i in (1, 2, 3)] == [3.0, 2.0, 2.0]
    assert got[1]["gender"] == "M" and got[3]["gender"] is None
    assert [got[i]["outcome_norm"] for i in (1, 2, 3, 4)] == ["DEATH", "LEFT_AGAINST_ADVICE", None, "LEFT_AGAINST_ADVICE"]
    assert got[4]["d_o_a"] is None and got[4]["computed_los"] is None
    assert result.removed_rows() == 1


def test_cleaning_is_idempotent_and_layout_free(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/appointments.parquet")
    a = cleaning.clean_appointments(raw).table
    b = cleaning.clean_appointments(raw.repartition(7)).table
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_average_los_by_gender_matches_row_join(spark):
    from careflow.plans.star import kpi_average_los

    facts = spark.createDataFrame(
        [("7", 20240105, 3.0, "E"), ("7", 20240110, None, "E"), ("8", 20240107, 5.0, "E"), (None, 20240201, 2.0, None), ("9", None, 1.0, "O")],
        "PatientKey string, AdmissionDateKey int, LOS double, AdmissionType string",
    )
    patients = spark.createDataFrame([("7", "F"), ("8", "M"), (None, "M")], "PatientKey string, Gender string")
    got = {(r["period_start"].month, r["AdmissionType"], r["Gender"]): (r["admissions"], r["avg_los"]) for r in kpi_average_los(facts, patients, by_gender=True).collect()}
    assert got == {(1, "E", "F"): (2, 3.0), (1, "E", "M"): (1, 5.0), (2, None, "M"): (1, 2.0)}
    plain = {(r["period_start"].month, r["AdmissionType"]): (r["admissions"], r["avg_los"]) for r in kpi_average_los(facts).collect()}
    assert plain == {(1, "E"): (3, 4.0), (2, None): (1, 2.0)}
