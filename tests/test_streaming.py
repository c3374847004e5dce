"""Streaming jobs over small arrival files: late copies, restarts and exactly-once sinks."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from careflow.plans import cleaning, feeds, merge
from careflow.plans.star import fact_daily_census
from careflow.streaming.appointments import clean_appointments_continuously, no_show_counts_continuously
from careflow.streaming.census import daily_census_continuously
from careflow.streaming.feeds import ingest_feeds_continuously

APPT_SCHEMA = (
    "patientid string, appointmentid long, gender string, scheduledday string, appointmentday string, age string, "
    "neighbourhood string, scholarship string, hipertension string, diabetes string, alcoholism string, handcap string, "
    "sms_received string, no_show string, source_file string, line_no long, extracted_at timestamp"
)


def at(day):
    return dt.datetime(2023, 1, day, tzinfo=dt.timezone.utc)


def appt(pid, aid, no_show, hood, file, line, day):
    return (pid, aid, "F", "2023-01-01T09:00:00Z", "2023-01-02T00:00:00Z", "40", hood, "0", "0", "0", "0", "0", "1", no_show, file, line, at(day))


BATCHES = [
    [appt("1", 1, "No", "A", "e1", 2, 2), appt("1", 1, "No", "A", "e1", 2, 2), appt("2", 2, "Yes", None, "e1", 3, 2)],
    [appt("3", 3, "Yes", "A", "e2", 2, 3), appt("3", 3, "No", "A", "r2", 2, 4), appt("1", 1, "Yes", "A", "r1", 5, 4)],
    [appt("4", 4, "No", "B", "e3", 2, 5), appt("2", 2, "No", "B", "r9", 9, 28)],
]


def land(spark, folder, batch_rows, index, schema=APPT_SCHEMA):
    """Drop one arrival file into the landing folder."""
    import os

    os.makedirs(folder, exist_ok=True)
    frame = spark.createDataFrame(batch_rows, schema).toPandas()
    frame.to_parquet(f"{folder}/part_{index:03d}.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_first_row_per_key_across_batches_and_restart(spark):
    root = tempfile.mkdtemp(prefix="careflow-stream-")
    landing, sink, ckpt = f"{root}/landing", f"{root}/sink", f"{root}/ckpt"
    land(spark, landing, BATCHES[0], 0)
    land(spark, landing, BATCHES[1], 1)
    clean_appointments_continuously(spark, landing, sink, ckpt, glob="*.parquet", max_files_per_trigger=1)
    land(spark, landing, BATCHES[2], 2)
    out = clean_appointments_continuously(spark, landing, sink, ckpt, glob="*.parquet", max_files_per_trigger=1)
    got = {r["patientid"]: r for r in out.collect()}
    allrows = spark.createDataFrame([r for b in BATCHES for r in b], APPT_SCHEMA)
    expected = {r["patientid"]: r for r in cleaning.clean_appointments(allrows).table.collect()}
    assert out.count() == 4
    assert {k: (v["source_file"], v["no_show_flag"]) for k, v in got.items()} == {
        k: (v["source_file"], v["no_show_flag"]) for k, v in expected.items()
    }


def test_no_show_counts_resume_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="careflow-stream-")
    landing, table, ckpt = f"{root}/landing", f"{root}/counts", f"{root}/ckpt"
    land(spark, landing, BATCHES[0], 0)
    no_show_counts_continuously(spark, landing, table, ckpt, glob="*.parquet", max_files_per_trigger=1)
    land(spark, landing, BATCHES[1], 1)
    land(spark, landing, BATCHES[2], 2)
    out = no_show_counts_continuously(spark, landing, table, ckpt, glob="*.parquet", max_files_per_trigger=1)
    got = {r["neighbourhood"]: (r["appointments"], r["no_shows"]) for r in out.collect()}
    assert got == {"A": (2, 1), "unknown": (1, 1), "B": (1, 0)}


ADM_SCHEMA = "sno long, mrd_no string, d_o_a string, d_o_d string, source_file string, extracted_at timestamp"


def test_census_stream_revises_past_days(spark):
    root = tempfile.mkdtemp(prefix="careflow-stream-")
    landing, table, ckpt = f"{root}/landing", f"{root}/census", f"{root}/ckpt"
    b0 = [(1, "9", "1/1/2020", "3/1/2020", "m1", at(4)), (2, "9", "2/1/2020", "2/1/2020", "m1", at(4))]
    b1 = [(3, "8", "5/1/2020", "6/1/2020", "m2", at(7)), (1, "9", "1/1/2020", "3/1/2020", "m1", at(4))]
    land(spark, landing, b0, 0, ADM_SCHEMA)
    daily_census_continuously(spark, landing, table, ckpt, glob="*.parquet", max_files_per_trigger=1)
    land(spark, landing, b1, 1, ADM_SCHEMA)
    out = daily_census_continuously(spark, landing, table, ckpt, glob="*.parquet", max_files_per_trigger=1)
    expected = fact_daily_census(cleaning.clean_admissions(spark.createDataFrame(b0 + b1, ADM_SCHEMA)).table)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in expected.collect())
    assert [r["OccupiedBeds"] for r in out.orderBy("DateKey").collect()] == [1, 1, 0, 0, 1, 0]


FEED_SCHEMA = "file_name string, line_no long, line string, received_at timestamp"


def test_feed_ingest_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="careflow-stream-")
    landing, table, ckpt = f"{root}/landing", f"{root}/feeds", f"{root}/ckpt"
    # Made-up feed files for the test.
    f1 = [("f1", 1, "MRD No, DOA, DOD, Age, Gender, Outcome", at(3)), ("f1", 2, "1,1/1/2020,2/1/2020,30,M,DAMA", at(3))]
    f2 = [("f2", 1, "mrd_no,d_o_a,d_o_d", at(5)), ("f2", 2, "2,3/1/2020,", at(5)), ("f2", 3, "2,3/1/2020,", at(5))]
    land(spark, landing, f1, 0, FEED_SCHEMA)
    ingest_feeds_continuously(spark, landing, table, ckpt, glob="*.parquet", max_files_per_trigger=1)
    land(spark, landing, f2, 1, FEED_SCHEMA)
    land(spark, landing, f1, 2, FEED_SCHEMA)
    out = ingest_feeds_continuously(spark, landing, table, ckpt, glob="*.parquet", max_files_per_trigger=1)
    expected = feeds.conform_feed(spark.createDataFrame(f1 + f2, FEED_SCHEMA))
    assert sorted((r["file_name"], r["line_no"]) for r in out.collect()) == sorted(
        (r["file_name"], r["line_no"]) for r in expected.collect()
    )


def test_merge_by_extract_matches_clean_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="careflow-merge-") + "/target"
    raw = spark.createDataFrame([r for b in BATCHES for r in b], APPT_SCHEMA)
    first = merge.merge_extracts(spark, raw, root, files_per_commit=2)
    again = merge.merge_extracts(spark, raw, root)
    clean = cleaning.clean_appointments(raw).table
    cols = ["patientid", "appointmentid", "source_file", "line_no", "no_show_flag"]
    assert first.select(cols).exceptAll(clean.select(cols)).count() == 0
    assert again.count() == clean.count() == 4
    assert again.where(F.col("patientid") == "1").first()["source_file"] == "e1"


def test_merge_stopped_before_its_log_loses_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="careflow-merge-") + "/target"
    raw = spark.createDataFrame([r for b in BATCHES for r in b], APPT_SCHEMA)
    write = merge.write_table

    def stop_at_log(frame, path, **options):
        if "/log/" in path:
            raise RuntimeError("stopped")
        return write(frame, path, **options)

    monkeypatch.setattr(merge, "write_table", stop_at_log)
    with pytest.raises(RuntimeError):
        merge.merge_extracts(spark, raw, root)
    assert merge.read_target(spark, root).count() == 0
    monkeypatch.setattr(merge, "write_table", write)
    assert merge.merge_extracts(spark, raw, root).count() == cleaning.clean_appointments(raw).table.count() == 4


def test_feed_files_in_parts_and_landed_twice(spark):
    root = tempfile.mkdtemp(prefix="careflow-stream-")
    landing, table, ckpt = f"{root}/landing", f"{root}/feeds", f"{root}/ckpt"
    # A made-up feed file whose second half arrives later, without the header.
    lines = [("f1", 1, "MRD No, DOA, DOD, Age, Gender, Outcome", at(3)), ("f1", 2, "1,1/1/2020,2/1/2020,30,M,DAMA", at(3)), ("f1", 3, "2,1/1/2020,4/1/2020,31,F,DAMA", at(3))]
    land(spark, landing, lines[:2], 0, FEED_SCHEMA)
    land(spark, landing, lines[:2], 1, FEED_SCHEMA)
    assert ingest_feeds_continuously(spark, landing, table, ckpt, glob="*.parquet").count() == 1
    land(spark, landing, lines[2:], 2, FEED_SCHEMA)
    out = ingest_feeds_continuously(spark, landing, table, ckpt, glob="*.parquet")
    assert sorted((r["line_no"], r["mrd_no"], r["final_los"]) for r in out.collect()) == [(2, "1", 1.0), (3, "2", 3.0)]
