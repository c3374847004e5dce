"""Incremental jobs: the monthly census merge, refused feed files, and streams against their batch jobs."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from careflow import jobs
from careflow.plans import census_merge, feed_quarantine
from careflow.sources import tables
from careflow.sources.tables import committed_versions, read_table, write_table

ADMISSIONS = "sno long, mrd_no string, d_o_a string, d_o_d string, source_file string, extracted_at timestamp"
LINES = "file_name string, line_no long, line string, received_at timestamp"


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def stay(number, start, end, month):
    return (number, str(number), start, end, f"m{month}", dt.datetime(2023, month, 20, tzinfo=dt.timezone.utc))


def census(frame):
    return [(r["DateKey"], r["OccupiedBeds"], r["LastTouched"]) for r in frame.orderBy("DateKey").collect()]


def test_census_merge_touches_only_changed_days(spark):
    path = tempfile.mkdtemp(prefix="careflow-census-") + "/census"
    january, february = [stay(1, "1/1/2023", "3/1/2023", 1)], [stay(2, "2/1/2023", "5/1/2023", 2)]
    census_merge.merge_new_months(spark, spark.createDataFrame(january, ADMISSIONS), path)
    both = spark.createDataFrame(january + february, ADMISSIONS)
    first, second = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    expected = [(20230101, 1, first), (20230102, 2, second), (20230103, 1, second), (20230104, 1, second), (20230105, 0, second)]
    assert census(census_merge.merge_new_months(spark, both, path)) == expected
    assert census(census_merge.merge_new_months(spark, both, path)) == expected


def test_census_merge_with_open_stays_earlier_days_and_gaps(spark):
    path = tempfile.mkdtemp(prefix="careflow-census-") + "/census"
    rows = [stay(1, "10/1/2023", None, 1), stay(2, None, "12/1/2023", 2), stay(3, "5/1/2023", "6/1/2023", 3), stay(4, None, None, 4)]
    merged = census_merge.merge_new_months(spark, spark.createDataFrame(rows, ADMISSIONS), path)
    assert [r[1] for r in census(merged)] == [1, 0, 0, 0, 0, 1, 1, 0]
    assert [r[2].month for r in census(merged)] == [3, 3, 3, 3, 3, 1, 2, 2]


def test_census_merge_completes_a_month_that_has_grown(spark):
    path = tempfile.mkdtemp(prefix="careflow-census-") + "/census"
    rows = [stay(1, "1/1/2023", "3/1/2023", 1), stay(2, "2/1/2023", "5/1/2023", 2), stay(3, "2/1/2023", "4/1/2023", 2), stay(4, "1/1/2023", "7/1/2023", 1)]
    for n in (1, 2, 3, 4, 4):
        merged = census_merge.merge_new_months(spark, spark.createDataFrame(rows[:n], ADMISSIONS), path)
    at_once = census_merge.merge_new_months(spark, spark.createDataFrame(rows, ADMISSIONS), path + "-at-once")
    assert [r[1] for r in census(merged)] == [2, 4, 3, 2, 1, 1, 0]
    assert [r[:2] for r in census(merged)] == [r[:2] for r in census(at_once)]


def test_census_merge_equals_census_of_all_rows(spark, sf0001):
    assert same(jobs.fact_daily_census(spark, sf0001), jobs.star_incremental_census(spark, sf0001))


def test_files_with_wrong_widths_are_refused_whole(spark):
    root = tempfile.mkdtemp(prefix="careflow-feed-") + "/feeds"
    at = dt.datetime(2023, 1, 3, tzinfo=dt.timezone.utc)
    # Made-up feed files: b has a decimal comma in its last line, c no header, d a quoted comma.
    sound = [("a", 1, "mrd_no,d_o_a,d_o_d", at), ("a", 2, "1,1/1/2020,2/1/2020", at), ("a", 3, "1,1/1/2020,2/1/2020", at), ("a", 4, "", at)]
    wrong = [("b", 1, "mrd_no,age", at), ("b", 2, "1,30", at), ("b", 3, "2,30,5", at), ("c", 2, "1,30", at)]
    later = [("d", 1, "mrd_no,outcome", at), ("d", 2, '7,"DAMA, late"', at)]
    first = feed_quarantine.ingest_sound_files(spark, spark.createDataFrame(sound + wrong, LINES), root)
    assert sorted((r["file_name"], r["line_no"]) for r in first.collect()) == [("a", 2), ("a", 3)]
    again = feed_quarantine.ingest_sound_files(spark, spark.createDataFrame(sound + wrong + later, LINES), root)
    assert sorted((r["file_name"], r["line_no"]) for r in again.collect()) == [("a", 2), ("a", 3), ("d", 2)]
    refused = read_table(spark, f"{root}/quarantined_files").collect()
    assert sorted((r["file_name"], r["width_errors"]) for r in refused) == [("b", 1), ("c", 1)]


@pytest.mark.parametrize(
    "stream, batch",
    [
        (jobs.streaming_appointment_clean, jobs.clean_appointments),
        (jobs.streaming_daily_census, jobs.fact_daily_census),
        (jobs.incremental_feed_ingest, jobs.feed_admissions_conform),
    ],
)
def test_stream_over_a_delivered_table_equals_its_batch_job(spark, sf0001, stream, batch):
    first = stream(spark, sf0001)
    assert same(first, batch(spark, sf0001))
    assert same(stream(spark, sf0001), first)


def test_report_holds_the_model_evaluation(spark, sf0001):
    sheets = {(r["report"], r["sheet"]): r["rows"] for r in jobs.report_bundle_export(spark, sf0001).collect()}
    assert sheets["no_show", "evaluation"] == 2


def test_replaced_versions_are_removed_when_readers_are_done(spark, tmp_path, monkeypatch):
    """A hundred rewrites leave few versions; one that another run wrote stays, and so does a reader's."""
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    monkeypatch.setattr(tables, "_own_versions", {})
    write_table(spark.range(5), path)
    reading = read_table(spark, path)
    for n in range(50):
        write_table(spark.range(n), path)
    assert len(committed_versions(spark, path)) == 52 and reading.count() == 5
    monkeypatch.setattr(tables, "KEEP_SECONDS", 0.0)
    for n in range(50):
        write_table(spark.range(n), path)
    assert len(committed_versions(spark, path)) == 2 and read_table(spark, path).count() == 49


def test_the_export_follows_a_changed_table(spark, sf0001, tmp_path):
    for name in ("appointments", "field_catalog"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    admissions = spark.read.parquet(f"{sf0001}/admissions.parquet")
    stays = []
    for part in (0, 1):
        admissions.where(F.col("sno") % 2 == part).write.mode("append").parquet(str(tmp_path / "admissions.parquet"))
        stays.append(jobs.report_bundles(spark, str(tmp_path))["los"]["summary"].agg(F.sum("count")).first()[0])
    assert stays[0] < stays[1]
