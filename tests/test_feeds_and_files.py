"""Feed CSV parsing and conforming, the provenance manifest and the atomic table sink."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

from careflow.plans import feeds
from careflow.sources.manifest import content_run_id, manifest
from careflow.sources.tables import read_table, write_table

T = dt.datetime(2023, 1, 3, tzinfo=dt.timezone.utc)


def lines(spark, name, texts):
    return spark.createDataFrame([(name, i + 1, t, T) for i, t in enumerate(texts)], "file_name string, line_no long, line string, received_at timestamp")


def test_quoted_cells_and_missing_tokens(spark):
    # Made-up feed file for the test.
    df = lines(spark, "f1.csv", ["MRD No., D.O.A,REMARKS", '7,"1/2/2023","said ""hi"", left"', ",NA, padded ", "", '8,2/2/2023,"a,b"'])
    cells = {(r["line_no"], r["column_name"]): r["value"] for r in feeds.feed_csv_parse(df).collect()}
    assert cells[(2, "mrd_no")] == "7" and cells[(2, "d_o_a")] == "1/2/2023"
    assert cells[(2, "remarks")] == 'said "hi", left'
    assert cells[(3, "mrd_no")] is None and cells[(3, "d_o_a")] is None and cells[(3, "remarks")] == " padded "
    assert cells[(5, "remarks")] == "a,b"
    assert {k[0] for k in cells} == {2, 3, 5}


def test_very_long_quoted_cell(spark):
    remark = "word, " * 8000 + '""quoted""'
    df = lines(spark, "long.csv", ["MRD No,REMARKS", f'5,"{remark}"'])
    cells = {r["column_name"]: r["value"] for r in feeds.feed_csv_parse(df).collect()}
    assert cells["remarks"] == remark.replace('""', '"') and cells["mrd_no"] == "5"


def test_conform_picks_first_alias_per_file(spark):
    a = lines(spark, "a.csv", ["sno,mrd_no,date_of_admission,date_of_discharge,age,gender,duration,disposition", "1,9,1/1/2020,3/1/2020,40, m ,,EXPIRY"])
    b = lines(spark, "b.csv", ["MRD No, DOA, DOD, Age, Gender, Outcome", "10,2020-01-05,6/1/2020,x,F,lama"])
    out = {r["file_name"]: r for r in feeds.conform_feed(a.unionByName(b)).collect()}
    assert out["a.csv"]["d_o_a"] == dt.date(2020, 1, 1) and out["a.csv"]["final_los"] == 2.0
    assert out["a.csv"]["gender"] == "M" and out["a.csv"]["outcome_norm"] == "DEATH"
    assert out["b.csv"]["age"] is None and out["b.csv"]["outcome_norm"] == "LEFT_AGAINST_ADVICE"
    assert out["b.csv"]["type_of_admission_emergency_opd"] is None and out["b.csv"]["computed_los"] == 1.0


def test_file_profile(spark):
    df = lines(spark, "c.csv", ["MRD No, DOA, DOD, Age, Gender, Outcome", "1,a,b,c,d,e", "1,a,b,c,d,e", "2,a", ""])
    row = feeds.file_profile(df).first()
    assert (row["header_columns"], row["data_lines"], row["repeated_lines"], row["width_errors"]) == (6, 3, 1, 1)
    assert row["missing_fields"] == ["type_of_admission_emergency_opd", "duration_of_stay"]


def test_manifest(spark):
    files = spark.createDataFrame(
        [
            ("figures/RQ1_Fig1.pdf", b"%PDF", T),
            ("tables/RQ4_Table2.xlsx", b"self", T),
            ("tables/RQ2_Table1.csv", b"", T),
            ("tables/old/RQ2_Table1.csv", b"x", T),
            ("tables/RQ2_Table1.csv.bak", b"x", T),
        ],
        "path string, content binary, modified_at timestamp",
    )
    out = {r["path"]: r for r in manifest(files, "run_0000abcd_20240101_000000").collect()}
    assert set(out) == {"figures/RQ1_Fig1.pdf", "tables/RQ2_Table1.csv"}
    assert out["figures/RQ1_Fig1.pdf"]["sha256"] == hashlib.sha256(b"%PDF").hexdigest()
    assert out["tables/RQ2_Table1.csv"]["size_bytes"] == 0 and out["tables/RQ2_Table1.csv"]["file"] == "RQ2_Table1.csv"
    assert content_run_id(files) == content_run_id(files.repartition(3))


def test_table_replace_is_versioned(spark):
    path = tempfile.mkdtemp(prefix="careflow-table-") + "/t"
    write_table(spark.range(3), path)
    write_table(spark.range(5), path)
    assert read_table(spark, path).count() == 5


def test_large_csv_tables_are_written_as_several_files(spark):
    """Each file is read by one task, as quoted cells may hold line breaks."""
    path = tempfile.mkdtemp() + "/t"
    rows = spark.range(0, 600_000, 1, 1).selectExpr("id", "IF(id % 100000 = 0, 'two\\nlines', 'one') AS text")
    write_table(rows, path, fmt="csv")
    back = read_table(spark, path, fmt="csv", schema=rows.schema)
    sizes = [r["count"] for r in back.groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 600_000 and max(sizes) <= 250_000 and back.where("text = 'two\\nlines'").count() == 6
