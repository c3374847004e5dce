"""Cleaning straight from headed CSV files. All file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from careflow.plans import cleaning
from careflow.sources.extracts import HeaderClashError, parse_csv_files, read_csv_extract
from careflow.sources.tables import read_table, write_table

HEADER = "PatientId,AppointmentID,ScheduledDay,AppointmentDay,No-show,Booking note\n"
FIRST = HEADER + '1,10,2024-01-01T08:00:00Z,2024-01-03T00:00:00Z,No,"two\nlines, ""quoted"" "\n1,11,NA,,Yes,\n'
LATER = HEADER + "1,10,2024-01-01T08:00:00Z,2024-01-03T00:00:00Z,Yes,corrected\n" + "2,12,,,No,x\n" * 500


def _check_appointments(clean):
    rows = {(r["patientid"], int(r["appointmentid"])): r for r in clean.table.collect()}
    assert len(rows) == 3 and "scan_position" not in clean.table.columns
    kept = rows["1", 10]
    assert (kept["no_show"], kept["waitingdays"], kept["booking_note"]) == ("No", 1, 'two\nlines, "quoted" ')
    assert rows["1", 11]["scheduledday"] is None and rows["1", 11]["booking_note"] is None


def test_first_row_in_file_order_survives(spark):
    files = spark.createDataFrame([("b.csv", LATER), ("a.csv", FIRST)], "file_name string, content string")
    _check_appointments(cleaning.clean_appointments(parse_csv_files(files)))


def test_folder_of_files_of_unequal_size(spark, tmp_path):
    (tmp_path / "a.csv").write_text(FIRST)
    (tmp_path / "b.csv").write_text(LATER)
    _check_appointments(cleaning.clean_appointments(read_csv_extract(spark, str(tmp_path))))


def test_repeated_admissions_in_other_files_are_dropped(spark):
    header = "SNO,MRD No.,D.O.A,D.O.D,AGE,GENDER\n"
    files = [("a.csv", header + "1,77,3/1/2024,5/1/2024,60,M\n"), ("b.csv", header + '1,77,3/1/2024,5/1/2024,60," m "\n2,78,,,NA,F\n')]
    table = cleaning.clean_admissions(parse_csv_files(spark.createDataFrame(files, "file_name string, content string"))).table
    rows = sorted(table.select("sno", "d_o_a", "final_los", "gender").collect())
    assert [tuple(r) for r in rows] == [("1", dt.date(2024, 1, 3), 2.0, "M"), ("2", None, None, "F")]


def test_csv_tables_keep_cell_values(spark, tmp_path):
    frame = spark.createDataFrame([(1, " F "), (2, ""), (3, None), (4, 'a "b",\nc')], "id int, cell string")
    write_table(frame, str(tmp_path), fmt="csv")
    back = read_table(spark, str(tmp_path), fmt="csv", schema=frame.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, frame.collect()))


CELLS = ["", "x", "NA", "two\nlines", 'say ""hi""\n\n', "a,b", "é\r\n", "   ", '""', "0123456789" * 9]


def _random_file(rng: random.Random, names: list[str], line_end: str) -> tuple[str, list[dict]]:
    """A CSV file and its rows; every value with a comma, quote or line break is quoted."""
    rows = [{n: rng.choice(CELLS) for n in names} for _ in range(rng.randint(0, 60))]
    lines = [",".join(names)] + [",".join(f'"{v}"' if set(v) & set(',"\n\r') else v for v in r.values()) for r in rows]
    return line_end.join(lines) + rng.choice(["", line_end]), [{n: v.replace('""', '"') for n, v in r.items()} for r in rows]


@pytest.mark.parametrize("range_bytes", [37, 400, 10_000_000])
def test_files_cut_anywhere_give_the_rows_of_whole_files(spark, tmp_path, range_bytes):
    """Each file has its own columns in its own order, and quoted line breaks lie across the cuts."""
    rng = random.Random(range_bytes)
    layouts = [["Id", "Note", "D.O.A"], ["D.O.A", "Id", "Note"], ["Note", "Extra", "Id"]]
    files, expected = [], []
    for i in range(9):
        text, rows = _random_file(rng, layouts[i % 3], "\r\n" if i == 4 else "\n")
        (tmp_path / f"f{i}.csv").write_bytes(text.encode())
        files.append((f"f{i}.csv", text))
        values = [{n.lower().replace(".", "_"): None if v in ("", "NA") else v for n, v in r.items()} for r in rows]
        expected += [(f"f{i}.csv", *(v.get(c) for c in ("id", "note", "d_o_a", "extra"))) for v in values]
    (tmp_path / "none.csv").write_text("")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
        cut = read_csv_extract(spark, str(tmp_path))
        whole = parse_csv_files(spark.createDataFrame([*files, ("none.csv", None)], "file_name string, content string"))
        for found in (cut, whole):
            got = [(r["file_path"].split("/")[-1], r["id"], r["note"], r["d_o_a"], r["extra"]) for r in found.orderBy("file_path", "scan_position").collect()]
            assert got == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_headers_that_collide_are_refused(spark):
    files = spark.createDataFrame([("a.csv", "Id,id \n1,2\n")], "file_name string, content string")
    with pytest.raises(HeaderClashError):
        parse_csv_files(files)
