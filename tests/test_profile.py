"""Loading and profiling raw CSV files. All rows are made up for the tests."""

import csv
import os

import pytest

from spendlens.plans import refresh
from spendlens.sources.raw import RAW_COLUMNS

ROWS = {
    "proveedores": [
        ("P1", "", "Uno, \"el primero\"", "Salta", "Hardware"),
        ("P1", "", "line\nbreak", " Salta ", "hardware"),
        ("P2", "1", "windows\r\nbreak \\", "Córdoba", "Hardware"),
        (" ", "1", '"', "córdoba", ""),
    ],
    "facturas": [],
    "ipc": [("202501", "x", "1", "1", "1", "1")],
    "tc": [("1", "202501"), ("1", "202501")],
    "savings_proy": [("a", "b", "c", "d", "e")],
}


def write(folder, rows=ROWS):
    for name, columns in RAW_COLUMNS.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([columns, *rows[name]])


def test_profile_of_csv_files(spark, tmp_path):
    write(tmp_path)
    found = refresh.raw_profile(spark, str(tmp_path), str(tmp_path / "warehouse"), "profile_").collect()
    assert all(row.description for row in found)
    expected = set()
    for name, columns in RAW_COLUMNS.items():
        for place, column in enumerate(columns):
            values = [row[place] for row in ROWS[name]]
            filled = [value for value in values if value]
            longest = max(map(len, filled), default=None)
            expected.add((name, column, place + 1, len(values), len(values) - len(filled), len(set(filled)), longest))
    assert {tuple(row)[:7] for row in found} == expected and len(found) == len(expected)
    names = [row[0] for row in spark.table("profile_raw.proveedores").select("nombre").collect()]
    assert sorted(names) == sorted(row[2] for row in ROWS["proveedores"])


def test_short_rows_fail(spark, tmp_path):
    write(tmp_path, ROWS | {"tc": [("1", "202501"), ("1",)]})
    with pytest.raises(Exception, match="(?i)malformed"):
        refresh.raw_profile(spark, str(tmp_path), str(tmp_path / "warehouse"), "short_")
