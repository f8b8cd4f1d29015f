"""Test conversion of CSV files with arbitrary schemas. The files and their errors are synthetic."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.samples import ts
from txnscore.plans.convert import convert_csv

FILES = {
    "dated.csv": 'id,transaction_date,size\n1,2024-01-01 10:30,5"\n\n2,NA\n3,2024-03-10T02:30:00.5+01:00,"a,b"\n',
    "twin.csv": "id,transaction_date,size\n4,2025-01-01,x\n",
    "sub/odd names.csv": "x,X,,file,a.b\n1,2.5,,f,NULL\n",
    "long.csv": "n\n" + "".join(f"{number}\n" for number in range(2000)),
    "header_only.csv": "a,transaction_date\n",
    "no_bytes.csv": "",
    "blank_header.csv": "\n1\n",
    "open_header.csv": 'a,"b\n1,2\n',
    "open_quote.csv": "a,b\n" + "1,2\n" * 1500 + '3,"4\n5,6,7\n',
    "extra_field.csv": "a,transaction_date\n1,never,3\n",
    "bad_date.csv": "transaction_date,a\n2024-02-29,1\n2023-02-29,2\n1,2,3\n",
}


@pytest.fixture
def folder(tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    (tmp_path / "files" / "sub").mkdir(parents=True)
    for name, text in FILES.items():
        (tmp_path / "files" / name).write_text(text)
    return str(tmp_path / "files")


def test_each_file_is_fully_converted_or_rejected(spark, folder, tmp_path):
    rows = convert_csv(spark, folder, str(tmp_path / "output")).collect()
    report = {
        row["file_name"].rsplit("/", 1)[1].removesuffix(".csv"): row for row in rows
    }
    assert len(rows) == len(FILES)
    assert {
        name: row[3:7] for name, row in report.items() if row["status"] == "converted"
    } == {
        "dated": (3, 3, 2, ts("2024-03-10 02:30:00.5")),
        "twin": (1, 3, 0, ts("2025-01-01")),
        "odd%20names": (1, 5, 2, None),
        "long": (2000, 1, 0, None),
        "header_only": (0, 2, 0, None),
    }
    assert {
        name: row[1:3] for name, row in report.items() if row[3:] == (None,) * 5
    } == {
        **dict.fromkeys(("no_bytes", "blank_header", "open_header"), ("bad_header", 1)),
        "open_quote": ("bad_shape", 1502),
        "extra_field": ("bad_shape", 2),
        "bad_date": ("bad_date", 3),
    }

    output_dirs = {
        name: urlparse(row["folder"]).path
        for name, row in report.items()
        if row["folder"]
    }
    tables = {
        name: pq.read_table(path, partitioning=None)
        for name, path in output_dirs.items()
    }
    assert tables["twin"].to_pylist() == [
        {"id": 4, "transaction_date": ts("2025-01-01"), "size": "x"}
    ]
    assert tables["odd%20names"].to_pylist() == [
        {"x": 1, "X__2": 2.5, "__1": None, "file": "f", "a.b": None}
    ]
    assert sorted(tables["long"]["n"].to_pylist()) == list(range(2000))
    assert tables["header_only"].to_pydict() == {"a": [], "transaction_date": []}


def test_strict_mode_reports_file_and_line_and_writes_no_output(
    spark, folder, tmp_path
):
    with pytest.raises(ValueError, match=r"bad_date\.csv has a bad_date at line 3"):
        convert_csv(spark, folder, str(tmp_path / "output"), strict=True)
    assert not (tmp_path / "output").exists()
