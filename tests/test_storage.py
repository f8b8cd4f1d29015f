"""Tests for CSV reads and writes and crash-safe output commits. The malformed files are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.samples import (
    INF,
    NAN,
    ts,
    collect_by_key,
    make_single_column_df,
    transactions,
)
from txnscore.plans.ingest import TransactionStore, export_csv, ingest_csv, read_lines
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import HISTORY_SCHEMA, LEDGER_SCHEMA, TRANSACTIONS_SCHEMA
from txnscore.sources.commits import CommitLog, publish_output, superseded
from txnscore.sources.csv_lines import infer_column_types
from txnscore.sources.csv_records import MULTI_LINE_SETTING, read_csv_text
from txnscore.sources.keyed_table import KeyedTable, make_deduplicator
from txnscore.sources.tables import read_table, read_written_csv, write_csv

HEADER = ",".join(TRANSACTIONS_SCHEMA.names)
VALID_LINE = "1,10,2.5,2024-05-01 10:00:00,35.0,1e3,Woman,NA,x,0"


def test_csv_types_and_missing_values_are_inferred(spark, tmp_path, configure):
    configure({MULTI_LINE_SETTING: True, "spark.sql.files.maxPartitionBytes": 20})
    (tmp_path / "a.csv").write_text(
        'id,size,note\n1,NA,"x ""y"", z"\n2, 7 ,"two\n\nlines"\n3,8,back\\slash\n'
    )
    df = read_table(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("size", "double"), ("note", "string")]
    assert_same_rows(
        df, [(1, None, 'x "y", z'), (2, 7.0, "two\n\nlines"), (3, 8.0, "back\\slash")]
    )


def test_large_csv_with_unescaped_quote_is_split_into_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    (tmp_path / "a.csv").write_text(
        'id,note\n0,5" disk\n' + "".join(f'{i},"a, b"\n' for i in range(1000))
    )
    df = read_csv_text(spark, str(tmp_path))
    assert df.rdd.getNumPartitions() > 4
    assert_same_rows(df.groupBy("note").count(), [("a, b", 1000), ('5" disk', 1)])


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_edge_cases_parse_identically_in_single_and_multi_line_modes(
    spark, tmp_path, configure, multi_line
):
    configure({MULTI_LINE_SETTING: multi_line})
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(
            '\ufeffid,"a,b",ID\r\n1,5",""\r\n\r\n#2\r\n3," x ",é'.encode()
        )
    df = read_csv_text(spark, str(tmp_path))
    assert df.columns == ["id", "a,b", "ID__2"]
    assert_same_rows(df, [("1", '5"', None), ("#2", None, None), ("3", " x ", "é")] * 2)
    (tmp_path / "c.csv").write_text("other,header\n1,2\n")
    with pytest.raises(Exception, match=r"c\.csv"):
        read_table(spark, str(tmp_path))


def test_schema_columns_are_matched_by_name_and_validated(spark, tmp_path):
    header = "transaction_date,transaction_amount,transaction_id,customer_id"
    (tmp_path / "good.csv").write_text(
        f"{header}\n2024-05-01T10:00:00+03:00,2.5,7.0,1\n"
    )
    (tmp_path / "bad.csv").write_text(f"{header}\nx,2.5,7,1\n")
    assert_same_rows(
        read_table(spark, str(tmp_path / "good.csv"), LEDGER_SCHEMA),
        [(ts("2024-05-01 10:00"), 2.5, 7, 1)],
    )
    with pytest.raises(
        ValueError, match="age, income, gender, education, marital_status$"
    ):
        read_table(spark, str(tmp_path / "good.csv"), HISTORY_SCHEMA)
    with pytest.raises(Exception, match="transaction_date is not a readable"):
        read_table(spark, str(tmp_path / "bad.csv"), LEDGER_SCHEMA).collect()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent"))


def test_timestamps_are_parsed_with_custom_format(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{','.join(LEDGER_SCHEMA.names)}\n1,7,2.5,03/10/2024 02:30\n"
    )
    df = read_table(spark, str(tmp_path), LEDGER_SCHEMA, time_format="MM/dd/yyyy HH:mm")
    assert_same_rows(df, [(1, 7, 2.5, ts("2024-03-10 02:30"))])


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("a ,\"\\\n\r\t#é未'", k=rng.randrange(1, 7)))
        for _ in range(2000)
    ]
    texts += ["NA", "x" * 50_000]
    amounts = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, INF, -INF, None]
    timestamps = [
        ts("2024-03-10 02:30:00.000001"),
        ts("0001-01-01"),
        ts("9999-12-31 23:59:59.999999"),
        None,
    ]
    rows = [
        (
            2**63 - 1,
            txn_id,
            rng.choice(amounts),
            rng.choice(timestamps),
            None,
            rng.random(),
            text,
            None,
            text,
            None,
        )
        for txn_id, text in enumerate(texts)
    ]
    write_csv(transactions(spark, rows), str(tmp_path / "out"))
    assert (
        sorted(
            collect_rows(
                read_written_csv(spark, str(tmp_path / "out"), TRANSACTIONS_SCHEMA)
            ),
            key=lambda row: row[1],
        )
        == rows
    )
    generic_reader_df = read_table(
        spark, str(tmp_path / "out"), TRANSACTIONS_SCHEMA
    ).where("transaction_id < 2000")
    assert (
        sorted(collect_rows(generic_reader_df), key=lambda row: row[1]) == rows[:2000]
    )


def test_export_rerun_overwrites_previous_output(spark, tmp_path):
    for run, rows in enumerate(
        [[(1,), (2,)], [(None, None, NAN, None, None, None, "")]]
    ):
        transactions(spark, rows).write.parquet(str(tmp_path / f"in{run}"))
        export_csv(spark, str(tmp_path / f"in{run}"), str(tmp_path / "new" / "export"))
    assert_same_rows(
        read_written_csv(spark, str(tmp_path / "new" / "export"), TRANSACTIONS_SCHEMA),
        [(None,) * 10],
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    for name, count in (("long.csv", 1500), ("short.csv", 3), ("other.csv", 230)):
        (tmp_path / name).write_text(
            "".join(
                f"{line_no}\n" if line_no % 9 else "\n"
                for line_no in range(1, count + 1)
            )
        )
    lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 1733
    assert all(
        line["line_text"] == (str(line["line_no"]) if line["line_no"] % 9 else "")
        for line in lines
    )


@pytest.fixture
def exports(tmp_path):
    files = {
        "plain.csv": [
            HEADER,
            VALID_LINE,
            "",
            "2,11",
            f"{VALID_LINE},extra",
            '3,12,"open',
            "4,13,forty,2024-02-30",
            HEADER,
            "5,14,1,2024-05-01,1,1,a,b,c,2147483648",
        ],
        "shuffled.csv": [
            '"note",' + ",".join(reversed(HISTORY_SCHEMA.names)) + ",age",
            'n, m,"e,""x""",,,20,,,,6,99',
        ],
        "misnamed.csv": [HEADER.replace("income", "Income"), VALID_LINE],
        "unreadable.csv": ['"' + HEADER, VALID_LINE],
        "header_only.csv": [HEADER],
    }
    (tmp_path / "exports").mkdir()
    for name, lines in files.items():
        (tmp_path / "exports" / name).write_text("\n".join(lines) + "\n")
    return str(tmp_path / "exports")


def with_file_basenames(df):
    return df.selectExpr(
        "substring_index(file_name, '/', -1) AS name", "* EXCEPT (file_name)"
    )


def test_ingestion_quarantines_invalid_lines_and_is_idempotent(
    spark, exports, tmp_path
):
    store = TransactionStore(spark, str(tmp_path / "store"))
    ingest_csv(spark, f"{exports}/plain.csv", str(tmp_path / "store"))
    ingest_csv(spark, exports, str(tmp_path / "store"))
    ledger_df = ingest_csv(spark, exports, str(tmp_path / "store"))

    assert_same_rows(
        with_file_basenames(store.transactions()),
        [
            (
                "plain.csv",
                2,
                1,
                10,
                2.5,
                ts("2024-05-01 10:00"),
                35,
                1000.0,
                "Woman",
                None,
                "x",
                0,
            ),
            ("plain.csv", 4, 2, 11, *[None] * 8),
            (
                "shuffled.csv",
                2,
                6,
                None,
                None,
                None,
                20,
                None,
                None,
                'e,"x"',
                " m",
                None,
            ),
        ],
    )
    assert_same_rows(
        with_file_basenames(store.quarantine()).drop("line_text"),
        [
            ("plain.csv", 5, "bad_shape", None),
            ("plain.csv", 6, "bad_shape", None),
            ("plain.csv", 7, "bad_value", "transaction_amount"),
            ("plain.csv", 8, "bad_value", "customer_id"),
            ("plain.csv", 9, "bad_value", "target"),
            ("misnamed.csv", 2, "missing_column", "income"),
            ("unreadable.csv", 2, "missing_column", "customer_id"),
        ],
    )
    ledger_by_file = collect_by_key(with_file_basenames(ledger_df), "name")
    assert ledger_df.count() == 5
    assert ledger_by_file["plain.csv"][1:] == (2, 5, 1, 2.5, ts("2024-05-01 10:00"))
    assert ledger_by_file["header_only.csv"][1:] == (0, 0, 0, 0.0, None)


def test_type_inference_skips_files_with_malformed_headers(spark, exports):
    columns = collect_by_key(
        with_file_basenames(infer_column_types(read_lines(spark, exports))),
        "name",
        "column_no",
    )
    assert not any(name == "unreadable.csv" for name, _ in columns)
    assert columns["header_only.csv", 1][2:] == ("customer_id", "string", 0, 0)
    assert [columns["shuffled.csv", column_no][2:] for column_no in (1, 5, 6)] == [
        ("note", "string", 1, 0),
        ("income", "double", 1, 1),
        ("age", "bigint", 1, 0),
    ]


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path):
    def write_then_fail(path):
        make_single_column_df(spark, [2.0]).write.parquet(path)
        raise InterruptedError

    publish_output(
        spark, str(tmp_path), make_single_column_df(spark, [1.0]).write.parquet
    )
    with pytest.raises(InterruptedError):
        publish_output(spark, str(tmp_path), write_then_fail)
    assert_same_rows(read_table(spark, str(tmp_path)), [(1.0,)])
    publish_output(
        spark, str(tmp_path), make_single_column_df(spark, [3.0]).write.parquet
    )
    assert_same_rows(read_table(spark, str(tmp_path)), [(3.0,)])
    assert_same_rows(
        CommitLog(spark, str(tmp_path)).read_all("x double"), [(1.0,), (3.0,)]
    )


def test_superseded_outputs_are_listed_and_current_path_is_logged(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "txnscore")
    *old_paths, current_path = (
        publish_output(
            spark, str(tmp_path), make_single_column_df(spark, [run]).write.parquet
        )
        for run in (1.0, 2.0, 3.0)
    )
    assert superseded(spark, str(tmp_path)) == old_paths and caplog.messages[
        -1
    ].endswith(current_path)
    assert_same_rows(spark.read.parquet(current_path), [(3.0,)])
    append_only_log = CommitLog(spark, str(tmp_path / "log"))
    for _ in range(2):
        append_only_log.add("load", lambda _: None)
    assert superseded(spark, append_only_log.root) == []


def test_keyed_table_compacts_old_loads_and_skips_replayed_load_ids(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), make_deduplicator(["key"]))
    for load in range(18):
        table.merge(
            f"load-{load}",
            create_small_dataframe(
                spark, [(load % 5, load)] + [(9, -1)] * (load == 0), "key int, x int"
            ),
        )
    table.merge("load-3", create_small_dataframe(spark, [(3, 99)], "key int, x int"))
    assert_same_rows(
        table.read(), [(0, 15), (1, 16), (2, 17), (3, 13), (4, 14), (9, -1)]
    )
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 3
