"""Test the corpus pipeline on sample documents with injected synthetic data quality issues."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, lit

import corpus_pipeline
from tests.comparison import collect_rows
from txnscore.runtime import materialize_columnar, create_small_dataframe
from txnscore.sources.tables import load_table

BANNER = "This line is a banner that many of the documents share."


def test_each_stage_processes_previous_stage_output(spark, tiny_tables):
    source_df = load_table(spark, tiny_tables, "documents")
    benchmark_text = max(
        (
            text
            for (text,) in collect_rows(
                load_table(spark, tiny_tables, "benchmark").select("text")
            )
        ),
        key=len,
    )
    longest_doc = (
        source_df.where("lang = 'en'").orderBy(desc("n_chars"), "doc_id").first()
    )
    words = longest_doc["text"].split()
    unique_texts = [" ".join(words[start::7][:150]) for start in range(7)]
    injected_texts = {
        1000: None,
        1001: "12345 67890",
        **{1010 + i: f"{BANNER}\n{unique_texts[i]}" for i in range(5)},
        1020: unique_texts[0]
        .upper()
        .translate(
            {ord(char.upper()): char for char in unique_texts[0] if not char.isascii()}
        ),
        1030: f"{unique_texts[5]} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "en", "planted", len(text or ""))
        for doc_id, text in injected_texts.items()
    ]
    injected_df = create_small_dataframe(
        spark,
        [*rows, *[(1040, unique_texts[6], None, None, None)] * 2],
        source_df.schema.toDDL(),
    )
    docs = source_df.union(injected_df).withColumns(
        dict.fromkeys(("score", "n_lines", "spans", "others", "row"), lit("own"))
    )

    schema, rows_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_columnar(stage(spark, docs, tiny_tables))
        assert docs.dtypes == schema
        rows_by_stage.append(
            sorted(
                collect_rows(
                    docs.where("doc_id >= 1000 AND score = 'own'").select(
                        "doc_id", "text", "n_chars"
                    )
                )
            )
        )
    retained_ids = [1010, 1011, 1012, 1013, 1014]
    assert [[row[0] for row in rows] for rows in rows_by_stage] == [
        [*retained_ids, 1020, 1030, 1040, 1040],
        [*retained_ids, 1020, 1030, 1040, 1040],
        [*retained_ids, 1030, 1040],
        [*retained_ids, 1040],
    ]
    assert rows_by_stage[1][0] == (
        1010,
        unique_texts[0],
        len(unique_texts[0]),
    ) and rows_by_stage[1][4][1].startswith(BANNER)

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_tables)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert set(collect_rows(packed_df.select("doc_id"))) == set(
        collect_rows(docs.select("doc_id"))
    )
    assert docs.count() > 0.85 * source_df.count()


@pytest.mark.parametrize("rows", [0, 40])
def test_job_publishes_training_sequences(spark, tiny_tables, tmp_path, capsys, rows):
    for table_name in ("documents", "benchmark"):
        load_table(spark, tiny_tables, table_name).limit(rows).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "output")])
    sequences = spark.read.parquet(capsys.readouterr().out.strip()).collect()
    assert all(
        4 * row["offsets"][-1] < len(row["ids"]) <= 4 * 2048 for row in sequences
    )
    assert (
        0.8 * rows
        <= len({doc_id for row in sequences for doc_id in row["doc_ids"]})
        <= rows
    )
