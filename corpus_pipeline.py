"""Five-stage pipeline that turns a raw corpus into training sequences of 2,048 tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last preserve the input schema. The first stage drops texts that are null
or contain no letters, and the third drops duplicate rows. An empty corpus produces no sequences.

Usage: ``spark-submit corpus_pipeline.py <table directory> <output path>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from txnscore.functions.columns import named
from txnscore.llm.decontamination import find_contamination
from txnscore.llm.language_id import (
    UNDETERMINED,
    fit_language_tagger,
    identify_languages,
)
from txnscore.llm.line_dedup import drop_frequent_lines
from txnscore.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from txnscore.llm.queries import (
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    held_out,
    load_partitioned_documents,
)
from txnscore.llm.simhash import drop_near_duplicates
from txnscore.llm.tokens import resolve_tokenizer_path
from txnscore.runtime import materialize_columnar
from txnscore.sources.commits import publish_output
from txnscore.sources.tables import load_table

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one language. The tagger is trained on the corpus's ``lang`` column."""
    tagged_df = identify_languages(
        _nest_other_columns(docs), fit_language_tagger(docs.where(~held_out()))
    )
    return _unnest_other_columns(
        tagged_df.where(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SHARE)
        ),
        docs,
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that occur in five or more documents, and recompute ``n_chars`` for modified documents."""
    stripped_df = drop_frequent_lines(
        _nest_other_columns(docs), min_documents=5, min_length=40
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
            col("others.n_chars")
        )
        stripped_df = stripped_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unnest_other_columns(stripped_df, docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    contamination_df = find_contamination(
        _nest_other_columns(docs), load_table(spark, sf_dir, "benchmark"), window=10
    )
    return _unnest_other_columns(contamination_df.where(col("n_hit") == 0), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids, checksum, sequence id and offset."""
    pieces_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, end_id=0
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load_partitioned_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_columnar(stage(spark, docs, sf_dir))
    return docs


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all non-text columns in a struct so operators cannot overwrite them."""
    other_columns = [named(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", struct(*other_columns).alias("others"))


def _unnest_other_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_path", help="where to publish the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    print(
        publish_output(
            spark,
            args.output_path,
            assemble_sequences(run(spark, args.tables)).write.parquet,
        )
    )


if __name__ == "__main__":
    main()
