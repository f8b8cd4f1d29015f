"""Full-table queries that run the corpus operators with production settings, each as ``query(spark, data_dir)``.

Texts and token ids are reported as digests. Where an equivalent SQL query exists, it follows the function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    equal_null,
    isnotnull,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    when,
)

from txnscore.llm.decontamination import find_contamination
from txnscore.llm.embedding_dedup import embedding_components
from txnscore.llm.language_id import fit_language_tagger, identify_languages
from txnscore.llm.license_scan import scan_licenses
from txnscore.llm.line_dedup import drop_frequent_lines
from txnscore.llm.packing import tokenize_into_pieces, pack_pieces
from txnscore.llm.quality import fit_quality_model, grade_documents
from txnscore.llm.simhash import simhash_components
from txnscore.llm.substring_dedup import remove_repeated_passages
from txnscore.llm.token_store import read_tokens, write_tokens
from txnscore.llm.tokens import resolve_tokenizer_path
from txnscore.operators.joins import lookup_join
from txnscore.runtime import materialize, new_scratch_path, ensure_parallelism
from txnscore.sources.tables import load_table

STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
CLEAN_GRADE = 2


def load_partitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents for expensive per-text processing, repartitioning small tables to use all cores."""
    return ensure_parallelism(load_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, chosen by id hash. Null ids are never held out from training."""
    return equal_null(crc32(col("doc_id").cast("string").cast("binary")) % 5, lit(0))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    components_df = simhash_components(
        load_partitioned_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9, its component, and whether it is kept."""
    return embedding_components(
        load_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


COSINE_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def compressed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a Re-Pair token store, then read them back and summarize each one."""
    store_path = new_scratch_path(spark, "tokens")
    write_tokens(
        load_table(spark, data_dir, "documents"),
        store_path,
        resolve_tokenizer_path(STORAGE_TOKENIZER),
        end_id=0,
    )
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack document pieces into 2,048-token sequences and return each piece's placement."""
    docs = load_partitioned_documents(spark, data_dir)
    pieces_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count, using a tagger trained without the holdout split."""
    tagger = fit_language_tagger(
        load_table(spark, data_dir, "documents").where(~held_out())
    )
    tagged_df = identify_languages(load_partitioned_documents(spark, data_dir), tagger)
    return tagged_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that also occur in a document with a smaller id, and summarize the remaining text."""
    deduped_df = remove_repeated_passages(
        load_partitioned_documents(spark, data_dir), window=50
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= n_words
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters that occur in at least 5 documents, and summarize the remaining text."""
    deduped_df = drop_frequent_lines(
        load_table(spark, data_dir, "documents"), min_documents=5, min_length=40
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), frequent AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR doc_id = keeper), ''))
           AS kept_sha256
FROM lines LEFT JOIN frequent USING (key) GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-gram overlaps with benchmark items, and summarize the matched items."""
    docs = load_partitioned_documents(spark, data_dir)
    benchmark_df = load_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_HITS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.width)) AS word
        FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
    ) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-coverage license and all detected license notices."""
    scanned_df = scan_licenses(load_table(spark, data_dir, "documents"))
    notice_cols = size("notices").alias("n_notices"), to_json("notices").alias(
        "notices"
    )
    return scanned_df.select("doc_id", "license", "terms", "coverage", *notice_cols)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely both well written and non-toxic.

    The grades are 0 for toxic, 1 for poorly written and 2 for clean. Holdout labels are excluded from training.
    """
    docs, labels_df = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    grade = F.min(
        when(col("toxic") == 1, 0).when(col("toxic") == 0, col("quality") + 1)
    )
    grades_df = materialize(
        labels_df.where(isnotnull("doc_id") & ~held_out())
        .groupBy("doc_id")
        .agg(grade.alias("grade"))
    )
    model = fit_quality_model(
        lookup_join(docs.select("doc_id", "text"), grades_df, ["doc_id"])
    )
    graded_df = grade_documents(docs, model, min_grade=CLEAN_GRADE, min_probability=0.5)
    return graded_df.select(
        "doc_id", "expected_grade", "tail_probability", col("selected").alias("kept")
    )
