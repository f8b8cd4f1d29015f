"""Detect benchmark contamination in a training corpus using one FM-index per shard.

Each task splits its documents into shards of bounded size and indexes them locally. The benchmark phrases are
broadcast, so searching needs no shuffle. Phrases are matched by backward search and located with the sampled
suffix array, and their occurrences are merged into spans to remove.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_set,
    concat_ws,
    flatten,
    length,
    lit,
    octet_length,
    pmod,
    size,
    substring,
    when,
    xxhash64,
    zip_with,
)

from txnscore.functions.columns import evaluate_once
from txnscore.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    group_by_segment,
    merge_spans,
    concat_ranges,
    to_struct_array,
)
from txnscore.llm.corpus import (
    TEXT,
    TEXT_KEY,
    nest_rows,
    unnest_rows,
    broadcast_by_value,
    make_text_udf,
)
from txnscore.llm.fm_index import FMIndex
from txnscore.llm.words import NOT_ALPHANUMERIC, Words
from txnscore.operators.joins import lookup_join
from txnscore.runtime import materialize_columnar
from txnscore.schemas import require_columns

# Symbol 0 is the index's sentinel, 1 is the document separator, and word ids start at 2.
_END_OF_DOCUMENT = 1
_FIRST_WORD = 2
_MATCHES_DDL = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " spans: array<struct<first: int, stop: int, start: int, end: int>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words of each document covered by an n-gram of ``window`` words from a benchmark item.

    The benchmark needs ``item_id`` and ``text`` columns; an item shorter than ``window`` is matched whole. Text is
    split on ASCII punctuation, whitespace and control characters, and only A-Z is lowercased. Adds ``n_words``,
    ``n_hit`` (the matched word count), the distinct matching ``item_ids`` (as sorted strings), and the merged ``spans``,
    each with word offsets ``[first, stop)`` and code point offsets ``[start, end)``.

    Null text in either table is treated as empty. Every row gets a result, including duplicates and null ids. An item
    with a null id still matches but is omitted from ``item_ids``. An empty benchmark matches nothing.

    The benchmark's size is computed first, and it is broadcast in blocks of about ``block_bytes`` of text, with one
    corpus scan per block. Only matches are materialized between scans, and they are joined back to the corpus once.
    ``block_bytes`` and ``shard_bytes`` (the text size per index) affect only the execution plan, not the results.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    require_columns(benchmark, ("item_id", "text"), "the benchmark")
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def broadcast_phrases(block: int) -> Broadcast:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        return broadcast_by_value(
            docs.sparkSession, _Phrases.of(block_items.toArrow(), window)
        )

    corpus = nest_rows(docs).withColumn(
        "earlier", lit(None).cast(f"array<{_MATCHES_DDL}>")
    )
    if num_blocks > 1:
        match_dfs = [
            _materialize_matches(corpus, broadcast_phrases(block), shard_bytes)
            for block in range(num_blocks - 1)
        ]
        earlier_matches = (
            reduce(DataFrame.union, match_dfs)
            .groupBy(*TEXT_KEY)
            .agg(collect_set("found").alias("earlier"))
        )
        corpus = lookup_join(
            corpus.drop("earlier"), materialize_columnar(earlier_matches), TEXT_KEY
        )
    return unnest_rows(
        _search_phrase_block(corpus, broadcast_phrases(num_blocks - 1), shard_bytes),
        "found.*",
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` reported by :func:`find_contamination` from ``text``, keeping surrounding separators."""
    keep_starts = array_prepend(spans["end"], 0)
    keep_ends = array_append(spans["start"], length(text))
    parts = zip_with(
        keep_starts,
        keep_ends,
        lambda start, end: substring(text, start + 1, end - start),
    )
    return when(size(spans) > 0, array_join(parts, "")).otherwise(text)


@dataclass(frozen=True)
class _Phrases:
    """Distinct benchmark n-grams encoded as ``vocabulary`` indices, with the ids of the items containing each."""

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    item_ids: pa.ListArray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        words = Words.split(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True
        )
        vocabulary, codes = words.vocabulary()
        starts, lengths, item_idx = words.shingles(window)
        ngrams = to_binary_array(
            codes[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths) * codes.itemsize,
        ).dictionary_encode()
        data, offsets = from_binary_array(ngrams.dictionary)
        phrase_idx, item_idx = np.divmod(
            np.unique(ngrams.indices.to_numpy() * np.int64(len(items)) + item_idx),
            len(items),
        )
        item_ids = group_by_segment(
            items["item_id"].combine_chunks().take(item_idx),
            phrase_idx,
            len(offsets) - 1,
        )
        return cls(
            vocabulary,
            np.frombuffer(data, codes.dtype),
            offsets // codes.itemsize,
            item_ids,
        )


def _search_phrase_block(
    corpus: DataFrame, phrases: Broadcast, shard_bytes: int
) -> DataFrame:
    """Add a ``found`` column with the matches for one phrase block, merged with each row's ``earlier`` matches."""
    search_udf = make_text_udf(
        partial(_search_shard, phrases=phrases), _MATCHES_DDL, shard_bytes
    )
    matches = search_udf(TEXT, flatten("earlier.spans"), flatten("earlier.item_ids"))
    return corpus.withColumn("found", evaluate_once(matches))


def _materialize_matches(
    corpus: DataFrame, phrases: Broadcast, shard_bytes: int
) -> DataFrame:
    """Materialize the results for documents with at least one match, then destroy the ``phrases`` broadcast."""
    matched_docs = _search_phrase_block(corpus, phrases, shard_bytes).where(
        col("found.n_hit") > 0
    )
    matches = materialize_columnar(matched_docs.select(*TEXT_KEY, "found"))
    phrases.destroy()
    return matches


def _search_shard(
    texts: pa.Array,
    earlier_spans: pa.ListArray,
    earlier_items: pa.ListArray,
    phrases: Broadcast,
) -> pa.Array:
    """Index the texts, search for one block of phrases, and merge the matches with those from earlier blocks."""
    queries: _Phrases = phrases.value
    words = Words.split(texts, NOT_ALPHANUMERIC, lower=True)
    vocabulary, codes = words.vocabulary()
    index = FMIndex(np.insert(codes + _FIRST_WORD, words.bounds[1:], _END_OF_DOCUMENT))
    symbols = (
        pc.add(pc.index_in(queries.vocabulary, vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    phrase_idx, positions = index.occurrences(symbols[queries.words], queries.bounds)
    doc_idx = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    starts, stops = words.listed_spans(earlier_spans)
    starts = np.append(starts, positions - doc_idx)
    stops = np.append(stops, positions - doc_idx + np.diff(queries.bounds)[phrase_idx])
    starts, stops = merge_spans(starts, stops, words.text_of(starts))
    span_doc_idx, (char_starts, char_ends) = words.text_of(
        starts
    ), words.character_spans(starts, stops)
    spans = to_struct_array(
        first=starts - words.bounds[span_doc_idx],
        stop=stops - words.bounds[span_doc_idx],
        start=char_starts,
        end=char_ends,
    )

    item_ids = [set(ids or ()) for ids in earlier_items.to_pylist()]
    phrase_idx, doc_idx = np.divmod(
        np.unique(phrase_idx * len(texts) + doc_idx), len(texts)
    )
    for i, ids in zip(
        doc_idx.tolist(),
        queries.item_ids.take(phrase_idx).to_numpy(zero_copy_only=False),
    ):
        item_ids[i].update(ids)
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(span_doc_idx, stops - starts, len(texts)).astype(np.int64),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        spans=group_by_segment(spans, span_doc_idx, len(texts)),
    )
