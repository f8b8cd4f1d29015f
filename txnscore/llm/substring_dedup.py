"""Exact substring deduplication across documents using Aho-Corasick automata.

1. Find candidates. Each word window is represented by its seed (minimizer), the smallest hash of the shorter
   n-grams inside it. Equal windows have equal seeds, so only excerpts whose seeds occur under multiple document
   ids can contain a duplicate.
2. Confirm. The windows of those excerpts are counted by hash. Repeated windows that always co-occur are merged
   into a passage. Any duplicate, even a partial one, is then a union of whole passages.
3. Compile. The passages are partitioned into shards of bounded size, and an automaton is built for each shard.
4. Match. The excerpts of all documents are streamed through the automata, and each match is verified word for
   word against its passage. An excerpt is routed only to shards with a passage that could start in it, which
   keeps the work linear in the corpus size.

Counts use map-side aggregation and skewed shards are replicated, so no hot passage or group of duplicates ends up
in a single task. A 64-bit hash collision could cause a missed duplicate, but never an incorrect removal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txnscore.functions.columns import evaluate_once
from txnscore.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    group_by_segment,
    merge_spans,
    concat_ranges,
    to_struct_array,
    find_run_offsets,
    splitmix64_mix,
)
from txnscore.llm.corpus import (
    TEXT,
    TEXT_KEY,
    nest_rows,
    unnest_rows,
    make_text_udf,
    text_slices,
)
from txnscore.llm.words import WHITESPACE, Words
from txnscore.operators.joins import lookup_join
from txnscore.runtime import materialize, materialize_columnar

# Capping excerpt length bounds both downstream group sizes and automaton depth.
_EXCERPT_WINDOWS = 1024
# Each salt bucket (the "lane" column) scans this many times as many words as its automaton contains.
_PROBES_PER_BUCKET = 4
_SPANS_DDL = "array<struct<first: int, stop: int>>"
_OCCURRENCES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "first": pa.int32(),
        "stop": pa.int32(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_words: int = 250_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched on the input, before any
    removal. ``text`` is replaced by the remaining words joined by single spaces. Adds ``n_words``, ``n_removed``
    and ``removed`` (half-open spans of word positions).

    Null texts are treated as empty, and all input rows are preserved. Duplicates within a text, or between rows
    with the same id, are kept. Rows with null ids are excluded from matching. ``shard_words`` sets the automaton
    size and affects only the execution plan.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus_df = nest_rows(docs)
    excerpts_df = _find_candidate_excerpts(corpus_df, window)
    matches_df = _find_duplicate_spans(
        excerpts_df, _find_repeated_passages(excerpts_df, window), window, shard_words
    )
    spans_df = materialize(
        matches_df.groupBy(*TEXT_KEY).agg(
            collect_set(struct("first", "stop")).alias("spans")
        )
    )
    remove_udf = make_text_udf(
        _remove_spans,
        f"struct<text: binary, n_words: bigint, n_removed: bigint, removed: {_SPANS_DDL}>",
    )
    result_df = lookup_join(corpus_df, spans_df, TEXT_KEY).withColumn(
        "cut", evaluate_once(remove_udf(TEXT, "spans"))
    )
    deduped_text = col("cut.text").cast("string").alias("text")
    return unnest_rows(
        result_df, deduped_text, "cut.n_words", "cut.n_removed", "cut.removed"
    )


def _find_candidate_excerpts(corpus_df: DataFrame, window: int) -> DataFrame:
    """Return runs of windows with shared seeds: the ``excerpt`` id, ``first`` word position, ``size`` and ``words``."""
    seeds_udf = make_text_udf(
        partial(_compute_seeds, window=window),
        "array<struct<seed: bigint, first: int, stop: int>>",
    )
    seeds_df = materialize_columnar(
        corpus_df.where(isnotnull("doc_id")).select(*TEXT_KEY, inline(seeds_udf(TEXT)))
    )
    counts_df = seeds_df.groupBy("seed").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"), count("*").alias("rows")
    )
    flagged_df = lookup_join(
        seeds_df,
        materialize_columnar(counts_df.where("shared")),
        ["seed"],
        rows_per_key="rows",
    )
    candidates_df = (
        flagged_df.where("shared")
        .groupBy(*TEXT_KEY)
        .agg(collect_set(struct("first", "stop")).alias("spans"))
    )

    extract_udf = make_text_udf(
        partial(_extract_excerpts, window=window),
        "array<struct<first: int, size: int, words: binary>>",
    )
    texts_df = lookup_join(
        corpus_df, materialize_columnar(candidates_df), TEXT_KEY
    ).where(isnotnull("spans"))
    excerpts_df = texts_df.select(*TEXT_KEY, inline(extract_udf(TEXT, "spans")))
    return materialize_columnar(
        excerpts_df.withColumn("excerpt", monotonically_increasing_id())
    )


def _explode_windows(excerpts_df: DataFrame, window: int) -> DataFrame:
    """Return one row per window: its excerpt offset ``at``, its ``hash``, and the ``next`` hash (0 if none)."""
    hashes_udf = make_text_udf(
        partial(_window_hashes, window=window),
        "array<struct<hash: bigint, next: bigint>>",
    )
    exploded_df = excerpts_df.select(
        "doc_id",
        "excerpt",
        "size",
        posexplode(hashes_udf("words")).alias("at", "window"),
    )
    return exploded_df.select("doc_id", "excerpt", "size", "at", "window.*")


def _find_repeated_passages(excerpts_df: DataFrame, window: int) -> DataFrame:
    """Return each repeated ``passage``, its ``size`` in words, first window's ``hash`` and smallest id (``owner``)."""
    counts_df = (
        _explode_windows(excerpts_df, window)
        .groupBy("hash")
        .agg(
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("latest"),
            F.min(col("excerpt") * _EXCERPT_WINDOWS + col("at")).alias("place"),
            count("*").alias("rows"),
            (F.min("next") == F.max("next")).alias("one_way_on"),
        )
    )
    packed_position = col("place")
    repeated_df = counts_df.where(col("owner") < col("latest")).withColumns(
        {
            "excerpt": expr(f"place DIV {_EXCERPT_WINDOWS}"),
            "at": (packed_position % _EXCERPT_WINDOWS).cast("int"),
        }
    )
    # If a window has a unique successor with the same frequency, the two always co-occur.
    window_spec = Window.partitionBy("excerpt").orderBy("at")
    is_chained = lag("one_way_on").over(window_spec) & (
        lag("rows").over(window_spec) == col("rows")
    )
    is_head = ~coalesce(
        is_chained & (lag("at").over(window_spec) == col("at") - 1), lit(False)
    )
    with_head_df = repeated_df.withColumn("head", when(is_head, col("at"))).withColumn(
        "head", F.max("head").over(window_spec)
    )
    chains_df = with_head_df.groupBy("excerpt", "head").agg(
        min_by("hash", "at").alias("hash"),
        F.min("owner").alias("owner"),
        (count("*") + window - 1).alias("size"),
    )
    chain_struct = struct("head", "hash", "owner", "size")
    excerpt_chains_df = chains_df.groupBy("excerpt").agg(
        collect_list(chain_struct).alias("chains")
    )
    sources_df = lookup_join(
        excerpts_df.select("excerpt", "words"),
        materialize_columnar(excerpt_chains_df),
        ["excerpt"],
    )
    exploded_df = sources_df.select(
        col("excerpt").alias("source"), "words", inline("chains")
    )
    passage = expr(
        "binary(substring_index(substring_index(string(words), ' ', int(head + size)), ' ', -int(size)))"
    )
    return materialize_columnar(
        exploded_df.select("source", "hash", "owner", "size", passage.alias("passage"))
    )


def _find_duplicate_spans(
    excerpts_df: DataFrame, passages_df: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Find the spans (``first``, ``stop``) of each text that match a passage from a document with a smaller id."""
    n_shards = math.ceil((passages_df.agg(F.sum("size")).first()[0] or 1) / shard_words)
    # Co-locate passages from the same excerpt, so a duplicate of that excerpt is routed to only one shard.
    sharded_df = passages_df.withColumn(
        "shard", pmod(xxhash64("source"), lit(n_shards))
    )
    heads_df = lookup_join(
        _explode_windows(excerpts_df, window),
        sharded_df.select("hash", "shard", "owner"),
        ["hash"],
    )
    candidates_df = materialize(
        heads_df.where(col("owner") < col("doc_id"))
        .select("excerpt", "size", "shard")
        .distinct()
    )
    n_salts = ceil(F.sum("size") / (_PROBES_PER_BUCKET * shard_words))
    salt_counts_df = materialize(
        candidates_df.groupBy("shard").agg(n_salts.alias("lanes"))
    )

    salted_df = lookup_join(candidates_df, salt_counts_df, ["shard"]).withColumn(
        "lane", pmod(xxhash64("excerpt"), "lanes")
    )
    routes_df = materialize(
        salted_df.groupBy("excerpt").agg(
            collect_list(struct("shard", "lane")).alias("routes")
        )
    )
    probes_df = lookup_join(excerpts_df, routes_df, ["excerpt"]).select(
        inline("routes"), *TEXT_KEY, "first", "words"
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    replicas_df = lookup_join(sharded_df, salt_counts_df, ["shard"]).select(
        "shard", all_salts, "owner", "passage"
    )
    cogrouped = replicas_df.groupBy("shard", "lane").cogroup(
        probes_df.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        _match_passages, from_arrow_schema(_OCCURRENCES_SCHEMA)
    )


def _phrase_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words by combining the hashes of n-grams of doubling length."""
    hashes, width = word_hashes, 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = splitmix64_mix(hashes[:-step]) + hashes[step:]
        width = width + step
    return hashes.view(np.int64)


def _window_starts(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the text index of every window that lies within a single text."""
    counts = np.maximum(words.counts - window + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def _compute_seeds(texts: pa.Array, window: int) -> pa.Array:
    """Return each text's runs of windows with the same seed, as half-open spans of window start positions."""
    words = Words.split(texts, WHITESPACE)
    width = math.ceil(window / 4)
    min_hashes = _phrase_hashes(words.hashes(), width)
    while width < window:
        step = min(width - math.ceil(window / 4) + 1, window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    window_starts, text_idx = _window_starts(words, window)
    run_offsets = find_run_offsets(min_hashes[window_starts], text_idx)
    run_starts = window_starts[run_offsets[:-1]]
    text_idx = text_idx[run_offsets[:-1]]
    starts = run_starts - words.bounds[text_idx]
    return group_by_segment(
        to_struct_array(
            seed=min_hashes[run_starts],
            first=starts,
            stop=starts + np.diff(run_offsets),
        ),
        text_idx,
        len(texts),
    )


def _extract_excerpts(texts: pa.Array, spans: pa.ListArray, window: int) -> pa.Array:
    words = Words.split(texts, WHITESPACE)
    buffer, offsets = words.spaced()
    starts, stops = words.listed_spans(spans)
    n_chunks = -(-(stops - starts) // _EXCERPT_WINDOWS)
    starts = np.repeat(starts, n_chunks) + _EXCERPT_WINDOWS * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    stops = (
        np.minimum(starts + _EXCERPT_WINDOWS, np.repeat(stops, n_chunks)) + window - 1
    )
    contents = pa.array(
        [
            buffer[start : end - 1]
            for start, end in zip(offsets[starts], offsets[stops])
        ],
        pa.binary(),
    )
    text_idx = words.text_of(starts)
    excerpts = to_struct_array(
        first=starts - words.bounds[text_idx], size=stops - starts, words=contents
    )
    return group_by_segment(excerpts, text_idx, len(texts))


def _window_hashes(texts: pa.Array, window: int) -> pa.Array:
    words = Words.split(texts, WHITESPACE)
    starts, text_idx = _window_starts(words, window)
    hashes = _phrase_hashes(words.hashes(), window)[starts]
    next_hashes = np.zeros_like(hashes)
    next_hashes[:-1] = hashes[1:] * (text_idx[1:] == text_idx[:-1])
    return group_by_segment(
        to_struct_array(hash=hashes, next=next_hashes), text_idx, len(texts)
    )


def _encode_as_letters(words: Words) -> str:
    """Hash each word to one of 16 letters. The automaton scans child nodes linearly, so a small alphabet is faster."""
    return (words.hashes() % 16 + ord("a")).astype(np.uint8).tobytes().decode()


def _build_automaton(patterns: pa.Table) -> ahocorasick.Automaton:
    """Build an automaton mapping each letter-encoded key to the size, owner and bytes of all passages with that key."""
    words = Words.split(patterns["passage"].combine_chunks(), WHITESPACE)
    encoded = _encode_as_letters(words)
    offsets = words.bounds.tolist()
    automaton = ahocorasick.Automaton()
    owner_ids = patterns["owner"].to_pylist()
    passages = patterns["passage"].to_pylist()
    for start, stop, owner_id, passage in zip(
        offsets, offsets[1:], owner_ids, passages
    ):
        key = encoded[start:stop]
        automaton.add_word(
            key, (*automaton.get(key, ()), (stop - start, owner_id, passage))
        )
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, words: Words
) -> Iterator[tuple[int, int, int]]:
    """Yield the start and stop word indices and owner id of each verified match. Words must be one space apart."""
    starts = memoryview(words.starts)
    ends = memoryview(words.ends)
    for last_idx, candidates in automaton.iter(_encode_as_letters(words)):
        for size, owner_id, passage in candidates:
            if words.data[starts[last_idx - size + 1] : ends[last_idx]] == passage:
                yield last_idx - size + 1, last_idx + 1, owner_id


def _match_passages(patterns: pa.Table, texts: pa.Table) -> pa.Table:
    automaton = _build_automaton(patterns)
    matches = [_OCCURRENCES_SCHEMA.empty_table()]
    for batch in (texts[rows] for rows in text_slices(texts["words"])):
        # Texts are separated by a newline, which no passage contains, so matches cannot span texts.
        words = Words.split(batch["words"].combine_chunks(), b"\n ")
        starts, stops, owner_ids = np.fromiter(
            _find_matches(automaton, words), (np.int64, 3)
        ).T
        text_idx = words.text_of(starts)
        is_duplicate = owner_ids < batch["doc_id"].to_numpy()[text_idx]
        starts, stops = merge_spans(
            starts[is_duplicate], stops[is_duplicate], text_idx[is_duplicate]
        )
        text_idx = words.text_of(starts)
        offset = batch["first"].to_numpy()[text_idx] - words.bounds[text_idx]
        matches.append(
            pa.table(
                [
                    *batch.select(TEXT_KEY).take(text_idx),
                    starts + offset,
                    stops + offset,
                ],
                schema=_OCCURRENCES_SCHEMA,
            )
        )
    return pa.concat_tables(matches)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = Words.split(texts, WHITESPACE)
    buffer, offsets = words.spaced()
    starts, stops = words.listed_spans(spans)
    text_idx = words.text_of(starts)
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(starts, stops - starts)] = False
    data, _ = from_binary_array(to_binary_array(buffer, offsets).filter(keep_mask))
    with_trailing_space = to_binary_array(
        data, lengths_to_offsets(np.diff(offsets) * keep_mask)[words.bounds]
    )
    removed_spans = to_struct_array(
        first=starts - words.bounds[text_idx], stop=stops - words.bounds[text_idx]
    )
    return to_struct_array(
        text=pc.binary_slice(with_trailing_space, 0, -1),
        n_words=words.counts,
        n_removed=np.bincount(text_idx, stops - starts, len(texts)).astype(np.int64),
        removed=group_by_segment(removed_spans, text_idx, len(texts)),
    )
