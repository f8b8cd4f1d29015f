"""Splits a batch of texts into words, operating on UTF-8 bytes to avoid creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txnscore.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    merge_spans,
    concat_ranges,
)

# Separator sets. They are ASCII-only, so a multi-byte character is never split.
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())


def concat_with_terminator(
    texts: pa.Array, terminator: bytes
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with ``terminator`` after each, returning the bytes and offsets. Nulls count as empty."""
    empty = pa.scalar(b"", pa.large_binary())
    separator = pa.scalar(terminator, pa.large_binary())
    data, offsets = from_binary_array(
        pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(b""), empty, separator
        )
    )
    return data.to_pybytes(), offsets


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and contains the
    words from ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    data: bytes
    separators: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes, lower: bool = False) -> Words:
        """Split texts into maximal runs of non-separator bytes. ``lower`` lowercases ASCII letters only."""
        data, text_starts = concat_with_terminator(texts, separators[:1])
        starts, ends = (
            np.flatnonzero(np.diff(_word_byte_mask(data, separators), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        bounds = np.searchsorted(starts, text_starts)
        return cls(
            data.lower() if lower else data,
            separators,
            text_starts,
            starts,
            ends,
            bounds,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def strings(self) -> pa.LargeBinaryArray:
        return to_binary_array(
            self.data.translate(None, self.separators),
            lengths_to_offsets(self.ends - self.starts),
        )

    def vocabulary(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab, vocab_indices = self.vocabulary()
        digests = map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False))
        return np.fromiter(digests, np.uint64, len(vocab))[vocab_indices]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate the words with one space after each, returning the bytes and offsets."""
        data = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = _word_byte_mask(self.data, self.separators).copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, size and text index of every shingle.

        A text with at least one but fewer than ``shingle_size`` words produces a single shingle.
        """
        sizes = np.minimum(self.counts, shingle_size)
        n_shingles = np.where(sizes > 0, self.counts - sizes + 1, 0)
        return (
            concat_ranges(self.bounds[:-1], n_shingles),
            np.repeat(sizes, n_shingles),
            np.repeat(np.arange(len(n_shingles)), n_shingles),
        )

    def listed_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each text's nullable list of ``(first, stop)`` spans into disjoint spans of batch-wide word indices."""
        text_indices = np.repeat(
            np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
        )
        flat_spans = spans.flatten()
        span_starts, span_stops = (
            flat_spans.field(name).to_numpy() + self.bounds[text_indices]
            for name in ("first", "stop")
        )
        return merge_spans(span_starts, span_stops, text_indices)

    def character_spans(
        self, span_starts: np.ndarray, span_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word spans to half-open code point spans, relative to the start of each text."""
        continuation_offsets = np.flatnonzero(
            (np.frombuffer(self.data, np.uint8) & 0xC0) == 0x80
        )
        byte_offsets = np.stack(
            [
                self.text_starts[self.text_of(span_starts)],
                self.starts[span_starts],
                self.ends[span_stops - 1],
            ]
        )
        text_offsets, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_offsets, ends - text_offsets


def _word_byte_mask(data: bytes, separators: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
