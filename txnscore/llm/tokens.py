"""Encodes text to token ids using a ``tokenizers`` vocabulary file.

BPE merges dominate the cost of encoding, and words repeat throughout a corpus. Texts are therefore split into
pieces at boundaries where the tokenizer always splits, and each worker caches the token ids of distinct pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from txnscore.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets
from txnscore.llm.corpus import text_slices
from txnscore.llm.words import concat_with_terminator

# Token ids are passed through Spark as binary values with this dtype.
TOKEN_DTYPE = np.dtype("<u4")

_END_OF_TEXT = b"\xff"  # Never occurs in valid UTF-8.
_MEMO_BYTES = 48 << 20
_MAX_CACHE_CHUNKS = 1000
_BYTES_PER_LOOKUP = 4 << 20
_BYTES_PER_CALL = 32 << 10
_PIECES_PER_TEXT = 32

# Tokenizer steps under which no token crosses a split point. Only the relevant settings are listed.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NEUTRAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)

# Split between a visible character and a space or newline, and between an ASCII letter and a period or comma.
# Two-byte characters from U+00C0 onward are all visible, so their lead byte allows a split after the second byte.
_BLANK, _STOP, _BLANK_AFTER_NEXT = 1, 2, 4
_BYTE_CLASS_FLAGS = bytes(
    _BLANK * (byte in b" \n") + _STOP * (byte in b".,") for byte in range(256)
)
_ALLOWED_SPLIT_FLAGS = bytes(
    _BLANK * (0x21 <= byte <= 0x7E)
    + _STOP * bytes([byte]).isalpha()
    + _BLANK_AFTER_NEXT * (0xC3 <= byte <= 0xDF)
    for byte in range(256)
)
# Text is always split between these two characters, so no piece contains the pair. No added token contains either.
_END_OF_PIECE = ",\n"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


class Encoder:
    """Encodes texts exactly as the tokenizer does without special tokens, and appends ``end_id`` to each.

    The tokenizer file is read at construction time, and its contents are serialized to the executors.
    """

    def __init__(self, path: str, end_id: int = 0):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cuts_words = _supports_piecewise_encoding(json.loads(self._definition))
        self._pieces = pa.chunked_array([[_END_OF_TEXT]], pa.large_binary())
        self._ids = pa.chunked_array(
            [[np.array([end_id], TOKEN_DTYPE).tobytes()]], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Texts must be valid UTF-8; nulls count as empty."""
        data, text_starts = concat_with_terminator(texts, _END_OF_TEXT)
        split_points = self._cuts(data, text_starts)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        ids, offsets = from_binary_array(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            np.frombuffer(ids, TOKEN_DTYPE),
            offsets[np.searchsorted(split_points, text_starts)] // TOKEN_DTYPE.itemsize,
        )

    def encode_batches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Encode the ``text`` column in size-limited slices, yielding ``(rows, token ids, offsets)`` for each."""
        for batch in batches:
            for row_slice in text_slices(batch["text"], _BYTES_PER_LOOKUP):
                yield batch[row_slice], *self.encode(batch["text"][row_slice])

    def _cuts(self, data: bytes, text_starts: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, np.uint8)
        if self._cuts_words:
            allowed_splits, byte_classes = (
                np.frombuffer(data.translate(table), np.uint8)
                for table in (_ALLOWED_SPLIT_FLAGS, _BYTE_CLASS_FLAGS)
            )
            split_mask[1:-1] = allowed_splits[:-1] & byte_classes[1:]
            split_mask[2:-1] |= (
                allowed_splits[:-2] // _BLANK_AFTER_NEXT
            ) & byte_classes[2:]
        split_mask[text_starts] = split_mask[text_starts[1:] - 1] = 1
        return np.flatnonzero(split_mask > 0)

    def _ids_of(self, distinct_pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Look up each piece's token ids in the cache, and tokenize the cache misses."""
        match_indices = pc.index_in(self._pieces, value_set=distinct_pieces)
        result_indices = np.full(len(distinct_pieces), -1)
        cached_ids = self._ids.filter(match_indices.is_valid())
        result_indices[match_indices.drop_null().to_numpy()] = np.arange(
            len(cached_ids)
        )
        misses = distinct_pieces.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(cached_ids) + np.arange(len(misses))
        encoded = [
            self._tokenize(misses[piece_slice])
            for piece_slice in text_slices(misses, _BYTES_PER_CALL)
        ]
        if encoded:
            self._remember(misses, pa.concat_arrays(encoded))
        return pa.concat_arrays([*cached_ids.chunks, *encoded]).take(result_indices)

    def _remember(self, pieces: pa.LargeBinaryArray, ids: pa.LargeBinaryArray) -> None:
        """Append to the cache without copying it. When full, evict the newer half, which holds the rarer words."""
        pieces, ids = [*self._pieces.chunks, pieces], [*self._ids.chunks, ids]
        if (
            len(ids) > _MAX_CACHE_CHUNKS
            or sum(chunk.nbytes for chunk in pieces + ids) > _MEMO_BYTES
        ):
            pieces, ids = pieces[: len(ids) // 2], ids[: len(ids) // 2]
        self._pieces, self._ids = pa.chunked_array(pieces), pa.chunked_array(ids)

    def _tokenize(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return each piece's token ids. Pieces are concatenated where possible to reduce per-text overhead."""
        if self._end_of_piece_id is None:
            ids, offsets = self._tokenize_texts(pieces)
        else:
            data, starts = concat_with_terminator(pieces, _END_OF_PIECE.encode())
            ids, _ = self._tokenize_texts(
                to_binary_array(
                    data, np.append(starts[:-1:_PIECES_PER_TEXT], len(data))
                )
            )
            delimiter_indices = np.flatnonzero(ids == self._end_of_piece_id)
            ids = np.delete(ids, delimiter_indices)
            offsets = np.append(0, delimiter_indices - np.arange(len(pieces)))
        return to_binary_array(ids, offsets * TOKEN_DTYPE.itemsize)

    def _tokenize_texts(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64, len(ids))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._cuts_words:
            # Text between special tokens is normalized, split and merged independently.
            tokenizer.add_special_tokens([AddedToken(_END_OF_PIECE, normalized=False)])
        return tokenizer

    @cached_property
    def _end_of_piece_id(self) -> int | None:
        """The token id of the piece delimiter.

        None if texts are not split, or if the id collides with a vocabulary id, which can happen when ids have gaps.
        """
        if not self._cuts_words:
            return None
        token_id = self._tokenizer.token_to_id(_END_OF_PIECE)
        return token_id if self._tokenizer.model.id_to_token(token_id) is None else None


def _supports_piecewise_encoding(config: dict) -> bool:
    """Return whether piecewise encoding is known to be exact. Other tokenizers receive whole texts."""
    stages = [
        stage
        for stage in (config.get("normalizer"), config.get("pre_tokenizer"))
        if stage
    ]
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in settings.items())
            for settings in known_steps
        )

    added_tokens_are_split_safe = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in config.get("added_tokens", ())
    )
    return (
        added_tokens_are_split_safe
        and any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _NEUTRAL_STEPS) for step in steps)
    )
