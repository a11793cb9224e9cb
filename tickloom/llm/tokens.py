"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tickloom.llm.batches import slice_by_budget
from tickloom.llm.expressions import sanitize_text

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte budget for each slice of texts that shares one dictionary of distinct words.
_MAX_TEXT_BYTES_IN_MEMORY = 16 * 2**20

# Latin, Greek and Cyrillic letters, which are classified consistently by all Unicode versions in use.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))


def _byte_mask(characters: str, *byte_ranges: range) -> np.ndarray:
    return np.isin(
        np.arange(256),
        [*characters.encode(), *(byte for span in byte_ranges for byte in span)],
    )


# Leading UTF-8 bytes of ASCII and non-ASCII characters that cannot be whitespace.
_WORD_START_MASK = _byte_mask(
    string.ascii_letters + string.digits, range(0xC3, 0xE1), range(0xE4, 0xF5)
)
_ASCII_LETTER_MASK = _byte_mask(string.ascii_letters)
_PUNCTUATION_MASK = _byte_mask(".,;:!?")


def resolve_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split documents longer than `max_length`.

    Each row has the `doc_id`, the `piece` index, its `start` token offset in the document, its `length`
    and its `ids` as bytes. Only a document's first piece can be shorter than `max_length`. A null or
    empty text yields only `eos_id`. Null document ids are preserved, and rows are not deduplicated.
    The tokenizer file is read on the driver and sent to the executors.
    """
    if max_length < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or _load_tokenizer(tokenizer_json)
            for row_slice in slice_by_budget(
                pc.binary_length(batch["text"]).to_numpy(), _MAX_TEXT_BYTES_IN_MEMORY
            ):
                ids, ends = encode(tokenizer, batch["text"][row_slice])
                encoded_with_eos = np.insert(ids, ends, eos_id), ends + np.arange(
                    1, len(ends) + 1
                )
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], *encoded_with_eos, max_length
                )
                pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and each text's end offset. Each distinct word is encoded once."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = texts.buffers()[2][offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word := _splits_at_word_boundaries(tokenizer):
        _mark_word_boundaries(np.frombuffer(data, np.uint8), is_boundary)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    ).dictionary_encode()
    ids = _encode_words(tokenizer, words.dictionary, by_word).take(words.indices)
    return ids.values.to_numpy(), ids.offsets.to_numpy()[
        np.searchsorted(boundaries, offsets[1:])
    ].astype(np.int64)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a boundary found by `_mark_word_boundaries`."""
    splitter = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex
    )
    token_is_safe = (
        token.content.startswith("<")
        and not set(token.content) & set(" .,;:!?")
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_byte_level
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and all(token_is_safe)
    )


def _mark_word_boundaries(data: np.ndarray, is_boundary: np.ndarray) -> None:
    """Mark where a byte-level tokenizer always splits: before a word's leading space and trailing punctuation."""
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _WORD_START_MASK[data[1:]]
    is_boundary[1:-1] |= _ASCII_LETTER_MASK[data[:-1]] & _PUNCTUATION_MASK[data[1:]]


def _encode_words(tokenizer: Tokenizer, words: pa.Array, by_word: bool) -> pa.ListArray:
    """Encode each word. Plain-letter words cannot split further, so they skip pre-tokenization, the main cost."""
    plain_mask = pc.and_(
        pc.match_substring_regex(words, f"^ ?[{_PLAIN_LETTERS}]+$"), by_word
    )
    byte_level_map = {
        ord(letter): normalizers.ByteLevel().normalize_str(letter)
        for letter in " " + _PLAIN_LETTERS
    }
    tokenize_word = tokenizer.model.tokenize
    ids = array("I")
    offsets = array("i", [0])
    for word, is_plain in zip(
        words.to_numpy(zero_copy_only=False), plain_mask.to_numpy(zero_copy_only=False)
    ):
        if is_plain:
            ids.extend(
                [token.id for token in tokenize_word(word.translate(byte_level_map))]
            )
        else:
            ids.extend(tokenizer.encode(word, add_special_tokens=False).ids)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        np.asarray(offsets), np.asarray(ids, TOKEN_ID_DTYPE)
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(ends, prepend=0)
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    piece_ends = (
        doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
    )
    piece_lengths = np.minimum(piece_ends, max_length)
    offsets = (np.r_[0, np.cumsum(piece_lengths)] * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    packed_ids = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        piece_ends - piece_lengths,
        piece_lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
