import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text
from tickloom.llm import queries
from tickloom.llm.packing import (
    pack_pieces,
    place,
    assemble_sequences,
    pack_sum_of_squares,
)
from tickloom.llm.tokens import encode, tokenize_documents, resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *" \n\t.,!?'<é×ª\xa0\x85 \u3000日😀7",
    "  ",
    " the",
    "Word",
    "'s",
    "'ll",
    "<|endoftext|>",
    " жук",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_distinct_word_encoding_matches_full_text_encoding(vocabulary):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(TEXT_FRAGMENTS, rng.integers(12))) for _ in range(5000)]
    texts += [f"a {letter}b{letter}. {letter}" for letter in map(chr, range(0x3100))]
    token_ids, end_offsets = encode(tokenizer, pa.array(["skipped", *texts])[1:])
    assert [part.tolist() for part in np.split(token_ids, end_offsets[:-1])] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]
    assert encode(tokenizer, pa.array(["", ""]))[1].tolist() == [0, 0]


@settings(deadline=None)
@given(st.lists(st.integers(1, 10), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(
            count**2 for count in Counter(gap for gap in gaps if 0 < gap < 10).values()
        )

    gaps = [10] * len(lengths)
    for length, sequence_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 10)):
        candidate_costs = [
            sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]])
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        assert offset == 10 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert gaps[sequence_id] >= 0 and sum_of_squares(gaps) == min(candidate_costs)


def test_oversized_piece_raises():
    with pytest.raises(ValueError, match="from 1 to 10"):
        place(np.array([3, 11]), 10)


def test_documents_round_trip_through_packed_sequences(spark, spread_out, tokenizer):
    rows = (
        [(i, make_text(i, i)) for i in range(40)]
        + list(enumerate(EDGE_CASE_TEXTS, 100))
        + [(200, make_text(20_000, 1))]
    )
    rows += [(300, "a much repeated row")] * 200 + [(None, "no id")]
    packed = pack_pieces(
        tokenize_documents(
            make_documents_df(spark, rows), resolve_tokenizer_path(), 32
        ),
        32,
        shard_pieces=500,
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 32

    restored = defaultdict(list)
    for row in sorted(packed.collect(), key=lambda row: row.piece):
        assert row.start == len(restored[row.doc_id, row.copy]) and (
            row.piece == 0 or row.length == 32
        )
        restored[row.doc_id, row.copy] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    copy_counts = Counter(rows)
    assert restored == {
        (i, n): reference_token_ids(tokenizer, text) + [0]
        for i, text in copy_counts
        for n in range(copy_counts[i, text])
    }

    repacked = pack_pieces(
        tokenize_documents(
            make_documents_df(spark, rows[::-1], 3), resolve_tokenizer_path(), 32
        ),
        32,
        shard_pieces=500,
    )
    assert repacked.exceptAll(packed).isEmpty()


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir, tokenizer):
    docs = queries.read(spark, sample_dir, "documents").collect()
    token_ids = {
        row.doc_id: np.array(reference_token_ids(tokenizer, row.text) + [0], "<u4")
        for row in docs
    }
    rows = queries.packed_documents(spark, sample_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) <= 1.01 * math.ceil(
        total_tokens / 2048
    )


def test_handles_empty_corpus(spark):
    assert (
        queries.build_production_packing(make_documents_df(spark, [])).collect() == []
    )
