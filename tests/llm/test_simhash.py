import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    reference_connected_components,
    table,
)
from tickloom.llm import queries
from tickloom.llm.simhash import (
    with_component_id,
    find_near_duplicates,
    deduplicate_by_component,
    simhash,
)


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_simhash_components(fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def test_simhash_matches_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "É é\x0bx\x1cy\x85z w v",
        "a b c d e",
        make_text(70_000, 1),
        "a b " * 80_000,
    ]
    rows = make_documents_df(spark, enumerate(texts)).select(simhash("text")).collect()
    assert [row[0] % 2**64 for row in rows] == list(map(plain_simhash, texts))


def test_sample_corpus_matches_all_pairs_comparison(spark, sample_dir):
    fingerprints = {
        row.doc_id: plain_simhash(row.text)
        for row in queries.read(spark, sample_dir, "documents").collect()
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in reference_simhash_components(fingerprints, 4).items()
    ]
    assert sorted(
        map(tuple, queries.near_duplicate_documents(spark, sample_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(4, 16_384), (4, 16), (0, 16_384), (5, 16_384)]
)
def test_components_match_reference_at_threshold_and_in_dense_clusters(
    spark, spread_out, distance, tile_side
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 0, 0b1111, 1 << 63, 2**64 - 1] + [
        flip_bits(12345 << 20, rng.randint(2, 5)) for _ in range(150)
    ]
    for _ in range(200):
        values += [
            base := rng.getrandbits(64),
            neighbour := flip_bits(base, distance),
            flip_bits(neighbour, distance + 1),
        ]
    rng.shuffle(values)
    signed_rows = [(i, value - (value >> 63 << 64)) for i, value in enumerate(values)]
    components_df = with_component_id(
        table(spark, signed_rows, "doc_id long, fingerprint long"), distance, tile_side
    )
    expected = reference_simhash_components(dict(enumerate(values)), distance)
    assert sorted(
        map(tuple, components_df.select("doc_id", "component_id").collect())
    ) == sorted(expected.items())


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = make_text(3000, 1)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, text + " x"),
        (None, text),
    ]
    docs_df = make_documents_df(spark, [*rows, (7, None), (8, ""), (6, "a")])
    components_df = find_near_duplicates(docs_df)
    assert sorted(row.component_id for row in components_df.collect()) == [
        3,
        3,
        3,
        3,
        3,
        6,
        7,
        7,
    ]
    deduplicated_df = deduplicate_by_component(docs_df, components_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 6, 7]


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
