import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, table
from tickloom.llm.embeddings import find_near_duplicate_vectors
from tickloom.llm.quantizer import Quantizer

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("min_cosine", "tile_side"), [(0.98, 1024), (0.98, 25), (0.6, 1024)]
)
def test_near_duplicates_match_brute_force_search(
    spark, spread_out, min_cosine, tile_side
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 30))[
        np.r_[np.zeros(200, int), np.arange(450) // 3]
    ]
    vectors = (centroids + rng.normal(scale=0.14, size=centroids.shape)).astype(
        np.float32
    )
    vectors = np.vstack(
        [vectors, vectors[::7], vectors[:1].repeat(30, axis=0), 4 * vectors[300:310]]
    )
    labels = rng.integers(0, 2, len(vectors))

    normalized = l2_normalize(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(vectors)), zip(*adjacency.nonzero())
    )
    df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )
    actual = find_near_duplicate_vectors(
        df, min_cosine, lists=20, sample_size=400, tile_side=tile_side
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, adjacency[i].sum(), roots[i], i == roots[i]) for i in roots
    ]


def test_ivf_probes_and_pq_codes_prune_most_non_neighbors():
    points = l2_normalize(np.random.default_rng(0).normal(size=(4000, 64)))
    quantizer = Quantizer.fit(points, lists=64, subspaces=8)
    list_ids, codes, errors = quantizer.encode(points)
    assert quantizer.probes(points, list_ids, reach=0.1).mean() < 0.2
    [(list_id, _)] = Counter(list_ids).most_common(1)
    distances = np.sqrt(
        quantizer.table_distances(points, list_id, codes[list_ids == list_id])
    )
    assert np.allclose(
        distances[:, list_ids == list_id].diagonal(),
        errors[list_ids == list_id],
        atol=1e-3,
    )
    assert np.mean(distances <= 0.2 + errors[list_ids == list_id, None]) < 0.01


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    isolated_rows += [(22, [1.0, 2.0], 2)]
    similar_rows = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e30, 2e30], 1),
        (40, [1.0, 2.0, 0.0], 1),
    ]
    similar_rows += [(41, [1.0, 2.0, 0.1], 1), (None, [1.0, 2.0], 1)]
    actual = find_near_duplicate_vectors(
        table(spark, isolated_rows + similar_rows, EMBEDDING_SCHEMA)
    ).collect()
    expected = [(i, 0, i, True) for i, *_ in isolated_rows] + [(31, 1, 30, False)] * 2
    expected += [
        (30, 1, 30, True),
        (40, 1, 40, True),
        (41, 1, 40, False),
        (None, 0, None, True),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [3.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    actual = find_near_duplicate_vectors(table(spark, rows, EMBEDDING_SCHEMA)).collect()
    assert list(map(tuple, actual)) == [(1, 0, 1, True)] * len(rows)
