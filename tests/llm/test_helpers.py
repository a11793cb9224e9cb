import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import reference_connected_components
from tickloom.llm.batches import rebatch_by_key
from tickloom.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_forest,
)
from tickloom.llm.expressions import prefix_scan
from tickloom.llm.logistic import SparseFeatures, fit_logistic, sigmoid
from tickloom.llm.tiles import replicate_to_tiles


def expected_roots(edges):
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return {node: root for node, root in roots.items() if node != root}


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_forest_maps_nodes_to_component_minimum(edges):
    nodes, parents = build_star_forest(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, parents)) == expected_roots(edges)


def test_connected_components_span_partitions_for_chain_and_star_graphs(
    spark, spread_out
):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(1000, 1300)),
        (500, 500),
        (601, 600),
        (601, 600),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA)
    ).collect()
    assert sorted(map(tuple, roots)) == sorted(expected_roots(edges).items())


@given(st.lists(st.integers(0, 9)), st.integers(1, 5), st.integers(1, 8))
def test_rebatching_preserves_rows_without_splitting_keys(
    keys, input_batch_size, target_batch_size
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_batch_size
    )
    keys_by_batch = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_batch_size)
    ]
    assert sum(keys_by_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))


def test_tiling_covers_each_pair_once_with_bounded_tile_size(spark):
    data = [
        (bucket, i, i % 3 == 0)
        for bucket, size in ((1, 120), (2, 6))
        for i in range(size)
    ]
    data = spark.createDataFrame(data, "bucket int, id int, resident boolean")
    bucket_counts = spark.createDataFrame(
        [(1, 40, 80)], "bucket int, residents long, visitors long"
    )
    tiled_rows = replicate_to_tiles(
        data, bucket_counts, ["bucket"], "id", side=10
    ).collect()
    pair_counts = Counter(
        (a.bucket, a.id, b.id)
        for a in tiled_rows
        for b in tiled_rows
        if a.resident and not b.resident and (a.bucket, a.tile) == (b.bucket, b.tile)
    )
    assert len(pair_counts) == 40 * 80 + 2 * 4 and set(pair_counts.values()) == {1}
    assert max(Counter((row.bucket, row.tile) for row in tiled_rows).values()) < 40


def test_prefix_scan_computes_running_totals_for_any_length(spark):
    arrays = [list(range(1, n + 1)) for n in (0, 1, 2, 3, 4, 7, 8, 9, 100)]
    df = spark.createDataFrame([(array,) for array in arrays], "values array<int>")
    totals = df.select(prefix_scan(col("values"), lambda a, b: a + b)).collect()
    assert [row[0] for row in totals] == [list(accumulate(array)) for array in arrays]


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 3))
    labels = rng.random(2000) < sigmoid(features @ [2, -1, 0] + 0.5)
    weights = fit_logistic(
        SparseFeatures.intercept(2000).with_dense(features), labels, penalty=1.0
    )
    gradient = (
        features.T @ (sigmoid(features @ weights[1:] + weights[0]) - labels)
        + weights[1:]
    )
    assert np.allclose(gradient, 0, atol=1e-4)
    assert np.allclose(weights, [0.5, 2, -1, 0], atol=0.2)
