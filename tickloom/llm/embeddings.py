"""Near-duplicate embedding detection using an inverted file index with product quantization (IVF-PQ).

Each distinct vector is a candidate in the inverted list of its nearest centroid and a query in the lists
it probes. Candidates are pruned by PQ distance, and the rest are verified with exact cosine similarity.

Neither probing nor pruning loses a match. If two vectors within distance r are in different lists, one
of them is within r / 2 of the separating hyperplane and probes the other's list. A candidate is pruned
only if its PQ distance exceeds r by more than its own quantization error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_prepend,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    exists,
    forall,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.joins import lookup
from tickloom.llm.components import find_connected_components, build_star_forest
from tickloom.llm.quantizer import DISTANCE_TOLERANCE, Quantizer
from tickloom.llm.tiles import replicate_to_tiles
from tickloom.session import materialize

_INDEX_SCHEMA = "home long, codes binary, error double, probes array<long>"

# Each tile outputs the match count per node and a spanning forest of the matched pairs.
_SEARCH_RESULT_SCHEMA = "node long, parent long, links long"

# Number of vector-to-centroid distances a task computes at a time.
_MAX_DISTANCES_IN_MEMORY = 2**21


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    lists: int | None = None,
    subspaces: int = 8,
    probe_fraction: float = 1.0,
    sample_size: int = 20_000,
    tile_side: int = 1024,
) -> DataFrame:
    """Match `embedding`s with the same `label` and dimension whose cosine similarity is at least `min_cosine`.

    Returns each row's `vec_id`, `n_links` (number of direct matches), `component_id` (smallest id in its
    connected component) and `kept` (whether the row has that id). A row has no matches if its id, label
    or vector is null, or if the vector is empty, all zeros or has a null or non-finite element. Identical
    vectors are deduplicated before comparison. Duplicate rows are preserved but count as one vector;
    otherwise ids must be unique.

    Args:
        lists: number of inverted lists; defaults to half the square root of the distinct vector count.
        subspaces: number of one-byte PQ codes per residual.
        probe_fraction: 1 probes far enough to find every match; lower values trade recall for speed.
        sample_size: number of vectors, sampled by hash, used to fit the quantizer. All vectors are indexed.
        tile_side: larger lists are split into tiles of about this many candidates and this many queries.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    radius = math.sqrt(2 - 2 * min_cosine)
    prepared = _prepare_vectors(vectors)
    distinct_vectors = materialize(
        prepared.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            *(any_value(name).alias(name) for name in ("family", "vector")),
        )
        .join(
            prepared.groupBy("digest").agg(count_distinct("vec_id").alias("copies")),
            "digest",
        )
    )
    num_distinct = distinct_vectors.count()
    if num_distinct:
        lists = lists or math.ceil(math.sqrt(num_distinct) / 2)
        quantizer = _fit_quantizer(distinct_vectors, lists, subspaces, sample_size)
        indexed = materialize(
            _build_index(
                distinct_vectors.drop("digest"), quantizer, probe_fraction * radius / 2
            )
        )
        search_results = materialize(
            _search_index(indexed, quantizer, min_cosine, radius, tile_side)
        )
    else:
        search_results = vectors.sparkSession.createDataFrame([], _SEARCH_RESULT_SCHEMA)

    results_by_digest = (
        distinct_vectors.select("digest", "node", "copies")
        .join(
            search_results.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(
            find_connected_components(search_results.filter("parent < node")),
            "node",
            "left",
        )
    )
    component_id = coalesce("root", "node", "vec_id")
    return lookup(
        prepared.select("vec_id", "digest"), results_by_digest, ["digest"], "left"
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Add the blocking key `family` (dimension and label) and, for valid rows only, a `digest` hash."""

    def is_finite(element: Column) -> Column:
        return coalesce(F.abs(element) < math.inf, lit(False))

    # Upcast float32 vectors only inside the tasks, which halves storage and shuffle size.
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    blocking_key = concat(
        size(vector).cast("string"), lit(" "), col("label").cast("string")
    )
    is_valid = (
        col("vec_id").isNotNull()
        & forall(vector, is_finite)
        & exists(vector, lambda x: x != 0)
    )
    digest = struct(
        *(
            xxhash64(lit(half), blocking_key, vector).alias(half)
            for half in ("high", "low")
        )
    )
    return vectors.select(
        col("vec_id").cast("long"),
        blocking_key.alias("family"),
        vector.alias("vector"),
        when(is_valid & blocking_key.isNotNull(), digest).alias("digest"),
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors of equal dimension to unit L2 norm, avoiding overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_quantizer(
    vectors: DataFrame, lists: int, subspaces: int, sample_size: int
) -> Quantizer:
    sample = (
        vectors.orderBy(xxhash64("node"), "node")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    dims = pc.list_value_length(sample).to_numpy()
    return Quantizer.fit(
        _l2_normalize(sample.filter(dims == np.bincount(dims).argmax())),
        lists,
        subspaces,
    )


def _build_index(
    vectors: DataFrame, quantizer: Quantizer, probe_radius: float
) -> DataFrame:
    """Add each vector's assigned list (`home`), PQ `codes`, quantization `error` and lists to search (`probes`)."""

    def index_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = quantizer.project(_l2_normalize(batch["vector"]))
        list_ids, codes, errors = quantizer.encode(points)
        probe_mask = quantizer.probes(points, list_ids, probe_radius)
        offsets = np.r_[0, np.cumsum(probe_mask.sum(axis=1))].astype(np.int32)
        index_cols = (
            list_ids,
            list(map(bytes, codes)),
            errors,
            pa.ListArray.from_arrays(offsets, probe_mask.nonzero()[1]),
        )
        return pa.record_batch(
            [*batch.columns, *index_cols],
            [*batch.schema.names, "home", "codes", "error", "probes"],
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 1 + _MAX_DISTANCES_IN_MEMORY // len(quantizer.centroids)
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for group in (batch.filter(dims == dim) for dim in np.unique(dims)):
                yield from (
                    index_batch(group.slice(start, chunk_size))
                    for start in range(0, len(group), chunk_size)
                )

    return vectors.mapInArrow(
        index_partition, f"{vectors.schema.toDDL()}, {_INDEX_SCHEMA}"
    )


def _search_index(
    indexed: DataFrame,
    quantizer: Quantizer,
    min_cosine: float,
    radius: float,
    tile_side: int,
) -> DataFrame:
    def search_tile(tile: pa.Table) -> pa.Table:
        candidates = tile.filter(tile["resident"])
        queries = tile.filter(pc.invert(tile["resident"]))
        if not len(candidates) or not len(queries):
            return _build_search_results(candidates, queries, *np.empty((2, 0), int))
        return _build_search_results(
            candidates,
            queries,
            *_find_similar_pairs(candidates, queries, quantizer, min_cosine, radius),
        )

    bucket_cols = ["family", "list"]
    exploded = indexed.select(
        "*", posexplode(array_prepend("probes", col("home"))).alias("stop", "list")
    )
    entries = exploded.withColumn("resident", col("stop") == 0).drop("stop")
    entries = entries.withColumns(
        {
            name: when(col("resident"), col(name))
            for name in ("codes", "error", "probes")
        }
    )
    bucket_sizes = entries.groupBy(*bucket_cols).agg(
        count_if("resident").alias("residents"),
        count_if(~col("resident")).alias("visitors"),
    )
    return (
        replicate_to_tiles(entries, bucket_sizes, bucket_cols, "node", tile_side)
        .groupBy(*bucket_cols, "tile")
        .applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
    )


def _find_similar_pairs(
    candidates: pa.Table,
    queries: pa.Table,
    quantizer: Quantizer,
    min_cosine: float,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate and query row indices of the matching pairs owned by this tile."""
    list_id = candidates["list"][0].as_py()
    query_vectors = _l2_normalize(queries["vector"])
    codes = np.frombuffer(b"".join(candidates["codes"].to_pylist()), np.uint8).reshape(
        len(candidates), -1
    )
    thresholds = (radius + candidates["error"].to_numpy()) ** 2 + DISTANCE_TOLERANCE
    pair_mask = (
        quantizer.table_distances(quantizer.project(query_vectors), list_id, codes)
        <= thresholds[:, None]
    )
    pair_mask &= _pair_ownership_mask(candidates, queries)

    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    cosines = _l2_normalize(candidates["vector"])[rows] @ query_vectors[columns].T
    row_idx, col_idx = np.nonzero(
        pair_mask[np.ix_(rows, columns)] & (cosines >= min_cosine)
    )
    return rows[row_idx], columns[col_idx]


def _pair_ownership_mask(candidates: pa.Table, queries: pa.Table) -> np.ndarray:
    """Deduplicate pairs: if two vectors probe each other's lists, the smaller id's list owns the pair."""
    query_lists, list_idx = np.unique(queries["home"].to_numpy(), return_inverse=True)
    candidate_idx, probed_lists = (
        fn(candidates["probes"]).to_numpy()
        for fn in (pc.list_parent_indices, pc.list_flatten)
    )
    is_query_list = np.isin(probed_lists, query_lists)
    has_reverse_probe = np.zeros((len(candidates), len(query_lists)), bool)
    has_reverse_probe[
        candidate_idx[is_query_list],
        np.searchsorted(query_lists, probed_lists[is_query_list]),
    ] = True
    return ~has_reverse_probe[:, list_idx] | (
        candidates["node"].to_numpy()[:, None] < queries["node"].to_numpy()
    )


def _build_search_results(
    candidates: pa.Table,
    queries: pa.Table,
    candidate_idx: np.ndarray,
    query_idx: np.ndarray,
) -> pa.Table:
    left = candidates["node"].to_numpy()[candidate_idx]
    right = queries["node"].to_numpy()[query_idx]
    neighbor_copies = np.append(
        queries["copies"].to_numpy()[query_idx],
        candidates["copies"].to_numpy()[candidate_idx],
    )
    nodes, node_idx = np.unique(np.append(left, right), return_inverse=True)
    children, roots = build_star_forest(left, right)
    parents = nodes.copy()
    parents[np.searchsorted(nodes, children)] = roots
    return pa.table(
        {
            "node": nodes,
            "parent": parents,
            "links": np.bincount(node_idx, neighbor_copies).astype(np.int64),
        }
    )
