import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import get_physical_plan
from tickloom.llm import queries
from tickloom.llm.expressions import word_count
from tickloom.llm.mixing import (
    apply_mix_plan,
    plan_mix,
    with_source_targets,
    weights_by_name,
)


def reference_targets(sizes, weights, share, max_repeats):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        active_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: weight and remaining_budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        newly_capped = {
            s: max_repeats * sizes[s]
            for s, target in targets.items()
            if target > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize("share", [0.3, 1.5, 5.0])
def test_targets_match_iterative_redistribution(spark, share):
    rng = random.Random(share)
    sizes = {f"s{i}": rng.choice([0, 5, 5, 100, 3000, 10**12]) for i in range(30)}
    weights = {source: rng.choice([0.0, 0.1, 1.0, 7.0]) for source in sizes}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    actual = with_source_targets(
        spark.createDataFrame(rows, "source string, source_size long, weight double"),
        share,
        2,
    )
    assert dict(actual.select("source", "target").collect()) == pytest.approx(
        reference_targets(sizes, weights, share, 2)
    )


def test_mix_meets_targets_regardless_of_partitioning(spark, spread_out, tmp_path):
    rng = random.Random(0)
    source_names = ["", "Z", "a", "hot", "silent", "ｚ", "😀", None]
    sources = rng.choices(source_names, [1, 2, 2, 9, 0, 3, 3, 3], k=3000)
    rows = [
        (i, "w " * rng.choice([7, rng.randint(1, 200)]), None, source)
        for i, source in enumerate(sources)
    ]
    rows += [(i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS, 5000)] + [
        (6000, None, None, "silent")
    ]
    for name, num_partitions in (("one", 1), ("five", 5)):
        rng.shuffle(rows)
        make_documents_df(spark, rows, num_partitions).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
    result = sorted(queries.source_mix(spark, str(tmp_path / "one")).collect())
    assert result == sorted(queries.source_mix(spark, str(tmp_path / "five")).collect())
    assert {row.doc_id: row.size for row in result} == {
        i: len((text or "").encode().split()) for i, text, *_ in rows
    }

    rows_by_source = defaultdict(list)
    for row in result:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows_by_source[source])
        for source in source_names
    }
    for source, target in reference_targets(
        sizes, dict(zip(source_names, (3, 1, 2) * 3)), 1.5, 2
    ).items():
        expected_copies = target / (sizes[source] or 1)
        for row in rows_by_source[source]:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                math.floor(expected_copies) <= row.copies <= math.ceil(expected_copies)
                and row.taken == row.copies * row.size
            )
        assert (
            abs(
                sum(row.copies for row in rows_by_source[source])
                - expected_copies * len(rows_by_source[source])
            )
            < 1
        )
        assert abs(sum(row.taken for row in rows_by_source[source]) - target) <= 200


def test_mix_preserves_input_columns(spark):
    rows = (
        [(1, "a b", None, "x")] * 4
        + [(None, "a b", None, "x")] * 4
        + [(2, "w " * 500_000, None, "unwanted")]
    )
    docs = make_documents_df(spark, rows)
    result = apply_mix_plan(
        plan_mix(docs, word_count("text"), weights_by_name({"x": 1}), max_repeats=2.5)
    )
    assert result.columns == docs.columns
    assert Counter(row.doc_id for row in result.collect()) == {1: 10, None: 10}


def test_rows_are_shuffled_once(spark, spread_out):
    plan = plan_mix(make_documents_df(spark, [(1, "a b")]), word_count("text"), lit(1))
    assert (
        len(re.findall(r"Exchange\nInput \[\d+\]: .*\brow#", get_physical_plan(plan)))
        == 1
    )


def test_seed_determines_sampled_documents(spark):
    docs = make_documents_df(spark, [(i, "w") for i in range(100)])
    plans = (plan_mix(docs, lit(1), lit(1), share=0.5, seed=seed) for seed in (1, 2))
    first_ids, second_ids = (
        {row.doc_id for row in apply_mix_plan(plan).collect()} for plan in plans
    )
    assert len(first_ids) == len(second_ids) == 50 and first_ids != second_ids
