"""Tests for within-batch deduplication before a streaming shuffle."""

import re

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, setting
from tickloom.streaming.run import _deduplicate_within_batches


@pytest.fixture
def records(spark):
    return spark.range(0, 60, 1, 1).selectExpr(
        "nullif(id % 3, 0) as key", "'t' as topic", "id as payload"
    )


def test_keeps_first_record_per_key_in_each_arrow_batch(spark, records):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 30):
        deduplicated_rows = collect_sorted_rows(
            _deduplicate_within_batches(records, ["topic", "key"]), "payload"
        )
    assert deduplicated_rows == [(0,), (1,), (2,), (30,), (31,), (32,)]


def test_payload_is_not_passed_to_python_udf(records):
    plan = get_physical_plan(_deduplicate_within_batches(records, ["topic", "key"]))
    [udf_call] = re.findall(r"Arguments: \[is_first.*", plan)
    assert "key" in udf_call and "payload" not in udf_call
