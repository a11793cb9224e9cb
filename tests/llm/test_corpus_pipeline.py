"""End-to-end tests for the corpus pipeline. The toxic term and PII are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text, table
from tickloom.session import materialize

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {i: make_text(60, i) + " zorkly" * (i % 5 == 0) for i in range(150)}
    texts |= {
        200: texts[1],
        201: texts[5],
        202: make_text(30_000, "long"),
        203: make_text(30_000, "long") + " more",
    }
    texts |= {204: "write to ann@mail.example é"} | dict(
        enumerate(EDGE_CASE_TEXTS, 300)
    )
    rows = [(i, text, None, ["a", "b", None][i % 3]) for i, text in texts.items()]
    docs = make_documents_df(spark, [*rows, rows[2], (None, "no id at all")])
    labels = [(i, None if i == 3 else i % 2, int(i % 5 == 0)) for i in range(100)]
    table(spark, labels, LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    non_toxic, deduplicated, redacted, mixed, packed = (
        result.collect() for result in results[1:]
    )

    non_toxic_ids = {i for i, text in texts.items() if "zorkly" not in (text or "")}
    assert {row.doc_id for row in non_toxic} == non_toxic_ids | {None}
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        non_toxic_ids - {200, 203, 301, 302}
    )
    [changed_row] = [row for row in redacted if row not in deduplicated]
    assert (changed_row.text, changed_row.n_chars, len(redacted)) == (
        "write to <EMAIL> é",
        18,
        len(deduplicated),
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert all(row in redacted for row in mixed) and max(copy_counts.values()) == 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


def test_empty_input_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
