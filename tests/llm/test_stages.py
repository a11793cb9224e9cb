import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import make_documents_df
from tickloom.llm.stages import run_with_checkpoints


def append_documents(spark, data_dir, ids):
    docs_df = make_documents_df(spark, [(i, "w") for i in ids]).withColumn(
        "_metadata", lit("clashes")
    )
    docs_df.write.mode("append").parquet(str(data_dir / "documents.parquet"))


def make_filter_stage(condition, calls):
    def stage(spark, docs_df, data_dir):
        calls.append(condition)
        return docs_df.filter(condition)

    return stage


def test_rerun_resumes_after_failure_and_recomputes_on_new_input(
    spark, data_dir, folder
):
    calls = []

    def run(last_condition):
        stages = [
            ("even", make_filter_stage("doc_id % 2 = 0", calls)),
            ("positive", make_filter_stage(last_condition, calls)),
        ]
        *_, last_result = run_with_checkpoints(
            spark, stages, str(data_dir), folder.path
        )
        return sorted(row.doc_id for row in last_result.rows.collect())

    append_documents(spark, data_dir, range(5))
    with pytest.raises(PySparkException, match="made-up crash"):
        run("if(doc_id = 4, raise_error('made-up crash'), true)")
    calls.clear()
    assert run("doc_id > 0") == run("doc_id > 0") == [2, 4]
    assert calls == ["doc_id > 0"]

    append_documents(spark, data_dir, [6, 7])
    assert run("doc_id > 0") == [2, 4, 6]


def test_checkpoint_is_not_reused_when_upstream_stages_change(spark, data_dir, folder):
    append_documents(spark, data_dir, range(4))
    for name, condition, count in (("none", "false", 0), ("some", "doc_id > 0", 3)):
        stages = [
            (name, make_filter_stage(condition, [])),
            ("all", make_filter_stage("true", [])),
        ]
        assert (
            run_with_checkpoints(spark, stages, str(data_dir), folder.path)[
                -1
            ].rows.count()
            == count
        )


def test_pipeline_script_reports_each_stage(
    spark, data_dir, folder, monkeypatch, capsys
):
    append_documents(spark, data_dir, range(4))
    spark.range(0).write.parquet(str(data_dir / "labels.parquet"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("positive", make_filter_stage("doc_id > 0", []))]
    )
    corpus_pipeline.main(["--data-dir", str(data_dir), "--out-dir", folder.path], spark)
    name, count, path = capsys.readouterr().out.strip().split("\t")
    assert (name, count, spark.read.parquet(path).count()) == ("positive", "3", 3)
