import pytest

from tests.support import run_duckdb_sql
from tickloom import cli
from tickloom.plans.ingest_sql import PRODUCED_MESSAGES
from tickloom.sources.topics import FileTopic


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_job_applies_options_and_writes_result(spark, awkward_dir, folder, capsys):
    dir_args = ["--data-dir", awkward_dir, "--out-dir", folder.path]
    cli.main(["run", "most_volatile_symbols", *dir_args, "--places", "1"])
    assert "swing" in capsys.readouterr().out
    result_df = spark.read.parquet((folder / "most_volatile_symbols").path)
    assert [row.place for row in result_df.select("place").distinct().collect()] == [1]


def test_live_stages_use_named_topics_and_trained_model(spark, awkward_dir, folder):
    dir_args = ["--data-dir", awkward_dir, "--out-dir", folder.path]
    cli.main(["run", "train_classifier", *dir_args, "--model-name", "mine"])
    model_args = ["--model-store", (folder / "models").path, "--model-name", "mine"]
    for stage in ("producer", "analytics", "relay"):
        cli.main(
            [
                "live",
                stage,
                *dir_args,
                *model_args,
                "--tick-topic",
                "prices",
                "--finish",
            ]
        )

    counts = [
        FileTopic(folder / "topics", name).read().count()
        for name in ("prices", "stats", "signals")
    ]
    assert counts[0] == run_duckdb_sql(awkward_dir, PRODUCED_MESSAGES).num_rows and all(
        counts
    )
    assert spark.read.parquet((folder / "feed").path).count() == sum(counts)


@pytest.mark.parametrize(
    "arguments", ["", "run sliding_stats", "live analytics --data-dir in"]
)
def test_rejects_missing_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)
