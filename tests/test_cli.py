import json

import pytest

from tallylake import cli


@pytest.fixture
def data(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_job(command, *options):
        cli.main(
            [
                command,
                "--lake",
                str(tmp_path),
                "--tenants",
                "tarnwick",
                *map(str, options),
            ]
        )
        return json.loads(capsys.readouterr().out)

    return run_job


def test_batch_jobs(run, data):
    source_args = (
        "--messages",
        data / "topic_messages.parquet",
        "--registry",
        data,
        "--run-time",
        "2026-06-03",
    )
    gold_summary = run("refresh", *source_args)["tarnwick"]["gold"]
    assert run("merge", *source_args) == {
        "tarnwick": {"stale": gold_summary["rows_by_view"]["inventory_health"]}
    }
    assert run("gold", "--run-time", "2026-06-04") == {"tarnwick": gold_summary}
    assert run("conform", *source_args)["tarnwick.ReturnNote"] > 0
    assert run("gold-forecast", "--run-time", "2026-06-04", "--period", "2026-06") == {
        "tarnwick": gold_summary
    }
    assert run("gold-months", "--periods", "2026-06") == {
        "tarnwick": {"2026-06": gold_summary}
    }
    assert run("compact")["tarnwick"]["rows_written"] > 0


def test_streaming_jobs(run, data):
    message_args = ("--messages", data / "topic_messages.parquet")
    assert (
        run("land-new", *message_args)["tarnwick"]
        == run("raw", *message_args)["tarnwick"]["accepted"]["erp.inventory"]
    )
    assert run("live", "--table", "positions", *message_args)["tarnwick"] > 0


def test_queries(spark, data, tmp_path, capsys):
    cli.main(
        [
            "query",
            "question_routing",
            "--data",
            str(data),
            "--output",
            str(tmp_path / "routes"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "routes")).count() > 0
    cli.main(["list"])
    assert "transfer_plan" in capsys.readouterr().out
