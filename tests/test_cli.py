"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from lotwise.cli import main
from lotwise.queries.catalog import all_queries
from lotwise.sources.inputs import Inputs
from lotwise.streaming import weather
from tests.support import assert_matches_sql


def test_list_command_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "daily_carpark_stats              Rebuild the daily table"
        in capsys.readouterr().out
    )


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE) == list(all_queries())


def test_query_command_writes_result(spark, awkward_folder, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "slot_filter", "--data", awkward_folder, "--output", output])
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), "slot_filter", awkward_folder)


def test_stream_command_processes_all_inbox_files(
    spark, awkward_folder, warehouse, tmp_path
):
    inbox = str(tmp_path / "inbox")
    Inputs(spark, awkward_folder).temperature.repartition(2).write.parquet(inbox)
    path_args = ["--warehouse", warehouse.location, "--inbox", inbox]
    assert (
        main(["stream", "distinct_temperatures", *path_args, "--batch-bytes", "1"]) == 0
    )
    stored_df = warehouse.table(weather.DISTINCT_TEMPERATURES).rows()
    assert_matches_sql(stored_df, "streaming_weather_dedup", awkward_folder)


def test_invalid_arguments_print_error_messages(capsys):
    assert main(["query", "nonsense", "--data", "anywhere"]) == 1
    assert "unknown query" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "--data",
                "anywhere",
                "--warehouse",
                "nowhere",
                "--start",
                "2020-01-25",
            ]
        )
    assert "is not written like" in capsys.readouterr().err
