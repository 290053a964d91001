"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from shelfcast.cli import build_parser, main
from shelfcast.jobs import JOBS
from shelfcast.statements import load_statements
from tests.support import collect_sorted


def test_every_job_is_listed_in_help_and_documented():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())
    assert set(load_statements()) <= set(JOBS)


def test_readme_job_list_matches_registry():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert re.findall(r"^- `(\w+)`:", readme, re.MULTILINE) == list(JOBS)


def test_passes_options_to_job_and_writes_tables_to_target(spark, awkward, tmp_path):
    options = (
        "--stores 2 3 99 --categories juice --first-year 2021 --partition-grain month"
    )
    path_args = [
        "--source",
        awkward,
        "--target",
        f"{tmp_path}/tables",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["stage_sales", *path_args, *options.split()])
    staged_df = spark.read.parquet(f"{tmp_path}/tables/staged_sales")
    assert collect_sorted(staged_df, "store_number period") == [
        ("2", 202210),
        ("3", 202107),
    ]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_prints_result_when_output_is_omitted(spark, awkward, capsys):
    main(["top_categories", "--source", awkward, "--ranking-size", "1"])
    stdout = capsys.readouterr().out
    assert "tea" in stdout and "cola" not in stdout


def test_invalid_settings_exit_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(["train_models", "--source", "anywhere", "--cutoff", "2024-10-01"])
    assert "not a Monday" in capsys.readouterr().err
