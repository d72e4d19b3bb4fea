"""Tests for the CLI, run in the test suite's Spark session."""

import json
import uuid
from pathlib import Path
from urllib.parse import urlparse

import pytest

from quotewell.cli import main
from quotewell.jobs.catalog import get_all_jobs
from quotewell.schemas import MESSAGES_SCHEMA
from quotewell.streaming.live import LiveAnalysis
from tests.builders import at, make_df, make_quote_message


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_run_passes_options_to_job_and_saves_result(odd_dir, tmp_path):
    options = [
        "--coins",
        "single",
        "absent",
        "--horizons",
        "15m,2d",
        "--format",
        "json",
    ]
    main(
        [
            "run",
            "analysis_all_coins",
            "--data",
            odd_dir,
            "--save",
            str(tmp_path / "out"),
            *options,
        ]
    )
    [line] = [
        line
        for file in (tmp_path / "out").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert json.loads(line) == {
        "coin_name": "single",
        "latest_ts": "2025-03-07T00:00:00.000000Z",
        "current_price": 2.5,
        "change_15m_pct": None,
        "change_2d_pct": None,
    }


def test_invalid_duration_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(["run", "feed_gaps", "--data", "anywhere", "--longer-than", "soon"])
    assert "invalid duration value: 'soon'" in capsys.readouterr().err


def test_leftovers_lists_orphaned_directories(spark, tmp_path, capsys):
    for offset in (9, 5):
        job = LiveAnalysis(spark, str(tmp_path))
        job.apply(
            make_df(
                spark, [make_quote_message("a", offset, offset, at())], MESSAGES_SCHEMA
            ),
            f"load-{offset}",
        )
    main(["leftovers", str(tmp_path)])
    listed_files = {
        file
        for directory in capsys.readouterr().out.split()
        for file in Path(directory).rglob("*.parquet")
    }
    tables = job.read(), job.ingest.read(), job.ingest.read_reports()
    referenced_files = {
        Path(urlparse(file).path) for table in tables for file in table.inputFiles()
    }
    assert (
        listed_files
        and listed_files == set(tmp_path.rglob("*.parquet")) - referenced_files
    )
