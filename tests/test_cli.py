"""Tests for the CLI, including an end-to-end run of the example config."""

import tomllib
from pathlib import Path

import pandas as pd
import pytest

from tests.support import read_csv_folder, write_raw_csv_files
from timepoint.cli import JOBS, QUERIES, main

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "config.example.toml"


@pytest.mark.usefixtures("spark")
def test_example_config_runs_end_to_end(sample_dir, tmp_path, capsys):
    write_raw_csv_files(sample_dir, tmp_path)
    config_text = EXAMPLE_CONFIG_PATH.read_text(encoding="utf-8")
    for relative_path, absolute_path in (
        ("data/raw", tmp_path),
        ("data", sample_dir),
        ("out", tmp_path),
    ):
        config_text = config_text.replace(f'"{relative_path}', f'"{absolute_path}')
    config_path = tmp_path / "config.toml"
    config_path.write_text(config_text, encoding="utf-8")

    sections = list(tomllib.loads(config_text))
    assert sorted(sections) == sorted(JOBS)
    for job in sections:
        main(["run", job, "--config", str(config_path), "--show", "1"])
        header_and_rows = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        assert len(header_and_rows) == 2, job
    series_count = sum(
        int(row["series"]) for row in read_csv_folder(tmp_path / "series" / "counts")
    )
    assert len(read_csv_folder(tmp_path / "forecasts")) == 12 * series_count
    assert len(list((tmp_path / "prepared" / "sample_10000").glob("part-*"))) == 1
    scores = read_csv_folder(tmp_path / "comparison" / "scores")
    assert {row["model"] for row in scores if row["wql"]} == {
        "zero_shot",
        "in_domain",
        "saved",
    }


@pytest.mark.usefixtures("spark")
def test_query_command_writes_parquet_output(sample_dir, tmp_path):
    main(
        [
            "query",
            "time_of_day_profile",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "new"),
            "--show",
            "0",
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "new").time_bin) == list(range(96))


def test_list_command_prints_all_jobs_and_queries(capsys):
    main(["list"])
    assert {*JOBS, *QUERIES} <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[ingest]", "no section [explore]"),
        ('[explore]\nsource = "a"', "'output'"),
        ('[explore]\nsource = "a"\noutput = "b"\ntypo = 1', "'typo'"),
    ],
)
def test_invalid_config_exits_with_error_message(tmp_path, capsys, text, complaint):
    (tmp_path / "config.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(["run", "explore", "--config", str(tmp_path / "config.toml")])
    assert complaint in capsys.readouterr().err
