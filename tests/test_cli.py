from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from parcelflow.cli import build_parser, main
from parcelflow.jobs import all_jobs


def test_every_job_is_listed_and_has_help(capsys):
    parser = build_parser()
    for name in all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_passes_options_to_job_and_prints_result(awkward_dir, capsys):
    main(
        [
            "missing_months",
            awkward_dir,
            "--first-month",
            "202403",
            "--last-month",
            "202404",
        ]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("202404") == 2 and "202403" not in stdout


def test_missing_data_dir_raises_file_not_found(tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["missing_months", str(tmp_path / "nowhere")])


def test_save_writes_result_and_fails_if_path_exists(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "agents")
    command = [
        "top_listing_agents",
        awkward_dir,
        "--top",
        "1",
        "--save",
        path,
        "--format",
        "csv",
    ]
    main(command)
    assert {row.agent_rank for row in spark.read.csv(path, header=True).collect()} == {
        "1"
    }
    with pytest.raises(AnalysisException):
        main(command)
