"""Tests for the command-line interface."""

import pytest

from wardrisk import cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "run_study" in cli.discover_jobs() and all(
        name in help_text for name in cli.discover_jobs()
    )


def test_job_accepts_options_and_writes_result(spark, tiny_data_dir, tmp_path):
    cli.main(
        [
            "build_cohort",
            tiny_data_dir,
            "--output-dir",
            str(tmp_path),
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    assert (tmp_path / "cohort" / "v000000001" / "_COMPLETE").exists()
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


def test_result_is_printed_by_default(spark, tiny_data_dir, capsys):
    cli.main(["cohort_attrition", tiny_data_dir])
    assert "no_kidney_disease" in capsys.readouterr().out
