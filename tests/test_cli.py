"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from fleetledger import cli
from tests.support import assert_rows, landed, write_lake


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_result_is_printed_or_saved(spark, worked, tmp_path, capsys):
    assert cli.main(["waste_completed", worked]) == 0
    assert "0.725" in capsys.readouterr().out
    assert cli.main(["waste_completed", worked, "--save", f"{tmp_path}/result"]) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/result"), [(4, 8.0, 2.0, 0.725)])


def test_failed_quality_gate_returns_nonzero_exit_code(worked, capsys):
    assert cli.main(["quality_gate", worked, "--as-of", "2024-03-07"]) == 1
    assert "orphan_task_without_job is 1" in capsys.readouterr().err


def test_all_invalid_files_are_reported_before_command_fails(spark, tmp_path, caplog):
    files = [landed(f"{i}.csv", "trace_jobs", None if i else "text") for i in range(60)]
    assert cli.main(
        [
            "verify_landed_files",
            write_lake(tmp_path / "in", landed_files=files),
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert (
        caplog.text.count("(missing)") == 59
        and spark.read.parquet(f"{tmp_path}/out").count() == 60
    )


def test_price_freshness_requires_as_of(worked):
    with pytest.raises(SystemExit):
        cli.main(["price_freshness", worked])


def test_backfill_requires_day_range(worked, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["backfill_usage", worked, "--out", str(tmp_path)])
    assert (
        cli.main(
            [
                "backfill_usage",
                worked,
                "--out",
                str(tmp_path),
                "--first-day",
                "0",
                "--last-day",
                "0",
            ]
        )
        == 0
    )


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_commands())


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_commands() if f"`{name}`" not in readme] == []
