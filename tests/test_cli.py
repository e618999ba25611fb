"""Tests for the command-line interface."""

from pathlib import Path

from sponsorlens import cli
from tests.support.tables import build_source


def test_all_jobs_are_listed_with_descriptions_and_documented_in_readme(capsys):
    cli.main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == cli.jobs().keys()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_run_command_accepts_options_and_writes_result(spark, tmp_path, output, capsys):
    source = build_source(tmp_path)
    cli.main(
        [
            "run",
            "namesake_creators",
            source,
            "--set",
            "creator_ids=[1]",
            "--output",
            output,
        ]
    )
    assert "Robin" in capsys.readouterr().out

    cli.main(["folders", output])
    [folder] = capsys.readouterr().out.splitlines()
    assert folder.startswith(f"{output}/reports/namesake_creators/") and list(
        Path(folder).glob("*.parquet")
    )
