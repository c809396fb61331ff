"""Tests for the CLI and the job catalog."""

from pathlib import Path

import pytest

from spokeflow import cli
from spokeflow.catalog import get_jobs
from spokeflow.periods import Period
from tests.awkward import at


def test_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    args = parse(
        "summer_cube_analysis in --ranks 3 4 5 --period 2022-07-01/2022-07-31T23".split()
    )
    assert (args.ranks, args.period, args.output_dir) == (
        [3, 4, 5],
        Period.of("2022-07-01", "2022-07-31T23"),
        None,
    )
    assert parse("stationarity_test in --no-trend".split()).trend is False
    assert parse("od_matrix_at_hour in --hour 2022-07-01T08".split()).hour == at(
        "2022-07-01 08:00"
    )


def test_malformed_option_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main("hourly_od_counts in --period 2022-07-01".split())
    assert "--period" in capsys.readouterr().err


@pytest.mark.parametrize("arguments", [[], *([name] for name in get_jobs())], ids=str)
def test_help_is_available(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--help"])
    assert "usage: spokeflow" in capsys.readouterr().out


def test_result_is_printed_or_saved(spark, awkward_dir, output_dir, capsys):
    command = ["top_stations", awkward_dir, "--top", "1"]
    cli.run_job(spark, cli.build_parser().parse_args(command))
    assert "st_idas_row__elm" in capsys.readouterr().out
    cli.run_job(
        spark, cli.build_parser().parse_args([*command, "--save-to", output_dir])
    )
    assert spark.read.parquet(output_dir).count() == 3


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_jobs() if f"`{name}`" not in readme] == []
