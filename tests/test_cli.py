"""Tests for the command-line interface."""

import pytest

from footcast import cli
from footcast.functions.seasons import SeasonPrior
from footcast.period import Period
from footcast.plans import reports
from tests.support import day, collect_sorted_rows


def test_every_job_prints_help(capsys):
    parser = cli.build_argument_parser()
    for args in (
        ["--help"],
        *([job_name, "--help"] for job_name in cli.discover_jobs()),
    ):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(args)
        assert capsys.readouterr().out.startswith("usage: footcast")


def test_options_are_parsed_by_type():
    def parse_command(command):
        return cli.build_argument_parser().parse_args(
            [*command.split(), "--data-dir", "tables"]
        )

    assert parse_command("season_prior_search --priors 4+1 12").priors == [
        SeasonPrior(4, 1),
        SeasonPrior(12, 0),
    ]
    assert parse_command(
        "forecast_horizon_publish --shift-date 2024-02-29"
    ).shift_date == day("2024-02-29")
    assert parse_command("export_examples --sample-size 0.25").sample_size == 0.25
    assert parse_command("forecast_horizon_publish --providers 6 7").providers == [6, 7]
    with pytest.raises(SystemExit, match="2"):
        parse_command("gender_shift --pre yesterday")


def test_job_runs_with_options_and_saves_result(spark, awkward, out):
    march = "2022-03-01..2022-03-31"
    args = ["--data-dir", awkward, "--period", march, "--limit", "2"]
    cli.main(["weekly_model_comparison", *args, "--save-result", out])
    expected = collect_sorted_rows(
        reports.weekly_model_comparison(spark, awkward, period=Period.parse(march))
    )
    assert (
        collect_sorted_rows(spark.read.parquet(out)) == expected[:2]
        and len(expected) > 2
    )
