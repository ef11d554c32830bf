"""Tests for the command-line interface."""

from datetime import date

from tenderlake import cli
from tenderlake.jobs import JOBS


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_job_parameters_are_parsed_as_typed_options():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        ["bid_win_model", "data", "--first-scored-day", "2024-07-01"]
    ).first_scored_day == date(2024, 7, 1)
    assert parse_args(["gold_orders", "data", "--compat"]).compat is True
    assert (
        parse_args(["silver_full_run", "data", "--tender-width", "105"]).tender_width
        == 105
    )


def test_main_runs_job_then_saves_and_prints_result(
    spark, small_data, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "packed_bidders_repair",
            small_data,
            "--header",
            "code",
            "rut",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "code",
        "rut",
        "n_fields",
    ]
    assert "n_fields" in capsys.readouterr().out
