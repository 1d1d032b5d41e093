"""Test the command-line interface."""

import inspect

import pytest

from basingrid import cli
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_job_parameters_are_exposed_as_cli_options(name, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([name, "--help"])
    usage = capsys.readouterr().out
    param_names = set(
        list(inspect.signature(cli.discover_jobs()[name]).parameters)[2:]
    ) - {"orders"}
    assert all(
        f"--{param_name.replace('_', '-')}" in usage for param_name in param_names
    )


def test_runs_job_with_options_and_saves_result(spark, tiny_dir, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["design_depths", tiny_dir, "--periods", "20", "40", "--save", output])
    assert set(collect_sorted_rows(spark.read.parquet(output), "return_period")) == {
        (20,),
        (40,),
    }
