"""Test multi-job runs, resuming and the CLI."""

from dataclasses import replace

import pytest

from monthwise import cli
from monthwise.plans import runner
from monthwise.sources.readers import Inputs
from monthwise.sources.schemas import SchemaError
from monthwise.sources.tables import Outputs
from tests.support import only_on, rows


def test_writes_nothing_if_any_input_is_invalid(spark, awkward_folder, tmp_path):
    inputs = Inputs(str(awkward_folder)).using(
        dialogs=[str(awkward_folder / "geo_events.parquet")]
    )
    with pytest.raises(SchemaError, match="dialogs: column embedding is missing"):
        runner.run_feature_jobs(spark, inputs, str(tmp_path))
    with pytest.raises(ValueError, match="Unknown jobs"):
        runner.run_feature_jobs(spark, awkward_folder, str(tmp_path), jobs=["absent"])
    assert not any(tmp_path.iterdir())


def test_cli_forwards_options_and_publishes_job_output(spark, awkward_folder, tmp_path):
    table_args = ["--table", "geo_events", str(awkward_folder / "geo_events.parquet")]
    cli.main(
        [
            "geo_top_five_cells",
            "unused",
            str(tmp_path),
            *table_args,
            "--months",
            "2022-06..2022-07",
            "--count",
            "1",
        ]
    )
    result_df = Outputs(spark, tmp_path).table("geo_top_five_cells").read()
    assert rows(
        result_df.selectExpr("month(report_next_end)", "cell_rank").distinct()
    ) == [(6, 1), (7, 1)]


def test_every_job_has_help(capsys):
    for args in ([], *([name] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
        assert "usage: monthwise" in capsys.readouterr().out
