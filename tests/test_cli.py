"""Test that the CLI dispatches jobs and passes their options through."""

import pytest

from tastegrid import cli
from tastegrid.models.additive import AdditiveModel
from tastegrid.sources.folders import Folder
from tastegrid.sources.outputs import VersionedOutput
from tests import site


def run(spark, capsys, command):
    cli.main(command.split())
    return Folder(spark, capsys.readouterr().out.strip())


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--output" in capsys.readouterr().out


def test_settings_and_optional_tables(spark, messy_dir, tmp_path, capsys):
    command = (
        f"train-additive --ratings {messy_dir}/ratings.parquet --output {tmp_path}"
    )
    model = AdditiveModel.load(
        run(spark, capsys, f"{command} --lambda-user 2.5") / "model"
    )
    assert (model.lambda_item, model.lambda_user, model.eras) == (1.75, 2.5, ())


def test_sweep_accepts_list_options(spark, messy_dir, tmp_path, capsys):
    table_args = f"--training {messy_dir}/ratings.parquet --test {messy_dir}/probe_ratings.parquet"
    command = f"sweep-factorization {table_args} --output {tmp_path} --n-passes 1"
    folder = run(spark, capsys, f"{command} --steps-user-l1 0 0.25")
    sweep_values = (
        folder.read("errors").filter("setting = 'user_l1'").select("setting_value")
    )
    assert (
        sorted(sweep_values.collect()) == [(0.0,), (0.25,)]
        and folder.read("influence").count() == 6
    )


def test_streaming_job_processes_available_files(spark, tmp_path, capsys):
    event = (1, 1, 1, 4.0, 0, site.FEED_START)
    site.write_rows(tmp_path / "in" / "0.parquet", "rating_events", [event, event])
    command = f"stream-weekly-ratings --events {tmp_path}/in --output {tmp_path}/out"
    output = VersionedOutput(spark, run(spark, capsys, command).path)
    assert output.read("weekly").first()[1:] == (1, 4.0)
