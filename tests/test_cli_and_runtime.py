"""Tests for the CLI and the runtime's output and checkpoint directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from holdfast import cli, runtime
from holdfast.catalog import JOBS
from holdfast.errors import HoldfastError
from holdfast.models.churn import Boosting


def parse_cli_args(command_line):
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_every_job_is_listed_in_help_and_documented():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_option_types_follow_job_signature():
    options = parse_cli_args(
        "full_retention_run --data-dir in --as-of 2024-07-01 --boosting trees=7"
    )
    assert options["as_of"] == date(2024, 7, 1)
    assert options["boosting"] == Boosting(trees=7)
    assert "stage" not in options
    assert parse_cli_args("tune_churn_model --data-dir in --depths 2 4")["depths"] == [
        2,
        4,
    ]


def test_unknown_setting_error_lists_valid_settings(capsys):
    with pytest.raises(SystemExit):
        parse_cli_args("churn_model --data-dir in --boosting leaves=7")
    assert "trees, depth" in capsys.readouterr().err


def test_result_is_printed_or_saved(spark, messy_dir, tmp_path, capsys):
    command = ["member_preview", "--data-dir", messy_dir, "--count", "2"]
    assert cli.main(command) == 0
    assert "M000001" in capsys.readouterr().out
    assert cli.main([*command, "--save-to", str(tmp_path / "preview")]) == 0
    assert pd.read_parquet(tmp_path / "preview").row_no.tolist() == [1, 2]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert cli.main(["export_dashboard", "--data-dir", str(tmp_path)]) == 1
    assert "run score_members first" in capsys.readouterr().err


def test_default_output_is_unique_subdirectory_of_checkpoint_dir(spark, caplog):
    first, second = (runtime.resolve_output_dir(spark, None) for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert first in caplog.text


def test_materialize_writes_reliable_checkpoint_independent_of_source(spark, tmp_path):
    source_path = str(tmp_path / "source")
    shared_dir = Path(runtime.ensure_shared_dir(spark))
    spark.range(100).write.parquet(source_path)
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = runtime.materialize(spark.read.parquet(source_path))
    spark.range(0).write.mode("overwrite").parquet(source_path)
    assert df.count() == 100
    assert len(set(shared_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(HoldfastError, match="spark.checkpoint.dir"):
        runtime.ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
