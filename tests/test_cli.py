"""Tests for the CLI and settings loading."""

import pytest

from offerloom import cli
from offerloom.settings import DEFAULTS, load_settings
from offerloom.sources.store import Store
from tests.support import assert_matches_reference_sql


def test_settings_precedence_is_overrides_then_file_then_defaults(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        "[nmf]\nseed = 1\n[evaluation]\ncutoffs = [2, 4]\nn_folds = 3\n"
    )
    settings = load_settings(str(config_path), ["evaluation.n_folds=10"])
    assert (settings.evaluation.cutoffs, settings.evaluation.n_folds) == ((2, 4), 10)
    assert (settings.nmf.seed, settings.nmf.n_factors) == (1, DEFAULTS.nmf.n_factors)


@pytest.mark.parametrize(
    "override",
    [
        "svd.rank=3",
        "tuning.seed=1",
        "svd=3",
        'svd.seed="one"',
        "svd.seed=one",
        "svd.n_factors=0",
    ],
)
def test_rejects_invalid_setting_before_spark_starts(override, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["build_ratings", "--input", "in", "--output", "out", "--set", override]
        )
    assert override.split("=")[0].split(".")[0] in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(cli.JOBS) <= set(help_tokens)


@pytest.mark.parametrize(
    "job, table",
    [("build_ratings", "ratings"), ("interaction_funnel", "interaction_funnel")],
)
def test_job_writes_result_to_output_folder(spark, odd_data, tmp_path, job, table):
    cli.main([job, "--input", odd_data, "--output", str(tmp_path)])
    assert_matches_reference_sql(Store(spark, tmp_path).read(table), job, odd_data)
