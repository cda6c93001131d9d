"""Tests that cross-validation folds are built once and reused across models."""

from offerloom.models import training_set
from offerloom.plans import training
from offerloom.runtime import shard_count
from offerloom.settings import DEFAULTS
from offerloom.sources.schemas import LOG
from tests.support import make_event, write_table


def test_folds_are_sharded_once_for_all_models(spark, tmp_path, monkeypatch):
    rating_counts = []

    def spy_shard_count(session, n_ratings):
        rating_counts.append(n_ratings)
        return shard_count(session, n_ratings)

    monkeypatch.setattr(training_set, "shard_count", spy_shard_count)
    write_table(
        tmp_path,
        LOG,
        [make_event(n, f"s{n // 4}", n % 4, "approved") for n in range(40)],
    )
    single_pass = {"max_passes": 1}
    settings = DEFAULTS.updated(
        svd=single_pass, nmf=single_pass, registry={"register": False}
    )
    result = training.train_and_register(
        spark, str(tmp_path), str(tmp_path / "out"), settings
    )
    assert result.count() == 3
    assert rating_counts == [4 * 40]
