"""Tests that the default-risk model scans its training examples in blocks."""

import math
from unittest.mock import Mock

import pytest

from offerloom.models import default_risk


def test_fit_packs_all_examples_into_few_rows(spark, monkeypatch):
    sum_spy = Mock(wraps=default_risk.sum_of_batches)
    monkeypatch.setattr(default_risk, "sum_of_batches", sum_spy)
    examples_df = spark.range(1_001).selectExpr(
        "concat(array(1d), array_repeat(0d, 9)) AS inputs",
        "int(id > 700) AS has_default",
    )
    assert default_risk._fit_newton(examples_df, 1_001) == pytest.approx(
        [math.log(300 / 701)] + [0] * 9
    )
    assert sum_spy.call_args.args[0].count() < 30
