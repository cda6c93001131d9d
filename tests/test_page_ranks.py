"""Tests that each product page keeps exactly its top N and is ranked in the task that scores it."""

import numpy as np
import pytest

from offerloom.functions.arrays import to_numpy
from offerloom.operators import scoring
from offerloom.runtime import create_small_df
from tests.support import assert_rows_equal


@pytest.mark.parametrize("page_products", [4, scoring.PAGE_PRODUCTS])
def test_breaks_ties_by_lowest_id_and_uses_window_only_for_multiple_pages(
    spark, monkeypatch, capsys, page_products
):
    def score_page(smes, page):
        ids = to_numpy(page["product_id"])
        scores = np.select([ids == 0, ids == 7], [np.nan, 2.0], 1 + ids * 1e-12)
        return {"final_score": np.tile(scores, (len(smes), 1))}

    monkeypatch.setattr(scoring, "PAGE_PRODUCTS", page_products)
    smes_df = create_small_df(spark, [("a",)], "sme_id string")
    products_df = spark.range(10).toDF("product_id")
    pages_df = scoring.score_pages(smes_df, products_df, score_page, ["final_score"], 3)
    ranked_df = scoring.merge_page_rankings(
        pages_df, 3, lambda entry: {"final_score": entry["final_score"]}
    )
    ranked_df.explain()
    assert ("Window" in capsys.readouterr().out) == (page_products == 4)
    assert max(len(row.page) for row in pages_df.collect()) == 3
    assert_rows_equal(ranked_df.select("rank", "product_id"), [(1, 7), (2, 1), (3, 2)])
