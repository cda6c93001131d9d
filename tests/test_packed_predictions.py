"""Tests that prediction lists stay serialised until scoring or top-N selection."""

import numpy as np
import pyarrow as pa

from offerloom.recommenders import user_cf
from offerloom.runtime import create_small_df
from tests.support import assert_rows_equal


def test_packed_predictions_decode_to_top_n_rows_and_score_matrix(spark):
    rows = [("a", 7, None, 2.5, 1, 2.0), ("a", 2**40, None, 4.25, 3, 4.5)]
    schema = """sme_id string, product_id bigint, sector string,
        score double, n_similar int, avg_rating double"""
    packed_df = user_cf.collect_prediction_lists(create_small_df(spark, rows, schema))
    assert dict(packed_df.dtypes)["predictions"] == "binary"
    assert_rows_equal(user_cf.explode_top_predictions(packed_df, 1), [(*rows[1], 1)])
    assert_rows_equal(
        user_cf.explode_top_predictions(packed_df, 10**9),
        [(*rows[1], 1), (*rows[0], 2)],
    )
    predictions = pa.array([None, packed_df.first().predictions], pa.binary())
    scores = user_cf.predictions_to_matrix(
        predictions, pa.table({"product_id": [7, 8, 2**40]})
    )
    np.testing.assert_array_equal(scores, [[np.nan] * 3, [2.5, np.nan, 4.25]])
