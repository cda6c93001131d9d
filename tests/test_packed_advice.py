"""Tests that a tile's neighbour matches are serialised to bytes before aggregation."""

import numpy as np
import pyarrow as pa

from offerloom.search.advice import best_advice, merge_evidence
from tests.test_tile_shortlists import make_tile


def test_serialised_matches_have_flat_schema_and_round_trip():
    tile = make_tile(np.array([[4.0, 0, 0], [4, 3, 0], [3, 0, 4]]), np.ones(3, int))
    serialised = best_advice(tile[:1], tile, 3, 1.0)
    assert not any(map(pa.types.is_nested, serialised.schema.types))
    (evidence,) = merge_evidence(serialised.to_batches(), 3)
    assert evidence.neighbour_id.to_pylist() == sum(tile["members"].to_pylist(), [])
    assert evidence.similarity.tolist() == [1, 0.8, 0.6]
    assert evidence.mean.tolist() == [4, 3.5, 3.5]
    assert evidence.is_member.tolist() == [True, False, False]
    assert evidence.news.dense(np.arange(3)).tolist() == [
        [0, 0, 0],
        [0, 3, 0],
        [0, 0, 4],
    ]


def test_tile_without_matches_returns_no_rows():
    tile = make_tile(np.eye(2), np.ones(2, int))
    assert best_advice(tile[:1], tile[1:], 3, 1.0).num_rows == 0
