"""Tests comparing the generic operators with naive reference implementations."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from offerloom.functions.arrays import MAX_DENSE_COLUMNS, SparseRows
from offerloom.operators import joins, totals
from offerloom.operators.baskets import baskets_of, compute_co_occurrence
from offerloom.operators.quantiles import compute_exact_quantiles
from offerloom.operators.ranking import with_global_position
from offerloom.operators.tiles import TileInput, apply_to_tiles
from offerloom.runtime import (
    materialise,
    run_concurrently,
    get_scratch_dir,
    create_small_df,
)
from tests.support import assert_rows_equal, make_ratings_df, tight_limits


def test_salted_join_salts_hot_key_and_preserves_all_rows(spark):
    facts = [
        (n, "hot" if n % 3 == 0 else None if n % 3 == 1 else f"k{n}")
        for n in range(300)
    ]
    facts_df = create_small_df(spark, facts, "id int, key string")
    lookup_df = create_small_df(
        spark, [("hot", 1), ("k2", 2), ("unused", 3)], "key string, value int"
    )
    with tight_limits():
        joined_df = joins.salted_join(
            facts_df, lookup_df, ["key"], salt_by="id", how="left"
        )
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", "left"))


def test_collect_if_small_enforces_row_and_byte_limits(spark, monkeypatch):
    assert joins.collect_if_small(spark.range(10), max_rows=10).num_rows == 10
    assert joins.collect_if_small(spark.range(11), max_rows=10) is None
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 50)
    assert joins.collect_if_small(spark.range(10)) is None


@pytest.mark.parametrize(
    "value", ["repeat('x', n)", "array(struct(array_repeat(0, n)), NULL)"]
)
def test_variable_length_values_are_size_checked_before_collect(
    spark, monkeypatch, value
):
    short_df, long_df = [
        create_small_df(spark, [(n,), (None,)], "n int") for n in (5, 5_000)
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    assert (
        joins.collect_if_small(short_df.selectExpr(f"{value} AS value")).num_rows == 2
    )
    monkeypatch.setattr(
        type(long_df), "toArrow", lambda _: pytest.fail("Rows were fetched")
    )
    assert joins.collect_if_small(long_df.selectExpr(f"{value} AS value")) is None


def test_lookup_too_large_to_broadcast_is_computed_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(batch.num_rows)
            yield batch

    df = spark.range(50)
    lookup_df = spark.range(9).mapInArrow(count_rows, "id long")
    with tight_limits():
        assert joins.join_lookup(df, lookup_df, ["id"], "id").count() == 9
        assert joins.make_lookup_joiner(lookup_df, ["id"])(df, "id").count() == 9
        assert df.join(joins.broadcast_if_small(lookup_df), "id").count() == 9
    assert n_computed.value == 3 * 9


def test_tiles_are_bounded_and_pair_rows_in_same_bucket_exactly_once(spark):
    left_rows = [(n, 0 if n < 60 else n % 4) for n in range(80)]
    right_rows = [(n, 0 if n < 40 else 1 + n % 6) for n in range(60)]

    def cross_join_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        left_ids, right_ids = np.meshgrid(left_table["id"], right_table["id"])
        tile_size = np.full(left_ids.size, max(left_ids.shape))
        return pa.table(
            {"a": left_ids.ravel(), "b": right_ids.ravel(), "size": tile_size}
        )

    tile_inputs = [
        TileInput(create_small_df(spark, rows, "id long, bucket int"), "id", 10)
        for rows in (left_rows, right_rows)
    ]
    pairs = apply_to_tiles(
        *tile_inputs, cross_join_tile, "a long, b long, size long"
    ).collect()
    assert max(pair.size for pair in pairs) <= 20
    expected = [(a, b) for a, x in left_rows for b, y in right_rows if x == y]
    assert Counter((pair.a, pair.b) for pair in pairs) == Counter(expected)


def test_quantiles_are_exact_on_edge_case_distributions(spark):
    rng = random.Random(1)
    groups = {
        "single": [7.0],
        "signs": [-1e9, -2.5, -0.0, 0.0, 1e-300, 3.0, 1e300],
        "ties": [4.0] * 100 + [rng.random() * 8 for _ in range(50)],
        "narrow": [1e9 + rng.random() for _ in range(200)],
    }
    rows = [(key, x) for key, values in groups.items() for x in [*values, None]] + [
        ("none", None)
    ]
    fractions = {
        "lowest": 0.0,
        "tenth": 0.1,
        "median": 0.5,
        "upper": 0.75,
        "highest": 1.0,
    }
    result_df = compute_exact_quantiles(
        create_small_df(spark, rows, "key string, x double"), "key", "x", fractions
    )
    probabilities = list(fractions.values())
    assert_rows_equal(
        result_df,
        [(key, *np.quantile(xs, probabilities).tolist()) for key, xs in groups.items()],
    )


def test_global_positions_are_contiguous_across_range_partitions(spark):
    numbered_df = with_global_position(
        spark.range(500).select((col("id") * -3).alias("x")), ["x"]
    )
    assert_rows_equal(numbered_df, [(-3 * n, 499 - n) for n in range(500)])


def test_batch_sums_use_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(totals, "FAN_IN", 2)
    numbers_df = spark.range(5, numPartitions=7)
    total = totals.sum_of_batches(
        numbers_df, 7, lambda batch: np.array([batch.num_rows, sum(batch[0].tolist())])
    )
    assert total.tolist() == [5, 10]


def test_co_occurrence_with_high_product_cardinality(spark):
    rng = random.Random(2)
    baskets = {
        f"s{n}": {p: rng.randint(1, 5) for p in [0, *rng.sample(range(5000), 3)]}
        for n in range(MAX_DENSE_COLUMNS)
    }
    dot_products, counts = Counter(), Counter()
    for basket in baskets.values():
        dot_products.update(
            {(a, b): basket[a] * basket[b] for a in basket for b in basket}
        )
        counts.update((a, b) for a in basket for b in basket)
    result_df = compute_co_occurrence(
        baskets_of(make_ratings_df(spark, baskets), n_partitions=1), col("ratings")
    )
    assert_rows_equal(
        result_df, [(*pair, float(dot_products[pair]), n) for pair, n in counts.items()]
    )


@pytest.mark.parametrize("n_products", [20, 4 * MAX_DENSE_COLUMNS])
def test_sparse_dot_products_match_dense(n_products):
    rng = np.random.default_rng(3)
    dense = rng.random((9, n_products)) * (rng.random((9, n_products)) < 0.4)
    sparse = SparseRows(
        (dense > 0).sum(axis=1), np.nonzero(dense)[1] - 5, dense[dense > 0]
    )
    np.testing.assert_allclose(
        sparse.dot_products(sparse)(slice(2, 20)), dense[2:] @ dense.T
    )


def test_materialise_writes_to_checkpoint_dir(spark):
    rdd = materialise(spark.range(3))._jdf.queryExecution().logical().rdd()
    assert spark.conf.get("spark.checkpoint.dir") in rdd.getCheckpointFile().get()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark.range(4).count, lambda: "done") == [4, "done"]
    with pytest.raises(ValueError):
        run_concurrently(lambda: 1, lambda: math.sqrt(-1))
