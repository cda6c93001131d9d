"""Distributed training and inference for the neural recommender.

Embeddings grow with the number of SMEs and products, so they are stored in DataFrames. SMEs are
hash-partitioned into ``n_copies`` shards. In each epoch, every shard trains its own SME embeddings
and a replica of the layers and of its SMEs' product embeddings; the replicas are then averaged
(McMahan et al., 2017). The algorithm is independent of the cluster configuration. Each epoch ends
in a checkpoint, which is evaluated concurrently while the next epoch trains.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, count, islice
from operator import attrgetter
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from offerloom.functions.arrays import (
    Batch,
    SparseRows,
    chunks,
    cross_entropy,
    seeded_normal_by_id,
    matrix_to_list_array,
    rebatch,
    sigmoid,
    to_matrix,
    to_numpy,
)
from offerloom.functions.hashing import hash_bucket
from offerloom.functions.numeric import SCORE_DECIMALS, rating_to_unit, unit_to_rating
from offerloom.models.network import (
    INIT_STD,
    NO_PRODUCTS,
    Adam,
    Network,
    scatter_add_rows,
)
from offerloom.models.training_set import MAX_SHARED_VALUES
from offerloom.operators.joins import join_lookup
from offerloom.operators.scoring import rank_products
from offerloom.operators.splits import TEST, TRAIN, side
from offerloom.operators.totals import sum_of_batches
from offerloom.runtime import materialise, run_concurrently, repartition_for_compute
from offerloom.settings import NeuralSettings
from offerloom.sources.store import Store
from offerloom.sources.validation import InvalidInput

NEURAL_MODEL_NAME = "neural_cf"
SMES_PER_BATCH = 10_000
SMES_PER_BUNDLE = 200

# Each training state row holds one replica's product embedding, one replica's report, or a
# ``bundle`` of consecutive SMEs keyed by the first SME's id. Bundles are binary so that Spark
# transfers them without serialising each element.
_STATE_SCHEMA = """
    copy int, sme_id string, product_id bigint, embedding array<float>, bundle binary,
    report array<double>"""

# Maps one shard's rows, with product rows first, to training state rows.
_ShardFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class EpochLoss(NamedTuple):
    """Mean cross-entropy after an epoch; without test ratings both values are the training loss."""

    pass_no: int
    train_loss: float
    validation_loss: float


@dataclass(frozen=True)
class NeuralModel:
    """Network layers plus the ``embedding`` of every SME and product with a training rating."""

    algorithm: ClassVar[str] = NEURAL_MODEL_NAME
    network: Network
    smes: DataFrame
    products: DataFrame

    @classmethod
    def load(cls, store: Store) -> "NeuralModel":
        settings, weights = store.read("network").first()
        network = Network(NeuralSettings(**json.loads(settings)), NO_PRODUCTS, weights)
        return cls(
            network, store.read("sme_embeddings"), store.read("product_embeddings")
        )

    def save(self, store: Store) -> "NeuralModel":
        """Save the model and return an instance backed by the stored tables."""
        smes, products = run_concurrently(
            lambda: store.write("sme_embeddings", self.smes),
            lambda: store.write("product_embeddings", self.products),
        )
        row = (json.dumps(asdict(self.network.settings)), self.network.weights)
        store.write_rows("network", [row], "settings string, weights array<double>")
        return NeuralModel(self.network, smes, products)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, ``sme_known`` and ``product_known``; unknown embeddings are zero."""
        network = self.network

        @arrow_udf("binary")
        def to_bytes(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                map(bytes, to_matrix(embeddings).astype(np.float32)), pa.binary()
            )

        @arrow_udf("double")
        def predict_rating(smes: pa.Array, products: pa.Array) -> pa.Array:
            indices = np.arange(len(products))
            sme_matrix, product_matrix = (
                np.frombuffer(b"".join(to_numpy(column)), np.float32).reshape(
                    len(indices), -1
                )
                for column in (smes, products)
            )
            logits = network.with_products(indices, product_matrix).logits(
                sme_matrix, indices
            )
            return pa.array(unit_to_rating(sigmoid(logits)))

        zeros = lit(bytes(np.zeros(2 * network.settings.embedding_size, np.float32)))
        smes = self.smes.select("sme_id", to_bytes("embedding").alias("sme"))
        products = self.products.select(
            "product_id", to_bytes("embedding").alias("product")
        )
        with_smes = pairs.join(smes, "sme_id", "left")
        return join_lookup(
            with_smes, products, ["product_id"], "sme_id", "left"
        ).select(
            *pairs.columns,
            predict_rating(coalesce("sme", zeros), coalesce("product", zeros)).alias(
                "prediction"
            ),
            isnotnull("sme").alias("sme_known"),
            isnotnull("product").alias("product_known"),
        )

    def recommend(self, n: int | None, baskets: DataFrame | None = None) -> DataFrame:
        """Return the top ``n`` known products by predicted rating for each known SME.

        If ``baskets`` is given, score only its SMEs and exclude products they already hold.
        """
        # Repartition for parallelism: the embeddings have only one partition per training replica.
        smes = repartition_for_compute(self.smes, "sme_id")
        smes = smes if baskets is None else smes.join(baskets, "sme_id")
        return rank_products(
            smes, self.products, partial(_predict_page, network=self.network), n
        )


def fit_neural(
    split: DataFrame, settings: NeuralSettings
) -> tuple[NeuralModel, list[EpochLoss]]:
    """Fit on the training rows of a materialised ``split``, with early stopping on its test rows.

    Returns the model from the best epoch and the loss history of all epochs.
    """
    (mean_rating,) = (
        side(split, TRAIN).agg(F.round(avg("rating"), SCORE_DECIMALS)).first()
    )
    if mean_rating is None:
        raise InvalidInput("There are no training ratings to learn from")

    history = []
    network = Network.initial(settings, rating_to_unit(mean_rating))
    for model, loss in islice(_train_epochs(split, network), settings.max_passes):
        history.append(loss)
        best_loss = min(history, key=attrgetter("validation_loss"))
        if loss is best_loss:
            best_model = model
        elif loss.pass_no - best_loss.pass_no >= settings.patience:
            break
    return best_model, history


def _train_epochs(
    split: DataFrame, network: Network
) -> Iterator[tuple[NeuralModel, EpochLoss]]:
    """Yield the model and losses after each epoch, evaluating it while the next epoch trains."""
    settings = network.settings
    smes, products = _build_initial_state(split, settings)
    products = materialise(products)
    n_values = products.count() * settings.n_copies * 2 * settings.embedding_size
    build_mapper = (
        _colocated_shard_mapper
        if n_values <= MAX_SHARED_VALUES
        else _shuffled_shard_mapper
    )
    avg_exprs = ", ".join(
        f"avg(embedding[{dim}])" for dim in range(2 * settings.embedding_size)
    )
    avg_embedding = expr(f"array({avg_exprs})").cast("array<float>").alias("embedding")

    def aggregate_reports(state: DataFrame) -> np.ndarray:
        return sum_of_batches(
            state.select("report").dropna(), settings.n_copies, _sum_reports
        )

    def train() -> DataFrame:
        return materialise(
            map_shards(partial(_train_shard, layers=network, pass_no=epoch + 1))
        )

    def evaluate() -> EpochLoss:
        report = aggregate_reports(map_shards(partial(_evaluate_shard, layers=network)))
        n_train, n_test, train_loss, test_loss = report.tolist()
        validation_loss = test_loss / n_test if n_test else train_loss / n_train
        return EpochLoss(epoch, train_loss / n_train, validation_loss)

    epoch, map_shards = 0, build_mapper(smes, products, settings.n_copies)
    checkpoint = train()
    for epoch in count(1):
        smes = checkpoint.dropna(subset="sme_id")
        products = checkpoint.dropna(subset="product_id").groupBy("product_id")
        products = products.agg(avg_embedding, collect_list("copy").alias("copies"))
        report, map_shards = run_concurrently(
            partial(aggregate_reports, checkpoint),
            partial(build_mapper, smes, products, settings.n_copies),
        )
        network = network.with_weights(report[1:] / report[0])
        checkpoint, loss = run_concurrently(train, evaluate)
        bundles = repartition_for_compute(smes, "sme_id").select("bundle")
        sme_embeddings = bundles.mapInArrow(
            _extract_trained_embeddings, "sme_id string, embedding array<float>"
        )
        yield NeuralModel(
            network, sme_embeddings, products.select("product_id", "embedding")
        ), loss


def _colocated_shard_mapper(
    smes: DataFrame, products: DataFrame, _: int
) -> Callable[[_ShardFn], DataFrame]:
    """Return a mapper that applies a function to each shard, broadcasting the small product table.

    SMEs are not shuffled, so they must already be sorted, with one replica per partition.
    """
    broadcast_products = smes.sparkSession.sparkContext.broadcast(
        _explode_per_replica(products).toArrow()
    )

    def apply_with_products(
        shard_fn: _ShardFn, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            shard_products = broadcast_products.value.filter(
                pc.equal(broadcast_products.value["copy"], first["copy"][0])
            )
            shard_products = shard_products.sort_by("product_id").cast(first.schema)
            yield from shard_fn(chain(shard_products.to_batches(), [first], batches))

    return lambda shard_fn: _to_state_schema(smes).mapInArrow(
        partial(apply_with_products, shard_fn), _STATE_SCHEMA
    )


def _shuffled_shard_mapper(
    smes: DataFrame, products: DataFrame, n_copies: int
) -> Callable[[_ShardFn], DataFrame]:
    """Like ``_colocated_shard_mapper``, but uses a shuffle to support any number of products."""
    shards = (
        _to_state_schema(smes)
        .union(_explode_per_replica(products))
        .repartitionById(n_copies, "copy")
    )
    sorted_shards = materialise(
        shards.sortWithinPartitions(asc_nulls_first("sme_id"), "product_id")
    )
    return lambda shard_fn: sorted_shards.mapInArrow(shard_fn, _STATE_SCHEMA)


def _explode_per_replica(products: DataFrame) -> DataFrame:
    return _to_state_schema(products.withColumn("copy", explode("copies")))


def _to_state_schema(rows: DataFrame) -> DataFrame:
    return rows.to(StructType.fromDDL(_STATE_SCHEMA))


def _build_initial_state(
    split: DataFrame, settings: NeuralSettings
) -> tuple[DataFrame, DataFrame]:
    """Return bundles of rated SMEs, and the products to train with their replica ids (``copies``)."""

    @arrow_udf("array<float>")
    def init_embedding(product_ids: pa.Array) -> pa.Array:
        samples = seeded_normal_by_id(
            to_numpy(product_ids), settings.seed, 2 * settings.embedding_size
        )
        return matrix_to_list_array((INIT_STD * samples).astype(np.float32))

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, SMES_PER_BATCH):
            zeros = np.zeros((batch.num_rows, 2 * settings.embedding_size), np.float32)
            yield pa.record_batch(
                _bundle_smes(
                    batch.append_column("embedding", matrix_to_list_array(zeros))
                )
            )

    bucketed = split.withColumn("copy", hash_bucket("sme_id", settings.n_copies))
    held_out = (col("split") == TEST).alias("held_out")
    entries = sort_array(collect_list(struct("product_id", "rating", held_out)))
    smes = bucketed.groupBy("sme_id", "copy").agg(
        entries["product_id"].alias("products"),
        entries["rating"].alias("ratings"),
        entries["held_out"].alias("held_out"),
    )
    smes = smes.repartitionById(settings.n_copies, "copy").sortWithinPartitions(
        "sme_id"
    )
    smes = smes.mapInArrow(build_bundles, "copy int, sme_id string, bundle binary")
    products = bucketed.groupBy("product_id").agg(
        collect_set("copy").alias("copies"), bool_and(held_out).alias("is_unseen")
    )
    return smes, products.filter("NOT is_unseen").withColumn(
        "embedding", init_embedding("product_id")
    )


def _load_shard(
    batches: Iterator[pa.RecordBatch], layers: Network
) -> tuple[pa.Table, Network, Iterator[pa.Table]] | None:
    """Return a shard's products, ``layers`` with those products, and SME batches; None if empty."""
    head = []
    for batch in batches:
        head.append(batch)
        if batch["product_id"].null_count:
            break
    if not head:
        return None
    head = pa.Table.from_batches(head)
    products = head.slice(0, head["sme_id"].null_count)
    smes = _unbundle_batches(chain(head.slice(products.num_rows).to_batches(), batches))
    product_embeddings = to_numpy(pc.list_flatten(products["embedding"]))
    network = layers.with_products(to_numpy(products["product_id"]), product_embeddings)
    return products, network, rebatch(smes, SMES_PER_BATCH)


def _build_examples(smes: pa.Table, network: Network) -> tuple[np.ndarray, ...]:
    """Return SME embeddings and each rating's SME index, product slot, target and holdout flag."""
    baskets = SparseRows.of(smes)
    embeddings = to_matrix(smes["embedding"]).astype(np.float64)
    slots = network.slots(baskets.products)
    targets = rating_to_unit(baskets.values)
    return (
        embeddings,
        baskets.owners,
        slots,
        targets,
        to_numpy(pc.list_flatten(smes["held_out"])),
    )


def _evaluate_shard(
    batches: Iterator[pa.RecordBatch], layers: Network
) -> Iterator[pa.RecordBatch]:
    """Yield a report of the training and test rating counts, followed by their summed losses."""
    if (shard := _load_shard(batches, layers)) is None:
        return
    products, network, smes = shard
    counts, losses = np.zeros(2), np.zeros(2)
    for batch in smes:
        embeddings, sme_indices, slots, targets, held_out = _build_examples(
            batch, network
        )
        example_losses = cross_entropy(
            network.logits(embeddings[sme_indices], slots), targets
        )
        counts += np.bincount(held_out, minlength=2)
        losses += np.bincount(held_out, example_losses, minlength=2)
    yield from _build_state_batches(
        products.schema, report=matrix_to_list_array(np.append(counts, losses)[None])
    )


def _train_shard(
    batches: Iterator[pa.RecordBatch], layers: Network, pass_no: int
) -> Iterator[pa.RecordBatch]:
    """Train a shard for one epoch and yield its updated SMEs and products, then its report.

    The report holds the shard's training rating count, followed by its updated layer weights
    multiplied by that count for weighted averaging.
    """
    if (shard := _load_shard(batches, layers)) is None:
        return
    (products, network, smes), settings, n_train = shard, layers.settings, 0
    optimiser = Adam(network.weights, settings.learning_rate)
    rng = np.random.default_rng([settings.seed, pass_no])
    for batch in smes:
        embeddings, sme_indices, slots, targets, held_out = _build_examples(
            batch, network
        )
        train_indices = rng.permutation(np.flatnonzero(~held_out))
        n_train += len(train_indices)
        for start in range(0, len(train_indices), settings.batch_size):
            minibatch = train_indices[start : start + settings.batch_size]
            weight_grads, sme_grads = network.gradients(
                embeddings[sme_indices[minibatch]],
                slots[minibatch],
                targets[minibatch],
                rng,
            )
            optimiser.step(weight_grads / len(minibatch))
            scatter_add_rows(
                embeddings,
                sme_indices[minibatch],
                -settings.sme_learning_rate * sme_grads,
            )
        updated_embeddings = matrix_to_list_array(embeddings.astype(np.float32))
        batch = batch.drop_columns("embedding").append_column(
            "embedding", updated_embeddings
        )
        yield from _build_state_batches(products.schema, **_bundle_smes(batch))

    ids = {name: products[name] for name in ("copy", "product_id")}
    yield from _build_state_batches(
        products.schema, **ids, embedding=matrix_to_list_array(network.products[:-1])
    )
    report = matrix_to_list_array(np.append(n_train, n_train * network.layers)[None])
    yield from _build_state_batches(products.schema, report=report)


def _build_state_batches(
    schema: pa.Schema, **columns: pa.Array
) -> list[pa.RecordBatch]:
    """Build record batches from ``columns``, filling the other ``schema`` fields with nulls."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    arrays = {
        field.name: columns.get(field.name, nulls).cast(field.type) for field in schema
    }
    return pa.table(arrays).to_batches()


def _bundle_smes(smes: pa.Table) -> dict[str, pa.Array]:
    """Serialise one replica's SMEs in chunks; return each ``copy``, first ``sme_id`` and ``bundle``."""
    bundles = []
    for chunk in chunks(smes, SMES_PER_BUNDLE):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema) as writer:
            writer.write_table(chunk)
        bundles.append(sink.getvalue().to_pybytes())
    bundle_keys = {
        name: smes[name][::SMES_PER_BUNDLE].combine_chunks()
        for name in ("copy", "sme_id")
    }
    return bundle_keys | {"bundle": pa.array(bundles)}


def _unbundle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch["bundle"]:
            yield from pa.ipc.open_stream(bundle.as_py())


def _extract_trained_embeddings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the embedding of each bundled SME that has a training rating."""
    for smes in rebatch(_unbundle_batches(batches), SMES_PER_BATCH):
        held_out = smes["held_out"].combine_chunks()
        trained_indices = pc.list_parent_indices(held_out).filter(
            pc.invert(pc.list_flatten(held_out))
        )
        yield from smes.select(["sme_id", "embedding"]).take(
            trained_indices.unique()
        ).to_batches()


def _sum_reports(batch: pa.RecordBatch) -> np.ndarray:
    return to_matrix(batch["report"]).sum(axis=0)


def _predict_page(smes: Batch, page: pa.Table, network: Network) -> np.ndarray:
    embeddings = to_matrix(smes["embedding"])
    slots = np.arange(page.num_rows)
    network = network.with_products(slots, to_matrix(page["embedding"]))
    return unit_to_rating(sigmoid(network.grid_logits(embeddings))).round(
        SCORE_DECIMALS
    )
