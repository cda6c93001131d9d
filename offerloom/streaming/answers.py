"""Serve recommendations for a stream of onboarding requests."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offerloom.functions.hashing import hash_bucket
from offerloom.operators.encoding import fill_defaults
from offerloom.operators.joins import narrowed_to
from offerloom.recommenders.cold_start import REQUEST_KEYS, LookAlikes
from offerloom.recommenders.serving import serve_onboarding_requests
from offerloom.runtime import materialise, run_concurrently, get_task_count
from offerloom.search.by_profile import ProfileIndex
from offerloom.settings import StreamSettings
from offerloom.sources.store import Store
from offerloom.streaming.runner import run_foreach_batch, read_or_empty

_ANSWER_SCHEMA = """
    request_id bigint, product_ids array<bigint>, scores array<double>,
    confidences array<double>"""


@dataclass(frozen=True)
class OnboardingDesk:
    """A cold-start model partitioned so that a micro-batch reads only the partitions it needs."""

    look_alikes: LookAlikes
    baskets: DataFrame
    n_shelves: int

    @classmethod
    def lay_out(
        cls, model: LookAlikes, baskets: DataFrame, store: Store
    ) -> "OnboardingDesk":
        """Persist the index partitioned by cell and the baskets by hash bucket of ``sme_id``."""
        index, n_buckets = model.index, get_task_count(store.spark)
        bucketed_baskets = baskets.withColumn("shelf", hash_bucket("sme_id", n_buckets))
        _, stored_baskets = run_concurrently(
            lambda: index.save(store),
            lambda: store.write("baskets", bucketed_baskets, partition_by=["shelf"]),
        )
        index = ProfileIndex.load(store, index.tree.metric)
        return cls(replace(model, index=index), stored_baskets, n_buckets)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response per row of ``requests``, from ``onboarding_answers``."""
        neighbours = materialise(
            self.look_alikes.nearest(fill_defaults(requests), REQUEST_KEYS)
        )
        neighbour_ids = neighbours.select(col("neighbour_id").alias("sme_id"))
        buckets = (
            neighbour_ids.select(hash_bucket("sme_id", self.n_shelves))
            .distinct()
            .collect()
        )
        pruned_baskets = self.baskets.filter(
            col("shelf").isin([bucket for (bucket,) in buckets])
        )
        baskets = narrowed_to(pruned_baskets.drop("shelf"), neighbour_ids.distinct())
        scores = self.look_alikes.score_from(neighbours, REQUEST_KEYS, baskets)
        return serve_onboarding_requests(requests, scores)


def answer_onboarding_requests(
    requests: DataFrame,
    model: LookAlikes,
    baskets: DataFrame,
    store: Store,
    settings: StreamSettings,
) -> DataFrame:
    """Upsert one response per streamed request using a fitted index, and return all responses."""
    recommender = OnboardingDesk.lay_out(model, baskets, Store(store.spark))
    responses_table = store.table("onboarding_answers", ["request_id"])

    def process_batch(batch_df: DataFrame) -> None:
        responses_table.upsert(recommender.answer(batch_df))

    run_foreach_batch(requests, process_batch, responses_table.folder, settings)
    return read_or_empty(responses_table, _ANSWER_SCHEMA)
