"""Cold-start recommendations for SMEs without history, using nearest neighbours by profile."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    try_divide,
    when,
)

from offerloom.functions.numeric import decimal_literal, null_to_zero
from offerloom.operators.baskets import explode_basket, join_neighbour_baskets
from offerloom.operators.encoding import (
    ENCODED_COLUMNS,
    FEATURE_COLUMNS,
    FeatureEncoder,
    fill_defaults,
)
from offerloom.operators.totals import row_count
from offerloom.runtime import materialise, repartition_for_compute, create_small_df
from offerloom.search.by_profile import ProfileIndex
from offerloom.search.cells import CosineSimilarity, WeightedDistance

# Weight of each short onboarding form answer in the distance between profiles.
ANSWER_WEIGHTS = {
    "sector_enc": 3.0,
    "country_enc": 2.0,
    "annual_revenue_usd": 1.5,
    "has_mobile_money_yn": 1.0,
    "has_bank_account_yn": 1.0,
    "years_in_business": 0.5,
}
SHORT_FORM_QUESTIONS = tuple(name.removesuffix("_enc") for name in ANSWER_WEIGHTS)
REQUEST_KEYS = ("request_id", "n_wanted")


@dataclass(frozen=True)
class LookAlikes:
    """Feature encoder and nearest-neighbour index of SME profiles, reusable across queries."""

    encoder: FeatureEncoder
    entries: Sequence[str]
    index: ProfileIndex

    @classmethod
    def fit(
        cls,
        encoder: FeatureEncoder,
        smes: DataFrame,
        k: int,
        weights: Mapping[str, float] | None = None,
    ) -> "LookAlikes":
        """Index ``smes`` by cosine similarity on all features, or by distance with ``weights``."""
        feature_columns, metric = FEATURE_COLUMNS, CosineSimilarity()
        if weights:
            feature_columns = tuple(weights)
            metric = WeightedDistance(
                tuple(weights.values()),
                tuple(c in ENCODED_COLUMNS for c in feature_columns),
            )
        vectors = encoder.profile_vectors(smes, feature_columns).select(
            "sme_id", "features"
        )
        return cls(encoder, feature_columns, ProfileIndex.build(vectors, metric, k))

    def nearest(
        self, profiles: DataFrame, keys: Sequence[str], radius_fraction: float = 1.0
    ) -> DataFrame:
        """Find the neighbours of each profile identified by ``keys``, excluding self-matches."""
        vectors = self.encoder.profile_vectors(profiles, self.entries).select(
            *keys, "features"
        )
        return self.index.nearest(vectors, keys[0], radius_fraction)

    def score_products(
        self, profiles: DataFrame, keys: Sequence[str], baskets: DataFrame
    ) -> DataFrame:
        """Score every product that a neighbour of the profile has rated.

        ``score`` is the mean of similarity times rating over the ``n_similar`` neighbours that
        rated the product, and ``confidence`` is ``n_similar / k``.
        """
        return self.score_from(materialise(self.nearest(profiles, keys)), keys, baskets)

    def score_from(
        self, neighbours: DataFrame, keys: Sequence[str], baskets: DataFrame
    ) -> DataFrame:
        """Score products as in ``score_products``, using already materialised ``neighbours``."""
        neighbour_baskets = repartition_for_compute(
            join_neighbour_baskets(neighbours, baskets, keys[0]), keys[0]
        )
        return (
            neighbour_baskets.select(*keys, "similarity", explode_basket())
            .groupBy(*keys, "product_id")
            .agg(
                avg(col("similarity") * col("rating")).alias("score"),
                (count("*") / self.index.k).alias("confidence"),
                count("*").cast("int").alias("n_similar"),
            )
        )

    def score_requests(self, answers: DataFrame, baskets: DataFrame) -> DataFrame:
        """Score products for onboarding answers, keyed by ``request_id`` and ``n_wanted``."""
        return self.score_products(fill_defaults(answers), REQUEST_KEYS, baskets)


def explanation() -> Column:
    """Build the customer-facing explanation for a cold-start recommendation."""
    return format_string(
        "%d businesses with a profile like yours use this product.", "n_similar"
    )


def run_question_ablation(
    look_alikes: LookAlikes,
    answers: DataFrame,
    baskets: DataFrame,
    min_confidence: float,
) -> DataFrame:
    """Measure confidence in the best-supported product with each answer set to null in turn."""
    variants = ["none", *SHORT_FORM_QUESTIONS]
    dropped_field = col("dropped_field")
    masked_answers = answers.withColumn(
        "dropped_field", explode(lit(variants))
    ).withColumns(
        {name: when(dropped_field != name, col(name)) for name in SHORT_FORM_QUESTIONS}
    )
    keys = ["request_id", "dropped_field"]
    scored = look_alikes.score_products(fill_defaults(masked_answers), keys, baskets)
    k = look_alikes.index.k
    totals = (
        scored.groupBy(keys)
        .agg(F.max("n_similar").alias("support"))
        .groupBy(dropped_field)
        .agg(
            (F.sum("support") / k).alias("confidence"),
            count_if(col("support") >= k * decimal_literal(min_confidence)).alias(
                "n_confident"
            ),
        )
    )
    variants_df = create_small_df(
        answers.sparkSession, zip(variants), "dropped_field string"
    )
    return (
        variants_df.join(totals, "dropped_field", "left")
        .withColumn("n_requests", row_count(answers))
        .select(
            dropped_field,
            "n_requests",
            try_divide(null_to_zero("confidence"), "n_requests").alias(
                "mean_confidence"
            ),
            null_to_zero("n_confident").alias("n_confident"),
        )
    )
