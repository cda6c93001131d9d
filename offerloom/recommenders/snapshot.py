"""Serving state that is fitted once and persisted, so requests never read the raw tables."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    lit,
    size,
)

from offerloom.operators.baskets import mean_rating
from offerloom.operators.encoding import (
    FEATURE_COLUMNS,
    FeatureEncoder,
    onboarding_answers,
    fill_defaults,
)
from offerloom.operators.history import get_baskets_as_of
from offerloom.operators.joins import narrowed_to, salted_join
from offerloom.recommenders import user_cf
from offerloom.recommenders.cold_start import LookAlikes
from offerloom.recommenders.serving import answer_requests
from offerloom.runtime import materialise, run_concurrently
from offerloom.search.by_profile import ProfileIndex
from offerloom.search.cells import CosineSimilarity
from offerloom.sources.store import Store

_ARRAY_COLUMNS = ("products", "ratings", "neighbour_ids", "similarities")


@dataclass(frozen=True)
class Snapshot:
    """Every SME's ratings, neighbours and profile vector, the profile index and the catalogue."""

    smes: DataFrame
    look_alikes: LookAlikes
    catalogue: DataFrame

    @classmethod
    def of(
        cls,
        features: DataFrame,
        baskets: DataFrame,
        neighbour_lists: DataFrame,
        look_alikes: LookAlikes,
        catalogue: DataFrame,
    ) -> "Snapshot":
        """Build a snapshot with one row for each SME that is in the SME view or has a basket."""
        smes = (
            look_alikes.encoder.profile_vectors(features)
            .select("sme_id", "sector", "features")
            .join(baskets.select("sme_id", "products", "ratings"), "sme_id", "full")
            .withColumn("mean_rating", mean_rating())
            .join(neighbour_lists, "sme_id", "left")
            .withColumns({name: coalesce(name, array()) for name in _ARRAY_COLUMNS})
        )
        return cls(smes, look_alikes, catalogue)

    @classmethod
    def load(cls, store: Store) -> "Snapshot":
        """Load the most recently saved snapshot."""
        snapshot_store = store.inside(store.read("snapshot").first().folder)
        index = ProfileIndex.load(snapshot_store, CosineSimilarity())
        look_alikes = LookAlikes(
            FeatureEncoder.load(snapshot_store), FEATURE_COLUMNS, index
        )
        return cls(
            snapshot_store.read("smes"), look_alikes, snapshot_store.read("catalogue")
        )

    def save(self, store: Store) -> None:
        """Write all tables to a new folder, and only then update the store's snapshot pointer."""
        folder = f"snapshots/{uuid.uuid4().hex}"
        snapshot_store = store.inside(folder)
        run_concurrently(
            lambda: snapshot_store.write("smes", self.smes),
            lambda: snapshot_store.write("catalogue", self.catalogue),
            lambda: self.look_alikes.encoder.save(snapshot_store),
            lambda: self.look_alikes.index.save(snapshot_store),
        )
        store.write_rows("snapshot", [(folder,)], "folder string")

    @property
    def baskets(self) -> DataFrame:
        """The SMEs that have ratings."""
        return self.smes.filter(size("products") > 0)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the responses to ``requests``, based on the ratings in the snapshot."""
        known_smes = materialise(
            narrowed_to(self.baskets, requests.select("sme_id").distinct())
        )
        neighbours = known_smes.select("sme_id", _explode_neighbours())
        known_scores = user_cf.predict_ratings(neighbours, self.baskets)
        cold_start_scores = self.look_alikes.score_requests(
            onboarding_answers(requests), self.baskets
        )
        return answer_requests(
            requests, known_smes, known_scores, cold_start_scores, self.catalogue
        )

    def answer_as_of(self, requests: DataFrame, feedback: DataFrame) -> DataFrame:
        """Return point-in-time responses, using the ``feedback`` given before each was requested.

        Neighbours are not recomputed. Each (request, SME) pair gets a point-in-time key
        (``moment``) that replaces the SME id, so the regular scoring logic applies unchanged.
        """
        keys = ["request_id", "received_at"]
        customers = salted_join(
            requests.select(*keys, "sme_id").dropna(),
            self.baskets,
            ["sme_id"],
            "request_id",
        )
        profiles = fill_defaults(onboarding_answers(requests)).join(
            requests.select(keys), keys[0]
        )
        customers, profile_neighbours = run_concurrently(
            lambda: materialise(customers),
            lambda: materialise(self.look_alikes.nearest(profiles, keys)),
        )
        rating_neighbours = customers.select(*keys, "sme_id", _explode_neighbours())
        required_smes = customers.select(*keys, "sme_id")
        for neighbours in (rating_neighbours, profile_neighbours):
            required_smes = required_smes.union(
                neighbours.select(*keys, "neighbour_id")
            )
        as_of_keys = required_smes.select(
            _point_in_time_key("sme_id"), "sme_id", "received_at"
        )
        as_of_keys = materialise(as_of_keys.toDF("moment", "sme_id", "at"))
        as_of_baskets = get_baskets_as_of(
            as_of_keys, self.smes, feedback
        ).withColumnRenamed("moment", "sme_id")
        as_of_baskets = materialise(
            as_of_baskets.withColumn("sector", lit(None).cast("string"))
        )

        def with_point_in_time_keys(df: DataFrame, *id_cols: str) -> DataFrame:
            return df.withColumns({name: _point_in_time_key(name) for name in id_cols})

        profile_neighbours = with_point_in_time_keys(profile_neighbours, "neighbour_id")
        return answer_requests(
            with_point_in_time_keys(requests, "sme_id"),
            with_point_in_time_keys(customers, "sme_id"),
            user_cf.predict_ratings(
                with_point_in_time_keys(rating_neighbours, "sme_id", "neighbour_id"),
                as_of_baskets,
            ),
            self.look_alikes.score_from(
                profile_neighbours, ["request_id"], as_of_baskets
            ),
            self.catalogue,
        )


def _explode_neighbours() -> Column:
    entries = inline(arrays_zip("neighbour_ids", "similarities"))
    return entries.alias("neighbour_id", "similarity")


def _point_in_time_key(id_col: str) -> Column:
    return concat(col("request_id").cast("string"), lit("|"), id_col)
