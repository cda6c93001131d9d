"""The input tables of a job, and everything that several jobs derive from them."""

from collections.abc import Callable
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerloom.models.default_risk import DefaultModel
from offerloom.models.factors import fit_svd
from offerloom.operators.baskets import baskets_of
from offerloom.operators.catalogue import get_all_product_ids
from offerloom.operators.encoding import FeatureEncoder
from offerloom.operators.features import (
    MODEL_COLUMNS,
    get_earliest_profiles,
    sme_features,
)
from offerloom.operators.ratings import PAIR_KEYS, best_ratings, latest_ratings
from offerloom.operators.splits import TEST, TRAIN, stratified_split
from offerloom.recommenders import blend, hybrid, item_cf, popularity, user_cf
from offerloom.recommenders.cold_start import LookAlikes
from offerloom.runtime import materialise, run_concurrently, create_small_df
from offerloom.search.by_ratings import (
    find_neighbours_by_ratings,
    find_neighbour_lists,
    find_approx_neighbours_by_ratings,
    with_rating_vector_key,
)
from offerloom.search.matching import collect_neighbour_lists, explode_neighbour_lists
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources import schemas
from offerloom.sources.store import Store
from offerloom.sources.tables import read_table


def once(compute: Callable) -> property:
    """A cached property that is computed once even if steps running together ask for it."""
    name = compute.__name__

    @wraps(compute)
    def get(self):
        with vars(self).setdefault(f"_{name}_lock", Lock()):
            if name not in vars(self):
                vars(self)[name] = compute(self)
            return vars(self)[name]

    return property(get)


class Portfolio:
    """The tables in a folder. What is derived from them is computed on first use, and once.

    With the setting ``stored.folder``, what earlier jobs stored there is read instead of derived.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.settings = settings

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.input_dir, name)

    def stored(self, name: str) -> DataFrame | None:
        """A table that an earlier job left in ``stored.folder``, if there is one."""
        folder = self.settings.stored.folder
        table = Store(self.spark, folder).table(name) if folder else None
        return table.read() if table and table.exists() else None

    @once
    def registry(self) -> DataFrame:
        return self.table(schemas.REGISTRY)

    @once
    def bureau(self) -> DataFrame:
        return self.table(schemas.BUREAU)

    @once
    def log(self) -> DataFrame:
        return self.table(schemas.LOG)

    @once
    def catalogue(self) -> DataFrame:
        return self.stored("item_features") or self.table(schemas.CATALOGUE)

    @once
    def criteria(self) -> DataFrame:
        """Whom each product is meant for; without that table, every product suits everybody."""
        try:
            return self.table(schemas.CRITERIA)
        except FileNotFoundError:
            return create_small_df(self.spark, [], schemas.CRITERIA_SCHEMA)

    @once
    def profiles(self) -> DataFrame:
        return self.stored("sme_features") or get_earliest_profiles(self.registry)

    @once
    def features(self) -> DataFrame:
        """The columns of the SME view that models use, materialised."""
        view = self.stored("sme_features") or sme_features(self.registry, self.bureau)
        return materialise(view.select(*MODEL_COLUMNS, "collateral_type"))

    @once
    def encoder(self) -> FeatureEncoder:
        return FeatureEncoder.fit(self.features)

    @once
    def default_model(self) -> DefaultModel:
        return DefaultModel.fit(self.encoder, self.features)

    @once
    def look_alikes(self) -> LookAlikes:
        return LookAlikes.fit(
            self.encoder, self.features, self.settings.cold_start.n_neighbours
        )

    @once
    def lazy_ratings(self) -> DataFrame:
        """All ratings, for a single use: every use scans the log, or else the stored ratings."""
        if stored := self.stored("ratings"):
            return stored.select(*PAIR_KEYS, "rating")
        return (latest_ratings if self.settings.ratings.use_latest else best_ratings)(
            self.log
        )

    @once
    def ratings(self) -> DataFrame:
        """All ratings, materialised, so that the log is scanned once per job."""
        return materialise(self.lazy_ratings)

    @once
    def baskets(self) -> DataFrame:
        """All ratings by SME, materialised, for jobs that need them in no other form."""
        return materialise(baskets_of(self.lazy_ratings))

    @once
    def products(self) -> DataFrame:
        """The ids of all products in the catalogue or with a rating."""
        return get_all_product_ids(self.catalogue, self.ratings)

    @once
    def split(self) -> DataFrame:
        """The train/test split that all evaluations share, materialised."""
        train = self.stored("train_ratings")
        test = self.stored("test_ratings")
        if train and test:
            return train.withColumn("split", lit(TRAIN)).union(
                test.select("*", lit(TEST))
            )
        return materialise(
            stratified_split(self.ratings, self.settings.evaluation.test_share)
        )


class Recommenders:
    """The recommenders that learn from ratings.

    Without ``ratings`` each recommender reads the log itself, so a job that uses several should
    pass them materialised. With an ``audience``, only those SMEs are served; everybody still
    counts as evidence.
    """

    def __init__(
        self,
        portfolio: Portfolio,
        ratings: DataFrame | None = None,
        audience: DataFrame | None = None,
    ):
        self.portfolio = portfolio
        self.settings = portfolio.settings
        self.ratings = portfolio.lazy_ratings if ratings is None else ratings
        self._audience = audience

    @once
    def baskets(self) -> DataFrame:
        return materialise(baskets_of(self.ratings))

    @once
    def tastes(self) -> DataFrame:
        return with_rating_vector_key(self.baskets, self.portfolio.profiles)

    @once
    def served_tastes(self) -> DataFrame:
        """The ``tastes`` of the served SMEs, which a search reads several times."""
        return (
            self.tastes
            if self._audience is None
            else materialise(self._served(self.tastes))
        )

    @once
    def similarities(self) -> DataFrame:
        return materialise(item_cf.compute_product_similarities(self.baskets))

    @once
    def neighbour_predictions(self) -> DataFrame:
        """The neighbour-based ``predictions`` of every SME that has any, best first."""
        options = self.settings.user_cf
        tastes = self.tastes
        k = options.n_neighbours
        if options.approximate:
            return user_cf.collect_prediction_lists(
                user_cf.predict_ratings(self.kept_neighbours(k), tastes)
            )
        return user_cf.predict_lists(
            self.served_tastes, tastes, k, options.sector_bonus
        )

    @once
    def neighbour_scores(self) -> DataFrame:
        """The neighbour-based prediction for every product that has one."""
        return user_cf.explode_top_predictions(self.neighbour_predictions, None).drop(
            "rank"
        )

    def neighbours(self, k: int) -> DataFrame:
        """Each SME's ``k`` most similar SMEs."""
        options = self.settings.user_cf
        if options.approximate:
            return self._served(
                find_approx_neighbours_by_ratings(self.tastes, k, options.sector_bonus)
            )
        return find_neighbours_by_ratings(
            self.served_tastes, self.tastes, k, options.sector_bonus
        )

    def neighbour_lists(self, k: int) -> DataFrame:
        """``neighbours`` as one row per SME, with ``neighbour_ids`` and ``similarities``."""
        options = self.settings.user_cf
        if options.approximate:
            return collect_neighbour_lists(self.neighbours(k))
        return find_neighbour_lists(
            self.served_tastes, self.tastes, k, options.sector_bonus
        )

    def kept_neighbours(self, k: int) -> DataFrame:
        """``neighbours`` that are cheap to read again, because their lists are materialised."""
        return explode_neighbour_lists(materialise(self.neighbour_lists(k)))

    def applicants(self, baskets: DataFrame | None = None) -> DataFrame:
        """What the hybrid score knows about all served SMEs, or about those of some ``baskets``."""
        portfolio = self.portfolio
        predictions, model = run_concurrently(
            lambda: self.neighbour_predictions, lambda: portfolio.default_model
        )
        baskets = self.served_tastes if baskets is None else baskets
        return hybrid.build_applicants(
            baskets, predictions, model.predict(portfolio.features)
        )

    def by_popularity(self, n: int) -> DataFrame:
        """The ``n`` best sellers that each SME lacks."""
        chart = popularity.rank_by_popularity(self.ratings)
        return popularity.recommend(self._served(self.baskets), chart, n)

    def by_neighbours(self, n: int) -> DataFrame:
        """Each SME's ``n`` best products by user-based filtering."""
        return user_cf.explode_top_predictions(self.neighbour_predictions, n)

    def by_items(self, n: int | None) -> DataFrame:
        """Each SME's ``n`` best products by item-based filtering."""
        n_neighbours = self.settings.item_cf.n_neighbours
        return item_cf.recommend(
            self._served(self.baskets), self.similarities, n_neighbours, n
        )

    def by_hybrid(self, n: int) -> DataFrame:
        """Each SME's ``n`` best products by the hybrid score."""
        weights = self.settings.hybrid
        exclude_held = self.settings.lists.exclude_held
        catalogue = self.portfolio.catalogue
        return hybrid.recommend(self.applicants(), catalogue, weights, n, exclude_held)

    def by_blend(self, n: int) -> DataFrame:
        """Each SME's ``n`` best products by the three-signal blend."""
        portfolio = self.portfolio
        settings = self.settings
        catalogue = self.portfolio.catalogue
        features, *signals = run_concurrently(
            lambda: portfolio.features,
            lambda: self.neighbour_predictions,
            lambda: item_cf.scoring(self.similarities, settings.item_cf.n_neighbours),
            lambda: fit_svd(self.ratings, settings.baseline, settings.svd),
        )
        terms = blend.build_suitability_terms(catalogue, portfolio.criteria)
        baskets = self._served(self.baskets)
        candidates = blend.generate_candidates(
            baskets, features, terms, *signals, settings.blend, n
        )
        return blend.recommend(candidates, settings.blend, n)

    def _served(self, smes: DataFrame) -> DataFrame:
        if self._audience is None:
            return smes
        return smes.join(
            self._audience.select("sme_id").distinct(), "sme_id", "left_semi"
        )
