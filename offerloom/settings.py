"""Job settings and their TOML loader."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, fields, is_dataclass, replace
from pathlib import Path

# Fallback products when there is no catalogue export: id, name, category, risk, minimum revenue.
STANDARD_PRODUCTS = (
    (1, "Microcredit 3 months", "credit", "low", 500),
    (2, "Microcredit 12 months", "credit", "medium", 1000),
    (3, "Agricultural insurance", "insurance", "low", 200),
    (4, "Equipment leasing", "leasing", "medium", 2000),
    (5, "Group savings", "savings", "low", 100),
    (6, "Mobile payment setup", "payments", "low", 50),
    (7, "Invoice financing", "credit", "high", 5000),
    (8, "Crop advance loan", "credit", "medium", 300),
)


@dataclass(frozen=True)
class CatalogueSettings:
    fallback_products: tuple[tuple, ...] = STANDARD_PRODUCTS


@dataclass(frozen=True)
class RatingSettings:
    """Settings for deriving a rating per SME-product pair.

    ``use_latest`` uses the latest event instead of the highest-rated one, so that loan defaults
    are reflected. It applies to data preparation and the models. Refreshes, streams and reports
    always use the highest rating.
    """

    use_latest: bool = False


@dataclass(frozen=True)
class StoredResultsSettings:
    """Locations of earlier job outputs to reuse.

    ``folder`` provides the ratings, split, features and catalogue, where present. ``snapshot`` is
    an output folder of ``serving_snapshot`` and provides everything needed for serving.
    """

    folder: str | None = None
    snapshot: str | None = None


@dataclass(frozen=True)
class ListSettings:
    """Result list sizes.

    ``exclude_held`` removes products an SME already holds from hybrid, factor and neural lists.
    """

    n_recommended: int = 5
    n_similar_smes: int = 10
    n_associations: int = 5
    exclude_held: bool = False


@dataclass(frozen=True)
class UserCfSettings:
    """``approximate`` enables an O(n log n) nearest-neighbour search with slightly lower recall."""

    n_neighbours: int = 20
    sector_bonus: float = 1.2
    approximate: bool = False


@dataclass(frozen=True)
class ItemCfSettings:
    n_neighbours: int = 5


@dataclass(frozen=True)
class ColdStartSettings:
    n_neighbours: int = 20
    n_weighted_neighbours: int = 15
    min_confidence: float = 0.3


@dataclass(frozen=True)
class HybridSettings:
    cf_weight: float = 0.7
    content_weight: float = 0.3
    risk_weight: float = 0.1


@dataclass(frozen=True)
class BlendSettings:
    """Weights of the three scores, and a penalty multiplier per unmet suitability criterion."""

    cf_weight: float = 0.45
    factor_weight: float = 0.35
    content_weight: float = 0.2
    low_credit_factor: float = 0.7
    low_revenue_factor: float = 0.7
    off_sector_factor: float = 0.8


@dataclass(frozen=True)
class BiasSettings:
    n_passes: int = 10
    product_damping: float = 10.0
    sme_damping: float = 15.0


@dataclass(frozen=True)
class FactorSettings:
    """Training stops early once an iteration's relative loss improvement is below ``tolerance``."""

    n_factors: int = 50
    max_passes: int = 20
    regularisation: float = 0.02
    tolerance: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class NeuralSettings:
    """``n_copies`` tasks each train a model replica on their SMEs, and the weights are averaged.

    ``n_copies`` is a hyperparameter: the same value gives the same predictions on any cluster.
    Scale it with the data, to about one replica per million ratings.
    """

    n_copies: int = 4
    embedding_size: int = 32
    hidden_layers: tuple[int, ...] = (64, 32, 16)
    dropout: float = 0.2
    learning_rate: float = 0.001
    sme_learning_rate: float = 1.0
    batch_size: int = 256
    max_passes: int = 30
    patience: int = 5
    seed: int = 42


@dataclass(frozen=True)
class EvaluationSettings:
    """``model`` is used by ``full_evaluation``, ``saved_models`` by the saved-model evaluation."""

    model: str = "user_cf"
    saved_models: tuple[str, ...] = ("baseline", "svd", "nmf", "neural")
    test_share: float = 0.2
    n_folds: int = 5
    cutoffs: tuple[int, ...] = (1, 5, 10)
    comparison_cutoffs: tuple[int, ...] = (1, 3, 5)
    neighbourhood_sizes: tuple[int, ...] = (5, 10, 20, 40)
    seed: int = 42


@dataclass(frozen=True)
class RegistrySettings:
    """``score_production`` makes batch scoring use the current champion of ``model_name`` as is."""

    model_name: str = "east_offers"
    register: bool = True
    metric: str = "rmse"
    lower_is_better: bool = True
    score_production: bool = False


@dataclass(frozen=True)
class MonitoringSettings:
    experiment_name: str = "offer_strategies"
    attribution_days: int = 30
    target_lift: float = 1.5
    max_rmse_drift: float = 0.1
    max_booking_delay_days: int = 30


@dataclass(frozen=True)
class BusinessAssumptions:
    monthly_active_share: float = 0.4
    conversion_rate: float = 0.08
    average_product_value_usd: float = 1014.0
    fee_rate: float = 0.025


@dataclass(frozen=True)
class StreamSettings:
    """With a trigger ``interval``, such as "5 minutes", streams keep running.

    Without one, they process the available data and stop.
    """

    files_per_batch: int = 1000
    interval: str | None = None


@dataclass(frozen=True)
class Settings:
    catalogue: CatalogueSettings = CatalogueSettings()
    ratings: RatingSettings = RatingSettings()
    stored: StoredResultsSettings = StoredResultsSettings()
    lists: ListSettings = ListSettings()
    user_cf: UserCfSettings = UserCfSettings()
    item_cf: ItemCfSettings = ItemCfSettings()
    cold_start: ColdStartSettings = ColdStartSettings()
    hybrid: HybridSettings = HybridSettings()
    blend: BlendSettings = BlendSettings()
    baseline: BiasSettings = BiasSettings()
    svd: FactorSettings = FactorSettings()
    nmf: FactorSettings = FactorSettings(
        n_factors=15, max_passes=50, regularisation=0.06
    )
    neural: NeuralSettings = NeuralSettings()
    evaluation: EvaluationSettings = EvaluationSettings()
    registry: RegistrySettings = RegistrySettings()
    monitoring: MonitoringSettings = MonitoringSettings()
    business: BusinessAssumptions = BusinessAssumptions()
    streams: StreamSettings = StreamSettings()

    def updated(self, **sections: dict) -> "Settings":
        """Return a copy with overrides applied, e.g. ``updated(user_cf={"n_neighbours": 40})``."""
        return _apply_overrides(self, sections, "settings")


DEFAULTS = Settings()


def load_settings(path: str | None = None, overrides: Sequence[str] = ()) -> Settings:
    """Apply a TOML file and then overrides like ``user_cf.n_neighbours=40`` to the defaults."""
    file_sources = [(path, Path(path).read_text(encoding="utf-8"))] if path else []
    settings = DEFAULTS
    for source, toml_text in [*file_sources, *zip(overrides, overrides)]:
        try:
            settings = settings.updated(**tomllib.loads(toml_text))
        except tomllib.TOMLDecodeError as error:
            raise ValueError(f"{source} is not valid TOML: {error}") from error
    return settings


def _apply_overrides(current: object, override: object, key_path: str) -> object:
    """Recursively apply ``override`` to ``current``, validating setting names and types."""
    if is_dataclass(current):
        if not isinstance(override, dict):
            raise ValueError(f"{key_path} must be a table of settings")
        unknown_keys = override.keys() - {field.name for field in fields(current)}
        if unknown_keys:
            raise ValueError(f"{key_path} has no {', '.join(sorted(unknown_keys))}")
        values = {
            k: _apply_overrides(getattr(current, k), v, f"{key_path}.{k}")
            for k, v in override.items()
        }
        return replace(current, **values)
    if current is None:
        return override
    allowed_types = {tuple: (list, tuple), float: (int, float)}.get(
        type(current), type(current)
    )
    if not isinstance(override, allowed_types):
        raise ValueError(f"{key_path} must be like {current!r}, not {override!r}")
    if type(current) is int and override < 1 and not key_path.endswith("seed"):
        raise ValueError(f"{key_path} must be at least 1")
    return type(current)(override)
