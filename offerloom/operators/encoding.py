"""Categorical encoding, min-max scaling and feature vector assembly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    transform,
)

from offerloom.functions.numeric import flag, null_to_zero
from offerloom.operators.features import FLAG_COLUMNS
from offerloom.operators.joins import broadcast_if_small, is_broadcastable, salted_join
from offerloom.runtime import materialise
from offerloom.sources.store import Store

UNKNOWN = "unknown"
CATEGORICAL_COLUMNS = ("country", "sector", "urban_rural")
BUSINESS_NUMERIC_COLUMNS = (
    "annual_revenue_usd",
    "n_employees",
    "years_in_business",
    "bureau_score",
)
LOAN_COUNT_COLUMNS = ("n_previous_loans", "n_defaults")
NUMERIC_COLUMNS = (*BUSINESS_NUMERIC_COLUMNS, *FLAG_COLUMNS, *LOAN_COUNT_COLUMNS)
ENCODED_COLUMNS = tuple(f"{name}_enc" for name in CATEGORICAL_COLUMNS)
FEATURE_COLUMNS = (*NUMERIC_COLUMNS, *ENCODED_COLUMNS)

# Defaults for unanswered onboarding questions; other numeric columns default to 0.
PROFILE_DEFAULTS = {
    "country": "Kenya",
    "sector": "retail",
    "urban_rural": "urban",
    "annual_revenue_usd": 1000,
    "n_employees": 3,
    "years_in_business": 2,
}


def build_category_codes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each attribute's distinct non-null values, in code-point order."""
    values = df.unpivot([], list(attributes), "attribute", "value").dropna().distinct()
    position = row_number().over(Window.partitionBy("attribute").orderBy("value"))
    return broadcast_if_small(values.withColumn("code", position - 1))


def join_category_codes(
    df: DataFrame, codes: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Add an ``<attribute>_enc`` column per attribute, null where the value has no code.

    If ``codes`` is too large to broadcast, skewed values are salted by the first column of ``df``.
    """
    can_broadcast = is_broadcastable(codes)
    salt_by = df.columns[0]
    for name, value in values.items():
        attribute_codes = codes.filter(col("attribute") == name).select("value", "code")
        attribute_codes = attribute_codes.toDF("_value", f"{name}_enc")
        keyed = df.withColumn("_value", value)
        if can_broadcast:
            encoded = keyed.join(attribute_codes, "_value", "left")
        else:
            encoded = salted_join(
                materialise(keyed), attribute_codes, ["_value"], salt_by, "left"
            )
        df = encoded.drop("_value")
    return df


@dataclass(frozen=True)
class FeatureEncoder:
    """Category codes and min-max bounds, fitted on registered SMEs and also applied to new ones."""

    codes: DataFrame
    bounds: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, features: DataFrame) -> "FeatureEncoder":
        """Fit on the SME feature view, imputing null categories as 'unknown' and numbers as 0."""
        codes = build_category_codes(
            features.fillna(UNKNOWN, CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS
        )
        numeric_df = features.select(
            [null_to_zero(name).cast("double").alias(name) for name in NUMERIC_COLUMNS]
        )
        values = numeric_df.unpivot(
            [], list(NUMERIC_COLUMNS), "feature", "value"
        ).union(
            codes.select(concat("attribute", lit("_enc")), col("code").cast("double"))
        )
        return cls(
            codes,
            _collect_bounds(
                values.groupBy("feature").agg(F.min("value"), F.max("value"))
            ),
        )

    @classmethod
    def load(cls, store: Store) -> "FeatureEncoder":
        codes = broadcast_if_small(store.read("category_codes"))
        return cls(codes, _collect_bounds(store.read("scaling_bounds")))

    def save(self, store: Store) -> None:
        rows = [(name, low, high) for name, (low, high) in self.bounds.items()]
        store.write("category_codes", self.codes)
        store.write_rows(
            "scaling_bounds", rows, "feature string, low double, high double"
        )

    def with_codes(self, smes: DataFrame) -> DataFrame:
        """Add the category codes; values not seen during fitting get code 0."""
        values = {name: coalesce(name, lit(UNKNOWN)) for name in CATEGORICAL_COLUMNS}
        return join_category_codes(smes, self.codes, values).fillna(0, ENCODED_COLUMNS)

    def model_vectors(self, smes: DataFrame) -> DataFrame:
        """Add ``features`` for modelling: six scaled numerics, three category codes, four flags."""
        scaled = [
            self._scaled(name)
            for name in (*BUSINESS_NUMERIC_COLUMNS, *LOAN_COUNT_COLUMNS)
        ]
        return self.with_codes(smes).withColumn(
            "features", array(*scaled, *ENCODED_COLUMNS, *FLAG_COLUMNS)
        )

    def profile_vectors(
        self, smes: DataFrame, feature_cols: Sequence[str] = FEATURE_COLUMNS
    ) -> DataFrame:
        """Add ``features`` for profile similarity, scaling every feature including category codes.

        Values are not clipped, so a new SME outside the fitted range falls outside [0, 1].
        """
        scaled = [self._scaled(name) for name in feature_cols]
        return self.with_codes(smes).withColumn("features", array(*scaled))

    def _scaled(self, name: str) -> Column:
        low, high = self.bounds.get(name, (0.0, 0.0))
        return (null_to_zero(name) - low) / (high - low or 1.0)


def _collect_bounds(bounds_df: DataFrame) -> dict[str, tuple[float, float]]:
    return {name: (low, high) for name, low, high in bounds_df.collect()}


def onboarding_answers(requests: DataFrame) -> DataFrame:
    """Return cold-start requests (no ``sme_id``), with one column per onboarding question."""
    cold_start_requests = requests.filter(isnull("sme_id") & isnotnull("sme_profile"))
    return cold_start_requests.select("request_id", "n_wanted", "sme_profile.*")


def fill_defaults(answers: DataFrame) -> DataFrame:
    """Fill null or NaN onboarding answers with their defaults."""
    return answers.fillna({**dict.fromkeys(NUMERIC_COLUMNS, 0), **PROFILE_DEFAULTS})


def one_hot_encode(profiles: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """One-hot encode ``attributes``, returning the 0/1 indicators and the names of those set."""
    codes = build_category_codes(profiles, attributes)
    cardinalities = dict(codes.groupBy("attribute").count().collect())

    def encode_attribute(name: str) -> Column:
        all_codes = sequence(lit(0), lit(cardinalities[name] - 1))
        return transform(all_codes, lambda code: flag(code == col(f"{name}_enc")))

    indicator_arrays = [
        encode_attribute(name) for name in attributes if name in cardinalities
    ]
    indicator_names = [concat(lit(f"{name}_"), name) for name in attributes]
    return join_category_codes(
        profiles, codes, {name: col(name) for name in attributes}
    ).select(
        "sme_id",
        concat(array().cast("array<int>"), *indicator_arrays).alias("indicators"),
        array_compact(array(*indicator_names)).alias("hot_columns"),
    )
