"""The SME feature view: registry profile, bureau record and derived features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    desc,
    isnotnull,
    regexp_extract,
    upper,
    when,
)

from offerloom.functions.numeric import clip, flag, lookup, null_to_zero
from offerloom.functions.text import is_currently_held
from offerloom.operators.ranking import first_row_per_key
from offerloom.sources.schemas import BUREAU, REGISTRY
from offerloom.sources.validation import require_columns

PROFILE_COLUMNS = (
    "registration_date",
    "country",
    "sector",
    "urban_rural",
    "annual_revenue_usd",
    "n_employees",
    "years_in_business",
)
BUREAU_COLUMNS = ("bureau_id", "bureau_score", "n_previous_loans", "n_defaults")
FLAG_COLUMNS = (
    "has_bank_account_yn",
    "has_mobile_money_yn",
    "has_previous_loan",
    "has_default",
)
MODEL_COLUMNS = ["sme_id", *PROFILE_COLUMNS, *BUREAU_COLUMNS, *FLAG_COLUMNS]

MAX_CREDIT_SCORE = 850

# Units of each currency per US dollar.
EXCHANGE_RATES = {
    "USD": 1,
    "KES": 130,
    "NGN": 1500,
    "TZS": 2500,
    "GHS": 12,
    "UGX": 3700,
    "RWF": 1200,
    "MAD": 10,
    "XOF": 600,
}


def get_earliest_profiles(registry: DataFrame) -> DataFrame:
    """Return the earliest registry row for each SME. Nulls are not backfilled from later rows."""
    require_columns(registry, ["record_no", "sme_id"], REGISTRY)
    return first_row_per_key(registry, ["sme_id"], ["record_no"])


def sme_features(registry: DataFrame, bureau: DataFrame) -> DataFrame:
    """Left join each profile to its bureau record and add four non-null 0/1 flags.

    If an SME has multiple bureau records, the latest pull is used.
    """
    require_columns(registry, PROFILE_COLUMNS, REGISTRY)
    status_cols = ["has_bank_account", "has_mobile_money"]
    require_columns(
        bureau, ["sme_id", "pull_date", *BUREAU_COLUMNS, *status_cols], BUREAU
    )
    latest_pulls = first_row_per_key(
        bureau, ["sme_id"], [desc("pull_date"), desc("bureau_id")]
    )
    flags = {
        "has_bank_account_yn": flag(is_currently_held(col("has_bank_account"))),
        "has_mobile_money_yn": flag(is_currently_held(col("has_mobile_money"))),
        "has_previous_loan": flag(col("n_previous_loans") > 0),
        "has_default": flag(col("n_defaults") > 0),
    }
    return (
        get_earliest_profiles(registry)
        .join(latest_pulls, "sme_id", "left")
        .withColumns(flags)
    )


def credit_score() -> Column:
    """Derive a 0 to 850 score from the SME feature view, since many SMEs have no bureau score."""
    revenue = null_to_zero(clip((col("annual_revenue_usd") - 500) / 49_500, 0.0, 1.0))
    age = null_to_zero(clip(col("years_in_business") / 20, 0.0, 1.0))
    has_loan = col("has_previous_loan")
    has_bank = col("has_bank_account_yn")
    score = MAX_CREDIT_SCORE * (
        0.40 * revenue + 0.25 * age + 0.20 * has_loan + 0.15 * has_bank
    )
    return bround(F.round(score, 6)).cast("int")


def convert_revenue_to_usd(registry: DataFrame) -> DataFrame:
    """Convert reported revenue to USD and use it as a fallback for null ``annual_revenue_usd``."""
    currency = upper(regexp_extract("currency_reported", r"(?U)\A\s*(\S+)\s*\z", 1))
    converted = col("annual_revenue_reported") / lookup(col("currency"), EXCHANGE_RATES)
    source = when(isnotnull("annual_revenue_usd"), "stated")
    source = source.when(isnotnull("converted_usd"), "converted").otherwise("missing")
    return (
        registry.withColumn("currency", currency)
        .withColumn("converted_usd", converted)
        .select(
            "record_no",
            "sme_id",
            "converted_usd",
            coalesce("annual_revenue_usd", "converted_usd").alias("revenue_usd"),
            source.alias("revenue_source"),
        )
    )
