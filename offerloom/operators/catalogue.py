"""Product catalogue operators, covering retired products that still appear in the event log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, isnotnull, lit, when

from offerloom.operators.joins import join_lookup, cross_join_options

DEFAULT_RISK_LEVEL = "medium"


def get_all_product_ids(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct product ids found in ``catalogue`` or ``ratings``."""
    return catalogue.select("product_id").union(ratings.select("product_id")).distinct()


def densify_product_pairs(products: DataFrame, pairs: DataFrame) -> DataFrame:
    """Expand a sparse table of product ``pairs`` to a dense matrix, zero-filling missing pairs."""
    all_pairs = cross_join_options(products, products.toDF("other_product_id"))
    return all_pairs.join(pairs, ["product_id", "other_product_id"], "left").fillna(0)


def with_product_details(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``product_name`` and ``risk_level``, using defaults where the catalogue has no value."""
    details = catalogue.select("product_id", "product_name", "risk_level")
    default_risk = when(isnotnull("product_id"), DEFAULT_RISK_LEVEL)
    return join_lookup(df, details, ["product_id"], df.columns[0], "left").select(
        *df.columns,
        coalesce("product_name", concat(lit("Product "), "product_id")).alias(
            "product_name"
        ),
        coalesce("risk_level", default_risk).alias("risk_level"),
    )
