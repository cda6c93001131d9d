"""Product eligibility checks and the content score used by the blend and hybrid recommenders."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    isnull,
    split,
    struct,
    transform,
    trim,
    when,
)

from offerloom.functions.arrays import Batch, to_numpy
from offerloom.functions.numeric import flag, null_to_zero
from offerloom.operators.joins import cross_join_options
from offerloom.runtime import repartition_for_compute

CHECK_COLUMNS = ("revenue_ok", "bank_ok", "collateral_ok", "country_ok")
APPLICANT_COLUMNS = (
    "annual_revenue_usd",
    "has_bank_account_yn",
    "collateral_type",
    "country",
)


def get_product_requirements(catalogue: DataFrame) -> DataFrame:
    """Return each product's requirements; ``countries`` is null if it is available everywhere."""
    raw_countries = col("available_countries")
    countries = when(
        raw_countries != "all", transform(split(raw_countries, ","), lambda c: trim(c))
    )
    return catalogue.select(
        "product_id",
        "category",
        "risk_level",
        "min_revenue_usd",
        "requires_bank_account",
        "requires_collateral",
        countries.alias("countries"),
    )


def build_eligibility_checks(product: Column) -> dict[str, Column]:
    """Build a boolean column per requirement, true if the current row's applicant meets it.

    ``product`` is a struct of the columns returned by ``get_product_requirements``.
    """
    min_revenue = product["min_revenue_usd"]
    collateral = col("collateral_type")
    is_available = array_contains(product["countries"], col("country"))
    checks = {
        "revenue_ok": min_revenue.isNull()
        | (min_revenue <= null_to_zero("annual_revenue_usd")),
        "bank_ok": ~product["requires_bank_account"]
        | (col("has_bank_account_yn") == 1),
        "collateral_ok": ~product["requires_collateral"] | (collateral != "none"),
        "country_ok": product["countries"].isNull() | is_available,
    }
    return {name: condition.eqNullSafe(True) for name, condition in checks.items()}


def content_score(product: Column) -> Column:
    """Return the fraction of eligibility checks passed.

    Applicants missing from the SME view, identified by a null ``has_bank_account_yn``, score 0.
    """
    pass_rate = sum(map(flag, build_eligibility_checks(product).values())) / len(
        CHECK_COLUMNS
    )
    return when(isnull("has_bank_account_yn"), 0.0).otherwise(pass_rate)


def compute_eligibility_matrices(smes: Batch, page: pa.Table) -> dict[str, np.ndarray]:
    """Compute ``build_eligibility_checks`` in NumPy, as applicant-by-product boolean matrices."""

    def check_requirement(is_met: pa.Array, requirement: str) -> np.ndarray:
        is_required = to_numpy(page[requirement].fill_null(True))
        return to_numpy(is_met.fill_null(False))[:, None] | ~is_required

    revenue = to_numpy(smes["annual_revenue_usd"].fill_null(0))[:, None]
    has_account = pc.equal(smes["has_bank_account_yn"], 1)
    has_collateral = pc.not_equal(smes["collateral_type"], "none")
    is_available = build_membership_mask(smes["country"], page["countries"])
    return {
        "revenue_ok": ~(revenue < to_numpy(page["min_revenue_usd"])),
        "bank_ok": check_requirement(has_account, "requires_bank_account"),
        "collateral_ok": check_requirement(has_collateral, "requires_collateral"),
        "country_ok": to_numpy(page["countries"].is_null()) | is_available,
    }


def compute_content_scores(smes: Batch, checks: dict[str, np.ndarray]) -> np.ndarray:
    """Compute ``content_score`` in NumPy from the output of ``compute_eligibility_matrices``."""
    has_profile = to_numpy(smes["has_bank_account_yn"].is_valid())
    return sum(checks.values()) / len(CHECK_COLUMNS) * has_profile[:, None]


def build_membership_mask(
    values: pa.Array | pa.ChunkedArray, lists: pa.ChunkedArray
) -> np.ndarray:
    """Return a mask of whether each value (row) is in each list (column); nulls never match."""
    lists = lists.combine_chunks()
    elements = pc.list_flatten(lists)
    vocabulary = pc.unique(elements)
    lookup = np.zeros((len(vocabulary) + 1, len(lists)), bool)
    lookup[
        to_numpy(pc.index_in(elements, vocabulary)),
        to_numpy(pc.list_parent_indices(lists)),
    ] = True
    return lookup[
        to_numpy(pc.index_in(values, vocabulary, skip_nulls=True).fill_null(-1))
    ]


def match_products(applicants: DataFrame, requirements: DataFrame) -> DataFrame:
    """Return one row per applicant and product, with the four checks and ``content_score``.

    ``applicants`` must include the ``APPLICANT_COLUMNS`` of the SME view. The result stays
    partitioned by SME, so ranking it needs no shuffle.
    """
    product = struct(*requirements.columns)
    pairs = cross_join_options(
        repartition_for_compute(applicants, "sme_id"), requirements
    )
    return pairs.withColumns(
        build_eligibility_checks(product) | {"content_score": content_score(product)}
    )
