"""Build recommendation responses from scored products."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from offerloom.functions.numeric import MAX_RATING
from offerloom.operators.catalogue import with_product_details
from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import top_products
from offerloom.recommenders import cold_start, user_cf

DEFAULT_N_OFFERS = 5


def answer_requests(
    requests: DataFrame,
    known_smes: DataFrame,
    known_scores: DataFrame,
    cold_start_scores: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Return one row per request and offered product, or one rank-0 row if there are no offers.

    An ``sme_id`` takes precedence over a profile. The status is 404 if the id is not in
    ``known_smes``, and 400 if the request has neither an id nor a profile.
    """
    explained_scores = known_scores.withColumns(
        {"confidence": col("score") / MAX_RATING, "explanation": user_cf.explanation()}
    )
    offer_cols = ["product_id", "score", "confidence", "n_similar", "explanation"]
    offers_by_sme = known_smes.select(
        "sme_id", lit(HTTPStatus.OK.value).alias("status")
    ).join(
        _collect_offer_lists(explained_scores, "sme_id", offer_cols), "sme_id", "left"
    )
    with_id = requests.filter(isnotnull("sme_id"))
    sme_responses = salted_join(
        with_id, offers_by_sme, ["sme_id"], salt_by="request_id", how="left"
    )

    offers_by_request = _collect_offer_lists(
        cold_start_scores.withColumn("explanation", cold_start.explanation()),
        "request_id",
        offer_cols,
    )
    status = when(isnull("sme_profile"), HTTPStatus.BAD_REQUEST.value)
    cold_start_responses = (
        requests.filter(isnull("sme_id"))
        .withColumn("status", status.otherwise(HTTPStatus.OK.value))
        .join(offers_by_request, "request_id", "left")
    )
    responses = (
        sme_responses.fillna(HTTPStatus.NOT_FOUND.value, "status")
        .unionByName(cold_start_responses)
        .select("request_id", "status", inline_outer(_requested_offers()))
        .fillna(0, "rank")
    )
    return with_product_details(responses, catalogue).select(
        "request_id",
        "rank",
        "status",
        "product_id",
        "product_name",
        "risk_level",
        *offer_cols[1:],
    )


def serve_onboarding_requests(
    requests: DataFrame, cold_start_scores: DataFrame
) -> DataFrame:
    """Return one row per onboarding request, with arrays of products, scores and confidences."""
    array_cols = {
        "product_id": "product_ids",
        "score": "scores",
        "confidence": "confidences",
    }
    offer_lists = _collect_offer_lists(
        cold_start_scores, "request_id", list(array_cols)
    )
    offers = _requested_offers()
    return requests.join(offer_lists, "request_id", "left").select(
        "request_id",
        *[
            coalesce(offers[field], array()).alias(name)
            for field, name in array_cols.items()
        ],
    )


def _collect_offer_lists(scores: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Collect each key's full ranking into one array, whose size is bounded by the catalogue."""
    offers = sort_array(collect_list(struct("rank", *fields)))
    return top_products(scores, None, [key]).groupBy(key).agg(offers.alias("offers"))


def _requested_offers() -> Column:
    n_requested = coalesce("n_wanted", lit(DEFAULT_N_OFFERS))
    return F.filter("offers", lambda offer: offer["rank"] <= n_requested)
