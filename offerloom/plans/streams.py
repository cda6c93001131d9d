"""Streaming jobs. Each processes all available input and resumes if given the same output path."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.evaluation.attribution import deduplicate_offers
from offerloom.evaluation.monitoring import weekly_click_through
from offerloom.operators.adoption import daily_funnel
from offerloom.operators.encoding import onboarding_answers
from offerloom.operators.ratings import PAIR_KEYS, best_ratings
from offerloom.plans.portfolio import Portfolio
from offerloom.runtime import run_concurrently
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.schemas import IMPRESSIONS, LOG, REQUESTS
from offerloom.sources.store import Store
from offerloom.sources.tables import stream_table
from offerloom.streaming.answers import answer_onboarding_requests
from offerloom.streaming.clean_log import write_deduplicated_log
from offerloom.streaming.conversions import track_conversions
from offerloom.streaming.hand_overs import track_mode_transitions
from offerloom.streaming.runner import upsert_aggregate


def stream_ratings_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert ratings from the CRM event stream into the live ratings table."""
    events = stream_table(spark, input_dir, LOG, settings.streams)
    table = Store(spark, output_dir).table("live_ratings", PAIR_KEYS)
    return upsert_aggregate(best_ratings(events), table, settings.streams)


def stream_distinct_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate the CRM event stream so that each event is written to the clean log once."""
    events = stream_table(spark, input_dir, LOG, settings.streams)
    clean_log_dir = Store(spark, output_dir).inside("clean_log").folder
    return write_deduplicated_log(events, clean_log_dir, settings.streams)


def stream_daily_funnel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert daily funnel counts, dropping events recorded later than the allowed delay."""
    events = stream_table(spark, input_dir, LOG, settings.streams)
    counts = daily_funnel(events, settings.monitoring.max_booking_delay_days)
    table = Store(spark, output_dir).table(
        "daily_funnel", ["interaction_date", "interaction_type"]
    )
    return upsert_aggregate(counts, table, settings.streams)


def stream_mode_transitions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Record when each SME transitions from cold start to hybrid to collaborative filtering."""
    events = stream_table(spark, input_dir, LOG, settings.streams)
    return track_mode_transitions(events, Store(spark, output_dir), settings.streams)


def stream_offer_conversions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Attribute streamed adoptions to offer impressions within the attribution window."""
    return track_conversions(
        stream_table(spark, input_dir, IMPRESSIONS, settings.streams),
        stream_table(spark, input_dir, LOG, settings.streams),
        settings.monitoring.attribution_days,
        Store(spark, output_dir),
        settings.streams,
    )


def stream_click_through(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the weekly click-through rate per strategy from the impression stream."""
    impressions = stream_table(spark, input_dir, IMPRESSIONS, settings.streams)
    offers = deduplicate_offers(impressions, "strategy", "clicked")
    table = Store(spark, output_dir).table("click_through", ["week_start", "strategy"])
    return upsert_aggregate(weekly_click_through(offers), table, settings.streams)


def stream_cold_start_serving(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Serve onboarding requests as they arrive, using a model fitted once at start-up."""
    portfolio = Portfolio(spark, input_dir, settings)
    cold_start_model, baskets = run_concurrently(
        lambda: portfolio.look_alikes, lambda: portfolio.baskets
    )
    profiles = onboarding_answers(
        stream_table(spark, input_dir, REQUESTS, settings.streams)
    )
    store = Store(spark, output_dir)
    return answer_onboarding_requests(
        profiles, cold_start_model, baskets, store, settings.streams
    )
