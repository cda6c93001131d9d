"""Jobs that describe the portfolio: the data behind the exploratory charts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import adoption, calibration, market
from offerloom.operators.baskets import baskets_of
from offerloom.operators.ratings import best_ratings
from offerloom.plans.portfolio import Portfolio
from offerloom.runtime import run_concurrently
from offerloom.sources.schemas import CARD_ACCOUNTS, LOG, REGISTRY
from offerloom.sources.store import Store
from offerloom.sources.tables import read_table

N_REVENUE_BINS = 40
N_BOX_PLOT_SECTORS = 6
N_COMPARED_COUNTRIES = 8
MIN_CORRELATION = 0.05
REGISTRY_HABIT_COLUMNS = ("keeps_financial_records", "registered_with_tax")
BUREAU_HABIT_COLUMNS = (
    "uses_informal_lender",
    "uses_friends_family_savings",
    "has_loan_account",
    "has_credit_card",
    "has_debit_card",
    "has_internet_banking",
)


def eda_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the data behind the eight exploratory charts, and return the headline figures."""
    raw = Portfolio(spark, input_dir)
    store = Store(spark, output_dir)
    charts = (
        category_distribution,
        revenue_histogram,
        sector_revenue_boxes,
        financial_inclusion_by_country,
        interaction_funnel,
        product_adoption_rates,
    )
    tables = {chart.__name__: partial(chart, spark, input_dir) for chart in charts} | {
        "products_per_sme": lambda: adoption.products_per_sme(raw.ratings),
        "co_adoption_matrix": lambda: adoption.co_adoption(
            baskets_of(raw.ratings), raw.products
        ),
        "headline_figures": lambda: adoption.headline_figures(
            raw.registry, raw.bureau, raw.log, raw.ratings, raw.products
        ),
    }

    def write(name: str) -> None:
        store.write(name, tables[name]())

    run_concurrently(*[partial(write, name) for name in tables])
    return store.read("headline_figures")


def calibration_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure business age, revenue, expense ratio, habits, defaults and credit limits."""
    raw = Portfolio(spark, input_dir)
    return calibration.compute_calibration_statistics(
        raw.registry, raw.bureau, raw.table(CARD_ACCOUNTS)
    )


def payment_delay_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map repayment codes to days of delay, with the share and default rate of each."""
    return calibration.compute_delay_distribution(
        read_table(spark, input_dir, CARD_ACCOUNTS)
    )


def category_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count registry records by country and by sector, with shares and display labels."""
    return market.compute_category_distribution(read_table(spark, input_dir, REGISTRY))


def financial_habit_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Give the share of each answer on bookkeeping, tax, informal credit and banking services."""
    raw = Portfolio(spark, input_dir)
    return market.value_counts(raw.registry, REGISTRY_HABIT_COLUMNS).unionByName(
        market.value_counts(raw.bureau, BUREAU_HABIT_COLUMNS)
    )


def financial_inclusion_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare bank account and mobile money use across the largest countries."""
    raw = Portfolio(spark, input_dir)
    return market.compute_financial_inclusion(
        raw.bureau, raw.profiles, N_COMPARED_COUNTRIES
    )


def revenue_by_sector(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank sectors by median revenue, with mean and spread."""
    return market.compute_revenue_by_sector(Portfolio(spark, input_dir).profiles)


def revenue_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Give the histogram of log revenue together with the revenue quartiles."""
    return market.compute_revenue_histogram(
        read_table(spark, input_dir, REGISTRY), N_REVENUE_BINS
    )


def sector_revenue_boxes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Give box-plot statistics of log revenue for the largest sectors."""
    return market.compute_revenue_box_plots(
        read_table(spark, input_dir, REGISTRY), N_BOX_PLOT_SECTORS
    )


def interaction_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count CRM events at each stage of the product funnel."""
    return adoption.funnel(read_table(spark, input_dir, LOG))


def product_adoption_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show how widely each product is adopted, among adopting SMEs and among all registered."""
    raw = Portfolio(spark, input_dir)
    return adoption.adoption_rates(raw.log, raw.registry, raw.catalogue)


def sector_product_adoption(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the sector-by-product heat map of adoption rates."""
    raw = Portfolio(spark, input_dir)
    return adoption.sector_adoption(best_ratings(raw.log), raw.profiles)


def rating_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show how the ratings spread over their values."""
    return adoption.rating_distribution(best_ratings(read_table(spark, input_dir, LOG)))


def product_rating_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the average rating of each product with the overall mean."""
    return adoption.product_rating_stats(
        best_ratings(read_table(spark, input_dir, LOG))
    )


def products_per_sme(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show how many products SMEs hold."""
    return adoption.products_per_sme(best_ratings(read_table(spark, input_dir, LOG)))


def co_adoption_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure for every two products the share of SMEs that adopted both."""
    raw = Portfolio(spark, input_dir)
    return adoption.co_adoption(baskets_of(raw.ratings), raw.products)


def feature_adoption_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the SME traits that go with adopting each product."""
    raw = Portfolio(spark, input_dir)
    return adoption.trait_correlations(
        best_ratings(raw.log), raw.features, MIN_CORRELATION
    )


def approx_market_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each product's reach and requested amounts in one cheap pass over the log."""
    return adoption.approximate_market(read_table(spark, input_dir, LOG))
