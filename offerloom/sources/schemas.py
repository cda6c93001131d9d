"""Names and declared schemas of the input tables."""

from pyspark.sql.types import StructType

REGISTRY = "sme_profiles"
BUREAU = "sme_financial_profile"
LOG = "product_interactions"
CATALOGUE = "product_catalog"
CRM_LINES = "crm_export_lines"
REQUESTS = "recommend_requests"
FEEDBACK = "rating_feedback"
IMPRESSIONS = "offer_impressions"
CARD_ACCOUNTS = "card_accounts"
ECONOMICS = "product_economics"
MODEL_VERSIONS = "model_versions"
CRITERIA = "product_criteria"

CRITERIA_SCHEMA = (
    "product_id bigint, min_credit_score int, suited_sectors array<string>"
)

# Payload columns of a CRM event, excluding its id and the time it was recorded.
EVENT_COLUMNS = (
    "sme_id",
    "product_id",
    "interaction_type",
    "interaction_date",
    "amount_requested_usd",
    "amount_approved_usd",
    "satisfaction_score",
    "repayment_rate_pct",
    "reason_rejection",
    "channel",
)

# Tables that also arrive as CSV files or streams, which need an explicit schema.
_TABLE_SCHEMAS = {
    REGISTRY: """
        record_no bigint, sme_id string, registration_date date, country string, region string,
        urban_rural string, sector string, owner_age double, owner_sex string,
        owner_education string, business_name string, years_in_business double, n_employees int,
        annual_revenue_usd double, annual_revenue_reported double, currency_reported string,
        business_expenses_usd double, personal_income_usd double, keeps_financial_records string,
        registered_with_tax string, has_physical_premises string, phone_number string,
        data_source string, record_quality string""",
    BUREAU: """
        bureau_id string, sme_id string, pull_date date, has_bank_account string,
        has_mobile_money string, has_loan_account string, has_credit_card string,
        has_debit_card string, has_internet_banking string, n_previous_loans int, n_defaults int,
        total_borrowed_usd double, current_outstanding_usd double,
        worst_payment_delay_days double, uses_informal_lender string,
        uses_friends_family_savings string, collateral_type string, collateral_value_usd double,
        bureau_score double""",
    LOG: """
        interaction_id bigint, sme_id string, product_id bigint, interaction_type string,
        interaction_date date, amount_requested_usd double, amount_approved_usd double,
        satisfaction_score int, repayment_rate_pct double, reason_rejection string,
        channel string, recorded_at timestamp_ntz""",
    CATALOGUE: """
        product_id bigint, product_code string, product_name string, category string,
        risk_level string, min_revenue_usd int, max_amount_usd int, typical_duration_days int,
        interest_rate_annual_pct double, requires_collateral boolean,
        requires_bank_account boolean, available_countries string, launch_date date,
        is_active boolean""",
    REQUESTS: """
        request_id bigint, received_at timestamp_ntz, sme_id string,
        sme_profile struct<
            country: string, sector: string, urban_rural: string, annual_revenue_usd: double,
            n_employees: int, years_in_business: double, bureau_score: double,
            has_bank_account_yn: int, has_mobile_money_yn: int, has_previous_loan: int,
            has_default: int, n_previous_loans: int, n_defaults: int>,
        n_wanted int, model_name string""",
    IMPRESSIONS: """
        offer_id bigint, list_id bigint, sme_id string, strategy string, shown_at timestamp_ntz,
        slot_no int, product_id bigint, shown_score double, clicked boolean""",
}


def get_declared_schema(table_name: str) -> StructType:
    """Return the expected schema of a table."""
    return StructType.fromDDL(_TABLE_SCHEMAS[table_name])
