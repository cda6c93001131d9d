"""A small, fully synthetic test portfolio covering the edge cases that the schemas allow.

One skewed account has a third of the log rows and more products than any other. A cluster of SMEs
shares identical attributes. IDs include empty, whitespace-padded and non-Latin values, and almost
every column contains nulls.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from offerloom.sources import schemas
from tests.support import write_table

POOLED_SME_ID = "POOL"
CLUSTERED_SME_IDS = [f"crowd-{n:02d}" for n in range(45)]
SME_IDS = [
    POOLED_SME_ID,
    "",
    " s1",
    "Ünal",
    "商店",
    "\U0001f3ea",
    "Ｓ",
    *[f"s{n}" for n in range(150)],
]
UNREGISTERED_SME_IDS = ["ghost-1", "ghost-2"]
CATALOGUE_PRODUCT_IDS = [-3, 0, *range(1, 11), 2**40]
RETIRED_PRODUCT_IDS = list(range(900, 960))
EVENT_TYPES = ["completed", "approved", "active", "defaulted"] * 3
EVENT_TYPES += [
    "inquiry",
    "application",
    "rejected",
    "Approved",
    "approved ",
    "withdrawn",
]
COUNTRIES = ["Kenya", "Kenya", "Ghana", "Côte d'Ivoire", "kenya", "Ghana ", "", None]
SECTORS = ["retail", "retail", "food_processing", "Retail", "unknown", None]
STATUSES = ["Have now", " have NOW\t", "Never had", "", None]


def write_edge_case_portfolio(folder: Path) -> None:
    rng = random.Random(7)
    log_rows = _make_log_rows(rng)
    tables = {
        schemas.REGISTRY: _make_registry_rows(rng),
        schemas.BUREAU: _make_bureau_rows(rng),
        schemas.LOG: log_rows,
        schemas.CATALOGUE: _make_catalogue_rows(rng),
        schemas.CRM_LINES: _make_crm_line_rows(rng),
        schemas.REQUESTS: _make_request_rows(rng),
        schemas.FEEDBACK: _feedback(rng),
        schemas.IMPRESSIONS: _make_impression_rows(rng, log_rows),
        schemas.CARD_ACCOUNTS: _make_card_account_rows(rng),
        schemas.ECONOMICS: _make_economics_rows(rng),
        schemas.MODEL_VERSIONS: _make_model_version_rows(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


def _random_amount(rng: random.Random, scale: float) -> float | None:
    amount = round(rng.lognormvariate(0, 1) * scale, 2)
    return rng.choice([amount] * 8 + [None, math.nan, 0.0, -amount])


def _random_date(rng: random.Random, n_days: int = 200) -> date | None:
    return (
        None
        if rng.random() < 0.05
        else date(2025, 12, 31) - timedelta(rng.randrange(n_days))
    )


def _make_registry_rows(rng: random.Random) -> list[dict]:
    def make_profile() -> dict:
        return {
            "registration_date": _random_date(rng, 1000),
            "country": rng.choice(COUNTRIES),
            "sector": rng.choice(SECTORS),
            "urban_rural": rng.choice(["urban", "rural", None]),
            "owner_sex": rng.choice(["F", "M", None]),
            "business_name": rng.choice(['"A", b\\', "Shop\nline", "", None]),
            "phone_number": rng.choice(["000", "000", "", None]),
            "years_in_business": _random_amount(rng, 4),
            "n_employees": rng.choice([1, 2, 30, None]),
            "annual_revenue_usd": _random_amount(rng, 2000),
            "annual_revenue_reported": _random_amount(rng, 9000),
            "currency_reported": rng.choice(["USD", " kes\t", "XXX", "", None]),
            "business_expenses_usd": _random_amount(rng, 1000),
            "registered_with_tax": rng.choice(["Yes", "yes", None]),
            "record_quality": rng.choice(["complete", "minimal", "unknown", None]),
        }

    shared_profile = make_profile() | {
        "business_name": "Kiosk",
        "phone_number": "1",
        "sector": "retail",
    }
    rows = [
        make_profile() | {"sme_id": sme_id}
        for sme_id in [*SME_IDS, *SME_IDS[:20], *[POOLED_SME_ID] * 60]
    ]
    rows += [shared_profile | {"sme_id": sme_id} for sme_id in CLUSTERED_SME_IDS]
    rng.shuffle(rows)
    return [row | {"record_no": len(rows) - n} for n, row in enumerate(rows)]


def _make_bureau_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "bureau_id": f"b{n}",
            "sme_id": sme_id,
            "pull_date": date(2025, 1, 1),
            "has_bank_account": rng.choice(STATUSES),
            "has_mobile_money": rng.choice(STATUSES),
            "n_previous_loans": rng.choice([0, 1, 4, None]),
            "n_defaults": rng.choice([0, 0, 0, 2, -1, None]),
            "uses_informal_lender": rng.choice(["Yes", "Sometimes", "No", None]),
            "collateral_type": rng.choice(["none", "None", "land", None]),
            "bureau_score": _random_amount(rng, 500),
        }
        for n, sme_id in enumerate([*SME_IDS[:130], UNREGISTERED_SME_IDS[0]])
    ]


def _make_catalogue_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "product_id": product_id,
            "product_code": f"P{product_id}",
            "product_name": f'Plan "{product_id}", basic',
            "category": rng.choice(["credit", "savings"]),
            "risk_level": rng.choice(["low", "medium", "high", "High", None]),
            "min_revenue_usd": rng.choice([0, 1500, None]),
            "requires_collateral": rng.random() < 0.5,
            "requires_bank_account": rng.random() < 0.5,
            "available_countries": rng.choice(
                ["all", "All", "Kenya, Ghana", "Ghana,", None]
            ),
            "is_active": True,
        }
        for product_id in [*CATALOGUE_PRODUCT_IDS, 777]
    ]


def _make_log_rows(rng: random.Random) -> list[dict]:
    def make_row(sme_id: str | None, product_id: int | None, **overrides) -> dict:
        return {
            "sme_id": sme_id,
            "product_id": product_id,
            "interaction_type": rng.choice(EVENT_TYPES),
            "interaction_date": _random_date(rng),
            "amount_requested_usd": rng.choice([100.0, 250.5, 0.0, -0.0, None]),
            "amount_approved_usd": rng.choice([200.0, None]),
            "satisfaction_score": rng.choice([None] * 6 + [1, 2, 3, 5, 0, -1, 99]),
            "reason_rejection": rng.choice([None, None, "", 'a "b",\nc']),
        } | overrides

    sme_ids = [*SME_IDS[:140], *UNREGISTERED_SME_IDS, None]
    product_ids = [*CATALOGUE_PRODUCT_IDS, 1, 1, 1, 2, 900, None]
    rows = [make_row(rng.choice(sme_ids), rng.choice(product_ids)) for _ in range(800)]
    rows += [
        make_row(POOLED_SME_ID, p, interaction_type="active")
        for p in CATALOGUE_PRODUCT_IDS[2:] + RETIRED_PRODUCT_IDS
    ]
    rows += [make_row(POOLED_SME_ID, 1) for _ in range(200)] + [
        make_row(POOLED_SME_ID, 2)
    ] * 150
    rows += [
        make_row(sme_id, 1, interaction_type="approved", satisfaction_score=4)
        for sme_id in CLUSTERED_SME_IDS
    ]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    timestamps = [
        datetime(2025, 12, 31, 23, 59) - timedelta(rng.randrange(200)) for _ in rows
    ]
    return [
        row | {"interaction_id": n, "recorded_at": timestamps[n]}
        for n, row in enumerate(rows)
    ]


def _make_crm_line_rows(rng: random.Random) -> list[dict]:
    def make_line() -> str:
        ids = [rng.randrange(300), rng.randrange(5000, 5040), 5000]
        fields = [
            rng.choice(ids),
            rng.choice(SME_IDS),
            rng.choice([*CATALOGUE_PRODUCT_IDS, "", "x"]),
        ]
        fields += [rng.choice(EVENT_TYPES), _random_date(rng) or "", "NaN", "12.50"]
        fields += [rng.choice(["", "1", "5.0"]), "", '"no, ""thanks"""', "app"]
        return ",".join(map(str, fields))

    lines = ["interaction_id,sme_id", "", *[make_line() for _ in range(150)]]
    return [
        {"line_id": n, "file_name": "drop.csv", "line_text": line}
        for n, line in enumerate(lines)
    ]


def _make_request_rows(rng: random.Random) -> list[dict]:
    def make_profile() -> dict:
        return {
            "country": rng.choice([*COUNTRIES, "Atlantis"]),
            "sector": rng.choice([*SECTORS, "mining"]),
            "annual_revenue_usd": _random_amount(rng, 20_000),
            "years_in_business": _random_amount(rng, 3),
            "has_bank_account_yn": rng.choice([0, 1, None]),
            "has_mobile_money_yn": rng.choice([0, 1, None]),
        }

    return [
        {
            "request_id": n,
            "received_at": datetime(2026, 1, 1),
            "sme_id": rng.choice(
                [None, None, None, POOLED_SME_ID, "nobody", rng.choice(SME_IDS)]
            ),
            "sme_profile": rng.choice([make_profile(), make_profile(), {}, None]),
            "n_wanted": rng.choice([None, 3, 500, 0, -2, 2**31 - 1]),
        }
        for n in range(120)
    ]


def _feedback(rng: random.Random) -> list[dict]:
    rows = [
        {
            "feedback_id": n,
            "sme_id": rng.choice(
                [POOLED_SME_ID, rng.choice(SME_IDS), f"new-{rng.randrange(25)}"]
            ),
            "product_id": rng.choice([*CATALOGUE_PRODUCT_IDS, 12345]),
            "rating": rng.choice(
                [1.0, 2.5, 3.3, 4.0, 5.0, 0.0, 0.5, 10.0, None, math.nan]
            ),
            "rated_at": datetime(2026, 1, rng.randint(1, 3)),
        }
        for n in range(300)
    ]
    return rows + rows[:20]


def _make_impression_rows(rng: random.Random, log_rows: list[dict]) -> list[dict]:
    required_columns = ("sme_id", "product_id", "interaction_date")
    events = [
        row
        for row in log_rows
        if all(row[name] is not None for name in required_columns)
    ]
    rows = [
        {
            "offer_id": n,
            "list_id": n // 3,
            "sme_id": row["sme_id"],
            "strategy": rng.choice(["popularity", "hybrid", "Hybrid"]),
            "shown_at": datetime.combine(row["interaction_date"], datetime.max.time())
            - timedelta(rng.choice([-1, 0, 15, 30, 31])),
            "slot_no": rng.randint(0, 4),
            "product_id": row["product_id"],
            "shown_score": rng.choice([3.2, 4.9, None, math.nan]),
            "clicked": rng.choice([True, False, None]),
        }
        for n, row in enumerate(rng.sample(events, 400))
    ]
    return rows + rows[:40]


def _make_card_account_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "account_id": n,
            "credit_limit": _random_amount(rng, 50_000),
            "delay_code": rng.choice([-2, 0, 1, 6, 7, 8, 9, 2**31 - 1, None]),
            "defaulted_next_month": rng.choice([0, 1, None]),
        }
        for n in range(40)
    ]


def _make_economics_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "product_id": p,
            "avg_value_usd": _random_amount(rng, 900),
            "fee_rate": 0.02,
            "mix_weight": 0.1,
        }
        for p in [*CATALOGUE_PRODUCT_IDS, 900]
    ]


def _make_model_version_rows(rng: random.Random) -> list[dict]:
    rmse_by_model = {
        "east_offers": [5.0, 5.0, None, math.nan],
        "East_offers": [0.1],
        "new": [None, None],
    }
    return [
        {
            "run_id": f"{name}-{version_no}",
            "model_name": name,
            "version_no": version_no,
            "created_at": datetime(2025, 1, version_no),
            "rmse": rmse,
            "current_alias": rng.choice(["champion", "challenger", "Champion", None]),
        }
        for name, rmse_values in rmse_by_model.items()
        for version_no, rmse in enumerate(rmse_values, start=1)
    ]
