"""End-to-end tests for CRM file and feedback ingestion. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from offerloom.operators.ratings import best_ratings
from offerloom.plans import ingestion
from offerloom.sources import crm_lines
from offerloom.sources.schemas import CRM_LINES, FEEDBACK, LOG
from offerloom.sources.store import Store, StoredTable
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_event,
    make_feedback,
    write_table,
)

EXPECTED_LINE_STATUSES = {
    "": ("skipped", None),
    "interaction_id,sme_id": ("skipped", None),
    "1,,,active,,,,,,,": ("good", None),
    "1,,,active,,1.0E7,,,,,": ("good", None),
    f'1,,,active,,,,,,"{'say ""no"", ' * 20_000}",': ("good", None),
    " ": ("bad", "wrong number of fields"),
    "1,,,active,,,,,,,,": ("bad", "wrong number of fields"),
    '1,,,active,,,,,,"open,': ("bad", "malformed quoting"),
    '1,,,active,,,,,,"a"b,': ("bad", "malformed quoting"),
    "NaN,,,active,,,,,,,": ("bad", "missing interaction_id"),
    '1,,,"",,,,,,,': ("bad", "missing interaction_type"),
    "9223372036854775808,,,active,,,,,,,": ("bad", "invalid interaction_id"),
    "1,, 7,active,,,,,,,": ("bad", "invalid product_id"),
    "1,,7.0,active,,,,,,,": ("bad", "invalid product_id"),
    "1,,,active,2025-02-29,,,,,,": ("bad", "invalid interaction_date"),
    "1,,,active,2025-2-3,,,,,,": ("bad", "invalid interaction_date"),
    '1,,,active,,"1,250.00",,,,,': ("bad", "invalid amount_requested_usd"),
    "1,,,active,,,Infinity,,,,": ("bad", "invalid amount_approved_usd"),
    "1,,,active,,,,4.5,,,": ("bad", "invalid satisfaction_score"),
    "1,,,active,,,,2147483648,,,": ("bad", "invalid satisfaction_score"),
}


def _make_crm_line_rows(*lines: str) -> list[dict]:
    return [
        {"line_id": n, "file_name": "drop.csv", "line_text": line}
        for n, line in enumerate(lines)
    ]


@pytest.fixture
def drops(spark, tmp_path):
    write_table(
        tmp_path,
        LOG,
        [
            make_event(1, "a", 1, "completed"),
            make_event(2, "a", 1, "active"),
            make_event(3, "a", 2, "approved"),
            make_event(4, "b", 1, "defaulted"),
        ],
    )
    lines = _make_crm_line_rows(
        "interaction_id,sme_id",
        "1,a,1,completed,2025-01-01,,,,,,",
        "1,a,1,inquiry,2025-01-01,,,,,,",
        "3,c,2,approved,2025-01-01,,,,,,",
        "4,b,1,defaulted,2025-01-01,,NaN,,,,",
        "4,b,1,completed,soon,,,,,,",
        "5,b,1,active,,,,,,,",
    )
    write_table(tmp_path, CRM_LINES, lines)
    return str(tmp_path), Store(spark, tmp_path / "out")


def test_parse_lines_assigns_status_and_reason(spark):
    parsed_df = crm_lines.parse_lines(
        spark.createDataFrame(
            make_arrow_table(CRM_LINES, _make_crm_line_rows(*EXPECTED_LINE_STATUSES))
        )
    )
    expected = [
        (n, *status_and_reason)
        for n, status_and_reason in enumerate(EXPECTED_LINE_STATUSES.values())
    ]
    assert_rows_equal(parsed_df.select("line_id", "status", "reason"), expected)


def test_fields_are_unquoted_and_cast_but_not_trimmed(spark):
    line = '"7", a ,-2,Active ,2024-02-29,.5,NaN,4.0,100,"say ""no"", twice",""'
    parsed_df = crm_lines.parse_lines(
        spark.createDataFrame(make_arrow_table(CRM_LINES, _make_crm_line_rows(line)))
    )
    expected_fields = (
        7,
        " a ",
        -2,
        "Active ",
        date(2024, 2, 29),
        0.5,
        None,
        4,
        100.0,
        'say "no", twice',
    )
    assert_rows_equal(
        crm_lines.get_latest_events(parsed_df), [(*expected_fields, None, 0)]
    )


def test_merge_accounts_for_every_line_and_rerun_writes_nothing(spark, drops):
    folder, store = drops
    ingestion.interaction_log_merge(spark, folder, store.folder)
    initial_folders = store.table("merged_log").current_folders()
    merged_df = ingestion.interaction_log_merge(spark, folder, store.folder)

    assert store.table("merged_log").current_folders() == initial_folders
    actions = ["updated", "unchanged", "updated", "unchanged", "inserted"]
    assert_rows_equal(
        merged_df.select("interaction_id", "merge_action"), list(enumerate(actions, 1))
    )
    assert_rows_equal(store.read("crm_line_counts"), [(1, 1, 1, 4)])
    quarantined_df = store.read("crm_quarantine").drop("line_text")
    assert_rows_equal(quarantined_df, [("drop.csv", 5, "invalid interaction_date")])


def test_rerun_after_interrupted_refresh_matches_full_rebuild(
    spark, drops, monkeypatch
):
    folder, store = drops

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "upsert", raise_interrupted)
        ingestion.ratings_refresh(spark, folder, store.folder)
    expected_changes = [
        ("a", 1, 5.0, 3.5, "lowered"),
        ("a", 2, 4.0, None, "removed"),
        ("b", 1, 2.0, 3.5, "raised"),
        ("c", 2, None, 4.0, "added"),
    ]
    for _ in range(2):
        assert_rows_equal(
            ingestion.ratings_refresh(spark, folder, store.folder), expected_changes
        )
    rebuilt_df = best_ratings(ingestion.interaction_log_merge(spark, folder))
    assert_rows_equal(store.read("ratings").drop("origin"), rebuilt_df)


def test_feedback_upsert_is_idempotent(spark, drops, tmp_path):
    folder, store = drops
    feedback_rows = [("a", 1, 2.0, 2), ("a", 1, 4.5, 1), ("a", 1, 10.0, 3)]
    feedback_rows += [("a", 2, 0.0, 1), ("z", 9, 3.0, 1)]
    write_table(
        tmp_path,
        FEEDBACK,
        [
            dict(
                feedback_id=n,
                sme_id=s,
                product_id=p,
                rating=r,
                rated_at=datetime(2026, 1, day),
            )
            for n, (s, p, r, day) in enumerate(feedback_rows)
        ],
    )
    expected = [("a", 1, 2.0, "replaced"), ("b", 1, 2.0, "log"), ("z", 9, 3.0, "added")]
    for _ in range(2):
        assert_rows_equal(
            ingestion.feedback_upsert(spark, folder, store.folder), expected
        )
    assert_rows_equal(store.read("invalid_feedback").select("feedback_id"), [(2,)])


def test_incremental_runs_accumulate_in_ratings_table(spark, tmp_path):
    folder = str(tmp_path)
    store = Store(spark, tmp_path / "out")
    stale_line, newer_line, other_line = _make_crm_line_rows(
        "1,a,1,defaulted,,,,,,,", "1,a,1,completed,,,,,,,", "2,a,1,x,,,,,,,"
    )
    write_table(
        tmp_path,
        LOG,
        [make_event(1, "a", 1, "active"), make_event(3, "c", 1, "active")],
    )
    for batch in ([newer_line], [other_line, stale_line]):
        write_table(tmp_path, CRM_LINES, batch)
        changes_df = ingestion.ratings_refresh(spark, folder, store.folder)
        assert_rows_equal(changes_df, [("a", 1, 3.5, 5.0, "raised")])

    write_table(tmp_path, FEEDBACK, [make_feedback(1, "c", 1, 1.0, 9)])
    ingestion.feedback_upsert(spark, folder, store.folder)
    extended_log = [
        make_event(1, "a", 1, "active"),
        make_event(3, "c", 1, "active"),
        make_event(4, "b", 2, "approved"),
    ]
    write_table(tmp_path, LOG, extended_log)
    write_table(tmp_path, FEEDBACK, [make_feedback(2, "c", 1, 0.0, 8)])
    ingestion.feedback_upsert(spark, folder, store.folder)
    expected = [("a", 1, 5.0, "log"), ("b", 2, 4.0, "log"), ("c", 1, 1.0, "replaced")]
    assert_rows_equal(store.read("ratings"), expected)
