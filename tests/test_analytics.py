"""Test RFM scores, segments, cohorts and SCD2 history on hand-computed cases. The customers are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from burnish.analytics.cohorts import add_cohort_features
from burnish.analytics.value import score_buyers
from burnish.plans.customer_changes import (
    build_scd2_history,
    write_purchases_as_of_sale,
)
from tests.helpers import assert_rows

AS_OF = datetime(2025, 1, 1)
PURCHASES_SCHEMA = "purchase_id bigint, customer_id string, purchased_at timestamp_ntz, amount decimal(12,2)"
UPDATES_SCHEMA = "update_id bigint, customer_id string, changed_at timestamp_ntz, country string, tier string"


def _day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_tied_buyers_share_score_and_get_first_matching_segment(table):
    # (days since last purchase, purchase count, amount per purchase)
    buyers = {
        "A": (1, 5, 10),
        "B": (2, 4, 1),
        "C": (2, 1, 4),
        "D": (30, 3, 10),
        "E": (40, 1, 20),
    }
    rows = [
        (key, AS_OF - timedelta(days), Decimal(amount))
        for key, (days, n, amount) in buyers.items()
        for _ in range(n)
    ]
    scored = score_buyers(
        table(
            PURCHASES_SCHEMA,
            *[(purchase_id, *row) for purchase_id, row in enumerate(rows)]
        ),
        AS_OF,
    )
    assert_rows(
        scored.select("customer_id", "r_score", "f_score", "m_score", "segment"),
        [
            ("A", 5, 5, 5, "champion"),
            ("B", 4, 4, 1, "loyal"),
            ("C", 4, 1, 1, "promising"),
            ("D", 2, 3, 4, "at_risk"),
            ("E", 1, 1, 3, "dormant"),
        ],
    )


def test_signup_after_as_of_date_has_negative_offset(table):
    signups = table(
        "signup_date timestamp_ntz",
        datetime(2024, 12, 31),
        datetime(2024, 12, 1),
        datetime(2025, 3, 9),
    )
    expected = [
        (date(2024, 12, 1), 1, 2),
        (date(2024, 12, 1), 1, 2),
        (date(2025, 3, 1), -2, 1),
    ]
    assert_rows(add_cohort_features(signups, AS_OF).drop("signup_date"), expected)


def test_scd2_creates_version_only_when_attributes_change(table):
    changes = [
        (1, _day(1), "no"),
        (2, _day(2), " NO"),
        (3, _day(3), "dk"),
        (4, _day(3), "se"),
        (5, _day(4), "no"),
    ]
    updates = table(
        UPDATES_SCHEMA,
        *[
            (n, "K", ts, country, None)
            for n, ts, country in [*changes * 2, (6, None, "fi")]
        ]
    )
    assert_rows(
        build_scd2_history(updates).drop("customer_id", "tier"),
        [
            (1, "NO", _day(1), _day(3), False),
            (2, "SE", _day(3), _day(4), False),
            (3, "NO", _day(4), None, True),
        ],
    )


def test_as_of_join_matches_hot_key_versions_across_time_slices(table, tmp_path):
    updates = table(
        UPDATES_SCHEMA,
        (1, "K", _day(100), "se", "gold"),
        (2, "K", _day(1500), None, None),
    )
    records = table(
        "record_no bigint, customer_id string, country string, tier string",
        (1, " K ", "no", "basic"),
    )
    sales = [
        *((n, "K", _day(n)) for n in range(2000)),
        (-1, "K", None),
        (-2, " K", _day(0)),
        (-3, None, _day(0)),
    ]
    purchases = table(PURCHASES_SCHEMA, *[(*sale, None) for sale in sales * 2])
    facts = write_purchases_as_of_sale(
        purchases, updates, records, str(tmp_path / "facts")
    ).table
    states = (
        [("export", None, "NO")] * 100
        + [("history", 1, "SE")] * 1400
        + [("history", 2, None)] * 500
    )
    expected = [
        (n, *state) for n, state in enumerate([("none", None, None)] * 3 + states, -3)
    ]
    assert_rows(
        facts.select("purchase_id", "matched_on", "version_no", "country"), expected
    )
