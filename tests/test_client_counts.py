"""Tests for reusing hot-key client counts across steps. All test data is synthetic."""

from unittest.mock import Mock

import pytest

from tandemhours.operators import skew
from tandemhours.operators.interval_join import HOT_KEY_SPANS_SETTING
from tandemhours.operators.ordered import HOT_GROUP_ROWS_SETTING
from tandemhours.plans.detail import aggregate_accounts
from tandemhours.plans.entries import ALL_ROLES, select_entries
from tandemhours.session import settings
from tests.builders import make_clinic_tables
from tests.compare import rows
from tests.test_rows_read import MEETINGS, EDGE_CASE_ENTRIES, PERIOD, REGULAR_ENTRIES


@pytest.mark.parametrize(
    "billed", [[], (REGULAR_ENTRIES + MEETINGS + EDGE_CASE_ENTRIES) * 2], ids=len
)
def test_key_counts_are_computed_once_for_sessions_and_overlap(
    spark, monkeypatch, billed
):
    entries = select_entries(make_clinic_tables(spark, billed), ALL_ROLES, PERIOD)
    expected = rows(aggregate_accounts(entries))
    largest_keys_spy = Mock(wraps=skew._largest_keys)
    monkeypatch.setattr(skew, "_largest_keys", largest_keys_spy)
    # The client has twelve entries but only six sessions.
    with settings(spark, {HOT_GROUP_ROWS_SETTING: "2", HOT_KEY_SPANS_SETTING: "8"}):
        assert rows(aggregate_accounts(entries)) == expected
    assert largest_keys_spy.call_count == 1


def test_counts_with_different_keys_or_higher_threshold_are_not_reused(spark):
    df = spark.range(6).selectExpr("id", "least(id, 3) AS key")
    for counts in skew.count_keys(df, ["id"], 0), skew.count_keys(df, ["key"], 5):
        marked_df = skew.find_hot_keys(df, ["key"], 2, counts=counts).mark(df)
        assert rows(marked_df.filter(skew.IS_HOT), "id") == [(3,), (4,), (5,)]
