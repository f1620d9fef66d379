"""DuckDB SQL reference implementations of the revision jobs, used by the tests."""

from tandemhours.plans import sql as steps
from tandemhours.schemas import ENTRY_CONTENT_COLUMNS

_CONTENT_COLUMNS_SQL = ", ".join(ENTRY_CONTENT_COLUMNS)

_EVENTS_SQL = f"""
SELECT billing_entry_id, {_CONTENT_COLUMNS_SQL}, NULL::BIGINT AS revision_id, entered_at AS event_time,
    0 AS turn, false AS deletes
FROM billing_entries
UNION
SELECT billing_entry_id, {_CONTENT_COLUMNS_SQL}, revision_id, revised_at, 1, change_kind = 'delete'
FROM billing_revisions
"""

_ORDER_BY_LATEST = "ORDER BY turn DESC, event_time DESC, revision_id DESC"


def build_entries_as_of_sql(cutoff: str) -> str:
    """Build a point-in-time query for the entries as of the ``cutoff`` timestamp (exclusive)."""
    return f"""
    SELECT billing_entry_id, {_CONTENT_COLUMNS_SQL}, revision_id, event_time AS updated_at FROM ({_EVENTS_SQL})
    WHERE event_time < TIMESTAMP '{cutoff}'
    QUALIFY row_number() OVER (PARTITION BY billing_entry_id {_ORDER_BY_LATEST}) = 1 AND NOT deletes
    """


CURRENT_ENTRIES_SQL = build_entries_as_of_sql("infinity")

ENTRY_HISTORY_SQL = f"""
SELECT billing_entry_id, count(*) FILTER (NOT deletes) OVER life AS version_no, {_CONTENT_COLUMNS_SQL},
    event_time AS valid_from, lead(event_time) OVER life AS valid_to,
    valid_to IS NULL AS is_current
FROM ({_EVENTS_SQL})
WINDOW life AS (PARTITION BY billing_entry_id ORDER BY turn, event_time, revision_id)
QUALIFY NOT deletes
"""

REFRESHED_OVERLAP_SQL = steps.drop_run_date(
    steps.pair_hours(
        steps.filter_by_period(
            "'2024-01-01'",
            "'2024-04-01'",
            entries=steps.label_entries(CURRENT_ENTRIES_SQL),
        )
    )
)

_MONTH_CLOSE_STATES_SQL = f"""
SELECT * FROM ({_EVENTS_SQL})
JOIN (SELECT DISTINCT {steps.month("service_end_time")} AS closing FROM ({_EVENTS_SQL}))
    ON event_time < closing + INTERVAL 1 MONTH
QUALIFY row_number() OVER (PARTITION BY closing, billing_entry_id {_ORDER_BY_LATEST}) = 1
    AND NOT deletes AND closing = {steps.month("service_end_time")}
"""

RESTATED_HOURS_SQL = f"""
SELECT {steps.month("service_end_time")} AS month_start, provider_contact_id,
    sum(if(closing IS NULL, 0, entry_minutes))::BIGINT AS closed_minutes,
    sum(if(closing IS NULL, entry_minutes, 0))::BIGINT AS final_minutes,
    final_minutes - closed_minutes AS restated_minutes
FROM ({steps.label_entries(f"FROM ({_MONTH_CLOSE_STATES_SQL}) UNION ALL BY NAME FROM ({CURRENT_ENTRIES_SQL})")})
WHERE entry_role = 'direct' AND provider_contact_id IS NOT NULL AND entry_minutes IS NOT NULL
GROUP BY month_start, provider_contact_id
"""
