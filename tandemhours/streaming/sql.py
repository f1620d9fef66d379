"""DuckDB batch SQL equivalents of the streaming jobs, used as reference results in tests."""

from tandemhours.plans import sql as steps

_TIMELY_ENTRIES_CLAUSE = f"""
FROM ({steps.label_entries()})
WHERE entered_at BETWEEN service_end_time AND service_end_time + INTERVAL 7 DAY
"""

_TIMELY_SESSIONS_CLAUSE = f"""
{_TIMELY_ENTRIES_CLAUSE} AND service_end_time > service_start_time
    AND service_end_time <= service_start_time + INTERVAL 24 HOUR
"""

TIMELY_SESSIONS_SQL = f"""
SELECT DISTINCT client_contact_id, provider_contact_id, entry_role, service_start_time,
    service_end_time, ifnull(service_location_name, '(Unknown)') AS service_location_name
FROM ({_TIMELY_ENTRIES_CLAUSE}) JOIN therapy_clients ON client_id = client_contact_id
WHERE entry_role IN ('direct', 'supervision')
"""

TIMELY_PAIRS_SQL = f"""
SELECT d.billing_entry_id AS direct_entry_id, s.billing_entry_id AS supervision_entry_id,
    client_contact_id,
    date_diff(
        'minute',
        greatest(d.service_start_time, s.service_start_time),
        least(d.service_end_time, s.service_end_time)
    ) AS overlap_minutes
FROM ({_TIMELY_SESSIONS_CLAUSE}) d JOIN ({_TIMELY_SESSIONS_CLAUSE}) s USING (client_contact_id)
WHERE d.entry_role = 'direct' AND s.entry_role = 'supervision' AND overlap_minutes > 0
"""

MONTHLY_MEETING_HOURS_SQL = f"""
SELECT {steps.month("service_end_time")} AS month_start, provider_contact_id,
    count(*) AS meeting_count, {steps.minutes_to_hours("sum(entry_minutes)")} AS bacb_supervision_hours
FROM ({steps.label_entries()})
WHERE entry_role = 'meeting' AND provider_contact_id IS NOT NULL AND service_end_time IS NOT NULL
GROUP BY ALL
"""

LATEST_REVISIONS_SQL = """
SELECT DISTINCT ON (billing_entry_id) billing_entry_id, * EXCLUDE (billing_entry_id)
FROM billing_revisions ORDER BY revised_at DESC, revision_id DESC
"""

MONTH_TO_DATE_REPORT_SQL = steps.report_from_entries(steps.MONTH_TO_DATE_ENTRIES_SQL)

WORK_BLOCKS_SQL = f"""
WITH sessions AS ({_TIMELY_SESSIONS_CLAUSE} AND entry_role = 'direct'),
openings AS (
    SELECT DISTINCT provider_contact_id, service_start_time AS block_start FROM sessions s
    WHERE NOT EXISTS (
        FROM sessions earlier
        WHERE earlier.provider_contact_id = s.provider_contact_id
            AND earlier.service_start_time < s.service_start_time
            AND earlier.service_end_time + INTERVAL 30 MINUTE >= s.service_start_time
    )
)
SELECT s.provider_contact_id, block_start, max(service_end_time) AS block_end,
    count(*) AS entry_count
FROM sessions s ASOF JOIN openings o
    ON s.provider_contact_id = o.provider_contact_id AND service_start_time >= block_start
GROUP BY ALL
"""

HIGH_HOURS_ALERTS_SQL = f"""
SELECT DISTINCT ON (month_start, provider_contact_id) * FROM (
    SELECT {steps.month("service_end_time")} AS month_start, provider_contact_id,
        billing_entry_id, entered_at,
        (sum(entry_minutes) OVER (
            PARTITION BY month_start, provider_contact_id ORDER BY entered_at, billing_entry_id
        ))::BIGINT AS running_minutes
    FROM ({steps.label_entries()})
    WHERE entry_role = 'direct' AND provider_contact_id IS NOT NULL AND entry_minutes IS NOT NULL
)
WHERE running_minutes > 12000 ORDER BY entered_at, billing_entry_id
"""
