"""DuckDB SQL reference implementations of the exact analyses, used for comparison in tests."""

from tandemhours.plans import sql as steps
from tandemhours.quality.sql import COMPARED_RUNS_SQL

_PAIRS_SQL = steps.pairs(steps.QUARTER_ENTRIES_SQL)

# Explode each entry with a plausible duration into one row per minute.
_MINUTES_SQL = f"""
SELECT billing_entry_id, entry_role, client_contact_id, provider_contact_id,
    client_office_location_name,
    date_trunc('minute', service_start_time) + to_minutes(unnest(range(entry_minutes))) AS tick
FROM ({steps.label_entries()}) LEFT JOIN therapy_clients ON client_id = client_contact_id
WHERE entry_minutes BETWEEN 1 AND 1440 AND client_contact_id IS NOT NULL
    AND entry_role IN ('direct', 'supervision')
"""

_DIRECT_MINUTES_SQL = f"""
SELECT *, watched IS NOT NULL AS is_supervised FROM ({_MINUTES_SQL})
LEFT JOIN (
    SELECT DISTINCT client_contact_id, tick, true AS watched FROM ({_MINUTES_SQL})
    WHERE entry_role = 'supervision'
) USING (client_contact_id, tick)
WHERE entry_role = 'direct'
"""

EXACT_SUPERVISION_SQL = f"""
SELECT {steps.month("tick")} AS month_start, provider_contact_id, count(*) AS direct_minutes,
    count(*) FILTER (is_supervised) AS supervised_minutes,
    100 * supervised_minutes / direct_minutes AS supervised_percent
FROM (SELECT DISTINCT * EXCLUDE (billing_entry_id) FROM ({_DIRECT_MINUTES_SQL}))
WHERE provider_contact_id IS NOT NULL GROUP BY month_start, provider_contact_id
"""

UNSUPERVISED_SEGMENTS_SQL = f"""
SELECT billing_entry_id, min(tick) AS segment_start, max(tick) + INTERVAL 1 MINUTE AS segment_end,
    count(*) AS segment_minutes, provider_contact_id
FROM (
    SELECT *,
        tick - to_minutes(row_number() OVER (PARTITION BY billing_entry_id ORDER BY tick)) AS island
    FROM ({_DIRECT_MINUTES_SQL}) WHERE NOT is_supervised
)
GROUP BY billing_entry_id, provider_contact_id, island
"""

DOUBLE_BOOKING_SQL = f"""
WITH booked AS (
    FROM ({steps.label_entries()}) WHERE entry_role = 'direct' AND entry_minutes BETWEEN 1 AND 1440
)
SELECT a.billing_entry_id AS first_entry_id, b.billing_entry_id AS second_entry_id,
    provider_contact_id,
    date_diff(
        'minute',
        greatest(a.service_start_time, b.service_start_time),
        least(a.service_end_time, b.service_end_time)
    ) AS overlap_minutes
FROM booked a JOIN booked b USING (provider_contact_id)
WHERE first_entry_id < second_entry_id AND a.client_contact_id <> b.client_contact_id
    AND overlap_minutes > 0
"""

PEAK_CONCURRENCY_SQL = f"""
SELECT client_office_location_name, tick::DATE AS service_date,
    count(*) FILTER (entry_role = 'direct') AS peak_sessions, tick AS peak_at,
    count(*) FILTER (entry_role = 'supervision') AS supervision_at_peak
FROM ({_MINUTES_SQL}) WHERE client_office_location_name IS NOT NULL
GROUP BY client_office_location_name, tick HAVING peak_sessions > 0
QUALIFY row_number() OVER (
    PARTITION BY client_office_location_name, service_date ORDER BY peak_sessions DESC, tick
) = 1
"""

PREVIOUS_SUPERVISION_SQL = f"""
SELECT d.billing_entry_id, d.client_contact_id, s.billing_entry_id AS supervision_entry_id,
    s.provider_contact_id AS supervisor_provider_id,
    date_diff('minute', s.service_end_time, d.service_start_time) AS minutes_since
FROM (
    FROM ({steps.label_entries()})
    WHERE entry_role = 'direct' AND client_contact_id IS NOT NULL AND service_start_time IS NOT NULL
) d ASOF LEFT JOIN (
    FROM ({steps.label_entries()}) WHERE entry_role = 'supervision' AND service_end_time IS NOT NULL
    QUALIFY billing_entry_id
        = max(billing_entry_id) OVER (PARTITION BY client_contact_id, service_end_time)
) s ON d.client_contact_id = s.client_contact_id AND d.service_start_time >= s.service_end_time
"""

MONTH_TO_DATE_SERIES_SQL = f"""
WITH amounts AS (
    SELECT provider_contact_id, service_end_time::DATE AS day, entry_role AS kind,
        entry_minutes AS n
    FROM ({steps.QUARTER_ENTRIES_SQL})
    WHERE entry_role = 'meeting'
        OR entry_role = 'direct' AND client_contact_id IN (SELECT client_id FROM therapy_clients)
    UNION ALL
    SELECT direct_provider_id, direct_end::DATE, 'overlap', overlap_minutes FROM ({_PAIRS_SQL})
)
SELECT provider_contact_id, service_date,
    ifnull(sum(n) FILTER (kind = 'direct'), 0)::BIGINT AS direct_minutes,
    ifnull(sum(n) FILTER (kind = 'overlap'), 0)::BIGINT AS overlap_minutes,
    ifnull(sum(n) FILTER (kind = 'meeting'), 0)::BIGINT AS meeting_minutes,
    if(direct_minutes > 0, 100 * (overlap_minutes + meeting_minutes) / direct_minutes, NULL)
        AS supervised_percent
FROM (SELECT *, day + unnest(range(last_day(day) - day + 1))::INT AS service_date FROM amounts)
WHERE provider_contact_id IS NOT NULL GROUP BY provider_contact_id, service_date
"""

WINDOW_EDGE_LOSSES_SQL = f"""
SELECT {steps.month("direct_end")} AS month_start, direct_provider_id, count(*) AS lost_pairs,
    sum(if(is_split, overlap_minutes, 0))::BIGINT AS split_minutes,
    sum(if(is_split, 0, overlap_minutes))::BIGINT AS last_day_minutes
FROM (SELECT *, last_day(direct_end) <> last_day(supervision_end) AS is_split FROM ({_PAIRS_SQL}))
WHERE direct_provider_id IS NOT NULL
    AND (is_split OR last_day(direct_end) IN (direct_end::DATE, supervision_end::DATE))
GROUP BY ALL
"""

SUPERVISOR_CASELOAD_SQL = f"""
SELECT month_start, supervisor_provider_id, count(DISTINCT direct_provider_id) AS provider_count,
    count(DISTINCT client_contact_id) AS client_count,
    sum(p.overlap_minutes)::BIGINT AS overlap_minutes,
    first(direct_provider_id ORDER BY received DESC, direct_provider_id) AS top_provider_id,
    max(received) / sum(p.overlap_minutes) AS top_share
FROM (
    SELECT *, {steps.month("overlap_start")} AS month_start,
        sum(overlap_minutes)
            OVER (PARTITION BY month_start, supervisor_provider_id, direct_provider_id) AS received
    FROM ({_PAIRS_SQL}) WHERE direct_provider_id <> supervisor_provider_id
) p
GROUP BY ALL
"""

HOURS_ROLLUP_SQL = f"""
SELECT ['office_month', 'office', 'month', 'total']
        [grouping(client_office_location_name, month_start) + 1] AS rollup_level,
    client_office_location_name, month_start,
    ifnull(sum(entry_minutes) FILTER (entry_role = 'direct'), 0)::BIGINT AS direct_minutes,
    ifnull(sum(entry_minutes) FILTER (entry_role = 'supervision'), 0)::BIGINT
        AS supervision_minutes,
    count(DISTINCT client_contact_id) AS client_count,
    count(DISTINCT provider_contact_id) AS provider_count
FROM (SELECT *, {steps.month("service_end_time")} AS month_start FROM ({steps.BASE_ENTRIES_SQL}))
GROUP BY CUBE (client_office_location_name, month_start)
"""

CLINIC_SCORECARD_SQL = f"""
SELECT run_date, clinic, count(*) AS row_count, count(*) FILTER (p <= 5) AS red_rows,
    count(*) FILTER (p > 5 AND p < 10) AS yellow_rows, count(*) FILTER (p >= 10) AS green_rows,
    count(*) - count(p) AS unrated_rows,
    count(*) FILTER (bacb_supervision_codes_occurred = 'No') AS no_meeting_rows,
    median(p) AS median_percent
FROM (SELECT *, total_supervision_percent AS p FROM ({steps.SAVED_REPORTS_SQL}))
WHERE clinic IS NOT NULL GROUP BY ALL
"""

_SUMMED_HOURS_SQL = """
SELECT run_date, clinic, direct_provider_id,
    ifnull(sum(direct_hours), 0)::DECIMAL(18,2) AS direct_hours,
    ifnull(sum(supervision_hours), 0)::DECIMAL(18,2) AS supervision_hours
FROM summary_archive GROUP BY ALL
"""

_HOURS_WITH_MEETINGS_SQL = f"""
SELECT s.*, ifnull(bacb_supervision_hours, 0) AS meeting_hours
FROM ({_SUMMED_HOURS_SQL}) s LEFT JOIN meeting_pulls m
    ON m.run_date = s.run_date AND provider_contact_id = direct_provider_id
WHERE clinic IS NOT NULL AND direct_hours > 0
"""

SUPERVISION_SHORTFALL_SQL = f"""
SELECT run_date, clinic,
    row_number() OVER (PARTITION BY run_date, clinic ORDER BY needed_hours DESC, direct_provider_id)
        AS shortfall_rank,
    direct_provider_id, direct_hours, total_supervision_hours, needed_hours
FROM (
    SELECT *, (supervision_hours + meeting_hours)::DECIMAL(18,2) AS total_supervision_hours,
        (ceil(direct_hours * 10 - total_supervision_hours * 100) * 0.01)::DECIMAL(18,2)
            AS needed_hours
    FROM ({_HOURS_WITH_MEETINGS_SQL})
)
WHERE needed_hours > 0 QUALIFY shortfall_rank <= 10
"""

RED_STREAKS_SQL = f"""
SELECT direct_provider_id, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
    count(*) AS run_count, last_run_date = (SELECT max(run_date) FROM summary_archive) AS is_open
FROM (
    SELECT DISTINCT direct_provider_id, run_date,
        run_no - dense_rank() OVER (PARTITION BY direct_provider_id ORDER BY run_date) AS island
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY run_date) AS run_no FROM ({steps.SAVED_REPORTS_SQL})
    )
    WHERE total_supervision_percent <= 5
)
GROUP BY direct_provider_id, island HAVING run_count >= 3
"""

SNAPSHOT_DIFF_SQL = f"""
SELECT run_date, clinic, direct_provider_id,
    CASE WHEN sides = 1 THEN 'added' WHEN sides = -1 THEN 'removed'
        WHEN direct_change < 0 OR supervision_change < 0 THEN 'reduced' ELSE 'increased'
    END AS change_kind,
    direct_change, supervision_change
FROM (
    SELECT run_date, clinic, direct_provider_id, sum(side) AS sides,
        sum(side * direct_hours)::DECIMAL(18,2) AS direct_change,
        sum(side * supervision_hours)::DECIMAL(18,2) AS supervision_change
    FROM (
        SELECT r.run_date, s.* EXCLUDE (run_date), if(s.run_date = r.run_date, 1, -1) AS side
        FROM ({COMPARED_RUNS_SQL}) r
        JOIN ({_SUMMED_HOURS_SQL}) s ON s.run_date IN (r.run_date, r.previous_run_date)
    )
    GROUP BY ALL
)
WHERE sides <> 0 OR direct_change <> 0 OR supervision_change <> 0
"""

ALLOCATED_MEETING_HOURS_SQL = f"""
SELECT run_date, direct_provider_id, clinic, direct_hours,
    ((whole + (
        row_number() OVER (provider ORDER BY lost DESC, clinic) <= pot - sum(whole) OVER provider
    )::INT) * 0.01)::DECIMAL(10,2) AS allocated_hours
FROM (
    SELECT *, (meeting_hours * 100)::BIGINT AS pot, (direct_hours * 100)::BIGINT AS stake,
        (sum(stake) OVER (PARTITION BY run_date, direct_provider_id))::BIGINT AS stakes,
        pot * stake // stakes AS whole, pot * stake % stakes AS lost
    FROM ({_HOURS_WITH_MEETINGS_SQL}) WHERE meeting_hours > 0
)
WINDOW provider AS (PARTITION BY run_date, direct_provider_id)
"""

CARE_TEAMS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT provider_contact_id, client_contact_id FROM ({steps.label_entries()})
    WHERE entry_role = 'direct' AND provider_contact_id IS NOT NULL
        AND client_contact_id IS NOT NULL
),
teams (provider_contact_id, team_id) USING KEY (provider_contact_id) AS (
    SELECT DISTINCT provider_contact_id, provider_contact_id FROM links
    UNION ALL
    SELECT there.provider_contact_id, min(teams.team_id)
    FROM teams
    JOIN links here USING (provider_contact_id)
    JOIN links there USING (client_contact_id)
    JOIN recurring.teams known ON known.provider_contact_id = there.provider_contact_id
    WHERE teams.team_id < known.team_id
    GROUP BY there.provider_contact_id
)
SELECT provider_contact_id, team_id, provider_count, client_count
FROM teams JOIN (
    SELECT team_id, count(DISTINCT provider_contact_id) AS provider_count,
        count(DISTINCT client_contact_id) AS client_count
    FROM teams JOIN links USING (provider_contact_id) GROUP BY team_id
) USING (team_id)
"""

SUPERVISION_CHAINS_SQL = f"""
WITH RECURSIVE
links AS (SELECT DISTINCT supervisor_provider_id, direct_provider_id FROM ({_PAIRS_SQL})),
reached (provider_contact_id, hops, analyst_id) USING KEY (provider_contact_id) AS (
    SELECT contact_id, 0::BIGINT, contact_id FROM ({steps.STAFF_SQL}) WHERE analyst_rows > 0
    UNION ALL
    SELECT direct_provider_id, min(hops) + 1, min(analyst_id)
    FROM reached JOIN links ON supervisor_provider_id = provider_contact_id
    WHERE direct_provider_id NOT IN (SELECT provider_contact_id FROM recurring.reached)
    GROUP BY direct_provider_id
)
SELECT DISTINCT provider_contact_id, hops, analyst_id
FROM ({steps.BASE_ENTRIES_SQL}) LEFT JOIN reached USING (provider_contact_id)
WHERE provider_contact_id IS NOT NULL
"""
