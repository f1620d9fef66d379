"""DuckDB SQL reference implementations of the data quality checks, used by the tests."""

from tandemhours.plans import sql as steps


def _count_weekdays_between(start: str, end: str) -> str:
    days = (
        f"generate_series({start} + INTERVAL 1 DAY, {end}::TIMESTAMP, INTERVAL 1 DAY)"
    )
    return f"len([d FOR d IN {days} IF isodow(d) <= 5])"


def _count_in_run(table: str, condition: str = "true") -> str:
    return f"(SELECT count(*) FROM {table} x WHERE x.run_date = r.run_date AND ({condition}))"


_ROW_TYPES = f"({steps.OVERLAPPED}, {steps.DIRECT_ONLY}, {steps.SUPERVISION_ONLY})"


def transform_metrics(detail_table: str, runs_sql: str) -> str:
    """Build the query for transform row counts of ``detail_table``, per date in ``runs_sql``."""
    return f"""
    WITH unequal AS (SELECT DISTINCT * FROM {detail_table}),
    merged AS ({steps.deduplicate_detail(f"FROM {detail_table}")}),
    names AS (SELECT DISTINCT run_date, supervisor_first_name, supervisor_last_name FROM merged),
    remaining AS ({steps.exclude_supervisors("FROM merged")}),
    offices AS ({steps.hours_per_office("FROM remaining")})
    SELECT run_date,
        {_count_in_run(detail_table)} AS input_rows,
        {_count_in_run(detail_table)} - {_count_in_run("unequal")} AS exact_duplicates,
        {_count_in_run("unequal")} - {_count_in_run("merged")} AS keyed_duplicates,
        {_count_in_run("names", "supervisor_first_name || supervisor_last_name IS NOT NULL")}
            AS supervisor_names,
        {_count_in_run("merged")} - {_count_in_run("remaining")} AS supervisor_rows,
        {_count_in_run("remaining", f"row_type = {steps.OVERLAPPED}")} AS overlap_rows,
        {_count_in_run("remaining", f"row_type = {steps.DIRECT_ONLY}")} AS direct_only_rows,
        {_count_in_run("remaining", f"row_type = {steps.SUPERVISION_ONLY}")}
            AS supervision_only_rows,
        {_count_in_run("remaining", f"ifnull(row_type, '') NOT IN {_ROW_TYPES}")} AS other_rows,
        {_count_in_run("offices")} AS summary_rows,
        {_count_in_run("offices", steps.IS_RELABELLED)} AS relabelled_rows
    FROM (SELECT DISTINCT run_date FROM ({runs_sql})) r
    """


TRANSFORM_METRICS_SQL = transform_metrics("detail_pulls", "FROM detail_pulls")

HIGH_HOURS_SQL = """
SELECT * EXCLUDE (supervision_hours), (direct_hours - 200)::DECIMAL(10,2) AS excess_hours
FROM summary_archive WHERE excess_hours > 0
"""

BROKEN_RULES_SQL = """
SELECT billing_entry_id, broken_rule FROM (
    UNPIVOT (
        SELECT billing_entry_id,
            client_contact_id IS NULL AS missing_client,
            provider_contact_id IS NULL AS missing_provider,
            service_start_time IS NULL AS missing_start,
            service_end_time IS NULL AS missing_end,
            client_contact_id NOT IN (SELECT client_id FROM therapy_clients) AS unknown_client,
            provider_contact_id NOT IN (SELECT contact_id FROM contacts) AS unknown_provider,
            service_code_id NOT IN (SELECT service_code_id FROM service_codes) AS unknown_code,
            service_start_time > service_end_time AS inverted,
            service_start_time = service_end_time AS zero_length,
            service_start_time + INTERVAL 24 HOUR < service_end_time AS too_long,
            service_end_time > entered_at AS entered_early
        FROM billing_entries
    ) ON COLUMNS(* EXCLUDE (billing_entry_id)) INTO NAME broken_rule VALUE is_broken
) WHERE is_broken
"""

DUPLICATE_BILLING_SQL = """
SELECT billing_entry_id,
    first_value(billing_entry_id) OVER (same ORDER BY entered_at, billing_entry_id)
        AS original_entry_id,
    count(*) OVER same AS session_entries
FROM billing_entries JOIN service_codes USING (service_code_id)
WHERE service_start_time IS NOT NULL AND service_end_time IS NOT NULL AND service_code IS NOT NULL
WINDOW same AS (
    PARTITION BY client_contact_id, provider_contact_id, service_start_time, service_end_time,
        ifnull(service_location_name, '(Unknown)'), lower(rtrim(service_code, ' '))
)
QUALIFY original_entry_id <> billing_entry_id
"""

RECONCILIATION_SQL = f"""
WITH billed AS (
    SELECT provider_contact_id,
        {steps.minutes_to_hours("ifnull(sum(entry_minutes), 0)", "DECIMAL(18,2)")} AS billed_hours
    FROM (
        SELECT DISTINCT * EXCLUDE (billing_entry_id)
        FROM ({steps.base_entries(steps.MONTH_TO_DATE_ENTRIES_SQL)})
    )
    WHERE entry_role = 'direct' AND provider_contact_id IS NOT NULL GROUP BY ALL
),
reported AS (
    SELECT direct_provider_id AS provider_contact_id,
        sum(direct_hours)::DECIMAL(18,2) AS reported_hours
    FROM ({steps.report_from_entries(steps.MONTH_TO_DATE_ENTRIES_SQL)}) GROUP BY ALL
)
SELECT *, (reported_hours - billed_hours)::DECIMAL(18,2) AS difference_hours,
    CASE WHEN difference_hours > 0.05 THEN 'over' WHEN difference_hours < -0.05 THEN 'under'
        WHEN reported_hours IS NULL THEN 'absent' ELSE 'match' END AS verdict
FROM billed LEFT JOIN reported USING (provider_contact_id)
"""

COMPARED_RUNS_SQL = """
SELECT later.run_date, max(earlier.run_date) AS previous_run_date
FROM (SELECT DISTINCT run_date FROM summary_archive) later
JOIN (SELECT DISTINCT run_date FROM summary_archive) earlier
    ON earlier.run_date < later.run_date AND last_day(earlier.run_date) = last_day(later.run_date)
GROUP BY ALL
"""

ROW_COUNT_DRIFT_SQL = f"""
SELECT r.run_date, clinic, previous_run_date,
    count(*) FILTER (s.run_date = r.run_date) AS row_count,
    count(*) FILTER (s.run_date = previous_run_date) AS previous_count,
    row_count < 0.8 * previous_count AS is_alert
FROM ({COMPARED_RUNS_SQL}) r JOIN summary_archive s ON s.run_date IN (r.run_date, previous_run_date)
GROUP BY r.run_date, clinic, previous_run_date
"""

RUN_FRESHNESS_SQL = f"""
SELECT *, {_count_weekdays_between("latest_run_date", "calendar_date")} AS lag_business_days,
    lag_business_days > 2 AS is_breach
FROM (
    SELECT calendar_date, count(*) FILTER (run_date = calendar_date) AS row_count,
        max(run_date) AS latest_run_date
    FROM (
        SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE
            AS calendar_date
        FROM summary_archive
    ) JOIN summary_archive ON run_date <= calendar_date
    GROUP BY calendar_date
)
"""

LATE_ENTRY_LAG_SQL = f"""
SELECT client_office_location_name, {steps.month("service_end_time")} AS month_start,
    count(*) AS entry_count, count(*) FILTER (lag > 2) AS late_entries, max(lag) AS max_lag_days,
    count(*) FILTER (entered_at > last_day(service_end_time) + TIME '07:30:00') AS missed_entries
FROM (
    SELECT *, {_count_weekdays_between("service_end_time::DATE", "entered_at::DATE")} AS lag
    FROM billing_entries WHERE service_end_time IS NOT NULL
) LEFT JOIN therapy_clients ON client_id = client_contact_id
GROUP BY ALL
"""

VOLUME_ANOMALIES_SQL = """
WITH counted AS (
    SELECT client_office_location_name, service_end_time::DATE AS service_date, count(*) AS n
    FROM billing_entries JOIN therapy_clients ON client_id = client_contact_id
    WHERE service_end_time IS NOT NULL AND client_office_location_name IS NOT NULL GROUP BY ALL
),
every_day AS (
    SELECT DISTINCT client_office_location_name,
        DATE '2024-01-01' + unnest(range(91))::INT AS service_date
    FROM counted
)
SELECT client_office_location_name, service_date, ifnull(n, 0) AS entry_count,
    median(entry_count) OVER (
        PARTITION BY client_office_location_name, isodow(service_date) ORDER BY service_date
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS baseline,
    (entry_count - baseline) ** 2 > 9 * (baseline + 1) AS is_anomaly
FROM every_day LEFT JOIN counted USING (client_office_location_name, service_date)
QUALIFY service_date >= '2024-01-29'
"""

CODE_COVERAGE_SQL = f"""
SELECT service_code_id, service_code, ifnull(listed_role, 'unknown') AS code_role,
    count(billing_entry_id) AS entry_count, count(DISTINCT provider_contact_id) AS provider_count,
    ifnull(sum(date_diff('minute', service_start_time, service_end_time)), 0)::BIGINT
        AS total_minutes
FROM (SELECT *, ifnull(entry_role, 'ignored') AS listed_role FROM ({steps.CODE_ROLES_SQL}))
FULL JOIN billing_entries USING (service_code_id)
GROUP BY ALL
"""

NAMESAKES_SQL = f"""
SELECT contact_id, min(contact_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
    bills_direct, supervises,
    bills_direct AND NOT supervises
        AND bool_or(supervises) OVER (PARTITION BY first_name, last_name) AS at_risk
FROM (
    SELECT contact_id, first_name, last_name,
        count(*) FILTER (entry_role = 'direct') > 0 AS bills_direct,
        count(*) FILTER (entry_role = 'supervision') > 0 AS supervises
    FROM contacts LEFT JOIN ({steps.label_entries()}) ON provider_contact_id = contact_id
    WHERE first_name || last_name IS NOT NULL GROUP BY ALL
)
WINDOW alike AS (PARTITION BY lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')))
QUALIFY group_size > 1
"""

NEAR_MATCHES_SQL = """
WITH people AS (
    SELECT contact_id, lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS family
    FROM contacts
),
records AS (
    SELECT lower(trim(employee_first_name, ' ')) AS employee_first_name,
        lower(trim(employee_last_name, ' ')) AS employee_last_name, count(*) AS employee_rows
    FROM employees GROUP BY 1, 2
)
SELECT contact_id, records.*
FROM (FROM people ANTI JOIN records ON given = employee_first_name AND family = employee_last_name)
JOIN records ON given = employee_first_name OR family = employee_last_name
-- The distance counts bytes, so each code point is first replaced by a single-byte stand-in.
WHERE (
    SELECT levenshtein(
        array_to_string([chr(list_position(a || b, x)) FOR x IN a], ''),
        array_to_string([chr(list_position(a || b, x)) FOR x IN b], '')
    )
    FROM (
        SELECT string_split(given || '|' || family, '') AS a,
            string_split(employee_first_name || '|' || employee_last_name, '') AS b
    )
    WHERE a IS NOT NULL AND b IS NOT NULL
) = 1
"""

ENTRY_FATES_SQL = f"""
WITH merged AS ({steps.deduplicate_detail(steps.detail(steps.MONTH_TO_DATE_ENTRIES_SQL))}),
remaining AS ({steps.exclude_supervisors("FROM merged")}),
shown AS (
    SELECT direct_provider_id, client_office_location_name, if(
        {steps.IS_RELABELLED},
        {steps.clean_clinic_name("first_location")},
        {steps.clean_clinic_name("client_office_location_name")}
    ) AS clinic
    FROM ({steps.hours_per_office("FROM remaining")})
),
partners AS ({steps.pairs(steps.MONTH_TO_DATE_ENTRIES_SQL)}),
everything AS (
    SELECT billing_entry_id, provider_contact_id, client_id, weight, first_name, last_name,
        ifnull(entry_role, 'other') AS entry_role, client_office_location_name AS office,
        ifnull(service_end_time >= '2024-03-01' AND service_end_time < '2024-03-31', false)
            AS inside
    FROM billing_entries
    LEFT JOIN ({steps.CODE_ROLES_SQL}) USING (service_code_id)
    LEFT JOIN therapy_clients ON client_id = client_contact_id
    LEFT JOIN ({steps.STAFF_SQL}) ON contact_id = provider_contact_id
),
links AS (
    SELECT billing_entry_id, shown.* FROM everything
    JOIN shown ON direct_provider_id = provider_contact_id
    WHERE inside AND (
        entry_role = 'meeting' OR entry_role = 'direct' AND office = client_office_location_name
    )
    UNION
    SELECT billing_entry_id, shown.* FROM everything
    JOIN partners ON supervision_entry_id = billing_entry_id
    JOIN shown ON shown.direct_provider_id = partners.direct_provider_id
        AND office = client_office_location_name
)
SELECT billing_entry_id, entry_role, CASE
    WHEN direct_provider_id IS NOT NULL THEN 'reported'
    WHEN NOT inside THEN 'outside_window'
    WHEN entry_role = 'other' THEN 'other_code'
    WHEN entry_role <> 'meeting' AND client_id IS NULL THEN 'unknown_client'
    WHEN entry_role <> 'meeting' AND office IS NULL THEN 'no_office'
    WHEN entry_role = 'supervision' THEN if(
        billing_entry_id IN (SELECT supervision_entry_id FROM partners),
        'no_report_row',
        'no_overlap'
    )
    WHEN provider_contact_id IS NULL THEN 'no_provider'
    WHEN weight = 0 THEN 'analyst'
    WHEN EXISTS (
        FROM merged WHERE supervisor_first_name = first_name AND supervisor_last_name = last_name
    ) THEN 'supervisor_name'
    ELSE 'no_report_row'
END AS fate, direct_provider_id, client_office_location_name, clinic
FROM everything LEFT JOIN links USING (billing_entry_id)
"""

_PULL_VIOLATION_CONDITIONS = {
    "unknown_type": f"ifnull(row_type, '') NOT IN {_ROW_TYPES}",
    "missing_client": "client_contact_id IS NULL",
    "missing_office": "client_office_location_name IS NULL",
    "missing_hours": "direct_hours + supervision_hours IS NULL",
    "several_names": """EXISTS (
        FROM detail_pulls o
        WHERE o.run_date = d.run_date AND o.direct_provider_id = d.direct_provider_id
            AND (o.direct_first_name <> d.direct_first_name)::INT
                + (o.direct_last_name <> d.direct_last_name)::INT > 0
    )""",
    "missing_provider": f"""
        row_type IN ({steps.DIRECT_ONLY}, {steps.OVERLAPPED}) AND direct_provider_id IS NULL
    """,
    "missing_location": f"""
        row_type IN ({steps.DIRECT_ONLY}, {steps.OVERLAPPED})
        AND direct_service_location_name IS NULL
    """,
    "wrong_hours": f"""direct_hours + supervision_hours IS NOT NULL AND CASE row_type
        WHEN {steps.DIRECT_ONLY} THEN direct_hours <= 0 OR supervision_hours <> 0
        WHEN {steps.OVERLAPPED} THEN direct_hours <= 0 OR supervision_hours <> direct_hours
        WHEN {steps.SUPERVISION_ONLY} THEN direct_hours <> 0 OR supervision_hours <= 0
    END""",
}

BROKEN_PULL_RULES_SQL = " UNION ALL ".join(
    f"SELECT *, '{rule}' AS broken_rule FROM detail_pulls d WHERE {condition}"
    for rule, condition in _PULL_VIOLATION_CONDITIONS.items()
)
