"""Reference implementation of the report steps in DuckDB SQL, used as a test oracle.

The queries favour readability over scalability and hard-code the default rules, so that a single
bug cannot affect both implementations. The functions build a step's SQL around any input query.
"""

DIRECT_ONLY = "'Direct (no supervision overlap)'"
OVERLAPPED = "'Direct overlapped with supervision'"
SUPERVISION_ONLY = "'Supervision without direct overlap'"

CODE_ROLES_SQL = """
SELECT *, CASE
    WHEN rtrim(service_code, ' ') = '97153' THEN 'direct'
    WHEN lower(rtrim(service_code, ' ')) IN ('97155', 'non-billable: pm admin', 'pds | bcba')
        THEN 'supervision'
    WHEN regexp_matches(
        service_code, 'BACB.*Supervision.*Meeting.*client|VA.*Medicaid.*Supervision.*client', 'is'
    ) THEN 'meeting'
END AS entry_role
FROM service_codes
"""


def minutes_to_hours(minutes: str, sql_type: str = "DECIMAL(10,2)") -> str:
    """Convert minutes to hours, rounding half away from zero using integer arithmetic."""
    hundredths = f"sign({minutes}) * (CAST(abs({minutes}) * 100 + 30 AS BIGINT) // 60)"
    return f"CAST({hundredths} * 0.01 AS {sql_type})"


def month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def label_entries(entries: str = "FROM billing_entries") -> str:
    """Add each entry's role and duration."""
    return f"""
    SELECT e.*, r.entry_role,
        date_diff('minute', service_start_time, service_end_time) AS entry_minutes
    FROM ({entries}) e JOIN ({CODE_ROLES_SQL}) r USING (service_code_id)
    """


def filter_by_period(
    start: str, end: str, run_date: str = "2024-03-31", entries: str = label_entries()
) -> str:
    """Filter labelled entries to one run's period. ``start`` and ``end`` are SQL expressions."""
    return f"""
    SELECT DATE '{run_date}' AS run_date, * FROM ({entries})
    WHERE service_end_time >= {start} AND service_end_time < {end}
    """


def base_entries(entries: str) -> str:
    """Select the direct and supervision entries of known clients."""
    return f"""
    SELECT run_date, billing_entry_id, entry_role, client_contact_id, client_full_name,
        client_office_location_name, provider_contact_id, service_start_time, service_end_time,
        ifnull(service_location_name, '(Unknown)') AS service_location_name, entry_minutes
    FROM ({entries}) JOIN therapy_clients ON client_id = client_contact_id
    WHERE entry_role IN ('direct', 'supervision')
    """


def pairs(entries: str) -> str:
    """Find overlapping entries with a brute-force self-join per client."""
    return f"""
    WITH picked AS ({base_entries(entries)})
    SELECT a.billing_entry_id AS direct_entry_id, b.billing_entry_id AS supervision_entry_id,
        client_contact_id,
        a.provider_contact_id AS direct_provider_id,
        b.provider_contact_id AS supervisor_provider_id,
        greatest(a.service_start_time, b.service_start_time) AS overlap_start,
        least(a.service_end_time, b.service_end_time) AS overlap_end,
        date_diff('minute', overlap_start, overlap_end) AS overlap_minutes,
        run_date,
        a.service_location_name AS direct_service_location_name,
        b.service_location_name AS supervisor_service_location_name,
        a.service_end_time AS direct_end, b.service_end_time AS supervision_end
    FROM picked a JOIN picked b USING (run_date, client_contact_id)
    WHERE a.entry_role = 'direct' AND b.entry_role = 'supervision'
        AND a.entry_minutes > 0 AND b.entry_minutes > 0 AND overlap_minutes > 0
    """


def pair_hours(entries: str) -> str:
    """Sum overlap hours per client, provider, supervisor and location pair."""
    return f"""
    SELECT run_date, client_contact_id, direct_provider_id, supervisor_provider_id,
        direct_service_location_name, supervisor_service_location_name,
        count(*) AS pair_count, {minutes_to_hours("sum(overlap_minutes)")} AS overlap_hours
    FROM ({pairs(entries)}) GROUP BY ALL
    """


STAFF_SQL = """
SELECT contact_id, first_name, last_name,
    count(employee_last_name) AS employee_rows,
    count(*) FILTER (
        lower(rtrim(employment_position, ' ')) IN ('bcba', 'board certified behavior analyst')
    ) AS analyst_rows,
    if(employee_rows = 0, 1, employee_rows - analyst_rows) AS weight
FROM contacts LEFT JOIN employees
    ON lower(rtrim(first_name, ' ')) = lower(rtrim(employee_first_name, ' '))
    AND lower(rtrim(last_name, ' ')) = lower(rtrim(employee_last_name, ' '))
GROUP BY contact_id, first_name, last_name
"""


def direct_minutes(entries: str) -> str:
    """Sum the weighted minutes of deduplicated direct sessions."""
    return f"""
    SELECT run_date, client_contact_id, provider_contact_id AS direct_provider_id,
        service_location_name AS direct_service_location_name,
        CAST(sum(entry_minutes * ifnull(weight, 1)) AS BIGINT) AS total_minutes
    FROM (SELECT DISTINCT * EXCLUDE (billing_entry_id) FROM ({base_entries(entries)}))
    LEFT JOIN ({STAFF_SQL}) ON contact_id = provider_contact_id
    WHERE entry_role = 'direct' AND weight IS DISTINCT FROM 0
    GROUP BY ALL
    """


def supervision_minutes(entries: str) -> str:
    """Sum the minutes of all supervision entries, including duplicates."""
    return f"""
    SELECT run_date, client_contact_id, provider_contact_id AS supervisor_provider_id,
        service_location_name AS supervisor_service_location_name,
        CAST(sum(entry_minutes) AS BIGINT) AS total_minutes
    FROM ({base_entries(entries)}) WHERE entry_role = 'supervision' GROUP BY ALL
    """


def subtract_overlap(totals: str, overlap: str, side: str) -> str:
    """Subtract overlap from the totals for ``side``, either ``direct`` or ``supervisor``."""
    join_keys = (
        "run_date",
        "client_contact_id",
        f"{side}_provider_id",
        f"{side}_service_location_name",
    )
    return f"""
    SELECT *, {minutes_to_hours("total_minutes - 60 * overlap_hours")} AS residual_hours
    FROM (
        SELECT *, (
            SELECT CAST(ifnull(sum(o.overlap_hours), 0) AS DECIMAL(10,2)) FROM ({overlap}) o
            WHERE {" AND ".join(f"o.{name} = t.{name}" for name in join_keys)}
        ) AS overlap_hours
        FROM ({totals}) t
    )
    """


def detail(entries: str) -> str:
    """Build the hours detail from labelled entries."""
    return f"""
    WITH shared AS ({pair_hours(entries)}),
    amounts AS (
        SELECT *, residual_hours AS own, 0 AS watched, {DIRECT_ONLY} AS row_type
        FROM ({subtract_overlap(direct_minutes(entries), "FROM shared", "direct")})
        UNION ALL BY NAME
        SELECT *, overlap_hours AS own, overlap_hours AS watched, {OVERLAPPED} AS row_type
        FROM shared
        UNION ALL BY NAME
        SELECT *, 0 AS own, residual_hours AS watched, {SUPERVISION_ONLY} AS row_type
        FROM ({subtract_overlap(supervision_minutes(entries), "FROM shared", "supervisor")})
    ),
    spelled AS (
        SELECT run_date, client_contact_id, client_full_name, client_office_location_name,
            direct_provider_id, worker.first_name AS direct_first_name,
            worker.last_name AS direct_last_name, direct_service_location_name,
            own::DECIMAL(10,2) AS direct_hours, watched::DECIMAL(10,2) AS supervision_hours,
            boss.first_name AS supervisor_first_name, boss.last_name AS supervisor_last_name,
            supervisor_service_location_name, row_type
        FROM amounts
        JOIN therapy_clients ON client_id = client_contact_id
        LEFT JOIN ({STAFF_SQL}) worker ON worker.contact_id = direct_provider_id
        LEFT JOIN contacts boss ON boss.contact_id = supervisor_provider_id
        WHERE greatest(own, watched) > 0 AND worker.weight IS DISTINCT FROM 0
    )
    SELECT DISTINCT * FROM spelled WHERE row_type <> {SUPERVISION_ONLY}
    UNION ALL FROM spelled WHERE row_type = {SUPERVISION_ONLY}
    """


def meetings(entries: str) -> str:
    """Sum meeting hours per provider."""
    return f"""
    SELECT run_date, provider_contact_id, true AS bacb_supervision_codes_binary,
        {minutes_to_hours("sum(entry_minutes)")} AS bacb_supervision_hours
    FROM ({entries}) WHERE entry_role = 'meeting' AND provider_contact_id IS NOT NULL
    GROUP BY run_date, provider_contact_id
    """


def deduplicate_detail(detail_rows: str) -> str:
    """Deduplicate detail rows."""
    label_cols = (
        "client_full_name",
        "direct_last_name",
        "direct_first_name",
        "supervisor_last_name",
        "supervisor_first_name",
        "supervisor_service_location_name",
    )
    order_by = ", ".join(f"d.{name} NULLS FIRST" for name in label_cols)
    first_non_null_exprs = ", ".join(
        f"first(d.{name} ORDER BY {order_by}) FILTER (d.{name} IS NOT NULL) AS {name}"
        for name in label_cols
    )
    return f"""
    WITH given AS ({detail_rows})
    SELECT DISTINCT * FROM given WHERE direct_provider_id IS NULL
    UNION ALL BY NAME
    SELECT run_date, client_contact_id, direct_provider_id, client_office_location_name,
        direct_hours, supervision_hours, row_type, direct_service_location_name, {first_non_null_exprs}
    FROM given d WHERE direct_provider_id IS NOT NULL GROUP BY ALL
    """


def exclude_supervisors(detail_rows: str) -> str:
    """Exclude detail rows whose provider name matches a supervisor name in the same run."""
    return f"""
    WITH everyone AS ({detail_rows})
    FROM everyone d WHERE NOT EXISTS (
        FROM everyone s WHERE s.run_date = d.run_date
            AND s.supervisor_first_name = d.direct_first_name
            AND s.supervisor_last_name = d.direct_last_name
    )
    """


def collapse_overlap_rows(detail_rows: str) -> str:
    """Aggregate overlap rows by provider, client and location."""
    return f"""
    SELECT run_date, direct_provider_id, client_office_location_name, client_contact_id,
        direct_service_location_name,
        ifnull(max(direct_hours), 0)::DECIMAL(10,2) AS direct_hours,
        ifnull(sum(supervision_hours), 0)::DECIMAL(10,2) AS supervision_hours
    FROM ({detail_rows})
    WHERE row_type = {OVERLAPPED} AND direct_provider_id IS NOT NULL
        AND client_office_location_name IS NOT NULL AND client_contact_id IS NOT NULL
        AND direct_service_location_name IS NOT NULL
    GROUP BY ALL
    """


def hours_per_office(detail_rows: str) -> str:
    """Sum hours per provider and raw office name."""
    return f"""
    SELECT run_date, direct_provider_id, client_office_location_name,
        ifnull(sum(p.direct_hours), 0)::DECIMAL(10,2) AS direct_hours,
        ifnull(sum(p.supervision_hours), 0)::DECIMAL(10,2) AS supervision_hours,
        first(
            direct_service_location_name ORDER BY turn, client_contact_id,
                if(turn = 2, p.direct_hours, 0), if(turn = 2, p.supervision_hours, 0),
                direct_service_location_name
        ) FILTER (direct_service_location_name IS NOT NULL) AS first_location
    FROM (
        SELECT 1 AS turn, * FROM ({collapse_overlap_rows(detail_rows)})
        UNION ALL BY NAME SELECT 2 AS turn, * FROM ({detail_rows}) WHERE row_type = {DIRECT_ONLY}
    ) p
    WHERE direct_provider_id IS NOT NULL AND client_office_location_name IS NOT NULL
    GROUP BY ALL
    """


def clean_clinic_name(raw_name: str) -> str:
    """Normalize a raw location name to a clinic name."""
    whitespace = r"[\pZ\t-\r\x{85}]+"
    expr = f"regexp_replace({raw_name}, '^ORGANIZATION[:_]', '', 'i')"
    expr = f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"
    for fragment in (" 4100 Quarr", " 77 Ma", " Clinic", " Clin"):
        expr = f"replace({expr}, '{fragment}', '')"
    return f"regexp_replace({expr}, '{whitespace}$', '')"


IS_RELABELLED = f"""
{clean_clinic_name("client_office_location_name")} ILIKE '%diagnostics%'
AND {clean_clinic_name("first_location")} NOT IN ('', 'nan')
"""


def summary(detail_rows: str) -> str:
    """Build the provider summary from detail rows."""
    return f"""
    WITH kept AS ({exclude_supervisors(deduplicate_detail(detail_rows))}),
    last_names AS (
        SELECT run_date, direct_provider_id,
            direct_first_name || ' ' || direct_last_name AS direct_provider_name
        FROM kept WHERE direct_provider_name IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY run_date, direct_provider_id) = row_number() OVER (
            PARTITION BY run_date, direct_provider_id
            ORDER BY client_contact_id, client_office_location_name, direct_hours,
                supervision_hours, row_type, direct_service_location_name
        )
    )
    SELECT run_date,
        if({IS_RELABELLED}, {clean_clinic_name("first_location")}, {clean_clinic_name("client_office_location_name")})
            AS clinic,
        direct_provider_id, direct_provider_name, direct_hours, supervision_hours
    FROM ({hours_per_office("FROM kept")}) LEFT JOIN last_names USING (run_date, direct_provider_id)
    """


def report(summary_rows: str, meeting_rows: str) -> str:
    """Build the report from summary and meeting rows."""
    return f"""
    SELECT *,
        round_even(
            (100 * (total_supervision_hours::DOUBLE / nullif(direct_hours, 0)::DOUBLE)) * 100, 0
        ) / 100 AS total_supervision_percent
    FROM (
        SELECT s.*,
            if(m.bacb_supervision_codes_binary, 'Yes', 'No') AS bacb_supervision_codes_occurred,
            ifnull(m.bacb_supervision_hours, 0)::DECIMAL(10,2) AS bacb_supervision_hours,
            (ifnull(s.supervision_hours, 0) + ifnull(m.bacb_supervision_hours, 0))::DECIMAL(10,2)
                AS total_supervision_hours
        FROM ({summary_rows}) s LEFT JOIN ({meeting_rows}) m
            ON m.run_date = s.run_date AND m.provider_contact_id = s.direct_provider_id
    )
    """


def report_from_entries(entries: str) -> str:
    """Build the report end to end from labelled entries."""
    return report(summary(detail(entries)), meetings(entries))


def drop_run_date(query: str) -> str:
    """Drop the ``run_date`` column from a query's result."""
    return f"SELECT * EXCLUDE (run_date) FROM ({query})"


QUARTER_ENTRIES_SQL = filter_by_period("'2024-01-01'", "'2024-04-01'")
MONTH_TO_DATE_ENTRIES_SQL = filter_by_period("'2024-03-01'", "'2024-03-31'")
SAVED_REPORTS_SQL = report("FROM summary_archive", "FROM meeting_pulls")

BASE_ENTRIES_SQL = drop_run_date(base_entries(QUARTER_ENTRIES_SQL))

OVERLAP_PAIRS_SQL = f"""
SELECT direct_entry_id, supervision_entry_id, client_contact_id, direct_provider_id,
    supervisor_provider_id, overlap_start, overlap_end, overlap_minutes
FROM ({pairs(QUARTER_ENTRIES_SQL)})
"""

OVERLAP_BY_PAIR_SQL = drop_run_date(pair_hours(QUARTER_ENTRIES_SQL))

PROVIDER_ELIGIBILITY_SQL = f"""
SELECT DISTINCT provider_contact_id, first_name, last_name,
    ifnull(employee_rows, 0) AS employee_rows, ifnull(analyst_rows, 0) AS analyst_rows,
    ifnull(weight, 1) AS weight
FROM billing_entries LEFT JOIN ({STAFF_SQL}) ON contact_id = provider_contact_id
WHERE provider_contact_id IS NOT NULL
"""

DIRECT_TOTALS_SQL = drop_run_date(direct_minutes(QUARTER_ENTRIES_SQL))

SUPERVISION_TOTALS_SQL = drop_run_date(supervision_minutes(QUARTER_ENTRIES_SQL))

DIRECT_RESIDUAL_SQL = drop_run_date(
    subtract_overlap(
        direct_minutes(QUARTER_ENTRIES_SQL), pair_hours(QUARTER_ENTRIES_SQL), "direct"
    )
)

SUPERVISION_RESIDUAL_SQL = drop_run_date(
    subtract_overlap(
        supervision_minutes(QUARTER_ENTRIES_SQL),
        pair_hours(QUARTER_ENTRIES_SQL),
        "supervisor",
    )
    + "WHERE total_minutes > 60 * overlap_hours"
)

DEDUP_DETAIL_SQL = deduplicate_detail("FROM detail_pulls")

SUPERVISOR_NAMES_SQL = f"""
SELECT DISTINCT run_date, supervisor_first_name, supervisor_last_name FROM ({DEDUP_DETAIL_SQL})
WHERE supervisor_first_name || supervisor_last_name IS NOT NULL
"""

DROP_SUPERVISORS_SQL = exclude_supervisors("FROM detail_pulls")

COLLAPSE_SUPERVISORS_SQL = collapse_overlap_rows("FROM detail_pulls")

PROVIDER_OFFICE_HOURS_SQL = hours_per_office("FROM detail_pulls")

CLEAN_CLINIC_NAMES_SQL = f"""
SELECT raw_name, {clean_clinic_name("raw_name")} AS clean_name,
    nullif(nullif(clean_name, ''), 'nan') AS location_name,
    clean_name ILIKE '%diagnostics%' AS is_diagnostics,
    ifnull(clients, 0) AS client_count, ifnull(entries, 0) AS entry_count
FROM (
    SELECT client_office_location_name AS raw_name, count(*) AS clients
    FROM therapy_clients GROUP BY ALL
) FULL JOIN (
    SELECT service_location_name AS raw_name, count(*) AS entries FROM billing_entries GROUP BY ALL
) USING (raw_name)
WHERE raw_name IS NOT NULL
"""

CLINIC_COUNTS_SQL = f"""
SELECT run_date, clinic, count(*) AS row_count FROM ({SAVED_REPORTS_SQL})
WHERE clinic IS NOT NULL GROUP BY ALL
"""

UNREPORTED_MEETINGS_SQL = """
SELECT *, run_date IN (SELECT run_date FROM summary_archive) AS run_has_summary
FROM meeting_pulls m WHERE NOT EXISTS (
    FROM summary_archive s
    WHERE s.run_date = m.run_date AND direct_provider_id = provider_contact_id
)
"""

LOOKUP_CONFLICTS_SQL = """
SELECT *, count(*) OVER (PARTITION BY location_id) AS names_for_id,
    count(*) OVER (PARTITION BY location_name) AS ids_for_name,
    CASE WHEN least(names_for_id, ids_for_name) > 1 THEN 'both'
        WHEN names_for_id > 1 THEN 'several_names' ELSE 'several_ids' END AS conflict_kind
FROM (SELECT DISTINCT * FROM location_mapping WHERE location_id IS NOT NULL AND location_name <> '')
QUALIFY names_for_id + ids_for_name > 2
"""
