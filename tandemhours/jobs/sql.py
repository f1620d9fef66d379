"""DuckDB SQL reference implementations of the batch job outputs, used as expected results in tests."""

from tandemhours import schemas
from tandemhours.plans import sql as steps
from tandemhours.quality.sql import transform_metrics
from tandemhours.revisions.sql import build_entries_as_of_sql

PERCENT_BAND_SQL = """
CASE WHEN total_supervision_percent >= 10 THEN 'green'
    WHEN total_supervision_percent > 5 THEN 'yellow'
    WHEN total_supervision_percent IS NOT NULL THEN 'red' END AS percent_band,
if(bacb_supervision_codes_occurred = 'Yes', 'green', 'red') AS meeting_band
"""

DAILY_REPORT_SQL = f"""
SELECT *, {PERCENT_BAND_SQL} FROM ({steps.report_from_entries(steps.MONTH_TO_DATE_ENTRIES_SQL)})
"""

QUARTER_REPORT_SQL = steps.report_from_entries(steps.QUARTER_ENTRIES_SQL)

SOURCE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """
    for table in schemas.REPORT_SOURCE_TABLES
    for column in schemas.TABLE_SCHEMAS[table].names
)

HOURS_DETAIL_SQL = steps.drop_run_date(steps.detail(steps.QUARTER_ENTRIES_SQL))

MEETING_HOURS_SQL = steps.drop_run_date(steps.meetings(steps.QUARTER_ENTRIES_SQL))

_RESUME_DATE_SQL = r"""(
    SELECT ifnull(max(nullif(regexp_extract(file_name, '\d{4}-\d\d-\d\d'), '')), '2024-03-24')::DATE
    FROM pull_lines WHERE file_name LIKE '%.csv'
)"""

RESUMED_DETAIL_SQL = f"""
SELECT {_RESUME_DATE_SQL} AS window_start, DATE '2024-04-01' AS window_end, * EXCLUDE (run_date)
FROM ({steps.detail(steps.filter_by_period(_RESUME_DATE_SQL, "'2024-04-01'"))})
"""

PULL_CALENDAR_SQL = r"""
SELECT pull_date, count(*) AS file_count,
    pull_date - lag(pull_date) OVER (ORDER BY pull_date) AS days_since_previous,
    ifnull(pull_date = max(pull_date) OVER (), false) AS is_newest
FROM (
    SELECT DISTINCT file_name,
        try_cast(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE) AS pull_date
    FROM pull_lines WHERE file_name LIKE '%.csv'
)
GROUP BY pull_date
"""

SAVED_PULL_SUMMARIES_SQL = steps.summary("FROM detail_pulls")

_ENTRIES_BY_MONTH_SQL = f"""
SELECT {steps.month("service_end_time")} AS run_date, * FROM ({steps.label_entries()})
WHERE service_end_time IS NOT NULL
"""

MONTHLY_REPORTS_SQL = f"""
SELECT run_date AS month_start, * EXCLUDE (run_date) FROM ({steps.report_from_entries(_ENTRIES_BY_MONTH_SQL)})
"""

CLEAN_LOCATION_MAPPING_SQL = """
SELECT DISTINCT * FROM location_mapping WHERE location_id IS NOT NULL AND location_name <> ''
"""

_PULL_FILES_SQL = rf"""
SELECT *,
    try_cast(regexp_extract(file_name, '^detail_(\d{{4}}-\d\d-\d\d).*\.csv$', 1) AS DATE)
        AS run_date,
    CASE line_text WHEN '{",".join(schemas.DETAIL.names)}' THEN 13
        WHEN '{",".join(schemas.DETAIL.names[:-1])}' THEN 12 END AS width,
    CASE WHEN run_date IS NULL THEN 'file_name' WHEN width IS NULL THEN 'header' END AS reason
FROM pull_lines WHERE line_no = 1
"""

_PULL_RECORDS_SQL = rf"""
SELECT *, CASE
    WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
    WHEN len(f) <> width THEN 'field_count'
    WHEN list_bool_or([
        NOT regexp_full_match(x, '\d+(\.0)?') OR try_cast(x AS BIGINT) IS NULL
        FOR x IN [f[1], f[4]] IF x IS NOT NULL
    ]) OR list_bool_or([
        NOT regexp_full_match(x, '-?\d+(\.\d\d?)?') OR try_cast(x AS DECIMAL(10,2)) IS NULL
        FOR x IN [f[8], f[9]] IF x IS NOT NULL
    ]) THEN 'number'
END AS reason
FROM (
    SELECT l.*, run_date, width, [
        nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
        FOR x IN regexp_extract_all(l.line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM pull_lines l JOIN ({_PULL_FILES_SQL}) h USING (file_name)
    WHERE h.reason IS NULL AND l.line_no > 1 AND l.line_text <> ''
)
"""

_PULL_FIELDS_SQL = ", ".join(
    f"try_cast(f[{position}] AS {field.dataType.simpleString()}) AS {field.name}"
    for position, field in enumerate(schemas.DETAIL, start=1)
)

ACCEPTED_PULL_LINES_SQL = f"""
SELECT file_name, line_no, run_date, {_PULL_FIELDS_SQL} FROM ({_PULL_RECORDS_SQL}) WHERE reason IS NULL
"""

REJECTED_PULL_LINES_SQL = f"""
SELECT file_name, line_no, line_text, run_date, reason
FROM (FROM ({_PULL_FILES_SQL}) UNION ALL BY NAME FROM ({_PULL_RECORDS_SQL})) WHERE reason IS NOT NULL
"""

_REPLAYED_DETAIL_SQL = f"""
SELECT * EXCLUDE (file_name, line_no) REPLACE (
    if(
        run_date IN (SELECT run_date FROM ({_PULL_FILES_SQL}) WHERE width = 13),
        row_type,
        {steps.DIRECT_ONLY}
    ) AS row_type
)
FROM ({ACCEPTED_PULL_LINES_SQL})
"""

REPLAYED_REPORTS_SQL = steps.report(
    f"SELECT * REPLACE (nullif(clinic, '') AS clinic) FROM ({steps.summary(_REPLAYED_DETAIL_SQL)})",
    "FROM meeting_pulls",
)

NEWEST_REPORT_SQL = f"""
SELECT *, {PERCENT_BAND_SQL} FROM ({steps.SAVED_REPORTS_SQL})
WHERE run_date = (SELECT max(run_date) FROM summary_archive)
"""

SHEET_ORDER_SQL = """
ORDER BY total_supervision_percent, direct_provider_id, direct_hours, supervision_hours,
    direct_provider_name
"""

CLINIC_SHEETS_SQL = rf"""
SELECT regexp_replace(left(clinic, 31), '[/\\?*\[\]:]', '_', 'g') AS sheet_label,
    row_number() OVER (PARTITION BY clinic {SHEET_ORDER_SQL}) AS row_position, *
FROM ({NEWEST_REPORT_SQL}) WHERE clinic IS NOT NULL
"""

SHELVED_PULLS_SQL = r"""
SELECT file_name, file_date,
    if(file_date < DATE '2024-03-31' - 90 AND file_date < max(file_date) OVER (), 'archived', 'raw')
        AS shelf,
    count(*) AS line_count, sum(length(line_text))::BIGINT AS char_count
FROM (
    SELECT *, try_cast(
        if(file_name LIKE '%.csv', regexp_extract(file_name, '\d{4}-\d\d-\d\d'), NULL) AS DATE
    ) AS file_date
    FROM pull_lines
)
GROUP BY file_name, file_date
"""

RUN_FINDINGS_SQL = f"""
WITH own_detail AS ({steps.detail(steps.MONTH_TO_DATE_ENTRIES_SQL)})
FROM (
    UNPIVOT ({transform_metrics("own_detail", "SELECT DATE '2024-03-31' AS run_date")})
    ON COLUMNS(* EXCLUDE (run_date)) INTO NAME finding VALUE finding_count
)
UNION ALL BY NAME
SELECT * EXCLUDE (supervision_hours), 'high_hours' AS finding, 1 AS finding_count
FROM ({steps.summary("FROM own_detail")}) WHERE direct_hours > 200
"""


def _provider_metrics_sql(entries_sql: str) -> str:
    return f"""
    SELECT run_date, clinic, direct_provider_id, max(direct_provider_name) AS name,
        sum(direct_hours)::DECIMAL(18,2) AS direct,
        sum(total_supervision_hours)::DECIMAL(18,2) AS supervised,
        first(percent_band ORDER BY total_supervision_percent NULLS LAST) AS band, true AS is_listed
    FROM (SELECT *, {PERCENT_BAND_SQL} FROM ({steps.report_from_entries(entries_sql)}))
    WHERE clinic IS NOT NULL GROUP BY run_date, clinic, direct_provider_id
    """


_CORRECTED_ENTRIES_SQL = steps.filter_by_period(
    "'2024-03-01'",
    "'2024-03-31'",
    "2024-03-31",
    steps.label_entries(build_entries_as_of_sql("infinity")),
)

REPORT_CORRECTIONS_SQL = f"""
SELECT run_date, clinic, direct_provider_id,
    if(later.is_listed, later.name, earlier.name) AS direct_provider_name,
    CASE WHEN earlier.is_listed IS NULL THEN 'added'
        WHEN later.is_listed IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    earlier.direct AS earlier_direct_hours, later.direct AS direct_hours,
    earlier.supervised AS earlier_total_supervision_hours,
    later.supervised AS total_supervision_hours,
    earlier.band AS earlier_percent_band, later.band AS percent_band
FROM ({_provider_metrics_sql(steps.MONTH_TO_DATE_ENTRIES_SQL)}) earlier
FULL JOIN ({_provider_metrics_sql(_CORRECTED_ENTRIES_SQL)}) later
    USING (run_date, clinic, direct_provider_id)
WHERE (earlier.is_listed, earlier.direct, earlier.supervised, earlier.band)
    IS DISTINCT FROM (later.is_listed, later.direct, later.supervised, later.band)
"""
