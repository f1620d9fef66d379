"""Explicit schemas for the source tables and pipeline stage outputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
HOURS = DecimalType(10, 2)
TOTAL_HOURS = DecimalType(18, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_run_date_field(schema: StructType) -> StructType:
    """Return a stage's schema with a leading ``run_date`` field that identifies each run."""
    return StructType([StructField("run_date", DateType()), *schema.fields])


_ENTRY_CONTENT_TYPES = dict(
    client_contact_id=ID,
    provider_contact_id=ID,
    service_code_id=ID,
    service_start_time=TIME,
    service_end_time=TIME,
    service_location_name=TEXT,
)

# Entry columns that a revision overwrites.
ENTRY_CONTENT_COLUMNS = tuple(_ENTRY_CONTENT_TYPES)

# Stored copies of the billing entries are partitioned by the month in which the service ended.
END_MONTH_COLUMN = "end_month"

BILLING_ENTRIES = _schema(billing_entry_id=ID, **_ENTRY_CONTENT_TYPES, entered_at=TIME)
BILLING_REVISIONS = _schema(
    revision_id=ID,
    billing_entry_id=ID,
    revised_at=TIME,
    change_kind=TEXT,
    **_ENTRY_CONTENT_TYPES
)
SERVICE_CODES = _schema(service_code_id=ID, service_code=TEXT)
THERAPY_CLIENTS = _schema(
    client_id=ID, client_full_name=TEXT, client_office_location_name=TEXT
)
CONTACTS = _schema(contact_id=ID, first_name=TEXT, last_name=TEXT)
EMPLOYEES = _schema(
    employee_first_name=TEXT, employee_last_name=TEXT, employment_position=TEXT
)
LOCATION_MAPPING = _schema(location_id=ID, location_name=TEXT)
PULL_LINES = _schema(file_name=TEXT, line_no=ID, line_text=TEXT)

DETAIL = _schema(
    client_contact_id=ID,
    client_full_name=TEXT,
    client_office_location_name=TEXT,
    direct_provider_id=ID,
    direct_first_name=TEXT,
    direct_last_name=TEXT,
    direct_service_location_name=TEXT,
    direct_hours=HOURS,
    supervision_hours=HOURS,
    supervisor_first_name=TEXT,
    supervisor_last_name=TEXT,
    supervisor_service_location_name=TEXT,
    row_type=TEXT,
)
MEETINGS = _schema(
    provider_contact_id=ID,
    bacb_supervision_codes_binary=BooleanType(),
    bacb_supervision_hours=HOURS,
)
SUMMARY = _schema(
    clinic=TEXT,
    direct_provider_id=ID,
    direct_provider_name=TEXT,
    direct_hours=HOURS,
    supervision_hours=HOURS,
)

HIGH_HOURS = _schema(
    clinic=TEXT,
    direct_provider_id=ID,
    direct_provider_name=TEXT,
    direct_hours=HOURS,
    excess_hours=HOURS,
)

TABLE_SCHEMAS = {
    "billing_entries": BILLING_ENTRIES,
    "service_codes": SERVICE_CODES,
    "therapy_clients": THERAPY_CLIENTS,
    "contacts": CONTACTS,
    "employees": EMPLOYEES,
    "billing_revisions": BILLING_REVISIONS,
    "location_mapping": LOCATION_MAPPING,
    "pull_lines": PULL_LINES,
    "detail_pulls": with_run_date_field(DETAIL),
    "meeting_pulls": with_run_date_field(MEETINGS),
    "summary_archive": with_run_date_field(SUMMARY),
}

# Sources may omit these. The report does not need them; a job that does fails with the column name.
OPTIONAL_COLUMNS = ("entered_at",)

# Source tables required to build a report.
REPORT_SOURCE_TABLES = (
    "billing_entries",
    "service_codes",
    "therapy_clients",
    "contacts",
    "employees",
)
