"""Tests for table and file sources. All credentials and malformed files are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tandemhours import schemas
from tandemhours.errors import MissingInputError, SchemaError
from tandemhours.periods import Period
from tandemhours.plans.entries import filter_by_period
from tandemhours.session import settings
from tandemhours.sources.csv_files import read_csv
from tandemhours.sources.listing import list_files
from tandemhours.sources.pull_files import get_latest_pull_date, parse_pulls, read_lines
from tandemhours.sources.tables import Database, load_parquet_tables
from tests.builders import direct, make_df, numbered
from tests.compare import rows

HEADER = ",".join(schemas.DETAIL.names)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"service_code_id": [1]}, "no column service_code"),
        ({"service_code_id": ["1"], "service_code": ["x"]}, "is string, not bigint"),
        ({"service_code_id": [1], "service_code": [97153]}, "is bigint, not string"),
    ],
)
def test_schema_mismatch_raises_error(spark, tmp_path, columns, complaint):
    pq.write_table(pa.table(columns), tmp_path / "service_codes.parquet")
    with pytest.raises(SchemaError, match=complaint):
        load_parquet_tables(spark, tmp_path)["service_codes"]


def test_missing_table_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="contacts"):
        load_parquet_tables(spark, tmp_path)["contacts"]


def test_partitioned_jdbc_read_returns_all_rows(spark, tmp_path, monkeypatch):
    # Derby ships with Spark, runs embedded in the driver JVM and opens no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:billing;create=true"
    credentials = {"user": "reporter", "password": "made-up-secret"}
    for name, value in {"url": url, **credentials}.items():
        monkeypatch.setenv(f"TANDEMHOURS_JDBC_{name.upper()}", value)
    records = [direct(n, "09:00:00.000001", "10:00", location=" a ") for n in range(9)]
    records += [
        direct(None, None, "00:00", location=""),
        direct(1, "23:00", "2024-01-11 00:00"),
    ]
    entries = make_df(spark, numbered(records), schemas.BILLING_ENTRIES)
    camel_case_df = entries.toDF(
        *(name.title().replace("_", "") for name in entries.columns)
    )
    camel_case_df.coalesce(1).write.jdbc(url, "entries", properties=credentials)

    entries_source = Database.from_environment(
        relations={"billing_entries": "entries"}, connections=3
    )
    loaded_df = entries_source.tables(spark)["billing_entries"]
    assert loaded_df.dtypes == entries.dtypes
    assert rows(loaded_df) == rows(entries)
    assert loaded_df.selectExpr("spark_partition_id()").distinct().count() == 3
    single_day_df = filter_by_period(
        loaded_df, Period(date(2024, 1, 10), date(2024, 1, 11))
    )
    assert rows(single_day_df, "billing_entry_id") == [(n,) for n in range(1, 11)]

    names = [None, "", "Ann", "ann", "I", "Joy", "R", "Zoe", "Én"]
    staff = make_df(
        spark, [(name, "Oak", "RBT") for name in names[1:]], schemas.EMPLOYEES
    )
    write_options = {"createTableColumnTypes": "employee_first_name VARCHAR(9)"}
    staff.coalesce(1).write.options(**write_options).jdbc(
        url, "staff", properties=credentials
    )
    null_name_subquery = """(SELECT NULLIF("employee_first_name", 'R') AS "employee_first_name",
        "employee_last_name", "employment_position" FROM staff) s"""
    employees_source = Database.from_environment(
        relations={"employees": null_name_subquery}, connections=3
    )
    employees = employees_source.tables(spark)["employees"]
    assert rows(employees, "employee_first_name") == rows(
        make_df(spark, [(name,) for name in names if name != "R"], "name string")
    )
    assert employees.selectExpr("spark_partition_id()").distinct().count() == 3
    assert "secret" not in repr(entries_source) and "derby" not in repr(entries_source)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    csv_path = tmp_path / "summary.csv"
    csv_path.write_bytes(
        b"Team,DirectHours,DirectProviderId,DirectProviderName,SupervisionHours\r\n"
        b'NA,1.5,12.0," A ""B"", C ",\r\n'
    )
    summary = read_csv(spark, str(csv_path), schemas.SUMMARY, optional=["clinic"])
    assert summary.columns == [*schemas.SUMMARY.names[1:], "Team"]
    assert rows(summary) == [(12, ' A "B", C ', Decimal("1.5"), None, "NA")]
    with pytest.raises(SchemaError, match="no column clinic"):
        read_csv(spark, str(csv_path), schemas.SUMMARY)
    with pytest.raises(MissingInputError):
        read_csv(spark, str(tmp_path / "absent.csv"), schemas.SUMMARY)


def test_latest_pull_date_depends_only_on_file_names(spark, tmp_path):
    assert get_latest_pull_date(list_files(spark, str(tmp_path / "absent"))) is None
    assert get_latest_pull_date(list_files(spark, str(tmp_path))) is None
    for name in (
        "a_2024-01-09_2024-05-05.csv",
        "c_2024-01-15.txt",
        "d_2024-01-16.CSV",
        "x.csv",
    ):
        (tmp_path / name).write_text("header\n")
    (tmp_path / "b 2024-01-12.csv").touch()
    assert get_latest_pull_date(list_files(spark, str(tmp_path))) == date(2024, 1, 12)
    (tmp_path / "e_2024-02-30.csv").write_text("header\n")
    with pytest.raises(ValueError, match="2024-02-30"):
        get_latest_pull_date(list_files(spark, str(tmp_path)))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, hot_keys):
    files = {
        "big 100%+.csv": [f"line {n}" * (n % 4) for n in range(400)],
        "small.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        numbered_lines = read_lines(spark, str(tmp_path))
    assert rows(numbered_lines) == [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]


def test_malformed_lines_and_files_are_rejected_with_reason(spark):
    valid_line = '7.0," A, ""B"" ",NA,,"",\\,x,-1.5,2,,,,Other'
    reason_by_line = {
        valid_line: None,
        "": None,
        HEADER: "number",
        valid_line.replace("-1.5", "1.505"): "number",
        valid_line.replace("7.0", "9" * 19): "number",
        valid_line.replace("NA", 'N"A'): "quoting",
        valid_line[:9]: "quoting",
        valid_line + ",": "field_count",
    }
    file_name = "detail_2024-01-05_0.csv"
    lines = [
        (file_name, n, text)
        for n, text in enumerate([HEADER, *reason_by_line], start=1)
    ]
    lines += [
        ("detail_2024-01-06.csv", 1, "id,hours"),
        ("detail_2024-01-06.csv", 2, valid_line),
    ]
    lines += [
        ("detail_2024-13-01.csv", 1, HEADER),
        ("detail_2024-13-01.csv", 2, valid_line),
    ]
    pulls = parse_pulls(make_df(spark, lines, schemas.PULL_LINES))

    expected_values = (
        7,
        ' A, "B" ',
        "NA",
        None,
        None,
        "\\",
        "x",
        -1.5,
        2,
        None,
        None,
        None,
        "Other",
    )
    assert rows(pulls.rows) == [(file_name, 2, date(2024, 1, 5), *expected_values)]
    expected_rejected = [item for item in reason_by_line.items() if item[1]]
    expected_rejected += [("id,hours", "header"), (HEADER, "file_name")]
    assert rows(pulls.rejected, "line_text", "reason") == sorted(expected_rejected)
