"""Test the validation rules for saved detail, and two other saved-file checks, on hand-computed cases."""

from collections import Counter
from datetime import date

from tandemhours import schemas
from tandemhours.cli import main
from tandemhours.jobs.outputs import Outputs
from tandemhours.operators import skew
from tandemhours.plans import queries as steps
from tandemhours.quality.pulls import PullValidationResult, find_pull_violations
from tandemhours.rules import DIRECT_ONLY_ROW, OVERLAP_ROW, SUPERVISION_ONLY_ROW
from tandemhours.session import settings
from tests.balance import NO_SKEW_JOIN_CONF, get_largest_task_share
from tests.builders import make_df
from tests.compare import read_file_contents, rows

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
DATED_DETAIL_SCHEMA = schemas.with_run_date_field(schemas.DETAIL)
VALID_ROW = (
    MONDAY,
    1,
    "",
    "North",
    7,
    "Ann",
    "Lee",
    "Home",
    2,
    0,
    None,
    None,
    None,
    DIRECT_ONLY_ROW,
)

SUPERVISION_ONLY_OVERRIDES = dict(
    row_type=SUPERVISION_ONLY_ROW, direct_hours=0, supervision_hours=1
)
ALTERNATE_NAME_SPLIT = dict(direct_first_name="An", direct_last_name="nLee")
CASES = [
    ({}, []),
    (dict(client_office_location_name="", direct_service_location_name=""), []),
    (dict(row_type=OVERLAP_ROW, supervision_hours=2), []),
    (
        dict(
            SUPERVISION_ONLY_OVERRIDES,
            direct_provider_id=None,
            direct_service_location_name=None,
        ),
        [],
    ),
    (dict(row_type=None, direct_provider_id=None, direct_hours=-1), ["unknown_type"]),
    (dict(row_type=DIRECT_ONLY_ROW.lower()), ["unknown_type"]),
    (dict(client_contact_id=None), ["missing_client"]),
    (dict(client_office_location_name=None), ["missing_office"]),
    (dict(direct_hours=None, supervision_hours=5), ["missing_hours"]),
    (dict(direct_provider_id=None, direct_first_name="Other"), ["missing_provider"]),
    (
        dict(direct_service_location_name=None, direct_hours=0),
        ["missing_location", "wrong_hours"],
    ),
    (dict(row_type=OVERLAP_ROW, supervision_hours=1), ["wrong_hours"]),
    (dict(SUPERVISION_ONLY_OVERRIDES, direct_hours=1), ["wrong_hours"]),
    (dict(direct_provider_id=8), ["several_names"]),
    (dict(ALTERNATE_NAME_SPLIT, direct_provider_id=8), ["several_names"]),
    (dict(direct_provider_id=8, direct_last_name=None), []),
    (dict(direct_first_name=None, direct_last_name="Other"), []),
    (dict(run_date=TUESDAY, direct_first_name="ANN"), []),
]


def make_row(**overrides) -> tuple:
    return tuple((dict(zip(DATED_DETAIL_SCHEMA.names, VALID_ROW)) | overrides).values())


def test_reports_one_violation_per_row_and_failed_rule(spark):
    input_rows = [
        make_row(client_full_name=f"{n:02d}", **overrides)
        for n, (overrides, _) in enumerate(CASES)
    ]
    actual = rows(
        find_pull_violations(make_df(spark, input_rows * 2, DATED_DETAIL_SCHEMA))
    )
    expected = [
        (*row, rule)
        for row, (_, failed_rules) in zip(input_rows, CASES)
        for rule in failed_rules * 2
    ]
    assert Counter(actual) == Counter(expected)


def test_revalidation_clears_findings_only_for_repaired_pull(spark, tmp_path, caplog):
    pulls = Outputs(spark, tmp_path).detail
    validation = PullValidationResult(spark, tmp_path)
    invalid_rows = [
        make_row(run_date=day, client_contact_id=None)
        for day in (MONDAY, MONDAY, TUESDAY)
    ]
    pulls.write(make_df(spark, invalid_rows, DATED_DETAIL_SCHEMA), [])
    files_before = read_file_contents(tmp_path / "detail")
    assert main(["check-pulls", "--output", str(tmp_path)], spark) == 0
    assert "breaks a rule 3 times" in caplog.text
    assert read_file_contents(tmp_path / "detail") == files_before

    assert (
        rows(
            validation.run(
                make_df(spark, [make_row(run_date=TUESDAY)], DATED_DETAIL_SCHEMA)
            )
        )
        == []
    )
    assert rows(validation.findings.read(), "run_date") == [(MONDAY,)] * 2
    assert rows(validation.rule_counts.read()) == [(MONDAY, "missing_client", 2)]


def test_validation_balances_hot_provider_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    input_rows = [
        make_row(client_contact_id=n, direct_first_name=f"Ann{n % 2}")
        for n in range(2000)
    ]
    with settings(spark, NO_SKEW_JOIN_CONF):
        violations = find_pull_violations(
            make_df(spark, input_rows, DATED_DETAIL_SCHEMA)
        )
        assert get_largest_task_share(violations) < 0.3
        assert violations.count() == len(input_rows)


def test_meetings_without_summary_row_in_same_run_are_unreported(spark, tmp_path):
    tables = {
        "summary_archive": [(MONDAY, None, 7, None, 0, 0)] * 2,
        "meeting_pulls": [
            (MONDAY, 7, True, 1),
            (MONDAY, 8, True, 2),
            (TUESDAY, 7, True, None),
        ],
    }
    for name, input_rows in tables.items():
        make_df(spark, input_rows, schemas.TABLE_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert rows(steps.unreported_meeting_hours(spark, str(tmp_path))) == [
        (MONDAY, 8, True, 2, True),
        (TUESDAY, 7, True, None, False),
    ]


def test_lookup_conflicts_ignore_duplicate_blank_and_null_mappings(spark, tmp_path):
    input_rows = [
        (1, "A"),
        (1, "A"),
        (1, "a"),
        (2, "A"),
        (3, " "),
        (3, ""),
        (3, None),
        (None, " "),
    ]
    lookup = make_df(spark, input_rows, schemas.LOCATION_MAPPING)
    lookup.write.parquet(f"{tmp_path}/location_mapping.parquet")
    assert rows(steps.stale_location_ids(spark, str(tmp_path))) == [
        (1, "A", 2, 2, "both"),
        (1, "a", 2, 1, "several_names"),
        (2, "A", 1, 2, "several_ids"),
    ]
