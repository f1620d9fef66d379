"""Generate small edge-case tables. All rows, including the corrupt CSV lines, are synthetic.

Values are drawn from short lists, so ties, duplicates, name collisions and overlaps are frequent.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tandemhours import schemas
from tandemhours.rules import DIRECT_ONLY_ROW, OVERLAP_ROW, SUPERVISION_ONLY_ROW
from tests.builders import make_arrow_table

CODES = [
    (1, "97153"),
    (2, "97153  "),
    (3, " 97153"),
    (4, "97155"),
    (5, "pds | bcba "),
    (6, "NON-BILLABLE: PM ADMIN"),
    (7, "bacb supervision\nmeeting, no CLIENT"),
    (8, "Private Medicaid supervision for clients"),
    (9, None),
    (10, "Unused"),
]
LOCATIONS = [
    None,
    "",
    " ",
    "nan",
    "Home",
    "home",
    "(Unknown)",
    "ORGANIZATION: North Clinic",
    "organization_\xa0North 77 Ma Clin\t",
    " ORGANIZATION: South",
    "DIAGNOSTICS East",
    "Diagnostics",
    'A/B, "the barn"\\',
    'A:B, "the barn"\\',
    "Two\r\nlines\n",
    "😀" * 31 + "a",
    "😀" * 31 + "b",
    "～",
]
FIRST_NAMES = [
    None,
    "",
    "Ann",
    "ANN ",
    " Ann",
    "Anna",
    "Én",
    "én",
    "Bo",
    "Cy",
    "Di",
    "Ed",
    "Flo",
]
LAST_NAMES = [
    None,
    "",
    "NA",
    "Oak",
    "Oak ",
    "Oka",
    "Oa😀",
    "Elm",
    'E"lm,',
    "Fir",
    "Yew",
]
POSITIONS = [None, "RBT", "RBT", "RBT", "bcba ", "Board Certified Behavior Analyst"]
ROW_TYPES = [DIRECT_ONLY_ROW, OVERLAP_ROW] * 3 + [SUPERVISION_ONLY_ROW, "Other", None]
HOURS = [
    None,
    *map(
        Decimal, ["0", "-1", "0.25", "0.4", "0.8", "8", "8", "33.33", "200", "200.01"]
    ),
]

# Timestamps near year and month boundaries and the spring DST transition.
BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 22),
    datetime(2024, 1, 10, 9),
    datetime(2024, 1, 31, 22),
    datetime(2024, 2, 12, 13),
    datetime(2024, 2, 28, 23),
    datetime(2024, 2, 29, 22),
    datetime(2024, 3, 10, 1),
    datetime(2024, 3, 10, 2),
    datetime(2024, 3, 20, 16),
    datetime(2024, 3, 29, 22),
    datetime(2024, 3, 30, 22),
    datetime(2024, 3, 31, 22),
]
ONE_MICROSECOND = timedelta(microseconds=1)
DURATIONS = [
    timedelta(minutes=n)
    for n in (15, 30, 30, 60, 60, 60, 77, 120, 120, 200, 0, -45, 1440)
]
DURATIONS += [ONE_MICROSECOND, timedelta(hours=24) + ONE_MICROSECOND, timedelta(days=9)]
ARRIVAL_DELAYS = [timedelta(hours=n) for n in (0, 1, 1, 5, 30, 100, 168, 900)]
ARRIVAL_DELAYS += [-ONE_MICROSECOND, timedelta(days=7) + ONE_MICROSECOND]

RUN_DATES = [date(2023, 9, day) for day in (22, 28, 29)] + [
    date(2023, 10, d) for d in (1, 2, 9)
]
PULL_FIELDS = {
    schemas.ID: ["", "1", "2", "2.0", '"3"', "007"] * 20
    + ["-1", "1.5", " 1", "9" * 19, "x"],
    schemas.HOURS: ["", "1", "2.5", "-0.25", '"8.00"'] * 20
    + ["1.234", "1e2", ".5", "9" * 9],
    schemas.TEXT: ["", '""', "NA", " a ", "b\\", '"c, ""d"""', " ", "Diagnostics"] * 40
    + ['"open', 'in"side', '"x"y'],
}


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write every declared table to ``folder`` as Parquet and return the folder path."""
    for name, rows in _generate_tables(Random(seed)).items():
        pq.write_table(
            make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _generate_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    client_ids = [*range(1, 25), *[1] * 12, None, 99]
    provider_ids = [*range(1, 31), *[2] * 10, None, 99]

    def generate_name() -> tuple:
        return pick(FIRST_NAMES), pick(LAST_NAMES)

    def generate_entry_fields() -> tuple:
        start = pick(BASE_TIMESTAMPS) + timedelta(minutes=pick([0, 0, 7, 30, 60, 90]))
        start -= pick([0, 0, 0, 1]) * ONE_MICROSECOND
        end = start + pick(DURATIONS)
        invalid_intervals = [(None, end), (start, None), (datetime(2021, 5, 5), end)]
        interval = pick([(start, end)] * 60 + invalid_intervals)
        code = pick([1, 1, 1, 1, 2, 2, 3, 4, 4, 5, 6, 7, 8, 9, 77])
        # Limit supervision to a few providers, or the report would exclude almost everyone.
        provider = pick(
            [None, 26, 27, 28, 29, 30, 99] if code in (4, 5, 6) else provider_ids
        )
        return pick(client_ids), provider, code, *interval, pick(LOCATIONS[:8])

    entry_fields = [generate_entry_fields() for _ in range(900)]
    entry_fields += rng.choices(entry_fields[:60], k=120)
    entries = [
        (n, *row, (row[4] or BASE_TIMESTAMPS[3]) + pick(ARRIVAL_DELAYS))
        for n, row in enumerate(entry_fields)
    ]

    revisions = []
    for revision_id in range(300):
        operation = pick(["insert", "update", "update", "delete", "Delete"])
        new_values = (None,) * 6 if operation == "delete" else generate_entry_fields()
        entry_id = pick([5, rng.randrange(960, 1060), rng.randrange(1060)])
        revised_at = pick(
            [
                *BASE_TIMESTAMPS,
                datetime(2024, 2, 1),
                datetime(2024, 3, 1),
                datetime(2024, 4, 2),
            ]
        )
        revisions += [
            (revision_id, entry_id, revised_at, operation, *new_values)
        ] * pick([1, 1, 2])

    offices = LOCATIONS[::3] + LOCATIONS[10:12]
    keys = [
        (pick(RUN_DATES[:2]), pick([1, 2, None]), pick(offices), pick(provider_ids[:5]))
        for _ in range(70)
    ]
    detail = []
    for run_date, client, office, provider in rng.choices(keys, k=300):
        location, hours, row_type = (
            pick(LOCATIONS[:8]),
            (pick(HOURS), pick(HOURS)),
            pick(ROW_TYPES),
        )
        for _ in range(pick([1, 1, 3])):
            provider_fields = (pick([provider] * 9 + [None]), *generate_name())
            supervisor = pick([(None, None)] * 4 + [generate_name()])
            row = (
                run_date,
                client,
                pick(LAST_NAMES[:3]),
                office,
                *provider_fields,
                location,
                *hours,
                *supervisor,
            )
            detail += [(*row, pick(LOCATIONS[:5]), row_type)] * pick([1, 1, 2])

    summaries = [
        (
            pick(RUN_DATES),
            pick(LOCATIONS + ["Home"] * 20),
            n % 25,
            pick(LAST_NAMES),
            *hours,
        )
        for n in range(700)
        for hours in [(pick(HOURS), pick(HOURS[:5]))]
    ]
    return {
        "billing_entries": entries,
        "billing_revisions": revisions,
        "service_codes": CODES,
        "therapy_clients": [
            (n, pick(LAST_NAMES), LOCATIONS[(n + 9) % 18]) for n in range(1, 25)
        ],
        "contacts": [
            (n, *(("Su", "Per") if n in (25, 26, 27) else generate_name()))
            for n in range(1, 90)
        ],
        "employees": [(*generate_name(), pick(POSITIONS)) for _ in range(70)],
        "location_mapping": [
            (pick([1, 2, None]), pick([*LOCATIONS, "NA"])) for _ in range(150)
        ],
        "detail_pulls": detail,
        "pull_lines": _generate_pull_lines(rng),
        "meeting_pulls": [
            (run_date, provider, pick([True, True, False]), pick(HOURS[:7]))
            for run_date in RUN_DATES
            for provider in rng.sample(range(28), 15)
        ],
        "summary_archive": summaries + summaries[:40] * 3,
    }


def _generate_pull_lines(rng: Random) -> list[tuple]:
    def generate_csv_line(column_count: int) -> str:
        fields = [rng.choice(PULL_FIELDS[field.dataType]) for field in schemas.DETAIL]
        fields[9] = rng.choice([""] * 9 + [fields[9]])
        fields[-1] = rng.choice(ROW_TYPES) or ""
        return ",".join(
            (fields + ["x"])[
                : rng.choice([column_count] * 20 + [0, 5, column_count + 1])
            ]
        )

    column_counts = {
        "detail_2023-09-22.csv": 12,
        "detail_2023-09-28_a.csv": 13,
        "detail_2023-09-28_b_2024-03-29.csv": 12,
        "detail_2023-09-29_narrow.csv": 11,
        "detail_2023-02-30.csv": 13,
        "detail_2024-03-25.CSV": 13,
        "notes_2024-02-29.csv": 13,
    }
    lines = []
    for file_name, column_count in column_counts.items():
        header = ",".join(schemas.DETAIL.names[:column_count])
        file_lines = [
            header,
            *(generate_csv_line(column_count) for _ in range(80)),
            header,
        ]
        lines += [
            (file_name, line_number, text)
            for line_number, text in enumerate(file_lines, start=1)
        ]
    return [*lines, ("detail_2023-10-01_empty.csv", 1, ",".join(schemas.DETAIL.names))]
