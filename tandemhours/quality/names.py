"""Checks for name collisions and typos, since the report matches supervisors and analysts by name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from tandemhours.functions.text import match_key
from tandemhours.operators.typos import single_edit_join
from tandemhours.rules import DIRECT, SUPERVISION

_NAME_COLUMNS = ["first_name", "last_name"]


def find_duplicate_names(contacts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return contacts who share a name with another contact, with flags for the roles they bill.

    A direct provider is ``at_risk`` of being dropped from the report if another contact with
    exactly the same name is a supervisor. ``entries`` must have an ``entry_role`` column.
    """
    role = col("entry_role")
    activity = entries.groupBy(col("provider_contact_id").alias("contact_id")).agg(
        bool_or(role == DIRECT).alias("bills_direct"),
        bool_or(role == SUPERVISION).alias("supervises"),
    )
    contact_activity = (
        contacts.dropna(subset=_NAME_COLUMNS)
        .join(activity, "contact_id", "left")
        .fillna(False)
    )
    # Aggregate first, so the window has one row per spelling rather than one per contact.
    name_window = Window.partitionBy(*map(match_key, _NAME_COLUMNS))
    name_variants = (
        contact_activity.groupBy(*_NAME_COLUMNS)
        .agg(
            F.min("contact_id").alias("least_id"),
            count("*").alias("bearers"),
            bool_or("supervises").alias("name_supervises"),
        )
        .withColumns(
            {
                "group_id": F.min("least_id").over(name_window),
                "group_size": F.sum("bearers").over(name_window),
            }
        )
        .filter("group_size > 1")
    )
    return contact_activity.join(name_variants, _NAME_COLUMNS).selectExpr(
        "contact_id",
        "group_id",
        "group_size",
        "bills_direct",
        "supervises",
        "bills_direct AND NOT supervises AND name_supervises AS at_risk",
    )


def find_near_matches(contacts: DataFrame, employees: DataFrame) -> DataFrame:
    """Fuzzy-match contacts that have no employment record to employee names.

    Either the first or last name must match exactly, and the other must be at edit distance 1.
    Matching runs on distinct names, and the results are joined back to the contacts.
    """
    contact_names = _normalise_names(contacts, "first_name", "last_name", "contact_id")
    employee_names = (
        _normalise_names(employees, "employee_first_name", "employee_last_name")
        .groupBy(*_NAME_COLUMNS)
        .agg(count("*").alias("employee_rows"))
    )
    unmatched = (
        contact_names.select(*_NAME_COLUMNS)
        .distinct()
        .join(employee_names, _NAME_COLUMNS, "left_anti")
    )
    candidates = _explode_name_parts(
        employee_names, "employee_part"
    ).withColumnsRenamed({name: f"employee_{name}" for name in _NAME_COLUMNS})
    matches = single_edit_join(
        _explode_name_parts(unmatched, "contact_part"),
        candidates,
        keys=["typo_in", "other_part"],
        left_text="contact_part",
        right_text="employee_part",
    )
    return contact_names.join(matches, _NAME_COLUMNS).select(
        "contact_id", "employee_first_name", "employee_last_name", "employee_rows"
    )


def _normalise_names(
    df: DataFrame, first_name_col: str, last_name_col: str, *extra_cols: str
) -> DataFrame:
    return df.dropna(subset=[first_name_col, last_name_col]).selectExpr(
        *extra_cols,
        f"lower(trim({first_name_col})) AS first_name",
        f"lower(trim({last_name_col})) AS last_name",
    )


def _explode_name_parts(names: DataFrame, part_col: str) -> DataFrame:
    """Explode each name into two rows: one to fuzzy-match the first name, and one the last name."""
    return names.selectExpr(
        "*",
        "stack(2, 'first', first_name, last_name, 'last', last_name, first_name)"
        f" AS (typo_in, {part_col}, other_part)",
    )
