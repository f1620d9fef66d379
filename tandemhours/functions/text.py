"""String normalization and formatting for clinic names, person names and codes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    substring,
    translate,
    when,
)

from tandemhours.functions.columns import ColumnOrName, as_column
from tandemhours.rules import DEFAULT_RULES, Rules

# Location conventions in the billing system: an optional prefix, the keyword for a diagnostics
# office, and placeholders for a missing location. Both patterns are case-insensitive.
ORGANIZATION_PREFIX_PATTERN = "(?iu)^ORGANIZATION[:_]"
DIAGNOSTICS_PATTERN = "(?iu)Diagnostics"
BLANK_LOCATIONS = ("", "nan")

# Leading and trailing Unicode whitespace. The lookbehind avoids rescanning long interior runs.
_LEADING_SPACE_PATTERN = r"(?U)\A\s++"
_TRAILING_SPACE_PATTERN = r"(?U)(?<!\s)\s++\z"

# Spreadsheet restrictions on sheet names.
MAX_SHEET_LABEL_LENGTH = 31
SHEET_LABEL_FORBIDDEN_CHARS = "/\\?*[]:"


def match_key(text: ColumnOrName) -> Column:
    """Lowercase text and trim trailing spaces to match the billing database's collation."""
    return lower(rtrim(text))


def matches_any(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether the text is in ``values``, using ``match_key`` normalization."""
    return match_key(text).isin([value.rstrip(" ").lower() for value in values])


def clean_clinic(raw_name: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Normalize an office or service location to the clinic name used in reports.

    Fragments are removed at any position, so ``North Clinical Lab`` becomes ``Northal Lab``.
    """
    name = regexp_replace(raw_name, ORGANIZATION_PREFIX_PATTERN, "")
    name = regexp_replace(
        name, f"{_LEADING_SPACE_PATTERN}|{_TRAILING_SPACE_PATTERN}", ""
    )
    for fragment in (*rules.address_fragments, *rules.clinic_suffixes):
        name = replace(name, lit(fragment))
    return regexp_replace(name, _TRAILING_SPACE_PATTERN, "")


def blank_to_null(clean_name: ColumnOrName) -> Column:
    """Replace a cleaned location with null if it is an empty string or ``nan``."""
    name = as_column(clean_name)
    return when(~name.isin(*BLANK_LOCATIONS), name)


def is_diagnostics(clinic: ColumnOrName) -> Column:
    """Check whether the clinic is a diagnostics office, which is not a treatment location."""
    return as_column(clinic).rlike(DIAGNOSTICS_PATTERN)


def display_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Format a name as ``First Last``, or return null if either part is null."""
    return concat(first_name, lit(" "), last_name)


def sheet_label(clinic: ColumnOrName) -> Column:
    """Sanitize a clinic name for use as a sheet name. Labels are not necessarily unique."""
    truncated = substring(clinic, 1, MAX_SHEET_LABEL_LENGTH)
    return translate(
        truncated, SHEET_LABEL_FORBIDDEN_CHARS, "_" * len(SHEET_LABEL_FORBIDDEN_CHARS)
    )


def sheet_folder_name(clinic: ColumnOrName) -> Column:
    """Build a folder name from the sheet label that is valid on any file system.

    A hash of the full name prevents collisions between labels that are empty, identical or differ
    only in case. It is always appended so that a clinic's folder name is stable across runs.
    """
    sanitized = regexp_replace(sheet_label(clinic), "[^A-Za-z0-9 ()_-]", "_")
    return concat(sanitized, lit("-"), substring(sha2(clinic, 256), 1, 12))
