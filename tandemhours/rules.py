"""Business rules for the report: service codes, job positions, name cleanup and thresholds."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass

# Service code categories.
DIRECT = "direct"
SUPERVISION = "supervision"
MEETING = "meeting"

# The three row types in the hours detail, exactly as written to output files.
DIRECT_ONLY_ROW = "Direct (no supervision overlap)"
OVERLAP_ROW = "Direct overlapped with supervision"
SUPERVISION_ONLY_ROW = "Supervision without direct overlap"

# Placeholder for a missing service location.
UNKNOWN_LOCATION = "(Unknown)"


@dataclass(frozen=True)
class Rules:
    """Configurable rules that vary between organisations or over time."""

    # Service codes. Case and trailing spaces are ignored.
    direct_codes: tuple[str, ...] = ("97153",)
    supervision_codes: tuple[str, ...] = (
        "97155",
        "Non-billable: PM Admin",
        "PDS | BCBA",
    )

    # Case-insensitive LIKE patterns for the codes of supervision held without the client.
    meeting_patterns: tuple[str, ...] = (
        "%BACB%Supervision%Meeting%client%",
        "%VA%Medicaid%Supervision%client%",
    )

    # Job positions of certified analysts, who are not reported as direct providers.
    analyst_positions: tuple[str, ...] = ("BCBA", "Board Certified Behavior Analyst")

    # Substrings removed from clinic names, in this order: truncated addresses, then suffixes.
    address_fragments: tuple[str, ...] = (" 4100 Quarr", " 77 Ma")
    clinic_suffixes: tuple[str, ...] = (" Clinic", " Clin")

    # Monthly direct hours above which a provider's total is implausible.
    high_hours_limit: float = 200

    # Red and green status thresholds for the supervised percentage. Both bounds are inclusive.
    red_up_to: float = 5
    green_from: float = 10

    @classmethod
    def from_file(cls, path: str) -> Rules:
        """Load rules from a TOML file, using the defaults for any omitted values."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )


DEFAULT_RULES = Rules()
