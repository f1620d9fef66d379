"""How unusual each billing entry is for its provider and its client, to direct an audit.

An entry has four traits: time, length, place and code. For each, the provider's and the client's
other entries say how likely its value is. The score adds up the surprise, in bits, and averages the
two views. Where someone has few entries, the habits of the client's office fill in, and where the
office has few, those of the whole organisation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from tandemhours.functions.text import match_key
from tandemhours.operators.ordered import find_hot_groups, row_number, scan_groups
from tandemhours.operators.skew import IS_HOT, SPLITS_PER_TASK, broadcast_or_salted_join
from tandemhours.plans.entries import entry_minutes, with_client
from tandemhours.session import estimate_shuffle_partitions
from tandemhours.workspace import materialize_and_clean_up, materialize

# The habits of the wider circle weigh as much as this many entries of one's own.
PRIOR_ENTRIES = 10

# A service that is dated further than this from its entry probably has the wrong year.
MAX_DATE_OFFSET_DAYS = 180

_FEATURES = {
    # Three-hour blocks, on weekdays and at weekends. Missing and stray dates stand apart.
    "time": f"""CASE WHEN moment IS NULL THEN 0
        WHEN abs(datediff(date(entered_at), date(moment))) > {MAX_DATE_OFFSET_DAYS} THEN 1
        ELSE 2 + hour(moment) div 3 + IF(weekday(date(moment)) < 5, 0, 8) END""",
    # Lengths within a factor of two. Missing, inverted and empty ones stand apart.
    "length": """CASE WHEN minutes > 0 THEN 3 + floor(log2(minutes))
        WHEN minutes = 0 THEN 2 WHEN minutes < 0 THEN 1 ELSE 0 END""",
    # The mark keeps a missing text apart from an empty one, as a value that joins can match.
    "place": "coalesce('=' || lower(trim(service_location_name)), '')",
    # Code texts are in lower case, so they cannot be mistaken for the stand-in.
    "code": "coalesce(code, 'ID ' || service_code_id, 'ID')",
}

_ENTRY_KEY = "billing_entry_id"
_PERSON_KEYS = ("provider_contact_id", "client_contact_id")

# Surprises travel as whole numbers of these parts, which take far less room than fractions.
_SURPRISAL_SCALE = 10_000


def score_entries(
    entries: DataFrame, codes: DataFrame, clients: DataFrame
) -> DataFrame:
    """A row per entry, with the surprise of each trait and their sum, ``unusual_score``.

    ``main_reason`` is the most surprising trait. ``audit_rank`` counts from the most unusual entry.
    """
    parts = {trait: col(f"{trait}_parts") for trait in _FEATURES}
    total = sum(parts.values())
    reasons = (
        struct(parts[name].alias("parts"), lit(name).alias("trait")) for name in parts
    )
    scores = materialize_and_clean_up(
        lambda: _compute_surprisals(entries, codes, clients).withColumn(
            "everyone", lit(True)
        )
    )
    return scan_groups(
        scores, ["everyone"], [-total, _ENTRY_KEY], {"audit_rank": row_number()}
    ).select(
        "audit_rank",
        _ENTRY_KEY,
        *_PERSON_KEYS,
        (total / _SURPRISAL_SCALE).alias("unusual_score"),
        greatest(*reasons)["trait"].alias("main_reason"),
        *(
            (parts[trait] / _SURPRISAL_SCALE).alias(f"{trait}_surprise")
            for trait in parts
        ),
    )


def _extract_features(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """A row per entry, with a column for each trait that is never null."""
    code_texts = codes.select(
        "service_code_id", match_key("service_code").alias("code")
    )
    moment = coalesce("service_start_time", "service_end_time")
    return (
        broadcast_or_salted_join(
            entries, code_texts, "service_code_id", _ENTRY_KEY, "left"
        )
        .withColumns({"moment": moment, "minutes": entry_minutes()})
        .selectExpr(
            _ENTRY_KEY,
            *_PERSON_KEYS,
            *(f"{sql} AS `{name}`" for name, sql in _FEATURES.items()),
        )
    )


def _compute_surprisals(
    entries: DataFrame, codes: DataFrame, clients: DataFrame
) -> DataFrame:
    """The surprise of each trait of each entry, in parts of a bit.

    An entry stays one narrow row, which goes to its client and then to its provider to be counted
    there. Values are counted as they are, however many there are.
    """
    described = _extract_features(entries, codes)
    count = described.count()
    offices = clients.selectExpr(
        "client_id", "'=' || client_office_location_name AS office"
    )
    located = with_client(described, offices, "left", _ENTRY_KEY, census=entries)
    rows = traits = materialize(located.fillna({"office": ""}))
    for person in reversed(_PERSON_KEYS):
        rows = _with_person_counts(
            rows,
            traits,
            person,
            estimate_shuffle_partitions(entries.sparkSession, count),
        )
    return (
        _join_feature_stats(
            rows, _compute_office_shares(traits, count), "office", traits
        )
        # With the salt among the keys, the rows of an id lie together already.
        .groupBy(_ENTRY_KEY, *_PERSON_KEYS, "salt")
        .agg(
            *(
                F.max(_feature_surprisal(trait)).alias(f"{trait}_parts")
                for trait in _FEATURES
            )
        )
        .drop("salt")
    )


def _feature_surprisal(trait: str) -> Column:
    likelihood = " * ".join(
        _smoothed_share_sql(f"{person}_{trait}", f"{person}_entries", f"{trait}_share")
        for person in _PERSON_KEYS
    )
    return expr(
        f"int(rint(round(-log2({likelihood}) / {len(_PERSON_KEYS)}, 4) * {_SURPRISAL_SCALE}))"
    )


def _smoothed_share_sql(alike: str, entries: str, prior: str) -> str:
    """A value's share of a party's other entries, drawn towards its share in the wider circle."""
    return f"(({alike} - 1 + {PRIOR_ENTRIES} * {prior}) / ({entries} - 1 + {PRIOR_ENTRIES}))"


def _with_person_counts(
    rows: DataFrame, traits: DataFrame, person: str, tasks: int
) -> DataFrame:
    """Add how many entries the person has, and how many of them share each of the row's traits.

    The rows of a house account are spread by a ``salt``, and its counts are looked up instead. An
    entry without the person counts only itself.
    """
    hot = find_hot_groups(traits, [person], tasks)
    is_spread = isnull(person)
    if hot is not None:
        rows = hot.mark(rows)
        is_spread = is_spread | col(IS_HOT)
    salt = when(is_spread, pmod(F.hash(_ENTRY_KEY), lit(tasks * SPLITS_PER_TASK)))
    rows = rows.withColumn("salt", salt).drop(IS_HOT).repartition(tasks, person, "salt")
    groups = {trait: [trait] for trait in _FEATURES} | {"entries": []}
    for name, alike in groups.items():
        size = F.count("*").over(Window.partitionBy(person, "salt", *alike))
        rows = rows.withColumn(
            f"{person}_{name}", when(isnull(person), 1).otherwise(size)
        )
    if hot is None:
        return rows
    habits = materialize(_count_feature_values(hot.mark(traits).filter(IS_HOT), person))
    whole = {trait: f"{trait}_alike" for trait in _FEATURES} | {
        "entries": "code_entries"
    }
    counts = {
        f"{person}_{name}": coalesce(whole[name], f"{person}_{name}") for name in whole
    }
    return (
        _join_feature_stats(rows, habits, person, traits)
        .withColumns(counts)
        .select(*rows.columns)
    )


def _count_feature_values(traits: DataFrame, party: str) -> DataFrame:
    """Per party, ``trait`` and ``value``, the entries that are ``alike`` and all ``entries``."""
    values = ", ".join(f"'{trait}', string(`{trait}`)" for trait in _FEATURES)
    alike = materialize(
        traits.selectExpr(party, f"stack({len(_FEATURES)}, {values}) AS (trait, value)")
        .groupBy(party, "trait", "value")
        .agg(F.count("*").alias("alike"))
    )
    totals = alike.groupBy(party).agg(
        expr(f"sum(alike) div {len(_FEATURES)} AS entries")
    )
    return broadcast_or_salted_join(alike, totals, party, "value")


def _compute_office_shares(traits: DataFrame, entries: int) -> DataFrame:
    """The ``share`` of each value in each office, drawn towards that in the whole organisation."""
    habits = _count_feature_values(traits, "office")
    overall = habits.groupBy("trait", "value").agg(
        # The entry itself counts half, so that no share is 0.
        ((F.sum("alike") - 0.5) / max(entries, 1)).alias("overall_share")
    )
    return materialize(
        broadcast_or_salted_join(
            habits, overall, ["trait", "value"], "office"
        ).selectExpr(
            "office",
            "trait",
            "value",
            f"{_smoothed_share_sql('alike', 'entries', 'overall_share')} AS share",
        )
    )


def _join_feature_stats(
    rows: DataFrame, habits: DataFrame, party: str, census: DataFrame
) -> DataFrame:
    """Add the figures that ``habits`` has for each of the row's traits, named after the trait."""
    figures = habits.drop(party, "trait", "value").columns
    for trait in _FEATURES:
        lookup = habits.filter(col("trait") == trait).select(
            party,
            col("value").try_cast(rows.schema[trait].dataType).alias(trait),
            *(col(name).alias(f"{trait}_{name}") for name in figures),
        )
        rows = broadcast_or_salted_join(
            rows, lookup, [party, trait], _ENTRY_KEY, "left", census
        )
    return rows
