"""Test streaming conversation repair against a brute-force edit search. All turns are synthetic."""

from hashlib import sha256
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from tandemhours.llm import queries
from tandemhours.llm.conversations import (
    audit_repairs,
    plan_repairs,
    repair_conversations,
)
from tandemhours.llm.support.corpus import read_table
from tandemhours.llm.turn_order import EditCosts
from tandemhours.session import settings
from tests.builders import make_df
from tests.compare import rows
from tests.llm.chats import (
    TURNS_SCHEMA,
    brute_force_audit,
    find_min_cost_repair,
    group_sorted_turns,
)

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROLES = [
    *["user", "assistant"] * 4,
    "system",
    "system",
    "agent",
    "User",
    "tool",
    "",
    None,
]
TEXTS = ["Hi.", "Why?", "No!\n", "Cut of", "Cut 😀", "\xa0", "", " \t\x0b", None]


def generate_random_turns(seed: int) -> list[tuple]:
    rng = Random(seed)
    data = []
    for conv_id in [None, 2**62 + 1, 2**62 + 2, *range(250)]:
        for _ in range(rng.randint(1, 7)):
            turn = rng.choice([None, 2**60 + 1, *range(-1, 9)])
            text = rng.choice([rng.choice(TEXTS), f"Line {rng.random()}."])
            data += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1] * 9 + [2]
            )
    return rng.sample(data, len(data))


@pytest.mark.parametrize(
    ("costs", "batch_rows"),
    [(EditCosts(), 10_000), (EditCosts(), 3), (EditCosts(5, 7, 1, 2), 7)],
    ids=["whole", "across batches", "other costs"],
)
def test_audits_and_repairs_match_brute_force(spark, costs, batch_rows):
    data = generate_random_turns(batch_rows)
    conflicting_cols = {
        name: lit(name) for name in ("fault", "copy", "place", "cost", "last", "a.b")
    }
    turns_df = (
        make_df(spark, data, TURNS_SCHEMA).withColumns(conflicting_cols).repartition(3)
    )
    with settings(spark, {ARROW_BATCH_SIZE_SETTING: str(batch_rows)}):
        audits, repaired = (
            rows(f(turns_df, costs)) for f in (audit_repairs, repair_conversations)
        )
    grouped = group_sorted_turns(data)
    assert audits == [
        brute_force_audit(conv_id, turns, costs) for conv_id, turns in grouped.items()
    ]
    assert repaired == [
        (conv_id, turn_index, *turn)
        for conv_id, turns in grouped.items()
        for turn_index, turn in enumerate(
            find_min_cost_repair([row[1:] for row in turns], costs)[2]
        )
    ]


def test_all_short_conversations_match_brute_force_including_tie_breaks(spark):
    turn_types = [
        *product(["system", "user", "assistant", "tool"], [".", ""]),
        ("user", None),
    ]
    sequences = [
        sequence
        for size in range(1, 5)
        for sequence in product(turn_types, repeat=size)
    ]
    data = [
        (conv_id, turn, role, None if ending is None else f"Line {turn}{ending}")
        for conv_id, sequence in enumerate(sequences)
        for turn, (role, ending) in enumerate(sequence)
    ]
    expected = [
        brute_force_audit(conv_id, turns)
        for conv_id, turns in group_sorted_turns(data).items()
    ]
    assert rows(audit_repairs(make_df(spark, data, TURNS_SCHEMA))) == expected


def test_repair_plan_matches_hand_computed_example(spark):
    data = [
        ("c", 0, "system", "Be brief."),
        ("c", 1, "assistant", "Hello!"),
        ("c", 1, "assistant", "Hello!"),
        ("c", 4, "user", "Well, then"),
        ("c", 5, "tool", "Done."),
    ]
    turns_df = make_df(
        spark, data, TURNS_SCHEMA.replace("conv_id bigint", "conv_id string")
    )
    assert rows(plan_repairs(turns_df)) == [
        ("c", 0, "K", 0, 0, "system", "Be brief.", None, 0, "system"),
        ("c", 1, "I", 3, None, None, "", None, 1, "user"),
        ("c", 2, "K", 0, 1, "assistant", "Hello!", None, 2, "assistant"),
        ("c", 3, "D", 4, 1, "assistant", "Hello!", "duplicate", None, None),
        ("c", 4, "K", 3, 4, "user", "Well, then", "truncated", 3, "user"),
        ("c", 5, "R", 3, 5, "tool", "Done.", None, 4, "assistant"),
    ]
    assert rows(audit_repairs(turns_df))[0][:-1] == ("c", 2, 0, 1, 1, 3, 13, "KIKDKR")


def test_first_edit_depends_on_end_of_very_long_conversation(spark, spilling_sorts):
    """All roles are unknown, so the turn count determines whether the first turn is deleted."""
    turn_counts = {1: 60_000, 2: 60_001}
    turns_df = spark.range(sum(turn_counts.values())).selectExpr(
        f"IF(id < {turn_counts[1]}, 1, 2) AS conv_id",
        "id AS turn",
        "'x' AS role",
        "id || '.' AS text",
    )
    with settings(
        spark, {ARROW_BATCH_SIZE_SETTING: "1000", "spark.sql.adaptive.enabled": "false"}
    ):
        audits_df = audit_repairs(turns_df).select(
            "conv_id", "audit", "repaired_sha256"
        )
        even, odd = rows(audits_df)
    lines = (f"{('user', 'assistant')[n % 2]}:{n}." for n in range(turn_counts[1]))
    assert even == (
        1,
        "R" * turn_counts[1],
        sha256("\n".join(lines).encode()).hexdigest(),
    )
    assert odd[1] == "D" + "R" * (turn_counts[2] - 1)

    plan_node = audits_df._jdf.queryExecution().executedPlan()
    assert plan_node.toString().count("Exchange") == 1
    while plan_node.nodeName() != "Sort":
        plan_node = plan_node.children().head()
    assert (
        "pointers" in plan_node.schema().toDDL()
        and plan_node.longMetric("spillSize").value() > 0
    )


def test_handles_very_long_texts_and_extreme_turn_numbers(spark):
    long_text = "word " * 600_000 + "end." + " " * 100_000
    data = [(1, -(2**63), "user", long_text), (1, 2**63 - 1, "assistant", long_text)]
    turns_df = make_df(spark, data, TURNS_SCHEMA)
    assert rows(audit_repairs(turns_df), "gaps", "audit") == [(2**63 - 1, "KK")]
    assert rows(repair_conversations(turns_df), "text") == [(long_text,)] * 2


def test_empty_conversations_are_reported_only_if_expected(spark):
    data = [(None, 0, "user", "Hi."), (1, 0, "user", "Hi."), (2, 0, "user", "Hi.")]
    turns_df = make_df(spark, data, TURNS_SCHEMA)
    audits_df = audit_repairs(
        turns_df.filter("NOT conv_id <=> 2"), expected=turns_df.union(turns_df)
    )
    grouped = group_sorted_turns(data) | {2: []}
    assert rows(audits_df) == [
        brute_force_audit(conv_id, turns) for conv_id, turns in grouped.items()
    ]
    assert audit_repairs(turns_df.limit(0)).dtypes == audits_df.dtypes
    assert (
        rows(audit_repairs(turns_df.limit(0)))
        == rows(repair_conversations(turns_df.limit(0)))
        == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_queries_audit_and_repair_sample_conversations(spark, medium_dir):
    grouped = group_sorted_turns(rows(read_table(spark, medium_dir, "conversations")))
    expected = [brute_force_audit(conv_id, turns) for conv_id, turns in grouped.items()]
    assert rows(queries.conversation_audits(spark, medium_dir)) == expected
    reaudited_df = audit_repairs(queries.repaired_conversations(spark, medium_dir))
    assert set(rows(reaudited_df, "gaps", "illegal")) == {(0, 0)}
