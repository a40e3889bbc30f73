"""Test conversation repair against a brute-force reference. All chat turns are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from kinoptic.llm import edit_search
from kinoptic.llm.conversations import repair_conversations, summarise_repairs
from kinoptic.llm.edit_search import EditCosts
from tests.llm.chats import find_best_repair, summarize_conversation
from tests.llm.corpus import sort_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def run_edit_search(codes, costs=EditCosts()):
    moves = edit_search.find_best_path(
        [edit_search.step_of(code, costs) for code in (*codes, edit_search.END)]
    )
    return edit_search.total_cost(moves), edit_search.audit_of(moves)


def make_messages(codes):
    return [
        (code.lower(), "" if code == "x" else f"text {i}" + "." * code.islower())
        for i, code in enumerate(codes)
    ]


def make_edge_case_turns():
    rng = random.Random(3)
    roles = ["user", "assistant"] * 6 + [
        "system",
        "system",
        "tool",
        "User",
        "admin",
        "",
        None,
    ]
    endings = [".", "!", "?", ".", ". \n\x0b", "", "…"]

    def generate_turns(conv_id, n_rows):
        for turn in range(n_rows):
            text = rng.choice(
                [f"line {rng.randrange(n_rows)}{rng.choice(endings)}"] * 9
                + ["", " \t", None]
            )
            yield conv_id, rng.choice(
                [turn] * 8 + [turn - 1, 2 * turn, None]
            ), rng.choice(roles), text

    rows = [
        row
        for conv_id in range(60)
        for row in generate_turns(conv_id, rng.randint(1, 13))
    ]
    rows += [
        *generate_turns(60, 130),
        *generate_turns(None, 7),
        *[(61, 4, "user", "Again.")] * 40,
        *[(62, None, None, None)] * 9,
    ]
    rows += [
        (63, 0, "system", "Be brief."),
        *[(63, turn, "user", "") for turn in range(1, 12)],
    ]
    rows += [
        (63, 12, "user", "long " * 100_000 + "?"),
        (63, 10**12, "assistant", "Oui, 😀."),
    ]
    return rng.sample(rows, len(rows))


def test_edit_search_matches_brute_force():
    for codes in itertools.chain.from_iterable(
        itertools.product("suaoUx", repeat=n) for n in range(4)
    ):
        assert (
            run_edit_search(codes)
            == find_best_repair(make_messages(codes), merge=False)[:2]
        ), codes


def test_edit_search_is_optimal_on_longer_conversations():
    rng = random.Random(0)
    for _ in range(300):
        codes = rng.choices("ssuuuaaaoxSUAO", k=rng.randint(4, 25))
        assert (
            run_edit_search(codes) == find_best_repair(make_messages(codes))[:2]
        ), codes


def test_edit_search_avoids_recursion_and_respects_custom_costs():
    assert run_edit_search("ua" * 2000 + "u") == (2, "K" * 4000 + "D")
    assert run_edit_search("uua", EditCosts(rerole=9, delete=9, insert=1)) == (
        1,
        "KIKK",
    )
    assert run_edit_search("s", EditCosts(delete=9, insert=1, rerole=9)) == (2, "KII")


@pytest.mark.parametrize("part_rows", [4, 256])
def test_repairs_match_reference_regardless_of_part_size(spark, request, part_rows):
    if part_rows == 4:
        request.getfixturevalue("as_if_large")
    rows = make_edge_case_turns()
    conflicting_cols = [
        F.lit("mine").alias(name)
        for name in ("key", "size", "position", "rows", "part", "cost", "a.b")
    ]
    repaired_df = repair_conversations(
        spark.createDataFrame(rows, SCHEMA).select("*", *conflicting_cols),
        part_rows=part_rows,
    )
    expected = [
        (
            conv_id,
            *summarize_conversation([row[1:] for row in rows if row[0] == conv_id]),
        )
        for conv_id in {row[0] for row in rows}
    ]
    assert sort_rows(summarise_repairs(repaired_df).collect()) == sort_rows(expected)
    assert repaired_df.agg(F.max(F.length(F.replace("audit", F.lit("I"))))).first()[
        0
    ] == min(part_rows, 130)


def test_multi_part_repair_matches_single_pass_search(spark):
    codes = random.Random(1).choices("uauauauasoU", k=6000)
    rows = [(1, turn, *message) for turn, message in enumerate(make_messages(codes))]
    [summary] = summarise_repairs(
        repair_conversations(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    best_by_state = {edit_search.START: (0, "")}
    for step in (
        edit_search.step_of(code, EditCosts()) for code in (*codes, edit_search.END)
    ):
        candidates = [
            (cost + m.cost, audit + m.audit, m.state)
            for state, (cost, audit) in best_by_state.items()
            for m in step[state]
        ]
        best_by_state = {
            state: (cost, audit)
            for cost, audit, state in sorted(candidates, reverse=True)
        }
    assert (summary.cost, summary.audit) == best_by_state[edit_search.ANSWERED]


def test_repaired_messages_record_source_turn_and_edit(spark):
    rows = [
        (1, 0, "user", "Hi?"),
        (1, 1, "user", "Hi?"),
        (1, 2, "user", "Anyone?"),
        (1, 5, "tool", "Yes."),
    ]
    [row] = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), costs=EditCosts(delete=9, insert=1)
    ).collect()
    assert row[:-1] == (1, 0, 1, 2, 0, 1, 0, 3, 11, "KDIKR")
    assert row.messages == [
        (0, "user", "Hi?", "K"),
        (None, "assistant", "", "I"),
        (2, "user", "Anyone?", "K"),
        (5, "assistant", "Yes.", "R"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        summarise_repairs(
            repair_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
