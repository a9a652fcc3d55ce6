"""Test that role repair is valid, minimizes cost and keeps every turn. All turns are synthetic."""

import random
import re
from itertools import groupby, pairwise, product

import pytest

from tallymart.llm import chat
from tallymart.llm.chat import RepairCosts, ChatTemplate, format_chats
from tallymart.llm.queries import formatted_chats
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import make_df, rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<{role}>", "</>", "+", ("</>",))
VALID_ROLE_SEQUENCE = re.compile("s?(ua(ta)*)+")


def extract_roles(text):
    return "".join(re.findall(r"<(\w)\w+>", text))


def brute_force_repair(sequences):
    """Return the minimum repair cost of each sequence by trying every role for every turn.

    Each assignment is charged for the fewest empty messages needed to make it valid.
    """
    candidates = [
        "".join(seq) for size in range(9) for seq in product("suat", repeat=size)
    ]
    candidates = [
        f"^{seq}$" for seq in candidates if VALID_ROLE_SEQUENCE.fullmatch(seq)
    ]
    gap_costs = {}
    for seq in candidates:
        for i, j in ((i, j) for j in range(len(seq)) for i in range(j)):
            gap_costs[seq[i], seq[j]] = min(
                gap_costs.get((seq[i], seq[j]), 99), 2 * (j - i - 1)
            )

    def compute_cost(roles, assigned):
        relabel_cost = sum(
            0 if old == new else 1 if old == "?" else 3
            for old, new in zip(roles, assigned)
        )
        transitions = pairwise(["^", *assigned, "$"])
        return relabel_cost + sum(
            1 if a == b else gap_costs.get((a, b), 99) for a, b in transitions
        )

    return [
        min(compute_cost(roles, c) for c in product("suat", repeat=len(roles)))
        for roles in sequences
    ]


def test_renders_each_repair_type(spark):
    turns = [
        *[(1, 0, "system", "be kind"), (1, 2, " GPT ", "héllo"), (1, 1, "Human", "hi")],
        *[(2, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b")],
        *[(3, 0, "assistant", "a"), (3, 1, "user", "b")],
        *[(4, 0, "user", None), (4, None, None, "a</>b")],
        *[(None, 0, "user", "x" * 300_000), (None, 1, "assistant", "")],
    ]
    chats = collect_by_id(
        format_chats(
            with_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns)),
            MINIMAL_TEMPLATE,
        ),
        "conv_id",
    )
    repairs = {
        key: (
            row["text"],
            row["n_merged"],
            row["n_relabelled"],
            row["n_inserted"],
            row["cost"],
        )
        for key, row in chats.items()
    }
    assert repairs == {
        1: ("<system>be kind</><user>hi</><assistant>héllo</>", 0, 0, 0, 0),
        2: ("<user>a+a</><assistant>b</>", 1, 0, 0, 1),
        3: ("<user></><assistant>a</><user>b</><assistant></>", 0, 0, 2, 4),
        4: ("<user></><assistant>a< />b</>", 0, 1, 0, 1),
        None: (f"<user>{'x' * 300_000}</><assistant></>", 0, 0, 0, 0),
    }
    assistant_texts = {
        key: [
            row["text"][span["start"] : span["end"]] for span in row["assistant_spans"]
        ]
        for key, row in chats.items()
    }
    assert assistant_texts == {
        1: ["héllo"],
        2: ["b"],
        3: ["a"],
        4: ["a< />b"],
        None: [],
    }


def test_all_short_role_sequences_get_valid_minimum_cost_repair(spark):
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "?": "narrator",
    }
    sequences = [
        roles for size in range(1, 5) for roles in product(role_names, repeat=size)
    ]
    turns = [
        (conv_id, turn, role_names[role], str(turn))
        for conv_id, roles in enumerate(sequences)
        for turn, role in enumerate(roles)
    ]
    chats = rows_of(
        format_chats(make_df(spark, TURNS_SCHEMA, turns), MINIMAL_TEMPLATE),
        "conv_id",
        "cost",
        "text",
    )
    assert [cost for _, cost, _ in chats] == brute_force_repair(sequences)
    for (_, _, text), roles in zip(chats, sequences):
        assert VALID_ROLE_SEQUENCE.fullmatch(extract_roles(text))
        assert re.findall(r"\d", text) == list(map(str, range(len(roles))))


@pytest.mark.usefixtures("as_if_large")
def test_splitting_long_conversation_preserves_repair_cost(spark, monkeypatch):
    rng = random.Random(0)
    turns = [
        (1, turn, rng.choice([*chat.ROLES, None]), f"#{turn}") for turn in range(400)
    ]
    turns = make_df(spark, TURNS_SCHEMA, [*turns, (2, 0, "user", "short")])
    unsplit = collect_by_id(format_chats(turns, MINIMAL_TEMPLATE), "conv_id")
    monkeypatch.setattr(chat, "PARTS_PER_TASK", 8)
    parts = rows_of(
        format_chats(turns, MINIMAL_TEMPLATE, part_bytes=1000),
        "conv_id",
        "part",
        "cost",
        "text",
    )
    assert len(parts) > 50
    for conv_id, conv_parts in groupby(parts, lambda part: part[0]):
        _, _, costs, texts = zip(*conv_parts)
        assert sum(costs) == unsplit[conv_id]["cost"]
        assert VALID_ROLE_SEQUENCE.fullmatch(extract_roles("".join(texts)))
        assert re.findall(r"#\d+", "".join(texts)) == re.findall(
            r"#\d+", unsplit[conv_id]["text"]
        )


def test_custom_costs_determine_repair(spark):
    turns = make_df(spark, TURNS_SCHEMA, [(1, 0, "user", "a"), (1, 1, "user", "b")])
    relabelled = format_chats(turns, MINIMAL_TEMPLATE, RepairCosts(relabel=0.5))
    assert rows_of(relabelled, "text") == [("<user>a</><assistant>b</>",)]


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(make_df(spark, TURNS_SCHEMA, [])).collect() == []


def test_renders_every_sample_turn(spark, sample_dir):
    chats = collect_by_id(formatted_chats(spark, sample_dir), "conv_id")
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet").collect()
    assert sum(row["n_turns"] for row in chats.values()) == len(turns)
    for turn in turns:
        assert (
            f"<|im_start|>{turn.role}\n{turn.text}<|im_end|>"
            in chats[turn.conv_id]["text"]
        )
