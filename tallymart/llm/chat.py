"""Repair conversation roles at minimum cost, and render the conversations for training.

A valid conversation is a path through a small state machine whose state is the role of the open
message. Each turn is a matrix of minimum state-to-state transition costs, and the optimal repair
is the shortest path through these matrices. Their min-plus product is associative, so a
conversation too long for one task is solved in parts with the same total repair cost.
"""

import math
from collections.abc import Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    create_map,
    floor,
    get,
    inline,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    sort_array,
    struct,
    trim,
    try_element_at,
    udf,
    when,
)

from tallymart.llm.batches import prepare_session
from tallymart.llm.columns import sanitized_text
from tallymart.operators.sequences import add_running_totals
from tallymart.operators.skew import Lookup, join_lookups
from tallymart.sources.scratch import materialize

ROLES = ("system", "user", "assistant", "tool")
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}
# The first four states are also the role codes of turns.
STATES = SYSTEM, USER, ASSISTANT, TOOL, START = range(5)
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
# Sentinel codes for an unknown role and for the conversation end, which must follow the assistant.
UNKNOWN, END = 5, 6

# Per-turn overhead added to the text size, which bounds the number of turns in a part.
TURN_BYTES = 128
PARTS_PER_TASK = 1024

_RENDERED_SCHEMA = (
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost double,"
    " text string, assistant_spans array<struct<start: long, end: long>>"
)


class RepairCosts(NamedTuple):
    """Costs of merging a turn into the previous message, inserting an empty message,
    relabelling a role, and inferring an unknown role."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    guess: float = 1.0


class ChatTemplate(NamedTuple):
    """The message prefix, message suffix and separator between merged turns.

    A ``reserved`` marker inside a text is escaped with a space after its first character, so
    that message content cannot inject a turn.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


class Transition(NamedTuple):
    """The repair for one turn: its cost, any empty messages inserted first, and whether it is merged."""

    cost: float
    inserted: tuple[int, ...] = ()
    merged: bool = False


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_bytes: int = 2**20,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, repair metrics (``n_merged``, ``n_relabelled``,
    ``n_inserted``, ``cost``), the rendered ``text`` and the ``assistant_spans`` to train on. Spans
    are end-exclusive code point offsets, omitted for empty turns. A conversation yields one row
    (part 0) unless it exceeds ``part_bytes``; then its parts concatenate in order to the full text.

    No turn is dropped or deduplicated. Turns are sorted by number with nulls last, then by role
    and text. Roles are trimmed and case-insensitive; null or unknown roles are inferred. Null text
    is treated as empty, null ids form one conversation, and other columns are ignored.
    """
    if part_bytes < 1 or not all(0 <= cost < math.inf for cost in costs):
        raise ValueError(
            "part_bytes must be positive, and costs finite and not negative"
        )
    prepare_session(turns.sparkSession)
    turns = turns.select(
        struct("conv_id").alias("chat"),
        isnull("turn").alias("unnumbered"),
        "turn",
        _role_code().alias("role"),
        sanitized_text().alias("text"),
    ).withColumn("bytes", octet_length("text").cast("long") + TURN_BYTES)
    chat_sizes = turns.groupBy("chat").agg(F.sum("bytes").alias("total"))
    long_chats = materialize(chat_sizes.filter(col("total") > part_bytes))

    short_chat_turns = join_lookups(
        turns, Lookup(long_chats.select("chat"), ["chat"], "left_anti")
    )
    parts = _collect_turns(
        short_chat_turns.withColumns(
            {"part": lit(0).cast("long"), "is_last": lit(True)}
        )
    )
    parts = parts.withColumns({"entry": lit(START), "exit": lit(ASSISTANT)})
    if not long_chats.isEmpty():
        long_chat_turns = join_lookups(turns, Lookup(long_chats, ["chat"], "inner"))
        parts = parts.unionByName(
            _split_long_conversations(long_chat_turns, costs, part_bytes)
        )

    @udf(_RENDERED_SCHEMA, useArrow=True)
    def render_udf(roles, texts, entry, exit_state):
        return _render_part(tuple(roles), texts, entry, exit_state, template, costs)

    rendered_columns = inline(array(render_udf("roles", "texts", "entry", "exit")))
    return parts.select("chat.conv_id", "part", rendered_columns)


def _role_code() -> Column:
    codes = {
        name: ROLES.index(ROLE_ALIASES.get(name, name))
        for name in (*ROLES, *ROLE_ALIASES)
    }
    role_map = create_map(*(lit(value) for entry in codes.items() for value in entry))
    return coalesce(try_element_at(role_map, lower(trim("role"))), lit(UNKNOWN))


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each part's ordered ``roles`` and ``texts``, appending ``END`` to the last part's roles."""
    sorted_turns = sort_array(
        collect_list(struct("unnumbered", "turn", "role", "text"))
    )
    is_last_part = F.max("is_last").alias("ends")
    parts = turns.groupBy("chat", "part").agg(sorted_turns.alias("turns"), is_last_part)
    roles = when(col("ends"), array_append("turns.role", END)).otherwise(
        col("turns.role")
    )
    return parts.select(
        "chat", "part", roles.alias("roles"), col("turns.text").alias("texts")
    )


def _split_long_conversations(
    turns: DataFrame, costs: RepairCosts, part_bytes: int
) -> DataFrame:
    """Split long conversations into parts, with their boundary states on the minimum-cost path."""

    @udf("array<double>", useArrow=True)
    def cost_matrix_udf(roles):
        return _min_plus_product([_build_cost_matrix(role, costs) for role in roles])

    sort_columns = ["unnumbered", "turn", "role", "text"]
    turns_with_part = add_running_totals(
        turns, sort_columns, {"so_far": col("bytes")}, ["chat"]
    ).withColumns(
        {
            "part": floor((col("so_far") - col("bytes")) / part_bytes),
            "is_last": col("so_far") == col("total"),
        }
    )
    parts = materialize(_collect_turns(turns_with_part))
    matrices = parts.select("chat", "part", cost_matrix_udf("roles").alias("matrix"))
    return parts.join(_compute_boundary_states(matrices), ["chat", "part"])


def _compute_boundary_states(parts: DataFrame) -> DataFrame:
    """Tree-reduce the parts' cost matrices, then propagate ``entry`` and ``exit`` states back down."""
    if parts.filter("part > 0").isEmpty():
        boundary_states = lit(START).alias("entry"), lit(ASSISTANT).alias("exit")
        return parts.select("chat", "part", *boundary_states)

    def unflatten(matrices: Sequence[Sequence[float]]) -> np.ndarray:
        return np.reshape(list(matrices), (-1, len(STATES), len(STATES)))

    product_udf = udf(
        lambda matrices: _min_plus_product(unflatten(matrices)),
        "array<double>",
        useArrow=True,
    )
    path_udf = udf(
        lambda matrices, *endpoints: _shortest_path(unflatten(matrices), *endpoints),
        "array<int>",
        useArrow=True,
    )
    parent = floor(col("part") / PARTS_PER_TASK).alias("parent")
    children = sort_array(collect_list(struct("part", "matrix"))).alias("children")
    parent_parts = parts.groupBy("chat", parent).agg(children)
    parent_parts = materialize(parent_parts.withColumnRenamed("parent", "part"))
    parent_states = _compute_boundary_states(
        parent_parts.withColumn("matrix", product_udf("children.matrix"))
    )
    state_paths = parent_parts.join(parent_states, ["chat", "part"]).select(
        "chat",
        "children.part",
        path_udf("children.matrix", "entry", "exit").alias("states"),
    )
    child_parts = state_paths.select(
        "chat", "states", posexplode("part").alias("at", "part")
    )
    entry = get("states", col("at"))
    exit_state = get("states", col("at") + 1)
    return child_parts.select(
        "chat", "part", entry.alias("entry"), exit_state.alias("exit")
    )


@lru_cache(maxsize=4096)
def _cheapest_transition(
    state: int, role: int, target: int, costs: RepairCosts
) -> Transition:
    """Return the minimum-cost transition from ``state`` to ``target`` for a turn with ``role``."""
    paths = [(next_state,) for next_state in ALLOWED_TRANSITIONS[state]]
    for path in paths:
        paths += [
            (*path, next_state)
            for next_state in ALLOWED_TRANSITIONS[path[-1]]
            if next_state not in path
        ]
    shortest_path = next((path for path in paths if path[-1] == target), None)
    if role == END:
        if target != ASSISTANT:
            return Transition(math.inf)
        inserted = () if state == target else shortest_path
        return Transition(costs.insert * len(inserted), inserted)
    label_cost = (
        0 if role == target else costs.guess if role == UNKNOWN else costs.relabel
    )
    candidates = [Transition(math.inf)]
    if shortest_path:
        candidates.append(
            Transition(
                label_cost + costs.insert * (len(shortest_path) - 1), shortest_path[:-1]
            )
        )
    if state == target != START:
        candidates.append(Transition(label_cost + costs.merge, merged=True))
    return min(candidates)


@lru_cache(maxsize=256)
def _build_cost_matrix(role: int, costs: RepairCosts) -> np.ndarray:
    return np.array(
        [
            [_cheapest_transition(state, role, target, costs).cost for target in STATES]
            for state in STATES
        ]
    )


def _min_plus_product(matrices: Sequence[np.ndarray]) -> list[float]:
    product = reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices
    )
    return product.ravel().tolist()


def _shortest_path(
    matrices: Sequence[np.ndarray], entry: int, exit_state: int
) -> list[int]:
    """Return the states on a minimum-cost path through the matrices, including both endpoints."""
    costs_to_exit = [np.where(np.equal(STATES, exit_state), 0, math.inf)]
    for matrix in matrices[:0:-1]:
        costs_to_exit.append((matrix + costs_to_exit[-1]).min(axis=1))
    states = [entry]
    for matrix, cost_to_exit in zip(matrices, reversed(costs_to_exit)):
        states.append(int(np.argmin(matrix[states[-1]] + cost_to_exit)))
    return states


@lru_cache(maxsize=512)
def _repair_roles(
    roles: tuple[int, ...], entry: int, exit_state: int, costs: RepairCosts
) -> list[int]:
    return _shortest_path(
        [_build_cost_matrix(role, costs) for role in roles], entry, exit_state
    )


def _render_part(
    roles: tuple[int, ...],
    texts: Sequence[str],
    entry: int,
    exit_state: int,
    template: ChatTemplate,
    costs: RepairCosts,
) -> Row:
    """Render one part. A message stays open until the next starts, so a later part can merge into it."""
    states = _repair_roles(roles, entry, exit_state, costs)
    transitions = [
        _cheapest_transition(*step, costs) for step in zip(states, roles, states[1:])
    ]
    segments, spans, length = [], [], 0
    for state, role, target, transition, text in zip(
        states, roles, states[1:], transitions, [*texts, ""]
    ):
        openings = [
            template.opening.format(role=ROLES[inserted_role])
            for inserted_role in transition.inserted
        ]
        openings.append(
            "" if role == END else template.opening.format(role=ROLES[target])
        )
        prefix = template.closing.join(openings if state == START else ["", *openings])
        for marker in template.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        segments.append((template.joint if transition.merged else prefix) + text)
        length += len(segments[-1])
        if target == ASSISTANT and text:
            spans.append(Row(start=length - len(text), end=length))
    return Row(
        n_turns=len(texts),
        n_merged=sum(transition.merged for transition in transitions),
        n_relabelled=sum(
            role not in (target, END) for role, target in zip(roles, states[1:])
        ),
        n_inserted=sum(len(transition.inserted) for transition in transitions),
        cost=float(sum(transition.cost for transition in transitions)),
        text="".join(segments),
        assistant_spans=spans,
    )
