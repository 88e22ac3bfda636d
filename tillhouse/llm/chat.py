"""Repair the role order of conversations at minimum cost, and render them for training.

A state machine defines the allowed role transitions. Dynamic programming over its states decides
whether to keep each message, relabel it or merge it into the previous turn, and where to insert
empty turns. Messages are never dropped or reordered.

A conversation too long for one task is split into parts. Each part computes its transition cost
between every pair of states, those costs determine the minimum-cost state path, and each part is
then repaired between its entry and exit states. The total edit cost equals that of a single repair
of the whole conversation.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    isnull,
    lit,
    lower,
    map_from_arrays,
    sort_array,
    struct,
    trim,
    try_element_at,
)

from tillhouse.llm.batches import map_rows
from tillhouse.llm.corpus import broadcast_if_small, sanitize_text
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sources.scratch import materialize

START, END = "start", "end"

# Valid role transitions: an optional system prompt, then exchanges ending in an assistant turn.
ALLOWED_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant", "tool"),
}

# Role aliases used by common chat datasets.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}

_PART_SCHEMA = "chat STRUCT<conv_id BIGINT>, part INT"
_TRANSITION_COSTS_SCHEMA = f"{_PART_SCHEMA}, member INT, ways ARRAY<STRUCT<entry STRING, exit STRING, cost BIGINT>>"
_STATES_SCHEMA = f"{_PART_SCHEMA}, entry STRING, exit STRING"


@dataclass(frozen=True)
class ChatTemplate:
    """The template for rendering turns. Defaults to ChatML.

    A ``reserved`` marker inside a message is escaped with a space after its first character, so
    that message text cannot inject a turn.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escape(self, text: str) -> str:
        return reduce(
            lambda acc, tag: acc.replace(tag, f"{tag[0]} {tag[1:]}"),
            self.reserved,
            text,
        )


@dataclass(frozen=True)
class Edit:
    """One message's edit: the empty turns inserted before it, its role, and whether it merges."""

    inserted: tuple[str, ...]
    role: str
    merged: bool = False


@dataclass(frozen=True)
class RepairRules:
    """Allowed transitions and edit costs. Merging into another role also counts as a relabel."""

    legal: Mapping[str, Sequence[str]] = field(default_factory=ALLOWED_TRANSITIONS.copy)
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 4

    @cached_property
    def _routes(self) -> dict[str, list[Edit]]:
        """For each state, the edits that reach each role with the fewest inserted turns."""
        routes = {}
        for state in self.legal:
            shortest = {}
            queue = [Edit((), role) for role in self.legal[state]]
            for edit in queue:
                if shortest.setdefault(edit.role, edit) is edit:
                    inserted = (*edit.inserted, edit.role)
                    queue += [
                        Edit(inserted, role) for role in self.legal.get(edit.role, ())
                    ]
            routes[state] = list(shortest.values())
        return routes

    def moves(self, state: str, role: str | None) -> Iterator[tuple[str, int, Edit]]:
        """Yield (next state, cost, edit) for each transition that consumes a message or ``END``."""
        for edit in self._routes[state]:
            if (edit.role == END) == (role == END):
                relabel_cost = self.relabel_cost * (edit.role != role)
                yield edit.role, self.insert_cost * len(
                    edit.inserted
                ) + relabel_cost, edit
        if state != START and role != END:
            relabel_cost = self.relabel_cost * (state != role)
            yield state, self.merge_cost + relabel_cost, Edit((), state, merged=True)


def format_chats(
    messages: DataFrame,
    rules: RepairRules = RepairRules(),
    template: ChatTemplate = ChatTemplate(),
    messages_per_part: int = 256,
) -> DataFrame:
    """Repair and render the conversations in ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the rendered ``text``, the ``roles`` of the turns that begin in
    it, and the repair's ``cost``, ``n_merged``, ``n_relabelled`` and ``n_inserted``. A conversation
    has one row per ``messages_per_part`` messages. Parts are numbered from 0 and concatenate to the
    full conversation.

    Messages are ordered by turn, nulls last, then by role in ``rules.legal`` order, then by text.
    Duplicate rows are dropped. A null or unknown role is relabelled, null text is treated as empty,
    and messages with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    roles = [role for role in rules.legal if role != START]
    names = {name: role for name, role in ROLE_ALIASES.items() if role in roles}
    names |= dict(zip(roles, roles))
    ranks = map_from_arrays(
        lit(list(names)), lit([roles.index(r) for r in names.values()])
    )
    rank = try_element_at(ranks, lower(trim("role")))
    messages = messages.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            coalesce(rank, lit(len(roles))).alias("rank"),
            sanitize_text().alias("text"),
            get(lit(roles), rank).alias("role"),
        ).alias("message"),
    )
    long_chats = (
        messages.groupBy("chat").count().filter(col("count") > messages_per_part)
    )
    long_chats = broadcast_if_small(materialize(long_chats, "long-chats"))
    short_chats = messages.join(long_chats, "chat", "left_anti")
    parts = _with_terminal_states(
        _group_messages(short_chats.withColumn("part", lit(0)))
    )
    if not long_chats.isEmpty():
        split_parts = _split_long_chats(
            messages.join(long_chats, "chat", "left_semi"), rules, messages_per_part
        )
        parts = parts.unionByName(split_parts)

    def render(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, part, *rest in rows:
            yield conv_id, part, *_repair(*rest, rules, template)

    return map_rows(
        parts.select(
            "chat.conv_id", "part", "messages.role", "messages.text", "entry", "exit"
        ),
        render,
        "conv_id BIGINT, part INT, text STRING, roles ARRAY<STRING>, cost BIGINT, "
        "n_merged INT, n_relabelled INT, n_inserted INT",
    )


def _group_messages(messages: DataFrame) -> DataFrame:
    sorted_messages = sort_array(collect_set("message"))
    return messages.groupBy("chat", "part").agg(sorted_messages.alias("messages"))


def _split_long_chats(
    messages: DataFrame, rules: RepairRules, messages_per_part: int
) -> DataFrame:
    """Split long conversations into parts, each with its optimal ``entry`` and ``exit`` states."""
    numbered = with_running_totals(
        messages.distinct(), ["chat"], ["message"], place="1"
    )
    part = expr(f"CAST((running_place - 1) DIV {messages_per_part} AS INT)")
    parts = _group_messages(numbered.withColumn("part", part))
    return _with_boundary_states(
        parts, "messages.role", rules.moves, rules, max(messages_per_part, 2)
    )


def _with_boundary_states(
    parts: DataFrame,
    steps_col: str,
    transition_fn: Callable,
    rules: RepairRules,
    fan_in: int,
) -> DataFrame:
    """Add ``entry`` and ``exit`` states to parts, applying ``transition_fn`` over ``steps_col``.

    The cost tables of ``fan_in`` adjacent parts become the steps of one larger part, which is
    solved recursively. No row holds more than ``fan_in`` tables, however many parts there are.
    """

    def compute_costs(rows: Iterable[tuple]) -> Iterator[tuple]:
        for chat, part, steps in rows:
            costs = [
                (entry, state, cost)
                for entry in rules.legal
                for state, (cost, _) in _find_min_cost_paths(
                    entry, steps, transition_fn
                ).items()
            ]
            yield chat, part // fan_in, part, costs

    def get_transitions(state: str, costs: list[dict] | str) -> Iterable[tuple]:
        if costs == END:
            return rules.moves(state, END)
        return (
            (edge["exit"], edge["cost"], state)
            for edge in costs
            if edge["entry"] == state
        )

    def assign_states(rows: Iterable[tuple]) -> Iterator[tuple]:
        for chat, group, cost_tables, entry, exit_state in rows:
            _, path = _find_min_cost_paths(
                entry, cost_tables + [END] * (exit_state == END), get_transitions
            )[exit_state]
            states = pairwise([*_backtrack(path)[: len(cost_tables)], exit_state])
            yield from (
                (chat, part, *bounds)
                for part, bounds in enumerate(states, group * fan_in)
            )

    parts = materialize(parts, "parts")
    if parts.filter("part > 0").isEmpty():
        return _with_terminal_states(parts)
    part_costs = map_rows(
        parts.select("chat", "part", steps_col), compute_costs, _TRANSITION_COSTS_SCHEMA
    )
    ordered_costs = sort_array(collect_list(struct("member", "ways")))["ways"]
    groups = part_costs.groupBy("chat", "part").agg(ordered_costs.alias("reports"))
    groups = _with_boundary_states(groups, "reports", get_transitions, rules, fan_in)
    states = map_rows(
        groups.select("chat", "part", "reports", "entry", "exit"),
        assign_states,
        _STATES_SCHEMA,
    )
    return parts.join(states, ["chat", "part"])


def _with_terminal_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"entry": lit(START), "exit": lit(END)})


def _find_min_cost_paths(
    entry: str, steps: Iterable, transition_fn: Callable
) -> dict[str, tuple[int, tuple]]:
    """Return each end state's minimum cost and its path, as nested (previous path, move) pairs."""
    best: dict[str, tuple[int, tuple]] = {entry: (0, ())}
    for step in steps:
        prev_best, best = best, {}
        for state, (path_cost, path) in prev_best.items():
            for next_state, cost, move in transition_fn(state, step):
                if next_state not in best or path_cost + cost < best[next_state][0]:
                    best[next_state] = path_cost + cost, (path, move)
    return best


def _backtrack(path: tuple) -> list:
    moves = []
    while path:
        path, move = path
        moves.append(move)
    return moves[::-1]


def _repair(
    roles: list,
    texts: list[str],
    entry: str,
    exit_state: str,
    rules: RepairRules,
    template: ChatTemplate,
) -> tuple:
    """Repair one part and return its text, roles, cost and edit counts.

    Unless the part ends the conversation, its last turn is left open for a later part to close.
    """
    if exit_state == END:
        roles, texts = [*roles, END], [*texts, ""]
    cost, path = _find_min_cost_paths(entry, roles, rules.moves)[exit_state]
    rendered, turns, counts = [], [entry], Counter()
    for role, text, edit in zip(roles, texts, _backtrack(path)):
        counts.update(
            merged=edit.merged,
            relabelled=edit.role != role,
            inserted=len(edit.inserted),
        )
        if edit.merged:
            rendered.append(template.between_merged if text else "")
        for turn_role in () if edit.merged else (*edit.inserted, edit.role):
            rendered.append(template.closing if turns[-1] != START else "")
            if turn_role != END:
                rendered.append(template.opening.format(role=turn_role))
                turns.append(turn_role)
        rendered.append(template.escape(text))
    totals = (int(counts[kind]) for kind in ("merged", "relabelled", "inserted"))
    return "".join(rendered), turns[1:], cost, *totals
