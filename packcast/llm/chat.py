"""Repair the role order of conversations at minimum cost and render them as training text.

A finite-state machine, whose state is the previous role, defines the valid role transitions. Each
turn has a matrix of minimum edit costs between states, and the optimal repair is the shortest path
through those matrices. Their min-plus product is associative, so a very long conversation can be
split into parts that are summarised, and later rendered, in separate tasks without losing
optimality.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from packcast.llm.texts import sanitize_utf8
from packcast.operators.ranking import add_row_number
from packcast.operators.skew import salted_join
from packcast.runtime import broadcast_if_small, stored

TURNS_PER_PART = 1_000

# The state before the first turn, and role aliases used by other datasets.
START_STATE = ""
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_RENDERED_TYPE = (
    "struct<text: string, roles: array<string>, reply_spans: array<struct<start: int, end: int>>,"
    " n_merged: int, n_relabelled: int, n_inserted: int, cost: double, continues: boolean>"
)


class TurnEdit(NamedTuple):
    """An edit that merges a turn into the previous one, or inserts empty turns before it."""

    cost: float
    merged: bool = False
    inserted: tuple[str, ...] = ()


@dataclass(frozen=True)
class TurnRules:
    """Valid role transitions, valid final roles, and the cost of each edit.

    ``guess`` is the cost of assigning a role to a turn whose role is missing or unknown. Ties
    between repairs of equal cost are broken in favour of the roles listed first.
    """

    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        (START_STATE, ("system", "user")),
        ("user", ("assistant",)),
        ("assistant", ("user", "tool")),
        ("system", ("user",)),
        ("tool", ("assistant", "tool")),
    )
    last: tuple[str, ...] = ("assistant",)
    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    guess: float = 0.5

    @cached_property
    def states(self) -> list[str]:
        return [
            START_STATE,
            *(state for state, _ in self.follows if state != START_STATE),
        ]

    def role_of(self, label: str | None) -> str | None:
        """Normalise a label to its canonical role, or return None if it is unknown."""
        name = (label or "").strip().lower()
        name = name if name in self.states else ROLE_ALIASES.get(name)
        return name if name and name in self.states else None

    def bridge(self, state: str, role: str) -> tuple[str, ...] | None:
        """Return the fewest turns needed between ``state`` and ``role``, or None if unreachable."""
        transitions = dict(self.follows)
        paths = {state: ()}
        for current in (queue := [state]):
            for next_role in transitions.get(current, ()):
                if next_role == role:
                    return paths[current]
                if next_role not in paths:
                    paths[next_role] = (*paths[current], next_role)
                    queue.append(next_role)
        return None

    def edit(self, state: str, input_role: str | None, role: str) -> TurnEdit:
        """Return the cheapest edit that turns ``input_role`` into ``role`` after ``state``."""
        label_cost = (
            0.0 if input_role == role else self.relabel if input_role else self.guess
        )
        candidates = [TurnEdit(np.inf)]
        if (inserted := self.bridge(state, role)) is not None:
            candidates.append(
                TurnEdit(label_cost + self.insert * len(inserted), inserted=inserted)
            )
        if state == role != START_STATE:
            candidates.append(TurnEdit(label_cost + self.merge, merged=True))
        return min(candidates)

    def ending(self, state: str) -> TurnEdit:
        """Return the cheapest edit that appends empty turns to reach a valid final role."""
        if state in self.last:
            return TurnEdit(0.0)
        paths = [
            (*path, role)
            for role in self.last
            if (path := self.bridge(state, role)) is not None
        ]
        return min(
            [
                TurnEdit(np.inf),
                *(TurnEdit(self.insert * len(path), inserted=path) for path in paths),
            ]
        )

    @cached_property
    def edits(self) -> dict[str | None, list[list[TurnEdit]]]:
        """The cheapest edit for every state transition, keyed by input role."""
        return {
            input_role: [
                [self.edit(src, input_role, dst) for dst in self.states]
                for src in self.states
            ]
            for input_role in (None, *self.states[1:])
        }

    @cached_property
    def costs(self) -> dict[str | None, np.ndarray]:
        """The costs of :attr:`edits` as matrices."""
        return {
            input_role: np.array([[edit.cost for edit in row] for row in rows])
            for input_role, rows in self.edits.items()
        }

    def cheapest_path(
        self, steps: Iterable[np.ndarray], first: int, last: int | None
    ) -> list[int]:
        """Return the minimum-cost state sequence through ``steps``, using the Viterbi algorithm.

        The path starts at ``first`` and ends at ``last``, or at the best state if ``last`` is None.
        """
        min_costs = np.where(np.arange(len(self.states)) == first, 0.0, np.inf)
        backpointers = []
        for step in steps:
            path_costs = min_costs[:, None] + step
            backpointers.append(path_costs.argmin(axis=0))
            min_costs = path_costs.min(axis=0)
        if last is None:
            last = np.argmin(
                min_costs + [self.ending(state).cost for state in self.states]
            )
        path = [int(last)]
        for predecessors in reversed(backpointers):
            path.append(int(predecessors[path[-1]]))
        return path[::-1]


@dataclass(frozen=True)
class ChatTemplate:
    """The format of rendered turns, ChatML by default. ``replier`` is the role to train on.

    Any ``reserved`` token in a text is escaped with a space after its first character, so that
    the text cannot inject a turn boundary.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    replier: str = "assistant"

    def escape(self, text: str) -> str:
        for token in self.reserved:
            text = text.replace(token, f"{token[0]} {token[1:]}")
        return text


def format_conversations(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations, returning one row per ``conv_id`` and zero-based ``part``.

    Each of the ``n_parts`` covers up to ``turns_per_part`` turns, and its ``text`` contains only
    complete, closed turns. If a merge crosses a part boundary, the later part reopens that turn
    and sets ``continues``. ``roles`` lists the turns that start in the part. ``reply_spans`` are
    the code point ranges to train on: each non-inserted reply up to the next turn. ``n_merged``,
    ``n_relabelled``, ``n_inserted`` and ``cost`` summarise the edits.

    Turn text is never dropped. Turns are ordered by ``turn`` (nulls last), ``role`` and ``text``.
    Rows are deduplicated, null text is treated as empty, and null or unknown roles are inferred.
    Rows with a null ``conv_id`` are skipped, and empty input gives empty output. Other columns are
    ignored.
    """
    turn_is_null = col("turn").isNull().alias("unnumbered")
    turn_struct = struct(
        turn_is_null,
        "turn",
        *(sanitize_utf8(name).alias(name) for name in ("role", "text")),
    )
    valid_turns = turns.where("conv_id is not null").select(
        "conv_id", turn_struct.alias("said")
    )
    turn_counts = valid_turns.groupBy("conv_id").count()
    long_ids = stored(
        turn_counts.where(col("count") > turns_per_part).select("conv_id")
    )
    single_part_cols = {"part": lit(0), "first": lit(0), "last": lit(None).cast("int")}
    short_convs = valid_turns.join(broadcast_if_small(long_ids), "conv_id", "anti")
    parts = _collect_turns(short_convs, "conv_id").withColumns(
        single_part_cols | {"n_parts": lit(1)}
    )
    if not long_ids.isEmpty():
        long_convs = salted_join(valid_turns, long_ids, ["conv_id"], "said", "semi")
        parts = parts.unionByName(
            _split_long_conversations(long_convs, rules, turns_per_part)
        )
    rendered = _apply_per_row(
        _Renderer(rules, template), _RENDERED_TYPE, "said", "first", "last"
    )
    n_turns = size("said").alias("n_turns")
    result = parts.select(
        "conv_id", "part", "n_parts", n_turns, rendered.alias("rendered")
    )
    return result.select("conv_id", "part", "n_parts", "n_turns", "rendered.*")


def _collect_turns(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(sort_array(collect_set("said")).alias("said"))


def _split_long_conversations(
    df: DataFrame, rules: TurnRules, turns_per_part: int
) -> DataFrame:
    """Split conversations into parts with optimal entry (``first``) and exit (``last``) states."""

    def compute_part_costs(labels: list[str]) -> list[list[float]]:
        steps = (rules.costs[rules.role_of(label)] for label in labels)
        return reduce(
            lambda acc, step: (acc[:, :, None] + step).min(axis=1), steps
        ).tolist()

    def find_boundary_states(cost_matrices: list) -> list[tuple]:
        path = rules.cheapest_path(np.array(cost_matrices), 0, None)
        return list(zip(path, [*path[1:-1], None]))

    numbered = add_row_number(df.distinct(), "place", ["said"], within=["conv_id"])
    numbered = numbered.withColumn(
        "part", expr(f"int((place - 1) div {turns_per_part})")
    )
    parts = stored(_collect_turns(numbered, "conv_id", "part"))
    part_costs = parts.withColumn(
        "costs", _apply_per_row(compute_part_costs, "array<array<double>>", "said.role")
    )
    ordered_costs = sort_array(collect_list(struct("part", "costs")))["costs"].alias(
        "costs"
    )
    states = _apply_per_row(
        find_boundary_states, "array<struct<first: int, last: int>>", "costs"
    )
    boundaries = part_costs.groupBy("conv_id").agg(
        ordered_costs, (F.max("part") + 1).alias("n_parts")
    )
    boundaries = boundaries.select(
        "conv_id", "n_parts", posexplode(states).alias("part", "states")
    )
    return parts.join(
        boundaries.select("conv_id", "part", "n_parts", "states.*"), ["conv_id", "part"]
    )


@dataclass(frozen=True)
class _Renderer:
    rules: TurnRules
    template: ChatTemplate

    @cached_property
    def _repair(self):
        """A path solver memoised per task, since most conversations share a few role sequences."""
        rules = self.rules
        return cache(
            lambda roles, *endpoints: rules.cheapest_path(
                map(rules.costs.get, roles), *endpoints
            )
        )

    def __call__(self, turns: list[dict], first: int, last: int | None) -> tuple:
        rules, template = self.rules, self.template
        input_roles = tuple(rules.role_of(turn["role"]) for turn in turns)
        path = self._repair(input_roles, first, last)
        repaired_roles = [rules.states[state] for state in path[1:]]
        edits = [
            rules.edits[role][src][dst]
            for role, src, dst in zip(input_roles, path, path[1:])
        ]
        buffer = _TextBuffer(template)
        for turn, role, edit in zip(turns, repaired_roles, edits):
            buffer.insert(edit.inserted)
            buffer.add(role, template.escape(turn["text"]), edit.merged)
        if last is None:
            edits.append(rules.ending(repaired_roles[-1]))
            buffer.insert(edits[-1].inserted)
        buffer.close()
        return (
            "".join(buffer.pieces),
            buffer.roles,
            buffer.reply_spans,
            sum(edit.merged for edit in edits),
            sum(old != new for old, new in zip(input_roles, repaired_roles)),
            sum(len(edit.inserted) for edit in edits),
            sum(edit.cost for edit in edits),
            edits[0].merged,
        )


class _TextBuffer:
    """Accumulates the rendered text, roles and reply spans of one part."""

    def __init__(self, template: ChatTemplate) -> None:
        self.template = template
        self.pieces = []
        self.length = 0
        self.roles, self.reply_spans = [], []
        self.is_open = self.is_reply = False

    def insert(self, roles: Sequence[str]) -> None:
        self.roles += roles
        for role in roles:
            self._open(role)

    def add(self, role: str, text: str, merged: bool) -> None:
        if not merged:
            self.insert([role])
        elif self.is_open:
            text = self.template.joiner + text
        else:
            self._open(role)
        self.is_reply = role == self.template.replier
        self._write(text)

    def close(self) -> None:
        if self.is_open:
            self._write(self.template.closing)
        self.is_open = self.is_reply = False

    def _open(self, role: str) -> None:
        self.close()
        self._write(self.template.opening.format(role=role))
        self.is_open = True

    def _write(self, text: str) -> None:
        start = self.length
        self.pieces.append(text)
        self.length += len(text)
        if self.is_reply:
            if self.reply_spans and self.reply_spans[-1][1] == start:
                start = self.reply_spans.pop()[0]
            self.reply_spans.append((start, self.length))


def _apply_per_row(func, return_type: str, *columns: str) -> Column:
    """Apply a Python function row by row through an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return arrow_udf(process_batch, spark_type)(*columns)
