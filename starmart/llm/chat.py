"""Minimum-cost role repair and chat template rendering for training conversations.

Each task holds a bounded number of turns per conversation. Longer conversations are split into parts, and
each part is reduced to a small cost matrix. The minimum-cost path through those matrices fixes the state at
every boundary, so the parts can be repaired and rendered in parallel while the total cost stays minimal.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm import role_repair
from starmart.llm.offsets import with_offsets
from starmart.llm.role_repair import (
    ASSISTANT,
    CLOSING_TURNS,
    START,
    STATES,
    RepairCosts,
)
from starmart.llm.tasks import flat_map_rows
from starmart.operators.relational import with_columns, aggregate_by, skew_join
from starmart.storage.scratch import stage

# Wrapping the id in a struct makes the join key null-safe.
_PART_KEY_SCHEMA = "conversation struct<conv_id: bigint>, part bigint"
_RENDERED_SCHEMA = (
    "conv_id bigint, part bigint, n_parts bigint, n_turns int, n_merged int, n_relabelled int, n_inserted int, "
    "cost double, roles array<string>, text string, answer_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, newline, text, `closing`, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    between_merged: str = "\n\n"

    def defuse(self, text: str) -> str:
        """Escape turn markers in `text` by inserting a space, so that it cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 256,
) -> DataFrame:
    """Repair and render rows of `conv_id, turn, role, text` into one row per `part_turns` turns of a conversation.

    Concatenating `text` in `part` order gives the full rendered conversation. `roles` lists the roles of the
    turns that start in a part. `answer_spans` holds the code point ranges of `text` to train on: assistant
    turns that were also labelled as such in the input. The counts and `cost` describe the repairs.

    No turn is dropped, so a duplicate row is an extra turn. Turns are ordered by `turn` (nulls last), then by
    role (unknown, system, user, assistant), then by text. Null text is treated as empty, unknown or null roles
    are inferred, and all rows with a null `conv_id` form one conversation.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    keyed_turns = turns.selectExpr(
        "named_struct('conv_id', bigint(conv_id)) AS conversation",
        f"struct(turn IS NULL AS last, turn, {role_repair.role_sql('role')} AS role, "
        "coalesce(make_valid_utf8(string(text)), '') AS text) AS member",
    )
    turn_counts = aggregate_by(keyed_turns, ["conversation"], turns="count(*)")
    long_conversations = stage(turn_counts.filter(f"turns > {part_turns}"))
    if long_conversations.isEmpty():
        parts = _with_default_boundary_states(
            _collect_part_members(with_columns(keyed_turns, part="0L", n_parts="1L"))
        )
    else:
        single_part_turns = skew_join(
            keyed_turns,
            long_conversations.select("conversation"),
            ["conversation"],
            "left_anti",
        )
        get_matrices = partial(_turn_matrices, costs=costs)
        split_parts = _with_boundary_states(
            stage(
                _collect_part_members(
                    _split_long_conversations(
                        keyed_turns, long_conversations, part_turns
                    )
                )
            ),
            get_matrices,
            costs,
            part_turns,
        )
        parts = _with_default_boundary_states(
            _collect_part_members(
                with_columns(single_part_turns, part="0L", n_parts="1L")
            )
        ).unionByName(split_parts)
    return flat_map_rows(
        parts, partial(_render_part, template=template, costs=costs), _RENDERED_SCHEMA
    )


def _split_long_conversations(
    keyed_turns: DataFrame, long_conversations: DataFrame, part_size: int
) -> DataFrame:
    """Return the turns of the long conversations, each assigned to a `part`."""
    conversation_offsets = stage(
        with_offsets(long_conversations, ["conversation"], turns_before="turns")
    )
    indexed_turns = with_offsets(
        skew_join(keyed_turns, conversation_offsets, ["conversation"]),
        ["conversation", "member"],
        place="1",
    )
    return with_columns(
        indexed_turns,
        part=f"(place - turns_before) DIV {part_size}",
        n_parts=f"(turns + {part_size - 1}) DIV {part_size}",
    )


def _collect_part_members(members: DataFrame) -> DataFrame:
    return aggregate_by(
        members,
        ["conversation", "part", "n_parts"],
        members="sort_array(collect_list(member))",
    )


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return with_columns(parts, first=str(START), last="int(NULL)")


def _with_boundary_states(
    parts: DataFrame,
    get_matrices: Callable[[list], list],
    costs: RepairCosts,
    group_size: int,
) -> DataFrame:
    """Add each part's `first` and `last` state by recursively reducing each conversation's parts to one group."""

    def summarise_part(
        conversation: dict, part: int, n_parts: int, members: list
    ) -> Iterator[tuple]:
        matrix = role_repair.min_plus_product(get_matrices(members))
        yield conversation, part // group_size, -(-n_parts // group_size), (
            part,
            matrix.tolist(),
        )

    def propagate_states(
        conversation: dict, members: list, first: int, last: int | None
    ) -> Iterator[tuple]:
        states = role_repair.find_min_cost_path(
            _summary_matrices(members), first, last, costs
        )
        for member, state_pair in zip(members, pairwise(states)):
            yield conversation, member["part"], *state_pair

    single_parts = _with_default_boundary_states(parts.filter("n_parts = 1"))
    split_parts = parts.filter("n_parts > 1")
    if split_parts.isEmpty():
        return single_parts
    summary_schema = "member struct<part: bigint, matrix: array<array<double>>>"
    groups = stage(
        _collect_part_members(
            flat_map_rows(
                split_parts,
                summarise_part,
                f"{_PART_KEY_SCHEMA}, n_parts bigint, {summary_schema}",
            )
        )
    )
    group_states = _with_boundary_states(
        groups, _summary_matrices, costs, group_size
    ).select("conversation", "members", "first", "last")
    boundary_states = flat_map_rows(
        group_states, propagate_states, f"{_PART_KEY_SCHEMA}, first int, last int"
    )
    return single_parts.unionByName(
        split_parts.join(boundary_states, ["conversation", "part"])
    )


def _turn_matrices(turns: list[dict], costs: RepairCosts) -> list[np.ndarray]:
    return [role_repair.turn_matrix(turn["role"], costs) for turn in turns]


def _summary_matrices(members: list[dict]) -> list[np.ndarray]:
    return [np.array(member["matrix"]) for member in members]


def _render_part(
    conversation: dict,
    part: int,
    n_parts: int,
    turns: list[dict],
    first: int,
    last: int | None,
    template: ChatTemplate,
    costs: RepairCosts,
) -> Iterator[tuple]:
    states = role_repair.find_min_cost_path(
        _turn_matrices(turns, costs), first, last, costs
    )
    renderer = _PartRenderer(template, open_turn=first != START)
    cost = 0.0
    n_merged = 0
    n_relabelled = 0
    n_inserted = 0
    for turn, (from_state, to_state) in zip(turns, pairwise(states)):
        transition = role_repair.cheapest_moves(turn["role"], costs)[
            from_state, to_state
        ]
        if transition.merged:
            renderer.write(template.between_merged)
        else:
            renderer.begin_turns(*transition.inserted, to_state)
        renderer.write(
            template.defuse(turn["text"]), answer=to_state == turn["role"] == ASSISTANT
        )
        cost = cost + transition.cost
        n_merged = n_merged + transition.merged
        n_inserted = n_inserted + len(transition.inserted)
        n_relabelled += to_state != turn["role"]
    if part == n_parts - 1:
        closing_roles = CLOSING_TURNS[states[-1]]
        renderer.begin_turns(*closing_roles)
        renderer.end_turn()
        cost = cost + costs.insert * len(closing_roles)
        n_inserted = n_inserted + len(closing_roles)
    repair_stats = (len(turns), n_merged, n_relabelled, n_inserted, cost)
    yield conversation[
        "conv_id"
    ], part, n_parts, *repair_stats, renderer.roles, "".join(
        renderer.pieces
    ), renderer.answer_spans


class _PartRenderer:
    """Renders one part of a conversation, which may begin or end in the middle of a turn."""

    def __init__(self, template: ChatTemplate, open_turn: bool):
        self._template = template
        self._open_turn = open_turn
        self._length = 0
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.answer_spans: list[tuple[int, int]] = []

    def write(self, text: str, answer: bool = False) -> None:
        if answer and text:
            self.answer_spans.append((self._length, self._length + len(text)))
        self.pieces.append(text)
        self._length += len(text)

    def begin_turns(self, *roles: int) -> None:
        for role in roles:
            self.end_turn()
            self.write(f"{self._template.opening}{STATES[role]}\n")
            self.roles.append(STATES[role])
            self._open_turn = True

    def end_turn(self) -> None:
        if self._open_turn:
            self.write(f"{self._template.closing}\n")
        self._open_turn = False
