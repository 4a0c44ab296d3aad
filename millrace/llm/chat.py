"""Format chat conversations for training using only built-in Spark functions.

A finite-state machine over roles validates the turn order. A declarative template renders each turn
as text segments, each with a loss mask flag.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.aggregates import summarize
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.ranking import assign_range_buckets
from millrace.workspace import store

_ROW_ORDER = ["turn", "role", "text"]


@dataclass(frozen=True)
class TurnStateMachine:
    """Allowed initial roles, transitions and final roles. The state is the previous turn's role."""

    first: tuple[str, ...] = ("system", "user")
    moves: tuple[tuple[str, str], ...] = (
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
        ("assistant", "tool"),
        ("tool", "tool"),
        ("tool", "assistant"),
    )
    last: tuple[str, ...] = ("assistant",)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``role`` may follow ``state``, which is null for the first turn."""
        allowed = state.isNull() & _is_role_in(role, self.first)
        for from_role, to_role in self.moves:
            allowed |= state.eqNullSafe(from_role) & (role == to_role)
        return allowed


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    Within roles and texts, ``escape_sign`` is doubled and is inserted after the first character of
    each marker and ``reserved`` string. This prevents control string injection and is reversed by
    :meth:`unescape`. The loss mask covers the texts of ``trained_roles``, plus their closing
    markers if ``train_closing`` is set.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ()
    escape_sign: str = "\\"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_closing: bool = False
    order: TurnStateMachine = TurnStateMachine()

    def __post_init__(self):
        markers = self.opening, self.separator, self.closing
        if len(self.escape_sign) != 1:
            raise ValueError("the escape sign must be one character")
        if any(
            len(control) < 2 or self.escape_sign in control
            for control in self._controls
        ):
            raise ValueError(
                "a control string needs two characters, none of them the escape sign"
            )
        suffixes = [
            marker[start:] for marker in markers for start in range(len(marker))
        ]
        overlaps = (
            a.startswith(b) or b.startswith(a) for a in markers for b in suffixes
        )
        if sum(overlaps) > len(markers):
            raise ValueError("markers must not overlap themselves or one another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape ``text`` so that it contains no control strings."""
        doubled = F.replace(text, F.lit(self.escape_sign), F.lit(2 * self.escape_sign))
        control_pattern = "|".join(map(re.escape, self._controls))
        return F.regexp_replace(
            doubled, f"(?s)(?={control_pattern}).", f"$0\\{self.escape_sign}"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to recover the original text."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape_sign)}(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            content = F.substr(raw_turn, F.lit(len(self.opening) + 1))
            parts = F.split(content, re.escape(self.separator))
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def validate_turns(
    turns: DataFrame,
    state_machine: TurnStateMachine,
    slice_turns: int = 1024,
    slice_rows: int = 4096,
) -> DataFrame:
    """Validate the turn order in a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Adds a zero-based ``position``, a per-turn ``in_order`` flag and a per-conversation ``valid``
    flag. A conversation is valid if all its turns are in order and it ends with an allowed final
    role. After an out-of-order turn, validation resumes from that turn's role. Null roles and texts
    become empty strings, and rows with a null ``conv_id`` form one conversation. Rows are ordered
    by turn (nulls first), role and text, and duplicates are kept. Texts are never truncated, other
    columns are dropped, and empty input returns no rows.

    Long conversations are partitioned into slices of ``slice_turns`` turn numbers. A slice that
    exceeds ``slice_rows`` rows because of duplicate or null turn numbers is split into evenly sized
    parts. A per-slice aggregate, computed without the texts, supplies the next slice's entry state.
    Each row also has its ``slice`` and its conversation's ``n_slices``; no other output depends on
    the slice boundaries.
    """
    sliced = project(
        turns,
        "turn",
        role="coalesce(role, '')",
        text="coalesce(text, '')",
        slice=f"named_struct('conv_id', conv_id, 'number', turn DIV {slice_turns}, 'part', 0)",
    )
    sliced = _split_oversized_slices(sliced, slice_rows)
    window = Window.partitionBy("slice").orderBy(*_ROW_ORDER)
    ranked = derive(
        sliced, state=F.lag("role").over(window), rank=F.row_number().over(window)
    )
    return project(
        ranked.join(
            _compute_slice_entry_states(sliced.drop("text"), state_machine), "slice"
        ),
        conv_id="slice.conv_id",
        position="turns_before + rank - 1",
        turn="turn",
        role="role",
        text="text",
        in_order=state_machine.allows(
            F.coalesce("state", "entry_state"), F.col("role")
        ),
        valid="valid",
        slice="slice",
        n_slices="n_slices",
    )


def format_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Explode each row of :func:`validate_turns` into header, body and footer segments.

    ``segment`` is the index within the conversation, ``text`` is the escaped output and ``loss`` is
    the loss mask flag. Invalid conversations are formatted too; filter on ``valid`` to drop them.
    """
    is_trained = _is_role_in(F.col("role"), template.trained_roles)
    role = template.escape(F.col("role"))
    header = F.concat(F.lit(template.opening), role, F.lit(template.separator))
    parts = {
        "header": (header, F.lit(False)),
        "body": (template.escape(F.col("text")), is_trained),
        "footer": (F.lit(template.closing), is_trained & F.lit(template.train_closing)),
    }
    segments = [
        F.struct(
            (F.col("position") * len(parts) + index).alias("segment"),
            F.lit(part).alias("part"),
            text.alias("text"),
            loss.alias("loss"),
        )
        for index, (part, (text, loss)) in enumerate(parts.items())
    ]
    turn_columns = "conv_id", "role", "in_order", "valid", "slice", "n_slices"
    return validate_turns(turns, template.order).select(
        *turn_columns, F.inline(F.array(segments))
    )


def assemble_conversations(segments: DataFrame) -> DataFrame:
    """Return one row per conversation with ``valid``, ordered ``segments`` and the full ``text``.

    Each conversation must fit in a single row; otherwise, use the segments directly. Segments are
    already partitioned by slice, so only multi-slice conversations are shuffled again.
    """
    aggregates = {
        "valid": "bool_and(valid)",
        "segments": "sort_array(collect_list(struct(segment, text, loss)))",
    }
    single_slice = summarize(
        segments.where("n_slices = 1"), ["conv_id", "slice"], **aggregates
    )
    multi_slice = summarize(segments.where("n_slices > 1"), ["conv_id"], **aggregates)
    return derive(
        union_by_name(single_slice.drop("slice"), multi_slice),
        text="array_join(segments.text, '')",
    )


def _split_oversized_slices(turns: DataFrame, slice_rows: int) -> DataFrame:
    """Split slices with more than ``slice_rows`` rows into ordered ranges numbered by ``part``."""
    sizes = summarize(turns, ["slice"], size="count(*)")
    oversized = store(sizes.where(f"size > {slice_rows}").select("slice"), "crowded")
    # The last sort key is a tiebreaker, so that even identical rows can span multiple parts.
    skewed = derive(
        turns.join(oversized, "slice", "left_semi"),
        copy="monotonically_increasing_id()",
    )
    parts = assign_range_buckets(skewed, ["slice", *_ROW_ORDER, "copy"], "part")
    parts = project(
        parts, *_ROW_ORDER, slice=F.col("slice").withField("part", F.col("part"))
    )
    return union_by_name(turns.join(oversized, "slice", "left_anti"), parts)


def _compute_slice_entry_states(
    turns: DataFrame, state_machine: TurnStateMachine
) -> DataFrame:
    """Compute ``entry_state`` and ``turns_before`` for each slice.

    Each row also has the conversation-level ``valid`` and ``n_slices``.
    """
    state = F.lag("role").over(Window.partitionBy("slice").orderBy("turn", "role"))
    summaries = summarize(
        derive(turns, state=state),
        ["slice"],
        size="count(*)",
        first_role="min(struct(turn, role)).role",
        last_role="max(struct(turn, role)).role",
        sound=F.bool_and(
            F.isnull("state") | state_machine.allows(F.col("state"), F.col("role"))
        ),
    )
    running_window = Window.partitionBy("slice.conv_id").orderBy(
        "slice.number", "slice.part"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    states = derive(
        summaries,
        entry_state=F.lag("last_role").over(running_window),
        turns_before=F.sum("size").over(running_window) - F.col("size"),
    )
    in_order = F.col("sound") & state_machine.allows(
        F.col("entry_state"), F.col("first_role")
    )
    valid = F.bool_and(in_order).over(full_window) & _is_role_in(
        F.last("last_role").over(full_window), state_machine.last
    )
    n_slices = F.count("*").over(full_window)
    return project(
        states, "slice", "entry_state", "turns_before", valid=valid, n_slices=n_slices
    )


def _is_role_in(role: Column, roles: Collection[str]) -> Column:
    return role.isin(*roles) if roles else F.lit(False)
