"""Format chat turns for training as templated text segments with a loss mask.

A template defines the markers, the roles to train on, and a finite-state machine that validates
turn order. Everything uses native column expressions. Conversations are never collected into one
row: they are partitioned into blocks by turn number, and each block receives its initial state.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "start"
# State transition table: current state -> allowed role -> next state.
TRANSITIONS = {
    START: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format and turn order rules. Defaults to ChatML.

    A turn is rendered as ``turn_start + role + role_end + text + turn_end + separator``.

    Text is escaped by doubling backslashes and inserting one after each marker's first character.
    Roles are URL-encoded. This prevents turn injection and lets ``parse`` recover the exact input.

    Each role must always transition to the same state. An out-of-order turn is flagged and
    validation resumes from that role's state, so one error does not cascade to later turns.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    other_markers: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=TRANSITIONS.copy
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        role_targets = {(role, target) for _, role, target in self._moves}
        if len(role_targets) != len(dict(role_targets)):
            raise ValueError("Each role must always lead to the same state")
        start_chars = {"\\", *(marker[:1] for marker in self._markers)}
        if any(
            len(m) < 2 or m[0] == "\\" or start_chars & set(m[1:])
            for m in self._markers
        ):
            raise ValueError(
                "A marker needs two characters, no backslash, and no marker's opener inside"
            )
        if not all(
            re.match(r"[^\w.*+%-]", marker)
            for marker in (self.role_end, *self._markers)
        ):
            raise ValueError(
                "Markers must start with a character that URL-encoded roles lack"
            )

    def state_after(self, role: Column) -> Column:
        """Return the role's target state, or null (no valid transitions) for an unknown role."""
        return F.coalesce(
            *(F.when(role == name, target) for _, name, target in self._moves)
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``role`` has a valid transition from ``state``."""
        matches = (
            F.when((state == source) & (role == name), True)
            for source, name, _ in self._moves
        )
        return F.coalesce(*matches, F.lit(False))

    def segments(self, role: Column, text: Column) -> Column:
        """Build a turn's header, text, end marker and separator as ``(text, loss)`` structs."""
        is_trained = role.isin(*self.trained_roles)
        header = F.concat(
            F.lit(self.turn_start), F.url_encode(role), F.lit(self.role_end)
        )
        parts = (
            (header, F.lit(False)),
            (self.escape(text), is_trained),
            (F.lit(self.turn_end), is_trained & F.lit(self.train_on_turn_end)),
            (F.lit(self.separator), F.lit(False)),
        )
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def escape(self, text: Column) -> Column:
        """Escape all markers and backslashes in the text."""
        pattern = "|".join(map(re.escape, ("\\", *self._markers)))
        return F.regexp_replace(text, f"(?s)(?={pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(raw_turn: Column) -> Column:
            content = F.substring_index(raw_turn, self.turn_end, 1)
            parts = F.split(content, re.escape(self.role_end), 2)
            return F.struct(
                F.url_decode(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        raw_turns = F.split(formatted, re.escape(self.turn_start), -1)
        return F.transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)

    @property
    def _markers(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.other_markers)

    @property
    def _moves(self) -> list[tuple[str, str, str]]:
        return [
            (state, *edge)
            for state, edges in self.transitions.items()
            for edge in edges.items()
        ]


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), block_bits: int = 10
) -> DataFrame:
    """Format each ``conv_id, turn, role, text`` row as ``segments`` and validate turn order.

    Also adds ``block`` (a range of ``2**block_bits`` turn numbers), the zero-based ``position``,
    the resulting ``state``, and the ``is_last`` and ``in_order`` flags.

    Turns are ordered by ``turn``, nulls last, then by role and text. No turn is dropped or
    truncated, even if duplicated or out of order. A null role or text becomes an empty string, and
    rows with a null ``conv_id`` form one conversation. Empty input returns no rows.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    block = F.coalesce(
        F.shiftright(F.col("turn").cast("long"), block_bits), F.lit(2**63 - 1)
    )
    turns = turns.select("conv_id", block.alias("block"), "turn", role, text)

    is_turn = F.col("n_before").isNull()
    role = F.col("role")
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        is_turn, "turn", "role", "text"
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    indexed_turns = turns.unionByName(
        _build_block_context(turns), allowMissingColumns=True
    ).withColumns(
        {
            "position": F.sum(F.coalesce("n_before", F.lit(1))).over(running_window)
            - 1,
            "previous": F.lag(template.state_after(role)).over(block_window),
            "goes_on": F.lead(role).over(block_window).isNotNull()
            | F.max("goes_on").over(running_window),
        }
    )
    previous_state = F.when(F.col("position") == 0, START).otherwise(F.col("previous"))
    return indexed_turns.filter(is_turn).select(
        "conv_id",
        "block",
        "position",
        F.expr("goes_on IS NOT TRUE").alias("is_last"),
        "turn",
        "role",
        template.state_after(role).alias("state"),
        template.allows(previous_state, role).alias("in_order"),
        template.segments(role, F.col("text")).alias("segments"),
    )


def check_turn_order(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``n_turns``, the ``first_fault`` position and ``accepted`` for each conversation.

    A conversation is accepted if all its turns are in order and it ends in a final state.
    """
    ends_in_final_state = (
        F.count_if(F.col("is_last") & F.col("state").isin(*template.final_states)) > 0
    )
    return formatted.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_fault"),
        (F.bool_and("in_order") & ends_in_final_state).alias("accepted"),
    )


def _build_block_context(turns: DataFrame) -> DataFrame:
    """Build one context row for each block of a multi-block conversation.

    The row holds the ``role`` of the turn preceding the block, the number of preceding turns
    (``n_before``), and whether another block follows (``goes_on``).
    """
    blocks = turns.groupBy("conv_id", "block").agg(
        F.count("*").alias("n"), F.max(F.struct("turn", "role"))["role"].alias("role")
    )
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    return blocks.select(
        "conv_id",
        "block",
        F.lag("role").over(conv_window).alias("role"),
        (F.sum("n").over(conv_window) - F.col("n")).alias("n_before"),
        F.lead("n").over(conv_window).isNotNull().alias("goes_on"),
    ).filter("n_before > 0 OR goes_on")
