"""Turning conversations into training text with a loss mask, by a declarative template. Built-in functions only.

A template is a finite-state machine whose states are the roles. A turn moves the machine to its role, which the
transitions allow or not, and the state it reaches emits the turn's segments: prefix, escaped text and suffix.

The input has a row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
ordered by ``turn``, null last, and then by role and text. A null role or text counts as empty, null ids form one
conversation, a repeated row is a repeated turn, and an empty table gives an empty result.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    length,
    lit,
    max_by,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from sheetwright.llm.documents import text_or_empty
from sheetwright.operators.ordering import RunningAggregate, with_running_aggregates
from sheetwright.storage import materialize, materialize_with_count

ROLE_PLACEHOLDER = "{role}"


@dataclass(frozen=True)
class RoleFormat:
    """What one state emits, which segments count for the loss, and the roles that may speak ``then``."""

    prefix: str
    suffix: str
    then: tuple[str, ...] = ()
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_suffix: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """``other`` frames the roles that the template lacks, which are never valid; its prefix names them in ``{role}``.

    No text can contain a control string: ``escape`` is put after the string's first character, and is itself doubled.
    """

    begin: str
    first: tuple[str, ...]
    roles: Mapping[str, RoleFormat]
    other: RoleFormat
    control_strings: tuple[str, ...]
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        """Refuse a template whose output could be read in two ways."""
        controls = self.control_strings
        formats = [*self.roles.values(), self.other]
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in controls
        ):
            raise ValueError(
                "The escape must be one character, and control strings two or more without it"
            )
        for one, another in product(controls, repeat=2):
            if (
                one != another
                and one in another
                or any(another.startswith(one[i:]) for i in range(1, len(one)))
            ):
                raise ValueError(
                    f"The control strings {one!r} and {another!r} can overlap"
                )
        openings = self.openings()
        markers = [
            self.begin,
            *(text for role in formats for text in (role.prefix, role.suffix)),
        ]
        if not all(
            opening.startswith(controls) and "\0".join(markers).count(opening) == 1
            for opening in openings
        ):
            raise ValueError(
                "Every prefix must start with a control string and occur nowhere else in the template"
            )
        if self.begin and any(opening.startswith(self.begin) for opening in openings):
            raise ValueError("No prefix may start like the beginning of a conversation")
        if not self.other.prefix.partition(ROLE_PLACEHOLDER)[2].startswith(controls):
            raise ValueError(
                f"The prefix of other roles needs {ROLE_PLACEHOLDER}, followed by a control string"
            )
        if unknown := {
            *self.first,
            *(name for role in formats for name in role.then),
        } - set(self.roles):
            raise ValueError(
                f"Transitions lead to roles without a format: {sorted(unknown)}"
            )

    def openings(self) -> list[str]:
        return [
            role.prefix.partition(ROLE_PLACEHOLDER)[0]
            for role in (*self.roles.values(), self.other)
        ]


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    first=("system", "user"),
    roles={
        "system": RoleFormat("<<SYS>>\n", "\n<</SYS>>\n", then=("user",)),
        "user": RoleFormat("[INST] ", " [/INST]\n", then=("assistant",)),
        "assistant": RoleFormat(
            "[REPLY] ", "</s>\n", then=("user", "tool"), may_end=True, loss_on_text=True
        ),
        "tool": RoleFormat("[TOOL] ", " [/TOOL]\n", then=("assistant", "tool")),
    },
    other=RoleFormat("[ROLE]{role}[/ROLE] ", "</s>\n"),
    control_strings=tuple(
        "<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [REPLY] [TOOL] [/TOOL] [ROLE] [/ROLE]".split()
    ),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Each conversation with its validation, its ``segments`` of (text, loss), and their ``formatted`` whole.

    A conversation of any length is one row, as a document is, so that no reply is ever parted from its question. Where
    one is too large for a row, use ``emit_segments`` and ``validate_conversations``, which gather nothing. Invalid
    conversations are formatted too, so filter on ``valid`` as needed.
    """
    verdicts = materialize(validate_conversations(turns, template), "chat-verdicts")
    # A struct matches null ids, and grouping by the very key that the join uses lets both share one shuffle.
    key = (
        struct("conv_id")
        .cast(verdicts.select("conv_id").schema.toNullable())
        .alias("key")
    )
    in_order = flatten(
        sort_array(collect_list(struct(_place(), "segments")))["segments"]
    )
    segments = array_prepend(
        in_order, _segment_struct(lit(template.begin), False)
    ).alias("segments")
    gathered = (
        emit_segments(turns, template)
        .groupBy(key)
        .agg(segments)
        .join(verdicts.select(key, "*"), "key")
    )
    return gathered.select(
        *verdicts.columns,
        "segments",
        array_join("segments.text", "").alias("formatted"),
    )


def emit_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """For each turn: ``conv_id``, ``turn``, ``role`` and the three ``segments`` of its state. Nothing is shuffled."""
    text = escape(col("text"), template)

    def segments(role: RoleFormat) -> Column:
        prefix = lit(role.prefix)
        if role is template.other:
            prefix = replace(
                prefix, lit(ROLE_PLACEHOLDER), escape(col("role"), template)
            )
        suffix = _segment_struct(lit(role.suffix), role.loss_on_suffix)
        return array(
            _segment_struct(prefix, False),
            _segment_struct(text, role.loss_on_text),
            suffix,
        )

    emitted = _switch_on_role(col("role"), template, segments)
    return _normalize_turns(turns).select(
        "conv_id", "turn", "role", emitted.alias("segments")
    )


def validate_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Run the machine over each conversation: ``conv_id``, ``n_turns``, ``first_bad_turn``, ``complete``, ``valid``.

    ``first_bad_turn`` counts from 1 and is null if every transition is allowed. ``complete`` tells whether the last
    role may end a conversation. Only roles are read, and a very long conversation is spread over many tasks.
    """
    return _validate_conversations(_run_state_machine(turns, template))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Read a formatted conversation back into an array of (role, text)."""

    def body(piece: Column, n_before: Column, role: RoleFormat) -> Column:
        return unescape(
            piece.substr(n_before + 1, length(piece) - n_before - len(role.suffix)),
            template,
        )

    def turn(piece: Column) -> Column:
        opening, _, closing = template.other.prefix.partition(ROLE_PLACEHOLDER)
        head = substring_index(piece, closing, 1)
        name = unescape(substr(head, lit(len(opening) + 1)), template)
        parsed = _turn_struct(
            name, body(piece, length(head) + len(closing), template.other)
        )
        for known, role in template.roles.items():
            as_known = _turn_struct(
                lit(known), body(piece, lit(len(role.prefix)), role)
            )
            parsed = when(piece.startswith(role.prefix), as_known).otherwise(parsed)
        return parsed

    after_begin = substr(formatted, lit(len(template.begin) + 1))
    pieces = split(after_begin, f"(?={'|'.join(map(re.escape, template.openings()))})")
    return transform(array_remove(pieces, ""), turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """All text under the loss mask, unescaped and with nothing in between."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], ""),
        template,
    )


def escape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    reserved = (*template.control_strings, template.escape)
    # Testing for the few first characters before the strings lets the search skip ordinary text quickly.
    firsts = "".join(sorted({f"\\x{{{ord(string[0]):x}}}" for string in reserved}))
    rests = "|".join(
        f"(?<={re.escape(string[0])}){re.escape(string[1:])}" for string in reserved
    )
    return regexp_replace(text, f"[{firsts}](?={rests})", f"$0\\{template.escape}")


def unescape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    return regexp_replace(text, f"(?s){re.escape(template.escape)}(.)", "$1")


def _run_state_machine(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """For the ``n`` turns at each place: their ``position`` from 1, the first ``bad_turn`` among them, ``may_end``."""
    counted = (
        _normalize_turns(turns).groupBy("conv_id", _place()).agg(count("*").alias("n"))
    )
    steps, n_steps = materialize_with_count(counted, "chat-steps")
    running = {
        "n_before": RunningAggregate("sum", "n"),
        "previous": RunningAggregate("max", "place"),
    }
    walked = with_running_aggregates(steps, ["place"], ["conv_id"], running, n_steps)
    role = col("place.role")
    position = coalesce("n_before", lit(0)) + 1

    def allowed_after(state: Column) -> Column:
        return _switch_on_role(state, template, lambda before: role.isin(*before.then))

    allowed = when(isnull("previous"), role.isin(*template.first)).otherwise(
        allowed_after(col("previous.role"))
    )
    bad_turn = when(~allowed, position).when(
        (col("n") > 1) & ~allowed_after(role), position + 1
    )
    may_end = _switch_on_role(role, template, lambda state: lit(state.may_end))
    return walked.withColumns(
        {"position": position, "bad_turn": bad_turn, "may_end": may_end}
    ).drop(*running)


def _validate_conversations(steps: DataFrame) -> DataFrame:
    figures = [F.sum("n").alias("n_turns"), F.min("bad_turn").alias("first_bad_turn")]
    verdicts = steps.groupBy("conv_id").agg(
        *figures, max_by("may_end", "position").alias("complete")
    )
    return verdicts.withColumn("valid", isnull("first_bad_turn") & col("complete"))


def _place() -> Column:
    return struct(isnull("turn").alias("unnumbered"), "turn", "role").alias("place")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )


def _switch_on_role(
    role: Column, template: ChatTemplate, value: Callable[[RoleFormat], Column]
) -> Column:
    def branch(otherwise: Column, name: str) -> Column:
        return when(role == name, value(template.roles[name])).otherwise(otherwise)

    return reduce(branch, template.roles, value(template.other))


def _segment_struct(text: Column, loss: bool) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
