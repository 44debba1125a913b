"""Formatting conversations for training, with a loss mask.

A declarative template says how a turn is marked and which roles are learned. The turns of a
conversation become text segments, each with a loss flag; joined, they are the formatted text. Control
strings inside texts are escaped reversibly, so the turns can be read back. A finite-state machine over
the roles reports whether and where the order of turns breaks the template's rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``open_role`` + role + ``close_role`` + text + ``end_turn`` for every turn.

    All markers start with ``mark``. Inside texts it becomes ``escape`` + "l", and ``escape`` itself
    becomes ``escape`` + "b", so no text holds a marker and escaping can be undone.
    ``moves`` gives, for each state, the state after each allowed role; "start" comes first, and a
    conversation may end in one of ``final`` states.
    """

    mark: str = "<"
    escape: str = "\\"
    open_role: str = "<turn "
    close_role: str = "<text>"
    end_turn: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    moves: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final: tuple[str, ...] = ("answered",)

    def escaped(self, text: Column) -> Column:
        """``text`` without any mark."""
        kept = F.replace(text, F.lit(self.escape), F.lit(self.escape + "b"))
        return F.replace(kept, F.lit(self.mark), F.lit(self.escape + "l"))

    def unescaped(self, text: Column) -> Column:
        """What ``escaped`` was given."""
        marked = F.replace(text, F.lit(self.escape + "l"), F.lit(self.mark))
        return F.replace(marked, F.lit(self.escape + "b"), F.lit(self.escape))


def _first_break(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine: the first turn whose role isn't allowed, the turn count if the end isn't, else null."""
    step = F.create_map(
        *[F.lit(x) for state, allowed in template.moves.items() for role, to in allowed.items() for x in (f"{state} {role}", to)]
    )

    def move(at: Column, role: Column) -> Column:
        after = F.try_element_at(step, F.concat_ws(" ", at["state"], role))
        turn = at["turn"]
        return F.when(at["broken"].isNotNull(), at).otherwise(
            F.struct(
                F.coalesce(after, F.lit("broken")).alias("state"),
                (turn + 1).alias("turn"),
                F.when(after.isNull(), turn).alias("broken"),
            )
        )

    start = F.struct(
        F.lit("start").alias("state"), F.lit(0).cast("long").alias("turn"), F.lit(None).cast("long").alias("broken")
    )
    return F.aggregate(
        roles, start, move, lambda at: F.coalesce(at["broken"], F.when(~at["state"].isin(*template.final), at["turn"]))
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``segments`` and ``first_break``.

    ``segments`` is an array of (text, loss) whose texts joined give ``formatted``; ``first_break`` is
    the index of the first turn out of order, or null. All conversations are formatted, also those out
    of order. Turns are ordered by turn number, nulls first, ties by role and text; null roles and texts
    count as empty, and repeated rows stay repeated turns. A null id is a conversation of its own. An
    empty table gives an empty result.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    chats = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def parts(t: Column) -> Column:
        opened = F.concat(F.lit(template.open_role), template.escaped(t["role"]), F.lit(template.close_role))
        return F.array(
            segment(opened, F.lit(False)),
            segment(template.escaped(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.end_turn), F.lit(False)),
        )

    segments = chats.select(
        "conv_id",
        F.flatten(F.transform("turns", parts)).alias("segments"),
        _first_break(F.transform("turns", lambda t: t["role"]), template).alias("first_break"),
    )
    return segments.select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments", "first_break"
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""

    def read(turn: Column) -> Column:
        parts = F.split(turn, re.escape(template.close_role), -1)
        role = F.substring(parts[0], F.lit(len(template.open_role) + 1), F.length(parts[0]))
        return F.struct(template.unescaped(role).alias("role"), template.unescaped(parts[1]).alias("text"))

    turns = F.split(formatted, re.escape(template.end_turn), -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped and joined."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: template.unescaped(s["text"])), "")
