"""Formatting conversations for training, with a loss flag on every piece of text."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How a role's turns are written: the marks around the text, and whether the text is learned."""

    opening: str
    closing: str
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks per role and the turn order.

    ``transitions`` maps a state to the role it accepts and the next state; the first
    state is ``start``. Roles without marks of their own are written between the
    ``other`` marks, with the role's name (as hex digits and a blank) before the text.
    """

    turns: dict[str, Turn]
    other: Turn
    transitions: dict[str, dict[str, str]]

    def marks(self) -> list[str]:
        return [m for t in (*self.turns.values(), self.other) for m in (t.opening, t.closing)]


INSTRUCTION_TEMPLATE = ChatTemplate(
    turns={
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", learned=True),
    },
    other=Turn("[TURN]", "[/TURN]"),
    transitions={
        "start": {"system": "told", "user": "asked"},
        "told": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
)


def _literals(strings: list[str]) -> str:
    return "|".join(re.escape(s) for s in strings)


def _mark_pattern(template: ChatTemplate, slashes: str) -> str:
    """A mark's first character, then ``slashes``, before the rest of a mark."""
    heads = "".join(sorted({re.escape(m[0]) for m in template.marks()}))
    return rf"([{heads}]){slashes}(?=(?:{_literals([m[1:] for m in template.marks()])}))"


def escape(text: Column, template: ChatTemplate) -> Column:
    """``text`` with a backslash put into every mark, and one more into marks that hold some already."""
    return F.regexp_replace(text, _mark_pattern(template, r"(\\*)"), r"$1\\$2")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(text, _mark_pattern(template, r"\\(\\*)"), "$1$2")


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Write every conversation as one text, cut into segments with loss flags.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``, a row per turn; other columns
    are ignored. Returns a row per conversation: ``conv_id``, ``valid`` (whether a
    finite-state machine over the roles accepts the turn order), ``formatted`` (the
    text to train on) and ``segments`` (``text``, ``loss``), which concatenate to
    ``formatted``. Only the texts of learned roles carry the loss flag.

    Turns are ordered by ``turn``, then role and text; repeated rows are repeated
    turns. A null role or text counts as empty. A conversation in an invalid order is
    formatted all the same. Null ``conv_id`` is a conversation of its own. An empty
    table gives no rows. One conversation must fit in memory, as its text is one value.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = template.turns.items()

    def pick(get, other: Column) -> Column:
        chosen = F.when(F.lit(False), other)
        for name, turn in known:
            chosen = chosen.when(role == name, F.lit(get(turn)))
        return chosen.otherwise(other)

    named = F.when(role.isin([name for name, _ in known]), F.lit("")).otherwise(
        F.concat(F.hex(F.encode(role, "UTF-8")), F.lit(" ")))
    written = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            role.alias("role"),
            escape(text, template).alias("text"),
            F.concat(pick(lambda t: t.opening, F.lit(template.other.opening)), named).alias("opening"),
            pick(lambda t: t.closing, F.lit(template.other.closing)).alias("closing"),
            pick(lambda t: t.learned, F.lit(template.other.learned)).alias("learned"),
        ).alias("t"),
    )
    steps = F.create_map(*[
        F.lit(x) for state, roles in template.transitions.items() for r, after in roles.items() for x in (f"{state} {r}", after)])
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.coalesce(
        F.try_element_at(steps, F.concat(s, F.lit(" "), t["role"])), F.lit("refused")))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(t["opening"], F.lit(False)), segment(t["text"], t["learned"]), segment(t["closing"], F.lit(False)))))
    return (
        written.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("turns"))
        .select("conv_id", (state != "refused").alias("valid"), segments.alias("segments"))
        .select("conv_id", "valid", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The turns (``role``, ``text``) that a formatted text was made of."""
    openings = [t.opening for t in (*template.turns.values(), template.other)]
    closings = [t.closing for t in (*template.turns.values(), template.other)]
    pattern = rf"(?s)({_literals(openings)})(.*?)({_literals(closings)})"
    roles = F.create_map(*[F.lit(x) for name, t in template.turns.items() for x in (t.opening, name)])
    found = F.arrays_zip(
        F.regexp_extract_all(formatted, F.lit(pattern), F.lit(1)).alias("opening"),
        F.regexp_extract_all(formatted, F.lit(pattern), F.lit(2)).alias("body"),
    )

    def turn(t: Column) -> Column:
        opening, body = t["opening"], t["body"]
        other = opening == template.other.opening
        name = F.decode(F.unhex(F.substring_index(body, " ", 1)), "UTF-8")
        text = F.when(other, F.substr(body, F.instr(body, " ") + 1)).otherwise(body)
        return F.struct(
            F.when(other, name).otherwise(F.element_at(roles, opening)).alias("role"),
            unescape(text, template).alias("text"),
        )

    return F.transform(found, turn)


def read_learned(segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """All text under the loss flag, as it was before escaping."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"], template)), "")


def digest_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Format ``turns`` and fingerprint what can be read back, to compare exports without their texts.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line break, text,
    line break of each turn), ``loss_chars``, ``loss_sha256`` (all learned text),
    ``formatted_chars`` and ``valid``.
    """
    formatted = format_conversations(turns, template)
    read = formatted.select("*", read_turns(F.col("formatted"), template).alias("read"),
                            read_learned(F.col("segments"), template).alias("learned"))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    sha = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        sha(lines).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        sha(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
