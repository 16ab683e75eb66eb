"""Chat formatting: conversations to training text with a loss mask.

A declarative ``ChatTemplate`` names each role's opening and closing marks and
whether its text is trained on, and lists the allowed turn order as a
finite-state machine. ``format_chats`` walks that machine over the roles of each
conversation and emits text segments, each with its loss flag. Marks that occur
inside a message are escaped reversibly, so ``read_chats`` recovers every turn
from the formatted text alone. Everything is built-in column expressions.

A conversation is one output row, so its turns meet in one task; the size of a
single conversation is the only thing that must fit there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RoleFormat:
    """Marks around a role's text, and whether the text counts for the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks per role, the control strings they are made of, and the turn order.

    ``turn_order`` maps a state to the roles that may follow it; the state after
    a turn is its role, and ``accepting`` lists the states a complete
    conversation may end in. Roles without a format of their own are written with
    ``other_opening`` and their name in hexadecimal, and never count for the loss.
    Openings must differ in such a way that none is the beginning of another.
    """

    roles: dict[str, RoleFormat]
    turn_order: dict[str, tuple[str, ...]]
    accepting: tuple[str, ...]
    control_strings: tuple[str, ...]
    other_opening: str = "[ROLE "
    other_closing: str = " [/ROLE]"
    start: str = field(default="start")

    def __post_init__(self):
        openings = [r.opening for r in self.roles.values()] + [self.other_opening]
        if any(a != b and b.startswith(a) for a in openings for b in openings) or len(set(openings)) < len(openings):
            raise ValueError("an opening mark is the beginning of another one")


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS] ", " [/SYS]"),
        "user": RoleFormat("[INST] ", " [/INST]"),
        "assistant": RoleFormat(" ", " </s>", loss=True),
    },
    turn_order={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    accepting=("assistant",),
    control_strings=("<s>", "</s>", "[SYS]", "[/SYS]", "[INST]", "[/INST]", "[ROLE ", "[/ROLE]"),
)


def _control_tail(template: ChatTemplate) -> tuple[str, str]:
    """Patterns for the first characters and for the remainders of the control strings."""
    firsts = "".join(sorted({re.escape(c[0]) for c in template.control_strings}))
    return f"[{firsts}]", "|".join(re.escape(c[1:]).replace("/", "\\/") for c in template.control_strings)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put one backslash after the first character of every control string.

    Strings that already carry backslashes there get one more, so the step can
    be undone exactly.
    """
    first, tail = _control_tail(template)
    return F.regexp_replace(text, F.lit(rf"({first}\\*)(?={tail})"), F.lit(r"$1\\"))


def unescape(text: Column, template: ChatTemplate) -> Column:
    first, tail = _control_tail(template)
    return F.regexp_replace(text, F.lit(rf"({first}\\*)\\(?={tail})"), F.lit("$1"))


def _order_is_valid(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine over an array of roles."""
    allowed = F.array(*[F.lit(f"{state}>{role}") for state, nexts in template.turn_order.items() for role in nexts])
    end = F.aggregate(
        roles, F.lit(template.start),
        lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise(
            F.lit("")))
    return end.isin(*template.accepting)


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``segments`` (text, loss), ``formatted``, ``order_ok``.

    Turns are ordered by ``turn``, equal turns by role and text; repeated rows
    stay repeated. A NULL text or role counts as empty; NULL conversation ids form
    one conversation. Conversations that break the turn order are formatted too
    and carry ``order_ok`` = false. An empty table gives an empty result.
    """
    message = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(conversation).alias("conv_id")).agg(
        F.sort_array(F.collect_list(message)).alias("turns"))

    def by_role(name: Column, pick, other: Column) -> Column:
        out = other
        for known, form in template.roles.items():
            out = F.when(name == known, F.lit(pick(form))).otherwise(out)
        return out

    def segments(m: Column) -> Column:
        opening = by_role(m["role"], lambda r: r.opening,
                          F.concat(F.lit(template.other_opening), F.hex(m["role"]), F.lit("] ")))
        closing = by_role(m["role"], lambda r: r.closing, F.lit(template.other_closing))
        loss = by_role(m["role"], lambda r: r.loss, F.lit(False))
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(m["text"], template).alias("text"), loss.alias("loss")),
                       F.struct(closing.alias("text"), F.lit(False).alias("loss")))

    return (
        chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                     _order_is_valid(F.col("turns.role"), template).alias("order_ok"))
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
    )


def read_chats(formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    known = list(template.roles.items())
    spans = [rf"{re.escape(r.opening)}.*?{re.escape(r.closing)}" for _, r in known]
    spans.append(rf"{re.escape(template.other_opening)}.*?{re.escape(template.other_closing)}")

    def inner(span: Column, opening: str, closing: str) -> Column:
        return span.substr(F.lit(len(opening) + 1), F.length(span) - len(opening) - len(closing))

    def turn(span: Column) -> Column:
        rest = inner(span, template.other_opening, template.other_closing)
        name = F.substring_index(rest, "] ", 1)
        out = F.struct(F.decode(F.unhex(name), "UTF-8").alias("role"),
                       rest.substr(F.length(name) + 3, F.length(rest)).alias("text"))
        for role, form in known:
            out = F.when(F.startswith(span, F.lit(form.opening)), F.struct(
                F.lit(role).alias("role"), inner(span, form.opening, form.closing).alias("text"))).otherwise(out)
        return F.struct(out["role"].alias("role"), unescape(out["text"], template).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit("(?s)" + "|".join(spans)), F.lit(0)), turn)


def formatted_digest(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Lengths and SHA-256 digests of all turns and of the trained-on text, read
    back from the formatted output."""
    chats = format_chats(turns, template)
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescape(s["text"], template)), "")
    line = F.transform(F.col("read"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select("conv_id", "order_ok", "formatted", read_chats(F.col("formatted"), template).alias("read"),
                        trained.alias("trained")).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "order_ok")
