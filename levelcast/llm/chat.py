"""Chat formatting: conversations as marked-up text with a loss mask.

A template states, for each role, the strings that open and close a turn,
whether its text counts towards the training loss, and which roles may follow.
The roles so far drive a finite-state machine that marks conversations whose
turns are out of order. Control strings inside a turn's text are broken up by a
backslash, which is undone on reading, so no text can forge a turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    opens: str
    closes: str
    in_loss: bool
    next_roles: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """Roles by name, and the strings around the name of any other role."""

    roles: dict[str, Role]
    first_roles: tuple[str, ...]
    other_opens: str = "[ROLE]"
    other_named: str = "[/ROLE]"
    other_closes: str = "</s>"

    def __post_init__(self):
        controls = self.controls()
        heads = {c[0] for c in controls}
        if any(len(c) < 2 or "\\" in c or heads & set(c[1:]) for c in controls):
            raise ValueError("control strings need two characters or more, no backslash, and "
                             "first characters that occur nowhere else in them")

    def controls(self) -> list[str]:
        own = [s for r in self.roles.values() for s in (r.opens, r.closes)]
        return sorted({*own, self.other_opens, self.other_named, self.other_closes} - {""})

    def closers(self) -> list[str]:
        return sorted({*(r.closes for r in self.roles.values()), self.other_closes})


INSTRUCTIONS = Template(
    roles={
        "system": Role("[SYS]", "[/SYS]", False, ("user",)),
        "user": Role("[INST]", "[/INST]", False, ("assistant",)),
        "assistant": Role("[ANS]", "</s>", True, ("user",)),
    },
    first_roles=("system", "user"),
)


def escape(text: Column, template: Template) -> Column:
    """``text`` with backslashes doubled and one put into every control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in template.controls():
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` is the text in order, each piece with its ``loss`` flag;
    ``formatted`` is all of it; ``valid`` says whether the roles follow the
    template. Null roles and texts count as empty, a null turn comes first,
    equal turn numbers are ordered by role and text, repeated rows are repeated
    turns, and rows without conv_id form one conversation.
    """
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def by_role(turn: Column, of, other: Column) -> Column:
        value = None
        for name, role in template.roles.items():
            is_role = turn["role"] == name
            value = F.when(is_role, F.lit(of(role))) if value is None else value.when(is_role, F.lit(of(role)))
        return value.otherwise(other)

    def segments(turn: Column) -> Column:
        named = F.concat(F.lit(template.other_opens), escape(turn["role"], template),
                         F.lit(template.other_named))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(by_role(turn, lambda r: r.opens, named), F.lit(False)),
                       piece(escape(turn["text"], template), by_role(turn, lambda r: r.in_loss, F.lit(False))),
                       piece(by_role(turn, lambda r: r.closes, F.lit(template.other_closes)), F.lit(False)))

    # The machine's state is the last role; "!" stands for a turn out of order.
    moves = {f"\n{name}": name for name in template.first_roles} | {
        f"{name}\n{after}": after for name, role in template.roles.items() for after in role.next_roles}
    table = F.create_map(*(F.lit(x) for move in moves.items() for x in move))
    state = F.aggregate("turns", F.lit(""), lambda state, turn: F.coalesce(
        F.try_element_at(table, F.concat(state, F.lit("\n"), turn["role"])), F.lit("!")))
    rows = rows.select("conv_id", (state != "!").alias("valid"),
                       F.flatten(F.transform("turns", segments)).alias("segments"))
    return rows.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    ends = "|".join(map(re.escape, template.closers()))
    parts = F.filter(F.split(formatted, f"(?<={ends})"), lambda part: part != "")

    def turn(part: Column) -> Column:
        length = F.char_length(part)
        inner = lambda opens, closes: unescape(F.substring(
            part, F.lit(len(opens) + 1), length - len(opens) - len(closes)))
        named = F.instr(part, template.other_named)
        role = unescape(F.substring(part, F.lit(len(template.other_opens) + 1),
                                    named - len(template.other_opens) - 1))
        skipped = named + len(template.other_named) - 1
        value = F.struct(role.alias("role"), unescape(F.substring(
            part, skipped + 1, length - skipped - len(template.other_closes))).alias("text"))
        for name, r in template.roles.items():
            value = F.when(F.startswith(part, F.lit(r.opens)), F.struct(
                F.lit(name).alias("role"), inner(r.opens, r.closes).alias("text"))).otherwise(value)
        return value

    return F.transform(parts, turn)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Format ``turns`` and digest what can be read back from each conversation."""
    rows = format_conversations(turns, template).select(
        "conv_id", "valid", "formatted", read_turns(F.col("formatted"), template).alias("read"),
        unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                          lambda s: s["text"]), "")).alias("learned"))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
