"""Format conversations as training text, with the parts to learn marked.

A template states, per role, the marks around a turn, whether its text is
learned, and which role may follow which. Marks inside a text are escaped with
a backslash after their first character, so a user cannot open or close a turn,
and the text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks start with one of `<[` and hold neither of these again."""

    marks: Mapping[str, tuple[str, str]]  #: role: before and after its text
    named: tuple[str, str, str]  #: any other role: before its name, between name and text, after the text
    learned: frozenset[str]  #: roles whose texts count in the loss
    follows: Mapping[str | None, frozenset[str]]  #: role (None at the start): roles that may come next

    def endings(self) -> str:
        """Pattern of what follows the first character in any of the marks."""
        marks = {m for pair in self.marks.values() for m in pair} | set(self.named)
        return "(?:" + "|".join(re.escape(m[1:]) for m in sorted(marks)) + ")"


INSTRUCTIONS = Template(
    marks={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    named=("[ROLE]", "[:]", "[/ROLE]"),
    learned=frozenset({"assistant"}),
    follows={None: frozenset({"system", "user"}), "system": frozenset({"user"}),
             "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})


def escaped(text: Column, template: Template) -> Column:
    """The text with one more backslash in everything that reads as a mark, escaped or not."""
    return F.regexp_replace(text, r"(?<=[<\[])(?=\\*" + template.endings() + ")", r"\\")


def unescaped(text: str, template: Template) -> str:
    """The text behind an escaped one."""
    return re.sub(r"(?<=[<\[])\\(?=\\*" + template.endings() + ")", "", text)


def chat_segments(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Every turn as three segments: (conv_id, position, part, text, loss, in_order).

    turns: conv_id, turn, role and text; other columns don't matter. Turns are
    ordered by turn, null first, then by role and text, and numbered from 0
    (position). Part 0 opens the turn, 1 is its escaped text, 2 closes it;
    joined in this order the texts are the formatted conversation. loss marks
    the texts to learn. in_order tells whether the role may follow the one
    before; a turn out of order is formatted all the same. A null role or text
    is empty. Rows without a conv_id make one conversation.

    A conversation's segments lie together in one partition, in order.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    state = F.lag("role").over(order)
    in_order = reduce(or_, (state.eqNullSafe(F.lit(last)) & F.col("role").isin(*after)
                            for last, after in template.follows.items()))
    named, then, end = map(F.lit, template.named)
    before, after = F.concat(named, escaped(F.col("role"), template), then), end
    for name, (opening, closing) in template.marks.items():
        before = F.when(F.col("role") == name, F.lit(opening)).otherwise(before)
        after = F.when(F.col("role") == name, F.lit(closing)).otherwise(after)
    parts = [(before, F.lit(False)), (escaped(F.col("text"), template), F.col("role").isin(*template.learned)),
             (after, F.lit(False))]
    segments = F.array(*(F.struct(F.lit(i).alias("part"), t.alias("text"), loss.alias("loss"))
                         for i, (t, loss) in enumerate(parts)))
    return (rows.select("conv_id", (F.row_number().over(order) - 1).cast("long").alias("position"),
                        "role", "text", in_order.alias("in_order"))
            .select("conv_id", "position", "in_order", F.inline(segments))
            .select("conv_id", "position", "part", "text", "loss", "in_order"))


def role_of(opening: str, template: Template) -> str:
    """The role behind a turn's first segment."""
    for role, (mark, _) in template.marks.items():
        if opening == mark:
            return role
    before, between, _ = template.named
    return unescaped(opening[len(before):-len(between)], template)
