"""Chat formatting: conversations to marked text with a loss flag for every part.

A template declares how each role's turns are marked, whether their text counts for
the loss, and which role may follow which. The roles' order is checked by a finite-state machine
whose states are the roles. The text of a turn can hold anything: where it
would read as one of the template's marks, a backslash splits the mark, and
backslashes are doubled, so the formatted text can be read back exactly.

Everything is a DataFrame expression.
"""

from __future__ import annotations

import dataclasses
import re

from pyspark.sql import Column, DataFrame, functions as F

from tillstar.llm.native import let


@dataclasses.dataclass(frozen=True)
class Turn:
    open: str
    close: str
    loss: bool = False


@dataclasses.dataclass(frozen=True)
class Template:
    """``turns``: marks by role. ``other``: marks for any other role, whose name stands between
    ``other.open`` and ``name_end``. ``follows``: the roles that may come after each role; the
    empty role stands for the start. ``ends``: roles that may end a conversation."""

    turns: dict[str, Turn]
    other: Turn
    name_end: str
    follows: dict[str, tuple[str, ...]]
    ends: tuple[str, ...]

    def __post_init__(self):
        marks = self.marks()
        if any(not m or "\\" in m for m in marks):
            raise ValueError("marks must not be empty or hold a backslash")
        for a in marks:
            for b in marks:
                if any(b.startswith(a[i:]) or a[i:].startswith(b) for i in range(int(a == b), len(a))):
                    raise ValueError(f"{a!r} and {b!r} could be mistaken where they meet")
        opens = [t.open for t in (*self.turns.values(), self.other)]
        if len(set(opens)) < len(opens):
            raise ValueError("every kind of turn needs its own opening mark")

    def marks(self) -> list[str]:
        every = [m for t in (*self.turns.values(), self.other) for m in (t.open, t.close)]
        return sorted({*every, self.name_end})


#: Instruction marks; only what the assistant says counts for the loss.
INSTRUCTIONS = Template(
    turns={"system": Turn("<<SYS>>", "<</SYS>>"), "user": Turn("[INST]", "[/INST]"),
           "assistant": Turn("<s>", "</s>", loss=True)},
    other=Turn("[ROLE]", "[/ROLE]"), name_end="[SAYS]",
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    ends=("assistant",))


def escape(text: Column, template: Template = INSTRUCTIONS) -> Column:
    """The text with every mark split and every backslash doubled."""
    starts = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in template.marks())
    return F.regexp_replace(text, rf"\\|{starts}", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _segments(turn: Column, template: Template) -> Column:
    """The parts of one turn, each with its loss flag."""
    part = lambda text, loss=False: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    said = escape(turn["text"], template)
    out = F.array(part(F.concat(F.lit(template.other.open), escape(turn["role"], template), F.lit(template.name_end))),
                  part(said, template.other.loss), part(F.lit(template.other.close)))
    for role, marks in template.turns.items():
        out = F.when(turn["role"] == role, F.array(
            part(F.lit(marks.open)), part(said, marks.loss), part(F.lit(marks.close)))).otherwise(out)
    return out


def _in_order(turns: Column, template: Template) -> Column:
    """Runs the role machine; null is its state after a step that is not allowed."""
    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for role, nexts in template.follows.items():
            allowed = F.when(state == role, turn["role"].isin(*nexts)).otherwise(allowed)
        return F.when(allowed, turn["role"])

    return F.aggregate(turns, F.lit(""), step, lambda state: F.coalesce(state.isin(*template.ends), F.lit(False)))


def format_chats(rows: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """(conv_id, in_order, segments, formatted), one row for each conv_id of ``rows``.

    ``rows`` has conv_id, turn, role and text, one row a turn; other columns are ignored. Turns
    are put in order of ``turn``, then role and text; null turns come first, and repeated
    rows all stay. Null roles and texts are empty. Rows without conv_id form one conversation.
    segments are (text, loss) in order and join to ``formatted``. in_order tells if the role
    machine accepts the turns; a conversation that it rejects is formatted all the same."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: _segments(t, template)))
    cut = chats.select("conv_id", _in_order(F.col("turns"), template).alias("in_order"), segments.alias("segments"))
    return cut.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) that a formatted text holds."""
    kinds = [*template.turns.items(), ("", template.other)]
    pattern = "(?s)" + "|".join(f"{re.escape(t.open)}.*?{re.escape(t.close)}" for _, t in kinds)

    def read(turn: Column) -> Column:
        out = F.lit(None)
        for role, marks in kinds:
            body = F.substring(turn, F.lit(len(marks.open) + 1), F.length(turn) - len(marks.open + marks.close))
            name, text = F.lit(role), body
            if not role:
                name = F.substring_index(body, template.name_end, 1)
                text = F.substring(body, F.length(name) + len(template.name_end) + 1, F.length(body))
            out = F.when(F.startswith(turn, F.lit(marks.open)), F.struct(
                unescape(name).alias("role"), unescape(text).alias("text"))).otherwise(out)
        return out

    return let(F.regexp_extract_all(formatted, F.lit(pattern), F.lit(0)), lambda found: F.transform(found, read))
