"""Formatting conversations for training, with a loss flag for every piece of text.

A template says how turns are marked, which roles are learned and in which
order roles may speak. A conversation becomes a list of segments; joined, they
are the training text, and the flags of the segments are its loss mask. Control
strings inside texts are escaped, so that no text can end its turn or start
another, and the original turns can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _who_may_follow() -> dict[str, tuple[str, ...]]:
    return {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


@dataclass(frozen=True)
class Template:
    """How turns are written. Control strings have the form ``<|name|>``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    #: Stands for a line break inside a role's name, which a line break ends.
    role_break: str = "<|br|>"
    learned: tuple[str, ...] = ("assistant",)
    #: For each role, and "" for the beginning, the roles that may speak next.
    order: dict[str, tuple[str, ...]] = field(default_factory=_who_may_follow)
    #: Roles that may have the last word.
    last: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escape(text: Column) -> Column:
    r"""Puts one more backslash between ``<`` and ``|``, so that ``<|`` marks control strings only."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def in_order(roles: Column, template: Template = CHAT) -> Column:
    """Whether a state machine over the roles of a conversation ends where the template lets it end."""
    wrong = "\n"  # a state that nothing leaves
    steps = [x for role, following in template.order.items() for then in following for x in (F.lit(f"{role}\n{then}"), F.lit(then))]
    step = lambda state, role: F.coalesce(F.try_element_at(F.create_map(*steps), F.concat(state, F.lit("\n"), role)), F.lit(wrong))
    return F.aggregate(roles, F.lit(""), step).isin(*template.last)


def format_conversations(
    turns: DataFrame,
    template: Template = CHAT,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``id_col``, ``segments`` (array of structs ``text``, ``loss``) and ``valid``.

    Turns are ordered by number (null first), then role, then text; repeated
    rows are repeated turns. Null roles and texts are empty. A conversation whose
    roles speak out of order is formatted all the same, with ``valid`` false. It is
    one training example, so all its turns come together in one row.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
        ).alias("t"),
    )
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(t: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit(template.role_break))
        marked = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            marked(F.concat(F.lit(template.start), role, F.lit("\n")), F.lit(False)),
            marked(escape(t["text"]), t["role"].isin(*template.learned)),
            marked(F.lit(template.end + "\n"), F.lit(False)),
        )

    return whole.select(
        F.col("id").alias(id_col),
        F.flatten(F.transform("turns", segments)).alias("segments"),
        in_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
    )


def training_text(segments: Column) -> Column:
    """The text that a model sees."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: Template = CHAT) -> Column:
    """The turns (array of structs ``role``, ``text``) that a training text was made from."""
    parts = F.split(text, rf"\Q{template.end}\E\n", -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last end mark

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        named = F.substring(role, len(template.start) + 1, F.char_length(role))
        said = F.substring(part, F.char_length(role) + 2, F.char_length(part))
        return F.struct(unescape(F.replace(named, F.lit(template.role_break), F.lit("\n"))).alias("role"), unescape(said).alias("text"))

    return F.transform(turns, turn)
