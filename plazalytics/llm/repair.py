"""Repairing the structure of conversations with the cheapest edits.

A conversation is sound if it is empty or an optional system turn followed by
pairs of a user's and an assistant's turn. The cheapest edits that make it so
are the shortest path through a graph of its turns. A path's length is one whole
number: the cost stands in its high digits, and the letters of the edits stand
below, the first one highest, each in a place of fixed width; places not yet
used are zero. The smallest number is thus the cheapest path, and of equally
cheap ones the first by its letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of edits by letter: delete, insert, keep, rerole; and of each turn that stays though it is cut off.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
KEPT_TRUNCATED = 1
#: Digits of the letters, in their order; zero stands for the end.
DIGITS = {letter: k for k, letter in enumerate(sorted(COSTS), 1)}
DIGIT_BITS = 3
#: Who spoke last -> who may speak next; nobody yet, or the assistant, may end a conversation.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Turns between two looks for letters that all paths share.
TURNS_AT_ONCE = 64
WHITE = " \t\n\v\f\r"
#: What a sentence ends with.
STOPS = (".", "!", "?")


def _shared_letters(paths: dict[str, tuple[int, int]], width: int) -> tuple[str, dict[str, tuple[int, int]]]:
    """Takes off the letters that all paths begin with, so that numbers stay short in long conversations."""
    letters = [path & ((1 << width) - 1) for path, _ in paths.values()]
    apart = max(x ^ letters[0] for x in letters).bit_length()
    n = min((width - apart) // DIGIT_BITS, *(length for _, length in paths.values()))
    names = {digit: letter for letter, digit in DIGITS.items()}
    taken = "".join(names[letters[0] >> (width - DIGIT_BITS * k) & 7] for k in range(1, n + 1))
    rest = (1 << (width - DIGIT_BITS * n)) - 1
    return taken, {
        last: ((path >> width << width) | ((path & rest) << (DIGIT_BITS * n)), length - n) for last, (path, length) in paths.items()
    }


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the edits for turns given as role, whether it must go, and whether it is truncated.

    ``D`` deletes a turn, ``I`` inserts one, ``K`` keeps one and ``R`` makes it a user's
    or an assistant's turn.
    """
    done, width = "", 0
    paths = {"": (0, 0)}  # who spoke last -> shortest path and its number of letters

    def step(found: dict, path: tuple[int, int], letter: str, last: str, more: int = 0) -> None:
        number, length = path
        number += ((COSTS[letter] + more) << width) + (DIGITS[letter] << (width - DIGIT_BITS * (length + 1)))
        found[last] = min(found.get(last, (number, length + 1)), (number, length + 1))

    def insert(paths: dict) -> dict:
        """At most two turns inserted in a row: more would lead back to where the path was."""
        for _ in range(2):
            found = dict(paths)
            for last, path in paths.items():
                for role in NEXT[last]:
                    if role in ROLES:
                        step(found, path, "I", role)
            paths = found
        return paths

    for at in range(0, max(len(turns), 1), TURNS_AT_ONCE):
        some = turns[at : at + TURNS_AT_ONCE]
        wider = DIGIT_BITS * (max(length for _, length in paths.values()) + 3 * len(some) + 2)
        paths = {last: (_widened(path, width, wider), length) for last, (path, length) in paths.items()}
        width = wider
        for role, must_go, truncated in some:
            found: dict[str, tuple[int, int]] = {}
            for last, path in insert(paths).items():
                step(found, path, "D", last)
                if not must_go:
                    if role[:1] and role[:1] in NEXT[last]:
                        step(found, path, "K", role[:1], KEPT_TRUNCATED * truncated)
                    for new in set(NEXT[last]) & set(ROLES):
                        step(found, path, "R", new, KEPT_TRUNCATED * truncated)
            paths = found
        if at + TURNS_AT_ONCE < len(turns):
            taken, paths = _shared_letters(paths, width)
            done += taken
    final = insert(paths)
    best = min(final[last] for last in ENDS if last in final)
    rest, _ = _shared_letters({"": best}, width)
    return best[0] >> width, done + rest


def _widened(path: int, width: int, wider: int) -> int:
    """The same path with room for more, or fewer, letters."""
    letters = path & ((1 << width) - 1)
    return (path >> width << wider) | (letters << (wider - width) if wider >= width else letters >> (width - wider))


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The sound conversation that the edits make of turns given as role and text."""
    rest, made = iter(turns), []
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES["a" if made and made[-1][0][:1] == "u" else "u"]
        made.append((role, text))
    return made


def examine(turns: list[tuple[str, str]]) -> tuple[list[str], int, str, list[tuple[str, str]]]:
    """First fault of each turn (or ""), and cost, letters and result of the cheapest edits."""
    faults, seen = [], set()
    for turn in turns:
        said = turn[1].rstrip(WHITE)
        faults.append("blank" if not said else "duplicate" if turn in seen else "" if said.endswith(STOPS) else "truncated")
        seen.add(turn)
    marked = [(role, fault in ("blank", "duplicate"), fault == "truncated") for (role, _), fault in zip(turns, faults, strict=True)]
    cost, letters = cheapest_edits(marked)
    return faults, cost, letters, apply_edits(turns, letters)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation with its faults and its repaired turns.

    Returns ``id_col``, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` (turns whose first fault this is),
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit`` (letters of the cheapest edits) and ``turns`` (array of structs ``role``,
    ``text``). Turns are ordered by number (null first), then role, then text; null
    roles and texts are empty; repeated rows are repeated turns. A conversation is
    one training example, so all its turns come together in one row.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(turn_col).cast("bigint").alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
        ).alias("t"),
    )
    numbers = F.col("t.turn")
    gaps = F.max(numbers) - F.min(numbers) + 1 - F.size(F.collect_set(numbers))
    whole = rows.groupBy("id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), F.sort_array(F.collect_list("t")).alias("turns"))
    spoken = whole.select("id", "gaps", F.transform("turns", lambda t: t["role"]).alias("roles"), F.transform("turns", lambda t: t["text"]).alias("texts"))
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    allowed = {last + role for last, following in NEXT.items() if last for role in following}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, audits, repaired = [], [], []
            for roles, texts in zip(batch.column("roles"), batch.column("texts"), strict=True):
                roles = roles.as_py()
                faults, cost, letters, made = examine(list(zip(roles, texts.as_py(), strict=True)))
                illegal = sum(a[:1] + b[:1] not in allowed for a, b in zip(roles, roles[1:], strict=False))
                counts.append([*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost])
                audits.append(letters)
                repaired.append([{"role": role, "text": text} for role, text in made])
            numbers = [pa.array([c[k] for c in counts], pa.int64()) for k in range(5)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("gaps"), *numbers, pa.array(audits, pa.string()), pa.array(repaired, pa.list_(turn))],
                ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"],
            )

    kind = spoken.schema["id"].dataType.simpleString()
    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
    return spoken.mapInArrow(run, f"id {kind}, {counts}, audit string, turns array<struct<role:string,text:string>>").withColumnRenamed("id", id_col)
