"""Scalar column functions for the values scraped from plaza listings and pages.

Every function maps Column -> Column and stays inside Spark's built-in
expressions, so it runs in the JVM next to the scan with no Python worker.

Regex notes: patterns ported from Python-style parsing use ``(?U)`` where the
original semantics rely on Unicode ``\\s``/``\\w``; the report normalisation
(digits -> ``Unknown``, white space removal) is ASCII like Spark's own regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the characters a Unicode-aware trim removes (tab to carriage return,
# the file/group/record/unit separators, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cell values that mean "no value" on the detail pages.
NULL_TOKENS = ("", "NA", "N/A")

# A cell made only of digits, thousands commas and one optional decimal part.
NUMERIC_WITH_COMMAS = r"^[0-9,]*[0-9][0-9,]*(\.[0-9]+)?$"

# Lenient integer: optional spaces, optional sign, digits, optional fraction.
LENIENT_INT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$"

DATE_TOKEN = r"[0-9]{2}-[A-Za-z]+-[0-9]{4}"
DIGIT_RUN = r"[0-9]+"

MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
# ``31-03-2024``, ``31-Mar-2024`` or ``31-March-2024``; use it without regard to case.
WRITTEN_DATE = rf"(?<![0-9])([0-9]{{2}})-([0-9]{{2}}|{'|'.join(f'{m}|{m[:3]}' for m in MONTHS)})-([0-9]{{4}})(?![0-9])"


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def first_match(c: Column, pattern: str) -> Column:
    """Whole text of the first match of ``pattern``; null when there is none."""
    return F.regexp_substr(c, _lit(pattern))


def first_group(c: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; null when there is none.

    ``regexp_extract`` returns '' on a miss, which would turn "absent" into
    "empty"; taking element 0 of ``regexp_extract_all`` keeps the null.
    """
    return F.get(F.regexp_extract_all(c, _lit(pattern), F.lit(group)), 0)


def last_group(c: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the last non-overlapping match, or null."""
    return F.try_element_at(F.regexp_extract_all(c, _lit(pattern), F.lit(group)), F.lit(-1))


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's plain ``trim`` only strips spaces).

    A character-set trim over :data:`WHITESPACE`; no regex runs.
    """
    return F.btrim(c, F.lit(WHITESPACE))


def strip_tags(c: Column) -> Column:
    """Remove markup tags, keeping the text between them (no work without a ``<``)."""
    return F.when(F.instr(c, "<") > 0, F.regexp_replace(c, r"<[^>]*>", "")).otherwise(c)


def decode_entities(c: Column) -> Column:
    """Decode HTML character references such as ``&amp;`` and ``&#39;``.

    Uses the commons-text unescaper that ships with Spark. Only text holding
    an ``&`` makes the (reflective) call; ``reflect`` would also render a null
    argument as the text ``'null'``, which the guard avoids.
    """
    return F.when(
        F.instr(c, "&") > 0,
        F.call_function(
            "reflect",
            F.lit("org.apache.commons.text.StringEscapeUtils"),
            F.lit("unescapeHtml4"),
            c,
        ),
    ).otherwise(c)


def markup_text(c: Column) -> Column:
    """Text of a fragment of markup: tags removed, then entities decoded, then trimmed."""
    return strip_ws(decode_entities(strip_tags(c)))


def value_of_text(t: Column) -> Column:
    """A cell's text read as a value: empty/``NA``/``N/A`` -> null, numeric commas dropped.

    ``1,20,000`` -> ``120000``; ``1,234.56 (as on ...)`` and ``Nil`` are kept as written.
    Use it on a bound value (a column or lambda variable): ``t`` is referenced
    several times.
    """
    return (
        F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string"))
        .when((F.instr(t, ",") > 0) & t.rlike(NUMERIC_WITH_COMMAS), F.replace(t, F.lit(","), F.lit("")))
        .otherwise(t)
    )


def cell_value(c: Column) -> Column:
    """A table cell's markup read as a value (see :func:`markup_text`, :func:`value_of_text`)."""
    return F.get(F.transform(F.array(markup_text(c)), value_of_text), 0)


def texts_of(cells: Column) -> Column:
    """Element-wise :func:`markup_text` over an array of cell markup, in one pass."""
    return F.transform(cells, markup_text)


def values_of(texts: Column) -> Column:
    """Element-wise :func:`value_of_text` over an array of cell texts."""
    return F.transform(texts, value_of_text)


def id_from_markup(c: Column) -> Column:
    """First digit run anywhere in the markup (attributes included), as a long.

    Null when there is no digit run or it does not fit a signed 64-bit integer.
    """
    return first_match(c, DIGIT_RUN).try_cast("long")


def anchor_text(c: Column) -> Column:
    """Text between the first ``'> '`` and the next ``'<'``; null without it. Not trimmed."""
    return first_group(c, r"(?s)> (.*?)<")


def date_token(c: Column) -> Column:
    """First ``dd-Month-yyyy`` token as text, unvalidated (``31-Feb-2014`` is kept)."""
    return first_match(c, DATE_TOKEN)


def written_date(c: Column) -> Column:
    """First :data:`WRITTEN_DATE` of a text as a date; null without one, or if there is no such day."""
    part = lambda i: first_group(c, f"(?i){WRITTEN_DATE}", i)
    month = F.lower(part(2))
    number = F.coalesce(*[F.when(month.isin(name, name[:3]), F.lit(f"{i:02}")) for i, name in enumerate(MONTHS, 1)], month)
    return F.concat_ws("-", part(3), number, part(1)).try_cast("date")


def first_digits(c: Column) -> Column:
    """First run of digits as text, leading zeros kept.

    Deliberately lossy, as the source data is read: ``1,234.56`` gives ``1`` and a
    phone ``+91-555`` gives ``91``.
    """
    return first_match(c, DIGIT_RUN)


def contact_name(c: Column) -> Column:
    """Trimmed text before the first ``/``; null when there is no ``/``."""
    return F.when(F.instr(c, "/") > 0, strip_ws(F.substring_index(c, "/", 1)))


def lenient_int(c: Column) -> Column:
    """Integer part of a plain decimal string; anything else becomes 0.

    ``'450.75'`` -> 450, ``'-3.9'`` -> -3, ``'12 Cr'``/``'1,234'``/null -> 0, and
    values outside the 32-bit range -> 0.
    """
    digits = F.regexp_extract(c, LENIENT_INT, 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def strip_toll_marker(c: Column) -> Column:
    """Delete every ``(Toll`` from an operation type: ``BOT (Toll`` -> ``BOT ``."""
    return F.replace(c, F.lit("(Toll"), F.lit(""))


def normalize_type(c: Column) -> Column:
    """Report form of an operation type: digit runs -> ``Unknown``, white space removed."""
    return F.regexp_replace(F.regexp_replace(c, r"\d+", "Unknown"), r"\s+", "")


def slug(c: Column) -> Column:
    """Lower-case ``[a-z0-9_]`` identifier for a category, used as a column name."""
    s = F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def commissioning_year(c: Column) -> Column:
    """Last run of exactly four consecutive digits, as an int; null without one."""
    return last_group(c, r"(?<![0-9])([0-9]{4})(?![0-9])").cast("int")
