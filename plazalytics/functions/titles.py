"""Operation type and join name derived from a plaza page title.

A title looks like ``Karvale (East) (BOT (Toll))``: the operation type is the
last parenthesised text up to its first ``)`` and the join name is the text
before the first parenthesised group, keeping one single-word qualifier such
as ``(East)``. Examples:

==================================  =================  ================
title                               operation type     join name
==================================  =================  ================
``Alder (BOT (Toll))``              ``BOT (Toll``      ``Alder``
``Birch (East) (Public Funded)``    ``Public Funded``  ``Birch (East)``
``Elm (Old Road) (OMT)``            ``OMT``            ``Elm``
``Fir``                             null               null
==================================  =================  ================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plazalytics.functions import text

TYPE_GROUP = r"\(([^)]+)\)*"
BASE_NAME = r"(?U)([^(]+?)\s*\([^)]*\)"
QUALIFIER = r"(?U)\(\w+\)"


def operation_type(title: Column) -> Column:
    """Group 1 of the last non-overlapping match of ``\\(([^)]+)\\)*``, or null."""
    return text.last_group(title, TYPE_GROUP)


def join_name(title: Column, op_type: Column) -> Column:
    """Name used to join a page to its listing row.

    1. delete every occurrence of the operation type from the title;
    2. base = text before the first closed ``(...)`` group, trimmed;
    3. delete every occurrence of base from what is left;
    4. if a single-word group such as ``(East)`` remains, append the first one.
    Null when the type or the base is missing.
    """
    rest = F.replace(title, op_type, F.lit(""))
    base = text.strip_ws(text.first_group(rest, BASE_NAME))
    remainder = F.replace(rest, base, F.lit(""))
    qualifier = text.first_match(remainder, QUALIFIER)
    name = F.when(qualifier.isNotNull(), F.concat(base, F.lit(" "), qualifier)).otherwise(base)
    return F.when(op_type.isNotNull() & base.isNotNull(), name)


def report_type(op_type: Column) -> Column:
    """Type as reported: ``(Toll`` removed, digit runs -> ``Unknown``, no white space."""
    return text.normalize_type(text.strip_toll_marker(op_type))
