"""Column functions that pick structure out of page markup with regexes.

The pages are read with Java regexes over the whole document string instead
of a DOM parser, so the work stays in the JVM and vectorises over all pages
of a partition. Tag names and the ``class`` attribute name match in any
case; class *values* match as whitespace-separated tokens, case-sensitive.
Tables that nest other tables, or cells that span rows or columns, are
detected and rejected rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plazalytics.functions import text


def _class_token(name: str) -> str:
    """Regex for a ``class`` attribute whose value holds ``name`` as a token."""
    return (
        r"\s(?i:class)\s*=\s*(?:"
        rf'"(?:[^"]*\s)?{name}(?:\s[^"]*)?"'
        rf"|'(?:[^']*\s)?{name}(?:\s[^']*)?'"
        rf"|{name}(?=[\s/>]))"
    )


# Content of the first element whose class holds PA15, up to its closing tag.
TITLE_BLOCK = rf"(?s)<([A-Za-z][A-Za-z0-9]*)(?=[\s/>])[^>]*?{_class_token('PA15')}[^>]*>(.*?)</(?i:\1)\s*>"
# The same element's start tag and all that follows it.
TITLE_REST = rf"(?s)<([A-Za-z][A-Za-z0-9]*)(?=[\s/>])[^>]*?{_class_token('PA15')}[^>]*>(.*)$"
# Content of the first <p> (closed, or running to the end of the block).
FIRST_P = r"(?s)<(?i:p)(?=[\s/>])[^>]*>(.*?)(?:</(?i:p)\s*>|$)"
# Content of the first <lable> (sic: the pages spell the tag this way).
FIRST_LABLE = r"(?s)<(?i:lable)(?=[\s/>])[^>]*>(.*?)</(?i:lable)\s*>"

# Content of each table whose class holds tollinfotbl, up to the first </table>.
INFO_TABLE = rf"(?s)<(?i:table)(?=[\s/>])[^>]*?{_class_token('tollinfotbl')}[^>]*>(.*?)</(?i:table)\s*>"
# One table row: from <tr ...> up to </tr>, the next <tr>, or the end of the table.
TABLE_ROW = r"(?s)<(?i:tr)(?=[\s/>])[^>]*>(.*?)(?=<(?i:/?tr)(?=[\s/>])|$)"
# Inner markup of one cell: after <td>/<th> up to the next cell or row boundary.
TABLE_CELL = r"(?s)<(?i:t[dh])(?=[\s/>])[^>]*>(.*?)(?=<(?i:/?t[dh]|/?tr|/?table)(?=[\s/>])|$)"
HEADER_CELL = r"(?i)<th(?=[\s/>])"
NESTED_TABLE = r"(?i)<table(?=[\s/>])"
SPAN_ATTR = r"(?i)<[^>]*\s(?:colspan|rowspan)\s*="

# Script, style and comment blocks, whose content is not markup.
OPAQUE_BLOCKS = r"(?s)<(?i:script)(?=[\s/>]).*?</(?i:script)\s*>|<(?i:style)(?=[\s/>]).*?</(?i:style)\s*>|<!--.*?-->"

# Listing grid: bare lower-case <tr> rows and bare <td> cells, raw inner text.
LISTING_ROW = r"(?s)<tr>(.*?)</tr>"
LISTING_CELL = r"(?s)<td>(.*?)</td>"

# Query parameter that carries the plaza id in a page URL.
PLAZA_ID_PARAM = "TollPlazaID"


def without_opaque_blocks(html: Column) -> Column:
    """The document without script, style and comment blocks."""
    return F.regexp_replace(html, F.lit(OPAQUE_BLOCKS), F.lit(""))


def title_block(html: Column) -> Column:
    """Inner markup of the first PA15 element, up to the closing tag that belongs to it.

    Where elements of the same name stand inside, their opening and closing
    tags are counted to find the element's own end.
    """
    name = text.first_group(html, TITLE_BLOCK, 1)
    short = text.first_group(html, TITLE_BLOCK, 2)
    tag = lambda opening: F.concat(F.lit(opening), name, F.lit(r"(?=[\s/>])"))
    parts = F.split(text.first_group(html, TITLE_REST, 2), F.concat(F.lit("(?i)(?=</?"), name, F.lit(r"[\s/>])")), -1)

    def step(done: Column, part: Column) -> Column:
        depth = done["depth"] + F.when(F.regexp_like(part, tag("(?i)^<")), 1).when(F.regexp_like(part, tag("(?i)^</")), -1).otherwise(0)
        inside = (done["depth"] > 0) & (depth > 0)
        return F.struct(
            F.when(inside, depth).otherwise(0).alias("depth"),
            F.when(inside, F.concat(done["text"], part)).otherwise(done["text"]).alias("text"),
        )

    whole = F.aggregate(parts, F.struct(F.lit(1).alias("depth"), F.lit("").alias("text")), step, lambda done: done["text"])
    return F.when(F.regexp_like(short, tag("(?i)<")), whole).otherwise(short)


def title_markup(html: Column) -> Column:
    """Inner markup of the first <lable> in the first <p> of the first PA15 element.

    Null when any of the three is missing.
    """
    para = text.first_group(title_block(html), FIRST_P)
    return text.first_group(para, FIRST_LABLE)


def title_text(html: Column) -> Column:
    """Title text of a page: :func:`title_markup` with tags removed and entities decoded."""
    return text.decode_entities(text.strip_tags(title_markup(html)))


def info_tables(html: Column) -> Column:
    """Array of the inner markup of the tollinfotbl tables, in page order."""
    return F.regexp_extract_all(html, F.lit(INFO_TABLE), F.lit(1))


def table_rows(table: Column) -> Column:
    """Array of the inner markup of each row of one table."""
    return F.regexp_extract_all(table, F.lit(TABLE_ROW), F.lit(1))


def row_cells(row: Column) -> Column:
    """Array of the inner markup of each cell of one row."""
    return F.regexp_extract_all(row, F.lit(TABLE_CELL), F.lit(1))


def has_header_cell(row: Column) -> Column:
    """True when a row holds a <th> cell."""
    return row.rlike(HEADER_CELL)


def is_unsupported_table(table: Column) -> Column:
    """True when a table nests another table or has spanning cells."""
    return table.rlike(NESTED_TABLE) | table.rlike(SPAN_ATTR)


def url_plaza_id(url: Column) -> Column:
    """Plaza id from the ``TollPlazaID`` query parameter (exact name).

    Null when the parameter is absent, not all digits or beyond 64 bits.
    """
    v = F.try_parse_url(url, F.lit("QUERY"), F.lit(PLAZA_ID_PARAM))
    return F.when(v.rlike(r"^[0-9]+$"), v.try_cast("long"))


def listing_rows(grid: Column) -> Column:
    return F.regexp_extract_all(grid, F.lit(LISTING_ROW), F.lit(1))


def listing_cells(row: Column) -> Column:
    return F.regexp_extract_all(row, F.lit(LISTING_CELL), F.lit(1))
