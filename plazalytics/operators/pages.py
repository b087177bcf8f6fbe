"""Detail pages: key, check and parse every landed page in one narrow pass.

``parse_pages`` turns each page row into one small row holding its status,
title fields, attribute sheet and non-blank tariff rows. Every step is a
column expression over the page itself, so parsing never shuffles; the html
column (the bulk of the table) is dropped right after. Exact copies of a page
row are removed *after* parsing, so the de-duplication shuffle moves parsed
rows of a few hundred bytes rather than whole documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazalytics.functions import markup, text, titles

# Attribute sheet labels as they appear on the pages, and the column each fills.
SHEET_LABELS = {
    "Date of fee notification": "fee_notification_date",
    "Commercial Operation Data": "commercial_operation_date",
    "Commercial Operation Date": "commercial_operation_date",
    "Fee Rule": "fee_rule",
    "Capital Cost of Project (in Rs. Cr.)": "capital_cost",
    "Cumulative Toll Revenue (in Rs. Cr.)": "revenue",
    "Concessions Period": "concession_period",
    "Design Capacity (PCU)": "design_capacity",
    "Traffic (PCU/day)": "traffic",
    "Target Traffic (PCU/day)": "target_traffic",
    "Name of Concessionaire / OMT Contractor": "operator",
    "Name / Contact Details of Incharge": "contact",
}
KNOWN_LABELS = tuple(SHEET_LABELS)

# Labels a page must carry to be accepted.
REQUIRED_LABELS = (
    "Date of fee notification",
    "Fee Rule",
    "Cumulative Toll Revenue (in Rs. Cr.)",
    "Traffic (PCU/day)",
    "Target Traffic (PCU/day)",
    "Name / Contact Details of Incharge",
)

# Reject reasons in the order they are tested; the first that applies wins.
REASONS = (
    "no_response",
    "no_id",
    "no_title",
    "missing_table",
    "unsupported_table",
    "no_fee_rows",
    "duplicate_label",
    "missing_label",
    "bad_title",
)

# Column naming each stored row's place (file, row index); see with_row_locator.
ROW_LOCATOR = "_row_locator"

ATTRIBUTE_COLUMNS = (
    "page_id",
    "fetched_at",
    "plaza_id",
    "plaza_name",
    "operation_type",
    "fee_notification_date",
    "commercial_operation_date",
    "fee_rule",
    "capital_cost",
    "revenue",
    "concession_period",
    "design_capacity",
    "traffic",
    "target_traffic",
    "operator",
    "contact_phone",
    "contact_name",
)

#: Reasons of pages rejected before their title, and before their tables, could be read.
UNTITLED = ("no_response", "no_id", "no_title")
UNREADABLE = (*UNTITLED, "missing_table", "unsupported_table")


def page_keys(pages: DataFrame) -> DataFrame:
    """Key each landed page by the plaza id in its URL, without reading the markup body.

    Columns: page_id, fetched_at, status_code, plaza_id, has_html (non-empty
    html) and html_present (non-null html). Copies of a page row are not
    removed here; see :func:`distinct_page_keys`.
    """
    return pages.select(
        "page_id",
        "fetched_at",
        "status_code",
        markup.url_plaza_id(F.col("url")).alias("plaza_id"),
        (F.col("html").isNotNull() & (F.length("html") > 0)).alias("has_html"),
        F.col("html").isNotNull().alias("html_present"),
    )


def distinct_page_keys(pages: DataFrame) -> DataFrame:
    """One row per distinct page_id of :func:`page_keys` (copies are identical rows)."""
    return page_keys(pages).dropDuplicates(["page_id"])


def _cells_map(headers: Column, values: Column, distinct_headers: Column) -> Column:
    """Map header -> cell, padding missing trailing cells with null.

    A header text that repeats keeps its first column; pages whose headers
    are all distinct (nearly all) take the direct ``map_from_arrays`` path.
    """
    padded = F.transform(headers, lambda h, j: F.get(values, j))
    entries = F.transform(headers, lambda h, j: F.struct(h.alias("k"), F.get(values, j).alias("v"), j.alias("j")))
    first = F.filter(entries, lambda e: F.array_position(headers, e["k"]) == e["j"] + 1)
    return F.when(distinct_headers, F.map_from_arrays(headers, padded)).otherwise(
        F.map_from_entries(F.transform(first, lambda e: F.struct(e["k"], e["v"])))
    )


def _grid(table: Column) -> Column:
    """A table as ``array<struct<th, cells>>``: per row, whether it has a header cell and its cells' markup."""
    return F.transform(
        markup.table_rows(table),
        lambda r: F.struct(markup.has_header_cell(r).alias("th"), markup.row_cells(r).alias("cells")),
    )


def tables_were_read() -> Column:
    """Whether a parsed page, accepted or not, got as far as having its tables read."""
    return F.col("reason").isNull() | ~F.col("reason").isin(*UNREADABLE)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Check and parse every page row; one output row per input row (copies kept).

    Columns: page_id, fetched_at, status_code, plaza_id, body_hash (a 128-bit
    digest of the html, to count distinct bodies without moving them),
    responded (status 200 with html), title, operation_type,
    plaza_name, normalized_type, sheet (label/value entries of the second
    table), fee_headers, fees (non-blank tariff rows with their original
    0-based position among data rows; null where the tables cannot be read), reason (first failing check, null
    when accepted) and status ('accepted'/'rejected').

    The work is staged in successive projections so that each regex over the
    document, a table or a row runs once; Spark keeps the stages apart rather
    than inlining (and repeating) the expensive expressions.
    """
    raw = F.col("html")
    carry = [c for c in (ROW_LOCATOR,) if c in pages.columns]
    s0 = pages.select(
        *carry,
        "page_id",
        "fetched_at",
        "status_code",
        markup.url_plaza_id(F.col("url")).alias("plaza_id"),
        (F.coalesce(F.col("status_code") == 200, F.lit(False)) & raw.isNotNull()).alias("_responded"),
        F.when(raw.isNotNull(), F.concat(F.md5(raw), F.sha1(raw))).alias("body_hash"),
        markup.without_opaque_blocks(raw).alias("_doc"),
    )
    html = F.col("_doc")
    s1 = s0.select(
        *carry,
        "page_id",
        "fetched_at",
        "status_code",
        "plaza_id",
        "_responded",
        "body_hash",
        markup.title_markup(html).alias("_lable"),
        markup.info_tables(html).alias("_tables"),
    )
    t1, t2 = F.get(F.col("_tables"), 0), F.get(F.col("_tables"), 1)
    s2 = s1.select(
        *carry,
        "page_id",
        "fetched_at",
        "status_code",
        "plaza_id",
        "body_hash",
        "_responded",
        text.decode_entities(text.strip_tags(F.col("_lable"))).alias("title"),
        (F.size("_tables") < 2).alias("_missing_table"),
        (markup.is_unsupported_table(t1) | markup.is_unsupported_table(t2)).alias("_bad_markup"),
        _grid(t1).alias("_g1"),
        _grid(t2).alias("_g2"),
    )
    s3 = s2.select(
        *carry,
        "page_id",
        "fetched_at",
        "status_code",
        "plaza_id",
        "body_hash",
        "_responded",
        "title",
        "_missing_table",
        "_bad_markup",
        titles.operation_type(F.col("title")).alias("operation_type"),
        F.transform("_g1", lambda r: text.texts_of(r["cells"])).alias("_t1"),
        F.transform("_g2", lambda r: text.texts_of(r["cells"])).alias("_t2"),
        F.exists("_g2", lambda r: (F.size(r["cells"]) != 2) | r["th"]).alias("_odd_sheet"),
    )
    data_rows = F.filter("_t1", lambda r, i: i > 0)

    def filled(t: Column) -> Column:
        # A cell's value is null exactly when its text is one of the null tokens.
        return ~t.isin(*text.NULL_TOKENS)

    # Non-blank data rows with their original position, as texts; values are
    # only computed when the rows themselves are output.
    fee_texts = F.filter(
        F.transform(data_rows, lambda r, i: F.struct(i.cast("int").alias("row_index"), r.alias("texts"))),
        lambda r: F.exists(r["texts"], filled),
    )
    s4 = s3.select(
        *carry,
        "page_id",
        "fetched_at",
        "status_code",
        "plaza_id",
        "body_hash",
        "_responded",
        "title",
        "_missing_table",
        "_bad_markup",
        "_odd_sheet",
        "operation_type",
        titles.join_name(F.col("title"), F.col("operation_type")).alias("plaza_name"),
        titles.report_type(F.col("operation_type")).alias("normalized_type"),
        F.coalesce(F.get(F.col("_t1"), 0), F.array().cast("array<string>")).alias("fee_headers"),
        F.transform("_t2", lambda r: F.get(r, 0)).alias("_labels"),
        F.transform("_t2", lambda r: F.get(F.transform(F.array(F.get(r, 1)), text.value_of_text), 0)).alias("_values"),
        fee_texts.alias("_fee_rows"),
        F.exists(data_rows, lambda r: F.exists(r, filled)).alias("_has_fee_row"),
    )
    labels = F.col("_labels")
    missing_label = ~F.forall(
        F.array(*[F.lit(x) for x in REQUIRED_LABELS]), lambda x: F.array_contains(labels, x)
    )
    has_title = F.col("title").isNotNull() & (text.strip_ws(F.col("title")) != "")
    reason = (
        F.when(~F.col("_responded"), "no_response")
        .when(F.col("plaza_id").isNull(), "no_id")
        .when(~has_title, "no_title")
        .when(F.col("_missing_table"), "missing_table")
        .when(F.col("_bad_markup") | F.col("_odd_sheet"), "unsupported_table")
        .when(~F.col("_has_fee_row"), "no_fee_rows")
        .when(F.size(F.array_distinct(labels)) < F.size(labels), "duplicate_label")
        .when(missing_label, "missing_label")
        .when(F.col("plaza_name").isNull(), "bad_title")
    )
    s5 = s4.select(
        "*",
        reason.alias("reason"),
        (F.size(F.array_distinct("fee_headers")) == F.size("fee_headers")).alias("_distinct_headers"),
    )
    fees = F.transform(
        F.col("_fee_rows"),
        lambda r: F.struct(
            r["row_index"].alias("row_index"),
            _cells_map(F.col("fee_headers"), text.values_of(r["texts"]), F.col("_distinct_headers")).alias("cells"),
        ),
    )
    return s5.select(
        *carry,
        "page_id",
        "fetched_at",
        "status_code",
        "plaza_id",
        "body_hash",
        F.col("_responded").alias("responded"),
        F.when(F.col("_responded"), F.col("title")).alias("title"),
        "operation_type",
        "plaza_name",
        "normalized_type",
        F.arrays_zip(F.col("_labels").alias("label"), F.col("_values").alias("value")).alias("sheet"),
        "fee_headers",
        "reason",
        F.when(tables_were_read(), fees).alias("fees"),
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
    )


def with_row_locator(pages: DataFrame) -> DataFrame:
    """Add a 64-bit locator of each stored row: a hash of its file path and row index in the file.

    Only a file scan has it; take it before any repartitioning. Two copies of
    one page share a locator only on a 64-bit hash collision.
    """
    return pages.select(
        "*", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias(ROW_LOCATOR)
    )


def parse_distinct_pages(pages: DataFrame) -> DataFrame:
    """:func:`parse_pages`, then one row per page_id (copies are identical rows).

    With a row locator (:func:`with_row_locator`), the repeated page ids and
    the one copy of each to keep are found on the page_id and locator
    columns alone; parsed rows are then filtered through a left join with
    that (normally small) set, which adaptive execution broadcasts, so parsed
    rows are not shuffled at all. Without a locator the parsed rows are
    de-duplicated with a shuffle on page_id.
    """
    parsed = parse_pages(pages)
    if ROW_LOCATOR not in pages.columns:
        return parsed.dropDuplicates(["page_id"])
    repeated = (
        pages.groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min(ROW_LOCATOR).alias("_keep"))
        .where(F.col("_copies") > 1)
        .select("page_id", "_keep")
    )
    kept = parsed.join(repeated, "page_id", "left").where(
        F.col("_keep").isNull() | (F.col(ROW_LOCATOR) == F.col("_keep"))
    )
    return kept.drop(ROW_LOCATOR, "_keep")


def page_status(parsed: DataFrame) -> DataFrame:
    """Status of every page: page_id, plaza_id, status, reason."""
    return parsed.select("page_id", "plaza_id", "status", "reason")


def page_rejects(parsed: DataFrame) -> DataFrame:
    """Rejects table rows for pages: stage 'page', source_id = page_id, reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit("page").alias("stage"), F.col("page_id").alias("source_id"), "reason"
    )


def _sheet_value(label: str) -> Column:
    return F.try_element_at(F.col("_sheet_map"), F.lit(label))


def attributes(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One attribute row per accepted page, measures read as described per column.

    fee_rule, revenue, traffic and target_traffic keep the first digit run of
    their cell; the contact cell splits into phone (first digit run) and
    name (text before the first ``/``). ``carry`` names more columns of
    ``parsed`` to keep.
    """
    accepted = parsed.where(F.col("status") == "accepted").select(
        "*",
        F.map_from_entries(
            F.transform(F.col("sheet"), lambda e: F.struct(e["label"], e["value"]))
        ).alias("_sheet_map"),
    )
    contact = _sheet_value("Name / Contact Details of Incharge")
    return accepted.select(
        "page_id",
        "fetched_at",
        "plaza_id",
        "plaza_name",
        "operation_type",
        text.date_token(_sheet_value("Date of fee notification")).alias("fee_notification_date"),
        F.coalesce(
            _sheet_value("Commercial Operation Data"), _sheet_value("Commercial Operation Date")
        ).alias("commercial_operation_date"),
        text.first_digits(_sheet_value("Fee Rule")).alias("fee_rule"),
        _sheet_value("Capital Cost of Project (in Rs. Cr.)").alias("capital_cost"),
        text.first_digits(_sheet_value("Cumulative Toll Revenue (in Rs. Cr.)")).alias("revenue"),
        _sheet_value("Concessions Period").alias("concession_period"),
        _sheet_value("Design Capacity (PCU)").alias("design_capacity"),
        text.first_digits(_sheet_value("Traffic (PCU/day)")).alias("traffic"),
        text.first_digits(_sheet_value("Target Traffic (PCU/day)")).alias("target_traffic"),
        _sheet_value("Name of Concessionaire / OMT Contractor").alias("operator"),
        text.first_digits(contact).alias("contact_phone"),
        text.contact_name(contact).alias("contact_name"),
        *carry,
    )


def fee_rows(parsed: DataFrame) -> DataFrame:
    """Non-blank tariff rows of accepted pages: page_id, plaza_id, plaza_name, row_index, cells."""
    return parsed.where(F.col("status") == "accepted").select(
        "page_id", "plaza_id", "plaza_name", F.inline("fees")
    )


def sheet_entries(parsed: DataFrame) -> DataFrame:
    """Every label/value row of the attribute sheet in long form.

    Pages rejected before their tables could be read (no_response, no_id,
    no_title, missing_table, unsupported_table) are left out.
    """
    return parsed.where(tables_were_read()).select(
        "page_id", "plaza_id", F.posexplode("sheet").alias("row_pos", "entry")
    ).select("page_id", "plaza_id", F.col("row_pos").cast("int"), "entry.label", "entry.value")


def title_was_read() -> Column:
    """Whether a parsed page, accepted or not, got as far as having its title read."""
    return F.col("reason").isNull() | ~F.col("reason").isin(*UNTITLED)


def titles_of(parsed: DataFrame) -> DataFrame:
    """page_id, title, operation_type, plaza_name, normalized_type for pages with a title."""
    return parsed.where(title_was_read()).select(
        "page_id", "title", "operation_type", "plaza_name", "normalized_type"
    )


def page_records(parsed: DataFrame) -> DataFrame:
    """Parsed pages as they are stored for later questions, one row per page.

    A title is null, and a list empty, where the page was rejected before that
    part was read; tariff rows and headers are those of accepted pages. Each
    tariff row has one cell per header, in header order.
    """
    accepted = F.col("status") == "accepted"
    titled = [F.when(title_was_read(), F.col(c)).alias(c) for c in ("title", "operation_type", "plaza_name")]
    fees = F.transform(
        "fees",
        lambda r: F.struct(
            r["row_index"].alias("row_index"),
            F.transform("fee_headers", lambda h: F.try_element_at(r["cells"], h)).alias("cells"),
        ),
    )
    sheet = F.transform("sheet", lambda e: F.struct(e["label"].alias("label"), e["value"].alias("value")))
    return parsed.select(
        "page_id",
        "fetched_at",
        "plaza_id",
        "status",
        "reason",
        *titled,
        F.when(accepted, F.col("fee_headers")).otherwise(F.array().cast("array<string>")).alias("fee_headers"),
        F.coalesce(F.when(accepted, fees), F.array().cast("array<struct<row_index:int,cells:array<string>>>")).alias("fees"),
        F.coalesce(F.when(tables_were_read(), sheet), F.array().cast("array<struct<label:string,value:string>>")).alias("sheet"),
    )
