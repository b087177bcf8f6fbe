"""Listing responses: JSON envelope -> HTML grid -> summary rows and rejects.

A listing response is JSON whose string field ``d`` holds an HTML grid. Rows
are the bare lower-case ``<tr>`` elements and cells the bare ``<td>``
elements, kept raw (untrimmed, entities not decoded). A plaza row has six
cells: serial, state, highway, name cell, location, section; the plaza id is
the first digit run in the name cell and the name follows ``'> '`` in it.

Everything is a per-row column expression plus one ``posexplode``: no
shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazalytics.functions import markup, text

SUMMARY_COLUMNS = (
    "payload_id",
    "row_pos",
    "serial_no",
    "state",
    "highway",
    "location",
    "section",
    "plaza_id",
    "plaza_name",
)
LISTING_WIDTH = 6


def unwrap_payloads(payloads: DataFrame) -> DataFrame:
    """Non-empty responses with their grid text.

    Columns: payload_id, fetched_at, grid (the string field ``d``; null when
    the body is not a JSON object with a string ``d``). Empty bodies are
    dropped: they carry nothing to parse or reject.
    """
    # A variant keeps the type of ``d``; the length limit is lifted for very long grids.
    doc = F.from_json("body", "d variant", {"maxStringLen": str(2**31 - 1)})
    s1 = payloads.where(F.length("body") > 0).select(
        "payload_id", "fetched_at", F.when(F.col("body").rlike(r"^\s*\{"), doc["d"]).alias("_d")
    )
    return s1.select(
        "payload_id",
        "fetched_at",
        F.when(F.expr("schema_of_variant(_d) = 'STRING'"), F.expr("variant_get(_d, '$', 'string')")).alias("grid"),
    )


def explode_rows(unwrapped: DataFrame) -> DataFrame:
    """One row per ``<tr>`` match of every parsed grid, with its raw cells.

    Columns: payload_id, fetched_at, row_pos (0-based in match order), cells,
    cell_count. Header rows have no ``<td>`` and an empty cell list.
    """
    rows = unwrapped.where(F.col("grid").isNotNull()).select(
        "payload_id", "fetched_at", F.posexplode(markup.listing_rows(F.col("grid"))).alias("row_pos", "_row")
    )
    return rows.select(
        "payload_id",
        "fetched_at",
        F.col("row_pos").cast("int").alias("row_pos"),
        markup.listing_cells(F.col("_row")).alias("cells"),
    ).withColumn("cell_count", F.size("cells"))


def parse_listing(payloads: DataFrame) -> DataFrame:
    """Every non-header grid row of every non-empty response, and every unreadable response.

    Columns: payload_id, fetched_at, row_pos, the six summary fields,
    plaza_id, plaza_name and ``reason``: null for a usable row, ``bad_json``
    for a response that is not a JSON object with a string ``d`` (row_pos
    null), ``bad_width`` for a row of other than six cells, ``no_id`` for a
    name cell without a digit run that fits 64 bits.
    """
    unwrapped = unwrap_payloads(payloads)
    exploded = unwrapped.select(
        "payload_id",
        "fetched_at",
        F.col("grid").isNull().alias("_bad_json"),
        F.posexplode_outer(markup.listing_rows(F.col("grid"))).alias("row_pos", "_row"),
    )
    with_cells = exploded.select(
        "payload_id",
        "fetched_at",
        "_bad_json",
        F.col("row_pos").cast("int").alias("row_pos"),
        markup.listing_cells(F.col("_row")).alias("cells"),
    )
    kept = with_cells.where(F.col("_bad_json") | (F.size("cells") > 0))
    return classify_rows(kept)


def classify_rows(rows: DataFrame) -> DataFrame:
    """Summary columns plus ``reason`` for rows holding at least one cell (or a bad response)."""
    cells = F.col("cells")
    name_cell = F.get(cells, 3)
    plaza_id = text.id_from_markup(name_cell)
    bad_json = F.col("_bad_json") if "_bad_json" in rows.columns else F.lit(False)
    reason = (
        F.when(bad_json, "bad_json")
        .when(F.size(cells) != LISTING_WIDTH, "bad_width")
        .when(plaza_id.isNull(), "no_id")
    )
    return rows.select(
        "payload_id",
        "fetched_at",
        "row_pos",
        F.get(cells, 0).alias("serial_no"),
        F.get(cells, 1).alias("state"),
        F.get(cells, 2).alias("highway"),
        F.get(cells, 4).alias("location"),
        F.get(cells, 5).alias("section"),
        plaza_id.alias("plaza_id"),
        text.anchor_text(name_cell).alias("plaza_name"),
        reason.alias("reason"),
    )


def summary_rows(parsed: DataFrame) -> DataFrame:
    """Usable listing rows in the summary layout (repeats kept)."""
    return parsed.where(F.col("reason").isNull()).select(*SUMMARY_COLUMNS)


def listing_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected responses and rows: payload_id, row_pos (null for a response), reason."""
    return parsed.where(F.col("reason").isNotNull()).select("payload_id", "row_pos", "reason")


def as_rejects(listing_rejects_df: DataFrame) -> DataFrame:
    """Listing rejects in the shared rejects layout: stage, source_id, reason."""
    return listing_rejects_df.select(
        F.lit("listing").alias("stage"), F.col("payload_id").alias("source_id"), "reason"
    )


def latest_listing_rows(parsed: DataFrame) -> DataFrame:
    """The current listing: per plaza id, its row from the most recently fetched payload.

    Ties on fetched_at go to the greater payload_id, then the smaller row_pos.
    Computed as one grouped ``max`` over a struct ordering key, which Spark
    pre-aggregates map-side, so a plaza listed in every payload costs one
    partial row per task, not a shuffle of all its rows.
    """
    rows = parsed.where(F.col("reason").isNull())
    key = F.struct(
        F.col("fetched_at"),
        F.col("payload_id"),
        (-F.col("row_pos")).alias("neg_pos"),
        F.struct("serial_no", "state", "highway", "location", "section", "plaza_name").alias("row"),
    )
    best = rows.groupBy("plaza_id").agg(F.max(key).alias("_best"))
    return best.select(
        "plaza_id",
        F.col("_best.payload_id").alias("payload_id"),
        F.col("_best.fetched_at").alias("fetched_at"),
        F.col("_best.row.serial_no").alias("serial_no"),
        F.col("_best.row.state").alias("state"),
        F.col("_best.row.highway").alias("highway"),
        F.col("_best.row.location").alias("location"),
        F.col("_best.row.section").alias("section"),
        F.col("_best.row.plaza_name").alias("plaza_name"),
    )


def link_id(name_cell: Column) -> Column:
    """The plaza id in the link of a listing row's name cell, as a long; null without one that fits 64 bits.

    It is the first digit run in the ``onclick`` attribute: other attributes
    may hold digits too, as in ``<a id='r3' onclick='openPlaza(1238)'>``.
    """
    handler = F.coalesce(*[text.first_group(name_cell, rf"(?i)\sonclick\s*=\s*{q}([^{q}]*){q}") for q in ("'", '"')])
    return text.id_from_markup(handler)


def with_link_ids(summary: DataFrame, rows: DataFrame) -> DataFrame:
    """Summary rows with the plaza id that their listing rows link to; ``stored_plaza_id`` is the id they had.

    ``rows`` are those of :func:`explode_rows`. They belong to a summary row if highway,
    location and section are the same text. Where they link to several plazas or to
    none, or one of the three is null, the stored id stays. Repeated rows are kept.
    """
    cells = F.col("cells")
    linked = rows.where(F.size(cells) == LISTING_WIDTH).select(
        F.get(cells, 2).alias("highway"), F.get(cells, 4).alias("location"), F.get(cells, 5).alias("section"), link_id(F.get(cells, 3)).alias("id")
    )
    # One id at each place; counted from its ends, so that a much repeated place stays one row per task.
    places = linked.groupBy("highway", "location", "section").agg(F.min("id").alias("_id"), F.max("id").alias("_last"))
    found = summary.join(places.where("_id = _last").drop("_last"), ["highway", "location", "section"], "left")
    kept = [F.coalesce("_id", "plaza_id").alias(c) if c == "plaza_id" else F.col(c) for c in summary.columns]
    return found.select(*kept, F.col("plaza_id").alias("stored_plaza_id"))
