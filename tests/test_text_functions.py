"""Case tables for the scalar column functions and the title rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plazalytics.functions import markup, text, titles


def run(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_lenient_int(spark):
    values = ["450.75", "-3.9", "+7", "12.", "2147483647", "2147483648", ".5", "1,234", "1e3", "12 Cr", "", None, " 42 "]
    assert run(spark, text.lenient_int, values) == [450, -3, 7, 12, 2147483647, 0, 0, 0, 0, 0, 0, 0, 42]


def test_first_digits_and_dates(spark):
    assert run(spark, text.first_digits, ["1200.50 (x)", "1,234.56 (x)", "As on 31-03-2023: 900", "Nil", None]) == [
        "1200",
        "1",
        "31",
        None,
        None,
    ]
    assert run(spark, text.date_token, ["on 05-March-2014", "31-Feb-2014", "5-Mar-2014", "05-03-2014"]) == [
        "05-March-2014",
        "31-Feb-2014",
        None,
        None,
    ]


def test_contact_split(spark):
    values = ["A. Sample / 0005550101", "B / +91-555", "No slash", None]
    assert run(spark, text.first_digits, values) == ["0005550101", "91", None, None]
    assert run(spark, text.contact_name, values) == ["A. Sample", "B", None, None]


def test_cell_values(spark):
    cells = ["<td>60,000</td>", "<td>1,20,000</td>", "<td>1,234.56 (x)</td>", "<td>Nil</td>", "<td> NA </td>", "<td>N/A</td>", "<td></td>", "<td>Oak &amp; Co</td>", "<td>a&nbsp;</td>"]
    assert run(spark, text.cell_value, cells) == ["60000", "120000", "1,234.56 (x)", "Nil", None, None, None, "Oak & Co", "a"]


def test_listing_name_cell(spark):
    cells = ["<a onclick='show(101)'> A</a>", "<h3><a id='7'> A</a></h3>", "<a> A</a>", "<a>Alder</a>", "<a> A &amp; B</a>", "<a>\n> Two\nlines<"]
    assert run(spark, text.id_from_markup, cells) == [101, 3, None, None, None, None]
    assert run(spark, text.anchor_text, cells) == ["A", "A", "A", None, "A &amp; B", "Two\nlines"]


def test_id_overflow_is_null(spark):
    assert run(spark, text.id_from_markup, ["x 99999999999999999999 y", "x 9223372036854775807"]) == [None, 9223372036854775807]


@pytest.mark.parametrize(
    "title, op, name, norm",
    [
        ("Alder (BOT (Toll))", "BOT (Toll", "Alder", "BOT"),
        ("Birch (East) (Public Funded)", "Public Funded", "Birch (East)", "PublicFunded"),
        ("Cedar (BOT (Annuity))", "BOT (Annuity", "Cedar", "BOT(Annuity"),
        ("Dogwood (2)", "2", "Dogwood", "Unknown"),
        ("Elm (Old Road) (OMT)", "OMT", "Elm", "OMT"),
        ("Hazel 2 (2)", "2", "Hazel", "Unknown"),
        ("Ivy (Ivy) (OMT)", "OMT", "Ivy", "OMT"),
        ("Larch (Toll)", "Toll", "Larch", "Toll"),
        ("Fir", None, None, None),
        ("Juniper (OMT", "OMT", None, "OMT"),
        ("(OMT)", "OMT", None, "OMT"),
        ("Ñimwick (Nörth) (HAM)", "HAM", "Ñimwick (Nörth)", "HAM"),
    ],
)
def test_titles(spark, title, op, name, norm):
    df = spark.createDataFrame([(title,)], "t string").select(titles.operation_type(F.col("t")).alias("op"), "t")
    row = df.select("op", titles.join_name(F.col("t"), F.col("op")), titles.report_type(F.col("op"))).first()
    assert tuple(row) == (op, name, norm)


def test_normalize_type(spark):
    assert run(spark, text.normalize_type, ["12 34", "Phase 2", "BOT (Annuity"]) == ["UnknownUnknown", "PhaseUnknown", "BOT(Annuity"]


def test_url_plaza_id(spark):
    urls = [
        "https://x.example/a.aspx?TollPlazaID=101",
        "https://x.example/a.aspx?language=en&TollPlazaID=7",
        "https://x.example/a.aspx?tollplazaid=7",
        "https://x.example/a.aspx?TollPlazaID=",
        "https://x.example/a.aspx?TollPlazaID=+5",
        "https://x.example/a.aspx?TollPlazaID=99999999999999999999",
        "not a url ^",
    ]
    assert run(spark, markup.url_plaza_id, urls) == [101, 7, None, None, None, None, None]


def test_title_markup_variants(spark):
    pages = [
        '<div class="PA15"><p><lable>Alder (BOT (Toll))</lable></p></div>',
        '<DIV CLASS="x PA15"><P><LABLE>Oak &amp; Elm (OMT)</LABLE></P></DIV>',
        '<div class="PA150"><p><lable>Wrong (OMT)</lable></p></div>',
        '<div class="PA15"><span>no p</span></div><p><lable>Outside (OMT)</lable></p>',
        "<html>no title</html>",
    ]
    assert run(spark, markup.title_text, pages) == ["Alder (BOT (Toll))", "Oak & Elm (OMT)", None, None, None]


def test_commissioning_year(spark):
    assert run(spark, text.commissioning_year, ["01-Apr-2012", "2008-2009", "12345 and 1999", "no year", None]) == [
        2012,
        2009,
        1999,
        None,
        None,
    ]


def test_script_and_comment_content_is_not_markup(spark):
    pages = [
        '<script>var t = "<div class=\\"PA15\\"><p><lable>Fake (OMT)</lable></p></div>";</script>'
        '<div class="PA15"><p><lable>Real (HAM)</lable></p></div>',
        '<!-- <div class="PA15"><p><lable>Old (OMT)</lable></p></div> --><div class="PA15"><p><lable>New (TOT)</lable></p></div>',
    ]
    titles_found = run(spark, lambda c: markup.title_text(markup.without_opaque_blocks(c)), pages)
    assert titles_found == ["Real (HAM)", "New (TOT)"]


def test_large_listing_bodies(spark):
    """Bodies beyond the variant size limit are still typed correctly (made-up bodies built in the JVM)."""
    from plazalytics.operators import listing as L

    row = "<tr><td>1</td><td>S</td><td>NH</td><td><a onclick=o(5)> Kel</a></td><td>Km</td><td>A</td></tr>"
    n = 17 * 1024 * 1024 // len(row)
    payloads = spark.createDataFrame(
        [(1, '{"d": "', '"}'), (2, '{"d": ', "}"), (3, '{"x": 1, "d": "', '"}'), (4, '{"d": "', "")],
        "payload_id bigint, head string, tail string",
    ).select(
        "payload_id",
        F.current_timestamp().alias("fetched_at"),
        F.concat(
            "head",
            F.when(F.col("payload_id") == 2, F.repeat(F.lit("1"), 17 * 1024 * 1024)).otherwise(F.repeat(F.lit(row), n)),
            "tail",
        ).alias("body"),
    )
    got = {r.payload_id: r.grid is not None for r in L.unwrap_payloads(payloads).select("payload_id", "grid").collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}
