"""Web archives: writing pages as WARC records, and reading archives in parallel.

An archive is a chain of records: a record's header gives its length and so the
place where the next one starts. Tasks that read an archive from the middle
cannot know where a record starts, as the bytes that open a record may also
stand inside a page. So every task reports each place that looks like a start,
with the place of its supposed successor, and pointer jumping from the start of
each file keeps only those that the chain really reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazalytics.sources.tables import run_dir, shared_dir, write_and_read

MAGIC = "WARC/1.0\r\n"
LINE = "\r\n"
BLANK = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in base 32, as archives write it."""
    # 15 hexadecimal digits are 12 digits of base 32 and fit into 64 bits.
    parts = [F.lpad(F.conv(F.substring(sha1, at, n), 16, 32), n * 4 // 5, "0") for at, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), BASE32_DIGITS, BASE32_LETTERS)


def find_revisits(keys: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``id``, ``sha1`` and ``original`` of pages whose payload another page with a larger id also has."""
    keys = keys.where(F.col("bytes") >= least_bytes).select("id", "sha1")
    shared = keys.groupBy("sha1").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    return keys.join(shared, "sha1").where("id < original").select("id", "sha1", "original").distinct()


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_revisit_bytes: int = 0
) -> None:
    """Write one record per row to new archive files under ``path``, one file per task.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the largest id is a response; the others are revisits that refer to
    it and hold no payload. Null pages are empty; a null address is left blank.
    Rows may share an id: each is judged by its own payload, and of equal rows all
    that have the largest id are responses. Rows without an id are responses.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    keys = rows.select("id", F.octet_length("html").alias("bytes"), F.sha1(F.col("html").cast("binary")).alias("sha1"))
    revisits = find_revisits(write_and_read(keys, run_dir(spark, "archive-digests")), least_revisit_bytes)
    # Stored, so that its real size decides whether the pages have to be shuffled.
    revisits = write_and_read(revisits, run_dir(spark, "archive-revisits"))
    again = F.col("original").isNotNull()
    kept = F.when(again, F.lit("")).otherwise(F.col("html"))
    name = lambda page: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = [
        F.concat(F.lit("WARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), now),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("sha1"))),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {SAME_PAYLOAD}{LINE}WARC-Refers-To: "), name(F.col("original")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(kept) + len(HTTP_HEADER)),
    ]
    digested = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    record = F.concat(F.lit(MAGIC), F.concat_ws(LINE, *fields), F.lit(BLANK + HTTP_HEADER), kept)
    # Each record ends with two line breaks, which the text writer puts after every row.
    digested.join(revisits, ["id", "sha1"], "left").select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def _field(head: Column, name: str) -> Column:
    return F.regexp_extract(head, rf"(?im)^{name}: *([^\r\n]*)", 1)


def _payload(piece: Column) -> tuple[Column, Column]:
    """``payload_bytes`` and ``sha1`` of a whole record's payload: what follows both headers, without the end of the record."""
    before = F.octet_length(F.substring_index(piece, BLANK, 2)) + len(BLANK)
    size = F.greatest(F.octet_length(piece) - before - len(BLANK), F.lit(0))
    return size.alias("payload_bytes"), F.sha1(F.substring(piece.cast("binary"), before + 1, size)).alias("sha1")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every magic string: ``file``, ``split``, ``nth`` (order in the split) and ``piece``."""
    read = spark.read.option("lineSep", MAGIC).text(path)
    return read.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("nth"),
        F.col("value").alias("piece"),
    )


def _placed(pieces: DataFrame) -> DataFrame:
    """Adds ``at``, the offset in the file of the magic string before each piece, from ``bytes`` of all pieces.

    Pieces are counted within their split; the splits of a file follow each
    other. ``pieces`` must be stored, as the numbers in ``nth`` may differ when read again.
    """
    width = F.col("bytes") + len(MAGIC)
    splits = pieces.groupBy("file", "split").agg(F.sum(width).alias("length"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("length").over(before("file").orderBy("split")), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum(width).over(before("file", "split").orderBy("nth")), F.lit(0))
    return pieces.withColumn("inside", inside).join(splits, ["file", "split"]).withColumn("at", F.col("base") + F.col("inside") - len(MAGIC)).drop("base", "inside")


def _reached_from_start(jumps: DataFrame) -> DataFrame:
    """``file`` and ``at`` of all places that jumps (``file``, ``at``, ``next``) lead to from offset 0, but not 0 itself.

    In every round the known places also give those one jump further on, and all
    jumps double, so a chain of n jumps takes about log2(n) rounds.
    """
    shared_dir(jumps.sparkSession)
    jumps = jumps.checkpoint()
    known = jumps.select("file", F.lit(0).cast("bigint").alias("at")).distinct()
    while not jumps.isEmpty():
        known = known.union(known.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))).checkpoint()
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("then"))
        jumps = jumps.join(onward, ["file", "next"]).select("file", "at", F.col("then").alias("next")).checkpoint()
    return known.where("at > 0")


def reachable(candidates: DataFrame) -> DataFrame:
    """The rows of ``candidates`` that the chain from the start of each file reaches.

    ``candidates`` has ``file``, ``split``, ``at`` and ``next``. Within a split,
    candidates that follow each other directly are a run with one way out; only
    runs take part in the pointer jumping. A jump may enter a run in its middle,
    which leaves out the candidates before that.
    """
    order = Window.partitionBy("file", "split").orderBy("at")
    begins = F.coalesce(F.lag("next").over(order) != F.col("at"), F.lit(True))
    marked = candidates.withColumn("begins", F.when(begins, F.col("at")))
    marked = marked.withColumn("run", F.max("begins").over(order)).drop("begins")
    runs = marked.groupBy("file", F.col("run").alias("at")).agg(F.max_by("next", "at").alias("enter")).where("enter > at")
    jumps = runs.join(marked.select("file", F.col("at").alias("enter"), F.col("run").alias("next")), ["file", "enter"])
    jumps = write_and_read(jumps.select("file", "at", "enter", "next"), run_dir(candidates.sparkSession, "archive-jumps"))
    known = _reached_from_start(jumps.select("file", "at", "next"))
    start = F.lit(0).cast("bigint")
    first = jumps.where("at = 0").select("file", F.col("next").alias("run"), "enter")
    later = jumps.join(known, ["file", "at"]).select("file", F.col("next").alias("run"), "enter")
    entered = first.union(later).union(marked.where("at = 0").select("file", start.alias("run"), start.alias("enter")))
    return marked.join(entered, ["file", "run"]).where("at >= enter").drop("run", "enter")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    Returns ``page_id`` (bigint), ``url``, ``record_type``, ``refers_to`` (the page
    that a revisit points at, else null), ``payload_bytes`` and ``payload_digest``
    (of the full payload: a revisit has those of its response) and ``intact``
    (whether the stored digest agrees). Archives are plain text files in UTF-8.
    """
    piece = F.col("piece")
    head = F.substring_index(piece, BLANK, 1)
    length = _field(head, "Content-Length").try_cast("bigint")
    described = _pieces(spark, path).select(
        "file", "split", "nth", F.octet_length(piece).alias("bytes"), head.alias("head"), length.alias("length"), *_payload(piece)
    )
    stored = write_and_read(described, run_dir(spark, "archive-candidates"))
    span = F.octet_length("head") + len(MAGIC + BLANK + BLANK) + F.col("length")
    candidates = _placed(stored).where("at >= 0").withColumn("next", F.col("at") + span)
    records = write_and_read(reachable(candidates), run_dir(spark, "archive-records"))

    # The payload of a record is whole if the record ends where the next magic string, or the file, begins.
    whole = F.col("bytes") + len(MAGIC) == F.col("next") - F.col("at")
    cut = write_and_read(records.where(~F.coalesce(whole, F.lit(False))).select("file", "at", "next"), run_dir(spark, "archive-cut"))
    if not cut.isEmpty():
        mended = _mended(spark, path, cut).withColumnsRenamed({"payload_bytes": "b", "sha1": "s"})
        records = records.join(mended, ["file", "at"], "left")
        records = records.withColumn("payload_bytes", F.coalesce("b", "payload_bytes")).withColumn("sha1", F.coalesce("s", "sha1"))
    page = lambda name: F.regexp_extract(_field(F.col("head"), name), rf"{RECORD_ID}(-?\d+)", 1).try_cast("bigint")
    read = records.select(
        page("WARC-Record-ID").alias("page_id"),
        page("WARC-Refers-To").alias("refers_to"),
        _field(F.col("head"), "WARC-Target-URI").alias("url"),
        F.lower(_field(F.col("head"), "WARC-Type")).alias("record_type"),
        F.regexp_extract(_field(F.col("head"), "WARC-Payload-Digest"), "sha1:(.*)", 1).alias("stored_digest"),
        F.col("payload_bytes").cast("bigint").alias("payload_bytes"),
        base32(F.col("sha1")).alias("payload_digest"),
    )
    responses = read.where("record_type <> 'revisit'")
    # A revisit states the digest of its payload; pages that share an id are told apart by it.
    full = responses.select(
        F.col("page_id").alias("refers_to"), "stored_digest", F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d")
    ).dropDuplicates(["refers_to", "stored_digest"])
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(full, ["refers_to", "stored_digest"], "left")
    revisits = revisits.withColumnsRenamed({"b": "payload_bytes", "d": "payload_digest"})
    return responses.unionByName(revisits).select(
        "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest",
        (F.col("stored_digest") == F.col("payload_digest")).alias("intact"),
    )


def _mended(spark: SparkSession, path: str, cut: DataFrame) -> DataFrame:
    """Size and digest of the payloads that hold the magic string: their pieces are put together again."""
    pieces = _pieces(spark, path).join(cut.select("file").distinct(), "file", "left_semi")
    stored = write_and_read(pieces.withColumn("bytes", F.octet_length("piece")), run_dir(spark, "archive-pieces"))
    placed = _placed(stored).select("file", F.col("at").alias("place"), "piece")
    inside = (placed["file"] == cut["file"]) & (placed["place"] >= cut["at"]) & (placed["place"] < cut["next"])
    joined = placed.join(cut, inside).groupBy(cut["file"], cut["at"]).agg(F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("parts"))
    record = joined.select("file", "at", F.array_join(F.transform("parts", lambda p: p["piece"]), MAGIC).alias("piece"))
    return record.select("file", "at", *_payload(F.col("piece")))
