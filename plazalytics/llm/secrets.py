"""Finding credentials in texts and telling live ones from widely copied examples.

Candidates are found by pattern. A candidate's value is hashed and counted
over the whole corpus: a value that several owners hold, or many repositories of
one owner, is a copied example (documentation, tutorials, test data); any other
looks live. Loose patterns, which would flag much harmless text by themselves, count
as secrets only where this ownership count says the value belongs to one owner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazalytics.sources.tables import run_dir, write_and_read


@dataclass(frozen=True)
class Kind:
    """One kind of credential: ``pattern`` (its last group is the value), and the least length of the value."""

    name: str
    pattern: str
    least: int
    group: int = 0
    #: A loose kind counts only where one owner alone holds the value.
    loose: bool = False


#: In the order in which spans that start at the same place are listed.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, group=2),
    Kind("access", r"AKIA[A-Z0-9]{14,}", 18),
    Kind("hex", r"[0-9a-f]{16,}", 16),
    Kind("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 40),
    Kind("bearer", r"(?i:bearer)\x20+([A-Za-z0-9+/_.=-]+)", 20, group=1, loose=True),
    Kind("prefixed", r"\b(?:gh[pousr]_|xox[abprs]-|sk_live_|eyJ)[A-Za-z0-9_.-]+", 20, loose=True),
)
BASE_KINDS = ("assign", "access", "hex")


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """Struct of a kind's matches: lengths of the texts before each, the matched texts and their values."""
    pattern = F.lit(kind.pattern)
    matched = F.regexp_extract_all(text, pattern, F.lit(0))
    found = F.struct(
        F.lit(order).alias("order"),
        F.transform(F.split(text, kind.pattern, -1), lambda x: F.char_length(x)).alias("gaps"),
        F.transform(matched, lambda x: F.char_length(x)).alias("lengths"),
        (F.regexp_extract_all(text, pattern, F.lit(kind.group)) if kind.group else matched).alias("values"),
    )
    return F.when(text.rlike(kind.pattern), found)


def find_candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row per match: ``id``, ``copy``, ``owner``, ``order`` (of the kind), ``begin``, ``end`` and ``value_hash``.

    Positions are code points, ``end`` exclusive. Matches of one kind never
    overlap; a match whose value is too short is dropped after it has taken its
    place. ``copy`` tells apart different texts under one id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("copy"),
        F.col(owner_col).cast("string").alias("owner"),
        F.filter(F.array(*[_matches(text, k, i) for i, k in enumerate(kinds)]), lambda x: x.isNotNull()).alias("found"),
    )
    each = (
        scanned.where(F.size("found") > 0)
        .select("id", "copy", "owner", F.explode("found").alias("f"))
        .select("id", "copy", "owner", "f.order", F.posexplode(F.arrays_zip("f.gaps", "f.lengths", "f.values")).alias("nth", "m"))
        .where(F.col("m.lengths").isNotNull())  # the text after the last match
        .select("id", "copy", "owner", "order", "nth", "m.*")
        .distinct()  # rows repeated in full are scanned as one
    )
    before = Window.partitionBy("id", "copy", "owner", "order").orderBy("nth")
    least = F.element_at(F.array(*[F.lit(k.least) for k in kinds]), F.col("order") + 1)
    return (
        each.withColumn("end", F.sum(F.col("gaps") + F.col("lengths")).over(before))
        .where(F.char_length("values") >= least)
        .select("id", "copy", "owner", "order", (F.col("end") - F.col("lengths")).alias("begin"), "end", F.sha2("values", 256).alias("value_hash"))
    )


def value_ownership(candidates: DataFrame) -> DataFrame:
    """Per value hash the number of distinct repositories and distinct owners that hold it.

    Each different text of an owner is a repository; copies of a text are one.
    Rows are first reduced to distinct (value, owner, text), so a value pasted
    everywhere costs each task a few partial rows.
    """
    by_owner = candidates.select("value_hash", "owner", "copy").distinct().groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("value_hash").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))


def _joined(spans: Column, kinds: tuple[Kind, ...]) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["order"] + 1), s["begin"], s["end"])), ",")


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    example_owners: int = 2,
    example_repositories: int = 5,
    kinds: tuple[Kind, ...] = KINDS,
) -> DataFrame:
    """Secrets of every document, one row per row of ``docs``.

    Returns ``id_col``, ``found`` (array of structs ``begin``, ``order`` of the
    kind, ``end``, ``live``; by begin, then kind), ``spans`` (the same as text),
    ``n_live`` and ``n_example``. A value held by ``example_owners`` owners or
    ``example_repositories`` repositories is an example, otherwise it looks live. Null texts are empty; rows
    without an owner share one. Repeated rows each get the same result.
    """
    # Stored: the texts are searched once, and the candidates are counted and then judged.
    candidates = write_and_read(find_candidates(docs, id_col, text_col, owner_col, kinds), run_dir(docs.sparkSession, "secret-candidates"))
    live = (F.col("n_owners") < example_owners) & (F.col("n_repositories") < example_repositories)
    owned = candidates.join(value_ownership(candidates), "value_hash").withColumn("live", live)
    loose = [i for i, k in enumerate(kinds) if k.loose]
    span = F.struct("begin", "order", "end", "live")
    per_doc = (
        owned.where(~F.col("order").isin(loose) | F.col("live"))
        .groupBy("id", "copy")
        .agg(F.array_sort(F.collect_set(span)).alias("found"))
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    everyone = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"))
    found = F.coalesce("found", F.array().cast("array<struct<begin:bigint,order:int,end:bigint,live:boolean>>"))
    return (
        everyone.join(per_doc, (everyone["id"].eqNullSafe(per_doc["id"])) & (everyone["copy"] == per_doc["copy"]), "left")
        .select(everyone["id"].alias(id_col), found.alias("found"))
        .select(
            "*",
            _joined(F.col("found"), kinds).alias("spans"),
            F.size(F.filter("found", lambda s: s["live"])).alias("n_live"),
            F.size(F.filter("found", lambda s: ~s["live"])).alias("n_example"),
        )
    )


def base_digest(found: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """SHA-256 of the spans of the three base kinds."""
    base = [i for i, k in enumerate(kinds) if k.name in BASE_KINDS]
    return F.sha2(_joined(F.filter(found, lambda s: s["order"].isin(base)), kinds), 256)


def count_kind(found: Column, name: str, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """How many spans of one kind there are."""
    order = [k.name for k in kinds].index(name)
    return F.size(F.filter(found, lambda s: s["order"] == order)).cast("bigint")


def mask_secrets(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span that looks live replaced by ``mask``; overlapping spans give one mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"].cast("int") + 1, F.greatest(s["begin"] - done["at"], F.lit(0)).cast("int"))
        fresh = s["begin"] >= done["at"]
        return F.struct(
            F.when(fresh, F.concat(done["out"], before, F.lit(mask))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        )

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, F.char_length(text)))

    live = F.filter(found, lambda s: s["live"])
    return F.when(F.size(live) > 0, F.aggregate(live, start, step, finish)).otherwise(text)
