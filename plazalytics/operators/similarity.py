"""Matching names that differ only in form, and finding near-identical pages of different plazas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazalytics.functions import text
from plazalytics.operators.quality import connected_components
from plazalytics.sources.tables import run_dir, write_and_read

#: Token sets that share a token of at most so many sets are compared one by one.
RARE = 100


def form_key(name: Column) -> Column:
    """A name with case, spacing, entities and punctuation ignored: ``'Oak &amp; Elm '`` -> ``'oakelm'``."""
    return F.regexp_replace(F.lower(text.decode_entities(name)), r"(?U)[^\p{L}\p{N}]+", "")


def base_key(name: Column) -> Column:
    """:func:`form_key` after removing parenthesised qualifiers such as ``(New Alignment)``."""
    return form_key(F.regexp_replace(name, r"\([^)]*\)", " "))


def fuzzy_name_reconciliation(summary: DataFrame, attributes: DataFrame) -> DataFrame:
    """Pair summary and attribute names of the same plaza id that miss the exact join only by form.

    Both sides are reduced to distinct (plaza_id, plaza_name) with row counts,
    the exact matches are removed, and the misses are joined on (plaza_id,
    key): first the strict form key (rule ``form``: case, spacing, entities,
    punctuation), then, for what is still unmatched, the key without
    parenthesised qualifiers (rule ``qualifier``). Joining on the key, not on
    the id alone, pairs only names that do agree, so no id's names are
    paired all against all.

    Columns: plaza_id, summary_name, attribute_name, rule, summary_rows,
    attribute_rows.
    """
    s = summary.where(F.col("plaza_name").isNotNull()).groupBy("plaza_id", "plaza_name").agg(
        F.count(F.lit(1)).alias("summary_rows")
    )
    a = attributes.groupBy("plaza_id", "plaza_name").agg(F.count(F.lit(1)).alias("attribute_rows"))
    s_miss = s.join(a.select("plaza_id", "plaza_name"), ["plaza_id", "plaza_name"], "left_anti")
    a_miss = a.join(s.select("plaza_id", "plaza_name"), ["plaza_id", "plaza_name"], "left_anti")
    s_keys = s_miss.select(
        "plaza_id",
        F.col("plaza_name").alias("summary_name"),
        "summary_rows",
        form_key(F.col("plaza_name")).alias("_form"),
        base_key(F.col("plaza_name")).alias("_base"),
    )
    a_keys = a_miss.select(
        "plaza_id",
        F.col("plaza_name").alias("attribute_name"),
        "attribute_rows",
        form_key(F.col("plaza_name")).alias("_form"),
        base_key(F.col("plaza_name")).alias("_base"),
    )
    by_form = s_keys.join(a_keys.drop("_base"), ["plaza_id", "_form"]).where(F.col("_form") != "")
    left = s_keys.join(by_form.select("plaza_id", "summary_name"), ["plaza_id", "summary_name"], "left_anti")
    by_base = left.join(a_keys.drop("_form"), ["plaza_id", "_base"]).where(F.col("_base") != "")
    cols = ["plaza_id", "summary_name", "attribute_name", "rule", "summary_rows", "attribute_rows"]
    return by_form.withColumn("rule", F.lit("form")).select(*cols).unionByName(
        by_base.withColumn("rule", F.lit("qualifier")).select(*cols)
    )


def page_content_tokens(parsed: DataFrame) -> DataFrame:
    """Accepted pages with the set of their tariff and sheet content as tokens.

    Tokens are ``label=value`` for sheet rows and ``header=value`` for tariff
    cells; the title (which names the plaza) is left out.
    """
    ok = parsed.where(F.col("status") == "accepted")
    sheet = F.transform("sheet", lambda e: F.concat_ws("=", e["label"], F.coalesce(e["value"], F.lit(""))))
    fees = F.flatten(
        F.transform(
            "fees",
            lambda r: F.transform(
                F.map_entries(r["cells"]), lambda c: F.concat_ws("=", c["key"], F.coalesce(c["value"], F.lit("")))
            ),
        )
    )
    return ok.select("page_id", "plaza_id", F.array_sort(F.array_distinct(F.concat(sheet, fees))).alias("tokens"))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Links between different token sets with a Jaccard similarity of ``threshold`` or more.

    ``sets`` has a unique string ``content`` and an array ``tokens``. Not every
    similar pair is returned, as a thousand nearly equal sets have half a million.
    But similar sets are always connected, if need be through others, and each set
    has a link to the one most similar to it.

    Two similar sets either share a rare token, and are compared because of it, or
    are similar by their common tokens alone. The second kind is found on cores: the
    common tokens of a set. Of all sets with one core, that with the fewest tokens is
    the most similar to any other set, so the others are linked to it and not to
    each other.

    Columns: a, b, jaccard.
    """
    spark = sets.sparkSession
    tokens = sets.select("content", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("_sets"))
    ordered = tokens.join(counts, "token").groupBy("content").agg(F.array_sort(F.collect_list(F.struct("_sets", "token"))).alias("_t"))
    plain = lambda found: F.transform(found, lambda t: t["token"])
    core = plain(F.filter("_t", lambda t: t["_sets"] > RARE))
    ordered = ordered.select("content", "_t", F.size("_t").alias("n"), core.alias("common")).withColumn("core", F.md5(F.to_json("common")))
    ordered = write_and_read(ordered, run_dir(spark, "ordered_tokens"))

    members = ordered.select("content", "n", "core")
    first = F.min(F.struct("n", "content"))
    cores = ordered.groupBy("core").agg(first.alias("first"), F.any_value("common").alias("common"))
    cores = write_and_read(cores.select("core", "first.*", "common", F.size("common").alias("shared")), run_dir(spark, "token_cores"))
    near = _similar_cores(cores, threshold)
    near = near.unionByName(near.select(F.col("to").alias("core"), F.col("core").alias("to"), "shared"))
    near = near.unionByName(cores.select("core", F.col("core").alias("to"), "shared"))
    near = near.join(cores.select(F.col("core").alias("to"), F.col("content").alias("b"), F.col("n").alias("n_b")), "to")
    by_core = members.join(near.drop("to"), "core").where("content <> b").select(
        F.col("content").alias("a"), "b", (F.col("shared") / (F.col("n") + F.col("n_b") - F.col("shared"))).alias("jaccard")
    )
    return _sharing_rare_tokens(ordered, threshold).unionByName(by_core.where(F.col("jaccard") >= threshold))


def _sharing_rare_tokens(ordered: DataFrame, threshold: float) -> DataFrame:
    """All pairs of similar sets that share a token of at most :data:`RARE` sets, each pair once.

    Tokens are ordered from rare to frequent. Two sets as similar as that must
    share one of their first ``n - ceil(threshold * n) + 1`` tokens, and are
    compared at the first one they share.
    """
    first = F.slice("_t", 1, (F.col("n") - F.ceil(F.lit(threshold) * F.col("n") - 1e-9) + 1).cast("int"))
    keyed = ordered.select("content", "n", F.transform("_t", lambda t: t["token"]).alias("all"), F.filter(first, lambda t: t["_sets"].between(2, RARE)).alias("first"))
    keyed = keyed.select("content", "n", "all", F.transform("first", lambda t: t["token"]).alias("first"))
    keyed = keyed.select("*", F.explode("first").alias("token"))
    a, b = keyed.alias("a"), keyed.alias("b")
    shared = F.size(F.array_intersect("a.all", "b.all"))
    jaccard = shared / (F.col("a.n") + F.col("b.n") - shared)
    similar = (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.content") < F.col("b.content"))
        & (F.least("a.n", "b.n") >= F.lit(threshold) * F.greatest("a.n", "b.n") - 1e-9)
        & (F.get(F.array_intersect("a.first", "b.first"), F.lit(0)) == F.col("a.token"))
        & (jaccard >= threshold)
    )
    return a.join(b, similar).select(F.col("a.content").alias("a"), F.col("b.content").alias("b"), jaccard.alias("jaccard"))


def _similar_cores(cores: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``core`` < ``to`` of different cores with sets that are similar by them alone, and how many tokens they share.

    How many tokens two sets must share follows from their sizes. So only cores
    large enough for that are compared, and only if they share one of the
    rarest tokens, as they may differ in few.
    """
    sizes = cores.select("n", F.size("common").alias("size")).distinct()
    other = sizes.select(F.col("n").alias("to_n"), F.col("size").alias("to_size"))
    least = F.ceil(F.lit(threshold / (1 + threshold)) * (F.col("n") + F.col("to_n")) - 1e-9).cast("int")
    # Two different cores that must both be shared whole cannot be similar.
    fit = (least <= F.least("size", "to_size")) & (least < F.greatest("size", "to_size"))
    fitting = sizes.join(other, fit).withColumn("least", least)
    keyed = cores.select("core", "n", "common", F.size("common").alias("size")).join(fitting, ["n", "size"])
    keyed = keyed.withColumn("first", F.slice("common", F.lit(1), F.col("size") - F.col("least") + 1)).select("*", F.explode("first").alias("token"))
    a, b = keyed.alias("a"), keyed.alias("b")
    shared = F.size(F.array_intersect("a.common", "b.common"))
    similar = (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.n") == F.col("b.to_n")) & (F.col("a.size") == F.col("b.to_size"))
        & (F.col("b.n") == F.col("a.to_n")) & (F.col("b.size") == F.col("a.to_size"))
        & (F.col("a.core") < F.col("b.core"))
        & (F.get(F.array_intersect("a.first", "b.first"), F.lit(0)) == F.col("a.token"))
        & (shared >= F.col("a.least"))
    )
    return a.join(b, similar).select(F.col("a.core").alias("core"), F.col("b.core").alias("to"), shared.alias("shared"))


def near_duplicate_pages(parsed: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Groups of pages of two or more plazas whose content is nearly identical.

    Pages with identical content are compared as one. Contents with a Jaccard
    similarity of ``threshold`` or more are linked, and linked contents form a
    group, also through others in between. All pages of groups that span at
    least two plazas are reported, repeated fetches of a plaza included.

    Columns: page_id, plaza_id, group_id (the group's smallest page_id), jaccard
    (to the most similar other page of the group), group_plazas.
    """
    spark = parsed.sparkSession
    # Stored first, as pages would otherwise be parsed twice: once to tell which are accepted, once for their content.
    accepted = parsed.where(F.col("status") == "accepted").select("page_id", "plaza_id", "status", "sheet", "fees")
    accepted = write_and_read(accepted, run_dir(spark, "accepted_pages"))
    pages = page_content_tokens(accepted).where(F.size("tokens") > 0)
    # Tokens as 64-bit hashes; two different tokens of one page pair colliding is beyond practical odds.
    hashed = F.transform("tokens", lambda t: F.xxhash64(t))
    pages = pages.select("page_id", "plaza_id", F.md5(F.to_json("tokens")).alias("content"), hashed.alias("tokens"))
    pages = write_and_read(pages, run_dir(spark, "page_contents"))
    contents = pages.groupBy("content").agg(F.any_value("tokens").alias("tokens"), F.count(F.lit(1)).alias("_pages"))
    links = write_and_read(similar_sets(contents, threshold), run_dir(spark, "page_links"))

    # Every linked content is a key of its own; a link adds the other content's key.
    both = links.select(F.explode(F.array("a", "b")).alias("content"), "jaccard")
    closest = both.groupBy("content").agg(F.max("jaccard").alias("_closest"))
    keys = closest.select("content", F.col("content").alias("key"))
    groups = connected_components(keys.unionByName(links.select(F.col("a").alias("content"), F.col("b").alias("key"))), "content", "key")
    about = contents.select("content", "_pages").join(groups, "content", "left").join(closest, "content", "left").select(
        "content", F.coalesce("label", "content").alias("label"), F.when(F.col("_pages") > 1, 1.0).otherwise(F.col("_closest")).alias("jaccard")
    )
    placed = pages.select("page_id", "plaza_id", "content").join(about, "content")
    spans = placed.groupBy("label").agg(F.min("page_id").alias("group_id"), F.countDistinct("plaza_id").alias("group_plazas"))
    return placed.join(spans.where(F.col("group_plazas") >= 2), "label").select(
        "page_id", "plaza_id", "group_id", "jaccard", "group_plazas"
    )


def plain_name(name: Column) -> Column:
    """A name in lower case with ``&`` for its entity and single spaces inside: ``' Oak &amp;  Elm '`` -> ``'oak & elm'``."""
    return F.trim(F.regexp_replace(F.lower(F.replace(name, F.lit("&amp;"), F.lit("&"))), r"(?U)\s+", " "))


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether one inserted, missing or wrong character, or two swapped neighbours, tell two different texts apart."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1)))
    part = lambda text, at, n: F.substring(text, at, n)
    swapped = lambda i: F.concat(part(a, F.lit(1), i - 1), part(a, i + 1, F.lit(1)), part(a, i, F.lit(1)), part(a, i + 2, F.char_length(a))) == b
    return (F.levenshtein(a, b, 1) == 1) | ((F.char_length(a) == F.char_length(b)) & F.exists(places, swapped))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs ``name_a`` < ``name_b`` of the distinct texts in ``name`` that one typing error tells apart.

    Such texts are equal, or one equals the other, once a character is left out of
    one or both. So each is listed under itself and under all its forms with one
    character left out, and only texts under the same form are compared.
    """
    n = F.char_length("name")
    without = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, n)))
    forms = names.select("name", F.explode(F.array_distinct(F.concat(F.array("name"), without))).alias("form"))
    forms = forms.select("name", F.xxhash64("form").alias("form"))
    a, b = forms.withColumnRenamed("name", "name_a"), forms.withColumnRenamed("name", "name_b")
    pairs = a.join(b, "form").where((F.col("name_a") < F.col("name_b")) & one_typing_error(F.col("name_a"), F.col("name_b")))
    return pairs.select("name_a", "name_b").distinct()


def misspelled_names(summary: DataFrame, attributes: DataFrame) -> DataFrame:
    """Names used for different plaza ids that one typing error tells apart.

    Columns: name_a, name_b, ids_a and ids_b (how many ids have the name), same_highway
    (whether two different ids, one with each name, share a highway: a hint
    that one plaza is stored under two ids).
    """
    both = summary.select("plaza_id", "plaza_name").union(attributes.select("plaza_id", "plaza_name"))
    used = both.select("plaza_id", plain_name(F.col("plaza_name")).alias("name")).where("name <> ''").distinct()
    used = write_and_read(used, run_dir(summary.sparkSession, "plaza-names"))
    ids = [F.min("plaza_id").alias("low"), F.max("plaza_id").alias("high")]
    names = used.groupBy("name").agg(F.count("*").alias("ids"), *ids)
    by_highway = used.join(summary.select("plaza_id", "highway").distinct(), "plaza_id").groupBy("name", "highway").agg(*ids)
    side = lambda table, s: table.select(*[F.col(c).alias(c if c == "highway" else f"{c}_{s}") for c in table.columns])
    # Two sets of ids hold two different ones unless both are the same single id.
    differ = F.least("low_a", "low_b") < F.greatest("high_a", "high_b")
    pairs = close_names(names.select("name")).join(side(names, "a"), "name_a").join(side(names, "b"), "name_b").where(differ)
    pairs = write_and_read(pairs.select("name_a", "name_b", "ids_a", "ids_b"), run_dir(summary.sparkSession, "close-names"))
    shared = pairs.join(side(by_highway, "a"), "name_a").join(side(by_highway, "b"), ["name_b", "highway"]).where(differ)
    shared = shared.select("name_a", "name_b", F.lit(True).alias("same_highway")).distinct()
    return pairs.join(shared, ["name_a", "name_b"], "left").fillna(False, ["same_highway"])
