"""Near-duplicate pages and name reconciliation against brute force on rows the test builds."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from plazalytics.operators import pages as P, similarity
from plazalytics.operators.similarity import fuzzy_name_reconciliation, near_duplicate_pages, page_content_tokens
from plazalytics.sources.tables import read_table


def with_misrouted_copies(spark):
    """Landed pages plus three made-up misrouted pages: an exact copy and two edited copies under other ids."""
    pages = read_table(spark, data_dir("sf0.01"), "plaza_pages")
    donor = P.parse_distinct_pages(pages).where("status = 'accepted'").orderBy("page_id").select("page_id", "plaza_id").first()
    src = pages.where(F.col("page_id") == donor["page_id"]).limit(1)
    copies = src.select(
        F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("k"), "url", "fetched_at", "status_code", "html"
    ).select(
        (F.lit(900000000000) + F.col("k")).alias("page_id"),
        F.regexp_replace("url", r"TollPlazaID=\d+", F.concat(F.lit("TollPlazaID="), (F.lit(990000) + F.col("k")).cast("string"))).alias("url"),
        "fetched_at",
        "status_code",
        F.when(F.col("k") == 2, F.regexp_replace("html", "Target Traffic", "Target  Traffic"))
        .when(F.col("k") == 3, F.regexp_replace("html", r"(\d)</td>", "$1 </td>"))
        .otherwise(F.col("html"))
        .alias("html"),
    )
    return pages.unionByName(copies), donor["plaza_id"]


def groups_by_brute_force(rows, threshold):
    """Page id -> (smallest page id of its group, similarity to the closest other page), groups of two plazas or more."""
    sets = {r.page_id: set(r.tokens) for r in rows if r.tokens}
    plaza = {r.page_id: r.plaza_id for r in rows}
    label, closest = {p: p for p in sets}, {}
    for a, b in itertools.combinations(sorted(sets), 2):
        similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if similarity >= threshold:
            for p in (a, b):
                closest[p] = max(closest.get(p, 0), similarity)
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {p: new if at == old else at for p, at in label.items()}
    plazas = {}
    for p, at in label.items():
        plazas.setdefault(at, set()).add(plaza[p])
    return {p: (at, closest[p]) for p, at in label.items() if len(plazas[at]) > 1}


def test_near_duplicates_match_brute_force(spark):
    pages, _ = with_misrouted_copies(spark)
    parsed = P.parse_distinct_pages(pages).where("page_id >= 900000000000 or page_id % 2 = 0").cache()
    found = {r.page_id: (r.group_id, r.jaccard) for r in near_duplicate_pages(parsed).collect()}
    expected = groups_by_brute_force(page_content_tokens(parsed).collect(), 0.9)
    assert found == expected
    assert 900000000001 in found


def test_pages_linked_through_a_third(spark):
    # Made-up pages for the test: 2 and 3 are alike, 1 is like 2 only, 4 repeats 3 for the same plaza, 5 stands alone.
    def sheet(changed, extra=()):
        return [(f"label {i}", "new" if i in changed else "old") for i in range(40)] + list(extra)

    rows = [
        (1, 11, "accepted", sheet({0, 1}), []),
        (2, 12, "accepted", sheet({0}), []),
        (3, 13, "accepted", sheet({5}), []),
        (4, 13, "accepted", sheet({5}), []),
        (5, 14, "accepted", [("other", "page")], []),
        (6, 15, "rejected", sheet({0}), None),
        (7, 16, "accepted", [], []),
    ]
    schema = "page_id bigint, plaza_id bigint, status string, sheet array<struct<label:string,value:string>>, fees array<struct<row_index:int,cells:map<string,string>>>"
    got = {r.page_id: (r.plaza_id, r.group_id, round(r.jaccard, 6), r.group_plazas) for r in near_duplicate_pages(spark.createDataFrame(rows, schema)).collect()}
    near = round(39 / 41, 6)
    assert got == {1: (11, 1, near, 3), 2: (12, 1, near, 3), 3: (13, 1, 1.0, 3), 4: (13, 1, 1.0, 3)}


@pytest.mark.parametrize("rare", [1, 3, 100])
@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_links_connect_all_similar_sets(spark, monkeypatch, rare, threshold):
    monkeypatch.setattr(similarity, "RARE", rare)
    rng = random.Random(4)
    sets = set()
    for _ in range(150):  # variations of four sets, with some tokens of their own
        base = rng.randrange(4) * 15
        kept = [t for t in range(base, base + rng.choice([3, 20, 22])) if rng.random() > 0.04]
        sets.add(frozenset(kept + [1000 + rng.randrange(2000) for _ in range(rng.choice([0, 0, 1, 2]))]))
    sets = {f"{k:03}": s for k, s in enumerate(sorted(sets, key=sorted)) if s}
    rows = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "content string, tokens array<bigint>")
    similar = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sets, 2)}
    similar = {pair: s for pair, s in similar.items() if s >= threshold}

    def groups_and_closest(links):
        label, closest = {k: k for k in sets}, {}
        for (a, b), s in links:
            closest |= {k: max(closest.get(k, 0), round(s, 9)) for k in (a, b)}
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {k: new if at == old else at for k, at in label.items()}
        return label, closest

    found = [((r.a, r.b), r.jaccard) for r in similarity.similar_sets(rows, threshold).collect()]
    assert similar and groups_and_closest(found) == groups_and_closest(similar.items())


def test_nearly_equal_sets_are_not_all_linked_to_each_other(spark):
    rows = spark.range(400).selectExpr("string(id) as content", "array_append(sequence(1L, 40L), 1000 + id) as tokens")
    assert similarity.similar_sets(rows, 0.9).count() == 399


def test_fuzzy_names(spark):
    # Made-up names for the test: entity, trailing space, case, qualifier, and a real mismatch.
    summary = spark.createDataFrame(
        [(1, "Oak &amp; Elm"), (2, "Birch "), (3, "CEDAR"), (4, "Karford (New Alignment)"), (5, "Fir"), (6, "Same"), (7, None)],
        "plaza_id bigint, plaza_name string",
    )
    attributes = spark.createDataFrame(
        [(1, "Oak & Elm"), (1, "Oak & Elm"), (2, "Birch"), (3, "Cedar"), (4, "Karford"), (5, "Pine"), (6, "Same")],
        "plaza_id bigint, plaza_name string",
    )
    got = {(r.plaza_id, r.summary_name, r.attribute_name, r.rule, r.summary_rows, r.attribute_rows) for r in fuzzy_name_reconciliation(summary, attributes).collect()}
    assert got == {
        (1, "Oak &amp; Elm", "Oak & Elm", "form", 1, 2),
        (2, "Birch ", "Birch", "form", 1, 1),
        (3, "CEDAR", "Cedar", "form", 1, 1),
        (4, "Karford (New Alignment)", "Karford", "qualifier", 1, 1),
    }
