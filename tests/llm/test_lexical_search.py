"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from plateflow.llm import lexical_search
from plateflow.llm.lexical_search import BlockSearch, build_index, search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in term) for term in re.findall(TERM, text or "")]


def plain_ranking(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    number, total = len(held), sum(c.total() for _, c in held)
    holders = Counter(term for _, c in held for term in c)
    rows = []
    for name, text in queries:
        scored = []
        for key, count in held:
            m = 100 - 75 + 75 * count.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1))) * (1000000000 * count[t] // (1000 * count[t] + 8 * m))
                        for t in terms(text) if count[t])
            if score > 0:
                scored.append((-score, key is not None, key or 0, key))
        rows += [(name, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=repr)


def made_up() -> tuple[list, list]:
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcé", k=min(draw.randint(1, 5), draw.randint(1, 5))))
    some = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, some(draw.choice([1, 3, 20, 60, 400]))) for i in range(700)]
    docs += [(1000 + i, "same text here Here") for i in range(30)] + [(2000, some(30_000)), (2001, None), (2002, ""), (2003, " ,.!"), (None, docs[5][1]), (5, docs[5][1]), (6, "x x")]
    queries = [(i, some(draw.choice([1, 4, 30]))) for i in range(40)] + [(100, docs[5][1].upper()), (101, "same, HERE. same"), (102, None), (103, "!"), (104, "unheard-of qqq"), (None, "same")]
    return docs, queries


def frames(spark, docs, queries):
    return (spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(5),
            spark.createDataFrame([(*row, 1) for row in queries], "item_id long, text string, rank int"))


def test_search_matches_scoring_every_document(spark):
    docs, queries = made_up()
    table, asked = frames(spark, docs, queries)
    for k, size in ((10, lexical_search.QUERY_BYTES), (3, 500)):
        got = sorted((tuple(r) for r in search(build_index(table), asked, k, query_bytes=size).collect()), key=repr)
        assert got == plain_ranking(docs, queries, k)


def test_search_of_empty_tables(spark):
    docs, queries = made_up()
    table, asked = frames(spark, docs, queries)
    assert search(build_index(table.limit(0)), asked).count() == 0
    assert search(build_index(table), asked.limit(0)).count() == 0


def test_queries_with_one_key_are_one_query(spark):
    docs, _ = made_up()
    table, asked = frames(spark, docs, [(1, "same"), (1, "here abc")])
    got = sorted((tuple(r) for r in search(build_index(table), asked).collect()), key=repr)
    assert got == plain_ranking(docs, [(1, "same here abc")], 10)


def test_most_texts_are_never_parsed(spark):
    draw = random.Random(2)
    docs = [(i, " ".join(str(draw.randint(0, 3000)) for _ in range(100))) for i in range(1000)]
    rows = build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()
    query = {term.encode(): 1000 for term in docs[77][1].split()[:20]}
    found = BlockSearch([query], 5, 1000, 100_000)
    for row in rows:
        found(row["keys"], pa.array(row["sizes"]).to_numpy(), row["bits"], bytes(row["slices"]), pa.array(row["texts"]))
    assert found.best[0][0][2] == 77
    assert found.parsed < 100


@pytest.mark.parametrize("n", range(1, 40))
def test_occurrences_count_more_up_to_the_whole_weight(n):
    parts = [lexical_search.part_of_weight(i, n * 10) for i in range(200)]
    assert parts == sorted(parts) and parts[0] == 0 and parts[-1] <= 1_000_000
