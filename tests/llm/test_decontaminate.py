"""Passages of test sets against a word-by-word search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from plateflow.llm.decontaminate import find_passages, remove_passages

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_hits(text: str | None, tests: list[tuple], width: int) -> tuple[int, int, list[str]]:
    words = re.findall(WORD, lowered(text))
    hit, items = set(), set()
    for key, test in tests:
        item = re.findall(WORD, lowered(test))
        size = min(width, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item[i:i + size]:
                    hit.update(range(at, at + size))
                    items.add(key)
    return len(words), len(hit), sorted(str(x) for x in items if x is not None)


def made_up(spark):
    draw = random.Random(3)
    some = lambda n: " ".join("".join(draw.choices("abcdé", k=draw.randint(1, 3))) for _ in range(n))
    tests = [(1, some(30)), (12, some(14)), (2, "One, two THREE."), (3, "solo"), (4, None), (5, " ..! "), (None, some(12)), (12, some(11)), (7, some(10))]
    long, short = tests[0][1], tests[1][1]
    texts = [long, long.upper().replace(" ", "\n--"), some(50) + " " + long[10:90] + " " + some(9) + " " + short, "one two three", "one two three one TWO three, solo?",
             "solo", "Solosolo", None, "", "!!", some(8), short + " " + short, tests[6][1] + " x", "É one two 3 three", some(9000) + " " + long]
    docs = [(i, text) for i, text in enumerate(texts)] + [(0, long), (0, "same key"), (None, long), (None, None), (None, None)]
    frame = spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, window int, tests string")
    return frame, docs, spark.createDataFrame([(*row, 0) for row in tests], "item_id long, text string, width int"), tests


def test_passages_match_a_plain_search(spark):
    frame, docs, items, tests = made_up(spark)
    for width in (10, 3):
        expected = sorted((str(k), *plain_hits(text, tests, width)) for k, text in docs)
        for limit in (1 << 20, -1):  # broadcast, and joined by a shuffle
            got = find_passages(frame, items, width, broadcast_bytes=limit).collect()
            assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.tests) for r in got) == expected


def test_passages_of_empty_tables(spark):
    frame, docs, items, _ = made_up(spark)
    assert find_passages(frame.limit(0), items).count() == 0
    clean = find_passages(frame, items.limit(0)).agg(F.count("*"), F.sum("n_hit"), F.sum(F.size("tests"))).first()
    assert tuple(clean) == (len(docs), 0, 0)


def test_removed_passages_leave_the_rest(spark):
    passage = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(1, f"Before it: {passage.title()}! After it, all (of) this text stays as it was, to the end of it.\n"), (2, passage), (3, "clean  text.\n"),
            (3, "clean  text.\n"), (4, None), (None, passage + " x")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, digest string")
    kept = remove_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns
    expected = [(1, "Before it! After it, all (of) this text stays as it was, to the end of it.\n"), (3, "clean  text.\n"), (3, "clean  text.\n"), (4, None)]
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == expected
