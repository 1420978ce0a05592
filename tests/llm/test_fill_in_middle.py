"""Fill-in-the-middle examples against a unit-by-unit version, and their exact round trip. All texts are made up."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from plateflow.llm.fill_in_middle import fill_in_middle, restored, unit_ends

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(key, text: str) -> tuple:
    units = UNIT.findall(text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    before, middle, after = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_examples_match_a_unit_by_unit_version(spark):
    texts = ["", None, " ", "one", " one  two\n", "a <S> b", "a <P b> <", "é 東京 😀 x \x0b y", "<" * 5, "S>P>M> <P", "word " * 300_000, "x" * 100_000 + "\n" * 100_000]
    rows = [(i, texts[i % len(texts)]) for i in range(40 * len(texts) // 4)] + [(None, "no key"), (None, "no key"), (1, "one"), (-5, "a b c d")]
    table = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, n int, output string")
    made = fill_in_middle(table).withColumn("back", restored("output", "form")).collect()
    assert len(made) == len(rows)
    got = sorted(((str(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in made), key=repr)
    assert got == sorted(((str(k), *plain_version(k, t or ""), t or "") for k, t in rows), key=repr)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(table.limit(0)).count() == 0


def test_shares_are_parameters(spark):
    table = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"))
    forms = lambda **shares: {r.form for r in fill_in_middle(table, **shares).select("form").distinct().collect()}
    assert forms(share=0) == {"plain"} and forms(share=100, suffix_first=0) == {"psm"} and forms(share=100, suffix_first=100) == {"spm"}


def test_units_end_where_words_end():
    assert unit_ends(" a b\n") == [2, 4, 5] and unit_ends("") == []
