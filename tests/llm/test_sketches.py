"""Fingerprints against plain set arithmetic, and the plan of the neighbour search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from plateflow.llm import sketches
from plateflow.llm.sketches import BOUND, LEAST, SHINGLE

ODD = ["", "short", "x" * SHINGLE, "x" * 5000, "é" * 40, "twelve bytes and a few more", "tab\tand\nline\x00end of it"]


def plain_hashes(text: str) -> set[int]:
    """The hash of every twelve bytes of the text, one by one."""
    body, word = text.encode(), (1 << 64) - 1
    found = set()
    for i in range(len(body) - SHINGLE + 1):
        eight, four = int.from_bytes(body[i:i + 8], "little"), int.from_bytes(body[i + 8:i + 12], "little")
        mixed = (eight * 0x9E3779B97F4A7C15 & word) ^ (four * 0xC2B2AE3D27D4EB4F + 0x165667B19E3779F9 & word)
        mixed ^= mixed >> 29
        found.add((mixed * 0xBF58476D1CE4E5B9 & word) >> 32)
    return found


def plain_sketch(text: str) -> list[int]:
    if 0 < len(text.encode()) < SHINGLE:  # the whole text is one shingle
        return [int.from_bytes(hashlib.blake2b(text.encode(), digest_size=4).digest(), "little")]
    every = sorted(plain_hashes(text))
    return max([h for h in every if h < BOUND], every[:LEAST], key=len)


def made_up(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choices("abcdefg hij\n", k=n))


def test_sketches_keep_every_low_hash():
    texts = ODD + [made_up(i, 400 * i) for i in range(9)]
    assert [s.tolist() for s in sketches.sketches(pa.array(texts))] == list(map(plain_sketch, texts))


@pytest.mark.parametrize("shared", [0, 300, 3000])
def test_likeness_and_containment_equal_set_arithmetic(shared):
    texts = [made_up(1, shared) + made_up(2, 4000), made_up(1, shared) + made_up(3, 700)]
    kept = list(map(plain_sketch, texts))
    # Both sketches are complete below the smaller of their reaches.
    reach = min(1 << 32 if len(k) < LEAST else max(BOUND, k[-1] + 1) for k in kept)
    a, b = ({h for h in k if h < reach} for k in kept)
    x, y = (np.array(k, np.uint32) for k in kept)
    assert sketches.likeness(x, y) == pytest.approx(len(a & b) / len(a | b))
    assert sketches.containment(x, y) == pytest.approx(len(a & b) / len(a))


def test_neighbours_are_found_by_a_plan_of_fixed_size(spark):
    table = spark.createDataFrame([(i * 37 % 1009 - 500, f"text {i}") for i in range(1009)] + [(None, None)], "doc_id long, text string")
    plans, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (2, 60):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            placed = sketches.in_order(spark, table, "doc_id", "text")
            plans.append(len(placed._jdf.queryExecution().optimizedPlan().toString()))
            rows = [(r.run, r.guest, r.key) for r in placed.collect()]
            own = sorted((key, run) for run, guest, key in rows if not guest)
            assert len(own) == 1010 and [run for _, run in own] == sorted(run for _, run in own)
            guests = {run: key for run, guest, key in rows if guest}
            firsts = {run: min(k for k, r in own if r == run) for run in {r for _, r in own}}
            order = sorted(firsts)
            assert len(order) > partitions and guests == {run: firsts[order[(i + 1) % len(order)]] for i, run in enumerate(order)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert abs(plans[0] - plans[1]) < 50
