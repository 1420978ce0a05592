"""Near-duplicate documents by SimHash, searched with a generalised pigeonhole rule.

Two 64-bit fingerprints that differ in at most ``t`` bits, cut into ``m`` parts with thresholds that add up
to ``t - m + 1``, stay within the threshold in one part at least. Bits that go together share a part, and
dynamic programming chooses the thresholds (and the number of parts) with the smallest estimated number of
rows and candidates. Fingerprints that agree on a part, but for as many bits as its threshold allows, meet
under one key and are compared in full.

Equal fingerprints are one node, so copies never meet each other. A key with many fingerprints is split
into blocks, and each pair of blocks is compared in a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.batches import slices, utf8
from plateflow.llm.components import connected_components
from plateflow.session import ensure_checkpoint_dir, fresh_dir

BITS = 64
# Fingerprints of a key that are compared in one group.
BLOCK = 1024
# What moving one row costs, in comparisons of two fingerprints.
ROW_COST = 50.0


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a text: each bit is the majority over the XXH64 hashes of its word shingles."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    body, size = b" ".join(words), min(shingle, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(body[a:b - 1], 42) for a, b in zip([0, *ends], ends[size - 1:])], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The key column and the ``fingerprint`` (long) of every whole text; an empty or null text has 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            prints = np.array([simhash(t, shingle) for t in utf8(batch.column(text))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(prints.view(np.int64))], [key, "fingerprint"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint long")


def bit_products(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many fingerprints have both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column("fingerprint").to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    cells = nodes.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BITS * BITS)
    total[cells["cell"]] = cells["n"]
    return nodes.count(), total.reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """All bits in ``parts`` groups of nearly equal size; each group gathers the bits most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(free, key=lambda b: (tie[b, free].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (tie[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def choose_masks(both: np.ndarray, n: int, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree under at least one, at the smallest estimated cost."""
    share = np.diag(both) / max(n, 1)
    equal = share ** 2 + (1 - share) ** 2
    best = (np.inf, [])
    for parts in range(2, distance + 2):
        groups = correlated_parts(both, n, parts)
        # plans[total]: the cheapest thresholds of the parts so far that add up to total; -1 leaves a part out.
        plans = {0: (0.0, [])}
        for group in groups:
            differ = np.array([1.0])  # chance of 0, 1, 2 ... differing bits in this part
            for bit in group:
                differ = np.convolve(differ, [equal[bit], 1 - equal[bit]])
            after = {}
            for total, (cost, chosen) in plans.items():
                for t in range(-1, distance + 1):
                    keys = len(list(combinations(group, t))) if t >= 0 else 0
                    more = cost + n * keys * ROW_COST + n * n / 2 * differ[:t + 1].sum() * max(keys, 1) ** 0.5
                    if more < after.get(total + t, (np.inf,))[0]:
                        after[total + t] = (more, [*chosen, t])
            plans = after
        cost, chosen = plans[distance - parts + 1]
        if cost < best[0]:
            best = cost, [sum(1 << b for b in group if b not in out)
                          for group, t in zip(groups, chosen) if t >= 0 for out in combinations(group, t)]
    return best[1]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_group(prints: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group within ``distance``: at most one link per fingerprint.

    Rows are sorted by group.
    """
    ends = np.searchsorted(groups, groups, side="right")
    active, left, right = np.arange(len(prints)), [], []
    step = 1
    while len(active := active[active + step < ends[active]]):
        near = active[np.bitwise_count(prints[active] ^ prints[active + step]) <= distance]
        left.append(near)
        right.append(near + step)
        step += 1
    if not left:
        return prints[:0], prints[:0]
    a, b = np.concatenate(left), np.concatenate(right)
    root = np.arange(len(prints))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    own = np.flatnonzero(root != np.arange(len(root)))
    return prints[own], prints[root[own]]


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints of ``nodes`` within ``distance`` bits."""
    masks = [signed(m) for m in choose_masks(*reversed(bit_products(nodes)), distance)]
    keyed = nodes.select("fingerprint", F.posexplode(F.transform(F.array(*map(F.lit, masks)).cast("array<bigint>"), lambda m: F.col("fingerprint").bitwiseAND(m))).alias("mask", "part"))
    sizes = keyed.groupBy("mask", "part").count().where("count > 1").checkpoint()
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # Block i of a key meets every block j; a key with one block is the pair (0, 0).
    met = (keyed.join(sizes, ["mask", "part"]).withColumn("blocks", blocks).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("fingerprint", F.xxhash64("mask", "part", F.least("own", "other"), F.greatest("own", "other")).alias("pair")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            pair = table["pair"].to_numpy()
            cut = int(np.searchsorted(pair, pair[-1]))  # the last group may go on in the next batch
            rest = (table.slice(cut).combine_chunks().to_batches() or [None])[0]
            yield from links(table.slice(0, cut))
        if rest is not None:
            yield from links(pa.Table.from_batches([rest]))

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows:
            a, b = link_group(table["fingerprint"].to_numpy().view(np.uint64), table["pair"].to_numpy(), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return met.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, by at most ``distance`` differing bits.

    Returns per row: the key column, ``fingerprint`` (long) and ``component_id``, the smallest key of its group
    (a document without a near duplicate is its own group).

    Null and empty texts have fingerprint 0 and are linked like any other. Null keys are kept but never name a
    group that has another key. Repeated rows are kept, and fall into one group; an empty table gives no rows.
    Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, key, text, shingle).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(nodes, distance))
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Materialised, so that a fingerprint shared by very many documents can be split in the last join.
    named = rooted.join(names, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs``, with all its columns, of each group of near duplicates."""
    row = "row"
    while row in docs.columns:
        row += "_"
    target = fresh_dir(spark, "near-duplicates")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(target)
    stored = spark.read.parquet(target)
    kept = group_near_duplicates(stored, row, text, shingle, distance).where(F.col(row) == F.col("component_id"))
    return stored.join(kept.select(row), row, "left_semi").select(*(f"`{c}`" for c in docs.columns))
