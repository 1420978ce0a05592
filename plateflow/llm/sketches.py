"""Fingerprints of documents whose size follows the text, for comparing very unequal documents.

A sketch holds the hash of every shingle (twelve bytes of text) that falls below a fixed share of all hashes.
Sketches can be merged by taking their union, and two of them estimate likeness or containment however
much the documents differ in length. So that a short text has a usable sketch too, the smallest few hashes
are always kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.batches import raw, slices

SHINGLE = 12
# One hash in SHARE is kept, and the LEAST smallest ones in any case.
SHARE, LEAST = 32, 16
BOUND = (1 << 32) // SHARE


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes that each whole text keeps; an empty or null text keeps none."""
    body, at = raw(texts)
    if len(body) < SHINGLE:
        body = np.concatenate([body, np.zeros(SHINGLE, np.uint8)])
    body = np.ascontiguousarray(body)
    n = len(body) - SHINGLE + 1
    eight = np.ndarray((n,), "<u8", body, strides=(1,))
    four = np.ndarray((n,), "<u4", body, offset=8, strides=(1,))
    mixed = eight * np.uint64(0x9E3779B97F4A7C15) ^ (four * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(0x165667B19E3779F9))
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    hashes = (mixed >> np.uint64(32)).astype(np.uint32)
    low = np.flatnonzero(hashes < BOUND)
    stops = np.maximum(at[1:] - SHINGLE + 1, at[:-1])  # a shingle lies within its text
    first, last = np.searchsorted(low, at[:-1]), np.searchsorted(low, stops)
    kept = []
    for i, (a, b) in enumerate(zip(first.tolist(), last.tolist())):
        found = np.unique(hashes[low[a:b]])
        if len(found) < LEAST:
            found = np.unique(hashes[at[i]:stops[i]])[:LEAST]
            if not len(found) and at[i + 1] > at[i]:  # shorter than a shingle: the whole text is one
                found = np.frombuffer(hashlib.blake2b(body[at[i]:at[i + 1]].tobytes(), digest_size=4).digest(), np.uint32)
        kept.append(found)
    return kept


def reach(sketch: np.ndarray) -> int:
    """Below this hash the sketch holds everything that its text has."""
    return 1 << 32 if len(sketch) < LEAST else max(BOUND, int(sketch[-1]) + 1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the two texts' shingles that both have; two empty texts are alike."""
    bound = min(reach(a), reach(b))
    a, b = a[a < bound], b[b < bound]
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has too; an empty text is contained in any."""
    bound = min(reach(a), reach(b))
    a, b = a[a < bound], b[b < bound]
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def written(sketch: np.ndarray) -> str:
    """Eight hexadecimal digits per hash, in ascending order."""
    return sketch.astype(">u4").tobytes().hex()


def read_back(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key column and the ``fingerprint`` (string) of every whole text.

    An empty or null text has an empty fingerprint. Repeated rows and null keys are kept; an empty table gives
    no rows. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(map(written, sketches(batch.column(text))), pa.string())], [key, "fingerprint"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint string")


def in_order(spark: SparkSession, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The texts dealt out in runs of neighbouring keys, sorted within each partition.

    Returns ``run``, ``guest``, ``key`` and ``text``. Each run ends with a guest: the first row of the next run
    (after the last run: of the first), so that every row finds its successor in its own partition. Only keys
    go to the driver: one for each run, and there are a few runs per shuffle partition. They return to the tasks as
    broadcast arrays, in which each key is looked up by halving, so the plan stays the same however many there are.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    keys = docs.select(order.alias("key"))
    runs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = spark.sparkContext.broadcast(np.unique(np.array(keys.stat.approxQuantile("key", [i / runs for i in range(1, runs)], 0.25 / runs), np.float64).astype(np.int64)))

    @F.pandas_udf("long")
    def run_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds.value, values.to_numpy(), side="right"))

    firsts = sorted(tuple(r) for r in keys.select(run_of("key").alias("run"), "key").groupBy("run").agg(F.min("key")).collect())
    hosts = spark.sparkContext.broadcast((np.array([first for _, first in firsts], np.int64), np.array([firsts[i - 1][0] for i in range(len(firsts))], np.int64)))

    @F.pandas_udf("long")
    def host_of(values: pd.Series) -> pd.Series:
        """The run before, for the first key of a run; -1 for all other keys."""
        first, host = hosts.value
        at = np.searchsorted(first, values.to_numpy(), side="right") - 1
        return pd.Series(np.where(first[at] == values.to_numpy(), host[at], -1))

    rows = docs.select(order.alias("key"), F.col(key).alias("name"), F.coalesce(text, F.lit("")).alias("text"))
    place = lambda run, guest: F.struct(F.col(run).alias("run"), F.lit(guest).alias("guest"))
    return (rows.withColumn("own", run_of("key")).withColumn("host", host_of("key"))
            .withColumn("place", F.explode(F.when(F.col("host") < 0, F.array(place("own", 0))).otherwise(F.array(place("own", 0), place("host", 1)))))
            .select("place.run", "place.guest", "key", "name", "text")
            .repartition("run").sortWithinPartitions("run", "guest", "key", F.xxhash64("text")))


def compare_with_edits(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy, whose last quarter comes from the beginning of the next document.

    The next document is that with the next larger key; after the last comes the first. Returns the key column,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of the text to its
    edited copy (``near_edited``) and to the next document (``near_next``). It shows how well fingerprints tell an
    edited copy from a stranger.

    Keys are whole numbers; null keys come first, and rows with equal keys follow each other by a hash of their
    text. A null text is empty. Repeated rows are kept; an empty table gives no rows. Other columns are not read.
    """
    columns = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def answer(rows: pa.Table) -> pa.RecordBatch:
        """All rows but the last, which only follows; a guest gets no answer."""
        texts, run, guest = rows["text"].to_pylist(), rows["run"].to_pylist(), rows["guest"].to_pylist()
        own = [i for i in range(len(texts) - 1) if not guest[i] and run[i] == run[i + 1]]
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][:len(texts[i]) // 4] for i in own]
        sketch, other = sketches(rows["text"].combine_chunks()), sketches(pa.array(edited, pa.string()))
        values = [[len(texts[i]) for i in own], [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                  [written(sketch[i]) for i in own], list(map(written, other)),
                  [likeness(sketch[i], o) for i, o in zip(own, other)], [likeness(sketch[i], sketch[i + 1]) for i in own]]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([rows["name"].combine_chunks().take(pa.array(own, pa.int64())), *map(pa.array, values, kinds)], [key, *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in slices(batches, "text"):
            rows = pa.Table.from_batches([batch] if last is None else [last, batch])
            last = batch.slice(batch.num_rows - 1)
            yield answer(rows)

    kind = docs.schema[key].dataType.simpleString()
    return in_order(spark, docs, key, text).mapInArrow(
        run, f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
