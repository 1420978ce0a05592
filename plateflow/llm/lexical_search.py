"""Ranked search for the documents that match a text best, over bit-sliced Bloom signatures.

The index holds documents in blocks. A document's signature marks every term it holds, once more from 2, 4 and 8
occurrences on; a slice is the row of one signature bit over all documents of a block. The slices of a term,
combined, show every document with the term and a few without it. Adding up the weights of a query's terms over
their slices therefore gives each document an upper bound of its score. Documents are scored exactly in the order
of their bounds, until no bound reaches the last place any more; the texts of all others are never parsed.

Scores are BM25 (saturation 0.8, length share 0.75) in whole numbers. Terms are ASCII letters and digits and all
characters beyond ASCII; capitals A-Z count as small letters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm.batches import slices, utf8
from plateflow.session import fresh_dir

# Text and documents of a block at most (a longer text is a block of its own).
BLOCK_BYTES, BLOCK_DOCS = 1 << 20, 1024
# Occurrences that have marks of their own, marks of each, and signature bits per term that a block has room for.
LEVELS, MARKS, ROOM = (1, 2, 4, 8), 3, 16
# Query text that goes to every task at once.
QUERY_BYTES = 8 << 20

TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def marks_of(terms: list[bytes]) -> np.ndarray:
    """Hash values of each term: per level, one for each mark."""
    import xxhash

    hashes = np.array([xxhash.xxh3_64_intdigest(term) for term in terms], np.uint64)[:, None, None]
    steps = np.arange(len(LEVELS) * MARKS, dtype=np.uint64).reshape(len(LEVELS), MARKS)
    return (hashes & np.uint64(0xFFFFFFFF)) + steps * (hashes >> np.uint64(32) | np.uint64(1))


def signature_slices(counts: list[Counter], bits: int) -> np.ndarray:
    """One row per signature bit, with a bit per document."""
    terms = pa.array([term for doc in counts for term in doc], pa.binary()).dictionary_encode()
    often = np.fromiter((n for doc in counts for n in doc.values()), np.int64, len(terms))
    doc = np.repeat(np.arange(len(counts)), [len(doc) for doc in counts])
    marks = (marks_of(terms.dictionary.to_pylist()) & np.uint64(bits - 1)).astype(np.int64)
    which, table = terms.indices.to_numpy(), np.zeros((bits, len(counts)), bool)
    for level, least in enumerate(LEVELS):
        some = often >= least
        table[marks[which[some], level], doc[some, None]] = True
    return np.packbits(table, axis=1)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The search index of ``docs``: one row per block of documents of similar size.

    It holds the documents' keys, texts and numbers of terms, the slices, and in how many of them each term
    occurs. Documents without a term, null texts among them, are left out. Write it to a table to search it often.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            keys, texts, counts = zip(*waiting.pop(size))
            bits = ROOM << size
            holders = Counter(term for doc in counts for term in doc)
            row = [pa.concat_arrays(keys), [doc.total() for doc in counts], bits, signature_slices(counts, bits).tobytes(), list(texts),
                   list(holders), list(holders.values())]
            kinds = [pa.list_(keys[0].type), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([x.to_pylist() if isinstance(x, pa.Array) else x], t) for x, t in zip(row, kinds)],
                                              ["keys", "sizes", "bits", "slices", "texts", "terms", "holders"])

        held: dict[int, int] = {}
        for batch in slices(batches, text):
            for i, body in enumerate(utf8(batch.column(text))):
                counts = Counter(terms_of(body))
                if not counts:
                    continue
                size = len(counts).bit_length()
                if size in waiting and (held[size] + len(body) > BLOCK_BYTES or len(waiting[size]) == BLOCK_DOCS):
                    yield block(size)
                held[size] = len(body) + (held[size] if size in waiting else 0)
                waiting.setdefault(size, []).append((batch.column(key).slice(i, 1), body, counts))
        for size in list(waiting):
            yield block(size)

    return docs.select(key, text).mapInArrow(
        run, f"keys array<{kind}>, sizes array<long>, bits long, slices binary, texts array<string>, terms array<string>, holders array<long>")


def part_of_weight(occurrences: np.ndarray | int, length: np.ndarray | int) -> np.ndarray | int:
    """How much of a term's weight counts, in millionths, for its occurrences and the document's relative length."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * length)


class BlockSearch:
    """Keeps the ``k`` best documents of each query over the blocks it is given."""

    def __init__(self, queries: list[dict[bytes, int]], k: int, documents: int, terms: int):
        self.queries, self.k, self.documents, self.terms = queries, k, documents, terms
        self.marks = [marks_of(list(query)) for query in queries]
        self.weights = [np.array(list(query.values()), float) for query in queries]
        self.best: list[list] = [[] for _ in queries]
        self.parsed = 0

    def __call__(self, keys: list, sizes: np.ndarray, bits: int, body: bytes, texts: pa.Array) -> None:
        table = np.frombuffer(body, np.uint8).reshape(bits, -1)
        length = 25 + 75 * sizes * self.documents // self.terms
        # What a document gains with each level that a term reaches: at most the share of one occurrence less than the next level.
        most = [part_of_weight(nxt - 1, length) for nxt in LEVELS[1:]] + [np.full(len(keys), 1_000_000)]
        gains = np.diff(np.array([np.zeros(len(keys), np.int64), *most]), axis=0)
        counts: dict[int, Counter] = {}
        for query, marks, weights, best in zip(self.queries, self.marks, self.weights, self.best):
            if not query:
                continue
            present = np.bitwise_and.reduce(table[(marks & np.uint64(bits - 1)).astype(np.int64)], axis=2)
            present = np.unpackbits(np.bitwise_and.accumulate(present, axis=1), axis=2, count=len(keys))
            sums = (weights @ present.reshape(len(weights), -1)).reshape(len(LEVELS), -1)
            bounds = (sums.astype(np.int64) * gains).sum(0)
            bar = -best[-1][0] if len(best) == self.k else 1
            who = np.flatnonzero(bounds >= bar)
            for i in who[np.argsort(-bounds[who], kind="stable")].tolist():
                if len(best) == self.k and bounds[i] < -best[-1][0]:
                    break
                if i not in counts:
                    counts[i] = Counter(terms_of(texts[i].as_buffer().to_pybytes()))
                    self.parsed += 1
                found, relative = counts[i], int(length[i])
                score = sum(weight * part_of_weight(found[term], relative) for term, weight in query.items() if term in found)
                if score > 0:
                    best.append((-score, keys[i] is not None, keys[i]))
                    best.sort()
                    del best[self.k:]


def search(index: DataFrame, queries: DataFrame, k: int = 10, key: str = "item_id", text: str = "text", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents of ``index`` with the highest scores for each row of ``queries``.

    Returns the query's key column, ``rank`` (from 1), ``doc_id`` and ``score``; only scores above 0 count, and
    equal scores go to the smaller key. Queries that share a key are one query with the terms of all; null and empty
    ones find nothing, nor does any query in an empty index. Repeated documents are ranked each. Other columns are
    not read.

    Queries are taken in parts of bounded size, each in one pass over the index.
    """
    spark = index.sparkSession
    document = index.schema["keys"].dataType.elementType.simpleString()
    query_kind = queries.schema[key].dataType.simpleString()
    shape = f"`{key}` {query_kind}, doc_id {document}, score long"
    documents, terms = index.agg(F.sum(F.size("sizes")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    name_type = queries.select(key).limit(0).toArrow().schema.field(0).type
    parts = -(-(queries.agg(F.sum(F.octet_length(text))).first()[0] or 0) // query_bytes) if documents else 0
    target = fresh_dir(spark, "search")
    spark.createDataFrame([], shape).write.parquet(target)
    for part in range(parts):
        asked: dict[object, Counter] = {}
        for name, body in queries.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).select(key, text).collect():
            asked.setdefault(name, Counter()).update(terms_of((body or "").encode()))
        wanted = spark.createDataFrame([(term.decode(),) for term in set().union(*asked.values())], "term string")
        holders = dict(index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), "t.holders")
                       .join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("holders")).collect())
        weight = {term.encode(): math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for term, n in holders.items()}
        weighted = [{term: n * weight[term] for term, n in query.items() if term in weight} for query in asked.values()]

        def run(batches: Iterator[pa.RecordBatch], names=list(asked), weighted=weighted) -> Iterator[pa.RecordBatch]:
            found = BlockSearch(weighted, k, documents, terms)
            for batch in batches:
                for i in range(batch.num_rows):
                    found(batch["keys"][i].as_py(), batch["sizes"][i].values.to_numpy(), batch["bits"][i].as_py(), batch["slices"][i].as_buffer(),
                          batch["texts"][i].values)
            rows = [(name, place[2], -place[0]) for name, best in zip(names, found.best) for place in best]
            if rows:
                kinds = [name_type, batch["keys"].type.value_type, pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], [key, "doc_id", "score"])

        index.select("keys", "sizes", "bits", "slices", "texts").mapInArrow(run, shape).write.mode("append").parquet(target)
    best = Window.partitionBy(key).orderBy(F.desc("score"), "doc_id")
    return (spark.read.schema(shape).parquet(target).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(key, "rank", "doc_id", "score"))
