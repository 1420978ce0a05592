"""Languages of a text, as a mixture.

Every word of a text is taken to come from one language, or from none that was learned: for the latter, all
letter triples have the same chance, set well below that of documents left out of their language's counts.
Expectation-maximisation estimates the shares from the likelihoods of the words' triples; the set of the
largest languages grows for as long as the likelihood, less a penalty per language, rises.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.batches import raw, slices
from plateflow.llm.samples import hash_bound

UNKNOWN = "und"
# Triples of bytes are counted in this many cells.
CELLS = 1 << 16
# At most about this many documents of each language are used to fit, chosen by a hash of their key.
SAMPLE = 3000
ROUNDS, PENALTY = 8, 4.0
# What a cell counts that was not seen in a language.
UNSEEN = 0.05

# Bytes that separate words: everything in ASCII but letters.
LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
LOWER = np.array([0 if not LETTER[b] else b + 32 if b < 91 else b for b in range(256)], np.uint32)


def triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of the letter triples of all words, where each word's triples begin, and each word's text.

    A word's first and last triples include the border of the word. Capitals count as small letters."""
    import pyarrow.compute as pc

    body, at = raw(pc.utf8_lower(texts.cast(pa.large_string())))
    text_of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    padded = np.concatenate([[0], LOWER[body], [0]]).astype(np.uint32)
    here = padded[1:-1] > 0
    edge = np.concatenate([[True], text_of[1:] != text_of[:-1]]) if len(body) else here
    before = np.where(edge, 0, padded[:-2])
    after = np.where(np.append(edge[1:], True), 0, padded[2:]) if len(body) else padded[2:]
    cells = ((before * 0x9E3779B1 + padded[1:-1] * 0x85EBCA77 + after * 0xC2B2AE3D) & 0xFFFFFFFF) >> 16
    opens = here & (before == 0)
    kept = np.cumsum(here) - 1
    return cells[here].astype(np.int64), kept[opens], text_of[opens]


def has_letter(texts: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LanguageModel:
    """Logarithms of the chance of each cell, a row per language, and of any cell in words of no learned language."""

    languages: list[str]
    chances: np.ndarray
    unknown: float = -np.inf

    def mixtures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The share of each language among the words of known languages (a row of zeros without a word), whether it is in
        the chosen set, and the share of all words that are of known languages."""
        cells, words, text_of = triples(texts)
        n, size = len(texts), len(self.languages)
        if not len(words) or not size:
            return np.zeros((n, size)), np.zeros((n, size), bool), np.zeros(n)
        # The last column is for words of no learned language; it belongs to every set.
        fit = np.column_stack([*(np.add.reduceat(row[cells], words) for row in self.chances),
                               self.unknown * np.diff(np.append(words, len(cells)))])
        top = fit.max(1, keepdims=True)
        fit = np.exp(np.maximum(fit - top, -12))
        firsts = np.flatnonzero(np.append(True, text_of[1:] != text_of[:-1]))
        lengths = np.diff(np.append(firsts, len(text_of)))
        full = text_of[firsts]

        def settle(allowed: np.ndarray, rounds: int) -> np.ndarray:
            shares = allowed / allowed.sum(1, keepdims=True)
            for _ in range(rounds):
                part = fit * np.repeat(shares, lengths, axis=0)
                part /= part.sum(1, keepdims=True)
                shares = np.add.reduceat(part, firsts) / lengths[:, None]
            return shares

        shares = settle(np.ones((len(full), size + 1)), ROUNDS)
        rank = np.argsort(np.argsort(-shares[:, :-1], axis=1, kind="stable"), axis=1)
        best, chosen = np.full(len(full), -np.inf), np.zeros(rank.shape, bool)
        rising = np.ones(len(full), bool)
        for k in range(1, size + 1):
            some = np.where(np.column_stack([rank < k, np.ones(len(full), bool)]), shares + 1e-9, 0)
            some /= some.sum(1, keepdims=True)
            likely = np.add.reduceat(np.log((fit * np.repeat(some, lengths, axis=0)).sum(1)), firsts)
            likely -= PENALTY * k * np.log1p(lengths)
            rising &= likely > best
            if not rising.any():
                break
            chosen[rising], best[rising] = (rank < k)[rising], likely[rising]
        result, sets, known = np.zeros((n, size)), np.zeros((n, size), bool), np.zeros(n)
        kept = np.where(chosen, shares[:, :-1] + 1e-9, 0)
        result[full], sets[full], known[full] = kept / kept.sum(1, keepdims=True), chosen, 1 - shares[:, -1]
        return result, sets, known


def left_out_fit(texts: pa.Array, named: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Mean logarithm of the chance of each text's triples, with the text left out of the counts of its own language.

    ``named`` has the row of ``total`` that each text was counted in. Texts without a word are left out."""
    cells, words, text_of = triples(texts)
    if not len(words):
        return np.zeros(0)
    of = np.repeat(text_of, np.diff(np.append(words, len(cells))))
    sizes = np.bincount(of, minlength=len(texts))
    _, back, own = np.unique(of * CELLS + cells, return_inverse=True, return_counts=True)
    sums = total.sum(1)
    fits = []
    for i, row in enumerate(total):
        mine = named[of] == i
        count = np.maximum(row[cells] - np.where(mine, own[back], 0), UNSEEN)
        fits.append(np.add.reduceat(np.log(count / (sums[i] - np.where(mine, sizes[of], 0))), words))
    return (np.bincount(text_of, np.max(fits, axis=0), len(texts)) / np.maximum(sizes, 1))[sizes > 0]


def fit_languages(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", language: str = "lang",
                  sample: int = SAMPLE) -> LanguageModel:
    """Count letter triples by language in the documents for which ``learn`` (an expression on the key) holds.

    Rows with a null key, text or language are left out. Of a language with more than ``sample`` such rows,
    about that many are used.
    """
    known = docs.select(key, text, language).where(learn & F.col(language).isNotNull() & F.col(text).isNotNull() & F.col(key).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, CELLS)))
    languages = sorted(sizes)
    bounds = F.create_map(*(F.lit(x) for name in languages for x in (name, hash_bound(sizes[name], sample))))
    known = known.where(F.xxhash64(key) <= bounds[F.col(language)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), CELLS), np.int64)
        for batch in slices(batches, text):
            named = np.array([languages.index(x) for x in batch.column(language).to_pylist()])
            for i in np.unique(named):
                cells, _, _ = triples(batch.column(text).filter(pa.array(named == i)))
                total[i] += np.bincount(cells, minlength=CELLS)
        which, cell = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(cell), pa.array(total[which, cell])], ["which", "cell", "n"])

    found = (known.mapInArrow(count, "which long, cell long, n long").groupBy("which", "cell").agg(F.sum("n").alias("n")).toPandas())
    total = np.full((len(languages), CELLS), UNSEEN)
    total[found["which"], found["cell"]] += found["n"]

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            named = np.array([languages.index(x) for x in batch.column(language).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(left_out_fit(batch.column(text), named, total))], ["fit"])

    # Three times as far below the middle as the poorest of a hundred documents, and not so near that single words fall below it.
    poor, middle = known.mapInArrow(left_out, "fit double").agg(F.percentile("fit", F.lit(0.01)), F.percentile("fit", F.lit(0.5))).first()
    unknown = -np.inf if poor is None else middle - max(3 * (middle - poor), 1.0)
    return LanguageModel(languages, np.log(total / total.sum(1, keepdims=True)).astype(np.float32), unknown)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The languages of every whole text.

    Returns per row: the key column, ``lang_pred`` (the main language; ``und`` for a null text or one without a
    letter), ``score`` (its share of the words in known languages, 0 to 1), ``languages`` (array of language and
    share, largest first) and ``known`` (the share of the words that are in known languages at all).
    Repeated rows and null keys are kept; an empty table gives no rows. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("language", pa.string()), ("share", pa.float64())]))
        for batch in slices(batches, text):
            shares, sets, covered = model.mixtures(batch.column(text))
            known = has_letter(batch.column(text)) & sets.any(1)
            main = [model.languages[i] if ok else UNKNOWN for i, ok in zip(shares.argmax(1) if sets.size else known, known)]
            mixed = [[{"language": model.languages[i], "share": float(row[i])} for i in np.argsort(-row, kind="stable") if some[i]] if ok else []
                     for row, some, ok in zip(shares, sets, known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(main, pa.string()), pa.array(np.where(known, shares.max(1, initial=0), 0.0)), pa.array(mixed, shape),
                 pa.array(np.where(known, covered, 0.0))],
                [key, "lang_pred", "score", "languages", "known"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, lang_pred string, score double, languages array<struct<language:string,share:double>>, known double")


def keep_known(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have letters and at least ``least`` of the words in known languages.

    Null and empty texts go. Repeated rows stay or go together; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            _, _, covered = model.mixtures(batch.column(text))
            yield batch.filter(pa.array(has_letter(batch.column(text)) & (covered >= least)))

    return docs.mapInArrow(run, docs.schema)
