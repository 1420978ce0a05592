"""Packing of tokenised documents into training windows with hardly any padding.

Each document is cut into full windows and a rest. For the rests, all combinations of up to three
lengths that fill a window are listed, non-negative least squares finds how often to use each so that
the histogram of lengths is met, and the counts are rounded down. What is left over, and full windows
after that, is cut to fill the remaining gaps.

A task packs its documents in portions of bounded size, so no token leaves its task: there is no
shuffle, memory does not depend on the input, and each portion leaves at most one window partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plateflow.llm.batches import slices
from plateflow.llm.chunk_ids import byte_level_encoder

# Lengths are planned in this many steps of a window, in combinations of at most DEPTH documents.
STEPS = 64
DEPTH = 3
# Tokens that a task packs at once.
PORTION = 1_000_000


def fillings(steps: int = STEPS, depth: int = DEPTH) -> np.ndarray:
    """One row per combination of up to ``depth`` lengths that add up to ``steps``: how often each length occurs."""
    found = [c for k in range(1, depth + 1) for c in combinations_with_replacement(range(1, steps + 1), k) if sum(c) == steps]
    return np.array([np.bincount(c, minlength=steps + 1)[1:] for c in found], float)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 300) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method: columns enter while they lower the error."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            goal = np.zeros_like(x)
            goal[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (goal <= 1e-12)
            if not low.any():
                x = goal
                break
            step = np.min(x[low] / np.maximum(x[low] - goal[low], 1e-300))
            x = np.maximum(x + step * (goal - x), 0)
            used &= x > 1e-12
    return x


def plan_windows(lengths: np.ndarray, window: int, plans: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of the given token counts."""
    steps = plans.shape[1]
    rest = lengths % window
    whole = [(d, k * window) for d in np.flatnonzero(lengths >= window).tolist() for k in range(lengths[d] // window)]
    order = np.flatnonzero(rest)
    size = -(-rest[order] * steps // window)
    waiting = [order[size == k + 1].tolist() for k in range(steps)]
    times = np.floor(non_negative_least_squares(plans.T, np.array([len(w) for w in waiting], float)) + 1e-6)
    pieces, gaps, sequence = [], [], 0
    for plan, n in zip(plans[times > 0], times[times > 0].astype(int)):
        kinds = np.repeat(np.arange(steps), plan.astype(int)).tolist()
        for _ in range(min(n, *(len(waiting[k]) // kinds.count(k) for k in kinds))):
            offset = 0
            for kind in kinds:
                d = waiting[kind].pop()
                pieces.append((d, int(lengths[d] - rest[d]), int(rest[d]), sequence, offset))
                offset += int(rest[d])
            gaps += [(sequence, offset)] * (offset < window)
            sequence += 1
    # Long leftovers first; a full window is cut up only while the gaps could hold all of it.
    left = [(d, int(lengths[d] - rest[d]), int(rest[d])) for k in reversed(range(steps)) for d in waiting[k]]
    space = sum(window - used for _, used in gaps) - sum(n for _, _, n in left)
    for _ in range(min(len(whole), max(0, space) // window)):
        left.append((*whole.pop(), window))
    gaps.reverse()
    for d, start, n in left:
        while n:
            if not gaps:
                gaps.append((sequence, 0))
                sequence += 1
            at, used = gaps.pop()
            take = min(n, window - used)
            pieces.append((d, start, take, at, used))
            start, n = start + take, n - take
            if used + take < window:
                gaps.append((at, used + take))
    for d, start in whole:
        pieces.append((d, start, window, sequence, 0))
        sequence += 1
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE vocabulary (JSON). Returns one row per piece: the key
    column, ``start`` (tokens of its document before it), ``length``, ``ids`` (binary: little-endian
    32-bit token ids), ``doc_tokens`` (the document's tokens, with the end id), ``sequence_id`` and
    ``offset`` within the sequence, gapless from 0. Sequence ids are unique but have gaps.

    A null or empty text is the end id alone. Repeated rows are packed as often as they occur, a null
    key stays null, and an empty table gives no rows. Other columns are not read.
    """
    vocabulary = Path(tokenizer).read_bytes()
    kind = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, plans = byte_level_encoder(vocabulary), fillings()
        first = TaskContext.get().partitionId() << 33
        keys, parts, sizes, held = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first, keys, parts, sizes, held
            lengths, ids = np.concatenate(sizes), np.concatenate(parts)
            begins = np.cumsum(lengths) - lengths
            rows = np.array(plan_windows(lengths, window, plans), np.int64)
            names, body = pa.chunked_array(keys).combine_chunks(), ids.astype("<u4").tobytes()
            for some in np.array_split(rows, len(rows) // 1024 + 1):
                d, start, n, sequence, offset = some.T
                at = (begins[d] + start) * 4
                cut = pa.array([body[a:b] for a, b in zip(at.tolist(), (at + 4 * n).tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(d)), pa.array(start), pa.array(n), cut, pa.array(lengths[d]),
                     pa.array(first + sequence), pa.array(offset)],
                    [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += int(rows[:, 3].max()) + 1
            keys, parts, sizes, held = [], [], [], 0

        for batch in slices(batches, text):
            ids, at = encode(batch.column(text))
            parts.append(np.insert(ids, at[1:], end_id))
            sizes.append(np.diff(at) + 1)
            keys.append(batch.column(key))
            held += len(parts[-1])
            if held >= PORTION:
                yield from flush()
        if held:
            yield from flush()

    return docs.select(key, text).mapInArrow(
        pack, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
