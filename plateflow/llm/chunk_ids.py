"""Token ids of many texts.

SentencePiece merges never cross certain spaces, so a text may be cut there and its chunks encoded alone
without changing an id. Most chunks are words that return again and again, and each is encoded only once.
A byte-level vocabulary is encoded faster text by text.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plateflow.llm.batches import ragged, raw

# The split pattern of the byte-level vocabulary: contractions, words, numbers, signs, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

SPACE = 0x20


class ChunkEncoder:
    """Encodes Arrow texts; ``encode`` maps a list of chunks to their id lists and ``cuts`` marks the
    spaces at which a chunk starts. Keeps at most ``keep`` chunks between calls."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]],
                 cuts: Callable[[np.ndarray], np.ndarray], keep: int = 150_000):
        self.encode, self.cuts, self.keep, self.known = encode, cuts, keep, {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and the offsets of each text among them."""
        body, at = raw(texts)
        if not len(body):
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        starts_here, full = self.cuts(body), np.diff(at) > 0
        starts_here[at[1:][full] - 1] = False  # what follows there is another text
        starts_here[at[:-1][full]] = True
        starts = np.flatnonzero(starts_here)
        edges = np.append(starts, len(body)).astype(np.int64)
        chunks = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(body))
        coded = chunks.dictionary_encode()
        words, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if len(self.known) > self.keep:
            self.known = {}
        new = [w for w in words if w not in self.known]
        lists = self.encode(new)
        coded_ids, stops = array("i", chain.from_iterable(lists)).tobytes(), [0, *accumulate(4 * len(x) for x in lists)]
        fresh = {w: coded_ids[a:b] for w, a, b in zip(new, stops, stops[1:])}
        found = [self.known.get(w) if w in self.known else fresh[w] for w in words]
        self.known.update((w, ids) for w, ids in fresh.items() if len(w) <= 64)
        table = np.frombuffer(b"".join(found), np.int32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(sizes) - sizes
        ids = table[ragged(sizes[which], begins[which])]
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        return ids, ends[np.searchsorted(starts, at)]


@lru_cache(maxsize=1)
def byte_level_encoder(tokenizer_json: bytes) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """An encoder for a byte-level BPE vocabulary whose ids follow the order of its merges.

    It gives all ids, one text after the other, and the offsets of each text among them. Added tokens that
    are written out in a text become their own ids. A worker process keeps it from one task to the next.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(tokenizer_json)
    added = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in added}
    coder = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    slow = lru_cache(maxsize=1)(lambda: Tokenizer.from_buffer(tokenizer_json))

    def encode(text: str) -> np.ndarray:
        try:
            return coder.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for the split pattern's stack
            return np.array(slow().encode(text, add_special_tokens=False).ids, np.uint32)

    def run(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [encode(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        return np.concatenate([np.zeros(0, np.uint32), *found]), ends

    return run


def piece_cuts(body: np.ndarray) -> np.ndarray:
    """A single space between two visible characters; a written-out ``▁`` (last byte 0x81) is no border."""
    marks = np.zeros(len(body), bool)
    before, after = body[:-2], body[2:]
    marks[1:-1] = (body[1:-1] == SPACE) & (before != SPACE) & (before != 0x81) & (after != SPACE)
    return marks


def piece_encoder(processor) -> ChunkEncoder:
    """An encoder for a SentencePiece model that changes nothing but spaces.

    Texts are given with one space in front: it stands for the space that the model itself puts
    before a text, so that every chunk opens with one.
    """
    coder = ChunkEncoder(lambda words: processor.encode([w[1:] for w in words], num_threads=1) if words else [],
                         piece_cuts)
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = lambda texts: pc.binary_join_element_wise(none, pc.fill_null(texts.cast(pa.large_string()), ""), space)
    return lambda texts: coder(spaced(texts))
