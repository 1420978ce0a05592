"""SentencePiece encoding that knows which bytes of the original text each piece came from.

A model first rewrites a text: the longest entry of its compiled character map that matches at a place
is replaced, spaces are adjusted and marked. ``Normalizer`` does the same and records, for each byte it
writes, the byte of the source it stands for; the lengths of the pieces then give their source spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plateflow.llm.batches import raw, slices
from plateflow.llm.chunk_ids import piece_encoder

MARK = "▁".encode()


@dataclass
class Normalizer:
    """The rewriting rules of a model. ``charmap`` is its compiled map: the size of a double-array trie,
    the trie, then the replacements, each closed by a zero byte."""

    charmap: bytes = b""
    dummy_prefix: bool = True
    trim: bool = False

    def __post_init__(self) -> None:
        size = int.from_bytes(self.charmap[:4], "little")
        self.trie = np.frombuffer(self.charmap, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = self.charmap[4 + size:]

    @classmethod
    def of_model(cls, model: bytes) -> Normalizer:
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        return cls(spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces)

    @property
    def only_spaces(self) -> bool:
        return not self.trie and not self.trim

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest map entry that ``source`` holds at ``at``."""
        jump = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node, best = jump(self.trie[0]), None
        for n, byte in enumerate(source[at:at + 64], 1):
            node ^= byte
            unit = self.trie[node]
            if unit & 0x800000FF != byte:
                break
            node ^= jump(unit)
            if unit >> 8 & 1:
                best = n, self.trie[node] & 0x7FFFFFFF
        if best is None:
            return None
        return best[0], self.replacements[best[1]:self.replacements.index(b"\0", best[1])]

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten text, and for each of its bytes (and its end) the place in ``source``."""
        parts, places, at = [], [], 0
        while at < len(source):
            lead = source[at]
            width = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            found = self.longest(source, at) if self.trie else None
            n, new = found or (width, source[at:at + width])
            parts += new
            places += [at] * len(new) if found else range(at, at + len(new))
            at += n
        places.append(at)
        if self.trim:
            kept = [i for i, b in enumerate(parts) if b != 0x20 or (i and parts[i - 1] != 0x20)]
            if kept and parts[kept[-1]] == 0x20:
                places[-1] = places[kept.pop()]
            parts, places = [parts[i] for i in kept], [*(places[i] for i in kept), places[-1]]
        if self.dummy_prefix and parts:
            parts, places = [0x20, *parts], [places[0], *places]
        widths = np.where(np.array([*parts, 0]) == 0x20, len(MARK), 1)
        return bytes(parts).replace(b" ", MARK), np.repeat(places, widths)

    def many(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``places`` of all texts, one after the other, and where each text's places begin."""
        if not self.only_spaces:
            each = [self(x or b"")[1] for x in texts.cast(pa.binary()).to_pylist()]
            return np.concatenate(each), np.cumsum([0, *map(len, each)])
        body, at = raw(texts)
        sizes = np.diff(at)
        # One more place for a text's end, and one for the space put before it.
        extra = int(self.dummy_prefix) * (sizes > 0)
        row = np.repeat(np.arange(len(sizes)), sizes)
        widths = np.ones(len(body) + len(sizes), np.int64)
        source = np.zeros(len(widths), np.int64)
        slot = np.arange(len(body)) + row
        widths[slot], source[slot] = np.where(body == 0x20, len(MARK), 1), np.arange(len(body)) - at[row]
        source[at[1:] + np.arange(len(sizes))] = sizes
        widths[at[:-1] + np.arange(len(sizes))] += len(MARK) * extra
        ends = np.cumsum(widths)
        return np.repeat(source, widths), np.concatenate([[0], ends[at[1:] + np.arange(len(sizes))]])


@lru_cache(maxsize=1)
def load_model(blob: bytes) -> tuple:
    """The model, the bytes that each of its pieces stands for, and an encoder by chunks where it allows one.

    A worker process keeps them from one task to the next."""
    import sentencepiece

    processor, normalizer = sentencepiece.SentencePieceProcessor(model_proto=blob), Normalizer.of_model(blob)
    widths = np.array([1 if processor.is_byte(i) else 0 if processor.is_control(i) else len(processor.id_to_piece(i).encode())
                       for i in range(processor.get_piece_size())])
    return processor, normalizer, widths, piece_encoder(processor) if normalizer.only_spaces and normalizer.dummy_prefix else None


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text with the SentencePiece model at path ``model``, and decode it again.

    Returns per row: the key column, ``ids`` (array<int>, closed by the model's end id), ``ends``
    (array<int>: the byte of the source text at which each piece ends; a piece begins where the one
    before it ends) and ``decoded``. Ids and decoded text are those of the sentencepiece library without
    sampling.

    A null or empty text has the end id alone. Repeated rows and null keys are kept; an empty table
    gives no rows. Other columns are not read.
    """
    blob = Path(model).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, normalizer, widths, chunked = load_model(blob)
        end = processor.eos_id()
        for batch in slices(batches, text):
            texts = batch.column(text)
            if chunked:
                ids, at = chunked(texts)
            else:
                each = processor.encode([x or "" for x in texts.to_pylist()], num_threads=1)
                ids, at = np.array([i for x in each for i in x], np.int32), np.cumsum([0, *map(len, each)])
            ids, at = np.insert(ids, at[1:], end), at + np.arange(len(at))
            decoded = [processor.decode(ids[a:b].tolist()) for a, b in zip(at, at[1:])]
            places, begins = normalizer.many(texts)
            reached = np.concatenate([[0], np.cumsum(widths[ids])])
            row = np.repeat(np.arange(len(at) - 1), np.diff(at))
            place = reached[1:] - reached[at[row]] + begins[row]
            ends = places[np.minimum(place, begins[row + 1] - 1)]
            lists = lambda values: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(key), lists(ids), lists(ends), pa.array(decoded, pa.string())],
                                             [key, "ids", "ends", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>, ends array<int>, decoded string")
