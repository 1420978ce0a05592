"""Fill-in-the-middle examples: a text cut into three parts, with the middle moved to the end.

A text is a run of units, each the white space before a word and the word, or white space at the end. One
match of the repeated unit keeps where each repetition ended, which gives the number of units and both cuts.
Whether a text is cut, where, and in which order its parts are written follows from a hash of its key, so a
rerun gives the same examples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.batches import slices

SPACE = r"\x20\x09-\x0D"
# The quantifiers give nothing back, so the match keeps no state but the ends of the units.
UNITS = regex.compile(rf"([{SPACE}]*+[^{SPACE}]++|[{SPACE}]++)*+")

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def unit_ends(text: str) -> list[int]:
    """Where each unit of ``text`` ends, in characters."""
    return UNITS.fullmatch(text).ends(1)


def rearranged(text: str, key: object, seed: int, share: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of prefix and of middle (null for a plain text), and the written text."""
    ends = unit_ends(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    start, stop = ((0, *ends)[units] for units in sorted((first % (len(ends) + 1), second % (len(ends) + 1))))
    before, middle, after = text[:start], text[start:stop], text[stop:]
    if order % 100 < suffix_first:
        return len(ends), "spm", start, stop - start, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return len(ends), "psm", start, stop - start, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, share: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """A training example of every whole text: ``share`` percent of them cut, ``suffix_first`` percent of those with the suffix in front.

    Returns per row: the key column, ``n`` (units), ``form`` (``plain``, ``psm``: prefix, suffix, middle, or ``spm``:
    suffix, prefix, middle), ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.

    A null text counts as empty; empty texts and those that contain a marker stay plain. Rows equal in key and text
    get equal results, a null key counts as empty text in the hash, and an empty table gives no rows. Other columns are
    not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows = [rearranged(t or "", k, seed, share, suffix_first) for k, t in zip(batch.column(key).to_pylist(), batch.column(text).to_pylist())]
            n, form, before, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, batch.column(text).type)], [key, "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an example was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = lambda i: F.get(F.split(output, "<[PSM]>"), F.lit(i))
    return F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2))).otherwise(F.concat(part(2), part(3), part(1)))
