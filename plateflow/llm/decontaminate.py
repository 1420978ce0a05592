"""Passages of test sets in training text: found by shared runs of words, and removed.

A test text is cut into windows of consecutive words. The set of all windows is broadcast, and every window
of every document is looked up in it. Most are ruled out by their first and last word, which a small bitmap
checks inside the row; only what is left becomes rows and is compared word for word in the join. All work is
built-in Spark functions.

Capitals A-Z count as small letters. Words consist of ASCII letters, digits and all characters beyond ASCII.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTERS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Cells of the bitmap of first and last words. A fuller one lets more windows through to the join.
CELLS = 1 << 18
# Windows are broadcast up to this many bytes of text; a larger set is joined by a shuffle instead.
BROADCAST_BYTES = 64 << 20


def words_of(text: Column) -> Column:
    """The normalised words of a text; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, f"{SEPARATORS}+"), "")


def cell(words: Column, at: Column, width: int | Column) -> Column:
    """The bitmap's cell for the window of ``width`` words at ``at``."""
    ends = F.xxhash64(F.get(words, at), F.get(words, at + width - 1))
    return ends.bitwiseAND(F.lit(CELLS - 1)).cast("int")


def window_text(words: Column, at: Column, width: int | Column) -> Column:
    return F.array_join(F.slice(words, at + 1, width), " ")


def windows_of(tests: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """One row per distinct window: its text ``window``, ``width``, ``cell`` and the tests it is from, ``tests``."""
    words = tests.select(F.col(key).cast("string").alias("test"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    size = F.least(F.lit(width), F.size("words"))
    return (words.select("test", "words", size.alias("width"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
            .select("test", "width", window_text(F.col("words"), F.col("at"), F.col("width")).alias("window"), cell(F.col("words"), F.col("at"), F.col("width")).alias("cell"))
            .groupBy("window", "width", "cell").agg(F.collect_set("test").alias("tests")))


def find_passages(docs: DataFrame, tests: DataFrame, width: int = 10, key: str = "doc_id", text: str = "text",
                  test_key: str = "item_id", test_text: str = "text", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Where texts of ``tests`` occur in ``docs``, by windows of ``width`` words; a shorter test is one window.

    Returns per row of ``docs``: the key column, ``digest`` (a hash of its text), ``n_words``, ``n_hit`` (words
    inside any window), ``spans`` (array of ``start`` and ``stop`` in words, one per occurring window, ordered)
    and ``tests`` (keys of the tests with occurring windows, as ordered text; null keys are left out).

    Null and empty texts have no words. Rows equal in key and text get equal results, as often as they occur,
    null keys included. Without documents there are no rows, and without tests no hits. Other columns are not read.
    """
    windows = windows_of(tests, test_key, test_text, width)
    known = windows.agg(F.collect_set("width"), F.collect_set("cell"), F.sum(F.octet_length("window") + 16 * F.size("tests"))).first()
    marks = bytearray(CELLS)
    for i in known[1]:
        marks[i] = 1
    bitmap, words = F.lit(bytes(marks)), F.col("_words")

    def candidates(size: int) -> Column:
        places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
        likely = F.filter(places, lambda at: F.substring(bitmap, cell(words, at, size) + 1, 1) == F.lit(b"\x01"))
        return F.transform(likely, lambda at: F.struct(at.alias("start"), window_text(words, at, size).alias("window")))

    places = F.concat(*[candidates(size) for size in sorted(known[0])]) if known[0] else F.array().cast("array<struct<start:int,window:string>>")
    looked_up = (docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_digest"), words_of(F.col(text)).alias("_words"))
                 .select("_key", "_digest", F.size("_words").cast("long").alias("_n"), F.posexplode_outer(places).alias("_row", "_place"))
                 .select("_key", "_digest", "_n", "_row", F.col("_place.start").alias("_start"), F.col("_place.window").alias("window")))
    if (known[2] or 0) <= broadcast_bytes:
        windows = F.broadcast(windows)
    found = looked_up.join(windows.drop("cell"), "window", "left")
    span = F.when(F.col("width").isNotNull(), F.struct(F.col("_start").alias("start"), (F.col("_start") + F.col("width")).alias("stop")))
    per_text = found.groupBy("_key", "_digest").agg(
        F.count_if(F.coalesce("_row", F.lit(0)) == 0).alias("_copies"), F.max("_n").alias("n_words"),
        F.sort_array(F.collect_set(span)).alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("tests")))).alias("tests"))
    # Spans come in order of their starts, so each adds the words after the last stop.
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n")), lambda so_far, span: F.struct(
        F.greatest(so_far.stop, span.stop).alias("stop"),
        (so_far.n + F.greatest(F.lit(0), span.stop - F.greatest(so_far.stop, span.start))).alias("n")), lambda so_far: so_far.n)
    return (per_text.select("*", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))))
            .select(F.col("_key").alias(key), F.col("_digest").alias("digest"), "n_words", covered.alias("n_hit"), "spans", "tests"))


def remove_passages(docs: DataFrame, tests: DataFrame, worst: float = 0.5, width: int = 10, key: str = "doc_id", text: str = "text",
                    test_key: str = "item_id", test_text: str = "text") -> DataFrame:
    """``docs`` without the passages they share with ``tests``, and without documents that are mostly such passages.

    A document with more than the share ``worst`` of its words in such passages goes; from others the words go,
    each with the separators before it. Documents without a hit stay as they are. All columns are kept; repeated
    rows, null keys and null texts stay.
    """
    found = (find_passages(docs, tests, width, key, text, test_key, test_text).where("n_hit > 0")
             .select(F.col(key).alias("_key"), F.col("digest").alias("_digest"), F.col("spans").alias("_spans"),
                     (F.col("n_hit") / F.col("n_words")).alias("_share")).dropDuplicates(["_key", "_digest"]))
    parts = F.regexp_extract_all(F.col(text), F.lit(f"({SEPARATORS}*{LETTERS}+(?:{SEPARATORS}+$)?)"))
    kept = F.filter(parts, lambda part, at: ~F.exists("_spans", lambda span: (span.start <= at) & (at < span.stop)))
    joined = docs.join(found, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_digest")), "left")
    cut = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(F.array_join(kept, ""))
    return joined.where(F.coalesce("_share", F.lit(0.0)) <= worst).select(*[cut.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
