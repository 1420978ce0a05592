"""Credentials in text, with false positives removed by a random forest.

Candidates are long runs of mixed characters, and values assigned to a name such as ``password``. The forest
judges each by its length and kinds of characters, by how usual its character transitions are in ordinary
words, by how much of it dictionary words cover, and by the words and the path around it. Dictionary and transitions
are learned from the documents themselves. The forest is trained on labelled findings drawn by fixed rules, so that
the same documents always give the same one.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.batches import slices
from plateflow.llm.trees import grow_forest, tree_scores

# Assigned values in double, single or no quotes, then plain runs. An unquoted value goes on over a sign that could also
# end it, unless white space, a quote, a tag or another name follows. Last, passwords in addresses.
CANDIDATE = re.compile(
    r"(?<=[:=])(?!(?<=:)//)[ \t]*+(?![A-Za-z][\w+.-]*+://|[\[({]++[\"']?[A-Za-z_][\w.-]*+[\"']?[:=])"
    r"(?:\"([^\s\"]{6,}+)|'([^\s']{6,}+)"
    r"|(?![\"'])([^\s\"',;&<]*+(?:(?:[,;&<]|[\"'](?=\w))(?![\s\"']|\Z|/?[A-Za-z_][\w.-]*+[=:>])[^\s\"',;&<]*+)*+))"
    r"|(?<![A-Za-z0-9_+/-])[A-Za-z_+/-]*+[0-9][A-Za-z0-9_+/-]*+={0,2}"
    r"|://[^\s:/@]*+:([^\s/@]{6,}+)(?=@)")
BRACKETS = ("()", "[]", "{}", "<>")
REDACTED = "<secret>"

SECRET_NAMES = "password passwd pwd secret token apikey api_key api-key access_key accesskey private_key auth authorization bearer credential credentials passphrase client_secret key".split()
HARMLESS_NAMES = "commit sha sha1 sha256 md5 checksum hash digest revision rev build version uuid guid id isbn phone tel order invoice card account etag blob tree example sample dummy placeholder file image url path".split()
# Words that the labelled findings are made of. They belong to every dictionary, however few documents there are.
WORDS = """the and for that with this from have not are was you your will can all one about which when there their time
    would other into more some could them than then only also after first new any work user name test data file path home page
    image index main config default value type list item code text time date year public static string change example sample
    dummy placeholder insert here enter your password secret token admin server client local host service system model
    report table column number order food city street house water light north south east west summer winter release version
    build master branch feature update install package module python java script style""".split()
NEARBY = re.compile(r"[a-z_-]+[0-9]*")
WORD = re.compile(r"\b[a-z]{3,20}\b")

# The dictionary holds the words that most documents have, so its size does not grow with the corpus. Shorter words
# than SHORTEST are left out of it, as they turn up in random letters.
DICTIONARY, SHORTEST = 10_000, 4
# Words found in no more than one document in RARE stay out of it. That bounds what reaches the driver: if documents have
# 200 different words on average, 200 * RARE words are left at most, whatever the size of the corpus.
RARE = 10_000
# Distinct words that a task counts before it passes them on.
COUNTED = 200_000


class SecretModel(NamedTuple):
    words: frozenset[str]
    steps: np.ndarray
    forest: tuple[np.ndarray, ...]


def common_words(docs: DataFrame, text: str = "text", most: int = DICTIONARY) -> dict[str, int]:
    """The ``most`` words that most documents hold, with the number of those documents; ties by the word.

    All whole texts are counted. Words are counted in each task before they are shuffled. Words that no more than one
    document in ``RARE`` holds are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        passed_on = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in slices(batches, text):
            for value in batch.column(text).to_pylist():
                counts.update(set(map(itemgetter(0), WORD.finditer(value.lower()))) if value else ())
            if len(counts) > COUNTED:
                yield passed_on()
                counts.clear()
        yield passed_on()

    counted = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = counted.filter(F.col("n") > docs.count() // RARE)
    return {row.word: row.n for row in counted.orderBy(F.desc("n"), "word").limit(most).collect()}


def usual_steps(words: Mapping[str, int]) -> np.ndarray:
    """Log chances of one letter following another in the words; anything else is rare."""
    counts = np.zeros((128, 128))
    for word, n in words.items():
        for a, b in zip(word, word[1:]):
            counts[ord(a), ord(b)] += n
    return np.log(counts / np.maximum(counts.sum(1, keepdims=True), 1) + 0.001)


def covered(value: str, words: frozenset[str]) -> int:
    """Characters of ``value`` that words cover, taking the longest word at each place from the left."""
    at = total = 0
    while at <= len(value) - SHORTEST:
        n = next((n for n in range(min(20, len(value) - at), SHORTEST - 1, -1) if value[at:at + n] in words), 0)
        at, total = at + (n or 1), total + n
    return total


def describe(value: str, before: str, path: str, words: frozenset[str], steps: np.ndarray) -> list[float]:
    """The features of one candidate, given the text just before it and the path of its document."""
    n, low = len(value), value.lower()
    codes = np.frombuffer(low.encode("ascii", "replace"), np.uint8)
    digits, upper = sum(map(str.isdigit, value)), sum(map(str.isupper, value))
    names = NEARBY.findall(before.lower())[-3:]
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    joined = " ".join(names)
    return [min(n, 200), digits / n, upper / n, switches / n, len(set(value)) / min(n, 40),
            float(steps[codes[:-1], codes[1:]].mean()) if n > 1 else 0.0,
            covered(low, words) / n,
            float(any(w in joined for w in SECRET_NAMES)), float(any(w in HARMLESS_NAMES for w in names)),
            float(before.rstrip(" \t\"'").endswith(("=", ":"))), sum(c in "-_/+." for c in value) / n,
            float(bool(re.match(r"AKIA|ASIA|gh[pousr]_|xox[abp]-|sk_|sk-|AIza|eyJ|glpat-", value))),
            float(bool(re.search(r"test|example|docs?/|mock|fixture|sample", path.lower())))]


def labelled_findings(each: int = 60, seed: int = 3) -> tuple[list[tuple[str, str, str]], list[int]]:
    """Findings ``(value, text before, path)`` and their labels. All values are invented here; none is a real credential."""
    draw = random.Random(seed)
    hexa, upper = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    run = lambda letters, n: "".join(draw.choices(letters, k=n))
    words = lambda n, sep: sep.join(draw.choices(WORDS, k=n))
    plain = lambda: words(3, " ") + " "
    assigned = lambda names: plain() + draw.choice(names) + draw.choice(["=", ": ", ' = "', '="', ": '"])
    path = lambda: draw.choice(["", "src/app.py", "config/settings.yml", "web", "src3", "notes.txt"])
    rows = []
    for _ in range(each):
        for n in (16, 18, 24, 32, 40, 64):
            rows += [((run(hexa, n), assigned(SECRET_NAMES), path()), 1), ((run(mixed, n), assigned(SECRET_NAMES), path()), 1),
                     ((run(hexa, n), assigned(HARMLESS_NAMES), path()), 0), ((run(hexa, n), draw.choice(HARMLESS_NAMES) + " ", path()), 0)]
        rows += [(("AKIA" + run(upper, 16), draw.choice([plain(), assigned(SECRET_NAMES), ""]), path()), 1) for _ in range(4)]
        rows += [((draw.choice(["ghp_", "xoxb-", "sk_live_", "glpat-", "AIza"]) + run(mixed, 36), draw.choice([plain(), assigned(SECRET_NAMES)]), path()), 1) for _ in range(2)]
        rows += [((run("0123456789" * 3 + "abcdef", n), assigned(SECRET_NAMES), path()), 1) for n in (12, 18, 24, 40)]
        rows += [((run(mixed + "!$%&*", draw.randint(8, 14)), assigned(SECRET_NAMES[:5]), path()), 1) for _ in range(2)]
        rows += [((words(1, "").capitalize() + run("0123456789", draw.randint(2, 4)) + run("!$%&*#", 1) + run(mixed, draw.randint(0, 2)), assigned(SECRET_NAMES[:5]), path()), 1) for _ in range(2)]
        for value in (run("0123456789", 16), run("0123456789", 10), f"{run('123456789', 1)}.{run('0123456789', 3)}", words(2, "_") + run("0123456789", 2),
                      words(1, "") + run("0123456789", 4), "-".join(run(hexa, n) for n in (8, 4, 4, 4, 12)), words(3, "/") + "2024/" + words(1, ""),
                      "2024-0" + run("123456789", 1) + "-1" + run("0123456789", 1), "v" + run("0123456789", 2) + "-" + words(2, "-")):
            rows += [((value, draw.choice([plain(), plain(), assigned(HARMLESS_NAMES)]), path()), 0)]
        rows += [((value, assigned(SECRET_NAMES), draw.choice(["docs/setup.md", "tests/test_login.py", "README", ""])), 0)
                 for value in (words(3, "_"), "your_" + words(2, "_") + "_here", "x" * draw.randint(8, 30), "EXAMPLE" + words(2, "").upper(), words(1, "") + "123", "None,", "string")]
        rows += [((words(2, ""), assigned(HARMLESS_NAMES + WORDS), path()), 0) for _ in range(4)]
        # Prose after a colon, in words that no list has, and passwords in addresses.
        rows += [(("".join(run("bcdfghlmnprstvw", 1) + run("aeiou", 1) + run("lmnrstw", draw.randint(0, 1)) for _ in range(draw.randint(2, 4))), plain() + draw.choice(SECRET_NAMES) + ": ", path()), 0)
                 for _ in range(6)]
        rows += [((run(letters, draw.randint(8, 20)), f"{plain()}{draw.choice(['postgres', 'https', 'redis', 'mysql'])}://{words(1, '')}:", path()), 1) for letters in (mixed, mixed + "!$%&*_")]
        rows += [((words(1, "").capitalize() + run("0123456789", 3) + run(mixed, 4), f"postgres://{words(1, '')}:", path()), 1)]
    return [r[0] for r in rows], [r[1] for r in rows]


def fit_secrets(docs: DataFrame, text: str = "text") -> SecretModel:
    """Learn the dictionary and the usual transitions from all documents, and the forest from labelled findings."""
    found = Counter(common_words(docs, text)) + Counter(WORDS)
    words, steps = frozenset(w for w in found if len(w) >= SHORTEST), usual_steps(found)
    findings, labels = labelled_findings()
    return SecretModel(words, steps, tuple(grow_forest(np.array([describe(*f, words, steps) for f in findings]), np.array(labels, float), trees=25, depth=9)))


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Where candidates start and end: assigned values from 6 characters on, other runs from 12.

    A full stop or a bracket opened before an unquoted value does not belong to it."""
    for m in CANDIDATE.finditer(text):
        start, end = m.span(m.lastindex or 0)
        if m.lastindex == 3:
            value = m[3]
            end = start + len(value.rstrip("." + "".join(closing for opening, closing in BRACKETS if opening not in value)))
        if end - start >= (6 if m.lastindex else 12):
            yield start, end


def judge(texts: list[str | None], paths: list[str | None], model: SecretModel) -> list[list[tuple[int, int, float]]]:
    """Start, end and score of all candidates of each text."""
    spans = [list(candidates(t)) if t else [] for t in texts]
    rows = [describe(t[a:b], t[max(0, a - 60):a], p or "", model.words, model.steps) for t, p, some in zip(texts, paths, spans) for a, b in some]
    scores = iter(tree_scores(list(model.forest), np.array(rows)).tolist() if rows else ())
    return [[(a, b, next(scores)) for a, b in some] for some in spans]


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = "source", least: float = 0.5) -> DataFrame:
    """Find credentials in every whole text.

    Returns per row: the key column, ``candidates`` (how many were judged) and ``secrets``, an array of start
    (in characters, from 0), end, value and score for those that score at least ``least``. ``path`` names a
    column with the document's path or origin, if there is one.

    A null or empty text has no candidates. Repeated rows and null keys are kept; an empty table gives no rows.
    Other columns are not read.
    """
    model = fit_secrets(docs, text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("score", pa.float64())]))
        for batch in slices(batches, text):
            texts = batch.column(text).to_pylist()
            found = judge(texts, batch.column(path).to_pylist() if path else [None] * len(texts), model)
            kept = [[{"start": a, "end": b, "value": t[a:b], "score": s} for a, b, s in some if s >= least] for t, some in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(map(len, found), pa.int32()), pa.array(kept, shape)], [key, "candidates", "secrets"])

    columns = dict.fromkeys([key, text, *([path] if path else [])])
    return docs.select(*columns).mapInArrow(
        scan, f"`{key}` {docs.schema[key].dataType.simpleString()}, candidates int, secrets array<struct<start:bigint,end:bigint,value:string,score:double>>")


def redact_secrets(docs: DataFrame, text: str = "text", length: str | None = None, path: str | None = None, least: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs``, with every secret in ``text`` replaced by ``<secret>``.

    ``length`` names a column that holds the number of characters of the text, which is set anew where the
    text changes. Null texts stay null and empty ones empty. Repeated rows are kept; an empty table gives no rows.
    """
    model = fit_secrets(docs, text)

    def clean(text_value: str, spans: list[tuple[int, int, float]]) -> str:
        parts, at = [], 0
        for a, b, score in spans:
            if score >= least:
                parts += [text_value[at:a], REDACTED]
                at = b
        return "".join([*parts, text_value[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = batch.column(text).to_pylist()
            found = judge(texts, batch.column(path).to_pylist() if path else [None] * len(texts), model)
            new = [clean(t, some) if some else t for t, some in zip(texts, found)]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns[text] = pa.array(new, batch.schema.field(text).type)
            if length:
                old = columns[length].to_pylist()
                columns[length] = pa.array([n if a == b else len(b) for n, a, b in zip(old, texts, new)], batch.schema.field(length).type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)
