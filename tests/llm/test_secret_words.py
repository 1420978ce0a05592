"""The dictionary that the secret scan learns. All texts and credentials are made up for the tests."""

from __future__ import annotations

import numpy as np

from plateflow.llm import secrets
from plateflow.llm.trees import grow_tree, tree_scores

DOCS = "doc_id long, text string, source string"


def test_words_are_counted_once_per_document(spark, monkeypatch):
    monkeypatch.setattr(secrets, "COUNTED", 1)  # so that counts are passed on in parts
    rows = [(1, "Zebra zebra zebra, apple", None), (2, "apple x9apple apple_pie", None), (3, None, None), (4, "", None), (5, "pears " * 9, None)]
    table = spark.createDataFrame(rows, DOCS)
    assert secrets.common_words(table) == {"apple": 2, "pears": 1, "zebra": 1}
    assert list(secrets.common_words(table, most=2)) == ["apple", "pears"]
    assert secrets.common_words(table.limit(0)) == {}


def test_words_cover_a_value_from_the_left():
    words = frozenset(["port", "portal", "alarm"])
    assert [secrets.covered(v, words) for v in ("portalarm", "xxportxx", "por", "")] == [6, 4, 0, 0]


def test_words_of_the_corpus_are_no_secrets(spark):
    """Joined words that only these documents use are told from random letters of the same length."""
    usual = [(i, f"the zwiebelkuchen and {word} were kept near the krautfeld in hrubeschow", None)
             for i, word in enumerate(["zwiebel", "kuchen", "kraut", "feld", "hrube"] * 8)]
    asked = [(100, "password: zwiebelkuchenkrautfeld", None), (101, "password=q7Zt0vKp2LxW9bRj4NsY", None)]  # invented for this test
    found = {r.doc_id: [s.value for s in r.secrets] for r in secrets.scan_secrets(spark.createDataFrame(usual + asked, DOCS)).collect()}
    assert found.pop(101) == ["q7Zt0vKp2LxW9bRj4NsY"] and not any(found.values())


def test_a_tree_splits_between_neighbouring_numbers():
    x = np.array([[0.3], [np.nextafter(0.3, 1)]])
    assert tree_scores([grow_tree(x, np.array([0.0, 1.0]), depth=3)], x).tolist() == [0.0, 1.0]
