"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

KINDS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, shard string, key string, word string"


def documents(spark, rows):
    """rows: (doc_id, text, source); further columns bear names that the operators use themselves."""
    return spark.createDataFrame([(i, t, None, s, None, 7, "x", "y", "z") for i, t, s in rows], KINDS)


ODD = [
    (1, "One two three four five six seven.", "b"),
    (1, "One two three four five six seven.", "b"),
    (2, None, None),
    (None, "one two", "a"),
    (None, None, None),
    (3, "", "a"),
    (4, " \n\t ", "a"),
    (5, "word " * 20_000, "b"),
    (6, "Ünïcode 𝄞 text, mail me: a.b@c.example.com", None),
]
