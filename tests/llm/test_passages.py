"""Repeated passages of small made-up texts."""

from __future__ import annotations

import random

import pytest

from panelmart.llm.passages import remove_passages, repeated_passages, text_units
from tests.llm.odd_rows import ODD, documents


def prose(rng, n, longest):
    """Words in sentences of up to ``longest`` words."""
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    at = 0
    while (at := at + rng.randint(4, longest)) < n:
        words[at] += "."
    return words


@pytest.mark.parametrize("longest", [12, 40, 500], ids=["short sentences", "long sentences", "no sentences"])
def test_every_run_of_50_shared_words_is_found(spark, longest):
    rng = random.Random(longest)
    texts = [prose(rng, 300, longest) for _ in range(20)]
    planted = {}
    for i in range(20, 100):
        own, source, at = prose(rng, 120, longest), rng.choice(texts[:20]), rng.randrange(240)
        planted[i] = source[at : at + rng.randint(50, 60)]
        cut = rng.randrange(120)
        texts.append(own[:cut] + planted[i] + own[cut:])
    docs = documents(spark, [(i, " ".join(words), None) for i, words in enumerate(texts)])
    found = repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} == set(planted)
    for r in found:
        assert " ".join(texts[r["doc_id"]])[r["start"] : r["end"]].rstrip(".") in " ".join(planted[r["doc_id"]])


def test_short_lines_and_texts_without_spaces(spark):
    rng = random.Random(1)
    line = " ".join(prose(rng, 12, 5))
    chinese = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(80))
    rows = [(1, f"one\n{line}\n{chinese}", None), (2, f"Two\n{line.upper()}\nother", None), (3, f"三{chinese}終", None), (4, "one", None)]
    docs = documents(spark, rows)
    found = repeated_passages(docs)
    places = {r["doc_id"]: r for r in found.collect()}
    assert set(places) == {2, 3} and places[2]["n_words"] == 12 and places[3]["n_words"] > 50
    left = {r["doc_id"]: r["text"] for r in remove_passages(docs, found).collect()}
    assert left[1] == rows[0][1] and left[2].split() in (["Two", "other"], ["Two", ".", "other"]) and len(left[3]) < 30
    assert text_units("ab 中文c")["n_words"].sum() == 4


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd rows", "no rows"])
def test_odd_rows_stay_whole(spark, rows):
    docs = documents(spark, rows)
    found = repeated_passages(docs)
    assert found.count() == 0
    left = remove_passages(docs, found)
    assert left.columns == docs.columns and sorted(map(str, left.collect())) == sorted(map(str, docs.collect()))
