"""Runs of words against brute force, and the defined results for odd texts."""

from __future__ import annotations

import hashlib
import random

from panelmart.llm.runs import find_runs, run_digests, runs_of, text_runs
from tests.llm.odd_rows import ODD, documents


def brute_force(symbols, shortest):
    """Every maximal stretch per period, kept where no smaller period holds for it."""
    found = []
    for period in range(1, len(symbols) // 2 + 1):
        start = 0
        while start + period < len(symbols):
            end = start
            while end + period < len(symbols) and symbols[end] == symbols[end + period]:
                end += 1
            length = end - start + period
            own = symbols[start : start + length]
            smaller = any(own[q:] == own[:-q] for q in range(1, period))
            if length >= max(shortest, 2 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(600):
        symbols = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(50))]
        if symbols and rng.random() < 0.5:
            symbols += symbols[: rng.randrange(1, 9)] * rng.randrange(6)
        for shortest in (2, 12):
            got = runs_of(symbols, shortest).tolist() if symbols else []
            assert [tuple(r) for r in got] == brute_force(symbols, shortest)
        runs, _ = text_runs(" ".join(map(str, symbols)))
        assert [(r["start"], r["length"], r["period"]) for r in runs] == brute_force(symbols, 12)


def test_a_repeated_passage_collapses_to_its_first_copy(spark):
    text = "start here\n" + "one two\tthree " * 5 + "one end"
    row = find_runs(documents(spark, [(1, text, None)])).first()
    assert [tuple(r) for r in row["runs"]] == [(2, 16, 3)]
    assert row["collapsed"] == "start here one two three end"


def test_upper_case_and_other_spaces_make_other_words(spark):
    rows = [(1, "Go go " * 6, None), (2, "go " * 11, None), (3, "a b " * 12, None)]
    got = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in find_runs(documents(spark, rows)).collect()}
    assert got == {1: [(0, 12, 2)], 2: [], 3: [(0, 12, 1)]}


def test_digests_of_odd_rows(spark):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = run_digests(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    got = {r["doc_id"]: tuple(r)[1:] for r in rows if r["doc_id"] is not None}
    assert got[5] == (1, 0, 20_000, 1, 20_000_000, sha("0,20000,1\n"), sha("word"))
    for empty in (2, 3, 4):
        assert got[empty] == (0, None, None, None, None, sha(""), sha(""))
    assert run_digests(documents(spark, [])).collect() == []


def test_the_longest_run_is_the_first_of_equals(spark):
    row = run_digests(documents(spark, [(1, "a b " * 6 + "x " + "c " * 12, None)])).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 0, 12, 2, 6000)
