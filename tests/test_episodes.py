"""Event episodes: runs of consecutive years under one exact name."""

from __future__ import annotations

from panelmart.operators.episodes import event_episodes
from tests import rows as R


def test_one_name_with_a_gap_forms_two_episodes(spark):
    ev = R.events(
        spark,
        [
            (2004, "Housing boom", "a"),
            (2005, "Housing boom", "b"),
            (2006, "Housing boom", None),
            (2006, "Housing boom", "c"),
            (2015, "Housing boom", "d"),
            (2015, "housing boom", "e"),
            (None, "Orphan", "f"),
            (2001, None, "g"),
        ],
    )
    got = sorted((r["event"], r["start_year"], r["end_year"], r["years"]) for r in event_episodes(ev).collect())
    assert got == [("Housing boom", 2004, 2006, 3), ("Housing boom", 2015, 2015, 1), ("housing boom", 2015, 2015, 1)]
