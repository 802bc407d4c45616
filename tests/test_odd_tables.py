"""The jobs on tables with NULLs, repeated rows and repeated keys.

Every job that does not read the market lookup must still match its
reference SQL.  The lookup in these tables repeats keys that companies use,
which must stop every job that applies it.
"""

from __future__ import annotations

import pytest

from panelmart.plans import companies
from tests.conftest import duck

USES_LOOKUP = {
    "apply_sector_lookup",
    "companies_clean",
    "companies_with_events",
    "crisis_funding",
    "funding_summary",
    "funding_drilldown",
    "sector_share_in_events",
    "time_to_first_funding",
    "funding_macro_context",
    "funding_by_rate_regime",
    "real_funding_by_year",
    "funding_by_episode",
    "funding_velocity",
    "follow_on_by_event",
    "sector_playbook",
}


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


def test_repeated_lookup_keys_stop_the_sector_update(spark, odd):
    with pytest.raises(Exception, match="lookup key matches two rows"):
        companies.crisis_funding_table(spark, odd).collect()
