"""Jobs over tracks bring the fixes together once, however many steps follow."""

from __future__ import annotations

import pytest
from conftest import data_dir

from wakeline.plans import landings, tracks

#: How often each job shuffles rows: the fixes once for each time it reads them, the rest are sums and links.
SHUFFLES = [
    (tracks.trip_summaries, 1),
    (tracks.harbour_routes, 2),
    (landings.catch_grid, 6),
    (landings.landing_trips, 3),
    (tracks.harbour_visits, 1),
    (tracks.vessel_harbour_visits, 1),
    (tracks.flag_speed_outliers_sequential, 1),
]


@pytest.mark.parametrize("job, shuffles", SHUFFLES)
def test_fixes_are_shuffled_once(spark, job, shuffles):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == shuffles, plan
