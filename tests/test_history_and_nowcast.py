"""Plans for missing history and training rows per capture."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from solarlake.plans import forecasts, history, nowcast
from solarlake.sources.tables import outturn_lake, vintage_table
from tests.test_lake_and_streams import GenerationTransport, no_wait

FIELDS = "entity_type string, region_id int, start_date date, end_date date"


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def chunks(missing: set[int]) -> list[tuple[dt.date, dt.date]]:
    """Each longest run of missing days, cut into years from its first day."""
    out: list[list[int]] = []
    for n in sorted(missing):
        if out and out[-1][1] == n - 1 and n - out[-1][0] < 365:
            out[-1][1] = n
        else:
            out.append([n, n])
    return [(day(a), day(b)) for a, b in out]


def test_plan_fills_exactly_the_missing_days(spark):
    draw, stored, want = random.Random(1), [], Counter()
    for region in range(12):
        missing = set(range(1200))
        for _ in range(draw.choice([0, 1, 3, 12])):
            first = draw.randint(-50, 1250)
            last = first + draw.choice([-1, 0, 3, 100, 500])
            stored += [("gsp", region, day(first), day(last))] * draw.choice([1, 2])
            missing -= set(range(first, last + 1))
        want += Counter(("gsp", region, *c) for c in chunks(missing))
    regions = [("gsp", r) for r in [*range(12), 3, None]] + [("pes", 3)]
    stored += [("pes", 3, day(0), day(1199)), ("pes", 99, day(5), day(6))]
    plan = history.history_gap_plan(
        spark.createDataFrame(regions, "entity_type string, region_id int"),
        spark.createDataFrame(stored, FIELDS), day(0).isoformat(), day(1199).isoformat())
    assert Counter(map(tuple, plan.collect())) == want


class ListingTransport(GenerationTransport):
    """Also serves region lists; one supply point is listed twice. All content is invented for the test."""

    def get(self, request):
        if not request["url"].endswith("_list"):
            return super().get(request)
        return 200, {"pes": '{"meta": ["pes_id", "pes_name"], "data": [[10, "A"]]}',
                     "gsp": '{"meta": ["gsp_id", "gsp_name", "pes_id"], "data": [[7, "B", 10], [7, "B", 10]]}'}[request["url"][-8:-5]]


def test_history_is_fetched_once_and_then_complete(spark, scratch):
    args = (spark, f"{scratch}/store", f"{scratch}/lake", ListingTransport)
    first = history.backfill_history(*args, first_day="2024-02-28", last_day="2024-03-01", sleep=no_wait)
    assert first.fetched.count() == 2 and first.rows.count() == 2 * 3 * 48
    later = history.backfill_history(*args, first_day="2024-02-27", last_day="2024-03-01", sleep=no_wait)
    assert sorted(r.start_date.day for r in later.fetched.collect()) == [27, 27]
    store = spark.read.parquet(args[1])
    plan = history.history_gap_plan(history.listed_regions(store), history.stored_days(store), "2024-02-27", "2024-03-01")
    assert plan.isEmpty() and spark.read.parquet(args[2]).count() == 2 * 4 * 48


@pytest.mark.parametrize("kept", [0.3, 0.7])
def test_later_captures_change_no_training_row(spark, sf01, kept):
    vintage, outturn, weather = vintage_table(spark, sf01), outturn_lake(spark, sf01), forecasts.all_weather(spark, sf01)
    times = sorted(r[0] for r in vintage.select("captured_at_utc").distinct().collect())
    cut = times[int(kept * len(times))]
    early = nowcast.nowcast_training_set(vintage.filter(vintage.captured_at_utc <= cut), outturn, weather).collect()
    every = nowcast.nowcast_training_set(vintage, outturn, weather).collect()
    assert early and {tuple(r) for r in early} == {tuple(r) for r in every if r.captured_at_utc <= cut}


def test_a_capture_appended_twice_counts_once(spark, sf001):
    vintage, outturn, weather = vintage_table(spark, sf001), outturn_lake(spark, sf001), forecasts.all_weather(spark, sf001)
    once, twice = (nowcast.nowcast_training_set(v, outturn, weather, 3).collect() for v in (vintage, vintage.unionAll(vintage)))
    assert Counter(once) == Counter(twice) and {r.steps_ahead for r in once} <= {1, 2, 3}
