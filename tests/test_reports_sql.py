"""Every report that has a SQL statement of its result matches it exactly."""

from __future__ import annotations

import pytest

from solarlake.plans import ingest_jobs, nowcast, projections, settled_reports, vintage_reports, weather_reports
from tests.compare import same_rows

MODULES = (settled_reports, vintage_reports, weather_reports, ingest_jobs, projections, nowcast)


def _cases():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                yield pytest.param(module, query, id=query)


@pytest.mark.parametrize("module,query", list(_cases()))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, folder, module, query):
    data_dir = request.getfixturevalue(folder)
    df = getattr(module, f"run_{query}")(spark, data_dir)
    ok, detail = same_rows(df, data_dir, getattr(module, f"{query.upper()}_SQL"))
    assert ok, detail
