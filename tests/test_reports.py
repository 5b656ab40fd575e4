"""Every report against its DuckDB query over the shipped tables."""

from __future__ import annotations

import pytest

from ballpark.plans import game_log_reports, schedule_reports, season_reports
from tests.conftest import assert_same_bag

REPORTS = [
    (module, name)
    for module in (game_log_reports, schedule_reports, season_reports)
    for name in dir(module)
    if name.endswith("_SQL") and callable(getattr(module, name[: -len("_SQL")].lower(), None))
]


def test_every_report_has_sql():
    names = {name for _, name in REPORTS}
    assert len(names) >= 40


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(("module", "sql_name"), REPORTS, ids=[n for _, n in REPORTS])
def test_report_matches_sql(spark, data_root, module, sql_name, scale):
    data_dir = data_root / scale
    if not data_dir.exists():
        pytest.skip(f"no {scale} tables")
    report = getattr(module, sql_name[: -len("_SQL")].lower())
    assert_same_bag(report(spark, str(data_dir)), getattr(module, sql_name), str(data_dir))
