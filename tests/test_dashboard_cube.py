"""The dashboard cube spreads its groupings over more tasks as the table grows."""

from __future__ import annotations

import re

from cartwheel.operators import breakdowns
from tests.helpers import made_up_events


def test_cube_uses_more_tasks_for_more_rows(spark, monkeypatch):
    events = made_up_events(spark)
    expected = breakdowns.dashboard_cube(events).collect()
    monkeypatch.setattr(breakdowns, "CUBE_ROWS_PER_TASK", 500, raising=False)
    cube = breakdowns.dashboard_cube(events)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    tasks = {int(n) for n in re.findall(r"RepartitionByExpression \[\w+#\d+L?\], (\d+)", plan)}
    assert len(tasks) == 1 and tasks.pop() > 1
    assert sorted(cube.collect(), key=repr) == sorted(expected, key=repr)
