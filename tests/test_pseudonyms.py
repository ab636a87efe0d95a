"""The export for outside readers: the right rows, no ids, and no rare combination of traits."""

from __future__ import annotations

import hashlib

import pytest

from cartwheel.operators.pseudonyms import TRACEABLE_EXPORT_SQL, pseudonymised_events
from cartwheel.plans import jobs
from tests.helpers import duck_rows, multiset


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_equals_the_traceable_one(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = jobs.pseudonymised_event_export(spark, data_dir, secret="made up for the test")
    columns, rows = duck_rows(data_dir, TRACEABLE_EXPORT_SQL)
    assert found.columns == ["user_ref", *columns[1:]]
    expected = [(hashlib.sha256(f"made up for the test:{user}".encode()).hexdigest(), *rest) for user, *rest in rows]
    rows = [tuple(r) for r in found.collect()]
    assert multiset(rows) == multiset(expected)
    sharing = {}
    for r in rows:
        sharing.setdefault(r[-3:], set()).add(r[0])
    assert all(len(users) >= 10 for traits, users in sharing.items() if any(traits))
    assert None in {r[-1] for r in rows} and len(sharing) > 3


def test_no_secret_no_export(spark):
    with pytest.raises(ValueError):
        pseudonymised_events(spark.range(1), "")
