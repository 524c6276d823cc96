"""Order versions whose changes lie in different stretches of the log."""

import pytest

from daypulse.operators import versions
from daypulse.sources import tables

from .helpers import ts
from .test_mirror import image


@pytest.mark.parametrize("stretch", [1, 2, 100])
def test_versions_end_with_the_next_change(spark, scratch, monkeypatch, stretch):
    monkeypatch.setattr(versions, "STRETCH", stretch)
    steps = [("INSERT", None, "1"), ("UPDATE", "1", "1"), ("UPDATE", "1", "2"), ("INSERT", None, "1"), ("DELETE", "2", None), ("INSERT", None, "2"), ("INSERT", None, "2")]
    rows = [
        (n, "log", n, ts(f"2024-01-01 0{n}:00"), "shop", "order_info", kind, [(before and image(id=before), after and image(id=after, order_status=str(n)))])
        for n, (kind, before, after) in enumerate(steps)
    ]
    for _ in range(2):
        versions.write_versions(spark.createDataFrame([*rows, rows[1]], tables.CHANGE_ENTRIES), scratch + "/v")
    got = sorted((r.id, r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.order_status) for r in versions.read_versions(spark, scratch + "/v").collect())
    assert got == [("1", 1, 0, 1, "0"), ("1", 2, 1, 2, "1"), ("1", 3, 3, None, "3"), ("2", 1, 2, 4, "2"), ("2", 2, 5, 6, "5"), ("2", 3, 6, None, "6")]
