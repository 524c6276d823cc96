"""Groups of devices and users, and items with similar devices, on small rows."""

import json
import os
import random

import pytest

from daypulse.operators.components import connected_components
from daypulse.operators.overlaps import most_alike
from daypulse.plans import relations

from .helpers import log_messages, startup


def plain_components(links):
    root = {v: v for link in links for v in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_match_a_plain_search(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    loose = [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    for links in (chain + star + loose, star, [(5, 5)], []):
        got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        want = plain_components([link for link in links if link[0] != link[1]])
        assert {r.id: r.component for r in got} == want and len(got) == len(want)


def test_people_are_linked_by_repeated_use(spark, scratch):
    used = [
        ("b", "ann", "01"), ("b", "ann", "02"), ("c", "ann", "01"), ("c", "ann", "05"), ("c", "bob", "01"), ("c", "bob", "03"), ("a", "bob", "01"), ("a", "bob", "02"),
        ("d", "ann", "01"), ("d", "ann", "01"),  # borrowed for a day
        ("ann", "cid", "01"), ("ann", "cid", "02"),  # a device named like a user
        ("é", "eve", "01"), ("é", "eve", "02"), ("z", "eve", "01"), ("z", "eve", "02"),
        ("f", "", "01"), ("f", "", "02"), ("g", None, "01"), ("g", None, "02"),
    ]
    rows = [("app_startup", 0, i, "2024-02-01 00:00", startup(m, f"2024-01-{d} 10:00", uid=u)) for i, (m, u, d) in enumerate(used)]
    log_messages(spark, [*rows, rows[0], ("app_startup", 0, 99, "2024-02-01 00:00", None)]).write.parquet(os.path.join(scratch, "log_messages.parquet"))
    got = {r.mid: (r.group_mid, r.devices, r.users) for r in relations.device_user_groups(spark, scratch).collect()}
    assert got == {
        "a": ("a", 3, 2), "b": ("a", 3, 2), "c": ("a", 3, 2), "d": ("d", 1, 0), "ann": ("ann", 1, 1),
        "é": ("z", 2, 1), "z": ("z", 2, 1), "f": ("f", 1, 0), "g": ("g", 1, 0),
    }


def plain_most_alike(rows, n):
    members = {}
    for item, member in rows:
        if item is not None and member is not None:
            members.setdefault(item, set()).add(member)
    result = set()
    for a, of_a in members.items():
        found = sorted((-len(of_a & of_b) / len(of_a | of_b), b, len(of_a & of_b)) for b, of_b in members.items() if a != b and of_a & of_b)
        result |= {(a, rank, b, shared, -similarity) for rank, (similarity, b, shared) in enumerate(found[:n], 1)}
    return result


@pytest.mark.parametrize("broad", [0, 4, 12, 1000])
def test_broad_members_change_the_work_only(spark, broad):
    rng = random.Random(broad)
    rows = [(item, "robot") for item in range(60)] + [(item, "crawler") for item in range(30, 75)] + [(item, "tester") for item in range(0, 60, 4)]
    rows += [(rng.randrange(80), f"m{rng.randrange(40)}") for _ in range(150)]
    rows += [(90, "alone"), (None, "robot"), (3, None), (3, "robot")]
    got = most_alike(spark.createDataFrame(rows, "i int, m string"), "i", "m", n=5, broad=broad).collect()
    assert {tuple(r) for r in got} == plain_most_alike(rows, 5) and len(got) == len(set(got))


def test_no_items(spark):
    assert most_alike(spark.createDataFrame([], "i int, m string"), "i", "m").isEmpty()


def test_only_clicks_make_items_similar(spark, scratch):
    def event(mid, item, action="clickItem"):
        return json.dumps({"type": "event", "mid": mid, "ts": 1, "itemid": item, "evid": action})

    values = [event("a", 1), event("a", "2"), event("b", 2), event("b", 2), event("b", 3, "addCart"), event("", 3), event("a", "x")]
    rows = [("app_event", 0, i, "2024-02-01 00:00", v) for i, v in enumerate(values)]
    log_messages(spark, rows).write.parquet(os.path.join(scratch, "log_messages.parquet"))
    assert {tuple(r) for r in relations.similar_items(spark, scratch).collect()} == {(1, 1, 2, 1, 0.5), (2, 1, 1, 1, 0.5)}
