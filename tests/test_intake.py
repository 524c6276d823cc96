"""Collector intake: decoding, stamping and routing."""

import json
import os
import re
import urllib.parse

from pyspark.sql import functions as F

from daypulse.operators import intake
from daypulse.plans.intake import write_intake
from daypulse.sources import tables


def requests(spark, bodies, received_ms=9000):
    data = [(i, b, received_ms) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, tables.LOG_REQUESTS)


def form(log_text):
    return "log=" + urllib.parse.quote_plus(log_text)


ROUTING = [
    ('{"type":"startup","mid":"a"}', "startup"),
    ('{"type":"startup","mid":"a","ts":1}', "startup"),
    ('{"type":"event","pgid":7,"extra":{"x":[1]}}', "event"),
    ('{"type":"Startup"}', "event"),
    ('{"mid":"a"}', "event"),
    ('{"type":" startup"}', "event"),
    ('{"type":1}', "event"),
    ("{bad", "quarantine"),
    ("[1]", "quarantine"),
]


def test_routing_and_stamp(spark):
    out = {r.seq: r for r in intake.intake(requests(spark, [form(t) for t, _ in ROUTING])).collect()}
    for i, (_, want) in enumerate(ROUTING):
        assert out[i].route == want, ROUTING[i]
    assert json.loads(out[0].stamped) == {"type": "startup", "mid": "a", "ts": 9000}
    assert json.loads(out[1].stamped)["ts"] == 9000
    assert json.loads(out[2].stamped) == {"type": "event", "pgid": 7, "extra": {"x": [1]}, "ts": 9000}
    assert out[7].reason == "not_json_object" and out[7].ts is None and out[7].stamped is None
    assert out[0].log_type == "startup" and out[0].mid == "a" and out[0].ts == 9000


def test_decode_reasons_in_order(spark):
    bodies = [
        None, "", "sv=1.2", "log=%7Bbad%", "log=" + urllib.parse.quote('{"a":1,"a":2}'),
        "sv=1&log=" + urllib.parse.quote('{"a":1}'), "log=" + urllib.parse.quote('{"a":1}') + "&sv=2",
        "logx=1&log=" + urllib.parse.quote_plus('{"a":"b c"}'), "log", "log=%7B%7D&log=bad",
    ]
    got = {r.seq: (r.reason, r.log) for r in intake.decode_bodies(requests(spark, bodies)).collect()}
    assert got[0][0] == "no_body" and got[1][0] == "no_body"
    assert got[2][0] == "no_log_field"
    assert got[3][0] == "bad_encoding"
    assert got[4][0] == "not_json_object"
    assert got[5] == (None, '{"a":1}') and got[6] == (None, '{"a":1}')
    assert got[7] == (None, '{"a":"b c"}')
    assert got[8][0] == "not_json_object"
    assert got[9] == (None, "{}")


def _python_decode(body):
    """Brute-force version of the decoding rules, one body at a time."""
    if body is None or body == "":
        return "no_body", None
    fields = [f for f in body.split("&") if f.split("=", 1)[0] == "log"]
    if not fields:
        return "no_log_field", None
    raw = fields[0].split("=", 1)[1] if "=" in fields[0] else ""
    if re.search(r"%(?![0-9A-Fa-f]{2})", raw):
        return "bad_encoding", None
    text = urllib.parse.unquote_plus(raw, errors="replace")

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        obj = json.loads(text, object_pairs_hook=no_dupes)
    except ValueError:
        return "not_json_object", None
    if not isinstance(obj, dict):
        return "not_json_object", None
    return None, obj


def test_matches_brute_force_on_landed_bodies(spark, data_dir):
    for name in ("sf0.001", "odd"):
        reqs = tables.log_requests(spark, os.path.join(data_dir, name))
        rows = reqs.dropDuplicates(["seq"]).collect()
        got = {r.seq: r for r in intake.intake(reqs).collect()}
        assert len(got) == len(rows)
        for r in rows:
            reason, obj = _python_decode(r.body)
            g = got[r.seq]
            assert g.reason == reason, (r.body, g.reason, reason)
            if obj is not None:
                want_route = "startup" if obj.get("type") == "startup" else "event"
                assert g.route == want_route
                stamped = json.loads(g.stamped)
                assert stamped == {**obj, "ts": r.received_ms}
            else:
                assert g.route == "quarantine"


def test_fanout_lands_each_request_once(spark, scratch):
    bodies = [form(t) for t, _ in ROUTING] + [None]
    reqs = requests(spark, bodies).unionByName(requests(spark, bodies))
    routed = write_intake(intake.intake(reqs), scratch, "1")
    write_intake(intake.intake(reqs), scratch, "1")
    topics = spark.read.parquet(f"{scratch}/topics")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    archive = spark.read.text(f"{scratch}/archive")
    assert topics.count() == 7 and quarantine.count() == 3 and archive.count() == 7
    assert topics.where(F.col("topic") == "app_startup").count() == 2
    assert routed.count() == len(bodies)


def test_receive_time_falls_back_to_the_clock(spark):
    no_time = spark.createDataFrame([(1, form('{"type":"startup"}'))], "seq bigint, body string")
    stamped = intake.intake(intake.with_receive_time(no_time)).first()
    assert stamped.route == "startup" and stamped.ts > 1_700_000_000_000
    kept = intake.with_receive_time(requests(spark, ["x"]))
    assert kept.first().received_ms == 9000


def test_later_intake_keeps_earlier_days(spark, scratch):
    day1 = spark.createDataFrame([(1, form('{"type":"startup"}'), 86_400_000)], tables.LOG_REQUESTS)
    day2 = spark.createDataFrame([(2, form('{"type":"startup"}'), 2 * 86_400_000)], tables.LOG_REQUESTS)
    write_intake(intake.intake(day1), scratch, "1")
    write_intake(intake.intake(day2), scratch, "2")
    assert spark.read.parquet(f"{scratch}/topics").count() == 2


def test_two_batches_of_one_day_both_stay(spark, scratch):
    for load, text in [("1", '{"type":"startup"}'), ("2", '{"type":"event"}'), ("1", '{"type":"startup"}')]:
        write_intake(intake.intake(requests(spark, [form(text), "made-up=1"])), scratch, load)
    assert spark.read.parquet(f"{scratch}/topics").count() == 2
    assert spark.read.text(f"{scratch}/archive").count() == 2
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2


def test_signed_escape_is_broken(spark):
    # Made-up bodies: an escape with a sign is not two hex digits.
    got = {r.seq: r.reason for r in intake.decode_bodies(requests(spark, ["log=%+2", "log=%7B%7D%-1"])).collect()}
    assert got == {0: "bad_encoding", 1: "bad_encoding"}
