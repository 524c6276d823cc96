"""Column functions against plain-Python versions of the same rules, on generated inputs."""

import json
import re
import urllib.parse
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daypulse.functions import form, naming
from daypulse.functions import timeparts as tp

SETTINGS = settings(max_examples=3, deadline=None)


def python_camel(name):
    parts = name.lower().split("_")
    return parts[0] + "".join(p[:1].upper() + p[1:] for p in parts[1:])


@SETTINGS
@given(st.lists(st.from_regex(r"[A-Za-z_]{0,12}", fullmatch=True), min_size=1, max_size=60))
def test_camel_case(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.c for r in df.select(naming.camel_case(F.col("name")).alias("c")).collect()]
    assert got == [python_camel(n) for n in names]


@SETTINGS
@given(st.lists(st.integers(min_value=-(6 * 10**13), max_value=6 * 10**13), min_size=1, max_size=80))
def test_time_parts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    rows = df.select(
        tp.utc_date(F.col("ms")).alias("d"), tp.utc_hour(F.col("ms")).alias("h"),
        tp.utc_minute(F.col("ms")).alias("m"), tp.event_time(F.col("ms")).alias("t"),
    ).collect()
    for v, r in zip(values, rows):
        moment = datetime.fromtimestamp(v / 1000, tz=timezone.utc)
        assert (str(r.d), r.h, r.m) == (moment.date().isoformat(), moment.strftime("%H"), moment.strftime("%M"))


FIELD = st.sampled_from(["log", "sv", "logx", "Log", ""])
VALUE = st.text(alphabet="ab%2F7B+=~{}\"", max_size=10)


@SETTINGS
@given(st.lists(st.lists(st.tuples(FIELD, VALUE), max_size=4), min_size=1, max_size=60))
def test_form_field(spark, bodies):
    texts = ["&".join(f"{k}={v}" for k, v in b) for b in bodies]
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    raw = form.form_field(F.col("body"), "log")
    rows = df.select(raw.alias("raw"), form.percent_decode(raw).alias("text")).collect()
    for t, r in zip(texts, rows):
        fields = [f for f in t.split("&") if f.split("=", 1)[0] == "log"]
        want_raw = (fields[0].split("=", 1)[1] if "=" in fields[0] else "") if fields else None
        assert r.raw == want_raw
        if want_raw is not None and not re.search(r"%(?![0-9A-Fa-f]{2})", want_raw):
            assert r.text == urllib.parse.unquote_plus(want_raw, errors="replace")
        elif want_raw is not None:
            assert r.text is None


def test_stamp_round_trip(spark):
    from daypulse.operators.intake import stamp
    from daypulse.functions.jsonlog import json_object

    # Made-up logs with nested values, unicode and big numbers.
    logs = [
        {"type": "event", "ts": "client", "n": 12345678901234567890, "x": {"y": [1, 2.5, None, True]}},
        {"area": "東湾", "ts": 1},
        {},
    ]
    df = spark.createDataFrame([(json.dumps(o, ensure_ascii=False), 77) for o in logs], "t string, r bigint")
    got = [json.loads(r.s) for r in df.select(stamp(json_object(F.col("t")), F.col("r")).alias("s")).collect()]
    assert got == [{**o, "ts": 77} for o in logs]
