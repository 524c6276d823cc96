"""Only a whole JSON object counts as one."""

import pytest
from pyspark.sql import functions as F

from daypulse.functions import jsonlog

BAD = [
    '{"a":1} junk', '{"a":1}}', '{"a":1}{"a":2}', "{'a':1}", '{"a":NaN}', '[{"a":1}]', "null", "1", "", '{"a":',
    '{"a":1},"_object_":{"a":2}', '{"a":1},"_end_":false', '{"a":1},"junk":2', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1},',
]
GOOD = ['{"a":1}', ' {"a":{"b":[1]}} \n', "{}", '{"_end_":1}']


@pytest.mark.parametrize("text,good", [*((t, True) for t in GOOD), *((t, False) for t in BAD), (None, False)])
def test_whole_objects_only(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(
        jsonlog.read_fields(F.col("t"), ["a"])["_ok"].alias("fields"), jsonlog.json_object(F.col("t")).isNotNull().alias("whole")
    ).first()
    assert (row.fields, row.whole) == (good, good)


def test_digits_end_with_the_text(spark):
    kind, text = F.lit("STRING"), F.col("t")
    rows = spark.createDataFrame([("12",), ("12\n",)], "t string").select(jsonlog.as_integer(kind, text).alias("n")).collect()
    assert [r.n for r in rows] == [12, None]
