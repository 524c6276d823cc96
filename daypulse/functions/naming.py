"""Column-name conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def camel_case(name: Column) -> Column:
    """``lower_underscore`` to ``lowerCamel``: lower-case, split on ``_``, capitalise every later part.

    ``total_amount`` becomes ``totalAmount``; ``ID`` becomes ``id``. Only
    names are changed, never values.
    """
    parts = F.split(F.lower(name), "_")
    shaped = F.transform(
        parts, lambda p, i: F.when(i == 0, p).otherwise(F.concat(F.upper(F.substr(p, F.lit(1), F.lit(1))), F.substr(p, F.lit(2))))
    )
    return F.array_join(shaped, "")
