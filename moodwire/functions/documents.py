"""Checks of saved API response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(body: Column) -> Column:
    """``body`` if it is exactly one JSON value, else null.

    Spark's parsers stop at the end of the first value and ignore what follows.
    Inside a list and inside an object, any text after the value breaks at least
    one of the two.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.when(in_list.isNotNull() & in_object.isNotNull(), body)
