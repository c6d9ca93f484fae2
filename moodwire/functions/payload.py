"""Column expressions that turn one JSON payload into message rows.

A payload (one archive file or one queue message) holds a JSON array of
``{"timestamp", "text", "channel"}`` objects. The acceptance rules follow a
strict typed decoder that reads the whole array before emitting anything:

* the payload must be a double-quoted JSON array; text after its closing
  bracket is ignored;
* every element is an object or null, objects use only the three known keys,
  and their values are strings, numbers or null;
* every non-blank timestamp must read as a decimal number.

A payload breaking any rule is rejected whole. Of an accepted array the
elements are kept in order up to (not including) the first null element or
element with a missing, null or blank timestamp; that element and the tail
after it are lost.

Everything here is a built-in Spark expression, so parsing stays in the JVM
and runs as a narrow, per-row step of any batch or streaming plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.schemas import MESSAGE_FIELDS, PAYLOAD_SHAPE

# A decimal number as the timestamp text may hold it, surrounding white space allowed.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
BLANK = r"^\s*$"
# JSON value kinds that no message field may hold.
BAD_VALUE_KIND = r"^(OBJECT|ARRAY|BOOLEAN)"

# A JSON number as the value of a text field: key, colon, number. A quote inside a string is escaped, so only keys match.
NUMBER_AS_TEXT = (r'(?<!\\)"(text|channel)"([ \t\r\n]*:[ \t\r\n]*)'
                  r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n,}])')

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def payload_shape(payload: Column) -> Column:
    """The payload read as ``array<map<string, variant>>``; null unless it parses so.

    Numbers in text fields are quoted first, so that ``1.50`` stays as written.
    """
    quoted = F.regexp_replace(payload, NUMBER_AS_TEXT, '"$1"$2"$3"')
    return F.from_json(quoted, PAYLOAD_SHAPE, _JSON_OPTIONS)


def classify_elements(shape: Column) -> Column:
    """Describe every element once: its flags, timestamp kind and decoded values."""
    allowed = F.array(*[F.lit(k) for k in MESSAGE_FIELDS])

    def describe(e: Column) -> Column:
        ts = e["timestamp"]
        kind = _kind(ts)
        return F.struct(
            e.isNull().alias("is_null"),
            F.coalesce(F.exists(F.map_keys(e), lambda k: ~F.array_contains(allowed, k)),
                       F.lit(False)).alias("unknown_key"),
            F.coalesce(F.exists(F.map_values(e), lambda v: _kind(v).rlike(BAD_VALUE_KIND)),
                       F.lit(False)).alias("bad_value"),
            kind.alias("ts_kind"),
            F.variant_get(ts, "$", "string").alias("ts_text"),
            F.try_variant_get(ts, "$", "double").alias("ts_number"),
            F.variant_get(e["text"], "$", "string").alias("text"),
            F.variant_get(e["channel"], "$", "string").alias("channel"),
        )

    return F.transform(shape, describe)


def _is_cut(d: Column) -> Column:
    """True for the element that ends the kept prefix."""
    return (
        d["is_null"]
        | d["ts_kind"].isNull()
        | (d["ts_kind"] == F.lit("VOID"))
        | ((d["ts_kind"] == F.lit("STRING")) & d["ts_text"].rlike(BLANK))
    )


def _has_bad_timestamp(d: Column) -> Column:
    text = d["ts_text"]
    return F.coalesce(
        (d["ts_kind"] == F.lit("STRING")) & ~text.rlike(BLANK) & ~text.rlike(DECIMAL_NUMBER),
        F.lit(False),
    )


def _ts_seconds(d: Column) -> Column:
    return F.when(d["ts_kind"] == F.lit("STRING"), d["ts_text"].try_cast("double")).otherwise(d["ts_number"])


def parse_elements(payload: Column, shape: Column, elements: Column) -> Column:
    """Decide acceptance and cut of a payload from its classified elements.

    Returns ``struct<accepted: boolean, lost: string, reason: string, kept: int,
    elements: int, messages: array<struct<position, ts_seconds, text, channel>>>`` where
    ``lost`` is null (nothing lost), ``'payload'`` (rejected whole) or
    ``'tail'`` (cut after ``kept`` elements), and ``reason`` names the rule.
    ``elements`` is the length of an accepted array, null otherwise.
    """
    starts_as_array = F.coalesce(payload.rlike(r"^[ \t\r\n]*\["), F.lit(False))
    well_formed = shape.isNotNull() & starts_as_array

    unknown_key = F.exists(elements, lambda d: d["unknown_key"])
    bad_value = F.exists(elements, lambda d: d["bad_value"])
    bad_ts = F.exists(elements, _has_bad_timestamp)
    accepted = F.coalesce(well_formed & ~unknown_key & ~bad_value & ~bad_ts, F.lit(False))

    cut_at = F.array_position(F.transform(elements, _is_cut), True)  # 1-based, 0 = none
    kept = F.when(cut_at == 0, F.size(elements)).otherwise(cut_at - 1).cast("int")
    cut_is_null = F.element_at(elements, cut_at.cast("int"))["is_null"]

    reparsed = F.try_parse_json(payload)
    reject_reason = (
        F.when(~well_formed,
               F.when(reparsed.isNull(), F.lit("not_json"))
               .when(~F.coalesce(_kind(reparsed).startswith("ARRAY"), F.lit(False)), F.lit("not_array"))
               .otherwise(F.lit("bad_element")))
        .when(unknown_key, F.lit("unknown_key"))
        .when(bad_value, F.lit("bad_value"))
        .otherwise(F.lit("bad_timestamp"))
    )
    tail_reason = F.when(cut_is_null, F.lit("null_element")).otherwise(F.lit("missing_timestamp"))

    messages = F.transform(
        F.slice(elements, 1, kept),
        lambda d, i: F.struct(
            i.cast("int").alias("position"),
            _ts_seconds(d).alias("ts_seconds"),
            d["text"].alias("text"),
            d["channel"].alias("channel"),
        ),
    )
    empty = F.array().cast("array<struct<position:int,ts_seconds:double,text:string,channel:string>>")
    return F.struct(
        accepted.alias("accepted"),
        F.when(~accepted, F.lit("payload")).when(cut_at > 0, F.lit("tail")).alias("lost"),
        F.when(~accepted, reject_reason).when(cut_at > 0, tail_reason).alias("reason"),
        F.when(accepted, kept).otherwise(F.lit(0)).alias("kept"),
        F.when(accepted, F.size(elements)).alias("elements"),
        F.when(accepted, messages).otherwise(empty).alias("messages"),
    )


def parse_payload(payload: Column) -> Column:
    """Parse one payload column in a single expression (see :func:`parse_elements`).

    DataFrame code should prefer :func:`moodwire.operators.parse.with_parsed`,
    which materializes the parsed array and element descriptions as columns so
    that each is computed once per row.
    """
    shape = payload_shape(payload)
    return parse_elements(payload, shape, classify_elements(shape))
