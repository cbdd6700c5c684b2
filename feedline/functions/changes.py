"""Strict decoding and compact encoding of six-field change records.

A value decodes when its text holds exactly one JSON object in which ``bot`` is a
boolean, ``server_name``, ``title`` and ``user`` are strings, and ``id`` and
``timestamp`` are absent, null, or integers without fraction or exponent that fit
in 64 bits. Unknown fields are ignored, repeated or not, and strings are kept exactly. Where a known field is repeated, its
last value counts, as in most JSON readers.

Everything runs as JVM-side column expressions: the text is parsed once into a
VARIANT (``parse_alone``) and each field's JSON type is read with
``schema_of_variant``. ``from_json`` alone would be too lenient: it turns a number
into a string and an object into its text without flagging the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.schemas import CHANGE_FIELDS, REQUIRED_FIELDS

# JSON integer kinds as schema_of_variant reports them; decimals and doubles are rejected.
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# SQL types the six decoded fields take.
_SQL_TYPES = {"bot": "boolean", "id": "bigint", "server_name": "string",
              "timestamp": "bigint", "title": "string", "user": "string"}

REASON_NULL = "null"
REASON_NOT_OBJECT = "not_object"
REASON_MISSING = "missing_field"
REASON_WRONG_TYPE = "wrong_type"


def parse_alone(text: Column) -> Column:
    """The VARIANT of ``text`` if that is exactly one JSON value, else null.

    ``try_parse_json`` stops after the first complete value and ignores what trails it. Inside brackets and
    inside an object, trailing text breaks one parse or the other; what breaks neither is a single value.
    Bytes that are not UTF-8 do not parse.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(F.is_valid_utf8(text) & named.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull(),
                  F.variant_get(listed, "$[0]", "variant"))


def is_json_object(parsed: Column) -> Column:
    """True when a parsed value is an object."""
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def _field(parsed: Column, name: str) -> Column:
    return F.variant_get(parsed, f"$.{name}", "variant")


def _field_reason(parsed: Column, name: str) -> Column:
    value = _field(parsed, name)
    kind = F.schema_of_variant(value)
    absent = value.isNull() | F.is_variant_null(value)
    if name in REQUIRED_FIELDS:
        return F.when(absent, F.lit(REASON_MISSING)).when(kind != REQUIRED_FIELDS[name], F.lit(REASON_WRONG_TYPE))
    return F.when(absent, F.lit(None).cast("string")).when(~kind.isin(_INTEGER_KINDS), F.lit(REASON_WRONG_TYPE))


def with_decoded(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``valid``, ``reason``, ``field`` and the six change fields decoded from ``text_col``.

    ``reason`` is ``null`` for a null text, ``not_object``, or else decided by the
    first of the six fields, in declared order, that is ``missing_field`` or
    ``wrong_type``; ``field`` names that field. The six fields are null unless valid.

    Input columns named like a change field are replaced; helper columns start
    with an underscore and are dropped.
    """
    # Without this, Spark parses no object that repeats a key, known or not. It is read when the plan is made.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text_col)
    parsed = F.col("_parsed")
    # The parse and the checks sit in one-element generators. A filter on the
    # outcome (valid, id, timestamp) cannot be pushed below a generator, so the
    # optimizer does not copy these expressions into every predicate and each
    # runs once per row.
    staged = df.select("*", F.explode(F.array(parse_alone(text))).alias("_parsed"))
    checks = F.struct(is_json_object(parsed).alias("obj"),
                      *[_field_reason(parsed, name).alias(name) for name in CHANGE_FIELDS],
                      *[F.try_variant_get(parsed, f"$.{name}", _SQL_TYPES[name]).alias(f"v_{name}")
                        for name in CHANGE_FIELDS])
    staged = staged.select("*", F.explode(F.array(checks)).alias("_c"))
    base = F.when(text.isNull(), F.lit(REASON_NULL)).when(~F.col("_c.obj"), F.lit(REASON_NOT_OBJECT))
    field = F.lit(None).cast("string")
    for name in reversed(CHANGE_FIELDS):
        field = F.when(F.col(f"_c.{name}").isNotNull(), F.lit(name)).otherwise(field)
    reason = F.coalesce(base, *[F.col(f"_c.{n}") for n in CHANGE_FIELDS])
    staged = staged.select("*", reason.alias("reason"), F.when(base.isNull(), field).alias("field"))
    staged = staged.withColumn("valid", F.col("reason").isNull())
    return staged.select(
        *[c for c in staged.columns if not c.startswith("_") and c not in CHANGE_FIELDS],
        *[F.when(F.col("valid"), F.col(f"_c.v_{name}")).alias(name) for name in CHANGE_FIELDS])


def encode_change(bot: Column, id_: Column, server_name: Column, timestamp: Column,
                  title: Column, user: Column) -> Column:
    """Compact JSON of a change, fields in declared order, null optional fields left out.

    ``to_json`` omits null struct fields, writes non-ASCII characters as they are
    and escapes quotes, backslashes and control characters.
    """
    return F.to_json(F.struct(bot.alias("bot"), id_.alias("id"), server_name.alias("server_name"),
                              timestamp.alias("timestamp"), title.alias("title"), user.alias("user")))
