"""Decoding, quarantine and encoding of change records."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedline.functions.changes import encode_change, with_decoded
from feedline.schemas import CHANGE_FIELDS

BASE = '{"bot":false,"id":1,"server_name":"a","timestamp":5,"title":"t","user":"u"}'


def decode_texts(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, text STRING")
    return {r["i"]: r for r in with_decoded(df, "text").collect()}


# Change values made up for the test, including deliberately malformed ones.
CASES = [
    (BASE, None, None),
    ('{"bot":false,"id":1,"server_name":"a","timestamp":5,"title":"t","user":"u","meta":{"x":[1,2]}}', None, None),
    ('{"bot":false,"server_name":"a","timestamp":5,"title":"t","user":"u"}', None, None),
    ('{"bot":false,"id":null,"server_name":"a","timestamp":null,"title":"t","user":"u"}', None, None),
    (' {\n "user" : "u", "title":"t","timestamp":5,"server_name":"a","id":1,"bot":false }\n', None, None),
    ('{"bot":false,"id":1,"server_name":"a","timestamp":5,"title":"t"}', "missing_field", "user"),
    ('{"bot":false,"id":1,"server_name":"a","timestamp":5,"title":"t","user":null}', "missing_field", "user"),
    ('{"bot":false,"id":1,"server_name":"a","timestamp":5,"title":"t","user":7}', "wrong_type", "user"),
    ('{"bot":false,"id":1,"server_name":"a","timestamp":5,"title":{"a":1},"user":"u"}', "wrong_type", "title"),
    ('{"bot":"true","id":1,"server_name":"a","timestamp":5,"title":"t","user":"u"}', "wrong_type", "bot"),
    ('{"bot":false,"id":"1","server_name":"a","timestamp":5,"title":"t","user":"u"}', "wrong_type", "id"),
    ('{"bot":false,"id":1.9,"server_name":"a","timestamp":5,"title":"t","user":"u"}', "wrong_type", "id"),
    ('{"bot":false,"id":1.0,"server_name":"a","timestamp":5,"title":"t","user":"u"}', "wrong_type", "id"),
    ('{"bot":false,"id":1e3,"server_name":"a","timestamp":5,"title":"t","user":"u"}', "wrong_type", "id"),
    ('{"bot":false,"id":9223372036854775808,"server_name":"a","timestamp":5,"title":"t","user":"u"}', "wrong_type", "id"),
    ('{"bot":false,"id":1,"server_name":"a","timestamp":5.5,"title":"t","user":7}', "wrong_type", "timestamp"),
    ('{"bot":false,"id":1,"server_name":"a","timestamp":5,"title":"t","user":"u"', "not_object", None),
    ("{'bot':false}", "not_object", None),
    ("", "not_object", None),
    ("[" + BASE + "]", "not_object", None),
    (BASE + " trailing", "not_object", None),
    (BASE + BASE, "not_object", None),
    (BASE + " {}", "not_object", None),
    (BASE + "}", "not_object", None),
    (BASE + ",{}", "not_object", None),
    ('{"bot":false,"server_name":"a\\u007b","title":"t}","user":"u"}' + " x}", "not_object", None),
    ('{"bot":false,"server_name":"a\\u007d","title":"t,[","user":"u"}', None, None),
    (BASE + "]", "not_object", None),
    (BASE + ',"w":1', "not_object", None),
    (BASE + ",null", "not_object", None),
    ("7", "not_object", None),
    (BASE[:-1] + ',"x":1,"x":2}', None, None),
    (None, "null", None),
]


def test_decoding_vectors(spark):
    got = decode_texts(spark, [c[0] for c in CASES])
    for i, (text, reason, field) in enumerate(CASES):
        row = got[i]
        assert (row["reason"], row["field"]) == (reason, field), text
        assert row["valid"] == (reason is None), text
        if reason is None:
            assert row["user"] == "u" and row["server_name"].startswith("a") and row["bot"] is False
        else:
            assert all(row[f] is None for f in CHANGE_FIELDS)


def test_long_strings_do_not_break_the_scan(spark):
    title = "é\\\"x" * 20000
    text = '{"bot":true,"id":-3,"server_name":"a","timestamp":5,"title":"' + title + '","user":"u"}'
    row = decode_texts(spark, [text])[0]
    assert row["valid"] and row["id"] == -3 and row["title"] == json.loads(text)["title"]


def test_encode_omits_absent_optional_fields(spark):
    texts = [BASE, '{"bot":true,"server_name":"a","title":"t","user":"u"}']
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    df = with_decoded(df, "text").select(encode_change(*[F.col(c) for c in CHANGE_FIELDS]).alias("v"))
    values = sorted(r["v"] for r in df.collect())
    assert values == sorted([BASE, '{"bot":true,"server_name":"a","title":"t","user":"u"}'])


names = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.booleans(), st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)), names,
                          st.one_of(st.none(), st.integers(0, 2**40)), names, names), min_size=20, max_size=60))
def test_decode_inverts_encode(spark, changes):
    df = spark.createDataFrame(changes, "bot BOOLEAN, id BIGINT, server_name STRING, timestamp BIGINT, "
                                        "title STRING, user STRING")
    encoded = df.select(encode_change(*[F.col(c) for c in CHANGE_FIELDS]).alias("text"))
    back = with_decoded(encoded, "text")
    rows = back.collect()
    assert all(r["valid"] for r in rows)
    assert sorted((tuple(r[c] for c in CHANGE_FIELDS) for r in rows), key=repr) == sorted(
        (tuple(c) for c in changes), key=repr), "decoding an encoded change gives it back"
    again = back.select(encode_change(*[F.col(c) for c in CHANGE_FIELDS]).alias("text"))
    assert sorted(r["text"] for r in again.collect()) == sorted(r["text"] for r in encoded.collect())


def test_bytes_that_are_not_utf8_do_not_decode(spark):
    value = bytearray(BASE.replace('"t"', '"t?"'), "ascii").replace(b"?", b"\xff")
    rows = spark.createDataFrame([(bytes(value),)], "value BINARY").select(F.col("value").cast("string").alias("text"))
    assert [r["reason"] for r in with_decoded(rows).collect()] == ["not_object"]


@pytest.mark.parametrize("text, title", [
    ('{"bot":false,"title":"t","user":"u","server_name":"s","x":1,"x":{"y":1,"y":2}}', "t"),
    ('{"bot":false,"title":"t","user":"u","server_name":"s","title":"last"}', "last"),
    ('{"bot":false,"title":"t","user":"u","server_name":"s","x":1,"x":2} {}', None)])
def test_repeated_keys(spark, text, title):
    row = with_decoded(spark.createDataFrame([(text,)], "text string")).first()
    assert (row["valid"], row["title"]) == (title is not None, title)
