"""Payload extraction from captured server-sent-event frames."""

from pyspark.sql import functions as F

from feedline.sources.feed import frame_payload


def test_frame_vectors(spark):
    # Feed frames made up for the test.
    frames = [":ok", 'event: message\nid: 1\ndata: {"a":\ndata: 1}', "data:x",
              "event: message\r\nid: 2\r\ndata: {\"b\":\r\ndata:  2}\r\n", "retry: 1000"]
    df = spark.createDataFrame(list(enumerate(frames)), "i INT, frame STRING")
    got = {r["i"]: r["p"] for r in df.select("i", frame_payload(F.col("frame")).alias("p")).collect()}
    assert got == {0: None, 1: '{"a":\n1}', 2: "x", 3: '{"b":\n 2}', 4: None}
