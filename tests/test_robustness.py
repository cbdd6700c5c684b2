"""Tables stored as folders, landed files, and lines that do not parse."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from feedline.operators.windows import sessions
from feedline.plans import downloads, stored, streams
from feedline.sources.archives import gzip_lines
from feedline.sources.feed import frame_payload


@pytest.mark.parametrize("query", ["topic_scan", "multiply_numbers", "feed_to_topic", "topic_to_table", "topic_to_ttl_table",
                                   "late_data_window", "change_statistics", "interval_report"])
def test_streams_read_a_folder_of_part_files_like_one_file(spark, sf001, scratch, query):
    for name in ("change_log", "number_log", "change_frames"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(400).coalesce(1).write.parquet(f"{scratch}/one/{name}")
        part = next(f for f in os.listdir(f"{scratch}/one/{name}") if f.endswith(".parquet"))
        os.rename(f"{scratch}/one/{name}/{part}", f"{scratch}/one/{name}.parquet")
        spark.read.parquet(f"{scratch}/one/{name}.parquet").repartition(3).write.parquet(f"{scratch}/many/{name}.parquet")
    run = getattr(streams, query, None) or getattr(stored, query)
    one, many = (sorted(map(str, run(spark, f"{scratch}/{kind}").collect())) for kind in ("one", "many"))
    assert one and one == many


def _weather(spark, path, *lines):
    content = gzip.compress("\n".join(lines).encode())
    return spark.createDataFrame([(path, None, len(content), bytearray(content))],
                                 "path string, modificationTime timestamp, length long, content binary")


def test_landed_weather_files_are_skipped_by_path_and_bad_dates_are_null(spark, scratch):
    first = _weather(spark, "/a/by_year/1999.csv.gz", "S1,19990101,TMAX,1,,,,", "S1,19991399,TMAX,2,,,,")
    second = _weather(spark, "/b/by_year/1999.csv.gz", "S2,19990102,TMAX,3,,,,")
    assert downloads.land_weather(spark, first, f"{scratch}/w").count() == 2
    rows = downloads.land_weather(spark, first.union(second), f"{scratch}/w").collect()
    assert sorted((r["station"], str(r["obs_date"])) for r in rows) == [
        ("S1", "1999-01-01"), ("S1", "None"), ("S2", "1999-01-02")]


def test_no_file_in_the_year_range_gives_an_empty_table(spark, scratch):
    files = _weather(spark, "/a/by_year/1950.csv.gz", "S1,19500101,TMAX,1,,,,")
    assert downloads.land_weather(spark, files, f"{scratch}/w").count() == 0


def test_short_inventory_lines_have_null_fields(spark):
    files = spark.createDataFrame([("/x/weather/inventory.txt", bytearray(b"S1 1.5\n"))], "path string, content binary")
    row = downloads.parse_inventory(files).first()
    assert (row["station"], row["latitude"], row["last_year"]) == ("S1", 1.5, None)


def test_only_one_carriage_return_ends_a_line(spark):
    payload = spark.range(1).select(frame_payload(F.lit("data: x\r\r\n")).alias("p")).first()["p"]
    assert payload == "x\r"


def test_sessions_split_at_gaps_shorter_than_a_minute(spark):
    rows = spark.createDataFrame([("k", 0), ("k", 50)], "k string, s long").select("k", F.timestamp_seconds("s").alias("t"))
    assert sessions(rows, ["k"], "t", gap_seconds=10).count() == 2


def test_compressed_files_are_dealt_over_several_tasks(spark):
    files = None
    for year in range(1991, 2018):
        one = _weather(spark, f"/a/by_year/{year}.csv.gz", "S1,19990101,TMAX,1,,,,")
        files = one if files is None else files.union(one)
    tasks = gzip_lines(files).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks >= 4
