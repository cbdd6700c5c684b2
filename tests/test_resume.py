"""A second call of a query that keeps its work: same rows, nothing read or landed again. After the source has grown, only what
was added is read, and the rows are those of a fresh run."""

import os
import shutil

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from feedline.plans import downloads, stored, streams
from feedline.session import job_dir, shared_dir, source_dir


def files_under(spark, path):
    return {r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").collect()
            if "part-" in r.path}


@pytest.mark.parametrize("job, query", [
    ("archives", downloads.zip_archive_scan), ("weather_by_year", downloads.weather_by_year),
    ("topic_to_table", stored.topic_to_table), ("interval_report", streams.interval_report)])
def test_second_call_lands_nothing_new(spark, sf001, job, query):
    first = sorted(map(str, query(spark, sf001).collect()))
    home = f"{shared_dir(spark)}/feedline/{job}"
    landed = files_under(spark, home)
    assert sorted(map(str, query(spark, sf001).collect())) == first
    again = files_under(spark, home)
    if job == "interval_report":  # only the lines of open intervals are written anew
        landed, again = ({p for p in x if "batch_id=final" not in p} for x in (landed, again))
    assert again == landed


def test_added_files_keep_the_folder_and_changed_ones_do_not(spark, scratch):
    source = f"{scratch}/t.parquet"
    spark.range(3).write.parquet(source)
    home = job_dir(spark, "job", source)
    assert job_dir(spark, "job", source) == home != job_dir(spark, "job", source, "other setting")
    spark.range(1).write.mode("append").parquet(source)
    assert job_dir(spark, "job", source) == home
    spark.range(5).write.mode("overwrite").parquet(source)
    assert job_dir(spark, "job", source) != home


@pytest.mark.parametrize("query", [stored.topic_to_table, streams.change_statistics, streams.late_data_window, streams.interval_report,
                                   streams.topic_scan])
def test_a_grown_topic_is_read_on(spark, sf001, scratch, query):
    rows = spark.read.parquet(f"{sf001}/change_log.parquet")
    early = rows.filter(F.col("timestamp") < F.lit("2024-03-04 03:00:00").cast("timestamp"))
    early.coalesce(1).write.parquet(f"{scratch}/grown/change_log.parquet")
    query(spark, f"{scratch}/grown").collect()
    rows.exceptAll(early).coalesce(1).write.mode("append").parquet(f"{scratch}/grown/change_log.parquet")
    grown = sorted(map(str, query(spark, f"{scratch}/grown").collect()))
    rows.coalesce(1).write.parquet(f"{scratch}/fresh/change_log.parquet")
    assert grown == sorted(map(str, query(spark, f"{scratch}/fresh").collect())) and grown
    home = job_dir(spark, query.__name__, f"{scratch}/grown/change_log.parquet", *["1 day"] * (query is streams.late_data_window))
    logs = [p for p in os.listdir(f"{home}/checkpoint/sources/0".replace("file:", "")) if p.isdigit()]
    assert len(logs) == 2, "each file was read in a batch of its own"


def test_landed_tables_follow_the_landing_folder(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/download_files.parquet").collect()
    landing = f"{scratch}/landing/download_files.parquet"

    def lay(rows):
        shutil.rmtree(landing, ignore_errors=True)
        spark.createDataFrame(rows, spark.read.parquet(f"{sf001}/download_files.parquet").schema).coalesce(1).write.parquet(landing)
        return sorted(map(tuple, downloads.refresh_landed_tables(spark, f"{scratch}/landing").collect()))

    def landed(name):
        home = source_dir(spark, name, landing)
        return spark.read.parquet(f"{home}/data").groupBy("run").count().collect()

    zips = [r for r in files if r.path.endswith(".zip")]
    rest = [r for r in files if not r.path.endswith((".zip", "1995.csv.gz"))]
    first = lay([*rest, zips[0]])
    runs = {name: sorted(landed(name)) for name in ("archives", "weather_by_year", "openflights_routes")}
    assert lay([*rest, zips[0]]) == first and {name: sorted(landed(name)) for name in runs} == runs

    whole = lay(files)
    assert {r[1] for r in whole} - {r[1] for r in first} == {r.path for r in files if r.path.endswith(("1995.csv.gz", zips[1].path))}
    for name, before in runs.items():  # one more run, of the added file alone
        assert len(landed(name)) == len(before) + (name != "openflights_routes") and set(before) <= set(landed(name))

    routes = next(r for r in files if r.path.endswith("routes.dat"))
    content = bytes(routes.content).split(b"\n")[0] + b"\n"
    changed = Row(**routes.asDict() | {"content": bytearray(content), "length": len(content)})
    after = lay([changed if r is routes else r for r in files if r is not zips[0]])
    want = [r for r in whole if r[1] not in (zips[0].path, routes.path)] + [("openflights_routes", routes.path, 1, len(content), routes.modificationTime)]
    assert after == sorted(want)
    assert downloads.openflights_routes(spark, f"{scratch}/landing").count() == 1
