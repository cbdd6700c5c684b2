"""Reports over the landed weather observations: monthly anomalies, and coverage against the station inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.plans.downloads import FIRST_YEAR, LAST_YEAR, MISSING_VALUE, parse_inventory, weather_by_year
from feedline.session import table_path
from feedline.sources.archives import read_files


def monthly_anomalies(observations: DataFrame) -> DataFrame:
    """Per station, element, year and month: the mean temperature and how far it lies from that calendar month's normal.

    The normal is the mean of all readings of the month over all years. Readings that failed a quality check (``qflag``)
    or are missing do not count, and a reading that was landed twice counts once. Readings are summed by month before the
    normal is taken, so its window holds one row per year.
    """
    readings = observations.filter(
        F.col("element").isin("TMAX", "TMIN", "TAVG") & (F.col("value") != MISSING_VALUE)
        & F.col("obs_date").isNotNull() & F.col("qflag").isNull()).select("station", "obs_date", "element", "value").distinct()
    months = readings.groupBy("station", "element", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("readings"))
    all_years = Window.partitionBy("station", "element", "month")
    mean, normal = F.col("total") / F.col("readings"), F.sum("total").over(all_years) / F.sum("readings").over(all_years)
    return months.select("station", "element", "year", "month", mean.alias("mean_value"), normal.alias("normal"),
                         (mean - normal).alias("anomaly"), "readings")


def coverage(observations: DataFrame, inventory: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per station and element: years the inventory promises, years observed, and where the two differ."""
    start, end = F.greatest("first_year", F.lit(first_year)), F.least("last_year", F.lit(last_year))
    promised = inventory.filter(F.col("first_year").isNotNull() & F.col("last_year").isNotNull() & (start <= end)).select(
        "station", "element", F.explode(F.sequence(start, end)).alias("promised"), F.lit(None).cast("int").alias("observed"))
    observed = observations.filter((F.col("value") != MISSING_VALUE) & F.col("year").between(first_year, last_year)).select(
        "station", "element", F.lit(None).cast("int").alias("promised"), F.col("year").alias("observed"))
    years = promised.union(observed).groupBy("station", "element").agg(
        F.collect_set("promised").alias("p"), F.collect_set("observed").alias("o"))
    return years.select("station", "element", F.size("p").alias("promised_years"), F.size("o").alias("observed_years"),
                        F.array_sort(F.array_except("p", "o")).alias("missing_years"),
                        F.array_sort(F.array_except("o", "p")).alias("unlisted_years"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder each month was at each station than its normal."""
    return monthly_anomalies(weather_by_year(spark, data_dir))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years missing from the landed observations, and years that the inventory never announced."""
    inventory = parse_inventory(read_files(spark, table_path(data_dir, "download_files")))
    return coverage(weather_by_year(spark, data_dir), inventory)
