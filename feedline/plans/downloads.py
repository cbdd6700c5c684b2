"""Named queries over the landing folder of downloaded files (``download_files``) and its list (``download_list``).

Rating archives, yearly weather files, station lists and flight data are
parsed with declared schemas (never inferred) and landed as Parquet tables
under the shared checkpoint folder. Each table keeps its folder between calls: only
files that are new or have changed are read, and rows of files taken away go.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.operators import graph
from feedline.session import source_dir, table_path
from feedline.sinks.files import land_files
from feedline.sinks.landed import refresh
from feedline.sources.archives import gzip_lines, non_blank, read_files, text_lines, zip_lines

FIRST_YEAR = 1991
LAST_YEAR = 2017
MISSING_VALUE = -9999
CSV_OPTIONS = {"escape": '"', "nullValue": "\\N"}


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "download_files"))


def _table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return source_dir(spark, name, table_path(data_dir, "download_files"))


def _landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``LANDED``, with files landed that are new or have changed."""
    wanted, parse = LANDED[name]
    files = _files(spark, data_dir)
    return refresh(files.filter(reduce(or_, [F.col("path").endswith(suffix) for suffix in wanted])), _table_dir(spark, data_dir, name), parse)


def _from_archives(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``ARCHIVED``, parsed from the archives' lines; only new and changed archives are parsed."""
    files, lines = _files(spark, data_dir), _archive_lines(spark, data_dir)
    parse = lambda new: ARCHIVED[name](lines.join(new.select(F.col("path").alias("archive")), "archive", "left_semi"))
    return refresh(files.filter(F.col("path").endswith(".zip")), _table_dir(spark, data_dir, name), parse, file_column="archive")


# ---------------------------------------------------------------- zip archives

def expand_archives(spark: SparkSession, files: DataFrame, table: str) -> DataFrame:
    """Lines of every ``.zip`` among the files, landed in ``table``; archives landed before are not expanded again."""
    return refresh(files.filter(F.col("path").endswith(".zip")), table, zip_lines, file_column="archive")


def _archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_archives(spark, _files(spark, data_dir), _table_dir(spark, data_dir, "archives"))


def zip_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every member of the downloaded zip archives, numbered within its member."""
    return _archive_lines(spark, data_dir)


def _member(lines: DataFrame, name: str) -> DataFrame:
    return non_blank(lines.filter(F.col("member") == name))


def parse_movielens_ratings(lines: DataFrame) -> DataFrame:
    """Typed rating rows from ``ml-1m/ratings.dat`` (``::`` fields) and ``ml-20m/ratings.csv`` (CSV with header)."""
    dat = _member(lines, "ml-1m/ratings.dat").select("archive", F.split("line", "::").alias("f"))
    dat = dat.select("archive", F.get("f", F.lit(0)).try_cast("bigint").alias("user_id"), F.get("f", F.lit(1)).try_cast("bigint").alias("movie_id"),
                     F.get("f", F.lit(2)).try_cast("double").alias("rating"), F.get("f", F.lit(3)).try_cast("bigint").alias("seconds"))
    csv_schema = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"
    csv = _member(lines, "ml-20m/ratings.csv").filter(F.col("line_no") > 1).select(
        "archive", F.from_csv("line", csv_schema, CSV_OPTIONS).alias("r"))
    csv = csv.select("archive", F.col("r.userId").alias("user_id"), F.col("r.movieId").alias("movie_id"),
                     F.col("r.rating").alias("rating"), F.col("r.timestamp").alias("seconds"))
    return dat.unionByName(csv).select("archive", "user_id", "movie_id", "rating",
                                       F.timestamp_seconds("seconds").alias("rated_at"))


TITLE_YEAR = r"^(.*) \(([0-9]{4})\)\z"


def _title_and_year(title: F.Column) -> list[F.Column]:
    has_year = title.rlike(TITLE_YEAR)
    return [F.when(has_year, F.regexp_extract(title, TITLE_YEAR, 1)).otherwise(title).alias("title"),
            F.when(has_year, F.regexp_extract(title, TITLE_YEAR, 2).try_cast("int")).alias("year")]


def _genres(field: F.Column) -> F.Column:
    return F.when(field == "(no genres listed)", F.array().cast("array<string>")).otherwise(F.split(field, r"\|"))


def parse_movielens_movies(lines: DataFrame) -> DataFrame:
    """Typed movie rows from both archives, year split from the title and genres as a list."""
    pattern = r"^([^:]*)::(.*)::([^:]*)\z"
    dat = _member(lines, "ml-1m/movies.dat").select(
        "archive", F.regexp_extract("line", pattern, 1).try_cast("bigint").alias("movie_id"),
        F.regexp_extract("line", pattern, 2).alias("raw_title"), F.regexp_extract("line", pattern, 3).alias("raw_genres"))
    csv = _member(lines, "ml-20m/movies.csv").filter(F.col("line_no") > 1).select(
        "archive", F.from_csv("line", "movieId BIGINT, title STRING, genres STRING", CSV_OPTIONS).alias("r"))
    csv = csv.select("archive", F.col("r.movieId").alias("movie_id"), F.col("r.title").alias("raw_title"),
                     F.col("r.genres").alias("raw_genres"))
    both = dat.unionByName(csv)
    return both.select("archive", "movie_id", *_title_and_year(F.col("raw_title")),
                       _genres(F.col("raw_genres")).alias("genres"))


def parse_movielens_users(lines: DataFrame) -> DataFrame:
    """Typed user rows from ``ml-1m/users.dat``; postal codes stay text."""
    f = F.split("line", "::")
    return _member(lines, "ml-1m/users.dat").select(
        "archive", F.get(f, F.lit(0)).try_cast("bigint").alias("user_id"), F.get(f, F.lit(1)).alias("gender"), F.get(f, F.lit(2)).try_cast("int").alias("age"),
        F.get(f, F.lit(3)).try_cast("int").alias("occupation"), F.get(f, F.lit(4)).alias("zip_code"))


def parse_movielens_tags(lines: DataFrame) -> DataFrame:
    """Typed tag rows from ``ml-20m/tags.csv``; quoted tags may hold commas."""
    schema = "userId BIGINT, movieId BIGINT, tag STRING, timestamp BIGINT"
    rows = _member(lines, "ml-20m/tags.csv").filter(F.col("line_no") > 1).select(
        "archive", F.from_csv("line", schema, {"escape": '"'}).alias("r"))
    return rows.select("archive", F.col("r.userId").alias("user_id"), F.col("r.movieId").alias("movie_id"),
                       F.col("r.tag").alias("tag"), F.timestamp_seconds(F.col("r.timestamp")).alias("tagged_at"))


def movielens_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from both archives, landed as a table."""
    return _from_archives(spark, data_dir, "movielens_ratings")


def movielens_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movies from both archives, landed as a table."""
    return _from_archives(spark, data_dir, "movielens_movies")


def movielens_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users from the smaller archive, landed as a table."""
    return _from_archives(spark, data_dir, "movielens_users")


def movielens_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tags from the larger archive, landed as a table."""
    return _from_archives(spark, data_dir, "movielens_tags")


def rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per archive and rated movie: count, mean, first and last rating time, with title and year.

    Ratings are aggregated before the join, so the join sees one row per rated
    movie; movies are reduced to one row per (archive, movie_id) first.
    """
    stats = ratings.groupBy("archive", "movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))
    titles = movies.groupBy("archive", "movie_id").agg(F.min(F.struct("title", "year")).alias("t"))
    return stats.join(titles, ["archive", "movie_id"], "left").select(
        "archive", "movie_id", F.col("t.title").alias("title"), F.col("t.year").alias("year"),
        "ratings", "mean_rating", "first_rated_at", "last_rated_at")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how well each movie was rated, with its title."""
    lines = _archive_lines(spark, data_dir)
    return rating_stats(parse_movielens_ratings(lines), parse_movielens_movies(lines))


def movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` unrated movies per user and archive from an ALS model trained on that archive's ratings."""
    from feedline.operators.recommend import recommend_unrated

    ratings = parse_movielens_ratings(_archive_lines(spark, data_dir))
    return recommend_unrated(ratings, k=k)


# ---------------------------------------------------------------- weather

WEATHER_SCHEMA = ("station STRING, obs_date STRING, element STRING, value INT, "
                  "mflag STRING, qflag STRING, sflag STRING, obs_time STRING")
YEAR_FILE = r"by_year/([0-9]{4})\.csv\.gz$"


def yearly_weather_files(files: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The yearly observation files within the year range, with their year."""
    year = F.regexp_extract("path", YEAR_FILE, 1)
    return (files.filter(F.col("path").rlike(YEAR_FILE))
            .withColumn("year", year.try_cast("int"))
            .filter(F.col("year").between(first_year, last_year)))


def parse_weather(yearly: DataFrame) -> DataFrame:
    """Decompress the yearly files and type each CSV line with the declared schema."""
    lines = gzip_lines(yearly).filter(F.col("line") != "")
    year = F.regexp_extract("path", YEAR_FILE, 1).try_cast("int").alias("year")
    parsed = lines.select("path", year, F.from_csv("line", WEATHER_SCHEMA).alias("r"))
    return parsed.select("path", "year", F.col("r.station").alias("station"),
                         F.try_to_date(F.col("r.obs_date"), "yyyyMMdd").alias("obs_date"),
                         F.col("r.element").alias("element"), F.col("r.value").alias("value"),
                         F.col("r.mflag").alias("mflag"), F.col("r.qflag").alias("qflag"),
                         F.col("r.sflag").alias("sflag"), F.col("r.obs_time").alias("obs_time"))


WEATHER_COLUMNS = ["path", "year", "station", "obs_date", "element", "value", "mflag", "qflag", "sflag", "obs_time"]


def land_weather(spark: SparkSession, files: DataFrame, table: str, first_year: int = FIRST_YEAR,
                 last_year: int = LAST_YEAR) -> DataFrame:
    """The yearly files within the range as a table partitioned by year; files landed before are not read again."""
    yearly = yearly_weather_files(files, first_year, last_year)
    return refresh(yearly, table, parse_weather, partition_by=("year",)).select(*WEATHER_COLUMNS)


def weather_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of the yearly files 1991 to 2017 as one table partitioned by year."""
    return land_weather(spark, _files(spark, data_dir), _table_dir(spark, data_dir, "weather_by_year"))


def _files_named(files: DataFrame, suffix: str) -> DataFrame:
    return files.filter(F.col("path").endswith(suffix))


# Column spans (1-based, inclusive) of the fixed-width station list.
STATION_SPANS = [("station", 1, 11), ("latitude", 13, 20), ("longitude", 22, 30), ("elevation", 32, 37),
                 ("state", 39, 40), ("name", 42, 71), ("gsn_flag", 73, 75), ("hcn_flag", 77, 79),
                 ("wmo_id", 81, 85)]
NUMERIC_STATION_COLUMNS = {"latitude", "longitude", "elevation"}


def parse_stations(files: DataFrame) -> DataFrame:
    """Stations cut from their fixed-width spans, trimmed; empty spans are null."""
    lines = non_blank(text_lines(_files_named(files, "weather/stations.txt")))
    cols = []
    for name, lo, hi in STATION_SPANS:
        cut = F.trim(F.substring("line", lo, hi - lo + 1))
        cut = F.when(cut != "", cut)
        cols.append((cut.try_cast("double") if name in NUMERIC_STATION_COLUMNS else cut).alias(name))
    return lines.select("path", *cols)


def parse_inventory(files: DataFrame) -> DataFrame:
    """Inventory entries: which element a station records, over which years."""
    lines = non_blank(text_lines(_files_named(files, "weather/inventory.txt")))
    f = F.split(F.trim("line"), r"\s+")
    return lines.select("path", F.get(f, F.lit(0)).alias("station"), F.get(f, F.lit(1)).try_cast("double").alias("latitude"),
                        F.get(f, F.lit(2)).try_cast("double").alias("longitude"), F.get(f, F.lit(3)).alias("element"),
                        F.get(f, F.lit(4)).try_cast("int").alias("first_year"), F.get(f, F.lit(5)).try_cast("int").alias("last_year"))


def weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-width station list as a typed table."""
    return _landed(spark, data_dir, "weather_stations")


def weather_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station inventory as a typed table."""
    return _landed(spark, data_dir, "weather_inventory")


def _folder(path: F.Column, marker: str) -> F.Column:
    return F.regexp_extract(path, f"^(.*/{marker}/)", 1)


def with_stations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Observations with their station's name and position from the station list of the same folder."""
    obs = observations.withColumn("_folder", _folder(F.col("path"), "weather"))
    st = stations.select(_folder(F.col("path"), "weather").alias("_folder"), "station",
                         "name", "latitude", "longitude", "elevation")
    st = st.groupBy("_folder", "station").agg(F.min(F.struct("name", "latitude", "longitude", "elevation")).alias("s"))
    return obs.join(st, ["_folder", "station"], "left").select(
        "path", "year", "station", "obs_date", "element", "value",
        F.col("s.name").alias("name"), F.col("s.latitude").alias("latitude"),
        F.col("s.longitude").alias("longitude"), F.col("s.elevation").alias("elevation"))


def weather_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations enriched with their station's name and position."""
    return with_stations(weather_by_year(spark, data_dir), parse_stations(_files(spark, data_dir)))


def yearly_extremes(observations: DataFrame) -> DataFrame:
    """Highest and lowest TMAX/TMIN reading per station, year and element, with day and row counts."""
    temps = observations.filter(F.col("element").isin("TMAX", "TMIN") & (F.col("value") != MISSING_VALUE))
    return temps.groupBy("station", "year", "element").agg(
        F.max("value").alias("max_value"), F.min("value").alias("min_value"),
        F.count_distinct("obs_date").alias("days"), F.count(F.lit(1)).alias("observations"))


def station_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly temperature extremes per station and element."""
    return yearly_extremes(weather_by_year(spark, data_dir))


# ---------------------------------------------------------------- flight data

AIRPORT_SCHEMA = T.StructType([
    T.StructField("airport_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("iata", T.StringType()), T.StructField("icao", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()), T.StructField("timezone", T.DoubleType()),
    T.StructField("dst", T.StringType()), T.StructField("tz_name", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("source", T.StringType()),
])

AIRLINE_SCHEMA = T.StructType([
    T.StructField("airline_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("alias", T.StringType()), T.StructField("iata", T.StringType()),
    T.StructField("icao", T.StringType()), T.StructField("callsign", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("active", T.StringType()),
])

ROUTE_SCHEMA = T.StructType([
    T.StructField("airline", T.StringType()), T.StructField("airline_id", T.LongType()),
    T.StructField("source_airport", T.StringType()), T.StructField("source_airport_id", T.LongType()),
    T.StructField("dest_airport", T.StringType()), T.StructField("dest_airport_id", T.LongType()),
    T.StructField("codeshare", T.StringType()), T.StructField("stops", T.IntegerType()),
    T.StructField("equipment", T.StringType()),
])


def _csv_rows(files: DataFrame, suffixes: list[str], schema: T.StructType) -> DataFrame:
    cond = None
    for s in suffixes:
        c = F.col("path").endswith(s)
        cond = c if cond is None else cond | c
    lines = non_blank(text_lines(files.filter(cond)))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return lines.select("path", F.from_csv("line", ddl, CSV_OPTIONS).alias("r")).select("path", "r.*")


def parse_airports(files: DataFrame) -> DataFrame:
    """Airports from the plain and the extended file, told apart by path."""
    return _csv_rows(files, ["openflights/airports.dat", "openflights/airports-extended.dat"], AIRPORT_SCHEMA)


def parse_airlines(files: DataFrame) -> DataFrame:
    """Airlines; ``active`` is true for Y, false for N, null otherwise."""
    rows = _csv_rows(files, ["openflights/airlines.dat"], AIRLINE_SCHEMA)
    active = F.when(F.col("active") == "Y", True).when(F.col("active") == "N", False)
    return rows.withColumn("active", active)


def parse_routes(files: DataFrame) -> DataFrame:
    """Routes; codeshare as a flag and equipment as a list of codes."""
    rows = _csv_rows(files, ["openflights/routes.dat"], ROUTE_SCHEMA)
    return rows.withColumn("codeshare", F.coalesce(F.col("codeshare") == "Y", F.lit(False))).withColumn(
        "equipment", F.when(F.col("equipment").isNull() | (F.col("equipment") == ""),
                            F.array().cast("array<string>")).otherwise(F.split("equipment", " ")))


def openflights_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed airports table."""
    return _landed(spark, data_dir, "openflights_airports")


def openflights_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed airlines table."""
    return _landed(spark, data_dir, "openflights_airlines")


def openflights_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed routes table."""
    return _landed(spark, data_dir, "openflights_routes")


def routes_enriched(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Routes with source and destination airport names and countries from the same folder's plain airport file."""
    plain = airports.filter(F.col("path").endswith("openflights/airports.dat"))
    plain = plain.select(_folder(F.col("path"), "openflights").alias("_folder"), "airport_id", "name", "country")
    plain = plain.groupBy("_folder", "airport_id").agg(F.min(F.struct("name", "country")).alias("a"))
    src = plain.select("_folder", F.col("airport_id").alias("source_airport_id"), F.col("a").alias("s"))
    dst = plain.select("_folder", F.col("airport_id").alias("dest_airport_id"), F.col("a").alias("d"))
    r = routes.withColumn("_folder", _folder(F.col("path"), "openflights"))
    r = r.join(src, ["_folder", "source_airport_id"], "left").join(dst, ["_folder", "dest_airport_id"], "left")
    return r.select("path", "airline", "source_airport_id", "dest_airport_id",
                    F.col("s.name").alias("source_name"), F.col("s.country").alias("source_country"),
                    F.col("d.name").alias("dest_name"), F.col("d.country").alias("dest_country"))


def routes_with_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes enriched with their airports' names and countries."""
    files = _files(spark, data_dir)
    return routes_enriched(parse_routes(files), parse_airports(files))


def _route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    routes = parse_routes(_files(spark, data_dir))
    return routes.filter(F.col("source_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull()).select(
        F.col("source_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports over the directed route graph of all route files."""
    ranks = graph.pagerank(_route_edges(spark, data_dir), "src", "dst")
    return ranks.select(F.col("node").alias("airport_id"), "rank")


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected route graph, with component sizes."""
    labels = graph.connected_components(_route_edges(spark, data_dir), "src", "dst")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("airports"))
    return labels.join(sizes, "component").select(F.col("node").alias("airport_id"), "component", "airports")


# ---------------------------------------------------------------- all landed tables

# Tables landed from files whose path ends in one of the suffixes.
LANDED = {
    "weather_stations": (["weather/stations.txt"], parse_stations),
    "weather_inventory": (["weather/inventory.txt"], parse_inventory),
    "openflights_airports": (["openflights/airports.dat", "openflights/airports-extended.dat"], parse_airports),
    "openflights_airlines": (["openflights/airlines.dat"], parse_airlines),
    "openflights_routes": (["openflights/routes.dat"], parse_routes),
}
# Tables landed from the lines of the expanded archives.
ARCHIVED = {
    "movielens_ratings": parse_movielens_ratings,
    "movielens_movies": parse_movielens_movies,
    "movielens_users": parse_movielens_users,
    "movielens_tags": parse_movielens_tags,
}


def refresh_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring all landed tables up to date with the landing folder, and list how many rows each file gives to each table."""
    tables = {name: _landed(spark, data_dir, name) for name in LANDED} | {"weather_by_year": weather_by_year(spark, data_dir)}
    tables |= {name: _from_archives(spark, data_dir, name).withColumnRenamed("archive", "path") for name in ARCHIVED}
    counts = reduce(DataFrame.union, [
        rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "path", "rows")
        for name, rows in tables.items()])
    files = _files(spark, data_dir).select("path", "length", F.col("modificationTime").alias("modified"))
    return counts.join(files, "path").select("table_name", "path", "rows", "length", "modified")


# ---------------------------------------------------------------- download list

def _download_list(spark: SparkSession, data_dir: str) -> DataFrame:
    from feedline.schemas import DOWNLOAD_LIST

    return spark.read.schema(DOWNLOAD_LIST).parquet(table_path(data_dir, "download_list"))


def missing_downloads(wanted: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct (source, destination) pairs whose destination has not landed."""
    return (wanted.select("source", "destination").distinct()
            .join(landed.select(F.col("path").alias("destination")), "destination", "left_anti")
            .select("source", "destination"))


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads still missing from the landing folder; a rerun fetches only these."""
    return missing_downloads(_download_list(spark, data_dir), _files(spark, data_dir).select("path"))


def landing_report(wanted: DataFrame, landed: DataFrame) -> DataFrame:
    """Per listed destination: its source (smallest if listed more than once), whether it landed, size and time."""
    dest = wanted.groupBy("destination").agg(F.min("source").alias("source"))
    files = landed.select(F.col("path").alias("destination"), "length", F.col("modificationTime").alias("modified"))
    return dest.join(files, "destination", "left").select(
        "destination", "source", F.col("length").isNotNull().alias("landed"), "length", "modified")


def manifest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every listed file under its destination name, unless one is there, and report what is present.

    Files lie under the job's folder by their absolute destination. Station, inventory and flight files are landed as tables too.
    """
    wanted, files = _download_list(spark, data_dir), _files(spark, data_dir)
    landing = f"{_table_dir(spark, data_dir, 'landing')}/files"
    listed = files.join(wanted.select(F.col("destination").alias("path")).distinct(), "path", "left_semi")
    land_files(listed, landing).agg(F.count_if("written")).collect()
    for name in LANDED:
        _landed(spark, data_dir, name)
    return landing_report(wanted, files.select("path", "length", "modificationTime"))
