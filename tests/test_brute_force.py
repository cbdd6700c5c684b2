"""Queries without reference SQL, checked against plain Python over the same sample tables."""

import collections
import gzip
import io
import json
import os
import re
import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F

from feedline.plans import changes, downloads, stored, streams


@pytest.fixture(params=["sf0.01", "odd"])
def sample(request, data_root):
    return os.path.join(data_root, request.param)


def files_of(data_dir):
    con = duckdb.connect()
    return con.execute(f"SELECT path, content FROM read_parquet('{data_dir}/download_files.parquet')").fetchall()


def test_approximate_counts_stay_close(spark, sample):
    exact = changes.hopping_distinct_users(spark, sample)
    approx = changes.approx_hopping_distinct_users(spark, sample).withColumnRenamed("users", "est")
    joined = exact.join(approx, ["server_name", "window_start"], "full").collect()
    assert joined
    for r in joined:
        assert r["users"] is not None and r["est"] is not None and r["est"] >= 1
        err = abs(r["est"] - r["users"])
        assert err <= 0.05 * r["users"] or (r["users"] < 40 and err <= 2)


def test_feed_frames_split_into_topic_and_quarantine(spark, sample):
    published = streams.feed_to_topic(spark, sample).collect()
    rejected = streams.feed_rejects(spark, sample).collect()
    with_payload = streams.event_feed_ingest(spark, sample).collect()
    ids = collections.Counter([r["frame_id"] for r in published] + [r["frame_id"] for r in rejected])
    assert set(ids) == {r["frame_id"] for r in with_payload} and max(ids.values()) == 1
    payloads = {r["frame_id"]: json.loads(r["payload"]) for r in with_payload
                if r["frame_id"] in {p["frame_id"] for p in published}}
    for r in published:
        doc = json.loads(r["value"])
        assert list(doc) == [k for k in ["bot", "id", "server_name", "timestamp", "title", "user"] if k in doc]
        assert r["key"] == doc["user"] and r["topic"] == "wiki-changes"
        src = payloads[r["frame_id"]]
        assert all(doc[k] == src[k] for k in doc)
        outside = re.sub(r'"(?:[^"\\]|\\.)*"', "", r["value"])
        assert not re.search(r"\s", outside), r["value"]


def test_create_changes_table_declares_columns(spark, sf001):
    spark.sql("DROP TABLE IF EXISTS wikipedia.changes")
    rows = stored.create_changes_table(spark, sf001).orderBy("position").collect()
    assert [(r["position"], r["column_name"], r["data_type"], r["is_key"]) for r in rows] == [
        (1, "id", "STRING", True), (2, "timestamp", "TIMESTAMP", False), (3, "user", "STRING", False),
        (4, "server_name", "STRING", False), (5, "bot", "STRING", False), (6, "title", "STRING", False)]
    again = stored.create_changes_table(spark, sf001).count()
    assert again == 6
    assert spark.table("wikipedia.changes").count() == spark.read.parquet(os.path.join(sf001, "change_rows.parquet")).count()


def member_lines(data_dir):
    out = collections.defaultdict(list)
    for path, content in files_of(data_dir):
        if not path.endswith(".zip"):
            continue
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for name in z.namelist():
                if name.endswith("/"):
                    continue
                enc = "latin-1" if name.startswith("ml-1m/") else "utf-8"
                text = z.read(name).decode(enc)
                lines = text.split("\n")
                if lines and lines[-1] == "":
                    lines.pop()
                out[(path, name)] = [l[:-1] if l.endswith("\r") else l for l in lines]
    return out


def test_movielens_parsers_against_python(spark, sample):
    lines = member_lines(sample)
    ratings = collections.Counter()
    users = {}
    for (path, name), ls in lines.items():
        if name == "ml-1m/ratings.dat":
            for l in ls:
                if l.strip():
                    u, m, s, t = l.split("::")
                    ratings[(path, int(u), int(m), float(s), int(t))] += 1
        if name == "ml-20m/ratings.csv":
            for l in ls[1:]:
                if l.strip():
                    u, m, s, t = l.split(",")
                    ratings[(path, int(u), int(m), float(s), int(t))] += 1
        if name == "ml-1m/users.dat":
            for l in ls:
                if l.strip():
                    u, g, a, o, z = l.split("::")
                    users[(path, int(u))] = (g, int(a), int(o), z)
    got = collections.Counter(
        (r["archive"], r["user_id"], r["movie_id"], r["rating"], int(r["rated_at"].timestamp()))
        for r in downloads.movielens_ratings(spark, sample).collect())
    assert got == ratings
    got_users = {(r["archive"], r["user_id"]): (r["gender"], r["age"], r["occupation"], r["zip_code"])
                 for r in downloads.movielens_users(spark, sample).collect()}
    assert got_users == users
    stats = {(r["archive"], r["movie_id"]): r for r in downloads.movie_rating_stats(spark, sample).collect()}
    per_movie = collections.defaultdict(list)
    for (path, u, m, s, t), n in ratings.items():
        per_movie[(path, m)] += [(s, t)] * n
    assert set(stats) == set(per_movie)
    for k, vals in per_movie.items():
        assert stats[k]["ratings"] == len(vals)
        assert abs(stats[k]["mean_rating"] - sum(v for v, _ in vals) / len(vals)) < 1e-9
        assert int(stats[k]["first_rated_at"].timestamp()) == min(t for _, t in vals)


def test_weather_queries_against_python(spark, sample):
    obs = collections.Counter()
    stations = {}
    for path, content in files_of(sample):
        name = path.rsplit("/", 1)[-1]
        if path.endswith(".csv.gz") and "/by_year/" in path and 1991 <= int(name[:4]) <= 2017:
            for line in gzip.decompress(content).decode().split("\n"):
                if line:
                    f = line.rstrip("\r").split(",")
                    obs[(f[0], int(name[:4]), f[1], f[2], int(f[3]))] += 1
        if path.endswith("weather/stations.txt"):
            for line in content.decode().split("\n"):
                if line.strip():
                    stations[line[0:11].strip()] = line[41:71].strip() or None
    ext = {(r["station"], r["year"], r["element"]): r for r in downloads.station_yearly_extremes(spark, sample).collect()}
    want = collections.defaultdict(list)
    for (st, y, d, el, v), n in obs.items():
        if el in ("TMAX", "TMIN") and v != -9999:
            want[(st, y, el)] += [(d, v)] * n
    assert set(ext) == set(want)
    for k, vals in want.items():
        r = ext[k]
        assert (r["max_value"], r["min_value"]) == (max(v for _, v in vals), min(v for _, v in vals))
        assert r["days"] == len({d for d, _ in vals}) and r["observations"] == len(vals)
    joined = downloads.weather_with_stations(spark, sample).collect()
    assert len(joined) == sum(obs.values())
    assert all(r["name"] == stations.get(r["station"]) for r in joined)


def test_routes_with_airports_against_python(spark, sample):
    import csv

    airports, routes = {}, []
    for path, content in files_of(sample):
        if path.endswith("openflights/airports.dat"):
            for f in csv.reader(io.StringIO(content.decode())):
                if f:
                    airports[int(f[0])] = (f[1], f[3])
        if path.endswith("openflights/routes.dat"):
            for f in csv.reader(io.StringIO(content.decode())):
                if f:
                    routes.append((None if f[3] == "\\N" else int(f[3]), None if f[5] == "\\N" else int(f[5])))
    got = collections.Counter((r["source_airport_id"], r["dest_airport_id"], r["source_name"], r["dest_country"])
                              for r in downloads.routes_with_airports(spark, sample).collect())
    want = collections.Counter((s, d, airports.get(s, (None, None))[0], airports.get(d, (None, None))[1])
                               for s, d in routes)
    assert got == want


def test_encode_round_trips_real_changes(spark, sample):
    from feedline.functions.changes import with_decoded

    encoded = changes.encode_changes(spark, sample)
    back = with_decoded(encoded.withColumnRenamed("value", "text"), "text")
    fields = ["bot", "id", "server_name", "timestamp", "title", "user"]
    got = sorted(tuple(r[c] for c in ["partition", "offset", *fields]) for r in back.collect())
    want = sorted(tuple(r[c] for c in ["partition", "offset", *fields]) for r in changes.changes(spark, sample).collect())
    assert got == want


def test_zip_scan_against_python(spark, sample):
    want = collections.Counter()
    for (path, name), ls in member_lines(sample).items():
        for i, l in enumerate(ls, start=1):
            want[(path, name, i, l)] += 1
    got = collections.Counter((r["archive"], r["member"], r["line_no"], r["line"])
                              for r in downloads.zip_archive_scan(spark, sample).collect())
    assert got == want


def test_movies_and_tags_against_python(spark, sample):
    import csv

    movies, tags = {}, collections.Counter()

    def title_year(t):
        m = re.fullmatch(r"(.*) \((\d{4})\)", t, flags=re.S)
        return (m.group(1), int(m.group(2))) if m else (t, None)

    for (path, name), ls in member_lines(sample).items():
        if name == "ml-1m/movies.dat":
            for l in ls:
                if l.strip():
                    mid, rest = l.split("::", 1)
                    title, genres = rest.rsplit("::", 1)
                    movies[(path, int(mid))] = (*title_year(title), [] if genres == "(no genres listed)" else genres.split("|"))
        if name == "ml-20m/movies.csv":
            for f in csv.reader(io.StringIO("\n".join(l for l in ls[1:] if l.strip()))):
                movies[(path, int(f[0]))] = (*title_year(f[1]), [] if f[2] == "(no genres listed)" else f[2].split("|"))
        if name == "ml-20m/tags.csv":
            for f in csv.reader(io.StringIO("\n".join(l for l in ls[1:] if l.strip()))):
                tags[(path, int(f[0]), int(f[1]), f[2], int(f[3]))] += 1
    got = {(r["archive"], r["movie_id"]): (r["title"], r["year"], list(r["genres"]))
           for r in downloads.movielens_movies(spark, sample).collect()}
    assert got == movies
    got_tags = collections.Counter((r["archive"], r["user_id"], r["movie_id"], r["tag"], int(r["tagged_at"].timestamp()))
                                   for r in downloads.movielens_tags(spark, sample).collect())
    assert got_tags == tags


def test_flight_tables_against_python(spark, sample):
    import csv

    airports, airlines = collections.Counter(), {}
    for path, content in files_of(sample):
        if not path.endswith(".dat"):
            continue
        text = content.decode()
        if path.endswith(("openflights/airports.dat", "openflights/airports-extended.dat")):
            for f in csv.reader(io.StringIO(text)):
                if f:
                    def num(x, kind):
                        return None if x == "\\N" else kind(x)

                    def txt(x):
                        return None if x == "\\N" else x

                    airports[(path, int(f[0]), txt(f[1]), txt(f[2]), txt(f[3]), txt(f[4]),
                              num(f[6], float), num(f[7], float), num(f[8], int), num(f[9], float), txt(f[11]))] += 1
        if path.endswith("openflights/airlines.dat"):
            for f in csv.reader(io.StringIO(text)):
                if f:
                    airlines[(path, int(f[0]))] = (f[1], {"Y": True, "N": False}.get(f[7]))
    got = collections.Counter((r["path"], r["airport_id"], r["name"], r["city"], r["country"], r["iata"],
                               r["latitude"], r["longitude"], r["altitude"], r["timezone"], r["tz_name"])
                              for r in downloads.openflights_airports(spark, sample).collect())
    assert got == airports
    got_airlines = {(r["path"], r["airline_id"]): (r["name"], r["active"])
                    for r in downloads.openflights_airlines(spark, sample).collect()}
    assert got_airlines == airlines


def test_weather_tables_against_python(spark, sample):
    stations, inventory, obs = {}, collections.Counter(), 0
    for path, content in files_of(sample):
        name = path.rsplit("/", 1)[-1]
        if path.endswith("weather/stations.txt"):
            for line in content.decode().split("\n"):
                if line.strip():
                    cut = lambda a, b: (line[a - 1:b].strip() or None)
                    stations[(path, cut(1, 11))] = (float(cut(13, 20)), float(cut(22, 30)), float(cut(32, 37)),
                                                     cut(39, 40), cut(42, 71), cut(73, 75), cut(77, 79), cut(81, 85))
        if path.endswith("weather/inventory.txt"):
            for line in content.decode().split("\n"):
                if line.strip():
                    f = line.split()
                    inventory[(path, f[0], float(f[1]), float(f[2]), f[3], int(f[4]), int(f[5]))] += 1
        if "/by_year/" in path and path.endswith(".csv.gz") and 1991 <= int(name[:4]) <= 2017:
            obs += sum(1 for line in gzip.decompress(content).decode().split("\n") if line)
    got = {(r["path"], r["station"]): (r["latitude"], r["longitude"], r["elevation"], r["state"], r["name"],
                                       r["gsn_flag"], r["hcn_flag"], r["wmo_id"])
           for r in downloads.weather_stations(spark, sample).collect()}
    assert got == stations
    got_inv = collections.Counter((r["path"], r["station"], r["latitude"], r["longitude"], r["element"],
                                   r["first_year"], r["last_year"]) for r in downloads.weather_inventory(spark, sample).collect())
    assert got_inv == inventory
    by_year = downloads.weather_by_year(spark, sample)
    assert by_year.count() == obs
    assert by_year.filter(F.col("year") != F.year("obs_date")).count() == 0
