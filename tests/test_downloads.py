"""Archive expansion, weather and flight parsing, graph measures and recommendations."""

import collections
import datetime
import gzip
import io
import os
import random
import zipfile

import numpy as np
from pyspark.sql import functions as F

from builders import step_metrics
from feedline.operators import graph, recommend
from feedline.operators.recommend import recommend_unrated
from feedline.plans import downloads as D
from feedline.schemas import FILES
from feedline.session import source_dir, table_path
from feedline.sinks.files import land_files

NOW = datetime.datetime(2024, 2, 1, tzinfo=datetime.timezone.utc)


def files(spark, entries):
    return spark.createDataFrame([(p, NOW, len(b), b) for p, b in entries], FILES)


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_zip_lines_round_trip_and_incremental(spark, scratch):
    # Archive members made up for the test.
    archive = make_zip([("ml-1m/", b""), ("ml-1m/movies.dat", "1::Caf\xe9 (1999)::Drama\r\n2::X::(no genres listed)".encode("latin-1")),
                        ("ml-1m/empty.dat", b""), ("ml-20m/movies.csv", 'movieId,title,genres\n5,"Lord, The (2001)",A|B\n'.encode())])
    got = D.expand_archives(spark, files(spark, [("/l/p/movielens/a.zip", archive)]), scratch)
    rows = sorted((r["member"], r["line_no"], r["line"]) for r in got.collect())
    assert rows == [("ml-1m/movies.dat", 1, "1::Café (1999)::Drama"), ("ml-1m/movies.dat", 2, "2::X::(no genres listed)"),
                    ("ml-20m/movies.csv", 1, "movieId,title,genres"), ("ml-20m/movies.csv", 2, '5,"Lord, The (2001)",A|B')]
    movies = sorted(D.parse_movielens_movies(got).select("movie_id", "title", "year", "genres").collect())
    assert [tuple(m) for m in movies] == [(1, "Café", 1999, ["Drama"]), (2, "X", None, []), (5, "Lord, The", 2001, ["A", "B"])]
    again = D.expand_archives(spark, files(spark, [("/l/p/movielens/a.zip", archive)]), scratch)
    assert again.count() == 4, "an archive already expanded is not expanded again"


def test_weather_years_land_once(spark, scratch):
    def year_file(y):
        return gzip.compress(f"S1,{y}0101,TMAX,100,,,E,\nS1,{y}0102,TMAX,-9999,,,E,0700\n".encode())
    entries = [(f"/l/p/weather/by_year/{y}.csv.gz", year_file(y)) for y in (1990, 1991, 1992, 2017, 2018)]
    first = D.land_weather(spark, files(spark, entries[:3]), scratch)
    assert sorted(r["year"] for r in first.select("year").distinct().collect()) == [1991, 1992]
    both = D.land_weather(spark, files(spark, entries), scratch)
    assert both.count() == 6
    row = both.filter((F.col("year") == 2017) & (F.col("value") == -9999)).first()
    assert row["obs_date"] == datetime.date(2017, 1, 2) and row["obs_time"] == "0700" and row["mflag"] is None


def test_station_spans(spark):
    # Station lines made up for the test.
    text = ("ZXA0000000   -9.4833  142.6457 -999.9 QX SKEDOR                                      \n"
            "ZXB0000001   -5.0426   93.9859 1146.8    ZEFEN  JOTI                    GSN HCN 12345\n"
            "ZXC0000002   1.0000    2.0000\n")
    rows = D.parse_stations(files(spark, [("/l/p/weather/stations.txt", text.encode())])).orderBy("station").collect()
    assert rows[0]["elevation"] == -999.9 and rows[0]["state"] == "QX" and rows[0]["name"] == "SKEDOR"
    assert rows[1]["state"] is None and rows[1]["name"] == "ZEFEN  JOTI" and rows[1]["wmo_id"] == "12345"
    assert rows[1]["gsn_flag"] == "GSN" and rows[1]["hcn_flag"] == "HCN"
    assert rows[2]["elevation"] is None and rows[2]["name"] is None


def test_flight_csv_quirks(spark):
    # Flight rows made up for the test, with quoting and null-marker quirks.
    airlines = '-1,"Unknown",\\N,"-","N/A",\\N,\\N,"Y"\n2,"A, B Air","","X","Y","C","Ka","N"\n3,"Z",\\N,\\N,\\N,\\N,\\N,""\n'
    routes = "SU,5,WIF,\\N,XXA,1,,0,\nGX,4,XXA,1,DZV,11,Y,0,765 324\n"
    fs = files(spark, [("/l/p/openflights/airlines.dat", airlines.encode()), ("/l/p/openflights/routes.dat", routes.encode())])
    a = {r["airline_id"]: r for r in D.parse_airlines(fs).collect()}
    assert a[-1]["alias"] is None and a[-1]["active"] is True
    assert a[2]["name"] == "A, B Air" and a[2]["alias"] == "" and a[2]["active"] is False
    assert a[3]["active"] is None
    r = {r["airline"]: r for r in D.parse_routes(fs).collect()}
    assert r["SU"]["source_airport_id"] is None and r["SU"]["codeshare"] is False and r["SU"]["equipment"] == []
    assert r["GX"]["codeshare"] is True and r["GX"]["equipment"] == ["765", "324"]


def brute_pagerank(edges, d=0.85):
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.zeros(n)
        for s, t in edges:
            nxt[idx[t]] += r[idx[s]] / out[idx[s]]
        nxt = (1 - d) / n + d * (nxt + r[out == 0].sum() / n)
        if np.abs(nxt - r).sum() < 1e-14:
            return dict(zip(nodes, nxt))
        r = nxt
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(30), rnd.randrange(30)) for _ in range(90)] + [(3, 3), (4, 5), (4, 5), (40, 41)]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = {r["node"]: r["rank"] for r in graph.pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[n] - want[n]) <= 1e-4 * want[n] for n in want)


def test_components_match_union_find(spark):
    rnd = random.Random(2)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)] + [(500, 500), (7, 600)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in {x for e in edges for x in e}:
        groups.setdefault(find(n), set()).add(n)
    want = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got == want


def test_recommendations_beat_the_mean_on_held_out_ratings(spark):
    # Ratings made up for the test: two taste groups that agree within a group.
    rnd = random.Random(4)
    rows = []
    for u in range(60):
        group = u % 2
        for m in range(40):
            if rnd.random() < 0.5:
                liked = (m % 2) == group
                rows.append(("a.zip", u, m, float(5 if liked else 1), NOW))
    ratings = spark.createDataFrame(rows, "archive STRING, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP")
    train, test = ratings.randomSplit([0.8, 0.2], seed=1)
    recs = recommend_unrated(train, k=5)
    rated = {(r["user_id"], r["movie_id"]) for r in train.collect()}
    got = recs.collect()
    assert got and all((r["user_id"], r["movie_id"]) not in rated for r in got)
    assert all(r["rank"] <= 5 for r in got)
    liked = sum(1 for r in got if (r["movie_id"] % 2) == (r["user_id"] % 2))
    assert liked / len(got) > 0.9
    from feedline.operators.recommend import fit_als
    model = fit_als(train)
    scored = model.transform(test.select(F.col("user_id").cast("int").alias("user"),
                                         F.col("movie_id").cast("int").alias("item"), "rating")).toPandas()
    mean = train.agg(F.avg("rating")).first()[0]
    rmse = float(np.sqrt(((scored["prediction"] - scored["rating"]) ** 2).mean()))
    base = float(np.sqrt(((mean - scored["rating"]) ** 2).mean()))
    assert rmse < 0.5 * base


def test_heavy_raters_still_get_unrated_top_k(spark):
    # Ratings made up for the test: one user rated almost every movie.
    rnd = random.Random(9)
    rows = [("a.zip", u, m, float(rnd.randint(1, 5)), NOW) for u in range(40) for m in range(30) if rnd.random() < 0.2]
    rows += [("a.zip", 99, m, float(rnd.randint(1, 5)), NOW) for m in range(27)]
    ratings = spark.createDataFrame(rows, "archive STRING, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP")
    recs = recommend_unrated(ratings, k=3).collect()
    heavy = sorted(r["movie_id"] for r in recs if r["user_id"] == 99)
    assert heavy == [27, 28, 29]
    rated = {(r[1], r[2]) for r in rows}
    per_user = collections.Counter(r["user_id"] for r in recs)
    assert all((r["user_id"], r["movie_id"]) not in rated for r in recs)
    assert all(n == 3 for n in per_user.values())


def test_candidates_do_not_grow_with_what_heavy_raters_rated(spark):
    # Ratings made up for the test: one user in ten rated most of the movies, the others two each.
    rows = [("a.zip", u, (7 * u + m) % 80, float(1 + (u + m) % 5), NOW) for u in range(100) for m in range(2 if u % 10 else 60)]
    ratings = spark.createDataFrame(rows, "archive STRING, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        recs = recommend_unrated(ratings, k=3)
        assert len(recs.collect()) == 3 * 100
        assert max(step_metrics(recs, "numOutputRows")) <= len(rows) + 3 * 100
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_recommendations_do_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    # Ratings made up for the test.
    rnd = random.Random(5)
    rows = [("a.zip", u, m, float(rnd.randint(1, 5)), NOW) for u in range(30) for m in range(25) if rnd.random() < 0.4]
    ratings = spark.createDataFrame(rows, "archive STRING, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP")
    model = recommend.fit_als(ratings)
    top = lambda: sorted((r["user_id"], r["rank"], r["movie_id"]) for r in recommend._top_unrated(model, ratings, 4).collect())
    whole = top()
    monkeypatch.setattr(recommend, "BLOCK_USERS", 7)
    monkeypatch.setattr(recommend, "BLOCK_MOVIES", 6)
    assert len(whole) == 4 * 30 and top() == whole


def test_listed_files_land_under_their_names_once(spark, sf001, scratch):
    data = files(spark, [("/l/a.txt", b"one"), ("/l/deep/er/b.zip", bytes(range(256)) * 9), ("/l/../../c", b""), ("/l/empty", None or b"")])
    assert {(r.path, r.written) for r in land_files(data, scratch).collect()} == {(p, True) for p in ("/l/a.txt", "/l/deep/er/b.zip", "/l/../../c", "/l/empty")}
    changed = files(spark, [("/l/a.txt", b"two"), ("/l/new", b"new")])
    before = os.stat(f"{scratch}/l/a.txt").st_mtime_ns
    assert {(r.path, r.written) for r in land_files(changed, f"file://{scratch}").collect()} == {("/l/a.txt", False), ("/l/new", True)}
    found = {os.path.relpath(os.path.join(d, f), scratch): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(scratch) for f in names}
    assert found == {"l/a.txt": b"one", "l/deep/er/b.zip": bytes(range(256)) * 9, "c": b"", "l/empty": b"", "l/new": b"new"}
    assert os.stat(f"{scratch}/l/a.txt").st_mtime_ns == before

    report = D.manifest_ingest(spark, sf001).collect()
    home = f"{source_dir(spark, 'landing', table_path(sf001, 'download_files'))}/files".removeprefix("file:")
    landed = {r.path: bytes(r.content) for r in spark.read.parquet(f"{sf001}/download_files.parquet").collect()}
    for r in report:
        assert os.path.exists(home + r.destination) == r.landed
        assert not r.landed or open(home + r.destination, "rb").read() == landed[r.destination]
