"""Hand-built boundary cases: months, parsing, cosine, RMSE, TF-IDF, priority."""

from __future__ import annotations


import pytest

from filmrank import schemas
from filmrank.functions.time import year_month
from filmrank.operators import collaborative as cf
from filmrank.operators import content as ct
from filmrank.operators import realtime as rt
from filmrank.operators import statistics as st
from filmrank.sources import uploads
from filmrank.sources.lists import read_recent_ratings
from filmrank.sources.messages import malformed_messages, parse_rating_events


def test_year_month_boundaries_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(1260759144,), (1262303999,), (1262304000,)], "t bigint")
        got = [r[0] for r in df.select(year_month("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["200912", "200912", "201001"]


def test_sql_surface_registers_change_date(spark):
    ratings = spark.createDataFrame([(1, 31, 2.5, 1262303999), (1, 31, 3.0, 1262304000)], schemas.RATINGS)
    st.register_sql(spark, ratings)
    got = sorted(tuple(r) for r in spark.sql("SELECT yearmonth, mid FROM ratingOfMonth").collect())
    assert got == [("200912", 31), ("201001", 31)]
    assert spark.sql("SELECT changeDate(1260759144)").first()[0] == "200912"


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.UPLOAD_LINES)


def test_rating_lines(spark):
    lines = _lines(spark, [
        ("d/ratings.csv", 1, "userId,movieId,rating,timestamp"),
        ("d/ratings.csv", 2, "1,31,2.5,1260759144"),
        ("d/ratings.csv", 3, "1,31,2.5,1260759144,extra"),
        ("d/ratings.csv", 4, "1,31,2.5"),
        ("d/ratings.csv", 5, " 445 , 383 ,4.0, 1782659217\r"),
        ("d/ratings.csv", 6, "360,257,four,1782686219"),
        ("d/ratings.csv", 7, "1,31,2.5,123.0"),
        ("d/ratings.csv", 8, ""),
        ("d/notes.txt", 1, "anything"),
    ])
    good = {r.line_no: (r.uid, r.mid, r.score, r.timestamp) for r in uploads.parse_rating_lines(lines).collect()}
    assert good == {2: (1, 31, 2.5, 1260759144), 3: (1, 31, 2.5, 1260759144), 5: (445, 383, 4.0, 1782659217)}
    bad = {(r.file_name, r.line_no) for r in uploads.malformed_lines(lines).collect()}
    assert bad == {("d/ratings.csv", n) for n in (1, 4, 6, 7, 8)} | {("d/notes.txt", 1)}


def test_tag_and_movie_lines(spark):
    movie = ("260^Star Wars: Episode IV - A New Hope (1977)^Princess Leia is captured^121 minutes^"
             "September 21, 2004^1977^English^Action|Adventure|Sci-Fi^Mark Hamill|Harrison Ford^")
    lines = _lines(spark, [
        ("movies.csv", 1, movie),
        ("movies.csv", 2, "x^short"),
        ("tags.csv", 1, "15,1955, dentist ,1193435061"),
        ("tags.csv", 2, "15,1955,dark, funny,1193435061"),
    ])
    movies = uploads.parse_movie_lines(lines).collect()
    assert len(movies) == 1 and movies[0].mid == 260 and movies[0].directors == ""
    assert movies[0].genres == "Action|Adventure|Sci-Fi"
    tags = uploads.parse_tag_lines(lines).collect()
    assert [(t.tag, t.line_no) for t in tags] == [("dentist", 1)]


def test_messages_dedupe_and_quarantine(spark):
    rows = [("t", 0, 1, "k", "1|31|2.5|1260759144", None),
            ("t", 0, 1, "k", "1|31|2.5|1260759144", None),
            ("t", 0, 2, None, " 2 | 7 | 4 | 5 |x", None),
            ("t", 1, 1, None, "1|31|five|1", None),
            ("t", 1, 2, None, None, None)]
    messages = spark.createDataFrame(rows, schemas.RATING_MESSAGES)
    events = sorted((r.kafka_partition, r.kafka_offset, r.uid, r.mid, r.score, r.timestamp)
                    for r in parse_rating_events(messages).collect())
    assert events == [(0, 1, 1, 31, 2.5, 1260759144), (0, 2, 2, 7, 4.0, 5)]
    assert sorted((r.kafka_partition, r.kafka_offset) for r in malformed_messages(messages).collect()) == [
        (1, 1), (1, 2)]


def test_recent_lists(spark):
    lists = spark.createDataFrame([
        ("uid:1", ["31:2.5", " 32 : 4 ", "x31:4", "31:", "33:1.5"]),
        ("user:2", ["1:1"]), ("uid:3", None), ("uid:4", []),
        ("uid:5", [f"{i}:3" for i in range(30)]),
    ], schemas.RECENT_LISTS)
    got = read_recent_ratings(lists, 20).collect()
    user1 = sorted((r.pos, r.mid, r.score) for r in got if r.uid == 1)
    assert user1 == [(1, 31, 2.5), (2, 32, 4.0), (5, 33, 1.5)]
    assert {r.uid for r in got} == {1, 5}
    assert max(r.pos for r in got if r.uid == 5) == 20


def test_rmse_example(spark):
    ratings = spark.createDataFrame([(1, 10, 4.0, 0), (1, 20, 3.0, 0), (2, 10, 5.0, 0), (3, 30, 1.0, 0)],
                                    schemas.RATINGS)
    # factors chosen so that the dot products are the predictions 3.5, 4.0 and 5.0
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], schemas.USER_FACTORS)
    movies = spark.createDataFrame([(10, [3.5, 5.0]), (20, [4.0, 0.0])], schemas.MOVIE_FACTORS)
    joined = cf.join_predictions(ratings, users, movies)
    row = cf.rmse(joined).first()
    assert row.n == 3 and round(row.rmse, 6) == 0.645497


def test_tfidf_example(spark):
    movies = spark.createDataFrame([(1, "Action|Adventure|Sci-Fi"), (2, "Action|Drama"), (3, "Drama"),
                                    (4, "Action|Comedy")], "mid bigint, genres string")
    features = {r.mid: r.features for r in ct.content_features(movies).collect()}
    assert round(features[2][27], 6) == 0.510826 and round(features[2][40], 6) == 0.223144
    assert round(features[1][19], 6) == 0.916291 and round(features[1][46], 6) == 0.916291
    pairs = sorted((r.mid, r.sim_mid, round(r.sim, 6)) for r in ct.content_similarities(movies).collect())
    assert pairs == [(2, 3, 0.916383), (3, 2, 0.916383)]


def test_tokenizer_rules(spark):
    movies = spark.createDataFrame([(1, "Sci-Fi| Drama"), (2, ""), (3, "  "), (4, "(no genres listed)")],
                                   "mid bigint, genres string")
    got = {}
    for r in ct.tokenize(movies).collect():
        got.setdefault(r.mid, []).append((r.pos, r.token))
    assert sorted(got[1]) == [(1, "sci-fi"), (2, ""), (3, "drama")]
    assert got[2] == [(1, "")]
    assert 3 not in got
    assert [t for _, t in sorted(got[4])] == ["(no", "genres", "listed)"]


def _priority_inputs(spark):
    edges = spark.createDataFrame(
        [(10, 11, .95), (10, 20, .90), (10, 30, .80), (10, 40, .65),
         (20, 10, .90), (20, 12, .80), (20, 11, .75), (20, 13, .70),
         (30, 14, .90), (30, 10, .80), (30, 12, .72), (40, 10, .65)], "mid bigint, sim_mid bigint, sim double")
    ratings = spark.createDataFrame([(1, 11, 4.0, 100), (1, 12, 3.0, 101), (1, 13, 5.0, 102), (1, 14, 1.0, 103)],
                                    schemas.RATINGS)
    return edges, ratings


def test_priority_example(spark):
    edges, ratings = _priority_inputs(spark)
    events = spark.createDataFrame([(0, 1, 1, 10, 5.0, 200)],
                                   "kafka_partition int, kafka_offset bigint, uid bigint, mid bigint, "
                                   "score double, timestamp bigint")
    got = {r.mid: round(r.score, 6) for r in rt.realtime_recs(events, ratings, edges).collect()}
    assert got == {20: 3.60103, 30: 2.052303}


def test_newest_event_decides_and_late_event_only_joins_history(spark):
    edges, ratings = _priority_inputs(spark)
    schema = ("kafka_partition int, kafka_offset bigint, uid bigint, mid bigint, score double, "
              "timestamp bigint")
    # the later-arriving event (offset 2) carries an older timestamp: it is late
    events = spark.createDataFrame([(0, 1, 1, 99, 4.0, 300), (0, 2, 1, 10, 5.0, 250)], schema)
    assert rt.realtime_recs(events, ratings, edges).count() == 0
    latest = rt.latest_events(events).first()
    assert (latest.mid, latest.kafka_offset) == (99, 1)


def test_file_readers_number_lines_and_honour_on_error(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    # made-up rating lines for the test, one of them malformed
    (folder / "ratings.csv").write_text("uid,mid,rating,ts\n1,31,2.5,1260759144\n2,32,four,1\n3,33,4,5\n")
    with pytest.raises(uploads.MalformedInputError):
        uploads.read_ratings(spark, str(folder / "ratings.csv"), header=True)
    kept = uploads.read_ratings(spark, str(folder / "ratings.csv"), on_error="drop", header=True).collect()
    assert sorted((r.uid, r.mid) for r in kept) == [(1, 31), (3, 33)]
    lines = uploads.read_upload_lines(spark, str(folder / "ratings.csv")).collect()
    assert sorted((r.line_no, r.line) for r in lines)[2] == (3, "2,32,four,1")


def test_year_month_in_another_zone(spark):
    df = spark.createDataFrame([(1262303999,), (1262300400,)], "t bigint")
    got = [r[0] for r in df.select(year_month("t", "Asia/Tokyo")).collect()]
    assert got == ["201001", "201001"]


def test_load_from_raw_files(spark, tmp_path):
    from filmrank.plans.ingest import load_files_job
    drop = tmp_path / "drop"
    drop.mkdir()
    # a made-up drop for the test
    (drop / "movies.csv").write_text("7^Seven^d^1 minutes^x^1999^en^Drama|Crime^a^b\n8^bad\n")
    (drop / "ratings.csv").write_text("userId,movieId,rating,timestamp\n1,7,4.5,100\n")
    (drop / "tags.csv").write_text("userId,movieId,tag,timestamp\n1,7, noir ,100\n2,7,Noir,101\n")
    docs = load_files_job(spark, str(drop), store=str(tmp_path / "store")).collect()
    assert [(d.mid, d.tags) for d in docs] == [(7, "Noir|noir")]
    quarantined = spark.read.parquet(str(tmp_path / "store" / "quarantined_lines")).count()
    assert quarantined == 3


def test_typed_fields_and_has_genre(spark):
    from filmrank.functions import typed_fields
    df = spark.createDataFrame([(" 1 | 31 |2.5| x ",), ("a|31|2.5|x",), ("1|2",)], "v string")
    got = [tuple(r) for r in df.select(*typed_fields("v", "|", schemas.RATINGS)).collect()]
    assert got == [(1, 31, 2.5, None), (None, 31, 2.5, None), (1, 2, None, None)]
    movies = spark.createDataFrame([(1, "Melodrama"), (2, ""), (3, None), (4, "ACTION")], "mid bigint, genres string")
    hits = sorted(r.mid for r in movies.where(st.has_genre("genres", "drama") | st.has_genre("genres", "Action"))
                  .collect())
    assert hits == [1, 4]


def test_positive_predictions_and_model_recs(spark):
    preds = spark.createDataFrame([(1, 1, 0.0), (1, 2, 0.5), (1, 3, -1.0)], "uid bigint, mid bigint, prediction double")
    assert [r.mid for r in cf.positive_predictions(preds).collect()] == [2]
    ratings = spark.createDataFrame([(u, m, float((u + m) % 5 + 1), 0) for u in range(1, 6) for m in range(1, 8)],
                                    schemas.RATINGS)
    model = cf.train_als(ratings, rank=3, max_iter=3)
    recs = cf.model_user_recs(model, 4).collect()
    per_user = {}
    for r in recs:
        per_user.setdefault(r.uid, []).append((r.rank, r.score))
    assert all(len(v) <= 4 and [s for _, s in sorted(v)] == sorted((s for _, s in v), reverse=True)
               for v in per_user.values())


def test_unhashed_term_counts_and_strict_messages(spark):
    movies = spark.createDataFrame([(1, "Drama|Drama|Comedy")], "mid bigint, genres string")
    got = {(r.term, r.tf) for r in ct.term_frequencies(movies, None).collect()}
    assert got == {("drama", 2.0), ("comedy", 1.0)}
    bad = spark.createDataFrame([("t", 0, 1, None, "1|2|x|3", None)], schemas.RATING_MESSAGES)
    with pytest.raises(ValueError):
        parse_rating_events(bad, on_error="fail")
    assert parse_rating_events(bad).count() == 0
