"""Offline recommendations: rating models, factor scoring and item similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmrank.operators import collaborative as cf
from filmrank.operators import similarity as sim
from filmrank.operators.co_rating import co_rated_neighbours
from filmrank.operators.ranking import flatten_recs, nest_recs
from filmrank.plans import sql_text
from filmrank.session import materialize, table_path, work_dir
from filmrank.sources.tables import load, write_clustered, write_table


def _ratings(spark, folder):
    return load(spark, folder, "movie_ratings")


def _factors(spark, folder):
    return load(spark, folder, "user_factors"), load(spark, folder, "movie_factors")


def train_als(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ALS (rank 50, 5 iterations, reg 0.01, seed 42) on every stored rating.

    Returns both factor sides as ``(side, id, features)``.
    """
    model = cf.train_als(_ratings(spark, folder))
    users = cf.user_factors(model).select(F.lit("user").alias("side"), F.col("uid").alias("id"), "features")
    movies = cf.item_factors(model).select(F.lit("movie").alias("side"), F.col("mid").alias("id"), "features")
    return users.unionByName(movies)


def als_item_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The movie side of the ALS model trained on every stored rating."""
    return cf.item_factors(cf.train_als(_ratings(spark, folder)))


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored-factor prediction for every distinct rated pair with both factors."""
    users, movies = _factors(spark, folder)
    return cf.predict_distinct_pairs(_ratings(spark, folder), users, movies)


def prediction_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored rating with its stored-factor prediction."""
    users, movies = _factors(spark, folder)
    return cf.join_predictions(_ratings(spark, folder), users, movies)


def factor_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """``(n, rmse)`` of the stored factors against the stored ratings."""
    users, movies = _factors(spark, folder)
    return cf.rmse(cf.join_predictions(_ratings(spark, folder), users, movies))


def user_movie_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating user crossed with every rated movie."""
    return cf.user_movie_pairs(_ratings(spark, folder))


def _rated_factors(spark, folder):
    users, movies = _factors(spark, folder)
    return cf.rated_users_and_movies(_ratings(spark, folder), users, movies)


def user_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating user's 20 best positive stored-factor predictions."""
    users, movies = _rated_factors(spark, folder)
    return cf.user_recs(users, movies, 20)


def user_recs_lists(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The stored-factor top 20 per user, written as one ordered list per user."""
    users, movies = _rated_factors(spark, folder)
    lists = nest_recs(cf.user_recs(users, movies, 20), "uid")
    location = table_path(store or work_dir(spark, "user_recs"), "user_recs")
    write_table(lists, location)
    return spark.read.parquet(location)


def split_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored rating tagged ``train`` (80%) or ``test`` (20%), seed 42."""
    return cf.split_ratings(_ratings(spark, folder), (0.8, 0.2), 42)


def movie_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of distinct movies with stored factors."""
    return sim.movie_pairs(load(spark, folder, "movie_factors"))


def item_similarities(spark: SparkSession, folder: str) -> DataFrame:
    """Movie pairs whose stored factor cosine is above 0.6."""
    return sim.item_similarities(load(spark, folder, "movie_factors"), 0.6)


def movie_neighbour_lists(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Factor-cosine neighbour lists, written laid out for lookup by mid."""
    location = table_path(store or work_dir(spark, "movie_recs"), "movie_recs")
    sim.write_similar_movies(load(spark, folder, "movie_factors"), location, 0.6)
    return spark.read.parquet(location)


def approx_item_similarities(spark: SparkSession, folder: str) -> DataFrame:
    """Movie pairs above 0.6 found by signature bands and verified exactly."""
    return sim.approx_item_similarities(load(spark, folder, "movie_factors"), 0.6)


def offline_recs_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Train ALS on stored ratings; write user top-20 lists and movie neighbour lists.

    ``user_recs`` holds each user's 20 best positive predictions and
    ``movie_recs`` each movie's neighbours by factor cosine above 0.6,
    uncapped; each write replaces the previous table.  Returns the user
    lists as ranked rows.
    """
    store = store or work_dir(spark, "offline")
    model = cf.train_als(_ratings(spark, folder))
    # store the factors once so both outputs start from written data, not
    # from the fit's lineage
    write_table(cf.user_factors(model), table_path(store, "user_factors"))
    write_table(cf.item_factors(model), table_path(store, "movie_factors"))
    users = spark.read.parquet(table_path(store, "user_factors"))
    movies = spark.read.parquet(table_path(store, "movie_factors"))
    user_lists = nest_recs(cf.user_recs(users, movies, 20), "uid")
    write_table(user_lists, table_path(store, "user_recs"))
    sim.write_similar_movies(movies, table_path(store, "movie_recs"), 0.6)
    return flatten_recs(spark.read.parquet(table_path(store, "user_recs")), "uid")


def co_rating_recs_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each movie's 20 nearest by the people who rated both, without a model.

    ``movie_recs`` holds one ordered list per movie.  Returns the neighbours as
    ``(mid, rank, sim_mid, common, sim)``.
    """
    store = store or work_dir(spark, "co_rating")
    ranked = materialize(co_rated_neighbours(_ratings(spark, folder)))
    lists = nest_recs(ranked, "mid", item="sim_mid", score="sim")
    write_clustered(lists, table_path(store, "movie_recs"), ["mid"], computed=True)
    return ranked


def als_tuning_job(spark: SparkSession, folder: str, ranks=(20, 50, 100), regs=(0.001, 0.01, 0.1),
                   max_iter: int = 50) -> DataFrame:
    """Hold-out RMSE of a 3x3 ALS grid on a seeded 80/20 split; marks the best row."""
    tagged = cf.split_ratings(_ratings(spark, folder).select("uid", "mid", "score"), (0.8, 0.2), 42)
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    return cf.tune_als(train, test, ranks, regs, max_iter)


# Result SQL (DuckDB, views named as the stored tables) stating what the
# queries above return.
PREDICT_RATINGS_SQL = """
SELECT p.uid, p.mid, list_dot_product(u.features, m.features) AS prediction
FROM (SELECT DISTINCT uid, mid FROM movie_ratings) p
JOIN user_factors u ON u.uid = p.uid JOIN movie_factors m ON m.mid = p.mid"""
PREDICTION_JOIN_SQL = """
SELECT r.uid, r.mid, r.score, list_dot_product(u.features, m.features) AS prediction
FROM movie_ratings r JOIN user_factors u ON u.uid = r.uid JOIN movie_factors m ON m.mid = r.mid"""
FACTOR_RMSE_SQL = f"SELECT count(*) AS n, sqrt(avg((score - prediction) ^ 2)) AS rmse FROM ({PREDICTION_JOIN_SQL})"
USER_MOVIE_PAIRS_SQL = """
SELECT u.uid, m.mid FROM (SELECT DISTINCT uid FROM movie_ratings) u
CROSS JOIN (SELECT DISTINCT mid FROM movie_ratings) m"""
_SCORES = """
SELECT u.uid, m.mid, list_dot_product(u.features, m.features) AS score
FROM (SELECT * FROM user_factors WHERE uid IN (SELECT uid FROM movie_ratings)) u
CROSS JOIN (SELECT * FROM movie_factors WHERE mid IN (SELECT mid FROM movie_ratings)) m"""
USER_RECS_SQL = f"""
SELECT uid, rank, mid, score FROM (
  SELECT uid, mid, score, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS INT) AS rank
  FROM ({_SCORES}) WHERE score > 0) WHERE rank <= 20"""
USER_RECS_LISTS_SQL = sql_text.nested(f"({USER_RECS_SQL})", "uid")
MOVIE_PAIRS_SQL = "SELECT a.mid, b.mid AS sim_mid FROM movie_factors a JOIN movie_factors b ON a.mid <> b.mid"
ITEM_SIMILARITIES_SQL = """
SELECT mid, sim_mid, sim FROM (
  SELECT a.mid, b.mid AS sim_mid,
         list_dot_product(a.features, b.features)
           / (sqrt(list_dot_product(a.features, a.features)) * sqrt(list_dot_product(b.features, b.features))) AS sim
  FROM movie_factors a JOIN movie_factors b ON a.mid <> b.mid
  WHERE list_dot_product(a.features, a.features) > 0 AND list_dot_product(b.features, b.features) > 0
) WHERE sim > 0.6"""
MOVIE_NEIGHBOUR_LISTS_SQL = f"""
SELECT mid, list(struct_pack(mid := CAST(sim_mid AS BIGINT), score := sim) ORDER BY sim DESC, sim_mid) AS recs
FROM ({ITEM_SIMILARITIES_SQL}) GROUP BY mid"""
CO_RATING_RECS_JOB_SQL = """
WITH rated AS (SELECT DISTINCT uid, mid FROM movie_ratings),
raters AS (SELECT mid, count(*) AS n FROM rated GROUP BY mid),
pairs AS (SELECT a.mid, b.mid AS sim_mid, count(*) AS common FROM rated a JOIN rated b ON a.uid = b.uid AND a.mid <> b.mid GROUP BY a.mid, b.mid),
ranked AS (
  SELECT p.mid, p.sim_mid, p.common, p.common / sqrt(a.n * b.n) AS sim,
         row_number() OVER (PARTITION BY p.mid ORDER BY p.common * p.common / b.n DESC, p.sim_mid) AS rank
  FROM pairs p JOIN raters a ON a.mid = p.mid JOIN raters b ON b.mid = p.sim_mid)
SELECT mid, CAST(rank AS INT) AS rank, sim_mid, common, sim FROM ranked WHERE rank <= 20"""
