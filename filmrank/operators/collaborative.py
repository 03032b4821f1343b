"""Collaborative filtering: ALS training, factor scoring and evaluation.

Everything downstream of training takes factor tables ``(uid, features)``
and ``(mid, features)``, so stored models and freshly trained ones are
scored by the same code.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from filmrank.functions.vectors import dot
from filmrank.operators.alternating import fit_factors
from filmrank.operators.blocks import id_product, top_products
from filmrank.operators.ranking import rank_within
from filmrank.session import materialize, shared_dir

RANK, MAX_ITER, REG, SEED = 50, 5, 0.01, 42
USER_RECS_K = 20


class FactorModel(NamedTuple):
    """A fitted model: ``(id, features)`` of users and of movies, in single precision."""

    userFactors: DataFrame
    itemFactors: DataFrame


def als_blocks(rows: int, cores: int, per_core: int = 2, most: int = 5_000_000, least: int = 10) -> int:
    """Blocks of users, and of items, that a fit over ``rows`` ratings works on at once.

    ``per_core`` for each core if each gets 50,000 ratings, and more where a block
    would exceed ``most``; small fits keep ``least``.
    """
    return max(least, min(per_core * cores, rows // 50_000), -(-rows // most))


def _given(column: str, kind: str):
    """A column that must have a value in each row."""
    value = F.when(~F.isnan(column), F.col(column))
    return F.coalesce(value, F.raise_error(F.lit(f"a rating has no {column}"))).cast(kind).alias(column)


def train_als(ratings: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG,
              seed: int = SEED, checkpoint_interval: int = 10) -> FactorModel:
    """Explicit-feedback matrix factorisation on ``(uid, mid, score)`` by alternating least squares.

    Ids must fit 32 bits, and no value may be null.  The regularisation of a user or movie
    grows with its number of ratings.  Long fits write their vectors to the session's shared
    checkpoint folder every ``checkpoint_interval`` iterations and survive lost executors.
    """
    # each vector goes to every block that needs it, so there are few: one for each core, or the same number more
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    blocks = als_blocks(ratings.count(), cores, per_core=1, most=20_000_000, least=1)
    blocks = blocks if blocks < cores else -(-blocks // cores) * cores
    data = ratings.select(_given("uid", "int"), _given("mid", "int"), _given("score", "float"))
    return FactorModel(*fit_factors(data, rank, max_iter, reg, seed, blocks, checkpoint_interval))


def user_factors(model: FactorModel) -> DataFrame:
    """``(uid, features)`` of a model, widened to double."""
    return model.userFactors.select(F.col("id").cast("bigint").alias("uid"),
                                    F.col("features").cast("array<double>").alias("features"))


def item_factors(model: FactorModel) -> DataFrame:
    """``(mid, features)`` of a model, widened to double without change."""
    return model.itemFactors.select(F.col("id").cast("bigint").alias("mid"),
                                    F.col("features").cast("array<double>").alias("features"))


def predict(users: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score ``(uid, mid, ...)`` rows by the factor dot product.

    Rows whose user or movie has no factors drop out (inner joins).
    """
    u = users.select("uid", F.col("features").alias("uf"))
    m = items.select("mid", F.col("features").alias("mf"))
    joined = pairs.join(u, "uid").join(m, "mid")
    return joined.withColumn("prediction", dot("uf", "mf")).drop("uf", "mf")


def predict_distinct_pairs(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """One prediction per distinct rated ``(uid, mid)``."""
    pairs = ratings.select("uid", "mid").distinct()
    return predict(users, items, pairs).select("uid", "mid", "prediction")


def join_predictions(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Each rating with the prediction for its pair; a pair rated k times gives k rows."""
    return predict(users, items, ratings.select("uid", "mid", "score")).select(
        "uid", "mid", "score", "prediction")


def positive_predictions(preds: DataFrame, col: str = "prediction") -> DataFrame:
    """Predictions strictly above 0."""
    return preds.where(F.col(col) > 0)


def model_user_recs(model: FactorModel, k: int = USER_RECS_K) -> DataFrame:
    """Each user's ``k`` best positive predictions of a fitted model."""
    return user_recs(user_factors(model), item_factors(model), k)


def rmse(observed_with_predictions: DataFrame, label: str = "score",
         prediction: str = "prediction") -> DataFrame:
    """One row ``(n, rmse)`` over rows that have a prediction."""
    err = F.col(label) - F.col(prediction)
    return observed_with_predictions.agg(F.count(F.lit(1)).alias("n"),
                                         F.sqrt(F.avg(err * err)).alias("rmse"))


def rated_users_and_movies(ratings: DataFrame, users: DataFrame, items: DataFrame):
    """Factor rows of the users and movies that occur in ``ratings``."""
    u = users.join(ratings.select("uid").distinct(), "uid", "left_semi")
    m = items.join(ratings.select("mid").distinct(), "mid", "left_semi")
    return u, m


def user_recs(users: DataFrame, items: DataFrame, k: int = USER_RECS_K,
              block_rows: int = 2048) -> DataFrame:
    """Each user's ``k`` best positive predictions: ``(uid, rank, mid, score)``.

    Blocked scoring of every user against every movie, with a local top-k
    per block in NumPy; the global top-k is a per-user ranking of at most
    ``k`` rows per movie block.  Rated movies are not removed and scores are
    not clipped.  A user with no positive score has no rows.
    """
    users, items = materialize(users), materialize(items)
    local = top_products(users, items, k, 0.0, block_rows)
    ranked = rank_within(local, ["uid"], [F.col("score").desc(), F.col("mid")], k)
    return ranked.select("uid", F.col("rank").cast("int"), "mid", "score")


def user_movie_pairs(ratings: DataFrame) -> DataFrame:
    """Every rating user crossed with every rated movie, as a blocked join."""
    users = materialize(ratings.select("uid").distinct())
    movies = materialize(ratings.select("mid").distinct())
    return id_product(users, movies, "uid", "mid")


def split_ratings(ratings: DataFrame, weights=(0.8, 0.2), seed: int = SEED) -> DataFrame:
    """Tag every row ``train`` or ``test`` at random, reproducibly.

    The draw is a 64-bit hash of the row's values and the seed, so the
    assignment needs no shuffle, does not depend on partitioning, stays
    disjoint and complete, and a recomputed partition gets the same answer.
    Exact repeated rows fall on the same side, so a copied row never sits
    in both sets.
    """
    train_share = weights[0] / float(sum(weights))
    draw = (F.xxhash64(*[F.col(c) for c in ratings.columns], F.lit(seed))
            .bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    return ratings.withColumn("split", F.when(draw < train_share, "train").otherwise("test"))


def holdout_rmse(model: FactorModel, test: DataFrame) -> DataFrame:
    """``(n, rmse)`` over the test rows whose user and movie the model knows.

    Each test row is predicted once (factor ids are unique), so a pair
    tested k times contributes k errors, never k squared.
    """
    preds = predict(user_factors(model), item_factors(model), test.select("uid", "mid", "score"))
    return rmse(preds)


def tune_als(train: DataFrame, test: DataFrame, ranks=(20, 50, 100), regs=(0.001, 0.01, 0.1),
             max_iter: int = 50, seed: int = SEED, parallelism: int = 3) -> DataFrame:
    """Fit one model per ``(rank, reg)`` and report ``(rank, reg, rmse, n_test, best)``.

    The fits are independent, so up to ``parallelism`` of them are submitted
    at once from driver threads (Spark schedules their stages side by side;
    a single fit leaves executors idle between its many small stages).
    ``best`` marks the lowest RMSE, ties by lower rank, then lower reg.
    """
    spark = train.sparkSession
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    train.count()
    test.count()

    def trial(params):
        rank, reg = params
        model = train_als(train, rank=rank, max_iter=max_iter, reg=reg, seed=seed)
        row = holdout_rmse(model, test).first()
        return (int(rank), float(reg), None if row["rmse"] is None else float(row["rmse"]), int(row["n"]))

    grid = [(rank, reg) for rank in ranks for reg in regs]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        trials = list(pool.map(trial, grid))
    train.unpersist()
    test.unpersist()
    table = spark.createDataFrame(trials, "rank int, reg double, rmse double, n_test bigint")
    return best_params(table)


def best_params(trials: DataFrame) -> DataFrame:
    """Mark the trial with the lowest RMSE (ties: lower rank, then lower reg)."""
    best = trials.orderBy(F.col("rmse").asc_nulls_last(), "rank", "reg").limit(1).select(
        F.col("rank").alias("_r"), F.col("reg").alias("_g"))
    return trials.join(best, (F.col("rank") == F.col("_r")) & (F.col("reg") == F.col("_g")), "left").select(
        "rank", "reg", "rmse", "n_test", F.col("_r").isNotNull().alias("best"))


def recovery_check(ratings: DataFrame, rank: int = 20, max_iter: int = 10, reg: float = 0.01,
                   seed: int = SEED) -> DataFrame:
    """Train on a seeded 80% of ``(uid, mid, score)`` and score the held-out rest.

    Returns one row ``(n_train, n_test, rmse, baseline_rmse)``: the model's
    RMSE on held-out pairs whose user and movie occur in training, and that
    of predicting the training mean on the same pairs.
    """
    tagged = materialize(split_ratings(ratings.select("uid", "mid", "score"), seed=seed))
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    stats = train.agg(F.avg("score").alias("mu"), F.count(F.lit(1)).alias("n")).first()
    model = train_als(train, rank=rank, max_iter=max_iter, reg=reg, seed=seed)
    preds = predict(user_factors(model), item_factors(model), test)
    err = F.col("score") - F.col("prediction")
    base = F.col("score") - F.lit(stats["mu"])
    return preds.agg(F.lit(stats["n"]).cast("bigint").alias("n_train"),
                     F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(err * err)).alias("rmse"),
                     F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
