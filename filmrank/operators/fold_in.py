"""New vectors for some users of a factor model, while its movies stay as they are.

A user's vector is the solution of a small linear system, made up of sums over the
user's ratings.  Ratings of very active users are dealt into parts that are summed
in different tasks, so no task takes more of one user than a part.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmrank.operators.collaborative import REG
from filmrank.session import materialize

# Kernels of this module run in Python workers; ship their code with the
# task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Movies of one user that one task sums up.
PART_MOVIES = 20_000
SUMS = "uid long, n long, squares array<double>, products array<double>"
VECTORS = "uid long, features array<double>"


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return np.array(table.column(name).combine_chunks().flatten()).reshape(table.num_rows, -1)


def _sum_part(table: pa.Table) -> pa.Table:
    """Sums over some movies of a user: of the vectors' products with each other, and with the scores."""
    vectors, times, score = _matrix(table, "features"), np.array(table.column("times")), np.array(table.column("score"))
    return pa.table({"uid": table.column("uid")[:1], "n": [int(times.sum())], "squares": [((vectors.T * times) @ vectors).ravel()], "products": [score @ vectors]})


def _solver(reg: float):
    def solve(table: pa.Table) -> pa.Table:
        squares, products = _matrix(table, "squares").sum(axis=0), _matrix(table, "products").sum(axis=0)
        weight = reg * sum(table.column("n").to_pylist())
        system = squares.reshape(len(products), -1) + weight * np.eye(len(products))
        return pa.table({"uid": table.column("uid")[:1], "features": [np.linalg.solve(system, products)]})
    return solve


def fold_in(history: DataFrame, movies: DataFrame, reg: float = REG, part_movies: int = PART_MOVIES) -> DataFrame:
    """``(uid, features)``: the vector x of each user in ``history`` that fits their scores best.

    It minimises the sum of squared errors over the user's n ratings of movies that have a
    vector, plus ``reg * n * |x|**2``, as model training does.  Each rating of a repeatedly
    rated movie counts.  Users without such a movie are left out.
    """
    # a movie's vector is the same for all of a user's ratings of it, so those are one row
    rated = history.groupBy("uid", "mid").agg(F.count("score").alias("times"), F.sum("score").alias("score")).where("times > 0")
    rated = materialize(rated.join(movies.select("mid"), "mid", "left_semi"))
    parts = rated.groupBy("uid").agg(F.ceil(F.count("*") / part_movies).alias("parts"))
    dealt = rated.join(parts, "uid").join(movies.select("mid", "features"), "mid").withColumn("part", F.pmod(F.xxhash64("mid"), "parts"))
    solve = _solver(reg)
    whole = dealt.where("parts = 1").groupBy("uid").applyInArrow(lambda table: solve(_sum_part(table)), VECTORS)
    split = dealt.where("parts > 1").groupBy("uid", "part").applyInArrow(_sum_part, SUMS)
    return whole.unionByName(split.groupBy("uid").applyInArrow(solve, VECTORS))
