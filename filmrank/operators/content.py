"""Content features: TF-IDF over genre words, and content neighbours.

Genres are lower-cased, ``|`` is read as a space, and the text is split at
every single white-space character (empty tokens between separators kept,
trailing ones dropped, an empty text giving one empty token).  Tokens hash
into a fixed number of buckets; ``weight = tf * ln((N + 1) / (df + 1))``.
Everything is grouped aggregates and array expressions on the JVM; only the
bucket statistics (one row per bucket, a fixed count) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmrank.functions.hashing import term_bucket
from filmrank.operators.blocks import cosine_pairs
from filmrank.session import materialize

NUM_FEATURES = 50
SEPARATORS = "[ \\t\\n\\r\\x0B\\f]"


def genre_text(movies: DataFrame) -> DataFrame:
    """``(mid, name, genres)`` with every ``|`` in genres turned into a space."""
    return movies.select("mid", "name", F.translate("genres", "|", " ").alias("genres"))


def _token_array(text):
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, f"{SEPARATORS}+$", "")
    return (F.when(lowered == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, SEPARATORS, -1)))


def tokenize(movies: DataFrame, col: str = "genres") -> DataFrame:
    """``(mid, pos, token)``: one row per genre word, positions from 1."""
    text = F.translate(F.col(col), "|", " ")
    return movies.select("mid", F.posexplode(_token_array(text)).alias("p", "token")).select(
        "mid", (F.col("p") + 1).cast("int").alias("pos"), "token")


def term_frequencies(movies: DataFrame, num_features: int | None = NUM_FEATURES) -> DataFrame:
    """``(mid, bucket, tf)``: token counts per hash bucket.

    With ``num_features=None`` terms are kept unhashed: ``(mid, term, tf)``.
    """
    tokens = tokenize(movies)
    if num_features is None:
        return tokens.groupBy("mid", F.col("token").alias("term")).agg(
            F.count(F.lit(1)).cast("double").alias("tf"))
    return (tokens.select("mid", term_bucket("token", num_features).alias("bucket"))
            .groupBy("mid", "bucket").agg(F.count(F.lit(1)).cast("double").alias("tf")))


def inverse_document_frequencies(tf: DataFrame, n_docs, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(bucket, df, idf)`` for every bucket 0..n-1; ``n_docs`` is a Column or number."""
    spark = tf.sparkSession
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    df = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    n = n_docs if isinstance(n_docs, F.Column) else F.lit(n_docs)
    return (buckets.join(F.broadcast(df), "bucket", "left")
            .select("bucket", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"))
            .withColumn("idf", F.log((n.cast("double") + 1.0) / (F.col("df").cast("double") + 1.0))))


def genre_idf(movies: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    n = movies.count()
    return inverse_document_frequencies(term_frequencies(movies, num_features), n, num_features)


def content_features(movies: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(mid, features)``: a dense TF-IDF vector of ``num_features`` weights per movie.

    The idf table has exactly ``num_features`` rows, so broadcasting it is
    bounded whatever the catalogue size.
    """
    movies = movies.select("mid", "genres")
    tf = materialize(term_frequencies(movies, num_features))
    idf = inverse_document_frequencies(tf, movies.count(), num_features)
    weights = tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        "mid", "bucket", (F.col("tf") * F.col("idf")).alias("w"))
    sparse = weights.groupBy("mid").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "w"))).alias("m"))
    dense = movies.select("mid").join(sparse, "mid", "left").select(
        "mid", F.transform(F.sequence(F.lit(0), F.lit(num_features - 1)),
                           lambda b: F.coalesce(F.col("m")[b], F.lit(0.0))).alias("features"))
    return dense


def content_similarities(movies: DataFrame, threshold: float = 0.6,
                         num_features: int = NUM_FEATURES) -> DataFrame:
    """Ordered pairs of distinct movies whose TF-IDF cosine is above ``threshold``.

    Genre vectors repeat heavily, so the cosine is computed once per pair of
    *distinct* vectors (blocked, in NumPy) and then expanded to the movies
    that carry them: see :func:`expand_vector_pairs`.
    """
    features = content_features(movies, num_features)
    return similar_by_vector(features, threshold)


def similar_by_vector(features: DataFrame, threshold: float, chunk_rows: int = 1024) -> DataFrame:
    """All-pairs cosine over vectors that repeat, computed per distinct vector."""
    keyed = materialize(features.select("mid", "features", F.xxhash64("features").alias("vid")))
    distinct = keyed.groupBy("vid").agg(F.first("features").alias("features"))
    vector_pairs = cosine_pairs(distinct.withColumnRenamed("vid", "mid"), threshold).select(
        F.col("mid").alias("v1"), F.col("sim_mid").alias("v2"), "sim")
    # a vector is at cosine 1 with itself: its own movies pair with each other
    norm = F.aggregate("features", F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)
    self_pairs = distinct.where(norm > 0).where(F.lit(1.0) > F.lit(threshold)).select(
        F.col("vid").alias("v1"), F.col("vid").alias("v2"), F.lit(1.0).alias("sim"))
    return expand_vector_pairs(keyed.select("mid", "vid"), vector_pairs.unionByName(self_pairs), chunk_rows)


def expand_vector_pairs(members: DataFrame, vector_pairs: DataFrame, chunk_rows: int = 1024) -> DataFrame:
    """Turn ``(v1, v2, sim)`` pairs of vectors into ``(mid, sim_mid, sim)`` pairs of movies.

    A vector may be carried by a third of the catalogue, so its movies are
    cut into chunks of at most ``chunk_rows``.  Both sides are replicated to
    the ``(v1, chunk1, v2, chunk2)`` keys they take part in and joined on the
    full key, so no task produces more than ``chunk_rows^2`` output rows.
    """
    sizes = members.groupBy("vid").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumn("chunks", F.greatest(F.lit(1), F.ceil(F.col("size") / chunk_rows)).cast("int"))
    chunked = members.join(sizes, "vid").select(
        "mid", "vid", F.pmod(F.xxhash64("mid"), F.col("chunks")).cast("int").alias("chunk"))
    keys = (vector_pairs
            .join(sizes.select(F.col("vid").alias("v1"), F.col("chunks").alias("n1")), "v1")
            .join(sizes.select(F.col("vid").alias("v2"), F.col("chunks").alias("n2")), "v2")
            .select("v1", "v2", "sim", F.explode(F.sequence(F.lit(0), F.col("n1") - 1)).alias("c1"), "n2")
            .select("v1", "c1", "v2", "sim", F.explode(F.sequence(F.lit(0), F.col("n2") - 1)).alias("c2")))
    keys = materialize(keys)
    left = chunked.select("mid", F.col("vid").alias("v1"), F.col("chunk").alias("c1")).join(
        keys, ["v1", "c1"])
    right = chunked.select(F.col("mid").alias("sim_mid"), F.col("vid").alias("v2"),
                           F.col("chunk").alias("c2")).join(keys.select("v1", "c1", "v2", "c2"), ["v2", "c2"])
    return (left.join(right, ["v1", "c1", "v2", "c2"])
            .where(F.col("mid") != F.col("sim_mid"))
            .select("mid", "sim_mid", "sim"))
