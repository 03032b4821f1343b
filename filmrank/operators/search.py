"""Full-text search of documents through a table of word weights.

The index has a row for each word of each document, with the word's BM25 weight
there.  A document's score is the sum over a phrase's words.  Documents and phrases are
dealt into blocks, and a task adds up the scores of one block of each in NumPy, so no
row is made for a document that a phrase merely shares a word with: only the best
documents of each block leave the task.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmrank.functions.text import clean_text
from filmrank.operators.blocks import block_count
from filmrank.operators.ranking import rank_within
from filmrank.session import materialize

# Kernels of this module run in Python workers; ship their code with the
# task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A run of letters, marks and numbers of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"
#: How soon repeats of a word stop counting, and how much long documents are marked down.
SATURATION, LENGTH = 1.2, 0.75
#: Documents, and phrases of different words, that a task compares.
BLOCK_DOCUMENTS, BLOCK_PHRASES = 16_384, 65_536


def words(text: Column) -> Column:
    """The words of a text in lower case, repeats included; none for null."""
    return F.coalesce(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower), F.array().cast("array<string>"))


def word_index(documents: DataFrame, id_col: str = "mid") -> DataFrame:
    """``(word, mid, tf, weight)`` for each word in any text column of each document.

    ``weight`` is the BM25 weight.  Documents without words count towards the mean length.
    """
    texts = [f.name for f in documents.schema.fields if isinstance(f.dataType, T.StringType) and f.name != id_col]
    cut = materialize(documents.select(F.col(id_col), words(F.concat_ws("\n", *texts)).alias("words")))
    n, mean = cut.agg(F.count("*"), F.avg(F.size("words"))).first()
    counts = cut.select(id_col, F.size("words").alias("length"), F.explode("words").alias("word")).groupBy("word", id_col, "length").agg(F.count("*").alias("tf"))
    rarity = counts.groupBy("word").agg(F.count("*").alias("df")).select("word", F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("rarity"))
    spread = F.col("tf") + SATURATION * (1 - LENGTH + LENGTH * F.col("length") / (mean or 1.0))
    return counts.join(rarity, "word").select("word", id_col, "tf", (F.col("rarity") * ((SATURATION + 1) * F.col("tf")) / spread).alias("weight"))


def search_phrases(tags: DataFrame) -> DataFrame:
    """``phrase``: the different tags, trimmed and in lower case, without null and empty ones."""
    return tags.select(F.lower(clean_text("tag")).alias("phrase")).where("phrase != ''").distinct()


def _best_of_blocks(k: int):
    """A kernel that finds each phrase's ``k`` best documents of a block: words of documents meet words of phrases."""
    def kernel(table: pa.Table) -> pa.Table:
        word, phrase, weight = (table.column(c).to_numpy(zero_copy_only=False) for c in ("word_id", "phrase_id", "weight"))
        asks = np.flatnonzero(phrase >= 0)
        has = np.flatnonzero(phrase < 0)
        ids, document = np.unique(table.column("id").take(pa.array(has)).to_numpy(zero_copy_only=False), return_inverse=True)
        order = np.lexsort((weight[has], document, word[has]))
        document, weight, words_had = document[order], weight[has][order], word[has][order]
        asks = asks[np.lexsort((word[asks], phrase[asks]))]
        first, last = (np.searchsorted(words_had, word[asks], side) for side in ("left", "right"))
        starts = np.flatnonzero(np.diff(phrase[asks], prepend=-1))
        scores, found = np.zeros(len(ids)), []
        for start, end in zip(starts, np.append(starts[1:], len(asks))):
            rows = [slice(first[i], last[i]) for i in range(start, end) if first[i] < last[i]]
            for r in rows:  # in the order of words, so equal documents have equal scores
                np.add.at(scores, document[r], weight[r])
            if rows:
                hit = np.unique(np.concatenate([document[r] for r in rows])) if len(rows) > 1 else document[rows[0]]
                if len(hit) > k:
                    hit = hit[scores[hit] >= np.partition(scores[hit], len(hit) - k)[len(hit) - k]]
                best = hit[np.lexsort((hit, -scores[hit]))][:k]
                found.append((np.full(len(best), phrase[asks[start]]), best, scores[best]))
                for r in rows:
                    scores[document[r]] = 0.0
        phrases, best, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"phrase_id": phrases, "id": pa.array(ids[best], table.schema.field("id").type), "score": score})
    return kernel


def best_matches(index: DataFrame, phrases: DataFrame, k: int = 10, id_col: str = "mid") -> DataFrame:
    """``(phrase, rank, mid, score)``: each phrase's ``k`` best documents, ties by lower id.

    Word order, case and repeated words of a phrase play no part, so phrases of the same
    words are searched for once.  A phrase without a match has no rows.
    """
    cut = materialize(phrases.select("phrase", F.array_sort(F.array_distinct(words(F.col("phrase")))).alias("words")))
    asked = materialize(cut.select("words").distinct().withColumn("phrase_id", F.monotonically_increasing_id()))
    by_word = asked.select("phrase_id", F.explode("words").alias("word"))
    # numbers in the order of the words
    numbers = materialize(materialize(by_word.select("word").distinct().orderBy("word")).withColumn("word_id", F.monotonically_increasing_id()))
    had = index.where(F.col(id_col).isNotNull()).join(numbers, "word")
    documents, searches = index.agg(F.approx_count_distinct(id_col)).first()[0], asked.count()
    db, pb = block_count(documents, BLOCK_DOCUMENTS), block_count(searches, BLOCK_PHRASES)
    in_block = F.pmod(F.xxhash64(id_col), F.lit(db))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    kind = index.schema[id_col].dataType
    sides = had.select(in_block.alias("db"), every(pb).alias("pb"), "word_id", F.lit(-1).cast("long").alias("phrase_id"), F.col(id_col).alias("id"), "weight").unionByName(
        by_word.join(numbers, "word").select(every(db).alias("db"), (F.col("phrase_id") % pb).alias("pb"), "word_id", "phrase_id",
                                             F.lit(None).cast(kind).alias("id"), F.lit(0.0).alias("weight")))
    scored = sides.groupBy("db", "pb").applyInArrow(_best_of_blocks(k), f"phrase_id long, id {kind.simpleString()}, score double")
    ranked = rank_within(scored, ["phrase_id"], [F.desc("score"), F.col("id")], k)
    return cut.join(asked, "words").join(ranked, "phrase_id").select("phrase", F.col("rank").cast("int"), F.col("id").alias(id_col), "score")
