"""Hard negatives for contrastive training: other-label rows that score nearly as high as a positive.

Rows lie in blocks, and a task builds a forest of cover trees over its block.  For
that each vector gets one more component that makes all norms equal, so the highest
inner products with an anchor are the least distances from it.  A node covers all
rows within a radius of its centre, and radii halve from level to level.  The
distance of an anchor from the centre and the radius bound the inner products of all
rows below.  The search takes the most promising node first, leaves out nodes that no
window of scores can need, and computes the scores of all other rows exactly.

Every anchor meets every block, in batches that pass through the task.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmrank.llm.tables import Scratch

#: Rows of a block, and of one cover tree in it.
BLOCK, TREE = 65_536, 4096
#: Rows below which a node is not divided, and rows whose scores are computed at once.
LEAF, AT_ONCE = 32, 512
#: Searches that go through a tree together.
SEARCHES = 4096


def matrix(column, width: int = 0) -> np.ndarray:
    """A column of number lists as rows of a matrix; short ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy()
    size = np.diff(offsets)
    out = np.zeros((len(size), max(width, int(size.max(initial=0)))))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], size)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


class CoverTree:
    """A cover tree over vectors of one norm; ``nodes`` holds (centre, radius, rows to score, numbers of the nodes below)."""

    def __init__(self, vectors: np.ndarray):
        largest = (vectors * vectors).sum(1).max(initial=0)
        self.norm = largest
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(largest - (vectors * vectors).sum(1), 0))])
        away = distances(self.points, self.points[:1])[:, 0]
        self.nodes = []
        waiting = [(None, 0, np.arange(len(vectors)), away, away.max(initial=0))]
        while waiting:
            parent, centre, rows, away, reach = waiting.pop()
            number = len(self.nodes)
            if parent is not None:
                self.nodes[parent][3].append(number)
            radius = away.max(initial=0)
            if len(rows) <= LEAF or radius == 0:
                self.nodes.append((centre, radius, rows, []))
                continue
            while reach >= radius:
                reach /= 2
            alone, groups = self._divide(centre, rows, away, reach)
            self.nodes.append((centre, radius, alone, []))
            waiting += [(number, *group, reach) for group in groups]

    def _divide(self, centre, rows, away, reach):
        """Centres more than ``reach`` apart that cover ``rows``: single rows, and (centre, rows, distances) of groups."""
        near = away <= reach
        alone, groups = [], []
        if near.any():
            groups.append((centre, rows[near], away[near]))
        rest = rows[~near]
        while len(rest):
            heads = rest[:64]
            apart = distances(self.points[heads], self.points[heads]) > reach
            chosen = []
            for i in range(len(heads)):
                if apart[i, chosen].all():
                    chosen.append(i)
            off = distances(self.points[rest], self.points[heads[chosen]])
            off[chosen, np.arange(len(chosen))] = 0
            nearest, least = off.argmin(1), off.min(1)
            covered = least <= reach
            order = np.argsort(nearest[covered], kind="stable")
            cuts = np.searchsorted(nearest[covered][order], np.arange(len(chosen) + 1))
            held, gap = rest[covered][order], least[covered][order]
            for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
                if j - i > 1:
                    groups.append((heads[chosen[k]], held[i:j], gap[i:j]))
                elif j - i == 1:
                    alone.append(held[i:j])
            rest = rest[~covered]
        return np.concatenate(alone) if alone else np.zeros(0, np.int64), groups


class Search:
    """The best ``k`` rows for each of many searches, over trees that are added one after the other.

    A search wants rows of its own label, or of others, whose score is between ``low``
    and ``high``; higher scores come first, then smaller ids.
    """

    def __init__(self, vectors, anchor, ids, labels, low, high, same: bool, k: int):
        self.vectors, self.anchor, self.ids, self.labels, self.low, self.high, self.same = vectors, anchor, ids, labels, low, high, same
        self.score = np.full((len(anchor), k), -np.inf)
        self.found = np.zeros((len(anchor), k), ids.dtype)
        self.norm = (vectors * vectors).sum(1)

    def least(self) -> np.ndarray:
        """Score below which a row can't be among the best any more."""
        return np.maximum(self.low, self.score[:, -1])

    def add(self, tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        slack = 1e-9 * (tree.norm + self.norm.max(initial=0))
        everyone = np.arange(len(self.anchor))
        waiting = [(0.0, 0, everyone, np.full(len(everyone), np.inf))]
        while waiting:
            _, number, searches, most = heapq.heappop(waiting)
            searches = searches[most >= self.least()[searches]]
            if not len(searches):
                continue
            _, _, rows, below = tree.nodes[number]
            for i in range(0, len(rows), AT_ONCE):
                self._verify(searches, rows[i:i + AT_ONCE], vectors, ids, labels)
            if not below:
                continue
            centres, radii = (np.array([tree.nodes[b][x] for b in below]) for x in range(2))
            anchors, place = np.unique(self.anchor[searches], return_inverse=True)
            norm = self.norm[anchors][:, None]
            away = np.sqrt(np.maximum(norm + tree.norm - 2 * self.vectors[anchors] @ vectors[centres].T, 0))
            upper = (norm + tree.norm - np.maximum(away - radii, 0) ** 2) / 2 + slack
            lower = (norm + tree.norm - (away + radii) ** 2) / 2 - slack
            least = self.least()[searches]
            for k, b in enumerate(below):
                high = upper[place, k]
                wanted = (high >= least) & (lower[place, k] <= self.high[searches])
                if wanted.any():
                    heapq.heappush(waiting, (-high[wanted].max(), b, searches[wanted], high[wanted]))

    def _verify(self, searches, rows, vectors, ids, labels):
        anchors, place = np.unique(self.anchor[searches], return_inverse=True)
        scores = self.vectors[anchors] @ vectors[rows].T
        scores = scores[place] if len(anchors) < len(searches) else scores
        good = (scores >= self.least()[searches][:, None]) & (scores <= self.high[searches][:, None])
        own = self.anchor[searches]
        good &= (labels[rows] == self.labels[own][:, None]) == self.same
        which, row = np.nonzero(good)
        score, search, row = scores[which, row], searches[which], rows[row]
        if self.same:
            other = ids[row] != self.ids[self.anchor[search]]
            score, search, row = score[other], search[other], row[other]
        if not len(search):
            return
        changed, k = np.unique(search), self.score.shape[1]
        score = np.concatenate([self.score[changed].ravel(), score])
        found = np.concatenate([self.found[changed].ravel(), ids[row]])
        search = np.concatenate([np.repeat(changed, k), search])
        order = np.lexsort((found, -score, search))
        search = search[order]
        rank = np.arange(len(order)) - np.searchsorted(search, search)
        order, search, rank = order[rank < k], search[rank < k], rank[rank < k]
        self.score[search, rank], self.found[search, rank] = score[order], found[order]


def _search_block(k: int, same: bool):
    """Build the forest of each block from its first rows and put the searches after them through it."""
    def run(batches):
        block, held, forest = None, [], []
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1))
            for i, j in zip(cuts, [*cuts[1:], len(blocks)]):
                part = batch.slice(i, j - i)
                if blocks[i] != block:
                    block, held, forest = blocks[i], [], None
                searches = part.column("low").is_valid().to_numpy(zero_copy_only=False)
                first = int(np.argmax(searches)) if searches.any() else len(part)
                if first:
                    held.append(part.slice(0, first))
                if first == len(part):
                    continue
                if forest is None:
                    rows = pa.Table.from_batches(held).combine_chunks() if held else part.slice(0, 0)
                    vectors, ids, labels = matrix(rows.column("vector")), rows.column("id").to_numpy(), rows.column("label").to_numpy()
                    forest = [(CoverTree(vectors[x:x + TREE]), *(c[x:x + TREE] for c in (vectors, ids, labels))) for x in range(0, len(ids), TREE)]
                    held = []
                for x in range(first, len(part), SEARCHES):
                    yield from _run_searches(part.slice(x, SEARCHES), forest, k, same)
    return run


def _run_searches(table, forest, k: int, same: bool):
    if not forest:
        return
    ids = table.column("id").to_numpy()
    width = forest[0][1].shape[1]
    anchors, one, anchor = np.unique(ids, return_index=True, return_inverse=True)
    vectors = matrix(table.take(pa.array(one)).column("vector"), width)
    low, high = (table.column(c).to_numpy().astype(float) for c in ("low", "high"))
    search = Search(vectors, anchor, anchors, table.column("label").to_numpy()[one], low, high, same, k)
    for tree, points, *rest in forest:
        search.add(tree, np.pad(points, ((0, 0), (0, vectors.shape[1] - points.shape[1]))), *rest)
    row, place = np.nonzero(np.isfinite(search.score))
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[row]), table.column("positive").take(pa.array(row)), table.column("positive_score").take(pa.array(row)),
         pa.array(search.found[row, place]), pa.array(search.score[row, place].astype(np.int64))],
        ["id", "positive", "positive_score", "found", "score"])


def best_rows(rows: DataFrame, searches: DataFrame, k: int, same: bool, blocks: int) -> DataFrame:
    """The ``k`` best rows of each search: id, positive, positive_score, rank, found and score.

    ``rows`` has id, vector and label, ``searches`` also positive, positive_score, low and high.
    """
    none = F.lit(None).cast("long")
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "vector", "label",
                        *[none.alias(c) for c in ("positive", "positive_score", "low", "high")])
    everywhere = searches.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"),
                                 "id", "vector", "label", "positive", "positive_score", "low", "high")
    found = (dealt.unionByName(everywhere).repartition("block").sortWithinPartitions("block", F.col("low").isNotNull(), "id")
             .mapInArrow(_search_block(k, same), "id long, positive long, positive_score long, found long, score long"))
    order = Window.partitionBy("id", "positive", "positive_score").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window of scores.

    ``rows`` has vec_id, vector (an array of integers) and label; ``anchors`` is a part
    of it.  A score is an inner product; higher ones come first, ties by smaller vec_id.
    Positives are the best rows with the anchor's label and another vec_id.  A negative
    scores between ``low`` and ``high`` percent of the positive.

    Rows with a null anywhere take no part.  Short vectors count as if they ended in
    zeros.  Repeated rows are rows of their own, but an anchor is searched for once.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "negatives")

    def whole(df):
        return (df.select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"), F.col("label").cast("long").alias("label"))
                .where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"))

    kept = scratch.keep(whole(rows), "rows")
    asked = scratch.keep(whole(anchors).dropDuplicates(["id"]), "anchors")
    blocks = max(-(-kept.count() // BLOCK), spark.sparkContext.defaultParallelism)
    none, limit = F.lit(None).cast("long"), F.lit(2 ** 62)
    best = best_rows(kept, asked.select("*", none.alias("positive"), none.alias("positive_score"), (-limit).alias("low"), limit.alias("high")),
                     positives, True, blocks)
    windows = (scratch.keep(best, "positives").where("score >= 0")
               .select("id", F.col("found").alias("positive"), F.col("score").alias("positive_score"),
                       F.expr(f"({low} * score + 99) div 100").alias("low"), F.expr(f"{high} * score div 100").alias("high")).distinct())
    found = best_rows(kept, asked.join(windows, "id"), negatives, False, blocks)
    return found.select(F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
