"""Toxicity scores from the nearest labelled examples.

Terms are words and the beginnings of words.  Those that toxic examples hold far
more often than others span a TF-IDF space, in which the examples nearest to a
text by cosine vote, by their nearness, on its score.  The examples lie in an
inverted index of blocks; the greatest weight of each term in each block bounds
what a block can reach, so most blocks are skipped and the neighbours are still
exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmrank.llm import text
from filmrank.llm.tables import Scratch

#: Labelled texts that are learned from; more are sampled down to so many.
EXAMPLES = 20_000
#: How surely a term must go with toxic examples to count (log-likelihood ratio).
SURE = 25.0
#: Bytes of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6, 7, 8, 10)
#: Neighbours that vote, examples of one block, and the weight of the share of toxic examples.
NEIGHBOURS, BLOCK, PRIOR = 15, 32, 0.5


def terms(data: np.ndarray, offsets: np.ndarray):
    """Hashes of all terms of texts laid end to end, and the text each is in."""
    data = text.LOWER[data]
    start, end, bounds = text.words(data, offsets, text.PUNCTUATION)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    found, where = [text.word_codes(data, start, end)], [doc]
    for size in BEGINNINGS:
        longer = end - start > size
        found.append(text.word_codes(data, start[longer], start[longer] + size) + np.uint64(size))
        where.append(doc[longer])
    return np.concatenate(found), np.concatenate(where)


def _count_terms(batches):
    """Texts with each term, by label, summed over a task's batches."""
    for batch in batches:
        data, offsets = text.texts(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for i, j in text.blocks(offsets, 8 * text.PIECE):
            found, doc = terms(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            order = np.lexsort((doc, found))
            found, doc = found[order], doc[order]
            once = np.append(True, (found[1:] != found[:-1]) | (doc[1:] != doc[:-1]))[:len(found)]
            found, doc = found[once], doc[once]
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
            with_toxic = np.add.reduceat(toxic[i:j][doc].astype(np.int64), first) if len(first) else first
            yield pa.RecordBatch.from_arrays([pa.array(found[first].view(np.int64)), pa.array(np.diff(np.append(first, len(found)))), pa.array(with_toxic)],
                                             ["term", "texts", "toxic"])


class Vectors:
    """TF-IDF vectors over the chosen terms."""

    def __init__(self, chosen: np.ndarray, idf: np.ndarray):
        order = np.argsort(chosen)
        self.terms, self.idf = chosen[order], idf[order]
        self.maybe = np.zeros(1 << 18, bool)  # most terms aren't chosen; this says so at once
        self.maybe[(self.terms & np.uint64(len(self.maybe) - 1)).astype(np.int64)] = True

    def of(self, data: np.ndarray, offsets: np.ndarray):
        """Text, term and weight of all entries; texts in order, each of length 1."""
        found, doc = terms(data, offsets)
        likely = self.maybe[(found & np.uint64(len(self.maybe) - 1)).astype(np.int64)]
        found, doc = found[likely], doc[likely]
        if not len(self.terms) or not len(found):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        place = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        real = self.terms[place] == found
        entry, count = np.unique(doc[real] * len(self.terms) + place[real], return_counts=True)
        doc, term = np.divmod(entry, len(self.terms))
        weight = (1 + np.log(count)) * self.idf[term]
        length = np.sqrt(np.bincount(doc, weight ** 2, len(offsets) - 1))
        return doc, term, weight / length[doc]


class Examples:
    """Inverted index of labelled vectors, in blocks with each term's greatest weight."""

    def __init__(self, ids: list, toxic: np.ndarray, bounds: np.ndarray, term: np.ndarray, weight: np.ndarray, n_terms: int):
        # like examples into one block, so that blocks differ
        heaviest = np.array([term[a + weight[a:b].argmax()] for a, b in zip(bounds, bounds[1:])], np.int64)
        order = np.argsort(heaviest, kind="stable")
        size = np.diff(bounds)[order]
        self.bounds = np.concatenate([[0], np.cumsum(size)])
        take = np.repeat(bounds[order] - self.bounds[:-1], size) + np.arange(len(term))
        self.ids, self.toxic, self.term, self.weight = [ids[i] for i in order], toxic[order], term[take], weight[take]
        block = np.repeat(np.arange(len(order)), size) // BLOCK
        self.n_blocks = -(-len(order) // BLOCK)
        posting = self.term * max(1, self.n_blocks) + block
        by_posting = np.argsort(posting, kind="stable")
        entry, first = np.unique(posting[by_posting], return_index=True)
        greatest = np.maximum.reduceat(self.weight[by_posting], first) if len(first) else np.zeros(0)
        self.lists = np.searchsorted(entry, np.arange(n_terms + 1) * max(1, self.n_blocks))
        self.blocks, self.greatest = entry % max(1, self.n_blocks), greatest
        self.query = np.zeros(n_terms)

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the greatest cosine, and the cosines."""
        bound = np.zeros(self.n_blocks)
        for t, w in zip(term, weight):
            postings = slice(self.lists[t], self.lists[t + 1])
            bound[self.blocks[postings]] += w * self.greatest[postings]
        self.query[term] = weight
        best, cosine = np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(-bound)
        order = order[bound[order] > 0]
        i, step = 0, 2
        while i < len(order) and (len(best) < k or bound[order[i]] > cosine[-1]):
            for block in order[i:i + step]:
                low, high = block * BLOCK, min(len(self.ids), (block + 1) * BLOCK)
                a, b = self.bounds[low], self.bounds[high]
                near = np.add.reduceat(self.weight[a:b] * self.query[self.term[a:b]], self.bounds[low:high] - a)
                best, cosine = np.append(best, np.arange(low, high)), np.append(cosine, near)
            top = np.lexsort((best, -cosine))[:k]
            best, cosine = best[top], cosine[top]
            i, step = i + step, step * 2
        self.query[term] = 0
        return best[cosine > 0], cosine[cosine > 0]


class Model:
    """Vectors, examples, and the share of toxic texts in all and in those without any chosen term."""

    def __init__(self, vectors: Vectors, examples: Examples, share: float, plain_share: float):
        self.vectors, self.examples, self.share, self.plain_share = vectors, examples, share, plain_share

    def score(self, data: np.ndarray, offsets: np.ndarray):
        """Score and evidence of each text."""
        scores, evidence = np.full(len(offsets) - 1, self.plain_share), [[] for _ in offsets[1:]]
        doc, term, weight = self.vectors.of(data, offsets)
        first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[:len(doc)])
        for a, b in zip(first, np.append(first[1:], len(doc))):
            near, cosine = self.examples.nearest(term[a:b], weight[a:b])
            vote = cosine ** 2
            scores[doc[a]] = (vote @ self.examples.toxic[near] + PRIOR * self.share) / (vote.sum() + PRIOR)
            evidence[doc[a]] = [self.examples.ids[i] for i in near[:3]]
        return scores, evidence


def learn(labelled: DataFrame) -> Model:
    """Learn from rows of doc_id, text and toxic (0 or 1).

    The number of rows should be bounded, see :func:`sample_labels`.  The terms are
    counted by Spark, and the driver gets the chosen ones and the examples' entries
    for them.
    """
    counts = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n, bad = int(counts[0]), int(counts[1])
    if not 0 < bad < n:
        share = bad / n if n else 0.0
        empty = np.zeros(0, np.int64)
        return Model(Vectors(np.zeros(0, np.uint64), np.zeros(0)), Examples([], empty, np.zeros(1, np.int64), empty, np.zeros(0), 0), share, share)

    def part(count, of, rate):
        return F.when(count > 0, count * F.log(count / of / rate)).otherwise(0.0)

    texts, toxic = F.col("texts"), F.col("toxic")
    surely = 2 * (part(toxic, texts, bad / n) + part(texts - toxic, texts, 1 - bad / n))
    chosen = (labelled.mapInArrow(_count_terms, "term long, texts long, toxic long").groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
              .where((toxic > 3 * bad / n * texts)).withColumn("sure", surely).where(F.col("sure") >= SURE)
              .orderBy("term").toPandas())
    vectors = Vectors(chosen.term.to_numpy(np.int64).view(np.uint64), np.log((n + 1) / chosen.texts.to_numpy(np.float64)))

    def entries(batches):
        for batch in batches:
            data, offsets = text.texts(batch.column("text"))
            doc, term, weight = vectors.of(data, offsets)
            bounds = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.ListArray.from_arrays(bounds, pa.array(term)),
                                              pa.ListArray.from_arrays(bounds, pa.array(weight))], ["doc_id", "toxic", "term", "weight"])

    id_type = labelled.schema["doc_id"].dataType.simpleString()
    known = (labelled.mapInArrow(entries, f"doc_id {id_type}, toxic int, term array<long>, weight array<double>")
             .where("size(term) > 0").orderBy("doc_id", "toxic").toPandas())
    flat = lambda column, kind: np.concatenate([np.zeros(0, kind), *column]).astype(kind)
    index = Examples(known.doc_id.tolist(), known.toxic.to_numpy(), np.concatenate([[0], np.cumsum([len(t) for t in known.term], dtype=np.int64)]).astype(np.int64),
                     flat(known.term, np.int64), flat(known.weight, np.float64), len(vectors.terms))
    plain = n - len(known)
    return Model(vectors, index, bad / n, (bad - int(known.toxic.sum()) + 0.5 * bad / n) / (plain + 0.5))


def sample_labels(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """doc_id, text and toxic of all labelled documents, or of ``examples`` labels drawn by a hash."""
    drawn = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(examples))
    return Scratch(docs.sparkSession, "toxicity").keep(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "examples")


def score_toxicity(docs: DataFrame, model: Model, carry: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` (or its columns ``carry``) with toxicity, from 0 to 1, and toxicity_evidence.

    The evidence is the ids of the nearest examples.  A text without any chosen
    term, as null and empty ones, gets the share of toxic ones among such examples.
    """
    carry = docs.columns if carry is None else carry
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            data, offsets = text.texts(batch.column("toxicity_text"))
            scores, evidence = [], []
            for i, j in text.blocks(offsets, 4 * text.PIECE):
                found = broadcast.value.score(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                scores += found[0].tolist()
                evidence += [list(map(str, ids)) for ids in found[1]]
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in range(len(carry))], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))],
                                             [*carry, "toxicity", "toxicity_evidence"])

    given = docs.select(*carry, F.col(text_col).alias("toxicity_text"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in given.schema.fields[:-1])
    return given.mapInArrow(run, f"{schema}toxicity double, toxicity_evidence array<string>")
