"""Ranked lexical search by inner products of impact vectors, with norm buckets.

A document's vector holds an impact for every term that the queries use, a
query's vector the terms' weights.  Documents are sorted by the length of their
vectors, longest first, and searched bucket by bucket.  By Cauchy-Schwarz a
whole bucket falls away for a query whose best results so far it cannot reach;
inside a bucket the few heaviest coordinates bound what the others can add.
Only documents that survive both are scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.decontamination import words
from tessera.session import cut_lineage

TOP = 50
BLOCK_BYTES = 4 << 20  # query text that is searched at once; more queries are searched in blocks
LONGEST = 0.02  # share of the documents, those with the longest vectors, that is searched first
SLACK = 1 - 1e-9  # bounds are computed in doubles, scores in whole numbers
FOUND = "query int, doc_id long, score long"


@dataclass(frozen=True)
class Queries:
    """Term numbers and weights of each query, heaviest first."""

    terms: list[np.ndarray]
    weights: list[np.ndarray]

    def heavy(self, q: int) -> int:
        """How many terms carry most of a query's length; the rest adds at most a third of it."""
        rest = np.sqrt(np.maximum(0, 1 - np.cumsum(self.weights[q].astype(float) ** 2) / max(1.0, self.length(q) ** 2)))
        return int(np.searchsorted(-rest, -1 / 3)) + 1

    def length(self, q: int) -> float:
        return float(np.sqrt(np.sum(self.weights[q].astype(float) ** 2)))


class Best:
    """The best ``top`` results of one query so far: highest scores first, equal ones by document id."""

    def __init__(self, top: int, reach: int) -> None:
        self.top, self.reach = top, max(1, reach)  # no result below ``reach`` is wanted
        self.score, self.doc = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        wanted = score >= self.reach
        score, doc = np.append(self.score, score[wanted]), np.append(self.doc, doc[wanted])
        order = np.lexsort((doc, -score))[: self.top]
        self.score, self.doc = score[order], doc[order]
        if len(order) == self.top:
            self.reach = max(self.reach, int(self.score[-1]))


class Bucket:
    """Documents with vectors of similar length, their impacts by document and by term."""

    def __init__(self, doc: np.ndarray, length: np.ndarray, offsets: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        self.doc, self.length, self.offsets, self.terms, self.impacts = doc, length, offsets, terms, impacts
        order = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(doc)), np.diff(offsets))[order]
        self.by_term, self.starts = impacts[order], np.searchsorted(terms[order], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, heavy: int, length: float, best: Best, dense: np.ndarray) -> None:
        """Add the documents that can be among the best of a query; ``dense`` is all zeros, as long as the vocabulary."""
        if length * self.length.max(initial=0) < best.reach * SLACK:
            return
        sure, left = np.zeros(len(self.doc)), self.length**2
        for t, w in zip(terms[:heavy], weights[:heavy]):
            own = slice(self.starts[t], self.starts[t + 1])
            rows, impact = self.rows[own], self.by_term[own].astype(float)
            sure[rows] += w * impact
            left[rows] -= impact * impact
        rest = math.sqrt(np.sum(weights[heavy:].astype(float) ** 2))
        reach = sure + rest * np.sqrt(np.maximum(left, 0) + 1e-9 * self.length**2)
        survivors = np.flatnonzero((reach >= best.reach * SLACK) & (np.diff(self.offsets) > 0))
        if len(survivors):
            dense[terms] = weights
            sizes = np.diff(self.offsets)[survivors]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(self.offsets[survivors] - ends + sizes, sizes)
            best.add(np.add.reduceat(dense[self.terms[at]] * self.impacts[at], ends - sizes), self.doc[survivors])
            dense[terms] = 0


def _searcher(queries: object, n_terms: int, top: int, reach: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Searches a partition's vectors, a bucket for each batch; ``reach`` has a score that each query's results must have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Queries = queries.value
        found = [Best(top, reach.get(q, 1)) for q in range(len(asked.terms))]
        shape = [(asked.heavy(q), asked.length(q)) if len(asked.terms[q]) else (0, 0.0) for q in range(len(found))]
        dense = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            doc, length, terms, impacts = (batch.column(c) for c in ("doc_id", "length", "terms", "impacts"))
            offsets = terms.offsets.to_numpy().astype(np.int64)
            bucket = Bucket(doc.to_numpy(), length.to_numpy(), offsets - offsets[0], terms.flatten().to_numpy(), impacts.flatten().to_numpy(), n_terms)
            for q, best in enumerate(found):
                if shape[q][0]:
                    bucket.search(asked.terms[q], asked.weights[q], *shape[q], best, dense)
        for q, best in enumerate(found):
            if len(best.doc):
                yield pa.RecordBatch.from_pydict({"query": pa.array([q] * len(best.doc), pa.int32()), "doc_id": pa.array(best.doc), "score": pa.array(best.score)})

    return run


def term_counts(vocabulary: object) -> Callable[[Column], Column]:
    """Column function: struct(n, terms, times) of whole texts: all words, and the numbers and occurrences of those in a broadcast vocabulary."""

    @F.arrow_udf("n long, terms array<int>, times array<long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = vocabulary.value
        for texts in batches:
            n, terms, times, offsets = [], [], [], [0]
            for text in texts:
                own = words(text.as_py())
                count = Counter(own)
                known = [w for w in count if w in number]
                n.append(len(own))
                terms += [number[w] for w in known]
                times += [count[w] for w in known]
                offsets.append(len(terms))
            ends = pa.array(offsets, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))]
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), *lists], names=["n", "terms", "times"])

    return run


def _best_of(found: DataFrame, top: int) -> DataFrame:
    """The best ``top`` rows of each query with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _search_block(docs: DataFrame, texts: list[list[str]], top: int) -> DataFrame:
    """(query, doc_id, score, rank): the best documents for each query, given by its texts."""
    spark = docs.sparkSession
    asked = [sorted({w for text in own for w in words(text)}) for own in texts]
    number = {w: i for i, w in enumerate(sorted({w for own in asked for w in own}))}
    counted = docs.select("doc_id", term_counts(spark.sparkContext.broadcast(number))(F.col("text")).alias("t"))
    counted = cut_lineage(counted.select("doc_id", "t.*").filter("n > 0"))
    n_docs, n_words = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = np.zeros(len(number), dtype=np.int64)
    for term, times in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
        held[term] = times
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], dtype=np.int64)
    terms = [np.array([number[w] for w in own], dtype=np.int64) for own in asked]
    terms = [t[np.argsort(-weight[t], kind="stable")] for t in terms]
    queries = spark.sparkContext.broadcast(Queries(terms, [weight[t] for t in terms]))

    size = F.expr(f"50 + (50 * n * {n_docs}L) div {n_words or 1}L")
    impacts = F.transform("times", lambda tf: F.call_function("div", 1000000000 * tf, 1000 * tf + 20 * F.col("m")))
    length = F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    vectors = counted.filter("doc_id is not null").withColumn("m", size).withColumn("impacts", impacts).select("doc_id", length.alias("length"), "terms", "impacts")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("length"), F.col("doc_id")]
    vectors = cut_lineage(vectors.repartitionByRange(parts, *order).sortWithinPartitions(*order))

    longest = vectors.approxQuantile("length", [1 - LONGEST], 0.005)
    first = F.col("length") >= (longest[0] if longest else 0.0)
    seeds = cut_lineage(_best_of(vectors.filter(first).mapInArrow(_searcher(queries, len(number), top, {}), FOUND), top))
    reach = {q: score for q, score in seeds.filter(F.col("rank") == top).select("query", "score").collect()}  # a number for each query
    others = vectors.filter(~first).mapInArrow(_searcher(queries, len(number), top, reach), FOUND)
    return _best_of(seeds.drop("rank").union(others), top)


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` with the highest scores above 0 for each item.

    Terms are runs of ASCII letters and digits and of all other non-ASCII
    characters, in lower case.  A term's weight falls with the documents that
    hold it, its impact rises with its share of a document.  Equal scores go by
    doc_id.  Rows that share an item_id are one query; null texts have no terms,
    and items without terms or matches give no rows.  Documents without an id
    are counted but never returned.
    """
    items = items.select("item_id", "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id").agg(F.collect_list("text").alias("texts"))
        rows = own.sort("item_id").collect()  # about BLOCK_BYTES
        ids = docs.sparkSession.createDataFrame([(q, r["item_id"]) for q, r in enumerate(rows)], items.select(F.lit(0).alias("query"), "item_id").schema)
        ranked = _search_block(docs.select("doc_id", "text"), [r["texts"] for r in rows], top)
        found.append(cut_lineage(ranked.join(F.broadcast(ids), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
