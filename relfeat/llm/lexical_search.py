"""Ranks all documents for many queries at once, sharing the work between queries.

Queries have terms in common, and a document's score is a sum over terms.  Sets of terms that
several queries share are mined first, as pairs of pairs of terms: each set is the sum of two
smaller ones, so that the sets form a graph in which no sum is computed twice.  Per group of
documents, the graph is evaluated from terms upwards into partial scores, and each query adds
the few sets that make it up.

Two passes read the documents.  The first keeps how often each holds the queries' terms, from
which the terms' weights follow; the second scores that table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relfeat.session import work_path

# Letters, digits and everything beyond ASCII belong to terms; A-Z become a-z.
TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
TERMS_AT_ONCE = 500_000  # of the queries that are evaluated together
CELLS = 1 << 20  # partial scores held at once


def terms_of(text: bytes | None) -> list[bytes]:
    """Maximal runs of letters, digits and characters beyond ASCII, in lower case as far as they are ASCII."""
    return (text or b"").translate(TO_TERMS).split()


@dataclass
class SharedSums:
    """Terms of queries, arranged so that common sums are computed once.

    Node i below ``n_terms`` is a term; each further one is the sum of the two nodes that its
    level lists.  ``nodes`` holds the nodes of all queries in a row, ``starts`` each query's first.
    """

    n_terms: int
    levels: list[np.ndarray]
    nodes: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return self.n_terms + sum(len(level) for level in self.levels)

    @classmethod
    def mine(cls, queries: list[list[int]], n_terms: int) -> SharedSums:
        """Merges neighbouring nodes that several queries share, until none are left.

        Every query (none empty) lists its terms with the ones first that most queries have, so common terms are neighbours.
        """
        common = Counter(t for q in queries for t in q)
        left, levels, size = [sorted(q, key=lambda t: (-common[t], t)) for q in queries], [], n_terms
        while True:
            pairs = Counter(p for q in left for p in set(zip(q, q[1:])))
            made: dict[tuple[int, int], int] = {}
            for k, q in enumerate(left):
                new, i = [], 0
                while i < len(q):
                    here = tuple(q[i:i + 2])
                    later = pairs.get(tuple(q[i + 1:i + 3]), 0)
                    if pairs.get(here, 0) > 1 and pairs[here] >= later:
                        new.append(made.setdefault(here, size + len(made)))
                        i += 2
                    else:
                        new.append(q[i])
                        i += 1
                left[k] = new
            if not made:
                break
            levels.append(np.array(list(made), np.int64))
            size += len(made)
        lengths = np.array([len(q) for q in left], np.int64)
        return cls(n_terms, levels, np.array([n for q in left for n in q], np.int64), np.cumsum(lengths) - lengths)

    def totals(self, terms: np.ndarray) -> np.ndarray:
        """Sums of every query, from one row for each term and one column for each document."""
        sums, first = np.empty((self.size, terms.shape[1]), terms.dtype), self.n_terms
        sums[:first] = terms
        for level in self.levels:
            np.add(sums[level[:, 0]], sums[level[:, 1]], out=sums[first:first + len(level)])
            first += len(level)
        return np.add.reduceat(sums[self.nodes], self.starts, axis=0)


class Best:
    """The ``k`` highest scores of each query so far, equal ones by document."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.floor = k, np.ones(queries, np.int64)  # scores of 0 never count
        self.rows = np.empty((3, 0), np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        query, at = np.nonzero(scores >= self.floor[:, None])
        rows = np.hstack([self.rows, np.stack([query, -scores[query, at], docs[at]])])
        rows = rows[:, np.lexsort(rows[::-1])]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self.k]
        last = rows[:, rank == self.k - 1]
        self.floor[last[0]] = -last[1]


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per row: doc_id, its number of terms, and packed numbers and counts of the queries' terms in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, terms, counts = [], [], []
            for text in b.column("text"):
                found = terms_of(text.as_py())
                held = Counter(filter(numbers.__contains__, found))
                length.append(len(found))
                terms.append(np.fromiter(map(numbers.__getitem__, held), "<i4", len(held)).tobytes())
                counts.append(np.fromiter(held.values(), "<i4", len(held)).tobytes())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(length, pa.int64()), pa.array(terms, pa.binary()),
                                              pa.array(counts, pa.binary())], ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, length long, terms binary, counts binary")


def _holders(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many rows hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for b in batches:
            held += np.bincount(np.frombuffer(b"".join(b.column("terms").to_pylist()), "<i4"), minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], ["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for r in counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r["term"]] = r["n"]
    return out


def _rank(docs: DataFrame, queries: dict[int | None, list[bytes]], k: int) -> DataFrame:
    """The ``k`` best documents for each of a bounded number of queries."""
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    shared = SharedSums.mine([[numbers[t] for t in terms] for terms in queries.values()], len(numbers))
    names = np.array(list(queries), object)

    stored = work_path(spark, "query-terms")
    _term_counts(docs, numbers).write.option("compression", "zstd").parquet(stored)
    counted = spark.read.parquet(stored)
    n_docs, n_all = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in _holders(counted, len(numbers)).tolist()],
                      np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = Best(len(names), k), max(1, CELLS // shared.size)
        for whole in batches:
            for first in range(0, whole.num_rows, step):
                b = whole.slice(first, step)
                terms = b.column("terms").to_pylist()
                at = np.repeat(np.arange(len(terms)), [len(t) // 4 for t in terms])
                term, count = (np.frombuffer(b"".join(x), "<i4").astype(np.int64) for x in (terms, b.column("counts").to_pylist()))
                slowing = 10 + 90 * b.column("length").to_numpy() * n_docs // max(n_all, 1)
                parts = np.zeros((len(numbers), len(terms)), np.int64)
                parts[term, at] = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * slowing[at]))
                best.add(shared.totals(parts), b.column("doc_id").to_numpy())
        query, score, doc = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(names[query].tolist(), pa.int64()), pa.array(doc), pa.array(-score)],
                                         ["item_id", "doc_id", "score"])

    found = counted.filter("doc_id IS NOT NULL").select("doc_id", "length", "terms", "counts").mapInArrow(
        run, "item_id long, doc_id long, score long")
    # Each task sent its k best; those of some tasks are compared before all meet.
    order = [F.desc("score"), F.asc("doc_id")]
    some = found.withColumn("part", F.spark_partition_id() % 64).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).filter(F.col("rank") <= k)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).filter(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each item (item_id, text) best: item_id, rank, doc_id, score.

    Rarer terms weigh more, and repeats and long texts less (BM25 in whole numbers).  Equal scores rank
    by doc_id.  Documents without any of the item's terms are left out, so an item without terms has
    no rows.  Rows of equal item_id make one item with the terms of all.  Repeated documents are ranked each;
    rows without a doc_id count in the statistics only.  Null texts have no terms.  Other columns are not read.

    Items are read in turn and evaluated some at a time; each such group reads the documents once.
    """
    spark, found, waiting, size = docs.sparkSession, None, {}, 0

    def add(some: dict) -> DataFrame:
        new = _rank(docs, some, k)
        return new if found is None else found.unionByName(new)

    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).orderBy("item_id")
    for item, text in rows.toLocalIterator():
        if size >= TERMS_AT_ONCE and item not in waiting:
            found, waiting, size = add(waiting), {}, 0
        terms = set(terms_of(text and bytes(text))).union(waiting.get(item, ()))
        if terms:
            size += len(terms) - len(waiting.get(item, ()))
            waiting[item] = sorted(terms)
    if waiting:
        found = add(waiting)
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
