"""Near duplicates by SimHash: fingerprints within a few bits of each other are linked.

Fingerprints are cut into blocks.  Two that differ in at most ``k`` bits agree in at least
``blocks - k`` of them, so they meet under some choice of that many blocks (pigeonhole).
Equal fingerprints are merged first: a text copied thousands of times is one candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.llm.components import smallest_reachable
from relfeat.session import materialize

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(len(words) - shingle + 1, 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, SHINGLES_AT_ONCE):  # bounds the memory that a very long text takes
        bits = np.unpackbits(hashes[i:i + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and the fingerprint (a signed long with the same bits) of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle) for t in b["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": prints})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fp long")


def _block_keys(fp: str, bits: int, blocks: int) -> list:
    """The bits of a fingerprint that each choice of ``blocks - bits`` blocks leaves, tagged with the choice."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    keys = []
    for k, chosen in enumerate(combinations(masks, blocks - bits)):
        mask = sum(chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(k).cast("byte").alias("k"), F.col(fp).bitwiseAND(F.lit(signed)).alias("v")))
    return keys


def close_fingerprints(prints: DataFrame, bits: int = 4, blocks: int = 7, crowd: int = 256) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (distinct longs ``fp``) within ``bits`` bits of each other.

    Fingerprints that share the bits of enough blocks are compared pair by pair.  Where more
    than ``crowd`` of them share these, comparing all pairs would grow with the square, so those are
    linked through midpoints instead: two fingerprints within ``bits`` of each other have a
    64-bit value within half as many of both, and each is linked to the smallest at that value.
    """
    keyed = prints.select("fp", F.explode(F.array(*_block_keys("fp", bits, blocks))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = materialize(keyed.join(sizes, "key"))
    few = shared.filter(F.col("n") <= crowd).select("key", "fp")
    pairs = few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), "key").filter(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits)).select("a", "b")

    # Values within ``far`` bits of a fingerprint; those within ``near`` bits come first.
    near, far = bits // 2, bits - bits // 2
    rings = [{0}]
    for _ in range(far):
        rings.append({f ^ (1 << i) for f in rings[-1] for i in range(BITS)} - set().union(*rings))
    n_near = sum(map(len, rings[:near + 1]))
    flips = np.array([f for ring in rings for f in sorted(ring)], np.uint64).view(np.int64)

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for some in np.array_split(b["fp"].to_numpy(), len(b) // 256 + 1):
                yield pd.DataFrame({"fp": np.repeat(some, len(flips)), "middle": (some[:, None] ^ flips).ravel(),
                                    "near": np.tile(np.arange(len(flips)) < n_near, len(some))})

    points = shared.filter(F.col("n") > crowd).select("fp").distinct().mapInPandas(
        around, "fp long, middle long, near boolean")
    least = points.groupBy("middle").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("b"),
                                         F.count(F.lit(1)).alias("n")).filter("n > 1 and b is not null")
    return pairs.unionByName(points.join(least, "middle").select(F.col("fp").alias("a"), "b").filter("a <> b"))


def near_duplicates(docs: DataFrame, *, shingle: int = 4, bits: int = 4, crowd: int = 256) -> DataFrame:
    """One row per row of ``docs``: doc_id, fp (its SimHash as a long) and component_id.

    component_id is the smallest doc_id that can be reached over links between fingerprints
    that differ in at most ``bits`` bits.  Null and empty texts have fingerprint 0 and are linked
    like any other; a text shorter than a shingle is one shingle.  Repeated rows get equal rows.
    Columns other than doc_id and text are neither read nor returned.
    """
    prints = materialize(fingerprints(docs, shingle))
    groups = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    linked = smallest_reachable(close_fingerprints(groups.select("fp"), bits, crowd=crowd))
    known = groups.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    named = known.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
