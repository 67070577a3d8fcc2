"""Substring deduplication by hashing lines and sentences.

Texts are cut into units: whole lines of any length, and the sentences in them, so that a passage is also found
where it was pasted into the middle of a line.  Short sentences are joined with their neighbours, so that
passages of these are found too.  Normalised units are hashed and grouped over
the whole corpus.  The earliest occurrence stays; the others are removed from their texts,
with their offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNIT = re.compile(r"[^\n.!?]+[.!?]*")
NOISE = re.compile(r"[\W_]+")
MIN_WORDS = 16  # sentences of fewer words are often written anew; from here on nearly all repeats are copies


def unit_spans(text: str, min_words: int) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and words of every line that has a word, and of every sentence of at least ``min_words`` words.

    A shorter sentence is joined with those after it, and also with those before it, until there are enough words.  So
    every sentence of a passage lies in a joined one that does not depend on what surrounds the passage.
    """
    units = [(m.start(), m.end(), words) for m in UNIT.finditer(text) if (words := NOISE.sub(" ", m[0].lower()).split())]
    joined, line = set(), 0
    for i, (start, end, words) in enumerate(units):
        if i + 1 == len(units) or "\n" in text[end:units[i + 1][0]]:
            if line < i or len(words) < min_words:
                joined.add((line, i))
            line = i + 1
        if len(words) >= min_words:
            yield start, end, words
            continue
        for step in (1, -1):
            n, j = len(words), i
            while n < min_words and 0 <= j + step < len(units):
                j += step
                n += len(units[j][2])
            if n >= min_words:
                joined.add((min(i, j), max(i, j)))
    for i, j in joined:
        yield units[i][0], units[j][1], [w for u in units[i:j + 1] for w in u[2]]


def text_units(docs: DataFrame, min_words: int) -> DataFrame:
    """Units of all texts: doc_id, start and end in code points, and a 96-bit digest (high, low)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                starts, ends, high, low = [], [], [], []
                for start, end, words in unit_spans(text or "", min_words):
                    digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))
                    starts.append(start)
                    ends.append(end)
                    high.append(int.from_bytes(digest[:8], "big", signed=True))
                    low.append(int.from_bytes(digest[8:12], "big", signed=True))
                if starts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc] * len(starts), pa.int64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
                         pa.array(high, pa.int64()), pa.array(low, pa.int32())], ["doc_id", "start", "end", "high", "low"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, end long, high long, low int")


def repeated_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every unit that occurred earlier (in a smaller doc_id, or before in the same text).

    Per unit: doc_id, start, end, and where it stays: kept_doc_id and kept_start.  A unit that begins
    inside the occurrence that stays is only listed from the end of that.
    """
    # One window in place of an aggregate and a join: all units are dealt out once, and sorting them can spill.
    units = text_units(docs, min_words).withColumn(
        "kept", F.min(F.struct("doc_id", "start", "end")).over(Window.partitionBy("high", "low")))
    later = F.struct("doc_id", "start") > F.struct("kept.doc_id", "kept.start")
    begin = F.when(F.col("doc_id") == F.col("kept.doc_id"), F.greatest("start", "kept.end")).otherwise(F.col("start"))
    return units.filter(later).select(
        "doc_id", begin.alias("start"), "end", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start")).filter(
        F.col("start") < F.col("end"))


def remove_repeated_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The texts that lose something: doc_id, the text that is left, and what was removed from where.

    ``removed`` lists start and end in the original text (code points, end exclusive) and the
    document and start of the occurrence that stays; they may overlap.  Repeated lines go whatever their
    length.  Within a line, sentences of fewer than ``min_words`` words only go together with repeated
    neighbours.  Texts may be of any length.  Case, white space and punctuation do not matter.  Null and
    empty texts have no units.  Rows that repeat a doc_id are one text's copies: only their first place in
    the order of doc_id and start counts, so they stay whole unless an earlier document holds their units.
    Other columns are not read.
    """
    spans = repeated_units(docs, min_words).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "kept_doc_id", "kept_start"))).alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            left = []
            for text, removed in zip(b.column("text").to_pylist(), b.column("removed").to_pylist()):
                at, kept = 0, []
                for s in removed:
                    kept.append(text[at:s["start"]])
                    at = max(at, s["end"])
                left.append("".join([*kept, text[at:]]))
            yield b.set_column(b.schema.get_field_index("text"), "text", pa.array(left, pa.string()))

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id")
    return joined.mapInArrow(cut, joined.schema)


def deduplicated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold lines or sentences of earlier documents, without these."""
    return remove_repeated_units(spark.read.parquet(f"{base}/documents.parquet"))
