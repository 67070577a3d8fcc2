"""Concatenate and cut: all texts as one stream of tokens, cut into sequences of fixed length.

The first pass turns texts into tokens and stores them with their offset inside their
partition.  A prefix sum over the partitions' totals turns those into offsets in the whole
stream.  The second pass cuts every text at the multiples of the sequence length, on all
machines at once: a text that crosses a boundary becomes one record per sequence.  Only the
very last sequence has padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relfeat.llm.text import slices
from relfeat.session import work_path

CACHED_BYTES = 240 << 20  # of each worker's known words
ENTRY_BYTES = 250  # of a known word, besides its letters and ids
BYTES_AT_ONCE = 2 << 20
WORDS_AT_ONCE = 200
SIGNS = ".,;:!?%&*$#|<>()[]-"  # no apostrophe: tokenizers treat some endings behind one as words
WORD_END = "</w>"
TOKENIZER = "word_bpe_49k.json"


class WordEncoder:
    """Token ids as packed bytes, for tokenizers that ignore case and white space and keep letters and signs apart.

    Such a tokenizer gives a text the tokens of its words and signs in a row, so each word is
    encoded once while it stays in a cache of bounded size, and a word with signs behind it is put
    together from both.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # known before; words that still occur move back
        self.size = 0

    def encode(self, texts: list[str] | pa.Array, end: int) -> list[bytes]:
        """The ids of every text, followed by ``end``."""
        return self.packed(pa.array(texts, pa.string()), end).to_pylist()

    def packed(self, texts: pa.Array, end: int) -> pa.Array:
        """The same as an array. Each different word is looked up once, and the texts are put together from numbers."""
        split = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = [*self._ids(words.dictionary.to_pylist()), np.array([end], self.kind).tobytes()]
        stops = np.cumsum(pc.list_value_length(split).to_numpy())
        of = np.insert(words.indices.to_numpy(), stops, len(ids) - 1)
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // self.kind.itemsize
        n = size[of]
        ends = np.cumsum(n)
        at = np.repeat((np.cumsum(size) - size)[of] - (ends - n), n) + np.arange(n.sum())
        offsets = np.append(0, ends[stops + np.arange(len(stops))]) * self.kind.itemsize
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer(offsets), pa.py_buffer(np.frombuffer(b"".join(ids), self.kind)[at])]).cast(pa.binary())

    def _ids(self, words: list[str]) -> list[bytes]:
        """The packed ids of different words."""
        if self.size > CACHED_BYTES // 2:
            self.older, self.known, self.size = self.known, {}, 0
        new = [w for w in words if w not in self.known]
        again = {w: ids for w in new if (ids := self.older.get(w)) is not None}
        self.known.update(again)
        self._learn({w for w in new if w not in again})
        self.size += sum(map(len, new)) * 8 + ENTRY_BYTES * len(new)
        return [self.known[w] for w in words]

    def _learn(self, words: set[str]) -> None:
        """Adds ``words`` to the known ones."""
        signed = {w: stem for w in words if not w.isalpha() and (stem := w.rstrip(SIGNS)).isalpha()}
        parts = set(signed.values()).union(w[len(stem):] for w, stem in signed.items())
        plain = parts.union(words.difference(signed)).difference(self.known)
        letters = [w for w in plain if w.isalpha()]
        for i in range(0, len(letters), WORDS_AT_ONCE):
            self._learn_letters(letters[i:i + WORDS_AT_ONCE])
        self._learn_singly([w for w in plain if not w.isalpha()])
        for w, stem in signed.items():
            self.known[w] = self.known[stem] + self.known[w[len(stem):]]

    def _learn_letters(self, words: list[str]) -> None:
        """Encodes words of letters in one go and cuts the ids behind each token that ends a word."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, self.kind)
        stops = (np.flatnonzero(self.ends_word[ids]) + 1) * self.kind.itemsize
        if len(stops) != len(words):  # the tokenizer marks no ends, or splits a word at a composed letter
            return self._learn_singly(words)
        packed, start = ids.tobytes(), 0
        for w, stop in zip(words, stops.tolist()):
            self.known[w] = packed[start:stop]
            start = stop

    def _learn_singly(self, words: list[str]) -> None:
        for w, e in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[w] = np.array(e.ids, self.kind).tobytes()


@cache
def _encoder(path: str) -> WordEncoder:
    """One for all tasks of a worker, so that these share its words."""
    return WordEncoder(path)


def token_stream(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (packed), n_tokens and its offset ``at`` in partition ``part``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for b in slices(batches, BYTES_AT_ONCE):
            ids = encoder.packed(pc.fill_null(b.column("text"), ""), end)
            n = pc.binary_length(ids).to_numpy().astype(np.int64) // encoder.kind.itemsize
            starts = at + np.cumsum(n) - n
            at += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), ids, pa.array(n), pa.array(starts),
                 pa.array(np.full(len(n), part, np.int32)), pa.array(np.full(len(n), encoder.kind.itemsize, np.int32))],
                ["doc_id", "ids", "n_tokens", "at", "part", "width"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids binary, n_tokens long, at long, part int, width int")


def pack(docs: DataFrame, tokenizer: str, *, length: int = 4096, end: int = 2) -> DataFrame:
    """Pieces of all texts in sequences of ``length`` tokens.

    Per piece: doc_id, start (tokens of the text before it), length, ids (packed unsigned
    integers of ``width`` bytes), doc_tokens, sequence_id and offset in that sequence.
    Every text is followed by the token ``end``; a null or empty text is that token alone.
    Repeated rows are packed once each.  Columns other than doc_id and text are not read.
    The tokens are stored in the shared checkpoint folder between the passes.
    """
    spark = docs.sparkSession
    stored = work_path(spark, "token-stream")
    token_stream(docs, tokenizer, end).write.option("compression", "zstd").parquet(stored)
    stream = spark.read.parquet(stored)
    totals = stream.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per partition of the first pass: few enough for one task and for a broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = stream.join(F.broadcast(bases), "part").select(
        "doc_id", "ids", "width", "n_tokens", (F.col("base") + F.col("at")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, n = b.column("at").to_numpy(), b.column("n_tokens").to_numpy()
            first, last = at // length, (at + n - 1) // length
            pieces = last - first + 1
            row = np.repeat(np.arange(len(n)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(sequence * length, at[row])
            stop = np.minimum((sequence + 1) * length, (at + n)[row])
            start, width, ids = begin - at[row], b.column("width").to_numpy()[row], b.column("ids")
            parts, of, whole = [], -1, b""
            for r, x, y in zip(row.tolist(), (start * width).tolist(), ((stop - at[row]) * width).tolist()):
                if r != of:
                    of, whole = r, ids[r].as_py()
                parts.append(whole[x:y])
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(stop - begin), pa.array(parts, pa.binary()),
                 pa.array(width), pa.array(n[row]), pa.array(sequence), pa.array(begin - sequence * length)],
                ["doc_id", "start", "length", "ids", "width", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(cut, "doc_id long, start long, length long, ids binary, width int, doc_tokens long, "
                                  "sequence_id long, offset long")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replaces the packed ids of each piece by their CRC-32 as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums = [zlib.crc32(np.frombuffer(x, f"<u{w}").astype("<u4"))
                    for x, w in zip(b.column("ids").to_pylist(), b.column("width").to_pylist())]
            yield b.drop_columns(["ids", "width"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    return pieces.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                                  "offset long, ids_crc32 long")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return with_checksum(pack(spark.read.parquet(f"{base}/documents.parquet"), path))
