"""Aligns the tokens that two tokenizers give the same texts.

Every task turns its texts into Arrow lists of token ids, flattens them and adds up the tokens'
byte lengths within each text.  A hash join of both sides on (text, byte offset) finds where
tokens of both end together; these places cut the tokens into groups, and every offset at which
any token ends stands for one link, a pair of tokens that share bytes.  Each task counts in how
many of its texts a pair of ids is linked, and Spark merges these counts.

Texts travel in blocks: one row holds the pairs of some thousand texts once, so that the merged
counts return to few rows instead of one for every pair of every text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from relfeat.session import work_path

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Both tokenizers always end a token before a single space between other characters.
CUT = re.compile(r"(?<=\S)(?= \S)")
SECTION = 1 << 20  # characters that are aligned at once
BLOCK = 1 << 23  # characters whose results share a row
CACHED_CHUNKS, LONGEST_CACHED = 250_000, 60
TEXT_BITS = 40  # an offset within a section takes fewer bits


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Ids of both tokenizers for chunks of text that start with a space; common chunks are encoded once."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        alphabet, vocabulary = byte_alphabet(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if alphabet.keys() >= set(token) else token.encode()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(names)]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def learn(self, chunks: set[str]) -> dict[str, tuple[bytes, bytes] | None]:
        """Packed ids of every chunk; none where the tokens' bytes are not the chunk's."""
        new = list(chunks.difference(self.known))
        if len(self.known) + len(new) > CACHED_CHUNKS:
            self.known, new = {}, list(chunks)
        found = {}
        left, right = self.a.encode_batch_fast(new, add_special_tokens=False), self.b.encode([c[1:] for c in new], num_threads=1)
        for chunk, x, y in zip(new, left, right):
            x, whole = x.ids, chunk.encode("utf-8", "replace")
            same = b"".join([self.a_bytes[i] for i in x]) == whole == b"".join([self.b_bytes[i] for i in y])
            found[chunk] = (np.array(x, "<u4").tobytes(), np.array(y, "<u4").tobytes()) if same else None
        self.known.update((c, ids) for c, ids in found.items() if len(c) <= LONGEST_CACHED)
        return self.known if len(found) == 0 or max(map(len, found)) <= LONGEST_CACHED else {**self.known, **found}


@cache
def _tokenizers(byte_level: str, pieces: str) -> TokenizerPair:
    """One pair for all tasks of a worker, so that these share its chunks."""
    return TokenizerPair(byte_level, pieces)


@cache
def _printed(size: int) -> pa.Array:
    """The ids below ``size`` as decimal numbers, followed by a comma, then the same with a bar and a semicolon."""
    return pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(size)], pa.large_binary())


def sections(text: str) -> Iterator[str]:
    """The text behind a space, in parts of about SECTION characters that end where both tokenizers end a token."""
    text, start = " " + text, 0
    while start < len(text):
        cut = CUT.search(text, start + SECTION) if len(text) - start > SECTION else None
        stop = cut.start() if cut else len(text)
        yield text[start:stop]
        start = stop


def _ends(ids: pa.ListArray, lengths: pa.Array, place: str) -> pa.Table:
    """Per token: its place and the key of its end, made of its list and the bytes up to there in that list."""
    parent = pc.list_parent_indices(ids).cast(pa.int64())
    total = pc.cumulative_sum(lengths.take(pc.list_flatten(ids)))
    stops = ids.offsets.to_numpy()[1:]
    before = np.concatenate([[0], total.to_numpy()[stops[:-1] - 1]])  # no list is empty
    end = pc.subtract(total, pa.array(before).take(parent))
    key = pc.bit_wise_or(pc.shift_left(parent, TEXT_BITS), end)
    return pa.table({"key": key, place: pa.array(np.arange(len(key)))})


def align(a: pa.ListArray, b: pa.ListArray, a_lengths: pa.Array, b_lengths: pa.Array) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Links between the tokens of two lists of id lists (none empty) whose tokens cover the same bytes list by list.

    Returns the links in order (list, id in a, id in b), and per group the number of a's and of b's tokens up to its end.
    """
    both = _ends(a, a_lengths, "a").join(_ends(b, b_lengths, "b"), "key", join_type="full outer", use_threads=False)
    both = both.take(pc.sort_indices(both["key"])).combine_chunks()
    common = pc.and_(both["a"].is_valid(), both["b"].is_valid())
    groups = both.filter(common)
    # The token that covers an offset is the next one to end.
    left, right = (pc.fill_null_backward(both[side].combine_chunks()) for side in "ab")
    links = pa.table({"list": pc.shift_right(both["key"], TEXT_BITS),
                      "a": pc.list_flatten(a).take(left), "b": pc.list_flatten(b).take(right)})
    return links, groups["a"].to_numpy() + 1, groups["b"].to_numpy() + 1


def printed_groups(a: pa.ListArray, b: pa.ListArray, a_stop: np.ndarray, b_stop: np.ndarray) -> list[memoryview]:
    """Per list its groups as text, like ``a1,a2|b1;a3|b2,b3;``."""
    x, y = pc.list_flatten(a).to_numpy().astype(np.int64), pc.list_flatten(b).to_numpy().astype(np.int64)
    size = 1 << 16 if max(x.max(), y.max()) < 1 << 16 else int(max(x.max(), y.max())) + 1
    x[a_stop - 1] += size  # a bar behind the last of a group
    y[b_stop - 1] += 2 * size
    a_count, b_count = np.diff(a_stop, prepend=0), np.diff(b_stop, prepend=0)
    order = np.empty(len(x) + len(y), np.int64)
    order[np.arange(len(x)) + np.repeat(b_stop - b_count, a_count)] = x
    order[np.arange(len(y)) + np.repeat(a_stop, b_count)] = y
    text = _printed(size).take(pa.array(order))
    _, offsets, data = text.buffers()
    offsets, data = np.frombuffer(offsets, np.int64), memoryview(data)
    bounds = offsets[a.offsets.to_numpy() + b.offsets.to_numpy()]
    return [data[i:j] for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _lists(parts: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), "<u4")))


class Block:
    """Results of some texts: numbers and a digest per text, and how often each text links each pair of ids."""

    SCHEMA = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
              "groups_sha256 array<string>, entries array<int>, entry_pair binary, entry_links binary, "
              "pair array<long>, holders array<long>")

    def __init__(self, tokenizers: TokenizerPair) -> None:
        self.tokenizers, self.ids, self.size = tokenizers, [], 0
        self.a_lengths, self.b_lengths = (pa.array([len(t) for t in side], pa.int64())
                                          for side in (tokenizers.a_bytes, tokenizers.b_bytes))
        self.numbers: list[np.ndarray] = []  # per aligned part: text, tokens of a and of b, groups, links
        self.hashes: dict[int, hashlib._Hash] = {}
        self.counts: list[pa.Table] = []
        self.waiting: list[tuple[int, bytes, bytes]] = []
        self.waiting_size = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        place = len(self.ids)
        self.ids.append(doc_id)
        self.size += len(text or "")
        for part in sections(text) if text else ():
            chunks = CUT.split(part)
            known = self.tokenizers.learn(set(chunks))
            ids = [known[c] for c in chunks]
            if None in ids:  # the whole text counts as one without tokens
                self._forget(place)
                return
            self.waiting.append((place, b"".join([x for x, _ in ids]), b"".join([y for _, y in ids])))
            self.waiting_size += len(part)
            if self.waiting_size >= SECTION:
                self._align()

    def _forget(self, place: int) -> None:
        self.waiting = [w for w in self.waiting if w[0] != place]
        self.hashes.pop(place, None)
        self.numbers = [n[:, n[0] != place] for n in self.numbers]
        self.counts = [t.filter(pc.not_equal(t["text"], place)) for t in self.counts]

    def _align(self) -> None:
        if not self.waiting:
            return
        places = np.array([w[0] for w in self.waiting])
        a, b = _lists([w[1] for w in self.waiting]), _lists([w[2] for w in self.waiting])
        self.waiting, self.waiting_size = [], 0
        links, a_stop, b_stop = align(a, b, self.a_lengths, self.b_lengths)
        of = links["list"].to_numpy()
        groups = np.diff(np.searchsorted(a_stop, a.offsets.to_numpy(), "right"))
        self.numbers.append(np.stack([places, np.diff(a.offsets), np.diff(b.offsets), groups, np.bincount(of, minlength=len(places))]))
        for place, text in zip(places.tolist(), printed_groups(a, b, a_stop, b_stop)):
            if place in self.hashes:
                self.hashes[place].update(b";")
            self.hashes.setdefault(place, hashlib.sha256()).update(text[:-1])
        pair = pc.bit_wise_or(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64()))
        table = pa.table({"text": places[of], "pair": pair})
        self.counts.append(table.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).rename_columns(
            ["text", "pair", "links"]))

    def row(self, number: int) -> pa.RecordBatch:
        """The block as one row."""
        self._align()
        n, sums = len(self.ids), np.zeros((4, len(self.ids)), np.int64)
        for part in self.numbers:
            np.add.at(sums, (slice(None), part[0]), part[1:])
        empty = pa.table({"text": pa.array([], pa.int64()), "pair": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        counts = pa.concat_tables([empty, *self.counts]).group_by(["text", "pair"], use_threads=False).aggregate(
            [("links", "sum")]).sort_by("text").combine_chunks()
        text, links = counts["text"].to_numpy(), counts["links_sum"].to_numpy()
        coded = pc.dictionary_encode(counts["pair"].combine_chunks())
        which = coded.indices.to_numpy()
        digests = [self.hashes[i].hexdigest() if i in self.hashes else "" for i in range(n)]
        values = [[number], [pa.array(self.ids, pa.int64())], *([s] for s in sums), [digests],
                  [np.bincount(text, minlength=n)], [which.astype("<i4").tobytes()], [links.astype("<i8").tobytes()],
                  [coded.dictionary], [np.bincount(which, minlength=len(coded.dictionary))]]
        whole, many = pa.int64(), pa.list_(pa.int64())
        types = [whole, *[many] * 5, pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary(), many, many]
        names = [field.split()[0] for field in self.SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)


def aligned_blocks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The texts of ``docs`` aligned within each task, some thousand to a row (see ``Block``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = _tokenizers(byte_level, pieces), TaskContext.get().partitionId() << 32
        block = Block(pair)
        for b in batches:
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                block.add(doc_id, text.as_py())
                if block.size >= BLOCK:
                    yield block.row(number)
                    block, number = Block(pair), number + 1
        if block.ids:
            yield block.row(number)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, Block.SCHEMA)


def _per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes blocks apart; ``counts`` has the merged count of each of the block's pairs, in order, and whether it is the best."""
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    for batch in batches:
        for r in range(batch.num_rows):
            row = batch.slice(r, 1)
            ids = row.column("doc_id").flatten()
            entries = np.array(row.column("entries").flatten())
            which = np.frombuffer(row.column("entry_pair")[0].as_py(), "<i4")
            links = np.frombuffer(row.column("entry_links")[0].as_py(), "<i8")
            counts = row.column("counts").flatten()
            count, best = np.array(counts.field("n"), np.int64), np.array(counts.field("best"), bool)
            text = np.repeat(np.arange(len(ids)), entries)
            n_best, count_sum = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
            np.add.at(n_best, text, links * best[which])
            np.add.at(count_sum, text, links * count[which])
            yield pa.RecordBatch.from_arrays(
                [ids, *(row.column(c).flatten() for c in numbers), pa.array(n_best), pa.array(count_sum),
                 row.column("groups_sha256").flatten()],
                ["doc_id", *numbers, "n_best", "count_sum", "groups_sha256"])


def linked_pairs(blocks: DataFrame) -> DataFrame:
    """Per pair of ids that any text links: a, b, n (texts that link it) and best (no pair with the same a has more)."""
    pairs = blocks.select(F.explode(F.arrays_zip("pair", "holders")).alias("p")).groupBy("p.pair").agg(F.sum("p.holders").alias("n"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for each id of the other vocabulary
    return pairs.select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "n",
                        (F.col("n") == F.max("n").over(of_a)).alias("best"))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece tokenizer share the bytes of every text.

    One row per row of ``docs``: doc_id; n_a and n_b, the tokens of each; n_groups, the runs between
    offsets at which tokens of both end; n_links, the pairs of tokens that share bytes; n_best, the
    links whose ids are linked in as many texts as any pair with that byte-level id; count_sum, the sum
    of those numbers of texts over all links; groups_sha256, a digest of the groups' ids.

    Null and empty texts, and those that the tokens do not reproduce, have no tokens: zeros and an
    empty digest.  Repeated rows count once each.  Long texts are aligned in sections.  Columns other
    than doc_id and text are not read.  The blocks are stored in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    stored = work_path(spark, "token-alignment")
    aligned_blocks(docs, byte_level, pieces).write.option("compression", "zstd").parquet(stored)
    blocks = spark.read.parquet(stored)
    places = blocks.select("block", F.posexplode("pair").alias("place", "pair"))
    counts = places.join(linked_pairs(blocks).select("pair", "n", "best"), "pair").groupBy("block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "n", "best"))),
                    lambda c: F.struct(c["n"].alias("n"), c["best"].alias("best"))).alias("counts"))
    none = F.array().cast("array<struct<n:bigint,best:boolean>>")
    whole = blocks.drop("pair", "holders").join(counts, "block", "left").withColumn("counts", F.coalesce("counts", none))
    return whole.mapInArrow(_per_document, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                           "count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Alignment of two public tokenizers' tokens over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
