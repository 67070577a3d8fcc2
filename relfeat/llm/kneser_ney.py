"""Perplexity under an interpolated modified Kneser-Ney trigram model of the corpus itself.

The model is counted in Spark and written as sorted arrays to the shared checkpoint folder,
one file per shard and order.  Workers map the files into memory and look up only what their
texts need, so neither the driver nor a worker ever holds the whole model.

Words are numbered by how often they occur, so that most numbers are small and compress well.
A pair of words is one number, made of both.  Pairs are dealt to shards by their first word,
and those of very frequent words by both.  A triple lies in the shard of its first two words, whose
place among that shard's pairs tells where their continuations are; if both are very
frequent, it is dealt by its last word instead.  Only triples are counted as they occur; a pair counts
the different words before it, and a word those before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.llm.text import slices
from relfeat.session import local_path, work_path

END = b""  # stands before and after every text; no word is empty
BYTES_AT_ONCE = 6 << 20
COUNTS_AT_ONCE = 2_000_000
TOKENS_AT_ONCE = 3_000_000
TOKENS_PER_SHARD = 4_000_000
OPEN_FILES = 400


@dataclass
class Texts:
    """Some texts as places in a list of their different words. Words are in lower case (A to Z only); an end follows each text."""

    ids: pa.Array
    words: list[bytes]
    of: np.ndarray  # each token's place in ``words``
    starts: np.ndarray  # where each text begins


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Texts]:
    """A bounded number of bytes at a time, or one longer text."""
    for b in slices(batches, BYTES_AT_ONCE):
        text = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(b["text"], "")))
        text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(text, "", " "))  # the last space is followed by END
        tokens = pc.ascii_split_whitespace(text)
        words = tokens.flatten().dictionary_encode()
        yield Texts(b["doc_id"] if "doc_id" in b.schema.names else None, words.dictionary.cast(pa.binary()).to_pylist(),
                    words.indices.to_numpy(), np.cumsum([0, *pc.list_value_length(tokens).to_pylist()[:-1]]))


def _digests(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _save(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Writes arrays as one file that appears all at once, so that a repeated task does no harm."""
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/{name}.{TaskContext.get().taskAttemptId()}"
    columns = [pa.ListArray.from_arrays(pa.array([0, x.size], pa.int32()), pa.array(x.ravel())) for x in arrays.values()]
    rows = pa.RecordBatch.from_arrays(columns, list(arrays))
    with pa.OSFile(part, "wb") as f, pa.ipc.new_file(f, rows.schema) as out:
        out.write_batch(rows)
    os.replace(part, f"{folder}/{name}")


@lru_cache(OPEN_FILES)
def _open(path: str) -> dict[str, np.ndarray] | None:
    """The arrays of a file, mapped into memory; none if nothing was dealt to it."""
    if not os.path.exists(path):
        return None
    rows = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    return {name: rows[name].values.to_numpy() for name in rows.schema.names}


def _groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The different keys (from 0), each with its places in order."""
    if len(keys):
        order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
        for here in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            yield int(keys[here[0]]), here


def _begins(*ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin in columns of numbers from 0."""
    return np.flatnonzero(np.logical_or.reduce([np.diff(x, prepend=-1) != 0 for x in ordered]))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in order and how often each occurs."""
    values = np.sort(values)
    at = _begins(values)
    return values[at], np.diff(at, append=len(values))


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order and the sums of their counts (or rows of counts)."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.add.reduceat(n[order].astype(np.int64), at)


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of numbers in a sorted array, and whether they are there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def _find_between(known: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same, each number within a sorted stretch of its own."""
    low, stop, left = low.astype(np.int64), high.astype(np.int64), np.flatnonzero(low < high)
    high = stop.copy()
    while len(left):
        middle = (low[left] + high[left]) >> 1
        less = known[middle] < wanted[left]
        low[left[less]] = middle[less] + 1
        high[left[~less]] = middle[~less]
        left = left[low[left] < high[left]]
    hit = low < stop
    hit[hit] = known[low[hit]] == wanted[hit]
    return low, hit


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _bytes(n: np.ndarray, name: str = "n") -> dict[str, np.ndarray]:
    """Counts in one byte each, and the few large ones apart."""
    large = np.flatnonzero(n > 254)
    return {name: np.minimum(n, 255).astype(np.uint8), f"{name}_large": large, f"{name}_counts": n[large]}


def _counts(file: dict[str, np.ndarray], at: np.ndarray, name: str = "n") -> np.ndarray:
    n = file[name][at].astype(np.int64)
    large = np.flatnonzero(n == 255)
    n[large] = file[f"{name}_counts"][np.searchsorted(file[f"{name}_large"], at[large])]
    return n


def _kinds(rows: np.ndarray) -> dict[str, np.ndarray]:
    """Rows of counts as numbers of different rows, since nearly all are alike; those with large counts stand for themselves."""
    small, steps = rows.max(axis=1, initial=0) < 256, 8 * np.arange(rows.shape[1])
    keys = (rows[small] << steps).sum(axis=1)
    known = _runs(keys)[0]
    kind = np.empty(len(rows), np.int64)
    kind[small], kind[~small] = np.searchsorted(known, keys), len(known) + np.arange(len(rows) - len(keys))
    return {"kind": _small(kind), "kinds": np.concatenate([known[:, None] >> steps & 255, rows[~small]])}


def _planes(values: np.ndarray) -> bytes:
    """The numbers byte by byte, compressed: the upper bytes are nearly all zero."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _numbers(column: pa.ChunkedArray, kind: str, steps: bool = False) -> np.ndarray:
    """All numbers of a column of ``_planes``; with ``steps``, these are the differences of each row's numbers."""
    def read(packed: bytes) -> np.ndarray:
        raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
        return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()

    rows = (read(x.as_py()) for x in column)
    return np.concatenate([np.cumsum(x) if steps else x for x in rows])


FACTS = ["total", "n1", "n2", "n3"]


def _facts(n: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per context, whose continuations begin ``at``: the sum of their counts, and how many count 1, 2, and more."""
    return np.stack([np.add.reduceat(x, at, dtype=np.int64) for x in (n, n == 1, n == 2, n > 2)], axis=1) if len(at) else (
        np.empty((0, 4), np.int64))


def _spectrum(n: np.ndarray) -> np.ndarray:
    """The sum of counts, and how many are 1, 2, 3, 4, and more than 2."""
    return np.array([n.sum(), *((n == k).sum() for k in range(1, 5)), (n > 2).sum()], np.int64)


@dataclass
class Words:
    """The vocabulary: files of sorted digests with counts. A word's number grows with its rank by frequency within its file."""

    folder: str
    files: list[tuple[int, int, int]]  # number of the file, its words, its first digest
    total: int  # tokens

    @cached_property
    def firsts(self) -> np.ndarray:
        return np.array([first for _, _, first in self.files], np.int64)

    @property
    def different(self) -> int:
        return sum(n for _, n, _ in self.files)

    @property
    def size(self) -> int:
        """More than any word's number."""
        return len(self.files) * max(n for _, n, _ in self.files)

    def find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of the words; -1 and 0 for unknown ones."""
        ids, counts = np.full(len(digests), -1, np.int64), np.zeros(len(digests), np.int64)
        for k, here in _groups(np.searchsorted(self.firsts, digests, "right")):
            if k:
                file = _open(f"{self.folder}/words-{self.files[k - 1][0]}")
                at, hit = _find(file["digest"], digests[here])
                ids[here[hit]] = file["rank"][at[hit]].astype(np.int64) * len(self.files) + k - 1
                counts[here[hit]] = file["count"][at[hit]]
        return ids, counts

    def frequent(self, spark: SparkSession, least: int) -> np.ndarray:
        """Sorted numbers of the end and of words that make up a notable part of a shard; there can only be a few per shard."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for k in b["id"].to_pylist():
                    file = _open(f"{self.folder}/words-{self.files[k][0]}")
                    found = file["rank"][file["count"] > least].astype(np.int64) * len(self.files) + k
                    yield pa.RecordBatch.from_arrays([pa.array(found)], ["id"])

        found = [r.id for r in spark.range(len(self.files)).mapInArrow(run, "id long").collect()]
        return np.array(sorted({*found, self.end}), np.int64)

    @cached_property
    def end(self) -> int:
        return int(self.find(_digests([END]))[0][0])


def _store_words(texts: DataFrame, folder: str) -> Words:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for some in _texts(batches):
            held.append((_digests(some.words), np.bincount(some.of, minlength=len(some.words))))
            if sum(len(n) for _, n in held) > COUNTS_AT_ONCE:
                held = [_summed(*map(np.concatenate, zip(*held)))]
                if len(held[0][0]) > COUNTS_AT_ONCE // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["word", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(*map(np.concatenate, zip(*held)))], ["word", "n"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("word", pa.int64()), ("n", pa.int64())]))
        if len(rows):
            part, digest, n = TaskContext.get().partitionId(), rows["word"].to_numpy(), rows["n"].to_numpy()
            rank = np.empty(len(n), np.int64)
            rank[np.argsort(-n, kind="stable")] = np.arange(len(n))
            _save(folder, f"words-{part}", digest=digest, count=_small(n), rank=_small(rank))
            yield pa.RecordBatch.from_pylist([{"part": part, "words": len(n), "first": int(digest[0]), "tokens": int(n.sum())}])

    counts = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ordered = counts.repartitionByRange("word").sortWithinPartitions("word")
    files = ordered.mapInArrow(write, "part long, words long, first long, tokens long").collect()
    files = sorted(files, key=lambda f: f["first"])
    return Words(folder, [(f["part"], f["words"], f["first"]) for f in files], sum(f["tokens"] for f in files))


@dataclass
class Shards:
    """How pairs and triples are dealt out."""

    n: int
    size: int
    frequent: np.ndarray  # sorted numbers of such words, at most a few per shard

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """By the first word, or by both words if the first is very frequent."""
        first, second = pairs // self.size, pairs % self.size
        return (first * 0x9E3779B1 + np.where(np.isin(first, self.frequent), second * 0x85EBCA77, 0) >> 7) % self.n

    def of_triples(self, pairs: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Like their first two words, or by the last if those are spread."""
        return np.where(self.spreads(pairs), (third * 0x9E3779B1 >> 7) % self.n, self.of(pairs))

    def spreads(self, pairs: np.ndarray) -> np.ndarray:
        """Whether triples that begin with the pair are spread over all shards: if both words are very frequent."""
        return np.isin(pairs // self.size, self.frequent) & np.isin(pairs % self.size, self.frequent)


def _before(of: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Each token's predecessor; the end mark for the first of a text."""
    out = np.roll(of, 1)
    out[starts] = end
    return out


def _different_triples(ids: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, ...]:
    """First, second and third words of the different triples of some texts, in order, and their counts."""
    used = _runs(ids)[0]
    third = np.searchsorted(used, ids)
    second = _before(third, starts, int(np.searchsorted(used, end)))
    first = _before(second, starts, int(np.searchsorted(used, end)))
    if len(used) < 1 << 21:  # three places fit into one number, which sorts much faster
        key = np.sort(first << 42 | second << 21 | third)
        at = _begins(key)
        n, key = np.diff(at, append=len(key)), key[at]
        first, second, third = key >> 42, key >> 21 & (1 << 21) - 1, key & (1 << 21) - 1
    else:
        order = np.lexsort((third, second, first))
        at = _begins(first[order], second[order], third[order])
        n, order = np.diff(at, append=len(order)), order[at]
        first, second, third = first[order], second[order], third[order]
    return used[first], used[second], used[third], n


def _count_triples(texts: DataFrame, words: Words, shards: Shards) -> DataFrame:
    """Counts of word triples, written as sorted arrays per shard.

    The continuations of a pair are a stretch of last words; the stretches are in the order of the pairs.
    Triples of spread pairs are stored apart, as the place of the pair and the last word in one number.
    Returns packed counts of the different words before each pair, by the ``shard`` of the pair.
    """
    size = shards.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        n_held = 0

        def out() -> Iterator[pa.RecordBatch]:
            first, second, third, n = _different_triples(*map(np.concatenate, zip(*held)), words.end)
            pairs = first * size + second
            for s, here in _groups(shards.of_triples(pairs, third)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s], pa.int32()), pa.array([_planes(np.diff(pairs[here], prepend=0))]),
                     pa.array([_planes(third[here].astype("<u4") if size < 1 << 32 else third[here])]),
                     pa.array([_planes(n[here].astype("<u4"))])], ["shard", "pairs", "third", "n"])

        for some in _texts(batches):
            held.append((words.find(_digests(some.words))[0][some.of], some.starts + n_held))
            n_held += len(some.of)
            if n_held >= TOKENS_AT_ONCE:
                yield from out()
                held, n_held = [], 0
        if held:
            yield from out()

    def merge(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        pairs, n = _numbers(group["pairs"], "<i8", True), _numbers(group["n"], "<u4")
        third = _numbers(group["third"], "<u4" if size < 1 << 32 else "<i8").astype(np.int64)
        known = _runs(pairs)[0]
        triples, n = _summed(np.searchsorted(known, pairs) * size + third, n)
        place, third = triples // size, triples % size
        spread = shards.spreads(known)
        apart = spread[place]
        at, own = _begins(place[~apart]), n[~apart]
        new_place = np.cumsum(spread) - 1
        _save(words.folder, f"triples-{shard}", third=_small(third[~apart]), start=_small(np.append(at, len(own))), **_bytes(own),
              **_kinds(_facts(own, at)), spread=known[spread], apart=new_place[place[apart]] * size + third[apart],
              **_bytes(n[apart], "m"), facts=_facts(n[apart], _begins(place[apart])), spectrum=_spectrum(n))
        follow, n = _runs(known[place] % size * size + third)
        packs = [(s, _planes(np.diff(follow[here], prepend=0)), _planes(n[here].astype("<u4"))) for s, here in _groups(shards.of(follow))]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*packs), (pa.int32(), pa.binary(), pa.binary()))], ["shard", "pairs", "n"])

    parts = texts.mapInArrow(run, "shard int, pairs binary, third binary, n binary")
    return parts.groupBy("shard").applyInArrow(merge, "shard int, pairs binary, n binary")


def _count_pairs(parts: DataFrame, words: Words, shards: Shards) -> DataFrame:
    """Counts of the different words before each pair, written as one sorted array per shard.

    Returns packed facts on words, dealt by their numbers: as the first of a pair, the facts on these counts; as the
    second, how many words it follows.
    """
    size = shards.size

    def merge(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        pairs, n = _summed(_numbers(group["pairs"], "<i8", True), _numbers(group["n"], "<u4"))
        first, second = pairs // size, pairs % size
        # Nothing follows an end, and triples of spread pairs are elsewhere: these pairs have no stretch of last words.
        _save(words.folder, f"pairs-{shard}", pair=pairs, **_bytes(n), spectrum=_spectrum(n),
              without=_small(np.flatnonzero((second == words.end) | shards.spreads(pairs))))
        at, (after, follows) = _begins(first), _runs(second)
        facts = np.zeros((len(at) + len(after), 5), np.int64)
        facts[:len(at), :4], facts[len(at):, 4] = _facts(n, at), follows
        ids, facts = _summed(np.append(first[at], after), facts)
        packs = [(s, _planes(np.diff(ids[here], prepend=0)), _planes(np.ascontiguousarray(facts[here].T).ravel()))
                 for s, here in _groups(ids % shards.n)]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*packs), (pa.int32(), pa.binary(), pa.binary()))], ["shard", "ids", "facts"])

    return parts.groupBy("shard").applyInArrow(merge, "shard int, ids binary, facts binary")


def _store_singles(parts: DataFrame, words: Words, shards: Shards) -> DataFrame:
    """Writes the facts on words, in the order of their numbers."""
    def merge(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        facts = np.concatenate([_numbers(x, "<i8").reshape(5, -1).T for x in ([y] for y in group["facts"])])
        ids, facts = _summed(_numbers(group["ids"], "<i8", True), facts)
        whole = np.zeros((ids[-1] // shards.n + 1, 5), np.int64)
        whole[ids // shards.n] = facts
        _save(words.folder, f"singles-{shard}", **_kinds(whole), spectrum=_spectrum(facts[:, 4]))
        return group.select(["shard"]).slice(0, 1)

    return parts.groupBy("shard").applyInArrow(merge, "shard int")


def _spectra(spark: SparkSession, words: Words, shards: Shards) -> list[np.ndarray]:
    """The counts of counts of triples, pairs and words, over all shards."""
    names, columns = ["triples", "pairs", "singles"], [f"c{k}" for k in range(6)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in b["id"].to_pylist():
                for name in names:
                    if file := _open(f"{words.folder}/{name}-{s}"):
                        yield pa.RecordBatch.from_pylist([{"name": name, **dict(zip(columns, file["spectrum"].tolist()))}])

    rows = spark.range(shards.n).mapInArrow(read, "name string, " + ", ".join(f"{c} long" for c in columns))
    sums = {r[0]: np.array(r[1:]) for r in rows.groupBy("name").agg(*(F.sum(c) for c in columns)).collect()}
    return [sums[name] for name in names]


def _store_spread(spark: SparkSession, words: Words, shards: Shards) -> list[tuple[int, int]]:
    """Writes the facts on pairs whose triples are spread over shards; returns each file's first pair and number."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in b["id"].to_pylist():
                if file := _open(f"{words.folder}/triples-{s}"):
                    yield pa.RecordBatch.from_arrays([pa.array(file["spread"]), *map(pa.array, file["facts"].reshape(-1, 4).T)], ["id", *FACTS])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([(c, pa.int64()) for c in ["id", *FACTS]]))
        if len(rows):
            part = TaskContext.get().partitionId()
            _save(words.folder, f"spread-{part}", pair=rows["id"].to_numpy(), facts=np.stack([rows[c].to_numpy() for c in FACTS], axis=1))
            yield pa.RecordBatch.from_pylist([{"part": part, "first": rows["id"][0].as_py()}])

    facts = spark.range(shards.n).mapInArrow(read, "id long, " + ", ".join(f"{c} long" for c in FACTS))
    summed = facts.groupBy("id").agg(*(F.sum(c).alias(c) for c in FACTS))
    files = summed.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, "part long, first long").collect()
    return sorted((f["first"], f["part"]) for f in files)


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more (Chen and Goodman, 1998)."""
    n1, n2, n3 = max(n1, 1), max(n2, 1), max(n3, 1)
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.1, 0.15], [0, 0.95, 1.9, 2.85])  # tiny corpora give odd estimates


def _refined(n: np.ndarray, facts: np.ndarray, discounts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities after contexts with the given facts, from those after shorter contexts; contexts without counts add nothing."""
    total = facts[:, 0]
    return np.where(total > 0, (n - discounts[np.minimum(n, 3)] + facts[:, 1:4] @ discounts[1:] * lower) / np.maximum(total, 1), lower)


@dataclass
class Model:
    """The counted model, as looked up by workers."""

    words: Words
    shards: Shards
    spread: list[tuple[int, int]]
    spectra: list[np.ndarray]  # of triples, pairs and words

    def score(self, some: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, log10 probabilities by smoothed frequency, and those by the model, of all tokens."""
        folder, size, n_shards = self.words.folder, self.shards.size, self.shards.n
        for_triples, for_pairs, for_words = (_discounts(*x[1:5].tolist()) for x in self.spectra)
        types, different = int(self.spectra[2][0]), self.words.different + 1  # with the unknown word
        unseen = float(for_words[1:] @ self.spectra[2][[1, 2, 5]]) / types / different

        ids, counts = self.words.find(_digests([*some.words, END]))
        facts = np.zeros((len(ids), 5), np.int64)
        known = np.flatnonzero(ids >= 0)
        for s, here in _groups(ids[known] % n_shards):
            file = _open(f"{folder}/singles-{s}")
            facts[known[here]] = file["kinds"].reshape(-1, 5)[file["kind"][ids[known[here]] // n_shards]]
        alone = np.where(ids >= 0, (facts[:, 4] - for_words[np.minimum(facts[:, 4], 3)]) / types, 0) + unseen
        base = np.log10((counts + 0.5) / (self.words.total + 0.5 * different))

        before = _before(some.of, some.starts, len(some.words))
        pairs, of = np.unique(np.where((ids[before] >= 0) & (ids[some.of] >= 0), ids[before] * size + ids[some.of], -1), return_inverse=True)
        n, home = np.zeros(len(pairs), np.int64), self.shards.of(pairs)
        after = np.full(len(pairs), -1)  # the place of its stretch of last words
        known = np.flatnonzero(pairs >= 0)
        for s, here in _groups(home[known]):
            if file := _open(f"{folder}/pairs-{s}"):
                at, hit = _find(file["pair"], pairs[known[here]])
                here, at = known[here[hit]], at[hit]
                n[here] = _counts(file, at)
                skipped, without = _find(file["without"], at)
                after[here] = np.where(without, -1, at - np.searchsorted(file["without"], at))
        p = _refined(n[of], facts[before], for_pairs, alone[some.of])

        # The pair before a token is that of its predecessor and the word before that.
        context, third = np.roll(of, 1), ids[some.of]
        counted, facts = np.zeros(len(of), np.int64), np.zeros((len(of), 4), np.int64)
        inner = np.ones(len(of), bool)
        inner[some.starts] = False
        known = np.flatnonzero(inner & (after[context] >= 0))
        for s, here in _groups(home[context[known]]):
            file, here = _open(f"{folder}/triples-{s}"), known[here]
            at = after[context[here]]
            facts[here] = file["kinds"].reshape(-1, 4)[file["kind"][at]]
            at, hit = _find_between(file["third"], file["start"][at], file["start"][at + 1], third[here])
            counted[here[hit]] = _counts(file, at[hit])

        pair = np.where(inner, pairs[context], self.words.end * size + self.words.end)
        known = np.flatnonzero((pair >= 0) & self.shards.spreads(pair))
        for k, here in _groups(np.searchsorted(np.array([first for first, _ in self.spread], np.int64), pair[known], "right")):
            if k:
                file, here = _open(f"{folder}/spread-{self.spread[k - 1][1]}"), known[here]
                at, hit = _find(file["pair"], pair[here])
                facts[here[hit]] = file["facts"].reshape(-1, 4)[at[hit]]
        known = known[third[known] >= 0]
        for s, here in _groups(self.shards.of_triples(pair[known], third[known])):
            if file := _open(f"{folder}/triples-{s}"):
                here = known[here]
                at, hit = _find(file["spread"], pair[here])
                here, at = here[hit], at[hit]
                at, hit = _find(file["apart"], at * size + third[here])
                counted[here[hit]] = _counts(file, at[hit], "m")
        return counts[some.of], base[some.of], np.log10(_refined(counted, facts, for_triples, p))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` under a model of the texts of ``training``.

    Per row of ``docs``: doc_id, n_tokens (the end counts as one), n_known (tokens that occur in
    training), train_tokens, base_score (smoothed word frequencies alone) and score (the Kneser-Ney
    model).  Perplexity is ``10 ** (-score / n_tokens)``.  Null and empty texts are just an end.
    Repeated rows count, and are scored, once each.  Other columns are not read.  If there are no
    training texts, the scores are null.

    The folder in ``spark.checkpoint.dir`` has to be mounted on all machines, since workers map its files.
    """
    spark = docs.sparkSession
    stored = work_path(spark, "language-model")
    if "://" in stored and not stored.startswith("file:"):
        raise ValueError(f"the model's files have to lie in a mounted folder, not {stored}")
    docs, training = docs.select(F.col("doc_id").cast("long"), "text"), training.select("text")
    words = _store_words(training, local_path(stored))
    if not words.files:
        return docs.select("doc_id", F.lit(None).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                           F.lit(0).cast("long").alias("train_tokens"), F.lit(None).cast("double").alias("base_score"),
                           F.lit(None).cast("double").alias("score"))
    n_shards = 8 + words.total // TOKENS_PER_SHARD
    shards = Shards(n_shards, words.size, words.frequent(spark, words.total // (4 * n_shards)))
    _store_singles(_count_pairs(_count_triples(training, words, shards), words, shards), words, shards).collect()
    model = Model(words, shards, _store_spread(spark, words, shards), _spectra(spark, words, shards))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _texts(batches):
            counts, base, score = model.score(some)
            yield pa.RecordBatch.from_arrays(
                [some.ids, pa.array(np.diff(some.starts, append=len(some.of)), pa.int64()),
                 pa.array(np.add.reduceat((counts > 0).astype(np.int64), some.starts)), pa.array(np.full(len(some.ids), words.total)),
                 pa.array(np.add.reduceat(base, some.starts)), pa.array(np.add.reduceat(score, some.starts))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.mapInArrow(run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability under a model of four fifths of the documents; the rest is held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                            "train_tokens", "base_score", "score")
