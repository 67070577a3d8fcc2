"""Exact substring deduplication by difference-cover suffix sorting.

Most of a corpus occurs once, so only passages that may repeat are sorted.  To find them, every ``WINDOW`` bytes
are named after the string of ``GRAM`` bytes in them with the smallest hash.  Equal windows have
equal names, and neighbouring windows mostly share one, so that a name stands for some 36 windows.  Windows
whose name occurs once are unique.  The others are dealt out by name, as pieces of text.

The suffixes of those pieces are sorted as in Kärkkäinen and Sanders (2003): first those at two of any three neighbouring
positions, by names of ever longer prefixes.  Any two positions are at most two bytes before a pair of
sampled ones, which merges in the rest.  Then equal windows are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 100
GRAM = 32
AT_ONCE = 1 << 19  # windows of a text that are named in one go
LONGEST = 1 << 11  # windows in a piece
SORTED_BYTES = 1 << 20  # sorted in one go; three of their names fit into 63 bits
MARGIN = 2 * WINDOW  # zeros behind sorted bytes


def _hashes(data: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A 64-bit hash of every ``n`` bytes, put together from those of 1, 2, 4, ... bytes."""
    power, part, size = np.array([seed | 1], np.uint64), (data.astype(np.uint64) + np.uint64(seed)) * np.uint64(0xD6E8FEB86659FD93), 1
    part ^= part >> np.uint64(32)
    whole, done = None, 0
    while True:
        if n & size:
            whole = part if whole is None else whole[:len(part) - done] * power + part[done:]
            done += size
        if size * 2 > n:
            break
        part = part[:-size] * power + part[size:]
        power, size = power * power, size * 2
    whole = whole[:len(data) - n + 1]
    whole = (whole ^ whole >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ whole >> np.uint64(32)


def _named_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of runs of windows, and for each run: its first window, its windows, and whether its name is in it twice, in one number."""
    names, runs = [], []
    for first in range(0, len(data) - WINDOW + 1, AT_ONCE):
        some = data[first:first + AT_ONCE + WINDOW - 1]
        # The hash above the position: the minimum tells both.
        least = _hashes(some, GRAM, 0x9E3779B97F4A7C15) >> np.uint64(21) << np.uint64(20) | np.arange(
            len(some) - GRAM + 1, dtype=np.uint64)
        width, wanted = 1, WINDOW - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        name = (least >> np.uint64(20)).astype(np.int64)
        new = np.diff(name, prepend=-1) != 0
        new[::LONGEST] = True
        start = np.flatnonzero(new)
        n = np.diff(start, append=len(name))
        names.append(name[start])
        runs.append((start + first) << 13 | n << 1 | (least[start] != least[start + n - 1]))
    return (np.concatenate(names), np.concatenate(runs)) if names else (np.empty(0, np.int64), np.empty(0, np.int64))


def _bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "surrogatepass")


def _runs(texts: DataFrame) -> DataFrame:
    """The named runs of windows of all texts that are ``original``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text, original in zip(b.column("doc_id").to_pylist(), b.column("text"), b.column("original")):
                if original.is_valid:
                    names, runs = _named_runs(np.frombuffer(_bytes(text), np.uint8))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(names), doc)), pa.array(names), pa.array(runs)],
                                                     ["doc_id", "name", "run"])

    return texts.mapInArrow(run, "doc_id long, name long, run long")


def _pieces(texts: DataFrame) -> DataFrame:
    """The text of the ``runs`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text, runs in zip(b.column("doc_id").to_pylist(), b.column("text"), b.column("runs")):
                if runs.is_valid:
                    data = _bytes(text)
                    start, n = (of := runs.values.field("run").to_numpy()) >> 13, of >> 1 & 0xFFF
                    yield pa.RecordBatch.from_arrays(
                        [runs.values.field("name"), pa.array(np.full(len(n), doc, np.int64)), pa.array(start),
                         pa.array([data[x:y] for x, y in zip(start.tolist(), (start + n + WINDOW - 1).tolist())], pa.binary())],
                        ["name", "doc_id", "start", "piece"])

    return texts.mapInArrow(run, "name long, doc_id long, start long, piece binary")


def _sorted_windows(data: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Puts ``windows`` (positions in ``data``) into the order of their suffixes; tells which differ from the one before."""
    data = np.concatenate([data, np.zeros(MARGIN, np.uint8)]).astype(np.uint64)
    later = lambda x, by: np.concatenate([x[by:], np.zeros(by, x.dtype)])
    eight = data
    for by in (1, 2, 4):
        eight = eight << np.uint64(8 * by) | later(eight, by)
    sampled = np.arange(len(data)) % 3 > 0
    compared = np.zeros(len(data), bool)  # sampled positions whose longest names decide
    for by in range(3):
        compared[windows + by] = True
    compared &= sampled

    def names(wanted: np.ndarray, of: np.ndarray, *steps: int) -> np.ndarray:
        """Names of the wanted positions, in the order of their names ``of`` shorter prefixes, there and some steps later."""
        at = np.flatnonzero(wanted)
        key = of[at]
        for by in steps:
            key = key << np.uint64(21) | later(of, by)[at]
        out = np.zeros(len(data), np.uint64)
        out[at] = np.unique(key, return_inverse=True)[1]
        return out

    of_24 = names(sampled, names(np.ones(len(data), bool), eight), 8, 16)
    of_72 = names(compared | np.roll(compared, 48), of_24, 24, 48)
    of_120 = names(compared, of_72, 48)
    # Two suffixes compare by the bytes before the next positions that are sampled for both, then by the names of these.
    keys = [of_120, data << np.uint64(21) | later(of_120, 1),
            (data << np.uint64(8) | later(data, 1)) << np.uint64(21) | later(of_120, 2)]
    classes = [windows[windows % 3 == k] for k in range(3)]
    smaller = [sum(np.searchsorted(np.sort(key[b]), key[a]) for j, b in enumerate(classes)
                   for key in [keys[next(d for d in range(3) if (i + d) % 3 and (j + d) % 3)]]) for i, a in enumerate(classes)]
    windows = np.concatenate(classes)[np.argsort(np.concatenate(smaller), kind="stable")]
    new = np.ones(len(windows), bool)
    new[1:] = False
    for at in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        new[1:] |= np.diff(eight[windows + at]) != 0
    return windows, new


def _repeats(pieces: DataFrame) -> DataFrame:
    """Runs of windows (``start`` to ``stop``) that also start earlier.

    Windows are compared with those of the same name.  If one name has more text than can be sorted at once,
    the first of equal windows in each part come with a digest ``high`` and ``low``, by which the parts can be compared.
    """
    def decide(rows: list[tuple[int, int, bytes]], partial: bool) -> pa.RecordBatch:
        docs, starts, some = zip(*rows)
        data, n = np.frombuffer(b"".join(some), np.uint8), np.array([len(p) - WINDOW + 1 for p in some])
        docs, starts = np.array(docs, np.int64), np.array(starts, np.int64)
        of = np.repeat(np.arange(len(n)), n)
        inside = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        windows = inside + np.repeat(np.cumsum(n + WINDOW - 1) - (n + WINDOW - 1), n)
        ordered, new = _sorted_windows(data, windows)
        row = np.searchsorted(windows, ordered)
        when = (np.unique(docs, return_inverse=True)[1][of] << 32 | starts[of] + inside)[row]
        again = np.zeros(len(of), bool)
        again[row] = when > np.minimum.reduceat(when, np.flatnonzero(new))[np.cumsum(new) - 1]
        # Neighbouring repeats of a piece make one run.
        begins = np.flatnonzero(again & ~(np.roll(again, 1) & (inside > 0)))
        ends = np.flatnonzero(again & ~(np.roll(again, -1) & (np.roll(inside, -1) > 0)))
        left = np.flatnonzero(~again) if partial else begins[:0]
        digests = [np.concatenate([np.zeros(len(begins), np.int64), _hashes(data, WINDOW, seed)[windows[left]].view(np.int64)])
                   if partial else np.zeros(len(begins), np.int64) for seed in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
        first, last = np.concatenate([begins, left]), np.concatenate([ends, left])
        sure = np.arange(len(first)) < len(begins)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[of[first]]), pa.array(starts[of[first]] + inside[first]), pa.array(starts[of[last]] + inside[last] + 1),
             *(pa.array(d, mask=sure) for d in digests)], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last, whole, split = [], 0, (None, None), 0, False
        for b in batches:
            copies = []
            for name, doc, start, piece in zip(*(b.column(c).to_pylist() for c in ("name", "doc_id", "start", "piece"))):
                if (name, piece) == last:  # rows of equal pieces come in the order of their places
                    copies.append((doc, start, start + len(piece) - WINDOW + 1))
                    continue
                if name != last[0]:
                    if split:
                        yield decide(held, True)
                        held, size, split = [], 0, False
                    whole = len(held)  # rows of names that are complete
                if size + len(piece) > SORTED_BYTES:
                    split = not whole
                    yield decide(held[:whole] or held, split)
                    held, whole = held[whole:] if whole else [], 0
                    size = sum(len(p) for _, _, p in held)
                held.append((doc, start, piece))
                size, last = size + len(piece), (name, piece)
            if copies:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*copies)), *(pa.nulls(len(copies), pa.int64()) for _ in range(2))],
                                                 columns)
        if held:
            yield decide(held, split)

    columns = ["doc_id", "start", "stop", "high", "low"]
    dealt = pieces.repartition("name").sortWithinPartitions("name", "piece", "doc_id", "start")
    return dealt.mapInArrow(run, "doc_id long, start long, stop long, high long, low long")


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Per doc_id, the ``runs`` (start, stop) of positions where ``WINDOW`` bytes start that also start earlier.

    Only texts that are ``original`` are compared.
    """
    often = _runs(texts).withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("name")))
    runs = often.filter("times > 1 or run % 2 = 1").groupBy("doc_id").agg(F.collect_list(F.struct("name", "run")).alias("runs"))
    found = _repeats(_pieces(texts.join(runs, "doc_id", "left")))
    same = Window.partitionBy(F.coalesce("high", F.xxhash64("doc_id", "start")), "low").orderBy("doc_id", "start")
    return found.withColumn("place", F.rank().over(same)).filter("low is null or place > 1").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs"))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Texts without the bytes that lie in ``WINDOW`` bytes which also start earlier.

    Earlier means in a smaller doc_id, or before in the same text.  Returns per doc_id: n_bytes,
    ``removed`` (start and end of each removed run, in bytes of the UTF-8 text) and ``kept`` (the
    remaining bytes).  Null texts are empty, and shorter ones than ``WINDOW`` stay whole.  Of rows that repeat a
    doc_id only the smallest text counts.  Columns other than doc_id and text are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.groupBy("doc_id").agg(F.min("text").alias("text"))
    # A copy of a whole text is removed entirely, and adds nothing to compare others with.  Outer joins leave the
    # texts as they are, so that all uses of them share one shuffle.
    originals = texts.groupBy(F.sha2("text", 256)).agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("original"))
    texts = texts.join(originals, "doc_id", "left")
    found = texts.join(repeated_starts(texts), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, removed, kept = [], [], []
            for doc, text, original, found in zip(*(b.column(c) for c in ("doc_id", "text", "original", "runs"))):
                data, runs, at, rest = _bytes(text), [], 0, []
                if found.is_valid:
                    start, stop = (found.values.field(c).to_numpy() for c in ("start", "stop"))
                    end = np.maximum.accumulate(stop + WINDOW - 1)
                    breaks = np.flatnonzero(start[1:] > end[:-1])
                    runs = list(zip(start[np.r_[0, breaks + 1]].tolist(), end[np.r_[breaks, len(end) - 1]].tolist()))
                elif doc.is_valid and not original.is_valid and len(data) >= WINDOW:
                    runs = [(0, len(data))]
                for x, y in runs:
                    rest.append(data[at:x])
                    at = y
                sizes.append(len(data))
                removed.append([{"start": x, "end": y} for x, y in runs])
                kept.append(b"".join([*rest, data[at:]]))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return found.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of every document repeat earlier ones, in how many runs, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return remove_repeated_bytes(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
