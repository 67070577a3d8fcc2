"""Toxicity scores from a string-kernel support vector machine.

The kernel compares words by the letter sequences they share, gaps included, so an insult is
still recognised with letters put in between or with other endings.  Nyström landmarks, the
words that tell most about the labels, turn the kernel into a short vector on which a linear
support vector machine is trained.  A text is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import combinations
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER, DECAY = 3, 0.6
LONGEST = 24  # longer words are compared in overlapping parts
CACHED_WORDS = 600_000
TEXTS_AT_ONCE = 500
_KNOWN: dict[str, dict[str, float]] = {}
NOISE, SPACED = re.compile(r"[^\w\s]+|_+"), re.compile(r"(?<!\S)(?:\w\s){3,}\w(?!\S)")


def words_to_judge(text: str | None) -> set[str]:
    """Distinct words in lower case without signs; letters spelled out with spaces also count as one word."""
    clean = NOISE.sub("", (text or "").lower())
    found = set(clean.split())
    found.update("".join(m.split()) for m in SPACED.findall(clean))
    return found


def _codes(words: list[str], width: int) -> np.ndarray:
    """Words as rows of code points, filled up with zeros."""
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)


def subsequence_kernel(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted number of common subsequences of ORDER letters for all pairs (Lodhi et al., 2002).

    A common subsequence counts DECAY to the power of the letters that it spans in both words.
    """
    width, across = max(map(len, left)), max(map(len, right))
    a, b = _codes(left, width), _codes(right, across)
    b = np.where(b == 0, 0xFFFFFFFF, b)
    shape, decay = (len(left), len(right)), np.float32(DECAY)
    total = np.zeros(shape, np.float32)
    # partial[q][j]: subsequences of q letters so far, decayed to the end of the prefixes i and j
    partial = [[np.full(shape, q == 0, np.float32) for _ in range(across + 1)] for q in range(ORDER)]
    for i in range(width):
        same = [(a[:, i, None] == b[None, :, j]).astype(np.float32) * (decay * decay) for j in range(across)]
        total += sum(same[j] * partial[ORDER - 1][j] for j in range(across))
        for q in range(ORDER - 1, 0, -1):
            run, new = np.zeros(shape, np.float32), [partial[q][0]]
            for j in range(across):
                run = run * decay + same[j] * partial[q - 1][j]
                new.append(partial[q][j + 1] * decay + run)
            partial[q] = new
    return total


def _self_kernel(words: list[str]) -> np.ndarray:
    """The kernel of each word with itself."""
    a = _codes(words, max(map(len, words)))
    n, width = a.shape
    decay, total = np.float32(DECAY), np.zeros(n, np.float32)
    partial = [np.full((n, width + 1), q == 0, np.float32) for q in range(ORDER)]
    for i in range(width):
        same = ((a[:, i, None] == a) & (a != 0)).astype(np.float32) * (decay * decay)
        total += (same * partial[ORDER - 1][:, :-1]).sum(axis=1)
        for q in range(ORDER - 1, 0, -1):
            run, new = np.zeros(n, np.float32), partial[q] * decay
            for j in range(width):
                run = run * decay + same[:, j] * partial[q - 1][:, j]
                new[:, j + 1] += run
            partial[q] = new
    return total


@cache
def _triples(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of all subsequences of three letters in a word of this length, and their decay."""
    i, j, k = np.array(list(combinations(range(length), ORDER))).T
    return i, j, k, (DECAY ** (k - i + 1)).astype(np.float32)


@dataclass
class Judge:
    """Margin of a word: a weighted sum of its normalised kernels with the landmarks.

    The kernel is a scalar product over letter triples, so the weighted sum over all landmarks
    folds into one weight per triple.  A word is then judged by its own triples alone.
    """

    letters: np.ndarray  # sorted code points that occur in landmarks
    table: np.ndarray  # weight of each triple of letters; place 0 is for any other letter
    bias: float
    name: str = field(default_factory=lambda: uuid4().hex)

    @property
    def known(self) -> dict[str, float]:
        """Margins found so far, shared by all tasks of a worker."""
        if self.name not in _KNOWN:
            _KNOWN.clear()
            _KNOWN[self.name] = {}
        return _KNOWN[self.name]

    @classmethod
    def of(cls, landmarks: list[str], weights: np.ndarray, bias: float) -> Judge:
        letters = np.unique(_codes(["".join(landmarks)], sum(map(len, landmarks))))
        size = len(letters) + 1
        table = np.zeros(size ** ORDER, np.float32)
        for word, weight, own in zip(landmarks, weights, _self_kernel(landmarks)):
            i, j, k, decay = _triples(len(word))
            c = np.searchsorted(letters, _codes([word], len(word))[0]) + 1
            np.add.at(table, (c[i] * size + c[j]) * size + c[k], decay * weight / np.sqrt(own))
        return cls(letters, table, bias)

    def margins(self, words: list[str]) -> np.ndarray:
        out = np.full(len(words), np.float32(self.bias))
        lengths, size = np.fromiter(map(len, words), np.int64, len(words)), len(self.letters) + 1
        for n in np.unique(lengths[lengths >= ORDER]):
            i, j, k, decay = _triples(int(n))
            here = np.flatnonzero(lengths == n)
            for at in np.array_split(here, len(here) * len(decay) // 500_000 + 1):
                some = [words[x] for x in at]
                codes = _codes(some, n)
                c = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
                c = np.where(self.letters[c] == codes, c + 1, 0)
                sums = self.table[(c[:, i] * size + c[:, j]) * size + c[:, k]] @ decay
                out[at] += np.where(sums != 0, sums / np.sqrt(np.maximum(_self_kernel(some), 1e-9)), 0)
        return out

    def worst(self, texts: list[str | None]) -> Iterator[float]:
        """Per text, the largest margin among its words; the bias for a text without words."""
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            found = [words_to_judge(t) for t in texts[first:first + TEXTS_AT_ONCE]]
            known = self.known
            new = {w for words in found for w in words if w not in known}
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = set().union(*found)
            short = [w for w in new if len(w) <= LONGEST]
            self.known.update(zip(short, self.margins(short).tolist()))
            for w in new.difference(short):
                parts = [w[i:i + LONGEST] for i in range(0, len(w) - LONGEST // 2, LONGEST // 2)]
                self.known[w] = float(self.margins(parts).max())
            for words in found:
                yield max(map(known.__getitem__, words), default=self.bias)


def similarity(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel of words (of equal length) and landmarks, 1 for equal ones."""
    return subsequence_kernel(words, landmarks) / np.sqrt(
        np.maximum(_self_kernel(words), 1e-9)[:, None] * _self_kernel(landmarks)[None, :])


def _support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    weight = weight / weight.sum()

    def loss(w: np.ndarray) -> float:
        return float(weight @ np.maximum(1 - y * (x @ w), 0) ** 2 + ridge * w @ w)

    for _ in range(100):
        inside = y * (x @ w) < 1
        scaled = x[inside] * weight[inside, None]
        step = np.linalg.solve(scaled.T @ x[inside] + ridge * np.eye(len(w)), scaled.T @ y[inside]) - w
        size = 1.0
        while size > 1e-6 and loss(w + size * step) > loss(w):
            size /= 2
        w = w + size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w


def train_judge(texts: DataFrame, *, landmarks: int = 48, examples: int = 6000, least: int = 3,
                caution: float = 4.0) -> Judge:
    """Fits the word classifier to labelled texts (columns ``text`` and ``toxic``).

    Sentences have the labels of their texts, and words stand for the sentences they occur in.
    ``caution`` is the weight of harmless sentences.  ``examples`` bounds the words that the driver
    trains on: those with most evidence for toxicity, and as many of the most common others.
    Words in fewer than ``least`` sentences tell nothing.
    """
    # A sentence of copied texts counts once, and as harmless if it occurs in a harmless text.
    sentences = texts.select(F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"), "toxic").groupBy("sentence").agg(
        F.min("toxic").alias("toxic"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, toxic = [], []
            for sentence, label in zip(b.column("sentence").to_pylist(), b.column("toxic").to_pylist()):
                found = [w for w in words_to_judge(sentence) if ORDER <= len(w) <= LONGEST]
                words += found
                toxic += [label] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int64())], ["word", "toxic"])

    counts = sentences.mapInArrow(run, "word string, toxic long").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).filter(F.col("bad") + F.col("good") >= least)
    totals = counts.agg(F.sum("bad"), F.sum("good")).first()
    n_bad, n_good = max(totals[0] or 0, 1), max(totals[1] or 0, 1)
    # Sentences of harmless texts weigh more, so that only words that these hardly ever hold tell.
    counts = counts.withColumn("evidence", F.col("bad") / n_bad - caution * F.col("good") / n_good).persist()
    telling = counts.filter("evidence > 0").orderBy(F.desc("evidence"), "word").limit(examples).collect()
    common = counts.filter("evidence <= 0").orderBy(F.desc("good"), "word").limit(examples).collect()
    counts.unpersist()
    if not telling or not common:
        return Judge.of(["none"], np.zeros(1), -1.0)

    chosen: list[str] = []
    for r in telling:  # skips words much like one that is a landmark already
        if len(chosen) < landmarks and (not chosen or similarity([r["word"]], chosen).max() < 0.5):
            chosen.append(r["word"])
    rows = [*telling, *common]
    kernel = np.zeros((len(rows), len(chosen)))
    lengths = np.array([len(r["word"]) for r in rows])
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        kernel[at] = similarity([rows[k]["word"] for k in at], chosen)
    own = np.vstack([similarity([w], chosen) for w in chosen]).astype(float)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    nystroem = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    bad, good = (np.array([r[c] for r in rows], float) for c in ("bad", "good"))
    x, y = kernel @ nystroem, np.repeat([1.0, -1.0], len(rows))
    w = _support_vectors(np.vstack([x, x]), y, np.concatenate([bad / n_bad, caution * good / n_good]))
    return Judge.of(chosen, nystroem @ w[:-1], float(w[-1]))


def margins(docs: DataFrame, judge: Judge, keep: str = "doc_id") -> DataFrame:
    """``keep`` (a long column) and the largest margin among the words of every row's text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            worst = list(judge.worst(b.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([b.column(keep), pa.array(worst, pa.float64())], [keep, "margin"])

    return docs.select(F.col(keep).cast("long").alias(keep), "text").mapInArrow(run, f"{keep} long, margin double")


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, from counts of labels in narrow bins."""
    bins = scored.groupBy(F.round("margin", 2).alias("x"), "toxic").count().collect()  # a few hundred
    if len({r["toxic"] for r in bins}) < 2:
        return 1.0, 0.0
    x, y, n = (np.array([r[c] for r in bins], float) for c in ("x", "toxic", "count"))
    design, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curve = design.T @ (design * (n * p * (1 - p))[:, None]) + np.diag([0.05, 0.01])
        w = w + np.clip(np.linalg.solve(curve, design.T @ (n * (y - p)) - np.array([0.05, 0.01]) * w), -2, 2)
    return float(w[0]), float(w[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, max_texts: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: doc_id and score, the probability that its text is toxic.

    ``labels`` has doc_id and toxic (0 or 1).  The classifier is fitted to about ``max_texts`` of
    the labelled texts, chosen by a hash of doc_id; rows with a null label are not used.  Null and empty texts
    are scored like a text without a telling word.  Repeated rows get equal scores.  Other columns are not read.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"))
    share = min(1.0, max_texts / max(labels.count(), 1))
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["doc_id"])
    # max_texts bounds what is broadcast.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    judge = train_judge(texts)
    slope, offset = _calibrate(_labelled_margins(texts, judge))
    return margins(docs, judge).select("doc_id", (1 / (1 + F.exp(-(F.col("margin") * slope + offset)))).alias("score"))


def _labelled_margins(texts: DataFrame, judge: Judge) -> DataFrame:
    return margins(texts, judge, keep="toxic")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training."""
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    return toxicity_scores(docs, labels.filter(~_held_out())).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
