"""Recognises the language of texts by the letter sequences that they hold.

The kernel of two passages is the number of sequences of one to four bytes that occur in both,
however often, divided by the geometric mean of how many each has.  Passages drawn from every
language are landmarks: the kernels with them place any passage in a space of bounded size
(Nyström), in which one kernel ridge regression per language is solved.  Since the kernel is a
scalar product over sequences, the regression folds into one weight for each sequence and
language, and passages are scored by matrix products of what they hold with these weights.

A text is the mean of its passages, all about equally long, so a quotation in another language
does not decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LONGEST = 4  # bytes in a sequence
BUCKETS = 18  # sequences are told apart by a hash of so many bits
PASSAGE = 1000  # bytes
AT_ONCE = 64  # passages
# Signs and digits tell nothing; A-Z become a-z, and characters beyond ASCII stay.
TO_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return bool(text) and any(m[0].isalpha() for m in LETTER.finditer(text))


def passages(text: str) -> list[bytes]:
    """The letters of a text, words apart, in parts of about PASSAGE bytes."""
    whole = b" ".join(text.encode("utf-8", "replace").translate(TO_LETTERS).split())
    n = -(-len(whole) // PASSAGE)
    return [b" %b " % whole[len(whole) * i // n:len(whole) * (i + 1) // n] for i in range(n)]


def sequences(passage: bytes) -> np.ndarray:
    """Sorted hashes of the distinct sequences in a passage."""
    letters = np.frombuffer(passage, np.uint8).astype(np.uint32)
    code, found = letters, []
    for n in range(1, LONGEST + 1):
        if n > 1:
            code = (code[:-1] << 8) | letters[n - 1:]
        found.append(((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS))
    return np.unique(np.concatenate(found))


def presence(found: list[np.ndarray], columns: np.ndarray, width: int) -> np.ndarray:
    """Which of ``width`` sequences each text holds, divided by the root of how many it has in all."""
    out = np.zeros((len(found), width + 1), np.float32)  # the last column takes all other sequences
    for row, hashes in zip(out, found):
        row[columns[hashes]] = 1 / np.sqrt(len(hashes))
    return out[:, :width]


@dataclass
class LanguageModel:
    """One weight per sequence and language; sequences that no landmark holds have none."""

    names: list[str]
    columns: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and the regression's estimate of its probability."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.names:
            return names, scores
        sums, parts = np.zeros((len(texts), len(self.names))), np.zeros(len(texts))
        waiting: list[tuple[int, np.ndarray]] = []

        def score() -> None:
            at = [i for i, _ in waiting]
            np.add.at(sums, at, presence([held for _, held in waiting], self.columns, len(self.weights)) @ self.weights + self.bias)
            np.add.at(parts, at, 1)
            waiting.clear()

        for i, text in enumerate(texts):
            for passage in passages(text) if has_letter(text) else ():
                waiting.append((i, sequences(passage)))
                if len(waiting) == AT_ONCE:
                    score()
        score()
        known = np.flatnonzero(parts)
        values = sums[known] / parts[known, None]
        scores[known] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
        for i, best in zip(known.tolist(), values.argmax(axis=1).tolist()):
            names[i] = self.names[best]
        return names, scores


def _some_of_each(texts: DataFrame, sizes: dict[str, int], n: int, seed: int) -> DataFrame:
    """About ``n`` texts of every language, chosen by a hash of the text."""
    share = F.create_map(*[F.lit(x) for name, size in sizes.items() for x in (name, int(min(1.0, n / size) * 1_000_000))])
    return texts.filter(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < share[F.col("lang")])


def _middle(text: str) -> bytes:
    parts = passages(text)
    return parts[len(parts) // 2]


def train(texts: DataFrame, *, landmarks: int = 256, examples: int = 6000, ridge: float = 1e-3) -> LanguageModel:
    """Fits the model to texts with a language (columns ``text`` and ``lang``).

    One passage from the middle of about ``landmarks`` and of ``examples`` texts is used, as many of every language as there are.
    Rows without a language or without a letter are not used.
    """
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros(0), np.zeros(0))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [sequences(_middle(t)).astype("<i4").tobytes() for t in b.column("text").to_pylist() if has_letter(t)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["held"])

    chosen = _some_of_each(texts, sizes, max(landmarks // len(sizes), 2), 1).mapInArrow(held, "held binary").collect()
    marks = [np.frombuffer(h, "<i4") for h in sorted({bytes(r["held"]) for r in chosen})]
    if not marks:
        return LanguageModel([], np.zeros(0), np.zeros(0), np.zeros(0))
    used = np.unique(np.concatenate(marks))
    columns = np.full(1 << BUCKETS, len(used), np.int32)
    columns[used] = np.arange(len(used))

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_marks = presence(marks, columns, len(used)).T
        for b in batches:
            for first in range(0, b.num_rows, AT_ONCE):
                some = b.slice(first, AT_ONCE)
                some = some.filter(pa.array([has_letter(t) for t in some.column("text").to_pylist()], pa.bool_()))
                rows = presence([sequences(_middle(t)) for t in some.column("text").to_pylist()], columns, len(used)) @ with_marks
                yield pa.RecordBatch.from_arrays(
                    [some.column("lang"), pa.array([r.astype("<f4").tobytes() for r in rows], pa.binary())], ["lang", "kernel"])

    rows = _some_of_each(texts, sizes, max(examples // len(sizes), 2), 2).mapInArrow(kernels, "lang string, kernel binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["kernel"])))  # sums do not depend on the order of tasks
    names = sorted({r["lang"] for r in rows})
    if not names:
        return LanguageModel([], np.zeros(0), np.zeros(0), np.zeros(0))
    with_marks = presence(marks, columns, len(used)).astype(float)
    values, vectors = np.linalg.eigh(with_marks @ with_marks.T)
    keep = values > 1e-6 * values[-1]
    nystroem = vectors[:, keep] / np.sqrt(values[keep])
    x = np.stack([np.frombuffer(r["kernel"], "<f4") for r in rows]).astype(float) @ nystroem
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.where(np.array([r["lang"] for r in rows])[:, None] == np.array(names), 1.0, -1.0)
    penalty = ridge * len(x) * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-9
    w = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    return LanguageModel(names, columns, (with_marks.T @ nystroem @ w[:-1]).astype(np.float32), w[-1])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score, the estimated probability of that language.

    Null texts and texts without a letter get ``und`` and score 0, and so do all texts if the model was
    trained on none.  Whole texts are read, passage by passage.  Repeated rows get equal results.
    Columns other than doc_id and text are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = model.classify(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = train(docs.filter(~_held_out()))
    return identify_languages(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
