"""Prepares the documents table for training: filters, deduplicates, cleans and packs it.

Each stage is a function of (spark, docs, base) that returns what it keeps; ``base`` is the
folder with the other tables.  ``run`` applies the stages in order and stores every stage's result
in the shared checkpoint folder, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.llm.decontaminate import contaminated
from relfeat.llm.packing import TOKENIZER, pack
from relfeat.llm.quality import quality_verdicts
from relfeat.llm.secrets import redact_secrets
from relfeat.llm.simhash import near_duplicates
from relfeat.session import work_path


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose doc_id is (left_semi) or is not (left_anti) in ``ids``; columns stay as they are."""
    wanted = ids.select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["__id"]), how)


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops texts that fail the quality rules."""
    return _only(docs, quality_verdicts(docs).filter("kept"), "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near duplicates, in one row."""
    found = near_duplicates(docs, shingle=4, bits=4)
    return _only(docs, found.filter("doc_id = component_id"), "left_semi").dropDuplicates(["doc_id"])


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that hold questions of the benchmark."""
    return _only(docs, contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet")), "left_anti")


def redact_credentials(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Blanks out credentials in the texts; all documents stay."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences of 4096 for training, as pieces of documents with their token ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scans", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The packed sequences of all documents that pass the stages."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
