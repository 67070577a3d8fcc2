"""Split and sampling jobs over the labelled train impressions.

Labelled rows are train impressions with a label; re-delivered label rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.operators import aggregates, clean, sampling
from relfeat.sources import tables as src


def labelled(spark: SparkSession, base: str, columns=("t_01",)) -> DataFrame:
    return src.labelled_train(src.read_table(spark, base, "impressions"),
                              src.read_table(spark, base, "impression_labels"), columns)


_LABELLED_SQL = """(SELECT i.imp_id, i.t_01, l.label FROM impressions i
  JOIN (SELECT DISTINCT imp_id, label FROM impression_labels) l USING (imp_id) WHERE i.split = 'train')"""


def time_order(spark: SparkSession, base: str) -> DataFrame:
    """Train impressions numbered from 0 in (t_01, imp_id) order."""
    train = src.read_table(spark, base, "impressions").where(F.col("split") == "train").select("imp_id", "t_01")
    return sampling.time_order(train).select("imp_id", "t_01", "pos")


TIME_ORDER_SQL = """
SELECT imp_id, t_01, row_number() OVER (ORDER BY t_01, imp_id) - 1 AS pos FROM impressions WHERE split = 'train'
"""


def time_split(spark: SparkSession, base: str) -> DataFrame:
    """Chronological train / valid / test parts of the labelled rows (56% / 24% / 20%)."""
    return sampling.time_split(labelled(spark, base)).select("imp_id", "label", "part")


TIME_SPLIT_SQL = f"""
WITH r AS (SELECT imp_id, label, row_number() OVER (ORDER BY t_01, imp_id) - 1 AS pos FROM {_LABELLED_SQL}),
n AS (SELECT floor(0.8 * count(*)) AS a FROM r)
SELECT imp_id, label, CASE WHEN pos < floor(0.7 * (SELECT a FROM n)) THEN 'train'
                          WHEN pos < (SELECT a FROM n) THEN 'valid' ELSE 'test' END AS part
FROM r
"""


def random_split(spark: SparkSession, base: str, seed: int = 0, test_size: float = 0.2) -> DataFrame:
    """Seeded random split of the labelled rows with exactly ceil(0.2 n) test rows."""
    return sampling.random_split(labelled(spark, base), seed, test_size).select("imp_id", "label", "part")


def latest_n(spark: SparkSession, base: str, nrows: int = 30000) -> DataFrame:
    """The most recent labelled rows, at most ``nrows``."""
    return sampling.latest_n(labelled(spark, base), nrows).select("imp_id", "t_01", "label")


LATEST_N_SQL = f"SELECT imp_id, t_01, label FROM {_LABELLED_SQL} ORDER BY t_01 DESC, imp_id DESC LIMIT 30000"


def random_n(spark: SparkSession, base: str, nrows: int = 30000, seed: int = 0) -> DataFrame:
    """At most ``nrows`` labelled rows, uniform without replacement, fixed by the seed."""
    return sampling.random_n(labelled(spark, base), nrows, seed).select("imp_id", "label")


def downsample_majority(spark: SparkSession, base: str, seed: int = 0, ratio: float = 1.0) -> DataFrame:
    """Every minority-class row and a seeded sample of the majority, down to ``ratio``."""
    return sampling.downsample_majority(labelled(spark, base), seed, ratio).select("imp_id", "label")


def size_capped_sample(spark: SparkSession, base: str, seed: int = 0, cap: int = 60_000_000) -> DataFrame:
    """A rebalancing sample whose class ratio keeps the training matrix under ``cap`` non-zero cells.

    The cells of a 1:1 sample are measured first; the ratio is then ``cap / cells``.
    """
    cols = ("t_01", "c_01", "c_02", "c_03", "c_04", "n_1", "n_2", "n_3", "m_1")
    rows = labelled(spark, base, cols)
    counts = sampling.class_counts(rows)
    first = sampling.downsample_majority(rows, seed, 1.0, counts=counts)
    filled = clean.fill_missing(first)
    cells = aggregates.nonzero_cell_count(filled, ["n_1", "n_2", "n_3"], ["c_01", "c_02", "c_03", "c_04"],
                                          "m_1").first().cells
    ratio = cap / cells if cells else float("inf")
    return sampling.downsample_majority(rows, seed, ratio, counts=counts).select("imp_id", "label")


def stratified_n(spark: SparkSession, base: str, size: int = 30000, seed: int = 0) -> DataFrame:
    """A fixed-size seeded sample of the labelled rows that keeps the class mix."""
    return sampling.stratified_n(labelled(spark, base), size, seed).select("imp_id", "label")


def ratio_capped_n(spark: SparkSession, base: str, size: int = 30000, k: float = 20, seed: int = 0) -> DataFrame:
    """A fixed-size sample, uniform under mild imbalance, else the minority capped at size / (k + 1)."""
    return sampling.ratio_capped_n(labelled(spark, base), size, k, seed).select("imp_id", "label")
