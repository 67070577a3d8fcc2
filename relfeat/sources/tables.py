"""Declared schemas of the ad-serving tables, typed reads and the column catalog.

Each table is read with an explicit schema, so no file is sampled for inference and
a file that disagrees with the declaration fails at read time.  Every column is bound
to a role (``num``, ``cat``, ``time``, ``multi_cat`` or ``other``); the role decides
how later operators fill, aggregate and encode it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relfeat import roles

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared column types of the ad-serving data set, in stored column order.
SCHEMAS: dict[str, T.StructType] = {
    "impressions": _schema(("imp_id", L), ("t_01", TS), ("split", S), ("c_01", S), ("c_02", S),
                           ("c_03", S), ("c_04", S), ("n_1", D), ("n_2", D), ("n_3", D),
                           ("m_1", S), ("t_02", TS)),
    "impression_labels": _schema(("imp_id", L), ("label", I)),
    "user_actions": _schema(("action_id", L), ("c_01", S), ("t_01", TS), ("c_05", S), ("c_02", S),
                            ("n_4", D), ("n_5", D), ("m_2", S), ("t_02", TS)),
    "user_profiles": _schema(("c_01", S), ("c_06", S), ("c_07", S), ("n_6", D), ("m_3", S),
                             ("t_03", TS)),
    "ad_catalog": _schema(("c_02", S), ("c_08", S), ("c_09", S), ("n_7", D), ("m_4", S),
                          ("t_04", TS)),
    "advertisers": _schema(("c_08", S), ("c_10", S), ("c_11", S), ("n_8", D)),
    "ad_spend": _schema(("c_02", S), ("t_01", TS), ("c_12", S), ("n_9", D), ("n_10", D)),
    "tree_nodes": _schema(("model_id", I), ("tree_index", I), ("node_id", I),
                          ("split_feature", S), ("decision_type", S), ("threshold", D),
                          ("cat_set", T.ArrayType(L)), ("left_child", I), ("right_child", I),
                          ("leaf_value", D)),
}

# Tables of the relational data set, main table first.
AD_TABLES = ("impressions", "impression_labels", "user_actions", "user_profiles", "ad_catalog",
             "advertisers", "ad_spend", "tree_nodes")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_stored(stored: DataFrame, name: str) -> None:
    """Fails if what is stored of table ``name`` lacks a declared column or holds another type."""
    types = {f.name: f.dataType.simpleString().replace("timestamp_ntz", "timestamp") for f in stored.schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in types:
            raise ValueError(f"{name}.{field.name} is declared but missing")
        if types[field.name] != field.dataType.simpleString():
            raise TypeError(f"{name}.{field.name} is declared {field.dataType.simpleString()} but stored as {types[field.name]}")


def check_files(spark: SparkSession, base: str, name: str, at_once: int = 32) -> None:
    """Checks every file of a table on its own, since Spark takes the schema of a folder from one of its files.

    Spark reads each footer in a small job; ``at_once`` of them run side by side.
    """
    files = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name)).inputFiles()
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda file: check_stored(spark.read.parquet(file), name), files))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of ``base``; fails if it lacks a declared column or holds another type."""
    check_stored(spark.read.parquet(table_path(base, name)), name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names=AD_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


# The Spark types that each role accepts.
_ROLE_TYPES = {
    roles.NUM: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.DecimalType),
    roles.CAT: (T.StringType,),
    roles.MULTI_CAT: (T.StringType,),
    roles.TIME: (T.TimestampType, T.TimestampNTZType),
}


@dataclass(frozen=True)
class TableSpec:
    """A table of a relational data set with the role of each column."""

    name: str
    roles: dict[str, str]

    @staticmethod
    def from_prefixes(name: str, columns) -> "TableSpec":
        return TableSpec(name, {c: roles.role_of(c) for c in columns})


def check_roles(df: DataFrame, spec: TableSpec) -> None:
    """Fail when a declared column is missing or its type does not suit its role."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for column, role in spec.roles.items():
        if column not in fields:
            raise ValueError(f"{spec.name}.{column} is declared but missing")
        allowed = _ROLE_TYPES.get(role)
        if allowed and not isinstance(fields[column], allowed):
            raise TypeError(f"{spec.name}.{column} has role {role} but type "
                            f"{fields[column].simpleString()}")


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame],
                   specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """One row per column of each table: table_name, column_name, role, data_type.

    Roles come from ``specs`` or else from the column prefixes; every table is
    checked against its roles before any row is returned.
    """
    rows = []
    for name, df in tables.items():
        spec = (specs or {}).get(name) or TableSpec.from_prefixes(name, df.columns)
        check_roles(df, spec)
        for field in df.schema.fields:
            rows.append((name, field.name, spec.roles.get(field.name, roles.OTHER),
                         field.dataType.simpleString()))
    schema = "table_name string, column_name string, role string, data_type string"
    return spark.createDataFrame(rows, schema)


def load_typed_tables(spark: SparkSession, base: str) -> DataFrame:
    """Read every ad table with its declared schema, check all its files and report the role catalog."""
    for name in AD_TABLES:
        check_files(spark, base, name)
    return column_catalog(spark, read_tables(spark, base))


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Label rows with re-delivered copies removed: one row per ``imp_id``."""
    return labels.dropDuplicates(["imp_id"])


def attach_labels(impressions: DataFrame, labels: DataFrame) -> DataFrame:
    """Every impression with the label of its ``imp_id``; null for test rows and unlabelled rows.

    Label rows of unknown impressions are dropped by the left join.  The aggregate
    that removes re-delivered label rows is hash-partitioned on ``imp_id``, so the
    join reuses that partitioning for the label side.
    """
    lab = distinct_labels(labels).select("imp_id", "label")
    base = impressions.select("imp_id", "split", "t_01")
    joined = base.join(lab, "imp_id", "left")
    return joined.select("imp_id", "split", "t_01",
                         F.when(F.col("split") == "train", F.col("label")).cast("int").alias("label"))


def unlabelled_train_count(attached: DataFrame) -> int:
    """Number of train impressions without a label, for data-quality reports."""
    return attached.where((F.col("split") == "train") & F.col("label").isNull()).count()


def labelled_train(impressions: DataFrame, labels: DataFrame, columns=("t_01",)) -> DataFrame:
    """Train impressions that have a label, with ``columns`` of the impression kept."""
    lab = distinct_labels(labels).select("imp_id", "label")
    train = impressions.where(F.col("split") == "train").select("imp_id", *columns)
    return train.join(lab, "imp_id", "inner")
