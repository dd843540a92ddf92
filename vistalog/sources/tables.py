"""Readers for the raw log lines, the article collection and the config lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

LOG_TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

# Fields of a stored article document, as exported from the document store.
ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType(), True),
        T.StructField("gid", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("news_source", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("summary", T.StringType(), True),
        T.StructField("content", T.StringType(), True),
        T.StructField("update_time", T.StringType(), True),
        T.StructField("streams", T.StringType(), True),
    ]
)

LOG_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType(), True),
        T.StructField("log_file", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(root, name))


# An input of fewer splits than this is dealt out to as many tasks.
FEW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Deal out an input that is only a few splits long.

    Parsing a log line is CPU work, and a small input stored as one or two row
    groups would be parsed by as many tasks.  Whatever the cluster's size, only
    an input of fewer than :data:`FEW_SPLITS` splits is moved.
    """
    if df.rdd.getNumPartitions() < FEW_SPLITS:
        return df.repartition(FEW_SPLITS)
    return df


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The collected log lines: ``value``, ``log_file``, ``arrived_at``."""
    return spread(read_table(spark, root, "app_log_lines"))


def read_log_text(spark: SparkSession, paths: str | Sequence[str], origin: bool = False) -> DataFrame:
    """Read raw log text files, one row per line, with the schema ``value STRING``.

    With ``origin``, each line's file is its ``log_file``, and that file's
    modification time its ``arrived_at``.

    ``paths`` may be files, folders, globs or a comma-separated list; compressed
    files are decompressed by their extension.  Lines end at a line feed alone,
    so a carriage return stays part of its line.
    """
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    lines = spark.read.schema(LOG_TEXT_SCHEMA).text(list(paths), lineSep="\n")
    if not origin:
        return lines
    return lines.selectExpr(
        "value", "_metadata.file_path AS log_file", "_metadata.file_modification_time AS arrived_at"
    )


def read_articles(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    columns: Sequence[str] | None = None,
    options: dict[str, str] | None = None,
    predicate: Column | str | None = None,
) -> DataFrame:
    """Read the article collection with an explicit schema.

    Any Spark source works (``parquet``, ``json``, ``orc`` or a document-store
    connector given as ``fmt``).  ``predicate`` (a Column or SQL text such as
    ``"source IN ('a', 'b')"``) selects documents and ``columns`` narrows the
    read; both reach the scan where the source supports pushdown.
    """
    reader = spark.read.format(fmt).schema(ARTICLE_SCHEMA)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path)
    if predicate is not None:
        df = df.filter(predicate)
    if columns is not None:
        df = df.select(*columns)
    return spread(df)


def read_articles_table(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The stored article documents of a table folder."""
    return read_articles(spark, table_path(root, "articles"), columns=columns)


def read_channels(spark: SparkSession, root: str) -> DataFrame:
    """The channel list (``channel_id``, ``reported``, ``retired_at`` ...)."""
    return read_table(spark, root, "app_channels")


def read_watch_terms(spark: SparkSession, root: str) -> DataFrame:
    """The watched search terms (``term_id``, ``pattern``)."""
    return read_table(spark, root, "watch_terms")
