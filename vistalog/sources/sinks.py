"""Writers: raw line folders, the tab-separated report and keyword-hit exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_log_lines(lines: DataFrame, out_dir: str, column: str = "value") -> None:
    """Write lines unchanged as text part files; fail if ``out_dir`` exists."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(out_dir)


def report_text(report: DataFrame) -> DataFrame:
    """Report rows as tab-separated text, without the NULL slots of each metric.

    ``concat_ws`` skips NULL and keeps ``''``, so a metric without a dimension
    or without a visitor count writes fewer fields.
    """
    fields = ["report_date", "metric", "dimension", "dim_value", "pv", "uv"]
    if "total" in report.columns:
        fields.append("total")
    return report.select(
        *[c for c in ("report_date", "section", "slot", "dim_value") if c in report.columns],
        F.concat_ws("\t", *[F.col(c).cast("string") for c in fields]).alias("value"),
    )


def write_report_tsv(report: DataFrame, out_dir: str, by_day: bool = False) -> None:
    """Write a report as one tab-separated file per report date.

    Sections keep their fixed order (``section``), fixed buckets keep their
    listed order (``slot``) and data-driven groups are sorted by value.  The
    report has one row per metric group, so a single file per day is small
    whatever the size of the logs.  With ``by_day`` the folder is partitioned
    by ``report_date`` and only the days present are replaced.
    """
    text = report_text(report)
    order = ["section", "slot", "dim_value"]
    if by_day:
        (
            text.repartition("report_date")
            .sortWithinPartitions("report_date", *order)
            .select("report_date", "value")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("report_date")
            .text(out_dir)
        )
    else:
        (
            text.repartition(1)
            .sortWithinPartitions("report_date", *order)
            .select("value")
            .write.mode("overwrite")
            .text(out_dir)
        )


def write_keyword_hits(hits: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Write ``gid TAB source`` lines, one folder per field and term.

    A NULL gid or source is written as the text ``null``.  No shuffle: each
    task writes its own part file into every folder it has hits for, so a term
    that matches a large share of the collection is still written by many
    tasks.
    """
    (
        hits.select(
            "field",
            F.col("term_id").alias("term"),
            F.format_string("%s\t%s", F.col("gid"), F.col("source")).alias("value"),
        )
        .sortWithinPartitions("field", "term")
        .write.mode(mode)
        .partitionBy("field", "term")
        .text(out_dir)
    )
