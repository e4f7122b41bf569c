"""Format and parse tab-separated result reports, for reading or spreadsheet import."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.rates import (
    CONFUSION_COLUMNS,
    PRIMARY_METRICS,
    metric,
    format_rate,
)

STAGES = ("validation", "summary", "test")
HEADER = "\t".join(("width", "signed", *CONFUSION_COLUMNS, *PRIMARY_METRICS))


def result_line() -> Column:
    """Format the width, signed flag, confusion counts and primary metrics as a tab-separated line.

    For lexicon features, the width is ``L`` and the signed flag is empty.
    """
    return F.concat_ws(
        "\t",
        F.expr("coalesce(string(width), 'L')"),
        F.expr("coalesce(string(int(signed)), '')"),
        *CONFUSION_COLUMNS,
        *(format_rate(metric(name)) for name in PRIMARY_METRICS),
    )


def stage_order() -> Column:
    """Return the sort key that orders a report by ``stage``."""
    return F.array_position(F.lit(list(STAGES)), F.col("stage"))


def format_report_sections(results: DataFrame) -> DataFrame:
    """Format experiment results as one ``text`` section per stage and fold: a title, a header and a line per width."""
    # Percent-encode the fold name so that the title always stays on one line.
    title_expr = "concat('# ', stage, ' ', replace(url_encode(fold), '+', ' '))"
    return (
        results.withColumn("line", result_line())
        .groupBy("stage", "fold")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(width, signed, line))).line AS lines"
            )
        )
        .select(
            "stage",
            "fold",
            F.concat_ws(
                "\n", F.expr(title_expr), F.lit(HEADER), "lines", F.lit("")
            ).alias("text"),
        )
    )


def parse_report_sections(sections: DataFrame) -> DataFrame:
    """Parse each ``text`` from :func:`format_report_sections` into result lines with their stage, fold and width."""
    return (
        sections.selectExpr("split(text, '\\n') AS lines")
        .selectExpr(
            "split(lines[0], ' ', 3) AS title",
            "explode(slice(lines, 3, size(lines))) AS line",
        )
        .selectExpr(
            "title[1] AS stage",
            "url_decode(title[2]) AS fold",
            "try_cast(substring_index(line, '\\t', 1) AS int) AS width",
            "line",
        )
    )
