"""CSV reports for business-intelligence tools: UTF-8, RFC 4180 quoting, one directory of part files per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.sources.schemas import Table

_COUNT_COLUMN_TYPES = {
    "view_count": "bigint",
    "cart_count": "bigint",
    "checkout_count": "bigint",
    "purchase_count": "bigint",
}

FUNNEL_SUMMARY = Table.of(
    "funnel_summary", stage="string", users="bigint", dropoff_to_next_pct="double"
)
SEGMENTS = Table.of(
    "segments",
    user_id="string",
    name="string",
    email="string",
    product_name="string",
    intent_tier="string",
    **_COUNT_COLUMN_TYPES,
)
OFFER_PERFORMANCE = Table.of(
    "offer_performance",
    discount_tier="string",
    messages_sent="bigint",
    conversions="bigint",
    conversion_rate="double",
)
KPI_SUMMARY = Table.of("kpi_summary", kpi="string", value="string")
REPORTS = (FUNNEL_SUMMARY, SEGMENTS, OFFER_PERFORMANCE, KPI_SUMMARY)

# Spark's defaults would escape quotes with a backslash and trim whitespace around values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, the reader treats NUL as a second escape character and drops it from quoted values.
_CSV_READ_OPTIONS = {"multiLine": True, "charToEscapeQuoteEscaping": '"'}


class ReportFolder:
    """The output directory for a shop's CSV reports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def location(self, report: Table) -> str:
        return f"{self.path}/{report.name}"

    def write(self, report: Table, df: DataFrame) -> None:
        """Overwrite a report. Every part file starts with the header, which is written even for an empty report."""
        df.select(*report.columns).write.options(**_CSV_OPTIONS).csv(
            self.location(report), mode="overwrite"
        )

    def write_in_order(self, report: Table, df: DataFrame, sort_column: str) -> None:
        """Overwrite a small, fixed-size report with a single sorted file."""
        self.write(report, df.coalesce(1).sortWithinPartitions(sort_column))

    def read(self, report: Table) -> DataFrame:
        """Read a report. Reports contain no null strings, so empty text fields are read as empty strings."""
        reader = self.spark.read.schema(report.ddl).options(
            **_CSV_OPTIONS, **_CSV_READ_OPTIONS
        )
        return reader.csv(self.location(report), mode="FAILFAST").fillna("")

    def header(self, report: Table) -> DataFrame:
        """Return the report's header line as a single-row DataFrame with a ``header`` column."""
        lines = self.spark.read.text(self.location(report))
        return lines.filter("_metadata.file_block_start = 0").limit(1).toDF("header")
