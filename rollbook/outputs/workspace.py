"""Directory layout and report writers for job outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit, struct, transform
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from rollbook.functions.numbers import finite_or_null
from rollbook.functions.periods import utc_now
from rollbook.outputs.scratch import new_scratch_path
from rollbook.outputs.store import Layer

REPORT_DIGITS = 4
LINEAGE_SCHEMA = "source string, destination string, rows_input bigint, rows_output bigint, column_count int"

# JSON Lines repeats every column name in every row, so uncompressed it is dozens of times the table's size.
# Gzip is not splittable (one task reads each file), so cap the number of records per file.
EXPORT_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}


class Workspace:
    """The data layers under one output directory. ``root`` defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "run")).rstrip("/")
        self.control = self._layer("control")
        self.raw = self._layer("raw/delivered")
        self.cleaned = self._layer("raw/cleaned")
        self.datasets = self._layer("raw/datasets")
        self.workbooks = self._layer("raw/workbooks")
        self.unified = self._layer("unified")
        self.star = self._layer("star")
        self.refresh_state = self._layer("refresh_state")
        self.quarantine = self._layer("quarantine")
        self.live = self._layer("live")

    def export(self, layer: str) -> Layer:
        """Return the portable export of a layer, stored as gzipped JSON Lines."""
        return Layer(self.spark, f"{self.root}/export/{layer}", "json", EXPORT_OPTIONS)

    def reports(self, file_format: str = "json") -> Layer:
        return self._layer(f"reports/{file_format}", file_format)

    def stream_checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"

    def write_json(
        self,
        report: str,
        df: DataFrame,
        per: Sequence[str] = (),
        digits: int = REPORT_DIGITS,
    ) -> None:
        """Overwrite a report as JSON Lines, partitioned by the ``per`` columns."""
        self.reports("json").table(report).replace(rounded(df, digits), per)

    def write_csv(
        self, report: str, df: DataFrame, per: Sequence[str], order: Sequence[str]
    ) -> None:
        """Overwrite a small report as CSV, partitioned by the ``per`` columns with one sorted file per partition."""
        sorted_df = (
            rounded(df, REPORT_DIGITS)
            .repartition(*per)
            .sortWithinPartitions(*per, *order)
        )
        self.reports("csv").table(report).replace(sorted_df, per)

    def retire_report(self, report: str) -> None:
        for file_format in ("json", "csv"):
            self.reports(file_format).table(report).retire()

    def record_lineage(self, operation: str, lineage_df: DataFrame) -> None:
        """Append records matching ``LINEAGE_SCHEMA`` to the lineage table."""
        self.control.table("lineage").append(
            lineage_df.withColumns(
                {"operation": lit(operation), "recorded_at": utc_now()}
            )
        )

    def _layer(self, folder: str, file_format: str = "parquet") -> Layer:
        return Layer(self.spark, f"{self.root}/{folder}", file_format)


def rounded(df: DataFrame, digits: int) -> DataFrame:
    """Round all doubles, including nested ones, half to even. Results keep full precision until this step."""

    def round_nested(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, DoubleType):
            return bround(finite_or_null(value), digits)
        if isinstance(data_type, ArrayType):
            return transform(
                value, lambda element: round_nested(element, data_type.elementType)
            )
        if isinstance(data_type, StructType):
            return struct(
                *(
                    round_nested(value[field.name], field.dataType).alias(field.name)
                    for field in data_type
                )
            )
        return value

    double_fields = [
        field for field in df.schema if "double" in field.dataType.simpleString()
    ]
    return df.withColumns(
        {
            field.name: round_nested(col(field.name), field.dataType)
            for field in double_fields
        }
    )
