"""Read the input tables with their declared schemas.

Schemas are never inferred: a table that drifts from its declared types fails
at read time instead of silently changing downstream results.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from codetrawl.schemas import INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table as Parquet with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


@dataclass
class AuditSources:
    """The six input tables of an audit, read lazily from one folder."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table as a DataFrame; one definition per table and instance."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    @property
    def scan_roots(self) -> DataFrame:
        return self.table("scan_roots")

    @property
    def audit_runs(self) -> DataFrame:
        return self.table("audit_runs")

    @property
    def fix_guidance(self) -> DataFrame:
        return self.table("fix_guidance")

    @property
    def workspace_objects(self) -> DataFrame:
        return self.table("workspace_objects")

    @property
    def notebook_exports(self) -> DataFrame:
        return self.table("notebook_exports")

    @property
    def model_replies(self) -> DataFrame:
        return self.table("model_replies")
