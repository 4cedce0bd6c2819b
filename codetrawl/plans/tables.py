"""The audit's tables in the session catalog.

Three tables hold the audit (inventory, results, patterns) and one the
quarantined extraction failures.  Names are bound with ``IDENTIFIER`` and
never pasted into SQL text.  The storage format is a parameter; Parquet is
the default because it needs nothing beyond Spark itself.

Write rules:

* inventory: replaced only when the new extract has rows, so an empty crawl
  never wipes the last good inventory;
* results: always replaced, also with no rows;
* patterns: always replaced, also with no rows, so a clean corpus shows no
  stale findings;
* extraction errors: always replaced;
* listing and reply quarantines: listing rows and reply calls that failed
  validation, with the first failing check, always replaced;
* model calls: the raw replies of all live analyses, only ever added to and
  stored before any parsing, so no paid call is lost or repeated;
* run reports: the counts each audit run ends with, added run by run.

A table is replaced as a whole: the new rows are written to a folder of their
own, and the last step makes that the table's location.  A write that fails
leaves the old rows in place, and a query that still reads them ends in peace.
Older versions stay on disk until someone deletes them.

Patterns replace their table's definition too, so a table left by an older
version with other columns ends with the declared ones.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from codetrawl.schemas import (
    EXTRACTION_ERRORS, INVENTORY, LISTING_QUARANTINE, MODEL_CALLS, PATTERNS, REPLY_QUARANTINE,
    RESULTS, RUN_REPORTS,
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "notebooks_inventory": INVENTORY,
    "analysis_results": RESULTS,
    "optimization_patterns": PATTERNS,
    "extraction_errors": EXTRACTION_ERRORS,
    "model_calls": MODEL_CALLS,
    "run_reports": RUN_REPORTS,
    "listing_quarantine": LISTING_QUARANTINE,
    "reply_quarantine": REPLY_QUARANTINE,
}


# Where the versions of replaced tables are noted.
_VERSIONS = "versions"
_VERSION = "table string, version bigint, path string"


@dataclass
class AuditTables:
    """Tables of one audit namespace (a database of the session catalog).

    Tables are external: their files live under ``root`` (by default a
    folder of the SQL warehouse), and ``setup`` registers them in the
    catalog when they are missing.  A new session, or a catalog that keeps
    no metadata between sessions, finds the stored rows again.
    """

    spark: SparkSession
    database: str = "code_audit"
    fmt: str = "parquet"
    root: str | None = None

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def location(self, table: str) -> str:
        root = self.root or posixpath.join(self.spark.conf.get("spark.sql.warehouse.dir"),
                                           f"{self.database}_tables")
        return posixpath.join(root, table)

    def setup(self) -> None:
        """Create the namespace and register the tables when they are missing."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": self.database})
        missing = [t for t in TABLE_SCHEMAS if not self.spark.catalog.tableExists(self.name(t))]
        current = self._versions() if missing else {}
        for table in missing:
            _, path = current.get(table, (0, self.location(table)))
            self.spark.catalog.createTable(self.name(table), path=path, source=self.fmt, schema=TABLE_SCHEMAS[table])

    def _versions(self) -> dict[str, tuple[int, str]]:
        """The number and folder of each table's latest version."""
        self._note_version([])
        rows = self.spark.read.schema(_VERSION).parquet(self.location(_VERSIONS)).collect()
        return {r["table"]: (r["version"], r["path"]) for r in sorted(rows)}

    def _note_version(self, rows: list[tuple[str, int, str]]) -> None:
        self.spark.createDataFrame(rows, _VERSION).coalesce(1).write.mode("append").parquet(self.location(_VERSIONS))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def _overwrite(self, df: DataFrame, table: str) -> None:
        schema = TABLE_SCHEMAS[table]
        version = self._versions().get(table, (0, ""))[0] + 1
        path = posixpath.join(self.location("version_data"), table, f"{version}-{uuid.uuid4().hex}")
        df.select(*[f.name for f in schema.fields]).to(schema).write.format(self.fmt).save(path)
        self._note_version([(table, version, path)])
        self.spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'",
                       args={"name": self.name(table)})
        self.spark.catalog.refreshTable(self.name(table))

    def write_inventory(self, inventory: DataFrame) -> bool:
        """Replace the inventory unless the new one is empty; True if written."""
        if inventory.isEmpty():
            return False
        self._overwrite(inventory, "notebooks_inventory")
        return True

    def write_results(self, results: DataFrame) -> None:
        self._overwrite(results, "analysis_results")

    def write_patterns(self, patterns: DataFrame) -> None:
        if self.read("optimization_patterns").schema.simpleString() != PATTERNS.simpleString():
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": self.name("optimization_patterns")})
            self.setup()
        self._overwrite(patterns, "optimization_patterns")

    def write_errors(self, errors: DataFrame) -> None:
        self._overwrite(errors, "extraction_errors")

    def write_listing_quarantine(self, rows: DataFrame) -> None:
        self._overwrite(rows, "listing_quarantine")

    def write_reply_quarantine(self, rows: DataFrame) -> None:
        self._overwrite(rows, "reply_quarantine")

    def _append(self, df: DataFrame, table: str) -> None:
        schema = TABLE_SCHEMAS[table]
        df.select(*[f.name for f in schema.fields]).to(schema).write.insertInto(self.name(table))

    def add_calls(self, calls: DataFrame) -> None:
        """Store raw model replies once; parsing reads the stored rows."""
        self._append(calls, "model_calls")

    def add_report(self, rows: DataFrame) -> None:
        self._append(rows, "run_reports")
