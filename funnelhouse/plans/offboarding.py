"""Offboard tenants: archive their rows, verify the archive, and only then drop the rows.

Existing files are never modified or deleted. The remaining rows are written to a new snapshot, the
*successor*, and cleanup of the old folders is left to their owner. Every step is idempotent and
writes only missing data, so an interrupted run can safely be retried.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import is_committed, materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.operators.tenants import (
    resolve_slugs,
    tenant_context,
    resolve_tenant_id,
)
from funnelhouse.schemas import TABLES
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import TenantTable
from funnelhouse.sources.warehouse import STORED_TABLES

LANDED_TABLES = (
    "sync_runs",
    "raw_leads",
    "lead_pages",
    "dictionary_pages",
    "staged_files",
)
TENANT_DATA_TABLES = (*STORED_TABLES, *LANDED_TABLES)


class Offboarding:
    """Offboard the tenant with the given slug, or all disabled tenants if no slug is given.

    `tables` maps names to DataFrames and must include `TENANT_DATA_TABLES`, `tenants` and
    `integrations`. The last two, and any extra tables, are copied to the successor unchanged.
    Unregistered tenants, tenants with a null `is_enabled`, and staged files with an unmatched slug
    are retained.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], archive: str, slug: str | None = None
    ):
        self._tables, self._archive = tables, archive
        self._spark = tables["tenants"].sparkSession
        self._context = materialize(
            tenant_context(tables["tenants"], tables["integrations"])
        )
        if slug is None:
            tenant_ids = tables["tenants"].where("is_enabled IS FALSE").select("id")
        else:
            tenant_ids = self._spark.range(1).select(
                F.lit(resolve_tenant_id(self._context, slug)).cast("long")
            )
        self._departing = materialize(tenant_ids.toDF("client_id"))

    def run(self, successor_folder: str) -> DataFrame:
        """Run all offboarding steps and return the report from `write_successor`."""
        self.write_archive()
        return self.write_successor(successor_folder)

    def archived(self, name: str) -> TenantTable:
        """Return the named archive table, which supports per-tenant reads."""
        schema = TABLES[name] | {"client_id": "bigint"}
        return TenantTable(self._spark, f"{self._archive}/{name}", schema)

    def write_archive(self) -> None:
        """Append offboarded rows not yet archived, preserving duplicates and existing rows."""
        self._for_each(
            TENANT_DATA_TABLES,
            lambda name: self.archived(name).append(self._unarchived(name)),
        )

    def verify_archive(self) -> None:
        """Raise unless every offboarded row, including duplicates, has an exact archived copy."""
        if first_missing := _count_rows_by_tenant(
            {"missing": self._unarchived}
        ).first():
            name, client_id, missing_count = first_missing
            raise ValueError(
                f"the archive of {name} lacks {missing_count} rows of tenant {client_id}"
            )

    def write_successor(self, folder: str) -> DataFrame:
        """Verify the archive, then write all tables without the offboarded rows.

        Returns `rows_before`, `rows_archived` and `rows_kept` per table and tenant, with the last
        two counted from the written output. Raises if the folder already holds a successor built
        from different tables.
        """

        def write_table(name: str) -> None:
            df = (
                self._part(name, "left_anti")
                if name in TENANT_DATA_TABLES
                else self._tables[name]
            )
            if not is_committed(self._spark, path := f"{folder}/{name}.parquet"):
                df.select(*TABLES[name]).write.mode("append").parquet(path)

        self.verify_archive()
        self._for_each(self._tables, write_table)
        successor = Snapshot(self._spark, folder)
        readers = {
            "rows_before": lambda name: self._owned(self._tables[name]),
            "rows_archived": lambda name: self.archived(name).read(),
            "rows_kept": lambda name: self._owned(successor[name]),
        }
        report = materialize(_count_rows_by_tenant(readers))
        flagged_report = join_lookup(
            report, self._departing.withColumn("leaves", F.lit(True)), ["client_id"]
        )
        if mismatch := flagged_report.where(
            "rows_kept != if(leaves, 0, rows_before)"
        ).first():
            raise ValueError(
                f"{folder} holds another {mismatch.table_name}; choose a new folder"
            )
        return report.where("rows_before > 0")

    def _owned(self, df: DataFrame) -> DataFrame:
        """Add `client_id` if absent, as in staged files, by resolving the tenant slug."""
        if "client_id" in df.columns:
            return df
        nested_rows = df.select("client_slug", F.struct("*").alias("row"))
        return resolve_slugs(nested_rows, self._context).select("row.*", "client_id")

    def _part(self, name: str, join_type: str) -> DataFrame:
        return join_lookup(
            self._owned(self._tables[name]), self._departing, ["client_id"], join_type
        )

    def _unarchived(self, name: str) -> DataFrame:
        table = self.archived(name)
        offboarded_rows = self._part(name, "left_semi").select(*table.schema)
        if not table.is_created():
            return offboarded_rows
        archived_rows = join_lookup(
            table.read(), self._departing, ["client_id"], "left_semi"
        )
        return offboarded_rows.exceptAll(archived_rows.select(*table.schema))

    def _for_each(
        self, names: Iterable[str], write_table: Callable[[str], None]
    ) -> None:
        """Write the tables concurrently, since their Spark jobs are independent."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self._spark)(write_table), name)
                for name in names
            ]
        for future in futures:
            future.result()


def _count_rows_by_tenant(
    readers: Mapping[str, Callable[[str], DataFrame]],
) -> DataFrame:
    """Count rows by `table_name` and `client_id`, with one count column per reader."""
    labelled_tables = (
        read_table(name).selectExpr(
            f"'{name}' AS table_name", "client_id", f"'{label}' AS side"
        )
        for label, read_table in readers.items()
        for name in TENANT_DATA_TABLES
    )
    grouped = reduce(DataFrame.union, labelled_tables).groupBy(
        "table_name", "client_id"
    )
    return grouped.agg(
        *(F.count_if(F.col("side") == label).alias(label) for label in readers)
    )
