"""The warehouse's Parquet tables. Each table supports only one writer at a time."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import (
    create_marker,
    exists,
    file_stream_reader,
    is_committed,
    list_folder,
    materialize,
    parquet_writer,
)
from funnelhouse.distributed.numbering import number_rows
from funnelhouse.distributed.shuffles import (
    rebalance_by_partition_column,
    join_lookup,
    get_latest_records,
    get_shuffle_partitions,
)
from funnelhouse.distributed.tenant_buckets import (
    BUCKET_COLUMN,
    needs_bucketing,
    bucket_count,
    tenant_bucket_name,
)
from funnelhouse.schemas import FACT_LOG, LEAD_FACT, Schema, to_ddl

KEY_BUCKETS_SETTING = "spark.funnelhouse.keyBuckets"
DEFAULT_KEY_BUCKETS = 8

# The directory prefix of a dedicated tenant partition, and Spark's partition value for a null id.
_OWN = "client_id="
_NO_ID = "__HIVE_DEFAULT_PARTITION__"


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    columns = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.range(0).selectExpr(*columns).limit(0)


class _PartitionLayout(NamedTuple):
    """The assignment of a table's tenants to partitions."""

    # Dedicated partition directories, each holding a single tenant.
    own_folders: list[str]
    # Number of buckets shared by all other tenants; 0 while new tenants get dedicated partitions.
    bucket_count: int

    def place(self, df: DataFrame) -> DataFrame:
        """Add `BUCKET_COLUMN` (null for unbucketed tenants) and the partition key `_folder`."""
        tenant_dir = F.concat(
            F.lit(_OWN), F.coalesce(F.col("client_id").cast("string"), F.lit(_NO_ID))
        )
        bucket = F.lit(None).cast("string")
        if self.bucket_count:
            is_bucketed = ~tenant_dir.isin(self.own_folders)
            bucket = F.when(
                is_bucketed, tenant_bucket_name(F.col("client_id"), self.bucket_count)
            )
        return df.withColumn(BUCKET_COLUMN, bucket).withColumn(
            "_folder", F.coalesce(BUCKET_COLUMN, tenant_dir)
        )


class TenantTable:
    """A table partitioned by tenant, so a write touches only its own tenants' partitions.

    Each tenant gets a dedicated partition until a write exceeds the tenant limit. From that write
    on, new tenants share a fixed number of buckets. A tenant never moves to another partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = schema

    def is_created(self) -> bool:
        """Return whether any row has ever been written."""
        return any(self._layout())

    def read(self, client_id: int | None = None) -> DataFrame:
        """Read all rows, or one tenant's rows, listing only the files in its partition."""
        if client_id is not None and exists(
            self.spark, f"{self.path}/{_OWN}{client_id}"
        ):
            return self._scan(f"{_OWN}{client_id}")
        tenant_dirs, num_buckets = self._layout()
        if client_id is None and tenant_dirs and num_buckets:
            return self._scan(f"{_OWN}*").union(self._scan(f"{BUCKET_COLUMN}=*"))
        if client_id is None and (tenant_dirs or num_buckets):
            return self._scan("")
        if client_id is None or not num_buckets:
            return empty_table(self.spark, self.schema)
        bucket_df = self.spark.range(1).select(
            tenant_bucket_name(F.lit(client_id), num_buckets).alias(BUCKET_COLUMN)
        )
        return self._scan_buckets(bucket_df).where(F.col("client_id") == client_id)

    def stream(self) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        reader = file_stream_reader(self.spark).schema(to_ddl(self.schema))
        df = reader.parquet(self.path, recursiveFileLookup=True)
        path_client_id = F.regexp_extract(
            "_metadata.file_path", rf"/{_OWN}(-?\d+)/[^/]*\z", 1
        )
        client_id = F.coalesce("client_id", path_client_id.try_cast("bigint"))
        return df.withColumn("client_id", client_id).select(*self.schema)

    def append(self, df: DataFrame, tenants: DataFrame | None = None) -> None:
        """Append rows without deleting existing data.

        Tenants are counted first. If `df` is expensive, pass a cheaper DataFrame as `tenants`.
        """
        layout = self._layout_for(df if tenants is None else tenants)
        self._write(
            rebalance_by_partition_column(
                layout.place(df.select(*self.schema)), "_folder"
            ),
            layout,
            "append",
        )

    def replace_tenants(self, df: DataFrame) -> None:
        """Overwrite the rows of each tenant in `df`, leaving other tenants unchanged.

        Only these tenants' partitions are rewritten. Spark commits them once every write task has
        succeeded, so a failed task or a lost executor never leaves a tenant partially replaced.
        """
        layout = self._layout_for(df)
        assigned_df = layout.place(df.select(*self.schema))
        self._replace(
            rebalance_by_partition_column(assigned_df, "_folder"), assigned_df, layout
        )

    def _replace(
        self, df: DataFrame, tenants: DataFrame, layout: _PartitionLayout
    ) -> None:
        """Overwrite the partitions assigned to `tenants`, preserving others in the same buckets."""
        if layout.bucket_count:
            replaced_ids = tenants.select("client_id").distinct()
            existing_df = self._scan_buckets(tenants)
            # Wrap the join key in a struct to make the join null-safe.
            join_key = {"_tenant": F.struct("client_id")}
            retained_df = join_lookup(
                existing_df.withColumns(join_key),
                replaced_ids.withColumns(join_key),
                [*join_key],
                "left_anti",
            )
            retained_df = rebalance_by_partition_column(
                layout.place(retained_df.select(*self.schema)), "_folder"
            )
            df = df.select(*retained_df.columns).union(retained_df)
        self._write(df, layout, "overwrite" if self.is_created() else "append")

    def _write(
        self, assigned_df: DataFrame, layout: _PartitionLayout, mode: str
    ) -> None:
        def write_partitions(df: DataFrame, partition_column: str) -> None:
            writer = (
                parquet_writer(df)
                .mode(mode)
                .option("partitionOverwriteMode", "dynamic")
            )
            writer.partitionBy(partition_column).parquet(self.path)

        if layout.bucket_count and layout.own_folders:
            # Materialize so both writes see the same rows and neither starts if computation fails.
            assigned_df = materialize(assigned_df)
        if layout.bucket_count:
            bucketed_df = assigned_df.where(F.isnotnull(BUCKET_COLUMN)).select(
                *self.schema, BUCKET_COLUMN
            )
            # Sorting lets single-tenant reads skip other tenants using Parquet statistics.
            write_partitions(
                bucketed_df.sortWithinPartitions(BUCKET_COLUMN, "client_id"),
                BUCKET_COLUMN,
            )
        if layout.own_folders or not layout.bucket_count:
            write_partitions(
                assigned_df.where(F.isnull(BUCKET_COLUMN)).select(*self.schema),
                "client_id",
            )

    def _layout(self) -> _PartitionLayout:
        names = [
            name for name in list_folder(self.spark, self.path) if name[0] not in "_."
        ]
        tenant_dirs = [name for name in names if name.startswith(_OWN)]
        bucket_dirs = [name for name in names if name.startswith(f"{BUCKET_COLUMN}=")]
        if len(tenant_dirs) + len(bucket_dirs) < len(names):
            raise ValueError(
                f"{self.path} holds something other than a warehouse table"
            )
        return _PartitionLayout(
            tenant_dirs, int(bucket_dirs[0].rpartition("of")[2]) if bucket_dirs else 0
        )

    def _layout_for(self, df: DataFrame) -> _PartitionLayout:
        """Return the partition layout the table will have after adding the tenants in `df`."""
        layout = self._layout()
        if layout.bucket_count:
            return layout
        tenant_ids = F.lit([name.removeprefix(_OWN) for name in layout.own_folders])
        existing_tenants = self.spark.range(1).select(
            F.explode(tenant_ids.try_cast("array<bigint>"))
        )
        if needs_bucketing(df.select("client_id").union(existing_tenants)):
            return layout._replace(bucket_count=bucket_count(self.spark))
        return layout

    def _scan(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            *self.schema
        )

    def _scan_buckets(self, bucket_df: DataFrame) -> DataFrame:
        """Read every bucket named in the `BUCKET_COLUMN` of `bucket_df`."""
        bucket_dirs = (
            f"{BUCKET_COLUMN}={name}"
            for name in bucket_df.agg(F.collect_set(BUCKET_COLUMN)).first()[0]
        )
        existing_dirs = [
            name for name in bucket_dirs if exists(self.spark, f"{self.path}/{name}")
        ]
        return (
            self._scan(*existing_dirs)
            if existing_dirs
            else empty_table(self.spark, self.schema)
        )


class FactLog(TenantTable):
    """The log of loaded lead versions, with `load_seq` recording the load order.

    Before writing, a load reserves one sequence number per row by creating an empty marker file in
    `_sequence`, named after the next free number. This avoids reading data files and prevents reuse
    after a crash. A writer may add `provenance` columns, which other readers do not see.
    """

    def __init__(
        self, spark: SparkSession, path: str, provenance: Schema | None = None
    ):
        super().__init__(spark, path, FACT_LOG | (provenance or {}))

    def append(self, df: DataFrame, tenants: DataFrame | None = None) -> None:
        """Append rows from another log, preserving their `load_seq` values."""
        seq_df = df
        if tenants is None:
            # Get both the tenants and their highest sequence numbers in a single pass.
            max_seq_df = df.groupBy("client_id").agg(
                F.max("load_seq").alias("load_seq")
            )
            seq_df = tenants = materialize(max_seq_df)
        self._reserve(get_next_load_seq(seq_df))
        super().append(df, tenants)

    def load(self, facts: DataFrame, order_columns: list[str]) -> None:
        """Append materialized facts in the arrival order defined by `order_columns`."""
        self._load(facts, order_columns, "append")

    def reload(self, facts: DataFrame, order_columns: list[str]) -> None:
        """Like `load`, but overwrite the existing rows of each tenant in `facts`."""
        self._load(facts, order_columns, "overwrite")

    def next_load_seq(self) -> int:
        """Return the lowest `load_seq` available to the next load."""
        next_seq = max(
            map(int, list_folder(self.spark, f"{self.path}/_sequence")), default=None
        )
        if next_seq is not None:
            return next_seq
        # A scan is needed only if the log was copied without its sequence markers.
        return get_next_load_seq(self.read()) if self.is_created() else 1

    def _load(self, facts: DataFrame, order_columns: list[str], mode: str) -> None:
        """Write facts with `load_seq` above all existing values, in arrival order per tenant."""
        layout = self._layout_for(facts)
        assigned_df = layout.place(facts.select(*LEAD_FACT, *order_columns))
        numbered_df, row_count = number_rows(
            assigned_df, "_folder", ["client_id", *order_columns]
        )
        if not row_count:
            return
        start_seq = self.next_load_seq()
        self._reserve(start_seq + row_count)
        numbered_df = numbered_df.withColumn("load_seq", start_seq + F.col("number"))
        if mode == "overwrite":
            self._replace(numbered_df, assigned_df, layout)
        else:
            self._write(numbered_df, layout, mode)

    def _reserve(self, next_seq: int) -> None:
        create_marker(self.spark, f"{self.path}/_sequence/{next_seq}")


def get_next_load_seq(log_df: DataFrame) -> int:
    """Return the log's highest `load_seq` plus one, or 1 if it is empty."""
    return (log_df.agg(F.max("load_seq")).first()[0] or 0) + 1


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows as a numbered revision, and readers take the latest row
    per key across committed revisions. Upsert cost is therefore independent of table size, nothing
    is overwritten, and rewriting a revision after a crash is idempotent. A full snapshot is saved
    every `full_copy_every` revisions, and readers start from the latest snapshot.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: list[str]
    # Key columns used to hash-partition the files, so a lookup reads only the relevant buckets.
    bucket_keys: Sequence[str] = ()
    full_copy_every: int = 50

    def is_created(self) -> bool:
        """Return whether anything has ever been upserted."""
        return bool(self._numbered("changes"))

    def upsert(self, df: DataFrame, revision: int | None = None) -> int:
        """Insert or replace rows, at most one per key, and return their revision."""
        if revision is None:
            revision = max(self._numbered("changes"), default=-1) + 1
        self._write(df.select(*self.schema), self._folder("changes", revision))
        if (revision + 1) % self.full_copy_every == 0:
            snapshot_df = self.read_with_revision(before=revision + 1)
            self._write(snapshot_df, self._folder("full", revision))
        return revision

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to revision `before`.

        If `matching` is given, semi-join against it on the key columns it contains, which must
        include the bucket keys.
        """
        return self.read_with_revision(before, matching).drop("revision")

    def read_revision(self, revision: int) -> DataFrame:
        """Read the rows written by one upsert, deduplicated in case it was retried."""
        return self._scan("changes", [revision]).select(*self.schema).distinct()

    def read_with_revision(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but include the `revision` that wrote each row."""
        snapshot_revisions = reversed(self._numbered("full", before))
        base_revision = next(
            (n for n in snapshot_revisions if self._is_finished("full", n)), -1
        )
        delta_revisions = (
            n for n in self._numbered("changes", before) if n > base_revision
        )
        df = self._scan(
            "changes", [n for n in delta_revisions if self._is_finished("changes", n)]
        )
        if base_revision >= 0:
            df = df.unionByName(self._scan("full", [base_revision]))
        if matching is not None:
            if self.bucket_keys:
                target_buckets = matching.agg(F.collect_set(self._bucket())).first()[0]
                bucket_count_differs = ~F.col("bucket").endswith(
                    f"of{self._bucket_count()}"
                )
                df = df.where(
                    F.col("bucket").isin(target_buckets) | bucket_count_differs
                )
            join_keys = [name for name in self.keys if name in matching.columns]
            df = join_lookup(df, matching.select(*join_keys), join_keys, "left_semi")
        return get_latest_records(df, self.keys, ["revision"]).select(
            *self.schema, "revision"
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = df.write
        if self.bucket_keys:
            # Shuffles use the same hash, so a multiple of the bucket count gives one bucket per task.
            num_buckets = self._bucket_count()
            num_partitions = num_buckets * max(
                1, get_shuffle_partitions(df) // num_buckets
            )
            bucketed_df = df.repartition(num_partitions, *self.bucket_keys).withColumn(
                "bucket", self._bucket()
            )
            writer = bucketed_df.write.partitionBy("bucket")
        writer.mode("append").parquet(folder)

    def _scan(self, kind: str, revisions: list[int]) -> DataFrame:
        schema = {**self.schema, "revision": "bigint", "bucket": "string"}
        if not revisions:
            return empty_table(self.spark, schema)
        folders = [self._folder(kind, revision) for revision in revisions]
        # Changes get `revision` from partition discovery; snapshot rows store their own.
        base_path = folders[0] if kind == "full" else f"{self.path}/{kind}"
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", base_path)
            .parquet(*folders)
        )

    def _bucket_count(self) -> int:
        return int(self.spark.conf.get(KEY_BUCKETS_SETTING, str(DEFAULT_KEY_BUCKETS)))

    def _bucket(self) -> Column:
        """Return the bucket name, e.g. '3of8'. Embedding the count lets it change at any time."""
        keys = (F.col(name).cast(self.schema[name]) for name in self.bucket_keys)
        num_buckets = self._bucket_count()
        return F.concat_ws("of", F.pmod(F.hash(*keys), num_buckets), F.lit(num_buckets))

    def _folder(self, kind: str, revision: int) -> str:
        return f"{self.path}/{kind}/revision={revision}"

    def _is_finished(self, kind: str, revision: int) -> bool:
        return is_committed(self.spark, self._folder(kind, revision))

    def _numbered(self, kind: str, before: int | None = None) -> list[int]:
        names = list_folder(self.spark, f"{self.path}/{kind}")
        revisions = (
            int(name.partition("=")[2])
            for name in names
            if name.startswith("revision=")
        )
        return sorted(n for n in revisions if before is None or n < before)
