"""Read the input tables: the registry, landed CRM data and a warehouse dump."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.distributed.folders import exists, file_stream_reader
from funnelhouse.schemas import TABLES, to_ddl
from funnelhouse.sources.warehouse import STORED_TABLES, Warehouse


@dataclass(frozen=True)
class Snapshot:
    """A read-only folder that stores each table as a `<name>.parquet` file or folder.

    If the folder is also a warehouse root, its live tables take precedence over their dumps.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        warehouse = Warehouse(self.spark, self.folder)
        if name in STORED_TABLES and warehouse.table(name).is_created():
            return warehouse.table(name).read()
        return self.spark.read.schema(to_ddl(TABLES[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def present(self) -> dict[str, DataFrame]:
        """Return every table that has a `<name>.parquet` in the folder, keyed by name."""
        existing_names = (
            name
            for name in TABLES
            if exists(self.spark, f"{self.folder}/{name}.parquet")
        )
        return {name: self[name] for name in existing_names}

    def stream(self, name: str) -> DataFrame:
        """Read the existing and newly arriving files of `<name>.parquet` as a stream."""
        reader = file_stream_reader(self.spark).schema(to_ddl(TABLES[name]))
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
