"""Read and write the BI tool CSV dialect: UTF-8 with BOM, a header, ';' delimiter, doubled quotes.

Input files are parsed into a common *lines* schema regardless of their source. Each line has:

- the `FILE_COLUMNS`, which identify the target tenant by `typed_slug` or an export's `owner_id`;
- `row_no`, which is 0 for the header; every file has a header line, even an empty file;
- `header`, the column names, set on line 0 only;
- the requested columns as strings, with '' on line 0 and for empty or missing cells.

Spark's CSV reader reads a multiline file in a single task and needs the column count up front.
Records and cells are therefore parsed with regexes, and large files are first split into chunks at
offsets that a prefix scan shows to be outside quotes.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import list_folder, materialize
from funnelhouse.distributed.ordered import OrderedGroups, lag_non_null, running_sum
from funnelhouse.distributed.shuffles import by_tenant, join_lookup
from funnelhouse.distributed.tenant_buckets import (
    BUCKET_COLUMN,
    tenant_bucket_name,
    bucket_by_tenant,
)
from funnelhouse.functions.text import BOM
from funnelhouse.functions.times import instant
from funnelhouse.schemas import Schema, to_ddl
from funnelhouse.sources.text_files import (
    TextFiles,
    cut_into_parts,
    order_blocks_by_file,
)

FILE_COLUMNS = [
    *("file_id", "path", "kind", "typed_slug", "owner_id"),
    *("staged_at", "is_incremental", "is_empty"),
]

_DIALECT = {"sep": ";", "header": True, "escape": '"'}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}
_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable across tasks, so cap their size.
    "maxRecordsPerFile": 500_000,
}

# Files with this many leads are usually small enough to read whole, which is faster.
_SHARED_FILE_ROWS = 10_000

# An unterminated quote extends to the end of the file.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^;\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:;{_CELL_PATTERN})*+"
_CLOSED_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^;\r\n]*+'


def read_staged_csv(staged_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse the CSV files in a table's `body` column into lines, using each file's own header.

    Materialize the result before reading it more than once.
    """
    metadata = {
        "typed_slug": F.col("client_slug"),
        "path": F.expr("string(NULL)"),
        "owner_id": F.expr("bigint(NULL)"),
    }
    return _parse_lines(TextFiles.in_table(staged_df.withColumns(metadata)), columns)


def read_csv_location(
    spark: SparkSession,
    location: str,
    columns: Collection[str],
    *,
    kind: str,
    slug: str | None,
    staged_at: datetime,
    incremental: bool = False,
    as_one: bool = False,
) -> DataFrame:
    """Parse a CSV file or folder of any size into lines, using each file's own header.

    The lines are materialized, so downstream steps read only the columns they need. Without a
    `slug`, the location must be an export partitioned by tenant or tenant bucket. With `as_one`,
    the files are treated as one logical file and validated together.
    """
    owner_id = F.regexp_extract("path", r"/tenant=(-?\d+)/[^/]*\z", 1).try_cast(
        "bigint"
    )
    metadata = {
        "kind": F.lit(kind),
        "typed_slug": F.lit(slug).cast("string"),
        "owner_id": F.when(F.lit(slug is None), owner_id),
        "staged_at": instant(staged_at),
        "is_incremental": F.lit(incremental),
    }
    files = TextFiles.on_disk(spark, location).describe(
        lambda rows: rows.withColumns(metadata)
    )
    lines = materialize(_parse_lines(files, columns))
    if not as_one:
        is_shared = slug is None and _has_buckets(spark, location)
        return _split_by_tenant(lines, columns) if is_shared else lines
    path = F.lit(location)
    is_empty = F.lit(lines.where("NOT is_empty").isEmpty())
    return lines.withColumns(
        {"file_id": F.xxhash64(path), "path": path, "is_empty": is_empty}
    )


def write_tenant_csv(rows: DataFrame, folder: str) -> None:
    """Write all columns to a new folder, partitioned as `tenant=<client_id>`."""
    partitioned_df = by_tenant(rows).withColumn("tenant", F.col("client_id"))
    _build_csv_writer(partitioned_df).partitionBy("tenant").csv(folder)


def write_shared_csv(rows: DataFrame, folder: str) -> None:
    """Write all columns to a new folder, partitioned by bucket. A bucket's tenants share files."""
    writer = _build_csv_writer(bucket_by_tenant(rows)).option(
        "maxRecordsPerFile", _SHARED_FILE_ROWS
    )
    writer.partitionBy(BUCKET_COLUMN).csv(folder)


def read_tenant_csv(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read `write_tenant_csv` output. Empty cells are '' in string columns and null in others."""
    df = spark.read.schema(to_ddl(schema)).options(**_READ_OPTIONS).csv(folder)
    return df.select(*schema).fillna("")


def _build_csv_writer(rows: DataFrame) -> DataFrameWriter:
    first_column = rows.columns[0]
    return rows.withColumnRenamed(first_column, BOM + first_column).write.options(
        **_WRITE_OPTIONS
    )


def _has_buckets(spark: SparkSession, export: str) -> bool:
    """Return whether a location is a bucketed export, or a bucket or file within one."""
    first_child = next(
        (name for name in list_folder(spark, export) if name[0] not in "_."), ""
    )
    names = [*export.rstrip("/").split("/")[-2:], first_child]
    return any(name.startswith(f"{BUCKET_COLUMN}=") for name in names)


def _split_by_tenant(lines: DataFrame, columns: Collection[str]) -> DataFrame:
    """Split each shared file into one logical file per tenant, each with a copy of the header.

    Rows without a `client_id` in their file's bucket get a null owner and are rejected downstream.
    """
    bucket = F.regexp_extract("path", rf"/{BUCKET_COLUMN}=(\d+of\d+)/[^/]*\z", 1)
    bucket_count = F.substring_index(bucket, "of", -1).try_cast("int")
    client_id = F.col("client_id").try_cast("bigint")
    owner_id = F.when(tenant_bucket_name(client_id, bucket_count) == bucket, client_id)
    with_owner_df = lines.withColumn("owner_id", owner_id)
    is_data_row = F.col("row_no") > 0
    files = with_owner_df.groupBy(
        *(name for name in FILE_COLUMNS if name != "owner_id")
    ).agg(
        F.first("header", ignorenulls=True).alias("header"),
        # Wrap in a struct so that collect_set keeps null owners.
        F.collect_set(F.when(is_data_row, F.struct("owner_id"))).alias("owners"),
    )
    header_values = {"row_no": F.lit(0), **dict.fromkeys(columns, F.lit(""))}
    headers = files.selectExpr("* EXCEPT (owners)", "inline_outer(owners)").withColumns(
        header_values
    )
    tenant_file_metadata = {
        "file_id": F.xxhash64("file_id", "owner_id"),
        "path": F.concat_ws("#tenant=", "path", "owner_id"),
    }
    return (
        with_owner_df.where(is_data_row)
        .unionByName(headers)
        .withColumns(tenant_file_metadata)
    )


def _parse_lines(files: TextFiles, columns: Collection[str]) -> DataFrame:
    records = (
        files.small.withColumn("records", _extract_records("body"))
        .withColumn("header", _split_cells(F.get("records", 0)))
        .withColumn("places", _get_column_positions(columns))
        .select(
            *FILE_COLUMNS,
            "places",
            F.posexplode_outer("records").alias("row_no", "record"),
        )
    )
    if files.large is not None:
        large_file_records = _parse_chunk_records(
            _split_into_chunks(files.read_blocks("\n")), files.large, columns
        )
        records = records.union(large_file_records.select(*records.columns))
    return _by_name(records.withColumn("cells", _split_cells(F.col("record"))), columns)


def _split_into_chunks(blocks: DataFrame) -> DataFrame:
    """Split large files into chunks at record boundaries.

    A quote only opens a quoted value at the start of a cell, so counting quotes is not enough. Each
    block either forces the quote state to a fixed value, preserves it, or flips it. The state
    before a block is therefore the last forced state with all subsequent flips applied.
    """
    text = F.col("text")
    quote_prefixed_text = F.concat(F.lit('"'), text)
    all_closed_pattern = (
        rf"\A(?:{_CLOSED_CELL_PATTERN}[;\r\n])*+{_CLOSED_CELL_PATTERN}\z"
    )
    first_record = F.regexp_substr(
        quote_prefixed_text,
        F.lit(rf"\A(?:{_CLOSED_CELL_PATTERN};)*+{_CLOSED_CELL_PATTERN}"),
    )
    quote_state_columns = {
        "opens": ~text.rlike(all_closed_pattern),
        "stays_open": ~quote_prefixed_text.rlike(all_closed_pattern),
        "rest_of_record": F.octet_length(first_record) - 1,
    }
    blocks = materialize(
        blocks.withColumn("text", F.make_valid_utf8(text)).withColumns(
            quote_state_columns
        )
    )
    flips = F.expr("int(opens AND NOT stays_open)")
    scanned_blocks = (
        order_blocks_by_file(blocks)
        .annotate(flip_cnt=running_sum(flips))
        .annotate(
            forced=lag_non_null(
                F.expr("if(opens = stays_open, int(opens) + flip_cnt, NULL)")
            )
        )
    )
    begins_in_quotes = (F.zeroifnull("forced") + F.col("flip_cnt") - flips) % 2 == 1
    split_offset = F.when(begins_in_quotes, F.col("rest_of_record")).otherwise(0)
    return cut_into_parts(blocks, scanned_blocks, split_offset)


def _parse_chunk_records(
    parts: DataFrame, files: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Extract records, number them per file and add the header's column positions as `places`."""
    chunk_key = ["file_id", "part"]
    exploded_records = F.posexplode(_extract_records("text")).alias("place", "record")
    records = materialize(parts.select(*chunk_key, exploded_records))
    chunk_counts = OrderedGroups.of(
        materialize(records.groupBy(*chunk_key).count()), ["file_id"], ["part"]
    )
    end_offsets = chunk_counts.annotate(end=running_sum(F.col("count"))).rows()
    start_offsets = materialize(
        end_offsets.selectExpr(*chunk_key, "end - count AS start")
    )
    headers = records.where("place = 0").join(
        start_offsets.where("start = 0"), chunk_key, "left_semi"
    )
    headers = headers.select("file_id", _split_cells(F.col("record")).alias("header"))
    files = files.join(headers, "file_id", "left")
    files = materialize(files.withColumn("places", _get_column_positions(columns)))
    numbered_df = join_lookup(records, start_offsets, chunk_key).withColumn(
        "row_no", F.expr("start + place")
    )
    return join_lookup(numbered_df, files, ["file_id"]).unionByName(
        files.where("header IS NULL"), True
    )


def _extract_records(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _get_column_positions(columns: Collection[str]) -> Column:
    names = F.split(F.lit(";".join(columns)), ";")
    return F.transform(
        names, lambda name: F.array_position("header", name).cast("int") - 1
    )


def _by_name(lines: DataFrame, columns: Collection[str]) -> DataFrame:
    column_exprs = (
        f"coalesce(if(row_no > 0, get(cells, places[{index}]), NULL), '') AS {name}"
        for index, name in enumerate(columns)
    )
    return lines.selectExpr(
        *FILE_COLUMNS,
        "coalesce(row_no, 0) AS row_no",
        "if(row_no > 0, NULL, coalesce(cells, array())) AS header",
        *column_exprs,
    )


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(cell, rf"\A{_QUOTED_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    cells = F.regexp_extract_all(
        F.concat(F.lit(";"), record), F.lit(f";({_CELL_PATTERN})")
    )
    return F.when(record.contains('"'), F.transform(cells, unquote)).otherwise(
        F.split(record, ";")
    )
