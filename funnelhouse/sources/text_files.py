"""Read text files of any size from a table or disk without holding a large file in one task.

JSON and CSV record boundaries cannot be detected from nearby bytes, because they depend on every
preceding quote. A large file is therefore split into small blocks without parsing. For each block,
the format's parser records the state transition for every possible entry state. A prefix scan over
these summaries yields the actual states, and thus a safe split point in most blocks. The text
between two split points is a *part*, which can be parsed like a small file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.ordered import OrderedGroups, group_sum, running_sum
from funnelhouse.distributed.shuffles import (
    join_lookup,
    get_shuffle_partitions,
    repartition_if_small,
)
from funnelhouse.functions.text import BOM, strip_bom
from funnelhouse.sources.file_listing import list_empty_files

WHOLE_FILE_SETTING = "spark.funnelhouse.wholeFileBytes"
BLOCK_SETTING = "spark.funnelhouse.blockBytes"
_DEFAULT_SETTINGS = {WHOLE_FILE_SETTING: 8 * 1024**2, BLOCK_SETTING: 32 * 1024}
_BLOCK_ORDER = ["split", "block"]
_BLOCK_KEY = ["file_id", *_BLOCK_ORDER]
_FILE_ID_EXPR = "xxhash64(_metadata.file_path) AS file_id"


@dataclass(frozen=True)
class TextFiles:
    """Text files with `file_id`, `is_empty` and other columns. Size only affects how each is read."""

    # Files small enough for a single task, with any byte order mark stripped from `body`.
    small: DataFrame
    # Metadata of the remaining files, or None if there are none.
    large: DataFrame | None = None
    # Reads their `text` in blocks; all but a file's first start with the given ASCII delimiter.
    read_blocks: Callable[[str], DataFrame] | None = None

    @classmethod
    def in_table(cls, files: DataFrame) -> TextFiles:
        """Read files from a `body` column. The task scanning a large file only splits it up."""
        spark = files.sparkSession
        is_large = F.zeroifnull(F.octet_length("body")) > _get_int_setting(
            spark, WHOLE_FILE_SETTING
        )
        large_files = files.where(is_large)

        def read_blocks(delimiter: str) -> DataFrame:
            pattern = F.lit(
                f"(?s).{{1,{_get_int_setting(spark, BLOCK_SETTING)}}}+[^{delimiter}]*+"
            )
            texts = F.posexplode(
                F.regexp_extract_all(strip_bom(F.col("body")), pattern, 0)
            )
            blocks = large_files.select(
                "file_id", F.lit(0).alias("split"), texts.alias("block", "text")
            )
            return blocks.repartition(get_shuffle_partitions(files), *_BLOCK_KEY)

        return cls._of(files.where(~is_large), large_files.drop("body"), read_blocks)

    @classmethod
    def on_disk(cls, spark: SparkSession, location: str) -> TextFiles:
        """Read a file or directory tree, adding `path`. Large files are read by byte range."""
        is_large = (
            f"_metadata.file_size > {_get_int_setting(spark, WHOLE_FILE_SETTING)}"
        )
        metadata_exprs = _FILE_ID_EXPR, "_metadata.file_path AS path"
        text_df = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
        binary_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
        small_files = (
            text_df.where(f"NOT {is_large}")
            .selectExpr(*metadata_exprs, "value AS body")
            .union(
                list_empty_files(binary_df).selectExpr("xxhash64(path)", "path", "''")
            )
        )

        def read_blocks(delimiter: str) -> DataFrame:
            lines = spark.read.text(
                location, lineSep=delimiter, recursiveFileLookup=True
            )
            return _group_into_blocks(lines.where(is_large), delimiter)

        return cls._of(
            small_files,
            binary_df.where(is_large).selectExpr(*metadata_exprs),
            read_blocks,
        )

    @classmethod
    def _of(
        cls, small_files: DataFrame, large_files: DataFrame, read_blocks: Callable
    ) -> TextFiles:
        content_columns = {
            "is_empty": F.expr("coalesce(body, '') = ''"),
            "body": strip_bom(F.col("body")),
        }
        small_files = repartition_if_small(small_files, "file_id").withColumns(
            content_columns
        )
        if large_files.isEmpty():
            return cls(small_files)
        # Materialize the metadata so later joins do not recompute the size of each body.
        return cls(
            small_files,
            materialize(large_files.withColumn("is_empty", F.lit(False))),
            read_blocks,
        )

    def describe(self, transform: Callable[[DataFrame], DataFrame]) -> TextFiles:
        """Apply `transform` to the file metadata. It must preserve `file_id` and any `body`."""
        large_files = None if self.large is None else transform(self.large)
        return replace(self, small=transform(self.small), large=large_files)


def order_blocks_by_file(blocks: DataFrame) -> OrderedGroups:
    """Order the metadata of materialized blocks for a prefix scan over each file."""
    return OrderedGroups.of(blocks.drop("text"), ["file_id"], _BLOCK_ORDER)


def cut_into_parts(
    blocks: DataFrame, scanned: OrderedGroups, cut: Column, *same: str
) -> DataFrame:
    """Reassemble blocks into rows of `file_id`, zero-based `part`, `is_last` and `text`.

    `cut` is the byte offset of a scanned block's split point, or null if it has none. `same` names
    the scanned columns to pass through, which must be constant within a file.
    """
    starts_part = F.isnotnull(cut).cast("int")
    numbered = scanned.annotate(
        part=running_sum(starts_part), last_part=group_sum(starts_part)
    )
    file_columns = ["last_part", *same]
    split_points = numbered.rows().withColumn("cut", cut)
    pieces_expr = """inline(if(cut IS NULL,
        array(struct(part, binary(text) AS piece)),
        array(struct(part - 1 AS part, substr(binary(text), 1, cut) AS piece),
            struct(part, substr(binary(text), cut + 1) AS piece))))"""
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*_BLOCK_ORDER, "piece")))
    return (
        join_lookup(
            blocks,
            split_points.select(*_BLOCK_KEY, "cut", "part", *file_columns),
            _BLOCK_KEY,
            "inner",
        )
        .selectExpr(*_BLOCK_KEY, *file_columns, pieces_expr)
        .repartition(get_shuffle_partitions(blocks), "file_id", "part")
        .groupBy("file_id", "part", *file_columns)
        .agg(
            F.array_join(sorted_pieces["piece"].cast("array<string>"), "").alias("text")
        )
        .select("file_id", "part", F.expr("part = last_part AS is_last"), "text", *same)
    )


def _group_into_blocks(lines: DataFrame, delimiter: str) -> DataFrame:
    """Restore the delimiters between each task's lines and concatenate the lines into blocks."""
    block_bytes = _get_int_setting(lines.sparkSession, BLOCK_SETTING)

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_split_key = [(0, -1)]
        for batch in batches:
            split_keys = np.column_stack([batch["file_id"], batch["split"]])
            starts_split = (split_keys != np.r_[prev_split_key, split_keys[:-1]]).any(
                axis=1
            )
            prev_split_key = split_keys[-1:]
            _, offsets, data = batch["text"].cast(pa.large_binary()).buffers()
            offsets = np.frombuffer(offsets, np.int64)[: len(batch) + 1]
            starts_block = np.diff(offsets[:-1] // block_bytes, prepend=-1) > 0
            start_indices = np.flatnonzero(starts_split | starts_block)
            # The first line of a file has no preceding delimiter.
            starts = (
                offsets[start_indices]
                + (starts_split & (split_keys[:, 1] == 0))[start_indices]
            )
            ends = offsets[np.r_[start_indices[1:], len(batch)]]
            texts = pa.array(
                [data[start:end].to_pybytes() for start, end in zip(starts, ends)]
            )
            yield batch.drop_columns("text").take(start_indices).append_column(
                "text", texts
            )

    delimited_df = lines.selectExpr(
        _FILE_ID_EXPR,
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS block",
        f"binary(char({ord(delimiter)}) || value) AS text",
    )
    concatenated_df = delimited_df.mapInArrow(concat_lines, delimited_df.schema)
    blocks = materialize(concatenated_df.withColumn("size", F.octet_length("text")))
    # The reader silently drops a byte order mark and a trailing delimiter at the end of a file.
    bytes_read_df = blocks.groupBy("file_id", "file_size").agg(
        F.sum("size").alias("read")
    )
    trailing_delimiters = bytes_read_df.where(
        F.expr("file_size - read").isin(1, 1 + len(BOM.encode()))
    )
    return blocks.selectExpr(*_BLOCK_KEY, "string(text) AS text").union(
        trailing_delimiters.select("file_id", "file_size", F.lit(0), F.lit(delimiter))
    )


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULT_SETTINGS[name])))
