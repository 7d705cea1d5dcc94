"""Explode JSON documents of unknown schema and any size into one row per list element.

A document's lists are its root array, or the arrays directly under its root object. A duplicate key
takes the value of its last occurrence and the position of its first.

Large documents are split into chunks at commas between records, located by a prefix scan of quotes
and brackets. Each chunk is padded into a standalone document. The chunks are all valid only if the
original is, so every byte is validated without any task reading more than a chunk at a time.
"""

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.ordered import (
    OrderedGroups,
    group_row_number,
    lag_non_null,
    running_sum,
)
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.json_text import JSON_WHITESPACE, Value
from funnelhouse.functions.json_values import make_text_udf
from funnelhouse.sources.text_files import (
    TextFiles,
    cut_into_parts,
    order_blocks_by_file,
)

_ELEMENT_COLUMNS = [
    "root_type",
    "list_no",
    "list_key",
    "elements_before + place + 1 AS element_no",
    "records_before + record_no AS ordinal",
    "element",
]
_OUTLINE_SCHEMA = """struct<root_type string, last_key string, members array<struct<
    list_key string, elements array<struct<element string, record_no bigint>>,
    element_cnt bigint, record_cnt bigint, elements_before bigint, records_before bigint>>>"""
# `readings` holds two scan results: for a block starting outside a string, then inside one.
_BLOCK_SCAN_SCHEMA = (
    "struct<quote_cnt int, readings array<struct<rise int, cut int, rise_to_cut int>>>"
)
_SEGMENT_KEY = ["file_id", "part", "list_no"]

_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
# In valid JSON, a comma before '{' is inside an array. A comma at the end of a block also matches,
# because the next block starts with '{'.
_COMMA_BEFORE_RECORD = re.compile(rf",(?=[{JSON_WHITESPACE}]*(?:\{{|\Z))".encode())
_DEPTH_DELTAS = np.array(
    [(chr(byte) in "[{") - (chr(byte) in "]}") for byte in range(256)], np.int8
)


def explode_list_elements(files: TextFiles) -> DataFrame:
    """Explode each file's lists, keeping its metadata. Every list and file gets at least one row.

    - `root_type`: the JSON type of the root, or 'invalid' unless the file is one complete value;
    - `list_no` orders the lists within a file, and `list_key` is null for a root array;
    - `element_no` numbers a file's elements from 1, and `ordinal` numbers only the objects;
    - `element`: the element's raw JSON text.
    """
    metadata_columns = [name for name in files.small.columns if name != "body"]
    outline = _outline_column(F.col("body"), is_first=F.lit(True), is_last=F.lit(True))
    elements = _explode_elements(files.small, metadata_columns, outline).selectExpr(
        *metadata_columns, *_ELEMENT_COLUMNS
    )
    if files.large is None:
        return elements
    large_file_elements = _parse_chunk_elements(
        _split_into_chunks(files.read_blocks("{"))
    )
    return elements.unionByName(
        join_lookup(large_file_elements, files.large, ["file_id"], "inner")
    )


def _split_into_chunks(blocks: DataFrame) -> DataFrame:
    """Split large documents into chunks, balancing the brackets left open at each boundary."""
    scan_results = F.inline(
        F.array(
            make_text_udf(_scan_block, _BLOCK_SCAN_SCHEMA)(F.col("text").cast("binary"))
        )
    )
    first_char = F.regexp_substr("text", F.lit(f"[^{JSON_WHITESPACE}]")).alias(
        "first_mark"
    )
    blocks = materialize(blocks.select("*", first_char, scan_results))
    roots = blocks.where("first_mark IS NOT NULL").groupBy("file_id")
    roots = roots.agg(
        F.expr("min_by(first_mark, struct(split, block)) = '{' AS is_wrapped")
    )

    selected_scan = F.expr("readings[int((quotes - quote_cnt) % 2)]")
    scanned_blocks = (
        order_blocks_by_file(join_lookup(blocks, roots, ["file_id"]))
        .annotate(quotes=running_sum(F.col("quote_cnt")))
        .annotate(depth=running_sum(selected_scan["rise"]))
    )
    depth_at_split = (
        F.col("depth") - selected_scan["rise"] + selected_scan["rise_to_cut"]
    )
    split_offset = F.when(
        depth_at_split == F.expr("if(is_wrapped, 2, 1)"), selected_scan["cut"]
    )
    # Non-final chunks end with a comma, so append a placeholder element to keep the JSON valid.
    padded_text_expr = """concat(
        if(part = 0, '', if(is_wrapped, '{"":[', '[')),
        text,
        if(is_last, '', if(is_wrapped, '0]}', '0]')))"""
    chunks = cut_into_parts(blocks, scanned_blocks, split_offset, "is_wrapped")
    return chunks.withColumn("text", F.expr(padded_text_expr))


def _parse_chunk_elements(parts: DataFrame) -> DataFrame:
    outline = _outline_column(F.col("text"), F.col("part") == 0, F.col("is_last"))
    elements = materialize(_explode_elements(parts, ["file_id", "part"], outline))
    segments = elements.where("coalesce(place, 0) = 0").drop(
        "place", "element", "record_no"
    )
    root_type = F.expr(
        "if(any(root_type = 'invalid'), 'invalid', min(root_type)) AS root_type"
    )
    roots = segments.groupBy("file_id").agg(root_type)
    valid_segments = join_lookup(
        segments, roots.where("root_type != 'invalid'"), ["file_id"], "left_semi"
    )
    lists = materialize(
        _merge_list_segments(valid_segments.where("list_no IS NOT NULL"))
    )
    with_offsets_df = join_lookup(
        elements.drop(*lists.drop(*_SEGMENT_KEY).columns), lists, _SEGMENT_KEY, "inner"
    )
    return (
        with_offsets_df.withColumn("list_no", F.col("first_place"))
        .selectExpr("file_id", *_ELEMENT_COLUMNS)
        .unionByName(
            roots.join(lists.select("file_id").distinct(), "file_id", "anti"), True
        )
    )


def _merge_list_segments(segments: DataFrame) -> DataFrame:
    """Resolve keys across chunks and return the list segments with element and record offsets."""
    trailing_key = F.when(F.isnotnull("last_key"), F.struct("last_key", "part"))
    ordered_segments = OrderedGroups.of(segments, ["file_id"], ["part", "list_no"])
    keyed_segments = materialize(
        ordered_segments.annotate(
            carried=lag_non_null(trailing_key), place=group_row_number()
        )
        .rows()
        .withColumn(
            "begun", F.expr("if(list_key IS NULL, coalesce(carried.part, 0), part)")
        )
        .withColumn("list_key", F.coalesce("list_key", "carried.last_key"))
        # Wrap in a struct for a null-safe join key, since a root array has a null `list_key`.
        .withColumn("member", F.struct("file_id", "list_key"))
    )
    members = keyed_segments.groupBy("member").agg(
        F.min("place").alias("first_place"), F.max("begun").alias("last_begun")
    )
    list_segments = join_lookup(keyed_segments, members, ["member"]).where(
        "begun = last_begun AND element_cnt >= 0"
    )
    running_totals = {
        name: running_sum(F.col(f"{name}_cnt")) for name in ("element", "record")
    }
    with_totals = OrderedGroups.of(
        list_segments, ["file_id"], ["first_place", "part"]
    ).annotate(**running_totals)
    offset_exprs = (f"{name} - {name}_cnt AS {name}s_before" for name in running_totals)
    return with_totals.rows().selectExpr(
        *_SEGMENT_KEY, "first_place", "list_key", *offset_exprs
    )


def _explode_elements(
    df: DataFrame, passthrough_columns: list[str], outline: Column
) -> DataFrame:
    members = df.select(*passthrough_columns, F.inline(F.array(outline))).selectExpr(
        "* EXCEPT (members)", "posexplode_outer(members) AS (list_no, member)"
    )
    elements = members.selectExpr("* EXCEPT (member)", "member.*").selectExpr(
        "* EXCEPT (elements)", "posexplode_outer(elements) AS (place, found)"
    )
    return elements.selectExpr("* EXCEPT (found)", "found.*")


def _outline_column(text: Column, is_first: Column, is_last: Column) -> Column:
    return make_text_udf(_parse_outline, _OUTLINE_SCHEMA)(
        F.try_validate_utf8(text), is_first, is_last
    )


def _parse_outline(text: str | None, is_first: bool, is_last: bool) -> tuple:
    """Parse a chunk's top-level members. A list continued from an earlier chunk has a null key."""
    root = Value.root_of(text)
    if root is None:
        return "invalid", None, []
    entries = [(None, root)]
    if root.kind() == "object":
        entries = [(key.content(), value) for key, value in root.members()]
        if not is_first:
            entries[0] = None, entries[0][1]
    last_key = entries[-1][0] if entries else None
    members, offsets = [], (0, 0)
    for key, value in dict(entries).items():
        if value.kind() == "array":
            elements, record_cnt = [], 0
            for element in value.children():
                record_cnt += (is_record := element.kind() == "object")
                elements.append((element.written(), record_cnt if is_record else None))
            if key == last_key and not is_last:
                elements.pop()
            members.append((key, elements, len(elements), record_cnt, *offsets))
            offsets = offsets[0] + len(elements), offsets[1] + record_cnt
        elif not (is_first and is_last):
            # A non-array value may override a list with the same key in another chunk.
            members.append((key, None, None, None, *offsets))
    return root.kind(), last_key, members


def _scan_block(block: bytes) -> tuple:
    """Return the quote count and, per start state, the depth delta and shallowest split point."""
    data = np.frombuffer(_ESCAPE_PATTERN.sub(b"__", block), np.uint8)
    is_quote = data == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)
    commas = np.array(
        [match.start() for match in _COMMA_BEFORE_RECORD.finditer(block)], np.int64
    )
    scan_results = []
    for is_unquoted in (~quote_parity, quote_parity):
        depth_deltas = _DEPTH_DELTAS[data] * is_unquoted
        unquoted_commas = commas[is_unquoted[commas]]
        split_candidates = zip(
            np.cumsum(depth_deltas)[unquoted_commas].tolist(),
            (unquoted_commas + 1).tolist(),
        )
        delta_at_split, split_offset = min(split_candidates, default=(None, None))
        scan_results.append((int(depth_deltas.sum()), split_offset, delta_at_split))
    return int(is_quote.sum()), scan_results
