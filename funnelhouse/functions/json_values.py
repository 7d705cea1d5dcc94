"""Strict parsing of JSON of any size, where a type mismatch nulls only the affected value.

`from_json` accepts trailing garbage and can null an entire array because of one mismatched element.
Parsing through Spark's variant type avoids both. The variant parser has its own limits, so input it
rejects falls back to a Python parser that extracts the schema's fields and only validates the rest.
As a result, no document is treated as malformed because of its length or nesting depth.
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
    VariantVal,
)

from funnelhouse.functions.binding import let
from funnelhouse.functions.json_text import (
    JSON_WHITESPACE,
    JSON_TYPE_BY_FIRST_CHAR,
    Value,
)
from funnelhouse.session import set_default

# Any JSON value casts to string. Only JSON strings cast to this type, which then casts to string.
STRICT_STRING_TYPE = "binary"
# An object's top-level members, keeping the last of any duplicate keys. `kind` is the value's JSON
# type. `text` is the decoded content for a string, null for null, and the raw JSON otherwise.
MEMBERS_TYPE = "map<string, struct<kind string, text string>>"

_END_SENTINEL = "funnelhouse: end of document"
# Maps the prefix of a variant's Spark type name to its JSON type; anything else is a number.
_JSON_TYPE_MAP_SQL = "map('OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null')"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# A variant stores this many digits exactly, unless the number uses scientific notation.
_MAX_EXACT_DIGITS = 38
# The header byte of a string variant (followed by a 4-byte length) and Spark's variant size limit.
_STRING_HEADER = b"\x40"
_VARIANT_BYTES = 128 * 1024**2
_SLICE_BYTES = 256 * 1024


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, data_type: str
) -> DataFrame:
    """Add a column with the text parsed as `data_type`; null unless it is one complete JSON value.

    Nested values that do not match the schema become null. The output column may replace the input
    column. Only input that Spark's parser rejects leaves the JVM.
    """
    # Keep the last value of a duplicate key; by default, Spark would reject the document.
    set_default(df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so append a sentinel to detect trailing content. It is
    # parsed as the second element only if the text is exactly one value.
    with_sentinel = F.try_parse_json(
        F.concat(F.lit("["), "_text", F.lit(f',"{_END_SENTINEL}"]'))
    )
    validated_sql = (
        f"if(try_variant_get(pair, '$[1]', 'string') = '{_END_SENTINEL}', pair, NULL)"
    )
    parsed = let(
        "pair",
        with_sentinel,
        f"try_variant_get({validated_sql}, '$[0]', '{data_type}')",
    )
    return (
        df.withColumn("_text", text)
        .withColumn(output_col, parsed)
        .withColumn("_text", F.when(F.isnull(output_col), F.col("_text")))
        .withColumn(
            output_col,
            F.coalesce(output_col, parse_json_in_python(F.col("_text"), data_type)),
        )
        .drop("_text")
    )


def parse_json_in_python(text: Column, data_type: str) -> Column:
    """Parse like `with_parsed_json`, but in a Python UDF. The schema may include `MEMBERS_TYPE`."""
    schema = DataType.fromDDL(data_type)
    return make_text_udf(
        lambda document: _project_to_type(Value.root_of(document), schema), data_type
    )(F.make_valid_utf8(text))


def split_json_members(record: Column, keys: Collection[str]) -> Column:
    """Split a valid JSON object by `keys`, which must not need escaping.

    `taken` holds the matching members as `MEMBERS_TYPE`, and `rest` the raw text of the others.
    """

    def split_members(text: str | None) -> tuple[dict, str] | None:
        if text is None:
            return None
        extracted, remaining, pos = {}, [], 1
        for key, value in Value.root_of(text).members():
            if (name := key.content()) in keys:
                extracted[name] = value.kind(), value.content()
                remaining.append(text[pos : key.start])
                pos = value.next_start()
        return extracted, "".join([*remaining, text[pos:-1]])

    # A key can match only if it appears literally or contains a Unicode escape.
    may_contain_key = record.rlike(rf'"(?:{"|".join(keys)})"|\\u00')
    object_body = F.substr(record, F.lit(2), F.length(record) - 2)
    default_result = F.struct(
        F.lit(None).cast(MEMBERS_TYPE).alias("taken"), object_body.alias("rest")
    )
    split_result = make_text_udf(
        split_members, f"struct<taken {MEMBERS_TYPE}, rest string>"
    )(F.when(may_contain_key, record))
    return F.coalesce(split_result, default_result)


def make_text_udf(
    row_func: Callable[..., object], data_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `row_func` to each row. Its first column must be a string.

    Python objects use many times the memory of their source text, so batches are limited in bytes,
    and only a small slice of each is converted to objects at a time.
    """
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)
    set_default(
        SparkSession.active(), "spark.sql.execution.arrow.maxBytesPerBatch", "8000000"
    )

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(
                map(row_func, *(column[row_slice].to_pylist() for column in columns)),
                arrow_type,
            )
            for row_slice in _iter_slices(columns[0])
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)


def quote_numbers(
    text: Column,
    keys: Sequence[str],
    include_booleans: bool = False,
    keys_if_inexact: Sequence[str] = (),
) -> Column:
    """Quote the numeric values of `keys`, so that parsing preserves formatting such as '12.50'.

    Values of `keys_if_inexact` are quoted only if parsing could lose precision.
    """
    value_pattern = (
        f"{_NUMBER_PATTERN}|true|false" if include_booleans else _NUMBER_PATTERN
    )
    inexact_lookahead = (
        rf'(?="\s*+:\s*+-?(?:[0-9.]++[eE]|[0-9.]{{{_MAX_EXACT_DIGITS}}}))'
    )
    key_patterns = (
        [*keys, f"(?:{'|'.join(keys_if_inexact)}){inexact_lookahead}"]
        if keys_if_inexact
        else keys
    )
    first_chars = "".join(sorted({key[0] for key in (*keys, *keys_if_inexact)}))
    pattern = rf'"(?=[{first_chars}])({"|".join(key_patterns)})"[{JSON_WHITESPACE}]*+:[{JSON_WHITESPACE}]*+({value_pattern})'
    return F.regexp_replace(text, pattern, '"$1":"$2"')


def cast_json(value: Column, data_type: str) -> Column:
    """Cast a variant to the given type, returning null if the cast fails."""
    return F.try_variant_get(value, "$", data_type)


def variant_to_member(value: Column) -> Column:
    """Convert a variant to the `(kind, text)` struct used in `MEMBERS_TYPE`."""
    json_type = F.try_element_at(
        F.expr(_JSON_TYPE_MAP_SQL), F.substring(F.schema_of_variant(value), 1, 3)
    )
    json_type = F.when(F.isnotnull(value), F.coalesce(json_type, F.lit("number")))
    return F.struct(json_type.alias("kind"), cast_json(value, "string").alias("text"))


def json_type_of(raw_json: Column) -> Column:
    """Return the type of a raw JSON value, or null for null input."""
    type_map = F.map_from_arrays(
        F.lit(list(JSON_TYPE_BY_FIRST_CHAR)),
        F.lit(list(JSON_TYPE_BY_FIRST_CHAR.values())),
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.substring(raw_json, 1, 1)), F.lit("number")
    )
    return F.when(F.isnotnull(raw_json), json_type)


def json_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, else null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", cast_json(value, "boolean"))


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices, each smaller than `_SLICE_BYTES` excluding its last row."""
    byte_sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    byte_offsets = byte_sizes.cumsum(dtype=np.int64) - byte_sizes
    slice_starts = np.flatnonzero(np.diff(byte_offsets // _SLICE_BYTES, prepend=-1))
    return starmap(slice, pairwise([*slice_starts.tolist(), len(texts)]))


def _project_to_type(value: Value | None, schema: DataType) -> object:
    match "null" if value is None else value.kind(), schema:
        case "null", _:
            return None
        case "object", StructType():
            members = {key.content(): member for key, member in value.members()}
            return tuple(
                _project_to_type(members.get(field.name), field.dataType)
                for field in schema
            )
        case "object", MapType():
            return {
                key.content(): (member.kind(), member.content())
                for key, member in value.members()
            }
        case "array", ArrayType():
            return [
                _project_to_type(element, schema.elementType)
                for element in value.children()
            ]
        case (_, StringType()) | ("string", BinaryType()):
            return value.content()
        case _, VariantType():
            return _as_variant(value)
    return None


def _as_variant(value: Value) -> dict | None:
    """Encode a value as a variant. Long numbers are rounded; objects and arrays become strings."""
    if value.kind() in ("number", "boolean"):
        exceeds_precision = len(raw_json := value.written()) > _MAX_EXACT_DIGITS
        encoded = VariantVal.parseJson(
            json.dumps(float(raw_json)) if exceeds_precision else raw_json
        ).value
    else:
        # Encode manually: PySpark's encoder has a much lower size limit than Spark.
        utf8_bytes = value.content().encode()
        encoded = _STRING_HEADER + len(utf8_bytes).to_bytes(4, "little") + utf8_bytes
    empty_metadata = VariantVal.parseJson("null").metadata
    return (
        {"value": encoded, "metadata": empty_metadata}
        if len(encoded) <= _VARIANT_BYTES
        else None
    )
