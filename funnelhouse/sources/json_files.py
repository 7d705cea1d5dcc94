"""Profile staged JSON lead files of unknown schema, and read and write the library's own exports.

Exports use JSON Lines, so they are splittable across tasks at any size. They are partitioned by
tenant or by tenant bucket. Each line is a complete document containing one record, and is accepted
anywhere a staged document is:

    {"origin": 7, "ordinal": 1, "client_id": 2, "client_slug": "shop", "records": [{...}]}

`origin` is the id of the record's source page or staged file, and `ordinal` is its position in that
source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import is_committed
from funnelhouse.distributed.shuffles import by_tenant
from funnelhouse.distributed.tenant_buckets import BUCKET_COLUMN, bucket_by_tenant
from funnelhouse.functions.json_values import (
    MEMBERS_TYPE,
    parse_json_in_python,
    json_type_of,
)
from funnelhouse.functions.stamps import TENANT_STAMP_KEYS
from funnelhouse.schemas import NESTED_LEAD
from funnelhouse.sources.json_documents import explode_list_elements
from funnelhouse.sources.text_files import TextFiles

# Keys under which exports store their records, in priority order.
RECORD_KEYS = ["records", "items", "leads", "data", "result"]
PROFILED_KEY_COUNT = 40

ENVELOPE_COLUMNS = ["origin", "ordinal", "client_id", "client_slug"]
_ENVELOPE_SCHEMA = "origin bigint, ordinal bigint, client_id bigint, client_slug string"
_RECORD_START, _RECORD_END = ',"records":[', "]}"


def get_json_files(staged_df: DataFrame) -> TextFiles:
    """Return the staged files that contain raw leads as JSON."""
    return TextFiles.in_table(staged_df.where("kind = 'leads_json'"))


def profile_json(files: TextFiles, *passthrough_columns: str) -> DataFrame:
    """Return each document's root type, record count and the keys of its first record.

    `known_cnt` is the length of the root array or of the list under one of `RECORD_KEYS`.
    `record_cnt` falls back to the document's first list.
    """
    group_columns = ["file_id", *passthrough_columns, "root_type"]
    aggregations = F.count("element").alias("size"), F.min_by(
        "element", "element_no"
    ).alias("first")
    lists = (
        explode_list_elements(files)
        .groupBy(*group_columns, "list_no", "list_key")
        .agg(*aggregations)
    )
    priority = F.when(F.isnull("list_key"), 0).otherwise(
        F.nullifzero(F.array_position(F.lit(RECORD_KEYS), F.col("list_key")))
    )
    sort_keys = F.isnull(priority).alias("is_unknown"), priority, "list_no"
    selected_lists = lists.groupBy(*group_columns).agg(
        F.min(F.struct(*sort_keys, "size", "first")).alias("list")
    )
    keys = F.sort_array(
        F.map_keys(parse_json_in_python(F.col("list.first"), MEMBERS_TYPE))
    )
    return selected_lists.select(
        *group_columns,
        F.expr("if(list.is_unknown, 0, list.size) AS known_cnt"),
        F.col("list.size").alias("record_cnt"),
        json_type_of(F.col("list.first")).alias("first_type"),
        F.array_join(F.slice(keys, 1, PROFILED_KEY_COUNT), ",").alias("first_keys"),
    )


def profile_fields(files: TextFiles, *group_columns: str) -> DataFrame:
    """Count records and files by top-level `field` and JSON value type (`kind`).

    Scans every record to detect schema drift that the first record alone would miss: keys the CRM
    has added or renamed, or declared fields whose type has changed. Invalid files are ignored.
    """
    members = F.explode(parse_json_in_python(F.col("element"), MEMBERS_TYPE)).alias(
        "field", "value"
    )
    return (
        explode_list_elements(files)
        .select(*group_columns, "file_id", members)
        .withColumn(
            "is_declared", F.col("field").isin(*NESTED_LEAD, *TENANT_STAMP_KEYS)
        )
        .groupBy(*group_columns, "field", "value.kind", "is_declared")
        .agg(
            F.count("*").alias("record_cnt"),
            F.count_distinct("file_id").alias("file_cnt"),
        )
    )


def write_json_export(records: DataFrame, folder: str, shared: bool = False) -> None:
    """Write the `ENVELOPE_COLUMNS` and `record`, a JSON string, to a new folder as JSON Lines.

    The output is partitioned by tenant, or by tenant bucket if `shared` is set.
    """
    envelope = F.btrim(F.to_json(F.struct(*ENVELOPE_COLUMNS)), F.lit("}"))
    # Raw line breaks are safe to replace: JSON escapes them in strings, so they are only whitespace.
    record = F.replace(
        F.replace("record", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    line = F.concat(envelope, F.lit(_RECORD_START), record, F.lit(_RECORD_END))
    lines = records.select("client_id", line.alias("line"))
    if shared:
        bucket_by_tenant(lines).drop("client_id").write.partitionBy(BUCKET_COLUMN).text(
            folder
        )
    else:
        partitioned_df = by_tenant(lines).withColumnRenamed("client_id", "tenant")
        partitioned_df.write.partitionBy("tenant").text(folder)


def read_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read `write_json_export` output from its root folder or one tenant or bucket partition."""
    lines = spark.read.text(folder).withColumn("cut", F.instr("value", _RECORD_START))
    envelope_json = F.expr("left(value, cut - 1) || '}'")
    envelope = F.from_json(envelope_json, _ENVELOPE_SCHEMA, {"mode": "FAILFAST"})
    start_pos = F.col("cut") + len(_RECORD_START)
    record = F.substr(
        "value", start_pos, F.length("value") + 1 - len(_RECORD_END) - start_pos
    )
    return lines.select(F.inline(F.array(envelope)), record.alias("record"))


def is_json_export(spark: SparkSession, location: str) -> bool:
    """Return whether a path is a committed export, or one of its tenant or bucket partitions."""
    parent, _, name = location.rstrip("/").rpartition("/")
    return is_committed(
        spark, parent if name.startswith(("tenant=", f"{BUCKET_COLUMN}=")) else location
    )
