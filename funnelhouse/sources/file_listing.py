"""Read whole files as one row each, including the zero-byte files that Spark's readers skip."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PATH_EXPR = "_metadata.file_path AS path"


def read_whole_files(
    spark: SparkSession, folders: list[str], pattern: str
) -> DataFrame:
    """Return the `path`, `modified_at` and `body` of matching files, from one recursive listing.

    A file is opened only if `body` is selected and no path filter excludes the file.
    """
    files = spark.read.load(
        folders, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    non_empty_files = files.where("length > 0").selectExpr(
        _PATH_EXPR, "modificationTime AS modified_at", "string(content) AS body"
    )
    return non_empty_files.union(
        list_empty_files(files).selectExpr("path", "timestamp(NULL)", "''")
    )


def list_empty_files(files: DataFrame) -> DataFrame:
    """Return the `path` of each zero-byte file, which a `binaryFile` scan lists but skips."""
    listing = pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    normalized_path = F.regexp_replace("path", r"\A(\w+):///", "$1:/")
    listed_files = files.sparkSession.createDataFrame(listing).withColumn(
        "path", normalized_path
    )
    return listed_files.join(
        files.where("length > 0").selectExpr(_PATH_EXPR), "path", "left_anti"
    )
