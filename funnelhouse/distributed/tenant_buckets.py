"""Hash tenants into shared partitions, so that file count scales with data volume, not tenants.

Creating, committing, listing and opening a file has a fixed cost regardless of row count, and the
Spark driver commits partition directories sequentially. With thousands of small tenants, this
overhead dominates a job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.shuffles import rebalance_by_partition_column

MAX_TENANT_FOLDERS_CONF = "spark.funnelhouse.tenantFolders"
TENANT_BUCKETS_CONF = "spark.funnelhouse.tenantBuckets"
BUCKET_COLUMN = "tenant_bucket"


def bucket_count(spark: SparkSession) -> int:
    """Return the configured number of buckets for a new table or export."""
    return int(spark.conf.get(TENANT_BUCKETS_CONF, "32"))


def tenant_bucket_name(client_id: Column, num_buckets: Column | int) -> Column:
    """Return the bucket name, e.g. '3of32'. It includes the count, so readers need no config."""
    return F.concat_ws(
        "of", F.pmod(F.hash(client_id.cast("bigint")), num_buckets), F.lit(num_buckets)
    )


def needs_bucketing(df: DataFrame) -> bool:
    """Return whether the tenant count exceeds the limit for one partition directory per tenant."""
    max_tenants = int(df.sparkSession.conf.get(MAX_TENANT_FOLDERS_CONF, "64"))
    return df.select("client_id").distinct().count() > max_tenants


def bucket_by_tenant(df: DataFrame) -> DataFrame:
    """Add `BUCKET_COLUMN` to a new export and rebalance by it for writing."""
    bucket = tenant_bucket_name(F.col("client_id"), bucket_count(df.sparkSession))
    return rebalance_by_partition_column(
        df.withColumn(BUCKET_COLUMN, bucket), BUCKET_COLUMN
    )
