"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory of the other tables. It returns `DOCUMENT_COLUMNS` and drops any other input
columns. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.llm.decontamination import drop_contaminated
from funnelhouse.llm.language import filter_identified, train_language_models
from funnelhouse.llm.mixing import mix_sources
from funnelhouse.llm.personal_data import redact_pii
from funnelhouse.llm.queries import SIMHASH_CONFIG, TRAINING_MIX, read_table
from funnelhouse.llm.secret_scan import RULES
from funnelhouse.llm.simhash import drop_near_duplicates

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on the labelled rows and fill in null `lang` values.

    Rows are dropped if their text is null, has no letters or matches no language, so all rows are
    dropped if none is labelled. Ties are broken by language name. Nulls in other columns and
    duplicate rows are preserved.
    """
    return filter_identified(
        docs.select(*DOCUMENT_COLUMNS), train_language_models(docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, sorting null ids last.

    Null and empty texts form one cluster, and exact duplicates are reduced to one row.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), SIMHASH_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a `benchmark` passage. Keep all others, even nulls and duplicates."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with labels, and recompute `n_chars`.

    Overlapping spans get the first span's label. All rows are kept, including nulls and duplicates.
    """
    redacted_df = redact_pii(docs.select(*DOCUMENT_COLUMNS), secret_rules=RULES)
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights, numbering the copies in `copy`.

    A null source is treated like any other, and a null text has zero words. Ties in text length are
    broken by a seeded hash. Duplicate rows are each sampled and share one sequence of copy numbers.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), TRAINING_MIX)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
