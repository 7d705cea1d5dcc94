"""Queries that run the corpus operators with production settings on a folder of tables."""

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import new_scratch_path
from funnelhouse.distributed.shuffles import join_lookup, repartition_if_small
from funnelhouse.llm.chat import (
    INSTRUCT,
    format_conversations,
    digest_formatted_conversations,
)
from funnelhouse.llm.decontamination import find_leaks
from funnelhouse.llm.language import identify_languages, train_language_models
from funnelhouse.llm.licenses import scan_licenses
from funnelhouse.llm.mixing import MixConfig, plan_mix
from funnelhouse.llm.packing import split_into_pieces, assign_pieces_to_sequences
from funnelhouse.llm.periodic_runs import find_periodic_runs
from funnelhouse.llm.personal_data import KINDS, detect_pii
from funnelhouse.llm.quality import evaluate_quality
from funnelhouse.llm.scoring import score_documents
from funnelhouse.llm.secret_scan import GENERIC_RULES, BlobLedger, scan_secrets
from funnelhouse.llm.simhash import SimHashConfig, near_duplicate_groups
from funnelhouse.llm.tokens import Vocabulary
from funnelhouse.llm.vector_codes import Quantizer, compress_vectors

SIMHASH_CONFIG = SimHashConfig(shingle_words=3, max_distance=3)
TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
VECTOR_QUANTIZER = Quantizer(parts=4, entries=256, rounds=4, scale=1024)
VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1, by_word=True)
SEQUENCE_TOKENS = 4096
MIN_RUN_WORDS = 12


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `conversations` or `embeddings` Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID among its near duplicates."""
    groups = near_duplicate_groups(_read_documents(spark, folder), SIMHASH_CONFIG)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_format_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and hash the turns and loss mask parsed back from the output."""
    return digest_formatted_conversations(format_conversations(conversations, INSTRUCT))


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's plain PII counts and digest, plus all plain and obfuscated spans."""
    plain_spans = F.filter("personal_data", lambda span: ~span["disguised"])
    annotated = detect_pii(_read_documents(spark, folder))
    return annotated.select(
        "doc_id", *_span_report_columns(KINDS, plain_spans, F.col("personal_data"))
    )


def quality_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter decision."""
    return evaluate_quality(_read_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with language models trained on a 90% split of the documents."""
    docs = _read_documents(spark, folder)
    held_out = _fold_id(10) == 0
    scores = score_documents(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses named or quoted in each document."""
    return scan_licenses(_read_documents(spark, folder))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the labels of two thirds of the documents."""
    docs = _read_documents(spark, folder)
    held_out = _fold_id(3) == 1
    predictions = identify_languages(docs, train_language_models(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and match statistics."""
    annotated = find_leaks(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return annotated.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_distinct("leaks.item_id").alias("item_ids"),
        F.size("leaks").alias("n_windows"),
        F.array_min("leaks.edits").alias("min_edits"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(_read_documents(spark, folder), TRAINING_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's generic secret counts and digest, plus the spans from all rules.

    Each call creates a new ledger in scratch storage.
    """
    ledger = BlobLedger(spark, new_scratch_path(spark, "ledger"))
    annotated = scan_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text"), ledger
    )
    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return annotated.select(
        "doc_id", *_span_report_columns(kinds, generic_spans, F.col("secrets"))
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's hex code, quantization error, per-label error and codebook digest."""
    vectors = read_table(spark, folder, "embeddings")
    codes, codebooks = compress_vectors(vectors, VECTOR_QUANTIZER, keep=["label"])
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # Wrap the join key in a struct so that null labels match.
    codes = codes.withColumn("label", F.struct("label"))
    label_errors = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return join_lookup(codes, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece with its token ID checksum and position in a packed sequence."""
    pieces = split_into_pieces(
        _read_documents(spark, folder), VOCABULARY, SEQUENCE_TOKENS
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text."""
    longest_run_sql = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    run_lines_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    annotated = find_periodic_runs(docs.select("doc_id", "text"), MIN_RUN_WORDS)
    return annotated.withColumn("longest", F.expr(longest_run_sql)).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def _fold_id(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id`. Null IDs get fold -1, which is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(-1))


def _span_report_columns(
    kinds: Iterable[str], base_spans: Column, all_spans: Column
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(all_spans).alias("spans"),
    ]
