"""Detect license text anywhere in a document, using only built-in Spark functions.

Texts and templates are represented as sets of three-word shingles. Templates are bucketed by size,
and for each bucket the text is split into sliding windows with 50% overlap, so every occurrence
fits entirely in one window. MinHash LSH retrieves candidate templates for each window. Candidates
are verified by exact containment (the fraction of the template's shingles in the window), and all
required shingles must be present. The number of bands is derived from the minimum Jaccard
similarity of a true match.

Windows keep only shingles that occur in some template. This preserves containment, can only raise
the similarity, and leaves nearly all windows of ordinary prose empty, so no text is shuffled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.llm.license_texts import TEMPLATES, LICENSE_CATEGORIES, LicenseTemplate

# Templates, their shingles and their bands are broadcast; these limits bound all three.
MAX_TEMPLATES = 2_000
MAX_TEMPLATE_CHARS = 4_000_000
# Allow for inserted words: an occurrence may be this many times as long as its template.
_STRIDE_FACTOR = 1.25
_CONTENT_COLUMNS = ["stride", "shingles"]


@dataclass(frozen=True)
class RetrievalConfig:
    """Containment threshold and LSH recall settings for template matching."""

    min_containment: float = 0.8
    min_recall: float = 0.999
    rows_per_band: int = 2

    def shingles_needed(self, template_size: int) -> int:
        """Return the minimum number of template shingles a window must contain to match."""
        return math.ceil(round(self.min_containment * template_size, 9))

    def bands(self, template_size: int, window_size: int) -> int:
        """Return the band count that achieves `min_recall` for a minimal match in a full window."""
        min_overlap = self.shingles_needed(template_size)
        similarity = min_overlap / (window_size + template_size - min_overlap)
        band_miss_prob = 1 - similarity**self.rows_per_band
        return math.ceil(math.log(1 - self.min_recall) / math.log(band_miss_prob))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return the sorted `licenses`, highest-precedence `terms`, and `matches` for each `doc_id`.

    Each occurrence yields a match `(first_word, last_word, license, terms, containment, shared)`,
    with zero-based word positions. When similar licenses match the same passage, the one that
    covers most of it is returned, or all of them in a tie. `terms` is null if nothing matches.

    Matching ignores case and punctuation. Texts are not truncated. Null texts, and texts or
    templates under three words, match nothing. Rows with duplicate or null ids are scanned
    separately and aggregated by id. Other columns are ignored. Empty input returns no rows.
    """
    template_chars = sum(len(template.text) for template in templates)
    if len(templates) > MAX_TEMPLATES or template_chars > MAX_TEMPLATE_CHARS:
        raise ValueError("too many templates for one scan")
    templates_df = materialize(_build_template_table(docs.sparkSession, templates))
    thresholds = _thresholds_by_stride(templates_df, config)
    windows = materialize(_candidate_windows(docs, templates_df, thresholds))
    distinct_windows = windows.select(*_CONTENT_COLUMNS).distinct()
    verified = join_lookup(
        windows,
        _verify_candidates(distinct_windows, templates_df, thresholds, config),
        _CONTENT_COLUMNS,
        "inner",
    )
    matches = _locate_occurrences(verified, config)
    doc_matches = docs.select("doc_id").unionByName(
        _resolve_overlapping_matches(matches), allowMissingColumns=True
    )
    precedence = F.array_position(F.lit(list(LICENSE_CATEGORIES)), F.col("match.terms"))
    return doc_matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("match.license")).alias("licenses"),
        F.max(F.struct(precedence, "match.terms"))["terms"].alias("terms"),
        F.sort_array(F.collect_set("match")).alias("matches"),
    )


def _explode_shingles(rows: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode `text` into one row per word trigram, with its position `place` and hash `shingle`."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    tokenized = rows.select(*keep_cols, words.alias("words"))
    col_names = tokenized.columns[:-1]
    shifted_words = (
        F.expr(f"slice(words, {n}, greatest(size(words) - 2, 0)) AS w{n}")
        for n in (1, 2, 3)
    )
    trigrams = tokenized.select(
        *col_names, F.posexplode(F.arrays_zip(*shifted_words)).alias("place", "run")
    )
    return trigrams.select(*col_names, "place", F.xxhash64("run").alias("shingle"))


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    # Use a single JSON literal to avoid one JVM call per field.
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    fields = ", ".join(f"{name} string" for name in LicenseTemplate._fields)
    exploded = F.posexplode(F.from_json(templates_json, f"array<struct<{fields}>>"))
    parsed = (
        spark.range(1, numPartitions=1)
        .select(exploded)
        .selectExpr("pos AS template", "col.*")
    )
    keys = ("template", "license", "terms")
    required = _explode_shingles(
        parsed.selectExpr("template", "required AS text"), "template"
    )
    required = required.groupBy("template").agg(
        F.collect_set("shingle").alias("required")
    )
    return (
        _explode_shingles(parsed, *keys)
        .groupBy(*keys)
        .agg(
            F.collect_set("shingle").alias("shingles"),
            F.expr(f"int(power(2, ceil(log2({_STRIDE_FACTOR} * count(*))))) AS stride"),
            F.expr(f"int(ceil({_STRIDE_FACTOR} * count(*))) AS reach"),
        )
        .join(required, "template", "left")
    )


def _thresholds_by_stride(templates_df: DataFrame, config: RetrievalConfig) -> Column:
    """Map each stride (a power of two) to the shingle and band counts its smallest template needs."""
    min_sizes = templates_df.groupBy("stride").agg(F.min(F.size("shingles"))).collect()
    entries = (
        f"{stride}, struct({config.shingles_needed(size)}, {config.bands(size, 2 * stride)})"
        for stride, size in min_sizes
    )
    return F.expr(f"map({', '.join(entries)})").cast(
        "map<int, struct<needed: int, bands: int>>"
    )


def _candidate_windows(
    docs: DataFrame, templates_df: DataFrame, thresholds: Column
) -> DataFrame:
    """Return the windows, each two strides wide, with enough template shingles to possibly match."""
    vocabulary = F.broadcast(
        templates_df.select(F.explode("shingles").alias("shingle")).distinct()
    )
    shingles = _explode_shingles(docs, "doc_id", F.xxhash64("text").alias("version"))
    return (
        shingles.join(vocabulary, "shingle", "left_semi")
        .withColumn("stride", F.explode(F.map_keys(thresholds)))
        .withColumn(
            "window", F.expr("explode(array(place DIV stride, place DIV stride + 1))")
        )
        .groupBy("doc_id", "version", "stride", "window")
        .agg(F.collect_set(F.struct("place", "shingle")).alias("hits"))
        .withColumn("shingles", F.sort_array(F.array_distinct("hits.shingle")))
        .where(F.size("shingles") >= thresholds[F.col("stride")]["needed"])
    )


def _compute_lsh_bands(
    shingle_sets: DataFrame, thresholds: Column, rows_per_band: int
) -> DataFrame:
    """Return one row per LSH band of each `shingles` set, with its MinHash values hashed as `key`."""
    minhashes = (
        F.expr(
            f"array_min(transform(shingles, shingle -> xxhash64(shingle, band, {row})))"
        )
        for row in range(rows_per_band)
    )
    band = F.explode(F.sequence(F.lit(1), thresholds[F.col("stride")]["bands"]))
    return shingle_sets.withColumn("band", band).withColumn(
        "key", F.xxhash64("stride", *minhashes)
    )


def _verify_candidates(
    distinct_windows: DataFrame,
    templates_df: DataFrame,
    thresholds: Column,
    config: RetrievalConfig,
) -> DataFrame:
    """Retrieve candidate `templates` for each distinct window and verify them by containment."""
    lsh_index = _compute_lsh_bands(
        templates_df, thresholds, config.rows_per_band
    ).select("key", "template")
    candidates = _compute_lsh_bands(
        distinct_windows, thresholds, config.rows_per_band
    ).join(F.broadcast(lsh_index), "key")
    template_lookup = templates_df.drop("stride").withColumnRenamed(
        "shingles", "wanted"
    )
    template = F.struct("license", "terms", "reach", "found", "template_size")
    return (
        candidates.select(*_CONTENT_COLUMNS, "template")
        .distinct()
        .join(F.broadcast(template_lookup), "template")
        .withColumn("found", F.array_intersect("wanted", "shingles"))
        .withColumn("template_size", F.size("wanted"))
        .where(F.size("found") / F.col("template_size") >= config.min_containment)
        .where("required IS NULL OR size(array_except(required, found)) = 0")
        .groupBy(*_CONTENT_COLUMNS)
        .agg(F.collect_list(template).alias("templates"))
    )


def _locate_occurrences(verified: DataFrame, config: RetrievalConfig) -> DataFrame:
    """Find each span of a window that matches a template, with its shingle positions in `places`.

    A span starts at a run of template shingles and ends at the last previously unseen shingle
    within the template's `reach`, so it does not absorb an adjacent occurrence. If that falls short
    of the containment threshold, the span extends beyond `reach`.
    """

    def meets_min_containment(hits_col: str) -> Column:
        containment = F.size(F.array_distinct(f"{hits_col}.shingle")) / F.col(
            "template_size"
        )
        return containment >= config.min_containment

    template_hits = (
        "array_sort(filter(hits, hit -> array_contains(found, hit.shingle)))"
    )
    run_starts = "array_except(hits.place, transform(hits, hit -> hit.place + 1))"
    last_distinct_pos = (
        "array_position(hits.shingle, element_at(array_distinct(hits.shingle), -1))"
    )
    return (
        verified.selectExpr("doc_id", "version", "hits", "inline(templates)")
        .withColumn("hits", F.expr(template_hits))
        .withColumn("first_word", F.explode(F.expr(run_starts)))
        .withColumn("hits", F.expr("filter(hits, hit -> hit.place >= first_word)"))
        .where(meets_min_containment("hits"))
        .withColumn(
            "near", F.expr("filter(hits, hit -> hit.place < first_word + reach)")
        )
        .withColumn(
            "hits",
            F.when(meets_min_containment("near"), F.col("near")).otherwise(
                F.col("hits")
            ),
        )
        .withColumn("places", F.expr(f"slice(hits.place, 1, int({last_distinct_pos}))"))
        .withColumn("last_word", F.array_max("places") + 2)
        .withColumn("shared", F.size(F.array_distinct("hits.shingle")))
        .withColumn("containment", F.expr("shared / template_size"))
        .selectExpr(
            "doc_id",
            "version",
            "struct(first_word, last_word, license, terms, containment, shared) AS match",
            "places",
            "2 * shared - template_size AS merit",
        )
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Greedily select the best matches in each passage (a chain of overlapping matches).

    A match's score, `merit`, is the number of template shingles found minus the number missing.
    Matches are ranked by highest score, then fewest gaps, then shortest span. A match is dropped if
    it shares a position with a selected match of the same license, or if selected matches with
    higher scores cover at least half of its positions.
    """
    window_spec = Window.partitionBy("doc_id", "version").orderBy("match.first_word")
    prev_max_end = F.max("match.last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = "match.last_word - match.first_word"
    candidate = f"struct(-merit AS rank, {span} - size(places) AS gaps, {span} AS span, match, places)"
    passages = (
        matches.withColumn("is_apart", F.col("match.first_word") > prev_max_end)
        .withColumn("passage", F.count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "version", "passage")
        .agg(F.expr(f"sort_array(collect_set({candidate})) AS rivals"))
    )
    is_duplicate = """exists(taken, other ->
        other.match.license = own.match.license AND arrays_overlap(other.places, own.places))"""
    covered_positions = "flatten(filter(taken, other -> other.rank < own.rank).places)"
    is_suppressed = f"2 * size(array_intersect(own.places, {covered_positions})) >= size(own.places)"
    selected = f"""aggregate(rivals, slice(rivals, 1, 0), (taken, own) ->
        if({is_duplicate} OR {is_suppressed}, taken, concat(taken, array(own))))"""
    return passages.select(
        "doc_id", F.explode(F.expr(selected)["match"]).alias("match")
    )
