"""Incrementally scan all file versions for credentials.

Each version's text is a *blob*, content-addressed by its SHA-256. A ledger records which rule
versions have been applied to which blobs, along with their findings. Each run scans only the
missing pairs, appends the results, and joins the ledger's findings back to all paths. Editing a
rule therefore triggers a rescan with that rule only.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelhouse.distributed.folders import is_committed, list_folder, materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.llm.texts import text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. The pattern must behave the same in RE2 and `re` in ASCII mode."""

    kind: str
    pattern: str
    # A match is discarded, without a retry, if this capture group is shorter than `min_chars`.
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """A version ID that changes whenever the rule definition changes."""
        definition = f"{self.group}:{self.min_chars}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the code point offsets of the leftmost non-overlapping matches."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (m.span() for m in matches if len(m[self.group] or "") >= self.min_chars)


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Private-key headers, JSON web tokens, passwords in URLs and HTTP bearer tokens.
FORMAT_RULES = (
    SecretRule("pem", "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    # Consume and discard headers that lack a payload and signature to keep the scan linear.
    SecretRule("jwt", r"\beyJ[\w-]{8,}(\.eyJ[\w-]{8,}\.[\w-]{16,})?", group=1),
    SecretRule("url", r"://[^\s:/@]+:[^\s:/@]{4,}@"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{24,}=*"),
)
RULES = GENERIC_RULES + FORMAT_RULES

_FINDING_TYPE = pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
_LEDGER_SCHEMA = pa.schema(
    {
        "blob": pa.binary(),
        "rules": pa.list_(pa.string()),
        "findings": pa.list_(_FINDING_TYPE),
    }
)


@dataclass(frozen=True)
class BlobLedger:
    """Scan history stored in a folder, one Parquet table per non-empty run. No text is stored."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read each `blob`, the `rules` applied to it and their `findings` from committed runs."""
        run_paths = (
            f"{self.folder}/{name}" for name in list_folder(self.spark, self.folder)
        )
        committed_paths = [path for path in run_paths if is_committed(self.spark, path)]
        if not committed_paths:
            return self.spark.createDataFrame(
                [], from_arrow_schema(_LEDGER_SCHEMA)
            ).limit(0)
        return self.spark.read.schema(from_arrow_schema(_LEDGER_SCHEMA)).parquet(
            *committed_paths
        )

    def append(self, entries: DataFrame) -> None:
        """Append a run. An incomplete write is ignored and its blobs are rescanned on the next run."""
        entries.write.parquet(f"{self.folder}/run-{uuid.uuid4().hex}")


def scan_secrets(
    file_versions: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan `file_versions`, update the ledger, and replace `text` with `blob` and `secrets`.

    `secrets` contains `(kind, start, end)` in code points, sorted by start and then rule order.
    Texts are scanned in full, and null text is treated as the empty blob. Other columns, such as
    path and revision, are passed through and may contain nulls or duplicates. Existing `blob` and
    `secrets` columns are overwritten. All rows are preserved; empty input produces empty output.
    """
    rules = list(dict.fromkeys(rules))
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    manifest = materialize(
        file_versions.withColumn("blob", _blob_hash()).drop("text", "secrets")
    )
    pending = materialize(_find_unscanned_pairs(manifest, ledger.read(), rule_versions))
    if not pending.isEmpty():
        blobs = file_versions.select(
            _blob_hash().alias("blob"), text_or_empty().alias("text")
        )
        # When few blobs are pending, Spark applies the semi-join first and shuffles only their text.
        pending_blobs = blobs.dropDuplicates(["blob"]).join(
            pending, "blob", "left_semi"
        )
        scan = partial(_scan, rules=rules)
        ledger.append(
            pending_blobs.join(pending, "blob").mapInArrow(
                scan, from_arrow_schema(_LEDGER_SCHEMA)
            )
        )

    annotated = join_lookup(
        manifest, _secrets_by_blob(ledger.read(), rules, rule_versions), ["blob"]
    )
    return annotated.withColumn("secrets", F.coalesce("secrets", F.array()))


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _find_unscanned_pairs(
    manifest: DataFrame, entries: DataFrame, rule_versions: Column
) -> DataFrame:
    applied_rules = entries.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    missing_rules = F.coalesce(F.array_except(rule_versions, "seen"), rule_versions)
    blobs = manifest.select("blob").distinct().join(applied_rules, "blob", "left")
    return blobs.select("blob", missing_rules.alias("rules")).where(F.size("rules") > 0)


def _scan(
    batches: Iterator[pa.RecordBatch], rules: list[SecretRule]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        findings = [[] for _ in range(len(batch))]
        row_indices = pc.list_parent_indices(batch["rules"])
        pending_versions = pc.list_flatten(batch["rules"])
        for rule in rules:
            version = rule.version
            pending = row_indices.filter(pc.equal(pending_versions, version))
            matching = pending.filter(
                pc.match_substring_regex(batch["text"].take(pending), rule.pattern)
            )
            for index in matching.to_pylist():
                spans = rule.spans(batch["text"][index].as_py())
                findings[index] += [(version, *span) for span in spans]
        yield pa.record_batch(
            [batch["blob"], batch["rules"], findings], schema=_LEDGER_SCHEMA
        )


def _secrets_by_blob(
    entries: DataFrame, rules: list[SecretRule], rule_versions: Column
) -> DataFrame:
    findings = entries.select("blob", F.inline("findings"))
    indexed_findings = findings.withColumn(
        "place", F.array_position(rule_versions, F.col("rule")).cast("int")
    )
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    sorted_findings = F.array_sort(F.collect_set(F.struct("start", "place", "end")))
    secrets = F.transform(
        sorted_findings,
        lambda finding: F.struct(
            F.element_at(kinds, finding["place"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    return (
        indexed_findings.where("place > 0")
        .groupBy("blob")
        .agg(secrets.alias("secrets"))
    )
