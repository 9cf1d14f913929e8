"""Incremental secret scanning using only built-in Spark functions.

Each file version is identified by the SHA-256 of its content (its blob). A ledger records which
rule versions each blob has been scanned with, and where they matched. A run scans only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to every path
that contains the blob. The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.staging import hint_build_side, eager_shuffle_cleanup, store
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Table

SCANS = Table(
    "secret_scans",
    "blob BINARY, rule_versions ARRAY<STRING>",
    "The rule versions that one run scanned a blob with, whether or not they matched.",
)
FINDINGS = Table(
    "secret_findings",
    "blob BINARY, rule_version STRING, start BIGINT, end BIGINT",
    "Where a rule version matches a blob, in code points from 0, the end exclusive.",
)

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    The full match is reported if its capture ``group`` has at least ``min_length`` characters.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that editing a rule triggers a rescan."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Password assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Credentials identifiable by their published format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    versions: DataFrame,
    ledger: TableStore,
    rules: Sequence[Rule] = RULES,
    path_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``path_cols`` of each row of ``versions`` and the secret ``spans`` in its text.

    ``path_cols`` identify a version, e.g. repository, file and commit. Spans have ``kind``,
    ``start`` and ``end``, and are ordered by start, then by position in ``rules``.

    Each ``text`` is scanned in full. Null text is treated as empty and has no spans. Duplicate
    rows and null paths are preserved, other columns are ignored, and empty input returns no rows.
    """
    version_index = _scan_new_blobs(versions, ledger, rules, path_cols)
    kinds = F.lit([rule.kind for rule in rules])
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "rule_no", "end")))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            F.element_at(kinds, span.rule_no).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    spans_by_blob = store(
        _read_findings(ledger, rules).groupBy("blob").agg(spans.alias("spans")), "spans"
    )
    return lookup_join(
        version_index, spans_by_blob, "blob", row_id="place", how="left"
    ).select("path.*", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    ledger: TableStore,
    rules: Sequence[Rule] = RULES,
    path_cols: Sequence[str] = ("doc_id",),
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Replace each secret in ``docs`` with `REDACTED`, merging overlapping or adjacent spans.

    ``derived`` maps column names to functions that recompute them from the redacted text. All
    rows and columns are preserved. Rows with no secrets or with null text are unchanged.
    """
    version_index = _scan_new_blobs(docs, ledger, rules, path_cols)
    merged_spans = store(_merge_spans(_read_findings(ledger, rules)), "cuts")
    redactions = lookup_join(
        version_index.select("blob", "place"), merged_spans, "blob", row_id="place"
    ).distinct()
    keyed_docs = docs.select(
        *_blob_key_columns(path_cols), F.struct("*").alias("document")
    )

    text = F.col("document.text")
    clean_parts = F.zip_with(
        F.array_prepend("cuts.end", F.lit(0).cast("long")),
        F.array_append("cuts.start", F.length(text).cast("long")),
        lambda start, end: F.substring(
            text, (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    redacted_text = F.array_join(clean_parts, REDACTED)
    redacted_doc = F.col("document").withField("text", redacted_text)
    for name, compute in (derived or {}).items():
        redacted_doc = redacted_doc.withField(name, compute(redacted_text))
    return (
        keyed_docs.join(
            hint_build_side(store(redactions, "leaks")), ["blob", "place"], "left"
        )
        .select(F.nvl2("cuts", redacted_doc, "document").alias("document"))
        .select("document.*")
    )


def _blob_key_columns(path_cols: Sequence[str]) -> list[Column]:
    """Return the content hash ``blob`` and the path hash ``place``, a salt to avoid join skew."""
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return [blob.alias("blob"), F.xxhash64(*path_cols).alias("place")]


def _scan_new_blobs(
    versions: DataFrame,
    ledger: TableStore,
    rules: Sequence[Rule],
    path_cols: Sequence[str],
) -> DataFrame:
    """Update the ledger in one atomic load and return each version's blob key and path."""
    version_index = store(
        versions.select(
            *_blob_key_columns(path_cols), F.struct(*path_cols).alias("path")
        ),
        "blobs",
    )
    required_rules = F.lit([rule.version for rule in rules])
    with ledger.load() as load, eager_shuffle_cleanup(versions.sparkSession):
        # A blob has one row for each run that scanned it with a new rule version.
        scan_history = (
            load.read(SCANS)
            .groupBy("blob")
            .agg(F.collect_list("rule_versions").alias("seen"))
        )
        pending_rules = F.array_except(
            required_rules, F.coalesce(F.flatten("seen"), F.array())
        )
        pending_scans = store(
            version_index.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(scan_history, "blob", "left")
            .select("blob", "place", pending_rules.alias("rule_versions"))
            .where(F.size("rule_versions") > 0),
            "unscanned",
        )
        if not pending_scans.isEmpty():
            texts = versions.select(*_blob_key_columns(path_cols), "text")
            load.append(
                FINDINGS,
                _scan(
                    texts.join(hint_build_side(pending_scans), ["blob", "place"]), rules
                ),
            )
            load.append(SCANS, pending_scans)
    return version_index


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with its pending rules.

    Spark's regex extraction returns no offsets, so they come from a running sum of lengths.
    """
    segments = (
        blobs.select("blob", F.inline(F.array(*map(_match_lengths, rules))))
        .select("blob", "rule_version", F.posexplode("steps").alias("step_no", "step"))
        .select("blob", "rule_version", "step_no", "step.*")
        .repartition("blob")
        .distinct()
    )
    window = Window.partitionBy("blob", "rule_version").orderBy("step_no")
    return (
        segments.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(window))
        .where("counts")
        .withColumn("start", F.col("end") - F.col("length"))
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the preceding gap, length and ``min_length`` check per match of a pending rule."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    secrets = F.regexp_extract_all(text, pattern, rule.group)
    segments = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, 0), F.length).alias("length"),
        F.transform(secrets, lambda secret: F.length(secret) >= rule.min_length).alias(
            "counts"
        ),
    )
    should_extract = F.array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return F.struct(
        F.lit(rule.version).alias("rule_version"),
        F.when(should_extract, segments).alias("steps"),
    )


def _read_findings(ledger: TableStore, rules: Sequence[Rule]) -> DataFrame:
    """Read the findings for ``rules``, adding each rule's 1-based position as ``rule_no``."""
    rule_no = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    return (
        ledger.read(FINDINGS)
        .withColumn("rule_no", rule_no.cast("int"))
        .where("rule_no > 0")
    )


def _merge_spans(findings: DataFrame) -> DataFrame:
    """Merge each blob's overlapping or adjacent spans into a sorted ``cuts`` array."""
    window = Window.partitionBy("blob").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        findings.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("cut_no", F.count_if("opens").over(window))
        .groupBy("blob", "cut_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "cut"
            )
        )
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    )
