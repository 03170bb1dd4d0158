"""Incrementally scan every version of every file for secrets.

A blob is a text, content-addressed by its SHA-256. The ledger records the rule versions each blob
has been scanned with, and their findings. A run scans only the (blob, rule version) pairs missing
from the ledger, then joins the findings back to every row containing that blob. The ledger stores
offsets, never the secrets themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import tables
from cabstar.llm.columns import row_hash, unnest_row, text_or_empty
from cabstar.llm.salting import salted_join
from cabstar.llm.spans import Pattern, redacted, span, span_report
from cabstar.operators.joins import BROADCAST_BYTES, estimate_size_bytes
from cabstar.schemas import ddl
from cabstar.session import materialize, create_small_dataframe, create_work_folder
from cabstar.sources.storage import StoragePath

PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Rule(Pattern):
    """A pattern versioned by its expression. Bump `revision` when its check changes."""

    revision: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{self.revision}-{sha256(self.expression.encode()).hexdigest()[:8]}"


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT, 2)) >= 8


BASE_RULES = (
    Rule("assign", _ASSIGNMENT, _has_long_value),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# Published formats for private keys, JWTs, service tokens and credentials in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule(
        "service",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    Rule("login", r"://[^\s:/@]{1,128}+:[^\s/@]{3,256}+@"),
)

_LEDGER_SCHEMA = {
    "blob": "binary",
    "rules": "array<string>",
    "findings": "array<struct<start:int,end:int,kind:string,rule:string>>",
}


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet folder to which each run adds one row per scanned blob.

    Each row stores both the applied rules and their findings, so an interrupted run never marks a
    blob as scanned without its findings, and concurrent scans of the same blob are safe.
    """

    folder: StoragePath

    def entries(self) -> DataFrame:
        if self.folder.any_child() is None:
            return create_small_dataframe(self.folder.spark, [], _LEDGER_SCHEMA)
        return self.folder.spark.read.schema(ddl(_LEDGER_SCHEMA)).parquet(
            self.folder.uri
        )

    def update(
        self,
        versions: DataFrame,
        rules: Sequence[Rule] = RULES,
        blob_counts: DataFrame | None = None,
    ) -> int:
        """Scan each full ``text`` with its pending rules and return the number of blobs scanned.

        Pass a precomputed `count_blob_copies` result as `blob_counts` to save a pass over the data.
        """
        texts = versions.select(
            _content_hash().alias("blob"), text_or_empty().alias("text")
        )
        pending = materialize(
            self._due(
                count_blob_copies(versions) if blob_counts is None else blob_counts,
                rules,
            )
        )
        num_pending = pending.count()
        if num_pending == 0:
            return 0
        # Few blobs are pending after the first run. Filter early to avoid shuffling the rest.
        if (
            self.folder.any_child()
            and estimate_size_bytes(pending.select("blob")) <= BROADCAST_BYTES
        ):
            texts = texts.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
        findings = F.concat(*(_findings_if_pending(rule) for rule in rules))
        to_scan = texts.dropDuplicates(["blob"]).join(pending, "blob")
        entries = to_scan.select("blob", "rules", findings.alias("findings"))
        entries.write.mode("append").parquet(self.folder.uri)
        return num_pending

    def findings(self, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Return ``blob`` and ``secrets`` for blobs with findings from these rule versions."""
        exploded = self.entries().select("blob", F.explode("findings").alias("finding"))
        finding = F.col("finding")
        current = exploded.filter(
            finding["rule"].isin([rule.version for rule in rules])
        )
        secrets = F.sort_array(F.collect_set(span(finding, finding["kind"])))
        return current.groupBy("blob").agg(secrets.alias("secrets"))

    def _due(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        applied = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("met"))
        )
        requested = F.lit([rule.version for rule in rules]).cast("array<string>")
        missing = F.array_except(requested, F.coalesce("met", F.array()))
        pending = blobs.join(applied, "blob", "left").select(
            "blob", missing.alias("rules")
        )
        return pending.filter(F.size("rules") > 0)


def count_blob_copies(versions: DataFrame) -> DataFrame:
    """Return each distinct ``blob`` with its row count as ``copies``."""
    return versions.groupBy(_content_hash().alias("blob")).agg(
        F.count("*").alias("copies")
    )


def scan_versions(
    versions: DataFrame, ledger: BlobLedger, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Update the ledger and add a ``secrets`` column with the spans found in each row's ``text``.

    An existing ``secrets`` column is replaced; other columns, such as path and commit, are
    preserved. Null text is treated as empty and has no secrets. Spans from different rules may
    overlap. Duplicate rows are scanned once but all returned, and empty input gives empty output.
    """
    return unnest_row(_with_findings(versions, ledger, rules), "secrets")


def redact_secrets(
    docs: DataFrame, ledger: BlobLedger, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Redact every secret that `scan_versions` finds in ``text``, preserving all rows and columns.

    Texts without secrets, including nulls, are unchanged. If there is an ``n_chars`` column, it is
    recomputed for redacted texts.
    """
    row = F.col("row")
    text = redacted(
        row["text"].cast("string"), F.col("secrets"), lambda _: F.lit(PLACEHOLDER)
    )
    redacted_docs = _with_findings(docs, ledger, rules).withColumn("text", text)
    updated_row = row.withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            row["n_chars"]
        )
        updated_row = updated_row.withField("n_chars", length)
    return redacted_docs.select(updated_row.alias("row")).select("row.*")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the secrets in each corpus document. Without `ledger_dir`, the ledger starts empty."""
    ledger = BlobLedger(
        StoragePath(spark, ledger_dir) if ledger_dir else create_work_folder(spark)
    )
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda secret: secret["kind"].isin(kinds))
    scanned = scan_versions(tables.documents(spark, data_dir), ledger)
    return scanned.select("doc_id", *span_report(base_spans, F.col("secrets"), kinds))


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _findings_if_pending(rule: Rule) -> Column:
    version = F.lit(rule.version)
    findings = F.transform(
        rule.spans(F.col("text")), lambda s: s.withField("rule", version)
    )
    return F.when(F.array_contains("rules", version), findings).otherwise(F.array())


def _with_findings(
    versions: DataFrame, ledger: BlobLedger, rules: Sequence[Rule]
) -> DataFrame:
    """Update the ledger and join its findings to each row.

    Broadcasts the findings to avoid a shuffle if they are small enough; otherwise salts hot blobs.
    """
    blob_counts = materialize(count_blob_copies(versions))
    ledger.update(versions, rules, blob_counts)
    findings = materialize(ledger.findings(rules))
    rows = versions.select(
        F.struct("*").alias("row"),
        _content_hash().alias("blob"),
        row_hash(versions).alias("lot"),
    )
    if estimate_size_bytes(findings) <= BROADCAST_BYTES:
        joined = rows.join(F.broadcast(findings), "blob", "left")
    else:
        joined = salted_join(
            rows, findings, "blob", blob_counts, spread="lot", how="left"
        )
    return joined.withColumn("secrets", F.coalesce("secrets", F.array()))
