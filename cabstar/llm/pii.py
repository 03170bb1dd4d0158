"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict patterns match the unambiguous cases. Permissive patterns then generate overlapping
candidates, which gradient-boosted trees score by format and context. A per-kind threshold,
calibrated on held-out labels, selects the ones to add. The trees are compiled to a SQL expression,
so detection and redaction run in a single pass inside the JVM, with no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import tables
from cabstar.llm.columns import unnest_row, text_or_empty
from cabstar.llm.fitting import bounded_sample
from cabstar.llm.pii_patterns import KINDS, base_spans, candidates
from cabstar.llm.pii_training import generate_synthetic_sentences
from cabstar.llm.spans import redacted, span, span_report, drop_nested_spans
from cabstar.session import materialize, create_work_folder

TRAINING_SENTENCES = 20_000

_FOLDS = 4
_THRESHOLDS = [step / 20 for step in range(1, 20)]


@dataclass(frozen=True)
class PiiModel:
    """Trees as SQL expressions over ``candidate.features``, with a score threshold per PII kind."""

    trees: Sequence[str]
    thresholds: Mapping[str, float]

    def scored(self, candidates_col: str) -> Column:
        """Return the ``span`` and ``score`` (0 to 1) of each candidate in `candidates_col`."""
        score_sql = f"1 / (1 + exp(-2 * ({' + '.join(self.trees) or 0})))"
        struct_sql = f"named_struct('span', candidate.span, 'score', {score_sql})"
        return F.expr(f"transform({candidates_col}, candidate -> {struct_sql})")

    def accepted(self, candidates_col: str) -> Column:
        """Return the spans of candidates that meet the score threshold for their kind."""

        def meets_threshold(candidate: Column) -> Column:
            kind = candidate["span"]["kind"]
            thresholds = (
                F.when(kind == name, value) for name, value in self.thresholds.items()
            )
            return candidate["score"] >= F.coalesce(*thresholds, F.lit(math.inf))

        return F.filter(self.scored(candidates_col), meets_threshold)["span"]


def train_pii(
    labelled: DataFrame,
    min_precision: float = 0.98,
    max_fit_rows: int = 100_000,
    num_trees: int = 12,
    max_depth: int = 6,
) -> PiiModel:
    """Train a model on rows with a ``text`` and the labelled ``spans`` of all PII in it.

    A candidate is positive if it exactly matches a labelled span. The trees are fitted to a sample
    of at most `max_fit_rows` candidates from three quarters of the texts. The held-out quarter is
    used to pick the threshold for each kind that maximizes recall at `min_precision`. A kind that
    cannot reach that precision, or has no labels, uses only the base patterns. Null texts and
    spans are treated as empty.
    """
    true_spans = F.transform("spans", lambda s: span(s, s["kind"]))
    is_positive = F.coalesce(
        F.array_contains("truth", F.col("candidate.span")), F.lit(False)
    )
    examples = materialize(
        labelled.select(text_or_empty().alias("text"), true_spans.alias("truth"))
        .withColumn("candidate", F.explode(candidates(F.col("text"))))
        .select(
            F.xxhash64("text").alias("content"), "candidate", is_positive.alias("right")
        )
    )
    is_held_out = F.pmod("content", F.lit(_FOLDS)) == 0
    sample = materialize(bounded_sample(examples.filter(~is_held_out), max_fit_rows))
    if sample.isEmpty():
        return PiiModel([], {})
    training_data = sample.select(
        array_to_vector(F.col("candidate.features")).alias("features"),
        F.col("right").cast("double").alias("label"),
    )
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=5,
        seed=1,
    )
    tree_exprs = _trees_as_sql(labelled.sparkSession, classifier.fit(training_data))
    score = PiiModel(tree_exprs, {}).scored("array(candidate)")[0]["score"]
    return PiiModel(
        tree_exprs,
        _calibrate_thresholds(examples.filter(is_held_out), score, min_precision),
    )


def default_model(spark: SparkSession) -> PiiModel:
    """Train a model on `generate_synthetic_sentences`. Real corpus labels give a better model."""
    return train_pii(generate_synthetic_sentences(spark, TRAINING_SENTENCES))


def with_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Scan each full ``text`` for PII, adding ``base_spans``, all ``spans`` and ``redacted`` text.

    Base spans are always kept. An accepted candidate is added unless it is nested in a base span
    or a longer candidate; for identical ranges, the earlier candidate pattern takes precedence.
    Each span is replaced with its kind in brackets. A null text has no spans and stays null. All
    rows are preserved, as are input columns that do not share a name with an added column. Empty
    input produces empty output.
    """
    text, base = text_or_empty(), F.col("base_spans")
    detected = docs.select(
        F.struct("*").alias("row"),
        F.sort_array(base_spans(text)).alias("base_spans"),
        candidates(text).alias("proposed"),
    )
    # Give base spans a null kind to distinguish them from accepted candidates afterwards.
    untyped_base = F.transform(base, lambda s: span(s, F.lit(None).cast("string")))
    outermost = drop_nested_spans(F.concat(untyped_base, model.accepted("proposed")))
    spans = F.sort_array(
        F.concat(base, F.filter(outermost, lambda s: s["kind"].isNotNull()))
    )
    redacted_text = redacted(
        F.col("row.text").cast("string"), F.col("spans"), _placeholder
    )
    annotated = detected.withColumn("spans", spans).withColumn(
        "redacted", redacted_text
    )
    return unnest_row(annotated, "base_spans", "spans", "redacted")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII counts and span lists for every document in a corpus."""
    annotated = with_pii(tables.documents(spark, data_dir), default_model(spark))
    return annotated.select(
        "doc_id", *span_report(F.col("base_spans"), F.col("spans"), KINDS)
    )


def _placeholder(kind: Column) -> Column:
    return F.format_string("[%s]", F.upper(kind))


def _trees_as_sql(spark: SparkSession, model: GBTClassificationModel) -> list[str]:
    """Compile each tree to SQL. Nodes are read from the saved model to avoid private APIs."""
    model_dir = create_work_folder(spark) / "trees"
    model.save(model_dir.uri)
    node_rows = spark.read.parquet((model_dir / "data").uri).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def node_to_sql(tree_id: int, node_id: int, weight: float) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.prediction * weight!r}D"
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        left, right = (
            node_to_sql(tree_id, child, weight)
            for child in (node.leftChild, node.rightChild)
        )
        return f"if(candidate.features[{feature}] <= {threshold!r}D, {left}, {right})"

    return [
        node_to_sql(tree_id, 0, weight)
        for tree_id, weight in enumerate(model.treeWeights)
    ]


def _calibrate_thresholds(
    held_out: DataFrame, score: Column, min_precision: float
) -> dict[str, float]:
    """Pick the threshold for each kind that maximizes recall at `min_precision`.

    Ties are broken by highest precision, then by closeness to 0.5.
    """
    true_positives = F.col("hits")
    predicted_positives = F.col("picks")
    threshold = F.col("threshold")
    sort_key = F.struct(
        true_positives, -predicted_positives, -F.abs(threshold - 0.5), threshold
    )
    best_thresholds = (
        materialize(
            held_out.select("candidate.span.kind", "right", score.alias("score"))
        )
        .withColumn("threshold", F.explode(F.lit(_THRESHOLDS)))
        .filter(F.col("score") >= threshold)
        .groupBy("kind", "threshold")
        .agg(F.count_if("right").alias("hits"), F.count("*").alias("picks"))
        .filter(true_positives >= min_precision * predicted_positives)
        .groupBy("kind")
        .agg(F.max_by(threshold, sort_key))
    )
    return dict(best_thresholds.collect())
