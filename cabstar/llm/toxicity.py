"""Toxicity scores from a linear classifier on character n-grams with naive Bayes weights.

Features are the sublinear term frequencies of a text's hashed character n-grams. Each feature is
scaled by its naive Bayes log-count ratio, computed over all labelled texts, and a logistic
regression on the scaled features produces the score. Scoring does not require a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm import tables
from cabstar.llm.columns import text_or_empty
from cabstar.llm.fitting import bounded_sample, minimize
from cabstar.operators.joins import broadcast_if_small
from cabstar.session import materialize

THRESHOLD = 0.7
NGRAM_LENGTHS = (3, 4, 5, 6)

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_RATIO = 0.5
_FIT_STEPS = 100
_FIT_BLOCKS = 64
_FOLDS, _HELD_OUT_FOLD = 3, 1


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose logit is `bias` plus `weights` times a text's features in `buckets`."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. The text must not be null."""

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts, self.buckets)
            dot_products = [
                np.sum(self.weights[indices] * values) for indices, values in features
            ]
            return pa.array(_sigmoid(np.array(dot_products) + self.bias))

        return predict_proba(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = 10_000,
    min_z_score: float = 3.0,
    l2_penalty: float = 0.3,
) -> ToxicityModel:
    """Train on the full ``text`` of the documents whose ``doc_id`` has a ``toxic`` label.

    Log-count ratios are computed over all labelled texts. Ratios that are small, or within
    `min_z_score` standard errors of zero, are dropped because thousands of noisy ratios would
    accumulate in a long text. The regression is fitted to a sample of at most `max_fit_rows` texts
    and regularized by `l2_penalty`.

    Null ids and labels other than 0 and 1 are ignored; an id with both labels is treated as toxic.
    Null text is treated as empty. Unless both classes are present, every text gets the same score,
    which is 0.5 if there are no labels at all.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1))
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = materialize(texts.join(broadcast_if_small(doc_labels), "doc_id"))
    ratios = log_count_ratios(labelled, min_z_score).toArrow().sort_by("bucket")
    buckets = ratios["bucket"].to_numpy()
    scales = ratios["ratio"].to_numpy()

    @F.arrow_udf("places array<int>, values array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        arrays = map(pa.array, zip(*_extract_features(texts, buckets)))
        return pa.StructArray.from_arrays(list(arrays), ["places", "values"])

    # Sort in Spark so that the sample is collected in small batches and never copied in full.
    sample = bounded_sample(labelled, max_fit_rows).repartitionByRange(
        _FIT_BLOCKS, "lot"
    )
    train_df = sample.sortWithinPartitions("lot").select(
        "toxic", featurize("text").alias("features")
    )
    coefficients, bias = _fit_regression(train_df.toArrow(), scales, l2_penalty)
    return ToxicityModel(buckets, coefficients * scales, bias)


def log_count_ratios(labelled: DataFrame, min_z_score: float) -> DataFrame:
    """Return the smoothed toxic-to-clean log-count ratio of each significant n-gram ``bucket``."""
    # Each partition emits nearly every bucket, so keep the partition count low.
    num_partitions = 2 * labelled.sparkSession.sparkContext.defaultParallelism
    counts = materialize(
        labelled.select("text", "toxic")
        .coalesce(num_partitions)
        .mapInArrow(_count_ngrams, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return counts.select("bucket", F.lit(0.0).alias("ratio")).limit(0)
    clean = F.col("clean") + 1
    toxic = F.col("toxic") + 1
    ratio = F.log(toxic / total_toxic) - F.log(clean / total_clean)
    noise_threshold = min_z_score * F.sqrt(1 / toxic + 1 / clean)
    is_significant = F.abs(ratio) >= F.greatest(noise_threshold, F.lit(_MIN_RATIO))
    return counts.filter(is_significant).select("bucket", ratio.alias("ratio"))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` for each full ``text``, replacing any existing ``score`` column.

    The score depends only on the text, so identical texts get identical scores. Null or empty text
    gets the model's baseline score. Feature contributions are summed over the text, so a very long
    clean text can mask a single insult. All rows are preserved, including duplicates, and empty
    input produces empty output.
    """
    return docs.withColumn("score", model.score(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `with_toxicity` score is below the threshold, unchanged."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as the holdout set for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(_HELD_OUT_FOLD)


def train_corpus_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the labelled documents of a corpus, excluding the holdout set."""
    labels = tables.labels(spark, data_dir).filter(~is_held_out())
    return train_toxicity(tables.documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and predicted label, using `train_corpus_model`."""
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return with_toxicity(
        tables.documents(spark, data_dir), train_corpus_model(spark, data_dir)
    ).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _ngram_buckets(text: str) -> np.ndarray:
    """Hash each n-gram of the lowercased text to a bucket, treating newlines and tabs as spaces."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    code_points = np.maximum(code_points, ord(" "))
    hashes = code_points * _MULTIPLIER
    ngram_hashes = []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _BUCKETS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"].to_numpy()):
            # NumPy increments a repeated index only once, so this counts texts, not occurrences.
            counts[label][_ngram_buckets(text.as_py())] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _extract_features(
    texts: pa.Array, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse vector per text: indices into `buckets` and sublinear term frequencies."""
    bucket_to_index = np.full(_BUCKETS, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    for text in texts:
        ngram_indices = bucket_to_index.take(_ngram_buckets(text.as_py()))
        indices, counts = np.unique(
            ngram_indices[ngram_indices >= 0], return_counts=True
        )
        yield indices, 1 + np.log(counts, dtype=np.float32)


def _fit_regression(
    table: pa.Table, scales: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its coefficients and bias.

    Features are unpacked one batch at a time because they expand to several times their stored size.
    """
    labels = table["toxic"].to_numpy()
    batches = table.to_batches()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.empty(len(labels))
        gradient = np.zeros(len(params))
        start = 0
        for batch in batches:
            batch_slice = slice(start, start + len(batch))
            start = start + len(batch)
            indices, values = batch["features"].flatten()
            row_idx = pc.list_parent_indices(indices).to_numpy()
            feature_idx = indices.flatten().to_numpy().astype(np.intp)
            scaled = values.flatten().to_numpy() * scales[feature_idx]
            logits[batch_slice] = (
                np.bincount(row_idx, params[feature_idx] * scaled, len(batch))
                + params[-1]
            )
            np.add.at(
                gradient,
                feature_idx,
                (_sigmoid(logits[batch_slice]) - labels[batch_slice])[row_idx] * scaled,
            )
        gradient[-1] = np.sum(_sigmoid(logits) - labels)
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return (
            log_loss + l2_penalty * params @ params / 2,
            gradient + l2_penalty * params,
        )

    best_params = minimize(loss_and_gradient, len(scales) + 1, _FIT_STEPS)
    return best_params[:-1], float(best_params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
