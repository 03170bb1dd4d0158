"""Quality rules with cutoffs calibrated to guarantee a bound on the false rejection rate.

The labelled texts of each stratum are split into a training set and a holdout set. The good
training texts give each signal's mean and standard deviation, which define candidate cutoffs from
lenient to strict. Each candidate is tested on the holdout: an exact binomial bound must show that
the combined false rejection rate of all rules is within the limit. Candidates are tested in a fixed
sequence, and the significance level is split evenly across strata (Bonferroni), so the guarantee
holds for all strata and candidates simultaneously. The passing candidate with the best holdout
score is selected.

Only DataFrame operations are used. The texts are read once and never shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.llm import tables
from cabstar.llm.columns import document_key, temp_column_name, text_or_empty
from cabstar.llm.text_counts import text_counts
from cabstar.operators.joins import broadcast_if_small, lookup_join
from cabstar.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule's signal expression (higher is worse) and minimum standard deviation. The minimum stops
# a signal that is constant across the good texts from getting a cutoff at exactly that value.
RULES = {
    "symbols": ("try_divide(n_symbols, word_chars)", 0.003),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.015),
    "non_letters": ("try_divide(n_non_letters, word_chars)", 0.02),
    "duplicate_lines": ("try_divide(n_dup_lines, n_words)", 0.003),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.02),
    "long_words": ("try_divide(word_chars, n_words)", 0.3),
    "short_words": ("try_divide(n_words, word_chars)", 0.015),
}

# Candidate cutoffs, in standard deviations above the mean, from 64 down to 2.
MARGINS = tuple(2 ** (step / 4) for step in range(24, 3, -1))

_FOLDS = 4


@dataclass(frozen=True)
class RiskBudget:
    """The maximum `false_rejection` rate per stratum, guaranteed at the given `confidence` level.

    The guarantee covers only texts that pass the base rule. `stratum` is the column to stratify by.
    """

    false_rejection: float = 0.05
    confidence: float = 0.9
    stratum: str = "lang"

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, confidence above one half"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, risk: RiskBudget = RiskBudget()
) -> DataFrame:
    """Return each document's `text_counts`, ``base_failed``, ``failed_rules`` and ``kept``.

    The base rule rejects texts with fewer than 50 words or with over half their words in repeated
    trigrams. The other rules are calibrated on documents whose ``doc_id`` has a ``quality`` label.
    If a stratum has too few good labels to support the guarantee, only the base rule applies.

    A null text has no words and fails the base rule. Null is treated as a separate stratum. Labels
    with a null id or a value other than 0 or 1 are ignored. A value equal to its cutoff passes.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    counts = text_counts(
        docs,
        doc_id=F.col("doc_id"),
        document=document_key(risk.stratum),
        stratum=F.col(risk.stratum).cast("string"),
        content=F.xxhash64(text_or_empty()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    metrics = materialize(counts.withColumn("base_failed", base_failed))
    cutoffs = materialize(calibrate_cutoffs(_labelled_texts(metrics, labels), risk))
    failed_rules = (F.when(_signal(rule) > F.col(rule), rule) for rule in RULES)
    return (
        lookup_join(metrics, cutoffs.select("stratum", *RULES), ["stratum"], "left")
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("content", *RULES)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, risk: RiskBudget = RiskBudget()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    key_col = temp_column_name()
    rejected = evaluate_quality(docs, labels, risk).filter(~F.col("kept"))
    keys = materialize(rejected.select(F.col("document").alias(key_col)).distinct())
    return docs.join(
        broadcast_if_small(keys),
        document_key(risk.stratum) == keys[key_col],
        "left_anti",
    )


def calibrate_cutoffs(texts: DataFrame, risk: RiskBudget = RiskBudget()) -> DataFrame:
    """Return rule cutoffs and holdout statistics for each ``stratum`` that has a passing margin.

    `texts` must be materialized and contain distinct labelled texts with their `text_counts`,
    ``content`` hash, ``stratum`` and ``good`` flag.
    """
    in_holdout = F.pmod("content", F.lit(_FOLDS)) != 0
    # Each stratum aggregates to a few rows. Keeping the input's partition count would fill the
    # driver with metadata for empty tasks.
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    train_stats = materialize(
        texts.filter(F.col("good") & ~in_holdout)
        .groupBy("stratum")
        .agg(*(stat for rule in RULES for stat in _signal_stats(rule)))
        .coalesce(num_partitions)
    )
    cutoffs = {rule: F.expr(f"{rule}_mean + margin * {rule}_spread") for rule in RULES}
    is_rejected = F.greatest(
        *(_signal(rule) > cutoff for rule, cutoff in cutoffs.items())
    )
    candidates = (
        lookup_join(texts.filter(in_holdout), train_stats, ["stratum"])
        .withColumn("margin", F.explode(F.lit(list(MARGINS))))
        .groupBy("stratum", "margin")
        .agg(
            F.count_if("good").alias("good_texts"),
            F.count_if(is_rejected & F.col("good")).alias("good_rejected"),
            F.count_if(is_rejected & ~F.col("good")).alias("bad_rejected"),
        )
    )
    best = _best_safe_step(
        candidates, risk, strata=max(train_stats.count(), 1)
    ).coalesce(num_partitions)
    return lookup_join(best, train_stats, ["stratum"]).select(
        *best.columns, *(cutoff.alias(rule) for rule, cutoff in cutoffs.items())
    )


def binomial_cdf(successes: Column, trials: Column, prob: float) -> Column:
    """Compute the exact binomial CDF at `successes`, summing in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = (
            acc["term"] + F.log((trials - k + 1) / k) + math.log(prob / (1 - prob))
        )
        log_cdf = F.greatest(acc["total"], log_pmf) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_pmf))
        )
        return F.struct(log_pmf.alias("term"), log_cdf.alias("total"))

    log_pmf_zero = trials * math.log1p(-prob)
    initial = F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    success_counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    return F.aggregate(
        success_counts, initial, add_term, lambda acc: F.exp(acc["total"])
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus document's counts and quality verdict, using per-language cutoffs."""
    evaluated = evaluate_quality(
        tables.documents(spark, data_dir), tables.labels(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def _signal(rule: str) -> Column:
    return F.expr(RULES[rule][0])


def _signal_stats(rule: str) -> tuple[Column, Column]:
    stddev = F.greatest(F.stddev_pop(_signal(rule)), F.lit(RULES[rule][1]))
    return F.avg(_signal(rule)).alias(f"{rule}_mean"), stddev.alias(f"{rule}_spread")


def _labelled_texts(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate labelled texts, as copies add no evidence. A text is good if any label is 1."""
    valid = labels.filter(F.col("quality").isin(0, 1))
    doc_labels = materialize(
        valid.select("doc_id", (F.col("quality") == 1).alias("good")).distinct()
    )
    passed = metrics.filter(~F.col("base_failed")).drop("document", "base_failed")
    dedup_cols = passed.drop("doc_id").columns
    labelled = passed.join(doc_labels, "doc_id")
    return materialize(labelled.groupBy(*dedup_cols).agg(F.max("good").alias("good")))


def _best_safe_step(candidates: DataFrame, risk: RiskBudget, strata: int) -> DataFrame:
    """Select the best margin per stratum among those that pass the binomial test.

    A p-value below the significance level means the Clopper-Pearson bound is below the limit.
    """
    errors = F.col("good_rejected")
    trials = F.col("good_texts")
    limit_reached = errors >= risk.false_rejection * trials
    p_value = F.when(limit_reached, 1.0).otherwise(
        binomial_cdf(errors, trials, risk.false_rejection)
    )
    by_stratum = Window.partitionBy("stratum")
    lenient_first = by_stratum.orderBy(F.desc("margin"))
    score = F.col("bad_rejected") - errors
    # Break ties with the median margin, which is furthest from both the good and the bad texts.
    is_middle = F.row_number().over(lenient_first) == F.ceil(
        F.count("*").over(by_stratum) / 2
    )
    return (
        candidates.withColumn("p_value", F.max(p_value).over(lenient_first))
        .filter(F.col("p_value") <= (1 - risk.confidence) / strata)
        .withColumn("is_best", score == F.max(score).over(by_stratum))
        .filter("is_best")
        .withColumn("is_middle", is_middle)
        .filter("is_middle")
        .drop("is_best", "is_middle")
    )
