"""Quality filtering with cutoffs learned from labels, subject to a bound on the false rejection rate."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.llm.risk_control import broken_rules, certify_cutoffs
from pulseloom.llm.text_signals import measure_texts
from pulseloom.operators.joins import SideTable, shuffle_join

# Each rule caps the ratio of two count columns, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "stutter": ("n_stutters", "n_words"),
    "repetition": ("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the two fixed base rules and the risk guarantee for the learned rules.

    For each value of the ``stratum`` column, the learned rules reject at most a ``risk`` fraction of the
    good documents that pass the base rules. The bound holds for all strata simultaneously with probability
    ``confidence``, assuming labelled and unlabelled documents come from the same distribution.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    holdout_percent: int = 60

    def __post_init__(self):
        if not (
            0 < self.risk < 1
            and 0 < self.confidence < 1
            and 0 < self.holdout_percent < 100
        ):
            raise ValueError(
                "risk, confidence and the holdout's share must lie strictly between none and all"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Evaluate ``docs`` (``doc_id``, ``text`` and the stratum column) using ``labels`` (``doc_id``, ``quality``).

    For each row, returns the counts from ``measure_texts``, ``base_failed``, ``kept``, the learned rules
    it violates (``broken_rules``) and the certified ``risk_bound`` of its stratum. A stratum with too few
    labels to certify has no bound and uses only the base rules.

    Null or empty texts have no words and fail. Long texts are not truncated. Null stratum values form one
    stratum. Duplicate rows and rows with a null id are preserved, and a ratio equal to its cutoff passes.
    Null labels are ignored, and a text is good if any of its labels is positive. Duplicate texts count as
    a single example. Empty ``docs`` returns an empty DataFrame.
    """
    stratum = F.to_json(F.array(F.col(settings.stratum))).alias("stratum")
    counts = materialize(
        measure_texts(docs, "doc_id", stratum, F.xxhash64("text").alias("text_hash"))
    )
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > settings.max_repeat_percent * F.col("n_words")
    ratios = {
        rule: F.col(numer) / F.greatest(denom, F.lit(1))
        for rule, (numer, denom) in RULES.items()
    }
    metrics = counts.withColumns(
        {"base_failed": (F.col("n_words") < settings.min_words) | too_repetitive}
        | ratios
    )

    targets = (
        labels.filter("quality IS NOT NULL")
        .select("doc_id", (F.col("quality") > 0).alias("is_good"))
        .distinct()
    )
    labelled = shuffle_join(metrics.filter("NOT base_failed"), targets, ["doc_id"])
    deduped = labelled.groupBy("stratum", "text_hash", *RULES).agg(
        F.max("is_good").alias("is_good")
    )
    examples = materialize(
        deduped.withColumn(
            "in_holdout", F.pmod("text_hash", 100) < settings.holdout_percent
        )
    )
    cutoffs = certify_cutoffs(examples, list(RULES), settings.risk, settings.confidence)

    with_cutoffs = SideTable(
        cutoffs.select("stratum", "cutoffs", "risk_bound")
    ).join_to(metrics, ["stratum"], "left")
    violations = broken_rules(list(RULES))
    return with_cutoffs.select(
        *counts.drop("stratum", "text_hash").columns,
        "base_failed",
        (~F.col("base_failed") & (F.size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
        "risk_bound",
    )
