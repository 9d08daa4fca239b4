"""Calibrate cutoffs with a guaranteed bound on the false rejection rate, using only built-in functions.

Implements Learn-then-Test (Angelopoulos, Bates, Candès, Jordan and Lei, 2021). Candidate sets of cutoffs,
from lenient to strict, are fitted on one split of the labelled rows and tested on the holdout split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.execution import with_columns_no_inline, materialize
from pulseloom.llm.texts import one_based_sequence
from pulseloom.operators.joins import SideTable

# Number of steps in the cutoff grid between 0 and 1.
GRID_STEPS = 1000
# Cost of rejecting a good row relative to keeping a bad one, ordered from lenient to strict.
REJECTION_COSTS = (1024, 64, 16, 4)
BISECTION_STEPS = 30


def certify_cutoffs(
    examples: DataFrame, rules: Sequence[str], risk: float, confidence: float
) -> DataFrame:
    """Select ``cutoffs`` (rule name to value) for each ``stratum`` that meet the risk bound on its holdout.

    ``examples`` has ``stratum``, ``is_good``, ``in_holdout`` and, for each rule, a ratio between 0 and 1.
    A row is rejected if any ratio exceeds its cutoff. With probability ``confidence``, simultaneously for
    all strata, the combined rules reject at most ``risk`` of the good rows. The significance level is split
    across strata (Bonferroni), and each stratum uses fixed-sequence testing, stopping at the first failure.
    The passing candidate with the lowest misclassification cost is selected. Strata with none are omitted.
    """
    candidates = SideTable(_propose_cutoffs(examples.filter("NOT in_holdout"), rules))
    holdout = candidates.join_to(examples.filter("in_holdout"), ["stratum"])
    is_good = F.col("is_good")
    is_rejected = F.size(broken_rules(rules)) > 0
    counts = holdout.groupBy("stratum", "cost").agg(
        F.count_if(is_good).alias("n_good"),
        F.count_if(is_good & is_rejected).alias("n_good_rejected"),
        F.count_if(~is_good & ~is_rejected).alias("n_bad_kept"),
    )
    alpha = (1 - confidence) / max(1, candidates.rows.count() // len(REJECTION_COSTS))
    bound = binomial_upper_bound(F.col("n_good_rejected"), F.col("n_good"), alpha)
    tested = with_columns_no_inline(materialize(counts), {"risk_bound": bound})

    running_window = Window.partitionBy("stratum").orderBy(F.desc("cost"))
    passed = tested.withColumn(
        "worst_bound", F.max("risk_bound").over(running_window)
    ).filter(F.col("worst_bound") <= risk)
    error_cost = F.col("n_good_rejected") * min(REJECTION_COSTS) + F.col("n_bad_kept")
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(error_cost, F.desc("cost"))
    )
    selected = candidates.join_to(
        passed.withColumn("rank", rank).filter("rank = 1"), ["stratum", "cost"]
    )
    return selected.select(
        "stratum", "cutoffs", "n_good", "n_good_rejected", "n_bad_kept", "risk_bound"
    )


def broken_rules(rules: Sequence[str]) -> Column:
    """Return the names of rules whose column exceeds its entry in ``cutoffs``; empty if ``cutoffs`` is null."""
    return F.array_compact(
        F.array(*[F.when(F.col(rule) > F.col("cutoffs")[rule], rule) for rule in rules])
    )


def binomial_upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= ``events``) is ``alpha``, rounded up."""

    def bisect_interval(interval: Column, _: Column) -> Column:
        midpoint = (interval[0] + interval[1]) / 2
        is_too_high = _binomial_tail(events, trials, midpoint) <= alpha
        return F.when(is_too_high, F.array(interval[0], midpoint)).otherwise(
            F.array(midpoint, interval[1])
        )

    return F.aggregate(
        one_based_sequence(F.lit(BISECTION_STEPS)),
        F.array(F.lit(0.0), F.lit(1.0)),
        bisect_interval,
    )[1]


def _binomial_tail(events: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial CDF at ``events``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log((trials - k + 1) / k * rate / (1 - rate))
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_p0 = trials * F.log1p(-rate)
    summed = F.aggregate(
        one_based_sequence(events),
        F.struct(log_p0.alias("term"), log_p0.alias("total")),
        add_term,
    )
    return F.exp(summed["total"])


def _propose_cutoffs(examples: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Find each rule's highest-gain cutoff per stratum and cost, midway between two observed grid steps."""
    ratios = examples.unpivot(["stratum", "is_good"], list(rules), "rule", "share")
    histogram = ratios.groupBy(
        "stratum", "rule", F.ceil(F.col("share") * GRID_STEPS).alias("step")
    ).agg(
        F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad")
    )
    descending_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    candidates = histogram.select(
        "stratum",
        "rule",
        (
            (F.col("step") - 1 + F.lead("step").over(descending_window))
            / (2 * GRID_STEPS)
        ).alias("cutoff"),
        F.sum("good").over(descending_window).alias("good"),
        F.sum("bad").over(descending_window).alias("bad"),
    )
    with_costs = candidates.withColumn("cost", F.explode(F.lit(list(REJECTION_COSTS))))
    gain = F.col("bad") - F.col("cost") * F.col("good")
    best_cutoff = F.max(
        F.when((gain > 0) & F.col("cutoff").isNotNull(), F.struct(gain, "cutoff"))
    )["cutoff"]
    rule_cutoffs = with_costs.groupBy("stratum", "cost", "rule").agg(
        best_cutoff.alias("cutoff")
    )
    entries = F.collect_list(
        F.when(F.col("cutoff").isNotNull(), F.struct("rule", "cutoff"))
    )
    return rule_cutoffs.groupBy("stratum", "cost").agg(
        F.map_from_entries(F.sort_array(entries)).alias("cutoffs")
    )
