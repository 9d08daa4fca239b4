"""Scoring with one random forest per user, stored as a table of nodes.

The root is node 1. Node n branches to 2n if its slot's value is at most its threshold, and to 2n + 1
otherwise. A node's number therefore encodes its path from the root, so trees of any depth can be
flattened into rules with a single join and no iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.execution import materialize, repartition_across_cores
from pulseloom.functions.activities import ACTIVITIES
from pulseloom.functions.values import is_finite
from pulseloom.models.voting import select_top_class
from pulseloom.operators.joins import SideTable, shuffle_join
from pulseloom.operators.predictions import VECTOR_SLOTS, build_slot_aggregates

SLOT_COUNT = len(VECTOR_SLOTS)

# Target size of each salt bucket (``lane``) when joining a user's distinct vectors to their leaves.
VECTORS_PER_LANE = 256

# A slot holds a class code, or this sentinel if its sensor has no prediction.
MISSING = len(ACTIVITIES)
VALUE_COUNT = MISSING + 1

# Number of trees per group (``grove``). Large forests are split so that groups are scored in parallel.
TREES_PER_GROUP = 16

_HAS_CLASS = f"class_code BETWEEN 0 AND {len(ACTIVITIES) - 1}"


def filled_slots() -> list[Column]:
    """Return the seven slot columns with nulls replaced by ``MISSING``."""
    return [F.expr(f"coalesce({slot}, {MISSING})").alias(slot) for slot in VECTOR_SLOTS]


def with_anchor_vector(predictions: DataFrame) -> DataFrame:
    """Add the seven slot columns to each aligned prediction, aggregated over its user and anchor."""
    window = Window.partitionBy("user_id", "anchor_ms")
    return predictions.withColumns(
        {slot: agg.over(window) for slot, agg in build_slot_aggregates().items()}
    )


def last_pick_vectors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one vector per key from each sensor's last aligned prediction, with the row count as ``picks``."""
    slots = [agg.alias(slot) for slot, agg in build_slot_aggregates().items()]
    return predictions.groupBy(*keys).agg(F.count("*").alias("picks"), *slots)


def extract_leaf_rules(nodes: DataFrame) -> DataFrame:
    """Return one row per leaf reachable from the root, with its ``depth`` and bounds.

    A vector matches a leaf if each slot is above its entry in ``lower_bounds`` and at most its
    entry in ``upper_bounds``; null means unbounded. Leaves below missing or invalid nodes are dropped.
    """
    splits = nodes.filter(_is_split()).selectExpr(
        "user_id", "tree_no", "node_no AS ancestor", "slot", "threshold"
    )
    leaf_ancestors = (
        nodes.filter("slot IS NULL AND node_no >= 1")
        .selectExpr(
            "user_id",
            "tree_no",
            "node_no",
            "length(bin(node_no)) - 1 AS depth",
            "class_code",
        )
        .selectExpr("*", "explode_outer(IF(depth > 0, sequence(1, depth), NULL)) AS up")
        .selectExpr(
            "*",
            "shiftright(node_no, up) AS ancestor",
            "getbit(node_no, up - 1) = 1 AS above",
        )
    )

    def aggregate_bounds(agg_func: str, condition: str) -> Column:
        per_slot = [
            f"{agg_func}(IF(slot = {slot} AND {condition}, threshold, NULL))"
            for slot in range(SLOT_COUNT)
        ]
        return F.expr(f"array({', '.join(per_slot)})")

    return (
        shuffle_join(leaf_ancestors, splits, ["user_id", "tree_no", "ancestor"], "left")
        .groupBy("user_id", "tree_no", "node_no", "depth", "class_code")
        .agg(
            aggregate_bounds("max", "above").alias("lower_bounds"),
            aggregate_bounds("min", "NOT above").alias("upper_bounds"),
            F.count("slot").alias("found"),
        )
        .filter("found = depth")
        .drop("found")
    )


def validate_trees(nodes: DataFrame) -> DataFrame:
    """Return one row per user and tree, flagged ``sound`` if it has a root and no invalid, missing or orphan nodes."""
    is_valid = F.when(F.col("slot").isNull(), F.expr(_HAS_CLASS)).otherwise(_is_split())
    # A split adds 2 to its own count and each child subtracts 1 from its parent's, so every node must sum to zero.
    entries = """array(struct(node_no AS at, IF(slot IS NULL, 0, 2) AS expects),
                       struct(node_no div 2 AS at, IF(node_no = 1, 0, -1) AS expects))"""
    return (
        nodes.withColumn(
            "valid", F.coalesce(is_valid & F.expr("node_no >= 1"), F.lit(False))
        )
        .selectExpr("user_id", "tree_no", "valid", f"inline({entries})")
        .groupBy("user_id", "tree_no", "at")
        .agg(F.expr("bool_and(valid) AND sum(expects) = 0 AS sound"))
        .groupBy("user_id", "tree_no")
        .agg(F.bool_and("sound").alias("sound"))
    )


class ForestScorer:
    """Scores each vector with its user's forest.

    A leaf is encoded as a 35-bit mask of the slot values it accepts, and a vector as a mask of its
    values. Each distinct vector is scored once per user, and there are at most 5**7 of them, so the
    cost of evaluating the forests is bounded regardless of history length.
    """

    def __init__(self, nodes: DataFrame):
        leaf_mask = " | ".join(
            f"shiftleft({_upper_bound_mask_sql(f'upper_bounds[{slot}]', MISSING)} "
            f"& ~{_upper_bound_mask_sql(f'lower_bounds[{slot}]', -1)}, {slot * VALUE_COUNT})"
            for slot in range(SLOT_COUNT)
        )
        leaves = extract_leaf_rules(nodes).filter(_HAS_CLASS)
        tree_group = f"tree_no div {TREES_PER_GROUP} AS grove"
        self._leaves = materialize(
            leaves.selectExpr(
                "user_id", tree_group, "class_code", f"{leaf_mask} AS admits"
            )
        )

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add ``class_code``, ``activity``, ``votes``, ``trees`` (total votes cast) and ``n_tied``.

        A tree abstains if the vector reaches a missing or invalid node, and all five columns are null if
        no tree votes. ``vectors`` is read twice, so materialize it first if it is expensive to compute.
        """
        vector_mask = " | ".join(
            f"shiftleft(1L, {index * VALUE_COUNT} + coalesce({slot}, {MISSING}))"
            for index, slot in enumerate(VECTOR_SLOTS)
        )
        encoded = vectors.withColumn("_values", F.expr(vector_mask))
        vote_cols = [f"_votes_{code}" for code in range(len(ACTIVITIES))]
        totals = {
            "votes": f"int(greatest({', '.join(vote_cols)}))",
            "trees": f"int({' + '.join(vote_cols)})",
        }
        predictions = (
            self.meetings(encoded.select("user_id", "_values").distinct())
            .filter("_values & admits = _values")
            .groupBy("user_id", "_values")
            .agg(
                *[
                    F.expr(f"count_if(class_code = {code}) AS {name}")
                    for code, name in enumerate(vote_cols)
                ]
            )
            .withColumns(
                {
                    **select_top_class(vote_cols),
                    **{name: F.expr(total) for name, total in totals.items()},
                }
            )
        )
        return (
            SideTable(predictions.drop(*vote_cols))
            .join_to(encoded, ["user_id", "_values"], "left")
            .drop("_values")
        )

    def meetings(self, masks: DataFrame) -> DataFrame:
        """Join distinct masks to their user's leaves, partitioned by user, tree group and salt bucket."""
        num_buckets = f"ceil(count(*) OVER (PARTITION BY user_id) / {VECTORS_PER_LANE})"
        salted = masks.selectExpr(
            "*", f"pmod(xxhash64(_values), {num_buckets}) AS lane"
        )
        replicated_masks = shuffle_join(
            salted, self._leaves.select("user_id", "grove").distinct(), ["user_id"]
        )
        replicated_leaves = shuffle_join(
            self._leaves, salted.select("user_id", "lane").distinct(), ["user_id"]
        )
        join_keys = ["user_id", "grove", "lane"]
        return shuffle_join(
            repartition_across_cores(replicated_masks, *join_keys),
            replicated_leaves,
            join_keys,
        )


def _is_split() -> Column:
    return F.col("slot").between(0, SLOT_COUNT - 1) & is_finite("threshold")


def _upper_bound_mask_sql(bound: str, default: int) -> str:
    """Return SQL for the bitmask of one slot's values that do not exceed ``bound``."""
    num_bits = (
        f"int(floor(least(greatest(coalesce({bound}, {default}), -1), {MISSING}))) + 1"
    )
    return f"(shiftleft(1L, {num_bits}) - 1)"
