"""Filter and deduplicate documents based on operator results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.operators.joins import SideTable


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``rejected``, preserving the input schema."""
    remaining = SideTable(rejected.select("doc_id")).join_to(
        docs.filter("doc_id IS NOT NULL"), ["doc_id"], "left_anti"
    )
    return remaining.to(docs.schema)


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each connected component found by ``jaccard_join``.

    If several rows have that id, keep the one with the longest text, breaking ties by row hash.
    """
    groups = materialize(groups.filter("component_id != doc_id OR n_rows > 1"))
    unique_docs = exclude_documents(docs, groups)
    duplicate_ids = groups.filter("component_id = doc_id").select("doc_id")
    if not duplicate_ids.count():
        return unique_docs
    rank = F.struct(F.length("text"), F.xxhash64(F.to_json(F.struct("*"))))
    ranked_docs = docs.select("doc_id", F.struct("*").alias("row"), rank.alias("rank"))
    per_id = (
        SideTable(duplicate_ids)
        .join_to(ranked_docs, ["doc_id"], "left_semi")
        .groupBy("doc_id")
    )
    return unique_docs.union(
        per_id.agg(F.max_by("row", "rank").alias("row")).select("row.*")
    )
