"""Per-user model catalog, with coverage and health reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.feeds import merge_feeds


def build_local_catalog(listing: DataFrame, model_dir: str = "/models") -> DataFrame:
    """Return one ``model_path`` per user and sensor, parsed from names like ``sk_<sensor>_<user>_rf_model``.

    Names without exactly five fields are ignored. If several files match, the last in sort order is kept.
    """
    fields = F.split("line_text", "_")
    valid_entries = listing.filter((F.col("layout") == "local") & (F.size(fields) == 5))
    return _deduplicate_model_paths(
        valid_entries.select(
            F.get(fields, 2).alias("user_id"),
            F.get(fields, 1).alias("sensor"),
            F.concat(F.lit(f"{model_dir}/"), "line_text").alias("path"),
        )
    )


def build_legacy_catalog(listing: DataFrame) -> DataFrame:
    """Build the catalog from eight-field, long-format listings that end in a path to ``<sensor>_<user>.mdl``."""
    fields = F.array_remove(F.split("line_text", " "), "")
    path = F.get(fields, 7)
    name_parts = F.split(F.substring_index(path, "/", -1), "_")
    valid_entries = listing.filter(
        (F.col("layout") == "legacy") & (F.size(fields) == 8) & (F.size(name_parts) > 1)
    )
    return _deduplicate_model_paths(
        valid_entries.select(
            F.regexp_replace(F.get(name_parts, 1), r"\.(mdl|MDL|Mdl)", "").alias(
                "user_id"
            ),
            F.get(name_parts, 0).alias("sensor"),
            path.alias("path"),
        )
    )


def catalog_users(catalog: DataFrame) -> DataFrame:
    """Return the users with at least one model."""
    return catalog.select("user_id").distinct()


def coverage(
    archive: DataFrame,
    catalog: DataFrame,
    bayes_models: DataFrame,
    forest_nodes: DataFrame,
) -> DataFrame:
    """Count each user's messages and models.

    A user is ``idle`` if they have no messages, ``served`` if the catalog lists them, and otherwise
    ``skipped``: voting and forest modes drop their predictions.
    """
    sources = {
        "messages": archive.select("user_id", "message_id").distinct(),
        "catalog_sensors": catalog,
        "bayes_classes": bayes_models,
        "forest_trees": forest_nodes.select("user_id", "tree_no").distinct(),
    }
    tagged_dfs = [
        df.select("user_id", F.lit(name).alias("item")) for name, df in sources.items()
    ]
    status = "CASE WHEN messages = 0 THEN 'idle' WHEN catalog_sensors > 0 THEN 'served' ELSE 'skipped' END"
    return (
        merge_feeds(*tagged_dfs)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*[F.expr(f"count_if(item = '{name}') AS {name}") for name in sources])
        .withColumn("coverage", F.expr(status))
    )


def summarize_model_health(
    validated_bayes_rows: DataFrame, validated_trees: DataFrame
) -> DataFrame:
    """Count total and invalid components per user and model type."""
    return (
        merge_feeds(
            validated_bayes_rows.selectExpr("user_id", "'naivebayes' AS kind", "sound"),
            validated_trees.selectExpr("user_id", "'randomforest' AS kind", "sound"),
        )
        .groupBy("user_id", "kind")
        .agg(F.count("*").alias("components"), F.expr("count_if(NOT sound) AS damaged"))
        .withColumn("sound", F.expr("damaged = 0"))
    )


def _deduplicate_model_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("user_id", "sensor").agg(
        F.max("path").alias("model_path"), F.count_distinct("path").alias("files")
    )
