"""Random forests shared by all users, trained with MLlib."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.functions.activities import ACTIVITIES, activity_code, activity_name

FOREST_PARAMETERS = {"numTrees": 20, "maxDepth": 7, "seed": 7}
PARTITIONS = 8


def train_forest(
    examples: DataFrame, model_path: str, partitions: int = PARTITIONS, **parameters
) -> bool:
    """Train and save a model predicting ``true_activity`` from ``inputs``; return False if there are no examples.

    Duplicate examples are aggregated into one weighted row. MLlib samples per partition, so rows are
    hash-partitioned and sorted by value. This makes ``partitions`` a hyperparameter: for a given value,
    training is reproducible across runs and clusters. Increase it for a large fleet.
    """
    label = activity_code("true_activity").cast("double").alias("label")
    weighted_examples = materialize(examples.groupBy("inputs", label).count())
    if weighted_examples.isEmpty():
        return False
    training_data = (
        weighted_examples.repartition(partitions, "inputs")
        .sortWithinPartitions("inputs", "label")
        .withColumn("features", array_to_vector("inputs"))
        .withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": len(ACTIVITIES)}}
        )
    )
    forest = RandomForestClassifier(weightCol="count", **FOREST_PARAMETERS | parameters)
    forest.fit(training_data).write().overwrite().save(model_path)
    return True


def apply_forest(df: DataFrame, model_path: str) -> DataFrame:
    """Add the ``activity`` that the saved model predicts from each row's ``inputs``."""
    model = (
        RandomForestClassificationModel.load(model_path)
        .setProbabilityCol("")
        .setRawPredictionCol("")
    )
    scored = model.transform(df.withColumn("features", array_to_vector("inputs")))
    return scored.select(
        *df.columns, activity_name(F.col("prediction").cast("int")).alias("activity")
    )
