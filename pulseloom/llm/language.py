"""Language identification by calibrated logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.llm.char_ngrams import N_FEATURES, SLICE_BYTES, SparseRows, count_ngrams
from pulseloom.llm.columnar import slice_text_batches
from pulseloom.llm.softmax_regression import Ftrl, fit_temperature, softmax
from pulseloom.llm.texts import text_or_empty

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 256
CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier. ``weights`` is ``languages`` x ``features``; other features have zero weight."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def prediction(self, spark: SparkSession, column: str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and its calibrated probability ``score``, using only the text."""
        broadcast_params = spark.sparkContext.broadcast(vars(self))

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            model = LanguageModel(**broadcast_params.value)
            slices = slice_text_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
            return pa.concat_arrays([model.predict(batch["text"]) for batch in slices])

        return predict(text_or_empty(column))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language and its probability for a batch of texts."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            vectors = count_ngrams(texts.filter(has_letter)).tf_idf(self.idf)
            probs = softmax(self.scores(vectors) / self.temperature)
            lang_indices[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def scores(self, vectors: SparseRows) -> np.ndarray:
        """Return the uncalibrated logits for each row and language."""
        columns = np.full(N_FEATURES, -1, np.int32)
        columns[self.features] = np.arange(len(self.features))
        known = np.flatnonzero(columns[vectors.features] >= 0)
        matrix = SparseRows(
            vectors.height,
            vectors.rows[known],
            columns[vectors.features[known]],
            vectors.values[known],
        )
        return matrix.times(self.weights)


def fit_language_model(
    docs: DataFrame, *, max_training_rows: int = 6000, ftrl: Ftrl = Ftrl()
) -> LanguageModel:
    """Fit a model on the rows of ``docs`` (``text``, ``lang``) that are labelled and contain a letter.

    Document frequencies are computed over all such rows. The regression is fitted in a single task on a
    hash-based, language-balanced sample of at most ``max_training_rows`` distinct texts, with every fifth
    held out for temperature scaling. If no rows qualify, the model always predicts ``und``.
    """
    examples = docs.select(text_or_empty().alias("text"), F.col("lang").cast("string"))
    examples = examples.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    counts = dict(
        sorted(examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    model = LanguageModel(
        tuple(counts),
        np.ones(N_FEATURES, np.float32),
        np.zeros(0, int),
        np.zeros((len(counts), 0)),
    )
    if not counts:
        return model
    model = replace(
        model, idf=_inverse_document_frequencies(examples, sum(counts.values()))
    )

    sample = _balanced_sample(examples, counts, max_training_rows)
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))
    fitted = sample.mapInArrow(
        lambda batches: _train(LanguageModel(**broadcast_params.value), batches, ftrl),
        "features array<int>, weights array<float>, temperature double",
    ).toArrow()
    if not len(fitted):
        return model
    features, weights = (
        fitted[name][0].values.to_numpy() for name in ("features", "weights")
    )
    weights = weights.reshape(len(counts), len(features))
    return replace(
        model,
        features=features,
        weights=weights,
        temperature=fitted["temperature"][0].as_py(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs`` (``doc_id``, ``text``).

    Null texts and texts without letters get ``und`` with score 0. Long texts are not truncated. Ties are
    broken alphabetically by language. Duplicate rows and rows with a null id are preserved. Empty input
    returns an empty DataFrame.
    """
    return docs.select(
        "doc_id", model.prediction(docs.sparkSession).alias("answer")
    ).select("doc_id", "answer.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language has a probability above ``min_score``, preserving all columns."""
    return docs.filter(model.prediction(docs.sparkSession)["score"] > min_score)


def _inverse_document_frequencies(examples: DataFrame, n_documents: int) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, np.int64)
        for batch in slice_text_batches(batches, SLICE_BYTES):
            np.add.at(counts, count_ngrams(batch["text"]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_document_frequencies, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), N_FEATURES
    )
    return (np.log((n_documents + 1) / (frequencies + 1)) + 1).astype(np.float32)


def _balanced_sample(
    examples: DataFrame, counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Return a stratified sample of at most ``limit`` rows in one partition, ordered by content hash."""
    fractions = F.create_map(
        *[
            F.lit(item)
            for lang, n in counts.items()
            for item in (lang, limit / len(counts) / n)
        ]
    )
    hashed = examples.withColumn("draw", F.pmod(F.xxhash64("text"), 2**52) / 2**52)
    return (
        hashed.filter(F.col("draw") < fractions[F.col("lang")])
        .distinct()
        .orderBy("draw", "lang")
        .limit(limit)
    )


def _train(
    model: LanguageModel, batches: Iterator[pa.RecordBatch], ftrl: Ftrl
) -> Iterator[pa.RecordBatch]:
    chunks = []
    for batch in slice_text_batches(batches, SLICE_BYTES):
        vectors = count_ngrams(batch["text"]).tf_idf(model.idf)
        labels = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        chunks.append(
            (
                np.bincount(vectors.rows),
                vectors.features.astype(np.int32),
                vectors.values,
                labels,
            )
        )
    if not chunks:
        return
    nnz, features, values, labels = map(np.concatenate, zip(*chunks))
    holdout_rows = np.arange(1, len(nnz) + 1) % CALIBRATION_EVERY == 0
    holdout_entries = np.repeat(holdout_rows, nnz)

    active_features, weights = ftrl.fit(
        nnz[~holdout_rows],
        features[~holdout_entries],
        values[~holdout_entries],
        labels[~holdout_rows],
        len(model.languages),
    )
    holdout = SparseRows(
        holdout_rows.sum(),
        np.repeat(np.arange(holdout_rows.sum()), nnz[holdout_rows]),
        features[holdout_entries],
        values[holdout_entries],
    )
    temperature = fit_temperature(
        replace(model, features=active_features, weights=weights).scores(holdout),
        labels[holdout_rows],
    )
    yield pa.record_batch(
        {
            "features": [active_features],
            "weights": [weights.ravel()],
            "temperature": [temperature],
        }
    )
