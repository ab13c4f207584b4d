"""Language identification: logistic regression on TF-IDF character n-grams, with calibrated scores.

Document frequencies are computed over all labelled documents. The classifier is trained on a bounded
sample of them, and every text is then scored in full, without a shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.errors import JobError
from costloom.functions.sql import join_expressions, literal, to_named_columns
from costloom.llm.batches import iter_slices, text_udf
from costloom.llm.corpus import sanitize_text
from costloom.llm.ftrl import Example, Ftrl, fit_temperature, log_softmax

UNDETERMINED = "und"
# Deterministically hold out a third of the documents for measuring accuracy.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"

SAMPLE_ROWS = 8_000
MAX_LANGUAGES = 256
MIN_SCORE = 0.5

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
_CALIBRATE_EVERY = 5


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of the lowercased text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    state, hashes = np.ones_like(code_points), []
    for offset in range(_MAX_NGRAM_LENGTH):
        shifted = code_points[offset:]
        state = (state[: len(shifted)] ^ shifted) * np.uint32(0x9E3779B1)
        hashes.append(state >> 32 - _FEATURE_BITS)
        state ^= state >> 15
    return np.unique(np.concatenate(hashes), return_counts=True)


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier, bounded to 2^17 features by `MAX_LANGUAGES` classes regardless of corpus size.

    `slots` maps each feature to its row in `weights`; all features without weights map to row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability. Ties go to the first language by name."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features, values = _tf_idf(text, self.idf)
        logits = (values @ self.weights.take(self.slots.take(features), axis=0)).astype(
            np.float64
        )
        return self.languages[logits.argmax()], float(
            np.exp(log_softmax(logits / self.temperature).max())
        )


def fit_language_model(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, learner: Ftrl | None = None
) -> LanguageModel:
    """Fit a model on rows with a `lang` and a letter in `text`. If there are none, the model has no languages.

    Training uses at most `sample_rows` full texts, sampled by hash and balanced across languages. Every
    fifth example per language is held out for temperature calibration. Texts are vectorised before the
    shuffle, so each row sent to the training task is bounded in size, even for very long documents.
    """
    labelled_df = docs.selectExpr(
        "doc_id", f"{sanitize_text()} AS text", "string(lang) AS lang"
    ).filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise JobError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(doc_counts)
    slots = np.zeros(_FEATURES, np.int32)
    if not languages:
        return LanguageModel(
            (), np.ones(_FEATURES, np.float32), slots, np.zeros((1, 0), np.float32), 1.0
        )

    idf = _compute_idf(labelled_df, sum(doc_counts.values()))
    rates = join_expressions(
        f"{literal(lang)}, {sample_rows / len(doc_counts) / count!r}D"
        for lang, count in doc_counts.items()
    )
    sample_df = (
        labelled_df.selectExpr(
            "text",
            "lang",
            "shiftrightunsigned(xxhash64(doc_id, text), 11) / pow(2, 53) AS draw",
        )
        .filter(f"draw < map({rates})[lang]")
        .mapInArrow(
            partial(_vectorise, idf=idf),
            "lang string, draw double, features binary, values binary",
        )
    )
    # Unlike a top-k, this sort can spill to disk.
    sorted_df = sample_df.repartition(1).sortWithinPartitions("draw", "lang")
    model_table = sorted_df.mapInArrow(
        lambda batches: _train(
            islice(_iter_examples(batches, languages), sample_rows),
            len(languages),
            learner or Ftrl(),
        ),
        "features array<bigint>, weights array<float>, temperature double",
    ).toArrow()
    features, weights = (
        model_table[name][0].values.to_numpy() for name in ("features", "weights")
    )
    slots[features] = np.arange(1, len(features) + 1)
    weights = np.pad(weights.reshape(-1, len(languages)), ((1, 0), (0, 0)))
    return LanguageModel(
        languages, idf, slots, weights, model_table["temperature"][0].as_py()
    )


def _compute_idf(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts[_ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, seen bigint"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(*to_named_columns(seen="sum(seen)"))
        .toArrow()
    )
    doc_frequencies = np.zeros(_FEATURES)
    doc_frequencies[totals["feature"].to_numpy()] = totals["seen"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _vectorise(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            rows, vectors = batch[chunk], [
                _tf_idf(text, idf) for text in batch["text"][chunk].to_pylist()
            ]
            features = pa.array(
                [features.tobytes() for features, _ in vectors], pa.binary()
            )
            values = pa.array([values.tobytes() for _, values in vectors], pa.binary())
            yield pa.record_batch(
                {
                    "lang": rows["lang"],
                    "draw": rows["draw"],
                    "features": features,
                    "values": values,
                }
            )


def _iter_examples(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[Example]:
    for batch in batches:
        for row in batch.to_pylist():
            features = np.frombuffer(row["features"], np.uint32)
            values = np.frombuffer(row["values"], np.float32)
            yield Example(features, values, languages.index(row["lang"]))


def _train(
    examples: Iterator[Example], num_classes: int, learner: Ftrl
) -> Iterator[pa.RecordBatch]:
    training_set = []
    calibration_set = []
    label_counts = Counter()
    for example in examples:
        label_counts[example.label] += 1
        (
            training_set
            if label_counts[example.label] % _CALIBRATE_EVERY
            else calibration_set
        ).append(example)

    weights = learner.fit(training_set, _FEATURES, num_classes)
    logits = np.array(
        [example.values @ weights[example.features] for example in calibration_set],
        np.float64,
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in calibration_set])
    )
    nonzero = np.flatnonzero(weights.any(axis=1))
    yield pa.record_batch(
        {
            "features": [nonzero],
            "weights": [weights[nonzero].ravel()],
            "temperature": [temperature],
        }
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, based only on the full text.

    Texts that are null, empty or have no letters get `und` with score 0, as does every text if the model
    has no languages. Identical texts get identical results, and empty input returns no rows. Other columns,
    null or not, pass through unchanged, but existing `lang_pred` and `score` columns are overwritten.
    """

    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [model.predict(text) for text in texts.to_pylist()], result_type
        )

    prediction = text_udf(predict, "lang_pred string, score double")(
        F.expr(sanitize_text())
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language is identified with a score of at least `min_score`.

    A model with no languages can't score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(rf"{sanitize_text()} RLIKE r'\p{{L}}'")
    scored_df = identify_language(
        docs.selectExpr("struct(*) AS document", "text"), model
    )
    return scored_df.filter(
        (F.col("score") > 0) & (F.col("score") >= min_score)
    ).select("document.*")
