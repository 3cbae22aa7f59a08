"""Language identification: averaged embeddings of hashed subwords, a linear softmax, and calibrated rejection.

The model follows Joulin et al. (2016). Executors count subwords in a bounded sample of labelled documents,
the driver fits the model by stochastic gradient descent, and executors run inference on each full text.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from hourcast.llm.frames import map_texts, require, sample_ids
from hourcast.llm.subwords import SubwordCounts, count_subwords
from hourcast.llm.texts import to_list_array, chunks, from_list_array, list_sums
from hourcast.runtime import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_NGRAM_SIZES = range(2, 5)
_HASH_BITS = 17
_CALIBRATE_EVERY = 5
_EXCERPTS_PER_TEXT = 3
_PREDICTION_SCHEMA = "struct<lang_pred:string,score:double>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends only on the number of languages and embedding dimensions.

    Attributes:
        languages: The sorted class labels.
        embeddings: One vector per hash bucket; zero for subwords not seen in training.
        output: The linear layer weights, with one column per language.
        sharpness: The calibrated inverse temperature applied to the logits of a long text.
        half_length: The subword count at which `sharpness` is halved, since short texts have noisier mean embeddings.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def logits(self, features: SubwordCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count of each text."""
        lengths = list_sums(features.counts, features.offsets)
        sums = np.zeros((len(lengths), len(self.output)))
        for row, (start, end) in enumerate(pairwise(features.offsets)):
            sums[row] = features.counts[start:end] @ self.embeddings.take(
                features.buckets[start:end], axis=0
            )
        return sums / np.maximum(lengths, 1)[:, None] @ self.output, lengths

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * lengths / np.maximum(lengths + self.half_length, 1))[
                :, None
            ]
        )

    def predict(self, chunk: pa.LargeStringArray) -> pa.StructArray:
        logits, lengths = self.logits(count_subwords(chunk, _NGRAM_SIZES, _HASH_BITS))
        probabilities = self.probabilities(logits, lengths)
        labels = np.where(
            lengths > 0,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(labels == UNDETERMINED, 0.0, probabilities.max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 6_000,
    dimensions: int = 16,
    epochs: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Fit a classifier on the `text` and `lang` columns, holding out a fifth of the sample for calibration.

    Rows with a null `lang` or `doc_id`, or with no letters, are ignored, and rows are deduplicated by `doc_id`.
    If no rows remain, the model predicts `und` (undetermined) for every text.

    Args:
        max_rows: The maximum sample size, split about equally across languages. Texts are not truncated.
    """
    require(
        min(max_rows, dimensions, epochs) >= 1,
        "The sample size, dimensions and epochs must be positive",
    )
    labels, doc_features = _sample_training_data(labelled_docs, max_rows, seed)
    languages, targets = np.unique(np.array(labels, object), return_inverse=True)
    rng = np.random.default_rng(seed)
    output = rng.normal(
        0, dimensions**-0.5, (dimensions, max(len(languages), 1))
    ).astype(np.float32)
    model = LanguageModel(
        tuple(languages) or (UNDETERMINED,),
        np.zeros((1 << _HASH_BITS, dimensions), np.float32),
        output,
    )

    train_set = []
    calibration_set = []
    class_counts = Counter()
    for features, target in zip(doc_features, targets, strict=True):
        class_counts[target] += 1
        (
            train_set if class_counts[target] % _CALIBRATE_EVERY else calibration_set
        ).extend((x, target) for x in features)
    _run_sgd(model, train_set, epochs, rng)
    return _calibrate(model, calibration_set) if calibration_set else model


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_error: float = 0.15
) -> DataFrame:
    """Classify each full text, adding the predicted language `lang_pred`, its probability `score`, and `rejected`.

    A prediction is flagged as rejected, but still returned, if its calibrated error probability exceeds `max_error`,
    as for texts that are too short, multilingual, or in an unknown script. Null texts and texts with no letters get
    `und` with score 0 and are rejected. Ties go to the first language by name. Every input row, including
    duplicates, is returned once with its other columns preserved, so empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        "text", lambda chunk: broadcast_model.value.predict(chunk), _PREDICTION_SCHEMA
    )
    predictions = docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )
    return predictions.withColumn("rejected", col("score") < 1 - max_error)


# Features are a text's distinct hash buckets and their counts. An example pairs them with a language index.
_TextFeatures = tuple[np.ndarray, np.ndarray]
_Example = tuple[_TextFeatures, int]


def _sample_training_data(
    docs: DataFrame, max_rows: int, seed: int
) -> tuple[list[str], list[list[_TextFeatures]]]:
    """Return the label and the full-text and excerpt features of each sampled document that contains a letter."""
    labelled_docs = docs.select("doc_id", col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = (
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    require(
        len(lang_counts) <= MAX_LANGUAGES,
        f"The column lang has more than {MAX_LANGUAGES} distinct values",
    )
    rates = (
        (lang, max_rows / len(lang_counts) / n_docs) for lang, n_docs in lang_counts
    )
    with_rates = labelled_docs.join(
        broadcast(
            create_literal_df(docs.sparkSession, rates, "lang string, rate double")
        ),
        "lang",
    )
    sampled = labelled_docs.join(
        sample_ids(with_rates, max_rows, seed, col("rate")), "doc_id", "left_semi"
    )
    deduplicated = (
        sampled.groupBy("doc_id")
        .agg(F.min(struct("lang", "text")).alias("row"))
        .select("doc_id", "row.*")
    )

    features = map_texts(
        "text",
        _count_subwords_with_excerpts,
        "array<struct<buckets:array<int>,counts:array<float>>>",
    )
    table = deduplicated.withColumn("text", features).toArrow()
    flattened = pc.list_flatten(table["text"])
    (buckets, offsets), (counts, _) = (
        from_list_array(pc.struct_field(flattened, name))
        for name in ("buckets", "counts")
    )
    doc_features = [[] for _ in range(len(table))]
    for i in np.flatnonzero(np.diff(offsets)):
        span = slice(*offsets[i : i + 2])
        doc_features[i // (_EXCERPTS_PER_TEXT + 1)].append(
            (buckets[span], counts[span])
        )
    row_order = [
        row for row in np.argsort(table["doc_id"].to_numpy()) if doc_features[row]
    ]
    return [table["lang"][row].as_py() for row in row_order], [
        doc_features[row] for row in row_order
    ]


def _count_subwords_with_excerpts(chunk: pa.LargeStringArray) -> pa.ListArray:
    """Count subwords in each full text and in a few excerpts of 1 to 30 words, since samples lack short texts."""
    texts = []
    for content in chunk.cast(pa.large_binary()).to_pylist():
        words, rng = content.split(), random.Random(content)
        lengths = (
            min(int(2 ** rng.uniform(0, 5)), len(words))
            for _ in range(_EXCERPTS_PER_TEXT)
        )
        texts += [
            content,
            *(b" ".join(words[rng.randint(0, len(words) - n) :][:n]) for n in lengths),
        ]

    def featurize(batch: pa.LargeStringArray) -> pa.StructArray:
        subwords = count_subwords(batch, _NGRAM_SIZES, _HASH_BITS)
        arrays = [
            to_list_array(values, subwords.offsets)
            for values in (subwords.buckets, subwords.counts)
        ]
        return pa.StructArray.from_arrays(arrays, ["buckets", "counts"])

    features = pa.concat_arrays(
        [
            featurize(batch)
            for batch in chunks(pa.array(texts, pa.binary()).view(pa.string()))
        ]
    )
    return to_list_array(features, np.arange(len(chunk) + 1) * (_EXCERPTS_PER_TEXT + 1))


def _run_sgd(
    model: LanguageModel,
    examples: Sequence[_Example],
    epochs: int,
    rng: np.random.Generator,
) -> None:
    """Update the model weights in place, one example at a time, decaying the learning rate linearly to zero."""
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, index in enumerate(order):
        (buckets, counts), target = examples[index]
        freqs = counts / counts.sum()
        learning_rate = 1 - step / len(order)
        hidden = freqs @ model.embeddings[buckets]
        error = _softmax(hidden @ model.output)
        error[target] -= 1
        # Divide by the squared norm so that the mean embedding takes the same step for long and short texts.
        model.embeddings[buckets] -= np.outer(
            learning_rate * freqs / (freqs @ freqs), model.output @ error
        )
        model.output[:] -= np.outer(0.1 * learning_rate * hidden, error)


def _calibrate(model: LanguageModel, examples: Sequence[_Example]) -> LanguageModel:
    """Grid search the length-dependent temperature scaling that minimizes log loss on the examples."""
    features, targets = zip(*examples, strict=True)
    buckets, counts = zip(*features, strict=True)
    offsets = np.cumsum([0, *map(len, buckets)])
    logits, lengths = model.logits(
        SubwordCounts(offsets, np.concatenate(buckets), np.concatenate(counts))
    )
    # Label smoothing prevents overconfidence even if every example is classified correctly.
    smoothing = 1 / (len(features) + 2)
    labels = (
        np.eye(logits.shape[1])[list(targets)] * (1 - smoothing)
        + smoothing / logits.shape[1]
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -np.sum(
            labels * np.log(candidate.probabilities(logits, lengths) + 1e-300)
        )

    grid = product(np.geomspace(0.25, 16, 25), (0, 4, 8, 16, 32, 64, 128))
    return min(
        (replace(model, sharpness=scale, half_length=length) for scale, length in grid),
        key=log_loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
