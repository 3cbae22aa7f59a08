"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderation yields confirmed toxic documents, but rarely confirmed clean ones. Given the class `prior` (the fraction
of toxic documents), the risk on clean text can still be estimated as the risk on unlabelled text minus the
contribution of its toxic documents. A flexible model overfits by driving that estimate below zero, so whenever
it is negative, training takes a gradient ascent step on it instead.

The classifier is linear in two kinds of features. Subword presence generalizes to unseen inflections of an insult,
and high subword frequency captures words that are harmless once but may be toxic when repeated. The whole corpus
serves as the unlabelled set: it is hash-partitioned into bags of bounded size, a model is fitted on each bag plus
the toxic examples, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, pmod, sqrt, xxhash64

from hourcast.llm.frames import map_texts, require, sample_ids
from hourcast.llm.subwords import MAX_BITS, count_subwords
from hourcast.llm.texts import (
    to_list_array,
    chunks,
    from_list_array,
    list_sums,
    counts_to_offsets,
)
from hourcast.runtime import checkpoint, ship_package

_NGRAM_SIZES = range(4, 7)
_FEATURES_SCHEMA = "struct<cues:array<int>,n_subwords:bigint>"
_LEARNING_RATE = 0.3
_SPARSITY_PENALTY = 1e-4
_DROPOUT = 0.4
_ALL_TEXTS_BUCKET = -1

# A repeated subword is frequent if it makes up at least 1 in this many of its text's subwords. It then gets a
# second bucket as well.
_FREQUENT_ODDS = 1_000
_NUM_BUCKETS = 2 << MAX_BITS


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted linear classifier: the hash buckets of the selected features (`cues`), their `weights`, and a `bias`."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, chunk: pa.LargeStringArray) -> pa.StructArray:
        """Return the indices of the features present in each full text, and its distinct subword count."""
        buckets, offsets, n_subwords = _hash_subwords(chunk)
        is_selected = self._is_cue[buckets]
        feature_indices = np.searchsorted(self.cues, buckets[is_selected]).astype(
            np.int32
        )
        feature_lists = to_list_array(
            feature_indices, counts_to_offsets(list_sums(is_selected, offsets))
        )
        return pa.StructArray.from_arrays(
            [feature_lists, n_subwords], ["cues", "n_subwords"]
        )

    def predict(self, chunk: pa.LargeStringArray) -> pa.DoubleArray:
        return pa.array(
            _sigmoid(
                _FeatureMatrix.of(self.present(chunk)).times(self.weights) + self.bias
            )
        )

    @cached_property
    def _is_cue(self) -> np.ndarray:
        mask = np.zeros(_NUM_BUCKETS, bool)
        mask[self.cues] = True
        return mask


def estimate_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Estimate the toxic fraction of distinct texts from a random sample of `labels` (`doc_id`, `toxic` as 0 or 1).

    Texts are deduplicated, as in training, so a heavily duplicated text doesn't bias the estimate. A text is toxic
    if at least half of its labels are positive. Rows with nulls are ignored. Returns 0 if no rows remain.
    """
    digests = docs.filter("text IS NOT NULL").select(
        "doc_id", xxhash64("text").alias("digest")
    )
    # The labels grow with the corpus, so the hint keeps Spark from broadcasting them.
    labelled = digests.join(
        labels.select("doc_id", "toxic").hint("shuffle_hash"), "doc_id"
    )
    by_text = labelled.groupBy("digest").agg(
        expr("avg(int(toxic = 1)) >= 0.5 AS is_toxic")
    )
    return by_text.agg(expr("avg(int(is_toxic))")).first()[0] or 0.0


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 10_000,
    max_features: int = 8_192,
    bag_size: int = 40_000,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model with the documents whose `doc_id` is in `toxic_ids` as positives and all `docs` as unlabelled data.

    Texts are deduplicated and used in full. Rows with a null id or text are ignored. With no toxic examples, or
    with a prior of 0 or 1, the model predicts the prior for every text.

    Args:
        prior: Fraction of toxic texts in the corpus, e.g. from `estimate_prior`.
        max_toxic: Maximum number of confirmed toxic examples to sample.
        max_features: Maximum number of subword features. Those most characteristic of the positives are selected.
        bag_size: Approximate number of unlabelled documents per training task.
    """
    require(
        0 <= prior <= 1,
        f"The share of toxic documents must lie between 0 and 1, not {prior}",
    )
    require(
        min(max_toxic, max_features, bag_size, steps) >= 1,
        "Sample and bag sizes, cues and steps must be positive",
    )
    ship_package(docs.sparkSession)
    clipped_prior = np.clip(prior, 1e-9, 1 - 1e-9)
    baseline = ToxicityModel(
        np.zeros(0, np.int32),
        np.zeros(0),
        float(np.log(clipped_prior / (1 - clipped_prior))),
    )
    texts = docs.select("doc_id", "text", xxhash64("text").alias("digest")).dropna()
    confirmed = texts.join(
        sample_ids(toxic_ids, max_toxic, seed), "doc_id", "left_semi"
    )
    toxic = checkpoint(confirmed.groupBy("digest").agg(F.min("text").alias("text")))
    if prior in (0, 1) or toxic.isEmpty():
        return baseline

    buckets, n_unlabelled = _select_features(
        toxic, texts.select("digest", "text").distinct(), prior, max_features
    )
    features = map_texts(
        "text", replace(baseline, cues=buckets).present, _FEATURES_SCHEMA
    ).alias("present")
    positives = docs.sparkSession.sparkContext.broadcast(
        toxic.select("digest", features).toArrow().sort_by("digest")
    )

    def fit_bag(bag: pa.Table) -> pa.Table:
        samples = pa.chunked_array(
            [
                *positives.value["present"].chunks,
                *bag.sort_by("digest")["present"].chunks,
            ]
        )
        is_toxic = np.arange(len(samples)) < len(positives.value)
        sample_weights = is_toxic / is_toxic.sum(), ~is_toxic / len(bag)
        params = _minimise_risk(
            _FeatureMatrix.of(samples), len(buckets), *sample_weights, prior, steps
        )
        return pa.table({"number": np.arange(len(params)), "weight": params})

    n_bags = math.ceil(n_unlabelled / bag_size)
    # Duplicates have identical features, so deduplicating after extraction avoids shuffling the full texts again.
    bagged = (
        texts.select("digest", features)
        .distinct()
        .withColumn("bag", pmod("digest", lit(n_bags)))
    )
    # Bags are small but slow to fit, so repartition to give each its own task instead of being coalesced by size.
    fits = (
        bagged.repartition(4 * n_bags, "bag")
        .groupBy("bag")
        .applyInArrow(fit_bag, "number long, weight double")
    )
    # Average as decimals so the result doesn't depend on summation order.
    means = (
        fits.groupBy("number")
        .agg(expr("double(avg(CAST(weight AS DECIMAL(18, 9))))"))
        .collect()
    )
    *weights, bias = (mean for _, mean in sorted(means))
    return ToxicityModel(buckets, np.array(weights), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` between 0 and 1 for each full text, and `predicted`: 1 if the score is at least 0.5, else 0.

    Feature weights are non-negative, so null and empty texts get the minimum score. All rows, including duplicates,
    and all other columns are preserved. Empty input produces empty output.
    """
    scored = docs.withColumn("score", map_texts("text", model.predict, "double"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(map_texts("text", model.predict, "double") < 0.5)


@dataclass(frozen=True)
class _FeatureMatrix:
    """Sparse (CSR) text-by-feature matrix. Values are length-normalized, as long texts have more chance matches."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, features: pa.StructArray | pa.ChunkedArray) -> _FeatureMatrix:
        columns, offsets = from_list_array(pc.struct_field(features, "cues"))
        length_norms = (
            4 * (pc.struct_field(features, "n_subwords").to_numpy() + 50) ** -0.25
        )
        return cls(
            offsets, columns.astype(np.intp), np.repeat(length_norms, np.diff(offsets))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return list_sums(self.values * weights[self.columns], self.offsets)

    def transposed_times(self, logit_grads: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * np.repeat(logit_grads, np.diff(self.offsets)),
            n_features,
        )


def _hash_subwords(
    chunk: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened subword buckets, the per-text offsets, and each text's distinct subword count."""
    subwords = count_subwords(chunk, _NGRAM_SIZES, MAX_BITS)
    n_subwords = np.diff(subwords.offsets)
    thresholds = np.maximum(
        list_sums(subwords.counts, subwords.offsets) / _FREQUENT_ODDS, 2
    )
    frequent_idx = np.flatnonzero(subwords.counts >= np.repeat(thresholds, n_subwords))
    buckets = np.insert(
        subwords.buckets,
        frequent_idx,
        subwords.buckets[frequent_idx] + _NUM_BUCKETS // 2,
    )
    return (
        buckets,
        subwords.offsets + np.searchsorted(frequent_idx, subwords.offsets),
        n_subwords,
    )


def _select_features(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, limit: int
) -> tuple[np.ndarray, int]:
    """Return the sorted buckets common in toxic texts but much rarer in unlabelled ones, and the unlabelled count."""
    combined = toxic.withColumn("is_toxic", lit(True)).union(
        unlabelled.withColumn("is_toxic", lit(False))
    )
    partials = combined.mapInArrow(
        _count_document_frequencies, "bucket int, toxic int, unlabelled int"
    ).groupBy("bucket")
    counts = checkpoint(
        partials.agg(
            F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")
        )
    )
    [(_, n_toxic, n_unlabelled)] = counts.filter(
        col("bucket") == _ALL_TEXTS_BUCKET
    ).collect()

    # Use a lower confidence bound, since among millions of subwords many appear in a few examples by chance.
    toxic_freq = (col("toxic") - 1.5 * sqrt("toxic")) / n_toxic
    # A subword found only in toxic texts has a lift of 1 / prior. A selected feature must come close to that.
    score = toxic_freq * (
        log(toxic_freq * (n_unlabelled + 1) / (col("unlabelled") + 1))
        + 0.4 * np.log(prior)
    )
    top_features = counts.filter(score > 0).orderBy(score.desc(), "bucket").limit(limit)
    return np.sort(top_features.toArrow()["bucket"].to_numpy()), n_unlabelled


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's toxic and unlabelled texts containing each bucket. `_ALL_TEXTS_BUCKET` holds the totals."""
    toxic, unlabelled = np.zeros((2, _NUM_BUCKETS + 1), np.int32)
    for batch in batches:
        for counts, mask in (
            (toxic, batch["is_toxic"]),
            (unlabelled, pc.invert(batch["is_toxic"])),
        ):
            for chunk in chunks(batch["text"].filter(mask)):
                np.add.at(counts, _hash_subwords(chunk)[0], np.int32(1))
                counts[_ALL_TEXTS_BUCKET] += len(chunk)
    buckets = np.append(
        np.flatnonzero(toxic[:-1] | unlabelled[:-1]), _ALL_TEXTS_BUCKET
    ).astype(np.int32)
    yield pa.record_batch(
        {"bucket": buckets, "toxic": toxic[buckets], "unlabelled": unlabelled[buckets]}
    )


def _minimise_risk(
    features: _FeatureMatrix,
    n_features: int,
    toxic: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    steps: int,
) -> np.ndarray:
    """Minimise the nnPU risk with AdaGrad, and return the non-negative feature weights followed by the bias.

    `toxic` and `unlabelled` are sample weights that average over each set. The first half of the steps uses the
    logistic loss, whose gradient is largest on misclassified examples. The second half uses the sigmoid loss, which
    is bounded and so robust to label noise. Each step applies feature dropout, so a partial word match is enough.
    """
    params = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    sum_squared_grads = np.zeros_like(params)
    clean_weights = unlabelled - prior * toxic
    rng = np.random.default_rng(0)
    for step in range(steps):
        masked = replace(
            features,
            values=features.values * (rng.random(len(features.values)) >= _DROPOUT),
        )
        logits = masked.times(params) + params[-1]
        scores = _sigmoid(logits)
        if 2 * step < steps:
            clean_loss = np.logaddexp(0, logits)
            clean_grad = scores
            toxic_grad = scores - 1
        else:
            clean_loss = scores
            clean_grad = scores * (1 - scores)
            toxic_grad = scores * (scores - 1)
        logit_grads = clean_weights * clean_grad
        logit_grads = (
            logit_grads + prior * toxic * toxic_grad
            if clean_weights @ clean_loss >= 0
            else -logit_grads
        )
        gradient = np.append(
            masked.transposed_times(logit_grads, n_features) + _SPARSITY_PENALTY,
            logit_grads.sum(),
        )
        sum_squared_grads += gradient**2
        params -= _LEARNING_RATE * gradient / (np.sqrt(sum_squared_grads) + 1e-3)
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
