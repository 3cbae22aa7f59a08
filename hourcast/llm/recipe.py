"""Settings and helpers shared by the corpus queries and the corpus pipeline."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame

from hourcast.llm.frames import word_count
from hourcast.llm.mixing import MixPlan, plan_mix, source_sizes
from hourcast.llm.packing import pack_documents
from hourcast.llm.tokens import token_count
from hourcast.llm.toxicity import ToxicityModel, estimate_prior, fit_toxicity_model
from hourcast.runtime import checkpoint

SOURCE_WEIGHTS = (1, 2, 3)


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model using the positive `labels`. The other labels are only used to estimate the class prior."""
    return fit_toxicity_model(
        docs, labels.filter("toxic = 1"), estimate_prior(docs, labels)
    )


def document_word_counts(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `source`, and word count as `size`."""
    return checkpoint(docs.select("doc_id", "source", word_count("text").alias("size")))


def plan_weighted_mix(doc_sizes: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix, assigning `SOURCE_WEIGHTS` round-robin to the sources in name order."""
    return plan_mix(
        doc_sizes,
        dict(zip(source_sizes(doc_sizes), cycle(SOURCE_WEIGHTS))),
        max_epochs=3,
    )


def pack_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack the documents' tokens into sequences of the default lengths."""
    return pack_documents(
        docs.select("doc_id", token_count("text", vocabulary).alias("n_tokens"))
    )
