"""Language identification that predicts the language whose PPM model compresses a text best."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from sponsorlens.llm import arrays, ppm
from sponsorlens.llm.workers import (
    SLICE_BYTES,
    as_bytes,
    ship_package,
    slices,
    with_text_results,
)
from sponsorlens.operators.frames import create_literal_df

UNDETERMINED = "und"

ORDER = 3
TRAINING_BYTES = 2**25
MAX_LANGUAGES = 2000

# Approximate minimum number of documents sampled per language, regardless of their length.
_MIN_SAMPLED_DOCS = 32
_RESULT_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A PPM context tree and a negative log prior, in bits, for each language."""

    order: int
    trees: dict[str, ppm.ContextTree]
    prior_bits: dict[str, float]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its posterior probability `score`, and its `bits_per_byte` for the whole `text`.

        Existing columns with these names are replaced, and only `text` is read. If the text is null
        or has no letters, or the model is empty, the result is `und` with score 0 and null bits.
        Ties are broken by language name in ascending order.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return with_text_results(
            docs, "text", lambda texts: model.value.classify(texts), _RESULT_SCHEMA
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, shaped (languages, texts). Each distinct n-gram is scored once per slice."""
        data, bounds = arrays.flatten_bytes(texts)
        bits = np.zeros((len(self.trees), len(texts)))
        # Process even a single huge text in slices, each including the preceding bytes as context.
        for start in range(0, len(data), SLICE_BYTES):
            overlap = min(start, self.order)
            chunk = data[start - overlap : start + SLICE_BYTES]
            chunk_bounds = np.clip(bounds - start + overlap, 0, len(chunk))
            encoded = pa.array(
                ppm.grams(chunk, chunk_bounds, self.order)[overlap:]
            ).dictionary_encode()
            ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for row, tree in zip(bits, self.trees.values()):
                row += arrays.segment_sums(
                    tree.code_lengths(ngrams)[indices],
                    np.maximum(chunk_bounds - overlap, 0),
                )
        return bits

    def classify(self, texts: pa.Array) -> tuple:
        """Return the `lang_pred`, `score` and `bits_per_byte` columns for a batch of texts."""
        if not self.trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            )
        bits = self.code_lengths(texts)
        total_bits = bits + np.array(
            [[self.prior_bits[language]] for language in self.trees]
        )
        best_idx = total_bits.argmin(axis=0)
        posterior = 1 / np.exp2(total_bits.min(axis=0) - total_bits).sum(axis=0)
        letter_matches = pc.match_substring_regex(
            texts.cast(pa.binary()).view(pa.string()), r"\p{L}"
        )
        has_letter = letter_matches.fill_null(False).to_numpy(False)
        byte_lengths = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
        return (
            pa.array([*self.trees, UNDETERMINED]).take(
                np.where(has_letter, best_idx, len(self.trees))
            ),
            posterior * has_letter,
            pa.array(
                bits[best_idx, np.arange(len(texts))] / byte_lengths, mask=~has_letter
            ),
        )


def train_language_model(
    labelled_docs: DataFrame, order: int = ORDER, training_bytes: int = TRAINING_BYTES
) -> LanguageModel:
    """Train on `text` and `lang` with contexts of up to `order` bytes, ignoring rows that lack either.

    `training_bytes` is split equally among the languages. Each samples whole, distinct texts in hash order
    until its budget is reached. This bounds the size of the model, which is broadcast to every executor.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {ppm.MAX_ORDER}")
    ship_package(labelled_docs.sparkSession)
    texts = labelled_docs.select(
        col("lang").cast("string"), as_bytes("text").alias("text")
    )
    texts = texts.filter(col("lang").isNotNull() & (length("text") > 0))
    # Duplicates are sampled together and trained on once, so they affect the prior but not the sampling rate.
    text_counts = texts.groupBy(
        "lang", xxhash64("text"), length("text").alias("size")
    ).count()
    language_stats = text_counts.groupBy("lang").agg(
        F.sum("count").alias("docs"),
        count("*").alias("texts"),
        F.sum("size").alias("size"),
    )
    languages = language_stats.limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    budget = training_bytes / max(len(languages), 1)
    sampling_rates = create_literal_df(
        labelled_docs.sparkSession,
        [
            {
                "lang": row.lang,
                "rate": max(1.25 * budget / row.size, _MIN_SAMPLED_DOCS / row.texts),
            }
            for row in languages
        ],
        "lang string, rate double",
    )
    sample_key = pmod(xxhash64("text"), lit(2**53)) / 2**53
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ngram_counts = (
        texts.join(broadcast(sampling_rates), "lang")
        .filter(sample_key < col("rate"))
        .select("lang", "text")
        .distinct()
        .withColumn(
            "size_before", zeroifnull(F.sum(length("text")).over(preceding_window))
        )
        .filter(col("size_before") < budget)
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, seen long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    trees = {}
    for language in sorted(pc.unique(ngram_counts["lang"]).to_pylist()):
        language_ngrams = ngram_counts.filter(pc.field("lang") == language)
        trees[language] = ppm.ContextTree(
            language_ngrams["gram"].to_numpy(),
            language_ngrams["seen"].to_numpy(),
            order,
        )
    total_docs = sum(row.docs for row in languages)
    return LanguageModel(
        order, trees, {row.lang: np.log2(total_docs / row.docs) for row in languages}
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slices(texts):
                ngrams, counts = np.unique(
                    ppm.grams(*arrays.flatten_bytes(texts[chunk]), order),
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "seen": counts,
                    }
                )
