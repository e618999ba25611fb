"""Train a toxicity lexicon on labelled documents in any language.

Spark counts every word and stem in a bounded sample and keeps those overrepresented in toxic
documents as candidates. Forward selection then adds them to a logistic regression one at a time,
by marginal gain in log-likelihood, which excludes words that merely co-occur with abuse.
"""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    expr,
    length,
    log,
    split,
    trim,
    xxhash64,
)

from sponsorlens.llm import arrays
from sponsorlens.llm.folding import fold
from sponsorlens.llm.toxicity import (
    THRESHOLD,
    Lexicon,
    TermMatcher,
    length_factors,
    logistic,
)
from sponsorlens.llm.workers import with_text_results
from sponsorlens.operators.frames import union_all
from sponsorlens.sources.scratch import materialized

SAMPLE_ROWS = 2500
MAX_CANDIDATES = 3000
MAX_LEARNED_TERMS = 500

_STEM_LENGTHS = range(3, 9)
_MIN_OCCURRENCES = 4
_MIN_LIFT = 3
_WEIGHT_GRID = (2.0, 4.0, 8.0, 16.0)
_LENGTH_POWERS = (0.25, 0.5, 0.75, 1.0)
_WEIGHT_PRIOR_STD = 12.0
_BIAS_PRIOR_STD = 3.0

# Minimum log-likelihood gain for a term. With thousands of candidates, smaller gains occur by chance.
_MIN_GAIN = 5.0


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    sample_rows: int = SAMPLE_ROWS,
) -> Lexicon:
    """Refit and extend a lexicon on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `sample_rows` labels per class are sampled by id hash and reweighted to the true class
    proportions. Texts are deduplicated. Null ids, texts and labels are ignored, and a document with
    both labels counts as toxic. If either class has no examples, `base` is returned. Scores are
    calibrated so that a text reaches `THRESHOLD` when it is more likely toxic than not.
    """
    valid = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    class_counts = dict(valid.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return base
    sampled_labels = union_all(
        valid.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
        for label in class_counts
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )
    with materialized(texts.dropna().distinct()) as sample:
        terms = list(dict.fromkeys([*base.weights, *_select_candidate_terms(sample)]))
        examples = _count_term_matches(sample, TermMatcher(terms, base.exceptions))
    toxic = examples["toxic"].to_numpy()
    if len(np.unique(toxic)) < 2:
        return base
    sample_weights = np.array(
        [max(class_counts[label] / sample_rows, 1) for label in (0, 1)]
    )
    sample_weights = (sample_weights / sample_weights.min())[toxic]
    regression = _LogisticRegression(examples, sample_weights, base)
    selected = regression.select_terms()

    # Exclude toxic texts with no selected term: no weight can fit them, and they would only dampen the weights.
    sample_weights = sample_weights * (
        regression.has_term(selected.weights) | (toxic == 0)
    )
    fits = {
        power: _LogisticRegression(
            examples, sample_weights, replace(base, length_power=power)
        ).fit(*selected[:2])
        for power in _LENGTH_POWERS
    }
    power = min(fits, key=lambda p: fits[p].cost)
    bias, weights, _ = fits[power]
    term_weights = {
        terms[term_id]: float(weight)
        for term_id, weight in weights.items()
        if weight > 0
    }
    return Lexicon(
        term_weights,
        base.exceptions,
        float(bias + np.log(THRESHOLD / (1 - THRESHOLD))),
        power,
    )


def _select_candidate_terms(sample: DataFrame) -> list[str]:
    """Return the words and stems that are most overrepresented in the toxic texts."""

    def fold_texts(texts: pa.Array) -> list[list[str]]:
        return [fold([text.decode(errors="replace") for text in texts.to_pylist()])]

    chars_by_label = dict(sample.groupBy("toxic").agg(F.sum(length("text"))).collect())
    size_ratio = (chars_by_label.get(1, 0) + 1) / (chars_by_label.get(0, 0) + 1)
    folded = with_text_results(
        sample, "text", fold_texts, pa.schema({"folded": pa.string()})
    )
    doc_frequencies = (
        folded.select(
            "toxic", explode(array_distinct(split(trim("folded"), " "))).alias("word")
        )
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("in_toxic"), F.sum(1 - col("toxic")).alias("in_clean")
        )
    )
    stems = [
        expr(f"if(length(word) >= {size}, left(word, {size}) || '*', NULL)")
        for size in _STEM_LENGTHS
    ]
    observed = F.sum("in_toxic")
    expected = (F.sum("in_clean") + 1) * size_ratio
    ranked = (
        doc_frequencies.select(
            explode(array("word", *stems)).alias("term"), "in_toxic", "in_clean"
        )
        .filter(col("term") != "")
        .groupBy("term")
        .agg(observed.alias("seen"), (observed / expected).alias("lift"))
        .filter((col("seen") >= _MIN_OCCURRENCES) & (col("lift") >= _MIN_LIFT))
        .orderBy(desc(col("seen") * log("lift")), desc(length("term")), "term")
    )
    return [row.term for row in ranked.limit(MAX_CANDIDATES).collect()]


def _count_term_matches(sample: DataFrame, matcher: TermMatcher) -> pa.Table:
    """Return each sampled text's label, word count, and distinct matched terms with their counts."""

    def count_terms(texts: pa.Array) -> tuple:
        matches = matcher.match(texts)
        rows = np.repeat(np.arange(len(texts)), np.diff(matches.bounds))
        packed_keys, counts = np.unique(rows << 32 | matches.terms, return_counts=True)
        bounds = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
        return (
            matches.word_counts,
            arrays.list_array(packed_keys % 2**32, bounds),
            arrays.list_array(counts, bounds),
        )

    result_schema = pa.schema(
        {
            "n_words": pa.int64(),
            "terms": pa.list_(pa.int64()),
            "counts": pa.list_(pa.int64()),
        }
    )
    return (
        with_text_results(sample, "text", count_terms, result_schema)
        .drop("text")
        .toArrow()
    )


class _FitResult(NamedTuple):
    """The fitted bias, the weights keyed by term index, and their negative log posterior."""

    bias: float
    weights: dict[int, float]
    cost: float


class _LogisticRegression:
    """A logistic regression on normalised term counts, regularised towards the base lexicon's weights."""

    def __init__(self, examples: pa.Table, sample_weights: np.ndarray, base: Lexicon):
        terms = examples["terms"].combine_chunks()
        self._rows = terms.value_parent_indices().to_numpy()
        self._terms = terms.flatten().to_numpy()
        factors = length_factors(examples["n_words"].to_numpy(), base.length_power)
        self._values = (
            examples["counts"].combine_chunks().flatten().to_numpy()
            * factors[self._rows]
        )
        self._toxic = examples["toxic"].to_numpy()
        self._importance = sample_weights
        self._base_bias = base.bias
        self._base_weights = dict(enumerate(base.weights.values()))

    def select_terms(self) -> _FitResult:
        """Fit the base terms together with the candidates chosen by stepwise selection."""
        best = self.fit(self._base_bias, self._base_weights)
        for _ in range(MAX_LEARNED_TERMS):
            gains = self._gains(best.bias, best.weights)
            if not gains.size or gains.max() < _MIN_GAIN:
                break
            term, grid_idx = np.unravel_index(gains.argmax(), gains.shape)
            best = self.fit(
                best.bias, best.weights | {int(term): _WEIGHT_GRID[grid_idx]}
            )
        # Backward elimination: drop terms that later additions made redundant.
        for term in [term for term in best.weights if term not in self._base_weights]:
            reduced = self.fit(
                best.bias,
                {
                    other: weight
                    for other, weight in best.weights.items()
                    if other != term
                },
            )
            if reduced.cost - best.cost < _MIN_GAIN:
                best = reduced
        return best

    def has_term(self, weights: dict[int, float]) -> np.ndarray:
        """Return whether each text contains at least one of the terms."""
        return self._design(weights)[:, 1:].any(axis=1)

    def fit(self, bias: float, weights: dict[int, float]) -> _FitResult:
        """Fit by Newton's method from the given initial values, halving any step that increases the cost."""
        design = self._design(weights)
        params = np.array([bias, *weights.values()])
        prior_means = np.array(
            [self._base_bias, *(self._base_weights.get(term, 0) for term in weights)]
        )
        precisions = (
            np.array([_BIAS_PRIOR_STD, *[_WEIGHT_PRIOR_STD] * len(weights)]) ** -2
        )

        def cost(theta: np.ndarray) -> float:
            return (
                self._losses(design @ theta).sum()
                + precisions @ (theta - prior_means) ** 2 / 2
            )

        while True:
            probs = logistic(design @ params)
            gradient = design.T @ (
                self._importance * (probs - self._toxic)
            ) + precisions * (params - prior_means)
            hessian = (
                design.T * (self._importance * probs * (1 - probs))
            ) @ design + np.diag(precisions)
            step = np.linalg.solve(hessian, gradient)
            current_cost = cost(params)
            if step @ gradient < 1e-4:
                return _FitResult(
                    params[0], dict(zip(weights, params[1:])), current_cost
                )
            while cost(params - step) > current_cost:
                step /= 2
            params = params - step

    def _losses(
        self, margins: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return self._importance[rows] * (
            np.logaddexp(0, margins) - self._toxic[rows] * margins
        )

    def _gains(self, bias: float, weights: dict[int, float]) -> np.ndarray:
        """Return the penalised log-likelihood gain of each unselected term (rows) at each grid weight (columns)."""
        margins = (self._design(weights) @ [bias, *weights.values()])[self._rows]
        current_losses = self._losses(margins, self._rows)
        gains = [
            np.bincount(
                self._terms,
                current_losses
                - self._losses(margins + grid_weight * self._values, self._rows),
            )
            - (grid_weight / _WEIGHT_PRIOR_STD) ** 2 / 2
            for grid_weight in _WEIGHT_GRID
        ]
        is_new = ~np.isin(np.arange(len(gains[0])), list(weights))
        return np.round(np.column_stack(gains) * is_new[:, None], 6)

    def _design(self, weights: dict[int, float]) -> np.ndarray:
        """Build the design matrix, with an intercept column and one column per selected term."""
        term_to_column = np.zeros(
            max([self._terms.max(initial=0), *weights]) + 1, np.int64
        )
        term_to_column[list(weights)] = np.arange(1, len(weights) + 1)
        selected = np.flatnonzero(term_to_column[self._terms])
        design = np.zeros((len(self._toxic), len(weights) + 1))
        (
            design[:, 0],
            design[self._rows[selected], term_to_column[self._terms[selected]]],
        ) = (1, self._values[selected])
        return design
