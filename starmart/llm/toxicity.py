"""A toxicity classifier trained to avoid flagging text just because it mentions an identity group.

In labelled data, identity terms often appear mostly in insults, so a naive classifier learns the terms themselves. To
counter this, every labelled sentence with an identity term is paired with its counterfactuals, and differences between
their logits are penalised (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is a sparse logistic regression on words and stems. Weights are non-negative, so padding cannot mask an
insult. A text's score is the maximum over its passages, so weak signals do not accumulate in long texts.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import sanitize_utf8
from starmart.llm.identity_terms import IDENTITY_GROUPS, generate_counterfactuals
from starmart.llm.word_features import WordFeatures, distinct_pairs
from starmart.llm.workers import (
    SLICE_BYTES,
    batch_by_size,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
    use_small_batches,
)
from starmart.sources.scratch import materialize_with_metrics, scratch_scope

THRESHOLD = 0.5

# Passages are sliding windows of twice this many words, with 50% overlap.
_STRIDE = 128

# Minimum log-likelihood ratio for a feature to count as a toxicity signal rather than noise.
_MIN_EVIDENCE = 3.0

_N_STEPS, _STEP_SIZE = 250, 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the toxicity model.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and fits at most ``max_features``
    weights. Both also bound the data collected to the driver. ``counterfactual_weight`` scales the squared logit
    difference of each counterfactual pair relative to one example's log loss; 0 disables the penalty.
    """

    max_examples: int = 20_000
    max_features: int = 2_048
    counterfactual_weight: float = 1.0
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS


@dataclass(frozen=True)
class ToxicityModel:
    """A passage's logit is ``bias`` plus the ``weights`` of the words and ``stems*`` that occur in it."""

    bias: float
    weights: dict[str, float]

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over the passages of each non-null text."""
        rows, positions, features = WordFeatures.of(texts).places(
            pa.array(self.weights.keys(), pa.string())
        )
        n_passages = positions.max(initial=0) // _STRIDE + 2
        first_passages = rows * n_passages + positions // _STRIDE
        passages, passage_idx = np.unique(
            np.concatenate([first_passages, first_passages + 1]), return_inverse=True
        )
        passage_idx, features = distinct_pairs(passage_idx, np.tile(features, 2))
        max_sums = np.zeros(len(texts))
        np.maximum.at(
            max_sums,
            passages // n_passages,
            np.bincount(passage_idx, np.array([*self.weights.values()])[features]),
        )
        return _sigmoid(self.bias + max_sums)

    def score(self, text: Column) -> Column:
        """Apply ``scores`` to a text column using an Arrow UDF."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([[], *(self.scores(batch["text"]) for batch in slices)])
            )

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Other labels are ignored. Texts are deduplicated and treated as toxic if at least half of their labels are 1.
    If no feature separates the classes, the model predicts a constant score, below 0.5 unless most examples are toxic.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("double")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(config.max_examples)
    )
    labelled_docs = docs.select("doc_id", sanitize_utf8()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.groupBy("text").agg((F.avg("toxic") >= 0.5).alias("toxic"))

    with scratch_scope(docs.sparkSession):
        examples, metrics = materialize_with_metrics(
            examples, n=F.count("*"), n_toxic=F.count_if("toxic")
        )
        n_toxic = metrics["n_toxic"]
        n_non_toxic = metrics["n"] - metrics["n_toxic"]
        prior = log((n_toxic + 0.5) / (n_non_toxic + 1))
        evidence = (
            n_toxic
            and n_non_toxic
            and _select_features(examples, n_toxic / metrics["n"], config.max_features)
        )
        if not evidence:
            return ToxicityModel(prior, {})
        vocabulary = pa.array(evidence.keys(), pa.string())
        encoded = _encode_examples(examples, vocabulary).toArrow()
        changes = _compute_counterfactual_changes(
            examples, vocabulary, config.identity_groups
        ).toArrow()

    log_ratios = np.array([*evidence.values()])
    *weights, bias = _minimise_loss(
        encoded, changes, log_ratios, prior, config.counterfactual_weight
    ).tolist()
    return ToxicityModel(
        bias, {name: weight for name, weight in zip(evidence, weights) if weight > 0}
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` (0 to 1) for the full ``text``, and ``predicted``, which is 1 if the score is >= 0.5.

    The score depends only on the text. Null or empty texts get the model's minimum score.
    """
    use_small_batches(docs.sparkSession)
    scored = docs.withColumn("score", model.score(sanitize_utf8()))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores below the threshold, with the schema unchanged."""
    use_small_batches(docs.sparkSession)
    return docs.filter(model.score(sanitize_utf8()) < threshold)


def _select_features(
    examples: DataFrame, toxic_rate: float, max_features: int
) -> dict[str, float]:
    """Return the features most significantly overrepresented in toxic examples, with their log-likelihood ratios."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            word_features = WordFeatures.of(batch["text"])
            names = word_features.all_names()
            rows, features = word_features.presence(names)
            toxic_features = features[
                batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            ]
            n, n_toxic = (
                np.bincount(indices, minlength=len(names))
                for indices in (features, toxic_features)
            )
            yield pa.record_batch({"name": names, "n": n, "n_toxic": n_toxic})

    def log_ratio_term(observed: Column, class_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (n * class_rate))
        ).otherwise(0.0)

    n, n_toxic = F.sum("n"), F.sum("n_toxic")
    log_ratio = log_ratio_term(n_toxic, toxic_rate) + log_ratio_term(
        n - n_toxic, 1 - toxic_rate
    )
    evidence = F.when(n_toxic > n * toxic_rate, log_ratio)
    counts = map_batches(examples, count_features, "name string, n long, n_toxic long")
    scored_features = counts.groupBy("name").agg(evidence.alias("evidence"))
    significant_features = scored_features.filter(
        F.col("evidence") >= _MIN_EVIDENCE
    ).orderBy(F.desc("evidence"), "name")
    return dict(significant_features.limit(max_features).collect())


def _extract_feature_lists(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    rows, features = WordFeatures.of(texts).presence(vocabulary)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), features.astype(np.int32))


def _encode_examples(examples: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Encode examples as feature index lists and count each distinct (label, features) combination."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "features": _extract_feature_lists(batch["text"], vocabulary),
                }
            )

    return (
        map_batches(examples, encode, "toxic boolean, features array<int>")
        .groupBy("toxic", "features")
        .count()
    )


def _compute_counterfactual_changes(
    examples: DataFrame, vocabulary: pa.Array, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Count counterfactual pairs by the features ``lost`` and ``gained`` when an identity term is swapped."""
    term_regex = rf"(?i)(?:^|\PL)(?:{'|'.join(term for group in groups for term in group)})(?:$|\PL)"

    def diff_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mentions = (
            batch["text"].filter(pc.match_substring_regex(batch["text"], term_regex))
            for batch in batches
        )
        pairs = (
            pair
            for texts in mentions
            for text in texts
            for pair in generate_counterfactuals(text.as_py(), groups)
        )
        for chunk in batch_by_size(pairs, lambda pair: len(pair[0]), SLICE_BYTES):
            feature_sets = (
                map(set, _extract_feature_lists(pa.array(side), vocabulary).to_pylist())
                for side in zip(*chunk)
            )
            changes = Counter(
                (tuple(sorted(old - new)), tuple(sorted(new - old)))
                for old, new in zip(*feature_sets)
            )
            lost, gained = (
                pa.array(side, pa.list_(pa.int32())) for side in zip(*changes)
            )
            yield pa.record_batch(
                {"lost": lost, "gained": gained, "count": list(changes.values())}
            )

    diffs = map_batches(
        examples.select("text"),
        diff_features,
        "lost array<int>, gained array<int>, count long",
    )
    return diffs.groupBy("lost", "gained").agg(F.sum("count").alias("count"))


def _minimise_loss(
    examples: pa.Table,
    changes: pa.Table,
    log_ratios: np.ndarray,
    prior: float,
    counterfactual_weight: float,
) -> np.ndarray:
    """Minimise the log loss plus all penalties with projected Adam. Return the weights followed by the bias."""
    n_features = len(log_ratios)
    # Elastic net regularisation, stronger for features with lower log-likelihood ratios.
    lasso = 3.2 / log_ratios**2
    ridge = 256 / log_ratios**4 + 0.005
    feature_matrix = _IncidenceMatrix(examples["features"], n_features)
    lost = _IncidenceMatrix(changes["lost"], n_features)
    gained = _IncidenceMatrix(changes["gained"], n_features)
    is_toxic, n_examples, n_pairs = (
        x.to_numpy() for x in (examples["toxic"], examples["count"], changes["count"])
    )

    parameters = np.append(np.zeros(n_features), prior)
    weights = parameters[:-1]
    first_moment, second_moment = np.zeros((2, n_features + 1))
    for step in range(1, _N_STEPS + 1):
        errors = n_examples * (
            _sigmoid(parameters[-1] + feature_matrix.per_row(weights)) - is_toxic
        )
        pair_grads = (
            2
            * counterfactual_weight
            * n_pairs
            * (lost.per_row(weights) - gained.per_row(weights))
        )
        penalty_grads = (
            lost.per_feature(pair_grads)
            - gained.per_feature(pair_grads)
            + lasso
            + ridge * weights
        )
        gradient = np.append(
            feature_matrix.per_feature(errors) + penalty_grads, errors.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= _STEP_SIZE * (1 - step / _N_STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return parameters


class _IncidenceMatrix:
    """A sparse binary matrix, built from per-row feature indices, that supports matrix-vector products."""

    def __init__(self, feature_lists: pa.ChunkedArray, n_features: int):
        self._n_rows = len(feature_lists)
        self._n_features = n_features
        self._rows = np.repeat(
            np.arange(self._n_rows), pc.list_value_length(feature_lists).to_numpy()
        )
        self._features = pc.list_flatten(feature_lists).to_numpy()

    def per_row(self, feature_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, feature_values[self._features], self._n_rows)

    def per_feature(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._features, row_values[self._rows], self._n_features)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
