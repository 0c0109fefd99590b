"""A toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Training uses no negative examples. The risk on clean texts is estimated as the risk on unlabelled
texts minus the contribution of toxic texts, weighted by the class prior. Clamping that estimate
at zero keeps the model from overfitting its few positive examples.

The model is linear in cues: word and stem features selected from the toxic examples. In both training
and inference, a long text is scored by max pooling over its sliding windows, so an abusive passage
scores the same regardless of how much clean text surrounds it.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, log, xxhash64

from cohortlens.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    split_words,
    make_text_udf,
)
from cohortlens.llm.frames import get_binary_labels, sample_doc_ids, with_document_text
from cohortlens.llm.simhash import near_duplicate_groups
from cohortlens.llm.subwords import PaddedVocabulary
from cohortlens.runtime import materialize, materialize_with_metrics

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Minimum log-likelihood ratio (evidence) and minimum estimated precision for a candidate cue.
MIN_EVIDENCE, MIN_PRECISION = 3.0, 0.5
# The evidence at which a candidate is equally likely to be real or spurious, given how many are tested.
# It grows with the number of toxic examples, because passages they share repeat the same spurious words.
EVEN_ODDS_EVIDENCE = 7.0
EVIDENCE_PER_EXAMPLE = 0.006
# A candidate is selected if it ranks among the top STRONGEST cues in at least MIN_VOTES toxic examples.
STRONGEST, MIN_VOTES = 3, 2
# Sliding window size in words, with a stride of one. A shorter text forms a single window.
WINDOW_WORDS = 200
# A cue's count per window is capped at this value, so that spam repeating a word gains no extra weight.
MIN_SIGNIFICANT_COUNT = 3
PENALTY, RATE = 0.001, 0.2

_FEATURE_BITS, _KIND_BITS = 40, 3
_OCCURRENCES_TYPE = "struct<cues: array<long>, places: array<long>, length: long>"


@dataclass(frozen=True)
class ToxicityModel:
    """Candidate cue hashes (strongest first), their weights, and the bias: the logit of a text with no cues."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text's highest-scoring window is toxic.

        Null and empty texts are scored from the bias alone. The score depends only on the text, so
        duplicate rows, extra columns and empty tables need no special handling.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            matrix = SlidingWindows(_find_cue_occurrences(texts, self.cues)).worst(
                self.weights
            )
            return pa.array(_sigmoid(matrix.times(self.weights) + self.bias))

        return make_text_udf(score_batch, "double")(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    prior: float | None = None,
    max_positives: int = 5_000,
    max_unlabelled: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train with documents where ``labels[column]`` is 1 as positives and all of ``docs`` as unlabelled data.

    ``prior`` is the fraction of toxic documents. It defaults to their fraction among those labelled 0 or 1,
    which is the only use of the 0 labels. Training uses deterministic random samples of at most
    ``max_positives`` and ``max_unlabelled`` full texts; cue positions, not texts, are collected to the driver.
    Every word and stem with enough evidence is a candidate cue, with no limit on their number.

    Each group of exact and near duplicates, as found by ``near_duplicate_groups``, counts once in each
    sample, and once per distinct label in the default prior.

    Null labels, null ids and labels with no matching document are ignored. Each id counts once, and as
    toxic if its labels conflict. If there are no toxic examples, every text scores 0.
    """
    labelled, metrics = materialize_with_metrics(
        _hash_doc_ids(get_binary_labels(docs, labels, column)),
        toxic="count_if(label = 1)",
    )
    if not metrics["toxic"]:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)

    docs = _hash_doc_ids(docs.select("doc_id", "text"))
    groups = materialize(
        near_duplicate_groups(docs)
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("group"))
    )
    labelled, metrics = materialize_with_metrics(
        labelled.join(groups, "doc_id")
        .groupBy("group", "label")
        .agg(F.min("doc_id").alias("doc_id")),
        share="avg(label)",
    )
    prior = metrics["share"] if prior is None else prior

    positive_ids = sample_doc_ids(
        labelled.where("label = 1").selectExpr("doc_id", "true AS positive"),
        max_positives,
        seed,
    )
    unlabelled_ids = groups.selectExpr(
        "`group` AS doc_id", "false AS positive"
    ).distinct()
    sampled_ids, sample_sizes = materialize_with_metrics(
        positive_ids.union(sample_doc_ids(unlabelled_ids, max_unlabelled, seed + 1)),
        positives="count_if(positive)",
        unlabelled="count_if(NOT positive)",
    )
    sample = materialize(
        with_document_text(sampled_ids, docs).select("doc_id", "positive", "text")
    )
    cues, evidence = _rank_candidate_cues(
        sample, sample_sizes["positives"], sample_sizes["unlabelled"], prior
    )
    is_selected = _select_cues_by_vote(sample.where("positive"), cues)

    occurrences_udf = make_text_udf(
        lambda texts: _find_cue_occurrences(texts, cues).only(is_selected).as_structs(),
        _OCCURRENCES_TYPE,
    )
    table = sample.select(
        "doc_id", "positive", occurrences_udf("text").alias("found")
    ).toArrow()
    table = table.sort_by([("positive", "ascending"), ("doc_id", "ascending")])
    occurrences = Occurrences.from_structs(table["found"].combine_chunks())
    is_positive = table["positive"].to_numpy()
    confidence = is_selected * _sigmoid(
        evidence - EVEN_ODDS_EVIDENCE - EVIDENCE_PER_EXAMPLE * is_positive.sum()
    )
    return ToxicityModel(
        cues,
        *minimise_risk(SlidingWindows(occurrences), is_positive, confidence, prior),
    )


def filter_out_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with all columns unchanged."""
    return docs.where(model.score("text") < threshold)


class CueMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``texts`` rows and entries sorted by row and cue."""

    rows: np.ndarray
    cues: np.ndarray
    values: np.ndarray
    texts: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.cues], self.texts)


class Occurrences(NamedTuple):
    """Cue positions in texts of ``lengths`` words: ``cues[i]`` occurs at word ``places[i]`` of text ``rows[i]``."""

    rows: np.ndarray
    cues: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    def only(self, cue_mask: np.ndarray) -> "Occurrences":
        mask = cue_mask[self.cues]
        return Occurrences(
            self.rows[mask], self.cues[mask], self.places[mask], self.lengths
        )

    def as_structs(self) -> pa.Array:
        offsets = np.searchsorted(self.rows, np.arange(len(self.lengths) + 1)).astype(
            np.int32
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.cues, self.places)
        ]
        return pa.StructArray.from_arrays(
            [*list_arrays, self.lengths], ["cues", "places", "length"]
        )

    @classmethod
    def from_structs(cls, structs: pa.Array) -> "Occurrences":
        cues, positions, lengths = structs.flatten()
        columns = (
            pc.list_parent_indices(cues),
            cues.flatten(),
            positions.flatten(),
            lengths,
        )
        return cls(*(column.to_numpy() for column in columns))


class SlidingWindows:
    """The sliding windows of a batch of texts. Each cue occurrence counts towards a contiguous range of windows."""

    def __init__(self, occurrences: Occurrences):
        order = np.lexsort((occurrences.places, occurrences.cues, occurrences.rows))
        rows = occurrences.rows[order]
        cues = occurrences.cues[order]
        positions = occurrences.places[order]
        window_counts = np.maximum(occurrences.lengths - WINDOW_WORDS, 0) + 1
        starts = np.maximum(positions - WINDOW_WORDS + 1, 0)
        ends = np.minimum(positions + 1, window_counts[rows])
        # Exclude an occurrence from windows in which its cue has already reached MIN_SIGNIFICANT_COUNT.
        earlier = slice(None, -MIN_SIGNIFICANT_COUNT)
        later = slice(MIN_SIGNIFICANT_COUNT, None)
        is_repeat = (rows[earlier] == rows[later]) & (cues[earlier] == cues[later])
        starts[later] = np.maximum(starts[later], (positions[earlier] + 1) * is_repeat)

        is_counted = starts < ends
        offsets = lengths_to_offsets(window_counts)
        self._rows = rows[is_counted]
        self._cues = cues[is_counted]
        # Adjacent windows with the same occurrences share an index, so the cost scales with cues rather than words.
        boundaries = (
            offsets,
            offsets[self._rows] + starts[is_counted],
            offsets[self._rows] + ends[is_counted],
        )
        breakpoints = np.unique(np.concatenate(boundaries))
        self._bounds, self._starts, self._ends = (
            np.searchsorted(breakpoints, indices) for indices in boundaries
        )

    def worst(self, weights: np.ndarray) -> CueMatrix:
        """Return the cues of each text's first highest-scoring window. A cue's entries sum to at most 2 per text."""
        # Integer-valued weights sum exactly, so rounding error from earlier texts cannot affect the chosen window.
        quantised_weights = np.round(weights[self._cues] * 2**30)
        size = self._bounds[-1] + 1
        window_scores = np.cumsum(
            np.bincount(self._starts, quantised_weights, size)
            - np.bincount(self._ends, quantised_weights, size)
        )[:-1]
        max_scores = np.maximum.reduceat(window_scores, self._bounds[:-1])
        max_indices = np.flatnonzero(
            window_scores == np.repeat(max_scores, np.diff(self._bounds))
        )
        top_windows = max_indices[np.searchsorted(max_indices, self._bounds[:-1])][
            self._rows
        ]
        in_top_window = (self._starts <= top_windows) & (top_windows < self._ends)
        return CueMatrix(
            self._rows,
            self._cues,
            in_top_window * 2 / MIN_SIGNIFICANT_COUNT,
            len(max_scores),
        )


def non_negative_risk(
    scores: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss and its gradient with respect to ``scores``.

    The risk is ``prior * mean_p(1 - score) + max(0, mean_u(score) - prior * mean_p(score))``, where
    ``mean_p`` and ``mean_u`` average over the positive and unlabelled examples respectively.
    """
    positive_weights = np.where(is_positive, prior / is_positive.sum(), 0.0)
    negative_weights = np.where(
        is_positive, -positive_weights, 1 / (~is_positive).sum()
    )
    negative_risk = negative_weights @ scores
    return (
        positive_weights @ (1 - scores) + max(negative_risk, 0),
        negative_weights * (negative_risk >= 0) - positive_weights,
    )


def minimise_risk(
    windows: SlidingWindows,
    is_positive: np.ndarray,
    confidence: np.ndarray,
    prior: float,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Minimise ``non_negative_risk`` with Adam and return the weights and bias.

    Each weight is a shared coefficient times the cue's ``confidence``, plus an L2-regularised per-cue residual.
    A cue that only ever co-occurs with others in training therefore still contributes when it appears alone.
    """
    l2_penalty = PENALTY * prior / np.sqrt(is_positive.sum())
    parameters = np.r_[np.zeros(len(confidence)), 3.0, -3.0]
    residuals = parameters[:-2]
    shared_weight = parameters[-2:-1]
    bias = parameters[-1:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights = residuals + shared_weight * confidence
        matrix = windows.worst(weights)
        scores = _sigmoid(matrix.times(weights) + bias)
        logit_gradient = (
            non_negative_risk(scores, is_positive, prior)[1] * scores * (1 - scores)
        )
        weight_gradient = np.bincount(
            matrix.cues, matrix.values * logit_gradient[matrix.rows], len(confidence)
        )
        gradient = np.r_[
            weight_gradient + l2_penalty * residuals,
            weight_gradient @ confidence,
            logit_gradient.sum(),
        ]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = RATE * (1 - (step - 1) / steps)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
    return residuals + shared_weight * confidence, float(bias[0])


def _hash_doc_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and replace the id with its hash, so that ids of any type can be grouped."""
    return df.dropna(subset="doc_id").withColumn(
        "doc_id", xxhash64(col("doc_id").cast("string"))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_word_features(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into alphanumeric words and return them with one row of features per distinct word.

    A row holds the stem features (-1 if the word is too short) followed by the whole-word feature. Each feature
    is a hash whose low bits encode its kind, in ascending order from the shortest stem to the whole word.
    """
    words = split_words(pc.replace_substring_regex(texts, r"[^\pL\pM\pN \n]+", " "))
    padded_vocabulary = PaddedVocabulary(words.vocabulary)
    hashes = np.column_stack(
        [*map(padded_vocabulary.stems, STEM_LENGTHS), padded_vocabulary.whole()]
    )
    features = (hashes >> (64 - _FEATURE_BITS + _KIND_BITS)).astype(
        np.int64
    ) << _KIND_BITS | np.arange(hashes.shape[1])
    features[:, :-1][hashes[:, :-1] == hashes[:, -1:]] = -1
    return words, features


def _find_cue_occurrences(texts: pa.Array, cues: np.ndarray) -> Occurrences:
    """Find all words that match a cue, ordered by text and position. Each word counts only for its strongest cue."""
    words, features = _extract_word_features(texts)
    ranks = (
        pc.index_in(features.ravel(), pa.array(cues))
        .fill_null(len(cues))
        .to_numpy()
        .reshape(features.shape)
    )
    best_ranks = ranks.min(axis=1)[words.codes]
    match_indices = np.flatnonzero(best_ranks < len(cues))
    rows = words.rows[match_indices]
    lengths = words.total()
    return Occurrences(
        rows,
        best_ranks[match_indices].astype(np.int64),
        match_indices - lengths_to_offsets(lengths)[rows],
        lengths,
    )


def _distinct_features(texts: pa.Array) -> pa.Array:
    words, features = _extract_word_features(texts)
    token_features = features[words.codes]
    keys = np.sort(
        (words.rows[:, None] << _FEATURE_BITS | token_features)[token_features >= 0]
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = np.searchsorted(keys, np.arange(words.texts + 1) << _FEATURE_BITS)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), keys % (1 << _FEATURE_BITS)
    )


def _rank_candidate_cues(
    sample: DataFrame, num_positives: int, num_unlabelled: int, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Rank features overrepresented in positive versus unlabelled texts; return them with their log-likelihood ratios."""
    features = make_text_udf(_distinct_features, "array<long>")("text")
    doc_frequencies = (
        sample.select("positive", explode(features).alias("feature"))
        .groupBy("feature")
        .agg(
            count_if("positive").alias("toxic"), count_if(~col("positive")).alias("any")
        )
        .where(col("toxic") >= MIN_VOTES)
    )
    toxic_rate = col("toxic") / num_positives
    # Even a feature exclusive to toxic texts has an overall rate of toxic_rate * prior, so use that as a floor.
    background_rate = greatest(
        (col("any") + 1) / (num_unlabelled + 1), toxic_rate * prior
    )
    evidence = col("toxic") * log(toxic_rate / background_rate) - num_positives * (
        toxic_rate - background_rate
    )
    # Prefer the longer stem when evidence is similar, since it matches fewer harmless words.
    ranking_score = evidence * (1 + 0.02 * (col("feature") % (1 << _KIND_BITS)))
    candidates = (
        doc_frequencies.where(
            (evidence >= MIN_EVIDENCE)
            & (toxic_rate * prior >= background_rate * MIN_PRECISION)
        )
        .orderBy(ranking_score.desc(), "feature")
        .select("feature", evidence.alias("evidence"))
        .toArrow()
    )
    return candidates["feature"].to_numpy(), candidates["evidence"].to_numpy()


def _select_cues_by_vote(toxic_docs: DataFrame, cues: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates that rank among the strongest cues in at least ``MIN_VOTES`` toxic texts.

    Words that merely co-occur with real cues get no votes.
    """

    def get_cue_ranks(texts: pa.Array) -> pa.Array:
        occurrences = _find_cue_occurrences(texts, cues)
        keys = np.unique(occurrences.rows << 32 | occurrences.cues)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), keys % (1 << 32))

    top_cues = F.slice(
        make_text_udf(get_cue_ranks, "array<long>")("text"), 1, STRONGEST
    )
    votes = (
        toxic_docs.select(explode(top_cues).alias("cue")).toArrow()["cue"].to_numpy()
    )
    return np.bincount(votes, minlength=len(cues)) >= MIN_VOTES
