"""Toxicity scoring with a string-kernel support vector machine (SVM).

Training uses multiple-instance learning (Andrews et al., 2004), with each labelled sentence as a
bag of words: a clean sentence has no toxic words, and a toxic sentence has at least one. A longer
text is the union of its sentences' bags, so document-level labels also work. A text's score depends
on its two highest-margin words, regardless of its length.

The kernel tolerates inserted and missing letters. Words obfuscated with punctuation or spaces, as
in ``i.di.ot`` or ``i d i o t``, are also emitted as a single token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillhouse.llm.batches import (
    code_points,
    unflatten_bytes,
    iter_slices,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tillhouse.llm.corpus import temp_column_name, sanitize_text
from tillhouse.llm.string_kernel import (
    NystroemFeatureMap,
    StringClassifier,
    SubsequenceKernel,
)
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sources.scratch import materialize

# Longer words are split into windows of this many letters, with 50% overlap.
_WINDOW = 24
_TOP_K_MARGINS = 2
_MINING_PASSES = 3
_CLEAN_WORDS_PER_PASS = 4000
_UNTRAINED_PARAMS = [], [], -1.0, [0.0] * _TOP_K_MARGINS + [-10.0]

# Priors for attributing a text's label to individual words: the approximate number of toxic words
# in the vocabulary, the number per text, and the fraction of toxic texts mislabelled as clean.
_EXPECTED_TOXIC_WORDS = 50
_CANDIDATES_PER_TEXT = 3
_LABEL_NOISE_RATE = 0.05
_STEM_LENGTH = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A word classifier and the logistic calibration that maps a text's top margins to a score."""

    words: StringClassifier
    curve: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        bags = _Bags.of([texts])
        return _sigmoid(bags.worst_margins(self.words.margins(bags.words)) @ self.curve)


def score(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the full ``text`` is toxic.

    Only the text is used. Null texts and texts without letters score the same as the cleanest ones.
    """
    scores = map_texts(
        sanitize_text(), lambda texts: [model.scores(texts)], "score DOUBLE", 4 << 20
    )
    return docs.withColumn(output_col, scores["score"])


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    score_col = temp_column_name("score")
    return (
        score(docs, model, score_col).filter(col(score_col) < threshold).drop(score_col)
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 20 << 20
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a deterministic random sample of the labelled documents.

    Each class is capped at ``max_rows`` ids and ``max_bytes`` of untruncated text. Null labels and
    ids are ignored, an id is toxic if any of its labels is, and texts are deduplicated per class.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
    )
    toxic, clean = (
        doc_labels.filter(class_filter).orderBy(xxhash64("doc_id")).limit(max_rows)
        for class_filter in ("toxic", "NOT toxic")
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = (
        texts.join(broadcast(toxic.union(clean)), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    texts = materialize(texts.filter(octet_length("text") <= max_bytes), "labelled")
    with_totals = with_running_totals(
        texts, ["toxic"], [xxhash64("text")], bytes="octet_length(text)"
    )
    return with_totals.filter(col("running_bytes") <= max_bytes).select("text", "toxic")


def train(
    sample: DataFrame,
    landmarks: int = 1024,
    cost: float = 3.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Fit a model on labelled sentences or documents (``text``, ``toxic``).

    Training runs in a single task, so the sample size must be bounded (see
    ``sample_training_data``). ``cost`` is the SVM penalty that trades training errors against
    margin width. If either class is missing, the model is untrained and every score is near 0.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, is_toxic = _build_labelled_bags(batches)
        pa.default_memory_pool().release_unused()
        if model := _fit(bags, is_toxic, landmarks, cost, kernel):
            params = (
                model.words.slots,
                model.words.weights,
                model.words.bias,
                model.curve,
            )
            yield pa.record_batch(
                [[param] for param in params], ["slots", "weights", "bias", "curve"]
            )

    labelled_df = sample.dropna(subset="toxic").select(
        sanitize_text().alias("text"), col("toxic").cast("boolean")
    )
    schema = "slots ARRAY<INT>, weights ARRAY<FLOAT>, bias DOUBLE, curve ARRAY<DOUBLE>"
    sorted_df = labelled_df.repartition(1).sortWithinPartitions("toxic", "text")
    slots, weights, bias, curve = (
        sorted_df.mapInArrow(fit_partition, schema).first() or _UNTRAINED_PARAMS
    )
    classifier = StringClassifier(
        kernel, np.array(slots, np.int32), np.array(weights, np.float32), bias
    )
    return ToxicityModel(classifier, np.array(curve))


def _build_labelled_bags(
    batches: Iterator[pa.RecordBatch],
) -> tuple["_Bags", np.ndarray]:
    """Return a sample's bags of words and labels, streaming the texts to limit memory use."""
    labels = []

    def iter_texts() -> Iterator[pa.Array]:
        for batch in batches:
            labels.extend(batch["toxic"].to_pylist())
            yield batch["text"]

    return _Bags.of(iter_texts()), np.array(labels, bool)


def _fit(
    bags: "_Bags",
    is_toxic: np.ndarray,
    landmarks: int,
    cost: float,
    kernel: SubsequenceKernel,
) -> ToxicityModel | None:
    toxic_counts = bags.text_counts(is_toxic)
    clean_counts = bags.text_counts(~is_toxic)
    log_odds = _compute_word_log_odds(bags.words, toxic_counts, clean_counts)
    votes = np.bincount(bags.best_words(log_odds, is_toxic), minlength=len(bags.words))
    positives = _top_positive_indices(votes, landmarks // 2)
    clean_ids = np.flatnonzero((clean_counts > 0) & (votes == 0) & (log_odds <= 0))
    if not len(positives) or not len(clean_ids):
        return None

    # Hard negative mining: most clean words are easy, so each pass adds the highest-margin ones.
    negatives = np.random.default_rng(0).permutation(clean_ids)[:_CLEAN_WORDS_PER_PASS]
    hard_negatives = negatives[:0]
    for _ in range(_MINING_PASSES + 1):
        feature_map = NystroemFeatureMap(
            kernel, bags.words.take(np.append(positives, hard_negatives))
        )
        examples = np.append(positives, negatives)
        counts = np.append(votes[positives], clean_counts[negatives])
        classifier = feature_map.fit(
            feature_map.coordinates(bags.words.take(examples)),
            np.where(votes[examples] > 0, 1, -1),
            cost * np.sqrt(counts),
        )
        margins = classifier.margins(bags.words)
        ranked = clean_ids[np.argsort(-margins[clean_ids], kind="stable")]
        negatives = np.union1d(negatives, ranked[:_CLEAN_WORDS_PER_PASS])
        pass_budget = (landmarks - len(positives)) // _MINING_PASSES
        hard_negatives = np.append(
            hard_negatives, ranked[~np.isin(ranked, hard_negatives)][:pass_budget]
        )
    return ToxicityModel(
        classifier, _fit_calibration(bags.worst_margins(margins), is_toxic)
    )


@dataclass(frozen=True)
class _Bags:
    """Bags of words: ``words`` is the vocabulary and ``numbers`` holds each text's word ids."""

    words: pa.Array
    numbers: list[np.ndarray]

    @classmethod
    def of(cls, batches: Iterable[pa.Array]) -> "_Bags":
        encoded_chunks = [pa.array([], pa.large_binary()).dictionary_encode()]
        counts = []
        for chunk in (
            chunk for texts in batches for chunk in iter_slices(texts, 1 << 18)
        ):
            tokens, tokens_per_text = _tokenize(chunk)
            encoded_chunks.append(tokens.dictionary_encode())
            counts.extend(tokens_per_text)
        encoded = pa.concat_arrays(encoded_chunks)
        word_ids = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary,
            [word_ids[a:b] for a, b in pairwise(lengths_to_offsets(counts))],
        )

    def text_counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's document frequency among the selected texts."""
        counts = np.zeros(len(self.words), np.int64)
        for text_idx in np.flatnonzero(text_mask):
            counts[self.numbers[text_idx]] += 1
        return counts

    def best_words(self, word_scores: np.ndarray, text_mask: np.ndarray) -> np.ndarray:
        """Return each selected text's top word ids scoring above 0 and at least 25% of its best."""
        candidates = []
        for text_idx in np.flatnonzero(text_mask):
            bag = np.unique(self.numbers[text_idx])
            top_ids = bag[_top_positive_indices(word_scores[bag], _CANDIDATES_PER_TEXT)]
            candidates.extend(
                top_ids[word_scores[top_ids] >= word_scores[top_ids[:1]] / 4]
            )
        return np.array(candidates, int)

    def worst_margins(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's top-k margins, clipped to [-1, 1], and an intercept term."""
        margins = margins.clip(-1, 1)
        features = np.ones((len(self.numbers), _TOP_K_MARGINS + 1))
        for row, bag in zip(features, self.numbers):
            row[:_TOP_K_MARGINS] = np.sort(
                np.append(margins[bag], [-1] * _TOP_K_MARGINS)
            )[-_TOP_K_MARGINS:]
        return features


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercase alphabetic tokens of all texts in UTF-32, and the count per text."""
    strings = pc.utf8_lower(texts).to_pylist()
    characters = code_points("".join(f"\n\n{text}" for text in strings) + "\n")
    alphabet = np.arange(characters.max() + 1, dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(alphabet).take(characters)
    starts, ends = (
        (np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)

    # Join letter runs separated by one non-space character, or by one whitespace character if both
    # runs are single letters.
    both_single = (lengths[:-1] == 1) & (lengths[1:] == 1)
    is_space = np.strings.isspace(alphabet).take(characters[ends[:-1]])
    joins_next = (starts[1:] == ends[:-1] + 1) & (both_single | ~is_space)
    first, last = (
        np.flatnonzero(np.diff(joins_next, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    token_starts = np.insert(offsets[:-1], first, offsets[first])
    lengths = np.insert(lengths, first, offsets[last + 1] - offsets[first])

    window_counts = np.maximum((lengths - 1) // (_WINDOW // 2), 1)
    window_offsets = concat_ranges(0, window_counts) * (_WINDOW // 2)
    lengths = np.minimum(np.repeat(lengths, window_counts) - window_offsets, _WINDOW)
    token_starts = np.repeat(token_starts, window_counts)
    letters = characters[is_letter].take(
        concat_ranges(token_starts + window_offsets, lengths)
    )

    text_starts = offsets[
        np.searchsorted(starts, lengths_to_offsets([len(text) + 2 for text in strings]))
    ]
    return unflatten_bytes(letters, lengths_to_offsets(lengths)), np.diff(
        np.searchsorted(token_starts, text_starts)
    )


def _compute_word_log_odds(
    words: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Estimate the log odds that each word is toxic from its per-class document frequencies.

    Rare words get a boost from other words with the same stem (a fixed-length prefix).
    """
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    log_ratio = toxic_counts * np.log((1 - _LABEL_NOISE_RATE) / base_rate)
    log_ratio += clean_counts * np.log(_LABEL_NOISE_RATE / (1 - base_rate))
    stem_ids = (
        pc.binary_slice(words, 0, 4 * _STEM_LENGTH)
        .dictionary_encode()
        .indices.to_numpy()
    )
    clipped_log_ratio = log_ratio.clip(-3, 3)
    stem_boost = np.bincount(stem_ids, clipped_log_ratio)[stem_ids] - clipped_log_ratio
    prior_penalty = np.log(np.e + len(words) / _EXPECTED_TOXIC_WORDS)
    return (
        log_ratio
        + np.where(log_ratio > 0, stem_boost.clip(0, prior_penalty - 1), 0)
        - prior_penalty
    )


def _top_positive_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` of the largest positive values."""
    order = np.argsort(-values, kind="stable")[:k]
    return order[values[order] > 0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_calibration(margins: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, regularized towards a prior that uses only the top margin."""
    prior = np.append(np.zeros(_TOP_K_MARGINS - 1), [4.0, 0.0])
    # Logistic loss has curvature at most 1/4, so steps using this Hessian bound always descend.
    inverse_hessian = np.linalg.inv(margins.T @ margins / 4 + np.eye(len(prior)))
    weights, step = prior, np.ones(len(prior))
    while np.abs(step).max() > 1e-4:
        step = inverse_hessian @ (
            margins.T @ (is_toxic - _sigmoid(margins @ weights)) + prior - weights
        )
        weights = weights + step
    return weights
