"""Sentence-level toxicity scoring with a string-kernel support vector machine (SVM).

A sentence's margin is the maximum of its word margins, which the SVM computes against Nystrom landmarks using
the subsequence kernel. Each distinct word is therefore evaluated once, and harmless words can't outweigh an insult.
A document is scored from its highest-margin sentences.

Labels may apply to sentences or whole documents. Every sentence of a clean text is clean, and a toxic text
has at least one toxic sentence. Training alternates between selecting each text's highest-margin sentences on
the executors and fitting the SVM to them, as in multiple-instance learning.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.measures import coalesce_zero
from fleetledger.llm import arrays
from fleetledger.llm.documents import materialize, text_or_empty
from fleetledger.llm.linear import fit_linear, logistic, sigmoid, squared_hinge
from fleetledger.llm.string_kernel import Landmarks
from fleetledger.llm.tasks import with_computed_columns
from fleetledger.session import work_scope

SENTENCE_TERMINATORS = b".!?"
# Longer words and sentences are split into chunks so that their length can't mask toxic content.
MAX_WORD_BYTES = 32
MAX_SENTENCE_WORDS = 32
# Number of highest-margin sentences per text used for training and scoring.
TOP_K_SENTENCES = 3

# Pseudo-count used to smooth each word's share of toxic occurrences.
_PRIOR_COUNT = 4
# Stem length. A word's evidence is pooled with that of its most predictive character n-gram, which its variants share.
_STEM_CHARS = 5
# The first pass treats a sentence as toxic if it has a word this many times as frequent in toxic texts as in clean
# ones or, if there are too few labels to show that, a word with this fraction of the top word's evidence.
_TELLING_RATIO, _TELLING_SHARE = 8, 0.7
# Later passes use a toxic text's top sentence only above this margin. Below it, the label is more likely wrong.
_PLAUSIBLE_MARGIN = -0.5
# Margins are clipped to this range, since more extreme values add no information.
_MARGIN_RANGE = (-1.0, 1.0)
# Prior standard deviation of the slope at each sentence rank. With few labels, the top sentence is weighted most.
_SLOPE_PRIORS = np.array([4.0, 1.0, 1.0])


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_texts`` caps the number of labelled texts per class. Training holds ``TOP_K_SENTENCES`` sentences per
    text and pass, with one feature per landmark. ``cost`` is the penalty for a margin violation. ``disguise_cost``
    is the penalty for a synthetic variant of a toxic sentence with a character inserted into its highest-margin word.
    """

    max_texts: int = 4000
    landmarks: int = 512
    passes: int = 4
    cost: float = 5.0
    disguise_cost: float = 0.2
    decay: float = 0.7
    power: int = 2


@dataclass(frozen=True)
class Sentences:
    """A batch of tokenized texts, with the offsets of each sentence's words and each text's sentences."""

    words: pa.Array
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    def worst(self, word_margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select each text's ``TOP_K_SENTENCES`` highest-margin sentences, in descending order.

        Return the index of each selected sentence's highest-margin word, and the per-text offsets.
        """
        margins = np.maximum.reduceat(word_margins, self.word_offsets[:-1])
        max_indices = np.flatnonzero(
            word_margins == np.repeat(margins, np.diff(self.word_offsets))
        )
        counts = np.minimum(np.diff(self.text_offsets), TOP_K_SENTENCES)
        sort_order = np.lexsort(
            [-margins, arrays.offsets_to_segment_ids(self.text_offsets)]
        )
        top_k = sort_order[arrays.concat_ranges(self.text_offsets[:-1], counts)]
        return max_indices[
            np.searchsorted(max_indices, self.word_offsets[top_k])
        ], arrays.lengths_to_offsets(counts)


def _split_long_segments(offsets: np.ndarray, max_length: int) -> np.ndarray:
    n_chunks = -(-np.diff(offsets) // max_length)
    return np.append(
        np.repeat(offsets[:-1], n_chunks)
        + max_length * arrays.concat_ranges(0, n_chunks),
        offsets[-1],
    )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at newlines and after words ending in a sentence terminator.

    Runs of three or more single-character tokens are merged into one word.
    """
    lines, line_offsets = arrays.flatten_list_array(pc.split_pattern(texts, "\n"))
    words, line_word_offsets = arrays.split_words(lines)
    data, byte_offsets = arrays.strings_to_buffers(words)
    is_single_char = np.pad(np.diff(byte_offsets) == 1, 2)
    merge_mask = (
        is_single_char[1:-2]
        & is_single_char[2:-1]
        & (is_single_char[:-3] | is_single_char[3:])
    )
    ends_sentence = (
        np.append(True, np.isin(data[byte_offsets[1:] - 1], list(SENTENCE_TERMINATORS)))
        & ~merge_mask
    )
    merge_mask[line_word_offsets], ends_sentence[line_word_offsets] = False, True
    boundaries = _split_long_segments(byte_offsets[~merge_mask], MAX_WORD_BYTES)
    while (is_continuation_byte := data[boundaries[:-1]] & 0xC0 == 0x80).any():
        boundaries[:-1] -= is_continuation_byte
    word_offsets = _split_long_segments(
        np.searchsorted(boundaries, byte_offsets[ends_sentence]), MAX_SENTENCE_WORDS
    )
    text_offsets = np.searchsorted(
        boundaries[word_offsets], byte_offsets[line_word_offsets[line_offsets]]
    )
    return Sentences(
        arrays.buffers_to_strings(data, boundaries), word_offsets, text_offsets
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove non-alphanumeric characters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")


def _memoize_margins(
    margin_fn: Callable[[pa.Array], pa.Array],
) -> arrays.MemoizedStringFunction:
    """Wrap ``margin_fn`` to accept raw words. Words with the same normalized form share one cached result."""
    cached_margin_fn = arrays.MemoizedStringFunction(margin_fn)
    return arrays.MemoizedStringFunction(
        lambda words: cached_margin_fn(_normalize_words(words))
    )


@dataclass(frozen=True)
class _Lexicon:
    """Seed scorer for the first pass: toxic words and the amount by which their evidence exceeds the threshold."""

    words: list[str]
    surplus: list[float]

    def margins(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, pa.array(self.words, pa.string()))
        return pa.array(self.surplus, pa.float64()).take(indices).fill_null(-1.0)


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM with one coefficient per landmark."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> pa.Array:
        """Return the margin of each normalized word. Positive values indicate toxicity."""
        return pa.array(
            (self.landmarks.project(words, self.coefficients) + self.bias).round(9)
        )

    def text_features(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps texts to a matrix of their top-k sentence margins."""
        margin_fn = _memoize_margins(self.margins)

        def extract_features(texts: pa.Array) -> np.ndarray:
            sentences = split_sentences(texts)
            margins = margin_fn(sentences.words).to_numpy()
            indices, offsets = sentences.worst(margins)
            matrix = np.full((len(texts), TOP_K_SENTENCES), _MARGIN_RANGE[0])
            matrix[np.arange(TOP_K_SENTENCES) < np.diff(offsets)[:, None]] = margins[
                indices
            ].clip(*_MARGIN_RANGE)
            return matrix

        return extract_features


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM and the logistic calibration that converts a text's top-k margins to a score."""

    machine: KernelMachine
    slopes: np.ndarray
    intercept: float


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    doc_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("toxic").cast("boolean").alias("toxic"))
    matched = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    toxic, clean = (
        matched.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_texts)
        for label in (True, False)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    return materialize(
        sample.groupBy("doc_id", "toxic").agg(F.max(text_or_empty()).alias("text"))
    )


def _count_word_contexts(sample: DataFrame) -> DataFrame:
    """Count each ``word``'s distinct preceding words in ``toxic`` and ``clean`` texts, so duplicates count once."""

    def extract_contexts(texts: pa.Array) -> list:
        sentences = split_sentences(texts)
        encoded = sentences.words.dictionary_encode()
        offsets = sentences.word_offsets[sentences.text_offsets]
        normalized = _normalize_words(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        previous_hashes = np.append(
            0, arrays.hash_strings(normalized).view(np.int64)[codes]
        )
        previous_hashes[offsets] = 0
        bigrams = pa.StructArray.from_arrays(
            [normalized.take(codes), previous_hashes[:-1]], ["word", "before"]
        )
        return [arrays.to_list_array(bigrams, offsets)]

    contexts = with_computed_columns(
        sample,
        F.col("text"),
        "uses array<struct<word: string, before: long>>",
        lambda: extract_contexts,
    )
    distinct = (
        contexts.select("toxic", F.inline("uses"))
        .filter(F.col("word") != "")
        .distinct()
    )
    return materialize(
        distinct.groupBy("word").agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )


def _build_lexicon(counts: DataFrame, max_words: int) -> _Lexicon:
    """Select the words from ``_count_word_contexts`` most associated with toxic texts.

    If any associations are statistically significant, only those words are kept.
    """
    totals = counts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    n_toxic, n_clean, n_words = (1 + (total or 0) for total in totals)
    smoothing = _PRIOR_COUNT / (n_toxic + n_clean)

    def log_ratio(toxic_count: Column, clean_count: Column) -> Column:
        return F.log1p(toxic_count / (smoothing * n_toxic)) - F.log1p(
            clean_count / (smoothing * n_clean)
        )

    def llr(toxic_count: Column, clean_count: Column) -> Column:
        """Return the log-likelihood ratio (LLR) against the null hypothesis that counts are independent of class."""
        rate = (toxic_count + clean_count) / (n_toxic + n_clean)
        return sum(
            coalesce_zero(n * F.log(n / (rate * total)))
            for n, total in [(toxic_count, n_toxic), (clean_count, n_clean)]
        )

    padded_word = F.concat(F.lit(" "), "word", F.lit(" "))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(padded_word) - _STEM_CHARS + 1, F.lit(1))
    )
    stems = F.array_distinct(
        F.transform(starts, lambda start: F.substring(padded_word, start, _STEM_CHARS))
    )
    word_counts = F.col("toxic"), F.col("clean")
    stem_counts = [
        F.sum(count).over(Window.partitionBy("stem")) for count in word_counts
    ]
    # Correct for multiple comparisons: chance alone can produce an LLR of up to the log of the vocabulary size.
    certainty = F.least(
        F.greatest(llr(*word_counts), llr(*stem_counts)) / math.log1p(n_words),
        F.lit(1.0),
    )
    measures = F.struct(
        certainty.alias("certainty"),
        ((log_ratio(*word_counts) + log_ratio(*stem_counts)) / 2).alias("evidence"),
    )
    by_stem = counts.withColumn("stem", F.explode(stems)).withColumn(
        "measures", F.when(log_ratio(*stem_counts) > 0, measures)
    )
    candidates = (
        by_stem.filter(log_ratio(*word_counts) > 0)
        .dropna()
        .groupBy("word")
        .agg(F.max("measures").alias("measures"))
    )
    top_rows = (
        candidates.orderBy(F.desc("measures"), "word")
        .select("word", "measures.*")
        .take(max_words)
    )
    threshold = (
        min(math.log(_TELLING_RATIO), _TELLING_SHARE * top_rows[0].evidence)
        if top_rows
        else 0.0
    )
    selected = [
        row
        for row in top_rows
        if row.evidence > threshold and row.certainty == top_rows[0].certainty
    ]
    return _Lexicon(
        [row.word for row in selected], [row.evidence - threshold for row in selected]
    )


def _select_training_sentences(
    sample: DataFrame, scorer: _Lexicon | KernelMachine
) -> tuple[Counter, Counter]:
    """Return counts of distinct toxic sentences and hard negatives, keyed by their highest-margin word."""

    def make_batch_fn() -> Callable[[pa.Array], list]:
        margin_fn = _memoize_margins(scorer.margins)

        def select_top_sentences(texts: pa.Array) -> list:
            sentences = split_sentences(texts)
            margins = margin_fn(sentences.words).to_numpy()
            indices, offsets = sentences.worst(margins)
            sentence_ids = np.searchsorted(sentences.word_offsets, indices, "right") - 1
            joined = pc.binary_join(
                arrays.to_list_array(sentences.words, sentences.word_offsets).take(
                    sentence_ids
                ),
                " ",
            )
            columns = {
                "sentence": joined,
                "word": _normalize_words(sentences.words.take(indices)),
                "margin": margins[indices],
            }
            return [
                arrays.to_list_array(
                    pa.record_batch(columns).to_struct_array(), offsets
                )
            ]

        return select_top_sentences

    top_sentences = with_computed_columns(
        sample,
        F.col("text"),
        "worst array<struct<sentence: string, word: string, margin: double>>",
        make_batch_fn,
    )
    ranked = top_sentences.select(
        "toxic", F.posexplode("worst").alias("place", "worst")
    )
    likely_toxic = F.col("worst.margin") > F.when(
        F.col("place") == 0, _PLAUSIBLE_MARGIN
    ).otherwise(0.0)
    rows = set(
        ranked.filter(~F.col("toxic") | likely_toxic)
        .select("toxic", "worst.sentence", "worst.word")
        .collect()
    )
    return Counter(row.word for row in rows if row.toxic), Counter(
        row.word for row in rows if not row.toxic
    )


def _fit_svm(
    landmarks: Landmarks,
    toxic_counts: Counter,
    clean_counts: Counter,
    config: TrainingConfig,
) -> KernelMachine:
    """Fit the SVM. Sentences with the same top word have identical features, so they form one weighted example."""
    examples = [
        (word, False, config.cost * count) for word, count in clean_counts.items()
    ]
    for word, count in toxic_counts.items():
        obfuscations = [f"{word[:i]}0{word[i:]}" for i in range(1, len(word))]
        examples += [
            (variant, True, config.disguise_cost * count / len(obfuscations))
            for variant in obfuscations
        ]
        examples.append((word, True, config.cost * count))
    words, is_toxic, costs = zip(*sorted(examples))
    nystrom_map = landmarks.nystrom_map()
    features = landmarks.project(pa.array(words), nystrom_map.astype(np.float32))
    weights, bias = fit_linear(
        features, np.array(is_toxic), np.array(costs), squared_hinge
    )
    return KernelMachine(landmarks, nystrom_map @ weights, bias)


def _find_hard_negatives(
    clean_counts: Counter, svm: KernelMachine, max_words: int
) -> list[str]:
    """Return the words from clean sentences with the highest count-weighted loss, excluding existing landmarks."""
    words = sorted(clean_counts.keys() - {"", *svm.landmarks.words})
    margins = svm.margins(pa.array(words, pa.string())).to_numpy()
    losses = squared_hinge(-margins)[0] * [clean_counts[word] for word in words]
    return [words[i] for i in np.argsort(-losses, kind="stable")[:max_words]]


def _calibrate(svm: KernelMachine, sample: DataFrame) -> ToxicityModel:
    def make_batch_fn() -> Callable[[pa.Array], list]:
        extract_features = svm.text_features()
        return lambda texts: [extract_features(texts).tolist()]

    featurized = with_computed_columns(
        sample, F.col("text"), "features array<double>", make_batch_fn
    )
    rows = sorted(featurized.select("toxic", "features").collect())
    labels = np.array([row.toxic for row in rows], bool)
    weights = len(rows) / (2 * np.bincount(labels)[labels.astype(int)])
    slopes, intercept = fit_linear(
        np.array([row.features for row in rows]) * _SLOPE_PRIORS,
        labels,
        weights,
        logistic,
    )
    return ToxicityModel(svm, slopes * _SLOPE_PRIORS, intercept)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the sentences or documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``config.max_texts`` texts per class are sampled by a hash of the id. Null ids and labels are
    ignored, an id with both labels is treated as toxic, and duplicate ids count once. If a class is missing
    or no word is associated with the toxic class, the returned model scores every text 0.5.
    """
    with work_scope(docs.sparkSession):
        sample = _sample_labelled_texts(docs, labels, config.max_texts)
        # Up to half of the landmarks come from the seed lexicon. The rest are hard negatives.
        lexicon = _build_lexicon(_count_word_contexts(sample), config.landmarks // 2)
        if not lexicon.words or sample.filter(~F.col("toxic")).isEmpty():
            return ToxicityModel(
                KernelMachine(Landmarks([]), np.zeros(0), 0.0),
                np.zeros(TOP_K_SENTENCES),
                0.0,
            )
        words, svm, clean_counts = lexicon.words, None, Counter([""])
        for passes_left in range(config.passes, 0, -1):
            toxic_counts, hard_negative_counts = _select_training_sentences(
                sample, svm or lexicon
            )
            clean_counts |= hard_negative_counts
            if svm:
                words = words + _find_hard_negatives(
                    clean_counts, svm, (config.landmarks - len(words)) // passes_left
                )
            svm = _fit_svm(
                Landmarks(words, config.decay, config.power),
                toxic_counts,
                clean_counts,
                config,
            )
        return _calibrate(svm, sample)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of toxicity based on the text alone, assuming equal class priors.

    Long texts are not truncated. Null or empty text gets the same score as text with only clean sentences.
    Rows are scored independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    An existing ``score`` column is replaced.
    """

    def make_batch_fn() -> Callable[[pa.Array], list]:
        extract_features = model.machine.text_features()
        return lambda texts: [
            sigmoid(extract_features(texts) @ model.slopes + model.intercept).round(9)
        ]

    return with_computed_columns(docs, text_or_empty(), "score double", make_batch_fn)
