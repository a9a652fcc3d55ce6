"""Toxicity scoring on deobfuscated text.

A cue is a word or word prefix, weighted by its contribution to the log odds of toxicity.
The classifier is a logistic regression on a text's top word weights and its length, so an
ambiguous word needs supporting cues, while an unambiguous insult is sufficient in any text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    log,
    struct,
    xxhash64,
    zeroifnull,
)

from tallymart.llm.batches import (
    distinct,
    group_values_by_row,
    aggregate_counts,
    with_computed_columns,
)
from tallymart.llm.deobfuscation import Decoder, train_decoder
from tallymart.llm.words import tokenize_alphanumeric, build_shingle_sets
from tallymart.sources.scratch import materialize

# Prefixes of these lengths are also cues, so that unseen forms of a word still match.
STEM_LENGTHS = (4, 5, 6, 7)
# Number of top word weights per text used as classifier features.
NUM_TOP_WORDS = 3
# Prior on the number of candidate cues that are truly associated with toxicity.
EXPECTED_CUES = 30
# Cue weights below this are treated as noise.
MIN_WEIGHT = 0.1
# A cue with at least this toxic rate is sufficient on its own.
DECISIVE_SHARE = 0.97
# The fit is regularized towards this prior: toxicity is rare and only the top word matters.
PRIOR_COEFFICIENTS = np.array([-4.0, 1.0, *[0.0] * NUM_TOP_WORDS])
PRIOR_STRENGTH = 0.3
MAX_ITERATIONS = 25


class ToxicityModel(NamedTuple):
    """The decoder, the cues with their weights and score floors, and the regression coefficients.

    Text length is capped at the ``longest`` training example to avoid extrapolating.
    """

    decoder: Decoder
    cues: pa.Array
    weights: np.ndarray
    floors: np.ndarray
    coefficients: np.ndarray
    longest: int


class _CueCounts(NamedTuple):
    """Total and toxic counts per cue, the base rate (``usual``) and candidate count (``tried``)."""

    texts: np.ndarray
    toxic: np.ndarray
    usual: float
    tried: int

    def shares(self) -> np.ndarray:
        return (self.toxic + self.usual) / (self.texts + 1)

    def weights(self) -> np.ndarray:
        """Return each cue's log odds ratio, scaled by the probability that it is not noise."""
        non_toxic = self.texts - self.toxic
        toxic_rates = self.shares()
        log_lr = self.toxic * np.log(self.toxic / self.texts / self.usual)
        log_lr += non_toxic * np.log(
            np.maximum(non_toxic, 1) / self.texts / (1 - self.usual)
        )
        odds_ratio = toxic_rates / (1 - toxic_rates) * (1 - self.usual) / self.usual
        weights = np.log(odds_ratio) / (
            1 + self.tried / EXPECTED_CUES * np.exp(-log_lr)
        )
        return np.where(weights >= MIN_WEIGHT, weights, 0.0)

    def without_one(self, is_toxic: bool) -> "_CueCounts":
        """Return leave-one-out counts, removing one example with this label where a cue has one."""
        toxic = self.toxic - is_toxic
        return self._replace(texts=np.maximum(self.texts - 1, toxic), toxic=toxic)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 2_000,
) -> ToxicityModel:
    """Train the character model on all texts and learn the cues from the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The classifier is fitted on at most
    ``max_examples`` labels, sampled by id hash, using the ``max_cues`` cues most associated with
    toxicity. Null ids and labels are ignored, and an id with conflicting labels is toxic.
    Examples are deduplicated by id, and near-duplicates are removed because their shared rare
    words would become spurious cues. Without toxic examples, nothing is classified as toxic.
    """
    decoder = train_decoder(docs)
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    restored = deobfuscate_texts(examples, decoder)
    examples = materialize(
        restored.select("doc_id", "toxic", col("restored").alias("text"))
    )
    examples = examples.join(
        broadcast(_find_near_duplicates(examples)), "doc_id", "left_anti"
    )
    cues, counts = _select_top_cues(examples, max_cues)

    def featurize_class(is_toxic: bool) -> DataFrame:
        # Use leave-one-out weights so that each example is featurized like an unseen text.
        weights = counts.without_one(is_toxic).weights()

        def featurize(texts: pa.Array) -> list:
            top_weights, lengths, *_ = _compute_top_word_weights(texts, cues, weights)
            return [list(top_weights), lengths]

        class_df = examples.filter(col("toxic") == is_toxic)
        return with_computed_columns(
            class_df, featurize, "witnesses array<double>, length long"
        ).drop("text")

    training = (
        featurize_class(True).union(featurize_class(False)).toArrow().sort_by("doc_id")
    )
    top_weights = (
        pc.list_flatten(training["witnesses"]).to_numpy().reshape(-1, NUM_TOP_WORDS)
    )
    lengths = training["length"].to_numpy()
    coefficients = _fit_regression(
        _build_features(top_weights, lengths), training["toxic"].to_numpy()
    )
    weights = counts.weights()
    toxic_rates = counts.shares()
    floors = np.where(toxic_rates >= DECISIVE_SHARE, toxic_rates, 0.0)
    has_weight = weights > 0
    cue_params = cues.filter(has_weight), weights[has_weight], floors[has_weight]
    return ToxicityModel(
        decoder, *cue_params, coefficients, int(lengths.max(initial=0))
    )


def deobfuscate_texts(docs: DataFrame, decoder: Decoder) -> DataFrame:
    """Add or replace ``restored``, the lowercased text with obfuscated words decoded."""
    decoder_bc = docs.sparkSession.sparkContext.broadcast(decoder)
    return with_computed_columns(
        docs, lambda texts: [decoder_bc.value.restore(texts)], "restored string"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the deobfuscated text is toxic, and its matched ``cues``.

    Scores depend only on the text, so duplicate rows and rows without an id are scored too, and
    identical texts get identical scores. Null or empty text scores like any text without cues.
    Existing ``score`` and ``cues`` columns are replaced.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        decoder, cues, weights, floors, coefficients, max_length = model_bc.value
        top_weights, lengths, rows, cue_ids = _compute_top_word_weights(
            decoder.restore(texts), cues, weights
        )
        score = _predict_probability(
            _build_features(top_weights, np.minimum(lengths, max_length)), coefficients
        )
        np.maximum.at(score, rows, floors[cue_ids])
        return [score, group_values_by_row(rows, cues.take(cue_ids), len(texts))]

    return with_computed_columns(docs, score_batch, "score double, cues array<string>")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _iter_cue_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their ``prefix*`` forms per stem length (null for short words)."""
    vocabulary = vocabulary.cast(pa.string())
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _distinct_text_cue_pairs(
    rows: np.ndarray, cue_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, cue id) pairs, excluding negative cue ids."""
    pairs = distinct((rows << 32 | cue_ids)[cue_ids >= 0])
    return pairs >> 32, pairs.astype(np.int32)


def _compute_top_word_weights(
    texts: pa.Array, cues: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's top word weights and word count, and the (row index, cue id) pairs.

    A word takes the highest weight among its cues, and every occurrence counts separately.
    """
    words = tokenize_alphanumeric(texts)
    forms = _iter_cue_forms(words.vocabulary)
    form_cue_ids = np.stack(
        [pc.index_in(form, cues).fill_null(-1).to_numpy() for form in forms]
    )
    weights = np.append(weights, 0.0)
    best_cue_ids = np.choose(weights[form_cue_ids].argmax(axis=0), form_cue_ids)
    has_weight = (weights[best_cue_ids] > 0)[words.codes]
    rows = words.rows[has_weight]
    cue_ids = best_cue_ids[words.codes[has_weight]]
    sorted_weights = weights[cue_ids][np.lexsort((-weights[cue_ids], rows))]
    ranks = np.arange(len(rows)) - rows.searchsorted(rows)
    top_weights = np.zeros((len(texts), NUM_TOP_WORDS))
    is_top = ranks < NUM_TOP_WORDS
    top_weights[rows[is_top], ranks[is_top]] = sorted_weights[is_top]
    return (
        top_weights,
        np.bincount(words.rows, minlength=len(texts)),
        *_distinct_text_cue_pairs(rows, cue_ids),
    )


def _build_features(top_weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, the top word weights and a length penalty."""
    length_penalty = -np.log1p(lengths) * np.minimum(top_weights[:, 0], 1)
    return np.column_stack([np.ones(len(lengths)), top_weights, length_penalty])


def _count_cues(texts: pa.Array, toxic: pa.Array) -> list[pa.Array]:
    words = tokenize_alphanumeric(texts)
    is_toxic = toxic.to_numpy(zero_copy_only=False)
    counts_by_form = []
    for form in _iter_cue_forms(words.vocabulary):
        encoded = form.dictionary_encode()
        rows, cue_ids = _distinct_text_cue_pairs(
            words.rows, encoded.indices.fill_null(-1).to_numpy()[words.codes]
        )
        occurrences = (cue_ids, cue_ids[is_toxic[rows]])
        counts = (
            np.bincount(ids, minlength=len(encoded.dictionary)) for ids in occurrences
        )
        counts_by_form.append([encoded.dictionary, *map(pa.array, counts)])
    return [pa.concat_arrays(column) for column in zip(*counts_by_form)]


def _find_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return the ids that share any of four MinHash sketches with a lower id of the same label."""

    def compute_sketches(texts: pa.Array) -> list[list[list[bytes]]]:
        shingle_sets = build_shingle_sets(texts, 5)
        return [
            [
                [hashes[hashes % 4 == n][:3].tobytes() for n in range(4)]
                for hashes in shingle_sets
            ]
        ]

    sketched = with_computed_columns(
        examples, compute_sketches, "sketches array<binary>"
    )
    doc_sketches = sketched.select(
        "doc_id", "toxic", explode("sketches").alias("sketch")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "sketch"))
    doc_sketches = doc_sketches.filter(F.length("sketch") > 0).withColumn(
        "first", min_doc_id
    )
    return materialize(doc_sketches.filter("doc_id != first").select("doc_id"))


def _select_top_cues(examples: DataFrame, max_cues: int) -> tuple[pa.Array, _CueCounts]:
    """Return the cues most associated with toxicity by log-likelihood ratio, with their counts."""
    counts = aggregate_counts(
        examples, _count_cues, "cue string, texts long, toxic long", col("toxic")
    )
    counts = materialize(counts.filter("texts > 1"))
    num_cues, texts, toxic = (
        counts.agg(count("*"), F.sum("texts"), F.sum("toxic")).fillna(0).first()
    )
    toxic_rate = col("toxic") / col("texts")
    base_rate = (toxic + 0.5) / (texts + 1)
    log_lr = col("toxic") * log(toxic_rate / base_rate) + zeroifnull(
        (col("texts") - col("toxic")) * log((1 - toxic_rate) / (1 - base_rate))
    )
    eligible = counts.filter(
        (col("toxic") > 1) & (toxic_rate > base_rate + (1 - base_rate) / 3)
    )
    top_cues = eligible.orderBy(log_lr.desc(), "cue").limit(max_cues).toArrow()
    count_arrays = (top_cues[name].to_numpy() for name in ("texts", "toxic"))
    return top_cues["cue"].combine_chunks(), _CueCounts(
        *count_arrays, base_rate, num_cues
    )


def _predict_probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this rounds identical rows the same way, so their scores match.
    return np.exp(-np.logaddexp(0, -(features * coefficients).sum(axis=1)))


def _loss(
    features: np.ndarray,
    is_toxic: np.ndarray,
    prior: np.ndarray,
    coefficients: np.ndarray,
) -> float:
    log_loss = np.logaddexp(
        0, np.where(is_toxic, -1, 1) * (features @ coefficients)
    ).sum()
    return log_loss + PRIOR_STRENGTH / 2 * np.square(coefficients - prior).sum()


def _fit_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit with damped Newton steps, dropping features that get a negative coefficient."""
    is_active = np.ones(len(PRIOR_COEFFICIENTS), bool)
    while True:
        inputs = features * is_active
        prior = PRIOR_COEFFICIENTS * is_active
        coefficients = prior
        for _ in range(MAX_ITERATIONS):
            probability = _predict_probability(inputs, coefficients)
            gradient = inputs.T @ (is_toxic - probability) + PRIOR_STRENGTH * (
                prior - coefficients
            )
            hessian = inputs.T * (probability * (1 - probability)) @ inputs
            step = np.linalg.solve(
                hessian + PRIOR_STRENGTH * np.eye(len(is_active)), gradient
            )
            candidates = (coefficients + step / 2**halvings for halvings in range(8))
            coefficients = min(candidates, key=partial(_loss, inputs, is_toxic, prior))
        if coefficients[1:].min() >= 0:
            return coefficients
        is_active[1 + coefficients[1:].argmin()] = False
