"""Decode obfuscated words with a noisy-channel model.

The channel may replace a letter with a look-alike, repeat it, or put separators between letters.
Each observed character therefore has a few candidate decodings, and the Viterbi algorithm finds the
most likely path under the channel model and a character language model trained on the corpus.
"""

import math
import string
import unicodedata
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from tallymart.llm.batches import aggregate_counts
from tallymart.llm.words import tokenize_alphanumeric

# Maps each leetspeak character to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
# Channel costs in nats: a look-alike substitution, a doubled letter, a further repeat, a
# separator between single letters, and a look-alike kept as punctuation right before a letter.
SUBSTITUTION = 2.0
DOUBLING = 3.0
STRETCHING = 0.5
SPACING = 0.5
GLUED_SYMBOL = 5.0

# The language model predicts one of 32 symbols from the previous four within a word. The symbols
# are the word boundary, a to z, any digit, and four buckets for all other letters.
ORDER, SYMBOLS = 5, 32
BOUNDARY, DIGIT, FOREIGN = 0, 27, 28
# N-gram counts are hashed into a table of this prime size, regardless of corpus size.
NUM_HASH_SLOTS = 2_097_143
PRIOR_COUNT = 4.0
# Segments up to this length tend to recur, so each task caches their decodings.
MAX_CACHED_LENGTH = 64

_LEET = "".join(LEET_SUBSTITUTIONS)
# Match alphabetic scripts with one range. Unicode classes would make the regex fifty times slower.
_LETTERS = r"a-z\x{C0}-\x{1FFF}"
_WORDLIKE = f"[{_LETTERS}{_LEET}]"
_GAP = f"[^{_LETTERS}{_LEET}]"
_SINGLE = f"[{_LETTERS}0-9@$]"
_EDGE = f"[^{_LETTERS}0-9@$]"
_TRIPLE_LETTER_PATTERN = "|".join(
    3 * letter for letter in string.ascii_lowercase + "àáâäçèéêíîñóôößúûü"
)
_DOUBLE_LETTER_PATTERN = "|".join(2 * letter for letter in string.ascii_lowercase)
# Matches segments to decode: spaced-out letters, and words with a look-alike or many repeats.
_OBFUSCATED_PATTERN = (
    f"(?:^|{_EDGE}){_SINGLE}(?:{_GAP}{{1,3}}{_SINGLE}){{2,}}(?:{_EDGE}|$)"
    f"|{_WORDLIKE}*(?:[{_LEET}][a-z]|[a-z][0-9@]|{_TRIPLE_LETTER_PATTERN}|(?:{_DOUBLE_LETTER_PATTERN}){{3}}){_WORDLIKE}*"
    f"|[{_LETTERS}]+[$]{{1,2}}(?:{_GAP}|$)"
)


class Decoder:
    """A noisy-channel decoder backed by character n-gram counts."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts

    def __reduce__(self):
        return Decoder, (self._counts,)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts, replace NUL with a space, and decode obfuscated segments."""
        lowercased = pc.replace_substring(pc.utf8_lower(texts), "\0", " ")
        delimited = pc.replace_substring_regex(
            lowercased, _OBFUSCATED_PATTERN, "\0\\0\0"
        )
        restored = []
        for text in delimited.to_numpy(zero_copy_only=False):
            segments = text.split("\0")
            for index, segment in islice(enumerate(segments), 1, None, 2):
                decode = (
                    self._recall if len(segment) <= MAX_CACHED_LENGTH else self._decode
                )
                segments[index] = decode(segment)
            restored.append("".join(segments))
        return pa.array(restored, texts.type)

    @cached_property
    def _recall(self):
        return lru_cache(maxsize=2**14)(self._decode)

    @cached_property
    def _step(self):
        return lru_cache(maxsize=2**15)(self._transition)

    def _decode(self, observed: str) -> str:
        """Run Viterbi decoding, storing each context's minimum-cost path as a linked list."""
        paths = {BOUNDARY: (0.0, None)}
        for position in range(len(observed)):
            next_paths = {}
            for candidate, channel_cost in get_decoding_candidates(observed, position):
                for context, (cost, path) in paths.items():
                    next_context, model_cost = self._step(context, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (path, candidate)
            paths = next_paths
        best_context = min(
            paths, key=lambda context: paths[context][0] + self._step(context, " ")[1]
        )
        path, restored = paths[best_context][1], []
        while path:
            path, candidate = path
            restored.append(candidate)
        return "".join(reversed(restored))

    def surprise(self, text: str) -> float:
        """Return the negative log-likelihood of lowercase text under the character model, in nats."""
        context, total_cost = BOUNDARY, 0.0
        for character in text + " ":
            context, model_cost = self._step(context, character)
            total_cost += model_cost
        return total_cost

    def _transition(self, context: int, candidate: str) -> tuple[int, float]:
        """Return the next context and candidate cost, smoothing each n-gram order with the one below."""
        if not candidate:
            return context, 0.0
        symbol = _encode_symbol(candidate)
        if symbol == context == BOUNDARY:
            return BOUNDARY, 0.0
        gram = context * SYMBOLS + symbol
        probability = 1 / SYMBOLS
        for gram_slot, context_slot in _hash_slots(gram):
            context_count = float(self._counts[context_slot])
            gram_count = min(float(self._counts[gram_slot]), context_count)
            probability = (gram_count + PRIOR_COUNT * probability) / (
                context_count + PRIOR_COUNT
            )
        model_cost = -math.log(probability / (10 if symbol == DIGIT else 1))
        return (
            BOUNDARY if symbol == BOUNDARY else gram % SYMBOLS ** (ORDER - 1)
        ), model_cost


def train_decoder(docs: DataFrame) -> Decoder:
    """Train a decoder on the character n-gram counts of all unobfuscated words in the corpus."""
    gram_counts = aggregate_counts(docs, _count_grams, "gram long, count long")
    slots = explode(
        array(*(slot for pair in _hash_slots(col("gram")) for slot in pair))
    )
    slot_counts = (
        gram_counts.select(slots.alias("slot"), "count")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(NUM_HASH_SLOTS, np.float32)
    counts[slot_counts.column(0).to_numpy()] = slot_counts.column(1).to_numpy()
    return Decoder(counts)


def get_decoding_candidates(observed: str, position: int) -> list[tuple[str, float]]:
    """Return (decoding, channel cost) pairs for one character. An empty decoding deletes it."""
    character = observed[position]
    prev_chars = observed[max(position - 2, 0) : position]
    next_char = observed[position + 1 : position + 2]
    is_symbol_before_letter = (
        character in LEET_SUBSTITUTIONS
        and not character.isdigit()
        and next_char.isalpha()
    )
    candidates = [(character, GLUED_SYMBOL if is_symbol_before_letter else 0.0)]
    candidates += [
        (letter, SUBSTITUTION) for letter in LEET_SUBSTITUTIONS.get(character, "")
    ]
    if not character.isalnum() and character not in LEET_SUBSTITUTIONS:
        if (
            prev_chars
            and next_char
            and not unicodedata.category(character).startswith("M")
        ):
            candidates.append(("", SPACING))
    elif prev_chars.endswith(character):
        is_elongated = prev_chars == 2 * character or next_char == character
        candidates.append(("", STRETCHING if is_elongated else DOUBLING))
    return candidates


def _hash_slots(gram):
    """Yield the n-gram and context hash slots for each order. Accepts an integer or a Column."""
    for order in range(1, ORDER + 1):
        suffix = gram % SYMBOLS**order
        context = suffix - suffix % SYMBOLS
        yield (suffix * 16 + order) % NUM_HASH_SLOTS, (
            context * 16 + 8 + order
        ) % NUM_HASH_SLOTS


@lru_cache(maxsize=4096)
def _encode_symbol(character: str) -> int:
    return (
        int(_encode_symbols(character)[0])
        if unicodedata.category(character)[0] in "LNM"
        else BOUNDARY
    )


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    conditions = [
        code_points > ord("z"),
        code_points >= ord("a"),
        code_points >= ord("0"),
    ]
    return np.select(
        conditions,
        [FOREIGN + code_points % 4, code_points - ord("a") + 1, DIGIT],
        BOUNDARY,
    )


def _count_grams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = tokenize_alphanumeric(texts)
    is_plain = pc.invert(
        pc.match_substring_regex(
            words.vocabulary, rf"\d\D|\D\d|{_TRIPLE_LETTER_PATTERN}"
        )
    )
    plain_words = words.vocabulary.filter(is_plain)
    word_counts = np.bincount(words.codes)[is_plain.to_numpy(zero_copy_only=False)]
    padding = " " * (ORDER - 1)
    symbols = _encode_symbols(
        padding + padding.join(plain_words.to_numpy(zero_copy_only=False)) + " "
    )
    windows = np.lib.stride_tricks.sliding_window_view(symbols, ORDER)
    grams = (windows @ SYMBOLS ** np.arange(ORDER)[::-1])[
        (windows[:, -1] | windows[:, -2]) > 0
    ]
    encoded = pa.array(grams).dictionary_encode()
    weights = np.repeat(word_counts, pc.utf8_length(plain_words).to_numpy() + 1)
    return encoded.dictionary, np.bincount(encoded.indices.to_numpy(), weights).astype(
        np.int64
    )
