"""Secret detection using regex patterns and a compression-based novelty score.

An identifier or placeholder next to a keyword like "password" mostly repeats the surrounding code
and common identifiers, so it adds few bytes when Zstandard is primed with both. A real key has
no such matches, and its compressed size is close to its length.
"""

import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, struct

from tallymart.llm.batches import aggregate_counts, with_computed_columns

# Patterns that are always reported, each with the minimum length of its capture group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "novel")

# A sensitive context starts at one of these keywords, a URL username or a well-known key prefix.
SENSITIVE_WORDS = (
    "auth|authorization|bearer|cookie|credential|key|pass|passphrase|passwd|password|private|pwd"
    "|salt|secret|session|signature|token"
)
URL_USER_PATTERN = r"://[^\s:/@]+:"
KEY_PREFIX_PATTERN = (
    r"\b(?:gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|sk-|AIza|eyJ)"
)
PRIVATE_KEY_HEADER = "PRIVATE KEY-----"
# Identifier and placeholder parts that are common in code, regardless of the corpus.
COMMON_IDENTIFIERS = (
    "access account address admin api application authentication authorization bearer changeme"
    " client config configuration connection context credentials current database default"
    " development dummy encryption environment example file from generate get handler header here"
    " identifier insert key load local manager name options parameter password path placeholder"
    " private process.env. production provider public read refresh replace request response"
    " sample secret server service session settings signing storage string test token user value"
    " variable with access_token client_secret private_key secret_key your_api_key_here"
    " 0123456789 abcdefghijklmnopqrstuvwxyz"
)

REDACTION_MARKER = "[SECRET]"
MIN_LENGTH = 12
# Six bits per character, the entropy of random base64, which cannot be compressed further.
MIN_NOVELTY = 0.75
# In characters: the maximum gap from a keyword to a secret, and the context window on each side.
REACH, SURROUNDINGS = 40, 512

_COMPILED_SECRET_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in SECRET_PATTERNS.items()
}
_SENSITIVE_CONTEXT_PATTERN = re.compile(
    rf"(?i:(?<![a-z])(?:api)?(?:{SENSITIVE_WORDS})s?)(?![a-z])"
    rf"|(?:{SENSITIVE_WORDS.title()})s?(?![a-z])|{URL_USER_PATTERN}|(?={KEY_PREFIX_PATTERN})",
    re.ASCII,
)
_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.!#$%^*~-]*[A-Za-z0-9+/_-]=*"
)
_PLAIN_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+")
_KEY_BODY_PATTERN = re.compile(
    PRIVATE_KEY_HEADER + r"\s+([A-Za-z0-9+/=]{16,}(?:\s*\n[A-Za-z0-9+/=]+)*)"
)
# Texts that don't match this prefilter cannot yield a span, so they skip the slower regexes above.
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in SECRET_PATTERNS.values()),
        rf"(?i:{SENSITIVE_WORDS})[sS]?(?:[^a-z]|$)",
        URL_USER_PATTERN,
        KEY_PREFIX_PATTERN,
        PRIVATE_KEY_HEADER,
    ]
)


class Span(NamedTuple):
    """A secret's code point offsets (end exclusive) and its compressed bytes per character."""

    kind: str
    start: int
    end: int
    novelty: float


def scan_secrets(
    docs: DataFrame, identifiers: bytes | None = None, min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Add or replace ``spans``: the detected secrets, ordered by start, then ``SECRET_KINDS``.

    ``SECRET_PATTERNS`` matches are always reported, leftmost and non-overlapping within a kind.
    Any other string in a sensitive context is reported as ``novel`` if it adds at least
    ``min_novelty`` compressed bytes per character. ``identifiers`` defaults to the result of
    :func:`build_identifier_dictionary` on ``docs``.

    All rows are scanned, including duplicates and null ids. Null or empty text has no spans.
    """
    identifiers = (
        build_identifier_dictionary(docs) if identifiers is None else identifiers
    )

    def scan_batch(texts: pa.Array) -> list[list[list[Span]]]:
        spans_by_row = {
            row: spans for row, _, spans in _scan(texts, identifiers, min_novelty)
        }
        return [[spans_by_row.get(row, []) for row in range(len(texts))]]

    schema = (
        "spans array<struct<kind: string, start: long, end: long, novelty: double>>"
    )
    return with_computed_columns(docs, scan_batch, schema)


def redact_secrets(
    docs: DataFrame,
    identifiers: bytes | None = None,
    min_novelty: float = MIN_NOVELTY,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each span found by :func:`scan_secrets` with ``marker``, merging overlapping spans.

    All rows and other columns are preserved, and null text stays null.
    """
    identifiers = (
        build_identifier_dictionary(docs) if identifiers is None else identifiers
    )

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        redacted = [None] * len(texts)
        for row, text, spans in _scan(texts, identifiers, min_novelty):
            segments, cursor = [], 0
            for span in spans:
                if span.start >= cursor:
                    segments.append(text[cursor : span.start])
                cursor = max(cursor, span.end)
            redacted[row] = marker.join([*segments, text[cursor:]])
        return [redacted]

    packed = with_computed_columns(
        docs.select("text", struct("*").alias("row")), redact_batch, "new string"
    )
    row = col("row").withField("text", coalesce("new", "row.text"))
    return packed.select(row.alias("row")).select("row.*")


def build_identifier_dictionary(docs: DataFrame, size: int = 2_000) -> bytes:
    """Build a compression dictionary of the top ``size`` identifier parts by document frequency.

    Only texts that pass the prefilter are counted. Parts contain only letters, so a frequently
    leaked key does not end up in the dictionary.
    """

    def count_parts(texts: pa.Array) -> list[list]:
        doc_freq = Counter()
        for _, text in _prefilter_texts(texts):
            doc_freq.update(
                set(re.findall(r"(?<![a-z0-9])[A-Za-z][a-z]{3,11}(?![a-z0-9])", text))
            )
        return [list(doc_freq), list(doc_freq.values())]

    part_counts = aggregate_counts(docs, count_parts, "part string, texts long").filter(
        "texts > 1"
    )
    top_parts = part_counts.orderBy(desc("texts"), "part").limit(size).collect()
    return " ".join(row.part for row in reversed(top_parts)).encode()


class NoveltyScorer:
    """Scores candidate secrets using a Zstandard compressor with a dictionary of identifiers."""

    def __init__(self, identifiers: bytes):
        common = COMMON_IDENTIFIERS.replace(" ", "_")
        content = identifiers + f" {common.upper()} {common.title()} {common}".encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            19, dictionary, write_content_size=False
        )
        # Padding keeps short inputs from being stored raw and absorbs the code table overhead.
        self._lead_in = string.printable + common[::-1]

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that ``text[start:end]`` adds to its context.

        Other occurrences are removed from the context so that a repeated secret is still detected.
        """
        candidate = text[start:end]
        context = (
            text[max(start - SURROUNDINGS, 0) : start],
            text[end : end + SURROUNDINGS],
        )
        before, after = (side.replace(candidate, "") for side in context)
        added_bytes = self._size(before + candidate + after) - self._size(
            before + after
        )
        return added_bytes / len(candidate)

    def _size(self, text: str) -> int:
        return len(
            self._compressor.compress(f"{self._lead_in}{text}{self._lead_in}".encode())
        )


def find_secrets(text: str, scorer: NoveltyScorer, min_novelty: float) -> list[Span]:
    """Return the sorted secret spans in a single text."""
    spans, covered = [], np.zeros(len(text), bool)
    for kind, (pattern, min_length) in _COMPILED_SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                spans.append(
                    Span(kind, *match.span(), scorer.novelty(text, *match.span(1)))
                )
                covered[match.start() : match.end()] = True
    for start, end in set(_iter_candidate_spans(text)):
        if not covered[start:end].all():
            novelty = scorer.novelty(text, start, end)
            if novelty >= min_novelty:
                spans.append(Span("novel", start, end, novelty))
    return sorted(
        spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind), span.end)
    )


def _iter_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of private key bodies and of long strings in a sensitive context.

    A string must start within ``REACH`` characters of the context match, on the same line.
    Plain words are skipped unless they follow a quote or an equals sign.
    """
    yield from (body.span(1) for body in _KEY_BODY_PATTERN.finditer(text))
    cursor = 0
    for context in _SENSITIVE_CONTEXT_PATTERN.finditer(text):
        window = text[context.end() : context.end() + REACH].partition("\n")[0]
        cursor = max(cursor, context.end())
        while prefix_match := _CANDIDATE_PATTERN.search(
            text, cursor, context.end() + len(window)
        ):
            match = _CANDIDATE_PATTERN.match(text, prefix_match.start())
            start, cursor = match.span()
            is_prose = (
                _PLAIN_WORD_PATTERN.fullmatch(match[0])
                and text[start - 1] not in "\"'="
            )
            if cursor - start >= MIN_LENGTH and not is_prose:
                yield start, cursor


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _scan(
    texts: pa.Array, identifiers: bytes, min_novelty: float
) -> Iterator[tuple[int, str, list[Span]]]:
    scorer = NoveltyScorer(identifiers)
    for row, text in _prefilter_texts(texts):
        if spans := find_secrets(text, scorer, min_novelty):
            yield row, text, spans
