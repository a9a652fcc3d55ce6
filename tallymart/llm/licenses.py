"""License notice detection by diagonal voting, using only DataFrame functions.

Each word n-gram shared by a document and a template votes for a diagonal: its position in the
document minus its offset in the template. A verbatim notice puts all its votes on one diagonal,
and an inserted or deleted word shifts the remaining votes to an adjacent one.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tallymart.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from tallymart.sources.scans import constant_rows

# Matches runs of non-alphanumeric ASCII characters. A-Z must be lowercased first.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 200_000

_DOCUMENT_COLUMNS = ("doc_id", "version", "n_words")
_TEMPLATE_COLUMNS = ("template", "label", "length", "min_similarity")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_PHRASES + NOTICES,
    gram: int = 3,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and sorted array of verified ``spans``.

    Each span has ``first_word`` and ``last_word`` (zero-based), the ``template`` index, its
    ``label`` and a ``similarity``: the number of template words covered by matching n-grams of
    ``gram`` words, divided by the greater of the template and span lengths. Spans may overlap.

    Matching ignores ASCII case and punctuation. A null or empty text has no words and no spans.
    Rows are deduplicated by id and text, even when the id is null, and other columns are ignored.
    Texts are read once and never shuffled.
    """
    template_words = [_tokenize_template(template.text) for template in templates]
    if (
        gram < 1
        or not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"need a positive gram and templates of 1 to {MAX_TEMPLATE_WORDS} words"
        )
    widths = sorted({min(gram, len(words)) for words in template_words})
    template_grams = _build_template_grams(
        docs.sparkSession, templates, template_words, widths
    )
    bands = _merge_diagonals(_match_grams(docs, template_grams, widths))
    max_length = greatest("length", col("last_word") - col("first_word") + 1)
    scored = bands.withColumn("similarity", size("confirmed") / max_length)
    span = struct("first_word", "last_word", "template", "label", "similarity")
    accepted_span = when(col("similarity") >= col("min_similarity"), span)
    spans = sort_array(collect_list(accepted_span)).alias("spans")
    return scored.groupBy(*_DOCUMENT_COLUMNS).agg(spans).drop("version")


def _tokenize_template(text: str) -> list[str]:
    lowercased = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [word for word in re.split(SEPARATOR_PATTERN, lowercased) if word]


def _gram_hash(words_col: str, position_col: str, width: int) -> Column:
    return xxhash64(
        *(get(words_col, col(position_col) + offset) for offset in range(width))
    )


def _own_gram_hash(words_col: str, position_col: str, widths: Sequence[int]) -> Column:
    """Hash an n-gram at the template's n-gram width, which is smaller for very short templates."""
    hashes = (
        when(col("width") == width, _gram_hash(words_col, position_col, width))
        for width in widths
    )
    return coalesce(*hashes)


def _build_template_grams(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_words: Sequence[list[str]],
    widths: Sequence[int],
) -> DataFrame:
    records = (
        {
            "template": index,
            "label": template.label,
            "length": len(words),
            "min_similarity": float(template.min_similarity),
            "width": min(len(words), widths[-1]),
            "wording": " ".join(words),
        }
        for index, (template, words) in enumerate(zip(templates, template_words))
    )
    offsets = explode(sequence(lit(0), col("length") - col("width")))
    tokenized = constant_rows(spark, records).withColumn(
        "wording", split("wording", " ")
    )
    return tokenized.withColumn("offset", offsets).select(
        *_TEMPLATE_COLUMNS,
        "width",
        "offset",
        _gram_hash("wording", "offset", widths[0]).alias("opening"),
        _own_gram_hash("wording", "offset", widths).alias("gram"),
        F.slice("wording", col("offset") + 1, col("width")).alias("expected"),
    )


def _match_grams(
    docs: DataFrame, template_grams: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return one row per n-gram match. Position 0 always emits a row so no document is dropped."""
    text = coalesce("text", lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = array_remove(split(lowercased, SEPARATOR_PATTERN), "").alias("words")
    tokenized = docs.select("doc_id", xxhash64(text).alias("version"), words)
    positions = explode(sequence(lit(0), greatest(size("words") - widths[0], lit(0))))
    join_condition = (_gram_hash("words", "place", widths[0]) == col("opening")) & (
        _own_gram_hash("words", "place", widths) == col("gram")
    )
    actual_words = F.slice("words", col("place") + 1, col("width"))
    offsets = sequence("offset", col("offset") + col("width") - 1)
    return (
        tokenized.withColumn("place", positions)
        .join(broadcast(template_grams), join_condition, "left")
        .filter(isnotnull("template") | (col("place") == 0))
        .select(
            "doc_id",
            "version",
            size("words").cast("long").alias("n_words"),
            *_TEMPLATE_COLUMNS,
            (col("place") - col("offset")).alias("diagonal"),
            col("place").cast("long").alias("first_word"),
            (col("place") + col("width") - 1).cast("long").alias("last_word"),
            when(actual_words == col("expected"), offsets).alias("confirmed"),
        )
    )


def _merge_diagonals(matches: DataFrame) -> DataFrame:
    """Merge nearby diagonals into one row per band.

    ``confirmed`` holds the offsets of the template words verified by string comparison. The
    maximum gap between diagonals is half the number of template words allowed to be missing, so
    diagonals of exact-match templates are never merged.
    """
    aggregations = (
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        array_distinct(flatten(collect_set("confirmed"))).alias("confirmed"),
    )
    diagonals = matches.groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal").agg(
        *aggregations
    )
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("template", "diagonal")
    max_gap = col("length") * (1 - col("min_similarity")) / 2
    continues_band = (lag("template").over(window) == col("template")) & (
        col("diagonal") - lag("diagonal").over(window) <= max_gap
    )
    with_band_starts = diagonals.withColumn("opens", ~continues_band.eqNullSafe(True))
    with_band_ids = with_band_starts.withColumn("band", count_if("opens").over(window))
    return with_band_ids.groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band").agg(
        *aggregations
    )
