"""Queries that run each operator with production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``conversations`` (conv_id, turn, role, text) and ``embeddings``
(vec_id, embedding), each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from tallymart.llm.chat import format_chats
from tallymart.llm.decontamination import flag_contamination
from tallymart.llm.jaccard import jaccard_join
from tallymart.llm.license_templates import BASE_PHRASES, NOTICES
from tallymart.llm.licenses import scan_licenses
from tallymart.llm.lm_scoring import score_texts
from tallymart.llm.mixing import mix_sources
from tallymart.llm.neighbours import build_index, search
from tallymart.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tallymart.llm.token_counts import count_tokens
from tallymart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# DuckDB reference implementation of similar_documents. Only suitable for small tables.
SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 1) + 1),
        lambda place: array_to_string(words[place:place + 2], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds`` split by id hash."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding a 20% holdout set."""
    return train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(5))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join(docs, width=3, threshold=0.9, count_links=False)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles of every conversation and render it as training text."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn(
        "assistant_spans", _format_struct_array(col("assistant_spans"), "start", "end")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only the three ``BASE_PHRASES``.
    ``score`` is the maximum similarity across all spans.
    """
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), BASE_PHRASES + NOTICES
    )
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        zeroifnull(array_max("spans.similarity")).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.withColumn(
        "tiles", _format_struct_array(col("tiles"), "item_word", "doc_word", "length")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("cues", ",").alias("cues"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors, k=5), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-pattern spans."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(
            _format_struct_array(
                filter_spans(*SECRET_PATTERNS), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_struct_array(col("spans"), "kind", "start", "end").alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the documents."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out(10))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a shuffled corpus of the same size, weighting sources by square root of size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def _format_struct_array(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a single string, such as ``3:7,12:20``."""
    entries = transform(
        structs, lambda entry: concat_ws(":", *(entry[f] for f in fields))
    )
    return array_join(entries, ",")
