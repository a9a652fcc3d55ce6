"""Exact token counts from a compiled transducer, without materializing the tokens.

Texts are split into chunks that run through the transducer in lockstep. Each chunk produces a
state map from its possible entry states to the exit state and the number of tokens emitted. Maps
compose associatively, so a parallel prefix scan totals a text in a number of steps logarithmic in
its length, and one very long text has the same throughput as many short ones.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymart.llm.batches import distinct, with_computed_columns
from tallymart.llm.transducer import END_OF_TEXT, START_STATE, Transducer, read_rules

CHUNK_SIZE = 128
# Number of preceding characters used to predict a chunk's entry state.
WARMUP_LENGTH = 24
# Limit the tokenizer file size because its rules are broadcast.
MAX_TOKENIZER_BYTES = 2**26


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``n_bytes`` (UTF-8) and ``n_tokens`` columns.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers`` library's JSON format,
    and is read only on the driver. Counts match that library's with no special tokens added.
    As in that library, a special token that appears in the text counts as one token.

    All rows are counted, including duplicates and null ids. Null or empty text has zero bytes
    and zero tokens.
    """
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    transducer = Transducer(read_rules(path.read_text(encoding="utf-8")))
    # Python workers cache broadcasts across tasks, so the transducer's compiled state is reused.
    transducer_bc = docs.sparkSession.sparkContext.broadcast(transducer)

    def count_batch(texts: pa.Array) -> list:
        return [
            pc.binary_length(texts).cast(pa.int64()),
            compute_token_counts(transducer_bc.value, texts),
        ]

    return with_computed_columns(docs, count_batch, "n_bytes long, n_tokens long")


def compute_token_counts(
    transducer: Transducer, texts: pa.Array, chunk_size: int = CHUNK_SIZE
) -> np.ndarray:
    """Return the number of tokens in each text. The result does not depend on ``chunk_size``."""
    transducer.trim()
    chunks, last_chunks = _split_into_chunks(texts, chunk_size)
    transitions, emitted = _build_state_maps(transducer, chunks)
    # Prefix scan: after the round with stride d, a chunk's map covers the 2d chunks ending at it.
    for stride in (1 << power for power in range((len(transitions) - 1).bit_length())):
        entry_indices = transitions[:-stride]
        suffix_counts = np.take_along_axis(emitted[stride:], entry_indices, 1)
        emitted[stride:] = emitted[:-stride] + suffix_counts
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], entry_indices, 1
        )
    return np.diff(emitted[last_chunks, 0], prepend=0)


def _split_into_chunks(
    texts: pa.Array, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks of code points, padded with ``END_OF_TEXT``.

    Return a matrix with one column per chunk, and the index of each text's last chunk.
    """
    chunk_counts = pc.utf8_length(texts).to_numpy().astype(np.int64) // chunk_size + 1
    symbols = np.full(chunk_counts.sum() * chunk_size, END_OF_TEXT, np.int32)
    for text, start in zip(
        texts.to_pylist(), (chunk_counts.cumsum() - chunk_counts) * chunk_size
    ):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), np.int32
        )
    return (
        np.ascontiguousarray(symbols.reshape(-1, chunk_size).T),
        chunk_counts.cumsum() - 1,
    )


def _run_transducer(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros(len(states), np.int64)
    for symbols in chunks:
        states, emitted = transducer.advance(states, symbols)
        total += emitted
    return states, total


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's entry index and the token count for each chunk and entry state.

    The transducer converges quickly from any start state, so a short warm-up almost always
    predicts a chunk's entry state. When it doesn't, as in a long run of dashes, the new states are
    run speculatively on a growing window of subsequent chunks, until every exit state is a known
    entry state of the next chunk.
    """
    n_chunks = chunks.shape[1]
    predicted, _ = _run_transducer(
        transducer, np.full(n_chunks, START_STATE), chunks[-WARMUP_LENGTH:]
    )
    pending = np.arange(n_chunks) << 32 | np.append(START_STATE, predicted[:-1])
    entries = exits = emitted = np.empty(0, np.int64)
    lookahead = 1
    while len(pending):
        states, counts = _run_transducer(
            transducer, pending & 0xFFFFFFFF, chunks.take(pending >> 32, axis=1)
        )
        entries = np.append(entries, pending)
        emitted = np.append(emitted, counts)
        exits = np.append(exits, ((pending >> 32) + 1) % n_chunks << 32 | states)
        unmatched = exits[~np.isin(exits, entries)]
        pending = distinct((unmatched[:, None] + (np.arange(lookahead) << 32)).ravel())
        pending = pending[(pending >> 32 < n_chunks) & ~np.isin(pending, entries)]
        lookahead = min(4 * lookahead, n_chunks // max(len(unmatched), 1) + 1)

    order = np.argsort(entries)
    entries = entries[order]
    exits = exits[order]
    emitted = emitted[order]
    entry_indices = np.arange(len(entries)) - entries.searchsorted(entries >> 32 << 32)
    maps = np.zeros((2, n_chunks, entry_indices.max() + 1), np.int64)
    maps[:, entries >> 32, entry_indices] = (
        entry_indices[entries.searchsorted(exits)],
        emitted,
    )
    return maps[0], maps[1]
