"""A byte-level BPE tokenizer as a deterministic transducer from characters to token counts.

A state buffers only what later input can still affect: a possible special token prefix,
characters not yet assigned to a pre-token, and the bytes since the last finalized token boundary.
A transition emits the number of tokens it finalizes. The state space is too large to enumerate,
so transitions are compiled lazily and cached in a table.
"""

import json
import math
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

START_STATE = 0
# Sentinel after a text's last character. It flushes buffered input and returns to START_STATE.
END_OF_TEXT = 0x110000

# Suffixes that the byte-level pre-tokenizer splits off at an apostrophe.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Character classes of pre-tokens, each represented by one of its characters.
LETTERS, DIGITS, SYMBOLS, SPACES = "a", "0", "#", " "
# The table is reset between batches once it exceeds this many states or transitions.
MAX_STATES, MAX_TRANSITIONS = 500_000, 1_800_000

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_EMPTY_SLOT = -1


class BpeRules(NamedTuple):
    """Merge ranks by token pair, and the special tokens, which match anywhere in a text."""

    merges: dict[tuple[bytes, bytes], int]
    specials: tuple[str, ...]


class State(NamedTuple):
    special: str = ""
    undecided: str = ""
    kind: str = ""
    pending: bytes = b""


def read_rules(tokenizer_json: str) -> BpeRules:
    """Parse the rules from ``tokenizers`` JSON, rejecting anything but plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    specials = tuple(token["content"] for token in added)
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        or any(
            token != other and other.startswith(token)
            for token in specials
            for other in specials
        )
        or not set(ByteLevel.alphabet()) <= model["vocab"].keys()
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
    # The format stores printable bytes as is, and maps the rest in order starting at U+0100.
    code_points = sorted(map(ord, ByteLevel.alphabet()))
    unprintable = [byte for byte in range(256) if byte not in code_points]
    to_byte = dict(zip(code_points[-len(unprintable) :], unprintable))
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = (
        tuple(side.translate(to_byte).encode("latin-1") for side in pair)
        for pair in pairs
    )
    return BpeRules({pair: rank for rank, pair in enumerate(merges)}, specials)


class Transducer:
    """A hash table of compiled transitions, with lookups vectorized across text chunks."""

    def __init__(self, rules: BpeRules):
        self._rules = rules
        tokens = (left + right for left, right in rules.merges)
        self._unfinished = {
            token[:end] for token in tokens for end in range(len(token))
        }
        self._special_starts = {
            s[:end] for s in rules.specials for end in range(len(s))
        }
        self._splitter = ByteLevel(add_prefix_space=False)
        self._clear()

    def __reduce__(self):
        return Transducer, (self._rules,)

    def trim(self) -> None:
        """Reset the table if it is too large. State ids from before the call must not be reused."""
        if len(self._states) > MAX_STATES or self._filled > MAX_TRANSITIONS:
            self._clear()

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the emitted token count for each (state, symbol) pair."""
        keys = states << 21 | symbols
        slots = self._find(keys)
        if len(missing := np.flatnonzero(self._keys[slots] == _EMPTY_SLOT)):
            new_keys = np.unique(keys[missing])
            self._store(
                new_keys, np.array([self._compile(key) for key in new_keys.tolist()])
            )
            slots = self._find(keys)
        transitions = self._moves[slots]
        return transitions >> 32, transitions & 0xFFFFFFFF

    def _clear(self) -> None:
        self._states, self._numbers = [State()], {State(): START_STATE}
        self._kinds, self._boundaries = {}, {}
        self._allocate(2**16)

    def _allocate(self, size: int) -> None:
        self._keys, self._moves = np.full((size, 2), _EMPTY_SLOT).T
        self._filled = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        mask = len(self._keys) - 1
        slots = (keys * _HASH_MULTIPLIER >> 64 - mask.bit_length()) & mask
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing := probing[self._keys[slots[probing]] != _EMPTY_SLOT]):
            slots[probing] = (slots[probing] + 1) & mask
            probing = probing[self._keys[slots[probing]] != keys[probing]]
        return slots

    def _store(self, keys: np.ndarray, values: np.ndarray) -> None:
        if 2 * (self._filled + len(keys)) > len(self._keys):
            used = self._keys != _EMPTY_SLOT
            keys = np.append(self._keys[used], keys)
            values = np.append(self._moves[used], values)
            self._allocate(1 << (2 * len(keys)).bit_length())
        self._filled += len(keys)
        while len(keys):
            slots = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._moves[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _compile(self, key: int) -> int:
        state = self._states[key >> 21]
        symbol = key & (2**21 - 1)
        if symbol == END_OF_TEXT:
            return START_STATE << 32 | self._finish(state)
        state, emitted = self._read(state, chr(symbol))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id << 32 | emitted

    def _read(self, state: State, character: str) -> tuple[State, int]:
        """Buffer a possible special token prefix and pre-tokenize the remaining input."""
        buffer, emitted = state.special + character, 0
        while buffer not in self._special_starts:
            if buffer.startswith(self._rules.specials):
                consumed = next(filter(buffer.startswith, self._rules.specials))
                state, count = State(), self._finish(state._replace(special="")) + 1
            else:
                consumed = buffer[0]
                state, count = self._split(state, consumed)
            buffer = buffer[len(consumed) :]
            emitted = emitted + count
        return (state._replace(special=buffer) if buffer else state), emitted

    def _finish(self, state: State) -> int:
        """Count the tokens still buffered in a state at the end of a text."""
        if not state.special:
            if state.undecided.startswith("'"):
                return 1 + self._count(state.undecided[1:].encode())
            return self._count(state.pending + state.undecided.encode())
        first, *rest = state.special
        state, emitted = self._split(state, first)
        for character in rest:
            state, count = self._read(state, character)
            emitted += count
        return emitted + self._finish(state)

    def _split(self, state: State, character: str) -> tuple[State, int]:
        """Extend the current pre-token, or flush it and start a new one."""
        _, undecided, current_kind, pending = state
        kind = self._kind_of(character)
        encoded = character.encode()
        if undecided.startswith("'"):
            candidate = undecided + character
            if candidate in CONTRACTIONS:
                return State(), self._count(candidate.encode())
            if any(contraction.startswith(candidate) for contraction in CONTRACTIONS):
                return State(undecided=candidate), 0
            if undecided == "'":
                return self._split(State(kind=SYMBOLS, pending=b"'"), character)
            state, emitted = self._split(
                State("", "", LETTERS, undecided[1:].encode()), character
            )
            return state, emitted + 1
        if undecided and kind == SPACES:
            return self._settle(character, SPACES, pending + undecided.encode(), 0)
        # A space ending a whitespace run joins the next pre-token; other whitespace stands alone.
        if undecided == " ":
            return self._settle("", kind, b" " + encoded, self._count(pending))
        if kind == current_kind:
            return self._settle("", kind, pending + encoded, 0)
        flushed_count = self._count(pending) + self._count(undecided.encode())
        if kind == SPACES or character == "'":
            return State(undecided=character), flushed_count
        return self._settle("", kind, encoded, flushed_count)

    def _settle(
        self, undecided: str, kind: str, pending: bytes, emitted: int
    ) -> tuple[State, int]:
        """Emit the tokens that later input cannot change.

        For any continuation, some token starts at an offset where the remaining bytes are a proper
        token prefix, and the bytes before it tokenize independently. A boundary common to all of
        those tokenizations is final.
        """
        common_boundaries = -1
        for end in range(len(pending) + 1):
            if common_boundaries != 1 and pending[end:] in self._unfinished:
                common_boundaries &= self._token_boundaries(pending[:end])
        rest = pending[common_boundaries.bit_length() - 1 :]
        return (
            State("", undecided, kind, rest),
            emitted + common_boundaries.bit_count() - 1,
        )

    def _count(self, piece: bytes) -> int:
        return self._token_boundaries(piece).bit_count() - 1

    def _token_boundaries(self, piece: bytes) -> int:
        """Return a bitmask of the token boundary offsets after merging, including both ends."""
        if cached := self._boundaries.get(piece):
            return cached
        get_rank = self._rules.merges.get
        tokens = [piece[i : i + 1] for i in range(len(piece))]
        ranks = [get_rank(pair, math.inf) for pair in zip(tokens, tokens[1:])]
        while ranks and (min_rank := min(ranks)) != math.inf:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), math.inf)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), math.inf)
        boundaries = 1
        for token in reversed(tokens):
            boundaries = boundaries << len(token) | 1
        if len(self._boundaries) > MAX_STATES // 2:
            self._boundaries.clear()
        self._boundaries[piece] = boundaries
        return boundaries

    def _kind_of(self, character: str) -> str:
        """Classify a character via ``tokenizers``, whose Unicode data may differ from Python's."""
        if character not in self._kinds:
            pre_tokenize = self._splitter.pre_tokenize_str
            kinds = LETTERS, DIGITS, SYMBOLS
            matching_kinds = (
                kind for kind in kinds if len(pre_tokenize(kind + character)) == 1
            )
            self._kinds[character] = next(matching_kinds, SPACES)
        return self._kinds[character]
