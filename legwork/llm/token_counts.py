"""Exact token counts for every prefix of every text, computed by dynamic programming.

Truncating a text mid-word changes that word's tokens, so prefix token counts cannot be derived from the token
offsets of the full text. This module relies on a property of BPE instead: a token sequence is the encoding of its
text if and only if each adjacent pair is the encoding of that pair's text. Exactly one token ending at a given
position is therefore compatible with the last token of the preceding prefix, and the count at that position is
that prefix's count plus one.

:func:`prefix_token_counts` returns a table that can be persisted. The other functions answer truncation and
token budget queries from it with built-in expressions, without needing the tokenizer or the texts.
"""

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    least,
    lit,
    nullif,
    reverse,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer

from legwork.llm.corpus import select_id_and_text, map_texts
from legwork.llm.tokenizer import (
    CachedUnitMapper,
    load_tokenizer,
    build_word_symbol_mapper,
    broadcast_tokenizer,
    get_special_tokens,
)

PREFIX_TOKENS = "prefix_tokens"

# Number of token-pair compatibility results a task caches before clearing the cache.
MAX_CACHED_PAIRS = 500_000


def prefix_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and the ``prefix_tokens`` array for each row.

    Element ``i`` (zero-based) of the array is the token count of the first ``i`` code points encoded on their
    own. No special tokens are added, and one that appears literally in the text counts as a single token. A null
    or empty text yields ``[0]``. Rows are counted independently, regardless of their id.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_broadcast)
        mapper = CachedUnitMapper(tokenizer, PrefixTokenCounter(tokenizer).steps)
        for batch in batches:
            deltas, offsets = mapper.map(batch["text"])
            offsets = offsets // 2
            # Insert an entry for each text's empty prefix and reset the cumulative sum there.
            counts = np.cumsum(
                np.insert(deltas.view(np.int16), offsets[:-1], 0), dtype=np.int32
            )
            offsets += np.arange(len(offsets), dtype=np.int32)
            counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": counts[offsets[1:] - 1].astype(np.int64),
                    PREFIX_TOKENS: pa.ListArray.from_arrays(offsets, counts),
                }
            )

    schema = f"doc_id long, n_bytes long, n_tokens long, {PREFIX_TOKENS} array<int>"
    return map_texts(select_id_and_text(docs), count_tokens, schema)


def tokens_in_prefix(code_points: Column | int) -> Column:
    """Return the token count of a text truncated to the given number of code points."""
    return get(
        PREFIX_TOKENS, least(lit(code_points), size(PREFIX_TOKENS) - 1).cast("int")
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic: they can drop as a word is completed. This therefore finds the last prefix within
    the budget rather than stopping at the first one that exceeds it.
    """
    within_budget = transform(
        reverse(PREFIX_TOKENS), lambda n_tokens: n_tokens <= budget
    )
    position_from_end = when(col("n_tokens") <= budget, 1).otherwise(
        array_position(within_budget, True)
    )
    return size(PREFIX_TOKENS) - nullif(position_from_end, lit(0))


class _Followers(dict):
    """A token's cached transitions: maps each candidate next token to its own transitions, or None if incompatible."""

    def __init__(
        self, token: str, lookup_fn: Callable[[str, str], "_Followers | None"]
    ):
        super().__init__()
        self._token, self._look_up = token, lookup_fn

    def __missing__(self, candidate: str) -> "_Followers | None":
        return self.setdefault(candidate, self._look_up(self._token, candidate))


class PrefixTokenCounter:
    """Computes prefix token counts for the units of a text by dynamic programming."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._vocabulary = set(tokenizer.get_vocab(with_added_tokens=False))
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        special_pattern = (
            "|".join(map(re.escape, get_special_tokens(tokenizer))) or "(?!)"
        )
        self._specials = re.compile(f"({special_pattern})")
        self._plain_symbols = build_word_symbol_mapper(tokenizer)
        self._forget_pairs()

    def steps(self, units: list[str]) -> Iterator[bytes]:
        """Yield each unit's token count deltas, one per code point, packed as 16-bit integers."""
        if self._pairs > MAX_CACHED_PAIRS:
            self._forget_pairs()
        for unit in units:
            symbols = self._plain_symbols(unit)
            counts = (
                self._piece_counts(unit, symbols)
                if symbols
                else self._unit_counts(unit)
            )
            yield array("h", map(sub, counts[1:], counts)).tobytes()

    def _piece_counts(self, piece: str, symbols: str | None) -> list[int]:
        """Return the token count of a piece up to each code point, starting with 0 for the empty prefix."""
        if symbols is None:
            return [0] * len(piece) + [1]
        transitions, counts = [self._followers[""]], [0]
        for end in range(1, len(symbols) + 1):
            start = end - 1
            while (next_transitions := transitions[start][symbols[start:end]]) is None:
                start -= 1
            transitions.append(next_transitions)
            counts.append(counts[start] + 1)
        if len(piece) == len(symbols):
            return counts
        return [
            counts[end]
            for end in accumulate(map(len, map(str.encode, piece)), initial=0)
        ]

    def _followers_if_fitting(self, first: str, second: str) -> _Followers | None:
        self._pairs += 1
        if second not in self._vocabulary:
            return None
        if [token.value for token in self._model.tokenize(first + second)] != (
            [first, second] if first else [second]
        ):
            return None
        return self._followers.setdefault(
            second, _Followers(second, self._followers_if_fitting)
        )

    def _forget_pairs(self) -> None:
        self._followers, self._pairs = {
            "": _Followers("", self._followers_if_fitting)
        }, 0

    def _unit_counts(self, unit: str) -> list[int]:
        """Return the prefix token counts of a unit that the tokenizer may split into several pieces."""
        counts, total, prev_piece, prev_total = [0], 0, "", 0
        for piece, symbols in self._split(unit):
            piece_counts = self._piece_counts(piece, symbols)
            counts += [total + count for count in piece_counts[1:]]
            for length in self._unsettled(prev_piece, piece, symbols):
                tail = self._split(prev_piece + piece[:length])
                counts[length - len(piece) - 1] = prev_total + sum(
                    self._piece_counts(*part)[-1] for part in tail
                )
            prev_piece, prev_total, total = piece, total, total + piece_counts[-1]
        return counts

    @staticmethod
    def _unsettled(prev_piece: str, piece: str, symbols: str | None) -> Iterable[int]:
        """Return the lengths at which truncating this piece changes how the text is pre-tokenized."""
        if symbols is None:
            return range(1, len(piece))
        if piece[0].isspace() and prev_piece.isspace():
            return (1,)
        return (2,) if piece[0] == "'" and len(piece) == 3 else ()

    def _split(self, text: str) -> Iterator[tuple[str, str | None]]:
        """Pre-tokenize a text, yielding each piece with its symbols (one per byte), or None for a special token."""
        for index, part in enumerate(self._specials.split(text)):
            if index % 2:
                yield part, None
            else:
                for symbols, (start, end) in self._pre_tokenize(part):
                    yield part[start:end], symbols
