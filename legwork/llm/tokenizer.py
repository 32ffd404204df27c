"""Batched byte-level BPE, with caching so that each distinct word is processed only once.

A byte-level BPE tokenizer pre-tokenizes text with a regex before merging bytes, so some positions are token
boundaries regardless of context, such as between an ASCII letter and a following space. Texts are split at
those positions into *units*, usually a word with its leading space. The tokens of a text, and of each of its
prefixes, are the concatenated tokens of its units.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterable
from itertools import filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from legwork.llm.corpus import to_binary_array, to_bytes_and_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Approximate size at which a task clears its unit cache, and the estimated overhead of each entry on top of
# its content.
MEMORY_BYTES, ENTRY_BYTES = 96 << 20, 150

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# Letters below this code point (Latin, Greek and Cyrillic) are classified as letters in every Unicode version in use.
END_OF_COMMON_LETTERS = 0x500


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file. Defaults to :data:`DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``.

    The broadcast size scales with the vocabulary. Raises ``ValueError`` for anything but plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_settings = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ),
    ]
    if any(unsupported_settings):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def load_tokenizer(tokenizer_broadcast: Broadcast) -> Tokenizer:
    # A task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, longest first. Each encodes as a single token wherever it appears."""
    return sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )


def build_word_symbol_mapper(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """Build a function that maps a plain-word unit to its BPE symbols (one per byte) and any other unit to None.

    Plain words and their prefixes are never split further, so they can skip pre-tokenization, the costliest step.
    """
    letters = "".join(filter(str.isalpha, map(chr, range(END_OF_COMMON_LETTERS))))
    symbols = {
        ord(char): tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
        for char in f" {letters}"
    }
    word_like_tokens = (
        token
        for token in get_special_tokens(tokenizer)
        if set(map(ord, token)) <= symbols.keys()
    )
    is_plain_word = re.compile(
        "".join(f"(?!.*{token})" for token in word_like_tokens) + f" ?[{letters}]+"
    ).fullmatch
    return lambda unit: unit.translate(symbols) if is_plain_word(unit) else None


class CachedUnitMapper:
    """Maps each unit of a text to the bytes returned by ``map_fn``, caching the result per distinct unit."""

    def __init__(
        self, tokenizer: Tokenizer, map_fn: Callable[[list[str]], Iterable[bytes]]
    ):
        self._work_out = map_fn
        self._cuts = _build_safe_split_table(get_special_tokens(tokenizer))
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def map(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mapped bytes of all texts in one buffer, and the offsets of each text within it."""
        data, text_offsets = to_bytes_and_offsets(texts)
        unit_offsets = self._unit_bounds(data, text_offsets)
        units = to_binary_array(data, unit_offsets).dictionary_encode()
        distinct_units = (
            units.dictionary.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        mapped, offsets = to_bytes_and_offsets(
            pa.array(self._look_up(distinct_units), pa.binary()).take(units.indices)
        )
        return mapped, offsets[np.searchsorted(unit_offsets, text_offsets)]

    def _unit_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[after_multibyte] = ~np.isin(
            data[after_multibyte - 2], WIDE_SPACE_BYTES
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, units: list[str]) -> list[bytes]:
        if self._known_bytes > MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        cache_misses = list(filterfalse(self._known.__contains__, units))
        values = list(self._work_out(cache_misses))
        self._known.update(zip(cache_misses, values))
        self._known_bytes += (
            ENTRY_BYTES * len(cache_misses)
            + sum(map(len, cache_misses))
            + sum(map(len, values))
        )
        return list(map(self._known.__getitem__, units))


def _build_safe_split_table(special_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split, unless the first byte ends a whitespace character."""
    letters, digits, punctuation, whitespace = (
        list(chars.encode())
        for chars in (
            string.ascii_letters,
            string.digits,
            string.punctuation,
            string.whitespace,
        )
    )
    can_split = np.zeros((256, 256), bool)
    can_split[np.ix_(letters, digits + punctuation + whitespace)] = True
    can_split[np.ix_(digits, letters + punctuation + whitespace)] = True
    can_split[np.ix_(punctuation, letters + digits + whitespace)] = True
    can_split[0x80:, whitespace] = True
    # An apostrophe may begin a contraction such as 'll.
    can_split[ord("'"), letters] = False
    for token in special_tokens:
        for byte_pair in pairwise(token.encode()):
            can_split[byte_pair] = False
    return can_split
