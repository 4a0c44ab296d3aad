"""Wrappers for using public tokenizers in Spark tasks.

The vocabulary file is read on the driver and shipped with the job, so executors need no local copy.
Each Python worker builds a tokenizer once and caches it for subsequent tasks.
"""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from millrace.llm.words import sizes_to_offsets, split_words

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched in chunks of up to 1,000
# characters, because backtracking over a longer run would overflow the regex engine's stack.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,1000}(?!\S))+|\s+"

_REMEMBERED_BYTES = 32 << 20
# Decay applied to usage counts after each eviction, so formerly frequent words can age out.
_USAGE_DECAY = 0.7
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_CALL = 256

Spans = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` JSON file or a ``.tiktoken`` file of byte-level BPE ranks.

    Set ``drops_white_space`` only if the tokenizer discards whitespace. Such tokenizers encode each
    word independently, so ids can be cached per word, giving the same output several times faster.
    """

    content: str = field(repr=False)
    is_ranks: bool = False
    drops_white_space: bool = False

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, drops_white_space: bool = False
    ):
        """Load a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(
            path.read_text(encoding="utf-8"),
            path.suffix == ".tiktoken",
            drops_white_space,
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without truncating or adding special tokens."""
        if self.is_ranks:
            return list(map(_get_rank_encoder(self.content).encode, texts.to_pylist()))
        if self.drops_white_space:
            return _get_word_encoder(self.content).encode(texts)
        encode = _tokenizer(self.content).encode
        return [
            np.array(encode(text, add_special_tokens=False).ids, ID_TYPE)
            for text in texts.to_pylist()
        ]

    def locator(self) -> Callable[[str], Spans]:
        """Return a function that maps a text to its tokens' start and end offsets in code points.

        A token containing only part of a multi-byte character spans the whole character.
        """
        if self.is_ranks:
            return _get_rank_encoder(self.content).spans
        encode = _tokenizer(self.content).encode

        def get_token_spans(text: str) -> Spans:
            offsets = np.array(
                encode(text, add_special_tokens=False).offsets, int
            ).reshape(-1, 2)
            return offsets[:, 0], offsets[:, 1]

        return get_token_spans


class _RankEncoder:
    """Byte-level BPE encoder. Tokens cover the text without gaps, so offsets derive from ids."""

    def __init__(self, content: str):
        pairs = map(str.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._characters_begun = np.zeros(max(ranks.values()) + 1, int)
        self._starts_inside = np.zeros_like(self._characters_begun)
        for token, rank in ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._characters_begun[rank] = is_continuation.count(False)
            self._starts_inside[rank] = any(is_continuation[:1])

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            ID_TYPE
        )

    def spans(self, text: str) -> Spans:
        ids = self.encode(text)
        char_offsets = sizes_to_offsets(self._characters_begun[ids])
        return char_offsets[:-1] - self._starts_inside[ids], char_offsets[1:]


class _WordEncoder:
    """Encoder that caches token ids per word, evicting the least frequently used when full."""

    def __init__(self, content: str):
        self._tokenizer = _tokenizer(content)
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        is_hit = pc.is_in(self._known["word"], words.vocabulary)
        cache_hits = self._known.filter(is_hit)
        cache_misses = words.vocabulary.filter(
            pc.invert(pc.is_in(words.vocabulary, cache_hits["word"]))
        )
        new_words = (
            cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        chunks = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        new_ids = list(chain.from_iterable(map(self._ids_of_each, chunks)))
        new_entries = pa.table([cache_misses, new_ids], schema=_WORD_CACHE_SCHEMA)
        self._remember(is_hit.to_numpy(), new_entries)
        lookup = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        rows = pc.index_in(words.vocabulary, lookup["word"]).take(words.codes)
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, lookup["ids"].take(rows).combine_chunks()
        )
        return [
            np.frombuffer(ids, ID_TYPE)
            for ids in pc.binary_join(ids_by_text, b"").to_pylist()
        ]

    def _ids_of_each(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        packed = np.array(encoding.ids, ID_TYPE).tobytes()
        bounds = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return [packed[start:end] for start, end in pairwise(bounds.tolist())]

    def _remember(self, is_hit: np.ndarray, new_entries: pa.Table) -> None:
        cache = pa.concat_tables([self._known, new_entries])
        usage_counts = np.concatenate(
            [self._uses + is_hit, np.ones(len(new_entries), np.float32)]
        )
        if cache.nbytes > _REMEMBERED_BYTES:
            keep_mask = usage_counts > np.median(usage_counts)
            cache = cache.filter(keep_mask)
            usage_counts = usage_counts[keep_mask] * _USAGE_DECAY
        self._known, self._uses = cache, usage_counts


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


_get_rank_encoder = lru_cache(maxsize=2)(_RankEncoder)
_get_word_encoder = lru_cache(maxsize=1)(_WordEncoder)
