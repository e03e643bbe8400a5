"""Encode texts as little-endian uint32 token ids."""

from __future__ import annotations

from functools import cached_property
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyway.llm.kernels import arrays

ID_BYTES = 4

_MAX_CACHED_WORDS = 170_000
_MAX_CACHED_WORD_CHARS = 40
_WORDS_PER_BATCH = 512
_PUNCTUATION = '!"#$%&()*,.:;?'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_PROBE_TEXT = "It's  a\tTEST:\n\n12 naïve  words, \u0301 <b> 字 !\r\n" + "".join(
    f"Word{mark}{mark}" for mark in _PUNCTUATION
)


def _pretokenize(texts: list[bytes]) -> pa.ListArray:
    """Split each text into words, lowercasing ASCII and separating punctuation from a preceding ASCII letter."""
    data = np.frombuffer(b"".join(texts).lower(), np.uint8)
    before_punct = np.flatnonzero(_IS_PUNCTUATION.take(data[1:]))
    split_points = (
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    )
    offsets = arrays.sizes_to_offsets([len(text) for text in texts])
    spaced, offsets = np.insert(
        data, split_points, arrays.SPACE
    ).tobytes(), offsets + np.searchsorted(split_points, offsets)
    decoded = [
        spaced[start:end].decode(errors="replace") for start, end in pairwise(offsets)
    ]
    return pc.ascii_split_whitespace(pa.array(decoded, pa.string()))


class Encoder:
    """Tokenizer wrapper that appends ``end_id`` to every text and caches ids per word when ``by_word`` is true."""

    def __init__(self, definition: str, end_id: int) -> None:
        self.definition = definition
        self.ending = end_id.to_bytes(ID_BYTES, "little")
        self.remembered: dict[str, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, loaded lazily in the process that uses it."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def by_word(self) -> bool:
        """Whether words can be encoded independently: needs an end-of-word suffix and matching ids on a probe text."""
        has_word_suffix = bool(
            getattr(self.tokenizer.model, "end_of_word_suffix", None)
        )
        return has_word_suffix and self._whole(_PROBE_TEXT) == b"".join(
            self._words(_pretokenize([_PROBE_TEXT.encode()])[0].as_py())
        )

    def _whole(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()

    def _lettered(self, words: list[str]) -> list[bytes]:
        """Encode a-z words directly with the model, since they need no normalization or pre-tokenization."""
        tokenize = self.tokenizer.model.tokenize
        return [
            b"".join(
                [token.id.to_bytes(ID_BYTES, "little") for token in tokenize(word)]
            )
            for word in words
        ]

    def _mixed(self, words: list[str]) -> list[bytes]:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4").tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)) * ID_BYTES
        )
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]

    def _words(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self.remembered.get, words))
        for misses in batched(
            [i for i, ids in enumerate(encoded) if ids is None], _WORDS_PER_BATCH
        ):
            alpha_misses = [
                i for i in misses if words[i].isascii() and words[i].isalpha()
            ]
            for indices, encode in (
                (alpha_misses, self._lettered),
                (list({*misses} - {*alpha_misses}), self._mixed),
            ):
                for i, ids in zip(indices, encode([words[i] for i in indices])):
                    encoded[i] = ids
            if len(self.remembered) < _MAX_CACHED_WORDS:
                self.remembered |= {
                    words[i]: encoded[i]
                    for i in misses
                    if len(words[i]) <= _MAX_CACHED_WORD_CHARS
                }
        return encoded

    def _word_by_word(self, texts: list[bytes]) -> list[bytes]:
        word_lists = _pretokenize(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = pa.array(
            self._words(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Return each text's token ids as one binary value. Texts that may contain a special token are encoded whole."""
        special_tokens = [
            token.content.encode().lower()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        splittable = [
            self.by_word and not any(token in text for token in special_tokens)
            for text in map(bytes.lower, texts)
        ]
        fast_path_ids = iter(self._word_by_word(list(compress(texts, splittable))))
        ids = (
            (
                next(fast_path_ids)
                if can_split
                else self._whole(text.decode(errors="replace"))
            )
            for text, can_split in zip(texts, splittable)
        )
        return pa.array([text_ids + self.ending for text_ids in ids], pa.binary())
