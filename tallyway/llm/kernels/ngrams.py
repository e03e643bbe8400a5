"""Count and rank character n-grams (n = 1 to 3) of words padded with a space on each side."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyway.llm.kernels import arrays

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_MAX_BUFFERED_COUNTS = 1 << 18


class NgramCounts(NamedTuple):
    """N-gram counts per group, with group ids in ``owners``. Codes sort in the same order as the n-gram strings."""

    owners: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def _encode_ngrams(*code_points: np.ndarray | int) -> np.ndarray | int:
    return sum(
        code_point << _CODE_POINT_BITS * (2 - i)
        for i, code_point in enumerate(code_points)
    )


def _decode_ngrams(codes: np.ndarray) -> np.ndarray:
    code_points = (
        codes[:, None] >> np.array([2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0])
        & (1 << _CODE_POINT_BITS) - 1
    )
    return code_points.astype("<u4").view("<U3").ravel()


def count_ngrams(texts: list[bytes], group_ids: np.ndarray) -> NgramCounts:
    """Count the n-grams of lowercased texts by group id. A word is a run of letters and combining marks.

    Only the trigrams centered on each letter are sorted. Shorter n-gram counts are sums over runs of trigrams.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    seen = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [
            arrays.SPACE,
            *(
                code_point
                for code_point in seen
                if unicodedata.category(chr(code_point))[0] in "LM"
            ),
        ]
    )
    bits = (len(alphabet) - 1).bit_length()
    dtype = (
        np.uint32 if 3 * bits + int(group_ids.max()).bit_length() <= 32 else np.uint64
    )
    symbol_lookup = np.zeros(seen[-1] + 1, dtype)
    symbol_lookup[alphabet] = np.arange(len(alphabet))
    symbols = symbol_lookup[code_points]
    char_groups = np.repeat(group_ids.astype(dtype), [len(text) for text in padded])
    keys = (
        (char_groups[1:-1] << bits | symbols[1:-1]) << bits | symbols[2:]
    ) << bits | symbols[:-2]
    keys = np.sort(keys[symbols[1:-1] > 0])
    run_starts = arrays.run_starts(keys)
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    key_groups = (keys >> 3 * bits).astype(np.int64)
    char, next_char, prev_char = (
        alphabet[keys >> i * bits & (1 << bits) - 1] for i in (2, 1, 0)
    )

    def sum_by_prefix(
        selection: np.ndarray | slice, dropped_symbols: int, codes: np.ndarray
    ) -> NgramCounts:
        starts = arrays.run_starts(keys[selection] >> dropped_symbols * bits)
        return NgramCounts(
            key_groups[selection][starts],
            codes[selection][starts],
            np.add.reduceat(counts[selection], starts),
        )

    parts = (
        NgramCounts(key_groups, _encode_ngrams(prev_char, char, next_char), counts),
        sum_by_prefix(slice(None), 1, _encode_ngrams(char, next_char)),
        sum_by_prefix(
            np.flatnonzero(prev_char == arrays.SPACE),
            2,
            _encode_ngrams(prev_char, char),
        ),
        sum_by_prefix(slice(None), 2, _encode_ngrams(char)),
    )
    return NgramCounts(*map(np.concatenate, zip(*parts)))


def count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate (``lang``, ``text``) rows into partial counts with columns ``lang``, ``gram`` and ``count``."""
    partial_counts = []
    for batch in batches:
        offset = 0
        for texts in arrays.chunk_texts(batch["text"]):
            languages = batch["lang"][offset : offset + len(texts)].dictionary_encode()
            language_ids, codes, counts = count_ngrams(
                texts, languages.indices.to_numpy()
            )
            partial_counts.append(
                pa.table(
                    {
                        "lang": languages.dictionary.take(language_ids),
                        "code": codes,
                        "count": counts,
                    }
                )
            )
            offset += len(texts)
            if sum(map(len, partial_counts)) > _MAX_BUFFERED_COUNTS:
                yield from _sum_counts(partial_counts)
                partial_counts = []
    if partial_counts:
        yield from _sum_counts(partial_counts)


def _sum_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(partial_counts)
        .group_by(["lang", "code"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    grams = pa.array(_decode_ngrams(sums["code"].to_numpy()), pa.string())
    return pa.table(
        {"lang": sums["lang"], "gram": grams, "count": sums["count_sum"]}
    ).to_batches()


class LanguageProfiles:
    """Ranked n-gram profiles with at most ``size`` n-grams per language."""

    def __init__(self, ngrams_by_language: Mapping[str, list[str]], size: int) -> None:
        self.size = size
        self.languages = sorted(ngrams_by_language)
        self.codes = [
            np.array(
                [_encode_ngrams(*map(ord, gram)) for gram in ngrams_by_language[name]]
            )
            for name in self.languages
        ]

    def classify(self, texts: list[bytes], document_grams: int) -> pa.StructArray:
        """Return each text's nearest language and its score, ``1 - distance / maximum possible distance``."""
        text_indices, codes, counts = count_ngrams(texts, np.arange(len(texts)))
        distinct, gram_ids = np.unique(codes, return_inverse=True)
        count_bound = counts.max(initial=0) + 1
        ranked = np.sort(
            (text_indices * count_bound + count_bound - counts) * len(distinct)
            + gram_ids
        )
        grams_per_text = np.bincount(text_indices, minlength=len(texts))
        sizes = np.minimum(grams_per_text, document_grams)
        gram_ids = ranked[
            arrays.concat_ranges(arrays.sizes_to_offsets(grams_per_text)[:-1], sizes)
        ] % max(len(distinct), 1)
        text_indices = np.repeat(np.arange(len(texts)), sizes)
        ranks = arrays.concat_ranges(0, sizes)

        min_distances = np.full(len(texts), np.inf)
        nearest = np.full(len(texts), len(self.languages))
        for language_id, profile in enumerate(self.codes):
            _, shared_ids, shared_ranks = np.intersect1d(
                distinct, profile, assume_unique=True, return_indices=True
            )
            profile_ranks = np.full(len(distinct), -self.size)
            profile_ranks[shared_ids] = shared_ranks
            distances = np.bincount(
                text_indices,
                np.minimum(np.abs(profile_ranks[gram_ids] - ranks), self.size),
                len(texts),
            )
            nearest[distances < min_distances] = language_id
            min_distances = np.minimum(min_distances, distances)
        has_letters = np.array(
            [any(map(str.isalpha, text.decode(errors="replace"))) for text in texts]
        )
        nearest[~has_letters] = len(self.languages)
        scores = np.where(
            nearest < len(self.languages),
            1 - min_distances / (np.maximum(sizes, 1) * self.size),
            0,
        )
        return arrays.to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(nearest),
            score=scores,
        )
