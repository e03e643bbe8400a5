"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, whose
number is the word's index. Two words that differ in one bit have opposite parity. Bucketing even-parity words
by their own index, and odd-parity words by the indices of all their neighbours (one or six), therefore
guarantees that the two share a bucket.

A fingerprint is split into three segments. If two fingerprints differ in at most three bits, then either no
segment has two errors, or one segment is equal and another has at most one error. Keys are generated for both cases.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, permutations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyway.llm.spans import bind
from tallyway.operators.projection import constant_array

MAX_DISTANCE = 3

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndrome(word: int) -> int:
    while word >> _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << word.bit_length() - _CHECK_BITS - 1
    return word


@cache
def _build_lookup_tables() -> tuple[list[int], list[list[int]]]:
    """Return each index's check bits and, by parity and syndrome, XOR masks mapping a word's top bits to its indices."""
    bit_syndromes = {1 << bit: _syndrome(1 << bit) for bit in range(_WORD_BITS)}
    errors = {
        _syndrome(sum(bits)): sum(bits)
        for weight in range(4)
        for bits in combinations(bit_syndromes, weight)
    }
    syndromes = range(1 << _CHECK_BITS)
    even_masks = [[errors[syndrome] >> _CHECK_BITS] for syndrome in syndromes]
    odd_masks = [
        sorted(
            {
                (flip ^ errors[syndrome ^ delta]) >> _CHECK_BITS
                for flip, delta in bit_syndromes.items()
            }
        )
        for syndrome in syndromes
    ]
    return [
        _syndrome(index << _CHECK_BITS) for index in range(1 << _INDEX_BITS)
    ], even_masks + odd_masks


def codeword_indices(word: Column) -> Column:
    """Return the bucket indices of a 23-bit word. Words within Hamming distance 1 share at least one."""
    check_bits, corrections = _build_lookup_tables()
    top_bits = F.shiftright(word, _CHECK_BITS)
    syndrome = F.get(constant_array(check_bits, "int"), top_bits).bitwiseXOR(
        word % (1 << _CHECK_BITS)
    )
    row = F.bit_count(word) % 2 * (1 << _CHECK_BITS) + syndrome
    return F.transform(
        F.get(constant_array(corrections, "array<int>"), row),
        lambda mask: top_bits.bitwiseXOR(mask),
    )


def fuzzy_keys(fingerprint: Column) -> Column:
    """Return about 50 keys of 33 to 36 bits. Fingerprints within ``MAX_DISTANCE`` bits share at least one.

    Unrelated fingerprints collide in about one in 50 million pairs.
    """

    def extend_keys(keys: Column, indices: Column) -> Column:
        return F.flatten(
            F.transform(
                keys,
                lambda key: F.transform(
                    indices, lambda index: F.shiftleft(key, _INDEX_BITS) + index
                ),
            )
        )

    def build_keys(words: Column, indices: Column) -> Column:
        all_segment_keys = extend_keys(
            extend_keys(indices[0].cast("array<bigint>"), indices[1]), indices[2]
        )
        segment_pair_keys = [
            extend_keys(
                F.array(words[exact].cast("bigint") + (pair_id << 2 * _INDEX_BITS)),
                indices[fuzzy],
            )
            for pair_id, (exact, fuzzy) in enumerate(
                permutations(range(len(_SEGMENTS)), 2), start=1
            )
        ]
        return F.concat(all_segment_keys, *segment_pair_keys)

    segments = [
        F.shiftleft(
            F.shiftright(fingerprint, offset).bitwiseAND((1 << width) - 1),
            _WORD_BITS - width,
        ).cast("int")
        for offset, width in _SEGMENTS
    ]
    return bind(
        F.array(*segments),
        lambda words: bind(
            F.transform(words, codeword_indices),
            lambda indices: build_keys(words, indices),
        ),
    )
