"""Shortest-pack-first histogram packing (Krell, Kosec, Perez and Fitzgibbon, 2021).

Chunks of the same length and packs with the same pattern are processed in bulk, so planning time and plan size
depend on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of one ``length``-token chunk to each of ``packs`` consecutive sequences, in chunk rank order."""

    length: int
    first_rank: int
    packs: int
    first_sequence: int
    offset: int


class PackingPlan(NamedTuple):
    """Plan for splitting documents into chunks and assigning the chunks to sequences.

    ``tails[n]`` holds the chunk lengths for a document with ``n`` tokens left after its full sequences.
    """

    sequence_tokens: int
    tails: list[list[int]]
    placements: list[Placement]
    sequences: int

    @property
    def histogram(self) -> Counter[int]:
        """The number of chunks of each length."""
        counts = Counter()
        for placement in self.placements:
            counts[placement.length] += placement.packs
        return counts

    @property
    def padding(self) -> float:
        """The fraction of token positions across all sequences that are padding."""
        total_tokens = sum(
            placement.length * placement.packs for placement in self.placements
        )
        return (
            1 - total_tokens / (self.sequences * self.sequence_tokens)
            if self.sequences
            else 0.0
        )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Placement], int]:
    """Assign chunks, longest first, to the least-filled packs. Return the placements and the pack count.

    A pattern is a range of packs with the same layout. It is split when it receives fewer chunks than it has packs.
    """
    patterns: list[tuple[int, int, int]] = []
    placements, total_packs = [], 0
    for length in sorted(histogram, reverse=True):
        num_placed = 0
        while remaining := histogram[length] - num_placed:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_pack, num_packs = heapq.heappop(patterns)
            else:
                used_tokens = 0
                first_pack = total_packs
                num_packs = max(remaining // (capacity // length), 1)
                total_packs += num_packs
            num_to_place = min(num_packs, remaining)
            placements.append(
                Placement(length, num_placed, num_to_place, first_pack, used_tokens)
            )
            heapq.heappush(patterns, (used_tokens + length, first_pack, num_to_place))
            if num_to_place < num_packs:
                heapq.heappush(
                    patterns,
                    (used_tokens, first_pack + num_to_place, num_packs - num_to_place),
                )
            num_placed += num_to_place
    return placements, total_packs


def _split_tail(num_tokens: int, capacity: int, halvings: int) -> list[int]:
    """Split off chunks of 1/2, 1/4, ... of ``capacity`` when the remainder exceeds them. These sizes pack tightly."""
    chunk_lengths = []
    for size in (capacity >> shift for shift in range(1, halvings + 1)):
        if num_tokens > size:
            chunk_lengths.append(size)
            num_tokens -= size
    return [*chunk_lengths, num_tokens] if num_tokens else chunk_lengths


def make_plan(
    num_full_chunks: int,
    tail_counts: Mapping[int, int],
    capacity: int,
    max_padding: float,
) -> PackingPlan:
    """Return the plan with the fewest splits that stays within ``max_padding`` or uses the minimum sequence count."""
    total_tokens = num_full_chunks * capacity + sum(
        tail * count for tail, count in tail_counts.items()
    )
    for halvings in range(capacity.bit_length()):
        tails = [_split_tail(tail, capacity, halvings) for tail in range(capacity)]
        histogram = Counter({capacity: num_full_chunks})
        for tail, count in tail_counts.items():
            for length in tails[tail]:
                histogram[length] += count
        plan = PackingPlan(capacity, tails, *shortest_pack_first(histogram, capacity))
        if (
            plan.padding <= max_padding
            or (plan.sequences - 1) * capacity < total_tokens
        ):
            break
    return plan
