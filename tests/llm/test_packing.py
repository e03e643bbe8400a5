"""Tests for sequence packing, verifying that each document's token IDs round-trip exactly."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyway.llm.kernels.encoding import Encoder
from tallyway.llm.pack_plans import make_plan, shortest_pack_first
from tallyway.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    bucket_counts_by_length,
    place_pieces,
    plan_packing,
    tokenize,
)
from tallyway.llm.queries import packed_pieces, word_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
    write_documents,
)


def encode_token_ids(texts, tokenizer_path=None):
    encodings = Tokenizer.from_file(
        tokenizer_path or word_tokenizer_file()
    ).encode_batch(texts, add_special_tokens=False)
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def is_gapless(pieces):
    """Return whether the (start, length) ranges are contiguous and start at 0."""
    starts, lengths = zip(*sorted(pieces))
    return list(starts) == list(accumulate(lengths[:-1], initial=0))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_cached_word_encoding_matches_full_text_encoding(name, by_word):
    rng = Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x00\x1c\x85\xa0\u2003\u0301\u0338'sSΣİeE1.!(字😀",
        "n't",
        "Word",
        "x" * 50,
    ] * 5
    fragments += ["<|endoftext|>", "<|EndOfText|>"]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)),
    ]
    tokenizer_path = Path(word_tokenizer_file()).with_name(name)
    encoder = Encoder(tokenizer_path.read_text(encoding="utf-8"), 1)
    assert encoder.by_word == by_word
    for batch in (texts[:1], texts[:300], texts):
        assert encoder.encode(
            [text.encode() for text in batch]
        ).to_pylist() == encode_token_ids(batch, str(tokenizer_path))


@pytest.mark.parametrize("seed", range(10))
def test_each_histogram_piece_is_placed_exactly_once(seed):
    rng = Random(seed)
    histogram = {rng.randint(1, 64): rng.choice([1, 3, 200]) for _ in range(12)}
    placements, pack_count = shortest_pack_first(histogram, 64)
    packs = defaultdict(list)
    ranks = defaultdict(list)
    for placement in placements:
        ranks[placement.length].append((placement.first_rank, placement.packs))
        for i in range(placement.packs):
            packs[placement.first_sequence + i].append(
                (placement.offset, placement.length)
            )
    assert sorted(packs) == list(range(pack_count))
    assert all(
        is_gapless(pack) and sum(length for _, length in pack) <= 64
        for pack in packs.values()
    )
    assert all(map(is_gapless, ranks.values()))
    assert Counter(length for pack in packs.values() for _, length in pack) == histogram


def test_assigns_piece_to_shortest_pack():
    placements, _ = shortest_pack_first({7: 1, 6: 1, 3: 1}, 10)
    assert [(p.length, p.first_sequence, p.offset) for p in placements] == [
        (7, 0, 0),
        (6, 1, 0),
        (3, 1, 6),
    ]


def test_plans_stay_small_and_split_only_to_meet_padding_limit():
    uniform_plan = make_plan(10**9, dict.fromkeys(range(2_048), 10**8), 2_048, 0.02)
    assert len(uniform_plan.placements) < 10_000
    assert uniform_plan.tails[1_100] == [1_100]
    skewed_plan = make_plan(0, {1_100: 10**10}, 2_048, 0.02)
    assert skewed_plan.tails[1_100] == [1_024, 76]
    assert max(uniform_plan.padding, skewed_plan.padding) <= 0.02


@pytest.mark.parametrize("pieces", [30_000, 3 * 10**6, 3 * 10**10])
def test_skewed_lengths_are_distributed_across_buckets_at_any_scale(pieces):
    plan = make_plan(pieces // 3, {512: pieces // 3, 1_024: pieces // 3}, 2_048, 0.02)
    bucket_counts = bucket_counts_by_length(plan)
    assert plan.histogram.total() == pieces
    assert max(
        count / bucket_counts[length] for length, count in plan.histogram.items()
    ) <= min(20_000, pieces / 2_000)


def test_report_covers_each_token_once_within_padding_limit(spark, data_root):
    rows = sample_rows(data_root, "documents", "doc_id", "text")
    ids_by_doc = dict(
        zip(
            (doc_id for doc_id, _ in rows), encode_token_ids([text for _, text in rows])
        )
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in packed_pieces(spark, str(data_root / "sf0.001")).collect():
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
        assert 4 * piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        by_document[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert all(map(is_gapless, [*by_document.values(), *by_sequence.values()]))
    assert all(
        4 * sum(max(by_document[doc_id])) == len(token_ids)
        for doc_id, token_ids in ids_by_doc.items()
    )
    unpadded_lengths = [sum(max(pieces)) for pieces in by_sequence.values()]
    assert max(unpadded_lengths) <= 2_048
    assert np.mean(unpadded_lengths) >= 0.98 * 2_048


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_text(Random(1), 100) * 500),
        (2, "a " * 31),
        *[(3, "a " * 20)] * 60,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "ids", "length", "offset", "row_no"
    )
    tokens = tokenize(docs, word_tokenizer_file(), 1)
    plan = plan_packing(tokens, 32)
    placed_pieces = place_pieces(
        split_into_pieces(tokens, plan).selectExpr("*", "row_no AS origin"),
        plan,
        lot_pieces=10,
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(placed_pieces, 32).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {4 * 32}
    restored = defaultdict(bytes)
    for piece in sorted(
        placed_pieces.drop("ids").collect(), key=lambda piece: piece.start
    ):
        restored[piece.doc_id, piece.origin] += sequences[piece.sequence_id][
            4 * piece.offset :
        ][: 4 * piece.length]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        encode_token_ids([text or "" for _, text in rows]),
    )
    assert Counter((doc_id, ids) for (doc_id, _), ids in restored.items()) == Counter(
        expected
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert packed_pieces(spark, write_documents(tmp_path, [])).count() == 0
