from itertools import accumulate, groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from accrue.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, in_small_parts, prose, words


def in_order(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 30)), min_size=1, max_size=40)
)
def test_find_optimal_splits_minimizes_total_cost(candidates):
    positions = [0, *accumulate(gap for gap, _ in candidates)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in candidates)]))

    def segment_cost(start, end):
        return (
            16 - (end - start) + penalties[end] if end - start <= 16 else float("inf")
        )

    min_costs = {0: 0}
    for position in positions[1:]:
        min_costs[position] = min(
            prefix_cost + segment_cost(start, position)
            for start, prefix_cost in min_costs.items()
        )
    splits = find_optimal_splits(positions, list(penalties.values()), 16)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert (
        sum(segment_cost(*pair) for pair in pairwise(splits))
        == min_costs[positions[-1]]
    )


def test_packs_every_token_once_in_order_with_low_padding(
    spark, tokenizer, library_ids
):
    texts = [prose(n, n * 7 % 900) for n in range(300)]
    texts += [*EDGE_CASE_TEXTS, " ".join(words("no stops", 60_000)), "!!! ! !"]
    docs = documents(spark, texts)
    with in_small_parts(spark):
        pieces = in_order(
            pack_documents(docs.repartition(7), tokenizer, block_bytes=300_000)
        )
    assert pieces == in_order(pack_documents(docs, tokenizer, block_bytes=300_000))

    by_document = [
        (doc_id, list(group))
        for doc_id, group in groupby(pieces, lambda piece: piece.doc_id)
    ]
    assert [doc_id for doc_id, _ in by_document] == list(range(len(texts)))
    for doc_id, doc_pieces in by_document:
        ids = [*library_ids(texts[doc_id]), 0]
        assert [
            token for piece in doc_pieces for token in unpack_token_ids(piece)
        ] == ids
        assert all(
            unpack_token_ids(piece) == ids[piece.start :][: piece.length]
            for piece in doc_pieces
        )
        assert {piece.doc_tokens for piece in doc_pieces} == {len(ids)}

    sequence_lengths = []
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, sizes = zip(
            *[(piece.offset, piece.length) for piece in sequence_pieces]
        )
        assert offsets == (0, *accumulate(sizes[:-1]))
        sequence_lengths.append(sum(sizes))
    assert max(sequence_lengths) <= 1024 and np.mean(sequence_lengths) > 0.97 * 1024


def test_splits_at_sentence_boundary_when_padding_saved_exceeds_penalty(
    spark, tokenizer
):
    docs = documents(spark, ["a b. c d.", "e f. g h.", "i j k l. m n o p q."])

    def get_piece_lengths(penalty):
        pieces = in_order(
            pack_documents(docs, tokenizer, PackingConfig(10, sentence_penalty=penalty))
        )
        return [
            [p.length for p in group]
            for _, group in groupby(pieces, lambda p: p.sequence_id)
        ]

    # A second split saves one sequence, i.e. ten padding tokens.
    assert get_piece_lengths(11) == [[7], [7], [5], [7]]
    assert get_piece_lengths(9) == [[7, 3], [4, 5], [7]]


def test_pads_sequences_unless_length_is_power_of_two(spark, tokenizer, library_ids):
    config = PackingConfig(length=6, end_id=7)
    pieces = pack_documents(documents(spark, ["a b c", "a b", "a"]), tokenizer, config)
    sequences = (
        assemble_sequences(pieces, config, pad_id=300).orderBy("sequence_id").collect()
    )
    a, b, c = library_ids("a b c")
    assert [
        (row.n_tokens, row.offsets, unpack_token_ids(row)) for row in sequences
    ] == [
        (4, [0], [a, b, c, 7]),
        (5, [0, 3], [a, b, 7, a, 7, 300]),
    ]


def test_handles_edge_case_ids_duplicate_rows_and_column_name_collisions(
    spark, tokenizer
):
    docs = documents(
        spark, ["b", "a", "a", None, "c"], [5, 5, 5, None, -1]
    ).withColumns(
        {name: lit("x") for name in ("shard", "block", "place", "start", "ids")}
    )
    pieces = in_order(pack_documents(docs, tokenizer))
    assert [(piece.doc_id, unpack_token_ids(piece)) for piece in pieces] == [
        (None, [0]),
        (-1, [66, 0]),
        (5, [64, 0]),
        (5, [64, 0]),
        (5, [65, 0]),
    ]
    assert pack_documents(docs.limit(0), tokenizer).collect() == []
