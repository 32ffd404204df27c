"""Test that packed sequences contain every token exactly once and round-trip to the original documents."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from legwork.llm import queries
from legwork.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import documents, with_clashing_columns
from tests.support import shuffled_rows

END, PAD = 1, 50_256


def test_query_packs_all_documents_without_gaps(spark, tokenizer, corpus, corpus_dir):
    tokens_by_doc = {
        doc_id: tokenizer.encode(text or "").ids + [END] for doc_id, text, *_ in corpus
    }
    packed_counts, position = Counter(), 0
    for piece in (
        queries.packed_pieces(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert 0 < piece.length <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4").tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


@pytest.mark.parametrize("length", [1, 7])
def test_packing_round_trips_including_edge_cases(either_plan, tokenizer, length):
    rows = [(1, "twice over")] * 2 + [
        (2, None),
        (3, ""),
        (None, "no id"),
        (4, "it's  <|endoftext|> 日本語 😀\n\nx " * 9),
    ]
    rows += [(doc_id, "word " * doc_id) for doc_id in range(5, 30)]
    pieces = pack_documents(
        with_clashing_columns(documents(either_plan, rows).repartition(5)), length, END
    )
    sequences = assemble_sequences(pieces, length, PAD).orderBy("sequence_id").collect()
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {length}

    unpacked = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [PAD] * (length - sequence.n_tokens)
        for offset, doc_id, start, size in sequence.boundaries:
            unpacked[doc_id, sequence.sequence_id * length + offset - start] += ids[
                offset : offset + size
            ]
    assert {ids[-1] for ids in unpacked.values()} == {END}
    decoded = [
        (doc_id, tokenizer.decode(ids[:-1], skip_special_tokens=False))
        for (doc_id, _), ids in unpacked.items()
    ]
    assert Counter(decoded) == Counter((doc_id, text or "") for doc_id, text in rows)


def test_packing_does_not_shuffle_tokens(spark):
    assert (
        shuffled_rows(
            pack_documents(documents(spark, [(1, "one"), (2, "two")]), 4, END)
        )
        == 0
    )


def test_empty_table_returns_no_pieces(spark, no_documents_dir):
    assert queries.packed_pieces(spark, no_documents_dir).collect() == []
