"""Test each corpus pipeline stage on the output of the previous stage."""

from collections import Counter
from fractions import Fraction

import corpus_pipeline
from legwork.scaling.scratch import materialize
from tests.llm.support import (
    DOCUMENTS,
    documents,
    lower_ascii,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_near_duplicates import reference_near_duplicates
from tests.support import make_session

FEW_PARTITIONS_SETTINGS = {"spark.sql.shuffle.partitions": 2}


def test_each_stage_produces_expected_output(spark, tokenizer, corpus):
    session = make_session(spark, FEW_PARTITIONS_SETTINGS)
    rows = corpus + corpus[:5]
    docs, outputs = with_clashing_columns(documents(session, rows)), {}
    input_dtypes = docs.dtypes
    *filters, (_, packing) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(session, docs, ""))
        assert docs.dtypes == input_dtypes
        outputs[name] = [
            tuple(row) for row in docs.select(*DOCUMENTS.columns).collect()
        ]

    identified = Counter(outputs["language_id"])
    assert identified >= Counter(
        row for row in rows if row[3] and len(words_of(row[1])) > 5
    )
    assert all(any(map(str.isalpha, text)) for _, text, *_ in identified)

    assert sorted(outputs["exact_dedup"]) == sorted(
        {lower_ascii(row[1]): row for row in sorted(identified)}.values()
    )

    classes = reference_near_duplicates(outputs["exact_dedup"], Fraction(8, 10))
    assert sorted(row[0] for row in outputs["near_dedup"]) == [
        doc_id for doc_id, *_, is_kept in classes if is_kept
    ]
    assert (
        len(rows)
        > identified.total()
        > len(outputs["exact_dedup"])
        > len(outputs["near_dedup"])
    )

    mixed = Counter(outputs["mixing"])
    assert mixed.keys() <= set(outputs["near_dedup"]) and set(mixed.values()) == {1, 2}
    words_before, words_after = (
        sum(len(words_of(row[1])) for row in outputs[name])
        for name in ("near_dedup", "mixing")
    )
    assert 1.45 < words_after / words_before < 1.55

    packed_counts = dict(
        packing(session, docs, "").groupBy("doc_id").sum("length").collect()
    )
    assert packed_counts == {
        row[0]: copies * (len(tokenizer.encode(row[1])) + 1)
        for row, copies in mixed.items()
    }


def test_pipeline_handles_empty_table(spark, no_documents_dir):
    pieces = corpus_pipeline.run(
        make_session(spark, FEW_PARTITIONS_SETTINGS), no_documents_dir
    )
    assert {"doc_id", "sequence_id", "ids"} <= set(
        pieces.columns
    ) and pieces.collect() == []
