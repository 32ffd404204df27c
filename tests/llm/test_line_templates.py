"""Test boilerplate removal against hand-computed cases and a pure Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

from legwork.llm import queries
from legwork.llm.line_templates import (
    TemplateRules,
    drop_boilerplate_lines,
    find_boilerplate_lines,
)
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    random_text,
    read_document_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted_rows

MIN_THREE_DOCS_RULES = TemplateRules(min_documents=3)


def reference_template_removal(
    texts: dict[int, str], min_documents: int
) -> list[tuple]:
    lines = {}
    for doc_id, text in texts.items():
        for line_no, tokens in enumerate(map(words_of, text.split("\n"))):
            masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
            if tokens:
                template = masked if len(masked) - masked.count("<*>") >= 2 else tokens
                lines[doc_id, line_no] = (len(tokens), *masked[:2]), tuple(template)
    occurrences = {(doc_id, *line) for (doc_id, _), line in lines.items()}
    support = Counter(
        (leaf_key, *field)
        for _, leaf_key, template in occurrences
        for field in enumerate(template)
    )

    line_ids_by_template = defaultdict(set)
    for line_id, (leaf_key, template) in lines.items():
        constant_mask = [
            support[leaf_key, *field] >= min_documents for field in enumerate(template)
        ]
        if sum(constant_mask) >= max(4, 0.6 * len(template)):
            template = tuple(
                token if is_constant else "<*>"
                for token, is_constant in zip(template, constant_mask)
            )
        line_ids_by_template[template].add(line_id)
    dropped_ids = set().union(
        *(
            line_ids
            for line_ids in line_ids_by_template.values()
            if len(dict(line_ids)) >= min_documents
        )
    )
    return sorted(
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) not in dropped_ids
            ),
        )
        for doc_id, text in texts.items()
    )


def test_query_matches_reference_and_retains_most_text(spark, medium_dir):
    texts = {doc_id: text for doc_id, text, *_ in read_document_rows(medium_dir)}
    expected = reference_template_removal(texts, 10)
    assert (
        0.95
        < sum(len(text) for _, text in expected) / sum(map(len, texts.values()))
        < 1
    )
    assert (
        collect_sorted_rows(
            queries.documents_without_boilerplate(spark, medium_dir), "doc_id", "text"
        )
        == expected
    )


def test_matches_reference_when_many_lines_share_a_leaf_key(either_plan):
    rng = random.Random(0)

    def make_line() -> str:
        return " ".join(
            rng.choice(["a", "a", "b", "7", random_text(rng, 1)])
            for _ in range(rng.randrange(8))
        )

    texts = {doc_id: "\n".join(make_line() for _ in range(8)) for doc_id in range(200)}
    cleaned_df = drop_boilerplate_lines(
        documents(either_plan, texts.items()), MIN_THREE_DOCS_RULES
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text"
    ) == reference_template_removal(texts, 3)


def test_masks_variable_fields_but_keeps_lines_sharing_only_a_prefix(spark):
    rng = random.Random(1)
    bodies = [f"It was {random_text(rng, 5)}" for _ in range(3)]
    pages = [
        f"Posted by {name} on 2024-01-0{day} in news\n{body}\n\n  Page {day} of 30\r"
        for day, name, body in zip((1, 2, 3), ("ann", "bob", "cy"), bodies)
    ]
    docs_df = documents(spark, enumerate(pages))
    boilerplate_df = (
        find_boilerplate_lines(docs_df, MIN_THREE_DOCS_RULES)
        .select("line_no", "template", "documents")
        .distinct()
    )
    assert collect_sorted_rows(boilerplate_df) == [
        (0, "Posted by <*> on <*> in news", 3),
        (3, "Page <*> of <*>", 3),
    ]
    cleaned_df = drop_boilerplate_lines(docs_df, MIN_THREE_DOCS_RULES)
    assert collect_sorted_rows(
        cleaned_df, "text", "n_lines", "dropped_lines"
    ) == sorted((f"{body}\n", 4, [0, 3]) for body in bodies)


def test_drops_one_or_two_token_lines_only_if_repeated_verbatim(spark):
    # These pages are synthetic test data.
    recurring_lines = [
        "Advertisement",
        "Read more",
        "Copyright 2024",
        "https://example.com/",
        "版权所有",
    ]
    bodies = [
        f"Read {name}\n\n \t\nChapter {i}\n{i}"
        for i, name in enumerate(("ann", "bob", "cy"))
    ]
    bodies[:2] = [f"{body}\nOnly twice\nOnly twice" for body in bodies[:2]]
    docs_df = documents(
        spark, enumerate("\n".join([*recurring_lines, body]) for body in bodies)
    )
    boilerplate_df = (
        find_boilerplate_lines(docs_df, MIN_THREE_DOCS_RULES)
        .select("template", "documents")
        .distinct()
    )
    assert collect_sorted_rows(boilerplate_df) == sorted(
        (line, 3) for line in recurring_lines
    )
    assert collect_sorted_rows(
        drop_boilerplate_lines(docs_df, MIN_THREE_DOCS_RULES), "doc_id", "text"
    ) == list(enumerate(bodies))


def test_handles_edge_case_rows(spark):
    footer = "all rights reserved"
    repetitive_text = "sing it again\n" * 50_000
    rows = [
        (1, footer),
        (None, f"own\n{footer}"),
        (None, f"{footer}\nmine"),
        (2, None),
        (3, ""),
        (4, repetitive_text),
    ]
    rows += [(5, "one repeated row")] * 3 + [
        (doc_id, f"{doc_id} 22 333\nToo short") for doc_id in (6, 7, 8)
    ]
    cleaned_df = drop_boilerplate_lines(
        with_clashing_columns(documents(spark, rows)), MIN_THREE_DOCS_RULES
    )
    numeric_rows = [(doc_id, f"{doc_id} 22 333") for doc_id in (6, 7, 8)]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (None, "mine"),
        (None, "own"),
        (1, ""),
        *rows[3:-3],
        *numeric_rows,
    ]
    assert collect_sorted_rows(cleaned_df.where("doc_id < 4"), "doc_id", "n_lines") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    assert_clashing_columns_kept(cleaned_df)


def test_empty_table_returns_no_rows(spark, no_documents_dir):
    assert (
        queries.documents_without_boilerplate(spark, no_documents_dir).collect() == []
    )
