"""Test secret scanning against a Python regex reference implementation. All credentials here are fake."""

import hashlib
import random
import re

from legwork.llm import queries
from legwork.llm.credentials import DETECTORS, SECRET, find_credentials
from tests.llm.support import documents, write_documents, with_clashing_columns
from tests.support import collect_sorted_rows

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
OPAQUE_TOKEN = "MadeUp0ForThisTest1MadeUp2ForThisTest3xy"
HEX = "0123456789abcdef01234567"

HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "user",
        "pwd",
        "host",
        "AKIA",
        ACCESS_KEY,
        OPAQUE_TOKEN,
        HEX,
        "abc",
        "12345",
    ),
    *(
        "=",
        "=",
        ": ",
        ' = "',
        "'",
        " ",
        " ",
        "\n",
        "\n\n",
        "\n[other]",
        "😀",
        "é",
        "db://me:pw@example.test",
        " " * 30,
    ),
]


def make_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(count)]


def find_regex_spans(
    text: str, pattern: str, group: int, min_length: int
) -> list[tuple[int, int]]:
    return [
        match.span(group)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]


def detect_credentials(spark, text: str, **options) -> list[tuple[str, str]]:
    spans = collect_sorted_rows(
        find_credentials(documents(spark, [(1, text)]), **options),
        "start",
        "end",
        "kind",
    )
    return [(kind, text[start:end]) for start, end, kind in spans]


def test_query_reports_all_strong_matches_with_code_point_offsets(
    spark, corpus, tmp_path
):
    texts = (
        [row[1] for row in corpus]
        + make_fuzz_texts(400)
        + ["token=token: abcdefgh", f"😀😀token={HEX}"]
    )
    findings = collect_sorted_rows(
        queries.secret_findings(spark, write_documents(tmp_path, enumerate(texts)))
    )
    assert len(findings) == len(texts)
    for text, (_, *counts, digest, spans, n_linked) in zip(texts, findings):
        spans_by_kind = {
            kind: find_regex_spans(text or "", *rule)
            for kind, rule in HIGH_CONFIDENCE_PATTERNS.items()
        }
        sorted_spans = sorted(
            ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
            key=lambda span: span[1],
        )
        strong_spans = [":".join(map(str, span)) for span in sorted_spans]
        assert counts == [len(kind_spans) for kind_spans in spans_by_kind.values()]
        assert digest == hashlib.sha256(",".join(strong_spans).encode()).hexdigest()
        assert [
            span
            for span in spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == strong_spans
        assert spans.count(":") == 2 * (len(strong_spans) + n_linked)


def test_linking_matches_brute_force_pairwise_comparison(either_plan):
    texts = make_fuzz_texts(400)
    expected = []
    n_unlinked = 0
    for doc_id, text in enumerate(texts):
        scope_boundaries = [
            match.start() for match in re.finditer(r"\n[ \t\r]*(\n|\[[^\]\n]*\])", text)
        ]
        candidates = [
            (detector, start, end, sum(offset <= start for offset in scope_boundaries))
            for detector in DETECTORS
            for start, end in find_regex_spans(
                text, detector.pattern, detector.group, detector.min_length
            )
        ]
        strong_spans = {
            (start, end) for detector, start, end, _ in candidates if not detector.weak
        }
        for detector, start, end, scope in candidates:
            nearby = [
                other
                for other, s, e, other_scope in candidates
                if other_scope == scope and max(s - end, start - e) <= 20
            ]
            is_linked = any(
                (other.role == SECRET) != (detector.role == SECRET) for other in nearby
            )
            if not detector.weak or is_linked and (start, end) not in strong_spans:
                expected.append((doc_id, start, end, detector.kind, detector.weak))
            else:
                n_unlinked += 1
    assert n_unlinked > 50 and sum(is_weak for *_, is_weak in expected) > 50
    findings_df = find_credentials(documents(either_plan, enumerate(texts)), reach=20)
    assert collect_sorted_rows(
        findings_df, "doc_id", "start", "end", "kind", "weak"
    ) == sorted(expected)


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    unlinked_text = f"See https://example.test, user: ann\n\nchecksum {OPAQUE_TOKEN}, pin: 1234\n[next]\n{ACCESS_KEY}"
    assert detect_credentials(spark, unlinked_text) == [("access", ACCESS_KEY)]
    assert detect_credentials(
        spark, f"{ACCESS_KEY}\n{OPAQUE_TOKEN}\n\nhost=db.test:5432;uid=ann;pwd=m@de!up"
    ) == [
        *[("access", ACCESS_KEY), ("opaque", OPAQUE_TOKEN)],
        *[("host", "db.test:5432"), ("account", "ann"), ("phrase", "m@de!up")],
    ]


def test_max_link_distance_is_inclusive(spark):
    text = f"{ACCESS_KEY}{' ' * 10}{OPAQUE_TOKEN}"
    assert [
        len(detect_credentials(spark, text, reach=max_distance))
        for max_distance in (9, 10)
    ] == [1, 2]


def test_reports_all_findings_in_credential_dense_text(spark):
    text = "".join(f"user=u{i} pwd=made-up-{i}\n" for i in range(20_000))
    assert find_credentials(documents(spark, [(1, text)])).count() == 40_000


def test_deduplicates_rows_and_never_links_across_texts(spark):
    rows = [(1, HEX), (1, HEX), (2, ACCESS_KEY), (2, OPAQUE_TOKEN), (3, None)]
    rows += [(None, f"user=ann {OPAQUE_TOKEN}"), (None, "user=bob")]
    findings_df = find_credentials(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted_rows(findings_df, "doc_id", "kind") == [
        (None, "account"),
        (None, "opaque"),
        (1, "hex"),
        (2, "access"),
    ]


def test_query_reports_findings_per_row_with_duplicate_or_null_ids(spark, tmp_path):
    def make_expected_row(
        doc_id: int | None, counts: tuple[int, int, int], spans: str
    ) -> tuple:
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans, 0

    rows = [
        *[(1, f"token={HEX} {ACCESS_KEY}")] * 2,
        (2, HEX),
        (2, ACCESS_KEY),
        (2, None),
        (None, HEX),
        (None, ""),
    ]
    assert collect_sorted_rows(
        queries.secret_findings(spark, write_documents(tmp_path, rows))
    ) == [
        make_expected_row(None, (0, 0, 0), ""),
        make_expected_row(None, (0, 0, 1), "hex:0:24"),
        *[make_expected_row(1, (1, 1, 1), "assign:6:30,hex:6:30,access:31:51")] * 2,
        make_expected_row(2, (0, 0, 0), ""),
        make_expected_row(2, (0, 0, 1), "hex:0:24"),
        make_expected_row(2, (0, 1, 0), "access:0:20"),
    ]


def test_empty_table_has_no_findings(spark, no_documents_dir):
    assert queries.secret_findings(spark, no_documents_dir).collect() == []
