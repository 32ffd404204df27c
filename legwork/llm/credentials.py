"""Secret scanning that links the components of a credential: identifier, secret and endpoint.

Some patterns are specific enough to be reported wherever they occur. Others, such as a username, a URL or a
random-looking string, are common in harmless text. These *weak* matches are reported only if there is a
complementary match nearby in the same scope, meaning a paragraph or a ``[section]`` of a configuration file.

The scan uses only built-in Spark functions and shuffles only the matches, never the document text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    col,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from legwork.llm.corpus import select_id_and_text
from legwork.scaling.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex detection rule. Capture ``group`` holds the value to report and must end where the match ends."""

    kind: str
    role: str | None
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64_CHAR = "[A-Za-z0-9+/]"

# Listed in precedence order, which breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|uid|(?:account|client|key)_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]+)",
        group=1,
        min_length=2,
        weak=True,
    ),
    Detector(
        "phrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|key){_ASSIGNMENT_PATTERN}([^\s"';,]+)""",
        group=1,
        min_length=4,
        weak=True,
    ),
    Detector(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{32}})(?={_BASE64_CHAR}*[a-z])(?={_BASE64_CHAR}*[A-Z])(?={_BASE64_CHAR}*\d){_BASE64_CHAR}+={{0,2}}",
        weak=True,
    ),
    Detector(
        "url_password", SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", group=1, weak=True
    ),
    Detector(
        "url", ENDPOINT, r"""(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\s"'<>]+""", weak=True
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([A-Za-z0-9.-]++(?::\d+)?)(?!://)",
        group=1,
        weak=True,
    ),
)

_SCOPE_DELIMITER = Detector("scope", None, r"\n[\x20\t\r]*+(?:\n|\[[^\]\n]*+\])")


def content_hash() -> Column:
    """Return a hash of the text as ``content``, to distinguish documents that share an ID."""
    return xxhash64("text").alias("content")


def find_credentials(
    docs: DataFrame,
    reach: int = 256,
    detectors: tuple[Detector, ...] = DETECTORS,
    with_content: bool = False,
) -> DataFrame:
    """Return one row per detected span: ``doc_id``, ``kind``, ``role``, ``weak``, ``start``, ``end`` and ``precedence``.

    Offsets are zero-based and in code points, and ``end`` is exclusive. Matches from one detector never overlap;
    matches from different detectors may, and ``precedence`` is the detector's index in ``detectors``. A weak secret
    requires an identifier or endpoint within ``reach`` code points, and a weak identifier or endpoint likewise
    requires a secret. A weak match is dropped if a strong detector found the same span.

    Null or empty text yields no spans. Duplicate rows are treated as one. Matches from different texts are never
    paired, even if their IDs are equal or null. ``with_content`` adds the :func:`content_hash` of each span's document.
    """
    if reach < 1:
        raise ValueError(f"reach must be at least 1, not {reach}")
    candidates = materialize(
        _extract_scoped_candidates(select_id_and_text(docs), detectors)
    )
    findings = candidates.where("NOT weak").unionByName(
        _filter_paired_weak_candidates(candidates.where("weak"), candidates, reach)
    )
    doc_key = ["doc_id", "content"] if with_content else ["doc_id"]
    return findings.select(
        *doc_key, "kind", "role", "weak", "start", "end", "precedence"
    )


def _match_lengths(detector: Detector, precedence: int) -> Column:
    """Return the detector's metadata with the lengths of each match, its value and the gap since the previous match."""
    pattern = lit(detector.pattern)
    substrings = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, detector.group).alias("value"),
    )
    fields = ("gap", "match", "value")
    lengths = transform(
        substrings,
        lambda x: struct(*(length(x[field]).alias(field) for field in fields)),
    )
    return struct(
        lit(precedence).alias("precedence"),
        lit(detector.kind).alias("kind"),
        lit(detector.role).cast("string").alias("role"),
        lit(detector.weak).alias("weak"),
        lit(detector.min_length).alias("min_length"),
        when(col("text").rlike(detector.pattern), lengths).alias("lengths"),
    )


def _extract_scoped_candidates(
    docs: DataFrame, detectors: tuple[Detector, ...]
) -> DataFrame:
    """Return all candidate spans with their offsets and the index of their ``scope`` within the document."""
    detector_results = array(
        *(
            _match_lengths(detector, i)
            for i, detector in enumerate((*detectors, _SCOPE_DELIMITER))
        )
    )
    by_detector = docs.select("doc_id", content_hash(), detector_results.alias("found"))
    by_detector = by_detector.select("doc_id", "content", inline("found"))
    matches = by_detector.select(
        "*", posexplode("lengths").alias("number", "length")
    ).drop("lengths")
    matches = matches.where("length.match IS NOT NULL").distinct()

    # Spark's regex extraction returns no offsets, so compute each end offset as a running sum of gap and match lengths.
    doc_key = ["doc_id", "content"]
    cumulative_window = Window.partitionBy(*doc_key, "precedence").orderBy("number")
    end = F.sum(expr("length.gap + length.match")).over(cumulative_window)
    spans = (
        matches.repartition(*doc_key)
        .withColumn("end", end)
        .where("length.value >= min_length")
    )
    spans = spans.withColumn("start", col("end") - col("length.value"))
    scope = count_if(col("role").isNull()).over(
        Window.partitionBy(*doc_key).orderBy("start")
    )
    only_weak = bool_and("weak").over(Window.partitionBy(*doc_key, "start", "end"))
    scoped_spans = spans.withColumns({"scope": scope, "only_weak": only_weak})
    candidates = scoped_spans.where("role IS NOT NULL AND weak = only_weak")
    return candidates.select(
        *doc_key, "scope", "kind", "role", "weak", "start", "end", "precedence"
    )


def _filter_paired_weak_candidates(
    weak_candidates: DataFrame, candidates: DataFrame, reach: int
) -> DataFrame:
    """Return the weak candidates that have a complementary candidate within ``reach`` code points.

    The range join is implemented as an equi-join on bins of ``reach`` code points. The number of candidates per
    bin is bounded, so the cost per candidate stays bounded even if a document contains nothing but credentials.
    """

    def explode_bins(spans: DataFrame, margin: int) -> DataFrame:
        bins_expr = f"sequence(greatest(start - {margin}, 0) div {reach}, (`end` + {margin}) div {reach})"
        return spans.withColumn("stretch", explode(expr(bins_expr)))

    same_bin = " AND ".join(
        f"part.{key} <=> other.{key}"
        for key in ("doc_id", "content", "scope", "stretch")
    )
    in_range = (
        f"other.start - part.end <= {reach} AND part.start - other.end <= {reach}"
    )
    complementary_roles = f"(part.role = '{SECRET}') != (other.role = '{SECRET}')"
    paired_candidates = (
        explode_bins(weak_candidates, reach)
        .alias("part")
        .join(
            explode_bins(candidates, 0).alias("other"),
            expr(f"{same_bin} AND {in_range} AND {complementary_roles}"),
            "left_semi",
        )
    )
    return paired_candidates.drop("stretch").distinct()
