"""Remove boilerplate lines, including lines with variable fields such as a name, a date or a counter.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al., "Drain", 2017): the first level is
the token count, the next levels are the leading tokens, and tokens containing a digit are masked as ``<*>``.
Within a leaf, a token that is frequent at its position is a constant and any other is a variable field. A line is
dropped if its template recurs across documents.

Constants are found by aggregation rather than by passing a leaf's lines through a sequential parser. The result is
therefore independent of line order, and even a skewed leaf with a third of all lines is spread across all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from legwork.functions.lists import collect_ordered_list
from legwork.llm.corpus import WORD_PATTERN, doc_id, unpack_row, pack_row, text_or_empty
from legwork.scaling.joins import join_group_values, prepare_join_side
from legwork.scaling.scratch import materialize, materialize_result

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a template as boilerplate.

    A template must occur in at least ``min_documents`` documents. Variable fields become wildcards only if constants
    make up at least ``min_similarity`` of a line's tokens and number at least two more than the ``leading_tokens``
    that select the leaf. This stops sentences that only share a prefix from sharing a template. A line of one or two
    tokens is its own template, with numbers left unmasked.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    min_similarity: float = 0.6


def find_boilerplate_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each boilerplate line's ``doc_id``, zero-based ``line_no``, ``template`` and ``documents`` count.

    Documents are identified by ``document``, a hash of id and text, so duplicate rows count once and different texts
    count separately regardless of id. Lines are split on line feeds and tokens on ASCII whitespace.
    """

    def build_result() -> DataFrame:
        lines = _tokenize_lines(docs, rules)
        # A template cannot be more frequent than its leaf, so this filters out nearly all prose early.
        frequent_leaves = materialize(
            lines.groupBy("leaf")
            .count()
            .where(col("count") >= rules.min_documents)
            .select("leaf")
        )
        masked = lines.join(
            prepare_join_side(frequent_leaves), "leaf", "left_semi"
        ).withColumn("shape", _line_shape(col("tokens")))
        candidates = materialize(
            masked.drop("tokens").withColumn("shape_id", xxhash64("shape"))
        )
        templates = materialize(
            _build_templates(candidates, rules).withColumn(
                "template_id", xxhash64("template")
            )
        )

        parsed = candidates.join(
            prepare_join_side(templates.drop("template")), "shape_id"
        )
        parsed = materialize(
            parsed.select("document", "doc_id", "line_no", "template_id").distinct()
        )
        doc_counts = parsed.groupBy("template_id").agg(
            count_distinct("document").alias("documents")
        )
        recurring = doc_counts.where(col("documents") >= rules.min_documents)
        boilerplate = recurring.join(
            templates.select("template_id", "template").distinct(), "template_id"
        )
        return parsed.join(
            prepare_join_side(materialize(boilerplate)), "template_id"
        ).drop("template_id")

    return materialize_result(docs.sparkSession, build_result)


def drop_boilerplate_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove boilerplate from ``text``, and add the original line count ``n_lines`` and ``dropped_lines``.

    A recurring line is removed from every document, so deduplicate documents first. All other lines are preserved,
    including blank ones. A null text stays null and has zero lines. A text that is all boilerplate becomes empty.
    """
    line_numbers = sort_array(collect_list("line_no")).alias("dropped_lines")
    dropped = materialize(
        find_boilerplate_lines(docs, rules)
        .groupBy("doc_id", "document")
        .agg(line_numbers)
    )
    df = join_group_values(
        docs.select(pack_row(), doc_id(), _document_hash()),
        dropped,
        ["doc_id", "document"],
    )
    df = df.withColumn("lines", split("row.text", "\n"))
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "dropped_lines"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda line_no: get("lines", line_no)), "\n"
    )
    return unpack_row(
        df,
        text=when(col("dropped_lines").isNull(), col("row.text")).otherwise(
            cleaned_text
        ),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        dropped_lines=coalesce("dropped_lines", array()),
    )


def _document_hash() -> Column:
    return xxhash64(doc_id(), text_or_empty()).alias("document")


def _mask_numeric_token(token: Column) -> Column:
    return when(token.rlike("[0-9]"), WILDCARD).otherwise(token)


def _tokenize_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``tokens`` and parse tree ``leaf`` of each non-blank line."""
    tokenized = transform(
        split("text", "\n"), lambda line: regexp_extract_all(line, lit(WORD_PATTERN), 0)
    )
    lines = docs.select(doc_id(), text_or_empty(), _document_hash())
    lines = lines.select(
        "doc_id", "document", posexplode(tokenized).alias("line_no", "tokens")
    )
    leaf = xxhash64(
        size("tokens"),
        transform(F.slice("tokens", 1, rules.leading_tokens), _mask_numeric_token),
    )
    return lines.where(size("tokens") > 0).withColumn("leaf", leaf)


def _line_shape(tokens: Column) -> Column:
    """Return the line with numbers masked, unless fewer than two words would remain, as in a numeric table row."""
    masked = transform(tokens, _mask_numeric_token)
    return array_join(
        when(size(array_remove(masked, WILDCARD)) >= 2, masked).otherwise(tokens), " "
    )


def _build_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Build a ``template`` per ``shape_id``, replacing variable fields with wildcards if enough constants remain."""
    support = lines.groupBy("shape_id").agg(
        count_distinct("document").alias("documents")
    )
    shapes = materialize(
        lines.select("shape_id", "leaf", "shape").distinct().join(support, "shape_id")
    )
    fields = shapes.select(
        "*", posexplode(split("shape", " ")).alias("position", "token")
    ).drop("shape")
    key_cols = ["leaf", "position", "token"]
    constants = fields.groupBy(*key_cols).agg(
        (F.sum("documents") >= rules.min_documents).alias("is_constant")
    )
    fields = fields.join(
        prepare_join_side(materialize(constants.where("is_constant"))), key_cols, "left"
    )
    ordered_fields = collect_ordered_list(struct("token", "is_constant"), ["position"])
    fields_by_shape = fields.groupBy("shape_id").agg(ordered_fields.alias("all"))

    n_constant = size(array_compact("all.is_constant"))
    is_similar = n_constant >= greatest(
        size("all") * rules.min_similarity, lit(rules.leading_tokens + 2)
    )
    with_wildcards = transform(
        "all",
        lambda field: when(field["is_constant"], field["token"]).otherwise(WILDCARD),
    )
    tokens = when(is_similar, with_wildcards).otherwise(col("all.token"))
    return fields_by_shape.select("shape_id", array_join(tokens, " ").alias("template"))
