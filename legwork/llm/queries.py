"""Corpus queries over the ``documents`` table. Each takes a SparkSession and a directory of tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    when,
    zeroifnull,
)

from legwork.functions.lists import collect_ordered_list
from legwork.llm.corpus import (
    documents_path,
    select_id_and_text,
    read_documents,
    text_or_empty,
)
from legwork.llm.credentials import content_hash, find_credentials
from legwork.llm.exact_duplicates import find_exact_duplicates
from legwork.llm.language import identify_languages, train_language_model
from legwork.llm.line_templates import drop_boilerplate_lines
from legwork.llm.mixing import Recipe, round_robin_weights, plan_mix
from legwork.llm.near_duplicates import find_near_duplicates
from legwork.llm.packing import pack_documents
from legwork.llm.sharding import assign_shards
from legwork.llm.token_counts import longest_prefix_within, prefix_token_counts

SHARDS = 16
TOKEN_LIMIT = 1024
SEQUENCE_LENGTH, END_ID = 2048, 1
MIX_WEIGHTS = (5, 2, 1)
MIX_RECIPE = Recipe(share=1.5, max_epochs=2, shards=SHARDS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a shingle similarity threshold of 0.85."""
    return find_near_duplicates(read_documents(spark, data_dir), threshold=0.85)


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE normalised AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM normalised)
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER doc, lead(word, 2) OVER doc, lead(word, 3) OVER doc,
                     lead(word, 4) OVER doc) AS shingle
    FROM words
    WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM normalised LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles own JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT own.doc_id, other_id
    FROM intersections JOIN sizes own USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common >= 85 * (own.n_shingles + other.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document finding counts, a digest of the strong findings, and all spans as ``kind:start:end``.

    Each row gets the findings for its own text, even if its id is duplicated or null.
    """

    def format_spans(condition: Column) -> Column:
        span = when(condition, concat_ws(":", "kind", "start", "end"))
        return array_join(collect_ordered_list(span, ["start", "precedence"]), ",")

    docs = read_documents(spark, data_dir)
    kinds = ("assign", "access", "hex")
    grouped_findings = find_credentials(docs, with_content=True).groupBy(
        "doc_id", "content"
    )
    findings = grouped_findings.agg(
        *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in kinds),
        format_spans(~col("weak")).alias("base"),
        format_spans(lit(True)).alias("spans"),
        count_if("weak").alias("n_linked"),
    )
    doc_keys = select_id_and_text(docs).select("doc_id", content_hash()).alias("doc")
    join_condition = expr("doc.doc_id <=> found.doc_id AND doc.content = found.content")
    return doc_keys.join(findings.alias("found"), join_condition, "left").select(
        "doc.doc_id",
        *(zeroifnull(f"n_{kind}").alias(f"n_{kind}") for kind in kinds),
        sha2(coalesce("base", lit("")), 256).alias("base_sha256"),
        coalesce("spans", lit("")).alias("spans"),
        zeroifnull("n_linked").alias("n_linked"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. ``law`` is ``rows``: shard row counts differ by at most one."""
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(doc_stats, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
        "source",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the limit, and how many code points fit the limit."""
    return prefix_token_counts(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count a weighted mix samples from each document. Each source meets its ``target`` exactly."""
    config = replace(MIX_RECIPE, whole_documents=False)
    mix = plan_mix(
        read_documents(spark, data_dir), round_robin_weights(MIX_WEIGHTS), config
    )
    return mix.words_taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its exact-duplicate group."""
    return find_exact_duplicates(spark, documents_path(data_dir)).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest AS text_sha256",
    )


EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, those whose template recurs across documents, from each document."""
    return drop_boilerplate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id", "n_lines", "bigint(size(dropped_lines)) AS n_dropped", "text"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece's boundaries with a checksum of its token ids."""
    pieces = pack_documents(read_documents(spark, data_dir), SEQUENCE_LENGTH, END_ID)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 4 == 2)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
