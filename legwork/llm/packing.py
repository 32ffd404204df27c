"""Pack documents into fixed-length sequences by concatenating their tokens and chunking the stream.

Each input partition is tokenized once and materialized with partition-local document offsets. A prefix sum over
the partition totals then gives each document its global offset, which determines the sequences it spans. This
requires no shuffle of token data, and only the final sequence needs padding.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)
from tokenizers import Tokenizer

from legwork.llm.corpus import (
    to_binary_array,
    select_id_and_text,
    map_texts,
    small_arrow_batches,
)
from legwork.llm.offsets import with_cell_offsets
from legwork.llm.tokenizer import (
    CachedUnitMapper,
    load_tokenizer,
    build_word_symbol_mapper,
    broadcast_tokenizer,
)
from legwork.scaling.scratch import materialize

# Token ids are stored in binary columns as unsigned little-endian integers, the layout training loaders memory-map.
ID_TYPE, ID_BYTES = "<u4", 4


def pack_documents(
    docs: DataFrame, length: int, eos_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens and return one row per document segment in a sequence.

    A document is its token ids followed by ``eos_id``, ``doc_tokens`` in total. Each segment has the ``doc_id``, its
    ``start`` in the document, its ``length``, its token ``ids``, its ``sequence_id`` and its ``offset`` in that
    sequence. The token stream preserves the input's partition and row order.

    A null or empty text yields only the EOS token. Every row is packed, including rows with a null id and
    duplicates such as those in a mix.
    """
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length}")
    # Materialize so both passes see the same partitions, even if tasks are retried after an executor is lost.
    with small_arrow_batches(docs.sparkSession):
        tokenized = materialize(
            _tokenize(docs, eos_id, tokenizer_path).withColumn(
                "part", spark_partition_id()
            )
        )
    docs_with_offsets = with_cell_offsets(tokenized, [], "part", col("doc_tokens"))
    docs_with_offsets = docs_with_offsets.withColumn(
        "first", col("cell_offset") + col("offset_in_part")
    )
    sequence_ids = expr(
        f"explode(sequence(first div {length}, (first + doc_tokens - 1) div {length}))"
    )

    sequence_start = col("sequence_id") * length
    segment_start = greatest("first", sequence_start)
    segment_end = least(col("first") + col("doc_tokens"), sequence_start + length)
    offset_in_doc = segment_start - col("first")
    return docs_with_offsets.withColumn("sequence_id", sequence_ids).select(
        "doc_id",
        offset_in_doc.alias("start"),
        (segment_end - segment_start).alias("length"),
        substring(
            "ids",
            offset_in_doc * ID_BYTES + 1,
            (segment_end - segment_start) * ID_BYTES,
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def assemble_sequences(segments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``length``, unpadded ``n_tokens`` and ``boundaries``.

    The boundaries list each segment's ``offset``, ``doc_id``, ``start`` and ``length``, which a trainer uses to build
    attention masks and position ids.
    """
    boundary = struct("offset", "doc_id", "start", "length").alias("boundary")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(boundary, "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.boundary").alias("boundaries"),
    )


def _tokenize(docs: DataFrame, eos_id: int, tokenizer_path: str | None) -> DataFrame:
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_broadcast)
        mapper = CachedUnitMapper(tokenizer, _build_encoder(tokenizer))
        batch_offset = 0
        for batch in batches:
            data, offsets = mapper.map(batch["text"])
            ids = np.insert(
                data.view(np.uint32), offsets[1:] // ID_BYTES, eos_id
            ).astype(ID_TYPE, copy=False)
            offsets = offsets // ID_BYTES + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(ids, offsets * ID_BYTES),
                    "doc_tokens": np.diff(offsets),
                    "offset_in_part": batch_offset + offsets[:-1],
                }
            )
            batch_offset += len(ids)

    return map_texts(
        select_id_and_text(docs),
        tokenize_batches,
        "doc_id long, ids binary, doc_tokens long, offset_in_part long",
    )


def _build_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], Iterator[bytes]]:
    word_to_symbols = build_word_symbol_mapper(tokenizer)
    tokenize_symbols = tokenizer.model.tokenize

    def encode(units: list[str]) -> Iterator[bytes]:
        for unit in units:
            if symbols := word_to_symbols(unit):
                yield array(
                    "I", [token.id for token in tokenize_symbols(symbols)]
                ).tobytes()
            else:
                yield array(
                    "I", tokenizer.encode(unit, add_special_tokens=False).ids
                ).tobytes()

    return encode
