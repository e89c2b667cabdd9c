"""Pack documents into fixed-length training sequences by concatenating and chunking.

All token ids form one stream, ordered by input partition and row. The first pass tokenises each
partition and records partition-local document offsets. Prefix sums over the partition token counts
convert these to global offsets, and the second pass splits the stream at every multiple of the
window size. Tokens are never shuffled, and only the last sequence can be shorter than the window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.sql import aggregate
from outreach.llm.arrays import lengths_to_offsets, pack, unpack_column
from outreach.llm.corpus import select_texts
from outreach.llm.memory import release_memory
from outreach.llm.tokenization import Vocabulary
from outreach.operators.joins import broadcast_if_small
from outreach.sources.storage import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENISED_SCHEMA = (
    "doc_id bigint, part int, local_start bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 1024, separator_id: int = 0
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per chunk.

    A chunk covers `length` tokens of document `doc_id` (`doc_tokens` in total), beginning at
    `start`, and is placed at `offset` in `sequence_id`. `ids` holds its tokens as little-endian
    uint32 values. Every document ends with `separator_id`, so a null or empty text yields only that
    token. Long texts span multiple sequences. Duplicate rows and rows with a null id are packed
    like any other. Empty input produces no rows.
    """
    if window < 1:
        raise ValueError("A sequence must hold at least one token")
    vocabulary = Vocabulary.load(tokenizer_path)
    tokenised = select_texts(docs).mapInArrow(
        lambda batches: _tokenise_partition(batches, vocabulary, separator_id),
        _TOKENISED_SCHEMA,
    )
    # Materialize so that both passes read the same data, even if a task is retried.
    tokenised = materialize(tokenised, "tokens")
    return (
        tokenised.join(
            broadcast_if_small(_compute_partition_offsets(tokenised)), "part"
        )
        .selectExpr(
            "doc_id", "doc_tokens", "ids", "part_start + local_start AS doc_start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(doc_start DIV {window}, (doc_start + doc_tokens - 1) DIV {window}))"
            " AS sequence_id",
        )
        .selectExpr(
            "*",
            f"greatest(sequence_id * {window} - doc_start, 0) AS start",
            f"least((sequence_id + 1) * {window} - doc_start, doc_tokens) AS stop",
        )
        .selectExpr(
            "doc_id",
            "start",
            "stop - start AS length",
            "doc_tokens",
            "sequence_id",
            f"(doc_start + start) % {window} AS offset",
            f"substring(ids, start * {_TOKEN_ID_DTYPE.itemsize} + 1, (stop - start) * {_TOKEN_ID_DTYPE.itemsize}) AS ids",
        )
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `input_ids` padded to `window` and chunk `boundaries`."""

    @F.arrow_udf("array<int>")
    def unpack_token_ids(packed: pa.Array) -> pa.Array:
        ids, offsets = unpack_column(packed, _TOKEN_ID_DTYPE)
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    sorted_chunks_expr = (
        "array_sort(collect_list(struct(offset, doc_id, start, length, ids))) AS pieces"
    )
    concatenated_ids = F.expr(
        "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail))"
    )
    return (
        aggregate(chunks, ["sequence_id"], sorted_chunks_expr)
        .withColumn("ids", unpack_token_ids(concatenated_ids))
        .selectExpr(
            "sequence_id",
            f"concat(ids, array_repeat({pad_id}, {window} - size(ids))) AS input_ids",
            "transform(pieces, p -> struct(p.offset, p.doc_id, p.start, p.length)) AS boundaries",
        )
    )


def _tokenise_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, separator_id: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = vocabulary.encoder()
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for id_lists in encode(batch["text"]):
            list_offsets = id_lists.offsets.to_numpy()
            ids = np.insert(
                id_lists.values.to_numpy(), list_offsets[1:], separator_id
            ).astype(_TOKEN_ID_DTYPE)
            offsets = lengths_to_offsets(np.diff(list_offsets) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(id_lists)),
                    "part": np.full(len(id_lists), partition_id, np.int32),
                    "local_start": token_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": pack(ids, offsets),
                }
            )
            row_offset = row_offset + len(id_lists)
            token_offset = token_offset + len(ids)
    # Free the tokenizer, which accounts for most of the task's memory.
    del encode
    release_memory()


def _compute_partition_offsets(tokenised: DataFrame) -> DataFrame:
    """Return each partition's global token offset. Collects one count per partition to the driver."""
    totals = (
        aggregate(tokenised, ["part"], "sum(doc_tokens) AS tokens")
        .toArrow()
        .sort_by("part")
    )
    offsets = {
        "part": totals["part"],
        "part_start": lengths_to_offsets(totals["tokens"].to_numpy())[:-1],
    }
    return tokenised.sparkSession.createDataFrame(
        pa.table(offsets), "part int, part_start bigint"
    )
