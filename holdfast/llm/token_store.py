"""Store a corpus as a token id stream ordered by ``doc_id``, in patched frame-of-reference blocks.

The stream is split into shards, one file each, and shards into segments of whole documents. A
segment contains its blocks, their offsets, and its document ids and lengths. Segments are stored as
rows of uncompressed Parquet files, so Spark's commit protocol handles task retries on any file
system. The manifest is written last and records each shard's offset in the stream.
"""

from collections.abc import Collection, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.errors import MissingInputError
from holdfast.llm import patched_blocks
from holdfast.llm.frames import (
    add_source_to_worker_path,
    slice_by_size,
    iter_text_batches,
    sanitize_text,
)
from holdfast.llm.text_encoder import TextEncoder, encoder_for
from holdfast.llm.words import sizes_to_offsets, unflatten_strings
from holdfast.sources import files

SEGMENT_TOKENS = 2**16

_ROW_GROUP_BYTES = 16 * 2**20
_SEGMENTS_DIR = "segments"
_MANIFEST_FILE = "manifest.json"
_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "block_starts": pa.list_(pa.int32()),
        "blocks": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for docs in (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_batches(batch["text"])
    ):
        ids, offsets = encoder.encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        offsets = sizes_to_offsets(lengths)
        for doc_slice in slice_by_size(lengths, SEGMENT_TOKENS):
            tokens = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            blocks, block_starts = patched_blocks.pack(tokens, percentile)
            non_null_doc_ids = docs["doc_id"][doc_slice].drop_null().to_pylist()
            segment = {
                "shard": TaskContext.get().partitionId(),
                "start_in_shard": tokens_written,
                "n_tokens": len(tokens),
                "min_doc_id": min(non_null_doc_ids, default=None),
                "max_doc_id": max(non_null_doc_ids, default=None),
                "doc_ids": docs["doc_id"][doc_slice].to_pylist(),
                "doc_lengths": lengths[doc_slice],
                "block_starts": block_starts.astype(np.int32),
                "blocks": blocks,
            }
            yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)
            tokens_written += len(tokens)


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    percentile: float = patched_blocks.PERCENTILE,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids to a new token store.

    ``store_dir`` must not already contain a store. A null or empty text is encoded as just the end
    id. All rows are stored, including duplicates. Rows with a null ``doc_id`` sort first, and ties
    on ``doc_id`` are broken by a hash of the text. Other columns are ignored, and an empty input
    produces an empty store.
    """
    if not 0 < percentile <= 1:
        raise ValueError("The percentile has to be above 0 and at most 1")
    spark = docs.sparkSession
    add_source_to_worker_path(spark)
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    text_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = text_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments_df = sorted_df.mapInArrow(
        lambda batches: _encode_segments(
            batches, encoder_for(tokenizer.value), end_id, percentile
        ),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    writer = segments_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(files.join(store_dir, _SEGMENTS_DIR), compression="none")

    # Collects only one row per write task.
    shard_sizes = dict(
        _read_segments(spark, store_dir).groupBy("shard").sum("n_tokens").collect()
    )
    shards = range(max(shard_sizes, default=-1) + 1)
    *shard_starts, total_tokens = accumulate(
        (shard_sizes.get(shard, 0) for shard in shards), initial=0
    )
    manifest = {
        "tokenizer": Path(tokenizer_path).name,
        "end_id": end_id,
        "n_tokens": total_tokens,
        "shard_starts": shard_starts,
    }
    files.write_json(spark, files.join(store_dir, _MANIFEST_FILE), manifest)


def _read_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        files.join(store_dir, _SEGMENTS_DIR)
    )


def _decode_documents(
    segment: pa.StructScalar, shard_start: int, requested_ids: set | None
) -> pa.RecordBatch:
    doc_ids = segment["doc_ids"].values
    lengths = segment["doc_lengths"].values.to_numpy()
    blocks = segment["blocks"].as_buffer()
    block_starts = segment["block_starts"].values.to_numpy()
    offsets = sizes_to_offsets(lengths)
    if requested_ids is None:
        indices = np.arange(len(lengths))
        ids = unflatten_strings(
            patched_blocks.unpack(blocks, block_starts, 0, offsets[-1]), 4 * offsets
        )
    else:
        indices = np.flatnonzero(
            [doc_id in requested_ids for doc_id in doc_ids.to_pylist()]
        )
        ids = [
            patched_blocks.unpack(
                blocks, block_starts, offsets[i], offsets[i + 1]
            ).tobytes()
            for i in indices
        ]
    starts = shard_start + segment["start_in_shard"].as_py() + offsets[indices]
    return pa.record_batch(
        [doc_ids.take(indices), starts, lengths[indices], ids], schema=_DOCUMENT_SCHEMA
    )


def read_tokens(
    spark: SparkSession, store_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, including the end id. If ``doc_ids`` is given,
    only row groups that may contain those documents are read, and only their blocks are decoded.
    """
    manifest = files.read_json(spark, files.join(store_dir, _MANIFEST_FILE))
    if manifest is None:
        raise MissingInputError(f"{store_dir} holds no finished token store")
    add_source_to_worker_path(spark)
    shard_starts = manifest["shard_starts"]
    segments_df = _read_segments(spark, store_dir)
    requested_ids = None if doc_ids is None else set(doc_ids)
    if requested_ids is not None:
        min_id = min(requested_ids, default=None)
        max_id = max(requested_ids, default=None)
        segments_df = segments_df.where(
            (F.col("max_doc_id") >= min_id) & (F.col("min_doc_id") <= max_id)
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _decode_documents(
                    segment, shard_starts[segment["shard"].as_py()], requested_ids
                )

    return segments_df.mapInArrow(decode_batches, from_arrow_schema(_DOCUMENT_SCHEMA))
