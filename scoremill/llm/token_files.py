"""Read and write a corpus as compressed token ids, ordered by ``doc_id``.

A token files directory has two subdirectories. ``blocks`` stores each shard's range-coded blocks
(see ``token_blocks``) in uncompressed Parquet, so that Spark can commit, split and read them on any
file system. ``shards`` stores each shard's start offset in the global token stream. It is written
last, so a directory without it is incomplete.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.llm.frames import LARGE_ROW_OPTIONS, broadcast_if_small, sanitized_text
from scoremill.llm.tasks import lengths_to_offsets, ship_library, chunk_slices
from scoremill.llm.token_blocks import TokenBlock
from scoremill.llm.token_ids import ids_from_arrow, ids_to_arrow, ids_type
from scoremill.llm.word_tokens import TextEncoder, WordwiseEncoder
from scoremill.schemas import require_columns

BLOCK_TOKENS = 4 << 20

_BLOCKS_SCHEMA = "shard int, start long, n_tokens long, first_doc_id long, last_doc_id long, block binary"
_SHARDS_SCHEMA = "shard int, shard_start long"

_TokenIdExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def write_token_ids(
    df: DataFrame, output_dir: str, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Write ``doc_id, token_ids`` to ``output_dir``, failing if it already contains token files.

    A block is closed at a document boundary once it has ``block_tokens`` ids. Null ``token_ids``
    are treated as an empty document. Duplicate rows are kept, and ties on ``doc_id`` are ordered by
    content hash. Rows with a null ``doc_id`` are dropped and other columns are ignored. Empty input
    produces files that read back as an empty DataFrame.

    A remainder of less than half a block at the end of a shard is merged into the previous block,
    to avoid fitting a separate compression model for only a few ids.
    """
    require_columns(df, "doc_id", "token_ids")
    _write(df, F.col("token_ids"), ids_from_arrow, output_dir, block_tokens)


def tokenise_to_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    *,
    wordwise: bool = False,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenise each full ``text`` with a ``tokenizers`` file and write as ``write_token_ids`` does.

    ``end_id`` is appended to every document, so a null or empty text produces only that id. Set
    ``wordwise`` to encode each distinct word only once. This requires a case-insensitive tokenizer
    that drops whitespace and splits words on whitespace, full stops and commas.
    """
    require_columns(documents, "doc_id", "text")
    encoder_cls = WordwiseEncoder if wordwise else TextEncoder
    encoder = documents.sparkSession.sparkContext.broadcast(encoder_cls(tokenizer_path))

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = encoder.value.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    _write(documents, sanitized_text(), encode_texts, output_dir, block_tokens)


def read_token_files(
    spark: SparkSession, input_dir: str, *, packed: bool = False
) -> DataFrame:
    """Read ``doc_id, start, token_ids``, where ``start`` is the document's global token offset.

    A corrupt block fails the job with ``CorruptBlockError``. See the ``token_ids`` module for the
    ``packed`` format.
    """
    ship_library(spark)

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, payload in zip(
                batch["start"].to_pylist(), batch["block"], strict=True
            ):
                block = TokenBlock.from_bytes(payload.as_py())
                offsets = lengths_to_offsets(block.lengths)
                ids = ids_to_arrow(block.token_ids, offsets, packed)
                yield pa.record_batch(
                    {
                        "doc_id": block.doc_ids,
                        "start": start + offsets[:-1],
                        "token_ids": ids,
                    }
                )

    shards = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{input_dir}/shards")
    )
    return (
        _read_blocks(spark, input_dir)
        .join(shards, "shard")
        .select((F.col("shard_start") + F.col("start")).alias("start"), "block")
        .mapInArrow(
            decode_blocks, f"doc_id long, start long, token_ids {ids_type(packed)}"
        )
    )


def _write(
    df: DataFrame,
    content: Column,
    extract_ids: _TokenIdExtractor,
    output_dir: str,
    block_tokens: int,
) -> None:
    spark = df.sparkSession
    ship_library(spark)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.array([TaskContext.get().partitionId()], pa.int32())
        start = 0
        for block in _build_blocks(batches, extract_ids, block_tokens):
            yield pa.record_batch(
                {
                    "shard": shard,
                    "start": [start],
                    "n_tokens": [len(block.token_ids)],
                    "first_doc_id": block.doc_ids[:1],
                    "last_doc_id": block.doc_ids[-1:],
                    "block": [block.to_bytes()],
                }
            )
            start += len(block.token_ids)

    # Sort before encoding: Spark evaluates a sort's input twice, once to sample partition bounds.
    content_df = df.select(F.col("doc_id").cast("long"), content.alias("content"))
    sorted_df = content_df.dropna(subset="doc_id").orderBy(
        "doc_id", F.xxhash64("content")
    )
    writer = sorted_df.mapInArrow(compress_partition, _BLOCKS_SCHEMA).write.options(
        **LARGE_ROW_OPTIONS
    )
    writer.parquet(f"{output_dir}/blocks", compression="none")

    # The unpartitioned window is safe: it has only one row per task that wrote blocks.
    shard_sizes = (
        _read_blocks(spark, output_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{output_dir}/shards"
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], extract_ids: _TokenIdExtractor, block_tokens: int
) -> Iterator[TokenBlock]:
    completed: list[TokenBlock] = []
    pending: list[TokenBlock] = []
    for batch in batches:
        for chunk in chunk_slices(batch["content"], max_bytes=block_tokens):
            ids, offsets = extract_ids(batch["content"][chunk])
            pending.append(
                TokenBlock(batch["doc_id"][chunk].to_numpy(), np.diff(offsets), ids)
            )
            n_pending_tokens = sum(len(block.token_ids) for block in pending)
            if completed and 2 * n_pending_tokens >= block_tokens:
                yield completed.pop()
            if n_pending_tokens >= block_tokens:
                completed, pending = [TokenBlock.joined(pending)], []
    if completed or pending:
        yield TokenBlock.joined(completed + pending)


def _read_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{base_dir}/blocks")
