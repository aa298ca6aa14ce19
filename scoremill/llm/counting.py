"""Count hashed keys across a corpus and join the counts back to the documents that contain them.

Corpus-wide counts do not fit in a single task, and one Spark row per n-gram would be several times
the size of the corpus. Documents are therefore stored in batches of a few megabytes. Each batch
pre-aggregates its keys and sends one request row to each shard that owns any of them. The shard
sums the counts and responds in request order, so the keys do not need to be shuffled back (Brants
et al., "Large Language Models in Machine Translation", 2007). Even a hot key costs only one entry
per batch.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoremill.llm.frames import settle, compute_shard_count
from scoremill.llm.tasks import pack, ship_library, chunk_slices, unpack

# Returns a batch's keys as uniformly distributed uint64 hashes, and a mask of the keys to count.
# The remaining keys are only looked up.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_KEYS_PER_SHARD = 1_500_000
_ONE = np.uint64(1)


@dataclass(frozen=True)
class StoredBatches:
    """Rows of ``batch, size, payload`` in shared storage, with their total text size in bytes.

    Batches are materialised, so a retried task sees the same data for the same batch id.
    """

    table: DataFrame
    text_bytes: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        batch_bytes: int,
        prepare: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
        within: str | None = None,
    ) -> Self:
        """Batch documents by about ``batch_bytes`` of ``text``, apply ``prepare`` and store them."""
        ship_library(documents.sparkSession)

        def serialize_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                rows[span]
                for rows in batches
                for span in chunk_slices(rows["text"], batch_bytes)
            )
            for batch_id, chunk in enumerate(
                chunks, TaskContext.get().partitionId() << 32
            ):
                row = (
                    [batch_id],
                    [chunk["text"].nbytes],
                    [_serialize_batch(prepare(chunk))],
                )
                yield pa.record_batch(list(row), ["batch", "size", "payload"])

        batches_df = documents.mapInArrow(
            serialize_chunks, "batch long, size long, payload binary"
        )
        batches_df = settle(batches_df, within, large_rows=True)
        return cls(batches_df, batches_df.agg(F.sum("size")).first()[0] or 0)

    def count_keys(
        self, extract_keys: KeyExtractor, bytes_per_key: float, within: str
    ) -> DataFrame:
        """Count keys across the corpus and materialise the responses for ``get_corpus_counts``.

        Returns ``batch, shard, totals, counted, new_keys``. ``counted`` sums to the number of
        counted key occurrences, and ``new_keys`` to the number of distinct counted keys.
        ``bytes_per_key`` is the expected text size per key, used to choose the shard count.
        """
        estimated_keys = int(self.text_bytes / bytes_per_key)
        num_shards = compute_shard_count(
            self.table.sparkSession, estimated_keys, _KEYS_PER_SHARD
        )

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                for batch_id, payload in zip(
                    rows["batch"].to_pylist(), rows["payload"], strict=True
                ):
                    yield _build_count_requests(
                        batch_id, *extract_keys(_deserialize_batch(payload)), num_shards
                    )

        requests = self.table.mapInArrow(
            emit_requests, "batch long, shard long, keys binary, counts binary"
        )
        responses = requests.groupBy("shard").applyInArrow(
            _build_count_responses,
            "batch long, shard long, totals binary, counted long, new_keys long",
        )
        return settle(responses, within, large_rows=True)

    def meet(
        self,
        rows: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup the stored batches with ``rows`` by batch id and apply ``func`` to each group."""
        arrow_schema = to_arrow_schema(schema)

        def process_batch(stored_batch: pa.Table, matching_rows: pa.Table) -> pa.Table:
            return func(
                _deserialize_batch(stored_batch["payload"][0]), matching_rows
            ).cast(arrow_schema)

        cogrouped = self.table.groupBy("batch").cogroup(rows.groupBy("batch"))
        return cogrouped.applyInArrow(process_batch, schema)


def get_corpus_counts(
    keys: np.ndarray, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus counts of a batch's distinct keys, and each input key's index into them."""
    totals, _ = unpack(responses.sort_by("shard")["totals"], "<i8")
    distinct_keys, inverse_indices = np.unique(keys >> _ONE, return_inverse=True)
    if len(distinct_keys) != len(totals):
        raise ValueError("these answers were given for other keys")
    return totals, inverse_indices


def _build_count_requests(
    batch_id: int, keys: np.ndarray, count_mask: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    # Overwrite each key's lowest bit with the mask, so one plain sort is enough to group and count.
    flagged_keys = np.sort(keys & ~_ONE | count_mask)
    key_starts = _find_run_starts(flagged_keys >> _ONE)
    distinct_keys = flagged_keys[key_starts] >> _ONE
    counts = np.add.reduceat(flagged_keys & _ONE, key_starts).astype("<u4")
    shard_ids = (distinct_keys // np.uint64(2**63 // num_shards + 1)).astype(np.int64)
    shard_starts = _find_run_starts(shard_ids)
    offsets = np.append(shard_starts, len(distinct_keys))
    return pa.record_batch(
        {
            "batch": np.full(len(shard_starts), batch_id),
            "shard": shard_ids[shard_starts],
            "keys": pack(distinct_keys, offsets),
            "counts": pack(counts, offsets),
        }
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    keys, offsets = unpack(requests["keys"], "<u8")
    counts, _ = unpack(requests["counts"], "<u4")
    _, inverse_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse_indices, counts).astype("<i8")
    new_keys = np.zeros(len(requests), np.int64)
    new_keys[0] = np.count_nonzero(totals)
    return (
        requests.select(["batch", "shard"])
        .append_column("totals", pack(totals[inverse_indices], offsets))
        .append_column(
            "counted", pa.array(np.add.reduceat(counts, offsets[:-1], dtype=np.int64))
        )
        .append_column("new_keys", pa.array(new_keys))
    )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
