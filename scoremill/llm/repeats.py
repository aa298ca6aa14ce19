"""Find and remove duplicate substrings across documents using a sharded suffix array.

1. Split texts into short segments (see ``segments``). A segment whose anchor occurs only once in
   the corpus cannot contain a repeat, so most of the corpus never enters a suffix array.
2. Partition the remaining segments into shards by anchor and deduplicate them.
3. Build an enhanced suffix array per shard and scan it for maximal repeats and all their
   occurrences (see ``suffix_arrays``).
4. Join each segment's results back to every location where the segment occurs.

Locations of rare anchors are sent directly to their shard, so steps 2 to 4 take one shuffle.
Frequent anchors would skew their shards, so their segments are pre-aggregated and joined back
afterwards. A passage that occurs in a third of all documents thus reaches its shard only once.

Shards see a long repeat as a chain of overlapping fragments that cover all its bytes, which
``find_repeat_groups`` merges. Anchors only select candidates: matching compares the actual bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoremill.llm.counting import StoredBatches, get_corpus_counts
from scoremill.llm.frames import (
    broadcast_if_small,
    settle,
    materialize_partitioned,
    compute_shard_count,
)
from scoremill.llm.segments import MAX_WINDOWS, split_into_segments
from scoremill.llm.suffix_arrays import (
    MAX_STRING_BYTES,
    Repeats,
    find_maximal_repeats,
    padded_rows,
)
from scoremill.llm.tasks import to_list_array, lengths_to_offsets, pack, unpack
from scoremill.operators.skew import join_group_summary
from scoremill.schemas import require_columns
from scoremill.storage.scratch import temporary_folder

# Join key for shard results: two 64-bit hashes identify a segment.
_SEGMENT_KEY = ["anchor", "digest"]
_LOCATION_SCHEMA = "batch long, row int, start int, doc_id long"
_SEGMENT_LOCATIONS_SCHEMA = (
    f"{_LOCATION_SCHEMA}, anchor long, segment binary, frequent int"
)
_REMOVAL_SCHEMA = (
    "n_bytes long, removed_spans array<struct<start:long,end:long>>, kept binary"
)

# A task sorts the locations of all its shards, a few megabytes each, before it scans the first.
_SHARDS_PER_TASK = 6

# Converts a shard's repeats to result rows, keyed by the segment index in ``number``.
_ReportFn = Callable[[pa.Table, Repeats], pa.Table]


@dataclass(frozen=True)
class SizingConfig:
    """Batch and shard sizes. These bound memory and disk usage without affecting what is removed.

    An anchor with more than ``segments_per_anchor`` segments is frequent. If it still exceeds that
    limit after deduplication, it would skew its shard, so its segments are exploded into single
    windows, deduplicated again and partitioned by their own hash. Anchors are processed in
    ``passes`` sequential passes, each of which deletes its temporary files before the next begins.
    """

    batch_bytes: int = 4 << 20
    suffixes_per_shard: int = 200_000
    segments_per_anchor: int = 8192
    passes: int = 2


def find_repeat_groups(
    documents: DataFrame, min_length: int = 50, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Find all occurrences of each repeat of at least ``min_length`` bytes.

    Returns ``group_id, length, doc_id, start``, with ``length`` and ``start`` in UTF-8 bytes. A
    repeat extends as far as its occurrences match; if a long substring of it also occurs elsewhere,
    that substring forms its own group and splits the repeat. Repeats within one text and across
    duplicate rows are included. Null texts, short texts and rows with a null id produce no rows,
    and other columns are ignored.
    """
    with temporary_folder(documents.sparkSession, "repeats") as folder:
        texts = _as_bytes(documents, min_length).select("doc_id", "text")
        batches = StoredBatches.of(texts, sizing.batch_bytes, within=folder)
        return settle(
            _merge_overlapping_groups(
                _search(batches, min_length, sizing, _find_occurrences, folder)
            )
        )


def remove_repeated_spans(
    documents: DataFrame,
    min_length: int = 50,
    *,
    whole_characters: bool = False,
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Remove every ``min_length``-byte window that also occurs in a document with a smaller id.

    ``text`` is replaced by ``n_bytes``, the maximal ``removed_spans`` and the ``kept`` bytes; other
    columns are preserved. Matching always uses the original texts. With ``whole_characters``, spans
    expand to UTF-8 character boundaries so that the remaining bytes are still valid text.

    Null texts are treated as empty. Repeats within a document, or between rows with the same id,
    are not removed. A row with a null id is left intact and causes no removals from other rows.
    Empty input produces no rows.
    """
    removal_schema = StructType.fromDDL(_REMOVAL_SCHEMA)
    texts = _as_bytes(documents, min_length).drop(*removal_schema.names)
    batches = StoredBatches.of(texts, sizing.batch_bytes)
    removals = _search(batches, min_length, sizing, _find_windows_to_remove)
    schema = StructType([*texts.drop("text").schema, *removal_schema]).toNullable()
    return batches.meet(
        removals, partial(_remove_batch_spans, min_length, whole_characters), schema
    )


def drop_repeats(documents: DataFrame, min_length: int = 50) -> DataFrame:
    """Apply ``remove_repeated_spans`` on character boundaries, preserving the input columns.

    Documents whose text is removed entirely are dropped. Null and empty texts are left unchanged.
    """
    passthrough = F.struct(
        *[documents[name] for name in documents.columns if name != "text"]
    )
    wrapped = documents.select(
        "doc_id",
        "text",
        passthrough.alias("others"),
        F.isnotnull("text").alias("has_text"),
    )
    deduplicated = remove_repeated_spans(wrapped, min_length, whole_characters=True)
    text = F.when(F.col("has_text"), F.col("kept").cast("string")).alias("text")
    remaining = deduplicated.filter((F.length("kept") > 0) | (F.col("n_bytes") == 0))
    return remaining.select("others.*", text).select(*documents.columns)


def _as_bytes(documents: DataFrame, min_length: int) -> DataFrame:
    require_columns(documents, "doc_id", "text")
    if not 0 < min_length <= MAX_STRING_BYTES - MAX_WINDOWS:
        raise ValueError(f"cannot look for repeats of {min_length} bytes")
    return documents.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))


@dataclass(frozen=True)
class _DirectPass:
    """A pass over rare anchors, whose segment locations fit in a shard without pre-aggregation."""

    places: DataFrame
    width: int
    shards: int

    def scan(self, report_fn: _ReportFn, report_schema: str) -> DataFrame:
        """Scan for repeats and join each location to the ``report_fn`` output for its segment."""
        width = self.width

        def scan_shard(shard: pa.Table) -> pa.Table:
            segments, segment_indices = _deduplicate_segments(shard)
            locations = shard.drop_columns(["segment", "shard"])
            return _join_scan_results(
                locations, segment_indices, segments, width, report_fn
            )

        locations = self.places.select("*", _assign_shard(self.shards)).drop("anchor")
        num_tasks = compute_shard_count(
            locations.sparkSession, self.shards, _SHARDS_PER_TASK
        )
        by_shard = locations.repartition(num_tasks, "shard").groupBy("shard")
        return by_shard.applyInArrow(scan_shard, f"{_LOCATION_SCHEMA}, {report_schema}")


@dataclass(frozen=True)
class _AggregatedPass:
    """A pass that scans pre-aggregated segments and joins the results back to their locations."""

    places: DataFrame
    segments: DataFrame
    width: int
    shards: int
    folder: str

    def scan(self, report_fn: _ReportFn, report_schema: str) -> DataFrame:
        """Scan for repeats and join each location to the ``report_fn`` output for its segment."""
        width = self.width

        def scan_shard(shard: pa.Table) -> pa.Table:
            keys = shard.select(_SEGMENT_KEY)
            return _join_scan_results(
                keys, np.arange(len(shard)), shard, width, report_fn
            )

        digest = F.xxhash64("segment").alias("digest")
        by_shard = self.segments.select(
            "*", digest, _assign_shard(self.shards)
        ).groupBy("shard")
        results = by_shard.applyInArrow(
            scan_shard, f"anchor long, digest long, {report_schema}"
        )
        locations = self.places.select("*", digest).drop("segment")
        # Both sides come directly from a shuffle, so AQE can split partitions with a skewed key.
        return locations.join(settle(results, self.folder), _SEGMENT_KEY)


def _search(
    batches: StoredBatches,
    width: int,
    sizing: SizingConfig,
    run_pass: Callable[[_AggregatedPass | _DirectPass], DataFrame],
    output_folder: str | None = None,
) -> DataFrame:
    """Run all passes over the candidate segments and union their materialized results."""
    spark, results = batches.table.sparkSession, []
    with temporary_folder(spark, "segments") as folder:
        anchor_counts = batches.count_keys(
            partial(_extract_anchor_keys, width), 1 + width / 4, folder
        )
        find_shared = partial(_find_shared_segments, width, sizing.segments_per_anchor)
        shared = batches.meet(
            anchor_counts, find_shared, StructType.fromDDL(_SEGMENT_LOCATIONS_SCHEMA)
        )
        rare, frequent, num_rare_suffixes = _split_by_anchor_frequency(
            shared, width, folder
        )
        num_rare_shards = compute_shard_count(
            spark, num_rare_suffixes // sizing.passes, sizing.suffixes_per_shard
        )
        for pass_index in range(sizing.passes):
            in_pass = F.pmod("anchor", F.lit(sizing.passes)) == pass_index
            direct_pass = _DirectPass(rare.filter(in_pass), width, num_rare_shards)
            results.append(settle(run_pass(direct_pass), output_folder))
            with temporary_folder(spark, "pass") as pass_folder:
                locations, segments = _split_skewed_anchors(
                    frequent.filter(in_pass), width, sizing, pass_folder
                )
                (num_suffixes,) = segments.agg(F.sum("suffixes")).first()
                num_shards = compute_shard_count(
                    spark, num_suffixes or 0, sizing.suffixes_per_shard
                )
                aggregated_pass = _AggregatedPass(
                    locations, segments, width, num_shards, pass_folder
                )
                results.append(settle(run_pass(aggregated_pass), output_folder))
    return reduce(DataFrame.union, results)


def _split_by_anchor_frequency(
    locations: DataFrame, width: int, folder: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return rare-anchor locations, frequent-anchor locations and the rare-anchor suffix count."""
    is_rare = F.col("frequent") == 0
    observation = Observation()
    num_suffixes = F.sum(F.when(is_rare, _window_count(width))).alias("suffixes")
    materialized = materialize_partitioned(
        locations.observe(observation, num_suffixes), "frequent", folder
    )
    rare, frequent = (
        materialized.filter(condition).drop("frequent")
        for condition in (is_rare, ~is_rare)
    )
    return rare, frequent, observation.get.get("suffixes") or 0


def _assign_shard(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard")


def _find_occurrences(search_pass: _AggregatedPass | _DirectPass) -> DataFrame:
    members = search_pass.scan(_report_group_members, "passage binary, shift long")
    return members.select(
        F.md5("passage").alias("group_id"),
        F.length("passage").alias("length"),
        "doc_id",
        (F.col("start") + F.col("shift")).alias("start"),
    )


def _merge_overlapping_groups(fragments: DataFrame) -> DataFrame:
    """Merge overlapping groups whose occurrences are identical up to a constant offset."""
    origins = fragments.groupBy("group_id").agg(F.min("start").alias("origin"))
    location_hash = F.xxhash64("doc_id", F.col("start") - F.col("origin")).cast(
        "decimal(20,0)"
    )
    window_spec = Window.partitionBy("pattern").orderBy("origin", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = (
        join_group_summary(fragments, origins, ["group_id"])
        .groupBy("group_id", "origin", (F.col("origin") + F.col("length")).alias("end"))
        .agg(F.sum(location_hash).alias("pattern"))
        .withColumn("after_gap", F.col("origin") > prev_max_end)
        .withColumn("chain", F.count_if("after_gap").over(window_spec))
        .groupBy("pattern", "chain")
        .agg(
            F.min_by("group_id", F.struct("origin", "end")).alias("group_id"),
            (F.max("end") - F.min("origin")).alias("length"),
        )
    )
    return join_group_summary(fragments.drop("length"), chains, ["group_id"]).select(
        *fragments.columns
    )


def _find_windows_to_remove(search_pass: _AggregatedPass | _DirectPass) -> DataFrame:
    """Return ``batch, row, start, windows``: a bitmask of windows to remove at each location."""
    report_fn = partial(_report_duplicate_windows, search_pass.width)
    masks = search_pass.scan(report_fn, "first_id long, in_first int, in_later int")
    is_later = F.col("doc_id") > F.col("first_id")
    removal_mask = (
        F.when(is_later, F.col("in_later"))
        .otherwise(F.col("in_first"))
        .alias("windows")
    )
    return masks.select("batch", "row", "start", removal_mask).filter(
        F.col("windows") != 0
    )


def _split_skewed_anchors(
    locations: DataFrame, width: int, sizing: SizingConfig, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return locations and distinct segments, with skewed anchors exploded into single windows."""
    segments = settle(_aggregate_segments(locations, width), folder)
    segment_counts = segments.groupBy("anchor").count()
    skewed = settle(
        segment_counts.filter(F.col("count") > sizing.segments_per_anchor), folder
    )
    if skewed.isEmpty():
        return locations, segments
    skewed = broadcast_if_small(skewed)
    windows = settle(
        _explode_windows(locations.join(skewed, "anchor", "left_semi"), width), folder
    )
    return (
        locations.join(skewed, "anchor", "left_anti").unionByName(windows),
        segments.join(skewed, "anchor", "left_anti").unionByName(
            settle(_aggregate_segments(windows, width), folder)
        ),
    )


def _aggregate_segments(locations: DataFrame, width: int) -> DataFrame:
    return (
        locations.groupBy("anchor", "segment")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("suffixes", _window_count(width))
    )


def _explode_windows(locations: DataFrame, width: int) -> DataFrame:
    shift = F.col("shift")
    window = F.substring("segment", shift + 1, F.lit(width))
    return (
        locations.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), _window_count(width) - 1))
        )
        .withColumns({"start": F.col("start") + shift, "segment": window})
        .withColumn("anchor", F.xxhash64("anchor", "segment"))
        .drop("shift")
    )


def _window_count(width: int) -> Column:
    return F.length("segment") - width + 1


def _extract_anchor_keys(
    width: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    anchors = split_into_segments(*unpack(batch["text"]), width).anchors
    return anchors, np.ones(len(anchors), bool)


def _find_shared_segments(
    width: int, segments_per_anchor: int, batch: pa.RecordBatch, anchor_counts: pa.Table
) -> pa.Table:
    """Return the batch's segments whose anchor occurs more than once in the corpus."""
    content, offsets = unpack(batch["text"])
    segments = split_into_segments(content, offsets, width)
    has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    corpus_counts = np.take(*get_corpus_counts(segments.anchors, anchor_counts))
    is_shared = (corpus_counts > 1) & has_id[segments.texts]
    rows = segments.texts[is_shared]
    positions = segments.positions[is_shared]
    return pa.table(
        {
            "batch": anchor_counts["batch"].take(np.zeros_like(rows)),
            "row": rows.astype(np.int32),
            "start": (positions - offsets[rows]).astype(np.int32),
            "doc_id": batch["doc_id"].cast(pa.int64()).take(rows),
            "anchor": segments.anchors[is_shared].view(np.int64),
            "segment": _extract_substrings(
                content, positions, segments.lengths[is_shared]
            ),
            "frequent": (corpus_counts[is_shared] > segments_per_anchor).astype(
                np.int32
            ),
        }
    )


def _extract_substrings(
    content: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    width = int(lengths.max(initial=1))
    in_substring = np.arange(width) < lengths[:, None]
    return pack(
        padded_rows(content, positions, width)[in_substring],
        lengths_to_offsets(lengths),
    )


def _deduplicate_segments(locations: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return distinct ``segment, first_id, copies`` rows and each location's index into them."""
    encoded = locations["segment"].combine_chunks().dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    first_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_ids, indices, locations["doc_id"].to_numpy())
    columns = {
        "segment": encoded.dictionary,
        "first_id": first_ids,
        "copies": np.bincount(indices),
    }
    return pa.table(columns), indices


def _join_scan_results(
    rows: pa.Table,
    segment_indices: np.ndarray,
    segments: pa.Table,
    width: int,
    report_fn: _ReportFn,
) -> pa.Table:
    """Scan distinct segments for repeats and join the results to ``rows`` on segment index."""
    has_duplicate = segments["copies"].to_numpy() > 1
    results = report_fn(
        segments,
        find_maximal_repeats(*unpack(segments["segment"]), has_duplicate, width),
    )
    rows = rows.append_column("number", pa.array(segment_indices))
    return rows.join(
        results, "number", join_type="inner", use_threads=False
    ).drop_columns("number")


def _report_group_members(shard: pa.Table, repeats: Repeats) -> pa.Table:
    content, offsets = unpack(shard["segment"])
    positions = offsets[repeats.strings] + repeats.starts
    passages = _extract_substrings(
        content, positions, repeats.per_occurrence(repeats.lengths)
    )
    return pa.table(
        {"number": repeats.strings, "passage": passages, "shift": repeats.starts}
    )


def _report_duplicate_windows(
    width: int, shard: pa.Table, repeats: Repeats
) -> pa.Table:
    """Return per-segment bitmasks of the repeated windows that also occur in an earlier document.

    ``in_later`` applies to a segment's later documents and covers every repeat in it. ``in_first``
    applies to its first document and covers only repeats shared with a segment of an even earlier
    document.
    """
    first_ids = shard["first_id"].to_numpy()
    window_masks = (
        repeats.per_occurrence((1 << repeats.lengths - width + 1) - 1) << repeats.starts
    )
    has_earlier = (
        repeats.per_occurrence(repeats.group_minimum(first_ids))
        < first_ids[repeats.strings]
    )
    in_first, in_later = np.zeros((2, len(shard)), np.int64)
    np.bitwise_or.at(in_first, repeats.strings[has_earlier], window_masks[has_earlier])
    np.bitwise_or.at(in_later, repeats.strings, window_masks)
    return (
        pa.table({"number": np.arange(len(shard)), "first_id": first_ids})
        .append_column("in_first", pa.array(in_first, pa.int32()))
        .append_column("in_later", pa.array(in_later, pa.int32()))
        .filter(in_later != 0)
    )


def _remove_batch_spans(
    width: int, whole_characters: bool, batch: pa.RecordBatch, removals: pa.Table
) -> pa.Table:
    content, offsets = unpack(batch["text"])
    starts, ends = _merge_spans(*_find_window_runs(removals, offsets, width), offsets)
    if whole_characters:
        starts, ends = _merge_spans(
            *_expand_to_char_boundaries(starts, ends, content, offsets), offsets
        )
    span_offsets = starts.searchsorted(offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
    )
    is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept_bytes = pack(
        content[is_kept], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    passthrough = batch.drop_columns("text")
    return pa.table(
        [
            *passthrough.columns,
            np.diff(offsets),
            to_list_array(spans, span_offsets),
            kept_bytes,
        ],
        [*passthrough.column_names, "n_bytes", "removed_spans", "kept"],
    )


def _find_window_runs(
    removals: pa.Table, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start and end buffer offsets of each run of windows to remove."""
    positions = offsets[removals["row"].to_numpy()] + removals["start"].to_numpy()
    masks = removals["windows"].to_numpy().astype("<u4")

    def locate_set_bits(bitmasks: np.ndarray) -> np.ndarray:
        is_set = np.unpackbits(bitmasks.view("u1"), bitorder="little").view(bool)
        rows, bits = np.divmod(np.flatnonzero(is_set), 32)
        return np.sort(positions[rows] + bits)

    return (
        locate_set_bits(masks & ~(masks << 1)),
        locate_set_bits(masks & ~(masks >> 1)) + width,
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or are adjacent within the same text."""
    is_new_span = np.isin(starts, offsets)
    is_new_span[:1] = True
    is_new_span[1:] |= starts[1:] > ends[:-1]
    is_new_span[1:] &= starts[1:] >= ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _expand_to_char_boundaries(
    starts: np.ndarray, ends: np.ndarray, content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation_byte = np.append(content & 0xC0 == 0x80, False)
    is_continuation_byte[offsets] = False
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    return starts, ends
