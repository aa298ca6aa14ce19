"""A merge-on-read table with one row per key, where upsert cost scales with the changed rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.storage import files
from scoremill.storage.snapshots import Commit, SnapshotTable

UPSERT_KEY_PROPERTY = "upserted_by"

# Beyond this many delta layers, merging on read costs more than compaction.
MAX_LAYERS = 12


class UpsertedTable(SnapshotTable):
    """A table that stores each upsert as a delta layer and reads the latest row per key."""

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        current_commit = self.current()
        return (
            self._newest_rows(self._layers(current_commit))
            if current_commit.folders
            else super().read()
        )

    def last_changes(self) -> DataFrame:
        """Read the latest layer: the last upsert's rows and any rows compacted with them."""
        current_commit = self.current()
        return self.rows_of(current_commit, sorted(current_commit.folders)[-1:])

    def upsert(
        self, updates_df: DataFrame, key: str, after: Commit | None = None
    ) -> None:
        """Insert or update rows by ``key``, which must be unique in ``updates_df``."""
        base_commit = (after or self.current()).noting(**{UPSERT_KEY_PROPERTY: key})
        compacted_layer_ids = self._layers_to_fold(base_commit)
        merged_df = self._newest_rows(
            [*self._layers(base_commit, compacted_layer_ids), updates_df]
        )
        layer_id = f"{base_commit.version + 1:012d}"
        self.commit(
            merged_df,
            base_commit,
            replacing=[*compacted_layer_ids, layer_id],
            label=layer_id,
        )

    def _layers(
        self, commit: Commit, layer_ids: list[str] | None = None
    ) -> list[DataFrame]:
        ordered_ids = sorted(commit.folders) if layer_ids is None else layer_ids
        return [self.rows_of(commit, [layer_id]) for layer_id in ordered_ids]

    def _layers_to_fold(self, commit: Commit) -> list[str]:
        """Select the layers to compact once ``MAX_LAYERS`` is reached.

        Compaction starts at the oldest layer that is no larger than all newer layers combined,
        so a large layer is rewritten only after an equal volume of changes has accumulated.
        """
        layer_ids = sorted(commit.folders)
        if len(layer_ids) < MAX_LAYERS:
            return []
        paths = (f"{self.path}/{commit.folders[layer_id]}" for layer_id in layer_ids)
        sizes = [files.size_in_bytes(self.spark, path) for path in paths]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return layer_ids[next(candidate_indices, -1) :]

    def _newest_rows(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        key = self.current().notes[UPSERT_KEY_PROPERTY]
        indexed_layers = (
            layer.withColumn("layer", F.lit(i)) for i, layer in enumerate(layers)
        )
        latest_values = [
            F.max_by(name, "layer").alias(name)
            for name in self.schema.names
            if name != key
        ]
        merged_df = (
            reduce(DataFrame.unionByName, indexed_layers)
            .groupBy(key)
            .agg(*latest_values)
        )
        return merged_df.select(*self.schema.names)
