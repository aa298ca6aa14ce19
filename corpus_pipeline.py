"""Preprocessing pipeline that turns raw documents into token ids for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a folder with the Parquet tables
``documents``, ``labels`` and ``benchmark``. Each stage consumes the full output of the previous
one, and all but the last preserve the input columns, including any extra ones. Empty input yields
empty output, and rows with a null ``doc_id`` are subject only to the toxicity filter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.llm import queries
from scoremill.llm.decontamination import drop_contaminated
from scoremill.llm.frames import settle
from scoremill.llm.pieces import round_trip
from scoremill.llm.repeats import drop_repeats
from scoremill.llm.simhash import drop_near_duplicates
from scoremill.llm.toxicity import drop_toxic
from scoremill.storage.files import ManagedFolder
from scoremill.storage.scratch import shared_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled ones. No-op without labels."""
    return drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more found in an earlier document and recompute ``n_chars``.

    Documents that become empty are dropped; those that were already null or empty are kept.
    """
    deduplicated_df = drop_repeats(docs, min_length=50)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, round-trip digests and packed ``token_ids``. Null text counts as empty."""
    encoded_df = round_trip(
        docs, queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    return encoded_df.select("doc_id", *queries.piece_digests(), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Intermediate results are materialized as Parquet in the shared folder, so losing an executor
    only recomputes part of one stage. Each intermediate result is deleted once the next is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        folder = ManagedFolder(spark, shared_folder(spark), name)
        docs = settle(stage(spark, docs, sf_dir), folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return last_stage(spark, docs, sf_dir)
