"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations``. For operators with large outputs, the query returns digests that can be compared
across runs or installations.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.llm.chat import render_perspectives
from scoremill.llm.decontamination import flag_contamination
from scoremill.llm.language_model import score_documents
from scoremill.llm.neighbours import PermutationIndex
from scoremill.llm.pieces import round_trip
from scoremill.llm.repeats import remove_repeated_spans
from scoremill.llm.simhash import find_near_duplicate_groups
from scoremill.llm.token_files import read_token_files, tokenise_to_files
from scoremill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from scoremill.llm.url_filter import ALLOW, BLOCK, classify_urls
from scoremill.storage.scratch import create_scratch_folder

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# The (host, path, verdict) rules applied by ``url_verdicts``.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents assigned to ``fold`` by the CRC32 of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def piece_digests() -> list[Column]:
    """Return ``n_tokens, ids_sha256, decoded_sha256`` columns for a SentencePiece round trip."""
    return [
        _token_count(),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on the ``labels`` table, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return train_toxicity_model(documents, labels)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return round_trip(
        documents, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).select("doc_id", *piece_digests())


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    token_dir = create_scratch_folder(spark, "tokens")
    tokenise_to_files(
        documents,
        token_dir,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=1,
        wordwise=True,
    )
    tokens = read_token_files(spark, token_dir, packed=True)
    return tokens.select(
        "doc_id", "start", _token_count(), F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with numbers and names changed."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contamination(documents, read_table(spark, data_dir, "benchmark"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for each vector whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group (Hamming distance <= 3)."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(documents, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one masked training example per participant."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log probability, holding out one of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
located AS (
    SELECT page_id,
           translate(regexp_extract(address, '://([^/?#]*)', 1),
                     '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
           regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path
    FROM (SELECT page_id, coalesce(url, '') AS address FROM pages)
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located AS p
LEFT JOIN rules AS r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict (allow if unmatched)."""
    fields = [F.lit(field) for rule in URL_RULES for field in rule]
    rules = spark.tvf.stack(F.lit(len(URL_RULES)), *fields).toDF(
        "host", "path", "verdict"
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, toxicity_model(spark, documents, data_dir))
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 50 bytes.

    Return each document's removal statistics and a digest of its remaining content.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(documents, min_length=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.array_size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _token_count() -> Column:
    return F.shiftright(F.length("token_ids"), 2).cast("long").alias("n_tokens")
