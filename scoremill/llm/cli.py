"""CLI for corpus preparation. Each subcommand applies one operator to Parquet tables."""

from collections.abc import Sequence

from scoremill.cli import run_command
from scoremill.cli.options import (
    REPORT_OUTPUT_OPTIONS,
    Commands,
    deliver,
    option,
    print_counters,
)
from scoremill.llm import (
    chat,
    decontamination,
    language_model,
    pieces,
    repeats,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from scoremill.llm.neighbours import PermutationIndex
from scoremill.llm.queries import in_fold

commands = Commands()


def _table_option(name: str, columns: str):
    return option(f"--{name}", required=True, metavar="PARQUET", help=f"has {columns}")


def _int_option(name: str, default: int):
    return option(f"--{name}", type=int, default=default, help="default: %(default)s")


DOCUMENTS_OPTION = _table_option("documents", "doc_id, text")
CLASSIFIER_OPTION = option("--model", required=True, help="the classifier's JSON file")
SENTENCEPIECE_MODEL_OPTION = option(
    "--model", required=True, help="a SentencePiece model file"
)
TOKEN_FOLDER_OPTION = option(
    "--folder", required=True, help="where the token files lie"
)
VECTOR_OPTIONS = (
    _table_option("vectors", "vec_id, embedding"),
    _table_option("queries", "the same"),
    _int_option("k", 10),
)
MIN_BYTES_OPTION = _int_option("min-bytes", 50)


@commands.add(
    DOCUMENTS_OPTION, _table_option("labels", "doc_id, toxic"), CLASSIFIER_OPTION
)
def train_toxicity(spark, args):
    """Train a toxicity classifier on labelled documents and save it."""
    documents = spark.read.parquet(args.documents)
    labels = spark.read.parquet(args.labels)
    toxicity.train_toxicity_model(documents, labels).save(spark, args.model)


@commands.add(DOCUMENTS_OPTION, CLASSIFIER_OPTION, *REPORT_OUTPUT_OPTIONS)
def drop_toxic(spark, args):
    """Drop documents that a saved classifier flags as toxic."""
    model = toxicity.ToxicityModel.load(spark, args.model)
    deliver(toxicity.drop_toxic(spark.read.parquet(args.documents), model), args)


@commands.add(
    DOCUMENTS_OPTION,
    _int_option("shingle-words", 3),
    _int_option("max-bits", 3),
    *REPORT_OUTPUT_OPTIONS,
)
def drop_near_duplicates(spark, args):
    """Drop near-duplicates using SimHash, keeping one document per cluster."""
    documents = spark.read.parquet(args.documents)
    deliver(
        simhash.drop_near_duplicates(documents, args.shingle_words, args.max_bits), args
    )


@commands.add(DOCUMENTS_OPTION, MIN_BYTES_OPTION, *REPORT_OUTPUT_OPTIONS)
def find_repeats(spark, args):
    """List every repeated passage with all its occurrences."""
    deliver(
        repeats.find_repeat_groups(spark.read.parquet(args.documents), args.min_bytes),
        args,
    )


@commands.add(DOCUMENTS_OPTION, MIN_BYTES_OPTION, *REPORT_OUTPUT_OPTIONS)
def drop_repeats(spark, args):
    """Remove passages that already appear in an earlier document."""
    deliver(
        repeats.drop_repeats(spark.read.parquet(args.documents), args.min_bytes), args
    )


@commands.add(
    DOCUMENTS_OPTION,
    _table_option("benchmark", "item_id, text"),
    *REPORT_OUTPUT_OPTIONS,
)
def drop_contaminated(spark, args):
    """Drop documents that contain a benchmark item."""
    documents = spark.read.parquet(args.documents)
    benchmark = spark.read.parquet(args.benchmark)
    deliver(decontamination.drop_contaminated(documents, benchmark), args)


@commands.add(
    _table_option("pages", "url"),
    _table_option("rules", "host, path, verdict"),
    *REPORT_OUTPUT_OPTIONS,
)
def judge_urls(spark, args):
    """Classify each page by the longest rule that matches its URL."""
    pages = spark.read.parquet(args.pages)
    rules = spark.read.parquet(args.rules)
    deliver(url_filter.classify_urls(pages, rules), args)


@commands.add(
    DOCUMENTS_OPTION,
    _int_option("order", 3),
    _int_option("hold-out-one-in", 7),
    *REPORT_OUTPUT_OPTIONS,
)
def score_documents(spark, args):
    """Score each document with an n-gram model trained on the corpus."""
    documents = spark.read.parquet(args.documents)
    held_out = in_fold(0, args.hold_out_one_in)
    deliver(language_model.score_documents(documents, held_out, args.order), args)


@commands.add(*VECTOR_OPTIONS, *REPORT_OUTPUT_OPTIONS)
def find_neighbours(spark, args):
    """Find each query's nearest neighbours with a permutation index."""
    index = PermutationIndex.build(spark.read.parquet(args.vectors))
    deliver(index.search(spark.read.parquet(args.queries), args.k), args)


@commands.add(*VECTOR_OPTIONS)
def measure_recall(spark, args):
    """Report the index's recall@k against the exact nearest neighbours."""
    index = PermutationIndex.build(spark.read.parquet(args.vectors))
    print_counters({"recall": index.recall(spark.read.parquet(args.queries), args.k)})


@commands.add(
    _table_option("turns", "conv_id, turn, role, text"), *REPORT_OUTPUT_OPTIONS
)
def format_chats(spark, args):
    """Render each conversation as one loss-masked training example per participant."""
    deliver(chat.render_perspectives(spark.read.parquet(args.turns)), args)


@commands.add(DOCUMENTS_OPTION, SENTENCEPIECE_MODEL_OPTION, *REPORT_OUTPUT_OPTIONS)
def encode(spark, args):
    """Add a column of SentencePiece token ids for each document."""
    deliver(pieces.encode_texts(spark.read.parquet(args.documents), args.model), args)


@commands.add(
    _table_option("tokens", "token_ids"),
    SENTENCEPIECE_MODEL_OPTION,
    *REPORT_OUTPUT_OPTIONS,
)
def decode(spark, args):
    """Add a column of text decoded from each row's SentencePiece token ids."""
    deliver(pieces.decode_ids(spark.read.parquet(args.tokens), args.model), args)


@commands.add(_table_option("tokens", "doc_id, token_ids"), TOKEN_FOLDER_OPTION)
def write_tokens(spark, args):
    """Compress token ids into a new folder of token files."""
    token_files.write_token_ids(spark.read.parquet(args.tokens), args.folder)


@commands.add(TOKEN_FOLDER_OPTION, *REPORT_OUTPUT_OPTIONS)
def read_tokens(spark, args):
    """Validate and decompress a folder of token files."""
    deliver(token_files.read_token_files(spark, args.folder), args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    return run_command(
        "scoremill.llm", "Preparing corpora for training.", [commands], argv
    )
