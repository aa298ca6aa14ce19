"""Score documents with a smoothed n-gram model represented as a weighted backoff automaton.

Each state represents a history of the last few tokens. It has an arc for each token that followed
that history in training, and a failure arc to the state whose history is one token shorter. A text
is scored by traversing it from left to right and summing the arc weights.

The model is not pruned, so the automaton for a large corpus does not fit on one machine. Instead,
n-grams are counted in shards, and each batch of documents receives the counts it needs to build the
part of the automaton reachable from its texts. Words and n-grams are identified by 63-bit hashes.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from scoremill.llm.counting import StoredBatches, get_corpus_counts
from scoremill.llm.frames import sanitized_text, settle
from scoremill.llm.tasks import to_list_array, lengths_to_offsets
from scoremill.schemas import require_columns
from scoremill.storage.scratch import temporary_folder

ROOT_STATE = 0

_SCORES_SCHEMA = (
    "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
    "score double"
)
# Words are never empty, so the empty string is the end-of-text token. Its id is 0 in every batch.
_END, _END_WORD = 0, b""
_BYTES_PER_TOKEN = 7
_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), which weights the lower-order distribution.

    The backoff weight shrinks as a history's count outweighs the Dirichlet ``prior``, but never
    falls below ``floor``.
    """

    prior: float = 20.0
    floor: float = 0.5

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the failure arc probability, which is 1 for an unseen history."""
        return (self.prior + self.floor * history_counts) / (
            self.prior + history_counts
        )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    batch_bytes: int = 5 << 20,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document.

    Texts are tokenised by lower-casing A-Z, splitting on ASCII whitespace and appending an end
    token. Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    ``score`` is the text's log10 probability, ``base_score`` is its log10 probability under the
    add-one unigram model at the root, and ``n_known`` is the number of in-vocabulary tokens.

    A null or empty text yields only the end token. A null ``held_out`` is treated as true. Each row
    is a separate text in training and scoring, including duplicates and rows with a null id. With
    no training texts, all scores are zero. Other columns are ignored; empty input returns no rows.
    """
    require_columns(documents, "doc_id", "text")
    if order < 2:
        raise ValueError("a backoff automaton needs an order of 2 or more")
    input_df = documents.select(
        "doc_id",
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        sanitized_text().alias("text"),
    )
    schema = StructType(
        [input_df.schema["doc_id"], *StructType.fromDDL(_SCORES_SCHEMA)]
    ).toNullable()
    with temporary_folder(documents.sparkSession, "ngrams") as temp_dir:
        batches = StoredBatches.of(input_df, batch_bytes, _tokenise_batch, temp_dir)
        count_dfs = [
            batches.count_keys(
                partial(_extract_training_ngrams, n), _BYTES_PER_TOKEN, temp_dir
            ).withColumn("order", F.lit(n))
            for n in range(1, order + 1)
        ]
        train_tokens, vocab_size = (
            count_dfs[0].agg(F.sum("counted"), F.sum("new_keys")).first()
        )
        model = _Model(order, smoothing, train_tokens or 0, vocab_size or 0)
        return settle(
            batches.meet(reduce(DataFrame.union, count_dfs), model.score_batch, schema)
        )


@dataclass(frozen=True)
class BackoffAutomaton:
    """Automaton with arcs sorted by ``state * alphabet + token`` and one failure arc per state.

    The root has an arc for every token, so its arc indices equal the token ids.
    """

    alphabet: int
    memory: int
    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def of(
        cls, alphabet_size: int, arcs: list[tuple], failure_arcs: list[tuple]
    ) -> Self:
        """Build from per-order arcs (keys, weights, targets) and failure arcs (weights, targets)."""
        keys, weights, targets = map(np.concatenate, zip(*arcs, strict=True))
        sort_order = keys.argsort()
        failure_arrays = map(np.concatenate, zip(*failure_arcs, strict=True))
        history_length = len(arcs) - 1
        return cls(
            alphabet_size,
            history_length,
            keys[sort_order],
            weights[sort_order],
            targets[sort_order],
            *failure_arrays
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log probability of each token in a sequence of concatenated texts.

        The tokens are split into lanes that advance in lockstep. Each lane warms up on the few
        tokens preceding it, so it starts in the same state as a sequential traversal would.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = np.empty((len(lane_starts), self.memory + _LANE_TOKENS))
        for column in range(weights.shape[1]):
            current_tokens = tokens.take(
                lane_starts + column - self.memory, mode="wrap"
            )
            states, weights[:, column] = self.step(states, current_tokens)
        return weights[:, self.memory :].ravel()[: len(tokens)]

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until each token matches an arc. Return the next states and weights."""
        states = states.astype(np.int64)
        arc_indices = tokens.copy()
        weights = np.zeros(len(tokens))
        pending = np.flatnonzero(states != ROOT_STATE)
        while len(pending):
            keys = states[pending] * self.alphabet + tokens[pending]
            positions = self.arc_keys.searchsorted(keys)
            has_arc = self.arc_keys.take(positions, mode="clip") == keys
            arc_indices[pending[has_arc]] = positions[has_arc]
            unmatched = pending[~has_arc]
            weights[unmatched] += self.failure_weights[states[unmatched]]
            states[unmatched] = self.failure_targets[states[unmatched]]
            pending = unmatched[states[unmatched] != ROOT_STATE]
        return self.arc_targets[arc_indices], weights + self.arc_weights[arc_indices]


@dataclass(frozen=True)
class _Model:
    """Global model parameters needed to score a batch, in addition to its own n-gram counts."""

    order: int
    smoothing: Smoothing
    train_tokens: int
    train_words: int

    def score_batch(self, batch: pa.RecordBatch, corpus_counts: pa.Table) -> pa.Table:
        tokens = batch["tokens"].flatten().indices.to_numpy()
        offsets = batch["tokens"].offsets.to_numpy().astype(np.int64)
        ngrams = [
            get_corpus_counts(
                _hash_ngrams(n, batch),
                corpus_counts.filter(pc.equal(corpus_counts["order"], n)),
            )
            for n in range(1, self.order + 1)
        ]
        word_counts = np.take(*ngrams[0])

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, offsets[:-1])

        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(offsets),
                "n_known": sum_per_text(np.sign(word_counts)),
                "train_tokens": np.full(len(batch), self.train_tokens),
                "base_score": sum_per_text(np.log10(self._at_root(word_counts))),
                "score": sum_per_text(self._automaton(tokens, ngrams).traverse(tokens)),
            }
        )

    def _at_root(self, word_counts: np.ndarray) -> np.ndarray:
        return (word_counts + 1) / (self.train_tokens + self.train_words + 1)

    def _automaton(
        self, tokens: np.ndarray, ngrams: list[tuple[np.ndarray, np.ndarray]]
    ) -> BackoffAutomaton:
        """Build the backoff automaton for one batch.

        For each order, ``ngrams`` holds the counts of the distinct n-grams and the index of the
        n-gram ending at each token. States are numbered with the root first, followed in sequence
        by the n-grams of every order except the highest.
        """
        alphabet_size = int(tokens.max()) + 1
        counts = np.zeros(alphabet_size, np.int64)
        counts[tokens] = np.take(*ngrams[0])
        ngram_ids = tokens
        probabilities = self._at_root(counts)
        state_offset = ROOT_STATE + 1
        start_state = state_offset + _END
        word_ids = np.arange(alphabet_size)
        arcs = [
            (
                word_ids,
                np.log10(probabilities),
                (state_offset + word_ids).astype(np.int32),
            )
        ]
        failure_arcs = [
            (np.zeros(1), [ROOT_STATE]),
            (self._failure_weights(counts), np.full(alphabet_size, ROOT_STATE)),
        ]

        for n, (next_counts, next_ngram_ids) in enumerate(ngrams[1:], 2):
            end_positions = np.empty(len(next_counts), np.int32)
            end_positions[next_ngram_ids] = np.arange(len(tokens))
            history = ngram_ids[end_positions - 1]
            suffix = ngram_ids[end_positions]
            token = tokens[end_positions]
            backoff = self.smoothing.backoff(counts)[history]
            frequency = next_counts / np.maximum(counts, 1)[history]
            probabilities = (1 - backoff) * frequency + backoff * probabilities[suffix]

            next_state_offset = state_offset + len(counts)
            targets = state_offset + suffix
            if n < self.order:
                failure_arcs.append((self._failure_weights(next_counts), targets))
                targets = next_state_offset + np.arange(len(next_counts))
            targets = np.where(token == _END, start_state, targets).astype(np.int32)
            keys = (state_offset + history.astype(np.int64)) * alphabet_size + token
            seen = next_counts > 0
            arcs.append((keys[seen], np.log10(probabilities[seen]), targets[seen]))
            counts = next_counts
            ngram_ids = next_ngram_ids
            state_offset = next_state_offset
        return BackoffAutomaton.of(alphabet_size, arcs, failure_arcs)

    def _failure_weights(self, counts: np.ndarray) -> np.ndarray:
        return np.log10(self.smoothing.backoff(counts))


def _tokenise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace ``text`` with ``tokens``, a list of word hashes dictionary-encoded per batch."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    raw_tokens = split_texts.flatten().cast(pa.binary())
    is_word = pc.binary_length(raw_tokens).to_numpy() > 0
    words = raw_tokens.filter(is_word).dictionary_encode()
    word_offsets = lengths_to_offsets(is_word)[split_texts.offsets.to_numpy()]
    tokens = np.insert(words.indices.to_numpy() + 1, word_offsets[1:], _END)
    vocabulary = [_END_WORD, *words.dictionary.to_numpy(zero_copy_only=False)]
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    tokens_col = to_list_array(
        pa.DictionaryArray.from_arrays(tokens, hashes),
        word_offsets + np.arange(len(batch) + 1),
    )
    return batch.drop_columns("text").append_column("tokens", tokens_col)


def _hash_ngrams(n: int, batch: pa.RecordBatch) -> np.ndarray:
    """Hash the n-gram ending at each token. Every text is preceded by an end token."""
    keys = hashes = batch["tokens"].flatten().dictionary_decode().to_numpy()
    for _ in range(n - 1):
        history = np.roll(keys, 1)
        keys = (history ^ history >> np.uint64(29)) * np.uint64(
            0x9E3779B97F4A7C15
        ) + hashes
    return keys


def _extract_training_ngrams(
    n: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and a mask of training n-grams that do not overlap the previous text."""
    lengths = batch["tokens"].value_lengths().to_numpy()
    train_mask = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), lengths)
    is_word = batch["tokens"].flatten().indices.to_numpy() != _END
    for lag in range(1, n - 1):
        train_mask &= np.roll(is_word, lag)
    return _hash_ngrams(n, batch), train_mask
