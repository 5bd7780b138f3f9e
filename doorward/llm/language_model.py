"""Score texts with a log-bilinear language model trained on the corpus.

A text is tokenized into words, with A-Z lowercased, followed by an end token. The network predicts each token's
symbol from the two preceding symbols. A frequent word has its own symbol, and any other word maps to a suffix
class. Within a class, words are weighted by their add-one smoothed training counts, with one extra count
reserved for unseen words. This normalizes probabilities over an open vocabulary while keeping the network size
fixed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from doorward.llm import arrays, texts
from doorward.llm.log_bilinear import CONTEXT_SIZE, Network, Trainer, initialize_network
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize

# A token is a 64-bit hash whose low byte is its suffix class.
_NUM_CLASSES = 256
_END_TOKEN = 0
_TOKEN_BUFFER_SIZE = 1 << 22
_SOFTMAX_BATCH_ROWS = 1024


@dataclass(frozen=True)
class SymbolVocabulary:
    """Suffix classes followed by the most frequent tokens (`heads`). `shares` holds each symbol's smoothed count."""

    heads: pd.Index
    shares: np.ndarray

    @property
    def unigram(self) -> np.ndarray:
        """The unigram probability of each symbol."""
        return self.shares / self.shares.sum()

    def examples(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and target symbol of each token. An extra symbol pads contexts at the start of a text."""
        head_indices = self.heads.get_indexer(tokens)
        symbols = np.where(
            head_indices < 0, tokens & (_NUM_CLASSES - 1), head_indices + _NUM_CLASSES
        )
        contexts = np.empty((len(symbols), CONTEXT_SIZE), np.int64)
        shifted = symbols
        for lag in range(CONTEXT_SIZE):
            shifted = np.roll(shifted, 1)
            shifted[arrays.lengths_to_offsets(lengths)[:-1]] = len(self.shares)
            contexts[:, lag] = shifted
        return contexts, symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` covers every distinct training token; `frequent` is the subset sent to tasks."""

    network: Network
    symbols: SymbolVocabulary
    counts: DataFrame
    frequent: pd.Series
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    head_words: int = 512,
    dimensions: int = 16,
    merges: int = 3,
    epochs: int = 1,
    broadcast_words: int = 1 << 22,
    seed: int = 0,
) -> LanguageModel:
    """Train a language model on all tokens in `docs`.

    Each epoch splits the documents into `merges` disjoint subsets. For each subset, all tasks start from the same
    network and run gradient descent on their own partition, then the parameters are averaged, weighted by token
    count. Tasks receive the counts of tokens that make up more than `1 / broadcast_words` of the corpus, which
    is fewer than `broadcast_words` tokens; the remaining counts are joined. Null texts are treated as empty and
    duplicate rows are each counted. Empty input produces a model with a uniform distribution over classes.
    """
    partial_counts = docs.select(texts.text_column()).mapInArrow(
        _count_tokens, "token long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    class_totals = (
        counts.groupBy(pmod("token", lit(_NUM_CLASSES)))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    )
    train_tokens, distinct_tokens = (
        sum(row[i] for row in class_totals) for i in (1, 2)
    )
    frequent_table = counts.where(
        col("count") > train_tokens // broadcast_words
    ).toArrow()
    frequent_counts = pd.Series(
        frequent_table["count"].to_numpy(), frequent_table["token"].to_numpy()
    )

    top_tokens = counts.orderBy(desc("count"), "token").limit(head_words).collect()
    smoothed_counts = np.array(
        [1] * _NUM_CLASSES + [count + 1 for _, count in top_tokens], np.float64
    )
    for suffix_class, num_tokens, num_distinct in class_totals:
        smoothed_counts[suffix_class] += num_tokens + num_distinct
    for token, count in top_tokens:
        smoothed_counts[token % _NUM_CLASSES] -= count + 1
    vocabulary = SymbolVocabulary(
        pd.Index([token for token, _ in top_tokens], np.int64), smoothed_counts
    )

    network = initialize_network(len(smoothed_counts), dimensions, seed)
    for step in range(epochs * merges):
        subset = docs.where(
            pmod(xxhash64("doc_id", lit(seed + step // merges)), lit(merges))
            == step % merges
        )
        network = _train_and_average(subset, network, vocabulary, (seed, step))
    return LanguageModel(
        network, vocabulary, counts, frequent_counts, train_tokens, distinct_tokens
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `(doc_id, n_tokens, n_known, unigram_score, score, perplexity)` for each row of `docs`.

    `score` is the model's log10 probability of the full text, and `unigram_score` is that of an add-one unigram
    baseline. `n_known` counts the tokens seen in training. A null or empty text consists of just the end token.
    Each row is scored independently, regardless of its id. Other columns are ignored, and empty input returns
    no rows.
    """
    schema = "n_tokens long, n_known long, log_counts double, log_symbols double, rare array<long>"
    scorer = _Scorer(model.network, model.symbols, model.frequent)
    partial_scores = materialize(
        texts.map_texts(docs, scorer.score, schema, ["doc_id"]).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_token_stats = (
        lookup_join(
            partial_scores.select("row", explode("rare").alias("token")),
            model.counts,
            ["token"],
            "inner",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    score = col("log_symbols") + log_counts
    return partial_scores.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * log10(model.train_tokens + model.distinct_tokens + 1)
        ).alias("unigram_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def tokenize(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    hashes, suffixes, counts = texts.split_words(chunk)
    suffix_classes = (suffixes * np.uint32(0x9E3779B1)) >> 24
    return (
        np.insert(
            (hashes << 8 | suffix_classes).view(np.int64), np.cumsum(counts), _END_TOKEN
        ),
        counts + 1,
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(token_arrays: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(token_arrays), return_counts=True)),
            ["token", "count"],
        )

    buffer: list[np.ndarray] = []
    for chunk in texts.iter_chunks(batches):
        buffer.append(tokenize(chunk["text"])[0])
        if sum(map(len, buffer)) >= _TOKEN_BUFFER_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _train_and_average(
    docs: DataFrame,
    network: Network,
    vocabulary: SymbolVocabulary,
    seed: tuple[int, int],
) -> Network:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            network,
            vocabulary.unigram,
            np.random.default_rng([*seed, TaskContext.get().partitionId()]),
        )
        num_tokens = 0
        for chunk in texts.iter_chunks(batches):
            tokens, lengths = tokenize(chunk["text"])
            trainer.learn(*vocabulary.examples(tokens, lengths))
            num_tokens += len(tokens)
        if num_tokens:
            weights = np.concatenate([param.ravel() for param in trainer.network])
            yield pa.record_batch(
                {
                    "tokens": [num_tokens],
                    "weights": arrays.to_lists(weights, np.array([len(weights)])),
                }
            )

    mean_weights = (
        docs.select(texts.text_column())
        .mapInArrow(train_partition, "tokens long, weights array<float>")
        .select("tokens", posexplode("weights"))
        .groupBy("pos")
        .agg(
            (F.sum(col("col").cast("double") * col("tokens")) / F.sum("tokens"))
            .cast("float")
            .alias("weight")
        )
        .toArrow()
    )
    if not len(mean_weights):
        return network
    params = np.split(
        mean_weights.sort_by("pos")["weight"].to_numpy(),
        np.cumsum([param.size for param in network])[:-1],
    )
    return Network(
        *(
            param.reshape(old_param.shape)
            for param, old_param in zip(params, network, strict=True)
        )
    )


@dataclass
class _Scorer:
    """Scores the texts of one task, caching the softmax normalizer of each context."""

    network: Network
    symbols: SymbolVocabulary
    frequent: pd.Series

    @cached_property
    def _offsets(self) -> np.ndarray:
        return self.network.biases + np.log(self.symbols.unigram).astype(np.float32)

    @cached_property
    def _known_normalizers(self) -> np.ndarray:
        return np.full(len(self.network.inputs) ** CONTEXT_SIZE, np.nan, np.float32)

    def score(self, chunk: pa.Array) -> list:
        """Return partial sums for each text, plus the `rare` tokens whose counts must be looked up with a join."""
        tokens, lengths = tokenize(chunk)
        contexts, targets = self.symbols.examples(tokens, lengths)
        target_scores = np.einsum(
            "td,td->t",
            self.network.predict(contexts),
            self.network.outputs.take(targets, axis=0),
        )
        symbol_log_probs = np.minimum(
            target_scores + self._offsets[targets] - self._normalizers(contexts), 0
        ) / log(10)

        indices = self.frequent.index.get_indexer(tokens)
        is_frequent = indices >= 0
        num_frequent = arrays.segment_sums(is_frequent, lengths)
        return [
            lengths,
            num_frequent,
            arrays.segment_sums(
                np.log10(self.frequent.to_numpy()[indices[is_frequent]] + 1.0),
                num_frequent,
            ),
            arrays.segment_sums(
                symbol_log_probs - np.log10(self.symbols.shares)[targets], lengths
            ),
            arrays.to_lists(tokens[~is_frequent], lengths - num_frequent),
        ]

    def _normalizers(self, contexts: np.ndarray) -> np.ndarray:
        shape = (len(self.network.inputs),) * CONTEXT_SIZE
        context_ids = np.ravel_multi_index(contexts.T, shape)
        uncached_ids = pd.unique(
            context_ids[np.isnan(self._known_normalizers[context_ids])]
        )
        for start in range(0, len(uncached_ids), _SOFTMAX_BATCH_ROWS):
            batch = uncached_ids[start : start + _SOFTMAX_BATCH_ROWS]
            logits = (
                self.network.predict(np.stack(np.unravel_index(batch, shape), axis=1))
                @ self.network.outputs.T
            )
            logits += self._offsets
            max_logits = logits.max(axis=1)
            logits -= max_logits[:, None]
            self._known_normalizers[batch] = max_logits + np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )
        return self._known_normalizers[context_ids]
