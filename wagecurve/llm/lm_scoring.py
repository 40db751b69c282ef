"""Score documents with a hidden Markov language model trained on the corpus itself.

States emit *symbols*: a frequent word, a class of rarer words grouped by suffix, or the unknown
word. Within a class, a word's probability is proportional to its smoothed count. Every word thus
has its own probability, while the vocabulary remains a distributed table of any size. Only the
state parameters, whose size is fixed by the arguments, are broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.functions.text import named_column
from wagecurve.llm.arrays import (
    dictionary_encode_words,
    from_binary,
    row_sums,
    slices_by_size,
    to_binary,
)
from wagecurve.llm.expressions import or_empty
from wagecurve.llm.hidden_markov import HiddenMarkov
from wagecurve.llm.staging import partition_into_blocks, materialize_steps, ship_package
from wagecurve.operators.joins import spread_join
from wagecurve.sources.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
UNKNOWN_SYMBOL = 0

_SYMBOL_TYPE = np.uint16
_SUFFIX_LENGTH = 2
_TOKENS_PER_BATCH = 2**19


def score_documents(
    documents: DataFrame,
    held_out_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    states: int = 8,
    iterations: int = 5,
    frequent_words: int = 2048,
    ending_classes: int = 512,
    smoothing: float = 0.1,
    training_span: int = 512,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return each text's log10 probability under the HMM (``score``) and unigrams (``base_score``).

    Tokens are the ASCII-lowercased words followed by an end token. All rows that are not held out
    are used for training: their tokens are counted, with additive ``smoothing`` for each word and
    the unknown word, and the HMM is fitted in ``iterations`` Baum-Welch passes. Training splits
    long texts into consecutive sequences of ``training_span`` tokens; scoring runs the forward
    algorithm over the full text. With one state, both scores are equal. The output also includes
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and the corpus-wide
    ``train_tokens``.

    A null text contains only the end token, and a null flag means held out. Rows with null or
    duplicate ids are counted and scored like any other. Without training rows, every token is
    unknown with probability 1, so scores are 0. Other columns are ignored. Empty input returns an
    empty result.
    """
    n_symbols = 1 + ending_classes + frequent_words
    if n_symbols > np.iinfo(_SYMBOL_TYPE).max:
        raise ValueError(
            "Frequent words and ending classes must total less than 65,535"
        )
    ship_package(documents.sparkSession)
    texts = documents.select(
        named_column(id_column).cast("long").alias("doc_id"),
        F.coalesce(named_column(held_out_column), F.lit(True)).alias("held_out"),
        or_empty(named_column(text_column)).alias("text"),
    )

    def train_and_score() -> DataFrame:
        blocks, _ = partition_into_blocks(texts, ["doc_id", "text"], block_bytes)
        block_counts = blocks.groupBy("block").applyInArrow(
            _count_tokens, "block int, word string, n long"
        )
        block_counts = materialize(block_counts)
        counts = materialize(
            block_counts.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
        )
        vocabulary = _with_symbols(counts, frequent_words, ending_classes)
        token_counts, vocab_sizes = _compute_symbol_totals(vocabulary, n_symbols)
        weights = token_counts + smoothing * vocab_sizes

        block_vocabularies = materialize(
            spread_join(block_counts.drop("n"), vocabulary, ["word"])
        )
        sequences = materialize(
            _encode_as_symbols(blocks, block_vocabularies, smoothing, weights)
        )
        model = HiddenMarkov.initial(weights, states)
        for _ in range(iterations):
            expected_counts = _compute_expected_counts(
                sequences.filter("not held_out"), model, training_span
            )
            model = model.refitted(expected_counts, smoothing * vocab_sizes)
        return _score_sequences(sequences, model, int(token_counts.sum()))

    return materialize_steps(documents.sparkSession, train_and_score)


def _tokens(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, codes, bounds = dictionary_encode_words(block["text"])
    terminated_codes = np.insert(codes, bounds[1:], len(words))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
    return tokens, terminated_codes, bounds + np.arange(len(bounds))


def _count_tokens(block: pa.Table) -> pa.Table:
    """Return each distinct token in the block with its count in the block's training rows."""
    tokens, codes, bounds = _tokens(block)
    is_training = np.repeat(~block["held_out"].to_numpy(), np.diff(bounds))
    counts = np.bincount(codes[is_training], minlength=len(tokens))
    block_ids = pa.repeat(block["block"][0], len(tokens))
    return pa.table({"block": block_ids, "word": tokens, "n": counts})


def _with_symbols(
    counts: DataFrame, frequent_words: int, ending_classes: int
) -> DataFrame:
    word_hash = F.xxhash64("word")
    top_words = counts.orderBy(F.desc("n"), "word").limit(frequent_words)
    ranks = top_words.agg(F.sort_array(F.collect_set(word_hash)).alias("keys"))
    ranks = ranks.select(F.posexplode("keys").alias("rank", "key"))
    suffix_class = F.pmod(
        F.xxhash64(F.right("word", F.lit(_SUFFIX_LENGTH))), ending_classes
    )
    symbol = 1 + F.coalesce(ending_classes + F.col("rank"), suffix_class)
    ranked = counts.join(
        F.broadcast(materialize(ranks)), word_hash == F.col("key"), "left"
    )
    return ranked.select("word", "n", symbol.cast("int").alias("symbol"))


def _compute_symbol_totals(
    vocabulary: DataFrame, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training token count and distinct word count for each symbol."""
    token_counts, vocab_sizes = np.zeros((2, n_symbols), dtype=np.int64)
    vocab_sizes[UNKNOWN_SYMBOL] = 1
    for symbol, *totals in (
        vocabulary.groupBy("symbol").agg(F.sum("n"), F.count("*")).collect()
    ):
        token_counts[symbol], vocab_sizes[symbol] = totals
    return token_counts, vocab_sizes


def _encode_as_symbols(
    blocks: DataFrame,
    block_vocabularies: DataFrame,
    smoothing: float,
    weights: np.ndarray,
) -> DataFrame:
    """Encode each text as binary ``symbols`` and compute its state-independent score terms."""

    def encode_block(block: pa.Table, vocabulary: pa.Table) -> pa.Table:
        tokens, codes, bounds = _tokens(block)
        entries = vocabulary.select(["n", "symbol"]).take(
            pc.index_in(tokens, vocabulary["word"])
        )
        count = entries["n"].fill_null(0).to_numpy()
        symbol = (
            entries["symbol"].fill_null(UNKNOWN_SYMBOL).to_numpy().astype(_SYMBOL_TYPE)
        )
        token_metrics = {
            "n_known": (count > 0).astype(np.int64),
            "base_score": np.log10((count + smoothing) / weights.sum()),
            "given_symbols": np.log10((count + smoothing) / weights[symbol]),
        }
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": np.diff(bounds),
                **{
                    name: row_sums(values[codes], bounds)
                    for name, values in token_metrics.items()
                },
                "symbols": to_binary(symbol[codes], bounds),
            }
        )

    schema = """doc_id long, held_out boolean, n_tokens long, n_known long, base_score double,
        given_symbols double, symbols binary"""
    return (
        blocks.groupBy("block")
        .cogroup(block_vocabularies.groupBy("block"))
        .applyInArrow(encode_block, schema)
    )


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkov, training_span: int
) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = model.no_counts()
        for batch in batches:
            symbols, bounds = from_binary(batch["symbols"], _SYMBOL_TYPE)
            starts = (
                np.arange(start, end, training_span)
                for start, end in zip(bounds, bounds[1:])
            )
            bounds = np.concatenate([*starts, bounds[-1:]])
            for chunk in slices_by_size(np.diff(bounds), _TOKENS_PER_BATCH):
                counts += model.expected_counts(
                    symbols, bounds[chunk.start : chunk.stop + 1]
                )
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"at": indices, "amount": counts.flat[indices]})

    partial_counts = sequences.select("symbols").mapInArrow(
        compute_partial_counts, "at long, amount double"
    )
    indices, values = partial_counts.groupBy("at").sum("amount").toArrow().columns
    totals = model.no_counts()
    totals.flat[indices.to_numpy()] = values.to_numpy()
    return totals


def _score_sequences(
    sequences: DataFrame, model: HiddenMarkov, train_tokens: int
) -> DataFrame:
    @F.arrow_udf("double")
    def log10_likelihood(symbols: pa.Array) -> pa.Array:
        return pa.array(
            model.log_likelihoods(*from_binary(symbols, _SYMBOL_TYPE)) / np.log(10)
        )

    return sequences.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (log10_likelihood("symbols") + F.col("given_symbols")).alias("score"),
    )
