"""Perplexity scoring with a hierarchical Pitman-Yor language model, fitted to the corpus by Gibbs sampling.

In the Chinese restaurant process representation, each context word has a restaurant whose customers are the words that
follow it. Each of its tables adds a customer to a shared parent restaurant, which backs off to a uniform distribution
over the vocabulary plus one unknown word. A token's probability is its mean predictive probability over several
sampled seating arrangements.

The model is fully distributed. The corpus is split into chunks, whose counts are aggregated globally. Each bigram that
occurs at least twice is then resampled by one of the chunks that contain it, so a frequent word's restaurant is spread
across the cluster. Table counts are aggregated per word after each sweep; the parent probabilities stay fixed during a
sweep. Words and bigrams are keyed by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ordermill.llm.arrays import (
    lengths_to_offsets,
    run_bounds,
    lengths_to_run_ids,
    split_words,
    text_slices,
)
from ordermill.llm.draws import GOLDEN_GAMMA, mix64, derive_keys
from ordermill.llm.pooling import PACKED, Arrays, Chunks, TotalsLookup, pack, pool
from ordermill.llm.seating import PitmanYor

# Additive smoothing constant for the baseline unigram model.
BASE_SMOOTHING = 0.1

# Every chunk's vocabulary starts with two reserved keys. The first is not a token and stores the parent restaurant's
# totals. The second is the end-of-text token, which is also the context of each text's first word.
_RESERVED_KEYS = np.array([0, 1], np.uint64)
_TOTAL, _END = 0, 1

# Bigrams per block, sized so that the arrays fit in a CPU core's cache.
_BLOCK_PAIRS = 1 << 15

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: priors for both levels, burn-in sweeps, and the number of samples to average."""

    contexts: PitmanYor = PitmanYor(discount=0.9, strength=10.0)
    parent: PitmanYor = PitmanYor(discount=0.7, strength=10.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("at least one seating must be sampled")


@dataclass(frozen=True)
class _Bigrams:
    """Distinct (context, next token) pairs, stored as vocabulary indices and sorted by context."""

    context: np.ndarray
    token: np.ndarray
    count: np.ndarray
    keys: np.ndarray


def _bigram_keys(
    vocab: np.ndarray, context: np.ndarray, token: np.ndarray
) -> np.ndarray:
    return mix64((vocab[context] + 1) * GOLDEN_GAMMA + vocab[token])


@dataclass(frozen=True)
class _SeatingState:
    """Global sampler state after one sweep, restricted to the words of one vocabulary.

    ``joined`` counts the customers who joined an existing table, in two columns per word: those in the word's own
    restaurant, and those in any restaurant whose dish is the word. Its first row holds their total and the parent's
    table count before the sweep.
    """

    sampler: SamplerConfig
    choices: int
    sweep: int
    words: np.ndarray
    counts: np.ndarray
    joined: np.ndarray

    def _keys(self, keys: np.ndarray, salt: str) -> np.ndarray:
        return derive_keys(keys, salt, self.sampler.seed, self.sweep)

    @cached_property
    def context_tables(self) -> np.ndarray:
        return self.counts - self.joined[:, 0]

    @cached_property
    def parent_customers(self) -> np.ndarray:
        return np.concatenate([[0], self.counts[_END:] - self.joined[_END:, 1]])

    @property
    def earlier_parent_tables(self) -> np.ndarray:
        return self.joined[[_TOTAL], 1]

    @cached_property
    def parent_tables(self) -> np.ndarray:
        """Resample the parent restaurant's table counts."""
        prior = self.sampler.parent
        rate = prior.draw_rates(
            self._keys(self.words[[_TOTAL]], "parent rate"), self.earlier_parent_tables
        )
        return prior.draw_tables(
            self._keys(self.words, "parent tables"),
            self.parent_customers,
            rate / self.choices,
        )

    def parent_probabilities(self, total_tables: np.ndarray) -> np.ndarray:
        prior = self.sampler.parent
        total_customers = self.context_tables[_TOTAL]
        discounted_probs = prior.own_share(
            self.parent_customers, self.parent_tables, total_customers
        )
        return (
            discounted_probs
            + prior.parent_share(total_tables, total_customers) / self.choices
        )

    def next_tables(self, bigrams: _Bigrams) -> np.ndarray:
        """Resample the table counts of ``bigrams``. A bigram gets the same result in every chunk that contains it."""
        prior = self.sampler.contexts
        offsets = np.flatnonzero(np.diff(bigrams.context, prepend=-1, append=-1))
        contexts = bigrams.context[offsets[:-1]]
        rates = prior.draw_rates(
            self._keys(self.words[contexts], "rates"), self.context_tables[contexts]
        )
        rates = (
            np.repeat(rates, np.diff(offsets))
            * self.parent_probabilities(self.earlier_parent_tables)[bigrams.token]
        )
        return prior.draw_tables(
            self._keys(bigrams.keys, "tables"), bigrams.count, rates
        )


def _tokenize(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], chunk_bytes, bytes_per_row=128):
            rows = batch[row_slice]
            words = split_words(pc.ascii_lower(rows["text"]))
            yield pack(
                doc_id=rows["doc_id"].fill_null(0).to_numpy(),
                no_id=rows["doc_id"].is_null().to_numpy(zero_copy_only=False),
                held_out=rows["held_out"].to_numpy(zero_copy_only=False),
                n_tokens=words.per_text + 1,
                tokens=np.insert(
                    words.codes + len(_RESERVED_KEYS),
                    lengths_to_offsets(words.per_text)[1:],
                    _END,
                ),
                words=np.concatenate([_RESERVED_KEYS, words.keys]),
            )


class _BigramIndex:
    """A chunk's sorted distinct bigrams. ``texts`` maps occurrences to texts, and ``bounds`` groups them by bigram."""

    def __init__(self, chunk: Arrays) -> None:
        vocab = chunk["words"]
        tokens = chunk["tokens"]
        lengths = chunk["n_tokens"]
        word_bits = len(vocab).bit_length()
        text_bits = len(lengths).bit_length()
        if 2 * word_bits + text_bits > 63:
            raise ValueError(
                "a chunk has too many words and texts to sort them as one number; use smaller chunks"
            )
        # Each end-of-text token is also the first context of the next text.
        sort_keys = np.roll(tokens, 1).astype(np.int64)
        for bits, values in (
            (word_bits, tokens),
            (text_bits, lengths_to_run_ids(lengths)),
        ):
            sort_keys <<= bits
            sort_keys |= values
        sort_keys.sort()
        self.texts = sort_keys.astype(np.int32) & (1 << text_bits) - 1
        sort_keys >>= text_bits
        self.bounds = run_bounds(sort_keys).astype(np.int32)
        sort_keys = sort_keys[self.bounds[:-1]]
        self.context = (sort_keys >> word_bits).astype(np.int32)
        self.token = sort_keys.astype(np.int32) & (1 << word_bits) - 1
        self._words = vocab

    def blocks(self) -> Iterator[slice]:
        return (
            slice(start, start + _BLOCK_PAIRS)
            for start in range(0, len(self.token), _BLOCK_PAIRS)
        )

    def counted_keys(self) -> np.ndarray:
        """Return the unigram keys followed by the bigram keys."""
        bigram_keys = (
            _bigram_keys(self._words, self.context[block], self.token[block])
            for block in self.blocks()
        )
        return np.concatenate([self._words, *bigram_keys])


def _count_ngrams(chunk: Arrays) -> tuple[np.ndarray, np.ndarray]:
    bigrams = _BigramIndex(chunk)
    is_train = ~chunk["held_out"]
    unigram_counts = np.bincount(
        chunk["tokens"][np.repeat(is_train, chunk["n_tokens"])],
        minlength=len(chunk["words"]),
    )
    unigram_counts[_TOTAL] = unigram_counts.sum()
    bigram_counts = np.diff(
        np.cumsum(is_train[bigrams.texts], dtype=np.int32)[bigrams.bounds[1:] - 1],
        prepend=0,
    )
    return (
        bigrams.counted_keys(),
        np.concatenate([unigram_counts, bigram_counts])[:, None],
    )


def _select_owned_ngrams(chunk: Arrays, counted: TotalsLookup) -> Arrays:
    """Select the known words and repeated bigrams that a chunk owns and resamples. Singleton bigrams have one table."""
    bigrams = _BigramIndex(chunk)
    context, token, (sums, is_owned) = (
        bigrams.context,
        bigrams.token,
        counted(bigrams.counted_keys()),
    )
    unigram_counts, bigram_counts = np.split(sums[:, 0], [len(chunk["words"])])
    owns_word = is_owned[: len(unigram_counts)] & (unigram_counts > 0)
    owns_bigram = is_owned[len(unigram_counts) :] & (bigram_counts > 1)
    vocab_mask = owns_word.copy()
    vocab_mask[[_TOTAL, _END]] = vocab_mask[context[owns_bigram]] = vocab_mask[
        token[owns_bigram]
    ] = True
    index_map = np.cumsum(vocab_mask, dtype=np.int32) - 1
    return {
        "words": chunk["words"][vocab_mask],
        "counts": unigram_counts[vocab_mask],
        "leads": owns_word[vocab_mask],
        "context": index_map[context[owns_bigram]],
        "token": index_map[token[owns_bigram]],
        "pair_counts": bigram_counts[owns_bigram],
    }


def _run_sweep(
    share: Arrays,
    before: TotalsLookup | None = None,
    *,
    sampler: SamplerConfig,
    choices: int,
    sweep: int,
) -> tuple[np.ndarray, np.ndarray]:
    vocab = share["words"]
    context = share["context"]
    token = share["token"]
    bigrams = _Bigrams(
        context, token, share["pair_counts"], _bigram_keys(vocab, context, token)
    )
    if before:
        state = _SeatingState(
            sampler, choices, sweep - 1, vocab, share["counts"], before(vocab).sums
        )
        tables = state.next_tables(bigrams)
        parent_tables = state.parent_tables
    else:
        # Initialise the chain with the power-law table counts expected under the prior.
        tables = np.floor(bigrams.count**sampler.contexts.discount)
        parent_tables = np.arange(len(vocab)) != _TOTAL
    joined_per_bigram = bigrams.count - tables
    joined_per_word = np.column_stack(
        [
            np.bincount(word_ids, joined_per_bigram, len(vocab))
            for word_ids in (bigrams.context, bigrams.token)
        ]
    )
    joined_per_word[_TOTAL] = (
        joined_per_bigram.sum(),
        parent_tables[share["leads"]].sum(),
    )
    return vocab, joined_per_word


def _export_history(
    share: Arrays, *states: TotalsLookup
) -> tuple[np.ndarray, np.ndarray]:
    history = (
        np.hstack([state(share["words"]).sums for state in states])
        * share["leads"][:, None]
    )
    export_mask = history.any(axis=1)
    export_mask[_TOTAL] = True
    return share["words"][export_mask], history[export_mask]


def _sample_seatings(
    sampler: SamplerConfig,
    choices: int,
    vocab: np.ndarray,
    unigram_counts: np.ndarray,
    history: np.ndarray,
    repeated_bigrams: _Bigrams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return mean table counts per bigram, plus backoff weights and parent probabilities per word and sample."""
    table_sums, (backoff_weights, parent_probs) = np.zeros(
        len(repeated_bigrams.count)
    ), np.empty((2, len(vocab), sampler.samples))
    states = (
        _SeatingState(
            sampler,
            choices,
            sampler.burn_in + index,
            vocab,
            unigram_counts,
            joined_per_word,
        )
        for index, joined_per_word in enumerate(np.hsplit(history, sampler.samples + 2))
    )
    for index, ((prev_state, state), (_, next_state)) in enumerate(
        pairwise(pairwise(states))
    ):
        table_sums += prev_state.next_tables(repeated_bigrams)
        backoff_weights[:, index] = sampler.contexts.parent_share(
            state.context_tables, unigram_counts
        )
        parent_probs[:, index] = state.parent_probabilities(
            next_state.earlier_parent_tables
        )
    return table_sums / sampler.samples, backoff_weights, parent_probs


def _score_chunk(
    chunk: Arrays,
    counted: TotalsLookup,
    published: TotalsLookup,
    *,
    sampler: SamplerConfig,
    choices: int,
) -> pa.Table:
    bigrams = _BigramIndex(chunk)
    vocab = chunk["words"]
    unigram_counts, bigram_counts = np.split(
        counted(bigrams.counted_keys()).sums[:, 0], [len(vocab)]
    )
    context, token, count = (
        values[bigram_counts > 1]
        for values in (bigrams.context, bigrams.token, bigram_counts)
    )
    repeated_bigrams = _Bigrams(
        context, token, count, _bigram_keys(vocab, context, token)
    )
    mean_tables, backoff_weights, parent_probs = _sample_seatings(
        sampler, choices, vocab, unigram_counts, published(vocab).sums, repeated_bigrams
    )
    tables = np.minimum(bigram_counts, 1.0)
    tables[bigram_counts > 1] = mean_tables

    scores = np.zeros(len(chunk["n_tokens"]))
    for block in bigrams.blocks():
        context = bigrams.context[block]
        token = bigrams.token[block]
        offsets = bigrams.bounds[block.start : block.stop + 1]
        backoff_probs = (
            np.einsum(
                "ps,ps->p",
                backoff_weights.take(context, axis=0),
                parent_probs.take(token, axis=0),
            )
            / sampler.samples
        )
        log_probs = np.log10(
            sampler.contexts.own_share(
                bigram_counts[block], tables[block], unigram_counts[context]
            )
            + backoff_probs
        )
        np.add.at(
            scores,
            bigrams.texts[offsets[0] : offsets[-1]],
            np.repeat(log_probs, np.diff(offsets)),
        )

    text_starts = lengths_to_offsets(chunk["n_tokens"])[:-1]
    base_log_probs = np.log10(
        (unigram_counts + BASE_SMOOTHING)
        / (unigram_counts[_TOTAL] + BASE_SMOOTHING * choices)
    )
    return pa.table(
        {
            "doc_id": pa.array(chunk["doc_id"], mask=chunk["no_id"]),
            "held_out": chunk["held_out"],
            "n_tokens": chunk["n_tokens"],
            "n_known": np.add.reduceat(
                (unigram_counts > 0)[chunk["tokens"]], text_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(text_starts), unigram_counts[_TOTAL]),
            "base_score": np.add.reduceat(base_log_probs[chunk["tokens"]], text_starts),
            "score": scores,
        }
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    sampler: SamplerConfig = SamplerConfig(),
    chunk_bytes: int = 12 << 20,
) -> DataFrame:
    """Fit the model to all rows of ``docs`` that are not ``held_out``, and score every row.

    Each text is lowercased (A to Z only), split on ASCII whitespace and terminated with an end-of-text token. The
    result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (of a smoothed unigram model) and ``score``, and ``perplexity``. It does not depend
    on partitioning or on ``chunk_bytes``, which only limits how much text a task processes at once.

    A null text is treated as empty and has one token. A null ``held_out`` is treated as false. Duplicate rows are all
    counted and returned, ids may be null, and other columns are ignored. Without training rows, every token is out of
    vocabulary and both scores are 0.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        coalesce("text", lit("")).alias("text"),
    )
    packed = texts.mapInArrow(lambda batches: _tokenize(batches, chunk_bytes), PACKED)
    chunks = Chunks.of(packed, "token-chunks", bucketed=True)
    ngram_counts = pool(chunks.offer(_count_ngrams), 1, "token-counts")
    shards = chunks.derive(_select_owned_ngrams, [ngram_counts], "seating-shares")
    vocab_sizes = shards.apply(
        lambda share: pa.table({"words": [share["leads"][_END:].sum()]}),
        "words long",
        [],
    )
    model_params = {
        "sampler": sampler,
        "choices": (vocab_sizes.agg(F.sum("words")).first()[0] or 0) + 1,
    }

    # Two extra states are needed: a sample is redrawn from the previous state, and its parent tables are summed in the next.
    states: list[DataFrame] = []
    for sweep in range(sampler.burn_in + sampler.samples + 2):
        partial_counts = shards.offer(
            partial(_run_sweep, **model_params, sweep=sweep), states[-1:]
        )
        states.append(pool(partial_counts, 2, "seating").drop("leads"))
    retained_states = states[sampler.burn_in :]
    lookup_requests = chunks.offer(
        lambda chunk: (chunk["words"], np.empty((len(chunk["words"]), 0)))
    )
    history = pool(
        shards.offer(_export_history, retained_states).unionByName(lookup_requests),
        2 * len(retained_states),
        "seating-samples",
    )
    lookups = [ngram_counts.drop("leads"), history.filter("chunk >= 0").drop("leads")]
    scores = chunks.apply(
        partial(_score_chunk, **model_params), _SCORES_SCHEMA, lookups
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
