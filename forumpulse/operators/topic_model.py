"""Latent Dirichlet allocation by expectation maximisation, one pass over all posts per round.

A post's topics follow from its words and the topics' word weights alone, so the
weights are all that is kept between rounds.  Each task sums up what its posts
say about every word, and these tables, which are as large as the vocabulary,
are added up in a tree.  Posts are never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship the functions by value, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSES = 3  # over the words of a post, to settle its topics
WORD_PRIOR = 0.1


def topic_prior(topics: int) -> float:
    return 50 / topics


def by_size(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The posts of each size, and the places of their words: one row per post."""
    starts, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
    counts = np.bincount(sizes)
    for size, posts in zip(np.flatnonzero(counts), np.split(order, np.cumsum(counts[counts > 0])[:-1])):
        yield posts, starts[posts][:, None] + np.arange(size)


def topics_of_posts(amounts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many words of each post belong to each topic, with the factors of every single word's part.

    ``amounts`` has how often each word of a post comes (one row per post), and
    ``weights`` that word's weight in every topic.  Weight times both factors
    gives the part of a word that belongs to a topic.
    """
    prior = np.float32(topic_prior(weights.shape[2]))
    topics = np.zeros((len(amounts), weights.shape[2]), dtype=np.float32)
    for _ in range(PASSES):
        mix = topics + prior
        shares = amounts / np.einsum("pwt,pt->pw", weights, mix)
        topics = np.einsum("pw,pwt->pt", shares, weights) * mix
    return topics, mix, shares


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, amounts = batch.column("terms"), batch.column("amounts")
    return (terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), amounts.flatten().to_numpy().astype(np.float32))


def fit_topics(posts: DataFrame, words: int, topics: int, rounds: int, seed: int) -> np.ndarray:
    """Each word's weight in every topic (``words`` rows), learned from all posts in every round.

    ``posts`` has ``terms``, the numbers of a post's distinct words (at least one),
    and ``amounts``, how often each comes.  It is read once per round.
    """
    context = posts.sparkSession.sparkContext
    totals = np.random.default_rng(seed).random((words, topics))
    for _ in range(rounds):
        shared = context.broadcast(word_weights(totals))

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(words * topics)
            for batch in batches:
                if batch.num_rows:
                    sizes, terms, amounts = _read(batch)
                    for _, places in by_size(sizes):
                        own = terms[places]
                        _, mix, shares = topics_of_posts(amounts[places], shared.value[own])
                        cells = own[:, :, None] * np.int64(topics) + np.arange(topics)
                        np.add.at(sums, cells.ravel(), (shares[:, :, None] * mix[:, None, :]).ravel().astype(float))
            sums *= shared.value.ravel()
            yield pa.record_batch([pa.array([sums.tobytes()])], ["sums"])

        parts = posts.select("terms", "amounts").mapInArrow(summed, "sums binary").rdd
        totals = parts.map(lambda row: np.frombuffer(row.sums)).treeReduce(np.add).reshape(words, topics)
        shared.destroy()
    return word_weights(totals)


def word_weights(totals: np.ndarray) -> np.ndarray:
    smooth = totals + WORD_PRIOR
    return (smooth / smooth.sum(axis=0)).astype(np.float32)


def with_topics(posts: DataFrame, weights: np.ndarray) -> DataFrame:
    """subreddit and ``mix``, the share of every topic, of each post that ``fit_topics`` can take."""
    shared, topics = posts.sparkSession.sparkContext.broadcast(weights), weights.shape[1]

    def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes, terms, amounts = _read(batch)
                shares = np.empty((len(sizes), topics))
                for posts_of_size, places in by_size(sizes):
                    shares[posts_of_size] = topics_of_posts(amounts[places], shared.value[terms[places]])[0]
                shares += topic_prior(topics) + 1
                shares /= shares.sum(axis=1)[:, None]
                bounds = np.arange(len(sizes) + 1, dtype=np.int32) * topics
                mix = pa.ListArray.from_arrays(pa.array(bounds), pa.array(shares.ravel()))
                yield pa.record_batch([batch.column("subreddit"), mix], ["subreddit", "mix"])

    return posts.select("subreddit", "terms", "amounts").mapInArrow(mixed, "subreddit string, mix array<double>")
