"""Scores texts by their probability under a recurrent model of the corpus.

All words of the training documents are counted. The most frequent are tokens of
the recurrent model (see ``recurrent``); every other word is its token "rare",
times the word's share of the rare words' counts. So each text, whatever its
words, has a probability. Every task gets a list of frequent words with their counts; those
of all other words are joined to the texts that hold them and never gathered in one place.

The recurrent weights are trained on all training documents, in rounds that take
a share of them each: every task trains the shared weights on its own texts, and
their mean by tokens is what the next round starts from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seriesguard.llm.common import seeded, settled, table, utf8
from seriesguard.llm.recurrent import Recurrent
from seriesguard.session import ship_package

LISTED = 1 << 17  # words whose counts every task gets: most word occurrences, in some MB
LEAST_SHARE = 2.0**-12  # of all tokens, for a word to be a token of the model
ROUNDS = 4
TRAINER = 1_000_000  # tokens for each task that trains, at least
PIECE = 1024  # weights in a row
END, RARE = 0, 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    texts = 0
    for batch in batches:
        for text in batch["bytes"].to_pylist():
            seen.update(text.lower().split())
            texts += 1
    rows = [*seen.items(), (b"", texts)]  # ends are counted under the empty word
    for at in range(0, len(rows), 100_000):
        words, counts = zip(*rows[at : at + 100_000])
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "c"])


def _most_frequent(counts: DataFrame, n: int) -> list[Row]:
    """The most frequent words (``word``, ``c``), at most ``n``: all with a count that few enough words reach.

    That count is found from a histogram of counts with 20 bins for each doubling.
    """
    size = F.floor(F.log2("c") * 20)
    sizes = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)
    least, reached = None, 0
    for r in sizes:
        reached += r["count"]
        if reached > n:
            break
        least = r["size"]
    return [] if least is None else counts.where(size >= least).collect()


def _trained(model: Recurrent, training: DataFrame, as_ids: Callable[[bytes], np.ndarray], rate: float, last: float) -> Recurrent:
    """The mean, by tokens, of what ``model`` becomes in each partition of ``training``."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = Recurrent({k: v.copy() for k, v in model.p.items()}, model.width), 0
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                texts = [as_ids(t) for t in whole.slice(at, 2048)["bytes"].to_pylist()]
                own.train(texts, rate, last)
                tokens += sum(map(len, texts))
        if tokens:
            flat = np.concatenate([v.ravel() for v in own.p.values()]).astype(np.float32)
            parts = [flat[at : at + PIECE].tobytes() for at in range(0, len(flat), PIECE)]
            n, task = len(parts), TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(n), pa.int64()), pa.array([task] * n, pa.int64()), pa.array([tokens] * n, pa.int64()), pa.array(parts, pa.binary())],
                names=["piece", "task", "tokens", "weights"],
            )

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        tokens: Counter = Counter()
        for batch in batches:
            for piece, _, n, weights in zip(*(c.to_pylist() for c in batch.columns)):
                sums[piece] = sums.get(piece, 0.0) + n * np.frombuffer(weights, np.float32).astype(float)
                tokens[piece] += n
        parts = [(s / tokens[piece]).astype(np.float32).tobytes() for piece, s in sums.items()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(parts, pa.binary())], names=["piece", "weights"])

    learned = training.mapInArrow(learn, "piece long, task long, tokens long, weights binary")
    # In a fixed order, so that sums are repeatable.
    means = learned.repartition("piece").sortWithinPartitions("piece", "task").mapInArrow(mean, "piece long, weights binary").collect()
    if not means:
        return model
    flat = np.frombuffer(b"".join(bytes(r["weights"]) for r in sorted(means, key=lambda r: r["piece"])), np.float32)
    ends = np.cumsum([v.size for v in model.p.values()])
    return Recurrent({k: part.reshape(v.shape) for (k, v), part in zip(model.p.items(), np.split(flat, ends[:-1]))}, model.width)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.

    ``docs`` has ``doc_id`` and ``text``; rows with ``held_out`` aren't learned
    from. A missing text counts as empty and has its end as only token. The base
    score takes each token by its smoothed count alone.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs["doc_id"].alias("doc_id"), held_out.alias("held_out"), utf8(docs["text"]).alias("bytes"))
    training = rows.where("not held_out").select("doc_id", "bytes")
    counts = settled(training.mapInArrow(_count_words, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")).where("c > 0"))
    sums = counts.agg(F.sum("c").alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    tokens, distinct = sums["tokens"] or 0, sums["distinct"]
    ends = counts.where(F.length("word") == 0).agg(F.sum("c")).first()[0] or 0
    most = sorted(_most_frequent(counts.where(F.length("word") > 0), LISTED), key=lambda r: (-r["c"], r["word"]))
    listed = np.array([ends, 0, *(r["c"] for r in most)], float)
    modelled = 2 + int((listed[2:] >= max(1, tokens) * LEAST_SHARE).sum())  # tokens of the model; they come first
    known = listed[:modelled].copy()
    rare_tokens, rare_words = tokens - known.sum(), distinct - (ends > 0) - (modelled - 2)
    known[RARE] = rare_tokens
    model = Recurrent.start((known + 0.5) / (known + 0.5).sum())
    words = docs.sparkSession.sparkContext.broadcast([bytes(r["word"]) for r in most])
    ids = {w: i for i, w in enumerate(words.value[: modelled - 2], 2)}

    def as_ids(text: bytes) -> np.ndarray:
        return np.array([*(ids.get(w, RARE) for w in text.lower().split()), END], np.int64)

    dealt = training.select("bytes", F.pmod(seeded(9, "doc_id", "bytes"), F.lit(ROUNDS)).alias("turn")).coalesce(max(1, tokens // TRAINER))
    rates = np.linspace(0.01, 0.001, ROUNDS + 1).tolist()
    for turn in range(ROUNDS):
        model = _trained(model, dealt.where(F.col("turn") == turn).select("bytes"), as_ids, rates[turn], rates[turn + 1])
    # A rare word's share of the token "rare"; half a count is left for unseen words.
    of_rare = log10(rare_tokens + 0.5 * rare_words + 0.5)
    of_all = log10(tokens + 0.5 * (distinct + 1))
    base = np.log10(listed + 0.5)
    base[RARE] = 0.0  # words that aren't listed are added later
    beside = np.where(np.arange(len(listed)) < modelled, 0.0, base - of_rare)  # what a listed word adds to the token "rare"
    seen = listed > 0

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {w: i for i, w in enumerate(words.value, 2)}
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                split = [t.lower().split() for t in batch["bytes"].to_pylist()]
                found = [np.array([*(places.get(w, RARE) for w in t), END], np.int64) for t in split]
                rare = [[t[i] for i in np.flatnonzero(f == RARE).tolist()] for t, f in zip(split, found)]
                recurrent = model.log_likelihoods([np.where(f < modelled, f, RARE) for f in found]) / log(10)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"], batch["held_out"],
                        pa.array([len(f) for f in found], pa.int64()),
                        pa.array([int(seen[f].sum()) for f in found], pa.int64()),
                        pa.array([float(base[f].sum()) for f in found], pa.float64()),
                        pa.array(recurrent + [float(beside[f].sum()) for f in found], pa.float64()),
                        pa.array(rare, pa.list_(pa.binary())),
                    ],
                    names=["doc_id", "held_out", "n_tokens", "n_frequent", "base", "recurrent", "rare"],
                )

    kinds = f"doc_id {dict(rows.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_frequent long, base double, recurrent double, rare array<binary>"
    texts = settled(rows.mapInArrow(describe, kinds)).withColumn("row", F.monotonically_increasing_id())
    of_text = (
        texts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
        .agg(F.count("c").alias("n_rare"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_base"))
    )
    n_unlisted = F.size("rare")
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    return texts.join(of_text, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_base - F.col("n_tokens") * of_all).alias("base_score"),
        (F.col("recurrent") + rare_base - n_unlisted * of_rare).alias("score"),
    )


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's log10 probability; one id in five is held out from learning."""
    docs = table(spark, tables, "documents")
    return score(docs, F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 5 == 1, F.lit(False)))
