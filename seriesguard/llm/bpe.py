"""Byte-level BPE encoding and decoding with a published vocabulary.

Texts are cut before single spaces, which no token of the split pattern spans,
so nearly all pieces are words that recur. The corpus's frequent words are
encoded once and compiled into a transducer (see ``lexicon``), which every
worker maps into memory. Words that it lacks are split by the pattern and merged
exactly, lowest merge rank first.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesguard.llm.common import settled, table, utf8
from seriesguard.llm.lexicon import Lexicon, compile_lexicon
from seriesguard.session import ship_package

# A word is frequent from this share of all words on, so there are at most 2**16.
FREQUENT_SHARE = 2.0**-16
CACHED_BYTES = 48 << 20  # of encoded pieces in a worker, about
ENTRY_BYTES = 400  # of a piece and its words, with their ids
COUNTED_WORDS = 1 << 17  # different ones that a worker counts at a time
ROWS_AT_ONCE = 256

# The byte-level split: contractions, then letters, digits or other signs with
# at most one space before them, then white space.
SPLIT = regex.compile(
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Where cutting before a space could change how white space is split.
# It begins with the space, as a plain character is found faster than any white space.
UNSAFE = re.compile(r" (?=\s|\Z)(?<=\s )")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: visible Latin-1
    signs for themselves, the other bytes by the code points from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The vocabulary, merges and added tokens of a byte-level BPE ``tokenizer.json`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.byte_ids = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        ordered = sorted((a << 32 | b, *m) for (a, b), m in self.merges.items())
        # The pairs in order, with a last one that no pair reaches.
        self.pairs, self.ranks, self.merged = np.array([*ordered, (2**63 - 1, len(pairs), -1)]).T.copy()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        bytes_of |= {i: token.encode() for token, i in self.added.items()}
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = self.sizes.cumsum() - self.sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each split word, as int32 bytes: adjacent pairs merge by rank, the leftmost first.

        Words of similar length are merged together, one pair of each at a time.
        """
        found = [b""] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        for shortest, longest in ((1, 8), (9, 16), (17, 32), (33, 64)):
            rows = np.flatnonzero((lengths >= shortest) & (lengths <= longest))
            padded = np.frombuffer(b"".join(words[i].ljust(longest, b"\0") for i in rows), np.uint8).reshape(-1, longest)
            ids = np.where(np.arange(longest) < lengths[rows, None], self.byte_ids[padded], -1)
            self._merge_rows(ids, rows, found)
        for i in np.flatnonzero(lengths > 64):
            found[i] = np.array(self._merge_long(self.byte_ids[list(words[i])].tolist()), np.int32).tobytes()
        return found

    def _places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair of ids is in ``pairs``; the last place if it doesn't merge."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (right >= 0), at, len(self.pairs) - 1)

    def _merge_rows(self, ids: np.ndarray, rows: np.ndarray, found: list[bytes]) -> None:
        """Merges words of one padded length; -1 fills up ``ids`` at the end."""
        none = len(self.pairs) - 1
        places = self._places(np.maximum(ids[:, :-1], 0), ids[:, 1:])
        while len(rows):
            merges = (places != none).any(axis=1)
            done = ids[~merges].astype(np.int32)
            for i, row, n in zip(rows[~merges].tolist(), done, (done >= 0).sum(axis=1).tolist()):
                found[i] = row[:n].tobytes()
            ids, places, rows = ids[merges], places[merges], rows[merges]
            if not len(rows):
                break
            each, best = np.arange(len(rows)), self.ranks[places].argmin(axis=1)
            ids[each, best] = self.merged[places[each, best]]
            # Every word loses one id and one pair, so the rest is a table again.
            stays = np.arange(ids.shape[1]) != best[:, None] + 1
            ids = ids[stays].reshape(len(rows), ids.shape[1] - 1)
            places = places[stays[:, 1:]].reshape(len(rows), places.shape[1] - 1)
            for pair in (best - 1, best):
                real = np.flatnonzero((pair >= 0) & (pair < places.shape[1]))
                at = pair[real]
                places[real, at] = self._places(np.maximum(ids[real, at], 0), ids[real, at + 1])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, for time near linear in the length."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(*m, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (m := self.merges.get((a, b)))]
        heapq.heapify(heap)
        while heap:
            _, merged, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (m := self.merges.get((ids[left], ids[right]))):
                    heapq.heappush(heap, (*m, left, ids[left], ids[right]))
        return [i for i in ids if i >= 0]

    def text(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement signs."""
        sizes = self.sizes[ids]
        ends = sizes.cumsum()
        at = np.arange(sizes.sum()) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.token_bytes[at].tobytes().decode("utf-8", "replace")


def words_of(piece: str) -> list[str]:
    """A piece's words by the split pattern; most pieces are one word."""
    plain = piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())
    return [piece] if plain else SPLIT.findall(piece)


def pieces(text: str) -> list[str]:
    """The text cut before single spaces where that changes no token."""
    if UNSAFE.search(text):
        return SPLIT.findall(text)
    if "\0" in text:
        first, *rest = text.split(" ")
        cut = [first, *(" " + w for w in rest)]
    else:
        cut = text.replace(" ", "\0 ").split("\0")
    return cut if cut[0] else cut[1:]


class Encoder(dict):
    """Ids of pieces as int32 bytes; unseen pieces are looked up together."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.words: dict[str, bytes] = {}  # ids of split words, which pieces share
        self.added = re.compile("|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) or r"(?!)")

    def cut(self, text: str) -> list[str]:
        if not self.added.search(text):
            return pieces(text)
        cut, at = [], 0
        for m in self.added.finditer(text):
            cut += [*pieces(text[at : m.start()]), "\0" + m[0]]  # no piece with more after a first NUL is an added token
            at = m.end()
        return cut + pieces(text[at:])

    def learn(self, new: list[str]) -> None:
        found = self.lexicon.find([w.encode() for w in new]) if self.lexicon else [None] * len(new)
        unseen: dict[str, list[str]] = {}
        for piece, ids in zip(new, found):
            if ids is not None:
                self[piece] = ids.astype(np.int32).tobytes()
            elif piece[0] == "\0" and piece[1:] in self.vocabulary.added:
                self[piece] = np.int32(self.vocabulary.added[piece[1:]]).tobytes()
            else:
                unseen[piece] = words_of(piece)
        words = list({w for split in unseen.values() for w in split if w not in self.words})
        self.words.update(zip(words, self.vocabulary.merge([w.encode() for w in words])))
        for piece, split in unseen.items():
            self[piece] = b"".join(map(self.words.__getitem__, split))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as int32 bytes."""
        if (len(self) + len(self.words)) * ENTRY_BYTES // 2 > CACHED_BYTES:
            self.clear()
            self.words.clear()
        cut = [self.cut(t.decode("utf-8", "replace")) for t in texts]
        self.learn([w for w in set(chain.from_iterable(cut)) if w not in self])
        return [b"".join(map(self.__getitem__, pieces)) for pieces in cut]


def frequent_words(docs: DataFrame, share: float = FREQUENT_SHARE) -> list[bytes]:
    """Words that are at least ``share`` of all words of ``docs``, at most ``1 / share``.

    A word with that share of all words has it in some slice of them too, so each
    slice passes on only its own frequent words.
    """

    def frequent(seen: Counter) -> pa.RecordBatch:
        total = seen.total()
        rows = [(w, n) for w, n in seen.items() if n >= share * total and w]
        words, counts = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays(
            [pa.array([*words, b""], pa.binary()), pa.array([*counts, total], pa.int64())], ["word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["bytes"]:
                seen.update((text.as_py() or b"").split(b" "))
                if len(seen) > COUNTED_WORDS:
                    yield frequent(seen)
                    seen.clear()
        yield frequent(seen)

    counts = docs.select(utf8(docs["text"]).alias("bytes")).mapInArrow(count, "word binary, n long")
    sums = settled(counts.groupBy("word").agg(F.sum("n").alias("n")))
    total = sums.where(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0
    found = sums.where((F.col("n") >= share * total) & (F.length("word") > 0)).collect()
    return [b" " + bytes(r["word"]) for r in found]


@lru_cache(maxsize=1)
def _kept_encoder(name: str) -> list[Encoder]:
    return []


def worker_encoder(name: str, vocabulary: Broadcast) -> Encoder:
    """The encoder over the shipped lexicon ``name``, kept for a worker's later tasks."""
    kept = _kept_encoder(name)
    if not kept:
        kept.append(Encoder(vocabulary.value, Lexicon(SparkFiles.get(name))))
    return kept[0]


class Bpe:
    """Encodes and decodes columns with one vocabulary file and a corpus's frequent words."""

    def __init__(self, docs: DataFrame, vocabulary_path: str):
        ship_package(docs.sparkSession)
        vocabulary = Vocabulary(vocabulary_path)
        frequent = Encoder(vocabulary)
        frequent.learn([w.decode() for w in frequent_words(docs) if w.decode("utf-8", "ignore").encode() == w])
        ids_of = {word.encode(): np.frombuffer(ids, np.int32).tolist() for word, ids in frequent.items()}
        folder = os.path.realpath(tempfile.mkdtemp(prefix="lexicon-"))
        self.name = f"lexicon-{uuid.uuid4().hex}.bin"
        compile_lexicon(ids_of, os.path.join(folder, self.name))
        docs.sparkSession.sparkContext.addFile(os.path.join(folder, self.name))
        self.vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column) -> Column:
        """The text's token ids; a missing or empty text has none."""
        name, vocabulary = self.name, self.vocabulary
        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            encoder = worker_encoder(name, vocabulary)
            found = []
            for at in range(0, len(texts), ROWS_AT_ONCE):
                found += encoder.encode([t or b"" for t in texts[at : at + ROWS_AT_ONCE].to_pylist()])
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))

        return ids(utf8(text))

    def decode(self, ids: Column) -> Column:
        """The text of token ids; bytes that aren't UTF-8 become replacement signs."""
        vocabulary = self.vocabulary

        @F.arrow_udf("string")
        def text(rows: pa.Array) -> pa.Array:
            offsets, flat = rows.offsets.to_numpy(), rows.values.to_numpy()
            return pa.array([vocabulary.value.text(flat[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string())

        # With an expression in between, Spark computes ids that another function
        # of this kind made once, not once for each use.
        return text(F.coalesce(ids, F.array().cast("array<int>")))


def vocabulary_file(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``token_ids``, which replaces a column of that name."""
    bpe = Bpe(docs, vocabulary_path or vocabulary_file())
    return docs.withColumn("token_ids", bpe.encode(docs["text"]))


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    bpe = Bpe(docs, vocabulary_file())
    encoded = docs.select("doc_id", bpe.encode(docs["text"]).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )
