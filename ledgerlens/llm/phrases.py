"""Phrases whose words keep company more often than chance, per language.

Texts lose the case of A-Z, are split at punctuation and line ends into pieces, and those at spaces and tabs into
words.  A phrase is counted wherever its words follow each other inside a piece.  Counting every phrase would move
most of the corpus, so candidates come first:

1. Tasks hash all phrases of up to ``max_words`` words and add up the hashes' counts.  A phrase can only be frequent
   if its hash is, and then so are all phrases inside it.
2. The frequent hashes are marked in a table of bits that every task gets.  It lets a few phrases too many through,
   never too few, and has a largest size for any corpus.
3. Tasks take a share of the text at a time, put the phrases let through into a double-array trie, and walk all text
   positions down it together, word by word.  Sums of the states' counts over all shares are the exact counts.

The texts are read twice, however many phrases there are.

A null text is empty and a null language is ``und``.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.double_array import DoubleArray
from ledgerlens.llm.remembered import Remembered
from ledgerlens.llm.tables import read_table
from ledgerlens.llm.words import mix
from ledgerlens.session import written

# Frequent hashes marked at a time, and the most bits of their table, as a power of 2.
PART = 1 << 21
MOST_BITS = 31
# Bytes of text whose phrases a task counts together, reads together, and that meet in one range.
COUNT_BYTES = 5 << 20
READ_BYTES = 3 << 20
RANGE_BYTES = 8 << 20

_END = b"."
_PLAIN = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else ord(" ") if chr(b) == "\t" else b for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STOP = np.uint64(0)
_COUNTS = ["lang", "phrase", "n"]


@dataclass(frozen=True)
class Phrases:
    """How long phrases are, how often they must occur, how many are listed, and when a longer one stands for them."""
    max_words: int = 3
    min_count: int = 10
    listed: int = 2000
    within_percent: int = 50


def words_and_ends(text: str) -> list[bytes]:
    """The words of a text in order, with ``b"."`` at the end of every piece."""
    return text.encode().lower().translate(_PLAIN).replace(_END, b" . ").split() + [_END]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def _shares(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pd.DataFrame]:
    """The rows in shares of about ``size`` bytes of text; the rest of a batch stays as Spark sent it."""
    for batch in batches:
        share = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(share)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start).to_pandas()


class _Hasher:
    """Hashes of all phrases that start at each word, by the words' own hashes and the language."""

    def __init__(self):
        self.words = Remembered(lambda word: xxh3_64_intdigest(word) if word != _END else 0, 200_000)

    def read(self, words: list[bytes]) -> np.ndarray:
        self.words.trim()
        return np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))

    @staticmethod
    def phrases(words: np.ndarray, seeds: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, where its phrases start and their hashes."""
        starts, hashes = np.arange(len(words)), seeds
        for length in range(longest):
            inside = starts + length < len(words)
            starts, hashes = starts[inside], hashes[inside]
            following = words[starts + length]
            going = following != _STOP
            starts = starts[going]
            hashes = mix((hashes[going] + following[going]) * _BASE)
            yield starts, hashes


def _seeds(langs: pd.Series, sizes: list[int]) -> np.ndarray:
    """A hash of each row's language for each of its words, apart from the hashes of words: ``en`` is both."""
    return np.repeat(np.array([xxh3_64_intdigest(lang.encode(), 1) for lang in langs], np.uint64), sizes)


def _codes(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Range above, the lower half of the hash below."""
    upper = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    return ((upper << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))).view(np.int64)


def frequent_codes(docs: DataFrame, kind: Phrases, ranges: int) -> DataFrame:
    """(code): codes of phrase hashes that occur ``min_count`` times or more."""
    def codes_of(rows: pd.DataFrame, hasher: _Hasher) -> np.ndarray:
        """The codes of all phrases of the rows, sorted."""
        read = [hasher.read(words_and_ends(text)) for text in rows["text"]]
        seeds = _seeds(rows["lang"], [len(words) for words in read])
        words = np.concatenate(read)
        del read
        found, size = np.empty(kind.max_words * len(words), np.int64), 0
        for _, hashes in hasher.phrases(words, seeds, kind.max_words):
            found[size:size + len(hashes)] = _codes(hashes, ranges)
            size += len(hashes)
        found = found[:size]
        found.sort()
        return found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher()
        for rows in _shares(batches, COUNT_BYTES):
            found = codes_of(rows, hasher)
            new = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=new[1:])
            codes, first = found[new], np.flatnonzero(new).astype(np.int32)
            counts = np.diff(first, append=np.int32(len(found)))
            del found, new, first
            cuts = np.searchsorted(codes, np.arange(ranges + 1) << 32)
            codes, held = codes.astype(np.uint32), np.flatnonzero(np.diff(cuts))
            # The ranges lie one behind the other, so their values are handed over where they are.
            ends = pa.py_buffer((4 * np.append(cuts[held], cuts[-1])).astype(np.int32))
            yield pa.record_batch([pa.array(held), *[
                pa.Array.from_buffers(pa.binary(), len(held), [None, ends, pa.py_buffer(part)]) for part in (codes, counts)]],
                ["range", "codes", "counts"])
            del codes, counts

    def meet(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        codes = np.frombuffer(b"".join(group["codes"]), np.uint32)
        counts = np.frombuffer(b"".join(group["counts"]), np.int32)
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order]
        first = np.concatenate(([0], np.flatnonzero(codes[1:] != codes[:-1]) + 1))
        often = np.add.reduceat(counts, first, dtype=np.int64) >= kind.min_count
        return pd.DataFrame({"code": codes[first][often].astype(np.int64) | key[0] << 32})

    return (_texts(docs).mapInArrow(count, "range long, codes binary, counts binary")
            .groupBy("range").applyInPandas(meet, "code long"))


class Sieve:
    """A table of bits that lets all codes put in pass, and few others."""

    def __init__(self, size: int):
        """For ``size`` codes."""
        self.bits = min(max(16 * size, 1 << 16).bit_length(), MOST_BITS)
        self.table = np.zeros(1 << self.bits - 3, np.uint8)

    def _places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = codes.view(np.uint64) * _BASE >> np.uint64(64 - self.bits)
        return (places >> np.uint64(3)).view(np.int64), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8)

    def put(self, codes: np.ndarray) -> None:
        places, marks = self._places(codes)
        np.bitwise_or.at(self.table, places, marks)

    def passes(self, codes: np.ndarray) -> np.ndarray:
        places, marks = self._places(codes)
        return self.table[places] & marks > 0


class PhraseCounter:
    """Counts given phrases: rows of numbers for the language and each word, filled up with -1."""

    def __init__(self, phrases: np.ndarray):
        # Each number is two symbols, which keeps the states' children few.
        self.bits = max(1, (int(phrases.max()).bit_length() + 1) // 2)
        symbols = np.stack((phrases >> self.bits, np.where(phrases < 0, -1, phrases & (1 << self.bits) - 1)), axis=2)
        self.trie = DoubleArray(symbols.reshape(len(phrases), -1), 1 << self.bits)

    def _follow(self, at: np.ndarray, states: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for shift in (self.bits, 0):
            states, found = self.trie.step(states, numbers[at] >> shift & (1 << self.bits) - 1)
            at = at[found]
        return at, states

    def counts(self, langs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How often each phrase stands in ``words``, where every piece ends with a 0."""
        totals = np.zeros(len(self.trie.base), np.int64)
        at = np.flatnonzero(words)
        at, states = self._follow(at, np.zeros(len(at), np.int32), langs)
        while len(at):
            at, states = self._follow(at, states, words)
            totals += np.bincount(states, minlength=len(totals))
            at = at + 1
            going = words[at] > 0
            at, states = at[going], states[going]
        return totals[self.trie.ends]


def _counted(docs: DataFrame, kind: Phrases, ranges: int, sieve: Sieve) -> DataFrame:
    """(lang, phrase, n): exact counts of the phrases that pass, and of all words of a language under a null phrase."""
    shared = docs.sparkSession.sparkContext.broadcast(sieve)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve, hasher = shared.value, _Hasher()
        for rows in _shares(batches, READ_BYTES):
            texts = [words_and_ends(text) for text in rows["text"]]
            sizes = [len(words) for words in texts]
            words = [word for found in texts for word in found]
            hashed = hasher.read(words)
            # The hash of an end is the least, so ends are number 0.
            _, first, numbers = np.unique(hashed, return_index=True, return_inverse=True)
            spelt = pa.array([words[i] for i in first.tolist()], pa.binary()).cast(pa.string())
            del texts, words
            number, names = pd.factorize(rows["lang"])
            langs = np.repeat(number, sizes)
            names = pa.array(names, pa.string())
            totals = np.bincount(langs[numbers > 0], minlength=len(names))
            yield pa.record_batch([names, pa.nulls(len(names), pa.string()), pa.array(totals, pa.int64())], _COUNTS)

            passed = []
            for starts, hashes in hasher.phrases(hashed, _seeds(rows["lang"], sizes), kind.max_words):
                likely = np.flatnonzero(sieve.passes(_codes(hashes, ranges)))
                passed.append(starts[likely[np.unique(hashes[likely], return_index=True)[1]]])
            phrases = np.full((sum(map(len, passed)), kind.max_words + 1), -1, np.int64)
            if not len(phrases):
                continue
            begun = np.cumsum([0, *map(len, passed)])
            for length, starts in enumerate(passed, 1):
                mine = phrases[begun[length - 1]:begun[length]]
                mine[:, 0] = langs[starts]
                for i in range(length):
                    mine[:, i + 1] = numbers[starts + i]
            counts = PhraseCounter(phrases).counts(langs, numbers)
            for length in range(1, kind.max_words + 1):
                mine = slice(begun[length - 1], begun[length])
                texts = [spelt.take(pa.array(phrases[mine, i])) for i in range(1, length + 1)]
                yield pa.record_batch([names.take(pa.array(phrases[mine, 0])), pc.binary_join_element_wise(*texts, " "),
                                       pa.array(counts[mine])], _COUNTS)

    return (_texts(docs).mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def phrase_counts(docs: DataFrame, kind: Phrases = Phrases()) -> DataFrame:
    """(lang, phrase, a, n): phrases of up to ``max_words`` words found often enough, with their language's words."""
    size = _texts(docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    frequent = written(frequent_codes(docs, kind, ranges), "phrases")
    many = frequent.count()
    sieve, parts = Sieve(many), many // PART + 1
    for part in range(parts):
        sieve.put(frequent.where(f"pmod(code, {parts}) = {part}").toArrow()["code"].to_numpy())
    counts = written(_counted(docs, kind, ranges, sieve).where(f"phrase is null or n >= {kind.min_count}"), "phrases")
    words = counts.where("phrase is null").select("lang", "n")
    return (counts.where("phrase is not null").select("lang", "phrase", F.col("n").alias("a"))
            .join(F.broadcast(words), "lang"))


def collocations(docs: DataFrame, kind: Phrases = Phrases()) -> DataFrame:
    """The best phrases of two words or more per language: lang, rank, phrase, a, l, r, n, score.

    A phrase found ``a`` times is cut in two parts, found ``l`` and ``r`` times; its score is 1000000 a a / (l r),
    rounded down, at the cut where that is least.  Phrases that mostly occur inside one longer phrase are left out.
    """
    counts = written(phrase_counts(docs, kind).select("lang", "phrase", "a", "n"), "phrases")

    def part(first: str, length: str) -> str:
        return f"array_join(slice(words, {first}, {length}), ' ')"

    long = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    cuts = long.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "a", "n", "k", F.expr(part("1", "k")).alias("left"), F.expr(part("k + 1", "size - k")).alias("right"))
    found = counts.select("lang", "phrase", "a")
    score = "cast(1000000 as decimal(38,0)) * a * a div (cast(l as decimal(38,0)) * r)"
    # A small file can hold more phrases than one task should get, so these joins are merged.
    scored = (cuts.hint("merge").join(found.toDF("lang", "left", "l").hint("merge"), ["lang", "left"])
              .join(found.toDF("lang", "right", "r").hint("merge"), ["lang", "right"])
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(score).alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "n", "cut.score", "cut.l", "cut.r"))

    inner = (long.where("size > 2").withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
             .withColumn("first", F.explode(F.expr("sequence(1, size - length + 1)")))
             .select("lang", F.expr(part("first", "length")).alias("phrase"), F.col("a").alias("longer"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = scored.join(inner.hint("merge"), ["lang", "phrase"], "left").where(
        f"longer is null or 100 * longer < {kind.within_percent} * a")

    # The best of each of many shares first, so that no task ranks all phrases of a language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    return (kept.withColumn("rank", F.row_number().over(shares)).where(f"rank <= {kind.listed}")
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(f"rank <= {kind.listed}").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the documents in ``folder``."""
    return collocations(read_table(spark, folder, "documents"))
