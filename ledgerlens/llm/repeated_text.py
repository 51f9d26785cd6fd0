"""Removing text that an earlier document already holds, byte for byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller doc_id.  Comparing every such string with every other
would need a suffix array of the whole corpus in one place.  Instead:

1. Each string is filed under its *anchor*, the GRAM-byte gram in it with the
   smallest hash.  Equal strings have equal anchors.  Only anchors that occur
   in two documents or more matter from here on.
2. Neighbouring strings with one anchor form a *stretch* of text.  Stretches
   meet by anchor.  Of stretches that are the same throughout, all but that of
   the first document go.  The suffixes of the others are sorted, and those
   that agree on LENGTH bytes are compared by document.
3. The spans found are cut from each text.

Tasks settle what repeats inside their own share first and pass on one document
per stretch, so a passage found everywhere stays small.  An anchor whose
surroundings vary in very many documents is filed by whole strings instead,
which spreads them over all tasks.  What a task holds at once is set by bytes
of text, so the number of ranges grows with the corpus and their size does not.

A null text is empty.  Texts under LENGTH bytes are never cut.  Rows that
repeat a doc_id are cut alike and do not count as earlier than one another.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.suffixes import equal_suffixes
from ledgerlens.llm.tables import free_name, read_table, texts
from ledgerlens.llm.words import gram_hashes, mix, run_hashes, running_sums
from ledgerlens.session import job_path, run_id

LENGTH = 50
GRAM = 24
# Strings of a text that are filed at once, which bounds the memory a very long text takes.
BLOCK = 1 << 18
# Bytes of text whose anchors a task settles together, and bytes of text whose anchors meet in one range.
SHARE_BYTES = 8 << 20
RANGE_BYTES = 16 << 20
# Bytes of stretches that a task takes in before it settles them, those that meet in one range, and suffixes sorted together.
HELD_BYTES = 4 << 20
STRETCH_BYTES = 4 << 20
SUFFIXES = 1 << 18
# An anchor counts as common beyond so many different surroundings, and beyond one in so many bytes of the corpus.
COMMON = 1000
COMMON_SHARE = 1 << 25

# Bytes kept for a stretch: an anchor leads at most LENGTH - GRAM + 1 neighbouring strings; in whole words of eight.
WIDTH = -(2 * LENGTH - GRAM) // 8 * -8

_PLACE = np.uint64((1 << 31) - 1)


def stretches(body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first byte, end and content hash of every stretch; they hold every string of LENGTH bytes."""
    parts = []
    for begin in range(0, len(body) - LENGTH + 1, BLOCK):
        sums = running_sums(np.frombuffer(body, np.uint8)[begin:begin + BLOCK + LENGTH - 1])
        grams = gram_hashes(sums, GRAM)
        # Hash above, place below: the smallest value of a window is its first smallest gram.
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, seen = LENGTH - GRAM + 1, 1
        while seen < width:
            step = min(seen, width - seen)
            least = np.minimum(least[:-step], least[step:])
            seen += step
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        ends = np.append(first[1:], len(least)) + LENGTH - 1
        # Smallest hashes are small numbers; mixed again, they spread evenly over the ranges.
        anchors = mix(grams[(least[first] & _PLACE).astype(np.int64)])
        parts.append((anchors, first + begin, ends + begin, run_hashes(sums, first, ends)))
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(map(np.concatenate, zip(*parts)))


def _by_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The low half of anchor hashes, which is what travels; a chance match only costs a comparison."""
    return hashes.astype(np.uint32).view(np.int32)


def _edges(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end."""
    n = len(columns[0])
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate(([0], np.flatnonzero(changes) + 1, [n])) if n else np.zeros(1, np.int64)


def _shared(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For rows sorted by hash and document: whether another document has the hash too."""
    edges = _edges(hashes)
    return np.repeat(docs[edges[:-1]] != docs[edges[1:] - 1], np.diff(edges))


def shared_anchors(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, anchor): anchors that other documents hold too; doc_id null for the few common ones.

    ``size`` is the number of bytes in all texts.  Common anchors are at most COMMON_SHARE, whatever it is.
    """
    ranges, limit = size // RANGE_BYTES + 1, max(COMMON, size // COMMON_SHARE)
    columns = ["range", "anchors", "docs", "changes", "tags"]

    def settle(found: list) -> pd.DataFrame:
        hash_, content, doc = map(np.concatenate, zip(*found))
        order = np.lexsort((doc, hash_))
        hash_, content, doc = hash_[order], content[order], doc[order]
        local = _shared(hash_, doc)
        # What is shared here already needs no meeting, and goes through any range.
        rows = [(int(doc[0]) % ranges, _short(hash_[local]).tobytes(), doc[local].tobytes(), None, None)]
        first = _edges(hash_)[:-1]
        # How often the surroundings differ from those in the document before.
        differs = np.append(False, (hash_[1:] == hash_[:-1]) & (content[1:] != content[:-1]))
        changes = np.add.reduceat(differs, first, dtype=np.int32)
        cuts = np.searchsorted(_by_range(hash_[first], ranges), np.arange(ranges + 1))
        for r in np.flatnonzero(np.diff(cuts)).tolist():
            a, b = cuts[r], cuts[r + 1]
            part = first[a:b]
            rows.append((r, _short(hash_[part]).tobytes(), doc[part].tobytes(), changes[a:b].tobytes(),
                         content[part].astype(np.uint8).tobytes()))
        return pd.DataFrame(rows, columns=columns)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes, _, _, content = stretches(text.encode())
                if len(hashes):
                    hashes, first = np.unique(hashes, return_index=True)
                    found.append((hashes, content[first], np.full(len(hashes), doc_id, np.int64)))
                    held += len(text)
                if held >= SHARE_BYTES:
                    yield settle(found)
                    found, held = [], 0
        if found:
            yield settle(found)

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        def column(rows: pd.DataFrame, name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(rows[name]), kind)

        done = group["changes"].isna()
        known, rest = group[done], group[~done]
        hash_, doc = column(rest, "anchors", np.int32), column(rest, "docs", np.int64)
        order = np.lexsort((doc, hash_))
        hash_, doc = hash_[order], doc[order]
        changes, tags = column(rest, "changes", np.int32)[order], column(rest, "tags", np.uint8)[order]
        both, first = _shared(hash_, doc), _edges(hash_)[:-1]
        differs = np.append(False, (hash_[1:] == hash_[:-1]) & (tags[1:] != tags[:-1]))[:len(hash_)]
        common = hash_[first][np.add.reduceat(changes + differs, first, dtype=np.int64) > limit] if len(first) else hash_
        docs_found = np.concatenate((column(known, "docs", np.int64), doc[both], np.zeros(len(common), np.int64)))
        return pd.DataFrame({
            "doc_id": pd.arrays.IntegerArray(docs_found, np.arange(len(docs_found)) >= len(docs_found) - len(common)),
            "anchor": np.concatenate((column(known, "anchors", np.int32), hash_[both], common))})

    return (texts(docs).where("doc_id is not null").mapInPandas(
        anchors, "range long, anchors binary, docs binary, changes binary, tags binary")
        .groupBy("range").applyInPandas(meet, "doc_id long, anchor int"))


def _spread(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for ``size`` places each."""
    return np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Stretches:
    """Stretches of text: anchor, document, first byte there, size, and the text in WIDTH bytes, filled up with zeros."""
    anchors: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    text: np.ndarray

    KINDS = {"anchors": np.uint64, "docs": np.int64, "starts": np.int64, "sizes": np.uint8, "text": f"V{WIDTH}"}
    # What travels: inside a range the lower half of an anchor will do, and no text has more than 4 GB.
    SENT = KINDS | {"anchors": np.uint32, "starts": np.uint32}

    @classmethod
    def cut(cls, anchors: np.ndarray, doc: int, body: bytes, firsts: np.ndarray, ends: np.ndarray) -> Stretches:
        windows = sliding_window_view(np.frombuffer(body + bytes(WIDTH), np.uint8), WIDTH)
        text, sizes = windows[firsts], ends - firsts
        text[np.arange(WIDTH) >= sizes[:, None]] = 0
        return cls(anchors, np.full(len(firsts), doc, np.int64), firsts, sizes.astype(np.uint8),
                   text.reshape(-1).view(cls.KINDS["text"]))

    @classmethod
    def joined(cls, parts: list[Stretches]) -> Stretches:
        return cls(*(np.concatenate([np.empty(0, kind), *(getattr(part, name) for part in parts)])
                     for name, kind in cls.KINDS.items()))

    @classmethod
    def read(cls, rows: pd.DataFrame) -> Stretches:
        return cls(*(np.frombuffer(b"".join(rows[name]), kind).astype(cls.KINDS[name], copy=False)
                     for name, kind in cls.SENT.items()))

    def sent(self) -> list[bytes]:
        return [getattr(self, name).astype(kind, copy=False).tobytes() for name, kind in self.SENT.items()]

    def take(self, chosen: np.ndarray | slice) -> Stretches:
        return Stretches(*(getattr(self, name)[chosen] for name in self.KINDS))

    def settle(self) -> tuple[Stretches, np.ndarray]:
        """What is left, by anchor, once each text stays with its first document; and (doc, start, end) of the rest."""
        words = self.text.view(np.uint64).reshape(-1, WIDTH // 8)
        content = self.sizes.astype(np.uint64)
        for word in words.T:
            content = mix(content * np.uint64(0x9E3779B97F4A7C15) + word)
        order = np.lexsort((self.docs, content, self.anchors))
        heads = _edges(self.anchors[order], content[order])
        head = np.repeat(order[heads[:-1]], np.diff(heads))
        later = np.flatnonzero(self.docs[order] != self.docs[head])
        # Equal hashes are not taken on trust.
        mine, its = order[later], head[later]
        same = (self.sizes[mine] == self.sizes[its]) & (words[mine] == words[its]).all(axis=1)
        mine = mine[same]
        left = np.ones(len(order), bool)
        left[later[same]] = False
        return self.take(order[left]), np.column_stack(
            (self.docs[mine], self.starts[mine], self.starts[mine] + self.sizes[mine]))

    def compare(self) -> np.ndarray:
        """(doc, start, end) of strings that a differing stretch of an earlier document holds; self is settled."""
        found = [np.zeros((0, 3), np.int64)]
        if not len(self.docs):
            return found[0]
        edges = _edges(self.anchors)
        several = np.minimum.reduceat(self.docs, edges[:-1]) != np.maximum.reduceat(self.docs, edges[:-1])
        held = self.take(np.repeat(several, np.diff(edges)))
        edges, first = _edges(held.anchors), 0
        strings = np.concatenate(([0], np.cumsum(held.sizes.astype(np.int64) - LENGTH + 1)))[edges]
        while first < len(edges) - 1:
            # As many anchors as stay within SUFFIXES, one at least.
            last = max(first + 1, int(np.searchsorted(strings, strings[first] + SUFFIXES, side="right")) - 1)
            found.append(held.take(slice(edges[first], edges[last]))._repeated())
            first = last
        return np.concatenate(found)

    def _repeated(self) -> np.ndarray:
        counts = self.sizes.astype(np.int64) - LENGTH + 1
        owner, places = np.repeat(np.arange(len(counts)), counts), _spread(np.arange(len(counts)) * WIDTH, counts)
        docs, labels, members = self.docs[owner], array("q"), array("q")
        for label, group in enumerate(equal_suffixes(self.text.tobytes(), places, self.anchors[owner], docs, LENGTH)):
            members.extend(group)
            labels.extend([label] * len(group))
        members, edges = np.array(members, np.int64), _edges(np.array(labels))
        if not len(members):
            return np.zeros((0, 3), np.int64)
        earliest = np.repeat(np.minimum.reduceat(docs[members], edges[:-1]), np.diff(edges))
        later = members[docs[members] > earliest]
        start = self.starts[owner[later]] + places[later] % WIDTH
        return np.column_stack((docs[later], start, start + LENGTH))


class Held:
    """Stretches that arrive in parts and are settled once they exceed ``limit`` bytes."""

    def __init__(self, limit: int):
        self.limit, self.parts, self.waiting = limit, [], 0

    @property
    def size(self) -> int:
        return sum(len(part.docs) for part in self.parts) * WIDTH

    def add(self, part: Stretches) -> bool:
        """Whether it is time to settle."""
        self.parts.append(part)
        self.waiting += len(part.docs) * WIDTH
        return self.waiting > self.limit

    def settle(self) -> np.ndarray:
        """(doc, start, end) of what an earlier document holds; the rest stays."""
        left, spans = Stretches.joined(self.parts).settle()
        self.parts, self.waiting = [left], 0
        return spans

    def taken(self) -> Stretches:
        """What is held; nothing stays."""
        left, self.parts = Stretches.joined(self.parts), []
        return left


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching spans (doc, start, end) of each document joined, in order."""
    if not len(spans):
        return spans
    doc, start, end = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    # Each document's places lie behind those of the one before.
    shift = (np.repeat(np.arange(len(_edges(doc)) - 1), np.diff(_edges(doc)))) * (end.max() + 1)
    reach = np.maximum.accumulate(end + shift)
    first = np.concatenate(([0], np.flatnonzero((start + shift)[1:] > reach[:-1]) + 1))
    last = np.append(first[1:], len(doc)) - 1
    return np.column_stack((doc[first], start[first], reach[last] - shift[last]))


def _packed(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and their merged spans, each span as one number: the start above, the end in the lower 32 bits."""
    doc, start, end = merged(spans).T
    return doc, start << 32 | end


def repeated_spans(docs: DataFrame, dealt: DataFrame) -> DataFrame:
    """(doc_id, spans): byte spans that earlier documents hold, packed, all those of a document in one list.

    ``dealt`` is ``texts(docs)`` dealt out by doc_id.
    """
    spark = docs.sparkSession
    path = job_path(spark, "repeated_text", run_id())
    size = texts(docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared_anchors(docs, size).write.parquet(f"{path}/anchors")
    anchors = spark.read.schema("doc_id long, anchor int").parquet(f"{path}/anchors")
    # At most COMMON_SHARE anchors of four bytes.
    common = np.array([r.anchor for r in anchors.where("doc_id is null").select("anchor").distinct().collect()], np.int32)
    shared = anchors.where("doc_id is not null")
    ranges = shared.count() * WIDTH // STRETCH_BYTES + 1
    wanted = shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    columns = ["range", "spans", *Stretches.KINDS]

    def used_stretches(doc_id: int, text: str, anchors) -> Stretches:
        body = text.encode()
        hashes, first, ends, _ = stretches(body)
        used = np.isin(_short(hashes), anchors)
        hashes, first, ends = hashes[used], first[used], ends[used]
        if len(common) and (very := np.isin(_short(hashes), common)).any():
            strings = _spread(first[very], ends[very] - first[very] - LENGTH + 1)
            keys = [xxh3_64_intdigest(body[a:a + LENGTH]) for a in strings.tolist()]
            hashes = np.concatenate((hashes[~very], np.array(keys, np.uint64)))
            first, ends = np.concatenate((first[~very], strings)), np.concatenate((ends[~very], strings + LENGTH))
        return Stretches.cut(hashes, doc_id, body, first, ends)

    def rows_of(left: Stretches, done: list) -> pd.DataFrame:
        doc, spans = _packed(np.concatenate(done))
        rows = [(0, spans.tobytes(), None, doc.tobytes(), None, None, None)] if len(doc) else []
        cuts = np.searchsorted(_by_range(left.anchors, ranges), np.arange(ranges + 1))
        for r in np.flatnonzero(np.diff(cuts)).tolist():
            part = left.take(slice(cuts[r], cuts[r + 1]))
            rows.append((r, None, *part.sent()))
        return pd.DataFrame(rows, columns=columns)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, done = Held(HELD_BYTES), []
        for batch in batches:
            for doc_id, text, anchors in zip(batch["doc_id"], batch["text"], batch["anchors"]):
                if anchors is not None and held.add(used_stretches(doc_id, text, anchors)):
                    done.append(held.settle())
                    if held.size > HELD_BYTES // 2:
                        yield rows_of(held.taken(), done)
                        done = []
        done.append(held.settle())
        yield rows_of(held.taken(), done)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Ranges come one after another; equal stretches are settled as they arrive."""
        at, held = None, Held(HELD_BYTES)

        def found(spans: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame(dict(zip(("doc_id", "span"), _packed(spans))))

        def ended() -> pd.DataFrame:
            return found(np.concatenate((held.settle(), held.taken().compare())))

        for batch in batches:
            done = batch["spans"].notna()
            yield pd.DataFrame({name: np.frombuffer(b"".join(batch.loc[done, column]), np.int64)
                                for name, column in (("doc_id", "docs"), ("span", "spans"))})
            for r, rows in batch[~done].groupby("range", sort=False):
                if r != at:
                    yield ended()
                at = r
                if held.add(Stretches.read(rows)):
                    yield found(held.settle())
        yield ended()

    kinds = ", ".join(f"{name} binary" for name in Stretches.KINDS)
    return (dealt.join(wanted, "doc_id", "left").mapInPandas(cut, f"range long, spans binary, {kinds}")
            .repartition("range").sortWithinPartitions("range").mapInPandas(meet, "doc_id long, span long")
            .groupBy("doc_id").agg(F.collect_list("span").alias("spans")))


def _cut_out(body: bytes, spans) -> tuple[bytes, int]:
    """What is left of a text, and in how many runs the rest went."""
    spans = np.asarray([] if spans is None else spans, np.int64)
    gone = merged(np.column_stack((np.zeros(len(spans), np.int64), spans >> 32, spans & 0xFFFFFFFF)))[:, 1:]
    edges = [0, *gone.ravel().tolist(), len(body)]
    return b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])), len(gone)


def removed_text(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many go and in how many runs, and a digest of the rest."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                body = text.encode()
                rest, runs = _cut_out(body, spans)
                rows.append((doc_id, len(body), len(body) - len(rest), runs, hashlib.sha256(rest).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    # Both joins read the texts as they are dealt out here, once.
    dealt = texts(docs).repartition("doc_id")
    return dealt.join(repeated_spans(docs, dealt), "doc_id", "left").mapInPandas(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with repeated text cut from ``text``; a null text stays null.

    A character cut in two goes as a whole.
    """
    @F.pandas_udf("string")
    def rest(column: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else text if gone is None else
                          _cut_out(text.encode(), gone)[0].decode(errors="ignore")
                          for text, gone in zip(column, spans)], dtype=object)

    key, found = free_name("repeated_in", docs), free_name("repeated_spans", docs)
    spans = repeated_spans(docs, texts(docs).repartition("doc_id")).toDF(key, found)
    cut = docs.join(spans, F.col("doc_id") == F.col(key), "left")
    return cut.select(*[rest("text", found).alias("text") if name == "text" else docs[name] for name in docs.columns])


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in ``folder`` once text of earlier documents is removed."""
    return removed_text(read_table(spark, folder, "documents"))
