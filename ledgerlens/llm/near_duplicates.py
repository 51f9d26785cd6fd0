"""Near-duplicate documents by one-permutation MinHash.

A document's set is its distinct word shingles (words between ASCII white
space, A-Z lower-cased); a shorter text counts as one shingle.  Two documents
are linked when the share of common shingles reaches ``percent``.

1. One hash of each shingle fills ``bands * rows`` bins with their smallest
   values.  An empty bin borrows from the first filled bin in a random order
   of its own (optimal densification).  Rows of bins form bands; equal bands
   put documents in one bucket.  Documents with equal sets are one node.
2. Each bucket is a star: every member is held against its smallest id only,
   on the full sets.  A large star is split over many tasks.
3. A member that failed against its hub might still match another member of
   that bucket.  The failed members of a hub form blocks of bounded size, and
   its other members pass by each block, so no link inside a bucket is lost and
   no pair is ever a row.

Bands miss a pair at the limit less than once in a million.  A null text, or
one without words, has an empty set and is linked with nothing.  Repeated rows
fall into one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.tables import read_table, texts
from ledgerlens.llm.words import mix, shingles, word_hashes
from ledgerlens.session import job_path, run_id, shuffle_partitions

# Shingles that a block of failed members holds, and that pass by it in one task.
BLOCK_SHINGLES = 200_000
PASSING_SHINGLES = 4_000_000


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as a near duplicate, and how finely candidates are sought."""
    shingle_words: int = 5
    percent: int = 80
    bands: int = 36
    rows: int = 5

    def shingle_set(self, text: str) -> np.ndarray:
        """The sorted distinct shingle hashes of a text."""
        return np.unique(shingles(word_hashes(text.encode().lower()), self.shingle_words))

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        if self.percent * max(len(a), len(b)) > 100 * min(len(a), len(b)):
            return False
        common = len(a) + len(b) - len(np.union1d(a, b))
        return 100 * common >= self.percent * (len(a) + len(b) - common)


def bin_minima(hashes: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; an empty bin takes that of the first filled bin in its order."""
    bins = len(orders)
    starts = np.searchsorted(hashes, np.arange(bins, dtype=np.uint64) * np.uint64((1 << 64) // bins))
    filled = np.append(starts[1:], len(hashes)) > starts
    empty = np.flatnonzero(~filled)
    source = np.arange(bins)
    if len(empty):
        source[empty] = orders[empty, filled[orders[empty]].argmax(axis=1)]
    return hashes[starts[source]]


def _sketches(docs: DataFrame, kind: NearDuplicates) -> DataFrame:
    """Per document: set size, set digest and one key per band."""
    bins = kind.bands * kind.rows

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders = np.random.default_rng(7).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = kind.shingle_set(text)
                if not len(hashes):
                    rows.append((doc_id, 0, None, []))
                    continue
                minima = bin_minima(hashes, orders)
                keys = np.arange(1, kind.bands + 1, dtype=np.uint64)
                for column in minima.reshape(kind.bands, kind.rows).T:
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                rows.append((doc_id, len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(),
                             keys.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands"])

    return texts(docs).mapInPandas(sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _links(pairs: DataFrame, docs: DataFrame, kind: NearDuplicates) -> DataFrame:
    """The pairs (doc, hub) whose full sets reach the limit.

    The texts of a hub and some of its members meet in one task; each member is read once and let go.
    """
    parts = shuffle_partitions(docs.sparkSession)
    dealt = pairs.withColumn("share", F.pmod(F.xxhash64("doc"), F.lit(parts)))
    needs = (dealt.select(F.col("doc").alias("doc_id"), "hub", "share", F.lit(True).alias("member"))
             .union(dealt.select("hub", "hub", "share", F.lit(False)).distinct()))
    met = (needs.join(texts(docs), "doc_id").repartition(parts, "hub", "share")
           .sortWithinPartitions("hub", "share", "member"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub_set = None
        for batch in batches:
            found = []
            for doc, hub, member, text in zip(batch["doc_id"], batch["hub"], batch["member"], batch["text"]):
                if not member:
                    hub_set = kind.shingle_set(text)
                elif kind.linked(kind.shingle_set(text), hub_set):
                    found.append((doc, hub))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return met.mapInPandas(compare, "a long, b long")


class _Block:
    """Shingle sets held together, so that another set meets all of them at once."""

    def __init__(self):
        self.docs, self.components, self.sets, self.hashes = [], [], [], None

    def add(self, doc: int, component: int, found: np.ndarray) -> None:
        self.docs.append(doc)
        self.components.append(component)
        self.sets.append(found)

    def linked(self, component: int, found: np.ndarray, percent: int) -> list[int]:
        """One held document of each other component that has a link to the set ``found``."""
        if self.hashes is None:
            self.sizes = np.array([len(held) for held in self.sets])
            hashes, owners = np.concatenate(self.sets), np.repeat(np.arange(len(self.sets)), self.sizes)
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.owners, self.of = hashes[order], owners[order], np.array(self.components)
        first = np.searchsorted(self.hashes, found)
        counts = np.searchsorted(self.hashes, found, side="right") - first
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(self.owners[places], minlength=len(self.sets))
        near = np.flatnonzero((100 * common >= percent * (self.sizes + len(found) - common)) & (self.of != component))
        return [self.docs[near[i]] for i in np.unique(self.of[near], return_index=True)[1]]


def _links_past_hubs(stars: DataFrame, docs: DataFrame, kind: NearDuplicates) -> DataFrame:
    """Links between members of a bucket that the links to its hub left in different components.

    ``stars`` has bucket, hub, node, component and n_shingles.
    """
    parts = shuffle_partitions(docs.sparkSession)
    homes = stars.where("node = hub").select("hub", F.col("component").alias("home")).distinct()
    others = stars.where("node <> hub")
    mixed = (others.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least <> most").select("bucket"))
    members = (others.join(mixed, "bucket").select("hub", "node", "component", "n_shingles").distinct()
               .join(homes, "hub").withColumn("failed", F.expr("component <> home")))
    sizes = members.groupBy("hub").agg(
        F.ceil(F.sum(F.expr("if(failed, n_shingles, 0)")) / BLOCK_SHINGLES).alias("blocks"),
        F.ceil(F.sum("n_shingles") / PASSING_SHINGLES).alias("shares")).where("blocks > 0")
    dealt = members.join(sizes, "hub").withColumn("deal", F.xxhash64("node"))
    held = dealt.where("failed").selectExpr(
        "node doc_id", "component", "hub", "pmod(deal, blocks) block", "explode(sequence(0, shares - 1)) share",
        "false passing")
    passing = dealt.selectExpr(
        "node doc_id", "component", "hub", "explode(sequence(0, blocks - 1)) block", "pmod(deal, shares) share",
        "true passing")
    group = ["hub", "block", "share"]
    met = (held.union(passing).join(texts(docs), "doc_id").repartition(parts, *group)
           .sortWithinPartitions(*group, "passing"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, block = None, _Block()
        for batch in batches:
            found = []
            for *key, doc, component, passes, text in zip(*(batch[c] for c in (
                    *group, "doc_id", "component", "passing", "text"))):
                if key != at:
                    at, block = key, _Block()
                if not passes:
                    block.add(doc, component, kind.shingle_set(text))
                elif block.docs:
                    found += [(doc, other) for other in block.linked(component, kind.shingle_set(text), kind.percent)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return met.mapInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, kind: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept."""
    spark = docs.sparkSession
    path = job_path(spark, "near_duplicates", run_id())

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    sets = written(_sketches(docs, kind), "sets")
    first = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = (sets.join(first.withColumnRenamed("set_key", "k"),
                       (F.col("set_key") == F.col("k")) & (F.col("doc_id") == F.col("node")))
             .select("node", "n_shingles", F.explode("bands").alias("bucket")))
    shared = nodes.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    members = written(nodes.join(shared.drop("last"), "bucket"), "members")

    tried = members.where("node <> hub").select(F.col("node").alias("doc"), "hub").distinct()
    links = written(_links(tried, docs, kind), "star_links")
    stars = written(members.join(components(links).withColumnRenamed("id", "node"), "node", "left")
                    .withColumn("component", F.coalesce("component", "node")), "stars")
    more = written(_links_past_hubs(stars, docs, kind), "more_links")
    groups = components(links.union(more))

    named = first.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def keep_one_of_each_group(docs: DataFrame, kind: NearDuplicates = NearDuplicates()) -> DataFrame:
    """The documents, all columns, without those that are near copies of a smaller doc_id's group.

    Of rows with the same doc_id and text, the one with the least values in the other columns, in their order, stays.
    """
    groups = near_duplicate_groups(docs, kind)
    kept = docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Most tables have none, and are spared another pass over the texts.
    if repeated.isEmpty():
        return kept
    least = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id", "text")
             .agg(F.min(F.struct(*docs.columns)).alias("least")).select("least.*"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(least)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents in ``folder`` that share 85 of 100 three-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), NearDuplicates(shingle_words=3, percent=85))
