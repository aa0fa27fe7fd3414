"""Near-duplicate documents: similarity sketches, banding, exact verification.

A document is the set of its word shingles. Its sketch has a fixed number of
coordinates, filled in rounds: each round throws every shingle into a hashed
bin, and a bin keeps the smallest value of the first round that reached it. A
second series of rounds serves one bin each, so every coordinate fills, and the
share of equal coordinates concentrates around the sets' similarity as if they
were drawn independently. Large sets fill the sketch in a round or two.

Sets that agree on a band of coordinates are candidates. Identical sets are
merged first. Then each bucket names one hub, by an order that all buckets share,
so a group of copies mostly meets the same few. Every member is compared with the
first of its hubs, what is linked is merged, and buckets whose members are still
apart go on to another hub. A group of copies is thus joined without pairing its
members. After that, members in different components are paired if their bucket is
small. Those of large buckets are paired only where they share one of their rarest
shingles, as any two sets that are similar enough must.

Each set also has a string of parity bits, one for the shingles of each slot. Two
sets differ in at least as many shingles as parities, so pairs with too many
different parities are never made, and no link is lost. Links are confirmed on whole
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollbook.llm.scratch import written
from tollbook.operators.components import connected_components

#: 32 bands of 7: sets with a similarity of 0.85 share none with probability 4e-6,
#: those with 0.8 with probability 4e-4.
BANDS, BAND_SIZE = 32, 7
COORDINATES = BANDS * BAND_SIZE
#: Hubs of a bucket, one after another, as long as one member in FEW_LINKS may be linked to a hub.
HUBS, FEW_LINKS = 4, 20
#: Parity bits of a set, as 64-bit numbers; the second is for sets in large buckets.
PARITIES, MORE_PARITIES = 8, 32
#: Slots in which shingles are counted to tell rare ones from common ones.
SLOTS = 1 << 20
#: Members that are compared with a hub in one task.
GROUP = 500
#: Members of a bucket up to which those of different components are paired directly.
SMALL_BUCKET = 30
#: Words a worker remembers the hash of; bounds memory, not results.
REMEMBERED_WORDS = 100_000

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_SHIFT, _ROUND_SHIFT = np.uint64(32), np.uint64(54)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_hashes = WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _B
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, words_each: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z is lower-cased; words are what ASCII white space separates. With fewer
    words than a shingle has, all of them are one shingle; without words there
    is none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(words_each, len(words))
    if not size:
        return hashes
    joined = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for place in range(size):
        joined = _mixed(joined * _A + hashes[place : len(hashes) - size + 1 + place])
    return np.unique(joined)


def sketch(items: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The similarity sketch of a non-empty set of 64-bit hashes."""
    filled = np.full(coordinates, ~np.uint64(0))
    done, step = 0, max(1, 3 * coordinates // len(items))
    while done < 2 * coordinates and (filled == ~np.uint64(0)).any():
        rounds = np.arange(done, min(done + step, 2 * coordinates), dtype=np.uint64)[:, None]
        values = _mixed(_mixed(items[None, :] + rounds * _A) + _C)
        bins = ((values & np.uint64(0xFFFFFFFF)) * np.uint64(coordinates)) >> _SHIFT
        bins = np.where(rounds < coordinates, bins, rounds - np.uint64(coordinates))
        ranked = (rounds << _ROUND_SHIFT) | (_mixed(values) >> np.uint64(10))
        np.minimum.at(filled, bins.astype(np.int64).ravel(), ranked.ravel())
        done += step
    return filled


def band_keys(filled: np.ndarray) -> np.ndarray:
    """One key for each band of a sketch."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in filled.reshape(BANDS, BAND_SIZE).T:
        keys = _mixed(keys * _A + column)
    return keys.view(np.int64)


def parities(items: np.ndarray, numbers: int = PARITIES) -> np.ndarray:
    """For each slot whether an odd number of the hashes falls into it, packed into 64-bit ``numbers``."""
    found = np.bincount((items % np.uint64(64 * numbers)).astype(np.int64), minlength=64 * numbers)
    return np.packbits((found & 1).astype(np.uint8)).view(np.int64)


def _sketches(docs: DataFrame, words_each: int) -> DataFrame:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                ids, texts = (c.slice(at, 250) for c in batch.columns)
                sets = [shingles(text, words_each) for text in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([band_keys(sketch(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
                        pa.array([parities(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "bands", "bits"],
                )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(make, "doc_id long, n_shingles long, set_key binary, bands array<long>, bits array<long>")


def _confirmed(docs: DataFrame, pairs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (hub, member) whose whole sets are similar enough.

    Members of a hub are dealt into groups of bounded size; each group gets the
    hub's set once.
    """

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                sets = [shingles(text, words_each).tobytes() for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sets, pa.binary()), rows.column(2)], names=["doc", "items", "groups"]
                )

    def compare(table: pa.Table) -> pa.Table:
        hubs = table.column("is_hub").to_pylist()
        sets = [np.frombuffer(raw, np.uint64) for raw in table.column("items").to_pylist()]
        hub = sets[hubs.index(True)]
        similar = []
        for items, is_hub in zip(sets, hubs, strict=True):
            place = np.minimum(np.searchsorted(hub, items), len(hub) - 1)
            common = int(np.count_nonzero(hub[place] == items))
            similar.append(not is_hub and 100 * common >= percent * (len(hub) + len(items) - common))
        return table.select(["hub", "doc"]).filter(pa.array(similar))

    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / F.lit(GROUP)).cast("int").alias("groups"))
    dealt = pairs.join(sizes, "hub").select(
        F.col("member").alias("doc"), "hub", F.pmod(F.xxhash64("member"), F.col("groups")).cast("int").alias("part"), F.lit(False).alias("is_hub")
    )
    hubs = dealt.select(F.col("hub").alias("doc"), "hub", "part", F.lit(True).alias("is_hub")).distinct()
    wanted = dealt.union(hubs).groupBy("doc").agg(F.collect_list(F.struct("hub", "part", "is_hub")).alias("groups"))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string"))
        .join(wanted, "doc")
        .mapInArrow(with_sets, "doc long, items binary, groups array<struct<hub:long,part:int,is_hub:boolean>>")
        .select("doc", "items", F.inline("groups"))
        .groupBy("hub", "part")
        .applyInArrow(compare, "hub long, doc long")
    )


def _apart(placed: DataFrame, key: str) -> DataFrame:
    """The rows of ``placed`` whose ``key`` is found in more than one component, with its ``size``."""
    split = (
        placed.groupBy(key)
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
        .where("low < high")
    )
    return placed.join(split.select(key, "size"), key)


def _may_be_linked(one: str, other: str, percent: int, numbers: int = PARITIES) -> F.Column:
    """Whether two sets have so few different parities that they can be similar enough."""
    different = sum(F.bit_count(F.col(f"{one}.bits")[i].bitwiseXOR(F.col(f"{other}.bits")[i])) for i in range(numbers))
    return F.lit(100 + percent) * different <= F.lit(100 - percent) * (F.col(f"{one}.n") + F.col(f"{other}.n"))


def _pairs_across(apart: DataFrame, key: str, percent: int, numbers: int = PARITIES) -> DataFrame:
    """Pairs (hub, member) of different components that share ``key`` and may be linked.

    ``most`` bounds what a set can have in common with another one that it first
    meets at this key.
    """
    one, other = apart.alias("one"), apart.alias("other")
    common = F.least("one.most", "other.most")
    linked = (
        (F.col(f"one.{key}") == F.col(f"other.{key}"))
        & (F.col("one.component") < F.col("other.component"))
        & (F.lit(100 + percent) * common >= F.lit(percent) * (F.col("one.n") + F.col("other.n")))
        & _may_be_linked("one", "other", percent, numbers)
    )
    return one.join(other, linked).select(
        F.least("one.doc", "other.doc").alias("hub"), F.greatest("one.doc", "other.doc").alias("member")
    )


def _joined_by_hubs(docs: DataFrame, members: DataFrame, sets: DataFrame, words_each: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links found by comparing members with hubs, and the members still apart."""
    apart = _apart(members.withColumn("component", F.col("doc")), "bucket")
    apart = written(apart.join(sets.select("doc", "n", "bits"), "doc"), "apart")
    links = docs.sparkSession.createDataFrame([], "hub long, doc long")
    for number in range(HUBS):
        first = F.min_by(F.struct("doc", "component", "n", "bits"), F.xxhash64(F.lit(number), "doc")).alias("first")
        hubs = apart.groupBy("bucket").agg(first).select("bucket", "first.*").alias("first")
        met = (F.col("member.bucket") == F.col("first.bucket")) & (F.col("member.component") != F.col("first.component"))
        pairs = (
            apart.alias("member")
            .join(hubs, met & _may_be_linked("member", "first", percent))
            .groupBy(F.col("member.doc").alias("member"))
            .agg(F.min_by("first.doc", F.xxhash64(F.lit(number), "first.doc")).alias("hub"))
        )
        pairs = written(pairs, "hubs")
        # Few are left to the pairs across components, which hold them too.
        if pairs.count() * FEW_LINKS <= apart.agg(F.count_distinct("doc")).first()[0]:
            break
        links = links.union(written(_confirmed(docs, pairs, words_each, percent), "links"))
        components = connected_components(links).withColumnRenamed("node", "doc")
        placed = apart.drop("component", "size").join(components, "doc", "left")
        apart = written(_apart(placed.withColumn("component", F.coalesce("component", "doc")), "bucket"), "apart")
    return links, apart


def _rarest_shingles(docs: DataFrame, placed: DataFrame, words_each: int, percent: int) -> DataFrame:
    """For each document of ``placed`` as many of its rarest shingles as it must share one of.

    Two sets linked at ``percent`` have all but n - ceil(percent / 100 n) of their n
    shingles in common. In one order for all sets, the first n - ceil(percent / 100 n)
    + 1 shingles of both then meet. Where they meet first, they can have no more in
    common than the shingles from there on, ``most``. The order is by how many
    shingles fall into the same slot, so that counting them takes bounded memory.
    """

    @F.pandas_udf("array<long>")
    def items(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text, words_each).view(np.int64))

    whole = written(
        docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string"))
        .join(placed.select("doc", "n", "component").distinct(), "doc")
        .select("doc", "n", "component", items("text").alias("items")),
        "large-buckets",
    )
    slots = whole.select(F.explode("items").alias("item")).groupBy(F.pmod("item", F.lit(SLOTS)).alias("slot")).agg(F.count("*").alias("n"))
    table = slots.toArrow()
    found = np.zeros(SLOTS, dtype=np.int64)
    found[table["slot"].to_numpy()] = table["n"].to_numpy()

    @F.pandas_udf("array<long>")
    def rarest(sets: pd.Series) -> pd.Series:
        def first(items: np.ndarray) -> np.ndarray:
            least = -(-percent * len(items) // 100)
            return items[np.lexsort((items, found[items % SLOTS]))[: len(items) - least + 1]]

        return sets.map(first)

    @F.pandas_udf("array<long>")
    def bits(sets: pd.Series) -> pd.Series:
        return sets.map(lambda items: parities(items.view(np.uint64), MORE_PARITIES))

    return whole.withColumn("bits", bits("items")).select("doc", "n", "component", "bits", F.posexplode(rarest("items")).alias("place", "shingle")).select(
        "shingle", "doc", "n", "component", "bits", (F.col("n") - F.col("place")).alias("most")
    )


def near_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to.

    Documents are linked when their shingle sets of ``words_each`` words have a
    Jaccard similarity of at least ``percent`` / 100. Returns ``doc_id``,
    ``n_shingles`` (size of the set), ``component_id`` (the smallest ``doc_id`` that
    links lead to, itself included) and ``kept`` (``doc_id`` equals
    ``component_id``). NULL, empty and blank texts are linked with nothing. Rows
    that repeat a ``doc_id`` count as one document; rows without one stay alone.
    """
    sketches = written(_sketches(docs, words_each), "sketches")
    sets = sketches.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits")
    )
    members = written(sets.select("doc", F.explode("bands").alias("bucket")), "buckets")
    linked, apart = _joined_by_hubs(docs, members, sets, words_each, percent)
    large = apart.where(F.col("size") > SMALL_BUCKET)
    rarest = _rarest_shingles(docs, large, words_each, percent)
    small = apart.where(F.col("size") <= SMALL_BUCKET).withColumn("most", F.col("n"))
    rest = _pairs_across(small, "bucket", percent).union(_pairs_across(rarest, "shingle", percent, MORE_PARITIES)).distinct()
    more = _confirmed(docs, written(rest, "rest"), words_each, percent)
    components = connected_components(linked.union(more))

    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(sets.select("set_key", "doc"), "set_key", "left")
        .join(components.withColumnRenamed("node", "doc"), "doc", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def one_of_each(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept."""
    dropped = near_groups(docs, words_each, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
