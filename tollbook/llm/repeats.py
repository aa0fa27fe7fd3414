"""Removal of long byte strings that occur earlier in the corpus.

The order of a suffix array is only needed down to strings of ``min_bytes``
that occur twice. It is found by bucket refinement: positions are put into
buckets by the half-length string (q-gram) that starts there, and a bucket is
refined by the bucket identifiers found half a length later. The identifiers
of q-grams are themselves built this way from shorter ones.

Not every position takes part at first. Each string of ``min_bytes`` is
represented by the smallest of its q-gram identifiers; the neighbouring strings
that share that q-gram form a zone, some 25 strings on average, and zones are
compared as a whole:

1. zones equal to an earlier one are repeated in full;
2. where one q-gram lies in zones that differ, a repeat may cover part of a
   zone: these zones are taken apart and refined string by string.

Tasks resolve what repeats among their own documents first and pass on one row
per bucket, so no string, however common, gathers in one place. What they have
resolved is spread evenly, and the number of parts follows from the number of
rows, so a part stays as small when the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tollbook.llm.scratch import written

#: Bytes of text hashed at once, and resolved at once within a task.
HASHED_BYTES = 1 << 20
RESOLVED_BYTES = 1 << 23
#: Zones or strings in one part, about.
PART_ROWS = 2_000_000
#: The key of documents without an id: before all others.
NO_ID = -(1 << 63)

_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)
#: The refinement 0 marks buckets that hold different zones.
_LEAST_ZONE = np.uint64(1)
_POSITION = np.uint64((1 << 32) - 1)
_BYTES = np.random.default_rng(50).integers(0, 1 << 64, 256, dtype=np.uint64)

#: One row per zone or string: bucket, refinement, document, first start, number of starts.
COLUMNS = (("bucket", "<u8"), ("zone", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("starts", "<u1"))
ENTRIES, REPEATED, PARTIAL = 0, 1, 2
Rows = dict[str, np.ndarray]


def _refined(buckets: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of strings from those of their first part and of what follows it."""
    mixed = buckets * _MIX_A
    mixed += later
    mixed ^= mixed >> _HALF
    mixed *= _MIX_B
    mixed ^= mixed >> np.uint64(29)
    return mixed


def gram_ids(data: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of the strings of ``length`` bytes at every position."""
    if length == 1:
        return _BYTES[data]
    first = length // 2 if length % 2 == 0 else length - 1
    head = gram_ids(data, first)
    later = (head if first == length - first else _BYTES[data])[first:]
    size = max(0, len(data) - length + 1)
    return _refined(head[:size], later[:size])


def _joined(parts: list[Rows]) -> Rows:
    return {name: np.concatenate([p[name] for p in parts] or [np.zeros(0, kind)]) for name, kind in COLUMNS}


def _taken(rows: Rows, chosen: np.ndarray) -> Rows:
    return {name: values[chosen] for name, values in rows.items()}


def _zones(keys: list[int], texts: list[bytes], half: int) -> Rows:
    """The zones of some documents."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    if len(data) < 2 * half:
        return _joined([])
    grams = gram_ids(data, half)
    least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span * 2 <= half + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = half + 1 - span
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    chosen = (least & _POSITION).astype(np.int64)
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        chosen[max(start, end - 2 * half + 1) : end] = -1
    first = np.flatnonzero(np.diff(chosen, prepend=-2))
    length = np.diff(first, append=len(chosen))
    inside = chosen[first] >= 0
    first, length = first[inside], length[inside]
    last = first + length - 1
    doc = np.searchsorted(ends, first, side="right")
    whole = _refined(_refined(grams[first], grams[first + half]), _refined(grams[last], grams[last + half]) + length.astype(np.uint64))
    return {
        "bucket": grams[chosen[first]],
        "zone": np.maximum(whole, _LEAST_ZONE),
        "doc": np.array(keys, dtype=np.int64)[doc],
        "at": (first - starts[doc]).astype("<i4"),
        "starts": length.astype("<u1"),
    }


def _strings(keys: list[int], texts: list[bytes], partial: list[np.ndarray], half: int) -> Rows:
    """The single strings that start in the given zones (rows of first start and number of starts)."""
    found = []
    for key, text, zones in zip(keys, texts, partial, strict=True):
        grams = gram_ids(np.frombuffer(text, dtype=np.uint8), half)
        counts = zones[:, 1]
        at = np.repeat(zones[:, 0] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found.append(
            {
                "bucket": grams[at],
                "zone": np.maximum(grams[at + half], _LEAST_ZONE),
                "doc": np.full(len(at), key, dtype=np.int64),
                "at": at.astype("<i4"),
                "starts": np.ones(len(at), dtype="<u1"),
            }
        )
    return _joined(found)


def resolve(rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorts rows into refined buckets.

    Returns masks of the rows that repeat an earlier one, of those that are the
    first of their zone, and of those whose bucket holds different zones; and
    the order of the sorted rows' buckets as the index of each bucket's first row.
    """
    order = np.lexsort((rows["at"], rows["doc"], rows["zone"], rows["bucket"]))
    at = _taken(rows, order)
    size = len(order)
    new_bucket = np.ones(size, dtype=bool)
    new_bucket[1:] = at["bucket"][1:] != at["bucket"][:-1]
    new_zone = new_bucket.copy()
    new_zone[1:] |= at["zone"][1:] != at["zone"][:-1]
    first = np.maximum.accumulate(np.where(new_zone, np.arange(size), 0))
    again = (at["doc"] != at["doc"][first]) | (at["at"] != at["at"][first])
    heads = np.flatnonzero(new_bucket)
    mixed = np.repeat(np.add.reduceat(new_zone, heads, dtype=np.int64) > 1, np.diff(heads, append=size)) if size else new_zone
    masks = [np.empty(size, dtype=bool) for _ in range(3)]
    for mask, values in zip(masks, (again, new_zone, mixed), strict=True):
        mask[order] = values
    return *masks, order[heads]


def _parts(spark: SparkSession, rows: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // PART_ROWS))


def _packed(part: int, kind: int, rows: Rows) -> tuple[int, int, bytes]:
    return part, kind, b"".join(rows[name].astype(k).tobytes() for name, k in COLUMNS)


def _unpacked(raw: bytes) -> Rows:
    size = len(raw) // sum(np.dtype(k).itemsize for _, k in COLUMNS)
    rows, at = {}, 0
    for name, kind in COLUMNS:
        rows[name] = np.frombuffer(raw, kind, size, at)
        at += size * np.dtype(kind).itemsize
    return rows


def _dealt(rows: Rows, parts: int) -> Iterator[tuple[int, int, bytes]]:
    """Resolves the rows of one task; what repeats elsewhere is dealt out by bucket."""
    again, first, mixed, heads = resolve(rows)
    yield from _spread(_taken(rows, again), parts, REPEATED)
    yield from _spread(_taken(rows, first & mixed & ~again), parts, PARTIAL)
    kept = np.zeros(len(again), dtype=bool)
    kept[heads] = True
    sent = _taken(rows, kept)
    # A bucket with different zones is passed on as a mark that makes others differ from it.
    marks = mixed[kept]
    for name, _ in COLUMNS[1:]:
        sent[name][marks] = 0
    yield from _by_part(sent, sent["bucket"], parts, ENTRIES)


def _dealt_strings(rows: Rows, parts: int) -> Iterator[tuple[int, int, bytes]]:
    again, first, _, _ = resolve(rows)
    yield from _spread(_taken(rows, again), parts, REPEATED)
    sent = _taken(rows, first)
    yield from _by_part(sent, sent["bucket"], parts, ENTRIES)


def _spread(rows: Rows, parts: int, kind: int) -> Iterator[tuple[int, int, bytes]]:
    """Deals out rows that need no others by their place, as their texts may be alike."""
    return _by_part(rows, _refined(rows["doc"].astype(np.uint64), rows["at"].astype(np.uint64)), parts, kind)


def _by_part(rows: Rows, by: np.ndarray, parts: int, kind: int) -> Iterator[tuple[int, int, bytes]]:
    part = (by % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    for number, (begin, end) in enumerate(zip(np.append(0, ends[:-1]), ends, strict=True)):
        if end > begin:
            yield _packed(number, kind, _taken(rows, order[begin:end]))


def _batch(rows: Iterator[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    for part, kind, raw in rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([kind], pa.int32()), pa.array([raw], pa.binary())],
            names=["part", "kind", "rows"],
        )


def _combined(dealt: DataFrame) -> DataFrame:
    """The repeats and partial repeats (``key``, ``at``, ``starts``, ``partial``) of dealt rows."""

    def combine(table: pa.Table) -> pa.Table:
        kinds = table.column("kind").to_pylist()
        rows = [_unpacked(raw) for raw in table.column("rows").to_pylist()]
        entries = _joined([r for r, kind in zip(rows, kinds, strict=True) if kind == ENTRIES])
        again, first, mixed, _ = resolve(entries)
        real = entries["starts"] > 0
        repeated = [r for r, kind in zip(rows, kinds, strict=True) if kind == REPEATED] + [_taken(entries, again & real)]
        partial = [r for r, kind in zip(rows, kinds, strict=True) if kind == PARTIAL]
        partial.append(_taken(entries, first & mixed & real))
        done, open_ = _joined(repeated), _joined(partial)
        both = _joined([done, open_])
        return pa.table(
            {
                "key": pa.array(both["doc"], pa.int64()),
                "at": pa.array(both["at"], pa.int32()),
                "starts": pa.array(both["starts"].astype(np.int32), pa.int32()),
                "partial": pa.array(np.arange(len(both["doc"])) >= len(done["doc"]), pa.bool_()),
            }
        )

    return dealt.groupBy("part").applyInArrow(combine, "key long, at int, starts int, partial boolean")


def _starts_by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.collect_list(F.struct("at", "starts")).alias("zones"))


def _pairs(zones: pa.Scalar) -> np.ndarray:
    if not zones.is_valid:
        return np.zeros((0, 2), dtype=np.int64)
    return np.stack([zones.values.field(i).to_numpy().astype(np.int64) for i in range(2)], axis=1)


def cut_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Every document without the bytes covered by a string of ``min_bytes`` that starts earlier.

    Earlier is in a document with a smaller ``doc_id``, or before in the same
    one; overlaps count, and strings are judged on the input as it is. Texts
    are taken as UTF-8 bytes, NULL as empty. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (the remaining bytes).
    Rows with the same ``doc_id`` and text count as one document; those with the same
    ``doc_id`` and other texts, or none, are ordered by a hash of the text. A NULL
    ``doc_id`` comes before all others. ``min_bytes`` is even.
    """
    return _cut(docs, min_bytes)


def _source(docs: DataFrame, carried: list[Column]) -> DataFrame:
    """``key``, ``doc_id``, ``data`` and the ``carried`` columns of all documents; keys are in document order.

    The key is the ``doc_id`` unless that is repeated. Then a sorted list of the
    documents gives each its key.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    source = docs.select(F.col("doc_id").cast("long"), data.alias("data"), *carried)
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return source.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "*")
    source, identity = source.withColumn("text_hash", F.xxhash64("data")), ["doc_id", "text_hash"]
    keys = source.select(*identity).distinct().orderBy(*identity)
    keys = written(keys.select(F.monotonically_increasing_id().alias("key"), *[F.col(c).alias(f"of_{c}") for c in identity]), "document-order")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in identity]
    return source.join(keys, same).drop("text_hash", *[f"of_{c}" for c in identity])


def _cut(docs: DataFrame, min_bytes: int, row: Column | None = None) -> DataFrame:
    """``cut_repeats``. With a struct ``row`` of the documents, that is kept, and ``kept`` is a string without parts of characters."""
    half = min_bytes // 2
    if min_bytes != 2 * half or half < 1:
        raise ValueError("min_bytes must be even and positive")
    spark = docs.sparkSession
    carried = [] if row is None else [row.alias("row")]
    source = _source(docs, carried)
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept " + ("binary" if row is None else "string")
    schema = StructType([*DataType.fromDDL(result).fields, *source.select(*["row" for _ in carried]).schema.fields])
    carries, names = bool(carried), schema.names
    # A zone has half as many starts as a q-gram has bytes, on average.
    parts = _parts(spark, (source.agg(F.sum(F.octet_length("data"))).first()[0] or 0) * 2 // half)

    def find_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zones: list[Rows] = []
        keys: list[int] = []
        texts: list[bytes] = []
        hashed = waiting = 0
        for batch in batches:
            for doc, text in zip(*batch.columns, strict=True):  # key and data
                doc, text = doc.as_py(), text.as_py()
                keys.append(doc)
                texts.append(text)
                waiting += len(text)
                if waiting >= HASHED_BYTES:
                    zones.append(_zones(keys, texts, half))
                    hashed, waiting, keys, texts = hashed + waiting, 0, [], []
                if hashed >= RESOLVED_BYTES:
                    yield from _batch(_dealt(_joined(zones), parts))
                    hashed, zones = 0, []
        if keys:
            zones.append(_zones(keys, texts, half))
        yield from _batch(_dealt(_joined(zones), parts))

    def find_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                keys, texts = (c.slice(at, 500).to_pylist() for c in batch.columns[:2])
                partial = [_pairs(zones) for zones in batch.column(2).slice(at, 500)]
                yield from _batch(_dealt_strings(_strings(keys, texts, partial, half), string_parts))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = (c.slice(at, 500).to_pylist() for c in batch.columns[:2])
                rows = []
                for doc, text, zones in zip(ids, texts, batch.column(2).slice(at, 500), strict=True):
                    repeats = _pairs(zones)
                    edges = np.zeros(len(text) + 1, dtype=np.int64)
                    np.add.at(edges, repeats[:, 0], 1)
                    np.add.at(edges, repeats[:, 0] + repeats[:, 1] - 1 + min_bytes, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if len(repeats) else text
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    rows.append((doc, len(text), len(text) - len(kept), spans, kept.decode("utf-8", "ignore") if carries else kept))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        *[pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.string() if carries else pa.binary()], strict=True)],
                        *[column.slice(at, 500) for column in batch.columns[3:]],
                    ],
                    names=names,
                )

    dealt = "part int, kind int, rows binary"
    found = written(_combined(source.select("key", "data").mapInArrow(find_zones, dealt)), "repeated-zones")
    string_parts = _parts(spark, found.where("partial").agg(F.sum("starts")).first()[0] or 0)
    partial = _starts_by_document(found.where("partial"))
    strings = source.join(partial, "key").select("key", "data", "zones").mapInArrow(find_strings, dealt)
    repeated = found.where("not partial").select("key", "at", "starts").unionByName(
        _combined(strings).where("not partial").select("key", "at", "starts")
    )
    return (
        source.join(_starts_by_document(repeated), "key", "left")
        .select("doc_id", "data", "zones", *["row" for _ in carried])
        .mapInArrow(remove, schema)
    )


def without_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``, all columns kept.

    A character of which only some bytes repeat is cut as a whole. ``n_chars``, if
    there is such a column, is brought up to date. Texts without repeats stay as
    they are, NULL included; a text that repeats in full becomes empty.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    cut = _cut(docs, min_bytes, F.struct(F.col("text").isNull().alias("without text"), *others))
    found = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"}
    found["text"] = F.when(~F.col("row.`without text`"), F.col("kept"))
    if "n_chars" in found:
        found["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(found["n_chars"])
    return cut.select([found[c].alias(c) for c in docs.columns])
