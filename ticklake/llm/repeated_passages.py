"""Removing passages that occur more than once in a corpus.

Every stretch of WINDOW bytes has a mark, the least hash of the short strings
in it, so equal stretches have equal marks.  Neighbouring stretches with the
same mark form a segment, and segments meet by mark.  Each task takes the
segments of some marks at a time and deals them to shards.  A Burrows-Wheeler
transform is built for each shard, and the transforms are merged: starting from
one shard after the other, the interleave is refined symbol by symbol until
suffixes stand in order of their first WINDOW bytes.  The refinement also says where neighbours stop being
equal, which gives the intervals of repeated stretches without sorting the
suffixes of different shards against each other.

A symbol of the transforms is a block of BLOCK bytes, named by its hash, so a
few refinements are enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.columns import bitmap, in_bitmap, stored, whole_text
from ticklake.llm.shingles import mix, span_hashes, text_slices

WINDOW = 200
BLOCK = 40
#: Length of the short strings whose least hash marks a stretch.
MARK_BYTES = 48
SHARDS = 2
#: Bytes of a segment's SHA-256 digest that name it.
KEY_BYTES = 16
BITMAP_BITS = 1 << 26
#: Segments are searched up to about so many bytes together, whose suffixes fit the processor's cache.
SEARCHED_BYTES = 1 << 16
SEGMENTS = "id long, doc_id long, text_key long, start long, segment binary"
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:count], from_left[width - 1 : width - 1 + count])


def segments(
    data: np.ndarray, offsets: np.ndarray, counted: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]:
    """Mark, first and last stretch of each run of equal marks, and if ``counted`` how often the mark occurs in it.

    No run crosses a text.  A mark that occurs several times in one run may
    belong to stretches that repeat each other.
    """
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(len(data) - MARK_BYTES + 1)
    hashes = mix(span_hashes(data, at, at + MARK_BYTES))
    width = WINDOW - MARK_BYTES + 1
    marks = sliding_least(hashes, width)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(marks)]
    inside = np.arange(len(marks)) + WINDOW <= ends
    changes = np.flatnonzero((marks[1:] != marks[:-1]) | (ends[1:] != ends[:-1]) | (inside[1:] != inside[:-1])) + 1
    first = np.concatenate(([0], changes))
    last = np.concatenate((changes, [len(marks)])) - 1
    first, last = first[inside[first]], last[inside[first]]
    if not counted:
        return marks[first].view(np.int64), first, last, None

    # A short string marks some stretch if its hash is the greatest of the marks around it.
    around = ~sliding_least(np.pad(~marks, width - 1, constant_values=np.iinfo(np.uint64).max), width)
    places = np.flatnonzero(hashes == around)
    _, names = np.unique(np.concatenate((hashes[places], marks[first])), return_inverse=True)
    keys = np.sort(names[: len(places)] * len(data) + places)
    runs = names[len(places) :] * len(data)
    times = np.searchsorted(keys, runs + last + width) - np.searchsorted(keys, runs + first)
    return marks[first].view(np.int64), first, last, times


def shared_marks(texts: DataFrame) -> np.ndarray:
    """A bitmap of the marks that occur more than once in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                marks, _, _, times = segments(data, offsets, counted=True)
                yield pa.RecordBatch.from_pydict({"id": marks, "n": times.astype(np.int64)})

    marks = texts.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return bitmap(marks.where("n > 1"), BITMAP_BITS)


def shared_segments(texts: DataFrame) -> DataFrame:
    """The segments whose mark may occur elsewhere: mark (id), document, first byte and bytes."""
    shared = texts.sparkSession.sparkContext.broadcast(shared_marks(texts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, keys = batch["doc_id"], batch["text_key"].to_numpy()
            for first_row, data, offsets in text_slices(batch["text"]):
                marks, first, last, _ = segments(data, offsets)
                wanted = in_bitmap(shared.value, marks)
                marks, first, last = marks[wanted], first[wanted], last[wanted]
                texts_of = np.searchsorted(offsets, first, "right") - 1
                content = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(marks),
                        doc_ids.take(pa.array(first_row + texts_of)),
                        pa.array(keys[first_row + texts_of]),
                        pa.array(first - offsets[texts_of]),
                        pa.array([content[a : b + WINDOW] for a, b in zip(first, last)], pa.binary()),
                    ],
                    ["id", "doc_id", "text_key", "start", "segment"],
                )

    return texts.mapInArrow(cut, SEGMENTS)


def _chains(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte the symbol that begins there and the place one symbol earlier.

    A place with less than a block left has the end symbol 0; before the first
    symbols of a text comes its end.
    """
    at, lengths = np.arange(len(data)), np.diff(offsets)
    start, end = np.repeat(offsets[:-1], lengths), np.repeat(offsets[1:], lengths)
    symbols = mix(span_hashes(data, at, np.minimum(at + BLOCK, end))) | np.uint64(1)
    symbols[at + BLOCK > end] = 0
    last = at + BLOCK * ((end - 1 - at) // BLOCK)
    return symbols, np.where(at - BLOCK >= start, at - BLOCK, last)


def stable_order(keys: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of keys from 0 to below ``bound`` in stable order, and the keys in that order.

    Numbers that hold a key and its place are sorted several times faster than places by their keys.
    """
    bits = len(keys).bit_length()
    if int(bound).bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = np.sort((keys << bits) | np.arange(len(keys)))
    return packed & ((1 << bits) - 1), packed >> bits


def sort_suffixes(symbols: np.ndarray, before: np.ndarray, length: int) -> np.ndarray:
    """The suffixes of one shard in order of their first ``length`` symbols or more, by doubling the compared length."""
    after = np.empty_like(before)
    after[before] = np.arange(len(before))
    keys, bound, compared = symbols, int(symbols.max(initial=0)) + 1, 1
    while True:
        order, ordered = stable_order(keys, bound)
        if compared >= length:
            return order
        rank = np.zeros(len(keys), np.int64)
        rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        classes = int(rank.max(initial=0)) + 1
        keys, bound = rank * classes + rank[after], classes**2
        after, compared = after[after], 2 * compared


def merge_shards(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Merges Burrows-Wheeler transforms: the shard of each suffix in common order, and where a new prefix begins.

    After each round the suffixes stand in order of one more symbol, so each
    shard must be in order of at least ``rounds`` symbols.
    """
    interleave = np.repeat(np.arange(len(transforms)), [len(t) for t in transforms])
    group = np.zeros(len(interleave), np.int64)
    joined = np.concatenate(transforms)
    bound = int(joined.max(initial=0)) + 1
    for _ in range(rounds):
        symbols = np.empty_like(joined)
        symbols[np.concatenate([np.flatnonzero(interleave == shard) for shard in range(len(transforms))])] = joined
        order, symbols = stable_order(symbols, bound)
        interleave, group = interleave[order], group[order]
        begins = (np.diff(symbols) != 0) | (np.diff(group) != 0)
        group = np.concatenate(([0], np.cumsum(begins)))
    return interleave, group


def repeated_starts(texts: list[bytes], copies: np.ndarray) -> np.ndarray:
    """Which bytes of the joined texts begin a stretch of WINDOW bytes that also begins elsewhere.

    ``copies`` says how often each text occurs.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    symbols, before = _chains(data, offsets)
    symbols = np.unique(symbols, return_inverse=True)[1]
    cuts = offsets[np.linspace(0, len(texts), SHARDS + 1).astype(int)]
    suffixes, transforms = [], []
    for start, end in zip(cuts[:-1], cuts[1:]):
        mine, previous = symbols[start:end], before[start:end] - start
        order = sort_suffixes(mine, previous, WINDOW // BLOCK)
        suffixes.append(order + start)
        transforms.append(mine[previous[order]])
    interleave, group = merge_shards(transforms, WINDOW // BLOCK)
    places = np.empty(len(data), np.int64)
    for shard, order in enumerate(suffixes):
        places[interleave == shard] = order
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    is_whole = places + WINDOW <= offsets[1:][text_of[places]]
    times = np.bincount(group, copies[text_of[places]] * is_whole)
    repeated = np.zeros(len(data), bool)
    repeated[places] = is_whole & (times[group] > 1)
    return repeated


def _find_repeats(rows: pa.Table) -> pa.Table:
    """The repeated byte ranges of distinct segments, searched for some marks at a time."""
    rows = rows.sort_by("id").combine_chunks()
    marks, ends = rows["id"].to_numpy(), np.cumsum(pc.binary_length(rows["segment"]).to_numpy())
    begins = np.concatenate(([0], np.flatnonzero(np.diff(marks)) + 1))
    # A mark belongs to the batch in which its first segment begins.
    batch = np.concatenate(([0], ends))[begins] // SEARCHED_BYTES
    cuts = [*begins[np.concatenate(([True], np.diff(batch) != 0))], len(marks)]
    return pa.concat_tables(_repeats_among(rows.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:]))


def _repeats_among(rows: pa.Table) -> pa.Table:
    texts, copies = rows["segment"].to_pylist(), rows["copies"].to_numpy()
    offsets = np.cumsum([0, *map(len, texts)])
    edges = np.diff(np.concatenate(([0], repeated_starts(texts, copies).astype(np.int8), [0])))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    text_of = np.searchsorted(offsets, first, "right") - 1
    return pa.table(
        {
            "segment_key": rows["segment_key"].take(pa.array(text_of)),
            "first": first - offsets[text_of],
            "last": last - offsets[text_of] + WINDOW,
        }
    )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """doc_id, text_key and spans, the repeated byte ranges of each text that has some."""
    key = F.substring(F.unhex(F.sha2("segment", 256)), 1, KEY_BYTES)
    found = stored(shared_segments(texts).withColumn("segment_key", key))
    distinct = found.groupBy("segment_key").agg(
        F.count("*").alias("copies"), F.first("segment").alias("segment"), F.first("id").alias("id")
    )
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8
    share = F.pmod(F.xxhash64("id"), F.lit(tasks)).alias("share")
    schema = "segment_key binary, first long, last long"
    repeats = (
        distinct.select("segment_key", "copies", "segment", "id", share)
        .groupBy("share")
        .applyInArrow(_find_repeats, schema)
    )
    placed = found.select("doc_id", "text_key", "start", "segment_key").join(repeats, "segment_key")
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    return placed.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def _without(content: bytes, spans: list[dict]) -> tuple[int, int, str]:
    """Removed bytes, removed runs, and the digest of what is left."""
    digest, removed, runs, end = hashlib.sha256(), 0, 0, 0
    for span in spans:
        if span["first"] > end or not runs:
            digest.update(content[end : span["first"]])
            runs += 1
            end = span["first"]
        removed += max(0, span["last"] - end)
        end = max(end, span["last"])
    digest.update(content[end:])
    return removed, runs, digest.hexdigest()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes every byte covered by a stretch of 200 bytes that also begins elsewhere in the corpus.

    Texts are read as UTF-8, null as empty; stretches never cross documents.
    Texts shorter than a stretch stay whole.  Repeated rows repeat each other.
    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    text = whole_text()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    spans = repeated_spans(texts)
    same = texts["doc_id"].eqNullSafe(spans["doc_id"]) & (texts["text_key"] == spans["text_key"])
    joined = texts.join(spans, same, "left").select(texts["doc_id"], "text", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                content = row["text"].encode()
                removed, runs, digest = _without(content, row["spans"] or [])
                rows.append((row["doc_id"], len(content), removed, runs, digest))
            names = [field.split()[0] for field in KEPT.split(", ")]
            columns = dict(zip(names, map(list, zip(*rows))))
            columns["doc_id"] = pa.array(columns["doc_id"], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return joined.mapInArrow(remove, KEPT)
