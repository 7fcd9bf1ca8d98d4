"""Packing of tokenized documents into sequences of near-equal length, with little padding.

A document longer than a sequence is cut into full sequences and a rest.
Rests and short documents are packed by multiway differencing, with a few of
them cut small so that windows can be levelled out.  Every piece begins as a
division of its own, with one window filled and the others empty.  The two
divisions with the largest imbalance are merged again and again, the fullest
windows of one with the emptiest of the other, until a single one is left,
whose windows are nearly equal.  If its fullest window is longer than a
sequence, there is one window more and the division is made anew.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ticklake.llm.columns import stored, whole_text

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
#: Ends every document.
END_ID = 1
#: So many sequences' worth of pieces are divided at once.
WINDOWS = 256
#: Groups that a task divides when the rests of all tasks are packed.
GROUPS_A_TASK = 4
#: Tokens that a window may lack, so that nearly equal windows all fit.
SPARE = 4
#: One document in so many is cut into ever smaller pieces, down to ``LEAST_CUT`` tokens.
CUT_EVERY = 5
LEAST_CUT = 8
#: How the vocabulary splits lower-case text before it merges pairs.
SPLIT_RULE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: The same rule for text in ASCII alone, which is searched twice as fast.
ASCII_SPLIT_RULE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
#: Letters below this one are in composed form already.
COMBINING = "\u0250"
#: Distinct words, and distinct parts of words, whose ids a worker remembers.
KNOWN = 400_000
ID = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    + [(name, pa.int64()) for name in ("doc_tokens", "sequence_id", "offset")]
)


class _Remembered(dict):
    """Packed ids by text, worked out when first asked for; begins anew when full."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        if len(self) >= KNOWN:
            self.clear()
        ids = self[text] = self._encode(text)
        return ids


class Vocabulary:
    """Token ids of whole texts, four bytes each.

    The vocabulary drops white space and no token spans it, so a text's ids are
    those of its words in turn.  Distinct words are encoded once; most consist
    of parts that other words have too.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._parts = _Remembered(self._encode_part)
        self._words = _Remembered(self._encode_word)

    def _encode_part(self, part: str) -> bytes:
        if not (part.isascii() and part.isprintable()):
            part = self._as_bytes.pre_tokenize_str(part)[0][0]
        ids = [token.id for token in self._model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        in_ascii = word.isascii()
        if (in_ascii or max(word) < COMBINING) and "<|" not in word:
            lower = word.lower()
            if lower.isalpha():
                return self._parts[lower]
            rule = ASCII_SPLIT_RULE if in_ascii else SPLIT_RULE
            return b"".join(map(self._parts.__getitem__, rule.findall(lower)))
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, ID).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary, read once in each worker process."""
    return Vocabulary(path)


def divide(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Near-equal windows, each as its total and the numbers of the pieces in it; empty ones are left out."""
    # A division: its windows from full to empty, empty ones left out.
    heap = [(-size, number, [(size, [number])]) for number, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, number, one = heapq.heappop(heap)
        other = heap[0][2]
        # Window i of the one meets window (windows - 1 - i) of the other.
        alone = windows - len(other)
        merged = one[:alone] + other[: max(windows - len(one), 0)]
        for (size, pieces), (more, added) in zip(one[alone:], reversed(other)):
            merged.append((size + more, pieces + added))
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heapreplace(heap, (least - merged[0][0], number, merged))
    return heap[0][2] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The pieces of each sequence, in as few near-equal sequences as differencing finds within the capacity."""
    windows = -(-sum(sizes) // capacity)
    while True:
        found = divide(sizes, windows)
        if all(total <= capacity for total, _ in found):
            return [sorted(pieces) for _, pieces in found]
        windows += 1


class Piece(NamedTuple):
    """A run of a document's ids that lies in one sequence."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID.itemsize

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID.itemsize
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


def cut_small(piece: Piece) -> Iterator[Piece]:
    """The piece in halves of what is left, down to a few tokens."""
    while piece.length > LEAST_CUT:
        half, piece = piece.cut(piece.length // 2)
        yield half
    yield piece


def _batch(rows: list[tuple[Piece, int | None, int | None]]) -> pa.RecordBatch:
    """Pieces with their sequence and their offset in it."""
    columns = zip(*[(p.doc_id, p.start, p.length, p.ids, p.doc_tokens, sequence, offset) for p, sequence, offset in rows])
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, PIECES)], schema=PIECES)


def pack_group(pieces: list[Piece], capacity: int, first_id: int) -> pa.RecordBatch:
    """The pieces in near-equal sequences, numbered from ``first_id``."""
    cut = [part for n, piece in enumerate(pieces) for part in ([piece] if n % CUT_EVERY else cut_small(piece))]
    rows = []
    for sequence_id, members in enumerate(fill_windows([piece.length for piece in cut], capacity), first_id):
        offset = 0
        for number in members:
            rows.append((cut[number], sequence_id, offset))
            offset += cut[number].length
    return _batch(rows)


def _pack_task(
    pieces: Iterator[Piece], capacity: int, windows: int, first_id: int, last_group: bool
) -> Iterator[pa.RecordBatch]:
    """A task's pieces in sequences, divided as soon as they fill ``windows`` of them.

    The piece that would overfill a group is cut, and its end opens the next.
    Full sequences stay as they are.  The pieces after the last division are
    divided too if ``last_group`` says so, else they are returned without a sequence.
    """
    group: list[Piece] = []
    tokens, wanted = 0, windows * (capacity - SPARE)
    for piece in pieces:
        if piece.length == capacity:
            yield _batch([(piece, first_id, 0)])
            first_id += 1
            continue
        tokens += piece.length
        if tokens < wanted:
            group.append(piece)
            continue
        now, later = piece.cut(piece.length - (tokens - wanted))
        packed = pack_group([*group, now], capacity, first_id)
        yield packed
        first_id += len(packed["sequence_id"].unique())
        group, tokens = [later] if later.length else [], later.length
    if group:
        yield pack_group(group, capacity, first_id) if last_group else _batch([(piece, None, None) for piece in group])


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, windows: int = WINDOWS) -> DataFrame:
    """All documents as token ids in sequences of at most ``capacity`` tokens.

    A document's ids are those of its whole text and the end mark; null counts
    as empty, so an empty document is the end mark alone.  Each id lies in
    exactly one piece.  Every task packs its own documents; only what doesn't
    fill a last group of ``windows`` sequences is gathered from all tasks and
    packed together.  Repeated rows are packed each, and an empty table gives no
    sequences.  ``vocabulary_path`` is a tokenizer file that every executor has.

    Returns a row a piece: doc_id, start (ids of the document before it),
    length, ids (four bytes each, least first), doc_tokens, sequence_id and
    offset in the sequence.
    """

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        vocabulary = load_vocabulary(vocabulary_path)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = vocabulary.encode(text.as_py()) + np.array([END_ID], ID).tobytes()
                rest = Piece(doc_id, 0, ids, len(ids) // ID.itemsize)
                while rest.length > capacity:
                    full, rest = rest.cut(capacity)
                    yield full
                yield rest

    def pack_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_task(pieces_of(batches), capacity, windows, 2 * TaskContext.get().partitionId() << 32, False)

    def pack_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        pieces = (Piece(row["doc_id"], row["start"], row["ids"], row["doc_tokens"]) for row in rows)
        return _pack_task(pieces, capacity, windows, (2 * TaskContext.get().partitionId() + 1) << 32, True)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    packed = stored(texts.mapInArrow(pack_own, PIECE_SCHEMA))
    rest = packed.where("sequence_id is null")
    tokens = rest.agg(F.sum("length")).first()[0] or 0
    tasks = tokens // (GROUPS_A_TASK * windows * capacity) + 1
    gathered = rest.repartition(tasks, "doc_id", "start", "ids").sortWithinPartitions("doc_id", "start", "ids")
    # Stored, so that the numbers of the tasks that name the sequences are those of this step.
    return packed.where("sequence_id is not null").unionByName(stored(gathered.mapInArrow(pack_rest, PIECE_SCHEMA)))
