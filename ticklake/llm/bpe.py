"""Exact byte-pair encoding of texts of any length, and decoding.

A long text is cut into pieces that are encoded in parallel.  Where the split
rule of the tokenizer separates the text anyway, the pieces' ids just follow
each other.  Long text without such a place is cut in the middle of a run, and
the ids around the join are mended: a window of tokens around it is encoded
again and grown until it begins and ends with the tokens that both sides had.
Neighbours are joined in pairs, then pairs of pairs, up to the whole text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.columns import whole_text

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: How the text is split before pairs are merged.
SPLIT_RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Texts above this length are cut into pieces of about this many characters.
PIECE_CHARS = 10_000
#: The pieces of texts above this length are dealt over all tasks.
SPREAD_CHARS = 1_000_000
#: So many texts are given to the tokenizer at once.
AT_ONCE = 64
FIRST_WINDOW = 8
#: A cut inside a run needs so many characters of the same kind on either side.
CONTEXT = 3
PIECES = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("number", pa.int32()), ("piece", pa.string()), ("mend", pa.bool_())]
)
ENCODED_PIECES = PIECES.remove(3).append(pa.field("ids", pa.list_(pa.int32())))
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

Ids = list[int]
SPECIALS = (END_OF_TEXT,)


class Vocabulary:
    """A rank file's tokens, with encoding and decoding; the end-of-text mark has the next free id."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        specials = {END_OF_TEXT: len(ranks)}
        tokenizer = tiktoken.Encoding(path, pat_str=SPLIT_RULE, mergeable_ranks=ranks, special_tokens=specials)
        self.encode: Callable[[str], Ids] = partial(tokenizer.encode, allowed_special="all")
        self._token_bytes = {rank: token for token, rank in ranks.items()} | {len(ranks): END_OF_TEXT.encode()}

    def decode(self, ids: Ids) -> str:
        return b"".join(map(self._token_bytes.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary, read once in each worker process."""
    return Vocabulary(path)


def _is_safe(text: str, at: int) -> bool:
    """Whether the split rule separates the text here: before white space or a digit that follows a letter."""
    return text[at - 1].isalpha() and text[at] in " \n0123456789"


def _is_inside_run(text: str, at: int) -> bool:
    """Whether the text can be cut here and mended: amid letters or one repeated character, in no special token."""
    around = text[at - CONTEXT : at + CONTEXT]
    if len(around) < 2 * CONTEXT or not (around.isalpha() or len(set(around)) == 1):
        return False
    return not any(text.find(s, max(0, at - len(s) + 1), at + len(s) - 1) >= 0 for s in SPECIALS)


def cut(text: str, size: int) -> list[tuple[str, bool]]:
    """Pieces of about ``size`` characters, each with whether its join to the one before must be mended."""
    pieces, start, mend = [], 0, False
    while len(text) - start > size:
        window = range(start + size, max(start + size // 2, start + 1), -1)
        at, next_mend = next((at for at in window if _is_safe(text, at)), 0), False
        if not at:
            later = range(start + size, len(text))
            at = next((at for at in later if _is_safe(text, at) or _is_inside_run(text, at)), len(text))
            next_mend = at < len(text) and not _is_safe(text, at)
        if at >= len(text):
            break
        pieces.append((text[start:at], mend))
        start, mend = at, next_mend
    return [*pieces, (text[start:], mend)]


def join_ids(left: Ids, right: Ids, vocabulary: Vocabulary) -> Ids:
    """The ids of two texts put together, from the ids of each."""
    size = FIRST_WINDOW
    while size < max(len(left), len(right)):
        text = vocabulary.decode(left[-size:] + right[:size])
        window = vocabulary.encode(text) if "�" not in text else []
        before, after = left[-size:], right[:size]
        if window and window[:2] == before[:2] and window[-2:] == after[-2:]:
            return left[:-size] + window + right[size:]
        size *= 2
    return vocabulary.encode(vocabulary.decode(left + right))


def join_pieces(pieces: list[tuple[Ids, bool]], vocabulary: Vocabulary) -> Ids:
    """The ids of the whole text, joining neighbours level by level."""
    while len(pieces) > 1:
        pairs = []
        for i in range(0, len(pieces) - 1, 2):
            (left, mend), (right, broken) = pieces[i], pieces[i + 1]
            pairs.append((join_ids(left, right, vocabulary) if broken else left + right, mend))
        pieces = pairs + pieces[len(pairs) * 2 :]
    return pieces[0][0]


def encode_text(vocabulary: Vocabulary, text: str, piece_chars: int = PIECE_CHARS) -> Ids:
    """The ids of one text, by way of pieces if it is long."""
    pieces = [(vocabulary.encode(piece), mend) for piece, mend in cut(text, piece_chars)]
    return join_pieces(pieces, vocabulary)


def _digests(doc_ids: list, found: list[Ids], vocabulary: Vocabulary) -> pa.RecordBatch:
    decoded = [vocabulary.decode(ids) for ids in found]
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_tokens": pa.array(map(len, found), pa.int64()),
            "ids_sha256": [hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() for ids in found],
            "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in decoded],
        }
    )


def encode_documents(
    docs: DataFrame, vocabulary_path: str, piece_chars: int = PIECE_CHARS, spread_chars: int = SPREAD_CHARS
) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every whole text.

    ``vocabulary_path`` is the path of a rank file that every executor has.  The ids
    equal those of encoding the text in one go, without added special tokens.
    Texts above ``spread_chars`` characters have their pieces encoded by many
    tasks.  Null counts as empty; an empty text has no tokens.  Repeated rows
    are encoded each.  Returns doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    is_long = F.length("text") > spread_chars

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(vocabulary_path)
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(start, AT_ONCE)
                found = [encode_text(vocabulary, text, piece_chars) for text in part["text"].to_pylist()]
                yield _digests(part["doc_id"].to_pylist(), found, vocabulary)

    def split_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pieces = [
                    {"row": row["row"], "doc_id": row["doc_id"], "number": number, "piece": piece, "mend": mend}
                    for number, (piece, mend) in enumerate(cut(row["text"], piece_chars))
                ]
                yield pa.RecordBatch.from_pylist(pieces, PIECES)

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(vocabulary_path)
        for batch in batches:
            for piece in batch.to_pylist():
                ids = vocabulary.encode(piece.pop("piece"))
                yield pa.RecordBatch.from_pylist([piece | {"ids": ids}], ENCODED_PIECES)

    def join_document(pieces: pa.Table) -> pa.Table:
        vocabulary = load_vocabulary(vocabulary_path)
        rows = pieces.sort_by("number").to_pylist()
        ids = join_pieces([(row["ids"], row["mend"]) for row in rows], vocabulary)
        return pa.Table.from_batches([_digests([rows[0]["doc_id"]], [ids], vocabulary)])

    pieces = (
        texts.where(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(split_long, "row long, doc_id long, number int, piece string, mend boolean")
        .repartition("row", "number")
        .mapInArrow(encode_pieces, "row long, doc_id long, number int, mend boolean, ids array<int>")
    )
    long_ones = pieces.groupBy("row").applyInArrow(join_document, ENCODED_SCHEMA)
    return texts.where(~is_long).mapInArrow(encode_whole, ENCODED_SCHEMA).unionByName(long_ones)
