"""Packing against the tokenizer and plain sums, over texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticklake.llm import packing

#: The columns ``ids`` and ``length`` clash with names that the operator uses.
SCHEMA = "doc_id long, text string, ids string, length string"


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)


def texts() -> list[str | None]:
    draw = random.Random(6)
    found = [None, "", " \n\t", "É é ß", "long " * 9000, "x" * 5000, "a<|endoftext|>b", "日本語 text", "It's 2024, they'll"]
    return found + [" ".join(draw.choice(["red", "Green", "blue,", "zzxqy", "42"]) for _ in range(draw.randint(1, 900))) for _ in range(300)]


def test_words_get_the_ids_of_the_tokenizer(path):
    tokenizer, vocabulary = Tokenizer.from_file(path), packing.Vocabulary(path)
    # Every character below the composed letters' limit, alone and between letters.
    odd = [part for code in range(0x260) for part in (chr(code), f"Ab{chr(code)}c1")]
    for text in [*odd, "They'LL it's 'tis", "İstanbul", "ǅ ª²x", "under_score 10,000.5", "a\x1cb \x1f\x1f", " "]:
        ids = np.frombuffer(vocabulary.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_id_lies_in_one_piece_and_sequences_are_nearly_full(spark, path):
    rows = [(n, text, "clash", "clash") for n, text in enumerate(texts())] + [(3, "É é ß", "", ""), (None, "no id", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, windows=32).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert piece.length * 4 == len(piece.ids) > 0
        documents[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        found = sorted(documents[doc_id], key=lambda piece: piece.start)
        copies = 2 if doc_id == 3 else 1
        for start in {piece.start for piece in found}:
            same = [piece for piece in found if piece.start == start]
            assert len(same) == copies
            assert all(np.frombuffer(p.ids, "<u4").tolist() == ids[start : start + p.length] and p.doc_tokens == len(ids) for p in same)
        assert sum(piece.length for piece in found) == copies * len(ids)
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    tokens = sum(piece.length for piece in pieces)
    assert len(sequences) <= 1.02 * tokens / packing.SEQUENCE_TOKENS + 1


def test_no_documents(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_words_are_encoded_as_the_tokenizer_does(path):
    tokenizer, vocabulary = Tokenizer.from_file(path), packing.load_vocabulary(path)
    draw = random.Random(1)
    signs = "aAbBsStT'  \n\t\x85\xa0\x1c 　 09²½ªµßİıÀé'llrevd<|>_-.,!$€日本ภาษากΣσςé́ǅŉİ\x00\x7f\xad"
    for _ in range(5000):
        text = "".join(draw.choice(signs) for _ in range(draw.randint(0, 14)))
        text += draw.choice(["", "", "", "<|endoftext|>", " <|startoftext|> "])
        assert np.frombuffer(vocabulary.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_windows_rise_until_all_fit():
    assert packing.fill_windows([], 10) == []
    assert sorted(packing.fill_windows([6, 6, 6], 10)) == [[0], [1], [2]]
    draw = random.Random(2)
    for _ in range(200):
        sizes = [draw.randint(1, 50) for _ in range(draw.randint(1, 60))]
        found = packing.fill_windows(sizes, 50)
        assert sorted(n for window in found for n in window) == list(range(len(sizes)))
        assert all(sum(sizes[n] for n in window) <= 50 for window in found)
        assert len(found) <= 1.4 * sum(sizes) / 50 + 1
