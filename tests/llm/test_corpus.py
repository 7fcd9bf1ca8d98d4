"""Corpus operators against brute force over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticklake.llm import (
    bpe,
    exact_dedup,
    html_text,
    language_model,
    license_scan,
    mixing,
    near_duplicates,
    quality_rules,
    repeated_passages,
    token_rollup,
)
from ticklake.llm.jobs import token_totals, vocabulary_path

WORD = re.compile("[^\x20\x09-\x0d]+")
#: The column ``size`` clashes with names that operators use.
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts() -> list[str | None]:
    """Groups of copies with small changes, shared passages, and odd texts."""
    draw = random.Random(4)
    passage = " ".join(f"shared{n}" for n in range(60))
    found: list[str | None] = [None, "", " \n\t", "one", "Two words", "É é É", "x" * 3000, "again " * 400]
    for group in range(12):
        words = [f"w{draw.randint(0, 300)}" for _ in range(draw.randint(3, 150))]
        for _ in range(draw.randint(1, 6)):
            found.append(" ".join(words) + (f"\n{passage}\n" if group % 3 == 0 else ""))
            words[draw.randrange(len(words))] = f"W{draw.randint(0, 300)}"
    return found + found[-5:]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(i, text, "en", None if i % 7 == 0 else f"s{i % 4}", "clash") for i, text in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, no_docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256(lower(text).encode()).hexdigest()].append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), name) for name, ids in groups.items() for i in ids}
    assert {tuple(row) for row in exact_dedup.exact_duplicates(docs).collect()} == expected
    twice = exact_dedup.exact_duplicates(docs.unionByName(docs))
    assert twice.where("kept").count() == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert (kept.count(), kept.columns) == (len(groups), docs.columns)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_perfect_hash_gives_every_digest_its_own_slot():
    packed = b"".join(hashlib.sha256(str(n).encode()).digest() for n in range(5000))
    levels, slots = exact_dedup.build_levels(packed)
    assert sorted(slots) == list(range(5000))
    assert (exact_dedup.find_slots(levels, packed) == slots).all()


def test_near_duplicates(docs, rows, no_docs, monkeypatch):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    found = {tuple(row) for row in near_duplicates.near_duplicates(docs).collect()}
    assert found == {(i, len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_documents_with_repeated_or_missing_ids_stay(spark):
    alike = " ".join(f"a{n}" for n in range(60))
    rows = [(None, f"text number {n} of its own", "s") for n in range(6)] + [(7, f"another text {n} with one id", "s") for n in range(4)]
    rows += [(None, alike, "s"), (3, alike, "s"), (2, f"{alike} more", "s"), (None, f"{alike} b1 b2 b3", "s"), (None, None, "s"), (7, " ", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {tuple(r) for r in exact_dedup.drop_exact_duplicates(docs).collect()} == {r for r in rows if r != (None, alike, "s")}
    groups = near_duplicates.near_duplicates(docs).where("n_shingles > 50").collect()
    assert Counter((r.doc_id, r.component_id) for r in groups) == {(None, 2): 2, (3, 2): 1, (2, 2): 1}
    expected = Counter(rows[:10] + rows[12:13] + rows[14:])
    assert Counter(map(tuple, near_duplicates.keep_one_of_each(docs.unionByName(docs)).collect())) == expected
    # One source is taken whole, so every row stays once.
    assert Counter(map(tuple, mixing.repeat_to_mix(docs.where("length(trim(text)) > 0")).collect())) == Counter(rows[:14])


def test_tree_bound_never_loses_a_similar_pair():
    draw = np.random.default_rng(2)
    points = draw.integers(0, 4, (200, 16)).astype(np.int32)
    sizes = points.sum(axis=1)
    tree = near_duplicates.build_tree(sizes, points, np.arange(200))
    found = {(a, b) for x, y in near_duplicates.tree_pairs(tree, tree, sizes, points) for a, b in zip(x, y)}
    shared = np.minimum(points[:, None], points[None]).sum(axis=2)
    possible = np.nonzero(175 * shared >= 75 * (sizes[:, None] + sizes[None]))
    assert {frozenset(p) for p in found} == {frozenset(p) for p in zip(*possible)}


def test_mix_reaches_targets_and_agrees_with_itself(docs, rows, no_docs):
    found = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))
    source = {row[0]: row[3] for row in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for row in found:
        assert row.size == len(WORD.findall(rows[row.doc_id][1] or "")) and row.taken <= 3 * row.size
        sizes[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(target[s] <= 3 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= 400 for s in sizes)
    assert mixing.mix_sources(no_docs).count() == 0


def test_language_model(docs, rows, no_docs):
    held_out = {row[0]: zlib.crc32(str(row[0]).encode()) % 7 == 2 for row in rows}
    tokens = {row[0]: [*WORD.findall(lower(row[1])), None] for row in rows}
    seen = Counter(t for i, found in tokens.items() if not held_out[i] for t in found)
    total = seen.total()
    for row in language_model.score_documents(docs).collect():
        mine = tokens[row.doc_id]
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in mine)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[row.doc_id], len(mine), total)
        assert row.n_known == sum(seen[t] > 0 for t in mine) and row.base_score == pytest.approx(base)
        assert row.score < 0
    assert language_model.score_documents(no_docs).count() == 0


def test_language_model_gradients():
    none = language_model.Counts(np.zeros(0, np.uint64), np.zeros(0, int), 0, 0)
    weights = {name: values.astype(float) for name, values in language_model.first_weights(none).items()}
    ids = np.random.default_rng(1).integers(0, language_model.RARE + 1, (3, 6))

    def loss() -> float:
        state, found = np.zeros((3, language_model.HIDDEN)), []
        for at in range(5):
            state, _ = language_model.step(weights, ids[:, at], state)
            found.append(language_model.log_chances(weights, state, ids[:, at + 1]))
        return -np.mean(found)

    for name, grad in language_model.gradients(weights, ids).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        weights[name][at] += 1e-5
        above = loss()
        weights[name][at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(grad[at], rel=1e-4)
        weights[name][at] += 1e-5


def test_language_model_learns_every_token_in_context(monkeypatch):
    none = language_model.Counts(np.zeros(0, np.uint64), np.zeros(0, int), 0, 0)
    trainer, read = language_model.Trainer(language_model.first_weights(none)), Counter()
    start, end = trainer.weights, language_model.END

    def follow(w, ids, state, real):
        for row, begin, known in zip(ids, state.copy(), real):
            read.update((int(a), int(b)) for a, b in zip(row[:-1][known], row[1:][known]))
            if row[0] != end:
                seen = np.zeros((1, language_model.HIDDEN), np.float32)
                for token in [end, *range(row[0])]:
                    seen, _ = language_model.step(start, np.array([token]), seen)
                assert begin == pytest.approx(seen[0], abs=1e-5)
        gradients(start, ids, state, real)
        return {}

    gradients = language_model.gradients
    monkeypatch.setattr(language_model, "gradients", follow)
    texts = [np.append(np.arange(size), end) for size in [0, 1, 31, 32, 33, 64, 500, *range(100)]]
    trainer.read(iter(texts))
    assert read == Counter((int(a), int(b)) for ids in texts for a, b in zip([end, *ids[:-1]], ids))
    assert trainer.tokens == sum(map(len, texts))


def test_words_are_scored_class_by_class():
    draw = np.random.default_rng(4)
    shape = language_model.CLASSES, language_model.CLASS_WORDS
    weights = {"words": draw.normal(size=(*shape, language_model.HIDDEN)), "word_bias": draw.normal(size=shape)}
    classes = np.array([3, language_model.CLASSES, 0, 3, language_model.CLASSES + 1, 31])
    states = draw.normal(size=(len(classes), language_model.HIDDEN))
    order, parts = language_model.by_class(classes)
    assert order.tolist() == [2, 0, 3, 5] and [number for number, _ in parts] == [0, 3, 31]
    found = language_model.word_scores(weights, states[order], classes[order], parts)
    for row, at in zip(found, order):
        scores = weights["words"][classes[at]] @ states[at] + weights["word_bias"][classes[at]]
        assert np.allclose(row, scores - np.log(np.exp(scores).sum()))
    none, no_parts = language_model.by_class(np.array([language_model.CLASSES]))
    assert not len(none) and not no_parts


def test_repeated_passages(docs, rows, no_docs):
    contents = {row[0]: (row[1] or "").encode() for row in rows}
    width = repeated_passages.WINDOW
    seen = Counter(c[k : k + width] for c in contents.values() for k in range(len(c) - width + 1))
    expected = set()
    for doc_id, content in contents.items():
        covered = bytearray(len(content))
        for k in range(len(content) - width + 1):
            if seen[content[k : k + width]] > 1:
                covered[k : k + width] = b"\1" * width
        kept = bytes(c for c, gone in zip(content, covered) if not gone)
        spans = len(re.findall(b"\1+", bytes(covered)))
        expected.add((doc_id, len(content), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    assert {tuple(row) for row in repeated_passages.remove_repeats(docs).collect()} == expected
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_segments_are_searched_for_few_marks_at_a_time(monkeypatch):
    search, searched = repeated_passages.repeated_starts, []
    monkeypatch.setattr(repeated_passages, "repeated_starts", lambda texts, n: searched.append(len(texts)) or search(texts, n))
    width = repeated_passages.WINDOW
    # Made-up texts: each mark has two different ones that share a stretch.
    texts, marks = [], []
    for mark in range(1000):
        shared = random.Random(mark).randbytes(width)
        texts += [b"a" + shared, b"b" + shared]
        marks += [mark, mark]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    keys = [b"%d" % i for i in order]
    rows = {"segment_key": keys, "copies": [1] * len(keys), "segment": [texts[i] for i in order], "id": [marks[i] for i in order]}
    found = repeated_passages._find_repeats(pa.table(rows)).to_pylist()
    assert sorted((row["segment_key"], row["first"], row["last"]) for row in found) == sorted((key, 1, width + 1) for key in keys)
    assert max(searched) <= repeated_passages.SEARCHED_BYTES // width + 2 and sum(searched) == len(texts)


def test_suffixes_are_sorted_only_as_far_as_they_are_compared(monkeypatch):
    sort, sorts = repeated_passages.stable_order, []
    monkeypatch.setattr(repeated_passages, "stable_order", lambda *args: sorts.append(1) or sort(*args))
    width = repeated_passages.WINDOW
    texts = [b"ab" * 5000, bytes(range(250)), b"x" + b"ab" * 120, bytes(range(1, 250)) + b"y", b"z" * 10]
    found = repeated_passages.repeated_starts(texts, np.ones(len(texts), np.int64))
    starts = [text[at : at + width] for text in texts for at in range(len(text))]
    seen = Counter(start for start in starts if len(start) == width)
    assert found.tolist() == [seen[start] > 1 for start in starts]
    assert len(sorts) <= 4 * repeated_passages.SHARDS + width // repeated_passages.BLOCK


def test_stable_order_of_keys_too_large_to_pack():
    keys = np.array([5, 1, 5, 0, 1])
    for bound in (6, 2**62):
        order, ordered = repeated_passages.stable_order(keys, bound)
        assert order.tolist() == [3, 1, 4, 0, 2] and ordered.tolist() == [0, 1, 1, 5, 5]


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies on this site for many good reasons</div>"
        "<article><h1>A &amp; B</h1><p>First  <b>line</b><br>goes on.<p>Yes.<script>var t='</p>'</script>"
        "<section class=\"comments\"><p>I disagree with all of this, said a reader.</p></section></article>"
        "<aside>Other news</aside><footer>&copy; 2024</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {row.page_id: (row.text, row.n_chars) for row in html_text.extract_main_texts(pages).collect()}
    text = "A & B\n\nFirst line goes on.\n\nYes."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><article>{}</article></div>",
        "<div class='no-sidebar'><div>{}</div></div>",
        "<form><main>{}</main></form>",
        "<div class='widget'><article>{}</article></div>",
        "<svg class='x'/><article>{}</article>",
        "<article><div class='ad'/>{}</article>",
        "<article>{}<section class='comments'><article>I disagree.</article></section></article>",
        "<article>{}</article><aside><article>Another story.</article></aside><div class='site-footer'>Imprint</div>",
    ],
)
def test_main_text_inside_elements_named_like_furniture(page):
    tree = html_text.train_tree(*(np.array(part, float) for part in zip(*html_text.LABELLED)))
    text = "Work by others\n\n" + "Many words about the work that others did before. " * 5
    heading, body = text.split("\n\n")
    found = html_text.main_text(page.format(f"<h2 id='related-work'>{heading}</h2><p id='p1'>{body}</p>"), tree)
    assert found == text.strip()


@pytest.mark.parametrize(
    "extra",
    [
        "<div class='comment-section'>{}</div>",
        "<div id='comments-area'><p>{}</p></div>",
        "<div class='ad-container'>{}</div>",
        "<div class='adContainer'>{}</div>",
        "<p class='ad'>{}",
        "<ul><li class='ad'><p>{}</p><li class='ad'>{}</ul>",
        "<div class='left-sidebar'>{}</div>",
        "<div class='gdpr-banner'>{}</div>",
        "<div><span class='ad'>{} <span>{}</span></span></div>",
    ],
)
def test_main_text_leaves_out_named_furniture(extra):
    """Adverts, notices and comments made up for the test, in the middle of an article."""
    tree = html_text.train_tree(*(np.array(part, float) for part in zip(*html_text.LABELLED)))
    extra = extra.replace("{}", "Buy one of these now, said a reader of the page.")
    page = f"<article><h1>Title</h1><p>First line.</p>{extra}<p>Second <span class='ad'>Buy</span> line.</p><ul><li>One<li>Two</ul></article>"
    assert html_text.main_text(page, tree) == "Title\n\nFirst line.\n\nSecond line.\n\nOne\n\nTwo"


def test_main_text_of_a_short_page_and_of_highlighted_code(spark):
    tree = html_text.train_tree(*(np.array(part, float) for part in zip(*html_text.LABELLED)))
    short = "<body><h1>Our new office</h1><p>We moved last week.</p><p>Come and see us.</p></body>"
    assert html_text.main_text(short, tree) == "Our new office\n\nWe moved last week.\n\nCome and see us."
    code = "<article><pre><span class='token comment'># adds</span> a + b</pre><p>Open <span class='ad'>end<p>Next</article>"
    assert html_text.main_text(code, tree) == "# adds a + b\n\nOpen\n\nNext"
    # The columns' own names may also stand for other columns of the table.
    none = spark.createDataFrame([], "page_id long, url string, html string, text int, n_chars string")
    assert html_text.extract_main_texts(none).count() == 0


def test_token_ledger_counts_a_repeated_commit_once(spark, docs, tmp_path):
    counts = token_rollup.token_counts(docs, vocabulary_path(), "v1").cache()
    some = counts.where("doc_id % 3 = 0")
    ledger = str(tmp_path / "ledger")
    for changes, batch in [
        (token_rollup.inserts(counts), "a"),
        (token_rollup.inserts(counts), "a"),
        (token_rollup.deletes(some), "b"),
    ]:
        token_rollup.commit(changes, ledger, batch)
    left = counts.where("doc_id % 3 != 0").groupBy(*token_rollup.GROUP).agg({"doc_id": "count", "tokens": "sum"})
    assert sum(r.tokens for r in token_rollup.totals(spark, ledger).collect()) == sum(r["sum(tokens)"] for r in left.collect())
    new = counts.withColumn("tokenizer", counts["tokenizer"].substr(1, 1))
    token_rollup.commit(token_rollup.revisions(counts.where("doc_id % 3 != 0"), new), ledger, "c")
    assert {r.tokenizer for r in token_rollup.totals(spark, ledger).collect()} == {"v"}
    # A commit that was broken off leaves rows of an attempt whose name comes before all others, but no mark.
    before = sorted(map(tuple, token_rollup.totals(spark, ledger).collect()), key=str)
    half = spark.read.parquet(f"{ledger}/changes").where("batch_id = 'a'").limit(1).withColumn("attempt", F.lit("0"))
    half.write.mode("append").parquet(f"{ledger}/changes")
    assert sorted(map(tuple, token_rollup.totals(spark, ledger).collect()), key=str) == before


def test_token_totals_count_all_rows_and_one_of_each_text(spark, tmp_path):
    rows = [(1, "a copy", "en", "s"), (2, "A copy", "en", "t"), (2, "A copy", "en", "t"), (3, "alone", None, None)]
    rows += [(3, "alone", None, None), (None, "no id", "en", "s"), (None, "no id", "en", "s"), (None, None, "en", "u"), (4, "", "en", "v")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    vocabulary = bpe.load_vocabulary(vocabulary_path())
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for at, (_, text, lang, source) in enumerate(rows):
        size = len(vocabulary.encode(text or ""))
        once = at in (1, 3, 5, 8)
        expected[source, lang] = [a + b for a, b in zip(expected[source, lang], (1, size, once, once * size))]
    found = token_totals(spark, str(tmp_path)).collect()
    assert {(r.source, r.lang): [r.documents, r.tokens, r.unique_documents, r.unique_tokens] for r in found} == expected


def test_encoding_in_pieces_equals_encoding_at_once(docs, rows):
    vocabulary = bpe.load_vocabulary(vocabulary_path())
    draw = random.Random(8)
    samples = ["".join(draw.choice(kind) for _ in range(400)) for kind in ("abcdeinorst", "ab1'.s ", ["é", "ß", "the", "語"])]
    for text in [*samples, " " * 300 + "x", "<|endoftext|>" * 20, "'s" * 90]:
        assert bpe.encode_text(vocabulary, text, 30) == vocabulary.encode(text)
        assert vocabulary.decode(vocabulary.encode(text)) == text
    whole = {tuple(row) for row in bpe.encode_documents(docs, vocabulary_path()).collect()}
    assert len(whole) == len(rows)
    assert {tuple(row) for row in bpe.encode_documents(docs, vocabulary_path(), 50, 200).collect()} == whole
    assert os.path.exists(vocabulary_path())


def test_license_scan(spark, no_docs):
    """Notices made up of the phrases and of a slightly changed license line."""
    lines = [
        "Text.\nReleased under the MIT License.",
        "licensed under CC-BY nc 4.0, all rights reserved",
        "GNU general\npublic license",
        None,
        "the license under which it was released",
    ]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan.scan_licenses(docs).collect()}
    assert found == {
        0: (6, 0, None, None, "", "mit"),
        1: (10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved"),
        2: (4, 1, 1, 1, "gpl", "gpl"),
        3: (0, 0, None, None, "", ""),
        4: (7, 0, None, None, "", ""),
    }
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_license_notices_across_lines(spark):
    """Usual wrappings of two notices, in the middle of made-up text, and the words of notices scattered over a long line."""
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal'
    )
    bsd = (
        " * Redistribution and use in source and binary forms, with or without\n"
        " * modification, are permitted provided that the following conditions are met:"
    )
    filler = " ".join(f"w{n}" for n in range(40))
    scattered = " ".join(f"{word} x y z" for _, notice in license_scan.NOTICES for word in notice.split())
    expected = {scattered: ""}
    for before in range(0, 40, 3):
        start = " ".join(filler.split()[:before])
        expected |= {f"{start}\n{mit}\n{filler}": "mit", f"{start} {bsd}": "bsd", f"{start} released under the terms of the MIT\nlicense": "mit"}
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(expected)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert found == dict(enumerate(expected.values()))


def test_quality_rules(spark, docs, rows, no_docs):
    draw = random.Random(6)
    good = [" ".join(f"v{draw.randint(0, 9999)}" for _ in range(60)) for _ in range(90)]
    bad = [re.sub(" ", "%% ", text) for text in good[:40]]
    labelled = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 90)) for i in range(130)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_quality(labelled, labels).where("kept").collect()}
    assert kept == set(range(90))
    for row in quality_rules.judge_quality(docs, labels.limit(0)).collect():
        words = WORD.findall(rows[row.doc_id][1] or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(again))
        assert row.kept == (len(words) >= 20 and 100 * len(again) <= 30 * len(words))
    assert quality_rules.judge_quality(no_docs, labels).count() == 0


def test_repetitive_documents_go_without_labels(spark):
    docs = spark.createDataFrame([(1, "again " * 400), (2, "short text"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()} == {2, 3}
