"""The corpus stages in order, over documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    draw = random.Random(5)
    prose = [" ".join(f"w{draw.randint(0, 5000)}" for _ in range(120)) for _ in range(40)]
    texts = [*prose, *prose[:10], *[f"{text} one more word" for text in prose[10:20]], "again and again " * 60]
    rows = [(n, text, "en", f"s{n % 3}", len(text), {"k": n}, None) for n, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, `a.b` map<string,int>, size string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, 1, 0) for n in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Copies keep the largest id, near copies the least; the mix may repeat or leave out documents.
    assert {row.doc_id for row in found} <= {*range(10, 40), *range(40, 50)}
    assert len({row.doc_id for row in found}) >= 20
    assert all(row.n_tokens > 100 and row.decoded_sha256 for row in found)
