"""The stages of the corpus pipeline, one after the other."""

import os
import random
from collections import Counter

import corpus_pipeline
from tests.llm.test_texts import WORD_TOKENIZER


def test_stages_keep_documents_without_words_and_one_row_of_each(spark, tmp_path, monkeypatch):
    pick = random.Random(10)
    texts = [" ".join(str(pick.randint(0, 10 ** 6)) for _ in range(30)) for _ in range(12)] + [None, "", " \n\t"]
    rows = [(i, t, "en", "abc"[i % 3], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[3], rows[3], rows[13]], "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    spark.createDataFrame([(i, 1, 0) for i in range(15)], "doc_id LONG, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).localCheckpoint()
        if name == "near copies":
            assert sorted(r.doc_id for r in docs.collect()) == list(range(15))
    times = Counter(r.doc_id for r in docs.collect())
    assert all(times[i] == 1 for i in (12, 13, 14)) and max(times.values()) <= 2
    if os.path.exists(WORD_TOKENIZER):
        assert Counter(r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()) == times


def test_stages_take_columns_with_names_of_their_own(spark, tmp_path):
    names = ["time", "times", "_lost", "_row", "component_id", "n_lines", "kept"]
    rows = [(i, f"line number {i} of a text\nshared line of all texts", "en", "ab"[i % 2], 50, *[f"{n}{i}" for n in names]) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, " + ", ".join(f"{n} STRING" for n in names))
    spark.createDataFrame([(0, 1, 0)], "doc_id LONG, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns, name
        assert all(r[n] == f"{n}{r.doc_id}" for r in result.collect() for n in names if n != "n_lines"), name
