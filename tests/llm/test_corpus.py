"""Stages of the corpus pipeline on rows that are odd on purpose."""

import random

import corpus_pipeline


def words(seed, n=80):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(5000)], k=n))


def test_one_row_of_repeated_documents_survives_both_stages(spark):
    rows = [(1, words(1)), (1, words(1)), (2, words(2)), (None, words(2)), (None, words(3)), (None, words(3)), (4, words(4)), (5, words(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.cut_repeats(spark, corpus_pipeline.drop_near_duplicates(spark, docs, ""), "").collect()
    assert sorted(((r.doc_id or 0), r.text) for r in left) == [(0, words(3)), (1, words(1)), (2, words(2)), (4, words(4))]


def test_cuts_take_divided_characters_and_no_others(spark):
    # Made-up texts: "é" and "ĩ" share their last byte, "日" and "旦" their first two.
    same = words(5, 60)
    docs = spark.createDataFrame([(1, f"a\ufffdb é{same}日 end"), (2, f"c\ufffd ĩ{same}旦\ufffd")], "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert left == {1: "a\ufffdb  end", 2: "c\ufffd \ufffd"}
