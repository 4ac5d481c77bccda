"""Operators on texts against plain versions, with rows that are odd on purpose."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from furrow.llm import bpe, jobs, licenses, mixing, quality, repeats, search
from furrow.llm.storage import materialize
from furrow.llm.suffixes import repeated_starts


def repeated(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    return [[i + length <= len(t) and seen[t[i : i + length]] > 1 for i in range(len(t))] for t in texts]


def test_suffix_array_finds_repeated_strings():
    rng = random.Random(0)
    for _ in range(150):
        length, letters = rng.randrange(8, 25), "abc"[: rng.randrange(1, 4)]
        texts = ["".join(rng.choices(letters, k=rng.randrange(50))).encode() for _ in range(rng.randrange(1, 7))]
        texts += [texts[0] + b"x" * 30]
        found = repeated_starts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), length)
        assert found.tolist() == [x for t in repeated(texts, length) for x in t]


def corpus(rng):
    passage = "".join(rng.choices("abcdefghij é\n", k=700))
    texts = [None, "", "short", "a" * 500, "a" * 199, "b" * 200, "b" * 200, passage[:199], passage[:200]]
    for _ in range(25):
        own = "".join(rng.choices("klmnopq ü", k=rng.randrange(600)))
        at, n = rng.randrange(300), rng.randrange(150, 400)
        texts.append(own[:250] + passage[at : at + n] + own[250:])
    return [(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "y"), (None, passage, "z")]


@pytest.mark.parametrize("array_bytes", [repeats.ARRAY_BYTES, 1000])
def test_repeats_are_removed_to_the_byte(spark, array_bytes, monkeypatch):
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (repeats.LENGTH, array_bytes))
    rows = corpus(random.Random(5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    octets = [(t or "").encode() for _, t, _ in rows]
    want = []
    for text, starts in zip(octets, repeated(octets, 200), strict=True):
        gone = {j for i, r in enumerate(starts) if r for j in range(i, i + 200)}
        want.append(bytes(c for i, c in enumerate(text) if i not in gone))
    got = repeats.remove_repeats(docs, "doc_id", "text").collect()
    assert Counter((r.doc_id, r.spans, bytes(r.repeats.kept)) for r in got) == Counter((i, x, k) for (i, _, x), k in zip(rows, want, strict=True))
    assert all(sum(b - a for a, b in zip(r.repeats.first, r.repeats.after, strict=True)) == len((r.text or "").encode()) - len(r.repeats.kept) for r in got)
    assert repeats.remove_repeats(docs.limit(0), "doc_id", "text").count() == 0


def test_repeats_of_a_table_with_columns_of_the_same_names(spark):
    rows = [(1, "a" * 200, 5, 6, 7), (2, "b" + "a" * 200, 8, 9, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Repeats int, _id int, _spans int")
    cut = repeats.remove_repeats(docs, "doc_id", "text", result="cut").collect()
    assert sorted((r.doc_id, r.text, r.Repeats, r._id, r._spans, bytes(r.cut.kept)) for r in cut) == [(*rows[0], b""), (*rows[1], b"b")]
    assert repeats.remove_repeats(docs, "doc_id", "text").columns == ["doc_id", "text", "_id", "_spans", "repeats"]


def test_anchors_do_not_depend_on_how_long_texts_are_cut(monkeypatch):
    rng = np.random.default_rng(6)
    text = rng.integers(97, 123, 50_000).astype(np.uint8).tobytes()
    whole = repeats.anchors(np.frombuffer(text, np.uint8), np.array([len(text)]))
    monkeypatch.setattr(repeats, "PART_BYTES", 9_000)
    starts = {}
    for _, offsets, parts in repeats._parts([text], 200):
        for offset, part in zip(offsets, parts, strict=True):
            first, last, anchor, _ = repeats.anchors(np.frombuffer(part, np.uint8), np.array([len(part)]))
            starts |= {i + offset: h for a, b, h in zip(first, last, anchor, strict=True) for i in range(a, b + 1)}
    assert starts == {i: h for a, b, h in zip(*whole[:3], strict=True) for i in range(a, b + 1)}


def test_token_ids_are_those_of_the_library_and_decode_exactly(spark):
    folder = os.environ["TOKENIZER_DIR"]
    codec = bpe.Codec(spark, os.path.join(folder, jobs.RANK_FILE))
    rng = random.Random(7)
    texts = [None, "", " ", "<|endoftext|>", "a" * 3000, " " * 3000, "naïve  café  x\x1c y\n\n ", "日本語" * 900, "".join(rng.choices("ab 'st\n\t1!é ", k=200_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    out = docs.select("id", codec.encode(docs.text).alias("ids"), codec.decode(codec.encode(docs.text)).alias("back")).collect()
    encoding = bpe._encoding(open(os.path.join(folder, jobs.RANK_FILE), "rb").read())
    assert isinstance(encoding, tiktoken.Encoding)
    for row in out:
        text = texts[row.id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
    assert "".join(bpe.safe_parts(texts[-1], 50)) == texts[-1]


def test_very_long_runs_of_blanks_are_encoded_as_the_pattern_takes_them():
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE), "rb").read()
    encoding = bpe._encoding(ranks)
    blanks = lambda n: "".join(random.Random(n).choices(" \n\t\u3000", k=n))
    for n in (bpe.PART_CHARS - 1, bpe.PART_CHARS, bpe.PART_CHARS + 1):
        for text in (blanks(n), f"{blanks(n)}a b", f"a{blanks(n)}'s", f"x \x1c{blanks(n)} y{blanks(n)}\n1", f"a{blanks(n)} "):
            assert np.frombuffer(bpe.encode_text(text, ranks), "<u4").tolist() == encoding.encode_ordinary(text)
    for blank in " \n":
        text = f"a{blank * 2_000_000}b"
        assert encoding.decode_bytes(np.frombuffer(bpe.encode_text(text, ranks), "<u4").tolist()) == text.encode()


def test_targets_follow_weights_up_to_the_limit():
    sizes = {"a": 100, "b": 100, None: 1000, "c": 0}
    targets = mixing.source_targets(sizes, mixing.repeating_weights(list(sizes)), 1800, 2)
    assert targets == {"a": 200, "b": 200, "c": 0, None: 1400}
    assert mixing.repeating_weights(["b", None, "B", "é"]) == {"B": 5, "b": 2, "é": 1, None: 5}


def test_mix_takes_each_source_to_the_word_and_no_document_too_often(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(rng.randrange(400))), rng.choice(["s", "s", "t", None])) for i in range(60)]
    rows += [(3, None, "s"), (4, "", "u"), (5, "one two", "v"), (5, "one two", "v")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    packed, pieces, sizes, targets = jobs.mix_sources(docs)
    taken = Counter()
    per_doc = Counter()
    for p in pieces.collect():
        taken[p.source] += p.n_words
        per_doc[p.source, p.start] += p.n_words
    assert all(taken[s] == round(targets[s]) for s in sizes)
    for r in packed.where("size > 0").collect():
        assert per_doc[r.source, r.start] <= 2 * r["size"]
    mixed = mixing.mixed_documents(docs, pieces, "doc_id", "text")
    assert mixed.columns == docs.columns
    words = Counter(w for r in mixed.collect() for w in r.text.split())
    assert sum(n for w, n in words.items() if w.startswith("w")) == sum(taken[s] for s in ("s", "t", None))
    again = jobs.mix_sources(docs)[1]
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, pieces.collect()))
    assert jobs.mix_sources(docs.limit(0))[1].count() == 0


def test_shards_add_up_and_vary():
    drawn = mixing.draw_shards([5000, 100, 0, 2300], 500, seed=1)
    assert drawn.sum(axis=0).tolist() == [5000, 100, 0, 2300]
    assert set(drawn.sum(axis=1)[:-1]) == {500}
    assert len(set(drawn[:, 0])) > 3


def test_quality_scores_of_held_out_documents(spark, data_root):
    scored = jobs.scored_documents(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert sum(r.predicted for r in good) / len(good) > 0.99
    assert sum(1 - r.predicted for r in bad) / len(bad) > 0.9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "Some words."), (4, "x" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    assert [r[0] for r in docs.select(model.score(docs.text)).collect()] == pytest.approx([1e-6] * 4)
    assert quality.fit(docs.limit(0), labels.limit(0)).prior == 0.5


def test_license_notices_and_phrases(spark):
    rows = [
        (1, "Text. Licensed under CC BY-NC 4.0. More cc by."), (2, "This work is licensed under the GNU General Public License, version 2."),
        (3, "Released under the MIT License."), (4, "mit und all rights. Reserved"), (5, None), (6, "general public"), (7, "Licensed under the\nApache License, Version 2.0."), (None, ""),
    ]
    out = licenses.scan_licenses(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int"), "doc_id", "text").collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in out}
    assert got == {
        1: (11, 2, 3, 9, "cc-by", "cc-by,cc-by-nc"), 2: (12, 1, 7, 7, "gpl", "gpl"), 3: (5, 0, None, None, "", "mit"), 4: (5, 1, 2, 2, "reserved", "reserved"),
        5: (0, 0, None, None, "", ""), 6: (2, 0, None, None, "", ""), 7: (8, 0, None, None, "", "apache"), None: (0, 0, None, None, "", ""),
    }
    assert all(0 <= r.score <= 1 for r in out)


def test_shortened_notice_is_found_without_its_rarest_words():
    text = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    words = licenses.words_of(text)
    for n in (1, 50):
        labels, share = licenses.NoticeIndex(dict.fromkeys(words, n), 10_000).scan(words, set(words))
        assert labels == {"mit"}
        assert 0.6 < share < 0.8


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 70)
    monkeypatch.setattr(search, "QUERY_BLOCK", 5)
    monkeypatch.setattr(search, "DENSE_WORDS", 20)
    rng = random.Random(9)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(120)))) for i in range(300)] + [(300, None), (301, "")]
    rows += [(302, rows[0][1]), (303, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = search.search(docs, docs.where("doc_id % 20 = 0"), "doc_id", "text", "doc_id", "text", k=7).collect()
    counts = {i: Counter((t or "").split()) for i, t in rows}
    df = Counter(w for c in counts.values() for w in c)
    idf = {w: np.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    mean = sum(sum(c.values()) for c in counts.values()) / len(rows)
    for query in range(0, 301, 20):
        scores = {i: sum(idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in counts[query] if c[w]) for i, c in counts.items()}
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:7]
        own = sorted((r["rank"], r.doc_id, r.score) for r in got if r.query_id == query)
        assert [x[2] for x in own] == pytest.approx([-s for s, _ in best])
        assert {x[1] for x in own if x[2] > own[-1][2] + 1e-9} == {i for s, i in best if -s > -best[-1][0] + 1e-9}


def test_search_stores_documents_and_queries_once(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(search, "materialize", lambda df, name: stored.setdefault(name, materialize(df, name)))
    monkeypatch.setattr(search, "SHARD_DOCS", 7)
    monkeypatch.setattr(search, "QUERY_BLOCK", 3)
    docs = spark.createDataFrame([(i, f"all w{i % 9}") for i in range(100)], "doc_id long, text string")
    found = search.search(docs, docs.where("doc_id % 5 = 0"), "doc_id", "text", "doc_id", "text", k=2)
    assert found.count() == 20 * 2
    assert stored["shards"].count() > 7 and stored["queries"].count() > 5
    assert sum(len(r.doc_ids) // 8 for r in stored["shards"].collect()) == 100
    assert sum(len(r.query_ids) // 8 for r in stored["queries"].collect()) == 20


def test_each_shard_is_handed_to_a_task_once(spark):
    shards = spark.createDataFrame([(b"s%d" % i,) for i in range(6)], "words binary").coalesce(2)
    blocks = spark.createDataFrame([(i, b"q") for i in range(5)], "block long, weights binary").coalesce(1)
    pairs = search.pair_up(shards, blocks).collect()
    assert [r.block for r in pairs] == list(range(5)) * 6
    assert [r.words is not None for r in pairs] == [r.opens for r in pairs] == [True, False, False, False, False] * 6
    assert {bytes(r.words) for r in pairs if r.opens} == {b"s%d" % i for i in range(6)}


def test_digest_columns_of_the_round_trip(spark, data_root):
    row = jobs.bpe_round_trip(spark, f"{data_root}/sf0.001").where("doc_id = 1").first()
    text = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("doc_id = 1").first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
