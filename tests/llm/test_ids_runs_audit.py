"""Token id files, repeated words and filter audits against plain versions, odd rows included."""

import hashlib
import os
import random
import zlib
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from furrow.llm import audit, jobs, rangecoder, runs, tokenids


def test_blocks_give_back_their_ids():
    rng = np.random.default_rng(3)
    for i in range(400):
        ids = rng.integers(0, int(rng.choice([1, 2, 40, 50_000, rangecoder.MAX_ALPHABET])), rng.integers(0, 900))
        ids = np.concatenate([ids, ids[: len(ids) // 2], np.repeat(ids[:3], 50)])
        assert (rangecoder.decode_block(rangecoder.encode_block(ids, int(rng.integers(1, 40)))) == ids).all(), i


def test_repeated_ids_take_less_room_and_damage_is_noticed():
    ids = np.tile(np.random.default_rng(1).integers(0, 40_000, 300), 400)
    block = rangecoder.encode_block(ids)
    assert len(block) < len(ids) * 0.7
    for at in (5, 12, len(block) // 2, len(block) - 40):
        damaged = bytearray(block)
        damaged[at] ^= 1
        with pytest.raises(rangecoder.DamagedBlock):
            rangecoder.decode_block(bytes(damaged))
    with pytest.raises(rangecoder.DamagedBlock):
        rangecoder.decode_block(block[:-2])
    with pytest.raises(ValueError):
        rangecoder.encode_block(np.array([rangecoder.MAX_ALPHABET]))


# Made-up texts: case, accents, marks without a letter, control characters and special tokens.
TEXTS = [
    None, "", " ", "\n\n", "Plain words, twice. Plain words, twice.", "I'M it'S o'\n're \t x\x0b\x1c y z", "éáB ́ a",
    "ΑΣ Σ İI K", "日本 12 3.5?! \"quoted\"", "<|endoftext|> A<|ENDOFTEXT|> a<|endoftext|>b", "x" * 5_000, "Long " * 3_000,
]


def word_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_FILE)


def test_word_by_word_ids_are_those_of_whole_texts():
    plain = Tokenizer.from_file(word_file())
    encoder = tokenids.WordEncoder(plain.to_str(), known_words=10)
    for _ in range(2):  # the second time all words are known, or just forgotten
        assert [i.tolist() for i in encoder.encode(TEXTS)] == [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_plain_words_are_encoded_by_the_model_alone():
    plain = Tokenizer.from_file(word_file())
    encoder = tokenids.WordEncoder(plain.to_str())
    encoder.tokenizer = None  # what normalises and splits any text, several times slower
    words = "Élan, CAFÉ. übergroß!! straße*** naïve)"
    assert [i.tolist() for i in encoder.encode([words] * 2)] == [plain.encode(words, add_special_tokens=False).ids] * 2


def test_id_files_keep_order_and_odd_rows(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(int(i), rng.integers(0, 900, rng.integers(0, 60)).astype("<u4").tobytes(), "x") for i in rng.permutation(300)]
    rows += [(None, b"\x07\0\0\0", "y"), (4, rows[0][1], "y"), (4, rows[0][1], "y"), (5, None, None), (-3, b"\x01\0\0\0" * 3_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, ids binary, shard string")
    tokenids.write_ids(docs, str(tmp_path / "ids"))
    got = sorted(tokenids.read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: (r.start, r.doc_id is not None, r.doc_id or 0, len(r.ids)))
    assert [r.doc_id for r in got] == sorted((i for i, _, _ in rows), key=lambda i: (i is not None, i or 0))
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in got) == sorted((i or 0, p) for i, p in ((i, p or b"") for i, p, _ in rows))
    assert [r.start for r in got] == [sum(len(r.ids) // 4 for r in got[:i]) for i in range(len(got))]
    tokenids.write_ids(docs.limit(0), str(tmp_path / "none"))
    assert tokenids.read_ids(spark, str(tmp_path / "none")).collect() == []


def test_texts_are_encoded_where_their_ids_are_compressed(spark, tmp_path):
    docs = spark.createDataFrame([(i, None if i == 3 else "ab" * i) for i in range(600)], "doc_id long, text string")
    tokenids.write_ids(docs, str(tmp_path / "ids"), column="text", encode=lambda texts: [("?" if t is None else t).encode("utf-32-le") for t in texts])
    got = {r.doc_id: bytes(r.ids).decode("utf-32-le") for r in tokenids.read_ids(spark, str(tmp_path / "ids")).collect()}
    assert got == {i: "?" if i == 3 else "ab" * i for i in range(600)}


def test_long_documents_and_many_blocks():
    import pandas as pd

    sizes = [3, tokenids.BLOCK_IDS + 5, 0, 7, tokenids.BLOCK_IDS - 7, 1]
    frame = pd.DataFrame({"shard": 2, "doc": range(len(sizes)), "packed": [np.full(n, i, "<u4").tobytes() for i, n in enumerate(sizes)]})
    blocks = pd.concat(tokenids._to_blocks(iter([frame[:2], frame[2:]])))
    assert [list(d) for d in blocks["docs"]] == [[0, 1], [2, 3, 4], [5]]
    read = pd.concat(tokenids._from_blocks(iter([blocks])))
    assert read["start"].tolist() == (np.cumsum(sizes) - sizes).tolist()
    assert read["ids"].tolist() == frame["packed"].tolist()


def test_stored_ids_are_the_end_marked_ids_of_every_text(spark, tmp_path):
    plain = Tokenizer.from_file(word_file())
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    want, start = [], 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, jobs.stored_token_ids(spark, str(tmp_path)).collect())) == want


def plain_runs(words, repeats=runs.MIN_REPEATS):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= repeats * period and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(6)):
        block = rng.choices("abcdefghi"[: rng.choice([1, 2, 3, 9])], k=rng.randrange(1, 8))
        words += (block * rng.randrange(1, 9))[: rng.randrange(1, 50)]
    return words


def test_every_run_is_found():
    rng = random.Random(4)
    for _ in range(1500):
        words = repetitive(rng)
        numbers = [ord(w) for w in words]
        assert runs.runs_of(numbers) == plain_runs(words)
        assert runs.runs_of(numbers, 2) == plain_runs(words, 2)


def test_runs_of_odd_texts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "a " * 5, "a " * 6, "A a " * 9, "é é é é é é", "x y " * 8, "w " * 20_000]
    texts += [rng.choice([" ", "\n", " \t"]).join(repetitive(rng)) for _ in range(150)] + ["a " * 6]
    rows = [(i % 150, t) for i, t in enumerate(texts)]
    got = jobs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = []
    for i, text in rows:
        words = (text or "").encode().split()
        found = [r for r in plain_runs(words) if r[1] >= 6] if len(words) < 20_000 else [(0, 20_000, 1)]
        gone = {j for s, n, p in found for j in range(s + p, s + n)}
        best = max(found, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in found)
        left = b" ".join(w for j, w in enumerate(words) if j not in gone)
        want.append((i, len(found), *best, best[1] and 1000 * best[1] // best[2], hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert jobs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_steps_equal_filters_applied_one_after_the_other(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["en", "de", None]), *(rng.choice([True, False, False, None]) for _ in range(5))) for _ in range(400)]
    got = audit.filter_steps(spark.createDataFrame(rows, "mask string, A boolean, B boolean, C boolean, D boolean, good boolean"), "mask", "ABCD", ["good"])
    want = []
    for part in ("en", "de", None):
        mine = [r[1:] for r in rows if r[0] == part]
        removed_by = dict.fromkeys("ABCD", 0)
        steps = []
        for order in permutations("ABCD"):
            left = mine
            for step, name in enumerate(order):
                fails = lambda r, f=name: bool(r["ABCD".index(f)])
                gone, left = [r for r in left if fails(r)], [r for r in left if not fails(r)]
                removed_by[name] += len(gone)
                unique = sum(fails(r) and sum(map(bool, r[:4])) == 1 for r in mine)
                steps.append((name, part, "".join(order), step + 1, len(left), len(gone), sum(map(fails, mine)) - len(gone), unique, sum(bool(r[4]) for r in gone)))
        want += [(*s[1:], removed_by[s[0]]) for s in steps]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_filter_audit_of_odd_documents(spark, tmp_path):
    good = " ".join(f"w{i}" for i in range(120))
    # Made-up texts; number 9 stands first although it comes last, and two rows lack an id.
    docs = [(9, good, "en"), (2, good, "en"), (None, good, "en"), (3, None, None), (4, "", ""), (5, good.upper(), "de"), (6, "a b " * 60 + "#", "de"), (None, "", "de")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(9, 1, 1), (3, 0, 1), (5, 1, None)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = jobs.filter_interactions(spark, str(tmp_path)).collect()
    assert len(rows) == 3 * 600
    at = {(r.part, r.filter_order, r.step): r for r in rows}
    first = {(part, name): at[part, name + "".join(sorted(set("ABCDE") - {name})), 1] for part in ("", "de", "en") for name in "ABCDE"}
    assert {k: r.removed for k, r in first.items() if r.removed} == {("en", "E"): 1, ("", "A"): 2, ("", "E"): 1, ("de", "A"): 1, ("de", "B"): 1, ("de", "C"): 1, ("de", "D"): 1}
    assert (first["en", "E"].good_lost, first["en", "E"].toxic_lost, first["en", "E"].shapley) == (1, 1, 120)
    assert (first["", "A"].toxic_lost, first["", "E"].unique_fails, at["", "AEBCD", 2].redundant) == (1, 0, 1)
