"""SimHash, components and embedding duplicates against all-pairs versions."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from furrow.llm import embeddings, simhash
from furrow.llm.components import connected_components


def smallest_reachable(ids, linked):
    of = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(of[a], of[b])
            if of[a] != low or of[b] != low:
                of[a] = of[b] = low
                changed = True
    return of


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == smallest_reachable({x for p in real for x in p}, real)


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def plain_fingerprint(text, shingle=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_every_pair_within_the_radius_shares_a_mask():
    rng, masks = random.Random(1), simhash.covering_masks(4)
    assert len(masks) == 31
    for _ in range(3000):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & ((1 << 64) - 1) & flips == 0 for m in masks)


@pytest.mark.parametrize("direct_limit", [8192, 3])
def test_fingerprint_links_reach_what_all_pairs_reach(spark, direct_limit):
    rng = random.Random(2)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            prints.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4, direct_limit)
    got = dict(connected_components(links, "a", "b").collect())
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4]
    want = smallest_reachable(signed, near)
    assert {p: got.get(p, p) for p in signed} == want


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(5, "A b\tC d e"), (2, "a B c D E"), (9, None), (3, ""), (7, " \n"), (11, long), (12, long.replace("word7 ", "other ")), (None, "a b c d e"), (4, "Ä b"), (11, long)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, print string, component_id long")
    out = [tuple(r) for r in simhash.near_duplicates(docs, "doc_id", "text", 4, 4).collect()]
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    assert sorted((i or -1, f) for i, f, _ in out) == sorted((i or -1, f"{plain_fingerprint(t):016x}") for i, t in rows)
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = smallest_reachable(prints, near)
    assert all(c == want[i] for i, _, c in out if i is not None)
    assert simhash.near_duplicates(docs.limit(0), "doc_id", "text", 4, 4).count() == 0


def cosine_truth(rows, least=0.9):
    fine = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    near = [(a, b) for a in fine for b in fine if a < b and len(fine[a]) == len(fine[b]) and fine[a] @ fine[b] / np.linalg.norm(fine[a]) / np.linalg.norm(fine[b]) >= least]
    return near, smallest_reachable([i for i, _ in rows], near)


@pytest.mark.parametrize("block", [2048, 5])
def test_tight_groups_of_vectors_are_linked_and_counted_once(spark, block):
    rng = np.random.default_rng(3)
    rows = []
    for size in (1, 2, 25, 9):
        centre = rng.standard_normal(32)
        rows += [(centre + 0.1 * rng.standard_normal(32)).tolist() for _ in range(size)]
    rows += [rows[3], rows[3], [0.0] * 32, None, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [1.0, 2.0], []]
    rows = list(enumerate(rows))
    near, component = cosine_truth(rows)
    out = embeddings.near_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, id int"), "vec_id", "embedding", block=block)
    got = {r.vec_id: r for r in out.collect()}
    assert {i: r.component_id for i, r in got.items()} == component
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in p for p in near) for i, _ in rows}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_recall_close_to_the_threshold(spark):
    rng = np.random.default_rng(4)
    a = rng.standard_normal((1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal(a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.905 * a + np.sqrt(1 - 0.905**2) * side
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([a, b]))]
    out = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = out.where("n_links > 0").count() / len(rows)
    assert found >= 0.97
    assert out.where(F.col("n_links") > 1).count() == 0
