"""Jumps, filled gaps, similar names and incremental coverage on invented rows."""

import random
from statistics import median

from furrow.operators import coverage, names, series
from tests.rows import landing, same


def test_jumps_are_judged_by_the_series_own_spread(spark):
    steady = {2010: 10.0, 2011: 11.0, 2012: 13.0, 2015: 14.0, 2016: 60.0, 2017: 61.0}
    short = {2010: 1.0, 2011: 2.0, 2012: 900.0}
    rows = [{"id": f"{s}{y}", "short_desc": s, "year": y, "load_time": "2", "value": v} for s, known in ((None, steady), ("B", short)) for y, v in known.items()]
    rows += [{"id": "x", "year": 2013, "value": float("nan")}, {"id": "y", "year": 2014, "value": float("inf")}, {"id": "z", "year": 2016, "load_time": "1", "value": 15.0}]
    got = series.suspicious_jumps(landing(spark, rows)).select("short_desc", "year", "value", "prior_year", "prior_value", "change", "median_change", "spread")
    changes = [1.0, 2.0, 1.0, 46.0, 1.0]
    same(got, [(None, y, steady[y], p, steady[p], c, median(changes), 0.0) for y, p, c in ((2012, 2011, 2.0), (2016, 2015, 46.0))])
    assert series.suspicious_jumps(landing(spark, [])).isEmpty()


def test_only_gaps_between_known_years_are_filled(spark):
    known = {2000: 10.0, 2002: 20.0, 2013: 31.0, 2025: 0.0}  # ten missing years before 2013, eleven after it
    rows = [{"id": str(y), "short_desc": "A", "year": y, "value": v} for y, v in known.items()] + [{"id": "n", "short_desc": "A", "year": 2001}]
    got = series.gap_filled_series(landing(spark, rows)).select("year", "value", "filled")
    want = [(y, v, False) for y, v in known.items()] + [(2001, 15.0, True)] + [(2002 + i, 20.0 + i, True) for i in range(1, 11)]
    same(got, want)


def test_similar_names_equal_a_comparison_of_all(spark):
    rng = random.Random(8)
    texts = ["", " ", "CORN", "Corn", "CORN ", "CORNS", "HAY & HAYLAGE", "HAY, HAYLAGE", None]
    texts += ["".join(rng.choices("ABC &", k=rng.randrange(1, 9))) for _ in range(120)]
    table = spark.createDataFrame([(t,) for t in texts], "commodity_desc string")

    def pairs(name):
        text = f" {name.strip(' ').lower()} "
        return set(zip(text, text[1:]))

    key = lambda t: "".join(c for c in t if c not in " ,&()")
    found = {t for t in texts if t is not None}
    for limit in (0.5, 0.7, 1.0):
        want = []
        for a in found:
            for b in found:
                alike = len(pairs(a) & pairs(b)) / len(pairs(a) | pairs(b))
                if a < b and key(a) != key(b) and alike >= limit:
                    want.append((a, b, key(a), key(b), alike, texts.count(a), texts.count(b)))
        same(names.similar_names([table, table], table, limit), want)


def test_coverage_after_updates_equals_a_fresh_count(spark):
    rng = random.Random(9)
    snapshot = lambda ids: landing(spark, [
        {"id": str(i), "commodity_desc": rng.choice(["A", "B", None]), "year": rng.choice([2020, None]), "short_desc": rng.choice(["x", "y", None]), "value": rng.choice([None, 1.0])}
        for i in ids
    ])
    before = snapshot(range(60))
    stored = coverage.stored_coverage(before)
    for ids in (range(30, 90), range(0), range(5)):
        after = snapshot(ids)
        changes = coverage.coverage_changes(before, after)
        updated = coverage.update_coverage(stored, changes)
        fresh = coverage.stored_coverage(after)
        same(updated.select(*fresh.columns), [tuple(r) for r in fresh.collect()])
        report = coverage.coverage_report(stored, updated, changes).collect()
        assert all(r.n_rows == r.n_rows_before + r.n_added - r.n_removed for r in report)
        assert coverage.coverage_changes(after, after).isEmpty()
        before, stored = after, fresh
