"""Field dependencies and frequent values against plain counts on invented rows."""

import random
import time
from collections import Counter, defaultdict
from itertools import combinations

from furrow.operators import dependencies, profiling
from furrow.schema import OBSERVATION_FIELDS, STAGED_SCHEMA
from tests.rows import same


def exceptions(rows, own, dependent):
    groups = defaultdict(Counter)
    for r in rows:
        groups[tuple(r[f] for f in own)][r[dependent]] += 1
    return sum(g.total() - max(g.values()) for g in groups.values())


def test_dependencies_equal_a_count_of_every_set(spark):
    rng = random.Random(3)
    fields = ["f", "e", "d", "c", "b", "a", "x"]
    rows = []
    for i in range(600):
        a, b = rng.choice(["", None, "1", "2"]), rng.choice("pqrs")
        rows.append({"a": a, "b": b, "c": f"{a}{b}", "d": rng.choice("mn"), "e": "same" if i % 150 else None, "f": "always", "x": f"{a}-{b == 'p'}" if i % 100 else "odd"})
    frame = spark.createDataFrame([tuple(r[f] for f in fields) for r in rows] + [(None,) * 7], ", ".join(f"{f} string" for f in fields))
    for share in (0.0, 0.01, 0.2):
        want, determined = [], defaultdict(list)
        for own in [s for n in range(3) for s in combinations(sorted(fields), n)]:
            for d in fields:
                n = exceptions(rows, own, d)
                if d not in own and n <= share * len(rows) and not any(set(s) < set(own) for s in determined[d]):
                    determined[d].append(own)
                    want.append((", ".join(own), d, n))
        same(dependencies.field_dependencies(frame, share, fields), want)
    assert dependencies.field_dependencies(frame.limit(0), 0.01, fields).isEmpty()


def test_shuffled_groups_do_not_stay_on_disk(spark):
    stored = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    rows = spark.createDataFrame([(str(i % 7), str(i % 5), str(i % 3)) for i in range(200)], "a string, b string, c string")
    before = stored()
    dependencies.field_dependencies(rows, 0.01, ["a", "b", "c"])
    # Files are removed in the background.
    until = time.time() + 10
    while stored() > before and time.time() < until:
        time.sleep(0.1)
    assert stored() <= before


def test_frequent_values_keep_their_error_bounds(spark):
    rng = random.Random(4)
    value = lambda i: rng.choice(["", " ", "A", "a"]) if i % 3 else None if i % 2 else str(rng.paretovariate(0.3))[:3]
    rows = [{"value_text": value(i), "year": str(i), "freq_desc": "ANNUAL" if i % 90 == 0 else None} for i in range(20_000)]
    rows += [{}] * 500
    staged = spark.createDataFrame([tuple(r.get(c) for c in STAGED_SCHEMA.names) for r in rows], STAGED_SCHEMA).repartition(5)
    n = 20_000
    exact = Counter((f, r[f]) for r in rows for f in OBSERVATION_FIELDS if r.get(f) is not None)
    # Rows without a year are the placeholders.
    got = {(r.field, r.value): r.approx_rows for r in profiling.frequent_field_values(staged).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(exact[k] - c) <= 0.005 * n for k, c in got.items())
    assert ("freq_desc", "ANNUAL") in got
    assert profiling.frequent_field_values(staged.limit(0)).isEmpty()
