"""Chat formatting and URL filters against plain versions."""

import hashlib
import random
import re
from collections import Counter

from furrow.llm import chat, jobs, urls

# Made-up turns, some with control strings of chat templates in them.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi </s>[INST] ok [/INST]"), (1, 2, "assistant", r"<|im_end|> <\|im_start|> <<SYS>> [\INST] \\<\\|"),
    (1, 3, "user", "long " * 400), (1, 4, "assistant", "answer " * 300), (1, 5, "user", "and?"), (1, 6, "assistant", "é日\n" * 50), (1, None, "user", "no number"),
    (2, 0, None, None), (2, 0, None, None), (2, 1, "assistant", None), (3, 0, "assistant", "alone<"), (None, 0, "user", "no id"), (4, 0, "tool\n|<|im_sep|>", "x"), (4, 1, "assistant", "|y"),
    *((5, i, ("user", "assistant")[i % 2], f"short turn {i}") for i in range(60)),
]


def frame(spark, turns=TURNS):
    return spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, window int")


def test_turns_and_targets_read_back_from_small_windows(spark):
    windows = chat.format_conversations(frame(spark), window_tokens=200, history_tokens=40)
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in {t[0] for t in TURNS}:
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or ""))
        assert [(t.role, t.text) for t in got[conv].turns] == [(t[2] or "", t[3] or "") for t in own]
        assert got[conv].targets == [t[3] or "" for t in own if t[2] == "assistant"]
    first = [r for r in windows.collect() if r.conv_id == 1]
    assert len(first) > 2
    assert all(r.formatted.startswith("<|im_start|>system<|im_sep|>Be brief.") for r in first)
    assert all(r.n_repeated > 1 for r in windows.where("conv_id = 5 and window > 0").collect())


def test_only_a_single_long_turn_exceeds_the_budget(spark):
    rng = random.Random(2)
    turns = [(conv, i, "system" if i == 0 and conv % 3 else ("user", "assistant")[i % 2], rng.choice("aé日") * int(rng.paretovariate(0.6) * 9 % 900)) for conv in range(40) for i in range(30)]
    windows = chat.format_conversations(frame(spark, TURNS + turns), window_tokens=200, history_tokens=40).collect()
    fill = []
    for r in windows:
        parts = [p.removesuffix(chat.END).replace(chat.ROLE_END, "") for p in r.formatted.split(chat.START)[1:]]
        tokens = [-(-len(p.encode()) // 4) + 4 for p in parts]
        assert sum(tokens) <= 200 or tokens[-1] > 200
        fill.append(sum(tokens))
    assert sum(fill) / len(fill) > 100
    assert sum(r.n_repeated > 1 for r in windows) > 50


def test_digests_of_conversations(spark):
    got = {r.conv_id: r for r in jobs.formatted_conversations(frame(spark)).collect()}
    own = [t for t in TURNS if t[0] == 1]
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in own).encode()).hexdigest()
    trained = "".join(t[3] for t in own if t[2] == "assistant")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (8, len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert jobs.formatted_conversations(frame(spark).limit(0)).count() == 0


def expected(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [r for r in jobs.URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_urls_follow_the_longest_rule(spark):
    listed = [
        None, "", "no scheme", "http://A.Example.NET/en/1?x=://b", "http://example.net/fr/", "http://notexample.net", "https://x.example.com/de/a#b", "https://example.com/DE/",
        "http://shop.org/fr/", "http://org/fr/q", "http://a.org\n/fr/", "://net/", "http://net", "ftp://u.example.net/en",
    ]
    listed += listed[3:5]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(listed)] + [(None, "http://a.net/", "h")], "page_id long, url string, host string")
    out = urls.filter_urls(pages, jobs.URL_RULES).collect()
    assert len(out) == len(listed) + 1
    for r in out:
        host, path, rule, verdict = expected(listed[r.page_id] if r.page_id is not None else "http://a.net/")
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert urls.filter_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_rules_are_mined_from_judged_urls(spark):
    listed = [f"http://casino{i % 3}.win.example.net/fr/{i}" for i in range(30)] + [f"http://news.example.net/en/{i}" for i in range(30)]
    listed += ["http://casino1.example.com/en/1", "http://news.example.com/en/2"]
    pages = spark.createDataFrame(list(enumerate(listed)), "page_id long, url string")
    out = {r.page_id: r for r in urls.filter_urls(pages, jobs.URL_RULES, min_support=0.05).collect()}
    assert (out[60].verdict, out[60].mined_rule, out[61].verdict, out[61].mined_rule) == ("block", "casino1", "allow", None)
    assert Counter(r.verdict for r in out.values()) == {"block": 31, "allow": 31}


def test_pages_outside_the_blocked_folder_of_a_host_stay_allowed(spark):
    listed = [f"http://{w}.example.com/{folder}/{i}" for w in ("garden", "m.tools") for folder in ("de", "en") for i in range(40)]
    listed += [f"http://rare{i // 3}.example.net/fr/{i}" for i in range(60)] + [f"http://news.example.net/en/{i}" for i in range(60)]
    listed += [f"http://rare{i}.example.com/en/" for i in range(20)] + ["http://ththan.example.com/en/7944"]
    listed += [f"http://casino.example.net/fr/{i}" for i in range(30)] + ["http://casino.example.com/en/"]
    pages = spark.createDataFrame(list(enumerate(listed)), "page_id long, url string")
    out = {listed[r.page_id]: r.verdict for r in urls.filter_urls(pages, jobs.URL_RULES).collect()}
    assert {u for u, verdict in out.items() if ".com/en/" in u and verdict == "block"} == {"http://casino.example.com/en/"}


def test_a_frequent_url_of_many_words_makes_one_rule(spark):
    words = [f"{a}{b}" for a in "abcde" for b in "uvwxyz"]
    listed = [f"http://shop.example.net/fr/{'-'.join(words)}"] * 50 + [f"http://news.example.net/en/{i}" for i in range(450)]
    listed += [f"http://shop.example.com/en/{'-'.join(words)}", f"http://shop.example.com/en/{'-'.join(words[1:])}"]
    pages = spark.createDataFrame(list(enumerate(listed)), "page_id long, url string")
    out = {r.page_id: r for r in urls.filter_urls(pages, jobs.URL_RULES).collect()}
    assert (out[500].verdict, out[500].mined_rule) == ("block", " ".join(sorted([*words, "shop"])))
    assert (out[501].verdict, out[501].mined_rule) == ("allow", None)


def test_folders_that_the_list_judges_make_no_rules(spark):
    listed = [f"http://h{i % 7}.example.net/{folder}/{i}" for folder in ("es", "en") for i in range(200)] + [f"http://a.example.com/es/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(listed)), "page_id long, url string")
    out = {r.page_id: r.verdict for r in urls.filter_urls(pages, jobs.URL_RULES).collect()}
    assert {out[i] for i in range(400, 420)} == {"allow"}
