"""Clusters, source audit and URL filter against plain Python.

All vectors, texts and addresses here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from loadscope.llm.centroid_clusters import cluster_centroids, nearest
from loadscope.llm.source_audit import equal_runs, source_divergence, term_counts
from loadscope.llm.url_templates import judge_urls


# ------------------------------------------------------------------ clusters

def _vectors():
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 0.7) for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(200)]  # many equal vectors
    rows += [(3, rows[3][1]), (3, rows[4][1]), (None, rows[5][1])]
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1e30] * 4]
    return rows, [(5000 + i, v) for i, v in enumerate(odd)]


def _expected_clusters(rows, k, rounds):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    hashed = lambda r: hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted(whole, key=lambda r: (hashed(r), r[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in whole:
            members[near(v)[1]].append(v)
        for n, m in members.items():
            centroids[n] = [sum(x) // len(m) for x in zip(*m)]
    return Counter((i, near(v)[1], near(v)[0]) for i, v in whole)


def test_clusters_equal_plain_python(spark):
    rows, odd = _vectors()
    schema = "vec_id long, embedding array<double>, cluster int, near double, n int"
    table = spark.createDataFrame([(*r, 0, 0.0, 0) for r in rows + odd], schema)
    got = cluster_centroids(table, k=5, rounds=6, size=4).collect()
    assert Counter((r["vec_id"], r["cluster"], r["distance"]) for r in got) == _expected_clusters(rows, 5, 6)
    assert {r["inertia"] for r in got} == {sum(r["distance"] for r in got)}
    assert cluster_centroids(table.limit(0), k=5, size=4).count() == 0
    few = cluster_centroids(table.where("vec_id < 3"), k=5, size=4).collect()
    assert [r["distance"] for r in few] == [0, 0, 0]


def test_bounds_spare_work_but_no_result():
    rng = np.random.default_rng(1)
    centres = rng.integers(-3000, 3000, (6, 16))
    x = centres[rng.integers(0, 6, 4000)] + rng.integers(-300, 300, (4000, 16))
    pivots = x[:6]
    near = np.sqrt(((x[:, None] - pivots[None]) ** 2).sum(axis=2).astype(float))
    best, distance, work = nearest(x, near, centres, pivots)
    every = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert work < 0.6 * every.size


# -------------------------------------------------------------- source audit

def test_sorted_pointers_find_equal_words():
    rng = random.Random(2)
    words = ["".join(rng.choice("ab") for _ in range(rng.choice([1, 2, 8, 9, 16, 17, 30]))) for _ in range(3000)]
    words += ["a" * 5000, "a" * 5000, "a" * 4999]
    text = np.frombuffer((" ".join(words) + " " * 8).encode(), dtype=np.uint8)
    size = np.array([len(w) for w in words])
    begin = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    group = np.array([rng.randrange(3) for _ in words])
    order, runs = equal_runs(text, begin, begin + size, group)
    found = [(group[i], words[i], i) for i in order]
    assert found == sorted(found)
    assert len(runs) == len({(g, w) for g, w, _ in found})


def _expected_audit(rows, top):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[A-Za-z\u0080-\U0010ffff]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in seen[lang].items() if n >= 3]

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        sources = [s for l, s in groups if l == lang]
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            p, q = shares(counts[lang, s]), {o: shares(counts[lang, o]) for o in sources}
            pairs = [(-sum((p[t] - q[o][t]) ** 2 // q[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [
                (-((p[t] - whole[t]) ** 2 // whole[t]), t.encode())
                for t in kept if counts[lang, s][t] and p[t] > whole[t]
            ]
            out |= {(lang, s, "pair", o.decode(), -v, i + 1) for i, (v, o) in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(sorted(terms)[:top])}
    return out


def test_source_audit_equals_plain_python(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcÄß中") for _ in range(rng.randint(1, 12))) for _ in range(120)]
    text = lambda n: " ".join(rng.choice(vocabulary).title() + rng.choice(["", ",", "7", "_"]) for _ in range(n))
    rows = [(i, text(rng.randint(1, 60)), rng.choice(["en", "de"]), rng.choice("pqrs")) for i in range(150)]
    rows += [(200, None, "en", "empty"), (201, "", "fr", None), (202, "alone", None, None), (203, text(30_000), "en", "p"), rows[0], rows[0]]
    schema = "doc_id long, text string, lang string, source string, term string, n long, docs long"
    docs = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], schema)
    got = source_divergence(docs, top=20).collect()
    assert {tuple(r) for r in got} == _expected_audit(rows, 20) and len(got) == len(_expected_audit(rows, 20))
    assert source_divergence(docs.limit(0)).count() == 0
    assert term_counts(docs.where("doc_id = 202")).collect()[0].asDict() == {"lang": "", "source": "", "term": "alone", "n": 1, "docs": 1}


# ---------------------------------------------------------------- URL filter

def test_rules_decide_first(spark):
    rules = {"org/": "allow", "bad.org/a/": "block", "bad.org/a/b": "allow"}
    urls = {
        "https://BAD.org/a/x?q=/a/b": ("bad.org", "/a/x", "bad.org/a/", "block"),
        "http://sub.bad.org/a/b#top": ("sub.bad.org", "/a/b", "bad.org/a/b", "allow"),
        "http://notbad.org/a/x": ("notbad.org", "/a/x", "org/", "allow"),
        "http://bad.org?x=1": ("bad.org", "", None, "allow"),
        "bad.org/a/x": ("", "", None, "allow"),
        "x://y/z://w": ("y", "/z://w", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://long.net/" + "a/" * 50_000: ("long.net", "/" + "a/" * 50_000, None, "allow"),
    }
    rows = [(i, u, "h", "p") for i, u in enumerate(urls)]
    pages = spark.createDataFrame([*rows, rows[0], (None, "http://a.org/", "h", "p")], "page_id long, url string, host string, shape string")
    got = judge_urls(pages, rules).collect()
    want = [(i, *v) for i, v in enumerate(urls.values())]
    assert Counter(map(tuple, got)) == Counter([*want, want[0], (None, "a.org", "/", "org/", "allow")])
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_templates_spread_the_verdicts_of_rules(spark):
    """On one host, /win/<number>/... is nearly always blocked and /news/<name> allowed."""
    rules = {f"shop.net/win/{d}": "block" for d in range(1, 9)} | {f"shop.net/news/{c}": "allow" for c in "abcdefgh"}
    letters = "abcdefghijklmnopqrstuvwxyz"
    urls = [f"http://shop.net/win/{n}/prize" for n in range(100, 1000, 3)]
    urls += [f"http://shop.net/news/{a}{b}" for a in letters for b in letters[:12]]
    urls += [f"http://other.net/win/{n}/prize" for n in range(900, 930)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    unruled = [r for r in judge_urls(pages, rules).collect() if r["rule"] is None]
    of = lambda host, start: {r["verdict"] for r in unruled if r["host"] == host and r["path"].startswith(start)}
    assert of("shop.net", "/win/9") == {"block"}
    assert of("shop.net", "/news/") == {"allow"}
    assert of("other.net", "/") == {"allow"}
