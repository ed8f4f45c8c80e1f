"""Document operators against plain Python on small tables with odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from loadscope.llm import jobs
from loadscope.llm.benchmark_overlap import benchmark_overlap, without_benchmark
from loadscope.llm.curriculum_mix import in_training_order, mix_sources
from loadscope.llm.exact_copies import exact_copies
from loadscope.llm.personal_data import personal_data
from loadscope.llm.repeated_lines import without_repeated_lines
from loadscope.llm.set_join import similar_documents, similar_sets, without_similar

import numpy as np

# Extra columns with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, owner string, size string, hash string"


def _prose(rng, n):
    return " ".join("".join(rng.choice("abdeiklmnorstuy") for _ in range(rng.randint(3, 8))) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def _rows():
    rng = random.Random(3)
    passage = _prose(rng, 70)
    texts = [_prose(rng, rng.randint(5, 200)) for _ in range(40)]
    texts += [t.replace("a", "a", 1) + " end" for t in texts[:10]]  # near copies
    texts += [_prose(rng, 40) + " " + passage + " " + _prose(rng, 40) for _ in range(4)]
    texts += [None, "", " \t\n ", "one", "Two words", texts[0], texts[0].replace(" ", "  "), _prose(rng, 20_000)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "o", "z", "h") for i, t in enumerate(texts)]
    return [*rows, rows[1], (None, texts[2], None, None, None, None, None, None), (rows[3][0], "same id, other text", None, "s1", None, None, None, None)], passage


ROWS, PASSAGE = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_exact_copies(docs, none):
    groups = defaultdict(list)
    for row in ROWS:
        groups[re.sub(r"[ \t-\r]+", " ", row[1] or "")].append(row[0])
    expected = Counter()
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        for i in ids:
            expected[(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())] += 1
    assert Counter(map(tuple, exact_copies(docs).collect())) == expected
    assert exact_copies(none).count() == 0


def test_repeated_passage_is_cut_once(docs, none):
    kept = without_repeated_lines(docs)
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: r for r in kept.collect() if r["doc_id"] is not None}
    middle = PASSAGE[100:300]
    assert [i for i, r in rows.items() if middle in (r["text"] or "")] == [50]
    for i in (51, 52, 53):
        assert rows[i]["text"][:100] == ROWS[i][1][:100] and rows[i]["n_chars"] == len(rows[i]["text"])
    for i in (10, 11, 54, 55, 56, 57, 58, 61):  # clean, null, empty, short and very long texts
        assert rows[i]["text"] == ROWS[i][1] and rows[i]["owner"] == "o"
    assert 59 not in rows  # a copy loses all its text
    assert without_repeated_lines(none).count() == 0


def test_passage_repeated_in_one_document_is_cut(spark):
    rng = random.Random(5)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(10)) + "\n"
    passage = "".join(line() for _ in range(4))
    a, b, c, d = (line() for _ in range(4))
    rows = [(1, a + passage + b + passage + c), (2, d + passage), (3, passage * 3), (4, a * 9)]
    kept = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: a + passage + b + c, 2: d, 4: a}


def test_passage_is_cut_wherever_it_begins_and_in_any_script(spark):
    rng = random.Random(6)
    plain = lambda n: " ".join("".join(rng.choices("ABCDEFGH", k=6)) for _ in range(n))
    han = lambda n: "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(n))
    menu = "Home\nNews\n\nContact us\n"
    texts, left = [], {}
    for make, n, blank in [(plain, 23, " ")] * 20 + [(han, 160, "")] * 5:
        passage = make(n)
        for first in (True, False):
            before, after = make(20) + blank, make(20)
            left[len(texts)] = before + (passage + blank if first else "") + after
            texts.append(before + passage + blank + after)
    for first in (True, False):
        before, after = plain(9) + "\n", plain(9)
        left[len(texts)] = before + (menu if first else "") + after
        texts.append(before + menu + after)
    kept = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == left


def test_similar_documents(docs, none):
    sets = []
    for row in ROWS:
        w = _words((row[1] or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(ROWS)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, row in enumerate(ROWS):
        least[find(i)].append(row[0])
    expected = Counter(
        (row[0], len(sets[i]), min(k for k in least[find(i)] if k is not None)) for i, row in enumerate(ROWS)
    )
    assert Counter(map(tuple, similar_documents(docs).collect())) == expected
    assert similar_documents(none).count() == 0
    left = {r["doc_id"] for r in without_similar(docs).collect()}
    assert 0 in left and 59 not in left and 54 in left


def test_one_of_each_group_stays_though_ids_repeat_or_lack(spark):
    rng = random.Random(14)
    a, b, c, d = (_prose(rng, 60) for _ in range(4))
    rows = [
        (1, a), (2, a + " end"), (2, b),  # the other text of id 2 has no copy
        (None, c), (None, c + " end"),  # copies without an id
        (5, d), (None, d + " end"), (5, d),  # a row delivered twice
        (7, None), (8, ""), (None, None),
    ]
    left = without_similar(spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, own string, component_id string"))
    assert left.columns == ["doc_id", "text", "own", "component_id"]
    got = Counter((r["doc_id"], r["text"]) for r in left.collect())
    either = next(t for i, t in got if i is None and t)
    assert either in (c, c + " end")
    assert got == Counter([(1, a), (2, b), (None, either), (5, d), (5, d), (7, None), (8, ""), (None, None)])


def test_prefix_tree_finds_all_links():
    rng = np.random.default_rng(1)
    base = [np.unique(rng.integers(0, 400, 60).astype(np.uint64)) for _ in range(6)]
    sets = [np.setdiff1d(b, rng.choice(b, k)) for b in base for k in (0, 1, 3, 5, 8, 12)]
    got = similar_sets(sets, 80)
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                both = len(np.intersect1d(a, b))
                if 100 * both >= 80 * (len(a) + len(b) - both):
                    root[i] = root[j] = min(root[i], root[j])
    assert got.tolist() == root


def test_benchmark_overlap(spark, docs, none):
    items = [(1, PASSAGE[:150]), (2, "TWO, words!"), (3, None), (4, "..."), (5, PASSAGE[60:260])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for i in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    expected = Counter()
    for row in ROWS:
        w, hit, found = split(row[1]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        expected[(row[0], len(w), len(hit), tuple(sorted(found)))] += 1
    got = benchmark_overlap(docs, benchmark).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"]))) for r in got) == expected
    left = {r["doc_id"] for r in without_benchmark(docs, benchmark).collect()}
    assert not left & {50, 51, 52, 53, 58} and {10, 54, 55} <= left
    assert benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_overlap(none, benchmark).count() == 0


def test_mix_meets_targets(docs, none):
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(ROWS)
    total = sum(r["taken"] for r in mixed)
    assert abs(total - 1.5 * sum(len(_words(r[1])) for r in ROWS)) <= 4
    for source in {r["source"] for r in mixed}:
        rows = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 1
        assert rows[0]["target"] <= 2 * rows[0]["source_size"]
    assert all(r["taken"] <= 2 * r["size"] and r["owner"] in ("o", None) for r in mixed)
    order = [r["position"] for r in in_training_order(mix_sources(docs)).collect()]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1
    assert mix_sources(none).count() == 0


def test_personal_data(spark, none):
    # Made-up addresses and numbers.
    texts = [
        "Mail a.b@c-d.example.org_x@y.org or @z, call +1 (234) 555-0199 now", "ip 1.2.3.4.5.6.7.8 and 1.2.3.999",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "é😀 x@y.zz", None, "", "a" * 50_000, "token = \"" + "a1b2" * 10 + "\"",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in personal_data(rows).collect()}
    found = {i: [(k, (texts[i] or "")[a:b]) for k, a, b in spans if k not in ("secret", "account")] for i, spans in got.items()}
    assert found == {
        0: [("email", "a.b@c-d.example.org"), ("email", "_x@y.org"), ("phone", "+1 (234) 555-0199")],
        1: [("ip", "1.2.3.4"), ("ip", "5.6.7.8")], 2: [("card", "4111 1111 1111 1111")], 3: [("email", "x@y.zz")],
        4: [], 5: [], 6: [], 7: [],
    }
    assert personal_data(none).count() == 0


def test_jobs_read_whole_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert jobs.exact_copy_groups(spark, folder).count() == n
    assert jobs.source_mix(spark, folder).count() == n


def test_personal_data_in_texts_of_any_length(spark):
    """Runs of 200,000 digits or dots, and texts with thousands of matches, are read whole."""
    texts = ["1" * 200_000, "a@b" + ".c" * 200_000, "é me@b.org, 10.0.0.1 " * 5_000, ""]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = {r["doc_id"]: r["spans"] for r in personal_data(spark.createDataFrame([*rows, (4, None, "x")], "doc_id long, text string, spans string")).collect()}
    assert found[0] == found[3] == found[4] == []
    assert [(s["start"], s["end"]) for s in found[1]] == [(0, 400_003)]
    every = [("email", 21 * i + 2, 21 * i + 10) for i in range(5_000)] + [("ip", 21 * i + 12, 21 * i + 20) for i in range(5_000)]
    assert [(s["kind"], s["start"], s["end"]) for s in found[2]] == every


def test_personal_data_equals_plain_python(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def holds(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "card":
            odd = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(odd) % 10 == 0
        if kind == "phone":
            return 8 <= len(digits) <= 15
        return kind == "email" or all(int(part) <= 255 for part in value.split("."))

    rng = random.Random(12)
    pieces = ["1", "2", "23", ".", "@", "a", "b.c", "-", " ", "+", "(", ")", "4111 1111 1111 1111", "+44 20 7946 0958", "10.0.0.1", "é", "中"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 200))) for _ in range(200)]
    for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, texts[r["doc_id"]]) if holds(kind, m[0])]
            assert [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == kind] == want
