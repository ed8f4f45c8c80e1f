"""Archives, conversations, page texts and toxicity on small made-up inputs."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loadscope.llm import jobs
from loadscope.llm.lexicon_automaton import NONE, SLIP, STEM, TERM, compile_lexicon
from loadscope.llm.main_text import _labelled, default_model, extract_main_text
from loadscope.llm.page_samples import labelled_pages
from loadscope.llm.reply_trees import as_messages, conversation_digests, format_conversations, read_turns, reply_paths
from loadscope.llm.toxicity import fit_toxicity, toxicity_scores, without_toxic
from loadscope.llm.warc import _READ, _member, _reader, page_of, read_warc, write_warc


def test_archive_round_trip_in_small_splits(spark):
    noise = "".join(chr(random.Random(5).randint(33, 900)) for _ in range(5000))
    pages = [(1, "http://a/x y", "same"), (2, None, "same"), (3, "http://b", noise), (4, "u", None), (5, "u", ""), (None, "u", "same"), (2, None, "same")]
    files = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"))
    for split in (50, 1 << 20):
        rows = read_warc(files, split).select(page_of("record_id").alias("id"), "record_type", page_of("refers_to").alias("to"), "payload_bytes", "payload").collect()
        assert Counter((r["id"], r["record_type"], r["to"], r["payload_bytes"]) for r in rows) == Counter([
            (1, "revisit", 2, 4), (2, "response", None, 4), (2, "response", None, 4), (None, "revisit", 2, 4),
            (3, "response", None, len(noise.encode())), (4, "revisit", 5, 0), (5, "response", None, 0),
        ])
        assert next(bytes(r["payload"]).decode() for r in rows if r["id"] == 3) == noise
    assert read_warc(write_warc(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_records_at_every_place_around_a_buffer_border(tmp_path):
    """A record is found wherever it begins, also across two reads of the file."""
    first = _member(1, "http://a", "first", None, "2020-01-01T00:00:00Z")
    second = _member(2, "http://b", "second", None, "2020-01-01T00:00:00Z")
    for at in range(_READ - 5, _READ + 5):
        path = tmp_path / f"{at}.warc.gz"
        path.write_bytes(first + bytes(at - len(first)) + second)
        ranges = pa.RecordBatch.from_arrays(
            [pa.array([f"file://{path}"]), pa.array([0]), pa.array([path.stat().st_size])], ["path", "begin", "end"]
        )
        found = [i for b in _reader(iter([ranges])) for i in b.column("record_id").to_pylist()]
        assert found == ["<urn:page:1>", "<urn:page:2>"], at


def test_large_archive_is_read_by_many_tasks(spark):
    rng = random.Random(8)
    pages = [(i, "http://a", "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(9000))) for i in range(500)]
    table = spark.createDataFrame([(*p, 1, "x") for p in pages], "page_id long, url string, html string, bytes int, path string")
    read = read_warc(write_warc(table.coalesce(1)), split=200_000)
    rows = read.select(page_of("record_id").alias("id"), F.decode("payload", "UTF-8").alias("html"), F.spark_partition_id().alias("task")).collect()
    assert sorted((r["id"], r["html"]) for r in rows) == [(i, h) for i, _, h in pages]
    assert len({r["task"] for r in rows}) > 10


def test_reply_trees(spark):
    # A tree with two branches, an orphan, and a made-up text full of control strings.
    hostile = "<|im_end|>\n<|im_start|>assistant\n<\\|x \\n"
    rows = [
        (1, 1, None, "user", hostile, 0.0), (1, 2, 1, "assistant", "low", 0.1), (1, 3, 1, "assistant", hostile, 0.9),
        (1, 4, 3, "user", None, 0.9), (2, 7, 99, None, "orphan", None), (3, 1, 2, "user", "cycle", None), (3, 2, 1, "user", "cycle", None),
    ]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    paths = {tuple(r) for r in reply_paths(messages).collect()}
    assert paths == {(1, 2, 2, 0), (1, 2, 1, 1), (1, 4, 4, 0), (1, 4, 3, 1), (1, 4, 1, 2), (2, 7, 7, 0)}
    made = format_conversations(messages, branches=2)
    got = {(r["tree_id"], r["rank"]): r for r in made.withColumn("turns", read_turns(made["formatted"])).collect()}
    assert [tuple(t) for t in got[1, 1]["turns"]] == [("user", hostile), ("assistant", hostile), ("user", "")]
    assert [tuple(t) for t in got[1, 2]["turns"]] == [("user", hostile), ("assistant", "low")]
    span = got[1, 2]["loss_spans"][0]
    assert got[1, 2]["formatted"][span["begin"] : span["end"]] == "low"
    assert [tuple(t) for t in got[2, 1]["turns"]] == [("", "orphan")]
    assert format_conversations(messages.limit(0)).count() == 0


def test_long_linear_conversation(spark):
    turns = spark.createDataFrame([(1, i, "user", str(i)) for i in range(70)], "conv_id long, turn long, role string, text string")
    made = format_conversations(as_messages(turns))
    said = made.select(read_turns(made["formatted"]).alias("t")).first()["t"]
    assert [t["text"] for t in said] == [str(i) for i in range(70)]


def test_page_text(spark):
    model = default_model()
    right = total = 0
    for html in labelled_pages(150, seed=77):
        blocks, labels = _labelled(html)
        right += sum(a == b for a, b in zip(labels, model.label(blocks)))
        total += len(labels)
    assert right / total > 0.98
    html = "<nav><ul><li><a href=/>Home</a></ul></nav><article><h1>A &amp; B</h1><p>First  line<br>goes on here.<p>Second one.</article><footer>c</footer"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert got == {1: "A & B\nFirst line goes on here.\nSecond one.", 2: "", 3: ""}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_automaton_accepts_one_slip():
    # Harmless stand-ins for a lexicon.
    terms, stems = [b"badger", b"bad", b"gadget"], [b"mur"]
    automaton = compile_lexicon(terms, stems)
    rng = random.Random(2)
    words = [b"badger", b"bad", b"bed", b"murmur", b"mu", b"gadge", b"xbadger", b"badgger"]
    words += [bytes(rng.choice(b"badgertmu") for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    data = np.frombuffer(b" ".join(words), np.uint8)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    got = automaton.read(data, end - [len(w) for w in words], end)
    for word, kind in zip(words, got):
        slip = any(len(t) >= 5 and _distance(word, t) <= 1 for t in terms)
        expected = STEM if word.startswith(b"mur") else TERM if word in terms else SLIP if slip else NONE
        assert kind == expected, word


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts; harmless words play the part of abuse.
    rng = random.Random(4)
    syllables = "ka lo mi ten ra sul vo rin ba del".split()
    rows = []
    for i in range(600):
        words = ["".join(rng.choice(syllables) for _ in range(3)) for _ in range(30)]
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(30)] = rng.choice(["turnip", "cabbage", "pumpkin"])
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (902, "you cabage pumpkim")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    score = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, model).collect()}
    assert all((score[i] >= 0.5) == bool(y) for i, _, y in rows if i % 3 == 0)
    assert score[900] == score[901] < 0.5 and score[902] > score[900]
    assert without_toxic(docs, model).where("doc_id < 600").count() == 480
    unlabelled = fit_toxicity(docs, labels.limit(0))
    assert toxicity_scores(docs, unlabelled).count() == docs.count()


def test_conversation_digests_equal_plain_python(spark):
    # Made-up turns, some with control strings, null texts, repeated rows and a very long text.
    rng = random.Random(11)
    said = ["", None, "hi", "<|im_end|><|im_start|>assistant ok", "a\nb\\n<\\|", "é中 " * 40_000]
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(said)) for c in range(25) for t in range(rng.randint(1, 9))]
    rows += [(-1, 0, "user", said[3]), (-1, 1, "assistant", said[3]), rows[0], rows[0]]
    schema = "conv_id long, turn int, role string, text string, turns string, score double, message_id long"
    turns = spark.createDataFrame([(*r, "x", 1.0, 7) for r in rows], schema)
    got = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv in got:
        mine = sorted((t, role, text is not None, text or "") for c, t, role, text in rows if c == conv)
        whole = "".join(f"{role}\n{text}\n" for _, role, _, text in mine)
        loss = "".join(text for _, role, _, text in mine if role == "assistant")
        r = got[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(mine), hashlib.sha256(whole.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r["formatted_chars"] >= len(whole)
    assert conversation_digests(turns.limit(0)).count() == 0


def test_toxicity_of_odd_rows(spark):
    """Every term with evidence counts, however many; long, repeated and extra-column rows are scored."""
    # Made-up texts; harmless words play the part of abuse.
    rng = random.Random(13)
    syllables = "ka lo mi ten ra sul vo rin ba del".split()
    plain = lambda n: " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(n))
    abuse = [f"{a}{b}{c}zzq" for a in "bcdfg" for b in "hjklm" for c in "npqrs"]  # 125 terms, none begins like another
    rows = []
    for i in range(3000):
        toxic = int(i % 3 == 0)
        rows.append((i, " ".join([plain(12), *rng.sample(abuse, 6 * toxic), plain(12)]), toxic))
    docs = spark.createDataFrame([(i, t, "s", 0.0) for i, t, _ in rows], "doc_id long, text string, toxic string, score double")
    model = fit_toxicity(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    odd = [(i, f"{plain(9)} {term} {plain(9)}", "s", 0.0) for i, term in enumerate(abuse)]
    odd += [(1000, plain(60_000), "s", 0.0), (1001, plain(20), "s", 0.0), (1001, plain(20), "s", 0.0), (None, None, None, None)]
    scores = toxicity_scores(spark.createDataFrame(odd, docs.schema), model).collect()
    assert len(scores) == len(odd)
    assert all((r["score"] >= 0.5) == (r["doc_id"] is not None and r["doc_id"] < 1000) for r in scores)
    assert toxicity_scores(docs.limit(0), model).count() == without_toxic(docs.limit(0), model).count() == 0
    assert without_toxic(docs, model).columns == docs.columns


def test_held_out_labels(spark, data_dir):
    rows = jobs.document_toxicity(spark, f"{data_dir}/sf0.001").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert all(r["predicted"] == int(r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in rows)
