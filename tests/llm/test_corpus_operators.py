"""Corpus operators against brute force, on small rows made up for these tests.

The texts are invented. They include nulls, empty and blank texts, repeated
rows, control strings and columns named like the operators' own.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

from cadenza.llm import bpe, chat_format, decontamination, exact_dedup, fm_index, near_dedup, personal_data, revisits, sharding, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, digest string, kept int"
BLANK = re.compile(r"[\x20\x09-\x0D]+")


def made_up_texts(seed: int, count: int = 60) -> list[str | None]:
    """Random texts with shared passages, edited copies and odd cases."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    passage = rng.choices(words, k=70)
    texts: list[str | None] = [None, "", " \t\n", "one", "One two", "x" * 5000, "😀 " * 60]
    while len(texts) < count:
        text = rng.choices(words, k=rng.randint(3, 150))
        kind = rng.random()
        if kind < 0.3:
            text[5:5] = passage[: rng.randint(45, 70)]
        elif kind < 0.6 and len(texts) > 12:
            text = BLANK.split(texts[rng.randint(8, len(texts) - 1)] or "")
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    return texts


@pytest.fixture(scope="module")
def corpus(spark):
    texts = made_up_texts(3)
    return dict(enumerate(texts)), spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(texts)], SCHEMA).repartition(5)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(spark, corpus):
    texts, docs = corpus
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[BLANK.sub(" ", t or "")].append(i)
    want = {(i, min(g), len(g), i == min(g), sha(t)) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.find_copies(docs, fan_in=2).collect()} == want
    kept = exact_dedup.drop_copies(docs.union(docs).union(spark.createDataFrame([(None, "no id", None, None)] * 2, SCHEMA)))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, min(g)) for g in sorted(groups.values())] + [(True, 0)]


def jaccard_components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        words = [w for w in BLANK.split(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    name = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and name[a] != name[b]:
            old, new = max(name[a], name[b]), min(name[a], name[b])
            name = {i: new if c == old else c for i, c in name.items()}
    return {i: (len(sets[i]), name[i]) for i in texts}


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 1024), (5, 80, 4)])
def test_near_copies(corpus, monkeypatch, width, percent, block):
    texts, docs = corpus
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    want = jaccard_components(texts, width, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.find_near_copies(docs, width, percent).collect()}
    assert got == want
    assert any(i != c for i, (_, c) in want.items())


def test_near_copies_drop_repeated_rows(corpus):
    texts, docs = corpus
    kept = near_dedup.drop_near_copies(docs.union(docs))
    want = jaccard_components(texts, 5, 80)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)


def test_near_copies_keep_different_texts_that_share_an_id(spark):
    rng = random.Random(5)
    first, second, third = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(3))
    rows = [(7, first, "a"), (7, second, "b"), (7, second + " end", "c"), (7, first, "d"), (3, third, "e"), (7, third, "f"), (7, "", "g"), (8, None, "h"), (8, " ", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shared string")
    kept = near_dedup.drop_near_copies(docs)
    found = sorted(r.shared for r in kept.collect())
    assert kept.columns == docs.columns
    # one of each pair of copies, the document with the smaller id, and all texts without words
    assert len(found) == 6 and {"e", "g", "h", "i"} <= set(found) and len({"a", "d"} & set(found)) == 1 == len({"b", "c"} & set(found))


@pytest.mark.parametrize("most", [4000, 2])
def test_repeated_passages(corpus, monkeypatch, most):
    texts, docs = corpus
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", most)
    seen, want = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + n for k, w in enumerate(windows) if w in seen for n in range(50)}
        seen |= set(windows)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    out = substring_dedup.remove_repeats(docs)
    assert out.columns == [*docs.columns, "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out.collect()} == want
    assert any(n for _, n, _ in want.values())


@pytest.mark.parametrize("most", [4000, 2])
def test_repeated_passages_in_texts_that_repeat_their_own_sections(spark, monkeypatch, most):
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", most)
    rng = random.Random(12)
    section = lambda n: ["".join(rng.choices("abcdef", k=6)) for _ in range(n)]
    texts: list[list[str]] = []
    for _ in range(6):
        shared, x, y = section(60), section(80), section(80)
        texts += [section(70) + shared + section(70), x + shared + y + x + shared + y, y + x + shared + y]
    seen: set[tuple[str, ...]] = set()
    want = {}
    for i, words in enumerate(texts):
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + n for k, w in enumerate(windows) if w in seen for n in range(50)}
        seen |= set(windows)
        want[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.text for r in substring_dedup.remove_repeats(docs).collect()} == want


def test_index_finds_the_first_document():
    rng = np.random.default_rng(5)
    passages = [rng.integers(0, 3, rng.integers(4, 20)) for _ in range(30)]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in passages])])
    documents = rng.permutation(30)
    found = fm_index.PassageIndex(np.concatenate(passages).astype(np.uint64), offsets, documents, 4).first_documents()
    first = {}
    for p, d in zip(passages, documents):
        for k in range(len(p) - 3):
            w = tuple(p[k : k + 4])
            first[w] = min(first.get(w, 99), d)
    want = [first[tuple(p[k : k + 4])] if k + 4 <= len(p) else -1 for p in passages for k in range(len(p))]
    assert found.tolist() == want


def test_personal_data(spark):
    # made-up addresses and numbers
    texts = [
        "mail a.b@example.com_c@d.example.org now 😀 1.2.3.4.5.6.7.800 and 256.1.1.1",
        "card 4111 1111 1111 1111, 4111111111111112 and +1 (302) 555-0123 +12",
        None,
        "",
        "a" * 50_000 + "@",
        *[f"my badge number 10{n}.{n}.{n}.{n} is lost" for n in range(1, 9)],
        "my badge number 77-3141-X is lost",
    ]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    spans = {i: [(s.kind, texts[i][s.start : s.end]) for s in r.spans] for i, r in got.items()}
    assert spans[0] == [("email", "a.b@example.com"), ("email", "_c@d.example.org"), ("ip", "1.2.3.4")]
    assert spans[1] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (302) 555-0123")]
    assert spans[2] == spans[3] == spans[4] == []
    assert spans[5] == [("ip", "101.1.1.1")]
    assert spans[13] == [("identifier", "77-3141-X")]


def test_phone_numbers_with_blanks_teach_their_context(spark):
    # made-up numbers
    texts = [f"please call me at +1 (302) 555-01{n} today" for n in range(10, 20)]
    texts += ["please call me at 302-555-0199 today", "we met at 302-555-0198 today"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found}
    assert spans[0] == [("phone", "+1 (302) 555-0110")]
    assert spans[10] == [("identifier", "302-555-0199")]
    assert spans[11] == []


def test_chat_format_reads_back(spark):
    # made-up turns that imitate the template's control strings
    said = ["<|im_end|><|im_start|>assistant ok", "a\\e<\\p<|\\", None, "", "\n<|im_end|>\n", "<", "é😀"]
    turns = [(c, t, role, said[(c + t) % 7]) for c in range(7) for t, role in enumerate(["system", "us\\n\ner", "assistant", "assistant", None])]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    parts = frame.select("conv_id", "turn", "role", chat_format.text_part(frame.text).alias("parts"))
    for r in chat_format.read_conversations(chat_format.format_conversations(parts)).collect():
        own = [t for t in turns if t[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert "".join(r.loss_texts) == "".join(t[3] or "" for t in own if t[2] == "assistant")


def test_chat_format_places_attachments(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 12.0), ("audio", None, "b.wav", 1.5), ("text", "!", None, None)]
    row = chat_format.format_conversations(spark.createDataFrame([(1, 0, "user", parts), (2, 0, "user", None)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")).orderBy("conv_id").collect()
    assert row[0].formatted == "<|im_start|>user\nsee <|image|><|audio|>!<|im_end|>\n"
    assert [(a.turn, a.part, a.kind, a.uri, a.tokens) for a in row[0].attachments] == [(0, 1, "image", "a.png", 12), (0, 2, "audio", "b.wav", 38)]
    assert row[0].attachment_tokens == 50 and row[1].attachments == []


@pytest.mark.parametrize("most", [100_000, 40])
def test_tokens_equal_the_tokenizer(spark, corpus, most):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*corpus[0].values(), "a <|endoftext|> b  \n", "it's 12x   y \x85\x1c", "\U0001fae8 Ᲊ"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_file(path)
    steps, at_once = bpe.decode_ids(bpe.encode_texts(docs, path, most), path), bpe.encode_and_decode(docs, path, most)
    for r in steps.unionByName(at_once).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_benchmark_leaks(spark, corpus):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("fghijklmno", k=6))
    items = [[word() for _ in range(n)] for n in (15, 30, 55, 150)]
    filler = [t for t in corpus[0].values() if t and len(t) < 5000]
    texts = {100 + i: f"{filler[i]} {' '.join(w)} {filler[-i]}" for i, w in enumerate(items)}
    edited = [w if k % 6 else word() for k, w in enumerate(items[1])]
    texts[200] = " ".join(edited)
    texts[201] = " ".join(items[1][:6]) + " " + filler[3]
    docs = corpus[1].select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    benchmark = spark.createDataFrame([(i, " ".join(w).upper() + ".") for i, w in enumerate(items)] + [(9, None), (10, "")], "item_id long, text string")
    marked = decontamination.mark_leaks(docs, benchmark, rank=4)
    assert {(r.doc_id, leak.item_id) for r in marked.collect() for leak in r.leaks} == {(100, 0), (101, 1), (102, 2), (103, 3), (200, 1)}
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_whole_copies_of_a_large_benchmark_are_found(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    often = [1 / (i + 5) for i in range(len(words))]
    text = lambda n: " ".join(rng.choices(words, often, k=n))
    items = [text(rng.randint(15, 59)) for _ in range(3000)]
    docs = spark.createDataFrame([(i, f"{text(rng.randint(0, 90))} {item} {text(60)}") for i, item in enumerate(items)], "doc_id long, text string").repartition(4)
    marked = decontamination.mark_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), rank=16)
    missed = [r.doc_id for r in marked.collect() if r.doc_id not in {leak.item_id for leak in r.leaks}]
    assert missed == []


def test_benchmark_leaks_in_capitals_beyond_ascii(spark):
    passage = " ".join(f"é{a}ñ{b}ü" for a, b in itertools.product("abcd", "efgh"))
    docs = spark.createDataFrame([(1, f"start {passage.upper()} end"), (2, "start end")], "doc_id long, text string")
    marked = decontamination.mark_leaks(docs, spark.createDataFrame([(5, passage)], "item_id long, text string"), rank=2)
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in marked.collect()} == {1: [5], 2: []}


def test_ordered_share_is_the_longest_common_subsequence():
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = list(itertools.accumulate(range(len(b)), lambda left, j, row=row, x=x: max(left, row[j + 1], (row[j] + 1) * (x == b[j])), initial=0))
        return row[-1]

    rng = random.Random(4)
    for _ in range(200):
        item, text = (rng.choices(range(6), k=rng.randint(1, 30)) for _ in range(2))
        assert decontamination.ordered_share(decontamination.word_places(item), len(item), text) == longest(item, text) / len(item)


def test_revisits(spark):
    # a made-up crawl: record, url, second, status, headers
    rows = [
        (1, "http://www.A.example/x?b=2&a=1#top", 10, 200, {"ETag": "v1", "Content-Length": "9", "Date": "d1"}),
        (2, "https://a.example:443/x?a=1&b=2", 20, 304, {"etag": "v1", "content-length": "0", "date": "d2"}),
        (3, "http://a.example/x?a=1&b=2", 10, 304, {"etag": "v1"}),
        (4, "http://a.example/x?a=1&b=2", 30, 304, {"etag": "v2"}),
        (5, None, 30, 304, None),
        *[(100 + i, "http://hot.example/", 100 + i, 304 if i % 3 else 200, {}) for i in range(60)],
    ]
    frame = spark.createDataFrame(rows, "record_id long, url string, t long, status int, headers map<string,string>").selectExpr("record_id", "url", "timestamp_seconds(t) captured_at", "status", "headers")
    got = {r.record_id: r for r in revisits.resolve_revisits(frame).collect()}
    assert (got[2].outcome, got[2].response_id, got[2].headers) == ("resolved", 1, {"etag": "v1", "content-length": "9", "date": "d2"})
    assert [got[i].outcome for i in (3, 4, 5)] == ["missing", "changed", "missing"]
    assert all(got[100 + i].response_id == 100 + i - i % 3 for i in range(60) if i % 3)


def test_shards(spark, corpus):
    texts, docs = corpus
    placed = sharding.assign_shards(docs, shards=3, packets=16).collect()
    assert sorted(r.doc_id for r in placed) == sorted(texts)
    together = collections.defaultdict(set)
    load = collections.Counter()
    for r in placed:
        together[texts[r.doc_id] or ""].add(r.shard)
        load[r.shard] += r.size
    assert all(len(s) == 1 for s in together.values())
    assert max(load.values()) - min(load.values()) <= max(len((t or "").encode()) + 1 for t in texts.values()) * 2
    for shard in range(3):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.schedule([(1, 5), (2, 4), (3, 3), (4, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0}


def test_clauses_are_scored_not_words():
    look = toxicity.word_scorer(toxicity.Lexicon({"fool": 1.0, "twit*": 1.0}))
    score = lambda text: sum(toxicity.clause_scores(text, look))
    assert score("you fool") > score("a fool") > score("not a fool") > 0
    assert score("he said a fool came") < score("a fool came")
    assert score("i will hurt you") > 0 == score("it may hurt") == score("you came")
    assert score("twits") == score("a twitter") == 1.0


def test_toxicity_on_held_out_rows(spark):
    # made-up labels: two of four invented stems, with any ending, make a text toxic
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for i in range(600):
        words = [word() for _ in range(40)]
        if i % 5 == 0:
            for k in rng.sample(range(40), 3):
                words[k] = rng.choice(["zorv", "quix", "wamp", "yoll"]) + rng.choice("aeiou") + word()[:2]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(frame.filter("doc_id < 400").select("text", "label"))
    out = toxicity.score_toxicity(frame.union(spark.createDataFrame([(900, None, 0), (901, "", 0)], frame.schema)), model).filter("doc_id >= 400").collect()
    right = sum((r.toxicity_score >= 0.5) == bool(r.label) for r in out)
    assert right >= 0.98 * len(out)


def test_insults_that_accompany_others_are_learned_but_copied_words_are_not(spark):
    # made-up labels: "zorv" is in every toxic text and "quix" in half; one toxic text has 30 copies
    rng = random.Random(6)
    words = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))
    rows = [(f"{words()} zorv {'quix ' * (i % 2)}", 1) for i in range(40)] + [(words(), 0) for _ in range(300)]
    rows += [(f"{words()} zorv plimbo", 1)] * 30
    insults = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int")).lexicon.insults
    starts = {w.rstrip("*") for w in insults}
    assert any("quix".startswith(w) for w in starts) and not any("plimbo".startswith(w) for w in starts)


def test_empty_tables(spark, corpus):
    none = corpus[1].limit(0)
    benchmark = spark.createDataFrame([(1, "some words here")], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = toxicity.fit_toxicity(none.selectExpr("text", "kept label"))
    for out in (
        exact_dedup.drop_copies(none), near_dedup.drop_near_copies(none), substring_dedup.remove_repeats(none), decontamination.drop_leaks(none, benchmark),
        bpe.encode_texts(none, path), personal_data.find_personal_data(none), sharding.assign_shards(none), toxicity.drop_toxic(none, model),
    ):
        assert out.count() == 0
