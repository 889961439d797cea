"""Quality rules against brute force and on held-out labels, on texts made up for these tests."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from cadenza.llm import quality_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str) -> tuple[int, ...]:
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_counts_of_whole_texts(spark):
    rng = random.Random(1)
    texts = [None, "", "\n\n", " \n", "one", "a a a a", "a\na\n a\na", "\na b c\r\na b c\r\n", "é# é# é#|é# é# é#", "last\nlast", "x" * 400_000, "a b\n" * 3000]
    for _ in range(120):
        text = "".join(rng.choice(["a", "b", "é", "😀", "#", "a b c", "a b c\n", " ", "\t", "\n", "\n\n"]) for _ in range(rng.randint(0, 60)))
        texts.append(text)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] * 2, "doc_id long, text string, n_words string").repartition(3)
    rows = quality_rules.score_quality(docs, np.zeros(64)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.text == texts[row.doc_id] and row.quality_score == 0
        assert tuple(row[c] for c in quality_rules.COUNTS) == counts(row.text or ""), repr(row.text)


def test_verdicts_on_held_out_labels(spark, tmp_path):
    # made-up labels: bad texts put marks or other endings on words that good texts use as well
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    rows, good = [], {}
    for i in range(900):
        good[i] = i % 4 > 0
        spoil = [lambda w: w, lambda w: w + "&&&", lambda w: w.upper() + "!!"][0 if good[i] else 1 + i % 8 // 4]
        rows.append((i, " ".join(spoil(w) for w in rng.choices(stems, k=rng.randint(60, 200)))))
    rows += [(900, None), (901, ""), (902, "short text"), (903, "again and " * 60)]
    labels = [(i, int(g)) for i, g in good.items() if i % 3] + [(None, 1), (1, None), (5000, 0)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if r.base_failed} == {900, 901, 902, 903} and not any(found[i].kept for i in range(900, 904))
    fresh = [i for i in good if i % 3 == 0]
    assert sum(found[i].kept == good[i] for i in fresh) >= 0.99 * len(fresh)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words " * 40)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for frame in (docs, docs.limit(0)):
        known = quality_rules.labelled(frame, labels)
        ratios = quality_rules.fit_quality(frame, known)
        scored = quality_rules.score_quality(frame, ratios)
        assert not ratios.any() and quality_rules.choose_threshold(scored, known) == float("-inf")
        assert scored.count() == frame.count()


def test_every_labelled_document_counts(spark):
    ids = spark.range(250_000).withColumnRenamed("id", "doc_id")
    known = quality_rules.labelled(ids, ids.selectExpr("doc_id", "int(doc_id % 2) as quality"))
    assert known.count() == 250_000
    assert known.filter("training").count() + known.filter("not training").count() == 250_000
