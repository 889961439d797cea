"""Toxicity scores from a weighted finite-state grammar over clauses.

Four small transducers read the same clause: one lowers what follows a
reporting verb, one lowers what follows a negation, one raises an insult that
has a person as its target, and one turns a threatening verb with a target into
a hit. Their composition is a single table that scores a whole clause, so a
word counts by the clause it stands in. The insult words and stems come from
labelled documents; the grammar's other words are parameters.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.frames import append_columns, save_step, table

INSULT, THREAT, TARGET, NEGATION, REPORT = "ihtnr"
TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
END = frozenset(".!?;\n")
#: Labelled rows that a model is fitted on, at most.
MAX_ROWS = 16_000

#: arcs: (state, symbol) -> (next state, factor on the symbol's weight); a missing arc keeps the state at factor 1.
Transducer = dict[tuple[int, str], tuple[int, float]]
REPORTED: Transducer = {(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.5), (1, THREAT): (1, 0.5), (1, TARGET): (1, 0.5)}
NEGATED: Transducer = {(0, NEGATION): (1, 1.0), (1, NEGATION): (0, 1.0), (1, INSULT): (0, 0.5), (1, THREAT): (0, 0.2)}
AIMED: Transducer = {(0, TARGET): (1, 1.0), (1, INSULT): (0, 1.5)}
THREATENED: Transducer = {(0, TARGET): (0, 0.0), (0, THREAT): (1, 0.0), (1, THREAT): (1, 0.0), (1, TARGET): (0, 1.0)}


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """One transducer that runs all `parts` side by side: factors multiply."""
    start = (0,) * len(parts)
    table_, todo = {}, [start]
    while todo:
        state = todo.pop()
        for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT):
            if (state, symbol) in table_:
                continue
            steps = [part.get((s, symbol), (s, 1.0)) for s, part in zip(state, parts)]
            after = tuple(s for s, _ in steps)
            table_[state, symbol] = (after, math.prod(f for _, f in steps))
            todo.append(after)
    return table_


GRAMMAR = compose(REPORTED, NEGATED, AIMED, THREATENED)


@dataclass(frozen=True)
class Lexicon:
    """Words of each class. An insult ending in `*` is a stem; `insults` maps each to its weight."""

    insults: dict[str, float] = field(default_factory=dict)
    threats: frozenset[str] = frozenset({"kill", "hurt", "destroy", "beat", "burn", "shoot", "stab", "strangle"})
    targets: frozenset[str] = frozenset({"you", "your", "youre", "he", "she", "they", "him", "her", "them", "these", "those"})
    negations: frozenset[str] = frozenset({"not", "never", "no", "isn", "aren", "wasn", "don", "nobody"})
    reports: frozenset[str] = frozenset({"said", "says", "wrote", "writes", "called", "claimed", "quoted", "reported"})

    def symbols(self) -> dict[str, tuple[str, float]]:
        groups = ((REPORT, self.reports), (NEGATION, self.negations), (TARGET, self.targets), (THREAT, self.threats))
        plain = {w: (s, 1.0) for s, words in groups for w in words}
        return plain | {w: (INSULT, v) for w, v in self.insults.items() if not w.endswith("*")}


def word_scorer(lexicon: Lexicon):
    """A function from a lower-case word to its (symbol, weight), or None."""
    words = lexicon.symbols()
    stems = {w[:-1]: v for w, v in lexicon.insults.items() if w.endswith("*")}
    lengths = sorted({len(s) for s in stems})

    @lru_cache(1 << 17)
    def look(word: str) -> tuple[str, float] | None:
        found = words.get(word)
        if found is None:
            for n in lengths:
                if word[:n] in stems:
                    return INSULT, stems[word[:n]]
        return found

    return look


def clause_scores(text: str, look) -> list[float]:
    """Weight of each clause of `text` that has a hit."""
    scores, total, state = [], 0.0, (0,) * 4
    for token in TOKEN.findall(text.lower()):
        if token in END:
            if total:
                scores.append(total)
            total, state = 0.0, (0,) * 4
        elif hit := look(token):
            state, factor = GRAMMAR[state, hit[0]]
            if hit[0] in (INSULT, THREAT, TARGET):
                total += factor * hit[1]
    return scores + [total] * (total > 0)


def features(text: str | None, look) -> tuple[float, float, float]:
    """What the final score weighs: all clauses together, the worst clause, and their share of the length."""
    scores = clause_scores(text, look) if text else []
    if not scores:
        return 0.0, 0.0, 0.0
    return math.log1p(sum(scores)), math.log1p(max(scores)), sum(scores) / (10 + len(text) / 100)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...]

    def score(self, text: str | None, look) -> float:
        z = self.weights[0] + sum(w * x for w, x in zip(self.weights[1:], features(text, look)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _stems(text: str | None, shortest: int, longest: int) -> set[str]:
    words = {w for w in TOKEN.findall((text or "").lower()) if w not in END}
    return words | {f"{w[:n]}*" for w in words for n in range(shortest, min(longest, len(w) - 1) + 1)}


def _marks(text: str | None, count: int = 4) -> list[int]:
    """The smallest checksums of the text's three-word runs; near copies share some of them."""
    words = (text or "").lower().split()
    return sorted({zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))})[:count]


def _same_word(a: str, b: str) -> bool:
    a, b = a.rstrip("*"), b.rstrip("*")
    return a.startswith(b) or b.startswith(a)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, rounds: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the first weight is the intercept."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(
    labelled: DataFrame,
    max_rows: int = MAX_ROWS,
    min_documents: int = 4,
    min_support: int = 8,
    min_odds: float = 12.0,
    max_candidates: int = 20_000,
    base: Lexicon = Lexicon(),
) -> ToxicityModel:
    """Learn insult words, stems and calibration from `labelled` (text, label 0/1).

    At most `max_rows` labelled rows take part, drawn by a hash of the text.
    Words and stems are counted by document in Spark; those at least `min_odds`
    times likelier in toxic documents are candidates. The lexicon then takes,
    again and again, the candidate that explains most toxic documents still
    unexplained, so words that only accompany insults are left out. Candidates
    in at least `min_support` toxic documents join it too. Of toxic near copies
    one takes part in this choice, so words of a much copied text do not pass
    for insults. Rows without a label are ignored. Without toxic rows nothing is learned and
    every score is low.
    """
    shortest, longest = 3, 8
    rows = labelled.filter(F.col("label").isNotNull()).select("text", F.col("label").cast("int").alias("label"))
    sample = save_step(rows.orderBy(F.xxhash64("text"), "label").limit(max_rows).repartition(16), "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label > 0)].update(_stems(text, shortest, longest))
            yield pd.DataFrame([(w, n, seen[0][w]) for w, n in seen[1].items()], columns=["stem", "toxic", "clean"])
            yield pd.DataFrame([(w, 0, n) for w, n in seen[0].items() if w not in seen[1]], columns=["stem", "toxic", "clean"])

    sizes = {r["label"] > 0: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    counts = sample.mapInPandas(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    found = counts.filter((F.col("toxic") >= min_documents) & (odds >= min_odds)).orderBy(F.desc("toxic"), "stem").limit(max_candidates).select("stem", odds.alias("odds")).collect()
    weight = {r["stem"]: math.log(r["odds"]) for r in found}

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"stems": [sorted(_stems(t, shortest, longest) & weight.keys()) for t in batch["text"]], "marks": [_marks(t) for t in batch["text"]]})

    documents: list[set[str]] = []
    seen_marks: set[int] = set()
    for r in sample.filter("label > 0").select("text").mapInPandas(explain, "stems array<string>, marks array<long>").toLocalIterator():
        if seen_marks.isdisjoint(r["marks"]):
            documents.append(set(r["stems"]))
        seen_marks.update(r["marks"])
    insults: dict[str, float] = {}
    left = documents
    while left:
        gains = Counter(s for stems in left for s in stems)
        best = max(gains, key=lambda s: (gains[s] * weight[s], len(s), s), default=None)
        if best is None or gains[best] < min_documents:
            break
        insults[best] = weight[best] / 4
        left = [stems for stems in left if best not in stems]
    support = Counter(s for stems in documents for s in stems)
    for stem in sorted((s for s in support if support[s] >= min_support), key=lambda s: (support[s] * weight[s], len(s), s), reverse=True):
        if not any(_same_word(stem, known) for known in insults):
            insults[stem] = weight[stem] / 4
    lexicon = Lexicon(insults, base.threats, base.targets, base.negations, base.reports)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        look = word_scorer(lexicon)
        for batch in batches:
            yield pd.DataFrame([(*features(t, look), float(y > 0)) for t, y in zip(batch["text"], batch["label"])], columns=list("abcy"))

    points = np.array(sample.mapInPandas(measure, "a double, b double, c double, y double").collect(), dtype=float).reshape(-1, 4)
    if not toxic or not clean:
        return ToxicityModel(lexicon, (-3.0, 1.0, 1.0, 0.0))
    return ToxicityModel(lexicon, tuple(float(w) for w in _logistic(points[:, :3], points[:, 3])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `toxicity_score` (0 to 1) of every whole text; all other columns stay.

    Null and empty texts get the score of a text without hits. Rows are scored
    one by one, so repeated rows stay and nothing is shuffled.
    """

    def make():
        look = word_scorer(model.lexicon)
        return lambda texts: [pa.array([model.score(t, look) for t in texts.to_pylist()], pa.float64())]

    return append_columns(docs, [F.col("text")], make, [("toxicity_score", T.DoubleType())])


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`."""
    mark = "toxicity_score"
    packed = docs.select(F.struct("*").alias("row"), "text")
    return score_toxicity(packed, model).filter(F.col(mark) < threshold).select("row.*")


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Labelled texts (text, label) that are not held out: those whose id's checksum does not divide by five.

    Of more than `max_rows` labelled ids, those with the smallest hashes are
    taken. They are chosen before any text is read, so no text is shuffled and
    the broadcast list of ids is bounded.
    """
    marks = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    known = marks.filter(~held_out("doc_id")).join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def held_out(doc_id: str):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of the labelled documents that are not held out.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    """
    docs = table(spark, tables_dir, "documents")
    model = fit_toxicity(training_rows(docs, table(spark, tables_dir, "labels")))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity_score").alias("score"), (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted")
    )
