"""Scores toxicity with a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into symbols: insult, threat, target,
negation and reported speech. Transducers over these symbols are composed into
one machine for each pattern of toxic clause. Negation and reported speech damp
the insults and threats that they reach, and the pattern decides what the clause
as a whole amounts to: a word standing alone is nothing, a threat needs someone
it is aimed at, and an insult weighs more where someone is addressed. Only
insults are learned, as word beginnings or whole words that labelled toxic
documents use and others don't; the rest is plain English grammar.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.storage import stored

THREATS = {"kill", "hurt", "stab", "shoot", "strangle", "hang", "burn", "murder", "drown", "poison", "choke", "torture", "behead", "lynch"}
#: What other words and marks mean to the grammar.
MEANINGS = {
    "target": {"you", "your", "yours", "yourself", "youre", "they", "them", "their"},
    "negation": {"not", "never", "isnt", "arent", "dont", "wont", "neither", "nor"},
    "report": {"said", "says", "wrote", "called", "quoted", "claimed", "reported", "alleged"},
    "colon": {":"},
    "stop": {".", "!", "?", ";"},
}
SYMBOLS = ("word", "insult", "threat", *MEANINGS)
_MEANING = {w: symbol for symbol, own in MEANINGS.items() for w in own}
#: Weight of a threat, and how much more a clause weighs that is aimed at someone.
THREAT_WEIGHT, ADDRESSED = 4.0, 1.25
#: Score of a text without any match.
CALM = 0.05
#: Labelled documents of each class that the lexicon is learned from at most.
SAMPLE = 6000
#: Least likelihood ratio (G) and log-odds of an entry.
LEAST_G, LEAST_ODDS = 20.0, 2.5
#: Letters of a word beginning at least.
STEM = 3
#: Score from which a document counts as toxic.
THRESHOLD = 0.3

#: Sentences end at a mark before white space. Of the rest, words and marks count.
SENTENCE = re.compile(r"(?<=[.!?;])\s+")
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:]")
WORDS = frozenset(SYMBOLS) - {"colon", "stop"}


@dataclass(frozen=True)
class Transducer:
    """``arcs`` lead from (state, symbol) to (state, symbol, weight). Without an
    arc, state and symbol stay as they are. ``final`` has the weight of the
    states that end a match, or is None where all do. State 0 is the first."""

    arcs: dict[tuple[int, str], tuple[int, str, float]]
    final: dict[int, float] | None = None

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def end(self, state: int) -> float:
        return 1.0 if self.final is None else self.final.get(state, 0.0)


def composed(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    number = {(0, 0): 0}
    arcs, final = {}, {}
    todo = [(0, 0)]
    while todo:
        a, b = at = todo.pop()
        final[number[at]] = first.end(a) * second.end(b)
        for symbol in SYMBOLS:
            to_a, middle, x = first.step(a, symbol)
            to_b, out, y = second.step(b, middle)
            if (to_a, to_b) not in number:
                number[to_a, to_b] = len(number)
                todo.append((to_a, to_b))
            arcs[number[at], symbol] = (number[to_a, to_b], out, x * y)
    return Transducer(arcs, final)


def damping(trigger: str, reach: int, left: float, past_colon: bool) -> Transducer:
    """After ``trigger``, insults and threats keep the share ``left`` of their
    weight for ``reach`` words. A colon opens the reach anew or ends it."""
    arcs = {}
    for state in range(reach + 1):
        for symbol in WORDS:
            arcs[state, symbol] = (max(state - 1, 0), symbol, left if state and symbol in ("insult", "threat") else 1.0)
        arcs[state, trigger] = (reach, trigger, 1.0)
        arcs[state, "colon"] = (reach if state and past_colon else 0, "colon", 1.0)
        arcs[state, "stop"] = (0, "stop", 1.0)
    return Transducer(arcs)


def insulting_clause() -> Transducer:
    """An insult among other words, which weighs more beside a target."""
    alone, other, target, described, addressed = range(1, 6)
    arcs = {(state, "threat"): (to, "word", 0.0) for state, to in ((0, other), (alone, described))}
    arcs |= {(state, symbol): (to, symbol, 1.0) for state, to in ((0, other), (alone, described)) for symbol in ("word", "negation", "report")}
    arcs |= {(state, "target"): (to, "target", 1.0) for state, to in ((0, target), (other, target), (alone, addressed), (described, addressed))}
    arcs |= {(state, "insult"): (to, "insult", 1.0) for state, to in ((0, alone), (alone, described), (other, described), (target, addressed))}
    return Transducer(arcs, {described: 1.0, addressed: ADDRESSED})


def threatening_clause() -> Transducer:
    """A threat and, after it, the target that it is aimed at."""
    threat, aimed = 1, 2
    return Transducer({(0, "threat"): (threat, "threat", 1.0), (threat, "target"): (aimed, "target", 1.0)}, {aimed: ADDRESSED})


#: What each pattern matches, and its machine: negation, reported speech and the pattern itself, composed.
PATTERNS = {
    match: reduce(composed, (damping("negation", 3, 0.3, False), damping("report", 8, 0.5, True), pattern))
    for match, pattern in (("insult", insulting_clause()), ("threat", threatening_clause()))
}


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn_insults(rows: DataFrame) -> dict[str, float]:
    """Weights of word beginnings, and of whole words (ending in ``$``), from
    ``rows`` with text and toxic (0 or 1).

    Counts in how many documents of each class a word stands, then adds up the
    words that begin alike. Without toxic examples the lexicon is empty. It
    grows with the words of ``rows``, of which there should be a bounded number.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = rows.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("n"))
    counts = stored(counts, "labelled-words")
    toxic, clean = counts.agg(F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not toxic:
        return {}
    w = F.col("word")
    starts = F.transform(F.sequence(F.lit(STEM), F.greatest(F.lit(STEM), F.least(F.char_length(w), F.lit(8)))), lambda k: F.substring(w, F.lit(1), k))
    entries = counts.select(F.explode(F.array_append(starts, F.concat(w, F.lit("$")))).alias("entry"), "t", "n").groupBy("entry").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    seen = F.col("t") + F.col("n")
    part = lambda c, size: F.when(c > 0, c * F.log(c * (toxic + clean) / (seen * max(size, 1)))).otherwise(0.0)
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") + 0.5) / (clean + 1))
    found = (
        entries.where("t >= 3").withColumns({"g": 2 * (part(F.col("t"), toxic) + part(F.col("n"), clean)), "odds": odds})
        .where((F.col("g") >= LEAST_G) & (F.col("odds") >= LEAST_ODDS))
    )
    return pruned({r.entry: (r.t, r.odds) for r in found.collect()})


def pruned(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Of entries that begin alike, the longest one that stands for the same
    documents; longer ones that a kept entry covers go."""
    best: dict[str, int] = {}
    for entry, (t, _) in found.items():
        for k in range(STEM, len(entry)):
            best[entry[:k]] = max(best.get(entry[:k], 0), t)
    kept = {e for e, (t, _) in found.items() if best.get(e, 0) < 0.9 * t}
    return {e: found[e][1] for e in kept if not any(e[:k] in kept for k in range(STEM, len(e)))}


def clauses(line: str) -> list[str]:
    """The sentences of a line. One of a single word, such as a shout, belongs
    to its neighbour."""
    out: list[str] = []
    held = ""
    for piece in SENTENCE.split(line.strip()):
        held = f"{held} {piece}" if held else piece
        if " " in held:
            out.append(held)
            held = ""
    if held and out:
        out[-1] += " " + held
    elif held:
        out.append(held)
    return out


def clause_matches(clause: str, insults: dict[str, float]) -> dict[str, float]:
    """What a clause says against someone: word to weight."""
    found = []
    states = dict.fromkeys(PATTERNS, 0)
    for w in TOKEN.findall(clause):
        weight = next((insults[e] for e in (w + "$", *(w[:k] for k in range(STEM, min(len(w), 8) + 1))) if e in insults), 0.0)
        symbol = "insult" if weight else "threat" if w in THREATS else _MEANING.get(w, "word")
        for match, machine in PATTERNS.items():
            states[match], out, kept = machine.step(states[match], symbol)
            if out == match:
                found.append((w, match, kept * (weight or THREAT_WEIGHT)))
    whole = {match: machine.end(states[match]) for match, machine in PATTERNS.items()}
    best: dict[str, float] = {}
    for w, match, weight in found:
        if whole[match]:
            best[w] = max(best.get(w, 0.0), weight * whole[match])
    return best


@dataclass
class Grammar:
    """Insults, and how evidence and length of a text make up its score."""

    insults: dict[str, float]
    #: Of 1, log(1 + evidence) and log(1 + words).
    scale: tuple[float, float, float] = (-3.0, 3.0, -0.5)

    def finder(self) -> ahocorasick.Automaton:
        """Finds any stem of the grammar in one pass over a text."""
        found = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for stem in {e.rstrip("$") for e in self.insults} | THREATS:
            found.add_word(stem)
        found.make_automaton()
        return found

    def evidence(self, text: str, finder: ahocorasick.Automaton) -> float:
        text = text.lower().replace("'", "")
        total: dict[str, float] = {}
        hit = lambda t: next(finder.iter(t), None) is not None
        if hit(text):
            for line in filter(hit, text.split("\n")):
                for clause in filter(hit, clauses(line)):
                    for word, weight in clause_matches(clause, self.insults).items():
                        total[word] = max(total.get(word, 0.0), weight)
        return sum(total.values())


def fitted_scale(evidence: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression over texts with evidence, drawn towards the default where those are few."""
    start = np.array(Grammar.scale)
    x = np.column_stack([np.ones(len(words)), np.log1p(evidence), np.log1p(words)])
    w = start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * (w - start)
        w = w + np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + 0.1 * np.eye(3), slope)
    return tuple(map(float, w))


def with_evidence(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Adds evidence and words (their number, by spaces) to rows with a text."""

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = grammar.finder()
        for texts in batches:
            yield pd.Series([grammar.evidence(t or "", finder) for t in texts], dtype=float)

    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"evidence": evidence("text"), "words": F.char_length(text) - F.char_length(F.replace(text, F.lit(" "))) + 1})


def learn_grammar(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Grammar:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Takes at most ``sample`` documents of each class, picked by a hash of their
    id. Null labels and texts are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    some = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for t in (0, 1)]
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id").where(F.col("text").isNotNull()).select("text", "toxic"), "labelled-texts")
    grammar = Grammar(learn_insults(rows))
    seen = with_evidence(rows, grammar).where("evidence > 0").select("evidence", "words", "toxic").toPandas()
    return Grammar(grammar.insults, fitted_scale(*(seen[c].to_numpy(float) for c in ("evidence", "words", "toxic"))))


def _score(grammar: Grammar) -> Column:
    a, b, c = (F.lit(x) for x in grammar.scale)
    odds = a + b * F.log1p("evidence") + c * F.log1p("words")
    return F.when(F.col("evidence") > 0, 1 / (1 + F.exp(-odds))).otherwise(CALM)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Scores ``docs`` (doc_id, text): one row per input row with doc_id, score
    and predicted. Null and empty texts get the score of a text without
    matches, which isn't toxic."""
    seen = with_evidence(docs.select("doc_id", "text"), grammar)
    return seen.select("doc_id", _score(grammar).alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with their own columns."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), "text")
    return with_evidence(rows, grammar).where(_score(grammar) < THRESHOLD).select("document.*")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from labels that aren't held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    grammar = learn_grammar(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, grammar).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
