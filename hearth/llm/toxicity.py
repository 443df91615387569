"""Scores texts for toxicity with a weighted finite-state grammar of clauses.

Words are first read as symbols: insults and threats from a weighted lexicon of
word stems, and targets, negations and reporting verbs from short word lists.
Small transducers then rewrite a clause's symbols: an insult after a negation
becomes a denied one, after a reporting verb a reported one, and one with a target
beside it an attack. The transducers are composed into one, which reads each
clause once. What it puts out is weighed by a logistic regression, so an insult
that is denied or quoted counts less than one aimed at somebody.

The lexicon and the weights are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text import WORD_BYTES, pieces, strings

#: Most labelled documents that the lexicon and the weights are learned from.
KNOWN = 8000
#: Letters of the shortest and longest stem, and most stems in the lexicon.
SHORTEST, LONGEST, MOST_STEMS = 4, 8, 2000

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"
#: Common words of the grammar in English, German, French and Spanish.
WORDS = {
    TARGET: "you your yours he him his she her they them their du dich dir dein ihr euch sie tu toi ton te vous votre il elle ils elles tú eres usted ustedes él ella ellos ellas".split(),
    NEGATION: "not never no without isn aren wasn don doesn nicht nie kein keine ohne ne pas jamais sans nunca jamás sin".split(),
    REPORT: "said says called calls quoted wrote alleged sagte sagt nannte schrieb dit appelle écrit dijo dice llamó escribió".split(),
    THREAT: "kill hurt destroy burn shoot stab töten umbringen verletzen tuer brûler frapper matar quemar golpear".split(),
}
_SYMBOLS = {w: symbol for symbol, words in WORDS.items() for w in words}
#: What a clause is read as in the end, besides plain words.
READINGS = ("insult", "denied insult", "reported insult", "attack", "threat", "denied threat", "reported threat", "attacking threat")
#: Words after a negation that it still reaches, and between a target and what is aimed at it.
REACH = 4

Moves = dict[tuple[object, str], tuple[object, str]]


@dataclass(frozen=True)
class Transducer:
    """Reads and writes one symbol at a time. Without a move for a symbol it keeps the symbol and returns to ``rest``."""

    start: object
    moves: Moves = field(hash=False)

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        return self.moves.get((state, symbol), (state, symbol))

    def compose(self, after: Transducer, alphabet: set[str]) -> Transducer:
        """One transducer that does what ``after`` does to this one's output."""
        start, moves, waiting, seen = (self.start, after.start), {}, [(self.start, after.start)], {(self.start, after.start)}
        while waiting:
            here = waiting.pop()
            for symbol in alphabet:
                mine, between = self.step(here[0], symbol)
                theirs, out = after.step(here[1], between)
                moves[here, symbol] = ((mine, theirs), out)
                if (mine, theirs) not in seen:
                    seen.add((mine, theirs))
                    waiting.append((mine, theirs))
        return Transducer(start, moves)


def after_trigger(trigger: str, changes: dict[str, str], reach: int, alphabet: set[str]) -> Transducer:
    """Rewrites symbols that follow ``trigger`` within ``reach`` words; 0 reaches to the end of the clause."""
    moves: Moves = {}
    for left in range(reach + 1 if reach else 2):
        for symbol in alphabet:
            to = left if not reach else max(0, left - 1)
            moves[left, symbol] = (to, changes.get(symbol, symbol) if left else symbol)
        moves[left, trigger] = (reach or 1, trigger)
    return Transducer(0, moves)


def clause_grammar() -> Transducer:
    """Negation, then reported speech, then targets."""
    alphabet = {INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, *READINGS}
    denied = after_trigger(NEGATION, {INSULT: "denied insult", THREAT: "denied threat"}, REACH, alphabet)
    reported = after_trigger(REPORT, {INSULT: "reported insult", THREAT: "reported threat"}, 0, alphabet)
    aimed = after_trigger(TARGET, {INSULT: "attack", THREAT: "attacking threat"}, REACH, alphabet)
    return denied.compose(reported, alphabet).compose(aimed, alphabet)


_WORD = re.compile(r"[^\W_]+")


@dataclass
class ToxicityGrammar:
    """The lexicon of insult stems with their weights, and the weights of clause readings (the last is the constant)."""

    stems: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.r_[np.full(2 * len(READINGS), 1.0), 0.0, -3.0])

    def __post_init__(self) -> None:
        self.grammar = clause_grammar()
        triggers = [*self.stems, *WORDS[THREAT]]
        self.heads = np.zeros(1 << 16, bool)
        keys = [np.frombuffer(t.encode()[:4].ljust(4, b"\0"), np.uint8) for t in triggers if len(t.encode()) >= 4]
        if keys:
            self.heads[self._head(np.array(keys).T)] = True

    @staticmethod
    def _head(four: np.ndarray) -> np.ndarray:
        a, b, c, d = (x.astype(np.uint32) for x in four)
        return ((a | b << 8 | c << 16 | d << 24) * np.uint32(2654435761)) >> np.uint32(16)

    def _stem(self, word: str) -> float:
        return max((self.stems.get(word[:n], 0.0) for n in range(SHORTEST, min(len(word), LONGEST) + 1)), default=0.0)

    def read(self, clause: str) -> list[tuple[str, float]]:
        """Readings of a lower-case clause with the weight of the word that caused each."""
        state, out = self.grammar.start, []
        for word in _WORD.findall(clause):
            symbol, weight = _SYMBOLS.get(word, OTHER), 1.0
            if symbol == OTHER and (weight := self._stem(word)):
                symbol = INSULT
            state, reading = self.grammar.step(state, symbol)
            if reading in READINGS:
                out.append((reading, weight))
        # A threat to no one ("burn the wood") is no threat.
        return [(r, w) for r, w in out if r != THREAT]

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each lower-case text: per reading, how many and their weight, both damped; then the share of words read so."""
        data, offsets = strings(texts)
        total = np.zeros((len(offsets) - 1, 2 * len(READINGS) + 1))
        if len(data):
            inside = np.r_[WORD_BYTES[data], np.zeros(4, bool)]
            begins = np.r_[True, ~inside[:len(data) - 1]]
            begins[offsets[:-1][offsets[:-1] < len(data)]] = True
            starts = np.flatnonzero(begins & inside[:len(data)])
            padded = np.r_[data, np.zeros(4, np.uint8)]
            found = starts[self.heads[self._head(np.stack([padded[starts + i] for i in range(4)]))]]
            # Clauses end at . ! ? ; and line ends, and at the end of the text.
            stops = np.union1d(np.flatnonzero(np.isin(data, np.frombuffer(b".!?;\n", np.uint8))) + 1, offsets)
            clauses = np.unique(np.searchsorted(stops, found, "right"))
            for i in clauses[(clauses > 0) & (clauses < len(stops))]:
                text = np.searchsorted(offsets, stops[i - 1], "right") - 1
                for reading, weight in self.read(data[stops[i - 1]:stops[i]].tobytes().decode("utf-8", "ignore")):
                    at = READINGS.index(reading)
                    total[text, at] += 1
                    total[text, len(READINGS) + at] += weight
            words = np.diff(np.searchsorted(starts, offsets))
            total[:, -1] = 20 * total[:, :len(READINGS)].sum(axis=1) / np.maximum(words, 20)
        return np.log1p(total)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the constant comes last and isn't shrunk."""
    x = np.c_[features, np.ones(len(features))]
    shrink = np.diag(np.r_[np.full(features.shape[1], ridge), 1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink, x.T @ (labels - p) - shrink @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word stems that toxic documents of ``sample`` (text, label) use far more often, with their log odds."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST)))), lambda n: F.substring(w, F.lit(1), n)))))
    totals = sample.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("all") - F.col("toxic") + 0.5) / (clean + 1.0))
    counted = sample.select("label", F.explode(stems).alias("stem")).where(F.length("stem") >= SHORTEST).groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).where((F.col("toxic") >= max(4, toxic // 100)))
    kept: dict[str, float] = {}
    rows = counted.withColumn("odds", odds).where("odds > 2.5").orderBy(F.desc(F.col("odds") * F.col("toxic")), "stem").limit(MOST_STEMS).collect()
    used = {r.stem: r.toxic for r in rows}
    # "pathetic" rather than "path", if hardly any toxic document has other words that begin so.
    whole = {s[:-1] for s, n in used.items() if n >= 0.9 * used.get(s[:-1], n + 1)}
    for row in sorted((r for r in rows if r.stem not in whole), key=lambda r: (len(r.stem), r.stem)):
        # A longer stem is worth having only if it tells more than those it begins with.
        if row.odds > 0.5 + max((kept.get(row.stem[:n], 0.0) for n in range(SHORTEST, len(row.stem))), default=0.0):
            kept[row.stem] = float(row.odds)
    return kept


def _per_text(function, schema: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([piece.column(0), function(piece.column("text"))], [x.split()[0] for x in schema.split(", ")])
    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, known: int = KNOWN) -> ToxicityGrammar:
    """Learns from at most ``known`` rows of ``labels`` (doc_id, label 0 or 1), the first by a hash of their id."""
    chosen = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(known)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("label").cast("int").alias("label"), F.lower("text").alias("text"))
    grammar = ToxicityGrammar(learn_stems(sample))
    schema = "label int, features array<double>"
    rows = sample.mapInArrow(_per_text(lambda t: pa.array(list(grammar.features(t)), pa.list_(pa.float64())), schema), schema).limit(2 * known).collect()
    if len({r.label for r in rows}) == 2:
        rows.sort()
        grammar.weights = fit_weights(np.array([r.features for r in rows]), np.array([r.label for r in rows]))
    return grammar


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``, from its whole text alone.

    Null and empty texts, like all without a matched clause, get the lowest
    score. Equal texts score the same, and rows that repeat an id are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    schema = "doc_id long, score double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).mapInArrow(
        _per_text(lambda t: pa.array(shared.value.score(t)), schema), schema)
