"""The class-based language model: exact counts, true probabilities and held-out texts. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm.language_model import CLASSES, DISCOUNT, Probabilities, exchange, score_texts

DOCS = "doc_id long, text string, score string"


def sentences(rng, n):
    """Nouns follow articles and verbs follow nouns, in two languages."""
    out = []
    for _ in range(n):
        language = rng.choice("de")
        out += [rng.choice(["the", "a"] if language == "e" else ["die", "eine"]), f"{language}noun{int(rng.random() ** 3 * 400)}", f"{language}verb{rng.randrange(30)}."]
    return " ".join(out)


def test_plain_scores_are_exact_and_the_model_is_better(spark):
    rng = random.Random(3)
    texts = [sentences(rng, rng.randrange(1, 60)) for _ in range(400)]
    texts += [None, "", " \n", "THE\x0bthe \x1c É é", "one " * 200_000, texts[0], texts[0]]
    table = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], DOCS).repartition(3)

    def tokens(text):
        return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    counts = Counter(w for i, t in enumerate(texts) if i % 10 for w in tokens(t))
    total, size = sum(counts.values()), len(counts)
    for block in (2000, 1 << 25):
        got = {r.doc_id: r for r in score_texts(table, F.col("doc_id") % 10 != 0, block).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            row, found = got[i if i else None], tokens(text)
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(w in counts for w in found), total)
            assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in found))
        apart = [got[i] for i in range(10, 400, 10)]
        assert sum(r.score for r in apart) > 0.8 * sum(r.base_score for r in apart)


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    members = rng.integers(0, 9, CLASSES).astype(float)
    sizes = members * 7
    model = Probabilities.fit(rng.integers(0, 50, (CLASSES, CLASSES)) * (members > 0) * (members > 0)[:, None], sizes, members, int(sizes.sum()))
    known = np.where(members > 0, 1 - DISCOUNT * members / np.maximum(sizes, 1), 0)
    assert 10 ** model.steps[:, :-1] @ known + 10 ** model.steps[:, -1] == pytest.approx(1)


def test_exchange_separates_words_by_their_neighbours():
    # Words 1 to 20 and 21 to 40 take turns; word 0 is the end.
    pairs = np.zeros((41, 41))
    pairs[1:21, 21:] = pairs[21:, 1:21] = np.random.default_rng(2).integers(5, 50, (20, 20))

    def around(classes):
        member = np.eye(CLASSES)[classes]
        return pairs @ member, pairs.T @ member

    classes, _ = exchange(around, np.maximum(pairs.sum(axis=1), 1), 0, 10)
    assert classes[0] == 0 and not set(classes[1:21]) & set(classes[21:])


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], DOCS)
    assert score_texts(none, F.lit(True)).count() == 0
    table = spark.createDataFrame([(1, "a b", ""), (2, None, "")], DOCS)
    assert [(r.n_tokens, r.n_known, r.base_score, r.score) for r in score_texts(table, F.lit(False)).orderBy("doc_id").collect()] == [(3, 0, 0, 0), (1, 0, 0, 0)]
