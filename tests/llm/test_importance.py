"""The weighted draw against a plain Python version. All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from hearth.llm import importance


def expected(docs, target, longest, percent, least=20):
    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    found = [(i, *features(t)) for i, t in docs]
    wanted = [b for t in target for b in features(t)[1]]
    every = [b for _, _, f in found for b in f]
    S, T = len(every), len(wanted)
    wanted, every = Counter(wanted), Counter(every)
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (S + 10000) / ((every[b] + 1) * (T + 10000)))) for b in every}
    rows = []
    for i, words, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= least))
    fit = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = {r[0]: n + 1 for n, r in enumerate(fit[:percent * len(fit) // 100])}
    return sorted([(*r[:4], rank.get(r[0])) for r in rows], key=str)


def test_draw_equals_plain_version(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("Stone", "river", "él", "ÉL", "7") for b in range(40)]
    docs = [(i, rng.choice([" ", ", ", "\n--"]).join(rng.choices(words[rng.randrange(150):], k=rng.randrange(60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "..."), (303, "word " * 30000), (None, "stone1 " * 25)]
    target = [" ".join(words[:60]), None, ""]
    # Columns named like results must not disturb the draw.
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, score string")
    for longest, percent in ((1, 10), (3, 50), (1, 100)):
        got = importance.draw_like_target(table, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest)
        assert sorted([tuple(r) for r in got.collect()], key=str) == expected(docs, target, longest, percent)


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b c " * 10)] * 20, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string")
    got = importance.draw_like_target(table, none).collect()
    assert len(got) == 20 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert importance.draw_like_target(none, table).count() == 0
