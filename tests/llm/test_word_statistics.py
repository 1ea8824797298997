"""Fingerprints, spelling variants and collocations, against plain-Python versions of their rules.

All texts and words are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from streamfold.llm import fingerprints as fp
from streamfold.llm.chunks import count_codes
from streamfold.llm.collocations import count_phrases, find_collocations
from streamfold.llm.spelling import group_spelling_variants, spelling_variants


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return {r.id: r.fingerprint for r in fp.sum_fingerprints(rows, ["id"]).collect()}


def test_fingerprints_add_up_in_any_order(spark):
    long = " ".join(f"word {i}." for i in range(70_000))  # more paragraphs than a lane can count
    held = prints(spark, ["One. Two, three.\n", "Two, three.\nOne. ", "One. ", "Two, three.\n", None, "",
                          long + " ", long + " One. ", "One. One. "])
    assert held[0] == held[1] and held[4] == held[5] == [0] * len(held[0])
    assert len({tuple(x) for x in held.values()}) == 7
    frame = spark.createDataFrame([(held[2], held[3], held[0], held[6], held[7])],
                                  "one array<int>, rest array<int>, both array<int>, "
                                  "long array<int>, longer array<int>")
    col = F.col
    row = frame.select(
        (fp.insert(col("one"), col("rest")) == col("both")).alias("added"),
        (fp.remove(col("both"), col("one")) == col("rest")).alias("removed"),
        (fp.insert(col("long"), col("one")) == col("longer")).alias("wrapped")).first()
    assert row.added and row.removed and row.wrapped


def test_likeness_follows_the_share_of_common_paragraphs(spark):
    part = lambda low, high: " ".join(f"sentence number {i}." for i in range(low, high)) + " "
    texts = [part(0, 100), part(0, 50) + part(500, 550), part(900, 1000), "", None]
    rows = spark.createDataFrame([(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)],
                                 "i int, j int, a string, b string")
    left = fp.sum_fingerprints(rows, ["i", "j"], "a", "x")
    right = fp.sum_fingerprints(rows, ["i", "j"], "b", "y")
    found = {(r.i, r.j): r.near for r in left.join(right, ["i", "j"]).select(
        "i", "j", fp.likeness(fp.balance(F.col("x")), fp.balance(F.col("y"))).alias("near")).collect()}
    assert all(found[i, i] == 1.0 for i in range(5)) and found[3, 4] == 1.0
    assert 0.25 < found[0, 1] < 0.75 and found[0, 2] < 0.3 and found[0, 3] == 0.0


def test_rows_stand_beside_their_successors(spark):
    ids = [5, 1, 900, 3, 77, 2, 40, 41, 1000000, -9]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "id long, text string")
    for size in (3, 100):
        placed, following = fp.beside_successors(rows, "id", size)
        found = {r.id: r.next for r in placed.withColumn("next", F.lead("id").over(following))
                 .where("NOT guest").collect()}
        ordered = sorted(ids)
        assert found == dict(zip(ordered, ordered[1:] + ordered[:1]))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(5)
    words = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abé𝒳") for _ in range(rng.randrange(1, 6)))
        words[word] += rng.choice([1, 3, 40, 500])
    words.update({"aaa": 7, "aa": 70, "aaaa": 700, "": 3})

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = sorted((a, b), key=len, reverse=True)
        return len(long) == len(short) + 1 and any(
            long[:i] + long[i + 1:] == short for i in range(len(long)))

    close = {a: [b for b in words if near(a, b)] for a in words}
    form = {}
    for word in words:
        best = min(close[word], key=lambda b: (-words[b], b), default=None)
        form[word] = best if best is not None and words[best] >= 10 * words[word] else None

    def root(word):
        return word if form[word] is None else root(form[word])

    frame = spark.createDataFrame([*words.items(), (None, 4)], "word string, n long")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root)
             for r in group_spelling_variants(frame).collect()}
    assert found == {w: (n, len(close[w]), form[w], None if form[w] is None else words[form[w]], root(w))
                     for w, n in words.items()}


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("short",)], "word string")).count() == 0


def test_counts_are_compared_with_the_exact_threshold(spark):
    def codes(row):
        return np.repeat(np.arange(1, 4, dtype=np.uint64), [row["times"], 2, 1]), None

    chunks = spark.createDataFrame([(0, 3), (1, 2)], "chunk long, times int")
    found = count_codes(chunks, codes, 5, 8, "counts", least=5).collect()
    assert {r.chunk: [bytes(x.digits) for x in r.counts] for r in found} == {0: [b"\1\0\0"], 1: [b"\1\0\0"]}


def test_collocations_match_their_definition(spark):
    rng = random.Random(3)
    pool = ["the", "Of", "new", "york", "city", "é", "a-b", "x\x85y", "日本"]
    texts = [None, "", " \t", "one", ". ,;"]
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(5, 60):
            words += rng.choice([["New", "York", "City"], ["of", "the"], [rng.choice(pool)],
                                 [f"w{rng.randrange(300)}"]])
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for w in words))
    docs = [(text, rng.choice(["en", "fr", None])) for text in texts] + [("the the the the the", "en")] * 20
    least, most = 6, 25
    counts, totals = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at:at + size])] += 1
    expected = []
    for lang, held in counts.items():
        phrases = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(
                    q[i:i + len(p)] == p for i in range(len(q))) for q, b in phrases.items()):
                continue
            score, cut = min((2_000_000 * a // (held[p[:k]] + held[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p), held[p[:cut]], held[p[cut:]]))
        expected += [(lang, i, p, -a, l, r, totals[lang], -score)
                     for i, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    frame = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    found = find_collocations(count_phrases(frame, least=least), most)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert count_phrases(frame.limit(0)).count() == 0
