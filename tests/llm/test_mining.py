"""Hard negatives, fingerprints and phrases against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ballpark.llm import hard_negatives, phrases, simhash

random.seed(8)
WORDS = ["".join(random.choice("abcé") for _ in range(random.randint(1, 3))) for _ in range(30)]


@pytest.mark.parametrize("tree, block", [(512, 8192), (4, 9)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, tree, block):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.3, (4, 8))
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.1, 8)).tolist(), int(rng.integers(0, 3)), "x") for i in range(300)]
    rows += [(300 + i, rows[20][1], i % 3, "x") for i in range(12)]  # ties
    odd = [(400, None, 1, "x"), (410, [1.0] * 8, None, "x"), (420, [float("nan")] * 8, 1, "x"), (430, [1.0, None], 1, "x"),
           (440, [float("inf")] * 8, 1, "x"), (None, [0.1] * 8, 1, "x"), (450, [], 1, "x"), (20, rows[20][1], rows[20][2], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, anchor string")
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label, _ in rows} | {450: (np.zeros(8), 1)}
    expected = set()
    for a in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(v @ whole[a][0]), i) for i, (v, _) in whole.items() if i != a)
        for p, positive in [s for s in scores if whole[s[1]][1] == whole[a][1]][:5]:
            fits = [s for s in scores if whole[s[1]][1] != whole[a][1] and 80 * -p <= 100 * -s[0] <= 100 * -p]
            expected |= {(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(fits[:5])}
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(expected) > 100 and set(map(tuple, found)) == expected
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_masks_cover_every_choice_of_three_bits():
    masks = simhash.covering_masks(list(range(64)))
    assert all(any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks) for a, b, c in combinations(range(64), 3))
    one = simhash._finer(masks[:1])
    free = [b for b in range(64) if not masks[0] >> b & 1]
    assert all(any(not mask & (1 << a | 1 << b | 1 << c) for _, mask in one) for a, b, c in combinations(free, 3))
    assert all(mask & masks[0] == masks[0] for _, mask in one)


def _fingerprint(text) -> int:
    words = [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [1 << 14, 4])
def test_fingerprint_groups_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    base = [random.choice(WORDS) for _ in range(400)]
    texts = [None, "", " \n", "One", "one", "two Words", "É\x0bx\x1cy   z", " ".join(base).upper()]
    for _ in range(120):  # copies with a few words changed
        copy = list(base)
        for _ in range(random.randint(0, 6)):
            copy[random.randrange(len(copy))] = random.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [" ".join(random.choice(WORDS) for _ in range(k)) for k in range(1, 40)]
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, j in combinations(range(len(texts)), 2):
            if group[i] != group[j] and (prints[i] ^ prints[j]).bit_count() <= 3:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "one", "x"), (3, "One", "x")], "doc_id long, text string, print string")
    rows = simhash.near_duplicates(frame).collect()
    assert len(rows) == len(texts) + 2 and [r.component_id for r in rows if r.doc_id is None] == [None]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert all(found[i] == (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group)))
    assert len({g for g in group[8:128]}) < 100
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def _phrases(rows, top, least_count):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least_count:
                score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                longer = [n for other, n in f.items() if len(phrase) == 2 and len(other) == 3 and n >= least_count and phrase in (other[:2], other[1:])]
                if all(100 * n < 50 * a for n in longer):
                    found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.mark.parametrize("top", [3, 40, 2000])
def test_phrases_match_brute_force(spark, top):
    def text():
        words = [random.choice(WORDS) for _ in range(random.randint(0, 60))]
        for _ in range(3):
            at = random.randint(0, len(words))
            words[at:at] = random.choice([["New", "york", "City"], ["ad", "hoc"], ["über", "all,", "x"]])
        return "".join(w + random.choice([" ", " ", " ", "\t ", ". ", "\n", " "]) for w in words)

    rows = [(text(), lang) for lang in ("aa", "bb", None) for _ in range(150)] + [(None, "aa"), ("", "cc"), (" , ", None)]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, score string, n int")
    found = [tuple(r) for r in phrases.mine_phrases(frame, top=top).collect()]
    expected = list(_phrases(rows, top, 10))
    assert len(expected) > 8 and sorted(found) == sorted(expected)
    assert phrases.mine_phrases(frame.limit(0)).count() == 0


def test_counting_phrases_holds_one_block_of_words():
    texts = pa.array([" ".join(f"w{(i * j) % 4999}" for j in range(400)) for i in range(10_000)])
    batch = pa.RecordBatch.from_arrays([texts, pa.array(["aa"] * len(texts))], ["body", "lang"])
    everything = SimpleNamespace(value=np.full(phrases.TABLE_BITS // 8, 255, np.uint8))
    next(phrases._count_pairs(everything)(iter([batch.slice(0, 1)])))  # tables that are made once
    tracemalloc.start()
    total = sum(sum(found.column("n").to_pylist()) for found in phrases._count_pairs(everything)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 399 * len(texts) and peak < 250 << 20
