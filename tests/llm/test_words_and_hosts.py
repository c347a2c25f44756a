"""Host rules, spelling variants and ranked search against plain versions, on small tables that the tests make up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import host_rules, ranked_search, spelling

DOCUMENT = "doc_id long, text string, source string, n string, host string, length string"  # columns named as some that the operators make


def _words(seed: int, n: int, letters: str = "aeostrnlé") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, repeated lines, symbols, nulls, empty and long texts, repeated and missing ids."""
    rng = random.Random(1)
    vocabulary = _words(0, 150)
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(150)]
    texts += [texts[0], texts[0].upper(), None, "", " \n\t", "a b c a b c\na b c\n\n  \na b c\r", "#*$% x|<>& # 10%  y", "one word", "É é ß × 中文 a1b2 o'clock", " ".join(rng.choices(vocabulary, k=20000))]
    rows = [(i, t, f"host{i % 4}", "a", "b", None) for i, t in enumerate(texts)] + [(3, texts[5], None, "a", "b", None), (None, texts[9], None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


def test_measures_against_a_plain_version(docs):
    def plain(text):
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)

    found = host_rules.judge_documents(docs).collect()
    rows = docs.collect()
    assert sorted((str(r[0]), *r[1:7]) for r in found) == sorted((str(r["doc_id"]), *plain(r["text"] or "")) for r in rows)
    assert all(r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"]) for r in found)
    assert not any(r["kept"] and r["base_failed"] for r in found)


def test_a_bad_host_takes_its_documents_with_it(spark):
    good, bad = " ".join(_words(1, 60, "abcdefghijk")), "x # " * 30
    rows = [(i, good + f" {i}", "fine") for i in range(60)] + [(100 + i, bad if i % 10 else good, "junk") for i in range(60)]
    rows += [(200, bad, "new"), (201, good, "new"), (202, good, None), (203, bad, None)] + [(300 + i, good if i else bad, f"site{i % 9}") for i in range(90)]
    found = {r["doc_id"]: r for r in host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    kept = {i for i, r in found.items() if r["kept"]}
    assert kept == {*range(60), 201, 202, *range(301, 390)}
    assert found[201]["host_rate"] < 0.5 < found[100]["host_rate"] < 0.9 and found[202]["host_rate"] is None
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert host_rules.judge_documents(empty).count() == 0


def test_rates_are_drawn_to_the_mean(spark):
    alike = spark.createDataFrame([(f"h{i}", "r", 10 * i + 1, i) for i in range(1, 40)], "host string, rule string, n long, failed long")
    assert {round(r["rate"], 3) for r in host_rules.shrunken_rates(alike).collect()} == {round(780 / 7839, 3)}
    apart = spark.createDataFrame([(f"h{i}", "r", 100, 100 * (i % 2)) for i in range(40)] + [("one", "r", 1, 1)], "host string, rule string, n long, failed long")
    rates = {r["host"]: r["rate"] for r in host_rules.shrunken_rates(apart).collect()}
    assert rates["h0"] < 0.01 and rates["h1"] > 0.99 and 0.5 < rates["one"] <= 1


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_against_all_pairs_of_words(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abé×", k=rng.randint(5, 9))) for _ in range(260)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ÉCOLES", "écoles"]
    times = {w: int(5 ** rng.uniform(0, 4)) for w in words}
    for word in words[:60]:  # chains of ever rarer variants
        n = 1200
        while n > 4:
            times[word], n = n, n // 6
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "b", "éa", word[at] + "×"]) + word[at + 1 :]
    texts = [" ".join([w.upper() if w.isascii() else w] * n) for w, n in times.items()] + [None, "", "123 中 _", "中".join(times)]
    counts = Counter(w for t in texts for w in (re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall("[A-Za-zÀ-ÿ]+", t or "")))
    n = {w: k for w, k in counts.items() if len(w) >= 6 and k >= 5}
    near = defaultdict(list, {w: [v for v in n if v != w and _one_edit(w, v)] for w in n})
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)
    found = spelling.spelling_variants(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert sorted((r[0], r[1] or "", r[2], r[3], r[4], r[5] or 0) for r in found) == expected
    assert sum(f is not None for f in form.values()) > 40 and any(form[w] and form[form[w]] for w in n)
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _ranked(docs, items, top):
    """The results by scoring every document for every item."""
    terms = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    split = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in terms.findall(text or "")]
    held = [(i, Counter(w)) for i, w in ((i, split(t)) for i, t in docs) if w]
    count, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(split(text))
    out = []
    for item, own in asked.items():
        scores = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in own if w in c)
            scores += [(-score, i)] if score > 0 and i is not None else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [1, 7, 50])
def test_ranking_against_scoring_everything(spark, docs, top):
    rng = random.Random(8)
    vocabulary = _words(0, 150)
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 25)))) for i in range(30)] + [(40, None), (41, ""), (42, "nowhere"), (1, "É 10 clock"), (43, "É É 10"), (None, "one")]
    items = [x for x in items if x[0] is not None]
    found = ranked_search.ranked_search(docs, spark.createDataFrame(items, "item_id long, text string"), top)
    assert sorted(map(tuple, found.collect())) == _ranked([(r["doc_id"], r["text"]) for r in docs.collect()], items, top)


def test_ranking_in_blocks_and_without_rows(spark, docs, monkeypatch):
    items = [(i, " ".join(_words(i, 12, "aest"))) for i in range(12)]
    table, whole = spark.createDataFrame(items, "item_id long, text string"), _ranked([(r["doc_id"], r["text"]) for r in docs.collect()], items, 5)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 400)
    assert sorted(map(tuple, ranked_search.ranked_search(docs, table, 5).collect())) == whole
    assert ranked_search.ranked_search(docs.limit(0), table).count() == 0
    assert ranked_search.ranked_search(docs, table.limit(0)).count() == 0


def test_bounds_leave_out_documents():
    """Documents that cannot be among the best are not scored, and the best ones always are."""
    rng = np.random.default_rng(2)
    terms = np.tile(np.arange(20), 500)
    impacts = np.where(rng.random(10000) < 0.9, 1, 1000) * rng.integers(1, 100, 10000)
    length = np.sqrt((impacts.reshape(-1, 20).astype(float) ** 2).sum(axis=1))
    bucket = ranked_search.Bucket(np.arange(500), length, np.arange(0, 10001, 20), terms, impacts, 20)
    weights = np.array([900, 500, 20, 3])
    queries, best = ranked_search.Queries([np.arange(4)], [weights]), ranked_search.Best(5, 1)
    exact = (impacts.reshape(-1, 20)[:, :4] * weights).sum(axis=1)
    best.reach = int(np.sort(exact)[-5])
    scored = []
    best.add = lambda score, doc: scored.append((score, doc))
    bucket.search(np.arange(4), weights, queries.heavy(0), queries.length(0), best, np.zeros(20, dtype=np.int64))
    (score, doc), = scored
    assert 5 <= len(doc) < 100 and set(np.argsort(-exact)[:5]) <= set(doc) and (score == exact[doc]).all()
