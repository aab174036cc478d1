"""Whitening, ranked search and the shingle join against plain computations, on rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from vitrine.llm import lexical_search, shingle_join, whitening

WORDS = "the cat sat on a mat and über naïve dogs ran far away into 42 woods don't ask why Now".split()
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "The CAT", "the cat", "x y z", "\x1c a", "日本語 テスト 🙂", "word " * 30_000]


# --- whitening --------------------------------------------------------------------------------

def vectors(n, dims=5, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims))).astype(np.float32)


def test_bit_planes_give_exact_cross_products():
    rng = np.random.default_rng(3)
    for rows, dims, span in [(1, 1, 1), (63, 3, 10), (200, 4, 2**20), (130, 3, 2**44)]:
        x = rng.integers(-span, span, (rows, dims))
        wide = x.astype(object)
        assert (whitening.cross_products(x) == wide.T @ wide).all()


def test_whitened_rows_equal_a_plain_computation(spark):
    good = [v.tolist() for v in vectors(300)]
    good += good[:3]
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [1.0, 2.0, float("inf"), 0.0, 0.0]]
    data = [(i, v, "kept") for i, v in enumerate(good + bad)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>, component string").repartition(5)
    got = whitening.whitened(df, most=4).toPandas()
    assert len(got) == 4 * len(good) and set(got["n"]) == {len(good)}
    assert {r["component"] for r in got["row"]} == {"kept"}
    x = np.floor(np.array(good, np.float32).astype(float) * 1024) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    expected = np.abs(centred @ axes / np.sqrt(values))
    for row, component, deviation, whitened, explained in got[
            ["row", "component", "deviation", "whitened", "explained"]].itertuples(index=False):
        i = row["vec_id"]
        assert abs(whitened) == pytest.approx(expected[i, component - 1], abs=1e-9)
        assert explained == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
        sums = [int(s) for s in x.sum(axis=0)]
        assert int(deviation) == sum((len(x) * int(v) - s) ** 2 for v, s in zip(x[i], sums))
    assert got["identity_error"].max() < 1e-9


def test_whitening_without_rows_or_variance(spark):
    kinds = "vec_id long, embedding array<double>"
    assert whitening.whitened(spark.createDataFrame([], kinds)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, None)], kinds)).count() == 0
    flat = whitening.whitened(spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 3.0])], kinds)).collect()
    assert {(r["component"], r["whitened"] is None, r["explained"]) for r in flat} == {(1, False, 1.0), (2, True, 0.0)}
    with pytest.raises(ValueError):
        whitening.whitened(spark.createDataFrame([(1, [0.5]), (2, [0.5, 3.0])], kinds))


def test_covariance_of_large_sums_is_exact():
    # Two nearly equal columns far from zero: floating-point sums would lose the difference.
    x = np.array([[10**14 + i, 10**14 + i + i % 2] for i in range(1000)])
    products = whitening.cross_products(x)
    sums = x.astype(object).sum(axis=0)
    values, _, _ = whitening.components(1000, sums, products, 2)
    mean = [Fraction(int(s), 1000) for s in sums]
    trace = sum((int(v) - m) ** 2 for row in x for v, m in zip(row, mean)) / 1000
    assert values.sum() == pytest.approx(float(trace), rel=1e-12)


# --- ranked search ----------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, top):
    held = [(key, Counter(plain_terms(text))) for key, text in docs]
    held = [(key, c, sum(c.values())) for key, c in held if c]
    n, length = len(held), sum(size for *_, size in held)
    with_term = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in queries:
        words, found = set(plain_terms(text)), []
        for key, c, size in held:
            m = 100 - 90 + 90 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * with_term[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words & set(c))
            if score > 0:
                found.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, shard", [(64, 2048), (4, 90)])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, block, shard):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    rng = random.Random(5)
    made_up = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(4000)] + WORDS * 5
    texts = [" ".join(rng.choices(made_up, k=rng.randint(1, 60))) for _ in range(500)]
    docs = list(enumerate(texts + texts[:40] * 3 + ODD_TEXTS))
    queries = list(enumerate([" ".join(rng.choices(made_up, k=rng.randint(1, 30))) for _ in range(40)]
                             + ["THE-cat, the_CAT", "nowhere", "", None, "w1 w1 w1"]))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = sorted(tuple(r) for r in lexical_search.ranked(df, asked).collect())
    assert got == plain_ranking(docs, queries, 10)


def test_blocks_are_skipped_only_by_their_bounds():
    rng = np.random.default_rng(2)
    impacts = (rng.integers(0, 1000, (3000, 30)) * (rng.random((3000, 30)) < 0.2)).astype(np.int32)
    impacts[:5] = impacts[5:10]
    shard = lexical_search.Shard(impacts)
    for _ in range(30):
        query = rng.choice(30, 6, replace=False)
        weights = rng.integers(1, 9000, 6)
        found, scores = shard.search(query, weights, 10, 1)
        every = impacts[:, query].astype(np.int64) @ weights
        best = np.lexsort((np.arange(3000), -every))[:10]
        assert found.tolist() == best.tolist() and scores.tolist() == every[best].tolist()
    docs, sizes, summaries = shard.postings(0)
    assert summaries is not None and sizes.sum() == len(docs) == (impacts[:, 0] > 0).sum()


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(7, "a")], "item_id long, text string")
    assert lexical_search.ranked(docs.limit(0), asked).count() == 0
    assert lexical_search.ranked(docs, asked.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.ranked(docs, asked).collect()] == [(7, 1, 1)]


# --- shingle join -----------------------------------------------------------------------------

def plain_sets(docs, words=4):
    out = {}
    for key, text in docs:
        tokens = (text or "").encode().lower().split()
        held = set(zip(*(tokens[k:] for k in range(words)))) if len(tokens) >= words else {tuple(tokens)} if tokens else set()
        out[key] = held
    return out


def plain_components(sets, percent=85):
    name = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and name[a] != name[b]:
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {k: new if v == old else v for k, v in name.items()}
    return name


def edited(text, rng, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def near_copies(seed=11):
    """Families of edited copies, with passages that unrelated texts share."""
    rng = random.Random(seed)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = []
    for family in range(25):
        body = " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([5, 9, 30, 120, 400])))
        if family % 3 == 0:
            body += " " + passage
        texts += [body] + [edited(body, rng, rng.randint(0, max(1, len(body.split()) // 40))) for _ in range(rng.randint(0, 8))]
    return texts + texts[:6] + ODD_TEXTS


@pytest.mark.parametrize("chunk", [2_000_000, 500])
def test_join_links_what_a_plain_comparison_links(spark, monkeypatch, chunk):
    monkeypatch.setattr(shingle_join, "CHUNK_SHINGLES", chunk)
    docs = list(enumerate(near_copies()))
    df = spark.createDataFrame([(k, t, k, "x") for k, t in docs], "doc_id long, text string, size long, digest string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.joined(df.repartition(4)).collect()}
    sets = plain_sets(docs)
    components = plain_components(sets)
    assert got == {key: (len(held), components[key]) for key, held in sets.items()}
    assert len(set(components.values())) < len(docs) - 40


def test_signature_tree_finds_the_components_of_many_sets():
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(60):
        body = rng.integers(0, 2**63, rng.integers(5, 300)).astype(np.uint64)
        for _ in range(rng.integers(1, 12)):
            other = rng.integers(0, 2**63, len(body)).astype(np.uint64)
            sets.append(np.unique(np.where(rng.random(len(body)) < rng.choice([0, 0.05, 0.2]), other, body)))
    name = {i: i for i in range(len(sets))}
    for a, b in shingle_join.similar(sets):
        assert name[a] != name[b], "a pair that was already connected"
        old, new = max(name[a], name[b]), min(name[a], name[b])
        name = {k: new if v == old else v for k, v in name.items()}
    assert name == plain_components({i: set(s.tolist()) for i, s in enumerate(sets)})


def test_similar_sets_have_an_equal_part_and_chains_of_passages_have_none():
    rng = np.random.default_rng(7)

    def shingles(n):
        return rng.integers(0, 2**64, n, np.uint64)

    for size in [*range(1, 60), *rng.integers(60, 3000, 200)]:
        # As different as linked sets can be, in both directions.
        union = shingles(int(size))
        left_out = int(size) * 15 // 100
        cut = rng.integers(0, left_out + 1)
        a, b = np.sort(union[cut:]), np.sort(np.concatenate([union[:cut], union[left_out:]]))
        assert set(shingle_join.equal_parts(a).tolist()) & set(shingle_join.equal_parts(b).tolist())
    # Each text quotes the one before it, so all are chained, though no two are similar.
    bodies = [shingles(300) for _ in range(300)]
    chain = [np.sort(np.concatenate([body, before[:30]])) for before, body in zip(bodies, bodies[1:])]
    parts = [part for held in chain for part in set(shingle_join.equal_parts(held).tolist())]
    assert len(parts) - len(set(parts)) < 5


def test_join_of_an_empty_table(spark):
    assert shingle_join.joined(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_without_keys(spark):
    text = " ".join(f"w{i}" for i in range(50))
    df = spark.createDataFrame([(None, text), (3, text), (None, "other words here now"), (5, None)], "doc_id long, text string")
    got = defaultdict(list)
    for r in shingle_join.joined(df).collect():
        got[r["doc_id"]].append((r["n_shingles"], r["component_id"]))
    assert sorted(got[None], key=str) == [(1, None), (47, 3)] and got[3] == [(47, 3)] and got[5] == [(0, 5)]
