"""The corpus operators on small tables made up for the tests, against plain computations of the same results."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from vitrine.llm import (
    byte_pairs, cutting_stock, fingerprints, language_model, main_text, near_duplicates, packing, personal_data,
    quality, sequence_tagger, sharding, token_counts,
)

VOCABULARIES = os.environ["TOKENIZER_DIR"]
WORDS = "the cat sat on a mat and über naïve dogs ran, far away! into 42 woods don't ask".split()
ODD = [None, "", "  \n\t ", "one", "a  b   c\n\n d", "<|endoftext|> inside", " x y\x1cz", "日本語 テスト 🙂"]


def made_up(n, seed=3, words=80):
    """Random word salad, with repeated rows and odd texts."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, words))) for _ in range(n)]
    return texts + texts[:5] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", None)[i % 7 == 0], "s%d" % (i % 3), "kept") for i, t in enumerate(made_up(120))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_article_without_page_furniture():
    page = ("<body><header>Site</header><nav><a href=/>Home</a></nav><div class='story'><h1>Head &amp; more</h1>"
            "<p>First,  with\n commas, and words enough.<p>Second <b>bold</b> part, also long enough.</div>"
            "<div class='comments'><p>Nice, really, very, good, text, thanks, all, of, you.</p></div>"
            "<aside><p>Aside, text</p></aside><script>var t = '</p>';</script><footer>End</footer></body>")
    assert main_text.extracted(page) == (
        "Head & more\nFirst, with commas, and words enough.\nSecond bold part, also long enough.")
    assert [main_text.extracted(x) for x in (None, "", "<p>", "<", "<!-- open")] == ["", "", "", "<", ""]


def test_all_parts_of_an_article_without_its_own_element():
    long = "<p>" + "A long paragraph, with commas, and many words. " * 8 + "</p>"
    page = ("<body><div class='top-menu'><p>Menu</p></div><div class='story'><section>" + long * 10 + "</section>"
            "<h3>Then</h3><ul><li>one</li><li>two</li></ul><section><p>Short end.</p></section>"
            "<ul><li><a href=/a>Other page</a></li><li><a href=/b>Next page</a></li></ul></div>"
            "<div class='bottom'>Imprint</div></body>")
    lines = main_text.extracted(page).split("\n")
    assert len(lines) == 14 and lines[10:] == ["Then", "one", "two", "Short end."]


@pytest.mark.parametrize("element", ["article", "div"])
def test_names_that_only_contain_a_furniture_word(element):
    page = (f"<body><div class='site-header'><p>Site</p></div><{element}><div class='article-header'><h1><a href=/t>Title</a></h1></div>"
            "<p>First, long, enough, to count.</p><h2 id='search-algorithms'>Search algorithms</h2><p>Second, part.</p>"
            "<section id='related-work'><h2>Related work</h2><p>Third, part.</p></section>"
            "<section id='notice'><h2 class='header'>Notice</h2><p>Fourth, part.</p></section>"
            "<div class='related'><p>Read this, too.</p></div><div id='comments'><p>Nice, text.</p></div>"
            f"<div class='related-posts'><a href=/a>One</a> <a href=/b>Two</a></div></{element}></body>")
    assert main_text.extracted(page).split("\n") == [
        "Title", "First, long, enough, to count.", "Search algorithms", "Second, part.", "Related work", "Third, part.",
        "Notice", "Fourth, part."]


@pytest.mark.parametrize("element", ["main", "article", "div"])
@pytest.mark.parametrize("furniture", [
    "<section id='comments'><h2>Comments</h2><p>Nice, text.</p></section>",
    "<section class='comments-area'><p>Nice, text.</p></section>", "<article class='comment'><p>Nice, text.</p></article>",
    "<div class='cookie-banner'><p>We use, cookies.</p></div>", "<div class='ad-slot'>Buy, now</div>",
    "<div class='newsletter-signup'>Sign up</div>"])
def test_comments_notices_and_adverts_inside_the_article(element, furniture):
    page = f"<body><{element}><h1>Title</h1><p>First, part.</p>{furniture}<p>Second, part.</p></{element}></body>"
    assert main_text.extracted(page) == "Title\nFirst, part.\nSecond, part."


def test_titles_and_articles_side_by_side():
    page = ("<main><h1>Title</h1><ul><li><a href=/>Home</a></ul><article class='comments-open'><p>First, part.</p></article>"
            "<article><h2>Then</h2><p>Second, part.</p></article><article><a href=/x>More, here</a></article></main>")
    for html in (page, page.replace("main>", "div>")):
        assert main_text.extracted(html) == "Title\nFirst, part.\nThen\nSecond, part."


def test_pages_with_very_many_unclosed_tags():
    start = time.perf_counter()
    for page in ("<b>" * 100_000 + "</i>" * 100_000 + "end", "<i><div>" + "<b>" * 50_000 + "</i><div>x</div>" * 50_000 + "end"):
        assert main_text.extracted(page).endswith("end")
    assert time.perf_counter() - start < 30


def test_encoding_equals_the_library_and_decodes_back(spark, docs, empty):
    import tiktoken

    path = os.path.join(VOCABULARIES, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding(
        "t", pat_str=token_counts.SPLIT, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    ids = docs.select("doc_id", byte_pairs.encode(F.col("text"), path).alias("ids"))
    got = by_id(ids.withColumn("back", byte_pairs.decode(F.col("ids"), path)), "ids", "back")
    for i, text in texts_of(docs).items():
        assert (got[i][0], bytes(got[i][1])) == (library.encode_ordinary(text), text.encode())
    assert empty.select(byte_pairs.encode(F.col("text"), path)).count() == 0


def test_a_batch_of_texts_is_encoded_a_few_at_a_time():
    texts = [None, "", "a b", "x" * 3] * 60
    known = defaultdict(bytes, {"a": np.int32(5).tobytes(), " b": np.array([6, 7], np.int32).tobytes()})
    slices = list(byte_pairs.in_slices(pa.array(texts), known))
    assert max(map(len, slices)) <= byte_pairs.AT_ONCE < len(texts)
    assert [ids for part in slices for ids in part.to_pylist()] == [[], [], [5, 6, 7], []] * 60


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = by_id(docs.withColumn("n", token_counts.token_count(F.col("text"), path)), "n")
    assert got == {i: (len(library.encode(t, add_special_tokens=False)),) for i, t in texts_of(docs).items()}
    long = "word, and word " * 9000
    pieces = list(token_counts.pieces(long, 1000))
    assert len(pieces) > 50 and "".join(pieces) == long
    encode = token_counts.encoder(path).encode
    assert sum(len(encode(p)) for p in pieces) == len(encode(long))


def plain_simhash(text):
    words = re.findall("[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_fingerprints_agree_on_a_pair_of_blocks():
    masks = [m & (1 << 64) - 1 for m in near_duplicates._shared_masks()]
    assert len(masks) == 6 and all(m.bit_count() == 32 for m in masks)
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a in range(64) for b in range(64))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=200)) for _ in range(30)]
    texts = base + [t + " again" for t in base[:20]] + base[:10] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(near_duplicates.grouped_by_fingerprint(docs), "fingerprint", "component_id")
    prints = {i: f & (1 << 64) - 1 for i, (f, _) in got.items()}
    assert prints == {i: plain_simhash(t or "") for i, t in enumerate(texts)}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: c for i, (_, c) in got.items()} == root
    assert {r["doc_id"] for r in near_duplicates.one_of_each(docs).collect()} == set(root.values())
    # A repeated key doesn't hide a text of its own, and extra columns come through.
    again = spark.createDataFrame([(1, base[0], 7), (2, base[1], 8), (2, base[0], 9), (None, base[1], 6)],
                                  "doc_id int, text string, row int")
    assert sorted(map(tuple, near_duplicates.one_of_each(again).collect())) == [(1, base[0], 7), (2, base[1], 8)]
    assert near_duplicates.grouped_by_fingerprint(docs.limit(0)).count() == 0


def test_large_groups_are_linked_by_shared_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 62) ^ (1 << rng.integers(0, 40, 300)) ^ (1 << rng.integers(0, 40, 300)))
    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    near = {tuple(sorted((int(a), int(b)))) for x, y in near_duplicates.close_pairs(values.view(np.uint64), 2)
            for a, b in zip(x, y)}
    assert near == {(int(a), int(b)) for i, a in enumerate(values) for b in values[i + 1:]
                    if (int(a) ^ int(b)).bit_count() <= 2}
    from vitrine.llm.components import connected
    indexed = sorted(map(tuple, connected(near_duplicates._links(prints)).collect()))
    monkeypatch.setattr(near_duplicates, "INDEX_SIZE", 10)
    assert sorted(map(tuple, connected(near_duplicates._links(prints)).collect())) == indexed


def test_patterns_and_masks(spark):
    # Made-up personal data.
    text = "Mail a.b@mail.example.com, call +1 (555) 555-0199; 10.0.0.300 no, 10.0.0.3 yes. 4111 1111 1111 1111"
    found = [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("phone", "+1 (555) 555-0199"), ("ip", "10.0.0.3"),
                     ("card", "4111 1111 1111 1111")]
    docs = spark.createDataFrame([(1, text, len(text)), (2, None, None), (3, "clean", 5)], "doc_id long, text string, n_chars int")
    clean = by_id(personal_data.masked(docs), "text", "n_chars")
    assert clean[1][0] == "Mail [EMAIL], call [PHONE]; 10.0.0.300 no, [IP] yes. [CARD]"
    assert clean[1][1] == len(clean[1][0]) and clean[2] == (None, None) and clean[3] == ("clean", 5)
    assert personal_data.masked(docs.limit(0)).count() == 0


def test_running_text_and_book_numbers_are_no_personal_data(monkeypatch):
    # Made-up texts; the stand-in tagger takes everything for the kind asked for.
    for text, kind, finds in (
            ("look at example.com", 0, 0), ("sold at shop.example.com", 0, 0), ("anna at example.com", 0, 1),
            ("978-3-16-148410-0", 3, 0), ("978-3-16-148410-1", 3, 1), ("555-010-0199", 3, 1)):
        monkeypatch.setattr(sequence_tagger, "decoded", lambda weights, codes: np.where(codes == 0, 0, 2 * kind + 2))
        assert len(personal_data.tagged_spans([text], {})[0]) == finds, text
    assert personal_data._ordinary(3, "0-306-40615-2", "see ISBN-10: ")


def test_columns_named_like_working_columns_stay(spark):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    names = ["doc_id", "text", "_row", "_part", "_pos", "_from", "_i", "_size", "_t", "_found", "found", "c0", "_rank"]
    # A made-up address.
    rows = [(i, "some words, a@example.com", *(f"{n}{i}" for n in names[2:])) for i in range(4)]
    docs = spark.createDataFrame(rows, names)
    for result in (packing.packed(docs, path), sharding.sharded(docs, "doc_id", 3), personal_data.masked(docs)):
        assert sorted(map(tuple, result.select("doc_id", *names[2:]).collect())) == [(r[0], *r[2:]) for r in rows]
    assert personal_data.masked(docs).columns == names


def test_every_rewritten_form_gets_a_window():
    # Made-up personal data.
    values = ["anna@example.com", "first.last@mail.example-site.org", "10.0.0.3", "4111 1111 1111 1111", "+1 (555) 555-0199"]
    rng = np.random.default_rng(0)
    for value in values:
        kind = personal_data.pattern_spans(value)[0][1]
        for form in {personal_data._rewritten(kind, value, rng) for _ in range(300)}:
            text = "words " * 30 + form + " words" * 30
            assert any(start <= 180 and 180 + len(form) <= start + personal_data.WINDOW
                       for start in personal_data._windows(text)), form
    assert not list(personal_data._windows("We met at home. Then we left."))


def test_long_addresses_are_found_whole(monkeypatch):
    # Made-up addresses among accented letters; the stand-in tagger takes everything else for an address.
    def plain_letters(weights, codes):
        return np.where((codes == 0) | (codes == personal_data.OTHER), 0, 2)

    monkeypatch.setattr(sequence_tagger, "decoded", plain_letters)
    for address in ("first.last [at] informatics [dot] example-university [dot] edu",
                    "first.last [at] " + "department [dot] " * 30 + "example [dot] edu"):
        for before in range(0, 170, 7):
            text = "é" * before + address + "é" * 200
            assert personal_data.tagged_spans([text, address], {}) == [
                [(before, 0, before + len(address))], [(0, 0, len(address))]]


def test_spelled_out_addresses_of_unseen_hosts_are_found():
    # Made-up addresses, of one host in the texts learnt from.
    rng = random.Random(6)
    texts = [" ".join([*rng.choices(WORDS, k=30), f"user{i}@mail.example.com", *rng.choices(WORDS, k=30)]) for i in range(50)]
    weights = sequence_tagger.trained(*personal_data._examples(texts), personal_data.OTHER + 1, 9)
    found = 0
    for form in ("anna at example.org", "j.smith [at] uni-example [dot] edu", "info (at) shop . example . net"):
        for _ in range(10):
            text = " ".join([*rng.choices(WORDS, k=12), form, *rng.choices(WORDS, k=12)])
            found += form in [text[s:e] for s, _, e in personal_data.tagged_spans([text], weights)[0]]
    assert found >= 24


def test_tagger_gradients_and_held_out_accuracy():
    rng = np.random.default_rng(0)
    weights = sequence_tagger.fresh(6, 3, 4, 0)
    windows, tags = rng.integers(0, 6, (5, 7)), rng.integers(0, 4, (5, 7))
    _, grads = sequence_tagger.gradients(weights, windows, tags)
    for name, w in weights.items():
        at = tuple(rng.integers(0, n) for n in w.shape)
        value, loss = w[at], []
        for step in (1e-5, -1e-5):
            w[at] = value + step
            loss.append(sequence_tagger.gradients(weights, windows, tags)[0])
        w[at] = value
        assert abs((loss[0] - loss[1]) / 2e-5 - grads[name][at]) < 1e-6
    windows = rng.integers(0, 5, (400, 12))
    tags = (np.roll(windows, 1, axis=1) == 3).astype(int)
    tags[:, 0] = 0
    fitted = sequence_tagger.trained(windows[:300], tags[:300], 5, 2, hidden=6, steps=150)
    assert (sequence_tagger.decoded(fitted, windows[300:]) == tags[300:]).mean() > 0.99


def test_shards_move_only_to_the_new_one(spark, docs):
    keys = spark.range(3000).select(sharding.jump_shard(F.col("id"), 24).alias("a"), sharding.jump_shard(F.col("id"), 25).alias("b"))
    rows = [tuple(r) for r in keys.collect()]
    assert {a for a, _ in rows} == set(range(24)) and all(b in (a, 24) for a, b in rows)
    assert 60 < sum(b == 24 for _, b in rows) < 190
    slots = defaultdict(list)
    for r in sharding.sharded(docs.union(docs), "doc_id", 5).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_counts_and_verdicts(spark, docs, empty):
    got = by_id(quality.judged(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for i, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                          len(lines) - len(set(lines)), len(covered),
                          len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality.judged(empty).count() == 0


def test_quality_rejects_what_is_unusual_for_its_source(spark):
    rng = random.Random(2)
    plain = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(90)) for _ in range(300)]
    texts = [" ".join(w + "***" for w in t.split()) if i % 30 == 0 else t for i, t in enumerate(plain)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = by_id(quality.judged(docs), "kept")
    assert all(k == (i % 30 != 0) for i, (k,) in kept.items())


def test_quality_judges_a_small_language_by_its_own_texts(spark):
    rng = random.Random(4)

    def prose(shortest, longest):
        return " ".join("".join(rng.choices("aeiklnst", k=rng.randint(shortest, longest))) for _ in range(90))

    rows = [(prose(2, 6), "en") for _ in range(300)] + [(prose(5, 13), "fi") for _ in range(40)] + [(prose(8, 16), "kl")]
    rows += [(prose(5, 13).replace(" ", "*** "), "fi") for _ in range(2)]
    docs = spark.createDataFrame([(i, t, lang, "s") for i, (t, lang) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string")
    assert [i for i, (kept,) in by_id(quality.judged(docs), "kept").items() if not kept] == [341, 342]


def test_likelihoods(spark, docs):
    held_out = F.col("doc_id") % 5 == 2
    got = by_id(language_model.scored(docs, held_out), "n_tokens", "n_known", "base_score", "score")
    texts = {i: language_model.tokens(t) for i, t in texts_of(docs).items()}
    counts = Counter(w for i, t in texts.items() if i % 5 != 2 for w in t)
    total = sum(counts.values()) + len(counts) + 1
    for i, words in texts.items():
        n, known, base, score = got[i]
        assert (n, known) == (len(words), sum(counts[w] > 0 for w in words))
        assert base == pytest.approx(sum(log10((counts[w] + 1) / total) for w in words)) and score < 0


def test_packing_places_every_token_once(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library, ids, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in packing.packed(docs, path, length=64, with_ids=True).collect():
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        ids[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts_of(docs).items():
        whole = [x for _, part in sorted(ids[i]) for x in part]
        assert whole == library.encode(text, add_special_tokens=False).ids + [1]
    for places in sequences.values():
        ends = [at + n for at, n in sorted(places)]
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.packed(empty, path).count() == 0


@pytest.mark.parametrize("n", [1, 40, 3000])
def test_cutting_plan_is_whole_and_tight(n):
    sizes = Counter(np.random.default_rng(n).integers(1, 65, n).tolist())
    plan, placed = cutting_stock.cut(dict(sizes), 64), Counter()
    for bins, mix in plan:
        assert sum(s * k for s, k in mix.items()) <= 64
        placed.update({s: bins * k for s, k in mix.items()})
    assert placed == sizes
    assert sum(b for b, _ in plan) <= 1.03 * sum(s * k for s, k in sizes.items()) / 64 + 2


def test_fingerprints_compare_with_edited_and_next(spark):
    rng = random.Random(9)
    texts = [" ".join(str(rng.randint(0, 9999)) for _ in range(rng.randint(30, 400))) for _ in range(60)] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(fingerprints.compared_with_next(docs), "edited_sha256", "near_edited", "near_next")
    errors = []
    for i, text in enumerate(t or "" for t in texts):
        after, third = texts[(i - 1) % len(texts)] or "", len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert got[i][0] == hashlib.sha256(edited.encode()).hexdigest()
        if len(text) > 100:
            a, b = ({tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (text.split(), edited.split()))
            errors.append(got[i][1] - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08
    assert fingerprints.compared_with_next(docs.limit(0)).count() == 0


def test_pipeline_on_repeated_and_missing_values(spark, docs):
    import corpus_pipeline

    rows = docs.drop("_row").withColumn("n_chars", F.length("text"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, "")
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.STAGES[-1][1](spark, rows, "").count() >= rows.count() > 0


@pytest.mark.parametrize("kind", ["long", "string"])
def test_next_documents_by_keys_of_any_type(spark, kind):
    texts = [" ".join(f"{i}w{j}" for j in range(12 + i % 5)) for i in range(60)]
    keys = [i * 7 % 60 if kind == "long" else f"k{i * 7 % 60}" for i in range(60)]
    data = [*zip(keys, texts), (keys[3], "the greatest text, ~"), (keys[3], "~ of this key"), (None, "no key here at all")]
    df = spark.createDataFrame(data, f"doc_id {kind}, text string").repartition(3)
    by_key = defaultdict(list)
    for key, text in data:
        by_key[key].append(text)
    order = sorted((k for k in by_key if k is not None), reverse=True) + [None]
    expected = Counter()
    for key, after in zip(order, order[1:] + order[:1]):
        for text in by_key[key]:
            third = len(text) // 3
            edited = text[:len(text) - third] + max(by_key[after])[:third]
            expected[key, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    got = fingerprints.compared_with_next(df)
    assert Counter(tuple(r) for r in got.select("doc_id", "n_chars", "edited_sha256").collect()) == expected
    # Alike as their texts' own fingerprints say.
    prints = {r["text"]: r["p"] for r in fingerprints.fingerprinted(df, "text", "p").collect()}
    for r in got.where("doc_id IS NOT NULL").collect():
        after = order[order.index(r["doc_id"]) + 1]
        same = sum(a == b for a, b in zip(r["fingerprint"], prints[max(by_key[after])])) / 128
        assert r["near_next"] == pytest.approx(max(0, (same - 1 / 16) / (15 / 16)))


@pytest.mark.parametrize("n_texts", [1, 20, 99, 100, 300])
def test_a_source_is_judged_by_its_own_texts_at_every_size(spark, n_texts):
    # Made-up English texts: one source uses longer words than all others.
    rng = random.Random(9)
    short, long = (["".join(rng.choices("abcdefgh", k=rng.randint(*span))) for _ in range(300)] for span in ((2, 6), (7, 11)))
    rows = [(i, " ".join(rng.sample(short, 80)), "en", f"s{i % 4}") for i in range(1000)]
    rows += [(1000 + i, " ".join(rng.sample(long, 80)), "en", "long") for i in range(n_texts)]
    rows += [(2000, "# $ | " * 200 + " ".join(short[:80]), "en", "s1")]
    kept = by_id(quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), "kept")
    assert [i for i, (good,) in kept.items() if not good] == [2000]


def test_verdicts_leave_clashing_columns_alone(spark):
    text = " ".join(f"w{i}" for i in range(60))
    names = ["doc_id", "text", "lang", "source", "_language", "_words", "_limits", "n_words", "n_lines", "kept", "doc"]
    df = spark.createDataFrame([(1, text, "en", "s", *"abcdefg"), (2, "short", "en", "s", *"abcdefg")], names)
    assert [tuple(r) for r in quality.good_texts(df).collect()] == [(1, text, "en", "s", *"abcdefg")]
    assert quality.judged(df).where("n_words = 60").select("_limits", "doc").first() == ("c", "g")


def test_very_long_white_space(spark):
    blank = " " * 2_000_000
    df = spark.createDataFrame([(1, "a" + blank + "b"), (2, blank), (3, "a" + "\n" * 6000 + "b")], "doc_id long, text string")
    counts = by_id(df.select("doc_id", token_counts.token_count(F.col("text"), f"{VOCABULARIES}/byte_bpe_50k.json").alias("n")), "n")
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{VOCABULARIES}/byte_bpe_50k.json")
    assert counts == {i: (len(library.encode(t, add_special_tokens=False).ids),) for i, t in texts_of(df).items()}
    ranks = f"{VOCABULARIES}/byte_bpe_multi_50k.tiktoken"
    back = df.select("doc_id", byte_pairs.decode(byte_pairs.encode(F.col("text"), ranks), ranks).alias("b"))
    assert {i: b.decode() for i, (b,) in by_id(back, "b").items()} == texts_of(df)
