"""Text operators against brute force, on small invented rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sparklens.llm import components, jaccard_join, substring_dedup
from sparklens.llm.decontamination import contaminated_passages
from sparklens.llm.fingerprints import compare_edits, fingerprint, read_fingerprint
from sparklens.llm.jaccard_join import Similarity, similar_groups
from sparklens.llm.line_dedup import drop_boilerplate
from sparklens.llm.packing import pack_documents, plan_packing
from sparklens.llm.quality import document_quality
from sparklens.llm.secret_scans import find_secrets, fit_secret_filter, secret_candidates
from sparklens.llm.substring_dedup import COVER, PERIOD, drop_repeated_passages
from sparklens.llm.token_counts import token_count
from sparklens.llm.tokenizer import default_vocabulary
from sparklens.llm.toxicity import document_toxicity
from sparklens.sources.tables import load

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node string"


def _texts() -> list[str | None]:
    """Odd texts, and invented ones that share passages or differ in few words."""
    pick = random.Random(5)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "e", "Ölu", "ist", "or,", "um.")]
    base = [" ".join(pick.choices(words, k=pick.choice((3, 40, 90, 300)))) for _ in range(12)]
    near = []
    for text in base:
        for edits in (1, 3, 9):
            changed = text.split(" ")
            for _ in range(edits):
                changed[pick.randrange(len(changed))] = pick.choice(words)
            near.append(" ".join(changed))
    passage = " ".join(pick.choices(words, k=60))
    shared = [f"{pick.choice(base)} {passage}\n{pick.choice(words)}" for _ in range(6)]
    return [None, "", " \n\t ", "one", "One two", "x" * 5000, "a  b\r\n'll <|endoftext|> é 😀", *base, *base[:4], *near, *shared]


@pytest.fixture(scope="module")
def rows():
    return [(i * 7 % 101, text) for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, "site", None, 0.5, "x") for i, t in rows], SCHEMA).repartition(5)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _groups(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    low = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    low[a] = low[b] = min(low[a], low[b])
    return {(i, len(sets[i]), low[i]) for i in sets}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(docs, rows, n, percent):
    assert {tuple(r) for r in similar_groups(docs, Similarity(n, percent)).collect()} == _groups(rows, n, percent)


def test_cover_shifts_meet():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages(docs, rows):
    first, want = {}, set()
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = _words(text)
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        want.add((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    assert {tuple(r) for r in drop_repeated_passages(docs).collect()} == want
    assert any(r[3] for r in want)


def test_repetitive_texts_lose_only_what_others_have(spark):
    again, once = " ".join(["na"] * 400), " ".join(f"w{k}" for k in range(60))
    texts = {3: f"{again} batman", 5: again, 7: f"{once} x {once}", 8: f"y {once} {once}", 9: None}
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {3: (texts[3], 0), 5: ("", 400), 7: (texts[7], 0), 8: ("y", 120), 9: ("", 0)}


def test_a_repeated_window_is_asked_once():
    value, doc = np.full(5000, 7, np.uint64), np.repeat([1, 2], 2500)
    asked = substring_dedup._ask(value, doc, np.arange(5000) % 2500, first=True)
    assert asked.column("doc_id").to_pylist() == [1, 2] and asked.column("known").to_pylist() == [False, True]


def test_groups_larger_than_a_tile(spark, monkeypatch):
    """Near copies (made up) of two texts that share a passage; a token's nodes fill many tiles."""
    monkeypatch.setattr(jaccard_join, "TILE", 6)
    words = [[f"{x}{k}" for k in range(60)] for x in "ab"]
    rows = [(i, " ".join([*words[i % 2][: i % 50], f"new{i}", *words[i % 2][i % 50 + 1 :], *words[0][:12]])) for i in range(150)]
    rows += [(200 + i, " ".join([*words[0][:9], *(f"own{i}-{k}" for k in range(60))])) for i in range(12)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == _groups(rows, 5, 80)


def test_few_candidates_are_compared_once(spark, docs, rows, monkeypatch):
    """The tiles of what the first comparison leaves apart are sent once, as no pair is left out."""
    asked, compare = [], jaccard_join._close_pairs
    monkeypatch.setattr(jaccard_join, "_close_pairs", lambda percent, most: asked.append(most) or compare(percent, most))
    assert {tuple(r) for r in similar_groups(docs, Similarity(3, 90)).collect()} == _groups(rows, 3, 90)
    assert asked == [0, 1]


def test_pairs_left_out_are_reported():
    pairs = np.array([[1, a, b, a, b] for a in range(4) for b in range(a + 1, 4)])
    for most, left, whole in ((0, 3, False), (1, 3, False), (2, 6, True), (None, 6, True)):
        kept, all_kept = jaccard_join._reduced([pairs], most)
        assert (len(kept), all_kept) == (left, whole)


@pytest.mark.parametrize("neighbours", [0, 2, 50])
def test_linked_sets_keep_their_first_common_token(monkeypatch, neighbours):
    monkeypatch.setattr(jaccard_join, "NEIGHBOURS", neighbours)
    pick, similar = random.Random(3), Similarity(3, 80)
    sets = [sorted(pick.sample(range(40), pick.randint(25, 40))) for _ in range(60)]
    rows = sorted((t, len(x), i, place) for i, x in enumerate(sets) for place, t in enumerate(x[: int(similar.prefix(np.array(len(x))))]))
    token, size, node, place = np.array(rows).T
    kept = set(zip(token[found := jaccard_join._with_partner(similar, token, size, place)].tolist(), node[found].tolist(), strict=True))
    linked = [(min({*x} & {*y}), i, j) for i, x in enumerate(sets) for j, y in enumerate(sets) if i < j and 100 * len({*x} & {*y}) >= 80 * len({*x} | {*y})]
    assert linked and all((t, i) in kept and (t, j) in kept for t, i, j in linked)


def test_a_shared_token_far_behind_links_nothing():
    token, size = np.array([7, 7]), np.array([100, 100])
    assert not jaccard_join._with_partner(Similarity(3, 90), token, size, np.array([9, 8])).any()
    assert jaccard_join._with_partner(Similarity(3, 90), token, size, np.array([5, 5])).all()


def test_token_counts_and_packing(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(default_vocabulary())
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {r[0]: r[1] for r in docs.select("doc_id", token_count("text")).collect()} == {i: len(x) for i, x in ids.items()}

    pieces, sequences = pack_documents(docs, capacity=256).collect(), {}
    for r in pieces:
        own = np.array([*ids[r.doc_id], 2], "<u4")
        assert zlib.crc32(own[r.start : r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == 256 or r.piece == 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in pieces) == sum(len(x) + 1 for x in ids.values())
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_packing_plan_is_tight():
    counts = {n: (n * 37) % 50 for n in range(1, 101)}
    assert plan_packing(counts, 100).sequences <= 1.02 * sum(n * c for n, c in counts.items()) / 100 + 20
    assert plan_packing({}, 100).sequences == 0


def test_fingerprints(docs, rows):
    found = {r.doc_id: r for r in compare_edits(docs).collect()}
    texts = [(i, t or "") for i, t in sorted(rows, key=lambda r: -r[0])]
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text) and 0 <= found[i].near_next <= 1
    prints = {r[0]: r[1] for r in docs.select("text", fingerprint("text")).collect()}
    long = max((t for t in prints if t), key=lambda t: len(set(t)))
    places, _ = read_fingerprint(prints[long])
    assert np.diff(places).max() <= 32 and prints[None] == prints[""] == ""


def test_boilerplate_lines(spark):
    made = [(i, f"Menu\nstory {i}\nMenu" if i % 2 else f"story {i}", "a") for i in range(40)] + [(50, None, None), (51, "Menu", "b"), (52, "", "a")]
    out = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(made, "doc_id long, text string, source string"), ratio=0.3).collect()}
    assert out[1].text == "story 1" and out[1].n_removed == 2
    assert out[2].text == "story 2" and out[50].text is None and out[51].text == "Menu" and out[52].text == ""


def test_copies_of_a_page_keep_their_text(spark):
    story = "A long story\nin two lines"
    made = [(i, f"Menu\n{story}" if i < 30 else f"Menu\nstory {i}") for i in range(60)]
    out = drop_boilerplate(spark.createDataFrame(made, "doc_id long, text string").selectExpr("*", "'a' as source")).collect()
    assert {r.doc_id: r.text for r in out} == {i: story if i < 30 else f"story {i}" for i in range(60)}


def test_every_long_run_is_a_candidate(spark):
    # all keys and ids are made up for this test
    key, other, plain = "Zk3" * 8, "9fA_" * 5, "onlylettersinthisrun"
    texts = [f'{{"id":"{plain}","secret":"{key}","etag":"{other}"}}', f"see https://a.example/?token={key}&x=1&token={key} {other}", f"{plain} short1", None]
    found = secret_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'src' as path")).collect()
    assert sorted((r.doc_id, r.place, r.run, r.candidate) for r in found) == [(0, 0, 1, key), (0, 0, 2, other), (1, 1, 0, key), (1, 1, 1, key), (1, 2, 0, other)]
    signs = {r.run: (r.secret_word, r.harmless_word) for r in found if r.doc_id == 0}
    assert signs == {1: (1, 0), 2: (0, 1)}


def test_contaminated_passages(spark, rows):
    item = "the quick brown fox jumps over the lazy dog while twelve grey cats sleep on a warm stone wall"
    made = [(1, f"Before, {item.upper()}! after"), (2, item.replace("fox", "cow")), (3, None), (4, "the quick brown fox jumps"), (5, item), (5, item)]
    bench = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = contaminated_passages(spark.createDataFrame(made + [(i + 100, t) for i, t in rows], "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 9), (5, 9)}


def test_every_window_similar_enough_is_found(spark):
    words = [f"w{k}" for k in range(50)]
    made = [(i, " ".join([*words[:24], f"other{i}", *words[25:]])) for i in range(400)]
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = contaminated_passages(spark.createDataFrame(made, "doc_id long, text string"), bench).collect()
    assert {r.doc_id for r in found} == set(range(400))
    assert all(r.similarity == pytest.approx(41 / 51) for r in found)


def test_passages_equal_an_exact_search(spark):
    """Recall against all windows, compared one by one, on invented items with words changed, left out or added."""
    pick = random.Random(11)
    vocabulary = [f"w{k}" for k in range(300)]
    items = {i: pick.choices(vocabulary, k=pick.randint(5, 90)) for i in range(40)}
    items |= {i: [*items[0][:5], *pick.choices(vocabulary, k=30)] for i in range(40, 60)}
    made = []
    for i in range(600):
        text = list(items[i % 60])
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(text))
            text[at : at + pick.randint(0, 1)] = pick.choices(vocabulary, k=pick.randint(0, 1))
            text = text or ["w0"]
        made.append((i, " ".join([*pick.choices(vocabulary, k=pick.randint(0, 9)), *text, *pick.choices(vocabulary, k=pick.randint(0, 9))])))

    runs = lambda w: [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
    sets = {i: set(runs(w)) for i, w in items.items()}
    having = Counter(run for s in sets.values() for run in s)
    weight = lambda s: sum(math.log1p(len(items) / having[run]) if run in having else math.log1p(len(items)) for run in s)
    expected, most = {}, {}
    for doc, text in made:
        of_doc = runs(text.split(" "))
        for item, s in sets.items():
            if s.isdisjoint(of_doc):
                continue
            size = len(items[item]) - 4
            windows = [set(of_doc[k : k + size]) for k in range(len(of_doc))]
            alike = [weight(s & w) / weight(s | w) for w in windows]
            most[doc, item] = max(alike)
            whole = max(alike[: max(1, len(of_doc) - size + 1)])
            if whole >= 0.8:
                expected[doc, item] = whole
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contaminated_passages(spark.createDataFrame(made, "doc_id long, text string"), bench).collect()}
    missed = {pair: similarity for pair, similarity in expected.items() if pair not in found}
    assert len(expected) > 200 and len(missed) <= 0.01 * len(expected), missed
    assert all(0.8 - 1e-9 <= similarity <= most[pair] + 1e-9 for pair, similarity in found.items())


def test_repeated_ids_and_short_items(spark):
    item, other = (" ".join(f"{a}{k}" for k in range(20)) for a in "ab")
    made = [(1, f"intro {item}"), (1, f"{other} outro"), (2, "Two words!"), (3, "only two words"), (None, item)]
    bench = spark.createDataFrame([(7, item), (7, other), (8, "two words"), (9, other), (None, item), (10, "...")], "item_id long, text string")
    found = contaminated_passages(spark.createDataFrame(made, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.n_words) for r in found} == {(1, 7, 20), (1, 9, 20), (2, 8, 2)}


def test_secrets_without_labelled_findings(spark):
    # the string is made up for the test
    docs = spark.createDataFrame([(1, "api_key = abcd1234efgh5678ijkl", None), (2, None, "a")], "doc_id long, text string, path string")
    model = fit_secret_filter(secret_candidates(docs).selectExpr("*", "cast(null as int) AS secret"))
    assert model is None
    assert [(r.doc_id, r.probability, r.secret) for r in find_secrets(docs, model).collect()] == [(1, 1.0, True)]
    assert find_secrets(docs.limit(0), model).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for out in (similar_groups(none), drop_repeated_passages(none), pack_documents(none), compare_edits(none), drop_boilerplate(none)):
        assert out.count() == 0


@pytest.mark.parametrize(("query", "label"), [(document_toxicity, "toxic"), (document_quality, "quality")])
def test_held_out_accuracy(spark, query, label):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = query(spark, root).where("held_out").join(load(spark, root, "labels"), "doc_id").select("predicted", label).toPandas()
    assert (found["predicted"] == found[label]).mean() > 0.97


@pytest.mark.parametrize("at_once", [0, 1000])
def test_components_by_rounds_and_at_once(spark, monkeypatch, at_once):
    # a made-up chain, a ring and a link of a node to itself
    links = [(i, i + 1) for i in range(40, 0, -1)] + [(100, 102), (102, 101), (101, 100), (7, 7)]
    monkeypatch.setattr(components, "AT_ONCE", at_once)
    spark.sparkContext.setJobGroup(f"links-{at_once}", "links")
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"links-{at_once}"))
    spark.sparkContext.setJobGroup("", "")
    assert {tuple(r) for r in found} == {(i, 1) for i in range(1, 42)} | {(i, 100) for i in (100, 101, 102)}
    assert len(found) == 44 and (jobs < 10 or not at_once)
