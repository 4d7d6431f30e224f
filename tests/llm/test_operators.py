"""The corpus operators against brute force, exact round trips and held-out labels,
on small rows that the tests make up, odd ones included."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesguard.llm import bpe, likelihood, main_text, mixing, near_copies, near_vectors, quality, sharding, top_products
from seriesguard.llm import toxicity
from seriesguard.llm.box_tree import candidate_pairs, search
from seriesguard.llm.recurrent import Recurrent
from seriesguard.llm.shingles import many_odd_groups, signatures, similar

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, score string"


def documents(spark, rows):
    """Documents of (id, text, source), with extra columns named as results are."""
    full = [(i, t, "en", s, len(t or ""), 1, "x") for i, t, s in rows]
    return spark.createDataFrame(full, DOCS)


def prose(rng, n):
    return " ".join(rng.choice([f"w{i}" for i in range(400)], n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up texts: copies, near copies, short, empty and missing ones, a long one, repeated and missing ids."""
    rng = np.random.default_rng(4)
    base = prose(rng, 300)
    rows = [(1, base, "a"), (2, base, "a"), (2, base, "a"), (3, base + " more", "b"), (4, base.upper(), None)]
    rows += [(5, None, "a"), (6, "", "a"), (7, " \n\t", "b"), (8, "one two", "b"), (9, "One  two", "b"), (10, "one", None)]
    rows += [(11, prose(rng, 30_000), "c"), (None, "no id here at all", "c"), (12, "é <|endoftext|> 漢字 　  x ", "c")]
    rows += [(20 + i, prose(rng, 50), "abc"[i % 3]) for i in range(30)]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)


def linked_by_hand(rows, width, percent):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, root = [grams(r["text"]) for r in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and similar(len(sets[i] & sets[j]), len(sets[i]), len(sets[j]), percent):
                root = [root[j] if r == root[i] else r for r in root]
    ids = [r["doc_id"] if r["doc_id"] is not None else 10**9 for r in rows]
    return sorted((ids[i], len(sets[i]), min(ids[j] for j in range(len(rows)) if root[j] == root[i])) for i in range(len(rows)))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(odd_documents, width, percent):
    got = near_copies.near_copies(odd_documents, width, percent).collect()
    plain = [tuple(10**9 if r[c] is None else r[c] for c in ("doc_id", "n_shingles", "component_id")) for r in got]
    assert sorted(plain) == linked_by_hand(odd_documents.collect(), width, percent)


def test_one_of_each_group_stays(odd_documents, no_documents):
    kept = near_copies.one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(1) == 1 and not {2, 3, 4, 9} & set(ids) and {5, 6, 7, 8, 10, 11, 12, None} <= set(ids)
    assert near_copies.one_of_each(no_documents).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(8)
    for _ in range(300):
        n, percent = int(np.exp(rng.uniform(0, 7))), int(rng.choice([80, 90]))
        a = rng.integers(0, 2**64, n, np.uint64)
        change = int(rng.integers(0, 2 * n * (100 - percent) // (100 + percent) + 1))
        b = np.unique(np.concatenate([a[change // 2 :], rng.integers(0, 2**64, change - change // 2, np.uint64)]))
        a = np.unique(a)
        common = len(np.intersect1d(a, b))
        if len(b) and common < max(len(a), len(b)) and similar(common, len(a), len(b), percent):
            assert np.isin(signatures(a, percent), signatures(b, percent)).any()


def test_tree_keeps_every_possible_pair():
    rng = np.random.default_rng(2)
    points, labels = rng.poisson(rng.uniform(1, 9, (300, 1)), (300, 8)), rng.integers(0, 200, 300)
    odd = rng.integers(0, 2**64, (300, 2), np.uint64) & rng.integers(0, 2**64, (300, 2), np.uint64)
    sizes, found = points.sum(axis=1), {frozenset(p) for p in candidate_pairs(points, odd, labels, 80).tolist()}
    for i in range(300):
        for j in range(i):
            possible = 180 * np.minimum(points[i], points[j]).sum() >= 80 * (sizes[i] + sizes[j])
            possible &= 180 * int(np.bitwise_count(odd[i] ^ odd[j]).sum()) <= 20 * (sizes[i] + sizes[j])
            assert (frozenset((i, j)) in found) == (possible and labels[i] != labels[j])

    def grouped(pairs):
        group = {x: {x} for x in labels.tolist()}
        for i, j in pairs:
            joined = group[labels[i]] | group[labels[j]]
            group |= dict.fromkeys(joined, joined)
        return group

    across = candidate_pairs(points, odd, labels, 80, sides=np.arange(300) % 2).tolist()
    assert {frozenset(p) for p in across} == {p for p in found if sum(p) % 2}
    few = candidate_pairs(points, odd, labels, 80, closest=True).tolist()
    assert {frozenset(p) for p in few} <= found and len(few) < len(set(labels.tolist()))
    assert grouped(few) == grouped(map(tuple, found))
    assert search(points, odd, labels, 80)[1]
    assert search(points, odd, labels, 80, closest=True)[1] == (len(few) == len(found))
    dense = search(np.full((40, 8), 9), np.zeros((40, 1), np.uint64), np.arange(40), 80, closest=True)
    assert len(dense[0]) == 39 and not dense[1]


def test_parities_of_large_sets_compare_across_sizes():
    rng = np.random.default_rng(3)
    members = np.unique(rng.integers(0, 2**64, 4200, np.uint64))
    large, small = many_odd_groups(members), many_odd_groups(members[:4000])
    assert len(large) == 2 * len(small) == 128 and len(many_odd_groups(members[:2048])) == 0
    assert np.bitwise_count((large[:64] ^ large[64:] ^ small).view(np.uint64)).sum() <= 200


def test_long_near_copies_link_and_long_texts_with_a_common_passage_do_not(spark):
    rng = np.random.default_rng(12)
    base, other = prose(rng, 4090), prose(rng, 4000)
    passage = " ".join(base.split()[:400])
    rows = [(1, base, "a"), (2, base + " " + prose(rng, 30), "a"), (3, passage + " " + other, "a"), (4, passage, "a")]
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(documents(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}


def test_large_blocks_are_searched_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 100)
    groups = [0] * 1000 + [1] * 150 + list(range(2, 22))  # a large group, a smaller one and single sets in one block
    rows = spark.createDataFrame([(7, v, g) for v, g in enumerate(groups)], "mark long, v long, component long")
    tiles = {}
    for r in near_copies._tiles(rows).collect():
        tiles.setdefault((r["low"], r["high"]), []).append((r["v"], r["tile"]))
    assert max(map(len, tiles.values())) < 300
    met = {frozenset((a, b)) for (low, high), t in tiles.items() for a, x in t for b, y in t if a != b and (low == high or x != y)}
    assert all(frozenset((a, b)) in met for a in range(1000, 1170) for b in range(a))


def test_every_training_document_shapes_the_model(spark):
    # Made-up texts: one long document alone has its words in a fixed order.
    ordered = " ".join(f"c{i % 7}" for i in range(100_000))
    rows = [(i, ordered if i == 1 else f"a{i % 5} b{i % 3}", "a") for i in range(4000)]
    got = likelihood.score(documents(spark, rows), F.lit(False)).where("doc_id = 1").first()
    assert got["score"] > 0.5 * got["base_score"]


def test_mix_meets_targets(odd_documents, no_documents):
    rows = mixing.mix(odd_documents, ["doc_id", "source"]).select("row.*", "size", "source_size", "target", "taken").collect()
    assert len(rows) == odd_documents.count()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    sources = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    total = sum(r["size"] for r in rows)
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    for name, (size, target) in sources.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(r["taken"] for r in rows if r["source"] == name) - target) <= 2 * mixing.BLOCK_WORDS
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixing.mix(no_documents, ["doc_id"]).count() == 0


def test_targets_by_hand(spark):
    """Words 100, 100, 100 at weights 3, 1, 2 share 450: a stops at 200, b and c share 250 as 1 to 2."""
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 100)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 200, "b": 250 / 3, "c": 500 / 3})


def test_shards_are_even_and_gapless(spark, odd_documents, no_documents):
    rng = np.random.default_rng(3)
    docs = documents(spark, [(i, "same text" if i % 3 else prose(rng, 20), "a") for i in range(3000)])
    rows = sharding.shard(docs, 8).collect()
    for s in range(8):
        mine = [r for r in rows if r["shard"] == s]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
        assert sum(r["size"] for r in mine) == pytest.approx(sum(r["size"] for r in rows) / 8, rel=0.02)
    assert sharding.shard(odd_documents).count() == odd_documents.count()
    assert sharding.shard(no_documents).count() == 0


def test_encoding_equals_the_public_library(odd_documents, no_documents):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_file()
    public = Tokenizer.from_file(path)
    encoder = bpe.Bpe(odd_documents, path)
    encoded = odd_documents.select("text", encoder.encode(odd_documents["text"]).alias("ids"))
    for r in encoded.withColumn("back", encoder.decode(F.col("ids"))).collect():
        assert r["ids"] == public.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["back"] == (r["text"] or "")
    assert bpe.encoded_documents(no_documents).count() == 0


def test_encoder_on_odd_white_space():
    from tokenizers import Tokenizer

    path = bpe.vocabulary_file()
    public, encoder = Tokenizer.from_file(path), bpe.Encoder(bpe.Vocabulary(path))
    rng = np.random.default_rng(6)
    signs = [" ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "the", "'s", "é", "1", "²", "!!", "<|endoftext|>", "漢", "\0"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 12))) for _ in range(3000)] + ["abcdefgh" * 500]
    got = [np.frombuffer(x, np.int32).tolist() for x in encoder.encode([t.encode() for t in texts])]
    assert got == [public.encode(t, add_special_tokens=False).ids for t in texts]


def test_toxic_texts_are_found(spark, no_documents):
    """Made-up insults mark the toxic texts; one form of them is never seen in learning."""
    rng = np.random.default_rng(5)
    rows = [(i, prose(rng, 80) + (f" blargh{'abcdef'[i % 6]} snorf" if i % 5 == 0 else ""), "a") for i in range(600)]
    docs = documents(spark, [*rows, (1000, prose(rng, 60) + " blarghz blarghq snorf", "a"), (1001, None, "a"), (1002, "", "a")])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(docs["text"], model)).collect()}
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(600))
    assert got[1000] > 0.5 > got[1001] == got[1002] >= 0
    unlabelled = toxicity.fit(docs, labels.limit(0))
    assert docs.where(toxicity.toxicity(docs["text"], unlabelled).isNull()).count() == 0
    assert toxicity.without_toxic(no_documents, labels).count() == 0


def test_segments_are_all_maximal():
    assert toxicity.segments([(0, 2.0), (1, 1.0), (9, 4.0)]) == [(0, 1, 3.0), (9, 9, 4.0)]
    assert toxicity.segments([(0, 3.0), (2, 3.0)]) == [(0, 2, 5.0)]
    assert toxicity.segments([]) == []


def test_quality_keeps_clean_documents(spark, no_documents):
    rng = np.random.default_rng(7)
    texts = [" ".join(["word"] * 60) if i % 4 == 0 else prose(rng, 60) for i in range(400)]
    docs = documents(spark, [*((i, t, "a") for i, t in enumerate(texts)), (900, None, None), (None, "a b c", "a")])
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.good_documents(docs, labels).collect()}
    assert all((i in kept) == (i % 4 != 0) for i in range(200, 400))
    assert quality.good_documents(no_documents, labels).count() == 0


def test_likelihood_is_a_probability_and_beats_counts(spark, no_documents):
    """Made-up texts in two vocabularies: the state tells which one a text is in."""
    rng = np.random.default_rng(9)
    rows = [(i, " ".join(rng.choice([f"{'xy'[i % 2]}{j}" for j in range(60)], 60)), "a") for i in range(400)]
    docs = documents(spark, [*rows, (1000, None, "a"), (1001, "neverseen", "a")])
    got = {r["doc_id"]: r for r in likelihood.score(docs, F.col("doc_id") % 5 == 1).collect()}
    held_out = [r for r in got.values() if r["held_out"] and r["doc_id"] < 1000]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert got[1000]["n_tokens"] == got[1000]["n_known"] == 1 and got[1001]["n_known"] == 1
    assert all(r["score"] < 0 for r in got.values())
    assert likelihood.score(no_documents, F.lit(False)).count() == 0


@pytest.mark.parametrize("listed", [3, 1 << 17])
def test_base_scores_equal_a_plain_count(spark, odd_documents, monkeypatch, listed):
    monkeypatch.setattr(likelihood, "LISTED", listed)
    rows = [(r["doc_id"], (r["text"] or "").encode().lower().split()) for r in odd_documents.collect()]
    held_out = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    counts = Counter(w for i, t in rows if i is None or i % 5 != 1 for w in [*t, b""])
    n, distinct = counts.total(), len(counts)
    want = sorted(
        (str(i), len(t) + 1, sum(counts[w] > 0 for w in [*t, b""]), n,
         round(sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (distinct + 1))) for w in [*t, b""]), 4))
        for i, t in rows
    )
    got = likelihood.score(odd_documents, held_out).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in got) == want


def test_recurrent_output_sums_to_one():
    model = Recurrent.start(np.full(10, 0.1))
    model.train([np.array([2, 3, 4, 0] * 60)])
    each = model.log_likelihoods([np.array([i]) for i in range(10)])
    assert np.exp(each).sum() == pytest.approx(1, abs=1e-3)


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header><p>Site</p></header>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies. Really.</div>
<article><h1>A &amp; B</h1><p>First  part,
with <b>bold</b> text&nbsp;here.<p>Second &lt;part&gt;.</p><div class="ad">Buy now. It is cheap.</div>
<div class="comments"><p>Nice post. I liked it a lot.</p></div></article>
<aside><p>Other stories you may like.</p></aside><form><p>Sign up.</p></form><footer>&copy; Us</footer></body></html>"""


def test_main_text_of_a_made_up_page(spark):
    want = "A & B\n\nFirst part, with bold text here.\n\nSecond <part>."
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>x < y</p" * 3), (5, "<" * 5000)], "page_id long, html string")
    got = {r[0]: r[1] for r in pages.select("page_id", main_text.main_text(pages["html"])).collect()}
    assert got[1] == want and got[2] == got[3] == "" and got[5] is not None


def test_minimum_cut_is_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lean = rng.normal(0, 1, 6).tolist()
        edges = {(i, j): float(rng.uniform(0, 1)) for i in range(6) for j in range(i) if rng.random() < 0.5}

        def cost(side):
            cut = sum(c for (i, j), c in edges.items() if side[i] != side[j])
            return cut + sum(abs(x) for x, s in zip(lean, side) if s != (x > 0))

        every = [[bool(m >> i & 1) for i in range(6)] for m in range(64)]
        assert cost(main_text.minimum_cut(lean, edges)) == pytest.approx(min(map(cost, every)))


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 1, (300, 6)).round(1) * rng.choice([0.1, 1, 5], (300, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)]
    odd = [(1000, None, 0), (1001, [1.0, None], 0), (1002, [float("nan")], 0), (None, [1.0], 0)]
    docs = vectors(spark, rows + odd)
    whole = docs.select("vec_id", top_products.whole_components(docs["embedding"]).alias("whole"))
    got = sorted(map(tuple, top_products.top_products(whole, F.col("vec_id") % 50 == 0).collect()))
    ints = np.floor(256 * values.astype(np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(ints[q] @ ints[j]), j) for j in range(300) if j != q)[:5]
        want += [(q, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert got == want
    assert top_products.top_products(whole.limit(0), F.lit(True)).count() == 0


def test_near_vectors_find_their_links(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(0, 1, (200, 16))
    copies = base[0] + rng.normal(0, 0.05, (150, 16))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([base, copies]))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("inf")] * 16, 0), (903, [None] * 16, 0)]
    docs = vectors(spark, rows + odd)
    found = near_vectors.near_vectors(docs)
    got = {r["vec_id"]: r for r in found.collect()}
    assert len(got) == len(rows) + 4 and near_vectors.recall(docs, found) >= 0.9
    assert all(got[i]["component_id"] == 0 for i in range(200, 350)) and got[0]["kept"] and not got[200]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903))
    assert near_vectors.near_vectors(docs.limit(0)).count() == 0


def test_near_vectors_find_the_links_of_a_large_group(spark):
    rng = np.random.default_rng(6)
    copies = rng.normal(0, 1, 16) + rng.normal(0, 0.1, (6000, 16))
    docs = vectors(spark, [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([copies, rng.normal(0, 1, (1500, 16))]))])
    found = near_vectors.near_vectors(docs)
    assert near_vectors.recall(docs, found.where("vec_id < 6000")) >= 0.95


def test_tables_keep_all_rows(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    for query in (sharding.shard_documents, mixing.mix_documents, toxicity.score_toxicity):
        assert query(spark, small_tables).count() == docs.count()


def test_documents_may_have_columns_named_as_working_ones(spark):
    docs = documents(spark, [(i, "good words here" if i % 2 else "bad words there", "a") for i in range(40)])
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(30)], "doc_id long, quality int, toxic int")
    clashing = docs.withColumn("wanted", F.lit("x")).withColumn("labelled_id", F.lit(1.5))
    assert toxicity.without_toxic(clashing, labels).columns == clashing.columns
    assert quality.good_documents(clashing, labels).columns == clashing.columns
