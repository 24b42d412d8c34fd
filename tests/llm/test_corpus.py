"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, addresses, numbers and pages here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from panelspark.llm import components, jobs, mixing, neighbours, packing, page_text, personal_data, quality_model, quality_rules, sharding, shingle_join, toxicity
from panelspark.llm.labelled_pages import labelled_pages

DOCS = "doc_id long, text string, source string, size string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(count: int, seed: int = 3) -> list[str]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(300)]
    return [" ".join(draw.choices(words, k=draw.choice((1, 4, 5, 30, 200)))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, blanks, a long text, copies, repeated rows and other scripts."""
    texts = [None, "", "  \n ", "one", "Long " * 30_000, "same words stand here again", "same words stand here again", "naïve café 日本語 \U0001f600 x", "a  b\n \n c   d "] + made_up(40)
    rows = [(i, t, random.Random(i).choice(["x", "y", "ü", None]), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2] + [(None, "no id at all", "x", "", "")], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def plain(df):
    """Only the columns that operators name; others clash on purpose."""
    return df.select("doc_id", "text", "source")


# sharding


def test_capacity_is_the_least_over_all_cuts():
    draw = random.Random(1)
    for _ in range(60):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(1, 9))]
        shards = draw.randint(1, 4)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)))) for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert sharding.least_capacity(np.array(sizes), shards) == best
        placed = sharding.cut_contiguous(np.array(sizes), shards)
        assert list(placed) == sorted(placed) and max(np.bincount(placed, sizes)) <= best


def test_shards_keep_copies_together_and_number_rows(odd_docs, no_docs):
    rows = sharding.assign_shards(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count()
    for k in range(3):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))
    assert all(len({r.shard for r in rows if r.text == t}) == 1 for t in {r.text for r in rows})
    assert sharding.assign_shards(no_docs, 3).count() == 0


# packing


def test_packed_pieces_restore_every_document(odd_docs, no_docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Made up: texts that hold the string of an added token.
    marked = ["a<|endoftext|>b", "<|endoftext|>", "one two <|endoftext|><|endoftext|> three \n <|endoftext|", "ends  <|endoftext|>\n\n next"]
    docs = plain(odd_docs).where("doc_id is not null").dropDuplicates(["doc_id"])
    docs = docs.unionByName(odd_docs.sparkSession.createDataFrame([(900 + i, t, "x") for i, t in enumerate(marked)], docs.schema))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(docs, ranks, length=64, open_windows=4).collect()
    for doc in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0, *(len(p.ids) // 4 for p in own)])[:-1].tolist()
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sum(len(q.ids) // 4 for q in sequences.setdefault(p.sequence_id, []))
        sequences[p.sequence_id].append(p)
    lengths = [sum(len(p.ids) // 4 for p in s) for s in sequences.values()]
    assert max(lengths) <= 64 and sum(n < 64 for n in lengths) <= 1
    assert packing.pack_documents(plain(no_docs), ranks).count() == 0


# mixing


def test_mix_meets_targets_by_repeated_resharing(odd_docs, no_docs):
    rows = mixing.mix_sources(plain(odd_docs)).collect()
    assert len(rows) == odd_docs.count() and all(r["size"] == len(WORD.findall(r.text or "")) for r in rows)
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in {r.source for r in rows}}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        target = {s: 2 * sizes[s] if s in full else left * weights[s] / sum(weights[o] for o in order if o not in full) for s in order}
        over = {s for s in order if target[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for s in order:
        taken = [sum(p.words for p in r.passes) for r in rows if r.source == s]
        assert abs(sum(taken) - target[s]) <= 1 and {round(r.target, 6) for r in rows if r.source == s} == {round(target[s], 6)}
    assert all(sum(p.words for p in r.passes) <= 2 * r["size"] for r in rows)
    assert mixing.mix_sources(plain(no_docs)).count() == 0


def test_training_order_is_sorted_and_cuts_after_words(odd_docs):
    mixed = mixing.mix_sources(plain(odd_docs))
    rows = mixing.training_order(mixed).collect()
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    assert sum(len(WORD.findall(r.text)) for r in rows) == sum(p.words for r in mixed.collect() for p in r.passes)


# personal data


def test_spans_equal_plain_patterns(spark):
    texts = ["Write a@b.co.uk_c@d.org, or x@y", "1.2.3.4.5.6.7.8 and 256.1.1.1 or 10.0.0.001", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (555) 010-9999 +12 3 +44", None, "", "é\U0001f600 a@b.cd", "9" * 5000, "a" * 20_000 + "@", "token = \"0123456789abcdef0123\""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def luhn(number: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(number))) % 10 == 0

    digits = lambda m: re.sub(r"\D", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    for row in personal_data.add_spans(docs, personal_data.train_spans(docs)).withColumn("hidden", personal_data.redact(personal_data.F.col("text"), personal_data.F.col("spans"))).collect():
        text = row.text or ""
        assert [(s.kind, s.start, s.end) for s in row.base_spans] == [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]
        assert row.spans[:len(row.base_spans)] == row.base_spans and all(text[s.start:s.end] == s.value for s in row.spans)
        assert row.hidden == row.text if not row.spans else not any(s.value in row.hidden for s in row.spans)


# near-duplicates


def test_duplicate_classes_equal_brute_force(spark, odd_docs, no_docs):
    draw = random.Random(5)
    texts = [None, "", "ONE two", "one TWO", *made_up(25)]
    for text in made_up(12, seed=9):
        for _ in range(6):
            words = text.split()
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    passage = " ".join(made_up(1, seed=2)[0].split()[:60])
    texts += [f"{passage} tail {i} of its own {i * i}" for i in range(15)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, node long")
    sets = []
    for t in texts:
        words = WORD.findall((t or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    rows = shingle_join.duplicate_classes(docs).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), c) for s, c in zip(sets, label)]
    assert shingle_join.duplicate_classes(plain(no_docs)).count() == 0
    assert shingle_join.duplicate_classes(plain(odd_docs)).count() == odd_docs.count()


def test_frequent_shingles_are_compared_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "GROUP", 16)
    draw = random.Random(8)
    # Token 1: a class of 300 sets and 60 sets of 20 others; token 2: one class only; token 3: rare.
    classes = {node: 1000 if node < 300 else 2000 + node % 20 for node in range(360)}
    rows = [(1, 360, node) for node in range(360)] + [(2, 40, node) for node in range(40)] + [(3, 3, node) for node in (5, 301, 302)]
    size = {node: draw.randint(60, 100) for node in classes}
    bits = {node: np.packbits([draw.random() < 0.005 for _ in range(shingle_join.BITS)]).tobytes() for node in classes}
    shared = spark.createDataFrame([(t, r, node, size[node], bits[node]) for t, r, node in rows], "token long, rows long, node long, n long, bits binary")
    known = spark.createDataFrame(list(classes.items()), "node long, component long")
    far = lambda a, b: (int.from_bytes(bits[a]) ^ int.from_bytes(bits[b])).bit_count()
    fits = lambda a, b: 100 * min(size[a], size[b]) >= 75 * max(size[a], size[b]) and 175 * far(a, b) <= 25 * (size[a] + size[b])
    expected = {(a, b) for a, b in itertools.combinations(classes, 2) if classes[a] != classes[b] and fits(a, b)}
    assert len(expected) > 1000
    assert {(r.a, r.b) for r in shingle_join.open_pairs(shared, known, 75, False).collect()} == expected
    assert {(r.a, r.b) for r in shingle_join.open_pairs(shared, known, 75, True).collect()} <= expected
    grouped = shared.join(known, "node").withColumnRenamed("component", "group")
    for nearest_only in (True, False):
        placed = shingle_join.placed_rows(grouped, 32, nearest_only).groupBy("_bucket", "_low", "_high").count()
        assert max(r["count"] for r in placed.collect()) <= 4 * 16


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


# neighbours


@pytest.mark.parametrize("limits", [{}, {"block_rows": 100}, {"block_rows": 100, "sample_rows": 4}], ids=["one region", "regions", "regions in parts"])
def test_neighbours_have_recall_and_exact_scores(spark, limits):
    base = np.random.default_rng(4).standard_normal((1500, 16)).round(3)
    base[40:60] = base[7]
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [1.0] * 3), (2400, [None] * 16), (2500, [1.0, 2.0]), (2501, [1.0, 5.0]), (2502, [1.0, 2.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(vectors, vectors.where("vec_id % 50 = 0"), **limits).collect()
    # a vector meets those of its length
    assert [(r["rank"], r.vec_id, r.score) for r in found if r.query_id == 2500] == [(1, 2502, 0.5), (2, 2501, 3.0)]
    hits = 0
    for q in range(0, 1500, 50):
        away = np.sqrt(((base - base[q]) ** 2).sum(1))
        exact = [int(i) for i in np.lexsort((np.arange(1500), away)) if i != q][:10]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11)) and all(abs(r.score - away[r.vec_id]) < 1e-12 for r in mine)
        hits += len({r.vec_id for r in mine} & set(exact))
    assert hits >= 0.9 * 300 and {r.query_id for r in found} == {*range(0, 1500, 50), 2500}
    assert neighbours.search(vectors.limit(0), vectors.limit(0)).count() == 0
    assert neighbours.search(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2


# page text


def test_pages_outside_the_training_set(spark):
    right = total = 0
    model = page_text.fit_pages(labelled_pages())
    for page in labelled_pages(150, seed=99):
        blocks = page_text.read_blocks(page)
        right += sum(a == b.main for a, b in zip(model.label(blocks), blocks))
        total += len(blocks)
    assert right >= 0.97 * total
    html = "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Tom &amp; Ann</h1><p>First  <b>bo</b>ld\n text.<p>Second &eacute; part.</article><footer>&copy; none</footer>"
    icon = html.replace("First ", "First <svg class=\"icon\" data-of='a>b'/>")
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<nav><a href=/>x</a></nav>"), (5, icon)], "page_id long, html string")
    article = "Tom & Ann First bold text. Second é part."
    assert [r.main_text for r in page_text.extract_main_text(pages).orderBy("page_id").collect()] == [article, "", "", "", article]
    assert [b.text for b in page_text.read_blocks("<p>One <svg class='icon'><title>x</title><path d='/'/></svg> two.</p><p>Three.</p>")] == ["One two.", "Three."]


def test_pages_cut_off_inside_a_tag_keep_their_earlier_text(spark):
    attributes = " ".join(f'data-a{k}="v{k}"' for k in range(100))
    for end in (attributes, attributes + ' class="cut', "<a " * 50_000, "<!x " * 50_000):
        started = time.perf_counter()
        assert [b.text for b in page_text.read_blocks("<p>Text before.</p><div " + end)] == ["Text before."]
        assert time.perf_counter() - started < 5
    assert [b.text for b in page_text.read_blocks("""<p title="it"s" data-x='a>b'>1 < 2 > 0</p>""")] == ["1 < 2 > 0"]
    assert page_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


# learned and ruled quality


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifiers_on_held_out_labels(spark, odd_docs, no_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    apart = "crc32(cast(cast(doc_id as string) as binary)) % 5"
    truth = {r.doc_id: r for r in labels.collect()}
    quality = quality_model.train_quality(docs, labels.where(f"{apart} <> 0"))
    seen = [(truth[r.doc_id].quality, r.score >= 0.3) for r in quality_model.score_quality(docs, quality, ["doc_id"]).collect() if r.doc_id in truth and held_out(r.doc_id)]
    assert np.mean([a == b for a, b in seen]) >= 0.97
    toxic = toxicity.train_toxicity(docs.where(f"{apart} <> 0"), labels.where(f"{apart} <> 0 and toxic = 1"), 0.1)
    seen = [(truth[r.doc_id].toxic, r.score >= 0.5) for r in toxicity.score_toxicity(docs, toxic, ["doc_id"]).collect() if r.doc_id in truth and held_out(r.doc_id)]
    assert np.mean([b for a, b in seen if a]) >= 0.7 and np.mean([b for a, b in seen if not a]) <= 0.02
    for scored in (quality_model.score_quality(odd_docs, quality, odd_docs.columns), toxicity.score_toxicity(odd_docs, toxic, odd_docs.columns)):
        rows = scored.collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows) and all(r.score == 0 for r in rows if not (r.text or "").strip())
    assert quality_model.score_quality(no_docs, quality_model.train_quality(plain(no_docs), labels), ["doc_id"]).count() == 0


def test_rule_counts_equal_plain_loops(spark, odd_docs, no_docs):
    texts = ["a b c d e a b c d e f", "x x x x x x x x x", "one\ntwo\none\n\n \none", "| a | b # $", None, "a b c d e f a b c d g a b c d e"]
    docs = plain(odd_docs).unionByName(spark.createDataFrame([(900 + i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    trusted = docs.select("doc_id").where("doc_id % 2 = 0").distinct()
    for r in quality_rules.judge_quality(docs, trusted).collect():
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {run for run in set(runs) if len(runs) < 5000 and runs.count(run) > 1} or ({runs[0]} if len(runs) >= 5000 else set())
        repeated = {i + k for i, run in enumerate(runs) if run in twice for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(plain(no_docs), trusted).count() == 0


def test_verdicts_trust_every_document_labelled_good(spark, tmp_path):
    ids = spark.range(30_000).withColumnRenamed("id", "doc_id")
    ids.selectExpr("doc_id", "concat('w', doc_id % 9000, ' v', doc_id % 7000) as text").write.parquet(f"{tmp_path}/documents.parquet")
    ids.selectExpr("doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    # Where all documents are trusted, none looks less like trusted text than another.
    assert jobs.quality_verdicts(spark, str(tmp_path)).where("abs(likelihood_ratio) > 1e-9").count() == 0


def test_further_links_join_known_classes(spark):
    pairs = lambda rows: spark.createDataFrame(rows, "a long, b long")
    classes = components.components(pairs([(1, 2), (5, 6), (7, 8)]))
    found = {r.node: r.component for r in components.joined(classes, pairs([(6, 2), (9, 8), (11, 12)])).collect()}
    assert found == {1: 1, 2: 1, 5: 1, 6: 1, 7: 7, 8: 7, 9: 7, 11: 11, 12: 11}
    assert components.joined(classes, pairs([])).count() == 6
    assert components.components(pairs([])).count() == 0


def test_pipeline_keeps_one_document_of_each_class(spark):
    import corpus_pipeline

    text = "one two three four five six seven eight nine ten"
    rows = [(3, text), (5, text.upper()), (7, "a text of its own with some words"), (7, "a text of its own with some words"),
            (8, "first of two texts that share an id"), (8, text), (9, None), (10, ""), (None, "no id here"), (None, "no id here"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text or "") for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect())
    assert kept == sorted([(3, text), (7, rows[2][1]), (8, rows[4][1]), (9, ""), (10, ""), (0, "no id here")])
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), "").count() == 0
