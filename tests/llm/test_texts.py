"""The text operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import itertools
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from flockstat.llm import components, decontamination, html_text, personal_data, quality_classifier, quality_rules, simhash, toxicity
from flockstat.llm.labelled_pages import labelled_pages

DOCS = "doc_id long, text string, score string, node string"


def frame(spark, texts):
    return spark.createDataFrame([(i + 1, text, "x", "y") for i, text in enumerate(texts)], DOCS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


ODD = [None, "", " \n\t ", "one", "One two", "a\x0bb\xa0c", "é É e", "x" * 3000, "same line here, twice\nsame line here, twice"]


def plain_components(nodes, links):
    root = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(50, 70)] + [(7, 7), (200, 199)] + [(rng.randint(300, 360), rng.randint(300, 360)) for _ in range(40)]
    nodes = sorted({node for link in links for node in link})
    got = {row.node: row.root for row in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {node: got.get(node, node) for node in nodes} == plain_components(nodes, links)
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(25):
        base = words(rng, 80).split()
        texts += [" ".join(base[:i] + [words(rng, 1)] + base[i:]) for i in rng.choices(range(80), k=4)] + [" ".join(base)] * 2
    got = by_id(simhash.near_duplicates(frame(spark, texts)))

    def plain(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0

    prints = {i + 1: plain(text) for i, text in enumerate(texts)}
    assert {i: row.fingerprint for i, row in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: row.component_id for i, row in got.items()} == plain_components(prints, links)


@pytest.mark.parametrize("tree_nodes", [10, 10_000])
def test_split_trees_lose_no_link(spark, tree_nodes):
    rng = random.Random(3)
    values = sorted({0x0F0F00FF12345678 ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) % 2**62 for _ in range(150)})
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    roots = {row.node: row.root for row in components.components(simhash.fingerprint_links(nodes, tree_nodes=tree_nodes)).collect()}
    links = [(a, b) for a, b in itertools.combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 3]
    assert {i: roots.get(i, i) for i in range(len(values))} == plain_components(range(len(values)), links)


@pytest.mark.parametrize("scan_starts", [3, 20_000])
def test_benchmark_overlap_matches_a_plain_search(spark, scan_starts):
    rng = random.Random(4)
    items = [(9, words(rng, 30)), (10, words(rng, 13)), (11, "short Item"), (12, "lone"), (13, None), (14, "...")]
    items.append((15, items[0][1]))
    texts = ODD + [f"{words(rng, 20)} {items[0][1].upper() if i % 2 else items[0][1]}, {words(rng, i * 100)} short item" for i in range(8)]
    texts += [" ".join(items[1][1].split()[:12]), "lone, LONE " + words(rng, 50), items[1][1] + "; " + items[1][1]]
    got = by_id(decontamination.benchmark_overlap(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"), scan_starts=scan_starts))
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for i, text in enumerate(texts):
        own, hit, found = cut(text), set(), set()
        for item, item_text in items:
            parts = cut(item_text)
            n = min(13, len(parts))
            for window in {tuple(parts[k:k + n]) for k in range(len(parts) - n + 1)} if n else ():
                for at in range(len(own) - n + 1):
                    if tuple(own[at:at + n]) == window:
                        hit |= set(range(at, at + n))
                        found.add(str(item))
        row = got[i + 1]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_quality_counts_match_plain_counts(spark):
    rng = random.Random(5)
    part = words(rng, 12)
    texts = ODD + [words(rng, 40), f"{part} {words(rng, 5)} {part}\n{part}\n\n{part}", "na " * 30, "#a $$ <b>|\n" * 30]
    docs = frame(spark, texts)
    got = by_id(quality_rules.judge(docs, docs.where("doc_id > 9").select("doc_id"), buckets=64))
    for i, text in enumerate(texts):
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[k:k + 8]) for k in range(len(own) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = got[i + 1]
        want = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
        assert not (row.base_failed and row.kept)


@pytest.mark.parametrize("size, buckets", [("sf0.01", None), ("sf0.1", None), ("sf0.1", 1 << 14), ("sf0.1", 1 << 20)])
def test_quality_verdicts_agree_with_labels_however_many_ngrams_share_a_count(spark, data_dir, size, buckets):
    docs, labels = (spark.read.parquet(f"{data_dir}/{size}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_rules.judge(docs, quality_rules.trusted_documents(labels), buckets).cache()
    shares = {row.quality: row.kept for row in judged.where("not base_failed").join(labels, "doc_id")
              .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert judged.count() == docs.count() and shares[0] <= 0.01 and shares[1] >= 0.99


def test_likelihood_ratios_match_a_plain_calculation(spark):
    rng = random.Random(16)
    texts, buckets = [words(rng, rng.randint(0, 30)) for _ in range(60)], 1 << 40
    docs = frame(spark, texts)
    trusted = [i for i in range(1, 61) if i % 3 == 0]
    got = {row.ngram: row.ratio for row in quality_rules.likelihood_ratios(docs, docs.where("doc_id % 3 = 0"), buckets).collect()}
    parts = [text.split() for text in texts]
    ngrams = [[(w,) for w in own] + list(itertools.pairwise([*own, None] if own else [])) for own in parts]
    corpus, target = Counter(itertools.chain(*ngrams)), Counter(itertools.chain(*(ngrams[i - 1] for i in trusted)))
    share = target.total() / corpus.total()
    want = [np.log((target[g] + 4 * share) / (share * (n + 4))) for g, n in corpus.items()]
    assert len(got) == len(want) and np.allclose(sorted(got.values()), sorted(want), atol=1e-5)


def repeated_by_all_pairs(texts):
    """Ids of one-line texts that are linked to an earlier one, with every pair compared."""
    shingles = [{text[i:i + 10] for i in range(len(text) - 9)} for text in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i + 1 for i in range(len(texts)) if find(i) != i}


def test_fixed_spans_match_their_patterns():
    rng = random.Random(7)
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    texts = ["".join(rng.choices("0123456789.@ a-+(", k=60)) for _ in range(3000)] + ["4111 1111-11111111", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "@x.y"]
    for text in texts:
        want = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                        "card": 13 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
                if fits:
                    want.append((kind, m.start(), m.end()))
        assert personal_data.fixed_spans(text) == want


def test_span_field_finds_unseen_made_up_secrets(spark):
    field = personal_data.train(personal_data.invented_sentences(200), rounds=40)
    marked = personal_data.invented_sentences(200, seed=11)
    found = [set(field.spans(text)) for text, _ in marked]
    hits = sum(len(own & set(spans)) for own, (_, spans) in zip(found, marked))
    assert hits >= 0.75 * sum(len(spans) for _, spans in marked) and hits >= 0.75 * sum(map(len, found))
    secret = "7f3a" * 10  # made up for this test
    rows = by_id(personal_data.personal_data(frame(spark, [*ODD, f'mail a.b@c.org or token = "{secret}" now']), field))
    row = rows[len(ODD) + 1]
    assert (row.n_email, row.spans) == (1, "email:5:14,secret:27:67")
    assert row.base_sha256 == hashlib.sha256(b"email:5:14").hexdigest() and rows[1].spans == ""


def test_spelt_out_addresses_and_plain_secrets_are_found_after_numbers():
    field = personal_data.train(personal_data.invented_sentences())
    for lead in ["Room 12 or write to ", "Room 12 write to ", "Room 12 ", "seen 7 " * 31, "seen 7 " * 31 + "now ", "so 7 or 8 " * 12 + "and ", "line\n" * 200, "4\nline\n" * 200]:
        for value in ["anna at example dot com", "correcthorse"]:  # made up for this test
            text = lead + "password: " * (value == "correcthorse") + value + " if you like to"
            assert [text[start:end] for _, start, end in field.spans(text)] == [value], text
    assert field.spans("The secret garden and the password reset are a token of love") == []


def test_documents_without_or_with_shared_ids_stay(spark):
    rng = random.Random(14)
    texts = [words(rng, 80) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (3, texts[4]), (9, texts[5]), (9, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    want = {*rows[:4], rows[5], rows[6]}
    assert kept.count() == len(want) and {tuple(row) for row in kept.collect()} == want


def test_contaminated_documents_take_no_others_of_their_id(spark, tmp_path):
    rng = random.Random(15)
    item, clean = words(rng, 30), words(rng, 80)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(7, item), (7, clean), (None, item), (None, clean)], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated_documents(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == [(7, clean), (None, clean)]


def test_html_blocks_and_held_out_pages(spark):
    field = html_text.train(labelled_pages(80), rounds=40)
    pages = labelled_pages(80, seed=21)
    right = [a == b for html, labels in pages for a, b in zip(field.decode(html_text.read_blocks(html)), labels, strict=True)]
    assert np.mean(right) > 0.95
    html = "<nav><a>Home</a></nav><article><h1>A &amp;\n b</h1><p>One<br>two<p>Three &lt;x&gt;<script>no()</script></article><footer>&copy; us</footer>"
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "", ""), (4, "v", "<p")], "page_id long, url string, html string")
    got = {row.page_id: (row.text, row.n_chars) for row in html_text.extract(rows, field).collect()}
    assert got == {1: ("A & b\n\nOne two\n\nThree <x>", 25), 2: ("", 0), 3: ("", 0), 4: ("<p", 2)}


def test_the_likeliest_labels_are_the_best_of_all():
    rng = np.random.default_rng(17)
    field, (html, _) = html_text.train(labelled_pages(20), rounds=5), labelled_pages(1, seed=3)[0]
    blocks = html_text.read_blocks(html)[:9]
    for _ in range(20):
        field.weights, field.change = rng.normal(size=field.weights.shape), 3 * rng.normal(size=(2, 2))
        scores = field.emissions(field.rows(blocks))
        total = lambda labels: sum(scores[i, label] for i, label in enumerate(labels)) + sum(field.change[a, b] for a, b in itertools.pairwise(labels))
        assert np.isclose(total(field.decode(blocks)), max(map(total, itertools.product((0, 1), repeat=len(blocks)))))


def test_spans_are_the_best_segmentation_of_all():
    rng = np.random.default_rng(18)
    text = "call 12 a@b.c now 3"
    places = [word.span() for word in re.finditer(r"\S+", text)]
    found, rows = personal_data._candidates(text, places)

    def best(at, scores):
        """Greatest score of the words from ``at`` on, and its spans."""
        ways = [best(at + 1, scores)] if at < len(places) else [(0.0, [])]
        for i, (first, end, start, stop) in enumerate(found):
            if first == at:
                score, spans = best(end, scores)
                ways.append((score + scores[i].max(), [(personal_data.KINDS[scores[i].argmax()], start, stop), *spans]))
        return max(ways)

    for _ in range(30):
        field = personal_data.SpanField(rng.normal(size=(len(rows[0]), len(personal_data.KINDS))) - 0.5)
        assert field.decode(text, places) == best(0, np.array(rows) @ field.weights)[1]


def test_odd_pages_and_texts_take_linear_time():
    field, spans = html_text.train(labelled_pages(20), rounds=5), personal_data.train(personal_data.invented_sentences(50), rounds=5)
    start = time.process_time()
    html_text.main_text(field, "<b>" * 200_000 + "</i>" * 200_000)
    html_text.main_text(field, "<div><p>" + "<b>" * 50_000 + "<p></p>" * 50_000)
    html_text.main_text(field, "".join(f"<div class=x{i:x}y>a" for i in range(20_000)))
    personal_data.find_spans(spans, "a1at" + "xdotx" * 220 + " zz yy")
    personal_data.find_spans(spans, "token" * 100_000 + " = 5")
    assert time.process_time() - start < 20


def test_classifiers_separate_held_out_rows(spark):
    rng = random.Random(8)
    junk = [" ".join(w + "###" for w in words(rng, 50).split()) for _ in range(60)]
    rude = [words(rng, 30) + rng.choice([" zgrumpf ", " zgrumpfen "]) + words(rng, 30) for _ in range(60)]
    clean = [words(rng, 60) for _ in range(120)]
    docs = frame(spark, junk + rude + clean + ODD)
    labels = spark.createDataFrame([(i + 1, int(i >= 60), int(60 <= i < 120)) for i in range(0, 240) if i % 3], "doc_id long, quality int, toxic int")
    good = {i: row.score for i, row in by_id(docs.select("doc_id", quality_classifier.quality_score(quality_classifier.fit(docs, labels)).alias("score"))).items()}
    toxic = {i: row.score for i, row in by_id(toxicity.toxicity(docs, labels)).items()}
    for i in range(0, 240, 3):
        assert (good[i + 1] >= 0.3) == (i >= 60) and (toxic[i + 1] >= 0.3) == (60 <= i < 120)
    assert len(good) == len(toxic) == 240 + len(ODD) and all(0 <= s <= 1 for s in [*good.values(), *toxic.values()])
    none = quality_classifier.fit(docs, labels.limit(0))
    assert none.scores(["a"]).tolist() == [0.5]


def test_nearest_examples_are_exact():
    rng = random.Random(9)
    weights = {f"{a}{b}word": rng.uniform(1, 5) for a in "abcd" for b in "abcd"}
    examples = [(i, i % 2, {t: rng.randint(1, 3) for t in rng.sample(sorted(weights), rng.randint(1, 4))}) for i in range(600)]
    index = toxicity.ExampleIndex(weights, examples)
    vectors = {i: index.vector(counts) for i, _, counts in examples}
    for _ in range(40):
        query = {t: 1 for t in rng.sample(sorted(weights), 3)}
        own = index.vector(query)
        want = sorted(((round(sum(w * own.get(t, 0) for t, w in v.items()), 9), i) for i, v in vectors.items()), key=lambda x: (-x[0], x[1]))[:16]
        got = [(cosine, i) for cosine, i, _ in index.nearest(query)]
        assert np.allclose([c for c, _ in got], [c for c, _ in want if c > 0][:len(got)], atol=2e-9) and len(got) == len([c for c, _ in want if c > 0])
