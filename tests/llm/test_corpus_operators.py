"""Corpus operators against plain Python on small invented rows, odd ones included."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import math
import os
import random
import tracemalloc
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from plateflow.llm import (
    components, decontamination, fingerprints, hidden_markov, jaccard, mixing, substrings, token_counts, toxicity, url_filters, warc,
)

SCHEMA = "doc_id long, text string, source string, owner string, row int"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("abcdefgh") + str(draw.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    passage, long = prose(1, 50), prose(2, 120)
    near = long.split()
    near[60] = "changed"
    texts = [long, long, " ".join(near), f"{prose(3, 30)} {passage}\n{prose(4, 20)}", f"{passage} {prose(5, 60)}", None, "", "  \t", "one two", "One\ntwo", prose(6, 3000)]
    made = [(i, x, f"s{i % 3}" if i % 4 else None, "clash", i) for i, x in enumerate(texts)]
    return [*made, made[3], (None, prose(7, 40), "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def same(got, expected):
    assert Counter(map(tuple, got)) == Counter(expected)


def test_repeated_passages_match_brute_force(docs, rows):
    words = [(r[0], (r[1] or "").split()) for r in rows]
    seen = Counter(tuple(w[k : k + 35]) for _, w in words for k in range(len(w) - 34))
    expected = []
    for doc_id, w in words:
        gone = {i for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for i in range(k, k + 35)}
        left = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((doc_id, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    same(substrings.remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", "kept_sha256").collect(), expected)


def test_similar_documents_match_brute_force(docs, rows):
    sets = []
    for r in rows:
        w = (r[1] or "").lower().split()
        sets.append({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = [min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None), default=None) for i in range(len(rows))]
    same(jaccard.join_similar(docs, 3, 90).select("doc_id", "n_shingles", "component_id").collect(),
         [(r[0], len(s), low) for r, s, low in zip(rows, sets, lowest, strict=True)])
    kept = [r.doc_id for r in jaccard.keep_one_of_each(docs, 3, 90).select("doc_id").collect()]
    assert sorted(x for x in kept if x is not None) == [0, 3, 4, 5, 6, 7, 8, 10]


def test_links_of_large_sets_tie_what_is_similar():
    base = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 300).astype(np.uint64))
    sets = [np.unique(np.append(base[k : k + 280], np.uint64(k))) for k in range(0, 20, 2)]
    links = jaccard.link_sets(sets[:5], sets[5:], 80)
    assert len(links) == 9 and jaccard.link_sets(sets, None, 100) == []


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (95, 100)], "a long, b long")
    found = dict(components.connected_components(links).collect())
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_mix_meets_targets_and_repeats(spark, docs):
    quality = spark.createDataFrame([(0, 1), (1, 0), (1, None)], "doc_id long, quality int")
    mixed = mixing.mix_sources(docs, quality).select("row.source", "size", "source_size", "target", "taken")
    first = mixed.collect()
    same(first, map(tuple, mixed.collect()))
    taken, target, sizes = Counter(), {}, Counter()
    for source, size, source_size, aim, words in first:
        taken[source] += words
        sizes[source] += size
        target[source] = aim
        assert words <= 3 * size and aim <= 3 * source_size
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_mix_matches_a_walk_in_python(spark):
    # One source owes several epochs, one ends within a repeated row, one has no words.
    rows = [(i, prose(i, 5 + i % 40), "abc"[i % 3] if i % 11 else None) for i in range(300)] + [(900, prose(7, 90), "e")] * 50 + [(1000 + i, "", "d") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    quality = spark.createDataFrame([(i, i % 2) for i in range(0, 300, 3)] + [(None, 1)], "doc_id long, quality int")
    keyed = mixing._keyed(docs, quality, 1, ["doc_id"]).collect()
    got = mixing.mix_sources(docs, quality).collect()
    for source in {r[2] for r in rows}:
        target = next(r.target for r in got if r.row.source == source)
        ordered = sorted((r for r in keyed if r.source == source), key=lambda r: (r.key, r.draw))
        size = sum(r["size"] for r in ordered)
        epochs = int(target // size) if size else 0
        left, expected = int(target - epochs * size + 0.5), Counter()
        for r in ordered:
            expected[r.row.doc_id] += epochs * r["size"] + min(left, r["size"])
            left -= min(left, r["size"])
        taken = Counter()
        for r in got:
            if r.row.source == source:
                taken[r.row.doc_id] += r.taken
        assert all(0 <= v - taken[k] < 50 if k == 900 else taken[k] == v for k, v in expected.items())


def test_mix_can_be_mixed_again(spark, docs, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix_by_source(spark, docs, str(tmp_path))
    assert corpus_pipeline.mix_by_source(spark, mixed, str(tmp_path)).columns == mixed.columns


def test_fingerprints_with_thousands_of_parts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3000)] + [(None, "none")], "doc_id long, text string")
    got = fingerprints.compare_with_next(docs, 2000).collect()
    ordered = [(None, "none"), *[(i, f"text {i}") for i in range(3000)]]
    same([(r.doc_id, r.edited_sha256) for r in got],
         [(i, hashlib.sha256(fingerprints.edit_tail(text, after).encode()).hexdigest()) for (i, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]], strict=True)])


def test_written_mix_says_how_to_read_it(spark, docs, tmp_path):
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read, repeats, parts = Counter(), 0, 0
    for r in corpus_pipeline.mix_by_source(spark, docs, str(tmp_path)).collect():
        words = r.text.split()
        read[r.source] += len(words * r.times_in_full + words[: r.words_in_part])
        repeats += r.times_in_full > 1
        parts += 0 < r.words_in_part < len(words)
    target = {r.row.source: r.target for r in mixing.mix_sources(docs, labels).collect()}
    assert repeats and parts and all(abs(read[s] - target[s]) <= 1 for s in target)


def test_archives_come_back_whole(spark, tmp_path):
    page = "<p>WARC/1.1\r\n\r\nü</p>" * 9
    pages = [(3, "http://a.example/", page), (1, "http://b.example/x y", page), (2, None, None), (4, "http://c.example/", "short"), (5, "http://d.example/", "short")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archives")
    captures = warc.assemble_captures(warc.read_archives(spark, f"{tmp_path}/archives")).collect()
    assert all(c.request.type == "request" and c.metadata.type == "metadata" for c in captures)
    got = {int(c.capture_id.split(":")[2]): c.response for c in captures}
    assert {k: (r.type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", got[1].record_id), 4: ("response", None), 5: ("response", None)}
    assert bytes(got[1].payload) == page.encode() and got[3].payload is None
    assert got[3].payload_bytes == len(page.encode()) and got[3].payload_digest == hashlib.sha256(page.encode()).hexdigest()


def test_damaged_archives_are_reported():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    blocks = [str(i).encode() * 40 for i in range(3000)]
    plain = [record % (len(b), b) for b in blocks]
    for archive in (gzip.compress(b"".join(plain)), b"".join(map(gzip.compress, plain))):
        read = list(warc.parse_records(archive))
        assert [r["block"] for r in read] == blocks and not any(r["damaged"] for r in read)
        *whole, last = warc.parse_records(archive[: len(archive) // 2])
        assert [r["block"] for r in whole] == blocks[: len(whole)] and len(whole) > 500
        assert last["damaged"] or last["block"] == blocks[len(whole)]
    cut, bad = plain[0][:-30], plain[1].replace(b"Content-Length: 40", b"Content-Length: many")
    assert [(r["damaged"], len(r["block"])) for r in warc.parse_records(gzip.compress(bad + plain[2] + cut))] == [(True, 0), (False, 40), (True, 14)]
    assert list(warc.parse_records(b"")) == list(warc.parse_records(b"no archive")) == []


def test_every_archived_record_has_a_date(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(1, "http://a.example/", "x")], "page_id long, url string, html string"), f"{tmp_path}/dated")
    read = [r for path in tmp_path.glob("dated/*.gz") for r in warc.parse_records(path.read_bytes())]
    assert len(read) == 3 and all(datetime.strptime(r["warc-date"], "%Y-%m-%dT%H:%M:%SZ") for r in read)


def small_model(symbols):
    draw = np.random.default_rng(3)
    start, move, emit = (draw.random(shape).astype(np.float32) for shape in [8, (8, 8), (symbols, 8)])
    return hidden_markov.Model(np.empty(0, np.uint64), start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def test_a_very_long_text_takes_memory_by_its_words():
    texts = [np.zeros(n, np.int64) for n in [40] * 700 + [100_000] + [40] * 5]
    batches = list(hidden_markov._side_by_side(texts))
    assert len(batches) == 1 and sum(map(len, batches)) == len(texts)
    tracemalloc.start()
    assert np.isfinite(small_model(3).forward(batches[0])).all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 * sum(map(len, texts))


def test_likelihood_and_expected_counts_equal_sums_over_all_paths():
    model, texts = small_model(5), [np.array(x) for x in ([0, 3, 1, 4], [4], [2, 2, 4], [1, 4])]
    start, move, emit = np.zeros(8), np.zeros((8, 8)), np.zeros((5, 8))
    likely = []
    for text in texts:
        paths = list(itertools.product(range(8), repeat=len(text)))
        chances = [float(model.start[p[0]]) * math.prod(float(model.move[a, b]) for a, b in itertools.pairwise(p))
                   * math.prod(float(model.emit[x, k]) for x, k in zip(text, p)) for p in paths]
        likely.append(math.log(sum(chances)))
        for path, chance in zip(paths, chances):
            share = chance / sum(chances)
            start[path[0]] += share
            for a, b in itertools.pairwise(path):
                move[a, b] += share
            for symbol, k in zip(text, path):
                emit[symbol, k] += share
    assert np.allclose(model.forward(texts), likely, atol=1e-5)
    found = np.zeros(8), np.zeros((8, 8)), np.zeros((5, 8))
    model.expect(texts, found)
    assert all(np.allclose(a, b, atol=1e-5) for a, b in zip(found, (start, move, emit)))


def test_token_counts_equal_those_of_whole_texts(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, draw = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(2)
    for _ in range(2000):
        text = "".join(draw.choice(["a", " ", " ", "ing", "\n", "▁", "é", "</s>"]) for _ in range(draw.randrange(12)))
        assert sum(len(encoder.encode(x)) for x in token_counts.split_safely(text)) == len(encoder.encode(text))
    same(token_counts.count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens").collect(),
         [(r[0], len((r[1] or "").encode()), len(encoder.encode(r[1] or ""))) for r in rows])


def test_span_hashes_and_extensions():
    a, b = fingerprints.PrefixHashes("xxabcdefgh é"), fingerprints.PrefixHashes("abcdefgh é!")
    assert a.span(2, 12) == b.span(0, 10) != b.span(1, 11)
    assert fingerprints.common_extension(a, 2, b, 0) == 10
    assert fingerprints.common_extension(a, 0, b, 0) == 0


def test_fingerprints_follow_the_next_document(docs, rows):
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    edited = [fingerprints.edit_tail(a[1] or "", b[1] or "") for a, b in zip(order, order[1:] + order[:1], strict=True)]
    got = fingerprints.compare_with_next(docs, 4).collect()
    same([(r.doc_id, r.n_chars, r.edited_sha256) for r in got],
         [(r[0], len(r[1] or ""), hashlib.sha256(e.encode()).hexdigest()) for r, e in zip(order, edited, strict=True)])
    first = next(r for r in got if r.doc_id == 0)
    assert first.near_next == 1 and first.near_edited > 0.5


def test_captures_are_judged_by_the_list_of_their_time(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [("Bad.example", day(2), True), ("bad.example", day(5), False), ("sub.bad.example", day(4), True), (None, day(1), True), ("x.example", None, True)]
    captures = [("http://www.bad.example/a", day(1)), ("http://www.bad.example/a", day(2)), ("http://bad.example.", day(5)), ("http://sub.bad.example", day(4)), ("http://x.example", day(9)), (None, day(3)), ("http://bad.example", None), ("not a url", day(3))]
    judged = url_filters.judge_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp"), spark.createDataFrame(entries, "domain string, dated timestamp, listed boolean"))
    same(judged.select("row.url", "row.fetched_at", "domain").filter("listed").collect(),
         [("http://www.bad.example/a", day(2), "bad.example"), ("http://sub.bad.example", day(4), "sub.bad.example")])


def test_hosts_of_urls_that_break_the_syntax(spark):
    # Made-up URLs, most of them malformed on purpose.
    hosts = {
        "http://bad.example/a b|c?q=x y": "bad.example", "http://bad.example/x[1]": "bad.example", "https://bad.example/%zz": "bad.example",
        "http://my_site.bad.example/": "my_site.bad.example", "http://M\u00fcnchen.example/a": "m\u00fcnchen.example",
        "HTTP://user:p@ss@Bad.Example.:8080?u=a@b": "bad.example", "//bad.example#@c": "bad.example", " http://bad.example ": "bad.example",
        "http://bad.example/@other.example": "bad.example", "http://[::1]:80/": "[::1]", "file:///a": None, "mailto:a@bad.example": None, "a/b//c": None, "": None,
    }
    urls = spark.createDataFrame([(x,) for x in [*hosts, None]], "url string")
    assert dict(urls.select("url", url_filters.host_of(urls.url)).collect()) == hosts | {None: None}
    day = datetime(2024, 1, 1)
    entries = spark.createDataFrame([("bad.example", day, True), ("m\u00fcnchen.example", day, True)], "domain string, dated timestamp, listed boolean")
    judged = url_filters.judge_captures(urls.withColumn("fetched_at", toxicity.F.lit(day)), entries)
    assert judged.filter("listed").count() == 9


def test_benchmark_items_are_found_in_place(spark, docs):
    item = prose(1, 50).split()
    benchmark = spark.createDataFrame([(1, " ".join(item[5:45]).upper()), (2, prose(99, 30)), (3, None), (4, "a b")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs.select("doc_id", "text"), benchmark).collect()
    assert sorted((r.item_id, r.start, r.n_words, r.similarity) for r in found) == [(1, 5, 40, 1.0), (1, 35, 40, 1.0)]
    listed = decontamination.list_leaks(docs, benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, listed)) == [(3, 1), (3, 1), (4, 1)]
    kept = decontamination.drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.row for r in kept.collect() if r.row is not None) == [0, 1, 2, 5, 6, 7, 8, 9, 10]


def test_language_model_counts_and_beats_independent_words(spark):
    draw = random.Random(4)
    kinds = [[f"{c}{i}" for i in range(30)] for c in "xy"]
    texts = [" ".join(draw.choices(kinds[i % 2], k=40)) for i in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (80, None), (80, None), (81, "unseen")], "doc_id long, text string")
    scored = hidden_markov.score_texts(docs, docs.filter("doc_id < 60"), vocabulary=50).collect()
    assert len(scored) == 83 and {r.train_tokens for r in scored} == {60 * 41}
    assert all(r.score > r.base_score for r in scored if 60 <= r.doc_id < 80)
    assert sorted((r.n_tokens, r.n_known) for r in scored if r.doc_id >= 80) == [(1, 1), (1, 1), (2, 1)]
    seen = Counter(w for text in texts[:60] for w in [*text.split(), None])
    for r in scored:
        words = [*((texts + ["", "unseen"])[r.doc_id].split()), None]
        expected = sum(math.log10((seen[w] + 0.1) / (60 * 41 + 0.1 * (len(seen) + 1))) for w in words)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9)


def test_classifier_learns_marked_texts():
    # The marking word is made up for the test.
    draw = random.Random(5)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(300)], k=50) + ["blorptious"] * (i % 2)) for i in range(400)]
    labels = np.arange(400) % 2
    words = [toxicity.word_buckets(x.encode()) for x in texts]
    model = toxicity.fit(words[:300], labels[:300], epochs=6)
    assert ((model.score(words[300:]) >= 0.5) == labels[300:]).mean() > 0.95
    assert model.score([toxicity.word_buckets(None)]).shape == (1,)
    assert toxicity.calibrate(np.array([0.9, 0.8, 0.2]), np.array([1, 1, 0]), ["en"] * 3) == {None: 0.5}


def test_thresholds_fit_the_mix_of_all_labels(spark):
    # 8% are toxic, of which less than half stand out; rejecting everything would suit a half-toxic sample best.
    draw = random.Random(8)
    rows = [(i, "en", int(i % 25 < 2), 0.9 + draw.random() / 20 if i % 50 < 1 or i % 100 == 26 else draw.random() / 2) for i in range(5000)]
    scored = spark.createDataFrame([r[:2] + r[3:] for r in rows], "doc_id long, lang string, score double")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")

    def f1(threshold):
        return 2 * sum(r[2] for r in rows if r[3] >= threshold) / sum(r[2] + (r[3] >= threshold) for r in rows)

    for most in (100, 300, 5000):
        found = toxicity.find_thresholds(scored, labels, toxicity.F.lit(True), most)
        assert f1(found["en"]) > 0.98 * max(f1(r[3]) for r in rows[::25] + rows[1::25])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert substrings.remove_repeated_passages(docs).count() == 0
    assert jaccard.join_similar(docs).count() == 0
    assert mixing.mix_sources(docs, labels).count() == 0
    assert fingerprints.compare_with_next(docs).count() == 0
    assert hidden_markov.score_texts(docs, docs).count() == 0
    assert decontamination.find_benchmark_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert toxicity.train(docs, labels, toxicity.F.lit(True)).score([]).shape == (0,)
