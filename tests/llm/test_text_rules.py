"""Rules, labels, tokens and archives against brute force and round trips. All texts and URLs are made up for the tests."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from tributary.llm import byte_bpe, decontaminate, jobs, license_scan, line_rules, perplexity, tables, url_rules, warc
from tributary.session import scratch_path


def test_line_rules(spark):
    pick = random.Random(1)
    texts = ["".join(pick.choice(["a", "b", " ", "\n", "é ", "#", " a\n"]) for _ in range(pick.randint(0, 60))) for _ in range(200)]
    rows = [(i, text, "s") for i, text in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def statistics(text):
        words, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), set(), set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        n_dup = sum(x in seen or seen.add(x) is not None for x in lines)
        counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        for i in range(len(words) - 4):
            if counts[tuple(words[i : i + 5])] > 1:
                repeated.update(range(i, i + 5))
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), n_dup, len(repeated), len(words) < 10 or 5 * len(repeated) > len(words)

    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in line_rules.quality_rules(docs).collect()}
    assert got == {i: statistics(text or "") for i, text, _ in rows}


def test_documents_of_boilerplate_are_rejected(spark):
    menu = "Home about contact terms of use and privacy policy of this site"
    rows = [(i, f"{menu}\n" + " ".join(f"w{i}x{k}" for k in range(40 if i else 2)), "a") for i in range(30)]
    rows += [(i, menu.upper() + "\n" + " ".join(f"w{i}x{k}" for k in range(2)), "b") for i in range(50, 53)]
    kept = {r.doc_id: r.kept for r in line_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [i for i, keep in kept.items() if not keep] == [0]


def test_a_template_in_a_small_part_of_a_large_host_is_boilerplate(spark):
    template = "Home about contact terms of use and privacy policy of this site"
    rows = [(i, (f"{template}\n" if i < 12 else "") + " ".join(f"w{i}x{k}" for k in range(2 if i < 12 else 20)), "a") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in line_rules.quality_rules(docs).where("not kept").collect()) == [*range(12)]


def test_boilerplate_lines_are_removed(spark):
    menu, notice = "Home about contact terms", "All rights of this site"
    plain = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(15)]
    texts = [f"{menu}\n{x}é\n\n {menu.upper()} \n{x}\n{notice}" for x in plain]
    rows = [*((i, text, "a") for i, text in enumerate(texts)), (3, texts[3], "a"), (None, texts[4], "a"), (20, texts[5], None), (21, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = [f"{x}é\n\n{x}" for x in plain]
    expected = [*((i, text, 8 + 5) for i, text in enumerate(left)), (3, left[3], 13), (None, left[4], 13), (20, texts[5], 0), (21, None, 0)]
    got = [(r.doc_id, r.text, r.n_boilerplate_words) for r in line_rules.quality_rules(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    pipeline = corpus_pipeline.quality(spark, docs.selectExpr("*", "'en' lang", "0L n_chars").where("doc_id < 15"), "")
    assert pipeline.where("n_chars != length(text) or text like '%Home%'").count() == 0


def test_benchmark_items_are_found_in_any_order(spark):
    item = [f"w{k}" for k in range(30)]
    plain = " ".join(f"p{k}" for k in range(50))
    docs = [(1, f"{plain} {' '.join(item).upper()}, {plain}"), (2, f"{' '.join(item[15:])} {plain} {' '.join(item[:15])}"),
            (3, f"{plain} {' '.join(item[:6])}"), (4, None), (5, plain)]
    found = decontaminate.find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item)), (8, None), (None, plain), (9, "a b")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.n_covered, r.n_tiles) for r in found.collect()) == [(1, 7, 30, 1), (2, 7, 30, 2)]


def test_tiles_do_not_overlap():
    ours, theirs = np.array([0, 1, 2, 10, 11, 3]), np.array([0, 1, 2, 2, 3, 20])
    assert decontaminate.tile(ours, theirs) == [(0, 0, 7)]


def test_phrases_and_notices(spark):
    pick = random.Random(2)
    parts = ["CC", "by", "All", "rights", "reserved.", "-x", "General", "public license"]
    rows = [(i, " ".join(pick.choice(parts) for _ in range(pick.randint(0, 30)))) for i in range(150)] + [(None, None), (None, "cc BY"), (3, "")]
    phrases = {tuple(x.text.split()): x.label for x in license_scan.PHRASES}

    def expected(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hits = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
        places = [i for i, _ in hits]
        return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits}))

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((repr((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in license_scan.license_labels(docs).collect()))
    assert got == sorted(repr((i, *expected(text))) for i, text in rows)
    edited = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and its associated documentation files"
    assert license_scan.license_labels(spark.createDataFrame([(1, edited)], "doc_id long, text string")).first().labels == "mit"


def test_url_rules(spark):
    pick = random.Random(3)

    def host():
        return ".".join(pick.choice("ab") for _ in range(pick.randint(1, 4)))

    def path():
        return "".join(pick.choice("/ab") for _ in range(pick.randint(0, 4)))

    rules = [(*key, pick.choice(["allow", "block"])) for key in {(host(), "/" + path()) for _ in range(30)}]
    urls = [pick.choice(["http://", "HTTP://", ""]) + host().upper() + pick.choice(["", "/" + path(), "/" + path() + "?q", "#f/"]) for _ in range(300)]
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate([*urls, None])], "page_id long, url string, rule string")

    def expected(url):
        at = re.match(r".*?://([^/?#]*)([^?#]*)", url or "")
        name, place = (at[1].lower(), at[2]) if at else ("", "")
        fits = [(len(a), len(b), a + b, v) for a, b, v in rules if (name == a or name.endswith("." + a)) and place.startswith(b)]
        return name, place, *(max(fits)[2:] if fits else (None, "allow"))

    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert got == {i: expected(url) for i, url in enumerate([*urls, None])}


def test_archives_hold_equal_payloads_once(spark):
    large, huge = "ä" * 600, "x\r\n" * 1_000_000
    rows = [(1, large), (2, "small"), (3, "small"), (4, large), (5, None), (6, huge), (7, large), (None, large)]
    pages = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, html string"), "page_id", "html")
    records = pages.selectExpr("concat('urn:', coalesce(page_id, 0)) record_id", "'http://a/\n' target_uri", "html payload", "digest", "n_bytes", "concat('urn:', refers_to) refers_to")
    folder = scratch_path(spark, "warc-test")
    chunks = warc.read_chunks(warc.write_archives(records, folder), folder).orderBy("record_id", "chunk_no").collect()
    payloads, ends = {}, {}
    for chunk in chunks:
        payloads[chunk.record_id] = payloads.get(chunk.record_id, b"") + bytes(chunk.chunk)
        assert chunk.digest == hashlib.sha1(payloads[chunk.record_id]).hexdigest()
        ends[chunk.record_id] = chunk
    assert {i: x.refers_to for i, x in ends.items() if x.record_type == "revisit"} == {"urn:1": "urn:7", "urn:4": "urn:7"}
    assert ends["urn:1"].declared_bytes == 1200 and ends["urn:1"].declared_digest == ends["urn:7"].digest
    full = {f"urn:{i or 0}": (text or "").encode() for i, text in rows if i not in (1, 4)}
    assert {i: payloads[i] for i in full} == full
    assert sum(x.record_id == "urn:6" for x in chunks) > 2


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of rank files")
    return jobs.tokenizer_ranks()


def test_pieces_encode_like_the_whole(ranks):
    pick, codec = random.Random(4), byte_bpe.encoding(ranks)
    for _ in range(500):
        text = "".join(pick.choice(["a", "b ", " ", "\n", "é", "1", "'s", "!", " ", "　"]) for _ in range(pick.randint(0, 60)))
        assert sum((codec.encode_ordinary(x) for x in byte_bpe.pieces(text, 5)), []) == codec.encode_ordinary(text)
    for text in (" " * 5000 + "x", "a" + "\n" * 5000, " " * 5000 + "\nq"):
        assert byte_bpe.encode(codec, text).tolist() == codec.encode_ordinary(text)


def test_tokens_decode_to_the_same_bytes(spark, ranks):
    texts = ["Plain words.", "", None, "𝄞 é <|endoftext|>", " " * 300_000 + "x", "word " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    assert {r.doc_id: bytes(r.decoded) for r in decoded.collect()} == {i: (x or "").encode() for i, x in enumerate(texts)}


def test_perplexity_tells_held_out_junk(spark):
    pick = random.Random(5)
    syllables = ["tion", "er", "an", "the", "re", "in"]

    def prose():
        return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(80)).capitalize() + "."

    good = [(i, "en", prose()) for i in range(60)]
    junk = [(i, "en", "".join(pick.choices("QXZ#&$ 10", k=300))) for i in range(60, 80)]
    docs = spark.createDataFrame([*good, *junk, (90, None, None), (91, "fr", good[0][2])], "doc_id long, lang string, text string")
    trusted = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    kept = {r.doc_id: r.kept for r in perplexity.classify_quality(docs, trusted).collect()}
    assert [i for i, keep in sorted(kept.items()) if keep] == [*range(60), 91]


def test_toxic_texts_are_not_trusted(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "en", "a b")], "doc_id long, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(perplexity, "classify_quality", lambda docs, trusted: trusted)
    assert sorted(r.doc_id for r in jobs.judge_quality(spark, str(tmp_path)).collect()) == [1, 4]


def test_training_leaves_only_the_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "scratch_path", lambda spark, name: f"{tmp_path}/{name}-{len(list(tmp_path.iterdir()))}-{time.time_ns()}")
    model, _ = perplexity.train(spark.createDataFrame([("a b a b c",), ("b a b",), (None,)], "text string"))
    assert model.count() > 0 and [x.name.rpartition("-")[0].rpartition("-")[0] for x in tmp_path.iterdir()] == ["word-model"]


def test_the_model_shares_out_all_likelihood(spark):
    pick = random.Random(6)
    texts = [" ".join(pick.choices("abcde", k=pick.randint(1, 12))) for _ in range(30)]
    model, unknown = perplexity.train(spark.createDataFrame([(x,) for x in texts], "text string"))
    # after contexts that are known, known in part, and unknown, all words and an unknown one add up to 1
    starts = ["", "a", "a b", "c c", "d x", "x"]
    rows = [f"{start} {word}".strip() for start in starts for word in ["", *"abcde", "new"]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("doc_id", "'en' lang", "text")
    bits = {r.doc_id: len(rows[r.doc_id].split()) * np.log2(r.perplexity or 1) for r in perplexity.score(docs, model, unknown).collect()}
    for at in range(0, len(rows), 7):
        assert np.isclose(sum(2 ** (bits[at] - bits[at + k]) for k in range(1, 7)), 1)


def test_known_words_in_nonsense_order_are_not_kept(spark):
    pick = random.Random(7)
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "field") for b in ("er", "s", "ing", "y", "let")]

    def prose():
        at = [pick.randrange(20)]
        for _ in range(80):
            at.append((at[-1] + pick.choice([1, 1, 1, 3])) % 20)
        return " ".join(words[k] for k in at)

    rows = [*((i, "en", prose()) for i in range(60)), *((i, "en", " ".join(pick.choices(words, k=80))) for i in range(60, 80))]
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    found = perplexity.classify_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"), trusted)
    assert sorted(r.doc_id for r in found.where("kept").collect()) == [*range(60)]


def test_rule_hosts_ignore_case(spark):
    pages = spark.createDataFrame([(1, "http://Www.Example.com/a"), (2, "http://example.org/")], "page_id long, url string")
    rules = spark.createDataFrame([("Example.COM", "/", "block")], "host string, path string, verdict string")
    assert {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()} == {1: ("example.com/", "block"), 2: (None, "allow")}
