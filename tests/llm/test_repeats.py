"""Near-duplicates and removal of repeated text against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tributary.llm import near_duplicates, suffix_dedup, suffix_runs, window_dedup
from tributary.llm.components import connected_components

SCHEMA = "doc_id long, text string, n_words string, windows int"
ODD = [(900, None), (901, ""), (902, " \n"), (903, "a"), (None, "no id " * 60), (None, "no id " * 60), (904, "no id " * 60)]


def table(spark, rows):
    """Documents with two more columns, whose names clash with those of the operators."""
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)


def variants(seed, n, alphabet="abcdé "):
    pick = random.Random(seed)
    bases = ["".join(pick.choice(alphabet) for _ in range(400)) for _ in range(4)]
    texts = []
    for _ in range(n):
        text = list(pick.choice(bases) + pick.choice(bases))
        for _ in range(pick.randint(0, 8)):
            text[pick.randrange(len(text))] = pick.choice("xyz ")
        start = pick.randint(0, 300)
        texts.append("".join(text[start : start + pick.randint(20, 500)]))
    return texts


def removed_by_brute_force(rows, size, split, join):
    first = {}
    tokens = [(2**63 if i is None else i, split(text or "")) for i, text in rows]
    for i, found in tokens:
        for at in range(len(found) - size + 1):
            key = tuple(found[at : at + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, found in tokens:
        gone = set()
        for at in range(len(found) - size + 1):
            if first[tuple(found[at : at + size])] < i:
                gone.update(range(at, at + size))
        out.append((None if i == 2**63 else i, len(found), len(gone), join(x for at, x in enumerate(found) if at not in gone)))
    return sorted(out, key=repr)


def test_repeated_bytes(spark):
    rows = [*enumerate(variants(1, 150)), *ODD, (800, "a" * 400), (801, "a" * 300 + "b"), (3, "a second text under one id, long enough for a window of fifty")]
    got = suffix_dedup.remove_repeated_bytes(table(spark, rows)).collect()
    expected = removed_by_brute_force(rows, 50, str.encode, bytes)
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got), key=repr) == expected
    assert sum(x[2] for x in expected) > 10_000


def spans_by_brute_force(rows, size):
    """How many stretches of each text are covered by strings that an earlier one holds."""
    first, out = {}, []
    for i, text in sorted(rows, key=lambda row: row[0]):
        gone = [False] * len(text)
        for at in range(len(text) - size + 1):
            if first.setdefault(text[at : at + size], i) < i:
                gone[at : at + size] = [True] * size
        out.append((i, sum(gone), sum(now and not before for now, before in zip(gone, [False, *gone], strict=False))))
    return out


def ruled(seed, n):
    """Texts with lines of one or two signs, as under headings and in tables."""
    pick = random.Random(seed)
    words = ["alpha", "beta", "gamma", "delta"]
    return ["".join(pick.choice([pick.choice("=-*") * pick.randint(40, 300), "-+" * pick.randint(30, 80), " ".join(pick.choices(words, k=pick.randint(1, 12)))]) + "\n"
                    for _ in range(4)) for _ in range(n)]


def test_ruled_lines(spark):
    rows = list(enumerate(ruled(6, 150)))
    got = sorted((r.doc_id, r.n_removed, r.n_spans) for r in suffix_dedup.remove_repeated_bytes(table(spark, rows)).collect())
    assert got == spans_by_brute_force(rows, 50)


def test_a_common_line_fills_no_single_bucket(spark):
    pick = random.Random(7)
    texts = [" ".join(str(pick.random()) for _ in range(8)) + "\n" + "=" * 300 for _ in range(20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "0L text_key", "text").repartition(8)
    held = suffix_dedup.packed_runs(docs, 50, 50).selectExpr("bucket", "length(starts) + length(contents) n").groupBy("bucket").sum("n").toPandas()["sum(n)"]
    assert len(held) == 50 and held.max() < held.sum() / 5


def test_each_task_compares_the_runs_of_one_bucket(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(suffix_dedup, "TASK_BYTES", 1000)
    compare = suffix_dedup.compare_runs

    def seen(packed):
        tasks.extend(packed.select("bucket", F.spark_partition_id().alias("task")).distinct().collect())
        return compare(packed)

    monkeypatch.setattr(suffix_dedup, "compare_runs", seen)
    rows = list(enumerate(variants(8, 200)))
    suffix_dedup.repeated_bytes(table(spark, rows).selectExpr("doc_id", "0L text_key", "text"), 50)
    assert len(tasks) == len({r.task for r in tasks}) == len({r.bucket for r in tasks}) > 5


def test_repeated_bytes_of_a_text_longer_than_a_part(spark):
    pick = random.Random(2)
    long = "".join(pick.choices("abcdefgh", k=3 * suffix_dedup.PART_BYTES))
    got = suffix_dedup.remove_repeated_bytes(table(spark, [(1, long), (2, "x" + long[1000:] + "y")]), carry=("n_words",), as_text=True).orderBy("doc_id").collect()
    assert [(r.n_removed, r.kept if r.doc_id == 2 else "", r.n_words) for r in got] == [(0, "", "x"), (len(long) - 1000, "xy", "x")]


def test_repeated_passages(spark):
    rows = [*enumerate(variants(3, 200, "ab  \n")), *ODD]
    got = window_dedup.remove_repeated_passages(table(spark, rows), 12).collect()
    expected = removed_by_brute_force(rows, 12, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), " ".join)
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got), key=repr) == expected
    assert sum(x[2] for x in expected) > 1_000


def test_empty_tables(spark):
    none = table(spark, [])
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0
    assert window_dedup.remove_repeated_passages(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0


def test_merged_runs_are_sorted_with_their_common_prefixes():
    pick = np.random.default_rng(4)
    for width in (1, 3, 8):
        runs, keys = [], []
        for _ in range(5):
            run = pick.integers(97, 99, size=(30, width)).astype(np.uint8)
            order, common = suffix_runs.sort_run(run)
            decoded = suffix_runs.front_decode(suffix_runs.front_code(run[order], common), common, width)
            assert (decoded == run[order]).all()
            runs.append((decoded, common))
            keys += map(bytes, decoded)
        order, common = suffix_runs.merge_runs(runs)
        merged = [keys[i] for i in order]
        assert merged == sorted(keys)
        for one, two, n in zip(merged, merged[1:], common[1:], strict=False):
            assert one[:n] == two[:n] and (n == width or one[n] != two[n])


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def groups_by_brute_force(rows, percent=85):
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    sets, holders = [shingles(text) for _, text in rows], defaultdict(list)
    for at, (i, _) in enumerate(rows):
        common = Counter(other for shingle in sets[at] for other in holders[shingle])
        for other, n in common.items():
            if 100 * n >= percent * (len(sets[at]) + len(sets[other]) - n):
                low, high = sorted((root(i), root(rows[other][0])))
                group[high] = low
        for shingle in sets[at]:
            holders[shingle].append(at)
    return sorted((i, len(found), root(i), root(i) == i) for (i, _), found in zip(rows, sets, strict=True))


@pytest.mark.parametrize("block", [4096, 20])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    pick = random.Random(5)
    base = [str(pick.random()) for _ in range(150)]
    rows = []
    for i in range(120):
        words = [f"W{pick.random()}" if pick.random() < pick.choice([0, 0.005, 0.01, 0.03]) else x for x in base]
        rows.append((i, " ".join(words)))
    rows += [(200, "A b c"), (201, "a B  c"), (202, None), (203, ""), (204, rows[7][1]), (205, "x y z q r s"), (206, "x y z q r")]
    got = near_duplicates.near_duplicates(table(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == groups_by_brute_force(rows)
    assert near_duplicates.near_duplicates(table(spark, [(None, "a b"), (1, "a b")])).where("kept").count() == 2


def test_the_pipeline_drops_copies_that_agree_to_80_percent(spark):
    words = [f"w{k}" for k in range(104)]
    # 100 shingles each: 90 in common of 110, and 85 in common of 115
    rows = [(1, " ".join(words)), (2, " ".join([*words[:94], *(f"x{k}" for k in range(10))])), (3, " ".join([*(f"y{k}" for k in range(15)), *words[15:]]))]
    docs = spark.createDataFrame([(*row, "en", "s", 1) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()) == [1, 3]


def test_signature_agreement_estimates_similarity():
    pick = np.random.default_rng(6)
    both = [np.sort(pick.integers(0, 2**63, 400).astype(np.uint64)) for _ in range(40)]
    estimates = []
    for found in both:
        one, two = found[:320], found[80:]
        signature = near_duplicates.signatures(np.concatenate([one, two]), np.array([0, len(one), len(one) + len(two)]))
        estimates.append((signature[0] == signature[1]).mean())
    assert abs(np.mean(estimates) - 240 / 400) < 0.02


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}}
