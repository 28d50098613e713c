"""Conversation repair, sharding and manifests against brute force. All messages and texts are made up for the tests."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F
from tributary.llm import conversations, merkle, sharding
from tributary.session import scratch_path


def brute_edits(rows):
    """Try all edits, the cheapest first and equally cheap ones in ASCII order."""
    due = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, said = heapq.heappop(heap)
        if at == len(rows) and said in ("", "a"):
            return cost, audit
        heapq.heappush(heap, (cost + 3, audit + "I", at, due[said]))
        if at == len(rows):
            continue
        row = rows[at]
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, said))
        if row != "-":
            extra, who = 3 * row.isupper(), row.lower()
            heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, due[said]))
            if who == due[said] or (who == "s" and not said):
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, who))


def test_cheapest_edits_match_an_exhaustive_search():
    pick = random.Random(3)
    for _ in range(400):
        rows = "".join(pick.choice("ssuuuaaaoUA-SO") for _ in range(pick.randint(0, 6)))
        assert conversations.cheapest_edits(rows) == brute_edits(rows), rows


def best_edits(rows):
    """The same by dynamic programming, for long conversations."""
    due, best = {"": "u", "s": "u", "u": "a", "a": "u"}, {"": (0, "")}

    def insert(best):
        for _ in range(3):
            for said, (cost, audit) in list(best.items()):
                best[due[said]] = min(best.get(due[said], (9**9, "")), (cost + 3, audit + "I"))
        return best

    for row in rows:
        after = {}
        for said, (cost, audit) in insert(best).items():
            options = [(said, cost + 4, "D")]
            if row != "-":
                extra, who = 3 * row.isupper(), row.lower()
                options.append((due[said], cost + 3 + extra, "R"))
                if who == due[said] or (who == "s" and not said):
                    options.append((who, cost + extra, "K"))
            for state, total, letter in options:
                after[state] = min(after.get(state, (9**9, "")), (total, audit + letter))
        best = after
    best = insert(best)
    return min(best.get("", (9**9, "")), best.get("a", (9**9, "")))


@pytest.mark.parametrize("length", [63, 64, 65, 500, 5000])
def test_long_conversations(length):
    pick = random.Random(length)
    rows = "".join(pick.choice(("ua"[k % 2], "ua"[k % 2], "ua"[k % 2], *"uaosUA-")) for k in range(length))
    assert conversations.cheapest_edits(rows) == best_edits(rows)


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi.", "x"), (1, 2, "assistant", "Yes", "x"), (1, 5, "user", "Hi.", "x"), (1, 6, "user", " \n", "x"),
        (2, None, "user", "What?", "x"), (2, 3, "assistant", "That! \t", "x"),
        (3, 1, None, None, "x"), (None, 1, "user", "Anyone?", "x"), (4, 0, "tool", "Done.", "x"), (4, 0, "tool", "Done.", "x"), (4, 9, "user", "Good.", "x")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, digest string")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(messages).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (2, 1, 1, 1, 1, 11, "KKKDD", sha("system:Be kind.", "user:Hi.", "assistant:Yes")),
        2: (0, 0, 0, 0, 0, 0, "KK", sha("user:What?", "assistant:That! \t")),
        3: (0, 1, 0, 0, 0, 4, "D", None),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:Anyone?", "assistant:")),
        4: (8, 0, 1, 0, 2, 10, "RDR", sha("user:Done.", "assistant:Good."))}
    plans = conversations.plan_repairs(messages)
    repaired = conversations.apply_repairs(messages, plans).where("conv_id is null").orderBy("position").collect()
    assert [(r.edit, r.role, r.text, r.is_last) for r in repaired] == [("K", "user", "Anyone?", False), ("I", "assistant", "", True)]
    assert conversations.repair_report(messages.limit(0)).count() == 0


def test_conversations_across_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"{c} {t}.") for c in range(40) for t in range(c % 9 + 1)]
        report = conversations.repair_report(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    for row in report:
        texts = [f"{role}:{text}" for c, _, role, text in rows if str(c) == row.conv_id]
        odd = len(texts) % 2
        # one message alone is as cheap to complete as it is to keep any other way
        assert (row.cost, row.audit) == (3 * odd, "K" * len(texts) + "I" * odd)
        assert row.repaired_sha256 == hashlib.sha256("\n".join([*texts, *["assistant:"] * odd]).encode()).hexdigest()


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 101, 1000])
def test_places_are_a_permutation(spark, n):
    rows = spark.range(n).select("id", sharding.place_of(F.col("id"), n, seed=7).alias("place"))
    back = rows.select("id", "place", sharding.row_at(F.col("place"), n, seed=7).alias("back")).collect()
    assert sorted(r.place for r in back) == list(range(n))
    assert all(r.id == r.back for r in back)


def test_shards(spark):
    rows = [(k, f"t{k}", "x") for k in range(997)] + [(5, "t5", "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "id long, text string, shard string")
    sharded = sharding.assign_shards(docs, ["id", "text"], shards=16)
    got = sorted((r.shard, r.slot, r.id or 0) for r in sharded.collect())
    sizes = [[slot for shard, slot, _ in got if shard == k] for k in range(16)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert {len(slots) for slots in sizes} == {62, 63}
    # the same however the rows are dealt over partitions
    assert got == sorted((r.shard, r.slot, r.id or 0) for r in sharding.assign_shards(docs.repartition(7), ["id", "text"], shards=16).collect())
    neighbours = [b[2] - a[2] for a, b in zip(got, got[1:], strict=False)]
    assert sum(abs(step) <= 16 for step in neighbours) < 100
    assert sharding.assign_shards(docs.limit(0), ["id"]).count() == 0
    path = scratch_path(spark, "shards")
    sharding.write_shards(sharded, path, rows_per_file=20)
    written = spark.read.parquet(path)
    assert sorted((r.shard, r.slot, r.id or 0) for r in written.collect()) == got


def brute_manifest(rows):
    """Root, subroots and proofs of (source, doc_id, leaf) by plain recursion."""

    def sha(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    def grow(nodes):
        ways = [[] for _ in nodes]
        members = [[k] for k in range(len(nodes))]
        while len(nodes) > 1:
            upper, joined = [], []
            for at in range(0, len(nodes), 16):
                run = nodes[at : at + 16]
                for k in range(len(run)):
                    for leaf in members[at + k]:
                        ways[leaf].append((run[:k], run[k + 1 :]))
                upper.append(sha(run))
                joined.append(sum(members[at : at + 16], []))
            nodes, members = upper, joined
        return nodes[0], ways

    groups = {}
    for source, doc_id, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        groups.setdefault(source, []).append((doc_id, leaf))
    trees = {source: grow([leaf for _, leaf in docs]) for source, docs in groups.items()}
    root, crown = grow([subroot for subroot, _ in trees.values()])
    proofs = {}
    for (source, docs), upper in zip(groups.items(), crown, strict=True):
        for (doc_id, _), way in zip(docs, trees[source][1], strict=True):
            proofs[doc_id] = (trees[source][0], sha([text for left, right in [*way, *upper] for text in [*left, *right]]))
    return root, proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 1}, {"a": 17, "b": 256, "": 257}, {"a": 4400, "é": 3, **{f"s{k}": 1 for k in range(20)}}])
def test_manifest(spark, sizes):
    rows = [(source, 10_000 * k + at, f"Text {at}" if at % 7 else None) for k, (source, n) in enumerate(sizes.items()) for at in range(n)]
    docs = spark.createDataFrame([(i, source, None, at, text) for at, (source, i, text) in enumerate(rows)], "doc_id long, source string, lang string, n_chars long, text string")

    def leaf(i, source, at, text):
        values = [str(i), source, None, str(at), text]
        return hashlib.sha256("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values).encode()).hexdigest()

    leaves = {i: leaf(i, source, at, text) for at, (source, i, text) in enumerate(rows)}
    root, proofs = brute_manifest([(source, i, leaves[i]) for source, i, _ in rows])
    received = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle.verify_documents(docs.withColumn("received_text", received)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.proof_sha256) for r in got} == {i: (leaves[i], *proofs[i]) for _, i, _ in rows}
    assert {r.root for r in got} == {root} and len(got) == len(rows)
    texts = {i: text for _, i, text in rows}
    for r in got:
        assert r.verified == (r.folded_root == root) == (r.doc_id % 5 != 0 or texts[r.doc_id] is None)


def test_a_changed_document_gives_the_root_of_the_changed_table(spark):
    docs = spark.createDataFrame([(k, "a", "en", 1, f"T{k}") for k in range(300)], "doc_id long, source string, lang string, n_chars long, text string")
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 77, "t77").otherwise(F.col("text")))
    folded = merkle.verify_documents(docs.withColumn("received_text", F.when(F.col("doc_id") == 77, "t77").otherwise(F.col("text")))).where("doc_id = 77").first()
    assert folded.folded_root == merkle.verify_documents(changed.withColumn("received_text", F.col("text"))).first().root
    assert merkle.verify_documents(docs.limit(0).withColumn("received_text", F.col("text"))).count() == 0
    twice = merkle.verify_documents(docs.unionByName(docs).withColumn("received_text", F.col("text")))
    assert twice.where("verified").count() == 600
