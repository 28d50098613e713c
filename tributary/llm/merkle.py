"""Merkle manifest of a dataset: one root digest over all documents, and what it takes to check any of them.

Documents are leaves, ordered by id within their group (a source, say). Every
16 consecutive nodes make a parent until one is left, the group's subroot; the
subroots make the root in the same way. A node's digest is the SHA-256 of its
children's, as hex text.

The tree is built from blocks of 256 consecutive nodes, so no task holds more
of a group than that. To check a document, its parent's hash state before the
document's slot is resumed with the digest of what was received and with the
siblings to the right of it, and so on up to the root; nothing to the left is
hashed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import stored
from tributary.operators.quantiles import join_groups, prefix_count

#: Children of a node. A block is two levels of the tree.
FANOUT = 16
BLOCK = FANOUT * FANOUT

_STEPS = "array<struct<left: string, right: string>>"


def leaf_digest(*columns: str) -> Column:
    """The digest of a row: of each value's length in bytes, a colon and the value as text, or a dash for null."""
    texts = [F.col(name).cast("string") for name in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def _runs(nodes: Column) -> Column:
    """The parents of a block's nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def _levels() -> Column:
    """Levels of the tree within a block: a group's first block is its only one unless it is full."""
    alone = F.col("block") == 0
    return F.when(alone & (F.size("nodes") == 1), 0).when(alone & (F.size("nodes") <= FANOUT), 1).otherwise(2)


def _with_digest(blocks: DataFrame) -> DataFrame:
    """Blocks (nodes, block, ...) with their levels, the nodes' parents, and the digest of the block's top."""
    whole = blocks.withColumn("parents", _runs(F.col("nodes"))).withColumn("levels", _levels())
    top = F.when(F.col("levels") == 0, F.col("nodes")[0]).when(F.col("levels") == 1, F.col("parents")[0]).otherwise(
        F.sha2(F.array_join("parents", ""), 256))
    return whole.withColumn("digest", top)


def _climb(blocks: DataFrame) -> list[DataFrame]:
    """Blocks of blocks, up to those that hold a whole group; `blocks` has tree, block and digest."""
    above = []
    while not blocks.where("block > 0").isEmpty():
        grouped = blocks.groupBy("tree", F.floor(F.col("block") / BLOCK).alias("upper")).agg(F.sort_array(F.collect_list(F.struct("block", "digest"))).alias("members"))
        blocks = stored(_with_digest(grouped.select("tree", F.col("upper").alias("block"), F.col("members.digest").alias("nodes"))), "manifest-nodes")
        above.append(blocks)
    return above


def _descend(above: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, block, steps, ...) of the lowest blocks, given those of the highest; steps lead from a block's top to the root."""

    def joined(nodes: Column, start: Column, n: Column) -> Column:
        return F.array_join(F.slice(nodes, start + 1, n), "")

    for blocks in reversed(above):
        held = join_groups(blocks.select("tree", "block", "nodes", "parents", "levels"), tops, ["tree", "block"])
        rest = [name for name in tops.columns if name not in ("tree", "block", "steps")]
        each = held.select("tree", "block", "nodes", "parents", "levels", "steps", *rest, F.posexplode("nodes").alias("at", "node"))
        run, slot = F.floor(F.col("at") / FANOUT).cast("int"), F.col("at") % FANOUT
        first = F.struct(joined(F.col("nodes"), run * FANOUT, slot).alias("left"), joined(F.col("nodes"), F.col("at") + 1, FANOUT - 1 - slot).alias("right"))
        second = F.struct(joined(F.col("parents"), F.lit(0), run).alias("left"), joined(F.col("parents"), run + 1, F.lit(FANOUT)).alias("right"))
        within = F.slice(F.array(first, second), F.lit(1), F.col("levels"))
        tops = stored(each.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("block"), F.concat(within, "steps").alias("steps"), *rest), "manifest-steps")
    return tops


def build_manifest(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf", beside: tuple[str, ...] = ()) -> DataFrame:
    """The manifest of `rows`: one row for each 256 leaves of a group.

    Columns: tree (the group), block, leaves (id, leaf and the columns
    `beside`, by id), levels, steps (the siblings left and right of the way
    from the block's top to the root), subroot and root. A null group comes
    first; rows that repeat an id follow the order of their digests. An empty
    table has an empty manifest.
    """
    named = rows.select(F.col(group).cast("string").alias("tree"), F.col(order).alias("id"), F.col(leaf).alias("leaf"), *beside, F.lit(True).alias("one"))
    placed = prefix_count(named, ["tree"], ["id", "leaf"], "one", "at")
    members = F.sort_array(F.collect_list(F.struct("at", "id", "leaf", *beside)))
    grouped = placed.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("leaves"))
    leaves = stored(_with_digest(grouped.withColumn("nodes", F.col("leaves.leaf"))).drop("nodes", "parents"), "manifest-leaves")
    above = _climb(leaves.select("tree", "block", "digest"))
    subroots = (above[-1] if above else leaves).select("tree", "digest")

    # the subroots are the leaves of one more tree
    order_of = prefix_count(subroots.withColumn("one", F.lit(True)), [], ["tree"], "one", "at")
    named = stored(order_of.select(F.lit(0).alias("forest"), "at", F.col("tree").alias("group"), F.col("digest").alias("subroot")), "manifest-subroots")
    crown = _climb(named.select(F.col("forest").alias("tree"), F.col("at").alias("block"), F.col("subroot").alias("digest")))
    root = (crown[-1].select("digest") if crown else named.select(F.col("subroot").alias("digest"))).first()
    no_steps = F.array().cast(_STEPS)
    top = rows.sparkSession.range(1).select(F.lit(0).alias("tree"), F.lit(0).cast("long").alias("block"), no_steps.alias("steps"))
    ways = _descend(crown, top).select(F.col("block").alias("at"), "steps")
    tops = named.join(ways, "at").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("block"), "steps", "subroot")
    steps = _descend(above, tops)
    return join_groups(leaves.select("tree", "block", "leaves", "levels"), steps, ["tree", "block"]).withColumn("root", F.lit(root.digest if root else None).cast("string"))


def _states(children: list[str]) -> list:
    """The hash state of a parent before each child's slot, and after the last."""
    state = hashlib.sha256()
    kept = [state.copy()]
    for child in children:
        state.update(child.encode())
        kept.append(state.copy())
    return kept


def _resume(state, *parts: str) -> str:
    state = state.copy()
    for part in parts:
        state.update(part.encode())
    return state.hexdigest()


def _fold(leaves: list[str], received: list[str], levels: int, steps: list[dict]) -> Iterator[tuple[str, str]]:
    """For each leaf of a block, the digest of its siblings on the way to the root, and the root that follows from what was received."""
    runs = [leaves[at : at + FANOUT] for at in range(0, len(leaves), FANOUT)] if levels else []
    states = [_states(run) for run in runs]
    parents = [kept[-1].hexdigest() for kept in states]
    upper_states = _states(parents) if levels == 2 else []
    above = [(_resume_from(step["left"]), step["right"]) for step in steps]
    beyond = "".join(step["left"] + step["right"] for step in steps)
    for at, digest in enumerate(received):
        siblings = []
        if levels:
            run, slot = divmod(at, FANOUT)
            right = "".join(runs[run][slot + 1 :])
            siblings += [*runs[run][:slot], right]
            digest = _resume(states[run][slot], digest, right)
            if levels == 2:
                right = "".join(parents[run + 1 :])
                siblings += [*parents[:run], right]
                digest = _resume(upper_states[run], digest, right)
        for state, right in above:
            digest = _resume(state, digest, right)
        yield hashlib.sha256("".join([*siblings, beyond]).encode()).hexdigest(), digest


def _resume_from(left: str):
    return hashlib.sha256(left.encode())


def verify(manifest: DataFrame, received: str = "received") -> DataFrame:
    """Per document: id, leaf, subroot, root, proof_sha256, folded_root and verified.

    `received` names the column beside the leaves that holds the digest of each
    document as it has arrived. Folding it with the recorded siblings gives
    folded_root; the document is verified if that is the root. proof_sha256 is
    the digest of the siblings, level by level, from left to right.
    """
    id_type = manifest.schema["leaves"].dataType.elementType["id"].dataType.simpleString()
    rows = manifest.select("leaves.id", "leaves.leaf", F.col(f"leaves.{received}").alias("received"), "levels", "steps", "subroot", "root")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, leaves = batch.column(0)[k].values, batch.column(1)[k].values
                row = {name: batch.column(name)[k].as_py() for name in ("received", "levels", "steps", "subroot", "root")}
                proofs, folded = zip(*_fold(leaves.to_pylist(), row["received"], row["levels"], row["steps"]), strict=True)
                n = len(leaves)
                yield pa.RecordBatch.from_arrays(
                    [ids, leaves, pa.repeat(row["subroot"], n), pa.repeat(row["root"], n), pa.array(proofs), pa.array(folded)],
                    names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    checked = rows.mapInArrow(run, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def verify_documents(docs: DataFrame, received_text: str = "received_text") -> DataFrame:
    """Build the manifest of `docs` (doc_id, source, lang, n_chars, text) and check the texts received in its place against it."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", "source", leaf_digest(*columns, "text").alias("leaf"), leaf_digest(*columns, received_text).alias("received"))
    return verify(build_manifest(rows, beside=("received",))).withColumnRenamed("id", "doc_id")
