"""A Merkle manifest of a document table, and the proof that ties each document to its root.

Every row is a leaf. The leaves of a language, by ascending id, are hashed in runs of eight until
one hash is left, and the languages' hashes likewise give the root. No leaf is sorted for this:
the ids of a language form a bitmap of 64-bit words, and a leaf's place is the number of bits before
its own, looked up in a directory of bit counts. Places then name the slot of each hash in its run,
so that every level is one grouping and a hot language spreads like any other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm import tables

#: Columns that make up a leaf, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Bits of a word's number that one block of the directory tells apart.
_BLOCK = 12
_KEYS = ("tree", "known", "word")


def leaf(**changed: Column) -> Column:
    """SHA-256 over FIELDS, each as its length in bytes, a colon and the value, or as a dash if null."""

    def told(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(told, FIELDS)).cast("binary"), 256)


def _counted(words: DataFrame, bits: int) -> DataFrame:
    """Add to counts ``n`` by ``_KEYS`` how many come ``before`` and in ``total`` in their tree.

    Words differ in their lowest ``bits`` bits. No window holds more than two blocks of words.
    """
    earlier = (Window.unboundedPreceding, -1)
    if bits <= _BLOCK:
        tree = Window.partitionBy("tree")
        return words.withColumns({
            "before": F.coalesce(F.sum("n").over(tree.orderBy("known", "word").rowsBetween(*earlier)), F.lit(0)),
            "total": F.sum("n").over(tree),
        })
    words = words.withColumn("block", F.shiftright("word", _BLOCK))
    upper = _counted(words.groupBy("tree", "known", F.col("block").alias("word")).agg(F.sum("n").alias("n")), bits - _BLOCK)
    upper = upper.select("tree", "known", F.col("word").alias("block"), F.col("before").alias("sooner"), "total")
    block = Window.partitionBy("tree", "known", "block").orderBy("word").rowsBetween(*earlier)
    before = F.col("sooner") + F.coalesce(F.sum("n").over(block), F.lit(0))
    return words.join(upper, ["tree", "known", "block"]).withColumn("before", before).drop("block", "sooner")


def placed(leaves: DataFrame) -> tuple[DataFrame, bool]:
    """Rows of ``tree``, ``doc_id`` and ``leaf`` with their place ``at`` among the ``total`` of their tree.

    Rows without id come first, in an order that their content fixes. Rows under one id share a
    place; the second result tells whether there are any.
    """
    # Flipping the sign bit lets negative ids sort before others as unsigned numbers.
    number = F.coalesce(F.col("doc_id").bitwiseXOR(F.lit(-(2**63))), F.xxhash64("leaf"))
    leaves = leaves.withColumns({"known": F.col("doc_id").isNotNull(), "number": number})
    leaves = leaves.withColumns({"word": F.shiftrightunsigned("number", 6), "bit": F.col("number").bitwiseAND(F.lit(63)).cast("int")}).drop("number")
    bitmap = leaves.groupBy(*_KEYS).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count("*").alias("rows"))
    bitmap = tables.store(bitmap.withColumn("n", F.bit_count("bits").cast("long")), "manifest-bitmap")
    span = bitmap.agg(F.min("word"), F.max("word"), F.sum("n"), F.sum("rows")).first()
    spread = ((span[0] or 0) ^ (span[1] or 0)).bit_length()
    directory = _counted(bitmap, spread).select(*_KEYS, "bits", "before", "total")
    rank = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    found = leaves.join(directory, list(_KEYS)).withColumn("at", rank)
    return found.drop("known", "word", "bit", "bits", "before"), span[2] != span[3]


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Hash the nodes (``tree``, ``at``, ``total``, ``hash``) of all trees in runs of eight, up to one each.

    A level has a row per run: its ``members``, its own place, hash and number of fellows, and
    whether it only passes on the ``lone`` node of a tree.
    """
    levels = []
    while True:
        runs = nodes.withColumn("run", F.shiftright("at", 3)).groupBy("tree", "run", "total").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda m: m["hash"]).alias("members")
        )
        lone = F.col("total") == 1
        runs = runs.select(
            "tree", F.col("run").alias("at"), F.shiftright(F.col("total") + 7, 3).alias("total"), "members", lone.alias("lone"),
            F.when(lone, F.get("members", F.lit(0))).otherwise(F.sha2(F.array_join("members", "").cast("binary"), 256)).alias("hash"),
        )
        levels.append(tables.store(runs, "manifest-level"))
        nodes = levels[-1].where("total > 1")
        if nodes.isEmpty():
            return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The hash of every tree."""
    found = [level.where("total = 1").select("tree", "hash") for level in levels]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def _beside(members: Column, at: Column) -> Column:
    """A step of a proof: the hashes of a run to the left and right of the node at place ``at``."""
    slot = at.bitwiseAND(F.lit(7)).cast("int")
    return F.struct(
        F.array_join(F.slice(members, F.lit(1), slot), "").alias("left"),
        F.array_join(F.slice(members, slot + 2, F.lit(8)), "").alias("right"),
    )


def _steps(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """For every run of the lowest level, the steps from its own hash upwards (``above``).

    ``tops`` has those that follow on each tree's root, and its hash as ``subroot``.
    """
    path = None
    for runs in reversed(levels):
        here = runs.select("tree", "at", "total", "members", "lone")
        found = here.where("total = 1").join(tops, "tree")
        if path is not None:
            upper = path.select("tree", F.col("at").alias("up"), F.col("members").alias("fellows"), F.col("above").alias("beyond"), "subroot")
            lower = here.where("total > 1").withColumn("up", F.shiftright("at", 3)).join(upper, ["tree", "up"])
            lower = lower.withColumn("above", F.concat(F.array(_beside(F.col("fellows"), F.col("at"))), "beyond"))
            found = found.unionByName(lower.select(*found.columns))
        path = found
    return path


def _below(nodes: DataFrame, path: DataFrame) -> DataFrame:
    """Nodes with their ``steps`` up to the root."""
    joined = nodes.withColumn("run", F.shiftright("at", 3)).join(path.select("tree", F.col("at").alias("run"), "members", "lone", "above", "subroot"), ["tree", "run"])
    own = F.when(F.col("lone"), F.col("above")).otherwise(F.concat(F.array(_beside(F.col("members"), F.col("at"))), "above"))
    return joined.withColumn("steps", own).drop("run", "members", "lone", "above")


def manifest(docs: DataFrame, found_text: Column | None = None) -> DataFrame:
    """The leaf, subroot, root and proof of every document, and whether ``found_text`` still fits them.

    ``found_text`` is the text as read later, by default the same. ``folded_root`` follows from it
    and the proof, and ``verified`` tells whether it is the root. Null values are part of a leaf like
    any other. Equal rows share a leaf; different rows under one id are hashed together, by ascending
    leaf, into the node at their place. Rows without id come before all others. An empty table
    gives an empty result; other columns are ignored.
    """
    own = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.concat(F.lit("1"), F.col("lang").cast("string")), F.lit("0")).alias("tree"),
        leaf().alias("leaf"), (leaf() if found_text is None else leaf(text=found_text)).alias("found"),
    )
    leaves, shared = placed(tables.store(own, "manifest-leaves"))
    leaves = tables.store(leaves, "manifest-places")
    nodes = leaves.select("tree", "at", "total", F.col("leaf").alias("hash"))
    if shared:
        same = nodes.groupBy("tree", "at", "total").agg(F.array_sort(F.collect_set("hash")).alias("rows"))
        joined = F.sha2(F.array_join("rows", "").cast("binary"), 256)
        same = tables.store(same.withColumn("hash", F.when(F.size("rows") > 1, joined).otherwise(F.get("rows", F.lit(0)))), "manifest-shared")
        nodes, leaves = same.drop("rows"), leaves.join(same.drop("hash", "total"), ["tree", "at"])
    levels = _levels(nodes)
    # One row for each language: few enough to number in one task.
    trees = _roots(levels).withColumns({"at": F.row_number().over(Window.orderBy("tree")).cast("long") - 1, "total": F.count("*").over(Window.partitionBy())})
    trees = tables.store(trees.select(F.lit("").alias("tree"), "at", "total", "hash", F.col("tree").alias("name")), "manifest-trees")
    joint = _levels(trees.drop("name"))
    root = _roots(joint).first()
    top = joint[-1].where("total = 1").select("tree", F.col("hash").alias("subroot"), F.array().cast("array<struct<left:string,right:string>>").alias("above"))
    tops = _below(trees, _steps(joint, top)).select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), F.col("steps").alias("above"))
    leaves = _below(leaves, _steps(levels, tables.store(tops, "manifest-tops")))
    if shared:
        place = F.array_position("rows", F.col("leaf")).cast("int")
        fellows = F.struct(
            F.array_join(F.slice("rows", F.lit(1), place - 1), "").alias("left"), F.array_join(F.slice("rows", place + 1, F.size("rows")), "").alias("right")
        )
        leaves = leaves.withColumn("steps", F.when(F.size("rows") > 1, F.concat(F.array(fellows), "steps")).otherwise(F.col("steps")))
    folded = F.aggregate("steps", F.col("found"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    return leaves.select(
        "doc_id", "leaf", "subroot", F.lit(root and root["hash"]).cast("string").alias("root"),
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a third of the texts lost their capitals."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return manifest(tables.read(spark, root, "documents"), F.when(changed, lowered).otherwise(F.col("text")))
