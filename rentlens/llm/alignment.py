"""How the tokens of two tokenizers line up on the same texts, and which of them usually meet.

Both tokenizers encode each distinct stretch of text once per slice; stretches begin at single
spaces, where neither lets a token continue. From there everything is Arrow: token lists are
flattened with their parents, sizes are summed up within each stretch, and a hash join of both
sides on stretch and end tells where tokens end together. Between two ends exactly one token of each
side lies, so the rows of the full join are the links. How many documents hold a linked pair is
counted per slice, merged by Spark, and sent back to the slices that asked for it.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm import tables, tokens, words

_FOUND = "lot long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def _unicode_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Pair:
    """Both tokenizers, and the bytes of every token."""

    AT_ONCE = 500
    _of_worker: dict[int, Pair] = {}

    def __init__(self, spec: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(spec)
        self.first.encode_special_tokens = True
        known = _unicode_bytes()
        entries = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.first_bytes = pa.array([bytes(known[c] for c in e) if all(c in known for c in e) else e.encode() for e in entries], pa.large_binary())
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.space = [self.second.piece_to_id("▁")]
        pieces = range(self.second.vocab_size())
        self.second_bytes = pa.array(
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i in pieces for p in [self.second.id_to_piece(i)]],
            pa.large_binary(),
        )

    @classmethod
    def shared(cls, spec: str, model: bytes) -> Pair:
        """The worker's tokenizers for these files, kept between tasks."""
        key = hash((spec, model))
        if key not in cls._of_worker:
            cls._of_worker[key] = cls(spec, model)
        return cls._of_worker[key]

    def encode(self, stretches: list[str]) -> tuple[pa.Array, pa.Array]:
        """Token ids of stretches that begin with a space; the second tokenizer adds that space itself."""
        # The first tokenizer takes many at once; only white space at an end could join with what follows.
        open_ = np.array([s[-1].isspace() for s in stretches], bool)
        edges = np.union1d(np.flatnonzero(open_) + 1, np.arange(0, len(stretches), self.AT_ONCE)).tolist() + [len(stretches)]
        lots = self.first.encode_batch_fast(["".join(stretches[a:b]) for a, b in pairwise([0, *edges]) if a < b], add_special_tokens=False)
        first = np.fromiter(chain.from_iterable(e.ids for e in lots), np.int64)
        ends = np.cumsum(pc.binary_length(self.first_bytes).to_numpy()[first])
        edges = np.searchsorted(ends, np.cumsum([0, *(len(s.encode()) for s in stretches)]), side="right")
        second = self.second.encode([s[1:] for s in stretches], num_threads=1)
        second = [ids if len(s) > 1 else self.space for s, ids in zip(stretches, second, strict=True)]
        return pa.LargeListArray.from_arrays(pa.array(edges), pa.array(first)), pa.array(second, pa.large_list(pa.int64()))


def stretches(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts, lengths and texts of the stretches of every text, with a space put before each.

    A stretch begins at a space after a character that is surely no white space.
    """
    nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    raw, offsets = words.text_bytes(pc.binary_join_element_wise(nothing, pc.fill_null(column.cast(pa.large_string()), ""), space))
    before = [np.concatenate([np.zeros(k, np.uint8), raw])[: len(raw)] for k in (1, 2, 3)]
    # Bytes that end white space outside ASCII, and some other characters.
    wide = (before[1] == 0xC2) | np.isin(before[2], (0xE1, 0xE2, 0xE3)) & np.isin(before[1], (0x80, 0x81, 0x9A))
    begins = (raw == 32) & (before[0] > 32) & ~wide
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins)
    data = np.concatenate([raw, np.zeros(8, np.uint8)])
    return data, starts, np.diff(np.append(starts, len(raw))), np.searchsorted(offsets, starts, side="right") - 1


def _whole(ids: pa.Array, entries: pa.Array, given: pa.Array) -> np.ndarray:
    """Stretches whose tokens' bytes, joined, are the stretch itself."""
    taken = entries.take(pc.list_flatten(ids))
    _, ends, data = taken.buffers()
    ends = np.frombuffer(ends, np.int64)[: len(taken) + 1]
    edges = ends[np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1]]
    joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(edges.astype(np.int64)), data])
    return pc.equal(joined, given).to_numpy(zero_copy_only=False)


def _ends(ids: pa.Array, entries: pa.Array, name: str) -> pa.Table:
    """A row per token: its stretch, where it ends there, and its number in order."""
    flat, parent = pc.list_flatten(ids), pc.list_parent_indices(ids)
    sums = pc.cumulative_sum(pc.binary_length(entries.take(flat)).cast(pa.int64()))
    base = np.concatenate([[0], sums.to_numpy()])[np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1]]
    return pa.table({"stretch": parent, "end": pc.subtract(sums, pa.array(base).take(parent)), name: pa.array(np.arange(len(flat)))})


def _joined(values: pa.Array, edges: np.ndarray, separator: str) -> pa.Array:
    """Runs of strings between ``edges``, each joined to one."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(edges, pa.int64()), values), pa.scalar(separator, pa.large_string()))


def aligned(first: pa.Array, second: pa.Array, pair: Pair) -> tuple[pa.Table, pa.Table]:
    """Links (``stretch``, ``a``, ``b``) of all stretches, in order, and each stretch's counts and groups as text."""
    table = _ends(first, pair.first_bytes, "a").join(_ends(second, pair.second_bytes, "b"), ["stretch", "end"], join_type="full outer")
    table = table.sort_by([("stretch", "ascending"), ("end", "ascending")]).combine_chunks()
    both = pc.and_(pc.is_valid(table["a"]), pc.is_valid(table["b"])).to_numpy()
    at_a, at_b = (pc.fill_null_backward(table[k]).to_numpy() for k in "ab")
    stretch = table["stretch"].to_numpy()
    flat = [pc.list_flatten(x) for x in (first, second)]
    links = pa.table({"stretch": stretch, "a": flat[0].take(pa.array(at_a)), "b": flat[1].take(pa.array(at_b))})
    sides = [_joined(ids.cast(pa.large_string()), np.concatenate([[0], at[both] + 1]), ",") for ids, at in zip(flat, (at_a, at_b), strict=True)]
    n = len(first)
    groups = np.bincount(stretch[both], minlength=n)
    text = _joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), np.concatenate([[0], np.cumsum(groups)]), ";")
    counts = {"n_a": pc.list_value_length(first), "n_b": pc.list_value_length(second), "n_groups": groups, "n_links": np.bincount(stretch, minlength=n)}
    return links, pa.table({k: pa.array(v).cast(pa.int64()) for k, v in counts.items()} | {"text": text})


def _slice(part: pa.RecordBatch, pair: Pair) -> Iterator[pa.RecordBatch]:
    """A row per document with its distinct linked pairs, by number, and one row that lists these pairs.

    That row has no other figures; its ``times`` say how many of the documents hold each pair.
    """
    column, rows = part.column("text"), len(part)
    data, starts, lengths, text = stretches(column)
    _, first, which = np.unique(words.xxh64(data, starts, lengths), return_index=True, return_inverse=True)
    raw = data.tobytes()
    given = [raw[a : a + n] for a, n in zip(starts[first].tolist(), lengths[first].tolist(), strict=True)]
    own = pair.encode([g.decode() for g in given])
    given = pa.array(given, pa.large_binary())
    whole = _whole(own[0], pair.first_bytes, given) & _whole(own[1], pair.second_bytes, given)
    good = np.bincount(text, ~whole[which], minlength=rows) == 0
    good &= pc.greater(pc.fill_null(pc.binary_length(column), 0), 0).to_numpy(zero_copy_only=False)
    place = np.cumsum(whole) - 1
    links, facts = aligned(*(ids.filter(pa.array(whole)) for ids in own), pair)
    used = good[text]
    text, which = text[used], place[which[used]]
    counts = {k: pa.array(np.bincount(text, facts[k].to_numpy()[which], minlength=rows).astype(np.int64)) for k in ("n_a", "n_b", "n_groups", "n_links")}
    edges = np.searchsorted(text, np.arange(rows + 1))
    groups = _joined(facts["text"].combine_chunks().take(pa.array(which)), edges, ";")
    digests = [hashlib.sha256(g.as_buffer()).hexdigest() if ok else "" for g, ok in zip(groups.cast(pa.large_binary()), good.tolist(), strict=True)]
    # The pairs of all documents: those of each distinct stretch, as often as it occurs there.
    uses = pa.table({"row": text, "stretch": which}).group_by(["row", "stretch"], use_threads=False).aggregate([([], "count_all")])
    key = links["a"].to_numpy() << 32 | links["b"].to_numpy()
    pairs, number = np.unique(key, return_inverse=True)
    begin = np.searchsorted(links["stretch"].to_numpy(), np.arange(len(facts) + 1))
    row, stretch, n = (uses[c].to_numpy() for c in ("row", "stretch", "count_all"))
    size = np.diff(begin)[stretch]
    at = np.arange(size.sum()) + np.repeat(begin[stretch] - np.cumsum(size) + size, size)
    held = pa.table({"row": np.repeat(row, size), "pair": number[at], "n": np.repeat(n, size)})
    held = held.group_by(["row", "pair"], use_threads=False).aggregate([("n", "sum")]).sort_by([("row", "ascending"), ("pair", "ascending")]).combine_chunks()
    edges = pa.array(np.searchsorted(held["row"].to_numpy(), np.arange(rows + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(edges, held[c].combine_chunks().cast(pa.int64())) for c in ("pair", "n_sum")]
    lot = uuid.uuid4().int >> 65
    names = ["lot", "doc_id", *counts, "groups_sha256", "pairs", "times"]
    yield pa.RecordBatch.from_arrays([pa.array(np.full(rows, lot)), part.column("doc_id"), *counts.values(), pa.array(digests), *lists], names)
    documents = np.bincount(held["pair"].to_numpy(), minlength=len(pairs))
    kinds = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.int64())] * 2
    row = [[lot], [None], [None], [None], [None], [None], [None], [pairs], [documents]]
    yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], names)


def _summed(found: pa.Table, counts: pa.Table) -> pa.Table:
    """Add to the documents of one slice what is known of the pairs they hold."""
    counts = counts.sort_by("number").combine_chunks()
    lists = found["pairs"].combine_chunks()
    parent, pair, times = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists), pc.list_flatten(found["times"].combine_chunks()).to_numpy()
    documents, best = (counts[c].combine_chunks().take(pair).to_numpy(zero_copy_only=False) for c in ("documents", "best"))
    sums = [np.zeros(len(found), np.int64) for _ in range(2)]
    np.add.at(sums[0], parent, times * best)
    np.add.at(sums[1], parent, times * documents)
    return found.drop_columns(["lot", "pairs", "times"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def alignments(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """Token counts of both tokenizers for every whole text, and how their tokens are linked.

    ``spec`` is the text of a byte-level tokenizer file and ``model`` a sentence-piece file. Tokens
    whose bytes overlap are linked; where tokens of both end together a group ends.
    ``count_sum`` adds up, over a document's links, how many documents link the same pair, and
    ``n_best`` counts the links that are the most widespread of their first token. Null and empty
    texts, and those that a tokenizer can't give back byte by byte, have no tokens. Repeated rows
    count each; an empty table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((spec, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            yield from _slice(part, Pair.shared(*shared.value))

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _FOUND)
    found = tables.store(found, "alignment")
    asked = found.where("n_a is null").select(F.col("lot").alias("asker"), F.posexplode(F.arrays_zip("pairs", "times")).alias("number", "held"))
    asked = asked.select("asker", "number", F.col("held.pairs").alias("pair"), F.col("held.times").alias("documents"))
    counts = asked.groupBy("pair").agg(F.sum("documents").alias("documents"))
    # At most as many pairs share a first token as the second tokenizer has tokens.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", F.col("documents") == most)
    told = asked.drop("documents").join(counts, "pair").select("asker", "number", "documents", "best")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    summed = found.where("n_a is not null").groupBy("lot").cogroup(told.groupBy("asker")).applyInArrow(_summed, schema)
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level and the sentence-piece vocabulary line up on all documents."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return alignments(tables.read(spark, root, "documents"), tokens.specification("byte_bpe_50k.json"), model)
