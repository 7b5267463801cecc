"""Aligned tokens against a plain computation on whole texts."""

from __future__ import annotations

import os
from base64 import b64decode
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rentlens.llm import alignment, tokens

TEXTS = [
    None, "", " ", "\n", "  \n\n  ", "Hello world", " Hello  world \n", "don't DON'T it's x's 'll", "a\tb\r\n c\x0b d  ", "nbsp\xa0 b 　 wide  end",
    "special <|endoftext|> inside <s> </s> <unk> <0x41>", "a▁b", "▁", "é.ü!É×÷* “quoted.” ...” —dash- x", "12,345.67 3rd x2 2x", "日本語 テキスト。 é ́x 👩‍👩‍👧 ok",
    "\x1c \x1f\x85 a\x85b \x00 nul", "tail space   ", "A" * 3000, "the cat " * 2500, "the the the cat",
]


def plain(texts: list[str | None]) -> list[tuple]:
    """Encode whole texts, link tokens one by one, and count pairs over all texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a_tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ranks = map(str.split, Path(folder, "byte_bpe_50k.tiktoken").read_text().splitlines())
    a_bytes = {int(rank): b64decode(own) for own, rank in ranks}
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, a_bytes[i]) for i in a_tokenizer.encode(whole.decode(), add_special_tokens=False).ids]
        pieces = [(i, b_tokenizer.id_to_piece(i)) for i in b_tokenizer.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append(None)
            continue
        links, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, len(a[0][1]), len(b[0][1])
        groups[0][0].append(a[0][0]), groups[0][1].append(b[0][0])
        while True:
            links.append((a[i][0], b[j][0]))
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a and step_b:
                groups.append(([], []))
            i, j = i + step_a, j + step_b
            if i == len(a):
                break
            if step_a:
                end_a += len(a[i][1])
                groups[-1][0].append(a[i][0])
            if step_b:
                end_b += len(b[j][1])
                groups[-1][1].append(b[j][0])
        found.append((len(a), len(b), groups[:-1], links))
    counts = Counter(pair for f in found if f for pair in set(f[3]))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    out = []
    for f in found:
        if not f:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in f[2])
        out.append((f[0], f[1], len(f[2]), len(f[3]), sum(counts[p] == best[p[0]] for p in f[3]), sum(counts[p] for p in f[3]), sha256(text.encode()).hexdigest()))
    return out


def found(docs) -> dict:
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return {r.doc_id: tuple(r)[1:] for r in alignment.alignments(docs, tokens.specification("byte_bpe_50k.json"), model).collect()}


@pytest.mark.parametrize("part", [slice(0, None), slice(0, 5)])
def test_links_match_a_plain_computation(spark, data_dir, part):
    more = pq.read_table(f"{data_dir}/sf0.001/documents.parquet", columns=["text"]).column("text").to_pylist() if part.stop is None else []
    texts = [*TEXTS, *more][part]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, lot int").repartition(3)
    got = found(docs)
    for i, want in enumerate(plain(texts)):
        assert got[i] == want, texts[i]


def test_no_documents(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == {}
