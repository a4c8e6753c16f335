"""Token files: exact round trips, single blocks, damage, and the documents they hold."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm import token_files


@pytest.mark.parametrize("size, kinds", [(1, 1), (63, 5), (5000, 1), (70000, 40000), (200001, 300)])
def test_round_trip(size, kinds):
    rng = np.random.default_rng(size)
    ids = (rng.zipf(1.3, size) % kinds).astype(np.uint32) * 7
    payload = token_files.encode_file(ids)
    assert (token_files.decode_file(payload) == ids).all()
    if size > 2 * token_files.BLOCK_TOKENS:
        block = token_files.decode_file(payload, range(1, 2))
        assert (block == ids[token_files.BLOCK_TOKENS : 2 * token_files.BLOCK_TOKENS]).all()
    with pytest.raises(ValueError):
        token_files.decode_file(payload[:-1] + bytes([payload[-1] ^ 1]))  # damaged on purpose


def test_documents_come_back_in_id_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    texts = {9: "Some words here", 2: None, 5: "", 7: "word " * 300, 11: "<|endoftext|> é", 12: "", 13: "", 3: "again"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, part int").repartition(3)
    path = f"{scratch}/tokens-round-trip"
    token_files.write_token_files(docs, path, spec)
    got = sorted(token_files.read_token_files(spark, path).collect())
    library, start = Tokenizer.from_str(spec), 0
    for row, doc in zip(got, sorted(texts), strict=True):
        ids = [*library.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        start += len(ids)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_library(vocabulary):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as file:
        spec = file.read()
    texts = [
        None, "", "  ", "a.b", "it's. don't.'ve", "a\n\nb \t.a", "<|endoftext|>.", "x<|endoftext|>y <|ENDOFTEXT|>", "ΑΣ. ΑΣ",
        "e\u0301. \u0301a.\u0301", "a\x1cb.c", "1.2 a1.b...!?", "\u3000x\u00a0y", "İ.I ǅ.ß!", "word " * 5000,
    ]
    library = Tokenizer.from_str(spec)
    ids, ends = token_files._word_cache(spec).encode(pa.array(texts))
    for text, begin, end in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[begin:end].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)[:60]


def test_words_of_letters_are_encoded_together(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    calls = []

    class Counted:
        def __init__(self, inner):
            self._inner = inner

        def __getattr__(self, name):
            calls.append(name)
            return getattr(self._inner, name)

    monkeypatch.setattr("tokenizers.Tokenizer.from_str", lambda text, make=Tokenizer.from_str: Counted(make(text)))
    token_files._word_cache.cache_clear()
    cache = token_files._word_cache(spec)
    token_files._word_cache.cache_clear()
    calls.clear()
    ids, _ = cache.encode(pa.array(["Ordinary words für alle"]))
    assert calls == ["encode_batch_fast"]
    assert ids.tolist() == Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode(
        "Ordinary words für alle", add_special_tokens=False).ids


def test_no_rows(spark, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    path = f"{scratch}/tokens-none"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, spec)
    assert token_files.read_token_files(spark, path).collect() == []
