"""Encoding against the tokenizer libraries, and round trips through files."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerline.llm import byte_bpe, elias_fano, token_files
from ledgerline.llm.words import portions

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " ", "a  b \n c\n\n d", "don't DON'T x9 12 34!!", "naïve Ünder été", "日本語 text\t tab", "<|endoftext|> A<|endoftext|>b",
    "x\n", " lead", "trail ", "İX ΑΣ ǅ", "é" * 400, "word " * 3000, "same text", "same text",
]


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = [str(i).encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(5000))
    assert table.find(b"absent") == -1 and byte_bpe.PerfectHash([]).find(b"x") == -1


def test_byte_bpe_equals_library_and_decodes_to_the_text(spark):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id int, text string, tokens string")
    rows = byte_bpe.decode_ids(byte_bpe.encode_text(df, RANKS), RANKS).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode() and row.tokens == "kept"


def test_digests_are_those_of_ids_and_text(spark, monkeypatch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    both = byte_bpe.digest_tokens(byte_bpe.encode_text(df, RANKS), RANKS).select("*", "tokens.*")
    for row in both.collect():
        ids = np.array(row.token_ids, dtype="<u4").tobytes()
        assert (row.n_tokens, row.ids_sha256) == (len(row.token_ids), hashlib.sha256(ids).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_portions_keep_every_text_in_order():
    texts = pa.array(["a" * 5, None, "b" * 50, "", "c", "d" * 9, None])
    parts = [p.to_pylist() for p in portions(texts, 10)]
    assert sum(parts, []) == texts.to_pylist() and len(parts) > 2
    assert list(portions(pa.array([], pa.string()))) == []


@pytest.mark.parametrize("values", [[], [5], [0, 0, 0], [-7, -7, 3, 1 << 40], list(range(0, 9000, 3)), [1 << 62, (1 << 62) + 1]])
def test_elias_fano_round_trip(values):
    sequence = elias_fano.Sequence(elias_fano.encode(np.array(values, dtype=np.int64)))
    assert sequence.values().tolist() == values
    assert [sequence.select(i) for i in range(len(values))] == values


def test_token_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 500)  # several shards
    keyed = [(None if i == 3 else 7 if i in (5, 6) else i, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(keyed, "doc_id long, text string").repartition(3)
    rows = token_files.read(token_files.write(df, tmp_path.as_uri(), WORDS, end_id=2)).orderBy("start").collect()
    library, start = Tokenizer.from_file(WORDS), 0
    expected = sorted(keyed, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [r.doc_id for r in rows] == [k for k, _ in expected]
    for row, (_, text) in zip(rows, expected, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table_of_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_text(none, RANKS).count() == 0
    assert token_files.read(token_files.write(none, tmp_path.as_uri(), WORDS, end_id=2)).count() == 0


def test_word_encoder_equals_library():
    encoder = token_files.WordEncoder(open(WORDS, encoding="utf-8").read())
    for text, ids in zip(TEXTS, encoder.encode(pa.array(TEXTS)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
