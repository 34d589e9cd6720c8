"""Binary files of token ids, in document order, for training readers.

Documents are sorted by id over the cluster, encoded with a ``tokenizers``
vocabulary, and written as shard files.  A shard is the concatenated ids (two
bytes each where the vocabulary allows it) plus two Elias-Fano sequences: the
document ids and where each document ends.  A table names the shards in order,
with the number of ids before each, so any document's place in the whole corpus
follows from one lookup and one ``select``.

Files go through ``pyarrow.fs`` to whatever shared storage the folder's URI
names.  Each attempt of a task writes names of its own, and only the shards
that the finished job lists count, so lost executors leave no wrong data.

Defined cases: null text is an empty document, which still gets its end id;
documents without an id come first; repeated ids stay, in order of their text;
an empty table gives an empty shard table.  Special tokens in a text are read
as the vocabulary file defines them.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import elias_fano
from ledgerline.llm.words import Memo, encode_words
from ledgerline.session import materialize

MAGIC = b"TOKSHARD"
HEADER = struct.Struct("<8sBxxxIQQQ")  # magic, bytes an id, documents without id, ids, bytes of both sequences
SHARD_IDS = 1 << 23
MEMO_WORDS = 1 << 20  # per Python worker; a word and its ids take about 200 bytes
SHARDS = "part int, shard int, path string, documents long, ids long"


class WordEncoder:
    """Encodes text word by word, so that a word met before costs one lookup.

    The vocabulary's pre-tokens never reach across white space, so ids of a text
    are those of its words in turn.  Words of simple scripts are lower-cased and
    cut here, and their pieces given straight to the model; all others go
    through the library's full path.
    """

    PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._prepare()

    def _prepare(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        self.model = self.tokenizer.model
        self.pieces = regex.compile(self.PIECES).findall
        self.words = Memo(self._word, MEMO_WORDS)
        # Byte-level vocabularies write each byte as a printable character:
        # itself where it has one, else the next free one from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}

    def __getstate__(self) -> str:
        return self.definition

    def __setstate__(self, definition: str) -> None:
        self.definition = definition
        self._prepare()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian uint32."""
        lines = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), "\n", " ")
        return encode_words(lines, self.words.__getitem__)

    def _word(self, word: str) -> bytes:
        if word.isalpha() and word.islower() and max(word) < "ɐ":
            ids = [t.id for t in self.model.tokenize("".join(map(self.shown.__getitem__, word.encode())))]
            return np.array(ids, dtype="<u4").tobytes()
        if word and max(word) < "ɐ" and "<|" not in word:
            pieces = self.pieces(word.lower())
            if pieces != [word]:
                return b"".join(map(self.words.__getitem__, pieces))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()


def _write_shard(folder: str, name: str, width: int, keys: list[int | None], texts: list[bytes]) -> str:
    known = np.array([k for k in keys if k is not None], dtype=np.int64)
    ends = np.cumsum([len(t) // 4 for t in texts], dtype=np.int64)
    documents, bounds = elias_fano.encode(known), elias_fano.encode(ends)
    ids = np.frombuffer(b"".join(texts), dtype="<u4").astype(f"<u{width}")
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    with store.open_output_stream(path) as out:
        out.write(HEADER.pack(MAGIC, width, len(keys) - len(known), len(ids), len(documents), len(bounds)))
        for part in (documents, bounds, ids.tobytes()):
            out.write(part)
    return f"{folder}/{name}"


def write(df: DataFrame, folder: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the shards of ``df`` below ``folder`` (a URI on shared storage).

    Returns the shard table: ``path``, ``documents``, ``ids`` and ``start``, the
    number of ids in all shards before.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    width = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
    shared = df.sparkSession.sparkContext.broadcast(encoder)
    end = np.array([end_id], dtype="<u4").tobytes()
    run = uuid.uuid4().hex
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/{run}", recursive=True)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, keys, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def flush() -> pa.RecordBatch:
            path = _write_shard(f"{folder}/{run}", f"{part:06d}-{shard:06d}-{uuid.uuid4().hex}.bin", width, keys, texts)
            row = {"part": part, "shard": shard, "path": path, "documents": len(keys), "ids": held}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

        for batch in batches:
            for k, ids in zip(batch.column(0).to_pylist(), shared.value.encode(batch.column(1)), strict=True):
                keys.append(k)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= SHARD_IDS:
                    yield flush()
                    shard, keys, texts, held = shard + 1, [], [], 0
        if keys:
            yield flush()

    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange(F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first(), "text")
    shards = materialize(ordered.mapInArrow(encode, SHARDS), "token-shards")
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard file
    return shards.select("path", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read(shards: DataFrame) -> DataFrame:
    """Read the documents of a shard table back, a shard at a time.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as little-endian uint32.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name) as file:
                    keys, ends, ids = parse(file.read())
                starts = np.concatenate(([0], ends[:-1]))
                wide = ids.astype("<u4")
                sums = [zlib.crc32(wide[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(starts + start), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    paths = shards.select("path", "start").repartition(F.col("path"))
    return paths.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def parse(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document ids, where each document ends, and the ids of one shard."""
    magic, width, unnamed, count, first, second = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a shard of token ids")
    at = HEADER.size
    known = elias_fano.Sequence(data[at : at + first]).values()
    ends = elias_fano.Sequence(data[at + first : at + first + second]).values()
    keys = pa.concat_arrays([pa.nulls(unnamed, pa.int64()), pa.array(known, pa.int64())])
    return keys, ends, np.frombuffer(data, f"<u{width}", count, at + first + second)
