"""Tokenise texts and store the token ids in compressed blocks.

Format: Parquet files in document order, whose rows are chunks of whole documents. The ids of a chunk are cut into
blocks of 128. A block stores its minimum and, packed at one width, the differences to it; the width is the one that
holds nine tenths of them. The high bits of larger differences are exceptions, kept in lists of places and values.
``block_starts`` gives the byte at which each packed block begins, so a reader can decode any of them alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 128
SHARE_PACKED = 0.9
#: A chunk is closed at the first document end after so many ids.
CHUNK_IDS = 65_536
#: Words whose ids a task remembers from its latest texts, and as many from those before.
REMEMBERED_WORDS = 400_000
#: Words encoded as one text; longer texts take the tokenizer more time for each word.
WORDS_AT_ONCE = 200

CHUNK_SCHEMA = (
    "part int, chunk int, first_id long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "minima binary, widths binary, block_starts binary, packed binary, exception_places binary, exception_values binary"
)


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """Encode 32-bit ids in patched blocks; the last block is filled up with its last id."""
    if not len(ids):
        return dict.fromkeys(("minima", "widths", "block_starts", "packed", "exception_places", "exception_values"), b"")
    padded = np.concatenate((ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32))).astype(np.uint32).reshape(-1, BLOCK)
    minima = padded.min(1)
    rest = padded - minima[:, None]
    at = int(np.ceil(SHARE_PACKED * BLOCK)) - 1
    widths = np.frompyfunc(int.bit_length, 1, 1)(np.partition(rest, at, axis=1)[:, at].astype(object)).astype(np.uint8)
    high = (rest.astype(np.uint64) >> widths.astype(np.uint64)[:, None]).astype(np.uint32)
    places = np.flatnonzero(high)
    starts = np.concatenate(([0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))))
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        blocks = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[blocks].astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
        bytes_ = np.packbits(bits[:, :width], bitorder="little").reshape(len(blocks), -1)
        packed[starts[blocks][:, None] + np.arange(bytes_.shape[1])] = bytes_
    return {
        "minima": minima.astype("<u4").tobytes(),
        "widths": widths.tobytes(),
        "block_starts": starts[:-1].astype("<u8").tobytes(),
        "packed": packed.tobytes(),
        "exception_places": places.astype("<u4").tobytes(),
        "exception_values": high.reshape(-1)[places].astype("<u4").tobytes(),
    }


def unpack_ids(chunk: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The ids that ``pack_ids`` encoded."""
    minima, widths = np.frombuffer(chunk["minima"], "<u4"), np.frombuffer(chunk["widths"], np.uint8)
    starts = np.frombuffer(chunk["block_starts"], "<u8").astype(np.int64)
    packed = np.frombuffer(chunk["packed"], np.uint8)
    rest = np.zeros((len(minima), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        blocks = np.flatnonzero(widths == width)
        bytes_ = packed[starts[blocks][:, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.zeros((len(blocks) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(bytes_, bitorder="little").reshape(-1, width)
        rest[blocks] = np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK)
    places = np.frombuffer(chunk["exception_places"], "<u4").astype(np.int64)
    values = np.frombuffer(chunk["exception_values"], "<u4").astype(np.uint64)
    rest.reshape(-1)[places] |= (values << widths[places // BLOCK].astype(np.uint64)).astype(np.uint32)
    return (rest + minima[:, None]).reshape(-1)[:n_ids]


class _WordEncoder:
    """Encode texts word by word, each different word once.

    A byte-level vocabulary never joins a space to what stands before it. So a text may be cut before each single space
    that follows another character, and the ids of the pieces are those of the whole. Texts with white space before a
    space or at their end are encoded whole.
    """

    _UNSAFE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]( |\z)"

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if "Ġ" in token]] = True  # how a space is written
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of " word" for each, found by encoding them as one text."""
        groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        if groups:
            ids = np.concatenate(self.whole([" " + " ".join(g) for g in groups])).astype("<u4")
            starts = np.flatnonzero(self.opens[ids])
            ends, data = np.append(starts[1:], len(ids)), ids.tobytes()
            self.words.update((w, data[4 * a : 4 * b]) for w, a, b in zip(words, starts.tolist(), ends.tolist(), strict=True))

    def rest(self) -> None:
        """Give memory back between tasks; the latest words stay for the next one."""
        self.earlier = {}
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        out: list[np.ndarray] = [np.empty(0, np.uint32)] * len(texts)
        unsafe = pc.or_(pc.match_substring_regex(texts, self._UNSAFE), pc.starts_with(texts, " ")).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(unsafe)
        for row, ids in zip(rows, self.whole(texts.take(pa.array(rows)).to_pylist())):
            out[row] = ids
        rows = np.flatnonzero(~unsafe)
        if not len(rows):
            return out
        pieces = pc.split_pattern(texts.take(pa.array(rows)), " ")
        counts = pieces.value_lengths().to_numpy(zero_copy_only=False)
        first = np.cumsum(counts) - counts
        flat = pieces.flatten()
        heads = self.whole(flat.take(pa.array(first)).to_pylist())  # no space before these
        later = np.ones(len(flat), bool)
        later[first] = False
        coded = flat.filter(pa.array(later)).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.earlier = {}, self.words
        new = [w for w in words if w not in self.words]
        self.words.update((w, self.earlier[w]) for w in new if w in self.earlier)
        self._learn([w for w in new if w not in self.earlier])
        parts = [self.words[w] for w in words]
        lengths = np.fromiter(map(len, parts), np.int32, len(parts)) // 4
        offsets, data = np.cumsum(lengths, dtype=np.int32) - lengths, np.frombuffer(b"".join(parts), "<u4")
        index = coded.indices.to_numpy(zero_copy_only=False)
        n = lengths[index]
        ends = np.cumsum(n, dtype=np.int32)  # a column of texts has fewer bytes, and so fewer ids, than this can count
        at = np.repeat(offsets[index] - (ends - n), n)
        at += np.arange(len(at), dtype=np.int32)
        ids = data[at]
        edges = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts - 1)))]
        for row, head, begin, end in zip(rows, heads, edges, edges[1:]):
            out[row] = np.concatenate((head, ids[begin:end]))
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> _WordEncoder:
    return _WordEncoder(tokenizer_file)


def _batches(texts: pa.Array, size: int = 2_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``size`` bytes, with the first row of each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def _encode_chunks(tokenizer_file: str, end_id: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        chunk, first_id = 0, 0
        docs: list[int | None] = []
        held: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            nonlocal chunk, first_id
            ids = np.concatenate(held)
            row = {
                "part": part, "chunk": chunk, "first_id": first_id, "n_ids": len(ids),
                "doc_ids": list(docs), "doc_lengths": [len(h) for h in held], **pack_ids(ids),
            }
            chunk, first_id = chunk + 1, first_id + len(ids)
            docs.clear()
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        waiting = 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, texts in _batches(batch.column(1).cast(pa.large_string()).fill_null("")):
                for i, ids in enumerate(encoder.encode(texts)):
                    docs.append(keys[first + i])
                    held.append(np.append(ids, np.uint32(end_id)))
                    waiting += len(ids) + 1
                    if waiting >= CHUNK_IDS:
                        yield close()
                        waiting = 0
        if docs:
            yield close()
        encoder.rest()

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> None:
    """Write the token ids of all texts, each followed by ``end_id``, to a new folder in ascending order of the key.

    ``tokenizer_file`` is a byte-level vocabulary of the tokenizers library and must lie at this path on every machine.
    A null text counts as empty and gives only the end id. Rows without a key come first; rows that share a key follow
    each other in the order of their texts. Other columns are left out. An empty table gives files without chunks.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(CHUNK_SCHEMA))
    (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key", F.xxhash64("text"))
        .sortWithinPartitions("key", "text")
        .mapInArrow(_encode_chunks(tokenizer_file, end_id, schema), CHUNK_SCHEMA)
        .write.parquet(path)
    )


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row, row["n_ids"]).astype("<u4")
            ends = np.cumsum(row["doc_lengths"])
            starts = ends - row["doc_lengths"]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([row["part"]] * len(ends), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": pa.array(starts + row["first_id"], pa.int64()),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            })


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: a row per document with ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (all its ids, with the end id, as little-endian unsigned 32-bit integers).
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row for each file part.
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    documents = chunks.mapInArrow(_decode_chunks, "part int, doc_id long, start long, ids binary")
    return documents.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
