"""Remove every byte that a string of some length shares with an earlier document.

A suffix array over all texts would hold a row for each byte. Here each string of ``length`` bytes is filed under a part of
itself, its core, so equal strings meet wherever they stand, and neighbours mostly share a core:

1. Of the short pieces in a string, the one with the least hash is its mark. The core is a little more than half of the string,
   on that side of the mark that has room for it. The choice depends on nothing but the string.
2. The cores of all texts are counted. Only those in several documents matter from then on.
3. What stands around these, as far as strings are filed there, is sent to the task of the core.
4. Each task sorts the suffixes that begin there (a suffix array with common-prefix lengths) and scans them with a stack. The
   scan gives the tree of common-prefix intervals. An interval whose members all follow the same byte says nothing new, as
   the interval one byte further left covers it; the others are the maximal repeats, each with all of its places.
5. In every maximal repeat, the smallest key keeps its place, and the others lose it.

Texts that share a very common core are dealt into blocks, and each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.word_hashes import mix, span_hashes, text_slices

#: A core in more documents than this is compared block by block.
BLOCK_TEXTS = 10_000
#: A core's hash leaves its lowest bits free for the number of blocks.
BLOCK_BITS = 12
#: Cores are counted by the upper 40 bits of their hashes, as the count's rows are a large part of what is shuffled. Where two
#: cores share these, more is compared than needed; the comparison itself goes by whole hashes.
COUNTED = np.uint64((1 << 64) - (1 << 24))
#: Cores that a task brings together before they are shuffled.
CORES_AT_ONCE = 500_000
#: Suffixes are sorted for about so many bytes of text at once.
CHUNK_BYTES = 2_000_000
#: More suffixes than this are sorted in several parts; suffixes with the same first ``length`` bytes stay together.
SUFFIXES = 400_000
#: Suffixes whose first bytes are hashed at once.
HASHED_SUFFIXES = 50_000

_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_LOW = np.uint64(0xFFFFFFFF)


def _core_size(length: int) -> int:
    return length // 2 + 5


def _filed(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """File the strings of ``length`` bytes in the texts of a slice under their cores.

    Returns, for each run of neighbouring strings with the same core: the core's hash, the text, and the first byte of the
    first string, of the last string and of the core.
    """
    core = _core_size(length)
    mark = 2 * core - length - 1  # so both sides of a mark have cores of one size
    values = _VALUES[data]
    starts = np.arange(max(len(data) - mark + 1, 0))
    marks = span_hashes(values, starts, starts + mark)
    least = marks & ~_LOW | starts.astype(np.uint64)  # of equal hashes, the first place
    width, window = 1, length - mark + 1
    while width < window:  # least of 1, 2, 4, ... marks in a row
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(text)) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
    place = (least[at] & _LOW).astype(np.int64)
    place = np.where(place - at <= length - core, place, place + mark - core)
    turns = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    last = at[np.append(turns[1:], len(at)) - 1] if len(turns) else turns
    place, text, first = place[turns], text[turns], at[turns]
    hashes = span_hashes(values, place, place + core) >> np.uint64(BLOCK_BITS) << np.uint64(BLOCK_BITS)
    return hashes, text, first, last, place


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text by itself, as texts are the larger part of what is shuffled."""
    for batch in batches:
        texts = [zlib.compress(text.as_py() or b"", 4) for text in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_pydict({"key": batch.column(0), "text": pa.array(texts, pa.binary())})


def _unpacked(texts: pa.Array) -> pa.Array:
    return pa.array([zlib.decompress(text.as_py()) for text in texts], pa.large_binary())


def _check(text: bytes) -> int:
    """16 bits that tell texts with the same key apart."""
    return zlib.crc32(text) & 0xFFFF


def _cores(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The cores of all texts: each with a document that holds it, and the others that a task finds beside it."""

    def together(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        core, key = map(np.concatenate, zip(*found))
        order = np.lexsort((key, core))
        core, key = core[order], key[order]
        new = np.insert(core[1:] != core[:-1], 0, True)[: len(core)]
        other = ~new & np.insert(key[1:] != key[:-1], 0, True)[: len(core)]
        bounds = np.concatenate(([0], np.cumsum(other)))[np.append(np.flatnonzero(new), len(core))].astype(np.int32)
        others = pa.ListArray.from_arrays(pa.array(bounds), pa.array(key[other]), mask=pa.array(bounds[1:] == bounds[:-1]))
        return pa.RecordBatch.from_pydict({"core": core[new].view(np.int64), "key": key[new], "others": others})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for begin, end, data, offsets in text_slices(batch.column(1)):
                core, text, _, _, _ = _filed(data, offsets, length)
                found.append((core & COUNTED, keys[begin:end][text]))
                held += len(core)
                if held >= CORES_AT_ONCE:
                    yield together(found)
                    found, held = [], 0
        if found:
            yield together(found)

    return run


def _contexts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What stands around each wanted core, addressed to the task that compares it."""
    size, low = _core_size(length), np.uint64((1 << BLOCK_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, wanted = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            for begin, end, data, offsets in text_slices(_unpacked(batch.column(1))):
                lists = wanted.slice(begin, end - begin)
                asked = lists.flatten().to_numpy().view(np.uint64)
                if not len(asked):
                    continue
                of_text = mix(np.arange(1, end - begin + 1, dtype=np.uint64)) & ~low
                asked = np.sort(asked ^ np.repeat(of_text, lists.value_lengths().fill_null(0).to_numpy()))
                core, text, first, last, place = _filed(data, offsets, length)
                tag = core & COUNTED ^ of_text[text]
                found = asked[np.minimum(np.searchsorted(asked, tag), len(asked) - 1)]
                hit = np.flatnonzero(found & ~low == tag)
                core, text, first, last, place = (x[hit] for x in (core, text, first, last, place))
                blocks = (found[hit] & low).astype(np.int64)
                key = keys[begin:end][text]
                # Block a meets each block b in the task (a, b) with a <= b.
                row = np.repeat(np.arange(len(hit)), blocks)
                other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                mine = (mix(key.astype(np.uint64)) % np.maximum(blocks, 1).astype(np.uint64)).astype(np.int64)[row]
                pair = np.minimum(mine, other) << 32 | np.maximum(mine, other)
                raw = data.tobytes()
                checks = np.array([_check(raw[a:b]) for a, b in zip(offsets, offsets[1:])])
                around = [
                    raw[a:b] + raw[b + size : c + length] for a, b, c in zip(first.tolist(), place.tolist(), last.tolist())
                ]
                yield pa.RecordBatch.from_pydict({
                    "task": (core[row] ^ mix(pair.astype(np.uint64))).view(np.int64),
                    "key": key[row],
                    "place": (first - offsets[text] << 32 | checks[text] << 16 | place - first)[row],
                    "around": pa.array(around, pa.binary()).take(pa.array(row)),
                })

    return run


def common_prefix_intervals(shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The intervals of a suffix array that share a prefix: length of the prefix, first and last place.

    ``shared[i]`` is the common-prefix length of the suffixes at i - 1 and i, 0 at the start and where nothing counts. Inner
    intervals come before those that hold them.
    """
    stack: list[tuple[int, int]] = []
    for place, size in enumerate([*shared.tolist(), 0]):
        first = place - 1
        while stack and stack[-1][0] > size:
            depth, first = stack.pop()
            yield depth, first, place - 1
        if size and (not stack or stack[-1][0] < size):
            stack.append((size, first))


def _repeats(
    data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the strings of at least ``length`` bytes that a context shares with one of a smaller key.

    Returns the context, and the first byte and the size of each such string; bytes that longer or neighbouring ones cover
    are not given again.
    """
    count = np.diff(offsets) - length + 1
    row = np.repeat(np.arange(len(count), dtype=np.int32), count)
    start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + offsets[row]
    prefix = np.empty(len(row), np.uint64)
    for first in range(0, len(row), HASHED_SUFFIXES):
        own = start[first : first + HASHED_SUFFIXES]
        here = own[0]
        prefix[first : first + HASHED_SUFFIXES] = span_hashes(
            _VALUES[data[here : own[-1] + length]], own - here, own - here + length
        )
    parts = max(1, -(-len(row) // SUFFIXES))
    found = []
    for part in range(parts):
        own = np.flatnonzero(prefix % np.uint64(parts) == part) if parts > 1 else slice(None)
        found.append(_sorted_repeats(data, offsets, keys, length, row[own], start[own], prefix[own]))
    return tuple(map(np.concatenate, zip(*found)))


def _sorted_repeats(
    data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, length: int, row: np.ndarray, start: np.ndarray, prefix: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for some suffixes, given by their context, first byte, and the hash of their first ``length`` bytes."""
    if not len(row):
        return row, start, start
    order = np.argsort(prefix)
    prefix = prefix[order]
    heads = np.flatnonzero(np.insert(prefix[1:] != prefix[:-1], 0, True))
    # Keep groups of several keys that don't all follow the same byte within their contexts.
    row, start = row[order], start[order]
    before = np.where(start > offsets[row], data[start - 1].astype(np.int64), -1)
    key = keys[row]
    useful = np.minimum.reduceat(key, heads) < np.maximum.reduceat(key, heads)
    lowest = np.minimum.reduceat(before, heads)
    useful &= (lowest < 0) | (lowest < np.maximum.reduceat(before, heads))
    sizes = np.diff(np.append(heads, len(row)))
    chosen = np.repeat(useful, sizes)
    group = np.repeat(np.arange(len(heads)), sizes)[chosen]
    row, start, key, before = row[chosen], start[chosen], key[chosen], before[chosen]

    rest = offsets[row + 1] - start - length
    width = int(rest.max(initial=0))
    tails = np.zeros((len(row), width + 1), np.uint8)
    for k in range(width):
        tails[:, k] = np.where(k < rest, data[np.minimum(start + length + k, len(data) - 1)], 0)
    order = np.lexsort((*[tails[:, k] for k in range(width - 1, -1, -1)], group))
    row, start, key, before, rest, group, tails = (x[order] for x in (row, start, key, before, rest, group, tails))
    differs = tails[1:] != tails[:-1]
    differs[:, width] = True
    shared = np.minimum(np.minimum(rest[1:], rest[:-1]), differs.argmax(1)) + length
    shared = np.concatenate(([0], np.where(group[1:] == group[:-1], shared, 0)))[: len(row)]

    size = np.zeros(len(row), np.int64)
    for depth, first, last in common_prefix_intervals(shared):
        places = slice(first, last + 1)
        follows = before[places]
        if follows[0] >= 0 and (follows == follows[0]).all():
            continue
        own = key[places]
        size[places] = np.where((size[places] == 0) & (own > own.min()), depth, size[places])
    hit = np.flatnonzero(size)
    return row[hit], start[hit] - offsets[row[hit]], size[hit]


def _compare(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare what stands around the core of each task number; rows arrive sorted by it."""
    size = _core_size(length)

    def found(rows: pa.RecordBatch) -> pa.RecordBatch:
        around = rows.column("around").cast(pa.large_binary())
        ends = np.frombuffer(around.buffers()[1], np.int64)[around.offset : around.offset + len(around) + 1]
        task = np.ascontiguousarray(rows.column("task").to_numpy())
        # All cores of a task are equal, so its number stands for them.
        offsets = ends - ends[0] + np.arange(len(ends)) * size
        place = rows.column("place").to_numpy()
        cores, letters = offsets[:-1] + (place & 0xFFFF), task.view(np.uint8).reshape(-1, 8)
        data = np.empty(offsets[-1], np.uint8)
        outer = np.ones(len(data), bool)
        for k in range(size):
            data[cores + k] = letters[:, k % 8]
            outer[cores + k] = False
        data[outer] = np.frombuffer(around.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        row, first, sizes = _repeats(data, offsets, rows.column("key").to_numpy(), length)
        spans = (place[row] & ~0xFFFF) + (first << 32) + sizes
        return pa.RecordBatch.from_pydict({"key": rows.column("key").take(pa.array(row)), "span": spans})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, enough = [], 0, CHUNK_BYTES
        for batch in batches:
            waiting.append(batch)
            held += batch.nbytes
            # A number that fills all that waits may go on; looking again is put off until twice as much is there.
            if held < enough:
                continue
            rows = pa.concat_batches(waiting)
            task = rows.column(0).to_numpy()
            whole = int(np.searchsorted(task, task[-1]))  # the last number may go on in the next batch
            if whole:
                yield found(rows.slice(0, whole))
            waiting, held = [rows.slice(whole)], rows.slice(whole).nbytes
            enough = max(CHUNK_BYTES, 2 * held)
        if waiting:
            yield found(pa.concat_batches(waiting))

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the given spans out of each text."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            raw, at, gone, runs, last = zlib.decompress(text.as_py()), 0, 0, 0, -1
            pieces = []
            own = found.as_py() or ()
            check = _check(raw) if own else 0
            for span in sorted(own):
                first, stop = span >> 32, (span >> 32) + (span & 0xFFFF)
                if span >> 16 & 0xFFFF != check:
                    continue
                if first > last:
                    runs += 1
                    pieces.append(raw[at:first])
                gone += max(0, stop - max(first, last))
                last = at = max(last, stop)
            kept.append(b"".join([*pieces, raw[at:]]))
            removed.append(gone)
            spans.append(runs)
        yield pa.RecordBatch.from_pydict({
            "key": batch.column(0), "kept": pa.array(kept, pa.binary()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
        })


def without_earlier_copies(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes that a string of ``length`` bytes covers that also stands under a smaller key.

    Returns the key, ``kept`` (the bytes that are left, joined; a cut may fall within a character), ``n_removed`` and
    ``n_spans`` (removed runs). Strings are judged on the given texts, not on what is left of them.

    Null and empty texts, and those shorter than ``length``, stay as they are. Rows that share a key take nothing from each
    other; a null key is smaller than all others. An empty table gives an empty result.
    """
    if not 16 <= length < 1 << 15:
        raise ValueError("the length must be from 16 to 32767 bytes")
    least = -(1 << 63)
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(least)).alias("key"), F.col(text).alias("text"))
    packed = texts.mapInArrow(_packed, "key long, text binary")
    holders = F.lit(1) + F.coalesce(F.size("others"), F.lit(0))
    wanted = (
        texts.mapInArrow(_cores(length), "core long, key long, others array<long>")
        .withColumn("n", F.sum(F.when(F.col("others").isNull(), 1).otherwise(holders)).over(Window.partitionBy("core")))
        .where("n > 1")
        .select(
            F.explode(F.concat(F.array("key"), F.coalesce("others", F.array().cast("array<long>")))).alias("key"),
            (F.col("core") + F.least(F.ceil(F.col("n") / BLOCK_TEXTS), F.lit((1 << BLOCK_BITS) - 1))).alias("wanted"),
        )
        .groupBy("key")
        .agg(F.collect_list("wanted").alias("wanted"))
    )
    spans = (
        packed.join(wanted, "key", "left")
        .mapInArrow(_contexts(length), "task long, key long, place long, around binary")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_compare(length), "key long, span long")
        .groupBy("key")
        .agg(F.collect_set("span").alias("spans"))
    )
    return (
        packed.join(spans, "key", "left")
        .mapInArrow(_cut, "key long, kept binary, n_removed long, n_spans long")
        .select(F.when(F.col("key") != least, F.col("key")).alias(key), "kept", "n_removed", "n_spans")
    )
