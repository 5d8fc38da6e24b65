"""Suffix-array deduplication: remove every byte of a 100-byte string that stands earlier.

A full suffix array of a corpus is many times its size. This one is sparse: of the 77
positions at which a 24-byte sequence can start in a 100-byte string, only the one with the
least hash is a suffix of the array. Equal strings choose the same one, so no repeat is
missed while one position in forty is kept.

The suffixes are dealt to buckets by their text, between splitters sampled from some
documents, so buckets get even shares of any text. Each bucket sorts its suffixes by multikey
quicksort, with eight bytes of text as one key, and compares neighbours. With a suffix go all
strings that chose it, its surroundings:

* the same surroundings stand earlier: all its strings are repeats;
* the sequence has other surroundings besides, as at the ends of a repeated passage: its
  strings are compared one by one in a second, much smaller array of the same build. It holds
  hashes of the strings, as their texts would be a hundred times as long.

A suffix that equals an earlier one in surroundings too is a repeat for good, and nothing needs
to be compared with it again. Such copies are set apart in every block of text before suffixes
are dealt, and again while a bucket is read. So a bucket holds different suffixes only, however
many documents share a passage.

A sequence so common that a splitter falls within it lies in several buckets, in the order of
its surroundings. Whatever has the same sequence as the splitter at its bucket's boundary is
therefore compared across it, string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.llm.buffers import Block, Stretches, blocks, mix
from hirepulse.llm.near_duplicates import stored
from hirepulse.sources.tables import read_table

SPAN, SEQUENCE = 100, 24
WIDTH = SPAN - SEQUENCE + 1
#: Bytes of text whose suffixes share a bucket, on average.
BUCKET_BYTES = 16 << 20
#: Documents that the splitters are drawn from at most. They affect how even buckets are, not the result.
SAMPLE_DOCS = 2000
#: Added to a suffix's number of strings if its sequence may go on beyond its bucket's boundary.
_BORDER = 128
#: Added to the number of strings of a suffix already known to be a repeat.
_REPEAT = 256
#: Suffixes that a bucket reads before it sets copies apart.
READ_AHEAD = 1 << 18

#: What is known of a suffix: its sequence as three keys, its surroundings, its place and the number of its strings.
_KEYS = ("text_0", "text_8", "text_16")
_PARTS = {**dict.fromkeys((*_KEYS, "around", "doc"), np.dtype(np.int64)), "at": np.dtype(np.int32), "n": np.dtype(np.int32)}
_DEALT = "bucket int, packed binary"


def suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Stretches]:
    """Chosen positions, and the first and last start of the 100-byte strings that chose each."""
    stretches, n = Stretches(data), len(data)
    none = np.zeros(0, np.int64)
    if n < SPAN:
        return none, none, none, stretches
    starts = np.arange(n - SEQUENCE + 1)
    low = np.uint64((1 << max(24, n.bit_length())) - 1)
    least = (stretches.hash(starts, starts + SEQUENCE) & ~low) | starts.astype(np.uint64)
    width = 1
    while 2 * width <= WIDTH:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < WIDTH:
        least = np.minimum(least[: width - WIDTH], least[WIDTH - width :])
    chosen = (least & low).astype(np.int64)
    for begin, end in zip(offsets[:-1], offsets[1:]):  # strings that would reach into the next text
        chosen[max(begin, end - SPAN + 1) : end] = -1
    first = np.concatenate([[0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1])
    last = np.concatenate([first[1:], [len(chosen)]]) - 1
    whole = chosen[first] >= 0
    return chosen[first][whole], first[whole], last[whole], stretches


def describe(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Four numbers per suffix, whose order is that of its text and then of its surroundings; its position, first and last start."""
    at, first, last, stretches = suffixes(block.data, block.offsets)
    text = block.data[at[:, None] + np.arange(SEQUENCE)].view(">u8").reshape(-1, len(_KEYS))
    around = mix(stretches.hash(first, last + SPAN) + ((at - first) * 128 + last - first).astype(np.uint64))
    return np.column_stack([text.astype(np.uint64), around]), at, first, last


def multikey_quicksort(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order rows by their keys; a later key is only looked at within runs of rows that are equal so far.

    Also tells for every place in this order whether a run of equal rows starts there.
    """
    order = np.argsort(keys[0])
    starts = np.ones(len(order), bool)
    starts[1:] = keys[0][order[1:]] != keys[0][order[:-1]]
    for key in keys[1:]:
        tied = np.flatnonzero(in_long_runs(starts))
        if not len(tied):
            break
        rows = order[tied]
        order[tied] = rows = rows[np.lexsort((key[rows], np.cumsum(starts)[tied]))]
        starts[tied[1:]] |= key[rows[1:]] != key[rows[:-1]]
    return order, starts


def in_long_runs(starts: np.ndarray) -> np.ndarray:
    """Which places belong to a run of several rows."""
    return ~starts | np.append(~starts[1:], False)[: len(starts)]


def set_copies_apart(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the earliest of each group of equal suffixes, and of those that stand later."""
    text, around, doc, at = parts[0], *parts[3:6]
    order, starts = multikey_quicksort([text ^ around])  # one of them is a hash of all that counts
    tied = in_long_runs(starts)
    rows, run = order[tied], np.cumsum(starts)[tied]
    rows, new = rows[np.lexsort((at[rows], doc[rows], run))], starts[tied]
    head = rows[new][np.cumsum(new) - 1]
    earliest = np.ones(len(order), bool)
    earliest[rows[~new]] = False
    return np.flatnonzero(earliest), rows[(doc[rows] != doc[head]) | (at[rows] != at[head])]


def pack(parts: list[np.ndarray]) -> bytes:
    """Suffixes part by part, compressed: less than half the size of Spark's own arrays in the shuffle."""
    return zstandard.compress(b"".join(p.astype(kind).tobytes() for p, kind in zip(parts, _PARTS.values())), 1)


def unpack(packed: pa.Buffer) -> list[np.ndarray]:
    data, parts, at = zstandard.decompress(packed), [], 0
    rows = len(data) // sum(kind.itemsize for kind in _PARTS.values())
    for kind in _PARTS.values():
        parts.append(np.frombuffer(data, kind, rows, at))
        at += rows * kind.itemsize
    return parts


def deal(bucket: np.ndarray, parts: list[np.ndarray]) -> pa.RecordBatch:
    """One row a bucket with its suffixes, and one with all known repeats."""
    firsts, copies = set_copies_apart(parts)
    chosen = np.concatenate([firsts, copies])
    bucket, parts = bucket[chosen], [p[chosen] for p in parts]
    if len(copies):  # these are only passed on, so any bucket will do
        bucket[len(firsts) :] = -1 - int(mix(parts[0][:1].view(np.uint64))[0] % np.uint64(1 << 20))
        parts[-1][len(firsts) :] += _REPEAT
    order = np.argsort(bucket, kind="stable")
    parts = [p[order] for p in parts]
    ids, begins = np.unique(bucket[order], return_index=True)
    packed = [pack([p[a:b] for p in parts]) for a, b in zip(begins, [*begins[1:], len(order)])]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(packed, pa.binary())], ["bucket", "packed"])


def report(suffixes: list[np.ndarray], undecided: bool) -> pa.RecordBatch:
    doc, at, n = suffixes[-3:]
    columns = [pa.array(doc), pa.array(at), pa.array(n % _BORDER, pa.int32()), pa.array(np.full(len(doc), undecided))]
    return pa.RecordBatch.from_arrays(columns, ["doc", "at", "n", "undecided"])


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a partition's suffixes and report those with repeats: doc, at, n, and whether strings remain to be compared."""
    held = [np.zeros(0, kind) for kind in _PARTS.values()]
    waiting, size, limit = [held], 0, READ_AHEAD
    rows = (unpack(packed.as_buffer()) for batch in batches for packed in batch.column("packed"))
    for read in chain(rows, [None]):
        if read is not None and read[-1][0] >= _REPEAT:
            yield report(read, False)
            continue
        if read is not None:
            waiting.append(read)
            size += len(read[0])
        if read is None or size >= limit:
            held = [np.concatenate(x) for x in zip(*waiting)]
            firsts, copies = set_copies_apart(held)
            if len(copies):
                yield report([x[copies] for x in held], False)
            held = [x[firsts] for x in held]
            waiting, size, limit = [held], 0, max(READ_AHEAD, len(firsts))
    order, starts = multikey_quicksort([text.view(np.uint64) for text in held[: len(_KEYS)]])
    held = [x[order] for x in held]
    undecided = in_long_runs(starts) | (held[-1] >= _BORDER)
    if undecided.any():
        yield report([x[undecided] for x in held], True)


def repeats(dealt: DataFrame, buckets: int) -> DataFrame:
    """Per document, its places with repeats: columns doc, places. Every bucket is one task, so none gets several."""
    found = dealt.repartitionById(buckets, "bucket").mapInArrow(compare_neighbours, "doc bigint, at int, n int, undecided boolean")
    return found.groupBy("doc").agg(F.collect_list(F.struct("at", "n", "undecided")).alias("places"))


def as_bytes(numbers: np.ndarray) -> np.ndarray:
    """Each row of numbers as one byte string of the same order."""
    return np.ascontiguousarray(numbers.astype(">u8")).view(f"S{8 * numbers.shape[1]}").ravel()


def find_buckets(suffixes: np.ndarray, splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each suffix, and whether its sequence is that of a splitter, so that equal ones may lie in the next bucket."""
    bucket, border = np.searchsorted(splitters[:, 0], suffixes[:, 0]), np.zeros(len(suffixes), bool)
    close = np.flatnonzero(np.searchsorted(splitters[:, 0], suffixes[:, 0], "right") > bucket)
    if len(close):
        bucket[close] = np.searchsorted(as_bytes(splitters), as_bytes(suffixes[close]))
        for side in (bucket[close] - 1, bucket[close]):
            splitter = splitters[np.clip(side, 0, len(splitters) - 1), :-1]
            border[close] |= (splitter == suffixes[close, :-1]).all(1)
    return bucket, border


def deal_suffixes(docs: DataFrame, splitters: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(splitters)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                found, _, first, last = describe(block)
                if len(found):
                    bucket, border = find_buckets(found, shared.value)
                    text = np.searchsorted(block.offsets, first, "right") - 1
                    place = ids[block.first + text], first - block.offsets[text], last - first + 1 + _BORDER * border
                    yield deal(bucket, [*found.view(np.int64).T, *place])

    return docs.mapInArrow(dealt, _DEALT)


def sample_splitters(docs: DataFrame, buckets: int, rows: int) -> np.ndarray:
    """Suffixes that cut those of a bounded sample of documents into even parts."""
    names = [*_KEYS, "around"]

    def some_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = describe(block)[0][::8].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.T], names)

    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 + rows // SAMPLE_DOCS)) == 0).limit(SAMPLE_DOCS)
    found = some.mapInArrow(some_suffixes, ", ".join(f"{name} bigint" for name in names)).toPandas().to_numpy(np.int64)
    found = np.ascontiguousarray(found).view(np.uint64)
    order, _ = multikey_quicksort(list(found.T))
    return found[order[np.arange(1, buckets) * len(found) // buckets]] if len(found) else found


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, for work that builds Python objects from them."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def covered(places: list[dict], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the maximal stretches that repeated strings cover."""
    starts = np.array([p["at"] for p in places], np.int64)
    stops = np.minimum(starts + np.maximum(1, [p["n"] for p in places]) + SPAN - 1, length)
    order = np.argsort(starts)
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.concatenate([[True], starts[1:] > stops[:-1]])
    return starts[new], stops[np.append(np.flatnonzero(new)[1:] - 1, len(stops) - 1)]


_RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the repeats from texts that have no undecided strings; pass on the others as they are."""
    place = pa.struct([("at", pa.int32()), ("n", pa.int32()), ("undecided", pa.bool_())])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(place)]
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text", "places"]
    for batch in in_parts(batches):
        rows = []
        for doc_id, text, places in zip(*(batch.column(c) for c in ("doc_id", "text", "places"))):
            doc_id, data, places = doc_id.as_py(), (text.as_py() or "").encode(), places.as_py() or []
            places = [p for p in places if p["at"] + SPAN <= len(data)]
            if any(p["undecided"] for p in places):
                rows.append((doc_id, len(data), None, None, None, text.as_py(), places))
                continue
            begins, ends = covered(places, len(data)) if places else ((), ())
            kept = hashlib.sha256(b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)])))
            removed = int(sum(ends) - sum(begins))
            rows.append((doc_id, len(data), removed, len(begins), kept.hexdigest(), None, None))
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


_CUT = _RESULT + ", text string, places array<struct<at:int,n:int,undecided:boolean>>"


def deal_strings(pending: DataFrame, buckets: int) -> DataFrame:
    """The second array: every undecided string as a suffix of its own."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            strings, doc, at = [], [], []
            for doc_id, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                starts = np.concatenate([np.arange(p["at"], p["at"] + p["n"]) for p in places if p["undecided"]])
                strings.append(Stretches(np.frombuffer(text.encode(), np.uint8)).hash(starts, starts + SPAN))
                doc.append(np.full(len(starts), doc_id))
                at.append(starts)
            if strings:
                strings, none = np.concatenate(strings), np.zeros(sum(map(len, at)), np.int64)
                bucket = (mix(strings) % np.uint64(buckets)).astype(np.int64)
                yield deal(bucket, [strings.view(np.int64), none, none, none, np.concatenate(doc), np.concatenate(at), none])

    return pending.select("doc_id", "text", "places").mapInArrow(dealt, _DEALT)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    A string stands earlier if its document has a smaller id, or starts earlier in the same
    one. Null counts as empty text. Rows that share an id count as one place, so equal ones
    leave each other whole; a row without an id is left whole and cuts nothing.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    buckets = 12 + size["bytes"] // BUCKET_BYTES
    named = docs.where("doc_id is not null")
    marks = repeats(deal_suffixes(named, sample_splitters(named, buckets, size["rows"])), buckets)
    once = stored(docs.join(marks, docs["doc_id"] == marks["doc"], "left").select("doc_id", "text", "places").mapInArrow(cut, _CUT), "repeats-cut")

    pending = once.where("text is not null")
    more = repeats(deal_strings(pending, buckets), buckets).select("doc", F.col("places").alias("more"))
    known = F.filter("places", lambda p: ~p["undecided"])
    found = F.coalesce("more", F.array().cast("array<struct<at:int,n:int,undecided:boolean>>"))
    twice = pending.join(more, pending["doc_id"] == more["doc"], "left").select("doc_id", "text", F.concat(known, found).alias("places"))
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return once.where("text is null").select(columns).union(twice.mapInArrow(cut, _CUT).select(columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once earlier text is taken out."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
