"""Remove passages that an earlier document already has, exact to the byte.

A passage is any run of ``length`` bytes; it goes if it also starts in a document with a
smaller key. Three steps find all of them without comparing every text with every other:

1. Each passage is filed under its rarest-looking 16 bytes, the ones with the smallest
   hash. Equal passages choose equal bytes at equal places, so only texts around the same
   16 bytes can share a passage. Neighbouring passages mostly choose the same bytes and
   are filed together. Where a whole such stretch repeats, its hash tells.
   Bytes that a sample shows in very many documents are chosen only by passages that have
   no others. So the many different surroundings of a common line are filed under bytes of
   their own, and its inside, which has few forms, is first thinned out in several tasks.
2. A passage of 50 bytes also holds the 16 bytes before its rarest-looking ones or the 16
   after them. Stretches that share those too but not everything, mostly at the edges of
   copied text, are cut from the documents and dealt to shards. Words that merely recur
   as a corpus grows are left where they are.
3. Each shard sorts its stretches into a suffix array; common prefixes of neighbours show
   equal passages, and the smallest key of each keeps its copy. A key range of stretches
   too large for one array is split, and the arrays' sorted passages are merged by binary
   search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.suffixes import common_prefixes, join_texts, suffix_array
from airq.session import ensure_checkpoint_dir

LENGTH = 50
GRAM = 16
BUCKET_BYTES = 4 << 20
ARRAY_BYTES = 4 << 20
# A string in this many documents is common; the sample then shows it about SEEN times.
COMMON_DOCS = 50_000
SEEN = 12
SAMPLE_DOCS = 512
SPREAD = 32
_FILED = np.dtype([("gram", "<u8"), ("stretch", "<u8"), ("key", "<i8"), ("tag", "<i4"), ("start", "<i4"),
                   ("count", "u1"), ("before", "<u2"), ("after", "<u2")])
_FOUND = "key long, tag int, start int, end int, gram long"


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash below 2^63 of the 16 bytes at each place."""
    grams = len(text) - GRAM + 1
    words = np.ndarray((grams + 8,), "<u8", text, 0, (1,)) if grams > 0 else np.empty(8, "<u8")
    with np.errstate(over="ignore"):
        hashes = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
    hashes >>= np.uint64(1)
    return hashes


def common_table(hashes: np.ndarray) -> np.ndarray | None:
    """Marks at the low bits of common strings' hashes; a few others share their places."""
    if not len(hashes):
        return None
    table = np.zeros(1 << max(16, int(len(hashes) * 16 - 1).bit_length()), bool)
    table[hashes & np.uint64(len(table) - 1)] = True
    return table


def _common_grams(rows: DataFrame, n_docs: int) -> np.ndarray | None:
    """The table of strings that are in about ``COMMON_DOCS`` documents or more; in small
    inputs, in a few hundredths of them."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(gram_hashes(text)).view(np.int64))], ["gram"])

    share = min(1.0, max(SEEN / COMMON_DOCS, SAMPLE_DOCS / max(n_docs, 1)))
    seen = (rows.select("text").sample(share, 7).mapInArrow(work, "gram long")
            .groupBy("gram").count().where(F.col("count") >= SEEN).select("gram").toArrow())
    return common_table(seen.column("gram").to_numpy().view(np.uint64))


def _sides(hashes: np.ndarray, chosen: np.ndarray, starts: np.ndarray, counts: np.ndarray,
           length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bytes of hash of the 16 bytes before and after each stretch's chosen ones.

    Passages with 16 bytes or more before the chosen ones are known by those, all others by
    the 16 after; a side that no passage needs is zero. Both are zero where the chosen bytes
    occur twice in a stretch or passages are too short to hold a whole side.
    """
    reach = 2 * (length - GRAM + 1) - 1
    if length < 3 * GRAM - 1 or not len(starts):
        return np.zeros(len(starts), np.uint32), np.zeros(len(starts), np.uint32)
    padded = np.concatenate([hashes, np.zeros(reach + GRAM, np.uint64)])
    near = np.ndarray((len(hashes), reach), np.uint64, padded, 0, (8, 8))[starts] == chosen[:, None]
    near &= np.arange(reach) < (counts + length - GRAM)[:, None]
    row, at = np.divmod(np.flatnonzero(near), reach)
    once = True
    if len(row) != len(starts):
        once = np.bincount(row) == 1
        at = at[np.flatnonzero(np.diff(row, prepend=-1))]
    low, least = np.uint64(0xFFFF), np.uint64(1)
    before = np.where(once & (at >= GRAM), np.maximum(padded[np.maximum(starts + at - GRAM, 0)] & low, least), 0)
    after = np.where(once & (at - counts + 1 < GRAM), np.maximum(padded[starts + at + GRAM] & low, least), 0)
    return before.astype(np.uint32), after.astype(np.uint32)


def _marked_hashes(text: bytes, common: np.ndarray | None) -> np.ndarray:
    """:func:`gram_hashes` with the top bit set where ``common`` marks the string."""
    hashes = gram_hashes(text)
    if common is not None:
        hashes |= common[hashes & np.uint64(len(common) - 1)].astype(np.uint64) << np.uint64(63)
    return hashes


def filed_passages(text: bytes, length: int = LENGTH,
                   common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of passages that choose the same 16 bytes: the bytes' hash, the first
    passage's start and the number of passages. The hash's top bit is set if all strings
    of the passages are marked in ``common``."""
    return _stretches(_marked_hashes(text, common), length)


def _stretches(least: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    window, step = length - GRAM + 1, 1
    if len(least) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    while step * 2 <= window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if window > step:
        least = np.minimum(least[:step - window], least[window - step:])
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    counts = np.diff(np.append(starts, len(least)))
    # Text that repeats itself chooses the same bytes on and on; its stretches are kept short.
    parts = -(-counts // window)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return (np.repeat(least[starts], parts), np.repeat(starts, parts) + nth * window,
            np.minimum(np.repeat(counts, parts) - nth * window, window))


def _place(rows: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each stretch. Those of a common string go to several, by key; their
    buckets are below zero."""
    place = (rows["gram"] % np.uint64(buckets)).astype(np.int64)
    some = np.flatnonzero(rows["gram"] >> np.uint64(63))
    with np.errstate(over="ignore"):
        turn = (rows["key"][some].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    place[some] = -1 - (place[some] + (turn % np.uint64(SPREAD)).astype(np.int64)) % buckets
    return place


def _file(batches: Iterator[pa.RecordBatch], buckets: int, length: int,
          common: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """One row per bucket and batch, with its stretches packed by column."""
    for batch in batches:
        parts = []
        for key, tag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            text = text.as_py()
            hashes = _marked_hashes(text, common)
            grams, starts, counts = _stretches(hashes, length)
            rows = np.empty(len(grams), _FILED)
            rows["gram"], rows["key"], rows["tag"], rows["start"], rows["count"] = grams, key, tag, starts, counts
            rows["before"], rows["after"] = _sides(hashes, grams, starts, counts, length)
            rows["stretch"] = [xxhash.xxh64_intdigest(text[s:e]) for s, e in
                               zip(starts.tolist(), (starts + counts + length - 1).tolist())]
            parts.append(rows)
        rows = np.concatenate(parts) if parts else np.empty(0, _FILED)
        # A batch has millions of stretches, so no second copy of them is kept or made.
        del parts
        place = _place(rows, buckets).astype(np.int32)
        order = np.argsort(place, kind="stable")
        place = place[order]
        cuts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(rows) else np.empty(0, int)
        packed = [_pack(rows[x]) for x in np.split(order, cuts[1:])] if len(rows) else []
        del rows, order
        yield pa.RecordBatch.from_arrays([pa.array(place[cuts]), pa.array(packed, pa.binary())], ["bucket", "data"])


# Columns in packed form with the number of bytes kept of each; six bytes of a hash are
# enough to tell rows apart.
_PACKED = (("gram", 6), ("stretch", 6), ("key", 8), ("tag", 4), ("start", 4), ("count", 1),
           ("before", 2), ("after", 2))


def _pack(rows: np.ndarray) -> bytes:
    """Columns byte by byte, keys as differences, so that equal high bytes compress away."""
    parts = []
    for name, size in _PACKED:
        values = np.diff(rows[name], prepend=rows[name].dtype.type(0)) if name == "key" else rows[name]
        parts.append(np.ascontiguousarray(values).view(np.uint8).reshape(len(rows), -1)[:, :size].T.tobytes())
    return b"".join(parts)


def _unpack(data: bytes) -> np.ndarray:
    n = len(data) // sum(size for _, size in _PACKED)
    rows, at = np.empty(n, _FILED), 0
    for name, size in _PACKED:
        whole = np.zeros((n, _FILED[name].itemsize), np.uint8)
        whole[:, :size] = np.frombuffer(data, np.uint8, size * n, at).reshape(size, n).T
        rows[name] = whole.view(_FILED[name])[:, 0]
        at += size * n
    rows["key"] = np.cumsum(rows["key"])
    return rows


def _akin(rows: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which stretches have the bytes before or after in common with one of another key, among
    those of their ``group``; all of a group where one stretch has neither side."""
    akin = np.isin(group, group[(rows["before"] == 0) & (rows["after"] == 0)])
    for side in ("before", "after"):
        some = np.flatnonzero(rows[side])
        if len(some):
            both = (group[some] << 16) | rows[side][some]
            order = np.argsort(both, kind="stable")
            some, both = some[order], both[order]
            first = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1])))
            keys = rows["key"][some]
            mixed = np.minimum.reduceat(keys, first) != np.maximum.reduceat(keys, first)
            akin[some[np.repeat(mixed, np.diff(np.append(first, len(some))))]] = True
    return akin


def _compare(table: pa.Table, length: int) -> pa.Table:
    """Repeated stretches of a bucket (``gram`` null) and those to look into.

    A bucket below zero has only some of a common string's stretches. What repeats here is
    repeated for certain; the first of each kind still has to meet those of other buckets.
    """
    rows = np.concatenate([_unpack(x.as_py()) for x in table.column("data")])
    rows = rows[np.lexsort((rows["key"], rows["stretch"], rows["gram"]))]
    gram, stretch, key = rows["gram"], rows["stretch"], rows["key"]
    new_gram = np.concatenate(([True], gram[1:] != gram[:-1]))
    new = new_gram | np.concatenate(([True], stretch[1:] != stretch[:-1]))
    first = np.flatnonzero(new)
    least = np.repeat(key[first], np.diff(np.append(first, len(rows))))
    repeated = key > least
    group = np.flatnonzero(new_gram)
    size = np.diff(np.append(group, len(rows)))
    differ = np.repeat((np.add.reduceat(new.astype(np.int64), group) > 1)
                       & (np.minimum.reduceat(key, group) != np.maximum.reduceat(key, group)), size)
    # The first copies of a stretch stand for all of them.
    some = np.flatnonzero(differ & ~repeated)
    differ[some] = _akin(rows[some], np.cumsum(new_gram)[some])
    keep = repeated | differ | (table.column("bucket")[0].as_py() < 0)
    rows, repeated = rows[keep], repeated[keep]
    return pa.table({
        "key": rows["key"], "tag": rows["tag"], "start": rows["start"],
        "end": rows["start"] + rows["count"] + np.int32(length - 1),
        "gram": pa.array(rows["gram"].view(np.int64), mask=repeated)})


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of key, tag and text with the text's length and its compressed bytes: a shuffle
    writes every text to disk."""
    for batch in batches:
        texts = [t.as_buffer() for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([t.size for t in texts], pa.int64()),
             pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())],
            ["key", "tag", "n_bytes", "packed"])


def unpack_texts(n_bytes: pa.Array, packed: pa.Array) -> Iterator[bytes]:
    for n, text in zip(n_bytes.to_pylist(), packed):
        yield pa.decompress(text.as_buffer(), n, "zstd", asbytes=True)


def _cut(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The asked stretches, as one compressed table per bucket and batch."""
    for batch in batches:
        asked = batch.column(4)
        wanted = asked.flatten()
        starts, ends = wanted.field("start"), wanted.field("end")
        texts = list(unpack_texts(batch.column(2), batch.column(3)))
        which = np.repeat(np.arange(batch.num_rows), np.diff(asked.offsets.to_numpy()))
        pieces = [texts[i][s:e] for i, s, e in zip(which.tolist(), starts.to_pylist(), ends.to_pylist())]
        table = pa.table({"key": batch.column(0).take(which), "tag": batch.column(1).take(which),
                          "start": starts, "piece": pa.array(pieces, pa.binary())})
        place = wanted.field("gram").to_numpy() % buckets
        order = np.argsort(place, kind="stable")
        cuts = np.flatnonzero(np.diff(place[order], prepend=-1))
        packed = []
        for rows in np.split(order, cuts[1:]) if len(cuts) else ():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table.take(rows).combine_chunks())
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(place[order][cuts].astype(np.int32)),
                                          pa.array(packed, pa.binary())], ["bucket", "data"])


def sorted_passages(pieces: list[bytes], keys: np.ndarray, length: int) -> tuple:
    """Passages of all pieces in suffix-array order: piece, offset, class, and for each
    class one of its passages and the smallest key that has it."""
    data, starts = join_texts(pieces)
    order = suffix_array(data, starts)
    shared = common_prefixes(data, order, starts, length)
    piece = np.searchsorted(starts, order, "right") - 1
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    offset = order - starts[piece]
    whole = offset + length <= sizes[piece]
    classes = np.cumsum(shared < length)[whole]
    piece, offset = piece[whole], offset[whole]
    if not len(piece):
        return piece, offset, piece, np.empty(0, f"V{length}"), np.empty(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], classes[1:] != classes[:-1])))
    classes = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(classes))))
    texts = np.array([pieces[p][o:o + length] for p, o in zip(piece[first].tolist(), offset[first].tolist())],
                     f"V{length}")
    return piece, offset, classes, texts, np.minimum.reduceat(keys[piece], first)


def repeated_spans(pieces: list[bytes], keys: np.ndarray, length: int = LENGTH,
                   array_bytes: int = ARRAY_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """``piece`` and ``offset`` of every passage that a piece with a smaller key also has.

    Pieces go into suffix arrays of about ``array_bytes``. Each array's sorted passages
    are looked up in those of the others by binary search.
    """
    group = np.cumsum([len(p) for p in pieces]) // array_bytes
    arrays = []
    for g in np.unique(group):
        rows = np.flatnonzero(group == g)
        arrays.append((rows, *sorted_passages([pieces[i] for i in rows], keys[rows], length)))
    places, offsets = [], []
    views = [a[4].view(f"S{length}") if len(arrays) > 1 else None for a in arrays]
    for i, (rows, piece, offset, classes, texts, least) in enumerate(arrays):
        least = least.copy()
        for j, other in enumerate(arrays):
            if i != j and len(least) and len(other[5]):
                at = np.minimum(np.searchsorted(views[j], views[i]), len(views[j]) - 1)
                same = views[j][at] == views[i]
                least[same] = np.minimum(least[same], other[5][at[same]])
        later = keys[rows][piece] > least[classes]
        places.append(rows[piece[later]])
        offsets.append(offset[later])
    return np.concatenate(places or [np.empty(0, int)]), np.concatenate(offsets or [np.empty(0, int)])


def _shard(table: pa.Table, length: int) -> pa.Table:
    """Spans of repeated passages among all stretches of a bucket."""
    table = pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in table.column("data")])
    keys, tags, starts = (table.column(c).to_numpy() for c in ("key", "tag", "start"))
    piece, offset = repeated_spans(table.column("piece").to_pylist(), keys, length)
    order = np.lexsort((offset, piece))
    piece, offset = piece[order], offset[order]
    # Passages that follow each other in a piece are one span.
    first = np.flatnonzero(np.concatenate(([True], (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)))
                           ) if len(piece) else np.empty(0, np.int64)
    last = np.append(first[1:], len(piece))[:len(first)] - 1
    place = piece[first]
    begin = starts[place] + offset[first].astype(np.int32)
    return pa.table({"key": keys[place], "tag": tags[place], "start": begin.astype(np.int32),
                     "end": (starts[place] + offset[last] + length).astype(np.int32)})


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(unpack_texts(batch.column(1), batch.column(2)), batch.column(3).to_pylist()):
            parts, at, runs = [], 0, 0
            end = -1
            for span in sorted((x["start"], x["end"]) for x in found or ()):
                if span[0] > end:
                    parts.append(text[at:span[0]])
                    runs += 1
                end = at = max(end, span[1])
            parts.append(text[at:])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def keyed_texts(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int, int]:
    """Rows of ``key``, ``tag`` and ``text``, the bytes of all texts and the number of keys.

    The tag tells different texts under one key apart. It is zero where no key repeats, as it
    goes along with every stretch of text.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    size, n_docs, most = (rows.groupBy("key").agg(F.sum(F.octet_length("text")).alias("size"), F.count("key").alias("n"))
                          .agg(F.sum("size"), F.sum("n"), F.max("n")).first())
    tag = F.hash("text") if (most or 0) > 1 else F.lit(0)
    return rows.select("key", tag.alias("tag"), "text"), size or 0, n_docs or 0


def remove_repeats(docs: DataFrame, key: str, text: str, length: int = LENGTH) -> DataFrame:
    """Return the key (a long), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` per row.

    Every byte inside a run of ``length`` UTF-8 bytes that also starts in a document with
    a smaller key is removed; ``kept`` are the other bytes and ``n_spans`` counts the
    removed runs. Texts are judged as they came, and matches never cross documents. Null
    texts are empty. Rows with a null key keep everything and remove nothing; rows that
    share a key don't affect each other. Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows, size, n_docs = keyed_texts(docs, key, text)
    buckets = size // BUCKET_BYTES + 1
    common = _common_grams(rows.where("key is not null"), n_docs)
    found = (rows.where("key is not null")
             .mapInArrow(lambda b: _file(b, buckets, length, common), "bucket int, data binary")
             .groupBy("bucket").applyInArrow(lambda t: _compare(t, length), _FOUND).checkpoint())
    # Both joins below read one shuffle of the texts. The inner one asks for keys and tags that
    # aren't null; only if both do is the shuffle the same.
    packed = "key long, tag int, n_bytes long, packed binary"
    placed = (rows.where("key is not null").mapInArrow(pack_texts, packed)
              .where("key is not null and tag is not null").repartition("key", "tag"))
    asked = (found.where("gram is not null").groupBy("key", "tag")
             .agg(F.collect_list(F.struct("start", "end", "gram")).alias("asked")))
    edges = (placed.join(asked, ["key", "tag"]).select("key", "tag", "n_bytes", "packed", "asked")
             .mapInArrow(lambda b: _cut(b, buckets), "bucket int, data binary").groupBy("bucket")
             .applyInArrow(lambda t: _shard(t, length), "key long, tag int, start int, end int"))
    spans = (found.where("gram is null").drop("gram").unionByName(edges).groupBy("key", "tag")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    nameless = (rows.where("key is null").mapInArrow(pack_texts, packed)
                .select("key", "n_bytes", "packed", F.lit(None).alias("spans")))
    return (placed.join(spans, ["key", "tag"], "left").select("key", "n_bytes", "packed", "spans").unionByName(nameless)
            .mapInArrow(_strip, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("key", key))
