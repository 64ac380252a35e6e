"""Removal of passages that an earlier document already has.

A byte goes when some string of ``least`` bytes around it also starts in a
document with a smaller id. Every such string contains an anchor, the 16 bytes
with the smallest hash, so equal strings have equal anchors. Neighbouring
strings with one anchor form a block. Three steps decide them:

* blocks are compared by hash, within a task first, and whole copies are settled;
* blocks that share an anchor and text beside it but differ, such as those at the
  ends of a copied passage, are cut from the texts and brought together by anchor. Their
  suffixes are sorted by their first bytes; of equal strings, all but those of
  the smallest id occur earlier;
* the strings found earlier are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.common import forget, pack_numbers, read, stored, unpack_numbers

LEAST_BYTES = 50
ANCHOR = 16
#: Stands for text on either side of an anchor that may equal any other.
ANY_SIDES = (1 << 24) - 1
#: Text whose blocks are compared in one task, on average.
PART_BYTES = 32 << 20
#: Blocks that a task compares before it hands them on.
TASK_BLOCKS = 2_000_000
#: Differing blocks of one anchor that are compared together; of more frequent anchors every string goes its own way.
ANCHOR_BLOCKS = 20_000
#: Text for which one suffix array is built.
SUFFIX_BYTES = 4 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def blocks(text: bytes, least: int = LEAST_BYTES) -> tuple[np.ndarray, ...]:
    """Of a text's blocks: hash of the anchor (40 bits) and of what is beside it (24), hash of the content, start, and how many strings start in it.

    A string reaches beyond its anchor by at least half of the remaining bytes, on
    one side. So blocks with a common string have equal text at that distance.
    """
    if len(text) < least:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    grams, step = _mixed(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)), 1
    while step < ANCHOR:
        grams = _mixed(grams[:-step] * np.uint64(0xC2B2AE3D27D4EB4F) + grams[step:])
        step *= 2
    anchors, width, window = grams, 1, least - ANCHOR + 1
    while width < window:
        step = min(width, window - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width += step
    start = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    size = np.diff(np.append(start, len(anchors)))
    # A repetitive text keeps its anchor; cut there, the first and last string still cover a block.
    cuts = -(-size // window)
    within = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    start = np.repeat(start, cuts) + within * window
    size = np.minimum(np.repeat(size, cuts) - within * window, window)
    content = size.astype(np.uint64)
    for edge in (start, start + size - 1):
        for at in (*range(0, least - ANCHOR, ANCHOR), least - ANCHOR):
            content = _mixed(content * np.uint64(0xC2B2AE3D27D4EB4F) + grams[edge + at])
    last, half = start + size - 1, window // 2
    windows = np.lib.stride_tricks.sliding_window_view(grams, window)
    first_at, last_at = (windows[edge] == anchors[start][:, None] for edge in (start, last))
    at = start + first_at.argmax(axis=1)
    once = (first_at.sum(axis=1) == 1) & (last_at.sum(axis=1) == 1) & (last + last_at.argmax(axis=1) == at)
    left, right = ((grams[np.clip(x, 0, len(grams) - 1)] >> np.uint64(40)) % np.uint64(4094) + np.uint64(1) for x in (at - half, at + half))
    left[start > at - half] = 0
    right[last < at + half - (window - 1)] = 0
    sides = np.where(once, left << np.uint64(12) | right, np.uint64(ANY_SIDES))
    return anchors[start] << np.uint64(24) | sides, content, start, size


def _firsts(anchor: np.ndarray, content: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by anchor, content and id; in it, whether an earlier document has the same block, and the differing blocks of the anchor."""
    order = np.lexsort((ids, content, anchor))
    a, c, i = anchor[order], content[order], ids[order]
    new_anchor = np.append(True, a[1:] != a[:-1])[: len(a)]
    new = new_anchor | np.append(True, c[1:] != c[:-1])[: len(a)]
    known = i > i[new][np.cumsum(new) - 1] if len(a) else new
    group = np.cumsum(new_anchor) - 1
    return order, known, np.bincount(group, weights=new)[group].astype(np.int64) if len(a) else group


def earlier_strings(texts: list[bytes], ids: np.ndarray, least: int = LEAST_BYTES) -> list[tuple[int, int, int]]:
    """(text, start, end) of the parts made of strings of ``least`` bytes that also start in a text with a smaller id.

    The suffixes are sorted by eight more bytes at a time, up to ``least``;
    those that no longer share their beginning with another drop out. In a
    run of equal beginnings every id is compared with the smallest one.
    """
    words = np.frombuffer(b"".join(texts) + bytes(least), np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] << np.uint64(8 * step) | words[step:]
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(text))
    at = at[at + least <= ends[text]]
    rank = np.zeros(len(at), np.int64)
    for offset in (*range(0, least - 8, 8), least - 8):
        word = words[at + offset]
        order = np.lexsort((word, rank))
        at, word, rank = at[order], word[order], rank[order]
        new = np.append(True, (word[1:] != word[:-1]) | (rank[1:] != rank[:-1]))[: len(at)]
        rank = np.cumsum(new)
        shared = ~(new & np.append(new[1:], True)[: len(at)])
        at, rank = at[shared], rank[shared]
    by_id = ids[text[at]]
    order = np.lexsort((by_id, rank))
    at, rank, by_id = at[order], rank[order], by_id[order]
    run = np.append(True, rank[1:] != rank[:-1])[: len(at)]
    at = np.sort(at[by_id > by_id[run][np.cumsum(run) - 1]]) if len(at) else at
    text = text[at]
    new = np.append(True, (np.diff(at) != 1) | (np.diff(text) != 0))[: len(at)]
    last = np.append(new[1:], True)[: len(at)]
    begin = (ends - sizes)[text[new]]
    return list(zip(text[new].tolist(), (at[new] - begin).tolist(), (at[last] - begin + least).tolist(), strict=True))


def _related(anchor: np.ndarray, content: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Which blocks, sorted by anchor and content, may have a string in common with a differing one."""
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))[: len(anchor)]
    related = np.isin(anchor, anchor[sides == ANY_SIDES])
    for side in (sides >> np.uint64(12), sides & np.uint64(4095)):
        group = np.unique(anchor << np.uint64(12) | side, return_inverse=True)[1]
        related |= (side > 0) & (np.bincount(group, weights=new)[group] > 1)
    return related


def _runs(table: np.ndarray) -> np.ndarray:
    """Blocks sorted by id, row and start: those that follow each other in a text become one, without hashes."""
    new = np.append(True, (table[2:4, 1:] != table[2:4, :-1]).any(axis=0) | (table[4, 1:] != table[4, :-1] + table[5, :-1]))
    size = np.add.reduceat(table[5], np.flatnonzero(new))
    table = table[:, new]
    table[:2], table[5] = 0, size
    return table


def repeated_spans(docs: DataFrame, id_col: str, row_col: str, text_col: str, least: int = LEAST_BYTES) -> DataFrame:
    """Parts (id, row, start, end) of the texts of ``docs`` to remove; they may overlap.

    ``row_col`` tells apart different texts with one id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(row_col).alias("row"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    names = ["part", "ids", "body"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hand on the first copy of each block, by anchor; later ones of this task are settled (part -1)."""
        forget()
        held: list[np.ndarray] = []

        def hand_on() -> Iterator[pa.RecordBatch]:
            table = np.concatenate(held, axis=1)
            held.clear()
            anchor = table[0] >> np.uint64(24)
            order, known, _ = _firsts(anchor, table[1], table[2].view(np.int64))
            part = np.full(len(order), -1, np.int32)
            part[order[~known]] = anchor[order[~known]] % np.uint64(parts)
            order = np.lexsort((table[4], table[3], table[2], part))
            edges = np.flatnonzero(np.diff(part[order], prepend=-2))
            for picked in np.split(order, edges[1:]):
                p, rows = int(part[picked[0]]), table[:, picked]
                rows = _runs(rows) if p < 0 else rows
                yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), pa.array([int(rows[2][0] % np.uint64(parts)) if p < 0 else p], pa.int32()), pa.array([pack_numbers(rows)], pa.binary())], names)

        for batch in batches:
            for id_, row, text in zip(*batch.columns, strict=True):
                found = blocks(text.as_py().encode(), least)
                if len(found[0]):
                    held.append(np.stack([found[0], found[1] >> np.uint64(16), *(np.full(len(found[0]), x.as_py(), np.int64).view(np.uint64) for x in (id_, row)), found[2].astype(np.uint64), found[3].astype(np.uint64)]))
            if sum(h.shape[1] for h in held) > TASK_BLOCKS:
                yield from hand_on()
        if held:
            yield from hand_on()

    columns = ["id", "row", "start", "end", "anchor", "frequent"]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by part. Blocks without an anchor in the result are copies; the others are still open."""
        part, held = None, []

        def settled() -> Iterator[pa.RecordBatch]:
            table = np.concatenate(held, axis=1)
            anchor, sides = table[0] >> np.uint64(24), table[0] & np.uint64(ANY_SIDES)
            if part < 0:
                known, differing = np.ones(table.shape[1], bool), np.zeros(table.shape[1], np.int64)
            else:
                order, known, differing = _firsts(anchor, table[1], table[2].view(np.int64))
                table, anchor, sides = table[:, order], anchor[order], sides[order]
            still = ~known & (differing > 1)
            still[still] = _related(anchor[still], table[1, still], sides[still])
            keep = known | still
            table[0] = anchor
            table, known, differing = table[:, keep].view(np.int64), known[keep], differing[keep]
            order = np.lexsort((table[4], table[2]))  # neighbouring ids take less room
            table, known, differing = table[:, order], known[order], differing[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (table[2], table[3], table[4], table[4] + table[5] + least - 1)] + [pa.array(table[0], mask=known), pa.array(differing > ANCHOR_BLOCKS)], columns
            )
            held.clear()

        for batch in batches:
            for p, body in zip(batch.column("part").to_pylist(), batch.column("body"), strict=True):
                if p != part and held:
                    yield from settled()
                part = p
                held.append(unpack_numbers(body.as_py()).reshape(6, -1))
        if held:
            yield from settled()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The open blocks' bytes. A frequent anchor's strings are brought together one by one, each once from this task."""
        seen: dict[int, int] = {}
        for batch in batches:
            out = []
            for id_, row, text, blocks_ in zip(*(batch.column(c) for c in (id_col, row_col, text_col, open_col)), strict=True):
                if not blocks_.is_valid:
                    continue
                id_, row, data = id_.as_py(), row.as_py(), text.as_py().encode()
                for b in blocks_.as_py():
                    if not b["frequent"]:
                        out.append((b["anchor"], id_, row, b["start"], data[b["start"] : b["end"]]))
                        continue
                    for at in range(b["start"], b["end"] - least + 1):
                        string = data[at : at + least]
                        key = int.from_bytes(blake2b(string, digest_size=8).digest(), "little", signed=True)
                        known = seen.setdefault(key, id_)
                        if known >= id_:
                            seen[key] = id_
                            out.append((key, id_, row, at, string))
                        else:  # settled: no bytes, and any key
                            out.append((key ^ id_, id_, row, at, None))
                if len(seen) > TASK_BLOCKS:
                    seen.clear()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out, strict=True)) or [[]] * 5, (pa.int64(),) * 4 + (pa.binary(),), strict=True)], ["anchor", "id", "row", "start", "bytes"])

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; a suffix array covers whole anchors."""
        held: list[tuple] = []

        def found(rows: list[tuple]) -> pa.RecordBatch:
            spans = [(i, r, s, s + least) for _, i, r, s, b in rows if b is None]
            rows = [r for r in rows if r[4] is not None]
            if rows:
                spans += [(rows[k][1], rows[k][2], rows[k][3] + a, rows[k][3] + b) for k, a, b in earlier_strings([r[4] for r in rows], np.array([r[1] for r in rows], np.int64), least)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*spans, strict=True)) or [[]] * 4], columns[:4])

        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SUFFIX_BYTES and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4] or b"") + 1
        if held:
            yield found(held)

    compared = texts.where(F.octet_length("text") >= least).mapInArrow(compare, "part int, ids int, body binary")
    settled = stored(
        compared.repartition(parts, "ids").sortWithinPartitions("part").select("part", "body").mapInArrow(settle, "id long, row long, start long, end long, anchor long, frequent boolean"), "blocks"
    )
    open_col = id_col + row_col  # no other column's name
    open_blocks = settled.where("anchor is not null").groupBy(F.col("id").alias(id_col), F.col("row").alias(row_col)).agg(F.collect_list(F.struct("anchor", "start", "end", "frequent")).alias(open_col))
    # A left join of all columns, like the one that removes the parts: Spark then shuffles the texts once for both.
    pieces = docs.join(open_blocks, [id_col, row_col], "left").select(*docs.columns, open_col).mapInArrow(cut, "anchor long, id long, row long, start long, bytes binary")
    ends = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(factors, "id long, row long, start long, end long")
    return settled.where("anchor is null").select("id", "row", "start", "end").unionByName(ends)


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """Add kept (binary), the bytes that stay, and removed, the runs (start, end) that go, to every row.

    With ``whole_characters`` a character goes if any of its bytes does, and
    kept is a string.

    Strings are compared on the input, so a passage stays in the document with
    the smallest id only. Rows with equal ids do not count as earlier than each
    other. Rows without an id stay whole and make nothing else go. A null text
    is empty. Columns named like the added ones are replaced.
    """
    docs = docs.drop("kept", "removed")
    own = "_" * (1 + max(len(c) for c in docs.columns))  # longer than any column's name
    id_, row, start_, end_ = (own + name for name in ("id", "row", "start", "end"))
    rows = docs.withColumn(id_, F.col(id_col).cast("long"))
    # A text's hash goes with every block, so it is left out where the id says enough.
    repeated = not rows.where(F.col(id_).isNotNull()).groupBy(id_).count().where("count > 1").isEmpty()
    rows = rows.withColumn(row, F.xxhash64(text_col) if repeated else F.lit(0).cast("long"))
    spans = repeated_spans(rows, id_, row, text_col, least).groupBy(F.col("id").alias(id_), F.col("row").alias(row)).agg(F.collect_list("start").alias(start_), F.collect_list("end").alias(end_))
    kept = docs.columns
    joined = rows.join(spans, [id_, row], "left").select(*kept, start_, end_)
    runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stays, removed = [], []
            for text, start, end in zip(batch.column(text_col), batch.column(start_), batch.column(end_), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if not start.is_valid:
                    stays.append(data.tobytes())
                    removed.append([])
                    continue
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, start.values.to_numpy(), 1)
                np.add.at(depth, end.values.to_numpy(), -1)
                gone = np.cumsum(depth) > 0
                if whole_characters:
                    character = np.cumsum(np.append(data & 0xC0, 0) != 0x80)
                    touched = np.zeros(character[-1] + 1, bool)
                    touched[character[gone]] = True
                    gone = touched[character]
                edges = np.flatnonzero(np.diff(gone, prepend=False))
                stays.append(data[~gone[:-1]].tobytes())
                removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(stays, pa.binary()).cast(pa.string() if whole_characters else pa.binary()), pa.array(removed, runs)], [*kept, "kept", "removed"])

    schema = joined.select(*kept, F.lit("" if whole_characters else b"").alias("kept"), F.expr("array(named_struct('start', 0L, 'end', 0L))").alias("removed")).schema
    return joined.mapInArrow(strip, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip every document of the passages of at least 50 bytes that an earlier one has."""
    docs = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
