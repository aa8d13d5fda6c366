"""Near-duplicate detection with BagMinHash signatures of weighted shingles.

A document is a bag of shingles, each five consecutive words, with its number of
occurrences as weight. Weights are cut into levels 0-1, 1-2, 2-4, 4-8 and so on.
Every shingle and level runs its own Poisson process, seeded by the shingle
alone; each point has a time, a register and a place within the level. A
document takes the points that lie below its weight and keeps the earliest per
register. Two documents agree in a register with a probability equal to their
weighted Jaccard similarity.

Documents whose registers agree over a whole band share a bucket. There each
looks for the partner that agrees with it in most registers, and the pair is
verified on the full bags. Rounds go on, with partners from outside the own
component only, until they bring no new link. So a large group of near copies
costs a few comparisons per document instead of all pairs. Where a
bucket still holds several components, its documents then meet in one place, where
every pair that may be alike is verified and only links between components leave.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.components import components, renamed
from tableflow.llm.shared import digest, kept_rows, saved
from tableflow.llm.words import Block, Words, blocks, mix, span_codes, words

SHINGLE = 5


def shingles(block: Block) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a block, and row and code of all shingles; a shorter text is one shingle of its own."""
    found = words(block)
    at, codes = found.windows(SHINGLE)
    short = np.flatnonzero((found.counts() > 0) & (found.counts() < SHINGLE))
    whole = span_codes(found.codes, found.first[short], found.first[short + 1])
    return found, np.concatenate([found.rows()[at], short]), np.concatenate([codes, whole])


def bags(row: np.ndarray, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and number of occurrences of the distinct shingles of each row."""
    own = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    _, first, weight = np.unique(codes ^ own[row], return_index=True, return_counts=True)
    return row[first], codes[first], weight


def _uniform(seed: np.ndarray, salt: int) -> np.ndarray:
    """Numbers in (0, 1] that depend on the seed and the salt only."""
    return ((mix(seed + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def signatures(row: np.ndarray, codes: np.ndarray, weight: np.ndarray, n: int, registers: int) -> np.ndarray:
    """The earliest time per row and register; infinite for rows without shingles."""
    earliest = np.full(n * registers, np.inf)
    level, cell_row, cell_code, cell_weight, lower, size = 0, [], [], [], [], []
    live = np.arange(len(row))
    while len(live):
        low, high = (0, 1) if level == 0 else (2 ** (level - 1), 2**level)
        cell_row.append(row[live])
        cell_code.append(mix(codes[live] + np.uint64(level)))
        cell_weight.append(weight[live])
        lower.append(np.full(len(live), low))
        size.append(np.full(len(live), high - low))
        live = live[weight[live] > high]
        level += 1
    if not cell_row:
        return earliest.reshape(n, registers)
    row, codes, weight, lower, size = (np.concatenate(x) for x in (cell_row, cell_code, cell_weight, lower, size))
    total = np.bincount(row, weights=np.minimum(weight, lower + size) - lower, minlength=n)
    horizon = (np.log(registers) + 6) / np.maximum(total, 1)
    todo = np.ones(len(row), dtype=bool)
    while todo.any():
        at, time, point = np.flatnonzero(todo), np.zeros(int(todo.sum())), 0
        while len(at):
            time = time - np.log(_uniform(codes[at], 3 * point + 1)) / (size[at] * registers)
            soon = time <= horizon[row[at]]
            at, time = at[soon], time[soon]
            inside = lower[at] + np.floor(_uniform(codes[at], 3 * point + 2) * size[at] * (1 - 2.0**-53)) < weight[at]
            register = np.minimum((_uniform(codes[at], 3 * point + 3) * registers).astype(np.int64), registers - 1)
            np.minimum.at(earliest, row[at[inside]] * registers + register[inside], time[inside])
            point += 1
        # A row with an empty register needs a later horizon: start over with twice the time.
        empty = np.isinf(earliest.reshape(n, registers)).any(axis=1)
        todo = empty[row]
        horizon = np.where(empty, horizon * 2, horizon)
    return earliest.reshape(n, registers)


def sketches(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``id, same_a, same_b, bands, marks``: a 128-bit code of the words, a code per band and a byte per register.

    Texts without words have no bands.
    """

    def sketch(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                found, row, codes = shingles(block)
                times = signatures(*bags(row, codes, len(block)), len(block), bands * rows).view(np.uint64).reshape(-1, rows)
                code = span_codes(times.reshape(-1), np.arange(len(times)) * rows, np.arange(1, len(times) + 1) * rows)
                marks = (mix(times) & np.uint64(0xFF)).astype(np.uint8).reshape(len(block), -1)
                kept = np.repeat(found.counts() > 0, bands)
                ends = np.concatenate([[0], np.cumsum(found.counts() > 0) * bands])
                same = [span_codes(c, found.first[:-1], found.first[1:]).view(np.int64) for c in (found.codes, mix(found.codes))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows], *map(pa.array, same), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(code[kept].view(np.int64))), pa.array([m.tobytes() for m in marks], pa.binary())],
                    names=["id", "same_a", "same_b", "bands", "marks"],
                )

    return docs.mapInArrow(sketch, f"id {docs.schema['id'].dataType.simpleString()}, same_a long, same_b long, bands array<long>, marks binary")


def similarities(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b, similarity``: the weighted Jaccard similarity of the shingle bags of each pair of ids."""

    def compare(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                row, code, side, shift = [], [], [], 0
                for column in (2, 3):
                    for block in blocks(part.column(column)):
                        _, r, c = shingles(block)
                        row.append(r + block.rows.start)
                        code.append(c)
                        side.append(np.full(len(r), column == 2))
                row, code, side = np.concatenate(row), np.concatenate(code), np.concatenate(side)
                own = mix(np.arange(part.num_rows, dtype=np.uint64) + np.uint64(1))
                _, first, at = np.unique(code ^ own[row], return_index=True, return_inverse=True)
                left, right = np.bincount(at[side], minlength=len(first)), np.bincount(at[~side], minlength=len(first))
                both, any_ = (np.bincount(row[first], weights=w, minlength=part.num_rows) for w in (np.minimum(left, right), np.maximum(left, right)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(both / np.maximum(any_, 1))], names=["a", "b", "similarity"])

    kind = texts.schema["id"].dataType.simpleString()
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
    with_both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b").select("a", "b", "text_a", "text_b")
    return with_both.mapInArrow(compare, f"a {kind}, b {kind}, similarity double")


def bucket_members(texts: DataFrame, rows: int) -> DataFrame:
    """``bucket, place, id, band, marks`` of all texts that share a bucket; ``texts`` are ``id, bands, marks``.

    Most buckets hold a single text. The registers are wide, so they join only
    the rows that stay and are not shuffled once per band.
    """
    placed = texts.select("id", F.posexplode("bands").alias("band", "code")).select(F.xxhash64("band", "code").alias("bucket"), "id", "band")
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")
    following = F.substring(F.concat("marks", "marks"), (F.col("band") + 1) * rows + 1, F.lit(12))
    members = placed.join(shared, "bucket").join(texts.select("id", "marks").hint("merge"), "id")
    return members.select("bucket", following.alias("place"), "id", "band", "marks")


def best_partners(members: DataFrame, reach: int, least: float) -> DataFrame:
    """For each member of a bucket, the pair ``a, b`` with the one most like it outside its component.

    ``members`` are ``bucket, place, id, component, marks``. Rows are sorted by
    bucket and ``place``, the registers that follow the band, which brings like
    documents together; a member looks ``reach`` rows to both sides, and only at
    those that agree in at least the share ``least`` of the registers. The sort
    cuts large buckets over several tasks; what such a cut parts meets in the
    documents' other buckets.
    """

    def search(batches):
        rows = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if not rows:
            return
        bucket = rows.column("bucket").to_numpy()
        part = rows.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        marks = np.frombuffer(b"".join(rows.column("marks").to_pylist()), dtype=np.uint8).reshape(len(bucket), -1)
        share, partner = np.zeros(len(bucket)), np.full(len(bucket), -1)
        for step in range(1, min(reach, len(bucket) - 1) + 1):
            near = bucket[:-step] == bucket[step:]
            if not near.any():
                break
            at = np.flatnonzero(near & (part[:-step] != part[step:]))
            for some in np.array_split(at, len(at) // 100_000 + 1):
                agree = (marks[some] == marks[some + step]).mean(axis=1)
                for one, other in ((some, some + step), (some + step, some)):
                    better = (agree > share[one]) & (agree >= least)
                    share[one[better]], partner[one[better]] = agree[better], other[better]
        found = np.flatnonzero(partner >= 0)
        ids = rows.column("id").combine_chunks()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(found)), ids.take(pa.array(partner[found]))], names=["x", "y"])

    kind = members.schema["id"].dataType.simpleString()
    order = ["bucket", "place", "id"]
    pairs = members.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(search, f"x {kind}, y {kind}")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def cells(members: DataFrame, side: int) -> DataFrame:
    """``cell, left, right, id, component, band, marks``: buckets that hold several components, cut for a search of all pairs.

    A pair across components has a member outside the bucket's largest one.
    These go to the left and all members to the right, in chunks of about
    ``side``; every two chunks of a bucket meet in one cell.
    """
    held = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = held.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    lefts, rights = F.ceil((F.col("n") - F.col("top.n")) / side), F.ceil(F.col("n") / side)
    own = members.join(mixed.select("bucket", F.col("top.component").alias("top"), lefts.alias("lefts"), rights.alias("rights")), "bucket")
    own = own.withColumn("i", F.when(F.col("component") != F.col("top"), F.pmod(F.xxhash64("id"), "lefts"))).withColumn("j", F.pmod(F.xxhash64("id"), "rights"))
    as_right = F.transform(F.sequence(F.lit(0).cast("long"), F.col("lefts") - 1), lambda i: F.struct(i.alias("i"), F.col("j").alias("j")))
    as_left = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rights") - 1), lambda j: F.struct(F.col("i").alias("i"), j.alias("j")))
    places = F.when(F.col("i").isNull(), as_right).otherwise(F.array_union(as_right, as_left))
    return own.withColumn("at", F.explode(places)).select(
        F.xxhash64("bucket", "at.i", "at.j").alias("cell"), F.coalesce(F.col("i") == F.col("at.i"), F.lit(False)).alias("left"), (F.col("j") == F.col("at.j")).alias("right"),
        "id", "component", "band", "marks",
    )


def _alike(marks: np.ndarray, one: np.ndarray, other: np.ndarray, band: np.ndarray, width: int, least: float) -> np.ndarray:
    """Whether pairs of rows agree in at least the share ``least`` of the registers, and in no whole band before ``band``."""
    agree = marks[one] == marks[other]
    return (agree.mean(axis=1) >= least) & (agree.reshape(len(agree), marks.shape[1] // width, width).all(axis=2).argmax(axis=1) == band)


def undecided(members: DataFrame, width: int, least: float, side: int = 1024) -> DataFrame:
    """The rows of ``cells`` that may have a link to another component there. Each pair counts only in the first band it shares."""

    def search(batches):
        rows = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if not rows:
            return
        cell, left, right, band = (rows.column(c).to_numpy() for c in ("cell", "left", "right", "band"))
        part = rows.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        marks = np.frombuffer(b"".join(rows.column("marks").to_pylist()), dtype=np.uint8).reshape(len(cell), -1)
        found, at, step = np.zeros(len(cell), dtype=bool), np.arange(len(cell)), 0
        while len(at):
            step += 1
            at = at[at + step < len(cell)]
            at = at[cell[at] == cell[at + step]]
            apart = at[(part[at] != part[at + step]) & (left[at] & right[at + step] | right[at] & left[at + step])]
            for some in np.array_split(apart, len(apart) // 100_000 + 1):
                some = some[_alike(marks, some, some + step, band[some], width, least)]
                found[some] = found[some + step] = True
        yield from rows.filter(pa.array(found)).to_batches()

    placed = cells(members, side)
    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, placed.schema)


def links_between(undecided_rows: DataFrame, texts: DataFrame, similarity: float, width: int, least: float) -> DataFrame:
    """``a, b``: links of at least ``similarity`` that join the components in each cell, fewer than the cell has documents."""

    def join(held: pa.Table) -> pa.Table:
        row, code = [], []
        for block in blocks(held.column("text")):
            _, r, c = shingles(block)
            row.append(r + block.rows.start)
            code.append(c)
        row, code, weight = bags(np.concatenate(row), np.concatenate(code), len(held))
        order = np.argsort(row, kind="stable")
        row, weight = row[order], weight[order]
        distinct, code = np.unique(code[order], return_inverse=True)
        first, total = np.searchsorted(row, np.arange(len(held) + 1)), np.bincount(row, weights=weight, minlength=len(held))
        left, right, band = (held.column(c).to_numpy() for c in ("left", "right", "band"))
        part = held.column("component").combine_chunks().dictionary_encode().indices.to_numpy().copy()
        marks = np.frombuffer(b"".join(held.column("marks").to_pylist()), dtype=np.uint8).reshape(len(held), -1)
        own, links = np.zeros(len(distinct), dtype=weight.dtype), []
        for a in range(len(held) - 1):
            others = np.arange(a + 1, len(held))
            others = others[(part[others] != part[a]) & (left[a] & right[others] | right[a] & left[others])]
            others = others[_alike(marks, np.full(len(others), a), others, band[others], width, least)]
            mine = slice(first[a], first[a + 1])
            own[code[mine]] = weight[mine]
            for some in np.array_split(others, len(others) // 1000 + 1):
                some = some[part[some] != part[a]]
                if len(some):
                    size = first[some + 1] - first[some]
                    starts = np.cumsum(size) - size
                    at = np.arange(size.sum()) + np.repeat(first[some] - starts, size)
                    both = np.add.reduceat(np.minimum(own[code[at]], weight[at]), starts)
                    for b in some[both >= similarity * (total[a] + total[some] - both)]:
                        if part[b] != part[a]:
                            part[part == part[b]] = part[a]
                            links.append((a, b))
            own[code[mine]] = 0
        ids, ends = held.column("id").combine_chunks(), np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids.take(pa.array(ends[:, 0])), "b": ids.take(pa.array(ends[:, 1]))})

    kind = texts.schema["id"].dataType.simpleString()
    return undecided_rows.join(texts.select("id", "text").hint("merge"), "id").groupBy("cell").applyInArrow(join, f"a {kind}, b {kind}")


def similar_components(members: DataFrame, texts: DataFrame, similarity: float, registers: int, width: int, reach: int = 64) -> DataFrame:
    """``id, component`` of all members. ``members`` are ``bucket, place, id, band, marks``, with ``width`` registers per band.

    Rounds over the best partners join most of what belongs together. When they
    bring nothing new, every pair left across components is verified.
    """
    least = similarity - 5 * (similarity * (1 - similarity) / registers) ** 0.5  # five standard deviations of the estimate
    parts = members.select("id").distinct().withColumn("component", F.col("id"))
    compared = None

    def merged(links: DataFrame) -> DataFrame:
        names = components(renamed(renamed(links, "a", parts), "b", parts))
        return saved(renamed(parts, "component", names), "components")

    while True:
        pairs = best_partners(members.join(parts, "id"), reach, least)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        new = saved(similarities(pairs, texts), "similarities")
        compared = new if compared is None else compared.union(new)
        links = new.where(F.col("similarity") >= similarity).select("a", "b")
        if links.isEmpty():
            break
        parts = merged(links)
    rest = saved(undecided(members.join(parts, "id"), width, least), "undecided")
    links = saved(links_between(rest, texts, similarity, width, least), "last-links")
    return parts if links.isEmpty() else merged(links)


def _classes(docs: DataFrame, doc_id: str, text: str, similarity: float, bands: int, rows: int) -> DataFrame:
    """The columns of ``near_duplicates`` and the ``digest`` of the text. Inside, texts go by the number of their first row, as ids may repeat."""
    named = docs.select(F.struct(F.col(doc_id).alias("doc_id"), digest(F.col(text)).alias("digest")).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    sketched = saved(sketches(named.where("id.doc_id is not null"), bands, rows).select("id.*", F.monotonically_increasing_id().alias("row"), "same_a", "same_b", "bands", "marks"), "sketches")
    first = F.min(F.struct("doc_id", "row", "digest")).alias("first")
    texts = saved(sketched.groupBy("same_a", "same_b").agg(first, F.min("bands").alias("bands"), F.min("marks").alias("marks")).select("*", F.col("first.row").alias("id")), "distinct-texts")
    members = saved(bucket_members(texts, rows), "members")
    wanted = texts.join(members.select("id").distinct(), "id", "left_semi").select("first.doc_id", "first.digest", F.col("id").alias("row"))
    bodies = saved(named.select("id.*", "text").join(wanted.hint("merge"), ["doc_id", "digest"]).select(F.col("row").alias("id"), "text"), "candidate-texts")
    parts = similar_components(members, bodies, similarity, bands * rows, rows)
    classes = renamed(texts.select("same_a", "same_b", F.col("id").alias("class")), "class", parts)
    found = saved(sketched.select("doc_id", "digest", "row", "same_a", "same_b").join(classes, ["same_a", "same_b"]).drop("same_a", "same_b"), "classes")
    sizes = found.groupBy("class").agg(F.count(F.lit(1)).alias("class_size"), F.min(F.struct("doc_id", "row")).alias("best"))
    alone = named.where("id.doc_id is null").select("id.doc_id", F.col("id.doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"), "id.digest")
    return found.join(sizes, "class").select("doc_id", F.col("best.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest").union(alone)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8, bands: int = 25, rows: int = 5,
) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, kept``.

    Documents belong to one class when a chain of links of at least
    ``similarity`` joins them. The class is named by its smallest id, and one
    row with that id stays. With the default bands a pair at 0.8 is missed with a
    probability of about 0.00005, a closer one more rarely still. Texts with the
    same words are one text; those without words, null ones too, form a class. A
    row without id stays outside all classes. Where an id repeats, each row goes
    by its own text.
    """
    return _classes(docs, doc_id, text, similarity, bands, rows).drop("digest")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8, bands: int = 25, rows: int = 5) -> DataFrame:
    """The documents that stay, with all their columns."""
    return kept_rows(docs, _classes(docs, doc_id, text, similarity, bands, rows), doc_id, text)
