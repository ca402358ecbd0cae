"""Near-duplicate documents by one-permutation MinHash.

A document's set is its distinct five-word shingles.  One hash deals the
shingles into bins and keeps the least of each; empty bins borrow from full
ones (optimal densification).  Bands of bins name buckets.  In a bucket every
document is compared with the smallest one only, so candidate pairs grow with
the documents, not with their square; what such stars leave apart is compared
group by group until nothing in a bucket is undecided.  Every link is confirmed
on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from staylytics.llm import blocks
from staylytics.llm.components import connected_components
from staylytics.llm.storage import materialise

WIDTH = 5
BINS, ROWS_PER_BAND = 128, 4
#: Members of a group of buckets that are compared with all others in one turn.
CENTRES_PER_TURN = 1_000
#: Members whose texts, and whose signatures, one task compares with a centre.
GROUP_ROWS, GROUP_MEMBERS = 500, 1_000


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of bins for each row of shingles; rows without shingles stay at the largest value."""
    n = len(first) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    bins = np.full(n * BINS, empty)
    rows = np.repeat(np.arange(n), np.diff(first))
    scattered = blocks.mix(values ^ np.uint64(0x5851F42D4C957F2D))
    np.minimum.at(bins, rows * BINS + (scattered % np.uint64(BINS)).astype(np.int64), scattered // np.uint64(BINS))
    bins = bins.reshape(n, BINS)
    full = bins != empty
    missing = ~full & (np.diff(first) > 0)[:, None]
    turn = 0
    while missing.any():
        # Every document tries the same bins in the same order, so equal sets borrow alike.
        turn += 1
        source = (blocks.mix(np.arange(BINS, dtype=np.uint64) + np.uint64(turn * BINS)) % np.uint64(BINS)).astype(np.int64)
        found = missing & full[:, source]
        bins = np.where(found, bins[:, source], bins)
        missing &= ~found
    return bins


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in blocks.text_blocks(batch.column("text")):
            hashes, _, first_word = blocks.words(data, offsets)
            values, first = blocks.shingles(hashes, first_word, WIDTH)
            n = np.diff(first)
            bins = signatures(values, first)
            bands = np.zeros((len(n), BINS // ROWS_PER_BAND), np.uint64)
            bands += np.arange(bands.shape[1], dtype=np.uint64)
            for i in range(ROWS_PER_BAND):
                bands = blocks.mix(bands * np.uint64(0x9E3779B97F4A7C15) + bins[:, i::ROWS_PER_BAND])
            keys = [np.concatenate([[0], np.cumsum(blocks.mix(values + np.uint64(seed)))]).astype(np.uint64) for seed in (1, 2)]
            keys = [(k[first[1:]] - k[first[:-1]]).view(np.int64) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(n)), pa.array(n, pa.int64()), pa.array(keys[0]), pa.array(keys[1]),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "key1", "key2", "bands"])


def _least_matches(n: np.ndarray) -> np.ndarray:
    """Equal bins that a pair alike enough has but for a chance of a few in a million, by set size."""
    filled = BINS * (1 - np.exp(-n / BINS))
    return BINS * (0.75 - 4.5 * np.sqrt(0.1875 / np.maximum(filled, 1)))


def _alike(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets share three quarters of their union."""
    if 4 * min(len(x), len(y)) < 3 * max(len(x), len(y)) or not len(x):
        return False
    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
    shared = int((x[at] == y).sum())
    return 100 * shared >= 75 * (len(x) + len(y) - shared)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from a group's centres, which come first, to its members in other components.

    Signatures rule out most pairs and full sets decide the rest.  One link
    joins two components, so the next ones between them are not looked for.
    """
    group, centres = None, []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("main", "part", "place")])
        ids, sides = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "component"))
        a, b = [], []
        for row, data, offsets in blocks.text_blocks(batch.column("text")):
            hashes, _, first_word = blocks.words(data, offsets)
            values, first = blocks.shingles(hashes, first_word, WIDTH)
            marks = (blocks.mix(signatures(values, first)) >> np.uint64(56)).astype(np.uint8)
            sets = [values[i:j] for i, j in zip(first[:-1], first[1:])]
            least = _least_matches(np.diff(first))
            own = keys[:, row:row + len(sets)]
            cuts = np.concatenate([[0], np.flatnonzero((np.diff(own) != 0).any(axis=0)) + 1, [len(sets)]])
            for start, stop in zip(cuts[:-1], cuts[1:]):
                main, part, place = own[:, start]
                if group != (main, part):
                    group, centres = (main, part), []
                if place == 0:
                    centres += [(ids[row + i], sides[row + i], sets[i].copy(), marks[i].copy()) for i in range(start, stop)]
                    continue
                around = sides[row + start:row + stop]
                for centre, side, shingles, mark in centres:
                    near = np.flatnonzero(((marks[start:stop] == mark).sum(axis=1) >= least[start:stop]) & (around != side))
                    joined = set()
                    for i in near:
                        if around[i] not in joined and _alike(shingles, sets[start + i]):
                            joined.add(around[i])
                            a.append(centre)
                            b.append(ids[row + start + i])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each centre, which comes first of its group, with the members after it."""
    group, centre = None, None
    for batch in batches:
        groups = list(zip(batch.column("centre").to_pylist(), batch.column("part").to_pylist()))
        ids = batch.column("doc_id").to_pylist()
        a, b = [], []
        for row, data, offsets in blocks.text_blocks(batch.column("text")):
            hashes, _, first_word = blocks.words(data, offsets)
            values, first = blocks.shingles(hashes, first_word, WIDTH)
            for i in range(len(first) - 1):
                own = values[first[i]:first[i + 1]]
                if groups[row + i] != group:
                    group, centre = groups[row + i], own.copy()
                    continue
                if _alike(centre, own):
                    a.append(group[0])
                    b.append(ids[row + i])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those ``pairs`` (centre, doc_id) whose full sets are alike enough."""
    parts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    members = pairs.join(parts, "centre").selectExpr("doc_id", "centre", "cast(pmod(hash(doc_id), parts) AS int) AS part", "1 AS place")
    centres = parts.selectExpr("centre AS doc_id", "centre", "explode(sequence(0, cast(parts AS int) - 1)) AS part", "0 AS place")
    rows = members.unionByName(centres).join(texts, "doc_id").select("centre", "part", "place", "doc_id", "text")
    return (rows.repartition("centre", "part").sortWithinPartitions("centre", "part", "place", "doc_id")
            .mapInArrow(_confirm, "a long, b long"))


def _merge(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links, found on the graph whose nodes are the old components."""
    ends = links
    for end in ("a", "b"):
        named = components.selectExpr(f"node AS {end}", f"component AS {end}_component")
        ends = ends.join(named, end, "left").withColumn(end, F.coalesce(f"{end}_component", end)).drop(f"{end}_component")
    merged = materialise(connected_components(ends.select("a", "b")), "merged")
    known = components.join(merged.selectExpr("node AS component", "component AS whole"), "component", "left") \
        .selectExpr("node", "coalesce(whole, component) AS component")
    return known.unionByName(merged.join(components.select("node"), "node", "left_anti"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets overlap by three quarters or more.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id reachable over links, itself included) and ``kept``, true
    for that smallest one.  Null and empty texts have no shingles and stand
    alone.  Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = materialise(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"), "sketch")
    # Documents with equal sets are one from here on.
    classes = sketch.where("n_shingles > 0").groupBy("key1", "key2").agg(
        F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands"), F.first("n_shingles").alias("n"))
    classes = classes.where("rep IS NOT NULL")
    rows = classes.selectExpr("rep AS doc_id", "n", "explode(bands) AS bucket")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size"), F.min("doc_id").alias("centre")).where("size > 1")
    buckets = materialise(rows.join(shared, "bucket"), "buckets")
    texts = materialise(docs.join(buckets.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]), "texts")

    # Sets whose sizes differ by more than a quarter can't be alike enough.
    sizes = buckets.select(F.col("doc_id").alias("centre"), F.col("n").alias("m")).distinct()
    fits = "4 * least(n, m) >= 3 * greatest(n, m)"
    pairs = (buckets.where("doc_id <> centre").select("centre", "doc_id", "n").distinct()
             .join(sizes, "centre").where(fits).select("centre", "doc_id"))
    links = materialise(_links(pairs, texts), "links")
    components = materialise(connected_components(links), "components")
    # A member is done in a bucket once it has been compared with all others there.
    done = buckets.where("doc_id = centre").select("bucket", "doc_id")
    while True:
        members = buckets.select("bucket", "doc_id").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
            .withColumn("component", F.coalesce("component", "doc_id"))
        main = (members.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket")
                .agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("sides")).where("sides > 1"))
        # Only members outside a bucket's largest component have anything to find.
        sides = materialise(members.alias("m").join(main.alias("b"), F.expr("m.bucket = b.bucket AND component <> main"))
                            .select("m.bucket", "main", "doc_id", "component").join(done, ["bucket", "doc_id"], "left_anti"), "sides")
        if sides.isEmpty():
            break
        # Buckets around one component hold much the same members; they are searched as one.
        apart = sides.select("main", "doc_id", "component").distinct()
        place = F.row_number().over(Window.partitionBy("main").orderBy("component", "doc_id"))
        centres = materialise(apart.withColumn("place", place).where(F.col("place") <= CENTRES_PER_TURN).drop("place"), "centres")
        mains = centres.select("main").distinct()
        within = components.join(mains, F.col("component") == F.col("main")).selectExpr("main", "node AS doc_id", "component")
        around = within.unionByName(mains.selectExpr("main", "main AS doc_id", "main AS component")).unionByName(
            apart.join(mains, "main", "left_semi")).distinct()
        # Centres reach every part of their group once; members are not multiplied.
        parts = around.groupBy("main").agg(F.ceil(F.count("*") / GROUP_MEMBERS).cast("int").alias("parts"))
        rows = around.join(parts, "main").selectExpr("main", "cast(pmod(hash(doc_id), parts) AS int) AS part", "1 AS place", "doc_id", "component")
        rows = rows.unionByName(centres.join(parts, "main").selectExpr(
            "main", "explode(sequence(0, parts - 1)) AS part", "0 AS place", "doc_id", "component"))
        more = materialise(rows.join(texts, "doc_id").select("main", "part", "place", "doc_id", "component", "text")
                           .repartition("main", "part").sortWithinPartitions("main", "part", "place")
                           .mapInArrow(_search, "a long, b long"), "links")
        if not more.isEmpty():
            components = materialise(_merge(components, more), "components")
        done = done.unionByName(materialise(sides.join(centres, ["main", "doc_id"], "left_semi").select("bucket", "doc_id"), "done"))

    named = classes.select("key1", "key2", "rep").join(components.withColumnRenamed("node", "rep"), "rep", "left") \
        .selectExpr("key1", "key2", "coalesce(component, rep) AS component_id")
    return (sketch.select("doc_id", "n_shingles", "key1", "key2")
            .join(named, (F.col("n_shingles") > 0) & (sketch.key1 == named.key1) & (sketch.key2 == named.key2), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))
