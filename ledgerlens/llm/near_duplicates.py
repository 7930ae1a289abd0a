"""Near-duplicate documents: b-bit MinHash signatures, a multi-index Hamming join, and exact confirmation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.corpus import documents
from ledgerlens.llm.shingles import mix, shingle_sets

#: Least share of common shingles of two linked documents, in percent.
SIMILARITY = 75
#: A signature has 16 chunks of 4 minima with 16 bits each; a chunk is one 64-bit number.
CHUNKS, LANES, BITS = 16, 4, 16
#: Minima that may differ. With one error allowed in a chunk, 16 chunks find every
#: pair with up to 31 of 64 different minima; 16 are expected at the least similarity,
#: and 28 is three and a half standard deviations above.
DISTANCE = 28
#: More minima, four bits each, tell similar pairs better from others; so many of them may differ
#: (60 are expected at the least similarity, 84 is three and a half standard deviations above).
MINIMA, FINE_DISTANCE = 256, 84
_MULTIPLIERS = np.random.default_rng(75).integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Rows, or shingles of full sets (16 MB), that are compared with each other in one piece.
CELL_ROWS, CELL_SHINGLES = 4096, 2_000_000
#: Bits of the filter for the documents whose full sets are wanted (16 MB, sent to every executor).
FILTER_BITS = 27


def signature(shingles: np.ndarray) -> np.ndarray:
    """The chunks of one set's signature, and after them its four-bit minima: for each 64 of them four numbers, one per bit."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start:start + 1024, None] * _MULTIPLIERS).min(axis=0), out=least)
    least = mix(least)
    bits = (least[:CHUNKS * LANES] >> np.uint64(64 - BITS)).reshape(CHUNKS, LANES)
    chunks = (bits << (np.arange(LANES, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64)
    planes = least.reshape(-1, 1, 64) >> np.arange(4, dtype=np.uint64)[:, None] & np.uint64(1)
    fine = (planes << np.arange(64, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
    return np.r_[chunks, fine.ravel()]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, chunks = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            keys.append((shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles))))
            chunks.append(signature(shingles))
        keys = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        chunks = np.array(chunks, dtype=np.uint64).reshape(-1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
             pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * (CHUNKS + MINIMA // 16), chunks)],
            ["doc_id", "n_shingles", "key_1", "key_2", "signature"])


def _wanted_sets(shared):
    """Shingle sets of the documents in the filter (and of a few others that share a bit)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            batch = batch.filter(pa.array((shared.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())],
                ["class_id", "shingles"])
    return run


def far_apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether the signatures in equal rows of ``x`` and ``y`` differ in too many minima."""
    wide = np.count_nonzero((x[:, :CHUNKS] ^ y[:, :CHUNKS]).view(np.uint16), axis=1)
    planes = np.bitwise_or.reduce((x[:, CHUNKS:] ^ y[:, CHUNKS:]).reshape(len(x), MINIMA // 64, 4), axis=2)
    return (np.bitwise_count(planes).sum(axis=1) > FINE_DISTANCE) | (wide > DISTANCE)


def rows_of(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists of 64-bit numbers as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().view(np.uint64).reshape(-1, width)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two full sets are similar enough."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILARITY * (len(a) + len(b) - common)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = ~far_apart(*(rows_of(batch[name], CHUNKS + MINIMA // 16) for name in ("signature_a", "signature_b")))
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [linked(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
                 for a, b in zip(batch["shingles_a"], batch["shingles_b"])]
        yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition sorted by ``cell``, in tables that divide no cell."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch["cell"].to_numpy()
        cut = int(np.searchsorted(cells, cells[-1]))
        if cut or rest and rest[-1]["cell"][0].as_py() != cells[0]:
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def joining_pairs(cell: np.ndarray, group: np.ndarray, similar: Callable) -> list[tuple[int, int]]:
    """Pairs of similar rows of one cell that join its groups: as few as connect what is similar.

    ``cell`` is sorted. ``similar(i, j)`` tells for two arrays of row numbers which pairs are similar. Pairs that
    earlier ones have joined already are not asked for, so a cell of n rows yields fewer than n pairs.
    """
    _, label = np.unique(mix(cell.view(np.uint64)) + group.view(np.uint64), return_inverse=True)
    top, pairs, left = np.arange(len(label)), [], np.arange(len(label))
    for step in range(1, len(label)):
        left = left[:np.searchsorted(left, len(label) - step)]
        left = left[cell[left] == cell[left + step]]
        if not len(left):
            break
        apart = left[top[label[left]] != top[label[left + step]]]
        if not len(apart):
            continue
        for i in apart[similar(apart, apart + step)].tolist():
            x, y = label[i], label[i + step]
            while top[x] != x:
                x = top[x]
            while top[y] != y:
                y = top[y]
            if x != y:
                top[max(x, y)] = min(x, y)
                pairs.append((i, i + step))
        while (top != top[top]).any():
            top = top[top]
    return pairs


def _joined_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of groups that similar rows of a cell join, by their full sets where the rows have them."""
    for table in whole_cells(batches):
        signatures, sizes = rows_of(table["signature"], CHUNKS + MINIMA // 16), table["n_shingles"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]] if "shingles" in table.column_names else None

        def similar(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            near = 100 * np.minimum(sizes[i], sizes[j]) >= SIMILARITY * np.maximum(sizes[i], sizes[j])
            near[near] = ~far_apart(signatures[i[near]], signatures[j[near]])
            if sets is not None:
                near[near] = [linked(sets[a], sets[b]) for a, b in zip(i[near], j[near])]
            return near

        group = table["group_id"].to_numpy()
        pairs = np.array(joining_pairs(table["cell"].to_numpy(), group, similar), dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(group[pairs[:, 0]]), pa.array(group[pairs[:, 1]])], ["a", "b"])


def in_cells(members: DataFrame, key: str, weight: str, capacity: int) -> DataFrame:
    """Deal the rows (class_id, group_id) of each ``key`` to cells, so that any two of different groups share one.

    Keys with one group are left out. Most have a single cell. In a larger one, the rows outside its largest group
    are dealt to blocks, which meet blocks of all rows; rows of the largest group needn't meet each other.
    """
    groups = members.groupBy(key, "group_id").agg(F.sum(F.expr(weight)).alias("weight"))
    mixed = groups.groupBy(key).agg(F.sum("weight").alias("all"), F.max(F.struct("weight", "group_id")).alias("main"),
                                    F.count("*").alias("n")).where("n > 1").select(
        key, F.col("main.group_id").alias("main_id"), F.expr(f"CAST(ceil(all / {capacity}) AS INT)").alias("columns"),
        F.expr(f"CAST(ceil((all - main.weight) / {capacity}) AS INT)").alias("rows"))
    own_row, own_column = "pmod(xxhash64(class_id, 1), rows)", "pmod(xxhash64(class_id, 2), columns)"
    return members.join(mixed, key).select(*members.columns, F.explode(F.expr(
        f"array_distinct(concat(transform(sequence(0, rows - 1), i -> xxhash64({key}, CAST(i AS LONG), {own_column})), "
        f"if(group_id = main_id, array(), transform(sequence(0, columns - 1), "
        f"i -> xxhash64({key}, {own_row}, CAST(i AS LONG))))))")).alias("cell"))


def joined_groups(cells: DataFrame) -> DataFrame:
    """Pairs (a, b) of groups that similar rows join within the cells."""
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_joined_groups, "a long, b long")


def bucket_keys() -> Column:
    """Per chunk and lane, the chunk without that lane: equal for two chunks that differ there at most."""
    lane = (1 << BITS) - 1
    masks = [~(lane << (BITS * k)) & ((1 << 64) - 1) for k in range(LANES)]
    signed = ", ".join(str(m - (1 << 64) if m >> 63 else m) + "L" for m in masks)
    return F.expr(f"flatten(transform(chunks, (c, i) -> transform(array({signed}), (m, k) -> xxhash64(c & m, i, k))))")


def wanted_filter(ids: DataFrame) -> np.ndarray:
    """Bits of the hashed ``id`` values."""
    pages = ids.select((bit_of("id") + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for page, content in pages:
        bits[(page - 1) * 4096:page * 4096] = np.frombuffer(content, dtype=np.uint8)
    return bits


def bit_of(name: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(name), 64 - FILTER_BITS)


def full_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Shingle sets (class_id, shingles) of the documents in ``ids`` (id), and of a few others."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted_filter(ids))
    return docs.select("doc_id", "text", bit_of("doc_id").alias("bit")).mapInArrow(
        _wanted_sets(shared), "class_id long, shingles binary").dropDuplicates(["class_id"])


def links_to_hubs(members: DataFrame, signatures: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between each class and the least class of its buckets, confirmed on the full sets."""
    hubs = members.groupBy("bucket").agg(F.min("class_id").alias("hub_id"))
    stars = members.join(hubs, "bucket").groupBy("class_id").agg(F.min("hub_id").alias("b")).where(
        "class_id != b").withColumnRenamed("class_id", "a")

    def with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(values.select(F.col("class_id").alias(end), F.col(name).alias(f"{name}_{end}")), end)
        return pairs.select("a", "b", f"{name}_a", f"{name}_b")

    near = with_both(stars, signatures, "signature").mapInArrow(_near, "a long, b long").checkpoint()
    ids = near.select(F.col("a").alias("id")).union(near.select("b").distinct())
    return with_both(near, full_sets(ids, docs), "shingles").mapInArrow(_linked, "a long, b long").checkpoint()


def regrouped(groups: DataFrame, links: DataFrame, name: str = "group_id") -> DataFrame:
    """``groups`` (class_id, group_id) with the least group that ``links`` between groups connect to each, as ``name``."""
    joined = connected_components(links)
    return groups.join(joined, F.col("group_id") == F.col("id"), "left").select(
        *[c for c in groups.columns if c != name], F.coalesce("component", "group_id").alias(name))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Connected groups of documents that share three quarters of their five-word shingles.

    Documents with equal shingle sets form a class, which takes part once. Classes
    meet in buckets of equal signature chunks, one error allowed. First each class is
    compared with the least one of its buckets, which joins most near copies. Where a
    bucket still holds several groups, signatures tell which groups may be linked;
    groups so connected form a neighbourhood. Within it, all pairs of different groups
    that are within the signature distance are compared by their full sets, so no
    link that could join two groups is left out. Pairs are compared inside tasks, which
    return only those that join groups: fewer than there are rows.

    ``doc_id`` is the key (never null); rows that repeat one share its group. Null,
    empty and blank texts are linked with nothing. An empty table gives an empty
    result. Other columns are ignored.
    Returns doc_id, n_shingles, component_id (smallest doc_id of the group), kept.
    """
    sketch = docs.select("doc_id", "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, key_1 long, key_2 long, signature array<long>").checkpoint()
    same = ["key_1", "key_2", "n_shingles"]
    classes = sketch.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("class_id"), F.min_by("signature", "doc_id").alias("signature")).checkpoint()
    signatures = classes.select("class_id", "signature", "n_shingles")
    keys = classes.select("class_id", F.slice("signature", 1, CHUNKS).alias("chunks")).select(
        "class_id", F.explode(bucket_keys()).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = keys.join(shared, "bucket").checkpoint()

    alone = classes.select("class_id", F.col("class_id").alias("group_id"))
    groups = regrouped(alone, links_to_hubs(members, signatures, docs)).checkpoint()
    maybe = joined_groups(in_cells(members.join(groups, "class_id"), "bucket", "1", CELL_ROWS).join(
        signatures, "class_id")).distinct().checkpoint()
    near = regrouped(groups, maybe, "neighbourhood").join(signatures.drop("signature"), "class_id")
    cells = in_cells(near, "neighbourhood", "n_shingles", CELL_SHINGLES).drop("n_shingles").checkpoint()
    sets = full_sets(cells.select(F.col("class_id").alias("id")), docs)
    links = joined_groups(cells.join(signatures, "class_id").join(sets, "class_id")).checkpoint()
    of_class = classes.select(*same, "class_id").join(regrouped(groups, links), "class_id").select(*same, "group_id")
    return sketch.join(of_class, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"),
        (F.coalesce("group_id", "doc_id") == F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, root))
