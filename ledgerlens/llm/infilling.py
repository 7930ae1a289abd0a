"""Fill-in-middle training texts: a document's middle lines move behind its end, so that a model learns to fill gaps.

Every byte of a batch moves by its own shift. The shifts change only where a
part of a text begins, so they are the running sum of a difference array; one
scatter builds all outputs of a batch and one gather restores all texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import documents, text_or_empty
from ledgerlens.llm.shingles import text_slices

#: Marks before prefix, suffix and middle; all have the same length.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)


def marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all marks, and the row of each."""
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2])) if len(data) >= MARK else np.zeros(0, np.int64)
    at = at[np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    row = np.searchsorted(offsets, at, "right") - 1
    inside = at + MARK <= offsets[row + 1]
    return at[inside], row[inside]


def targets(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes goes, if from ``starts[i]`` on all are shifted by ``shifts[i]``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.arange(size) + np.cumsum(change[:-1])


def layout(prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray, suffix_first: np.ndarray,
           moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where prefix, middle and suffix of these lengths begin in their output."""
    return (np.where(moved, MARK + suffix_first * (suffix + MARK), 0),
            np.where(moved, 3 * MARK + prefix + suffix, prefix),
            np.where(moved, MARK + ~suffix_first * (prefix + MARK), prefix + middle))


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _rearrange(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray, wanted: np.ndarray,
               suffix_first: np.ndarray) -> list[pa.Array]:
    begin, end = offsets[:-1], offsets[1:]
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, offsets)
    closed = np.diff(before)
    last = np.where(end > begin, data[np.maximum(end, 1) - 1] if len(data) else 0, 10)
    n = closed + (last != 10)
    breaks = np.append(breaks, 0)

    def after(units: np.ndarray) -> np.ndarray:
        at_break = breaks[np.minimum(before[:-1] + np.maximum(units, 1), len(breaks)) - 1] + 1
        return np.where(units == 0, begin, np.where(units <= closed, at_break, end))

    moved = wanted & (end > begin)
    moved[marks(data, offsets)[1]] = False
    cuts = first % (n + 1), second % (n + 1)
    one, two = after(np.minimum(*cuts)), after(np.maximum(*cuts))
    prefix, middle, suffix = one - begin, two - one, end - two

    out_offsets = np.append(0, np.cumsum(end - begin + 3 * MARK * moved))
    places = layout(prefix, middle, suffix, suffix_first, moved)
    starts = np.stack([begin, one, two], axis=1)
    shifts = np.stack(places, axis=1) + out_offsets[:-1, None] - starts
    out = np.empty(out_offsets[-1], np.uint8)
    out[targets(starts.ravel(), shifts.ravel(), len(data))] = data
    for mark, place in zip((PREFIX, MIDDLE, SUFFIX), places):
        at = (out_offsets[:-1] + place - MARK)[moved]
        out[at[:, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)

    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    form = np.where(moved, np.where(suffix_first, "spm", "psm"), "plain")
    return [pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()),
            pa.array(points[one] - points[begin], pa.int64(), mask=~moved),
            pa.array(points[two] - points[one], pa.int64(), mask=~moved), strings(out, out_offsets)]


def _restore(data: np.ndarray, offsets: np.ndarray, moved: np.ndarray, suffix_first: np.ndarray) -> pa.Array:
    size = np.diff(offsets)
    at, row = marks(data, offsets)
    at = at[moved[row]].reshape(-1, 3)
    one, two, rest = np.zeros((3, len(size)), np.int64)
    one[moved] = at[:, 1] - at[:, 0] - MARK
    two[moved] = at[:, 2] - at[:, 1] - MARK
    rest[moved] = offsets[1:][moved] - at[:, 2] - MARK
    prefix, suffix = np.where(suffix_first, two, one), np.where(suffix_first, one, two)
    prefix = np.where(moved, prefix, size)
    text_offsets = np.append(0, np.cumsum(size - 3 * MARK * moved))
    begin = text_offsets[:-1]
    starts = np.stack([begin, begin + prefix, begin + prefix + rest], axis=1)
    shifts = np.stack(layout(prefix, rest, suffix, suffix_first, moved), axis=1) + offsets[:-1, None] - starts
    return strings(data[targets(starts.ravel(), shifts.ravel(), int(text_offsets[-1]))], text_offsets)


def _rearranged(text: pa.Array, first: pa.Array, second: pa.Array, wanted: pa.Array, suffix_first: pa.Array) -> pa.Array:
    choices = [c.to_numpy(zero_copy_only=False) for c in (first, second, wanted, suffix_first)]
    parts = [_rearrange(data, offsets, *[c[start:start + len(offsets) - 1] for c in choices])
             for start, data, offsets in text_slices(text)]
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    empty = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    columns = [pa.concat_arrays(c) for c in zip(*parts)] if parts else [pa.array([], t) for t in empty]
    return pa.StructArray.from_arrays(columns, names=names)


def _restored(output: pa.Array, form: pa.Array) -> pa.Array:
    form = np.array(form.to_pylist(), dtype=object)
    parts = []
    for start, data, offsets in text_slices(output):
        forms = form[start:start + len(offsets) - 1]
        parts.append(_restore(data, offsets, forms != "plain", forms == "spm"))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def rearrange_for_infilling(docs: DataFrame, seed: int = 7, moved_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Cut each whole text at two line ends, and put its middle last.

    The cuts and the order of parts follow from a hash of ``seed`` and ``doc_id``
    alone, so a repeated run gives the same texts. ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` (the text as it
    is): for empty texts, texts that hold a mark, and those that chance leaves out.

    Null text counts as empty; a null id counts as an empty one. Repeated rows
    give equal results, an empty table an empty one. Columns other than
    ``doc_id`` and ``text`` are ignored.
    Returns doc_id, n (lines), form, prefix_chars, middle_chars, output.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(group: int) -> Column:
        return F.conv(F.substring(digest, 1 + 8 * group, 8), 16, 10).cast("long")

    run = F.arrow_udf(_rearranged, "n long, form string, prefix_chars long, middle_chars long, output string")
    return docs.select("doc_id", run(text_or_empty(), draw(0), draw(1), draw(2) % 100 < moved_percent,
                                     draw(3) % 100 < suffix_first_percent).alias("r")).select("doc_id", "r.*")


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """Add ``restored``: the text before it was rearranged, from ``output`` and ``form`` alone."""
    return rearranged.withColumn("restored", F.arrow_udf(_restored, "string")("output", "form"))


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for infilling, with digests of the output and of the text restored from it."""
    return restore_texts(rearrange_for_infilling(documents(spark, root))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
