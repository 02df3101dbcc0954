"""Grouping spelling variants: words that differ by one code point.

Two words differ by one inserted, deleted or replaced code point exactly if their
common prefix and their common suffix together reach the longer length minus
one. Words are laid out as rows of padded code-point matrices, once aligned left
and once aligned right, and blocks of rows are compared with each other.

Only blocks that may hold such a pair meet. The code point in which two words
differ lies in one of ``PARTS`` parts of the shorter word, and everything before
and behind that part is the same in both. So each word joins one group for every
part left open, and every pair is accepted in exactly one group. Groups larger
than a block are split, and each pair of their blocks is a unit of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.streams import starts_of_groups, whole_groups
from cellpulse.sinks.workspace import materialize

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
PARTS = 4
#: Words of a block, if they are short; blocks of long words hold fewer.
BLOCK_WORDS = 2048
BLOCK_LETTERS = 1 << 18
#: Cells of a matrix, and of a comparison, that a task holds at once.
CELLS = 1 << 21
#: What tells apart two pairs of blocks.
UNIT = ["shorter", "group", "first", "second"]
PAIRS = "word string, n bigint, other string, other_n bigint"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, run``: every maximal run of Latin letters in the whole texts of
    ``docs``, with A to Z in lower case. A null text has none."""
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0))).alias("run"))
    return runs.select("doc_id", lower.alias("run"))


def _cut(shorter: Column, part: Column) -> Column:
    return F.floor(shorter * part / PARTS).cast("int")


def _grouped(words: DataFrame) -> DataFrame:
    """``word, n, length, open, shorter, group, block, first, second``: each word in
    all its groups, once for every pair of blocks that its own block is part of."""
    length = F.col("length")
    shorter = F.explode(F.array(length, length - 1)).alias("shorter")
    parts = F.explode(F.array(*[F.lit(p) for p in range(PARTS)])).alias("open")
    each = words.select("word", "n", F.char_length("word").alias("length"))
    each = each.select("*", shorter).select("*", parts).where("shorter > 0")
    before = F.substring(F.col("word"), F.lit(1), _cut(F.col("shorter"), F.col("open")))
    behind = F.right("word", F.col("shorter") - _cut(F.col("shorter"), F.col("open") + 1))
    rows = each.withColumn("group", F.xxhash64("shorter", "open", before, behind))

    letters = F.count("*") * F.max("length")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_WORDS, F.least(letters / BLOCK_LETTERS, F.count("*"))))
    large = materialize(rows.groupBy("group").agg(blocks.cast("int").alias("blocks")).where("blocks > 1"), "large_groups")
    rows = rows.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ends = [F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second")]
    return rows.select("word", "n", "length", "open", "shorter", "group", "block", *ends)


def _cells(batch: pa.RecordBatch) -> int:
    return batch.num_rows * int(np.max(batch.column("length").to_numpy(), initial=0))


def _common(letters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading cells the rows ``a`` and ``b`` share."""
    same = np.zeros((len(a), letters.shape[1] + 1), dtype=bool)
    np.equal(letters[a], letters[b], out=same[:, :-1])
    return same.argmin(axis=1)


def near_rows(words: list[str], unit: np.ndarray, block: np.ndarray, part: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Pairs of rows of one unit whose words differ by one code point.

    Rows of a unit follow each other. Of a unit with two blocks only pairs across
    them count, and only pairs that differ in the unit's open part."""
    n = len(words)
    length = np.fromiter(map(len, words), np.int64, n)
    width = int(length.max(initial=0))
    flat = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    left, right = np.zeros((n, width), dtype="<u4"), np.zeros((n, width), dtype="<u4")
    cells = np.arange(width)
    left[cells < length[:, None]] = flat
    right[cells >= width - length[:, None]] = flat
    right = np.ascontiguousarray(right[:, ::-1])
    mixed = np.zeros(n, dtype=bool)
    starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1])[:n])
    ends = np.append(starts[1:], n)
    for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
        mixed[start:end] = block[start] != block[end - 1]
    following = np.repeat(ends, ends - starts) - np.arange(n)

    found = [np.zeros((0, 2), dtype=np.int64)]
    rows, step = np.flatnonzero(following > 1), 1
    while len(rows):
        for at in range(0, len(rows), max(1, CELLS // max(width, 1))):
            a = rows[at : at + max(1, CELLS // max(width, 1))]
            b = a + step
            low = np.minimum(length[a], length[b])
            fits = (low == shorter[a]) & (~mixed[a] | (block[a] != block[b]))
            a, b, low = a[fits], b[fits], low[fits]
            prefix = np.minimum(_common(left, a, b), low)
            place = np.minimum(prefix, low - 1)
            near = (place >= low * part[a] // PARTS) & (place < low * (part[a] + 1) // PARTS)
            a, b, prefix = a[near], b[near], prefix[near]
            suffix = np.minimum(_common(right, a, b), np.minimum(length[a], length[b]))
            near = prefix + suffix >= np.maximum(length[a], length[b]) - 1
            found.append(np.stack([a[near], b[near]], axis=1))
        step += 1
        rows = rows[following[rows] > step]
    return np.concatenate(found)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, UNIT, _cells, CELLS):
        unit = np.cumsum(starts_of_groups(rows, UNIT))
        block, part, shorter = (rows.column(c).to_numpy() for c in ("block", "open", "shorter"))
        pairs = near_rows(rows.column("word").to_pylist(), unit, block, part, shorter)
        here, there = (pa.array(np.concatenate([pairs[:, side], pairs[:, 1 - side]])) for side in (0, 1))
        word, n = rows.column("word").combine_chunks(), rows.column("n").combine_chunks()
        columns = [word.take(here), n.take(here), word.take(there), n.take(there)]
        yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in PAIRS.split(", ")])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every two of the distinct ``words`` (columns
    ``word``, ``n``) that differ by one code point, in both directions."""
    rows = _grouped(words).repartition("group", "first", "second").sortWithinPartitions(*UNIT, "block")
    return rows.mapInArrow(_near, PAIRS)


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of ``words`` (column ``word``, a row for each time one occurs).

    Words of at least ``min_length`` code points and ``min_count`` occurrences count.
    A word's form is the most frequent of its near words (ties: the first in
    code-point order), if that one is at least ``times`` as frequent as the word.
    Forms of forms lead to the word's root, which is the word itself if it has no form.

    Returns ``word, form, root, n, n_near, form_n``, one row per word. Null words
    are left out; further columns are ignored; an empty table gives no rows."""
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = materialize(counted.where(F.col("n") >= min_count), "words")
    alone = counted.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("bigint").alias("other_n"))
    first = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("rank"), "other"))).alias("first")
    joined = near_words(counted).unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.count("other").alias("n_near"), first)
    frequent = -F.col("first.rank") >= times * F.col("n")
    variants = materialize(
        joined.select(
            "word", "n", "n_near", F.when(frequent, F.col("first.other")).alias("form"), F.when(frequent, -F.col("first.rank")).alias("form_n")
        ),
        "variants",
    )
    # Each round doubles the steps that a root is away; frequencies grow along the way, so it ends.
    roots = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = moved.select("word", "root")
        if moved.where("further is not null").isEmpty():
            break
    result = variants.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return result.select("word", "form", "root", "n", "n_near", "form_n")
