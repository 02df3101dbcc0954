"""Near-duplicate documents by Order MinHash.

A document is seen as its runs of five words, each labelled with how often it
occurred before. Every sketch takes the few of them with the smallest hashes
and keeps them in text order, so equal sketches mean that two texts share
passages in the same order. Documents that share a sketch are candidates and are
compared by a banded alignment of their words: first each with one leader of
those that share it, then with more and more of the others, until all that share
a sketch are in one class or compared. Of the others, only those are aligned that
have enough words in common, which is counted for whole blocks of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.components import connected_components
from cellpulse.llm.tables import documents
from cellpulse.llm.words import mix, slices, word_hashes
from cellpulse.sinks.workspace import materialize

#: Words in a run.
RUN_WORDS = 5
#: Further leaders of a sketch in the first round after the common one, and how
#: many times more each later round has. The first joins what is large; then all but
#: the largest sketches are finished at once, since a round costs more than their pairs.
LEADERS = 16
MORE_LEADERS = 256
#: Words of the texts in a block, on average.
BLOCK_WORDS = 1 << 16
#: Up to so many candidate pairs are sent to every task.
BROADCAST_PAIRS = 1_000_000


def word_runs(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words of each text, and their number. A
    shorter text has one run of all its words."""
    starts = np.cumsum(counts) - counts
    n_runs = np.where(counts > 0, np.maximum(1, counts - length + 1), 0)
    first = np.cumsum(n_runs) - n_runs
    at = np.arange(int(n_runs.sum())) - np.repeat(first, n_runs) + np.repeat(starts, n_runs)
    end = np.repeat(starts + counts, n_runs)
    runs = np.zeros(len(at), dtype=np.uint64)
    for k in range(length):
        inside = at + k < end
        runs[inside] = mix(runs[inside] ^ words[at[inside] + k])
    return runs, n_runs


def order_sketches(runs: np.ndarray, n_runs: np.ndarray, size: int, n_sketches: int) -> np.ndarray:
    """``n_sketches`` hashes per text that has runs: the ``size`` smallest
    occurrence-labelled runs under each hash function, in text order."""
    n_runs = n_runs[n_runs > 0]
    first = np.cumsum(n_runs) - n_runs
    text = np.repeat(np.arange(len(n_runs)), n_runs)
    # Label each run with the number of equal ones before it in its text.
    own = mix(runs ^ mix(text.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    fresh = np.append(True, own[order[1:]] != own[order[:-1]]) if len(order) else np.zeros(0, dtype=bool)
    group_starts = np.flatnonzero(fresh)
    occurrence = np.empty(len(runs), dtype=np.uint64)
    occurrence[order] = np.arange(len(runs)) - np.repeat(group_starts, np.diff(np.append(group_starts, len(runs))))
    labelled = mix(runs + occurrence)

    out = np.zeros((len(n_runs), n_sketches), dtype=np.uint64)
    if not len(n_runs):
        return out
    largest = np.uint64(2**64 - 1)
    for sketch in range(n_sketches):
        values = mix(labelled, sketch + 1)
        places = np.full((len(n_runs), size), len(runs))
        for k in range(size):
            least = np.minimum.reduceat(values, first)
            found = np.flatnonzero(values == np.repeat(least, n_runs))
            found = found[values[found] != largest]
            places[text[found], k] = found
            values[found] = largest
        places.sort(axis=1)
        chosen = np.append(labelled, np.uint64(0))[places]
        key = np.full(len(n_runs), sketch, dtype=np.uint64)
        for k in range(size):
            key = mix(key ^ chosen[:, k])
        out[:, sketch] = key
    return out


def banded_distance(a: list[int], b: list[int], most: int) -> int:
    """Word edits that turn ``a`` into ``b``, or ``most + 1`` if there are more.

    Only cells within ``most`` of the diagonal are computed. A column of the
    band is held in the bits of two integers: where the distance rises from one
    row to the next, and where it falls.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if abs(len(a) - len(b)) > most:
        return most + 1
    if not a or not b:
        return max(len(a), len(b))
    most = min(most, max(len(a), len(b)))
    width = 2 * most + 1
    full = (1 << width) - 1
    where: dict[int, int] = {}
    for row, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << (row + most)
    rises, falls = full ^ ((1 << most) - 1), 0
    distance, bottom = min(most, len(a)), 1 << (width - 1)
    for column, word in enumerate(b):
        matches = (where.get(word, 0) >> column) & full
        level = ((((matches & rises) + rises) ^ rises) | matches | falls) & full
        right_up = falls | (full & ~(level | rises))
        right_down = level & rises
        # Follow the band's lowest diagonal, then the last row of the table.
        if column + most < len(a):
            distance += not level & bottom
        else:
            row = 1 << (len(a) - 1 - column + most)
            distance += bool(right_up & row) - bool(right_down & row)
        rises = right_down | (full & ~((level >> 1) | right_up))
        falls = (level >> 1) & right_up
    return min(distance, most + 1)


def common_words(texts: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many words each text has in common with each of the others, in any order.
    No text may be empty."""
    sizes = [len(other) for other in others]
    words, place = np.unique(np.concatenate(others), return_inverse=True)
    owner = np.repeat(np.arange(len(others)), sizes)
    owned, counts = np.unique(owner * len(words) + place, return_counts=True)
    owner, place = np.divmod(owned, len(words))
    first = np.searchsorted(owner, np.arange(len(others)))
    common = np.empty((len(texts), len(others)), dtype=np.int64)
    for row, text in enumerate(texts):
        at = np.minimum(np.searchsorted(words, text), len(words) - 1)
        own = np.bincount(at[words[at] == text], minlength=len(words))
        common[row] = np.add.reduceat(np.minimum(own[place], counts), first)
    return common


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether at least ``threshold`` of the longer text's words stay unedited."""
    longest = max(len(a), len(b))
    most = int((1 - threshold) * longest + 1e-9)
    if longest - min(len(a), len(b)) > most:
        return False
    # Every word that only one text has costs an edit.
    values, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    in_a = np.bincount(np.searchsorted(values, a), minlength=len(values))
    if longest - np.minimum(in_a, counts - in_a).sum() > most:
        return False
    return banded_distance(a.tolist(), b.tolist(), most) <= most


def _sketched(batches: Iterator[pa.RecordBatch], sketch_runs: int, n_sketches: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, counts = word_hashes(batch.column("text"))
        runs, n_runs = word_runs(words, counts, RUN_WORDS)
        keys = order_sketches(runs, n_runs, sketch_runs, n_sketches).view(np.int64)
        short = (words >> np.uint64(32)).astype("<u4")
        ends = np.cumsum(counts)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id").filter(pa.array(counts > 0)),
                "keys": pa.array(list(keys), pa.list_(pa.int64())),
                "words": pa.array([short[e - n : e].tobytes() for e, n in zip(ends, counts) if n], pa.binary()),
            }
        )


def _candidates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``doc_id, leader``: for every sketch, and for every two neighbouring
    sketches, each document with the first of those that share them. Also the
    documents of every shared sketch but its leader: ``key, doc_id, n_words``.

    The order is one hash of the id, so the documents of a large group mostly
    meet the same leader, however many sketches they share.
    """
    rank = F.struct(F.xxhash64("doc_id").alias("rank"), F.col("doc_id").alias("leader"))
    following = F.get("keys", (F.col("place") + 1) % F.size("keys"))
    keyed = sketches.select("doc_id", "n_words", "keys", F.posexplode("keys").alias("place", "key")).select(
        "doc_id", "n_words", "key", following.alias("next_key")
    )
    keyed = materialize(keyed, "sketch_keys")
    first = lambda rows, by: rows.groupBy(*by).agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(first(keyed, ["key"]).select("key", F.col("first.leader").alias("leader")), "key")
    shared = materialize(shared, "shared_keys")
    both = ["key", "next_key"]
    closer = shared.drop("leader").join(first(shared, both).select(*both, F.col("first.leader").alias("leader")), both)
    pairs = shared.select("doc_id", "leader").union(closer.select("doc_id", "leader"))
    members = shared.where("doc_id != leader").select("key", "doc_id", "n_words")
    return pairs.where("doc_id != leader").distinct(), members


def _verified(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose alignment reaches ``threshold``."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch.column(c) for c in ("words", "leader_words"))
            good = [
                similar(np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4"), threshold)
                for a, b in zip(*sides)
            ]
            yield batch.select(["doc_id", "leader"]).filter(pa.array(good, pa.bool_()))

    texts, leaders = sketches.select("doc_id", "words"), pairs.select("leader").distinct()
    if pairs.count() <= BROADCAST_PAIRS:
        pairs, leaders = F.broadcast(pairs), F.broadcast(leaders)
    leader_texts = texts.withColumnsRenamed({"doc_id": "leader", "words": "leader_words"}).join(leaders, "leader")
    return texts.join(pairs, "doc_id").join(leader_texts, "leader").select(
        "doc_id", "leader", "words", "leader_words"
    ).mapInArrow(aligned, "doc_id bigint, leader bigint")


def _promising(members: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``doc_id, leader`` of each sketch's members and leaders that are in
    different components and have enough words in common to reach ``threshold``.

    ``members`` has ``key, doc_id, component, leads`` and the numbers of blocks that
    its sketch's members and leaders are dealt into. Whole blocks meet, not texts.
    """

    def blocks(rows: DataFrame, deal: str, name: str) -> DataFrame:
        texts = F.collect_list(F.struct("doc_id", "component", "words")).alias(name)
        return rows.groupBy("key", F.pmod(F.xxhash64("doc_id"), deal).alias("block")).agg(texts).drop("block")

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [batch.column(side)[row].values for side in ("texts", "leaders")]
                (ids, leaders), (own, others) = (
                    [side.field(k).to_numpy() for side in sides] for k in ("doc_id", "component")
                )
                texts, leading = ([np.frombuffer(w.as_buffer(), "<u4") for w in side.field("words")] for side in sides)
                sizes = np.array([len(t) for t in texts])[:, None]
                longest = np.maximum(sizes, [len(t) for t in leading])
                most = ((1 - threshold) * longest + 1e-9).astype(np.int64)
                good = (longest - common_words(texts, leading) <= most) & (own[:, None] != others)
                a, b = np.nonzero(good)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids[a]), "leader": pa.array(leaders[b])})

    worded = members.join(sketched.select("doc_id", "words"), "doc_id")
    texts = blocks(worded, "n_blocks", "texts")
    leaders = blocks(worded.where("leads"), "n_leading_blocks", "leaders")
    return texts.join(leaders, "key").select("texts", "leaders").mapInArrow(promising, "doc_id bigint, leader bigint")


def _classes(distinct: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """``node, component`` for every document of ``distinct`` that is linked.

    In each round, some documents of every sketch that still spans several
    components meet all those of its other components, and then leave it: they
    have nobody left to meet. A sketch is done when one component is left in it,
    at the latest when all its documents have led.
    """
    pairs, members = _candidates(distinct)
    ordered = [F.least("doc_id", "leader").alias("low"), F.greatest("doc_id", "leader").alias("high")]
    pairs = materialize(pairs, "candidate_pairs")
    compared = pairs.select(*ordered)
    classes = connected_components(materialize(_verified(pairs, sketched, threshold), "duplicate_links"))
    n_leaders = LEADERS
    while True:
        members = members.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        members = members.withColumn("component", F.coalesce("component", "doc_id"))
        spans = members.groupBy("key").agg(
            F.count("*").alias("n"),
            F.sum("n_words").alias("words"),
            F.min("component").alias("least"),
            F.max("component").alias("most"),
        )
        blocks = F.ceil(F.col("words") / BLOCK_WORDS).alias("n_blocks")
        leading = F.ceil(F.col("words") * F.least(F.lit(1.0), n_leaders / F.col("n")) / BLOCK_WORDS)
        # A document's draw is the same in all its sketches, so that they share leaders.
        draw = F.pmod(F.xxhash64("doc_id", F.lit(n_leaders)), F.lit(1 << 20))
        members = members.join(spans.where("least < most").select("key", "n", blocks, leading.alias("n_leading_blocks")), "key")
        members = materialize(members.withColumn("leads", draw * F.col("n") < n_leaders << 20).drop("n"), "open_sketches")
        if members.isEmpty():
            return classes
        pairs = _promising(members, sketched, threshold)
        pairs = pairs.select("doc_id", "leader", *ordered).dropDuplicates(["low", "high"])
        pairs = materialize(pairs.join(compared, ["low", "high"], "left_anti").select("doc_id", "leader"), "candidate_pairs")
        compared = compared.union(pairs.select(*ordered))
        links = materialize(_verified(pairs, sketched, threshold), "duplicate_links")
        if not links.isEmpty():
            classes = connected_components(classes.select("node", "component").union(links))
        members = members.where("not leads").select("key", "doc_id", "n_words")
        n_leaders *= MORE_LEADERS


def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, sketch_runs: int = 6, n_sketches: int = 32
) -> DataFrame:
    """One row per document of ``docs`` (columns ``doc_id``, ``text``):
    ``class_id``, the smallest id that it reaches by links, and ``kept``,
    whether that is its own.

    Two documents are linked if their texts are equal or at least ``threshold``
    of the longer one's words stay unedited. Equal texts are compared as one.
    Null texts and texts without a word are linked with nothing.

    A sketch holds ``sketch_runs`` runs of five words. The more it holds, the fewer
    texts share one that have only a passage in common. Two texts that share 80% of
    their runs then need more sketches to meet: with 6 runs and 32 sketches, they
    miss each other in all of them once in 15,000 times.
    """
    hashes = [F.xxhash64(F.lit(seed), "text").alias(f"hash_{seed}") for seed in (1, 2)]
    keyed = docs.select("doc_id", *hashes, "text")
    copies = keyed.groupBy("hash_1", "hash_2").agg(F.min("doc_id").alias("first_id"))
    copies = materialize(copies, "distinct_texts")
    sketched = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _sketched(batches, sketch_runs, n_sketches), "doc_id bigint, keys array<bigint>, words binary"
    )
    sketched = materialize(sketched, "order_sketches")
    alone = copies.select(F.col("first_id").alias("doc_id"))
    n_words = (F.octet_length("words") / 4).cast("int").alias("n_words")
    distinct = sketched.select("doc_id", "keys", n_words).join(alone, "doc_id", "left_semi")
    classes = _classes(distinct, sketched, threshold)
    worded = keyed.select("doc_id", "hash_1", "hash_2", F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("worded"))
    return (
        worded.join(copies, ["hash_1", "hash_2"])
        .join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "doc_id",
            F.when(F.col("worded"), F.coalesce("component", "first_id")).otherwise(F.col("doc_id")).alias("class_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicate_classes(documents(spark, data_dir))
