"""Repairing conversations so that user and assistant take turns.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn; an empty one is sound too. Each turn is kept, given another role
or deleted, and empty turns are inserted, at the least total cost. The initials
of the edits (``D``elete, ``I``nsert, ``K``eep, ``R``erole) are the
conversation's audit, and the first audit in ASCII order wins among the cheapest.

1. A node is a place in the conversation and the role of the turn before it. The
   cost from every node to the end is found from the end backwards, for many
   conversations at once.
2. The edits that keep to the least cost lead from node to node. Nodes are ranked
   by their audits' first letter, then the first two, four, and so on: a rank
   and that of the node so many letters ahead give the rank for twice the length.
3. From the ranks follows each node's first edit. The audit is read by jumps of
   one, two, four and more edits.

An audit is one value of the result and has a letter for each turn, so a task
holds a few bytes for each turn of a conversation. Texts are only streamed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.llm.streams import starts_of_groups, whole_groups

SPACES = "\t\n\x0b\f\r\x20"
#: Roles by the code of their initial; 0 is any other. A node's state is the code of the role before it.
ROLES = ["", "system", "user", "assistant"]
#: The role that must follow each state, where it isn't a first system turn.
NEXT = np.array([2, 2, 3, 2])
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
INSERT_COST, DELETE_COST, REROLE_COST, TRUNCATED_COST = 2, 3, 2, 1
NEVER = 1 << 40
#: Stands for a null conversation id while rows are sorted and cut.
NO_ID = -(2**63)
MARKS_AT_ONCE = 1 << 16
AUDITS = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)


def _edit_costs(after: np.ndarray, role: np.ndarray, gone: np.ndarray, truncated: np.ndarray) -> np.ndarray:
    """Cost of deleting, keeping and rerolling each turn, by state (rows x states x 4 edits).
    ``after`` is the cost from the next place on."""
    rows = np.arange(len(role))[:, None]
    extra = np.where(gone, NEVER, TRUNCATED_COST * truncated)[:, None]
    fits = (role[:, None] == NEXT) | ((role[:, None] == 1) & (np.arange(4) == 0))
    costs = np.full((len(role), 4, 4), NEVER)
    costs[:, :, DELETE] = DELETE_COST + after
    costs[:, :, KEEP] = np.where(fits, extra + after[rows, role[:, None]], NEVER)
    costs[:, :, REROLE] = REROLE_COST + extra + after[:, NEXT]
    return costs


def cheapest_audits(
    lengths: np.ndarray, role: np.ndarray, gone: np.ndarray, truncated: np.ndarray
) -> tuple[np.ndarray, list[str]]:
    """Least cost and audit of conversations of ``lengths`` turns each, whose turns follow each other.

    ``role`` holds codes of :data:`ROLES`; turns that are ``gone`` must be deleted."""
    turn_end = np.cumsum(lengths)
    end = turn_end + np.arange(len(lengths))  # each conversation has one more place than turns
    places = int(end[-1]) + 1
    cost = np.full((places, 4), NEVER)
    cost[end] = [0, 2 * INSERT_COST, INSERT_COST, 0]
    longest = np.argsort(-lengths, kind="stable")
    for back in range(1, int(lengths.max(initial=0)) + 1):
        longest = longest[: np.searchsorted(-lengths[longest], -back, side="right")]
        turn, place = turn_end[longest] - back, end[longest] - back
        own = _edit_costs(cost[place + 1], role[turn], gone[turn], truncated[turn]).min(axis=2)
        for _ in range(3):
            own = np.minimum(own, INSERT_COST + own[:, NEXT])
        cost[place] = own

    # Edits that keep to the least cost, and the nodes they lead to.
    is_turn = np.ones(places, dtype=bool)
    is_turn[end] = False
    place = np.flatnonzero(is_turn)
    edits = np.full((places, 4, 4), NEVER)
    edits[place] = _edit_costs(cost[place + 1], role, gone, truncated)
    edits[:, :, INSERT] = INSERT_COST + cost[:, NEXT]
    cheapest = (edits == cost[:, :, None]).reshape(-1, 4)
    node = np.arange(places * 4).reshape(places, 4)
    leads = np.repeat(node[:, :, None], 4, axis=2)
    leads[:, :, INSERT] = node[:, NEXT]
    leads[place, :, DELETE] = node[place + 1]
    leads[place, :, REROLE] = node[place + 1][:, NEXT]
    leads[place, :, KEEP] = node[place + 1, role][:, None]
    leads = leads.reshape(-1, 4)

    # Edits of one node have different letters, so the first letter tells where to look further.
    node = node.ravel()
    first = np.where(cheapest.any(axis=1), cheapest.argmax(axis=1), -1)
    ahead = np.where(first < 0, node, leads[node, first])
    rank, steps = first + 1, (first >= 0).astype(np.int64)
    while (steps[ahead] > 0).any():
        rank = np.unique(rank * (len(node) + 1) + rank[ahead], return_inverse=True)[1]
        steps = steps + steps[ahead]
        ahead = ahead[ahead]
    letter = np.where(cheapest, np.arange(4) * (len(node) + 1) + rank[leads], NEVER).argmin(axis=1)

    start = (end - lengths) * 4
    count = steps[start]
    at = np.repeat(start, count)
    step = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    jump = np.where(first < 0, node, leads[node, letter])
    while step.any():
        at = np.where(step & 1, jump[at], at)
        step, jump = step >> 1, jump[jump]
    letters = np.frombuffer(EDITS.encode(), np.uint8)[letter[at]].tobytes().decode()
    ends = np.cumsum(count).tolist()
    return cost[end - lengths, 0], [letters[a:b] for a, b in zip([0, *ends], ends)]


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, ["conv_id"], lambda batch: batch.num_rows, MARKS_AT_ONCE):
        opens = starts_of_groups(rows, ["conv_id"])
        start = np.flatnonzero(opens)
        lengths = np.diff(np.append(start, len(rows)))
        role, blank, copy, cut_off = (rows.column(c).to_numpy() for c in ("initial", "blank", "copy", "cut_off"))
        copy, cut_off = copy & ~blank, cut_off & ~blank & ~copy

        turn = rows.column("turn")
        known = turn.is_valid().to_numpy()
        turn = turn.fill_null(0).to_numpy()
        new = known.copy()
        new[1:] &= opens[1:] | ~known[:-1] | (turn[1:] != turn[:-1])
        lowest = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), start)
        highest = np.maximum.reduceat(np.where(known, turn, np.iinfo(np.int64).min), start)
        distinct = np.add.reduceat(new.astype(np.int64), start)
        gaps = np.where(distinct > 0, highest - lowest + 1 - distinct, 0)

        pair = np.append(0, role[:-1] * 4 + role[1:])
        illegal = ~opens & ~np.isin(pair, [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2])
        cost, audit = cheapest_audits(lengths, role, blank | copy, cut_off)
        counts = [np.add.reduceat(x.astype(np.int64), start) for x in (blank, copy, cut_off, illegal)]
        columns = [rows.column("conv_id").to_numpy()[start], gaps, *counts, cost]
        names = [field.split()[0] for field in AUDITS.split(", ")]
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(audit)], names=names)


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), F.col("turn").cast("bigint"), role, text)


def _order() -> list:
    return [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id, turn, role, text``; a null role or text counts as one
    space, null turns come first, equal turns are ordered by role and text, and
    turns with a null ``conv_id`` form one conversation. Further columns are ignored.

    Each turn counts as its first fault: ``blank``, ``duplicate`` (role and text of
    an earlier turn) or ``truncated`` (does not end with ``.``, ``!`` or ``?``).
    ``gaps`` are missing turn numbers, ``illegal`` pairs of neighbours whose roles
    may not follow each other. Blank and duplicate turns are always deleted.
    An empty table gives no rows."""
    copies = F.row_number().over(_first_of_copies()) > 1
    ending = F.rtrim(F.col("text"), F.lit(SPACES))
    initial = F.left("role", F.lit(1))
    code = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    marks = (
        _turns(turns)
        .repartition("conv_id")
        .select("*", copies.alias("copy"))
        .sortWithinPartitions(*_order())
        .select(
            "conv_id",
            "turn",
            code.cast("bigint").alias("initial"),
            (ending == "").alias("blank"),
            "copy",
            (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
        )
    )
    return marks.mapInArrow(_audited, AUDITS).withColumn("conv_id", F.nullif("conv_id", F.lit(NO_ID)))


def _first_of_copies():
    return Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """Conversation, role and text of each turn after the edits. A conversation's
    row with its audit comes before those with its turns."""
    conversation, audit, at, state = None, "", 0, 0

    def inserted() -> Iterator[tuple[int, str, str]]:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            at, state = at + 1, int(NEXT[state])
            yield conversation, ROLES[state], ""

    for batch in batches:
        for conv_id, role, text, edits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
            if edits is not None:
                conversation, audit, at, state = conv_id, edits, 0, 0
                yield from inserted()
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                state = 1 if edit == "K" and role[:1] == "s" else int(NEXT[state])
                yield conv_id, role if edit == "K" else ROLES[state], text
            yield from inserted()


def _edited(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns behind their conversation's audit, one conversation after the other."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "bigint"), ("role", "string"), ("text", "string"))]
    head = audits.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), *nothing, "audit")
    rows = head.union(_turns(turns).withColumn("audit", F.lit(None).cast("string")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order()[1:])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` after the edits of ``audits``, numbered from 0."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, turn = [], None, 0
        for conv_id, role, text in _repaired(batches):
            turn = turn + 1 if conv_id == last else 0
            last = conv_id
            held.append({"conv_id": conv_id, "turn": turn, "role": role, "text": text})
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held)

    repaired = _edited(turns, audits).mapInArrow(rows, "conv_id bigint, turn bigint, role string, text string")
    return repaired.withColumn("conv_id", F.nullif("conv_id", F.lit(NO_ID)))


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each repaired conversation's lines ``role:text``;
    conversations of which no turn is left have no row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for conv_id, role, text in _repaired(batches):
            if conv_id == last:
                digest.update(f"\n{role}:{text}".encode())
                continue
            if last is not None:
                yield pa.RecordBatch.from_pydict({"conv_id": [last], "sha256": [digest.hexdigest()]})
            last, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
        if last is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": [last], "sha256": [digest.hexdigest()]})

    digests = _edited(turns, audits).mapInArrow(rows, "conv_id bigint, sha256 string")
    return digests.withColumn("conv_id", F.nullif("conv_id", F.lit(NO_ID)))
