"""Conversation repair against a search through all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cellpulse.llm.conversations import audit_conversations, cheapest_audits, repaired_digests, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least cost and first audit, by trying edits in order of cost. A turn is its initial, gone, truncated."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(waiting)
        short = roles if len(roles) < 3 else roles[:1].replace("u", "") + roles[len(roles) - 2 + (len(roles[roles.find("u") :]) % 2) :]
        if (at, roles) in seen or not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        seen.add((at, roles))
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        for role in "ua":
            if len(roles) <= len(turns) + 2:
                heapq.heappush(waiting, (cost + 2, audit + "I", at, roles + role))
        if at < len(turns):
            initial, gone, truncated = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, roles))
            if not gone:
                heapq.heappush(waiting, (cost + truncated, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 2 + truncated, audit + "R", at + 1, roles + role))


def test_audits_equal_a_search_through_all_edits():
    rng = random.Random(2)
    found = []
    for _ in range(400):
        found.append([(rng.choice("suuaax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(1, 7))])
    flat = [turn for turns in found for turn in turns]
    lengths = np.array([len(turns) for turns in found])
    role = np.array(["xsua".index(initial) for initial, *_ in flat])
    gone, truncated = (np.array([turn[k] for turn in flat]) for k in (1, 2))
    cost, audits = cheapest_audits(lengths, role, gone, truncated & ~gone)
    want = [cheapest([(i, g, t and not g) for i, g, t in turns]) for turns in found]
    assert list(zip(cost.tolist(), audits)) == want


def test_a_very_long_conversation():
    n = 30_000
    role = np.tile([2, 3], n // 2)
    role[1001] = 2
    cost, (audit,) = cheapest_audits(np.array([n]), role, np.zeros(n, bool), np.zeros(n, bool))
    assert cost.tolist() == [2] and audit == "K" * 1001 + "R" + "K" * (n - 1002)


ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello?"),
    (1, 4, "user", "Hello again"),
    (1, 4, "user", "Hello again"),
    (1, 5, "assistant", " \n"),
    (2, None, None, None),
    (2, 3, "assistant", "Yes!\n"),
    (None, None, "user", "No id."),
    (None, 7, "assistant", "None here either."),
]


def test_odd_conversations(spark):
    turns = spark.createDataFrame([(*row, "kept out") for row in ROWS], "conv_id bigint, turn bigint, role string, text string, audit string")
    audits = audit_conversations(turns)
    assert {tuple(r) for r in audits.collect()} == {
        (1, 2, 1, 1, 1, 2, 9, "KKRDD"),
        (2, 0, 1, 0, 0, 1, 5, "DIK"),
        (None, 0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = defaultdict(list)
    for row in sorted(repaired_turns(turns, audits).collect(), key=lambda r: (r.conv_id or 0, r.turn)):
        repaired[row.conv_id].append(f"{row.role}:{row.text}")
    assert repaired == {
        1: ["system:Be kind.", "user:Hello?", "assistant:Hello again"],
        2: ["user:", "assistant:Yes!\n"],
        None: ["user:No id.", "assistant:None here either."],
    }
    digests = {r.conv_id: r.sha256 for r in repaired_digests(turns, audits).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in repaired.items()}
    assert audit_conversations(turns.where("turn > 99")).count() == 0
