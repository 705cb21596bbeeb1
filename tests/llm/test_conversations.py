"""Conversation repair against a search that keeps whole edit strings.  All
turns here are made up."""

from __future__ import annotations

import random
import time

import pytest

from areastats.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, code string, piece string"


def plain_edits(codes: bytes) -> tuple[int, str]:
    """Cheapest edits, first in the alphabet, with turns put in anywhere."""
    def put_in(ways):
        for _ in range(3):
            for state, (cost, audit) in list(ways.items()):
                to, way = c.NEXT[state], (cost + 2, audit + "I")
                ways[to] = min(ways.get(to, way), way)
        return ways

    ways = put_in({c.START: (0, "")})
    for code in codes:
        letter, fault, new = c.LETTERS[code // 4], code % 4, {}
        for state, (cost, audit) in ways.items():
            found = [(state, (cost + 3, audit + "D"))]
            if fault in (c.SOUND, c.TRUNCATED):
                cost += fault == c.TRUNCATED
                found.append((c.NEXT[state], (cost + 2, audit + "R")))
                if state in c.KEPT[letter]:
                    found.append((c.KEPT[letter][state], (cost, audit + "K")))
            for to, way in found:
                new[to] = min(new.get(to, way), way)
        ways = put_in(new)
    return min(way for state, way in ways.items() if state in (c.START, c.ASSISTANT))


def test_edits_equal_a_search_over_all_strings():
    pick = random.Random(3)
    for n in [*range(0, 9)] * 150 + [40, 200]:
        codes = bytes(pick.choice([pick.randrange(16), 4, 8]) for _ in range(n))
        assert c.cheapest_edits(codes) == plain_edits(codes)


def test_a_long_conversation_takes_time_in_proportion():
    codes = bytes([4, 8, 5, 15, 8]) * 40_000
    start = time.monotonic()
    cost, audit = c.cheapest_edits(codes)
    assert len(audit) - audit.count("I") == len(codes) and cost > 0
    assert time.monotonic() - start < 30


@pytest.mark.parametrize("piece", [2, 1 << 20])
def test_repaired_turns_follow_the_edits(spark, monkeypatch, piece):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "tool", "Hm."),
            (1, 4, "user", "More."), (2, None, None, None), (2, 5, "assistant", "Yes."), (None, 1, "user", "Alone!")]
    monkeypatch.setattr(c, "PIECE", piece)
    reports, repaired = c.repair(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA))
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert found == {1: (1, 0, 1, 0, 3, 7, "KKDRKI"), 2: (0, 1, 0, 0, 1, 5, "DIK"), None: (0, 0, 0, 0, 0, 2, "KI")}
    turns = [tuple(r) for r in repaired.collect()]
    assert [t[1:] for t in turns if t[0] == 1] == [
        (0, "K", "system", "Be kind."), (1, "K", "user", "Hello?"), (2, "R", "assistant", "Hm."),
        (4, "K", "user", "More."), (None, "I", "assistant", "")]
    assert [t[1:] for t in turns if t[0] == 2] == [(None, "I", "user", ""), (5, "K", "assistant", "Yes.")]
    assert c.transcript_digests(repaired).count() == 3


def test_no_turns_give_no_rows(spark):
    reports, repaired = c.repair(spark.createDataFrame([], SCHEMA))
    assert reports.count() == 0 and repaired.count() == 0 and c.transcript_digests(repaired).count() == 0
