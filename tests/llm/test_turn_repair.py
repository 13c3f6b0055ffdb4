"""Repairs of small conversations, by hand and against trying every edit."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from cellsmith.llm import turn_repair
from cellsmith.llm.turn_repair import _parse_codes, cheapest, repair_conversations

SOUND = {""} | {s + "ua" * n for s in ("", "s") for n in range(1, 6)}


def plain(codes: str) -> tuple[int, str]:
    """The least cost and audit over all ways to turn the codes into a sound conversation."""
    found = []
    for sound in SOUND:
        ways = {(0, "", 0)}  # cost, audit, and how much of the sound conversation is made
        for code in codes:
            ways = {(cost + 2 * (to - at), audit + "I" * (to - at), to) for cost, audit, at in ways
                    for to in range(at, len(sound) + 1) if "s" not in sound[at:to]}
            new = {(cost + 3, audit + "D", at) for cost, audit, at in ways}
            for cost, audit, at in ways:
                if code == "-" or at == len(sound):
                    continue
                cost += code in "SUA!"
                if sound[at] == code.lower():
                    new.add((cost, audit + "K", at + 1))
                if sound[at] != "s":
                    new.add((cost + 2, audit + "R", at + 1))
            ways = new
        found += [(cost + 2 * (len(sound) - at), audit + "I" * (len(sound) - at))
                  for cost, audit, at in ways if "s" not in sound[at:]]
    return min(found)


@settings(max_examples=60, deadline=None)
@given(st.text("suaSUA?!-", max_size=4))
def test_every_edit(codes):
    assert cheapest(_parse_codes(codes)) == plain(codes)


def rows(spark, turns):
    return spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")


def test_hand_worked(spark):
    """Made-up turns with one fault of each kind."""
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 3, "user", "cut"),
             (2, 0, "user", " "), (2, 1, None, "A."), (2, 1, None, "A."), (2, None, "assistant", None),
             (3, 0, "system", "Be."), (3, 1, "assistant", "B.")]
    found, repaired = repair_conversations(rows(spark, turns))
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (1, 0, 0, 1, 0, 3, "KKD"),
                   2: (0, 2, 1, 0, 2, 12, "DDDD"),
                   3: (0, 0, 0, 0, 1, 2, "KIK")}
    lines = {(r.conv_id, r.place): (r.role, r.text) for r in repaired.collect()}
    assert lines == {(1, 0): ("user", "Hi."), (1, 1): ("assistant", "Yes?"),
                     (3, 0): ("system", "Be."), (3, 1): ("user", ""), (3, 2): ("assistant", "B.")}


def test_long_conversation_in_blocks(spark, monkeypatch):
    """A made-up conversation gives the same repair however it is cut."""
    turns = [(7, i * 3 % 101, "user" if i % 3 else "assistant", f"Turn {i % 80}" + "." * (i % 4 > 0)) for i in range(101)]
    seen = []
    for size in (1024, 7, 1):
        monkeypatch.setattr(turn_repair, "BLOCK_TURNS", size)
        found, repaired = repair_conversations(rows(spark, turns))
        order = repaired.orderBy("block", "place").collect()
        seen.append((found.collect(), [(r.role, r.text) for r in order]))
    assert seen[0] == seen[1] == seen[2]


def test_no_turns_and_further_columns(spark):
    found, repaired = repair_conversations(rows(spark, []))
    assert found.count() == repaired.count() == 0
    more = rows(spark, [(1, 0, "user", "Hi.")]).selectExpr("*", "1 as block", "2 as cost")
    assert repair_conversations(more)[0].first().audit == "KI"
