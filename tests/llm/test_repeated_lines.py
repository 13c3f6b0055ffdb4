"""Deleted lines equal those that a plain search for repeated runs finds."""

from __future__ import annotations

import random

from cellsmith.llm.repeated_lines import delete_repeated_lines


def plain(docs: dict[int, str | None], least: int) -> dict[int, tuple[str | None, int]]:
    lines = {i: t.split("\n") for i, t in sorted(docs.items()) if t is not None}
    gone = {i: set() for i in docs}
    for length in range(1, 1 + max(map(len, lines.values()), default=0)):
        seen = set()
        for i, own in lines.items():
            for p in range(len(own) - length + 1):
                run = tuple(own[p : p + length])
                if run in seen and sum(map(len, run)) >= least:
                    gone[i].update(range(p, p + length))
                seen.add(run)
    return {i: (None, 0) if t is None else
            ("\n".join(x for p, x in enumerate(lines[i]) if p not in gone[i]), len(gone[i])) for i, t in docs.items()}


def test_equals_plain_search(spark):
    """Made-up documents over a few lines, so that runs of many lengths repeat."""
    rng = random.Random(5)
    vocabulary = ["a", "bb", "a long line of words", "", "x" * 9, "été", "dd dd"]
    docs = {i: "\n".join(rng.choices(vocabulary, k=rng.randrange(1, 30))) for i in range(40)}
    docs |= {40: None, 41: "", 42: docs[3], 43: docs[3], 44: docs[5] + "\nend", 45: "a\n" * 400}
    df = spark.createDataFrame([(i, t, 7) for i, t in docs.items()], "doc_id long, text string, n_lines int")
    for least in (0, 12, 40):
        rows = delete_repeated_lines(df, least).collect()
        assert {r.doc_id: (r.text, r.n_removed) for r in rows} == plain(docs, least)


def test_minimum_applies_to_the_whole_run(spark):
    """Made-up footers of 3 lines with 20 characters and of 7 with 12; one of 2 lines with 20 is too short."""
    footers = [[c * 20 for c in "abc"], [c * 12 for c in "defghij"], ["k" * 20, "l" * 20]]
    docs = [(10 * i + j, "\n".join([f"own {i} {j}", *lines])) for i, lines in enumerate(footers) for j in range(4)]
    rows = delete_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {
        10 * i + j: n if j else 0 for i, n in enumerate((3, 7, 0)) for j in range(4)}


def test_empty_and_unrepeated(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert delete_repeated_lines(empty).count() == 0
    one = spark.createDataFrame([(1, "only\nonce")], "doc_id long, text string")
    assert delete_repeated_lines(one).first().n_removed == 0
