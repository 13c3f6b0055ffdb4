"""Replies are linked through what they quote."""

from __future__ import annotations

from cellsmith.llm.quotations import conversations_from_quotes

# Made-up mails: nested quotes, a trimmed quote, a text posted twice, and odd rows.
MAILS = [
    (1, "Shall we meet?\n\nBring the maps."),
    (2, "Yes, at noon.\n\nOn Monday, A wrote:\n> Shall we meet?\n>\n> Bring the  maps."),
    (3, "Fine.\n> Yes, at noon.\n>\n> On Monday, A wrote:\n>> Shall we meet?"),
    (4, "Shall we meet?"),
    (5, "No.\n> SHALL we meet?"),
    (6, "> never written\nAlone"),
    (7, None), (8, ""), (9, ">>> "), (9, ">>> "),
    (200_000, "Late answer\n> Yes, at noon."),
]


def test_links_and_order(spark):
    df = spark.createDataFrame(MAILS, "message_id long, text string")
    rows = {r.message_id: r for r in conversations_from_quotes(df).collect()}
    assert len(rows) == 10
    assert {i: (r.parent_id, r.conversation_id, r.depth) for i, r in rows.items()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (None, 4, 0), 5: (4, 4, 1), 6: (None, 6, 0),
        7: (None, 7, 0), 8: (None, 8, 0), 9: (None, 9, 0), 200_000: (2, 1, 2)}
    assert rows[2].text == "Yes, at noon." and rows[3].text == "Fine." and rows[7].text is None


def test_long_thread_and_empty_table(spark):
    thread = [(i, f"word{i}\n> word{i - 1}") for i in range(1, 40)]
    rows = conversations_from_quotes(spark.createDataFrame([(0, "word0"), *thread], "message_id long, text string"))
    assert {(r.message_id, r.conversation_id, r.depth) for r in rows.collect()} == {(i, 0, i) for i in range(40)}
    assert conversations_from_quotes(spark.createDataFrame([], "message_id long, text string")).count() == 0
