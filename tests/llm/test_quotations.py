"""Conversations rebuilt from quotations; the messages are made up."""

from loanbook.llm.quotations import link_conversations


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, "Shall we meet?\nMonday would suit me."), (2, "On Sunday A wrote:\n> Shall we meet?\n> Monday would\n> suit me.\n\nYes."),
        (3, "> > Shall we meet?\n> > Monday would suit me.\n> Yes.\nFine, at noon."), (4, ">> Yes.\n> fine,   AT noon.\nGood."),
        (5, "> never written by anyone\nHello"), (6, None), (7, ""), (7, ""), (None, "> Yes.\nx"), (8, "> > Yes.\n> unknown words\nSee above."),
        (9, "> " + "long passage " * 20_000 + "\nok"), (10, "Shall we meet?\nMonday would suit me."),
        (11, "> Shall we meet? Monday would suit me.\n\n> Good.\nBoth quoted")]
    messages = spark.createDataFrame(rows, "message_id long, text string").selectExpr("*", "0 as level", "1 as root").repartition(4)
    found = link_conversations(messages).collect()
    by_id = {r.message_id: (r.conversation_id, r.parent_id, r.level, r.text) for r in found}
    assert by_id[2] == (1, 1, 1, "Yes.") and by_id[3] == (1, 2, 2, "Fine, at noon.") and by_id[4] == (1, 3, 3, "Good.")
    assert by_id[5] == (5, None, 0, "Hello") and by_id[6] == (6, None, 0, None) and by_id[7] == (7, None, 0, "")
    assert by_id[8] == (1, 2, 2, "See above.") and by_id[9] == (9, None, 0, "ok") and by_id[10][0] == 10 and by_id[11][1] == 1
    assert by_id[None] == (None, None, 0, "x") and len(found) == len(rows)
    order = [r.message_id for r in found if r.conversation_id == 1]
    assert all(order.index(r.parent_id) < order.index(r.message_id) for r in found if r.parent_id)
    assert link_conversations(messages.limit(0)).count() == 0


def test_a_long_chain_has_one_conversation(spark):
    rows = [(i, (f"> message number {i - 1}\n" if i else "") + f"message number {i}") for i in range(70)]
    found = link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r.message_id, r.conversation_id, r.level) for r in found] == [(i, 0, i) for i in range(70)]


def test_replies_to_a_common_text_stay_in_their_conversation(spark):
    rows = [(1, "First topic"), (2, "> First topic\nThanks"), (3, "Second topic"), (4, "> Second topic\nThanks"), (5, "> > First topic\n> Thanks\nWelcome"),
            (6, "> > Second topic\n> Thanks\nAny time"), (7, "> Thanks\nNo problem")]
    rows += [row for i in range(100, 700, 2) for row in ((i, "Hello"), (i + 1, f"> Hello\nanswer {i}"))]
    found = {r.message_id: (r.conversation_id, r.parent_id) for r in
             link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [found[i] for i in range(1, 8)] == [(1, None), (1, 1), (3, None), (3, 3), (1, 2), (3, 4), (3, 4)]
    assert all(found[i + 1] == (i, i) for i in range(100, 700, 2))
