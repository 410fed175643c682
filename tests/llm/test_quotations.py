from spendlens.llm.quotations import conversations, linked_replies


def test_replies_follow_their_quotes(spark):
    # Made-up messages; "thanks" is a line that several of them share.
    rows = [
        ("a", 1, "where is the key?\nthanks"),
        ("b", 2, "> where is the key?\n> thanks\nunder the mat"),
        ("c", 3, "> > where is the key?\n> under the  MAT\nfound it"),
        ("d", 4, "> where is the key?\nask bob\nthanks"),
        ("e", 5, "> never written here\nhello"),
        ("f", 6, None),
        ("a", 9, "a repeated id"),
    ]
    got = {r.message_id: r for r in conversations(spark.createDataFrame(rows, "message_id string, sent_at int, text string")).collect()}
    assert {k: (r.conversation_id, r.parent_id, r.depth, r.position) for k, r in got.items()} == {
        "a": ("a", None, 0, 0),
        "b": ("a", "a", 1, 1),
        "d": ("a", "a", 1, 2),
        "c": ("a", "b", 2, 3),
        "e": ("e", None, 0, 0),
        "f": ("f", None, 0, 0),
    }
    assert got["c"].text == "found it" and got["f"].text == ""


def test_replies_to_repeated_texts_stay_in_their_thread(spark):
    # Made-up messages: two threads run at the same time and share their texts; "n" quotes a blank reply.
    rows = [
        ("a", 1, "is the printer broken?"),
        ("k", 2, "is the lift broken?"),
        ("b", 3, "> is the printer broken?\nyes, since monday\nsorry"),
        ("l", 4, "> is the lift broken?\nyes, since monday\nsorry"),
        ("c", 5, "> > is the printer broken?\n> yes, since monday\n> sorry\nthanks"),
        ("m", 6, "> > is the lift broken?\n> yes, since monday\nwho repairs it?"),
        ("p", 7, "yes, since monday"),
        ("q", 8, "> yes, since monday\n> sorry\nok"),
        ("r", 9, "> yes, since monday\nreally?"),
        ("s", 10, "> who repairs it?"),
        ("n", 11, "> > who repairs it?\nyour reply is blank"),
    ]
    got = conversations(spark.createDataFrame(rows, "message_id string, sent_at int, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {
        "a": None, "k": None, "b": "a", "l": "k", "c": "b", "m": "l", "p": None, "q": "l", "r": "p", "s": "m", "n": "s",
    }


def test_a_text_that_most_messages_share_finds_the_latest(spark):
    # Made-up messages: one text is written and quoted so often that several tasks share it.
    rows = [(f"{i:05d}", i, "> good morning\nwell" if i % 3 == 2 else "good morning") for i in range(6000)]
    frame = spark.createDataFrame(rows, "message_id string, sent_at int, text string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.message_id: r.parent_id for r in linked_replies(frame).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {m: f"{i - 1:05d}" if i % 3 == 2 else None for m, i, _ in rows}
