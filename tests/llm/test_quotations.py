from tabweave.llm.quotations import link_quotations


def test_replies_find_what_they_quote(spark):
    # made-up mail texts
    rows = [
        (1, "user", "How do I sort a list?\nIt holds names.", "x"),
        (2, "assistant", "> How do I sort a list?\n> It holds names.\nCall sort on it.", "x"),
        (3, "user", "On Monday, B wrote:\n> > how do I   sort a list?\n> Call sort on it.\n\nThat works, thanks.", "x"),
        (4, "user", ">> Call sort on it.\n> A message that is lost.\nAnd backwards?", "x"),
        (5, "assistant", "> It holds names.\nThen mind the letter case. 1 > 0.", "x"),
        (6, "user", "Something else", "x"), (7, "user", None, "x"), (8, "user", "", "x"), (None, "user", "> Something else", "x"),
        (9, "user", "> Something else\n" + "> more\n" * 20_000 + "long", "x"), (9, "user", "> Something else\nlong", "x"),
        (10, "user", "> quotes itself\nquotes itself", "x"),
    ]
    table = spark.createDataFrame(rows, "message_id long, role string, text string, turn string")
    found = link_quotations(table).collect()
    assert len(found) == len(rows)
    links = {r.message_id: (r.conversation_id, r.turn, r.parent_id) for r in found}
    assert links == {1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 2, 2), 5: (1, 1, 1), 6: (6, 0, None), 7: (7, 0, None),
                     8: (8, 0, None), None: (None, 0, None), 9: (6, 1, 6), 10: (10, 0, None)}
    texts = {r.message_id: r.text for r in found}
    assert texts[3] == "That works, thanks." and texts[5] == "Then mind the letter case. 1 > 0." and texts[9] == "long"
    assert link_quotations(table.limit(0)).count() == 0


def test_repeated_passage_leads_to_its_latest_sayer(spark):
    # made-up chat texts; every third message says or quotes the same words
    rows = [(1, "Tea or coffee?"), (2, "> Tea or coffee?\nYes, please."), (3, "> Yes, please.\nWhich one?"), (4, "> Which one?\nYes, please."),
            (5, "> yes,  please.\nThat is no answer.")]
    rows += [(i, "> Yes, please.\nYes, please." if i % 3 == 0 else f"Number {i}") for i in range(6, 400)]
    found = {r.message_id: r.parent_id for r in link_quotations(
        spark.createDataFrame([(i, "user", text) for i, text in rows], "message_id long, role string, text string")).collect()}
    assert [found[i] for i in range(1, 7)] == [None, 1, 2, 3, 4, 4]
    assert all(found[i] == (i - 3 if i % 3 == 0 else None) for i in range(7, 400))
