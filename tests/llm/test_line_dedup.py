from ledgerhouse.llm import line_dedup

LONG = [f"Sentence number {i} is long enough to be removed when it repeats." for i in range(9)]


def test_patience_aligns_around_unique_lines():
    a, b = list("abcdxyz"), list("abQcdRyz")
    matches = line_dedup.patience_matches(a, b)
    assert [(a[i], b[j]) for i, j in matches] == [(x, x) for x in "abcdyz"]
    assert line_dedup.patience_matches(list("aab"), []) == []


def test_short_blocks_stay():
    assert line_dedup.repeated_positions([1, 2, 3], [1, 9, 2, 3], [30, 5, 30, 30], 40) == [2, 3]


def test_removes_what_an_earlier_document_holds(spark):
    docs = [
        (5, "\n".join(["new start", LONG[0], LONG[1], "new end"])),
        (1, "\n".join([LONG[0], LONG[1], LONG[2]])),
        (7, "\n".join(["  " + LONG[1] + "\t", "Yes.", LONG[7], LONG[7]])),
        (8, "Yes."),
        (9, LONG[0] + "\n" + LONG[1] + "\n" + LONG[2]),
        (10, None),
        (11, ""),
        (12, "\n".join([LONG[3], "", LONG[4]])),
        (13, "\n".join([LONG[3], "", "", LONG[4], "x"])),
    ]
    table = spark.createDataFrame([(i, t, "clash", 4) for i, t in docs], "doc_id long, text string, gone string, n_chars int")
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_dedup.without_repeated_lines(table).collect()}
    text = dict(docs)
    assert got == {
        1: (3, 0, text[1]),
        5: (4, 2, "new start\nnew end"),
        7: (4, 1, "\n".join(["Yes.", LONG[7], LONG[7]])),
        8: (1, 0, "Yes."),
        9: (3, 3, ""),
        10: (0, 0, None),
        11: (1, 0, ""),
        12: (3, 0, text[12]),
        13: (5, 2, "\n\nx"),
    }
    kept = line_dedup.drop_repeated_lines(spark, table)
    assert kept.schema == table.schema
    kept = {r.doc_id: r for r in kept.collect()}
    assert set(kept) == {1, 5, 7, 8, 10, 11, 12, 13}
    assert kept[5].text == "new start\nnew end" and kept[5].n_chars == 17 and kept[1].n_chars == 4


def test_removes_what_one_alignment_misses(spark):
    """Passages that moved, that a document holds twice, or whose short lines stand together only in a later holder."""
    docs = [
        (1, [LONG[0], LONG[1], "x", LONG[0], "first short line of two", "y", LONG[2]]),
        (2, ["second short line of two", "z", "first short line of two", "second short line of two"]),
        (3, ["p", LONG[0], "q", LONG[0], "r"]),
        (4, [LONG[2], "s", LONG[1], "t", LONG[0]]),
        (5, ["second short line of two", "u", "first short line of two", "", "second short line of two", "Yes."]),
        (6, ["first short line of two", "v", "second short line of two"]),
    ]
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in docs], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.without_repeated_lines(table).collect()}
    assert got == dict(docs) | {3: ["p", "q", "r"], 4: ["s", "t"], 5: ["second short line of two", "u", "", "Yes."]}


def test_very_common_line(spark):
    """One line in every document leaves only in the first."""
    table = spark.range(3000).selectExpr("id AS doc_id", f"concat('{LONG[5]}', '\n', id) AS text")
    got = line_dedup.without_repeated_lines(table).where("n_removed = 1").count()
    assert got == 2999


def test_empty_table(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
