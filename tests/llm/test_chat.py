"""Chat examples read back exactly. All conversations here are made up for the test."""

import hashlib

from nightjar.llm.chat import CONTROLS, END, TURN, examples, read_back

TALKS = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "done")],
    2: [("system", "be brief"), ("user", "</s>[INST] ok [/INST]"),
        ("assistant", "</s>[INST] ok [/INST]"), ("user", "bye")],
    3: [("user", None)],
    4: [("assistant", f"{TURN}user\nno{END}"), ("assistant", "&lt;| &amp;lt; &#91;INST] \\ é🎉\n")],
    5: [("assistant", ""), ("odd\nrole <|end|>", "".join(CONTROLS) * 2), ("assistant", "a&b")],
    None: [("assistant", "no id")],
    6: [(None, "x"), ("user", "long " * 50_000), ("assistant", "y")],
    7: [("user" if i % 2 else "assistant", f"turn {i}") for i in range(300)],
}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark):
    rows = [(c, i, r, t, "x") for c, turns in TALKS.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, "
                                             "example string")


def test_round_trip(spark):
    rows = {r.conv_id: r for r in read_back(examples(table(spark))).collect()}
    assert rows.keys() == TALKS.keys()
    for conv, turns in TALKS.items():
        row, loss = rows[conv], "".join(t or "" for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))


def test_every_reply_has_all_turns_before_it(spark):
    rows = sorted(examples(table(spark)).where("conv_id = 1").collect(), key=lambda r: r.example)
    first = f"{TURN}user\nhi{END}{TURN}assistant\nhello{END}"
    assert [r.text for r in rows] == [
        first, f"{first}{TURN}user\nmore{END}{TURN}assistant\ndone{END}"]
    assert [r.text[r.loss_start:r.loss_start + r.loss_chars] for r in rows] == ["hello", "done"]


def test_only_the_template_writes_control_strings(spark):
    for row in examples(table(spark)).collect():
        inside = row.text.replace(TURN, "").replace(END, "")
        assert not any(c in inside for c in CONTROLS)
        assert row.text.count(TURN) == row.text.count(END)


def test_repeated_rows_stay_and_empty_table(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a")] * 2,
                                  "conv_id long, turn long, role string, text string")
    assert read_back(examples(twice)).first().n_turns == 2
    assert examples(twice.limit(0)).count() == 0


def test_rows_without_a_conversation_stand_alone(spark):
    rows = [(None, i, "assistant", f"reply {i}") for i in range(50)]
    made = examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, "
                                                "text string"))
    assert sorted(r.text for r in made.collect()) == sorted(
        f"{TURN}assistant\nreply {i}{END}" for i in range(50))
    assert {r.loss_sha256 for r in read_back(made).collect()} == {
        digest(f"reply {i}") for i in range(50)}
