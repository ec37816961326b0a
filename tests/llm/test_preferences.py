"""Preference pairs from made-up chats."""

from __future__ import annotations

from quire.llm.preferences import format_preferences, rendered

SCHEMA = "pair_id long, is_chosen boolean, turn int, role string, text string"


def _rows(pair: int, chosen: list[tuple[str, str]], rejected: list[tuple[str, str]]):
    for side, turns in ((True, chosen), (False, rejected)):
        yield from ((pair, side, n, role, text) for n, (role, text) in enumerate(turns))


def _formatted(spark, rows):
    found = format_preferences(spark.createDataFrame(list(rows), SCHEMA))
    return {row["pair"]: row for row in found.select("*", rendered("chosen").alias("good"), rendered("rejected").alias("bad")).collect()}


def test_common_turns_are_the_prompt(spark):
    start = [("system", "Be brief."), ("user", "Which is the largest planet?")]
    good = [("assistant", "Jupiter."), ("user", "Thanks"), ("assistant", "Any time.")]
    bad = [("assistant", "The sun.")]
    rows = [*_rows(1, start + good, start + bad), *_rows(2, start + good, start + good), *_rows(3, start, start + bad), *_rows(4, good, bad)]
    found = _formatted(spark, rows)
    prompt = "<|system|>\nBe brief.<|end|>\n<|user|>\nWhich is the largest planet?<|end|>\n"
    assert found[1]["prompt"] == prompt and found[1]["n_common_turns"] == 2
    assert found[1]["bad"] == "<|assistant|>\nThe sun.<|end|>\n"
    assert [s["text"] for s in found[1]["chosen"] if s["learned"]] == ["Jupiter.<|end|>\n", "Any time.<|end|>\n"]
    assert found[2]["n_common_turns"] == 5 and found[2]["chosen"] == found[2]["rejected"] == []
    assert found[3]["prompt"] == prompt and found[3]["good"] == "" and found[3]["bad"]
    assert found[4]["prompt"] == "" and found[4]["good"].startswith("<|assistant|>\nJupiter.")


def test_odd_rows(spark):
    rows = [
        (1, True, 0, None, None), (1, False, 0, "user", ""), (1, True, 3, "assistant", "late"), (1, True, 3, "assistant", "late"),
        (None, True, 0, "user", "x"), (2, None, 0, "user", "x"), (2, True, None, "user", "x"), (3, False, 0, "user", "only rejected"),
    ]
    found = _formatted(spark, rows)
    assert set(found) == {1, 3}
    assert found[1]["prompt"] == "<|user|>\n<|end|>\n" and found[1]["good"] == "<|assistant|>\nlate<|end|>\n" and found[1]["bad"] == ""
    assert found[3]["prompt"] == "" and found[3]["chosen"] == []
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_different_messages_of_one_turn_all_stay(spark):
    # Made-up turns: the second has two messages on one side.
    rows = [
        (1, True, 0, "user", "Hello"), (1, False, 0, "user", "Hello"),
        (1, True, 1, "assistant", "one"), (1, True, 1, "assistant", "two"), (1, True, 1, "assistant", "two"),
        (1, False, 1, "assistant", "one"),
    ]
    found = _formatted(spark, rows)[1]
    assert found["good"] == "<|assistant|>\none<|end|>\n<|assistant|>\ntwo<|end|>\n"
    assert found["bad"] == "<|assistant|>\none<|end|>\n" and found["n_common_turns"] == 1
