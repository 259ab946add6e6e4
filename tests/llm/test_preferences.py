"""Prompts, completions and masks of hand-made pairs.  All turns are made up for the test."""

from pyspark.sql import functions as F

from hearth.llm.preferences import preference_pairs

SCHEMA = "pair_id long, turn long, role string, text string"


def test_pairs(spark):
    shared = [(1, 0, "user", "Hi é"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?")]
    chosen = [*shared, (1, 3, "assistant", "Because."), (2, 0, "user", "a"), (3, 0, "user", None), (4, 0, "user", "x"), (2, 0, "user", "a"), (None, 0, "user", "z")]
    rejected = [*shared, (1, 3, "assistant", "No"), (1, 4, "user", "Oh"), (2, 0, "user", "b"), (3, 0, "user", ""), (5, 0, "user", "x")]
    tables = [spark.createDataFrame(x, SCHEMA).withColumn("prompt", F.lit(1)) for x in (chosen, rejected)]
    found = {r.pair_id: r for r in preference_pairs(*tables).collect()}
    say = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert set(found) == {1, 2, 3}
    one = found[1]
    assert one.prompt == say("user", "Hi é") + say("assistant", "Hello") + say("user", "Why?")
    assert one.chosen == say("assistant", "Because.") and one.rejected == say("assistant", "No") + say("user", "Oh")
    assert [one.chosen[m.start : m.end] for m in one.chosen_mask] == ["Because.<|im_end|>\n"]
    assert [one.rejected[m.start : m.end] for m in one.rejected_mask] == ["No<|im_end|>\n"]
    assert (found[2].prompt, found[2].chosen, found[2].rejected, found[2].chosen_mask) == ("", say("user", "a"), say("user", "b"), [])
    assert (found[3].prompt, found[3].chosen, found[3].rejected) == (say("user", ""), "", "")
    assert preference_pairs(*[t.limit(0) for t in tables]).collect() == []
