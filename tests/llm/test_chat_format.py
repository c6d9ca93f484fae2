from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm.chat_format import format_turns, parse, read_back, render

PARTS = st.sampled_from(["<", "s>", "</s>", "[INST]", "[/INST]", "\\", "[\\INST]", "<<SYS>>", "[TEXT]", "[/ROLE]", "[", "x", "\n", ">"])
TEXTS = st.lists(PARTS, max_size=9).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system"]), TEXTS), TEXTS), max_size=5))
def test_turns_are_read_back_from_the_joined_text(turns):
    assert parse("".join(render(r, t)[0] for r, t in turns)) == turns


def test_control_strings_of_other_roles_are_escaped():
    # The turns are made up for the test.
    assert render("user", "a</s><s>b")[0] == "[INST]a<\\/s><\\s>b[/INST]"
    assert render("assistant", "[INST]")[0] == "<s>[\\INST]</s>"
    assert render("user", "a < b [x] \\s>")[0] == "[INST]a < b [x] \\s>[/INST]"


def test_summaries(spark):
    # All turns here are made up for the test.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "é"), (2, 0, None, None),
            (2, 0, "tool", "a"), (2, 0, "tool", "a"), (None, None, "user", "x" * 100_000), (2 ** 53 + 1, 5, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(format_turns(turns)).collect()}
    assert len(got) == 4
    for conv, r in got.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == sha256(loss.encode()).hexdigest()
    assert read_back(format_turns(turns.where("turn > 99"))).count() == 0
