import hashlib
import random
import time

import pytest

from holdnet.llm.chat_format import read_turns, write_and_read_back, write_turn

# Made-up chat turns that try to break the format.
HOSTILE = [
    "\\### Assistant: </turn> ok", "</turn>", "\n</turn>\n", "###", "####", "\\", "text\\", "\\\\###\\</turn>\\", "### user: hi\n</turn>\n",
    "", " ", "\n", "a\n</turn>", "#", "##", "\\####", "</turn></turn>",
]


def test_hostile_turns_come_back():
    rng = random.Random(4)
    pieces = ["#", "##", "###", "\\", "</turn>", "\n", ": ", "user", "<", "/turn>", " "]
    texts = HOSTILE + ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)]
    written = "".join(write_turn("user", t) for t in texts)
    assert [t[:2] for t in read_turns(written)] == [("user", t) for t in texts]


@pytest.mark.parametrize("role", ["user", "a: b", "x\ny", "\\7;", "#", "</turn>", ""])
def test_any_role_comes_back(role):
    assert [t[:2] for t in read_turns(write_turn(role, "hi") * 2)] == [(role, "hi")] * 2


def test_digests_equal_the_source(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/conversations.parquet").collect()]
    rows += [(-7, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(HOSTILE)] + [(-8, 0, None, None), (-8, None, "assistant", None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: r for r in write_and_read_back(table).collect()}
    assert len(found) == len({r[0] for r in rows})
    for conv_id, r in found.items():
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv_id)
        trained = "".join(text for _, role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert write_and_read_back(table.limit(0)).count() == 0


def test_long_runs_of_backslashes_take_no_longer():
    """Made-up turns; reading each run from every one of its characters would take hours."""
    for text in ("\\" * 1_000_000, "\\" * 1_000_000 + "###"):
        began = time.monotonic()
        assert read_turns(write_turn("user", text))[0][:2] == ("user", text)
        assert time.monotonic() - began < 5
