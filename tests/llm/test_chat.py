import hashlib
import random

from pyspark.sql import functions as F

from qualstar.llm.chat import chat_digests, escape, format_chats, unescape


def test_escape_round_trip(spark):
    """Random strings made for this test from pieces of control strings."""
    rng = random.Random(5)
    pieces = ["<", "|", "\\", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[", "s>", "/", "SYS>>", "<|end|>", "<|turn|>", "\n", "é"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).select("t", "e", unescape(F.col("e")).alias("u")).collect()
    for r in rows:
        assert r.u == r.t
        assert not any(c in r.e for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")), r


def test_digests_and_order(spark):
    """Conversations made up for this test."""
    rows = [
        (1, 0, "user", "hi <|end|>\n"), (1, 1, "assistant", "a </s>"), (1, 2, "user", None), (1, 3, "assistant", "b\\"),
        (2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (3, 5, None, ""), (4, 1, "to\\nol\nx", "t"),
        (5, 0, "system", "s"), (5, 1, "user", "u"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, valid string").repartition(4)
    got = {r.conv_id: r for r in chat_digests(turns).collect()}
    assert {c: r.valid for c, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: True}
    for conv, r in got.items():
        own = [x for x in rows if x[0] == conv]
        said = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own)
        learned = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest()), conv
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert format_chats(turns.where("false")).collect() == []
