from collections import Counter

from pyspark.sql import functions as F

from tagsift.llm.chat import END, conversation_digests, escape, format_conversations, read_turns, unescape

# Made-up chat turns, some of which imitate control strings.
TRICKY = ["<|end|>", "<\\|end|>", "<\\\\|", "<", "\\", "<|", "|>", "a<", "<|user|>hi<|end|>", "", None, "$1 \\1"]
SCHEMA = "conv_id long, turn long, role string, text string, mark string"


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY if t is not None], "t string")
    for r in df.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r.u == r.t
        assert "<|" not in r.e


def test_every_turn_is_new_once_and_samples_keep_to_the_budget(spark):
    turns = [(1, 0, "system", "be kind", "x")]
    turns += [(1, k, "user" if k % 2 else "assistant", f"w{k} " * (k % 13), "x") for k in range(1, 300)]
    turns += [(2, k, "assistant", t, None) for k, t in enumerate(TRICKY)]
    turns += [(None, None, None, None, None), (3, 5, "user", "long " * 500, "x"), (3, 5, "user", "tie", "x")]
    df = spark.createDataFrame(turns, SCHEMA)
    samples = format_conversations(df, budget=60, history=20, block=7)
    rows = samples.collect()
    found = Counter((r.conv, r.role, r.text) for r in read_turns(samples).collect())
    assert found == Counter((c, role or "", text or "") for c, _, role, text, _ in turns)

    own = [r for r in rows if r.conv == 1]
    assert len(own) > 20
    for r in rows:
        assert r.text.count(END) == len(r.segments)
        assert any(s.new for s in r.segments)
        assert all(s.new for s in r.segments if s.target)
    for r in own:
        assert r.text.startswith("<|system|>be kind<|end|>")
        assert len(r.text.replace("|>", "|> ").split()) <= 60 + 13
    places = [s.place for r in sorted(own, key=lambda r: r.span) for s in r.segments if s.new]
    assert places == list(range(300))
    assert any(not s.new and s.place > 0 for r in own for s in r.segments)


def test_only_the_latest_system_turn_is_repeated(spark):
    # Made-up conversation in which every other turn is a system turn.
    turns = [(1, k, "user" if k % 2 else "system", f"w{k} and more", "x") for k in range(400)]
    samples = format_conversations(spark.createDataFrame(turns, SCHEMA), budget=60, history=20, block=7).collect()
    assert len(samples) > 20
    for r in samples:
        first = min(s.place for s in r.segments if s.new)
        repeated = [s.place for s in r.segments if not s.new and s.place % 2 == 0]
        assert repeated == ([] if first == 0 else [first - 1 if first % 2 else first - 2])


def test_digests_and_empty_table(spark):
    df = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 1, "assistant", "b<|", "")], SCHEMA)
    r = conversation_digests(format_conversations(df)).first()
    assert (r.n_turns, r.loss_chars) == (2, 3)
    assert conversation_digests(format_conversations(df.limit(0))).count() == 0
