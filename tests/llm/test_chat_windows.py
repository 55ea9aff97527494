"""Formatted windows: exact round trip, budget, and masked repeats."""

import hashlib
import random
from collections import defaultdict

from lexitally.llm.chat_windows import CONTROL_STRINGS, END, TEXT, TURN_OVERHEAD, chat_windows, conversation_digests, read_turns
from lexitally.llm.token_counts import counter_for, default_vocabulary

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def made_up_turns():
    """Invented chats, some with control strings, nulls, ties and very long turns."""
    rng = random.Random(9)
    pieces = [*CONTROL_STRINGS, "<\\s>", "[\\\\INST]", "\\", "<", "[", "hello there", "é日", "\n", " "]
    say = lambda n: "".join(rng.choice(pieces) for _ in range(rng.randrange(n)))
    rows = []
    for conv in range(25):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * rng.randrange(1, 12)
        rows += [(conv, i, role, say(60), "x") for i, role in enumerate(roles)]
    rows += [(100, i, "assistant" if i % 2 else "user", f"turn {i}", "x") for i in range(2500)]
    rows += [(None, 0, "user", "a", "x"), (None, None, None, None, "x"), (101, 5, "system", "only", "x"), (102, 1, "assistant", "", "x"),
             (103, 0, "assistant", "long " * 3000, "x"), (103, 1, "assistant", "b", "x"), (103, 1, "assistant", "b", "x")]
    for conv, words in [(201, 60), (202, 200), (203, 400)]:
        rows += [(conv, 0, "system", "rule " * words, "x")]
        rows += [(conv, i, "assistant" if i % 2 else "user", "word " * (200 if i % 9 == 0 else 20), "x") for i in range(1, 60)]
    return rows


def expected(rows):
    by = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by[conv].append((turn is not None, turn or 0, role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = {}
    for conv, turns in by.items():
        turns.sort()
        loss = "".join(t for _, _, r, t in turns if r == "assistant")
        out[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for _, _, r, t in turns)), len(loss), digest(loss))
    return out


def test_round_trip_and_budget(spark):
    rows = made_up_turns()
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA).repartition(5), budget=300, history=80)
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(windows).collect()}
    assert got == expected(rows)
    counter = counter_for(default_vocabulary())()
    repeated = 0
    for r in windows.select("*", read_turns(windows.formatted).alias("turns")).collect():
        shown = [turn.split(TEXT)[1] for turn in r.formatted.split(END)[:-1]]
        tokens = sum(counter.pieces("▁" + text.replace(" ", "▁")) * bool(text) + TURN_OVERHEAD for text in shown)
        alone = len(r.turns) - r.n_repeated == 1 and r.n_repeated <= (r.turns[0].role == "system")
        assert tokens <= 300 or alone, r
        assert r.window == 0 or r.conv_id is None or r.conv_id % 3 or 99 < r.conv_id < 200 or r.turns[0].role == "system"
        repeated += r.n_repeated
    assert repeated > 100


def test_no_conversations(spark):
    assert conversation_digests(chat_windows(spark.createDataFrame([], SCHEMA))).count() == 0
