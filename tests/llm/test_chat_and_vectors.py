"""Conversations and embeddings, against plain versions on small made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from farebox.llm import chat, vectors

# Made up: turns that quote control strings, break off in a backslash, or are missing.
SAID = ["</s>[INST] ok [/INST]", "a\\", "<|im_end|>", "\\<|", "[[INST]", "", None, "x" * 5000, "b\n"]


def test_conversations_read_back_whole(spark):
    rows = [(1, 0, "system", "Be brief."), *((1, k, ("assistant", "user")[k % 2], SAID[k % 9]) for k in range(1, 60)), (2, 0, "user", "hi"), (None, 0, None, "?"), (3, None, "assistant", None)]
    rows += [(4, k, "system" if k == 3 else ("assistant", "user")[k % 2], f"{k} said") for k in range(3, 2500)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, tokens string")
    windows = chat.format_conversations(turns).cache()
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3, 4, None):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learnt = "".join(t for role, t in own if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), digest("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), digest(learnt))
    first = windows.where("conv_id in (1, 4)").select(chat.read_turns(F.col("text"))[0]["text"].alias("t")).distinct().collect()
    assert {r.t for r in first} == {"Be brief.", "3 said"}
    # every later window of the long conversation repeats its system turn and the four turns before
    for r in windows.where("conv_id = 4 and first_turn > 1").select("first_turn", "n_repeated", "n_tokens", chat.read_turns(F.col("text")).alias("t")).collect():
        assert [t.text for t in r.t[:6]] == ["3 said", *(f"{r.first_turn + 2 - k} said" for k in (4, 3, 2, 1, 0))]
        assert r.n_repeated == 5 and r.n_tokens <= chat.BUDGET
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_windows_are_filled_within_their_budget(spark):
    # Made up: the same turns after no system turn, a middling one, and one too long to repeat.
    turns = [("user", "assistant")[k % 2] for k in range(400)]
    rows = [(c, k, role, "word " * (20 + k % 7)) for c in range(3) for k, role in enumerate(turns, 1)]
    rows += [(1, 0, "system", "s" * 1500), (2, 0, "system", "s" * 3000)]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = windows.select("conv_id", "n_tokens", "n_repeated", "first_turn", chat.read_turns(F.col("text")).alias("t")).collect()
    size = lambda turn: (len(turn.role + turn.text) + len(chat.START + chat.MIDDLE + chat.END)) / chat.BYTES_PER_TOKEN
    for conv, repeated in ((0, False), (1, True), (2, False)):
        own = sorted((r for r in found if r.conv_id == conv), key=lambda r: r.first_turn)
        assert max(r.n_tokens for r in own) <= chat.BUDGET
        assert all((r.t[0].role == "system") == repeated for r in own[1:])
        # what the system turn and the history leave is filled but for three turns, except at the ends and next to a long turn
        room = chat.BUDGET - chat.HISTORY_TOKENS - (size(own[1].t[0]) if repeated else 0)
        assert all(room - 3 * 60 < sum(map(size, r.t[r.n_repeated :])) <= room for r in own[2:-1]) and len(own) > 5


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 40)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.22, base[:15] * 3, rng.normal(size=(40, 16))]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200 + i, v) for i, v in enumerate(odd)] + [(None, x[0].tolist())]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = np.arange(len(x))
    for _ in root:
        root = np.where(near, root[None, :], len(x)).min(axis=1)
    assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == root.tolist()
    assert all(got[200 + i].n_links == 0 and got[200 + i].kept for i in range(len(odd)))
