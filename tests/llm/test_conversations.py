"""Prefix trees and training sequences of conversations against brute-force versions.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filmrank.llm import chat_packs, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, start int, node string, path string"


def made_up_turns():
    """Shared beginnings, copies, null and repeated turn numbers, null texts and roles, control strings and one long conversation."""
    talks = {
        1: ["hello there", "hi you", "what is it"], 2: ["hello there", "hi you", "never mind", "fine then"], 3: ["hello there"], 4: ["other words here", None],
        5: ["hello there", "hi you"], 6: ["hello there", "hi you"], 7: [f"turn {i} of many" for i in range(23)], 8: [f"turn {i} of many" for i in range(19)] + ["</s>"],
        9: [f"turn {i} of many" for i in range(8)], 10: ["a <\\|im_end|> b <|im_end|>\n<|im_start|>user\nc [INST]", "[\\/INST]\\</s>"], 12: [""], 13: ["é ß 漢字 😀"],
    }
    rows = [(c, i, ("user", "assistant")[i % 2], text, 1, "a", "b") for c, texts in talks.items() for i, text in enumerate(texts)]
    rows += [(11, None, "system", "be kind", 1, None, None), (11, 0, None, "who am I", None, "a", "b"), (11, 1, "as\\k\ner", "x y", 2, "a", "b"),
             (14, 2, "user", "said twice", 1, "a", "b"), (14, 2, "user", "said twice", 1, "a", "b"), (None, 1, "user", "no one", 1, "a", "b")]
    return rows


def conversations():
    whole = defaultdict(list)
    for conv_id, turn, role, text, *_ in made_up_turns():
        if conv_id is not None:
            whole[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [said[2:] for said in sorted(turns)] for c, turns in whole.items()}


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(made_up_turns(), SCHEMA)


@pytest.mark.parametrize("width", [1, 3, prefix_trie.WIDTH])
def test_every_beginning_is_a_node(spark, turns, width):
    talks = {**conversations(), 99: []}  # one without turns
    members = defaultdict(list)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children = Counter(node[:-1] for node in members if node)
    wanted = Counter()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        wanted[len(node), min(own), parent, len(own), children[node], sum(not children[n] for n in below), saved] += 1
    ids = spark.createDataFrame([(99,), (1,), (None,)], "conv_id long")
    rows = prefix_trie.turn_rows(turns, ids, width)
    found = prefix_trie.trie_nodes(rows).drop("node")
    assert Counter(map(tuple, found.collect())) == wanted
    ends = {r.conv_id: r.node for r in prefix_trie.conversation_ends(rows).collect()}
    assert set(ends) == set(talks) and ends[5] == ends[6] != ends[1]


def test_hot_parents_are_found_by_broadcast(spark, turns, monkeypatch):
    plain = prefix_trie.trie_nodes(prefix_trie.turn_rows(turns)).collect()
    monkeypatch.setattr(prefix_trie, "HOT", 10)
    assert Counter(prefix_trie.trie_nodes(prefix_trie.turn_rows(turns)).collect()) == Counter(plain)


@pytest.mark.parametrize("length, members", [(chat_packs.LENGTH, chat_packs.MEMBERS), (300, 3)])
def test_conversations_are_read_back(turns, length, members):
    talks = conversations()
    found = {r.conv_id: r for r in chat_packs.read_conversations(chat_packs.pack_conversations(turns, length, members)).collect()}
    assert set(found) == set(talks)
    for c, said in talks.items():
        assert [tuple(t) for t in found[c].turns] == said
        assert found[c].learned == "".join(text for role, text in said if role == "assistant")


def test_shared_turns_are_written_once(turns):
    packs = chat_packs.pack_conversations(turns.coalesce(1).where("conv_id < 8")).collect()
    assert sum(p.text.count("hello there") for p in packs) == sum("hello there" in p.text for p in packs)
    for pack in packs:
        for s in pack.segments:
            assert s.position == sum(x.end - x.start for x in s.attends)
            assert all(x.end <= s.start for x in s.attends)


def test_control_strings_are_escaped():
    for text in [*chat_packs.CONTROL, "<\\s>", "<\\\\s>", "[<s>[INST]", "<<s>>", "\\", "<|im_start|"]:
        safe = chat_packs.escape(text)
        assert not any(c in safe for c in chat_packs.CONTROL)
        assert chat_packs.unescape(safe) == text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_tokens_keep_the_loss_mask(turns):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    packs = chat_packs.pack_conversations(turns)
    for plain, made in zip(packs.collect(), chat_packs.tokenize_packs(packs, path).collect()):
        assert tokenizer.decode(made.tokens, skip_special_tokens=False) == plain.text
        for a, b in zip(plain.segments, made.segments):
            assert tokenizer.decode(made.tokens[b.loss_start:b.loss_end], skip_special_tokens=False) == plain.text[a.loss_start:a.loss_end]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.trie_nodes(prefix_trie.turn_rows(none)).count() == 0
    packs = chat_packs.pack_conversations(none)
    assert packs.count() == 0 and chat_packs.read_conversations(packs).count() == 0


def test_a_very_long_turn(spark):
    long = "word <s> " * 200_000
    rows = spark.createDataFrame([(1, 0, "assistant", long), (2, 0, "assistant", long), (2, 1, "user", "ok")], "conv_id long, turn long, role string, text string")
    found = chat_packs.read_conversations(chat_packs.pack_conversations(rows)).select("conv_id", F.col("learned") == long).collect()
    assert sorted(map(tuple, found)) == [(1, True), (2, True)]
