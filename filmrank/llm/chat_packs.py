"""Conversations formatted for training, with the turns they share written once.

Conversations that begin with the same turns form a prefix tree.  It is written
depth first into long training sequences: a segment for each node, with the
position its first character has in its own conversation, and the intervals of the
sequence that it attends to, which hold its ancestors.  Sorting conversations by
their turns' hashes is that depth-first order, so Spark sorts them by range and each
task writes its part of the tree from one pass over its rows.  A sequence has a
bounded length.  Where the next one goes on below the same ancestors, it repeats them.

The template puts each turn between control strings.  Where a text holds one of them,
it gets a backslash after its first character, and one more if some are there, so
the text can be read back exactly.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that common chat templates give a meaning.  The first two open and close a turn here.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
OPEN, CLOSE = CONTROL[:2]
#: The role whose texts a model learns to write.
LEARNED = "assistant"
#: Characters, and conversations, after which a sequence is full.
LENGTH, MEMBERS = 1 << 20, 10_000

_REST = "(?=" + "|".join(sorted({re.escape(c[1:]) for c in CONTROL})) + ")"
_PLAIN, _ESCAPED = re.compile(r"([<\[]\\*)" + _REST), re.compile(r"([<\[]\\*)\\" + _REST)
_TURN = re.compile(re.escape(OPEN) + r"(.*?)\n(.*?)" + re.escape(CLOSE) + "\n", re.DOTALL)

_INTERVALS = "array<struct<start: int, end: int>>"
PACKS = ("text string, segments array<struct<start: int, end: int, loss_start: int, loss_end: int, position: int, "
         f"attends: {_INTERVALS}>>, conversations array<struct<conv_id: %s, segment: int>>")


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """A turn's opening, its text and its end."""
    return f"{OPEN}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n", escape(text), f"{CLOSE}\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    def role(name):
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return [(role(name), unescape(text)) for name, text in _TURN.findall(formatted)]


class _Sequence:
    """One training sequence as it is written."""

    def __init__(self):
        self.parts, self.length, self.segments, self.members, self.path = [], 0, [], [], []

    def shared(self, turns) -> int:
        """How many first turns the conversation written last has in common with ``turns``."""
        n = 0
        for (held, _), turn in zip(self.path, turns):
            if held != turn:
                break
            n += 1
        return n

    def add(self, conv_id, turns, formatted, shared: int) -> None:
        del self.path[shared:]
        for turn, parts in zip(turns[shared:], formatted):
            before = self.segments[self.path[-1][1]] if self.path else None
            attends = [dict(x) for x in before["attends"]] if before else []
            if before and attends and attends[-1]["end"] == before["start"]:
                attends[-1]["end"] = before["end"]
            elif before:
                attends.append({"start": before["start"], "end": before["end"]})
            loss = self.length + len(parts[0])
            end = loss + len(parts[1]) + len(parts[2])
            self.path.append((turn, len(self.segments)))
            self.segments.append({"start": self.length, "end": end, "loss_start": loss, "loss_end": loss + len(parts[1]) * (turn[0] == LEARNED),
                                  "position": before["position"] + before["end"] - before["start"] if before else 0, "attends": attends})
            self.parts += parts
            self.length = end
        self.members.append({"conv_id": conv_id, "segment": self.path[-1][1] if self.path else -1})


def _pack(schema: pa.Schema, length: int, members: int):
    def run(batches):
        now = _Sequence()

        def written():
            row = {"text": "".join(now.parts), "segments": now.segments, "conversations": now.members}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for row in range(batch.num_rows):
                conv_id, turns = (batch.column(c)[row].as_py() for c in ("conv_id", "turns"))
                turns = [(t["role"], t["text"]) for t in turns]
                shared = now.shared(turns)
                formatted = [format_turn(*t) for t in turns[shared:]]
                more = sum(len(p) for parts in formatted for p in parts)
                if now.members and (now.length + more > length or len(now.members) >= members):
                    yield written()
                    now, formatted, shared = _Sequence(), [format_turn(*t) for t in turns[:shared]] + formatted, 0
                now.add(conv_id, turns, formatted, shared)
        if now.members:
            yield written()
    return run


def pack_conversations(turns: DataFrame, length: int = LENGTH, members: int = MEMBERS) -> DataFrame:
    """Training sequences of about ``length`` characters that hold every conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are
    ordered by ``turn``, null first, then by role and text.  A null role or text is an
    empty one; rows without a conv_id take no part.  A conversation stays in one
    sequence, however long it is, and repeated conversations add no text.

    Returns text, segments and conversations.  A segment is one turn: its start and
    end in the text, loss_start and loss_end of what is learned (equal if nothing),
    the position of its first character in its conversation, and the intervals that
    it attends to.  A conversation names its last segment.  All offsets count characters.
    """
    told = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(told)).alias("turns"))
             .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    schema = PACKS % turns.schema["conv_id"].dataType.simpleString()
    arrow = _arrow_schema(turns.sparkSession, schema)
    return whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_pack(arrow, length, members), schema)


def _arrow_schema(spark, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def _read(schema: pa.Schema):
    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                text, segments, members = (batch.column(c)[row].as_py() for c in ("text", "segments", "conversations"))
                number = {s["start"]: i for i, s in enumerate(segments)}
                for member in members:
                    last = segments[member["segment"]] if member["segment"] >= 0 else None
                    spans = [*last["attends"], last] if last else []
                    formatted = "".join(text[s["start"]:s["end"]] for s in spans)
                    learned = []
                    for span in spans:
                        i = number[span["start"]]
                        while i < len(segments) and segments[i]["start"] < span["end"]:
                            learned.append(unescape(text[segments[i]["loss_start"]:segments[i]["loss_end"]]))
                            i += 1
                    turns = [{"role": role, "text": said} for role, said in read_turns(formatted)]
                    held.append({"conv_id": member["conv_id"], "turns": turns, "learned": "".join(learned), "formatted": formatted})
                    size += len(formatted)
                    if size > LENGTH:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)
    return run


def read_conversations(packs: DataFrame) -> DataFrame:
    """Every conversation of training sequences, from what its last turn attends to.

    Returns conv_id, turns (role and text), learned (all text under the loss mask) and
    formatted (the conversation as a model sees it).
    """
    ids = packs.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    schema = f"conv_id {ids}, turns array<struct<role: string, text: string>>, learned string, formatted string"
    return packs.mapInArrow(_read(_arrow_schema(packs.sparkSession, schema)), schema)


def _tokens(schema: pa.Schema, path: str):
    def run(batches):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        for batch in batches:
            for row in range(batch.num_rows):
                text, segments, members = (batch.column(c)[row].as_py() for c in ("text", "segments", "conversations"))
                cuts = sorted({0, len(text), *(s[k] for s in segments for k in ("start", "loss_start", "loss_end"))})
                ids = [e.ids for e in tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)]
                at = dict(zip(cuts, np.cumsum([0, *map(len, ids)]).tolist()))
                for s in segments:
                    s.update({k: at[s[k]] for k in ("start", "end", "loss_start", "loss_end")})
                    s["attends"] = [{k: at[x[k]] for k in ("start", "end")} for x in s["attends"]]
                    s["position"] = sum(x["end"] - x["start"] for x in s["attends"])
                yield pa.RecordBatch.from_pylist([{"tokens": [i for part in ids for i in part], "segments": segments, "conversations": members}], schema)
    return run


def tokenize_packs(packs: DataFrame, tokenizer: str) -> DataFrame:
    """Training sequences as token ids, with all offsets and positions in tokens.

    ``tokenizer`` is a tokenizer's JSON file that every executor can read.  Each
    turn is encoded apart from what is before it, so shared turns have the same tokens in every conversation.
    """
    schema = "tokens array<int>," + (PACKS % packs.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()).split(",", 1)[1]
    return packs.mapInArrow(_tokens(_arrow_schema(packs.sparkSession, schema), tokenizer), schema)
