"""Chat formatting in prefix trees.

Conversations that share initial turns are merged: a pack holds each shared turn
once, in depth-first order. Every turn carries the position id of its first
token and the intervals of the pack that it may attend to, which are exactly its
ancestors; the loss mask covers each assistant text. Tokens are code points of
the formatted text.

A turn is written as ``<turn role>`` , its text and ``</turn>``. Control strings
inside roles and texts are escaped by backslashes, and come back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_TOKENS = 65536
TRAINED_ROLE = "assistant"

_CONTROL = re.compile(r"(\\*)(</?turn|>|\Z)")
_ESCAPED = re.compile(r"(\\+)(</?turn|>|\Z)")
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>(.*?)(?<!\\)((?:\\\\)*)</turn>", re.S)

NODE = "struct<start:int,end:int,position:int,attends:array<struct<start:int,end:int>>,loss_start:int,loss_end:int>"
PACKS = f"text string, nodes array<{NODE}>, conversations array<struct<conv_id:long,node:int>>"


def escape(text: str) -> str:
    """Put a backslash before every control string and double those already there or at the end of the text."""
    return _CONTROL.sub(lambda m: m[1] * 2 + ("\\" if m[2] else "") + m[2], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its escaped text starts and ends in it."""
    head, body = f"<turn {escape(role)}>", escape(text)
    return f"{head}{body}</turn>", len(head), len(head) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns: the inverse of joining ``format_turn`` results."""
    return [(unescape(m[1]), unescape(m[2] + m[3])) for m in _TURN.finditer(formatted)]


class _Pack:
    """One packed sequence under construction."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.size = 0
        self.nodes: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []
        self.conversations: list[dict] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        self.path = self.path[:shared]
        for turn in turns[shared:]:
            formatted, lo, hi = format_turn(*turn)
            start = self.size
            above = [self.nodes[i] for _, i in self.path]
            attends: list[dict] = []
            for node in above:
                if attends and attends[-1]["end"] == node["start"]:
                    attends[-1]["end"] = node["end"]
                else:
                    attends.append({"start": node["start"], "end": node["end"]})
            trained = turn[0] == TRAINED_ROLE
            self.nodes.append(
                {
                    "start": start, "end": start + len(formatted), "attends": attends,
                    "position": above[-1]["position"] + above[-1]["end"] - above[-1]["start"] if above else 0,
                    "loss_start": start + lo if trained else start, "loss_end": start + hi if trained else start,
                }
            )
            self.path.append((turn, len(self.nodes) - 1))
            self.text.append(formatted)
            self.size += len(formatted)
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][1] if self.path else -1})

    def row(self) -> tuple:
        return "".join(self.text), self.nodes, self.conversations


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["text", "nodes", "conversations"]
    pack = _Pack()
    for batch in batches:
        done = []
        for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
            pack.add(None if pd.isna(conv_id) else int(conv_id), [(t["role"], t["text"]) for t in turns])
            if pack.size >= PACK_TOKENS or len(pack.conversations) >= 1000:
                done.append(pack.row())
                pack = _Pack()
        yield pd.DataFrame(done, columns=columns)
    if pack.conversations:
        yield pd.DataFrame([pack.row()], columns=columns)


def pack_conversations(messages: DataFrame) -> DataFrame:
    """Packs ``(text, nodes, conversations)`` of all conversations in ``(conv_id, turn, role, text)`` rows.

    Turns are ordered by ``turn``; null roles and texts count as empty, and rows
    with a null ``conv_id`` form one conversation. Repeated rows are repeated turns.
    Conversations are sorted by the hashes of their turns, so that equal beginnings
    are neighbours, and cut into packs of about ``PACK_TOKENS``; a pack starts with
    the whole beginning of its first conversation. A beginning that very many
    conversations share is spread over as many tasks as its conversations need.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), text)
    whole = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    order = ["first", "path", "conv_id"]
    sorted_rows = (
        whole.select("conv_id", "turns", path.alias("path"), path[0].alias("first"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )
    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return sorted_rows.select("conv_id", turns.alias("turns")).mapInPandas(_packed, PACKS)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        out = []
        for text, nodes, conversations in zip(batch["text"], batch["nodes"], batch["conversations"], strict=True):
            by_start = {n["start"]: n for n in nodes}
            for conversation in conversations:
                leaf = conversation["node"]
                spans = [*nodes[leaf]["attends"], nodes[leaf]] if leaf >= 0 else []
                formatted = "".join(text[s["start"] : s["end"]] for s in spans)
                turns, trained = parse_turns(formatted), []
                for span in spans:
                    at = span["start"]
                    while at < span["end"]:
                        node = by_start[at]
                        trained.append(unescape(text[node["loss_start"] : node["loss_end"]]))
                        at = node["end"]
                read = "".join(f"{role}\n{said}\n" for role, said in turns)
                loss = "".join(trained)
                out.append(
                    (conversation["conv_id"], len(turns), hashlib.sha256(read.encode("utf-8", "replace")).hexdigest(),
                     len(loss), hashlib.sha256(loss.encode("utf-8", "replace")).hexdigest(), len(formatted))
                )
        frame = pd.DataFrame(out, columns=columns)
        frame["conv_id"] = frame["conv_id"].astype("Int64")
        yield frame


def read_packs(packs: DataFrame) -> DataFrame:
    """One row per conversation, read back from packs alone: turns, loss text and formatted length."""
    return packs.mapInPandas(
        _read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
