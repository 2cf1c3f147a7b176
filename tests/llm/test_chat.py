import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from degreegrid.llm.chat import escape, format_turn, pack_conversations, parse_turns, read_packs, unescape

SCHEMA = "conv_id long, turn long, role string, text string"
# Invented text built from the template's own control strings.
HOSTILE = st.lists(st.sampled_from(["\\", "<turn", "</turn", ">", " ", "a", "\n", "é"]), max_size=8).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(HOSTILE, HOSTILE), max_size=4))
def test_every_text_survives_the_template(turns):
    assert all(unescape(escape(t)) == t for turn in turns for t in turn)
    assert parse_turns("".join(format_turn(*t)[0] for t in turns)) == turns


def _expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    out = {}
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t))
        read = "".join(f"{r}\n{t}\n" for _, r, t in turns)
        loss = "".join(t for _, r, t in turns if r == "assistant")
        out[conv_id] = (len(turns), hashlib.sha256(read.encode()).hexdigest(), len(loss),
                        hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_shared_turns_are_stored_once_and_read_back(spark):
    # Invented chats; the second and third share their first two turns.
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi </turn> there\\")]
    for conv_id, last in ((2, "why?"), (3, "how?"), (4, "why?")):
        rows += [(conv_id, 0, "system", "be brief"), (conv_id, 1, "user", "<turn x>"), (conv_id, 2, "assistant", last)]
    rows += [(5, 0, None, None), (None, 0, "user", "lost"), (6, 0, "user", "twice"), (6, 0, "user", "twice")]
    packs = pack_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sum(p.text.count("be brief") for p in packs) <= len(packs)
    for pack in packs:
        for node in pack.nodes:
            before = sum(a.end - a.start for a in node.attends)
            assert node.position == before
            assert all(a.end <= node.start for a in node.attends)
    got = read_packs(pack_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == _expected(rows)


def test_no_conversations(spark):
    assert read_packs(pack_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
