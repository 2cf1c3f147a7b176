import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from degreegrid.llm.fingerprints import GRAM, WINDOW, compare_edits, edited_text, fingerprint_documents, likeness, winnow


def _grams(text):
    # One window that is a single k-gram has that gram's hash.
    return [int(winnow(text[i : i + GRAM])[0][0]) for i in range(len(text) - GRAM + 1)]


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="abé\U0001f600", min_size=GRAM, max_size=260))
def test_matches_a_plain_loop_over_windows(text):
    hashes, chosen = _grams(text), []
    for start in range(max(1, len(hashes) - WINDOW + 1)):
        window = hashes[start : start + WINDOW]
        at = start + max(i for i, h in enumerate(window) if h == min(window))
        if not chosen or chosen[-1] != at:
            chosen.append(at)
    got, positions = winnow(text)
    assert positions.tolist() == chosen
    assert got.tolist() == [hashes[i] for i in chosen]


def test_a_shared_passage_is_always_met():
    passage = "the quick brown fox jumps over the lazy dog while seven wizards quietly box up jars"[: GRAM + WINDOW - 1]
    a, b = winnow("x" * 50 + passage + "y" * 70)[0], winnow("other words " * 9 + passage)[0]
    assert set(a.tolist()) & set(b.tolist())


def test_a_short_text_keeps_a_part_of_its_likeness_when_half_is_replaced():
    following = "0123456789" * 6
    for n in range(40):
        text = hashlib.sha256(str(n).encode()).hexdigest()[:60]
        assert 0 < likeness(winnow(text)[0], winnow(edited_text(text, following))[0]) < 1, n


def test_documents_follow_each_other_by_id(spark):
    texts = {i * 3: f"text number {i} " * (i % 7) for i in range(60)}
    rows = [(k, v or None) for k, v in texts.items()]
    got = {r.doc_id: r for r in compare_edits(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, doc_id in enumerate(ids):
        edited = edited_text(texts[doc_id], texts[ids[(i + 1) % len(ids)]])
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id].n_chars == len(texts[doc_id])


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert compare_edits(spark.createDataFrame([], schema)).count() == 0
    one = compare_edits(spark.createDataFrame([(4, "alone")], schema)).first()
    assert one.near_next == 1.0 and one.edited_sha256 == hashlib.sha256(b"aloal").hexdigest()
    rows = [(1, "a b c"), (1, "a b c"), (1, "other"), (None, "x"), (None, None)]
    got = compare_edits(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 5
    assert len({r.fingerprint for r in got if r.n_chars == 5 and r.doc_id == 1}) == 2
    kept = fingerprint_documents(spark.createDataFrame([(1, None, 7)], "doc_id long, text string, hashes int")).first()
    assert kept.hashes == [] and kept.positions == []
