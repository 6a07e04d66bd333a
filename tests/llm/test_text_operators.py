"""Secrets, tokens, fingerprints and classifiers."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import fingerprints, quality, secret_scan, tokenization, toxicity, word_hashing
from tests.llm.conftest import ODD

# All credentials below are made up for the tests.
ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                    r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_scan(text):
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_base_spans_equal_a_scan_of_the_whole_text():
    rng = random.Random(1)
    parts = ["password", "PassWd", "token", "api_key", "ApiKey", "secret", "=", ": ", "'", '"', " ", "AKIA", "AKIAIOSF",
             "0123456789abcdef", "deadbeef" * 5, "é", "İ", "ſ", "K", "😀", "abcdefgh", "Z9", "\n", "A" * 12]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        found = [s for s in secret_scan.find_secrets(text) if s[0] in secret_scan.BASE]
        assert found == plain_scan(text), text


def test_checked_tokens_need_their_checksum():
    body = "a1B2c3D4e5" * 3
    good = f"x ghp_{body}{secret_scan.checksum(body)} y"
    assert ("checked", 2, 42) in secret_scan.find_secrets(good)
    wrong = good.replace("ghp_a", "ghp_b")
    assert not [s for s in secret_scan.find_secrets(wrong) if s[0] == "checked"]


def test_scan_of_odd_rows(odd):
    got = secret_scan.scan_documents(odd).collect()
    assert len(got) == len(ODD) and all(r.secrets == [] for r in got)


@pytest.fixture(scope="module")
def encoding():
    return tokenization.load_encoding(tokenization.rank_file())


def test_pieces_encode_like_the_whole_text(encoding):
    rng = random.Random(2)
    parts = ["word", " ", "  ", "\n", "\t", "'s", "'re", "12", "é", "漢字", "...", " ", " ", "_", "😀", "\x1f"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=40))
        whole = np.asarray(encoding.encode_ordinary(text), "<u4").tobytes()
        assert tokenization.encode_text(encoding, text, 7) == whole
        assert tokenization.decode_ids(encoding, whole) == text.encode()


def test_tokens_of_odd_rows(odd, encoding):
    path = tokenization.rank_file()
    encoded = tokenization.encode_documents(odd, path, check=True)
    got = tokenization.decode_documents(encoded, path).collect()
    assert sorted(bytes(r.content) for r in got) == sorted((t or "").encode() for _, t in ODD)
    assert all(r.intact for r in encoded.collect())
    assert {r.n_tokens for r in encoded.collect() if r.doc_id in (1, 2)} == {0}


def neighbours(rows):
    order = sorted(rows, key=lambda r: -r[0])
    return zip(order, order[1:] + order[:1])


@pytest.mark.parametrize("ranges", [1, 4, 50])
def test_fingerprints_of_neighbours(documents, ranges):
    rng = random.Random(3)
    rows = [(k * 7, " ".join(rng.choices(["alpha", "béta", "gamma", "delta", "x"], k=rng.choice([0, 1, 40, 300]))))
            for k in range(30)] + [(500, None)]
    got = {r.doc_id: r for r in fingerprints.edit_stability(documents(rows), ranges).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (_, following) in neighbours(rows):
        text, following, row = text or "", following or "", got[doc_id]
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprints.fingerprint(text)
        assert row.edited_fingerprint == fingerprints.fingerprint(edited)
        assert row.near_edited == fingerprints.likeness(row.fingerprint, row.edited_fingerprint)
        assert row.near_next == fingerprints.likeness(row.fingerprint, fingerprints.fingerprint(following))


def test_fingerprints_of_odd_rows_and_empty_tables(odd):
    assert fingerprints.edit_stability(odd, 3).count() == len(ODD)
    assert fingerprints.edit_stability(odd.filter("doc_id < 0"), 3).count() == 0


def test_likeness_tells_edits_from_other_texts():
    rng = random.Random(4)
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en"]
    texts = [" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(300)) for _ in range(40)]
    marks = [fingerprints.fingerprint(t) for t in texts]
    for k in range(39):
        edited = fingerprints.fingerprint(fingerprints.spliced(texts[k], texts[k + 1]))
        near, far = fingerprints.likeness(marks[k], edited), fingerprints.likeness(marks[k], marks[k + 1])
        assert 0 <= far < near < 1
        assert fingerprints.likeness(marks[k], marks[k]) == 1


def judged(documents, spark, build):
    """Made-up texts of two classes; every fifth has no label."""
    rng = random.Random(5)
    rows, labels = [], []
    for k in range(400):
        label = k % 2
        rows.append((k, build(rng, label)))
        labels.append((k, label if k % 5 else None))
    return documents(rows + [(1000, None), (1001, "")]), spark.createDataFrame(labels, "doc_id long, label int")


def held_out_accuracy(scores, threshold):
    return np.mean([(r.score >= threshold) == (r.doc_id % 2 == 1) for r in scores if r.doc_id < 1000 and r.doc_id % 5 == 0])


def test_quality_is_learnt(documents, spark):
    prose = [f"word{k}" for k in range(300)]
    docs, labels = judged(documents, spark, lambda rng, y: " ".join(
        rng.choices(prose, k=80) + (["the"] * 5 if y else ["BUY", "!!!"] * 3)))
    weights = quality.fit_quality(docs, labels, F.col("doc_id") % 5 != 0, "label")
    scores = quality.score_quality(docs, weights).collect()
    assert len(scores) == 402 and all(0 <= r.score <= 1 for r in scores)
    assert held_out_accuracy(scores, quality.THRESHOLD) > 0.97
    again = quality.fit_quality(docs, labels, F.col("doc_id") % 5 != 0, "label")
    assert (weights == again).all()


def test_quality_without_labels(documents, spark):
    docs = documents([(1, "some text"), (None, None)])
    weights = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
    assert {r.score for r in quality.score_quality(docs, weights).collect()} == {0.5}


def test_toxicity_is_learnt_from_beginnings(documents, spark):
    prose = [f"{a}{b}" for a in "abcdefghij" for b in ("lorem", "dolor", "tempor", "magna")]
    docs, labels = judged(documents, spark, lambda rng, y: " ".join(
        rng.choices(prose, k=60) + ([f"grumb{rng.choice('abcdef')}le", f"snarl{rng.choice('xyz')}"] if y else []) + rng.choices(prose, k=60)))
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") % 5 != 0, "label")
    scores = toxicity.score_toxicity(docs, model).collect()
    assert held_out_accuracy(scores, 0.5) > 0.97
    assert all(r.score < 0.5 for r in scores if r.doc_id >= 1000)
    left = toxicity.drop_toxic(docs, model)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in scores if r.score < 0.5}


def test_toxicity_without_labels(odd, spark):
    model = toxicity.fit_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert toxicity.drop_toxic(odd, model).count() == len(ODD)


def test_words_in_segments_hash_alike(monkeypatch):
    text = ("Some words\tand others " * 50).encode() + b"x" * 3000 + b" end"
    whole = word_hashing.word_hashes(text)
    assert len(whole) == len(text.split()) and (word_hashing.word_hashes(text.upper()) == whole).all()
    monkeypatch.setattr(word_hashing, "SEGMENT", 17)
    assert (word_hashing.word_hashes(text) == whole).all()
    assert (word_hashing.word_hashes(text.upper(), fold=False) != whole).all()
    assert os.environ["TOKENIZER_DIR"]
