"""Vector search, whitening and tokenizer alignment against plain versions."""

import hashlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import queries, token_alignment, top_k, vectors, whitening

INF, NAN = float("inf"), float("nan")


def _table(spark, rows, kind="array<bigint>"):
    return spark.createDataFrame([(i, x, "kept") for i, x in rows], f"vec_id long, x {kind}, score string").repartition(3)


def _best(candidates, queries_, k):
    found = []
    for q, a in queries_:
        scored = sorted((-sum(p * r for p, r in zip(a, b)), i) for i, b in candidates if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("reach", [3, 1000, 2 ** 28])
def test_search_equals_brute_force_with_many_ties(spark, reach, monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES", 4)
    rng = np.random.default_rng(reach)
    rows = [(i, rng.integers(-reach, reach + 1, 5).tolist()) for i in range(400)]
    rows += [(1000 + i, [reach] * 5) for i in range(200)]  # a large group of equal vectors
    asked = rows[::37] + rows[-2:]
    found = top_k.exact_top_k(_table(spark, rows), _table(spark, asked), 10)
    assert sorted(map(tuple, found.collect())) == _best(rows, asked, 10)


def test_search_joins_many_queries_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES", 8)
    monkeypatch.setattr(top_k, "BROADCAST_BYTES", 0)
    rows = [(i, [i % 7, -i, i * i % 11]) for i in range(150)]
    found = top_k.exact_top_k(_table(spark, rows), _table(spark, rows[:40]), 3)
    assert sorted(map(tuple, found.collect())) == _best(rows, rows[:40], 3)


def test_search_with_odd_rows(spark):
    rows = [(1, [1, 2]), (2, [2]), (2, [2]), (None, [9, 9]), (3, None), (4, [None, 1]), (5, []), (6, [2 ** 62, 0])]
    found = top_k.exact_top_k(_table(spark, rows), _table(spark, rows[:2]), 10).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found, key=lambda r: (r.query_id, r.rank)) if r.query_id == 1] == [
        (1, 6), (2, 2), (3, 2), (4, 5)]
    assert [r.score for r in found if r.vec_id == 5] == [0, 0]
    empty = _table(spark, rows).limit(0)
    assert top_k.exact_top_k(empty, empty).count() == 0
    assert top_k.exact_top_k(empty, _table(spark, rows)).count() == 0
    assert top_k.exact_top_k(_table(spark, rows), empty).count() == 0


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_vectors_have_unit_covariance(spark, by_count):
    rng = np.random.default_rng(5)
    distinct = np.unique(rng.integers(-200, 200, (300, 6)) @ rng.integers(-2, 3, (6, 6)), axis=0)
    copies = rng.integers(1, 5, len(distinct))
    rows = [(i, x.tolist()) for i, x in enumerate(np.repeat(distinct, copies, axis=0))]
    done = sorted(whitening.whiten(_table(spark, rows), 4, by_count).collect(), key=lambda r: r.vec_id)
    fit = np.repeat(distinct, copies, axis=0) if by_count else distinct
    n, total = len(fit), fit.sum(0)
    variance = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    assert [r.vec_id for r in done] == list(range(len(rows)))
    assert {r.n for r in done} == {n}
    assert [int(r.deviation) for r in done] == [int(((n * np.array(x) - total) ** 2).sum()) for _, x in rows]
    np.testing.assert_allclose(done[0].explained, (variance / variance.sum())[:4], rtol=1e-9)
    values = {tuple(x): r.whitened for (_, x), r in zip(rows, done)}
    whitened = np.array([values[tuple(x)] for x in fit])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(4), atol=1e-9)
    assert done[0].identity_error < 1e-9


def test_whitening_with_odd_rows(spark):
    rows = [(1, [1, 2]), (2, [1, 2]), (None, [3, 4]), (3, None), (4, [None, 1]), (5, [5]), (5, [5])]
    done = whitening.whiten(_table(spark, rows)).collect()
    assert sorted(str(r.vec_id) for r in done) == ["1", "2", "5", "5", "None"]
    assert {r.n for r in done} == {3}
    assert whitening.whiten(_table(spark, rows).limit(0)).count() == 0
    alone = whitening.whiten(_table(spark, rows[:2])).collect()
    assert [(r.whitened, r.explained, int(r.deviation)) for r in alone] == [([], [], 0)] * 2


def test_deviation_stays_exact_beyond_64_bits():
    x = np.array([[2 ** 31, -5], [7, 2 ** 31]])
    n, total = 10 ** 9, [10 ** 15 + 1, -3]
    assert [int(v.as_py()) for v in whitening._deviation(x, n, total)] == [
        sum((n * int(c) - t) ** 2 for c, t in zip(row, total)) for row in x]


def test_unusable_vectors_are_told_apart(spark):
    rows = [(1, [0.5, -0.25]), (2, None), (3, [NAN, 1.0]), (4, [INF, 1.0]), (5, [None, 1.0]), (6, [-INF]), (7, [-0.0001])]
    usable = _table(spark, rows, "array<float>").filter(vectors.is_usable("x"))
    found = {r.vec_id: r.x for r in usable.select("vec_id", vectors.whole_parts("x", 256).alias("x")).collect()}
    assert found == {1: [128, -64], 7: [-1]}


@pytest.fixture(scope="module")
def tokenizers():
    paths = token_alignment.tokenizer_files()
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=paths[1])


def _ranges(parts):
    end = 0
    for token, part in parts:
        yield token, end, end + len(part)
        end += len(part)


def _alphabet():
    """(byte, character) pairs of byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return [(b, chr(b)) for b in printable] + [(b, chr(256 + i)) for i, b in enumerate(hidden)]


def _plain_alignment(text, tokenizers):
    """Groups and links of one text by comparing all byte ranges."""
    a, b = tokenizers
    byte = {c: i for i, c in _alphabet()}
    ours = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or "")).ids] if text else []
    theirs = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in b.encode(text or "")]
    whole = (" " + (text or "")).encode()
    if not text or b"".join(p for _, p in ours) != whole or b"".join(p for _, p in theirs) != whole:
        return 0, 0, "", []
    ours, theirs = list(_ranges(ours)), list(_ranges(theirs))
    links = [(i, j) for i, s, e in ours for j, t, f in theirs if s < f and t < e]
    groups, start = [], 0
    for cut in sorted({e for *_, e in ours} & {e for *_, e in theirs}):
        groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < cut) for side in (ours, theirs)))
        start = cut
    return len(ours), len(theirs), ";".join(groups), links


#: Made-up texts with everything that could shift a token.
TEXTS = [None, "", " ", "plain words, twice: plain words.", "  two  spaces\n\nand\tlines \r\n end ", "é ü ß 漢字漢字 İ",
         "emoji 😀😀 👩‍👩‍👧 joined", "<|endoftext|> <s> </s> <unk> <0x41>", "the ▁ mark", "a b c\u0085d e", "x" * 3000,
         "don't can't we'll I'd", "123 45678 9,876.5", "\x00\x01 control", "ﬁ ½ Å", "नमस्ते दुनिया שלום عالم", "word " * 300]


def test_alignment_equals_comparing_all_byte_ranges(spark, documents, tokenizers, tmp_path, monkeypatch):
    texts = TEXTS + TEXTS[3:5]
    docs = documents(list(enumerate(texts)))
    expected = {i: _plain_alignment(text, tokenizers) for i, text in enumerate(texts)}
    monkeypatch.setattr(queries, "_documents", lambda *_: docs)
    found = {r.doc_id: r for r in queries.align_tokenizers(spark, "").collect()}
    assert found.keys() == expected.keys()
    counts = Counter(link for *_, links in expected.values() for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for i, (n_a, n_b, groups, links) in expected.items():
        assert (found[i].n_a, found[i].n_b, found[i].n_links) == (n_a, n_b, len(links)), texts[i]
        assert found[i].n_groups == (groups.count(";") + 1 if groups else 0)
        assert found[i].groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert found[i].n_best == sum(counts[link] == best[link[1]] for link in links)
        assert found[i].count_sum == sum(counts[link] for link in links)


def test_alignment_keeps_repeated_rows_and_takes_an_empty_table(odd):
    paths = token_alignment.tokenizer_files()
    found = token_alignment.align_documents(odd, *paths)
    assert found.count() == odd.count()
    assert token_alignment.align_documents(odd.limit(0), *paths).count() == 0


def test_new_words_of_many_texts_are_encoded_together():
    words = token_alignment._Words(*token_alignment.tokenizer_files())
    encode, calls = words.b.encode, []
    words.b = SimpleNamespace(encode=lambda *given, **options: calls.append(given) or encode(*given, **options))
    n_a, *_ = words.align([b"some words", b"other words", b"", b"words "])
    assert len(calls) == 1 and [n > 0 for n in n_a.to_pylist()] == [True, True, False, True]
