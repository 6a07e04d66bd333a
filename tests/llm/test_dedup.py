"""Exact and near duplicates, lines and components against brute force."""

import hashlib
import random
import re
import tracemalloc
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa

import corpus_pipeline
from ledgerflow.llm import exact_dedup, line_dedup, mixing, near_dedup
from ledgerflow.llm.components import connected_components
from ledgerflow.operators.ordering import materialize
from ledgerflow.session import short_lived_shuffles
from tests.llm.conftest import ODD

SPACE = r"[\x20\x09-\x0D]+"


def plain(text):
    return re.sub(SPACE, " ", text or "")


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(SPACE, folded) if w]


def shingles(text):
    found = words(text)
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[a] != root[b] and linked(a, b):
                    low = min(root[a], root[b])
                    root = {k: low if v in (root[a], root[b]) else v for k, v in root.items()}
                    changed = True
    return root


def random_texts(seed, n=90):
    """Made-up documents, some of them edited copies of earlier ones."""
    rng, texts = random.Random(seed), []
    vocabulary = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    for _ in range(n):
        if texts and rng.random() < 0.6:
            found = rng.choice(texts).split(" ")
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                found[rng.randrange(len(found))] = rng.choice(vocabulary)
            texts.append(" ".join(found))
        else:
            texts.append(" ".join(rng.choices(vocabulary, k=rng.choice([3, 20, 80, 150]))) + " " + passage)
    return list(enumerate(texts))


def test_exact_duplicates_on_odd_rows(odd):
    got = exact_dedup.mark_duplicates(odd).collect()
    assert len(got) == len(ODD)
    groups = {}
    for doc_id, text in ODD:
        groups.setdefault(plain(text), []).append(doc_id)
    keys = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in got:
        ids = keys[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
        assert row.kept == (row.doc_id == row.keep_id)


def test_dropping_keeps_one_row_for_each_text(odd):
    left = exact_dedup.drop_duplicates(odd)
    assert left.columns == odd.columns
    rows = [(r.doc_id, plain(r.text)) for r in left.collect()]
    assert len(rows) == len({t for _, t in rows}) == len({plain(t) for _, t in ODD})
    assert (4, "one two three four five six") in rows and (1, "") in rows


def test_dropping_keeps_every_text_of_rows_that_share_an_id(documents):
    head = "the same beginning " * 5
    texts = [head + "one", head + "one", head + "two", head + "two", head + "six"]
    rows = [(None, t) for t in texts] + [(5, t + " more") for t in texts]
    left = exact_dedup.drop_duplicates(documents(rows)).collect()
    assert sorted(r.text for r in left) == sorted({t for _, t in rows})


def test_many_open_groups_are_hashed_in_place(documents, monkeypatch):
    docs = documents([(k, f"text {k % 7}") for k in range(40)])
    expected = {tuple(r) for r in exact_dedup.mark_duplicates(docs).collect()}
    monkeypatch.setattr(exact_dedup, "broadcast_if_small", lambda stored, most=0: stored)
    assert {tuple(r) for r in exact_dedup.mark_duplicates(docs).collect()} == expected


def test_near_duplicates_equal_brute_force(documents):
    rows = random_texts(1)
    sets = {i: shingles(t) for i, t in rows}
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    root = components(list(sets), linked)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(documents(rows)).collect()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert len(set(root.values())) < len(root) - 10


def test_corpus_pipeline_drops_near_copies_from_80_percent_on(spark, documents):
    text = [f"w{k}" for k in range(60)]
    near, far = text.copy(), text.copy()
    near[30] = "other"
    far[20] = far[40] = "other"
    rows = [(k, " ".join(t)) for k, t in enumerate((text, near, far))]
    a, b, c = (shingles(t) for _, t in rows)
    assert 0.8 <= len(a & b) / len(a | b) < 0.85 and max(len(x & c) / len(x | c) for x in (a, b)) < 0.8
    left = corpus_pipeline.drop_near_copies(spark, documents(rows), "")
    assert {r.doc_id for r in left.collect()} == {0, 2}
    assert near_dedup.drop_near_duplicates(documents(rows)).count() == 3


def test_rows_that_share_an_id_are_dropped_by_their_own_text(documents):
    text = [f"w{k}" for k in range(60)]
    near, other = " ".join(text + ["end"]), " ".join(text[::-1])
    rows = [(1, " ".join(text)), (2, near), (2, other), (2, other), (2, ""), (3, "short")]
    got = near_dedup.near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [
        (1, 56, 1), (2, 0, 2), (2, 56, 2), (2, 56, 2), (2, 57, 1), (3, 1, 3)]
    left = near_dedup.drop_near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id, r.text) for r in left) == sorted([rows[0], rows[2], rows[4], rows[5]])


def test_large_groups_are_linked_across_blocks(documents, monkeypatch):
    rows = random_texts(2, 60)
    expected = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(documents(rows)).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 3)
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(documents(rows)).collect()} == expected


def test_near_duplicates_on_odd_rows(odd):
    got = near_dedup.near_duplicates(odd).collect()
    assert len(got) == len(ODD)
    by_id = {(r.doc_id, r.n_shingles): r for r in got}
    assert by_id[1, 0].component_id == 1 and by_id[2, 0].kept and by_id[3, 0].kept
    assert by_id[5, 2].component_id == 4 and not by_id[5, 2].kept
    assert by_id[7, 1].component_id == 6
    assert by_id[9, 1].kept and by_id[None, 0].component_id is None
    left = near_dedup.drop_near_duplicates(odd)
    assert left.columns == odd.columns
    assert {5, 7}.isdisjoint(r.doc_id for r in left.collect())


def test_empty_tables(documents):
    none = documents([(1, "x")]).filter("doc_id > 1")
    for result in (exact_dedup.mark_duplicates(none), exact_dedup.drop_duplicates(none),
                   near_dedup.near_duplicates(none), near_dedup.drop_near_duplicates(none),
                   line_dedup.repeated_lines(none)):
        assert result.count() == 0


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 300)
    links = [(nodes[k], nodes[k + 1]) for k in range(99)] + [(nodes[100], n) for n in nodes[101:200]]
    links += [(n, n) for n in nodes[200:]]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {n: min(part) for part in (nodes[:100], nodes[100:200]) for n in part if n != min(part)}
    assert got == expected


def brute_lines(rows):
    """Removed line numbers, in the order of documents and lines."""
    earlier, removed = [], {}
    for doc_id, text in sorted(rows):
        removed[doc_id] = []
        for number, line in enumerate((text or "").split("\n")):
            found = set(words(line))
            if not found:
                continue
            if any(100 * len(found & e) >= line_dedup.PERCENT * len(found | e) for e in earlier):
                removed[doc_id].append(number)
            earlier.append(found)
    return removed


def test_repeated_lines_equal_brute_force(documents):
    rng, lines = random.Random(4), []
    for _ in range(260):
        if lines and rng.random() < 0.5:
            found = rng.choice(lines).split(" ")
            for _ in range(rng.choice([0, 1, 1, 3])):
                found[rng.randrange(len(found))] = f"w{int(rng.paretovariate(0.6)) % 900}"
        else:
            found = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(rng.choice([1, 4, 12, 30, 70]))]
        lines.append(" ".join(found))
    rows = [(k, "\n".join(lines[4 * k:4 * k + 4]) + ("\n\n" if k % 5 else "")) for k in range(65)]
    rows += [(100, None), (101, ""), (102, "\n \n"), (103, rows[0][1].upper())]
    docs = documents(rows)
    got = line_dedup.repeated_lines(docs)
    expected = brute_lines(rows)
    assert {r.doc_id: r.removed for r in got.collect()} == expected
    assert sum(map(len, expected.values())) > 80
    cleaned = docs.join(got, "doc_id").select("doc_id", line_dedup.without_lines().alias("text"))
    for doc_id, text in cleaned.collect():
        kept = [line for k, line in enumerate((dict(rows)[doc_id] or "").split("\n")) if k not in expected[doc_id]]
        assert text == "\n".join(kept)


def test_short_lines_with_one_other_word_are_repeated(documents):
    rows = [(1, "a b c d e f g h i j"), (2, "a b c d X f g h i j\na b c d X f g h Y j")]
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(documents(rows)).collect()} == {1: [], 2: [0, 1]}


def test_repeated_lines_on_odd_rows(odd):
    got = line_dedup.repeated_lines(odd).collect()
    assert len(got) == len(ODD)
    assert sorted(len(r.removed) for r in got if r.doc_id == 5) == [1, 2]
    assert [r.removed for r in got if r.doc_id == 7] == [[0]]


def test_memory_to_describe_lines_does_not_grow_with_a_batch(spark):
    order = spark.sparkContext.broadcast(line_dedup.rarity_order(np.ones(line_dedup.COUNTERS, np.int64)))
    docs = MagicMock()
    line_dedup._described(docs, order)
    describe = docs.select.return_value.mapInArrow.call_args.args[0]

    def rows_and_peak(_):
        texts = ["\n".join(f"line {k} of text {n} " + "more words " * 20 for k in range(20)) for n in range(5000)]
        batch = pa.record_batch([pa.array(range(5000)), pa.array(texts, pa.string()).cast(pa.binary())], ["doc_id", "text"])
        del texts
        tracemalloc.start()
        rows = sum(found.num_rows for found in describe(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return rows, peak

    rows, peak = spark.sparkContext.parallelize([0], 1).map(rows_and_peak).first()
    assert rows == 5000 * 20
    assert peak < 120e6


def test_sets_of_different_size_classes_meet(documents):
    """Sets of 15 and 18 words are on both sides of the end of a class of sizes."""
    long = [f"w{k}" for k in range(18)]
    rows = [(1, " ".join(long)), (2, " ".join(long[:15])), (3, " ".join(long[:12]))]
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(documents(rows)).collect()} == {1: [], 2: [0], 3: [0]}


def test_shingle_sets_match_words():
    rng = np.random.default_rng(0)
    for _ in range(50):
        text = "".join(rng.choice(list("aAbB \t\n\x0bé"), rng.integers(0, 60)))
        assert len(near_dedup.shingle_set(text.encode())) == len(shingles(text))


def test_steps_work_with_columns_of_any_name(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, "a", "x", 1, 1), (2, text, "a", None, 2, 2), (3, text + " more", "b", "y", 3, 3), (4, None, None, "z", 4, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id string, _text int, `odd.name` int")
    for step, kept in ((exact_dedup.drop_duplicates, {1, 3, 4}), (near_dedup.drop_near_duplicates, {1, 4})):
        left = step(docs)
        assert left.columns == docs.columns
        assert {tuple(r) for r in left.collect()} == {r for r in rows if r[0] in kept}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)


def test_words_of_lines_are_shuffled_once_to_find_earlier_ones(spark, capsys):
    sets = materialize(spark.createDataFrame(
        [(n, 10, 0, 0, [1, 2 + n % 3]) for n in range(30)],
        "number long, size int, sketch long, other_sketch long, prefix array<int>"))
    pairs = line_dedup.pairs_with_earlier(sets, materialize(sets.filter("number IN (3, 7)").select("number")))
    assert {tuple(r) for r in pairs.collect()} == {(n, m) for n in range(30) for m in range(n) if n not in (3, 7)}
    capsys.readouterr()
    pairs.explain()
    assert "ReusedExchange" in capsys.readouterr().out.split("Initial Plan")[0]


def test_steps_that_store_their_result_drop_their_shuffled_rows(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    with short_lived_shuffles(spark):
        assert spark.conf.get(setting) == "true"
    assert spark.conf.get(setting) == before
