"""Mixing budgets and shard sizes against their definitions."""

import itertools
import random
import statistics
import time
import zlib
from collections import Counter

import pytest

from ledgerflow.llm import mixing, sharding
from tests.llm.conftest import ODD


def test_budget_fit_is_optimal_for_small_cases():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randrange(1, 12): rng.randrange(1, 4) for _ in range(3)}
        budget = rng.randrange(0, 50)
        taken = mixing.fit_budget(counts, budget)
        assert all(0 <= taken[n] <= counts[n] for n in counts)
        total = sum(n * c for n, c in taken.items())
        assert total <= budget
        proportional = {n: c * budget // sum(a * b for a, b in counts.items()) for n, c in counts.items()}
        if budget < sum(a * b for a, b in counts.items()):
            free = [range(min(proportional[n], counts[n]), counts[n] + 1) for n in counts]
            best = max(s for c in itertools.product(*free) if (s := sum(n * k for n, k in zip(counts, c))) <= budget)
            assert total == best


def test_large_budgets_are_met():
    rng = random.Random(2)
    counts = {n: rng.randrange(1, 3000) for n in rng.sample(range(1, 20_000), 4000)}
    budget = sum(n * c for n, c in counts.items()) // 3
    taken = mixing.fit_budget(counts, budget)
    assert 0 <= budget - sum(n * c for n, c in taken.items()) <= 1
    assert all(0 <= taken[n] <= counts[n] for n in counts)


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(k, "w " * rng.randrange(0, 60), rng.choice(["a", "b", "c", "É", "z", None, "big", "big", "big"])) for k in range(600)]
    rows += [(1000 + k, "same text here", "one") for k in range(200)] + [(5000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets, taken = plain_targets(sizes), Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.copies in (0, 1, 2)
        assert r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.size * r.copies
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 3
    assert {(r.doc_id, r.copies) for r in mixing.mix_sources(docs.repartition(2)).collect()} == {(r.doc_id, r.copies) for r in got}
    mixed = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in got if r.copies or r.size})


def test_mix_of_odd_rows(odd):
    assert mixing.mix_sources(odd).count() == len(ODD)
    assert mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mix_sources(odd.filter("doc_id < 0")).count() == 0


def test_hypergeometric_draws_follow_the_law():
    rng = random.Random(4)
    draws = Counter(sharding.hypergeometric(rng, 6, 14, 8) for _ in range(40_000))
    from math import comb
    for k in range(7):
        expected = comb(6, k) * comb(14, 8 - k) / comb(20, 8)
        assert draws[k] / 40_000 == pytest.approx(expected, abs=0.012)
    large = sharding.hypergeometric(rng, 5_000_000_000, 35_000_000_000, 4_000_000)
    assert abs(large - 500_000) < 5_000


def test_matrix_has_exact_sums():
    rows = [17, 0, 5, 120, 1, 44]
    matrix = sharding.communication_matrix(rows, 8, 1)
    assert [sum(r) for r in matrix] == rows
    columns = [sum(c) for c in zip(*matrix)]
    assert sum(columns) == sum(rows) and max(columns) - min(columns) <= 1


def test_shards_are_exact_and_gapless(documents):
    rows = [(k, "é" * (k % 9)) for k in range(203)] + ODD
    got = sharding.shuffle_into_shards(documents(rows)).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {27} and len(slots) == 8
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == expected
    assert sharding.shuffle_into_shards(documents(rows).filter("doc_id < 0")).count() == 0


def test_draws_from_billions_keep_mean_and_spread():
    rng = random.Random(5)
    good, bad, count = 5_000_000_000, 35_000_000_000, 1_000_000
    started = time.process_time()
    draws = [sharding.hypergeometric(rng, good, bad, count) for _ in range(600)]
    assert (time.process_time() - started) / len(draws) < 0.05
    spread = (count * 0.125 * 0.875) ** 0.5
    assert abs(statistics.mean(draws) - count * 0.125) < 4 * spread / len(draws) ** 0.5
    assert statistics.stdev(draws) == pytest.approx(spread, rel=0.12)


def test_every_shard_draws_from_everywhere(documents):
    got = sharding.shuffle_into_shards(documents([(k, "") for k in range(4000)]), 4).collect()
    for shard in range(4):
        ids = [r.doc_id for r in sorted(got, key=lambda r: r.slot) if r.shard == shard]
        assert 1800 < sum(ids) / len(ids) < 2200
        assert 300 < sum(a < b for a, b in zip(ids, ids[1:])) < 700
