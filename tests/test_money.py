"""Exact totals, means and outliers for amounts with any number of decimals."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.money import money_mean, money_sum, total
from ledgerflow.operators import parse, stats

AMOUNTS = {
    "small": [0.0049999],
    "half": [0.005, 0.01],
    "negative half": [-0.005],
    "negative": [-1.25, 0.005, -3.1],
    "many places": [0.1] * 7 + [1e-15, 2.675],
    "cancelling": [1e14 + 0.25, -1e14, 0.005],
    "beyond cents": [3e15, 1e20, 0.01],
    "zero": [-0.001],
    "none": [None],
}


def _cents(value):
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP)) + 0.0


def test_totals_and_means_are_rounded_once(spark):
    rng = random.Random(3)
    groups = AMOUNTS | {f"g{i}": [round(rng.uniform(-50, 50), rng.randrange(9)) for _ in range(rng.randrange(1, 9))]
                        for i in range(200)}
    rows = spark.createDataFrame([(g, a) for g, amounts in groups.items() for a in amounts], "g string, amount double")
    found = (rows.repartition(5).groupBy("g").agg(total(F.col("amount")).alias("t"), F.count("amount").alias("n"))
             .select("g", money_sum(F.col("t")).alias("total"), money_mean(F.col("t"), F.col("n")).alias("mean")))
    for r in found.collect():
        exact = [Decimal(repr(a)) for a in groups[r.g] if a is not None]
        if not exact:
            assert (r.total, r.mean) == (None, None)
            continue
        assert r.total == _cents(sum(exact)), r.g
        assert math.isclose(r.mean, _cents(sum(exact) / len(exact)), rel_tol=0 if r.g != "beyond cents" else 1e-15), r.g


def test_absurd_amounts_neither_fail_nor_disappear(spark):
    rows = spark.createDataFrame([(1e300,), (1e27,), (5.0,)], "amount double")
    row = rows.agg(total(F.col("amount")).alias("t")).select(money_sum(F.col("t")), money_mean(F.col("t"), F.lit(3))).first()
    assert row[0] == pytest.approx(1e300) and row[1] == pytest.approx(1e300 / 3)


def _outliers(spark, users):
    rows = spark.createDataFrame([(0, i, u, float(a)) for u, amounts in users.items() for i, a in enumerate(amounts)],
                                 "partition int, offset bigint, user_id string, amount double")
    return {(r.user_id, r.amount): r.z for r in stats.amount_outliers(rows).collect()}


def test_outliers_of_any_size(spark):
    found = _outliers(spark, {
        "tiny": [0.001] * 20 + [0.004],
        "on the limit": [5.55] * 9 + [7.77],       # the odd one of ten is exactly three deviations off
        "on the limit, many places": [5.55] * 9 + [7.77777777777],
        "beyond it": [5.55] * 10 + [7.77],
        "huge": [1e11] * 11 + [9e11],
        "absurd": [1e200] * 11 + [9e200],
        "equal": [3.3] * 40,
        "few": [1.0] * 8 + [900.0],
    })
    assert found.keys() == {("tiny", 0.004), ("beyond it", 7.77), ("huge", 9e11), ("absurd", 9e200)}
    assert found["beyond it", 7.77] == pytest.approx(math.sqrt(10))
    assert found["absurd", 9e200] == pytest.approx(math.sqrt(11))


def test_outlier_sums_of_a_huge_user_do_not_overflow(spark):
    rows = spark.range(2_000_000).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("u").alias("user_id"),
        F.when(F.col("id") == 7, 9.9e9).otherwise(999_999_999.999999).alias("amount"))
    assert [r.offset for r in stats.amount_outliers(rows).collect()] == [7]


@pytest.mark.parametrize("message, expected", [
    ('{"transaction_id": 103.0, "amount": 1E2, "user_id": 1.10}', ("103.0", "1.10", 100.0)),
    ('{"transaction_id": -0, "amount" : 12345678901234567890 }', ("-0", None, 12345678901234567890.0)),
    ('{"transaction_id": 1.}', (None, None, None)),
    ('{"transaction_id": 01}', (None, None, None)),
    ('{"transaction_id": 5 "user_id": 6}', (None, None, None)),
    (r'{"transaction_id": "say \"user_id\": 5, ", "user_id": 7}', ('say "user_id": 5, ', "7", None)),
    ('{"meta": {"user_id": 1e1}, "user_id": 2e0}', (None, "2e0", None)),
])
def test_numbers_keep_their_text(spark, message, expected):
    row = (bytearray(message.encode()), "t", 0, 1)
    rows = spark.createDataFrame([row], "value binary, topic string, partition int, offset bigint")
    found = parse.parse_transactions(rows.withColumn("timestamp", F.current_timestamp())).first()
    assert (found.transaction_id, found.user_id, found.amount) == expected
