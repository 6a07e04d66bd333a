"""Jobs over the whole topic do their costly steps once, and on no more rows than they need."""

import datetime as dt

from ledgerflow.operators.dedup import source_vs_topic
from ledgerflow.operators.lateness import watermark_losses
from ledgerflow.operators.stats import amount_outliers
from ledgerflow.schemas import OFFSET_LOG, TRANSACTION

AT = dt.datetime(2024, 3, 1, 9)


def transactions(spark, rows):
    """Made-up transactions from (offset, id, amount, time)."""
    return spark.createDataFrame([("t", 0, offset, AT, key, "u1", amount, str(time), time)
                                  for offset, key, amount, time in rows], TRANSACTION)


def counted_in(read):
    """A step for ``mapInArrow`` that adds the number of rows to an accumulator."""
    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    return counted


def test_outliers_read_transactions_once(spark):
    """Landed copies each count; rows without a user or an amount do not."""
    read = spark.sparkContext.accumulator(0)
    rows = [(0, n, "u1", 5.0) for n in range(20)] + [(1, 7, "u1", 90.0)] * 2
    rows += [(2, n, None, 5.0) for n in range(20)] + [(2, 20, None, 90.0), (3, 0, "u1", None), (3, 1, "u2", None)]
    schema = "partition int, offset bigint, user_id string, amount double"
    found = amount_outliers(spark.createDataFrame(rows, schema).mapInArrow(counted_in(read), schema))
    assert [tuple(r)[:4] for r in found.collect()] == [(1, 7, "u1", 90.0)] * 2
    assert read.value == len(rows)
    assert amount_outliers(spark.createDataFrame([], schema)).count() == 0


def test_losses_to_a_watermark_read_transactions_once(spark):
    read = spark.sparkContext.accumulator(0)
    rows = [(0, "a", 1.0, AT), (1, "b", 2.5, AT - dt.timedelta(hours=2)), (2, "c", 4.0, AT)]
    log = [("user_stats", n, "run", "t", 0, n, n + 1, AT, AT) for n in range(3)]
    losses = watermark_losses(transactions(spark, rows).mapInArrow(counted_in(read), TRANSACTION),
                              spark.createDataFrame(log, OFFSET_LOG), (0, 60, 360))
    assert sorted(tuple(r) for r in losses.collect()) == [(0, 1, 2.5, 1), (60, 1, 2.5, 1), (360, 0, 0.0, 0)]
    assert read.value == len(rows)


def test_reconciling_leaves_out_ids_that_the_source_lacks(spark, capsys):
    topic = transactions(spark, [(0, "a", 1.0, AT), (1, "a", 2.0, AT), (1, "a", 2.0, AT), (2, "b", 3.0, AT),
                                 (3, "other", 9.0, AT), (4, None, 9.0, AT)])
    source = spark.createDataFrame([("a", 2.0), ("a", 2.0), ("b", 4.0), ("c", 5.0), (None, 9.0)],
                                   "transaction_id string, amount double")
    result = source_vs_topic(source, topic)
    assert sorted(map(tuple, result.collect()), key=str) == [
        ("a", True, True, 2), ("b", True, False, 1), ("c", False, None, 0)]
    result.explain()
    assert "LeftSemi" in capsys.readouterr().out
