"""Comparison of two tables as bags of rows, for checking written data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_bags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row of either table, in the columns of the second, with how often it stands in each
    (``n_before``, ``n_after``).  NULL equals NULL and differs from empty text.
    Repeats are combined before the shuffle."""
    sides = (before.select(*after.columns).withColumn("_after", F.lit(False))
             .unionByName(after.withColumn("_after", F.lit(True))))
    return sides.groupBy(*after.columns).agg(F.count_if(~F.col("_after")).alias("n_before"),
                                              F.count_if("_after").alias("n_after"))


def judged_rows(compared: DataFrame) -> DataFrame:
    """Every row of the second table, repeats included, with ``changed``: whether the
    first has no such row, or fewer of them.  For rows that repeat a bounded number
    of times, like those with a key."""
    rows = compared.filter("n_after > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n_after"))))
    return rows.withColumn("changed", F.col("_copy") > F.col("n_before")).drop("n_before", "n_after", "_copy")


def changed_rows(compared: DataFrame, key: list[str]) -> DataFrame:
    """The rows of :func:`compare_bags` that one table has more often, those of both
    sides next to each other where their ``key`` is the same: ``before`` and
    ``after``, NULL where there is none."""
    row = F.struct(*[c for c in compared.columns if c not in ("n_before", "n_after")])

    def side(more: str, less: str, name: str) -> DataFrame:
        return compared.filter(F.col(more) > F.col(less)).select(F.struct(*key).alias(f"_{name}"), row.alias(name))

    lost, new = side("n_before", "n_after", "before"), side("n_after", "n_before", "after")
    return lost.join(new, F.col("_before").eqNullSafe(F.col("_after")), "full_outer").select("before", "after")
