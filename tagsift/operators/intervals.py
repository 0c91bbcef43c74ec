"""Confidence intervals of model accuracies from redrawn test sets.

A redrawn test set holds every case a random number of times, once on average.
Cases on which all models did equally well are alike, and the number of times that
``n`` of them are drawn together is one Poisson number of mean ``n``.  So cases are
first counted by what the models made of them, and the work no longer depends on
their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Redrawn test sets.
DRAWS = 2000


def redrawn_sums(cases: DataFrame, values: list[str], draws: int = DRAWS, seed: int = 42) -> DataFrame:
    """draw, and for each redrawn set of cases the sum of each value column.

    Values are whole numbers.  All columns see the same draws, which depend on the
    cases alone and not on how they are spread over tasks.
    """
    alike = cases.groupBy(*values).agg(F.count(F.lit(1)).alias("alike"))

    def redraw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((draws, len(values)), np.int64)
        for batch in batches:
            for *row, n in zip(*(c.to_pylist() for c in batch.columns)):
                times = np.random.default_rng([seed, *row]).poisson(n, draws)
                sums += times[:, None] * np.array(row, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(draws), pa.int32()), *map(pa.array, sums.T)], ["draw", *values])

    schema = ", ".join(["draw int", *[f"`{v}` bigint" for v in values]])
    return alike.mapInArrow(redraw, schema).groupBy("draw").agg(*[F.sum(v).alias(v) for v in values])


def accuracy_intervals(cases: DataFrame, right: list[str], size: str = "n_test", draws: int = DRAWS) -> DataFrame:
    """For each column of ``right``: accuracy, its lead over the first column's, and 95 % intervals of both.

    ``cases`` has one row for each case that is drawn as a whole: its number of rows in
    ``size``, and how many of them each model got right.  Without cases all numbers
    but ``n_test`` are null.
    """
    def share(number: Column) -> Column:
        return F.try_divide(number.cast("double"), F.col(size).cast("double"))

    leads = {name: F.col(name) - F.col(right[0]) for name in right}
    sums = redrawn_sums(cases, [size, *right], draws)
    ends = F.array(F.lit(0.025), F.lit(0.975))
    intervals = sums.agg(
        *[F.percentile(share(F.col(name)), ends).alias(f"range_{name}") for name in right],
        *[F.percentile(share(leads[name]), ends).alias(f"lead_range_{name}") for name in right],
    )
    total = cases.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (size, *right)])
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                F.col(size).alias("n_test"),
                share(F.col(name)).alias("accuracy"),
                F.get(f"range_{name}", F.lit(0)).alias("accuracy_low"),
                F.get(f"range_{name}", F.lit(1)).alias("accuracy_high"),
                share(leads[name]).alias("lead"),
                F.get(f"lead_range_{name}", F.lit(0)).alias("lead_low"),
                F.get(f"lead_range_{name}", F.lit(1)).alias("lead_high"),
            )
            for name in right
        ]
    )
    return total.crossJoin(intervals).select(F.inline(rows))  # one row each
