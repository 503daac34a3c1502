"""Fit models with one coefficient per value of a few attributes, exactly and on all rows.

Rows that agree in all attributes are counted once and stored, so a step of the fit works on
the combinations that occur, however many rows there are.  Tasks add up their part of the sums
a step needs; only these sums, whose size depends on the attributes' values alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import scratch_path

#: A step is the last one when it can raise the objective by no more than this.
ENOUGH = 1e-12


@dataclass
class CodedRows:
    """Combinations of attribute values, coded ``code0``, ``code1``, ..., with what was counted for each.

    ``values`` holds the (attribute, value) of every code; a combination has one code per attribute.
    """

    rows: DataFrame
    values: list[tuple[str, str | None]]
    codes: list[str]

    def summed(self, part: Callable[[np.ndarray, pd.DataFrame], np.ndarray]) -> np.ndarray:
        """The sum over all rows of ``part(indicators, rows)``; indicators are 1 where a row has a value."""
        codes, width = self.codes, len(self.values)

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                indicators = np.zeros((len(batch), width))
                for code in codes:
                    indicators[np.arange(len(batch)), batch[code]] = 1
                found = part(indicators, batch)
                total = found if total is None else total + found
            if total is not None:
                yield pd.DataFrame({"total": [np.asarray(total, float).tobytes()], "shape": [list(total.shape)]})

        found = self.rows.mapInPandas(add_up, "total binary, shape array<int>").collect()
        return sum((np.frombuffer(r.total).reshape(r["shape"]) for r in found), np.zeros(()))


def coded_rows(df: DataFrame, attributes: dict[str, Column], by: dict[str, Column], counts: dict[str, Column]) -> CodedRows:
    """Count the rows of ``df`` per combination of ``attributes`` and ``by``, and code the attributes' values.

    NULL is a value.  Attributes must have few values, because the fit's sums grow with the square of their number.
    """
    grouped = df.groupBy(*[c.cast("string").alias(f"attribute{n}") for n, c in enumerate(attributes.values())],
                         *[c.alias(name) for name, c in by.items()]).agg(*[c.alias(name) for name, c in counts.items()])
    path = scratch_path(df.sparkSession, "combinations")
    grouped.write.parquet(path)
    stored = df.sparkSession.read.schema(grouped.schema).parquet(path)
    found = stored.agg(*[F.collect_set(F.struct(f"attribute{n}")).alias(f"v{n}") for n in range(len(attributes))]).first()
    values, codes = [], []
    for n, name in enumerate(attributes):
        own = sorted({r[0] for r in found[n]}, key=lambda v: (v is not None, v or ""))
        known = [v for v in own if v is not None]
        place = F.array_position(F.array(*map(F.lit, known)).cast("array<string>"), F.col(f"attribute{n}"))
        # Without NULL among the values, the first known one has the attribute's first code.
        codes.append((F.coalesce(place, F.lit(0)) + (len(values) - int(len(own) == len(known)))).cast("int").alias(f"code{n}"))
        values += [(name, v) for v in own]
    return CodedRows(stored.select(*codes, *by, *counts), values, [f"code{n}" for n in range(len(attributes))])


def maximum(size: int, height: Callable[[np.ndarray], tuple[float, np.ndarray]],
            curvature: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Where a strictly concave function is highest, by Newton's method from 0.

    ``height`` gives its value and slope, ``curvature`` its negative second derivatives.
    """
    at = np.zeros(size)
    value, slope = height(at)
    while True:
        step = np.linalg.solve(curvature(at), slope)
        gain = float(slope @ step)
        if gain <= ENOUGH * max(1.0, abs(value)):
            return at
        while True:
            reached = height(at + step)
            # Rounding can hide the last, tiny gains.
            if reached[0] >= value - 1e-9 * abs(value):
                break
            step = step / 2
        at, (value, slope) = at + step, reached
