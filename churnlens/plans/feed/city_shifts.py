"""When the daily number of churn events in a city moved to a new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.utc import utc_day
from churnlens.operators.changes import churn_events, upserts_with_previous_status
from churnlens.operators.shares import is_status

PERIODS = "city string, first_day date, last_day date, churn_events bigint, events_per_day double"


def level_periods(events: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Cut daily counts into periods of one level each: first day and the day after the last, from 0.

    The cuts make the sum of E ln(E / D) - penalty over the periods largest, for E events in D days;
    that is the likelihood of a constant daily rate in each.  Ties go to fewer periods, then to earlier cuts.
    """
    days, so_far = len(events), np.concatenate([[0], np.cumsum(events)])
    best, periods, ends = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for start in range(days - 1, -1, -1):
        count, length = so_far[start + 1:] - so_far[start], np.arange(1, days - start + 1)
        value = count * np.log(np.maximum(count, 1) / length) - penalty + best[start + 1:]
        top = value.max()
        # Rounding must not decide a tie.
        tied = np.flatnonzero(value >= top - 1e-9 * max(1.0, abs(top)))
        chosen = tied[np.argmin(periods[start + 1 + tied])]
        best[start], periods[start], ends[start] = top, periods[start + 1 + chosen] + 1, start + 1 + chosen
    found, start = [], 0
    while start < days:
        found.append((start, int(ends[start])))
        start = int(ends[start])
    return found


def churn_shifts_by_city(snapshot: DataFrame, changes: DataFrame, *, penalty: float = 10.0) -> DataFrame:
    """Per city with churn events, its periods of one level between the first and the last event of any city.

    A churn event is an upsert to 'Churned' from another status; a customer's first upsert counts unless the
    snapshot already has them as churned.  It belongs to the city it names, NULL being one, and to its UTC day.  A higher
    ``penalty`` finds fewer, clearer shifts.  A task holds one city's daily counts, at most one per day of the feed.
    """
    upserts = upserts_with_previous_status(changes, ["city"])
    upserts = upserts.where(churn_events(upserts))
    gone = snapshot.where(is_status("Churned") & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    events = upserts.where("prev_exists").select("city", "changed_at").unionByName(
        upserts.where("not prev_exists").join(gone, "customer_id", "left_anti").select("city", "changed_at"))
    daily = events.groupBy("city", utc_day("changed_at").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))

    def cut(city: pd.DataFrame) -> pd.DataFrame:
        first, last = city["first"].iloc[0], city["last"].iloc[0]
        counts = np.zeros((last - first).days + 1, np.int64)
        for day, events in zip(city["day"], city["events"]):
            counts[(day - first).days] = events
        rows = [(city["city"].iloc[0], first + dt.timedelta(days=a), first + dt.timedelta(days=b - 1), int(counts[a:b].sum()),
                 counts[a:b].sum() / (b - a)) for a, b in level_periods(counts, penalty)]
        return pd.DataFrame(rows, columns=["city", "first_day", "last_day", "churn_events", "events_per_day"])

    return daily.crossJoin(F.broadcast(span)).groupBy("city").applyInPandas(cut, PERIODS)
