"""Days on which a register's usual turnover changed for good."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT_SCHEMA = "kkt_number string, shift_date date, mean_before double, mean_after double"
# Registers whose series are worked on together: bounds memory, and keeps the numbers of a step in the cache.
_REGISTERS_AT_ONCE = 64


def best_shifts(series: np.ndarray, shortest: int = 28, penalty: float = 3.0) -> list[int]:
    """First days of new levels in a daily series, by the cheapest way to cut it.

    A cut costs ``penalty`` times the mean squared difference of neighbouring days times the logarithm of
    the series' length; days cost their squared distance from their stretch's mean.  The best cuts of every
    beginning of the series are built from those of shorter ones, so no set of cuts is missed.
    Of equally cheap sets the one with the fewest cuts wins, then the one with the earliest.
    """
    return best_shifts_of_all([series], shortest, penalty)[0]


def best_shifts_of_all(series: Sequence[np.ndarray], shortest: int = 28, penalty: float = 3.0) -> list[list[int]]:
    """``best_shifts`` of each series, worked out together: one step handles the same day of all of them."""
    found: list[list[int]] = [[] for _ in series]
    costs = {}
    for i, s in enumerate(series):
        if len(s) >= 2 * shortest:
            steps = np.diff(s)
            cost = penalty * (steps @ steps) / len(steps) * np.log(len(s))
            if cost > 0:
                costs[i] = cost
    # Series that have ended are the first rows, so each step works on the rows from ``live`` on.
    order = sorted(costs, key=lambda i: len(series[i]))
    if not order:
        return found
    lengths = np.array([len(series[i]) for i in order])
    n, cost = lengths[-1], np.array([costs[i] for i in order])
    sums, squares = np.zeros((2, len(order), n + 1))
    for row, i in enumerate(order):
        centred = series[i] - series[i].mean()
        sums[row, 1 : lengths[row] + 1], squares[row, 1 : lengths[row] + 1] = np.cumsum(centred), np.cumsum(centred**2)
    tolerance = 1e-9 * np.maximum(cost, squares[np.arange(len(order)), lengths])
    # What the days before a stretch cost, if one begins at each day, less their squares; a stretch cannot begin before ``shortest``.
    before, last = np.full((len(order), n + 1), np.inf), np.zeros((len(order), n + 1), np.int64)
    before[:, 0] = 0
    shares = 1.0 / np.arange(n, 0, -1)

    def cuts(row: int, end: int) -> tuple[int, ...]:
        some = []
        while last[row, end]:
            end = int(last[row, end])
            some.append(end)
        return tuple(reversed(some))

    for end in range(shortest, n + 1):
        starts, live = end - shortest + 1, np.searchsorted(lengths, end)
        total = sums[live:, end, None] - sums[live:, :starts]
        total *= total
        total *= shares[n - end : n - end + starts]
        np.subtract(before[live:, :starts], total, out=total)
        best = total.argmin(axis=1)
        least = total[np.arange(len(best)), best]
        near = total <= (least + tolerance[live:])[:, None]
        for row in np.flatnonzero(np.count_nonzero(near, axis=1) > 1).tolist():
            equal = [((*cuts(live + row, s), s) if s else (), s) for s in np.flatnonzero(near[row]).tolist()]
            best[row] = min(equal, key=lambda c: (len(c[0]), c[0]))[1]
        last[live:, end] = best
        before[live:, end] = least + cost[live:]
    for row, i in enumerate(order):
        found[i] = list(cuts(row, int(lengths[row])))
    return found


def turnover_shifts(lines: DataFrame, shortest: int = 28, penalty: float = 3.0) -> DataFrame:
    """Per register, the days that begin a lasting new level of daily turnover, with the means around them.

    The series holds every calendar day from the register's first to its last sale day; days without amounts
    are 0.  Lines are summed per register and day first, so a group holds one row a day however busy its
    register is.  Lines without a register are left out.
    """
    turnover = F.coalesce(F.sum("total_sum"), F.lit(0)).cast("double")
    days = lines.where("kkt_number IS NOT NULL AND receipt_date IS NOT NULL").groupBy("kkt_number", "receipt_date").agg(turnover.alias("turnover"))

    # One row a register.  Finding shifts takes long for so few bytes, so the partitions' number is kept.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = days.repartition(tasks, "kkt_number").groupBy("kkt_number").agg(F.collect_list(F.struct("receipt_date", "turnover")).alias("days"))

    def shifts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _REGISTERS_AT_ONCE):
                some = batch.slice(at, _REGISTERS_AT_ONCE)
                yield _shifts_of(some["kkt_number"], some["days"], shortest, penalty)

    return series.mapInArrow(shifts, SHIFT_SCHEMA)


def _shifts_of(registers: pa.Array, days: pa.ListArray, shortest: int, penalty: float) -> pa.RecordBatch:
    """The shifts of some registers, given the days on which each sold and their turnover."""
    ends = np.cumsum(days.value_lengths().to_numpy())[:-1]
    sold = days.flatten()
    day = np.split(sold.field("receipt_date").cast(pa.int32()).to_numpy(), ends)
    turnover = np.split(sold.field("turnover").to_numpy(), ends)
    series = [np.zeros(d.max() - d.min() + 1) for d in day]
    for s, d, t in zip(series, day, turnover):
        s[d - d.min()] = t
    rows: list[tuple] = []
    for register, s, d, cuts in zip(registers.to_pylist(), series, day, best_shifts_of_all(series, shortest, penalty)):
        means = [float(part.mean()) for part in np.split(s, cuts)]
        rows += [(register, int(d.min()) + cut, *both) for cut, both in zip(cuts, zip(means, means[1:]))]
    columns = list(zip(*rows)) or [()] * 4
    types = pa.string(), pa.int32(), pa.float64(), pa.float64()
    arrays = [pa.array(c, t) for c, t in zip(columns, types)]
    arrays[1] = arrays[1].cast(pa.date32())
    return pa.RecordBatch.from_arrays(arrays, names=["kkt_number", "shift_date", "mean_before", "mean_after"])
