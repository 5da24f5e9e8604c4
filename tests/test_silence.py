"""The watch for silent registers against plain Python, on deliveries made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from tillshare import schemas
from tillshare.streaming.silence import silent_registers

RANDOM = random.Random(10)
START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def expected(deliveries, clock):
    found = set()
    for register in {k for k, _ in deliveries if k}:
        times = sorted({t for k, t in deliveries if k == register})
        for n in range(11, len(times) + 1):
            due = times[n - 1] + max(b - a for a, b in zip(times, times[1:n]))
            if (times[n] if n < len(times) else clock) > due:
                found.add((register, times[n - 1], due))
    return found


def test_silences_are_reported_once_while_they_last(spark, scratch):
    deliveries = []
    for register in ("a", "b", "c", "d", None):
        at = START
        for _ in range(90):
            at += dt.timedelta(minutes=RANDOM.choice([1, 30, 60, 200, 600]) * RANDOM.choice([1, 1, 1, 5]), microseconds=RANDOM.randint(0, 2))
            deliveries += [(register, at)] * RANDOM.choice([1, 1, 2])
    deliveries += [("short", START + dt.timedelta(hours=h)) for h in range(10)] + [("steady", START + dt.timedelta(hours=h)) for h in range(200)]
    deliveries.sort(key=lambda d: d[1])
    read, counts = 0, []
    for run, size in enumerate((50, 1, 350, len(deliveries))):
        some = deliveries[read : read + size]
        read += len(some)
        rows = [(k, i, START.date(), "h", Decimal(1), t) for i, (k, t) in enumerate(some)]
        spark.createDataFrame(rows, schemas.SCHEMAS[schemas.RECEIPT_LINES]).coalesce(1).write.parquet(f"{scratch}/landing/{run}")
        found = silent_registers(spark, f"{scratch}/landing/*", f"{scratch}/out").collect()
        rows = [(r.kkt_number, *(t.astimezone(dt.timezone.utc) for t in (r.last_delivery, r.due_at))) for r in found]
        assert len(rows) == len(set(rows)) and set(rows) == expected(deliveries[:read], some[-1][1])
        counts.append(len(rows))
    assert counts[0] == 0 and counts[2] > 3 and counts[3] > counts[2]
