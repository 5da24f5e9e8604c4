"""The report against a direct Python computation of its rules, on random small inputs."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from tillshare import schemas
from tillshare.functions.dates import Period
from tillshare.plans.report import ReportSpec, build_report
from tillshare.sources.tables import Inputs

BASE = dt.date(2019, 8, 1)
PERIOD = Period(BASE + dt.timedelta(days=2), BASE + dt.timedelta(days=6))
TS = dt.datetime(2019, 9, 1, tzinfo=dt.timezone.utc)

kkt = st.sampled_from(["k1", "k2", "k3", "k4", None])
day = st.integers(0, 9).map(lambda i: BASE + dt.timedelta(days=i))
amount = st.sampled_from([Decimal("-5.00"), Decimal("0.00"), Decimal("1.25"), Decimal("3.10"), Decimal("10.00"), None])
line = st.tuples(kkt, day, st.sampled_from(["h1", "h2", "h3"]), amount)
product = st.tuples(st.sampled_from(["h1", "h2", "h3"]), st.sampled_from(["A", "B", "b", None]))
category = st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), st.sampled_from(["FMCG", "HoReCa", None]), st.integers(1, 3))
info = st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), st.sampled_from(["o1", None]), st.sampled_from([1, 1, 2, 0, 7, None]), st.sampled_from(["N", "S", None]))
bound = st.one_of(st.none(), day, day)
# Most intervals overlap the period, so owners' shop sums land near the chain threshold of 3.
activity = st.one_of(
    st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), st.just(BASE), st.just(BASE + dt.timedelta(days=9))),
    st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), day, bound),
)


def q2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute(lines, products, cats, infos, acts, spec):
    sold = [l for l in lines if PERIOD.first <= l[1] <= PERIOD.last]
    if spec.categories is not None:
        if spec.corrected:
            top = {}
            for k, _, v in cats:
                top[k] = max(top.get(k, v), v)
            current = {}
            for k, c, v in cats:
                if v == top[k] and c is not None:
                    current[k] = c if k not in current or current[k] is None else min(current[k], c)
                current.setdefault(k, None)
            ok = {k for k, c in current.items() if c in spec.categories}
        else:
            ok = {k for k, c, _ in cats if c in spec.categories}
        sold = [l for l in sold if l[0] in ok]
    branded = [(k, d, b, a) for k, d, h, a in sold for ph, b in products if ph == h]
    rows = [{"receipt_date": d, "brand": b, "amount": a, "kkt": k} for k, d, b, a in branded]
    if spec.needs_registers and spec.corrected:
        active_keys = {a[0] for a in acts if a[2] is not None and a[2] >= PERIOD.first and a[1] <= PERIOD.last}
        active = {i for i in infos if i[0] in active_keys}
        shops = {}
        for i in active:
            shops.setdefault(i[1], set())
            if i[2] is not None:
                shops[i[1]].add(i[2])
        regs = {(i[0], i[3], "chain" if len(shops[i[1]]) >= 3 else "nonchain") for i in active}
        rows = [dict(r, region=reg, channel=ch) for r in rows for k, reg, ch in regs if k == r["kkt"]]
    elif spec.needs_registers:
        pairs = [(i, a) for i in infos for a in acts if i[0] == a[0] and a[2] is not None and a[2] >= PERIOD.first and a[1] <= PERIOD.last]
        sums = {}
        for i, _ in pairs:
            if i[2] is not None:
                sums[i[1]] = sums.get(i[1], 0) + i[2]
        regs = [(i[0], i[3], "chain" if sums.get(i[1], -1) >= 3 else "nonchain") for i, _ in pairs]
        rows = [dict(r, region=reg, channel=ch) for r in rows for k, reg, ch in regs if k == r["kkt"]]
    keys = spec.keys
    totals = {}
    for r in rows:
        key = tuple(r[k] for k in keys)
        prev = totals.get(key, None)
        if key not in totals:
            totals[key] = None
        if r["amount"] is not None:
            totals[key] = (prev or Decimal(0)) + r["amount"]
    groups = {}
    for key, t in totals.items():
        g = key[:-1]
        if t is not None:
            groups[g] = (groups.get(g) or Decimal(0)) + q2(t)
        else:
            groups.setdefault(g, None)
    out = []
    with localcontext() as ctx:
        ctx.prec = 60
        for key, t in totals.items():
            g = groups[key[:-1]]
            pct = None
            if t is not None and g not in (None, Decimal(0)):
                pct = q2((q2(t) / g).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP))
            out.append((*key, None if t is None else q2(t), pct))
    return sorted(out, key=repr)


@settings(max_examples=40, deadline=None)
@given(
    st.lists(line, min_size=10, max_size=30),
    st.lists(product, min_size=2, max_size=6),
    st.lists(category, min_size=2, max_size=8),
    st.lists(info, min_size=2, max_size=8),
    st.lists(activity, min_size=2, max_size=8),
    st.sampled_from([None, ("FMCG",), ("FMCG", "HoReCa"), ()]),
    st.booleans(), st.booleans(), st.booleans(), st.booleans(),
)
def test_report_equals_the_rules_computed_directly(spark, lines, products, cats, infos, acts, categories, d, r, c, corrected):
    spec = ReportSpec(PERIOD, categories, d, r, c, corrected=corrected)
    inputs = Inputs(
        spark,
        receipt_lines=spark.createDataFrame([(k, 1, dd, h, a, TS) for k, dd, h, a in lines], schemas.SCHEMAS[schemas.RECEIPT_LINES]),
        product_brands=spark.createDataFrame([(h, "n", b) for h, b in products], schemas.SCHEMAS[schemas.PRODUCT_BRANDS]),
        kkt_categories=spark.createDataFrame(cats, schemas.SCHEMAS[schemas.KKT_CATEGORIES]),
        kkt_info=spark.createDataFrame(infos, schemas.SCHEMAS[schemas.KKT_INFO]),
        kkt_activity=spark.createDataFrame(acts, schemas.SCHEMAS[schemas.KKT_ACTIVITY]),
    )
    got = sorted((tuple(x) for x in build_report(inputs, spec).collect()), key=repr)
    assert got == brute(lines, products, cats, infos, acts, spec)
