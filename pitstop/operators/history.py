"""Backfills: many daily snapshots in one job, each as of its own date.

A snapshot for date ``d`` sees the orders known at ``d``'s run (``d`` plus
``cut_hours``) and placed before midnight of ``d``.  Looping over dates would
rescan the order history once per date.  Instead every order *version* (one
row per ``order_id`` and ``loaded_at``) is turned into the interval of
snapshot dates for which it is the known state of its order::

    first date  = the first d whose run sees the version (d + cut >= loaded_at)
    stop date   = the first d whose run sees the next version (NULL: never)

Intersecting that with "placed before d" and a trailing window gives, per
feature, an interval of dates the version contributes to.  Each interval
becomes two events (+x at its start, -x at its end), events are summed per
(entity, date) with map-side partial aggregation, and a running sum per
entity over dates yields the value on every date.  An entity travels as
one row with its events and is unfolded into its dates last, so the shuffled
volume does not grow with the number of dates, however large the output is.
With ``ranges`` the entities are dealt into that many sorted ranges of their ids
before they are unfolded, so that the rows can be stored as they lie.

Dimension attributes (province, sector, ...) are today's values unless the
caller passes the profile history; then each date takes the profile of its own
run.  Likewise an order counts as fraud by the flag that its loads carry, or,
with chargebacks, from the first run after one was reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitstop.functions.dates import date_lit, day_diff, month_diff, year_diff
from pitstop.functions.ratios import safe_ratio
from pitstop.operators.entities import (
    MERCHANT_FEATURES,
    ORDER_FEATURES,
    SHOPPER_FEATURES,
    order_feature_columns,
    prior_order_stats,
    with_envelope,
)
from pitstop.operators.orders import NEXT, current_orders, order_versions
from pitstop.operators.profiles import profile_at

SUM = "decimal(38,2)"
MONEY_SUM = "decimal(28,2)"


def _ceil_date(ts: Column) -> Column:
    """The first date whose midnight is at or after ``ts``."""
    return F.date_add(F.to_date(ts - F.expr("INTERVAL '0.000001' SECOND")), 1)


def version_intervals(orders: DataFrame, cut_hours: int = 2, final_knowledge: bool = False) -> DataFrame:
    """Order versions with ``_from`` and ``_to``: the snapshot dates that see them.

    A version is the known state of its order for snapshot dates in
    ``[_from, _to)``; ``_to`` is NULL for a version never superseded.  With
    ``final_knowledge`` every date sees each order's latest version, as if
    all loads, late ones included, had arrived before the first run.
    """
    if final_knowledge:
        return current_orders(orders).withColumn("_from", date_lit("0001-01-01")).withColumn(
            "_to", F.lit(None).cast("date")
        )
    off = F.expr(f"INTERVAL {int(cut_hours)} HOURS")
    v = order_versions(orders)
    return v.withColumn("_from", _ceil_date(F.col("loaded_at") - off)).withColumn(
        "_to", _ceil_date(F.col("next_loaded_at") - off)
    )


def _narrow(orders: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and when each version was superseded if that is known already."""
    return orders.select("order_id", "created_at", "loaded_at", *columns, *[c for c in orders.columns if c == NEXT])


def _run_time(cut_hours: int) -> Column:
    """When the run of each row's snapshot date reads its inputs."""
    return F.col("snapshot_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(cut_hours))


def _bounds(start: str, end: str):
    return date_lit(start), F.date_add(date_lit(end), 1)


def _days_since(since: Column, start: str, end: str, dates: list[str] | None) -> Column:
    """The dates of ``[start, end]``, or those of ``dates``, from ``since`` on, as a list."""
    if dates is not None:
        return F.filter(F.array(*[date_lit(d) for d in sorted(set(dates))]), lambda d: since.isNull() | (d >= since))
    first = F.greatest(date_lit(start), F.coalesce(since, date_lit(start)))
    none = F.array().cast("array<date>")
    return F.when(first <= date_lit(end), F.sequence(first, date_lit(end), F.expr("INTERVAL 1 DAY"))).otherwise(none)


def _running_by_entity(
    events: DataFrame, entities: DataFrame, key: str, since: str, days: tuple, sums: list[str], maxes: list[str], exact: list[str],
    ranges: int | None,
) -> DataFrame:
    """Evaluate summed events on every one of ``days`` from each entity's ``since`` on.

    Entities and events meet as lists in one row per key, at most one event
    per date; only then are they unfolded, and their rows are not shuffled.
    """
    ev_cols, attributes = sums + maxes + exact, [c for c in entities.columns if c != key]
    event, entity = F.struct("snapshot_date", *ev_cols).alias("_event"), F.struct(*attributes).alias("_entity")
    e, s = events.select(key, event), entities.where(F.size(_days_since(F.col(since), *days)) > 0).select(key, entity)
    both = s.unionByName(e, allowMissingColumns=True).groupBy(key).agg(
        F.collect_list("_entity").alias("_entities"), F.collect_list("_event").alias("_events")).where(F.size("_entities") > 0)
    if ranges:
        both = both.repartitionByRange(ranges, key)
    no_event, no_entity = F.lit(None).cast(e.schema["_event"].dataType), F.lit(None).cast(s.schema["_entity"].dataType)
    asked = F.flatten(F.transform("_entities", lambda x: F.transform(
        _days_since(x[since], *days), lambda d: F.struct(d.alias("snapshot_date"), x.alias("_entity"), no_event.alias("_event")))))
    told = F.transform("_events", lambda v: F.struct(v["snapshot_date"].alias("snapshot_date"), no_entity.alias("_entity"), v.alias("_event")))
    u = both.select(key, F.inline(F.concat(asked, told))).select(
        key, "snapshot_date", F.col("_entity").isNotNull().alias("_grid"),
        *[F.col(f"_entity.{c}").alias(c) for c in attributes], *[F.col(f"_event.{c}").alias(c) for c in ev_cols])
    return _evaluated(u, [key, "snapshot_date", *attributes], key, sums, maxes, exact)


def _running(events: DataFrame, grid: DataFrame, key: str, sums: list[str], maxes: list[str], exact: list[str]) -> DataFrame:
    """Evaluate summed events at each grid row of the same key."""
    ev_cols = sums + maxes + exact
    g = grid.select("*", F.lit(True).alias("_grid"), *[F.lit(None).alias(c) for c in ev_cols])
    e = events.select(key, "snapshot_date", F.lit(False).alias("_grid"), *ev_cols)
    for c in grid.columns:
        if c not in (key, "snapshot_date"):
            e = e.withColumn(c, F.lit(None).cast(grid.schema[c].dataType))
    return _evaluated(g.unionByName(e), grid.columns, key, sums, maxes, exact)


def _evaluated(u: DataFrame, columns: list[str], key: str, sums: list[str], maxes: list[str], exact: list[str]) -> DataFrame:
    """The rows marked ``_grid``, with the events of their key evaluated at their date.

    ``sums`` are accumulated from the first date on, ``maxes`` are running
    maxima, ``exact`` are maxima of events on the grid row's own date.
    """
    upto = Window.partitionBy(key).orderBy("snapshot_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy(key).orderBy("snapshot_date").rangeBetween(Window.currentRow, Window.currentRow)
    r = u.select(
        *columns,
        "_grid",
        *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in sums],
        *[F.max(c).over(upto).alias(c) for c in maxes],
        *[F.max(c).over(same).alias(c) for c in exact],
    )
    return r.where("_grid").drop("_grid")


def _shopper_versions(orders: DataFrame, start: str, end: str, cut_hours: int, final_knowledge: bool = False) -> DataFrame:
    """Order versions that shoppers' snapshots in ``[start, end]`` count: those from ``_lo`` until before ``_hi``."""
    lo_d, hi_d = _bounds(start, end)
    v = version_intervals(_narrow(orders, "shopper_uuid", "order_value"), cut_hours, final_knowledge)
    return v.select(
        F.col("shopper_uuid").alias("uuid"), "created_at", F.col("order_value").cast(MONEY_SUM).alias("order_value"),
        F.greatest("_from", F.date_add(F.to_date("created_at"), 1), lo_d).alias("_lo"),
        F.least(F.coalesce(F.col("_to"), hi_d), hi_d).alias("_hi"),
    ).where(F.col("created_at").isNotNull() & (F.col("_lo") < F.col("_hi")))


def _shopper_events(end: str, dates: list[str] | None = None) -> Column:
    """What each of :func:`_shopper_versions` adds to its shopper's history, and when, as a list of events.

    An event without a date counts nowhere.
    """
    hi_d = F.date_add(date_lit(end), 1)
    lo, hi, created, c = F.col("_lo"), F.col("_hi"), F.col("created_at"), F.to_date("created_at")
    hi30, hi90 = F.least(hi, F.date_add(c, 31)), F.least(hi, F.date_add(c, 91))
    one = F.lit(1).cast("long")
    isnull_v = F.col("order_value").isNull().cast("long")
    notnull_v = F.col("order_value").isNotNull().cast("long")
    v0 = F.coalesce(F.col("order_value"), F.lit(0).cast(MONEY_SUM))
    z = F.lit(0).cast("long")
    zs = F.lit(0).cast(MONEY_SUM)
    ev = _shopper_event

    # latest order date: versions current to the end only ever enter, so a
    # running max is exact; superseded versions are expanded over their dates
    is_leaving = hi < hi_d
    events = F.array(
        ev(lo, one, notnull_v, v0, F.when(lo < hi30, one).otherwise(z),
           F.when(lo < hi30, v0).otherwise(zs), F.when(lo < hi30, isnull_v).otherwise(z),
           F.when(lo < hi90, one).otherwise(z), open_max=F.when(~is_leaving, created)),
        ev(F.when(is_leaving, hi), -one, -notnull_v, -v0, z, zs, z, z),
        ev(F.when((lo < hi30) & (hi30 < hi_d), hi30), z, z, zs, -one, -v0, -isnull_v, z),
        ev(F.when((lo < hi90) & (hi90 < hi_d), hi90), z, z, zs, z, zs, z, -one),
    )
    days = F.sequence(lo, F.date_sub(hi, 1), F.expr("INTERVAL 1 DAY"))
    if dates is not None:
        days = F.filter(F.array(*[date_lit(d) for d in dates]), lambda d: (d >= lo) & (d < hi))
    return F.when(is_leaving, F.concat(events, F.transform(days, lambda day: ev(day, closed_max=created)))).otherwise(events)


SHOPPER_SUMS = ["n_life", "n_val", "s_life", "n30", "s30", "n30null", "n90"]


def _shopper_event(d: Column, *sums: Column, open_max: Column | None = None, closed_max: Column | None = None) -> Column:
    """An event of date ``d`` that adds ``sums`` to ``SHOPPER_SUMS``, by default nothing."""
    sums = sums or [F.lit(0).cast(MONEY_SUM if s in ("s_life", "s30") else "long") for s in SHOPPER_SUMS]
    no_ts = F.lit(None).cast("timestamp_ntz")
    return F.struct(d.alias("snapshot_date"), *[c.alias(s) for c, s in zip(sums, SHOPPER_SUMS, strict=True)],
                    (no_ts if open_max is None else open_max).alias("open_max"),
                    (no_ts if closed_max is None else closed_max).alias("closed_max"))


def _shopper_values() -> list[Column]:
    """The shopper features of rows that hold the evaluated events and the profile of ``snapshot_date``."""
    d = F.col("snapshot_date")
    has = F.col("n_life") > 0
    last = F.greatest("open_max", "closed_max")
    return [
        year_diff(F.col("date_of_birth"), d).alias("shopper_age"),
        F.col("province").alias("shopper_province"),
        day_diff(F.col("registration_date"), d).alias("shopper_tenure_days"),
        F.col("n_life").cast("long").alias("shopper_n_orders_lifetime"),
        F.col("n30").cast("long").alias("shopper_n_orders_30d"),
        F.col("n90").cast("long").alias("shopper_n_orders_90d"),
        F.when(F.col("n_val") > 0, F.col("s_life")).cast(MONEY_SUM).alias("shopper_total_spend_lifetime"),
        F.when(~has, F.lit(0)).when(F.col("n_life") == F.col("n30null"), F.lit(None)).otherwise(F.col("s30"))
        .cast(MONEY_SUM).alias("shopper_total_spend_30d"),
        F.when(F.col("n_val") > 0, F.col("s_life").cast("double") / F.col("n_val").cast("double"))
        .alias("shopper_avg_order_value"),
        F.when(has, day_diff(last, d)).alias("shopper_days_since_last_order"),
    ]


PROFILE = ["date_of_birth", "province", "registration_date"]


def shopper_backfill(
    shoppers: DataFrame,
    orders: DataFrame,
    start: str,
    end: str,
    run_ts,
    version: str = "v1",
    cut_hours: int = 2,
    final_knowledge: bool = False,
    profiles: DataFrame | None = None,
    dates: list[str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Daily shopper snapshots for every date in ``[start, end]``, or for those of ``dates``.

    Equals the union of the single-date shopper snapshot over those dates,
    each with knowledge cut ``d + cut_hours``, except that ``created_at`` is
    ``run_ts`` on every row.  ``orders`` are raw loads (all versions).

    ``profiles`` are the versions of shopper profiles; each date then shows the
    profile of its own run, null before the first one.
    """
    # between dates far apart nothing is evaluated, so events wait for the next one and add up there
    apart = dates is not None and 2 * len(set(dates)) < (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    asked = sorted(set(dates)) if apart else None
    counts_from = F.col("snapshot_date")
    if apart:
        counts_from = F.get(F.filter(F.array(*[date_lit(d) for d in asked]), lambda d: d >= F.col("snapshot_date")), F.lit(0))
    per_day = (
        _shopper_versions(orders, start, end, cut_hours, final_knowledge)
        .select("uuid", F.inline(_shopper_events(end, asked)))
        .withColumn("snapshot_date", counts_from)
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("uuid", "snapshot_date")
        .agg(*[F.sum(s).alias(s) for s in SHOPPER_SUMS], F.max("open_max").alias("open_max"), F.max("closed_max").alias("closed_max"))
    )
    s = shoppers.select("uuid", *PROFILE)
    sums_and_maxes = (SHOPPER_SUMS, ["open_max"], ["closed_max"])
    if profiles is None:
        r = _running_by_entity(per_day, s, "uuid", "registration_date", (start, end, dates), *sums_and_maxes, ranges)
    else:
        g = s.withColumn("snapshot_date", F.explode(_days_since(F.col("registration_date"), start, end, dates)))
        r = _running(per_day, profile_at(g, profiles, "uuid", PROFILE, _run_time(cut_hours)), "uuid", *sums_and_maxes)
    out = r.select("uuid", "snapshot_date", *_shopper_values())
    return with_envelope(out, F.col("uuid"), F.col("snapshot_date"), run_ts, version, SHOPPER_FEATURES)


def with_shopper_snapshots(
    rows: DataFrame, key: str, date: Column, date_alias: str, shoppers: DataFrame, orders: DataFrame, start: str, end: str,
    cut_hours: int = 2, profiles: DataFrame | None = None,
) -> DataFrame:
    """``rows`` with ``date_alias`` and the shopper features of the daily snapshot of ``date``.

    They equal a join to :func:`shopper_backfill` on shopper and date; without such a snapshot they are null.  But no
    snapshot is built: rows and order versions meet once, by shopper, and each row reads off the history at its date.
    """
    lo_d, hi_d = _bounds(start, end)
    versions = _shopper_versions(orders, start, end, cut_hours).withColumnRenamed("uuid", "_shopper")
    asking = rows.select(F.col(key).alias("_shopper"), F.lit(True).alias("_grid"), date.alias("_date"),
                         *[F.col(c).alias(f"_row_{c}") for c in rows.columns if c != key])
    both = asking.unionByName(versions, allowMissingColumns=True)
    carried = ["_shopper", "_grid", *[c for c in asking.columns if c.startswith("_row_")]]
    events = F.when(F.col("_grid"), F.array(_shopper_event(F.col("_date")))).otherwise(_shopper_events(end))
    u = both.repartition("_shopper").select(*carried, F.inline(events)).where("_grid OR snapshot_date IS NOT NULL")
    r = _evaluated(u, [*[c for c in carried if c != "_grid"], "snapshot_date"], "_shopper", SHOPPER_SUMS, ["open_max"], ["closed_max"])
    j = r.join(shoppers.select("uuid", *PROFILE), F.col("_shopper") == F.col("uuid"), "left")
    d = F.col("snapshot_date")
    exists = F.col("uuid").isNotNull() & (d >= lo_d) & (d < hi_d) & (F.col("registration_date").isNull() | (F.col("registration_date") <= d))
    j = j.withColumn("_exists", exists)
    if profiles is not None:
        j = profile_at(j, profiles, "_shopper", PROFILE, _run_time(cut_hours), versions_key="uuid")
    values = [F.when(F.col("_exists"), v).alias(f) for v, f in zip(_shopper_values(), SHOPPER_FEATURES, strict=True)]
    return j.select(*[F.col("_shopper" if c == key else f"_row_{c}").alias(c) for c in rows.columns],
                    F.when(F.col("_exists"), d).alias(date_alias), *values)


def merchant_backfill(
    merchants: DataFrame,
    orders: DataFrame,
    start: str,
    end: str,
    run_ts,
    version: str = "v1",
    grid: DataFrame | None = None,
    cut_hours: int = 2,
    profiles: DataFrame | None = None,
    chargebacks: DataFrame | None = None,
    dates: list[str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Daily merchant snapshots for every date in ``[start, end]``, or for those of ``dates``.

    Each date's rates use orders placed in ``[d-60, d)`` and known at the
    date's run.  A hot merchant is one key among the pre-aggregated
    (merchant, date) events, never a hot task.

    ``profiles`` are the versions of merchant profiles; each date then shows
    the profile of its own run.  With ``chargebacks`` (``order_id``,
    ``reported_at``) an order counts as fraud from the first run after its
    first report, whatever its flag says.
    """
    lo_d, hi_d = _bounds(start, end)
    o = _narrow(orders, "merchant_id", "is_fraud", "is_rejected")
    v = version_intervals(o, cut_hours).where(F.col("created_at").isNotNull() & F.col("merchant_id").isNotNull())
    c = F.to_date("created_at")
    lo = F.greatest(F.col("_from"), F.date_add(c, 1), lo_d)
    hi = F.least(F.coalesce(F.col("_to"), hi_d), hi_d, F.date_add(c, 61))
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    rj0 = F.when(F.col("is_rejected") == 1, one).otherwise(zero)
    if chargebacks is None:
        known = F.when(F.col("is_fraud") == 1, lo)
    else:
        first = chargebacks.groupBy("order_id").agg(F.min("reported_at").alias("_reported"))
        v = v.join(first, "order_id", "left")
        known = F.greatest(lo, F.when(F.col("_reported").isNotNull(), _ceil_date(F.col("_reported") - F.expr(f"INTERVAL {int(cut_hours)} HOURS"))))
        known = F.when(F.col("_reported").isNotNull(), known)
    at_once, later = known <= lo, (known > lo) & (known < hi)
    fr0 = F.when(at_once, one).otherwise(zero)
    fr_end = F.when(at_once | later, one).otherwise(zero)

    def ev(d, n, f, r):
        return F.struct(d.alias("snapshot_date"), n.alias("n_window"), f.alias("n_fraud"), r.alias("n_rejected"))

    live = lo < hi
    events = [ev(F.when(live, lo), one, fr0, rj0), ev(F.when(live & (hi < hi_d), hi), -one, -fr_end, -rj0)]
    if chargebacks is not None:
        events.append(ev(F.when(live & later, known), zero, one, zero))
    sums = ["n_window", "n_fraud", "n_rejected"]
    per_day = (
        v.select("merchant_id", F.inline(F.array(*events)))
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("merchant_id", "snapshot_date")
        .agg(*[F.sum(s).alias(s) for s in sums])
    )
    m = merchants.select("merchant_id", "sector", "subsector", "platform", "onboarding_date", "risk_category")
    if grid is None and profiles is None:
        r = _running_by_entity(per_day, m, "merchant_id", "onboarding_date", (start, end, dates), sums, [], [], ranges)
    else:
        g = m.withColumn("snapshot_date", F.explode(_days_since(F.col("onboarding_date"), start, end, dates))) if grid is None else grid.select("merchant_id", "snapshot_date").distinct().join(m, "merchant_id").where(
            (F.col("snapshot_date") >= lo_d) & (F.col("snapshot_date") < hi_d)
            & (F.col("onboarding_date").isNull() | (F.col("onboarding_date") <= F.col("snapshot_date")))
        )
        if profiles is not None:
            g = profile_at(g, profiles, "merchant_id", ["sector", "subsector", "platform", "risk_category"], _run_time(cut_hours))
        r = _running(per_day, g, "merchant_id", sums, [], [])
    d = F.col("snapshot_date")
    out = r.select(
        "merchant_id", "snapshot_date",
        F.col("sector").alias("merchant_sector"),
        F.col("subsector").alias("merchant_subsector"),
        F.col("platform").alias("merchant_platform"),
        month_diff(F.col("onboarding_date"), d).alias("merchant_months_active"),
        safe_ratio(F.col("n_fraud"), F.col("n_window")).alias("merchant_fraud_rate_60d"),
        safe_ratio(F.col("n_rejected"), F.col("n_window")).alias("merchant_rejection_rate_60d"),
        F.col("risk_category").alias("merchant_risk_category"),
    )
    return with_envelope(out, F.col("merchant_id"), d, run_ts, version, MERCHANT_FEATURES)


def order_feature_spans(orders: DataFrame, start: str, end: str, cut_hours: int = 2) -> DataFrame:
    """Features of every order for the spans of snapshot dates in ``[start, end]`` over which they stay as they are.

    Columns: ``order_id``, ``created_at``, ``from_date`` (inclusive), ``to_date`` (exclusive) and the order features.

    An order's features change after its first snapshot only if an earlier
    order of the same shopper arrives late, is corrected or disappears.  Orders
    that arrive on time never do this: they are known before any later one.
    So the dates of such disturbances cut the range into spans per shopper,
    mostly one, and history is computed once for each span instead of each date.
    """
    lo_d, hi_d = _bounds(start, end)
    v = version_intervals(_narrow(orders, "shopper_uuid", "order_value"), cut_hours).where(F.col("created_at").isNotNull())
    on_time = F.greatest(F.date_add(F.to_date("created_at"), 1), lo_d)
    v = v.select("order_id", "shopper_uuid", "created_at", "order_value", F.greatest("_from", on_time).alias("_lo"),
                 F.least(F.coalesce("_to", hi_d), hi_d).alias("_hi")).where("_lo < _hi")
    # corrections that leave these columns alone continue the version before
    by_order = Window.partitionBy("order_id").orderBy("_lo")
    same = F.struct("shopper_uuid", "created_at", "order_value", F.col("_lo").alias("_end"))
    before = F.lag(F.struct("shopper_uuid", "created_at", "order_value", F.col("_hi").alias("_end"))).over(by_order)
    v = v.withColumn("_opens", (before.isNull() | ~same.eqNullSafe(before)).cast("int"))
    v = v.withColumn("_version", F.sum("_opens").over(by_order)).groupBy("order_id", "_version", "shopper_uuid", "created_at", "order_value").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    disturbed = F.array(F.when(F.col("_lo") > on_time, F.col("_lo")), F.when(F.col("_hi") < hi_d, F.col("_hi")))
    cuts = v.select(F.col("shopper_uuid").alias("_shopper"), F.explode(disturbed).alias("_cut")).where("_cut IS NOT NULL") \
        .groupBy("_shopper").agg(F.array_sort(F.collect_set("_cut")).alias("_cuts"))
    starts = F.array_union(F.array(lo_d), F.coalesce("_cuts", F.array().cast("array<date>")))
    spans = F.transform("_starts", lambda d, i: F.struct(d.alias("_span"), F.coalesce(F.get("_starts", i + 1), hi_d).alias("_span_end")))
    rows = v.join(cuts, F.col("shopper_uuid").eqNullSafe(F.col("_shopper")), "left").withColumn("_starts", starts).select(
        "order_id", "shopper_uuid", "created_at", "order_value", "_lo", "_hi",
        F.inline(F.filter(spans, lambda x: (x["_span"] < F.col("_hi")) & (x["_span_end"] > F.col("_lo")))))
    p = prior_order_stats(rows, ["shopper_uuid", "_span"])
    return p.select("order_id", "created_at", F.greatest("_lo", "_span").alias("from_date"), F.least("_hi", "_span_end").alias("to_date"),
                    *order_feature_columns())


def order_backfill(
    orders: DataFrame, start: str, end: str, run_ts, version: str = "v1", cut_hours: int = 2, dates: list[str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Daily order-entity snapshots for every date in ``[start, end]``, or for those of ``dates``.

    The output holds every order placed before each date, so it is as large
    as the union of the single-date snapshots; the features are computed per
    span of equal dates and copied to the dates last.
    """
    days = F.sequence("from_date", F.date_sub("to_date", 1), F.expr("INTERVAL 1 DAY"))
    if dates is not None:
        days = F.array_intersect(days, F.array(*[date_lit(d) for d in dates]))
    spans = order_feature_spans(orders, start, end, cut_hours).withColumn("order_id", F.col("order_id").cast("string"))
    if ranges:
        spans = spans.repartitionByRange(ranges, "order_id").sortWithinPartitions("order_id")
    p = spans.select("order_id", F.explode(days).alias("snapshot_date"), *ORDER_FEATURES)
    return with_envelope(p, F.col("order_id"), F.col("snapshot_date"), run_ts, version, ORDER_FEATURES)


def order_changes(orders: DataFrame, start: str, end: str, cut_hours: int = 2) -> DataFrame:
    """Order rows that differ between each date's snapshot and the one before, for ``start`` to ``end``.

    Columns: ``entity_id``, ``snapshot_date``, ``change``, ``n_changed_features`` and the features on that date.
    ``change`` is ``removed``, ``changed``, or for rows that the day before lacks ``new`` (placed that day) or
    ``late``.  Changes are where the spans of equal features meet, so no snapshot is ever built or compared.
    """
    spans = order_feature_spans(orders, start, end, cut_hours)
    w = Window.partitionBy("order_id").orderBy("from_date")
    s = spans.withColumns({"_before": F.lag(F.struct("to_date", *ORDER_FEATURES)).over(w), "_next": F.lead("from_date").over(w)})
    follows = F.coalesce(F.col("_before.to_date") == F.col("from_date"), F.lit(False))

    def differs(feature: str) -> Column:
        old, new = F.col(f"_before.{feature}"), F.col(feature)
        if spans.schema[feature].dataType.typeName() == "double":
            far = F.abs(old - new) > 1e-9 * F.greatest(F.abs(old), F.abs(new))
            return F.coalesce(far, old.isNull() != new.isNull()).cast("int")
        return (~old.eqNullSafe(new)).cast("int")

    n_differ = sum((differs(f) for f in ORDER_FEATURES), F.lit(0))
    placed = F.date_add(F.to_date("created_at"), 1) == F.col("from_date")
    kind = F.when(follows, "changed").when(placed, "new").otherwise("late")

    def row(date: Column, change: Column, n: Column, values: list[Column]) -> Column:
        return F.struct(date.alias("snapshot_date"), change.alias("change"), n.alias("n_changed_features"),
                        *[c.alias(f) for c, f in zip(values, ORDER_FEATURES)])

    appears = (F.col("from_date") > date_lit(start)) & (~follows | (n_differ > 0))
    leaves = (F.col("to_date") <= date_lit(end)) & ~F.coalesce(F.col("_next") == F.col("to_date"), F.lit(False))
    n_all = F.lit(len(ORDER_FEATURES))
    rows = F.array(
        F.when(appears, row(F.col("from_date"), kind, F.when(follows, n_differ).otherwise(n_all), [F.col(f) for f in ORDER_FEATURES])),
        F.when(leaves, row(F.col("to_date"), F.lit("removed"), n_all, [F.lit(None).cast(spans.schema[f].dataType) for f in ORDER_FEATURES])))
    return s.select(F.col("order_id").cast("string").alias("entity_id"), F.inline(rows)).where("snapshot_date IS NOT NULL")
