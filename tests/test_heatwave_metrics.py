"""Event metrics on day rows the test builds, checked against a plain
Python version of the definition: peak day, intensities and the onset
and decline rates, including events at the series edges and a tied peak."""

from __future__ import annotations

import datetime as dt
import math

from seastate.operators import heatwave as hw

D0 = dt.date(2000, 1, 1)


def _series(region, temps, seas=0.0, thresh=1.0):
    """Day rows (region, t, temp, seas, thresh) from consecutive days."""
    return [(region, D0 + dt.timedelta(days=i), v, seas, thresh) for i, v in enumerate(temps)]


# Made-up temperatures: an event at the series start; two five-day runs
# with a tied peak, bridged over a missing day into one event; and an
# event that ends on the last day of its series.
ROWS = (_series("A", [3.0, 4.0, 5.0, 4.0, 2.0, 0.0, 0.0, 0.0, 2.0, 6.0, 3.0, 6.0, 2.0, None,
                      2.0, 2.5, 2.0, 3.0, 2.0, 0.5, 0.0])
        + _series("B", [0.0, 0.5, 2.0, 3.0, 2.5, 2.0, 4.0]))


def _brute(rows, events):
    by_day = {(r, t): (v, s, th) for r, t, v, s, th in rows}
    out = {}
    for region, no, start, end in events:
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        vals = [(t, by_day[(region, t)]) for t in days if by_day[(region, t)][0] is not None]
        anoms = [(t, v - s) for t, (v, s, _) in vals]
        peak_val = max(a for _, a in anoms)
        peak_day = min(t for t, a in anoms if a == peak_val)
        mean = sum(a for _, a in anoms) / len(anoms)
        sd = math.sqrt(sum((a - mean) ** 2 for _, a in anoms) / (len(anoms) - 1))

        def anom_on(t):
            v = by_day.get((region, t))
            return None if v is None or v[0] is None else v[0] - v[1]

        before, first = anom_on(start - dt.timedelta(days=1)), anom_on(start)
        last, after = anom_on(end), anom_on(end + dt.timedelta(days=1))
        onset = None if before is None or first is None else \
            (peak_val - (before + first) / 2) / ((peak_day - start).days + 0.5)
        decline = None if last is None or after is None else \
            (peak_val - (last + after) / 2) / ((end - peak_day).days + 0.5)
        rels = [v - th for _, (v, _, th) in vals]
        out[(region, no)] = (start, peak_day, end, (end - start).days + 1, peak_val, mean, sd,
                             sum(a for _, a in anoms), max(rels), sum(rels) / len(rels), onset, decline)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def test_event_metrics_match_the_definition(spark):
    days = spark.createDataFrame(ROWS, "region string, t date, temp double, seas double, thresh double")
    ev = hw.events(days, "region")
    events = [(r["region"], r["event_no"], r["date_start"], r["date_end"]) for r in ev.collect()]
    # Three events: A from the first day, A around the gap, B to the last day.
    assert len(events) == 3
    want = _brute(ROWS, events)
    got = hw.event_metrics(days, ev, "region").collect()
    assert len(got) == len(want)
    cols = ["date_start", "date_peak", "date_end", "duration", "intensity_max", "intensity_mean", "intensity_sd",
            "intensity_cumulative", "intensity_max_relthresh", "intensity_mean_relthresh", "rate_onset",
            "rate_decline"]
    for r in got:
        expect = want[(r["region"], r["event_no"])]
        for c, e in zip(cols, expect):
            assert _close(r[c], e), (r["region"], r["event_no"], c, r[c], e)
    firsts = {(r["region"], r["event_no"]): r for r in got}
    assert firsts[("A", 1)]["rate_onset"] is None
    assert firsts[("A", 2)]["date_peak"] == D0 + dt.timedelta(days=9)
    assert firsts[("B", 1)]["rate_decline"] is None
