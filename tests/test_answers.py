"""The answer tables against plain computations over their input tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rentlens import jobs


def test_answers_follow_their_parts(spark, odd):
    rents, rates = defaultdict(lambda: defaultdict(list)), {}
    for r in jobs.silver_annual_rent(spark, odd).collect():
        if r.year is not None:
            rents[r.area, r.sub_area][r.year].append(r.amount)
    for r in jobs.silver_consumer_index(spark, odd).where("month = 12").collect():
        rates[r.year] = r.value
    want = {}
    for key, years in rents.items():
        mean = {y: sum(known) / len(known) if (known := [a for a in v if a is not None]) else None for y, v in years.items()}
        matched = sorted(y for y in mean if y in rates)
        pairs = [(mean[a], mean[b], rates[b]) for a, b in zip(matched, matched[1:], strict=False)]
        pairs = [p for p in pairs if None not in p]
        if pairs:
            want[key] = (len(pairs), sum(now > last * (1 + rate / 100) for last, now, rate in pairs))
    share = {(r.area, r.sub_area): (r.years, r.years_above) for r in jobs.rent_vs_inflation_adjusted_share(spark, odd).collect()}
    assert share == want
    answers = {(r.area, r.sub_area): r for r in jobs.answers_per_geography(spark, odd).collect()}
    finished = {(r.area, r.sub_area): r for r in jobs.gold_before_after_average(spark, odd).collect()}
    correlated = {(r.area, r.sub_area): r for r in jobs.gold_supply_rent_correlation(spark, odd).collect()}
    assert set(answers) >= set(finished) | set(want)
    for key, r in answers.items():
        assert (r.years, r.years_above) == want.get(key, (0, 0))
        if key in finished:
            assert (r.avg_before, r.avg_after) == (finished[key].avg_before, finished[key].avg_after)
        if key in correlated:
            assert r.n_pairs == correlated[key].n_pairs and r.homes_rent_r == pytest.approx(correlated[key].pearson_r)


def _values(spark, root):
    return {(r.indicator_id, r.area, r.sub_area, r.year): r.value for r in jobs.annual_series_all_indicators(spark, root).collect()}


def test_shortfall_and_rollup(spark, odd):
    values = _values(spark, odd)
    total, want = defaultdict(float), {}
    for (indicator, area, sub, year), now in sorted(values.items(), key=lambda x: x[0][3]):
        last, homes = values.get((1501, area, sub, year - 1)), values.get((1331, area, sub, year))
        if indicator == 1501 and year >= 2005 and None not in (last, homes):
            total[area, sub] += now - last - homes
            want[area, sub, year] = (now - last, homes, now - last - homes, total[area, sub])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.housing_shortfall(spark, odd).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)

    counts = {r.indicator_id for r in spark.read.parquet(f"{odd}/indicators.parquet").where("measure = 'quantity'").collect()}
    places = {r.sub_area: r for r in spark.read.parquet(f"{odd}/geographies.parquet").collect()}
    gaps = {}
    for (indicator, area, sub, year), value in values.items():
        if indicator in counts and sub in places and places[sub].area == area:
            below = [p for p in places.values() if p.parent_sub_area == sub]
            known = [v for p in below if (v := values.get((indicator, p.area, p.sub_area, year))) is not None]
            if known:
                gaps[indicator, area, sub, year] = (value, len(below), len(known), sum(known), value - sum(known))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.rollup_gap_report(spark, odd).collect()}
    assert got.keys() == gaps.keys() and gaps
    assert all(got[k] == pytest.approx(gaps[k]) for k in gaps)
