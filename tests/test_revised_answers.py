"""Answers that follow landed documents, and fetches taken back out of the panel."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rentlens import jobs
from rentlens.operators.snapshot import CELL, near_cells, newest_cells
from rentlens.sources.landing import Landing
from rentlens.sources.storage import overwrite_dataset


def rounded(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def largest(df, measure):
    years = defaultdict(dict)
    for r in df.where("year is not null").collect():
        known = [v for v in (years[r.area, r.sub_area].get(r.year), r[measure]) if v is not None]
        years[r.area, r.sub_area][r.year] = max(known, default=None)
    return years


def test_near_cells_are_all_rows_of_the_cells_and_few_others(spark, small):
    rows = Landing(spark, small).indicator_rows.select(*CELL, "value", "fetch_id", "fetched_at")
    cells = {tuple(r) for r in rows.select(*CELL).distinct().orderBy(*CELL).limit(50).collect()}
    found = near_cells(rows, spark.createDataFrame(list(cells), rows.select(*CELL).schema)).collect()
    want = [r for r in rows.collect() if tuple(r)[:5] in cells]
    assert sorted(map(repr, (r for r in found if tuple(r)[:5] in cells))) == sorted(map(repr, want))
    assert len(found) < len(want) + 20


def test_neighbourhood_trends(spark, odd):
    values = {(r.area, r.sub_area, r.year): r.value for r in jobs.annual_series_all_indicators(spark, odd).where("indicator_id = 1660").collect()}
    parent = {r.sub_area: r.parent_sub_area for r in spark.read.parquet(f"{odd}/geographies.parquet").collect()}
    names = {r.code: r.name for r in jobs.code_list_all_levels(spark, odd).where("level = '107'").collect()}
    ratios = defaultdict(dict)
    for (area, sub, year), value in values.items():
        around = values.get(("105", parent.get(sub), year))
        if area == "107" and around:
            ratios[sub][year] = value / around
    want = []
    for sub, years in ratios.items():
        first, last, mean = min(years), max(years), sum(years) / len(years)
        spread = sum((y - mean) ** 2 for y in years)
        slope = sum((y - mean) * r for y, r in years.items()) / spread if spread else None
        want.append((sub, names.get(sub), parent[sub], len(years), first, last, years[first], years[last], slope))
    assert rounded(jobs.gentrifying_neighbourhoods(spark, odd).collect()) == rounded(want) and want
