"""Rent forecasts look at earlier years only and beat inflation; the bronze layer is complete and repeatable."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlens import jobs
from rentlens.functions.parsing import plain_number
from rentlens.operators import bronze, rents
from rentlens.sources import documents


def test_forecasts_ignore_the_year_itself_and_later_ones(spark, small):
    values = jobs._indicator(spark, small, bronze.RENT_INDICATOR)
    december = jobs.silver_consumer_index(spark, small).where("month = 12").select("year", "value")

    def forecasts(values, december):
        found = rents.rent_forecasts(rents.forecast_examples(values, december), 2021, 2021)
        return {(r.area, r.sub_area): r.predicted for r in found.collect()}

    changed = values.withColumn("value", F.when(F.col("year") >= 2021, F.col("value") * 3).otherwise(F.col("value")))
    want = forecasts(values, december)
    assert want and None not in want.values()
    for other in (changed, values.where("year < 2021")):
        got = forecasts(other, december.where("year < 2021"))
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-9 * want[k] for k in want)


def test_forecasts_beat_rents_grown_by_inflation(spark, data_dir):
    known = jobs.rent_forecast_model(spark, f"{data_dir}/sf0.01").where("actual != 0")
    error = [F.avg(F.abs(F.col(c) - F.col("actual")) / F.abs("actual")) for c in ("predicted", "baseline")]
    rows, predicted, baseline = known.agg(F.count("*"), *error).first()
    assert rows >= 200 and predicted < baseline


def test_forecast_without_any_history_follows_inflation(spark):
    values = spark.createDataFrame([(None, "1", 2020, 100.0), ("105", "2", 2020, 0.0)], "area string, sub_area string, year int, value double")
    december = spark.createDataFrame([(2020, 2.0), (2021, None)], "year int, value double")
    found = rents.rent_forecasts(rents.forecast_examples(values, december)).collect()
    assert sorted((r.sub_area, r.year, r.actual, r.predicted) for r in found) == [("1", 2021, None, 102.0), ("2", 2021, None, 0.0)]


def test_bronze_build_is_repeatable_and_keeps_names(spark, odd, scratch):
    first = jobs.bronze_build(spark, odd, scratch).collect()
    again = jobs.bronze_build(spark, odd, scratch).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert {r.dataset for r in first} == {"rents", "homes_started", "homes_finished", "neighborhoods", "consumer_index"}
    names = {(r.sub_area, r.name) for r in first if r.dataset == "neighborhoods"}
    assert names == {tuple(r) for r in jobs.bronze_neighborhoods(spark, odd).collect()}


def test_bodies_and_code_lists_are_parsed_once(spark, small):
    plan = jobs.code_list_all_levels(spark, small)._jdf.queryExecution().optimizedPlan().toString().lower()
    of_body = plan.count('parsejson(concat({"body":[')
    assert of_body == 1
    assert plan.count("parsejson") - of_body == 1  # the list of a body that only a declared type can read


def test_numbers_in_one_spelling(spark):
    cases = {"+07.50": "7.5", " 12.00 ": "12", "-0.0": "0", "100": "100", "0.5": "0.5", "-3.10": "-3.1", "n/a": None, "1.": None, "00": "0"}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", plain_number("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases
    cells = F.try_variant_get(F.parse_json(F.lit('[12.50, 15.0, 1.5e7, 1e3, "15.0", "1E3", 0.0, 1e-20]')), "$", "array<variant>")
    text = spark.range(1).select(F.transform(cells, documents.cell_text).alias("t")).first().t
    assert text == ["12.5", "15", "15000000", "1000", "15.0", "1E3", "0", "1.0E-20"]
