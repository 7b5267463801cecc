"""Landed documents: round trips, shapes, defects and quarantine."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from rentlens.operators import codes
from rentlens.plans.ingest import ingest_documents
from rentlens.sources import documents

T0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)

# Made-up documents for the test: an indicator extract with string and
# numeric cells, a price extract, and the defects landing produces.
INDICATOR = {
    "id_ind": 1660,
    "Àmbits": {"105": {"8019": "City A"}, "107": {"1": "Barri Gòtic", "2": "North End"}},
    "valors": [["105", "8019", "2005", "-1", "600"], [105, 8019, 2006, 1, 650.5], ["107", "1", "2006", "-1", None],
               ["105", "8019", "2007", "2"], ["105", "8019", "2007", "2", "1", "x"], "junk"],
}
PRICE = {
    "COD": "CPI-NAT-GEN",
    "Data": [
        {"Anyo": 2005, "FK_Periodo": 12, "FK_TipoDato": 1, "Fecha": 1133395200000, "Secreto": False, "Valor": 4},
        {"Anyo": 2006, "FK_Periodo": 12, "FK_TipoDato": 1, "Fecha": 1164931200000, "Secreto": False, "Valor": 2.5,
         "Notas": [{"text": "revised"}]},
        {"Anyo": 2007, "FK_Periodo": 12, "FK_TipoDato": 2, "Fecha": 1196467200000, "Secreto": False, "Valor": None,
         "Notas": "free text"},
    ],
}


def landed(spark, bodies):
    rows = [(fid, T0, ctype, body) for fid, ctype, body in bodies]
    return spark.createDataFrame(rows, "fetch_id bigint, received_at timestamp, content_type string, body string")


def sample(spark):
    ind = json.dumps(INDICATOR, ensure_ascii=False)
    return landed(spark, [
        (1, "application/json", ind),
        (1, "application/json", ind),  # landed twice
        (2, "application/json", json.dumps(PRICE)),
        (3, "application/json", ind[: len(ind) // 2]),  # truncated
        (4, "text/html", "<html><body>503 Service Unavailable</body></html>"),
        (5, "application/json", json.dumps({"id_ind": 1330, "Àmbits": {"105": {"8019": "City A"}}})),
        (6, "application/json", json.dumps({"hello": "world"})),
    ])


def test_validation_report(spark):
    docs = sample(spark)
    classified = documents.classify(documents.parse(docs))
    report = {r.fetch_id: r for r in documents.validation_report(classified, documents.landing_copies(docs)).collect()}
    assert report[1].status == "indicator" and report[1].copies == 2
    assert report[1].n_rows == 6 and report[1].n_bad_rows == 3 and report[1].has_code_list is True
    assert report[2].status == "price" and report[2].n_rows == 3 and report[2].n_bad_rows is None
    assert report[3].status == "not_json" and report[4].status == "not_json"
    assert report[5].status == "missing_valors" and report[5].has_code_list is True
    assert report[6].status == "other" and report[6].has_code_list is None


def test_ingest_round_trip_and_quarantine(spark, scratch):
    result = ingest_documents(sample(spark), scratch)
    panel = sorted(tuple(r) for r in result.panel(spark).select("fetch_id", "indicator_id", *documents.PANEL_CELLS).collect())
    assert panel == [
        (1, 1660, "105", "8019", "2005", "-1", "600"),
        (1, 1660, "105", "8019", "2006", "1", "650.5"),
        (1, 1660, "107", "1", "2006", "-1", None),
    ]
    bad = {r.position: (r.n_cells, list(r.cells)) for r in result.quarantine_rows(spark).collect()}
    assert bad == {3: (4, ["105", "8019", "2007", "2"]), 4: (6, ["105", "8019", "2007", "2", "1", "x"]), 5: (None, [])}
    reasons = {r.fetch_id: r.reason for r in result.quarantine_documents(spark).collect()}
    assert reasons == {3: "not_json", 4: "not_json", 5: "missing_valors", 6: "other"}
    # A rerun replaces the outputs with identical tables.
    again = ingest_documents(sample(spark), scratch)
    assert sorted(tuple(r) for r in again.panel(spark).select("fetch_id", *documents.PANEL_CELLS).collect()) == [
        (p[0], *p[2:]) for p in panel
    ]


def test_price_documents(spark, scratch):
    rows = sorted(tuple(r) for r in ingest_documents(sample(spark), scratch).price_documents(spark)
                  .select("fetch_id", "series", "year", "month", "value").collect())
    assert rows == [(2, "CPI-NAT-GEN", 2005, 12, 4.0), (2, "CPI-NAT-GEN", 2006, 12, 2.5), (2, "CPI-NAT-GEN", 2007, 12, None)]


def test_code_lists(spark):
    entries = documents.code_list_entries(documents.classify(documents.parse(sample(spark))))
    hoods = sorted(tuple(r) for r in codes.level_codes(entries, "107").collect())
    assert hoods == [("1", "Barri Gòtic"), ("2", "North End")]


def test_canonical_names_merge_variants(spark):
    # Made-up spellings of one code: case, spacing and decomposed accents vary.
    composed = "Barri G\u00f2tic"
    decomposed = "Barri Go\u0300tic"
    names = [composed, "BARRI G\u00d2TIC", "  Barri   G\u00f2tic ", decomposed, composed, "Other"]
    bodies = [(i, "application/json", json.dumps({"Àmbits": {"107": {"1": n}}, "valors": []}, ensure_ascii=i % 2 == 0))
              for i, n in enumerate(names[:5], start=1)]
    bodies.append((9, "application/json", json.dumps({"Àmbits": {"107": {"2": names[5]}}, "valors": []})))
    entries = documents.code_list_entries(documents.classify(documents.parse(landed(spark, bodies))))
    out = {r.code: r for r in codes.canonical_names(entries).collect()}
    assert out["1"].name == composed
    assert out["1"].n_names == 1
    assert out["1"].n_spellings == 4
    assert out["2"].name == "Other"


def test_from_real_landing(spark, small):
    docs = spark.read.parquet(f"{small}/landed_docs.parquet")
    classified = documents.classify(documents.parse(docs))
    report = documents.validation_report(classified, documents.landing_copies(docs))
    n_ids = docs.select("fetch_id").distinct().count()
    assert report.count() == n_ids
    assert report.where(F.col("status").isNull()).count() == 0


def test_malformed_level_keeps_other_levels(spark):
    # Made-up code list whose level 104 is not an object.
    body = json.dumps({"Àmbits": {"104": "broken", "107": {"1": "Nord", "2": None}}, "valors": []})
    entries = documents.code_list_entries(documents.classify(documents.parse(landed(spark, [(1, "application/json", body)]))))
    assert sorted((tuple(r) for r in codes.level_codes(entries, "107").collect()), key=repr) == [("1", "Nord"), ("2", None)]
    assert codes.level_codes(entries, "104").count() == 0


def test_text_after_the_document_is_not_json(spark):
    # Made-up bodies: one complete object, one with text after it.
    bodies = [(1, "application/json", '{"valors": []}\n'), (2, "application/json", '{"valors": []} trailing')]
    docs = landed(spark, bodies)
    report = {r.fetch_id: r.status for r in documents.validation_report(
        documents.classify(documents.parse(docs)), documents.landing_copies(docs)).collect()}
    assert report == {1: "indicator", 2: "not_json"}


def test_a_body_is_one_json_value(spark):
    # Made-up bodies.
    rows = '{"valors":[["104","1","2020","-1",1.5e7]]}'
    bodies = [rows + " " * 100, rows + rows, rows[:-1], rows + "]", "", "<html>", " " * 90 + rows, rows + ",1"]
    table = [(i, None, "application/json", b) for i, b in enumerate(bodies)]
    docs = spark.createDataFrame(table, "fetch_id long, received_at timestamp, content_type string, body string")
    found = {r.fetch_id: r for r in documents.classify(documents.parse(docs)).collect()}
    assert [found[i].status for i in range(len(bodies))] == ["indicator", *["not_json"] * 5, "indicator", "not_json"]
    assert found[0].rows[0][4] == "15000000"


def test_repeated_keys_and_very_large_bodies_are_read(spark):
    # Made-up bodies: one repeats a key, one exceeds what a VARIANT can hold.
    repeated = '{"note":1,"note":2,"id_ind":1660,"Àmbits":{"107":{"1":"Nord"}},"valors":[["104","1","2020","-1",1.5e7],["104"],5]}'
    price = '{"note":1,"note":2,"COD":"CPI-NAT-GEN","Data":[{"Anyo":2005,"FK_Periodo":12,"FK_TipoDato":1,"Valor":2.5}]}'
    bodies = [repeated, price, repeated + ",1", repeated[:-1]]
    table = [(i, None, "application/json", b) for i, b in enumerate(bodies)]
    schema = "fetch_id long, received_at timestamp, content_type string, body string"
    classified = documents.classify(documents.parse(spark.createDataFrame(table, schema)))
    found = {r.fetch_id: r for r in classified.collect()}
    assert [found[i].status for i in range(4)] == ["indicator", "price", "not_json", "not_json"]
    assert found[0].indicator_id == 1660 and found[0].rows == [["104", "1", "2020", "-1", "15000000"], ["104"], None]
    assert [tuple(r) for r in codes.level_codes(documents.code_list_entries(classified), "107").collect()] == [("1", "Nord")]
    assert [r.value for r in documents.price_records(classified).collect()] == [2.5]
    length = (F.col("id") + 80_000_000).cast("int")  # not a constant, which would end up in the plan
    body = F.concat(F.lit('{"description":"'), F.repeat(F.lit("x"), length), F.lit('","more":"'), F.repeat(F.lit("y"), length),
                    F.lit('","valors":[["104","1","2020","-1","7"]]}'))
    large = spark.range(1).select(F.col("id").alias("fetch_id"), F.lit(None).cast("timestamp").alias("received_at"),
                                  F.lit("application/json").alias("content_type"), body.alias("body"))
    assert documents.classify(documents.parse(large)).select("status", "rows").collect() == [("indicator", [["104", "1", "2020", "-1", "7"]])]


def test_an_array_that_repeats_keys_is_json_of_another_kind(spark):
    # Made-up bodies: arrays of objects, with and without a repeated key, and one cut short.
    bodies = ['[{"a":1,"a":2}]', '[{"a":1}]', '[{"a":1,"a":2}', '[{"a":1,"a":2}],[]']
    docs = landed(spark, [(i, "application/json", b) for i, b in enumerate(bodies)])
    found = {r.fetch_id: r.status for r in documents.classify(documents.parse(docs)).collect()}
    assert found == {0: "other", 1: "other", 2: "not_json", 3: "not_json"}


def test_only_bodies_that_landed_repeatedly_are_shuffled(spark, tmp_path):
    # Made-up bodies: every seventh fetch landed three times, and one has no id.
    rows = spark.range(500).select(F.col("id").alias("fetch_id"), F.lit(None).cast("timestamp").alias("received_at"),
                                   F.lit("application/json").alias("content_type"), F.concat(F.lit("text "), F.col("id")).alias("body"))
    more = rows.where("fetch_id % 7 = 0")
    unnamed = rows.limit(1).withColumn("fetch_id", F.lit(None).cast("long"))
    rows.unionByName(more).unionByName(more).unionByName(unnamed).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    found = documents.distinct_documents(docs, in_place=True)
    want = sorted(map(repr, documents.distinct_documents(docs, in_place=False).collect()))
    assert sorted(map(repr, found.collect())) == want and len(want) == 501
    once, repeated = documents.split_by_landings(docs)
    assert repeated.count() == 72 * 3 and repeated.select("fetch_id").distinct().count() == 72
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ReadSchema: struct<fetch_id:bigint>" in plan


def test_bodies_are_not_parsed_again_for_a_filter(spark):
    classified = documents.classify(documents.parse(sample(spark)))
    for rows in (documents.panel_rows(documents.positional_elements(classified)), documents.price_records(classified)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "json" in plan.lower()
        assert not [line for line in plan.splitlines() if "Filter" in line and "json" in line.lower()]
