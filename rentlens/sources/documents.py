"""Landed API documents: validation and flattening of raw JSON bodies.

Bodies are parsed once per document with ``try_parse_json`` into Spark's
VARIANT type, and every member is then read with a declared target type
(``try_variant_get``), so nothing is inferred from the data: a member of the
wrong shape simply reads as NULL. This keeps JSON cells exactly as written
(strings untouched, numbers as decimal text, nulls as NULL), which a fixed
``ARRAY<ARRAY<STRING>>`` schema cannot do when rows have the wrong length.

Repeated landings of one fetch are identical, so documents are first reduced
to one per fetch_id (see :func:`distinct_documents`); after it, parsing and
flattening are narrow, per-document steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_LIST = "Àmbits"  # member holding level -> {code -> name}
ROWS = "valors"  # member holding the five-cell positional rows
PRICE_DATA = "Data"  # member holding the price records
PANEL_CELLS = ["area", "sub_area", "year", "quarter", "value"]
NEIGHBOURHOOD_LEVEL = "107"

STATUS_NOT_JSON = "not_json"
STATUS_INDICATOR = "indicator"
STATUS_PRICE = "price"
STATUS_MISSING_ROWS = "missing_valors"
STATUS_OTHER = "other"


def member(doc: Column | str, name: str, type_name: str) -> Column:
    """Member ``name`` of a parsed document read as ``type_name``; NULL if absent or of another shape."""
    return F.try_variant_get(doc, f'$["{name}"]', type_name)


def _as_cells(element: Column) -> Column:
    return F.try_variant_get(element, "$", "array<variant>")


def cell_text(cell: Column) -> Column:
    """A JSON cell as text: strings unchanged, numbers as plain decimal text, null as NULL."""
    text = F.try_variant_get(cell, "$", "string")
    # Numbers with an exponent read as 1.5E7 or 1000.0; written out they stay readable to the parsing rules.
    plain = F.regexp_replace(F.try_variant_get(cell, "$", "decimal(38,12)").cast("string"), r"[.]?0+\z", "")
    # The type is asked first: most cells are strings, whose text needs no look then.
    rewritten = (F.schema_of_variant(cell) == "DOUBLE") & text.rlike(r"^-?[0-9.]+(E-?[0-9]+)?\z")
    exact = plain.try_cast("double") == F.try_variant_get(cell, "$", "double")
    return F.when(rewritten & exact, plain).otherwise(text)


#: Bits of the map of repeated ids: 64 MB at most, in rows of 4 KB.
REPEATED_BITS = 1 << 29


def fills_the_cores(docs: DataFrame) -> bool:
    """Whether the landed bodies make at least one full input partition for every core."""
    spark = docs.sparkSession
    full = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    size = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size >= full * spark.sparkContext.defaultParallelism


def split_by_landings(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed rows whose fetch_id landed once, and those of the others, told apart where they are read.

    A scan of the ids alone finds those that landed repeatedly. They are broadcast as a bitmap of
    bounded size, so a few rows that landed once may share a bit and come with the others.
    """
    bit = F.pmod(F.xxhash64("fetch_id"), F.lit(REPEATED_BITS)) + 1
    bucket, position = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    repeated = landing_copies(docs).where(F.col("copies") > 1).groupBy(bucket.alias("bucket"))
    bitmap = repeated.agg(F.bitmap_construct_agg(position).alias("bitmap"))
    marked = docs.join(F.broadcast(bitmap), bucket == F.col("bucket"), "left")
    byte = F.conv(F.hex(F.substring("bitmap", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return marked.where(~is_set).select(*docs.columns), marked.where(is_set).select(*docs.columns)


def distinct_documents(docs: DataFrame, in_place: bool | None = None) -> DataFrame:
    """One landed row per fetch_id (repeated landings are identical copies).

    ``in_place`` leaves bodies where they are read and shuffles only those that landed repeatedly
    (see :func:`split_by_landings`). By default that is done once the bodies fill the cores. Fewer
    are all shuffled by id, which costs little and spreads the parsing, as they may lie in a single
    row group.
    """
    if not (fills_the_cores(docs) if in_place is None else in_place):
        return docs.dropDuplicates(["fetch_id"])
    once, repeated = split_by_landings(docs)
    return once.unionByName(repeated.dropDuplicates(["fetch_id"]))


def landing_copies(docs: DataFrame) -> DataFrame:
    """How many times each fetch_id landed, from the narrow id column only."""
    return docs.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("copies"))


# Members read from bodies that a VARIANT can't hold; nested values stay JSON text.
LARGE_TYPE = f"struct<id_ind:string,COD:string,`{CODE_LIST}`:string,{ROWS}:array<string>,{PRICE_DATA}:array<string>>"


def parse(docs: DataFrame, in_place: bool | None = None) -> DataFrame:
    """Distinct landed documents with the parsed body as ``doc``, or its members as ``members``.

    Parsers ignore what follows the first complete value, so the body is parsed as the only
    element of an array that has another member after it: only a body that is exactly one
    value, blanks aside, leaves both in place.

    VARIANT values are limited in size and refuse objects that repeat a key. Such bodies are
    read with a declared type instead, where the last of repeated keys counts; one that isn't
    an object has no members there. Both columns are NULL when the body is not one JSON value.

    ``in_place``: see :func:`distinct_documents`.
    """
    frame = F.concat(F.lit('{"body":['), F.col("body"), F.lit('],"end":true}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    framed = distinct_documents(docs, in_place).select(
        "fetch_id", "received_at", "content_type", "body", F.try_parse_json(frame).alias("framed")
    )
    for name, body in (("typed", LARGE_TYPE), ("list", "array<string>")):
        declared = F.from_json(frame, f"struct<body:array<{body}>,end:boolean>", strict)
        framed = framed.withColumn(name, F.when(F.col("framed").isNull(), declared))
    alone = F.try_variant_get("framed", "$.end", "boolean") & F.try_variant_get("framed", "$.body[1]", "variant").isNull()

    def only(name: str) -> Column:
        return F.when(F.col(f"{name}.end") & (F.size(f"{name}.body") == 1), F.get(f"{name}.body", F.lit(0)))

    no_members = F.from_json(F.lit("{}"), LARGE_TYPE)
    return framed.select(
        "fetch_id",
        "received_at",
        "content_type",
        F.when(alone, F.try_variant_get("framed", "$.body[0]", "variant")).alias("doc"),
        F.coalesce(only("typed"), F.when(only("list").isNotNull(), no_members)).alias("members"),
    )


# Declared types of the price-record fields that are kept.
PRICE_FIELDS = {"Anyo": "bigint", "FK_Periodo": "bigint", "FK_TipoDato": "bigint", "Valor": "double"}
CODE_LIST_TYPE = "map<string,variant>"  # level -> code list, each read on its own


def classify(parsed: DataFrame) -> DataFrame:
    """Status of each document and every member the flatteners need, typed.

    'not_json' when the body does not parse; 'indicator' when it is an
    object whose ``valors`` is an array; 'price' when it has an array
    ``Data``; 'missing_valors' when it only has a code list member; else
    'other'. ``rows`` holds the elements of ``valors`` as arrays of cell text
    (NULL for an element that is not an array); the parsed body itself is
    not kept, so what is stored or shuffled afterwards is plain typed data.
    """
    doc, members = F.col("doc"), F.col("members")
    # Read once here, as three columns below build on it.
    parsed = parsed.withColumn("listed", F.coalesce(member(doc, CODE_LIST, "variant"), F.try_parse_json(members[CODE_LIST])))
    code_list = F.col("listed")
    rows = F.coalesce(member(doc, ROWS, "array<variant>"), F.transform(members[ROWS], F.try_parse_json))
    data = F.coalesce(member(doc, PRICE_DATA, "array<variant>"), F.transform(members[PRICE_DATA], F.try_parse_json))
    status = (
        F.when(doc.isNull() & members.isNull(), F.lit(STATUS_NOT_JSON))
        .when(rows.isNotNull(), F.lit(STATUS_INDICATOR))
        .when(data.isNotNull(), F.lit(STATUS_PRICE))
        .when(code_list.isNotNull(), F.lit(STATUS_MISSING_ROWS))
        .otherwise(F.lit(STATUS_OTHER))
    )
    is_object = F.coalesce(F.schema_of_variant(code_list).startswith("OBJECT"), F.lit(False))
    return parsed.select(
        "fetch_id",
        "received_at",
        "content_type",
        status.alias("status"),
        F.coalesce(member(doc, "id_ind", "int"), members["id_ind"].try_cast("int")).alias("indicator_id"),
        F.transform(rows, lambda e: F.transform(_as_cells(e), cell_text)).alias("rows"),
        F.size(data).alias("n_data"),
        F.coalesce(member(doc, "COD", "string"), members["COD"]).alias("series"),
        data.alias("records"),
        is_object.alias("code_list_is_object"),
        F.when(is_object, F.try_variant_get(code_list, "$", CODE_LIST_TYPE)).alias("code_list"),
    )


def _is_five_cells(cells: Column) -> Column:
    return F.coalesce(F.size(cells) == 5, F.lit(False))


def validation_report(classified: DataFrame, copies: DataFrame) -> DataFrame:
    """One row per fetch_id: status, copies, row counts and code-list presence.

    ``copies`` is :func:`landing_copies` of the landed rows.
    """
    status = F.col("status")
    indicator = status == STATUS_INDICATOR
    n_rows = F.when(indicator, F.size("rows")).when(status == STATUS_PRICE, F.col("n_data"))
    n_bad = F.when(indicator, F.size(F.filter("rows", lambda e: ~_is_five_cells(e))))
    has_code_list = F.when(indicator | (status == STATUS_MISSING_ROWS), F.col("code_list_is_object"))
    per_doc = classified.select(
        "fetch_id",
        "content_type",
        "status",
        n_rows.cast("bigint").alias("n_rows"),
        n_bad.cast("bigint").alias("n_bad_rows"),
        has_code_list.alias("has_code_list"),
    )
    return per_doc.join(copies, "fetch_id").select(
        "fetch_id", "content_type", "copies", "status", "n_rows", "n_bad_rows", "has_code_list"
    )


def positional_elements(classified: DataFrame) -> DataFrame:
    """Every element of ``valors`` of indicator documents with its position.

    Only those documents have ``rows``. Neither their status nor the array is filtered on
    before it is exploded: Spark would move that filter below the parse step, where it reads
    each body again (see :func:`code_list_entries`).
    """
    exploded = classified.select(
        "fetch_id",
        "received_at",
        "indicator_id",
        F.posexplode_outer("rows").alias("position", "cells"),
    )
    return exploded.where(F.col("position").isNotNull()).select(
        "fetch_id",
        "received_at",
        "indicator_id",
        F.col("position").cast("int").alias("position"),
        "cells",
    )


def panel_rows(elements: DataFrame) -> DataFrame:
    """Five-cell elements as bronze panel rows of text cells."""
    five = elements.where(F.coalesce(F.size("cells") == 5, F.lit(False)))
    return five.select(
        "fetch_id",
        "indicator_id",
        *[F.col("cells")[i].alias(name) for i, name in enumerate(PANEL_CELLS)],
        "received_at",
        "position",
    )


def malformed_rows(elements: DataFrame) -> DataFrame:
    """Elements that are not arrays of exactly five cells, for quarantine."""
    bad = elements.where(~F.coalesce(F.size("cells") == 5, F.lit(False)))
    return bad.select(
        "fetch_id",
        "position",
        F.when(F.col("cells").isNotNull(), F.size("cells")).cast("int").alias("n_cells"),
        F.coalesce(F.col("cells"), F.array().cast("array<string>")).alias("cells"),
    )


def unreadable_documents(classified: DataFrame) -> DataFrame:
    """Landed documents that yield no indicator rows, with the reason, one per fetch_id."""
    bad = classified.where(F.col("status").isin(STATUS_NOT_JSON, STATUS_MISSING_ROWS, STATUS_OTHER))
    return bad.select("fetch_id", "received_at", "content_type", F.col("status").alias("reason"))


def price_records(classified: DataFrame) -> DataFrame:
    """Records of price documents (members COD and array Data), one per element of Data.

    Each kept field is read with its declared type, record by record;
    ``Notas`` and the other dropped fields are never read, so their shape
    cannot affect the result, and one odd record does not hide the others.
    Repeated records inside a document stay. As in :func:`positional_elements`,
    documents are filtered only after they are exploded.
    """
    priced = F.when((F.col("status") == STATUS_PRICE) & F.col("series").isNotNull(), F.col("records"))
    exploded = classified.select("fetch_id", "received_at", "series", F.posexplode_outer(priced).alias("position", "r")).where(
        F.col("position").isNotNull()
    )
    field = {name: F.try_variant_get("r", f"$.{name}", type_name) for name, type_name in PRICE_FIELDS.items()}
    return exploded.select(
        "fetch_id",
        "series",
        field["Anyo"].alias("year"),
        field["FK_Periodo"].alias("month"),
        field["Valor"].alias("value"),
        field["FK_TipoDato"].alias("type"),
        "received_at",
    )


def code_list_entries(classified: DataFrame) -> DataFrame:
    """Every (level, code, name) entry of the code lists of distinct documents.

    ``explode`` would add a filter on its map that Spark moves below the parse step, where
    it parses each body again; ``explode_outer`` adds none.
    """
    levels = classified.select("fetch_id", F.explode_outer("code_list").alias("level", "codes")).select(
        "fetch_id", "level", F.try_variant_get("codes", "$", "map<string,string>").alias("codes")
    )
    entries = levels.select("fetch_id", "level", F.explode_outer("codes").alias("code", "name"))
    return entries.where(F.col("code").isNotNull())
