"""Licence detection by ordered signature rules, in Spark expressions alone.

Texts that hold any licence keyword are reduced to their lower-case words; every rule whose own
keyword occurs is matched against them. A detection inside another is dropped. Those that still
cross are settled in order of priority: one stays unless it crosses one that stayed before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm import tables

#: Phrases that name a licence on their own, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licences with versions: label, keyword, name as it stands in texts, versions.
FAMILIES = (
    ("gpl", "general public", "(?:gnu )?general public", "1.0 2.0 3.0 2 3"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1.0 2.0 3.0 2 3"),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public", "2.0 2.1 3.0 2 3"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2.0 2.1 3.0 2 3"),
    ("agpl", "affero", "(?:gnu )?affero general public", "1.0 3.0 3"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1.0 3.0 3"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation", "1.1 1.2 1.3"),
    ("apache", "apache", "apache(?: software)?", "1.0 1.1 2.0 2"),
    ("mpl", "mozilla", "mozilla public", "1.0 1.1 2.0"),
    ("mpl", "mpl", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public", "1.0 2.0"),
    ("epl", "epl", "epl", "1.0 2.0"),
    ("eupl", "european union", "european union public", "1.0 1.1 1.2"),
    ("eupl", "eupl", "eupl", "1.0 1.1 1.2"),
    ("cddl", "common development", "common development and distribution", "1.0 1.1"),
    ("cddl", "cddl", "cddl", "1.0 1.1"),
    ("cpl", "common public", "common public", "1.0"),
    ("artistic", "artistic", "artistic", "1.0 2.0"),
    ("bsl", "boost software", "boost software", "1.0"),
    ("afl", "academic free", "academic free", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open software", "open software", "1.0 1.1 2.0 2.1 3.0"),
    ("ofl", "open font", "(?:sil )?open font", "1.0 1.1"),
    ("lppl", "latex project", "latex project public", "1.0 1.1 1.2 1.3"),
    ("odbl", "open database", "open database", "1.0"),
    ("odc-by", "open data commons", "open data commons attribution", "1.0"),
    ("apsl", "apple public", "apple public source", "1.0 1.1 1.2 2.0"),
    ("ms-pl", "microsoft public", "microsoft public", "1.0"),
    ("python", "python software", "python software foundation", "2.0"),
    ("php", "php", "php", "3.0 3.01"),
    ("zpl", "zope public", "zope public", "1.1 2.0 2.1"),
    ("cecill", "cecill", "cecill", "1.0 1.1 2.0 2.1"),
    *(
        (f"cc-by{label}", f" {name} ", f"{name} (?:by|attribution){terms}", "1.0 2.0 2.5 3.0 4.0")
        for label, terms in (
            ("", ""),
            ("-sa", " (?:sa|share ?alike)"),
            ("-nd", " (?:nd|no ?deriv(?:ative)?s)"),
            ("-nc", " (?:nc|non ?commercial)"),
            ("-nc-sa", " (?:nc|non ?commercial) (?:sa|share ?alike)"),
            ("-nc-nd", " (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s)"),
        )
        for name in ("cc", "creative commons")
    ),
)

#: Other notices: label, keyword, pattern over words, confidence.
NOTICES = (
    ("mit", "licen", "(?:the )?(?:mit|expat) licen[cs]e", 0.9),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software", 1.0),
    ("isc", "isc", "isc licen[cs]e", 0.9),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|2 clause bsd|bsd 2 clause)(?: licen[cs]e)?", 1.0),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|3 clause bsd|bsd 3 clause)(?: licen[cs]e)?", 1.0),
    ("bsd-4-clause", "bsd", "(?:original bsd|4 clause bsd|bsd 4 clause)(?: licen[cs]e)?", 1.0),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e", 0.8),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 0.9),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", 0.9),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 1.0),
    ("wtfpl", "do what the", "do what the [a-z]+ you want to public licen[cs]e", 1.0),
    ("beerware", "beer", "beer ?ware licen[cs]e", 0.9),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", 1.0),
    ("public-domain", "public domain", "(?:in|into|to) the public domain", 0.7),
    ("proprietary", "all rights", "all rights reserved", 0.5),
    ("proprietary", "proprietary", "(?:proprietary and confidential|confidential and proprietary)", 0.8),
    ("openssl", "openssl", "openssl licen[cs]e", 0.9),
    ("vim", "vim", "vim licen[cs]e", 0.9),
    ("postgresql", "postgresql", "postgresql licen[cs]e", 0.9),
    ("apache-2.0", "apache org", "apache org licenses license 2 0", 1.0),
    ("apache-2.0", "contributor", "under one or more contributor licen[cs]e agreements", 0.7),
    ("gpl-2-or-later", "version 2 of", "either version 2 of the licen[cs]e or at your option any later version", 0.8),
    ("gpl-3-or-later", "version 3 of", "either version 3 of the licen[cs]e or at your option any later version", 0.8),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero 1 0", 1.0),
    ("public-domain", "publicdomain", "creativecommons org publicdomain mark 1 0", 1.0),
    ("pddl", "public domain dedication", "public domain dedication and licen[cs]e", 1.0),
    ("ncsa", "university of illinois", "university of illinois ncsa open source licen[cs]e", 1.0),
    ("json", "good not evil", "shall be used for good not evil", 1.0),
    ("hpnd", "historical permission", "historical permission notice and disclaimer", 1.0),
    ("ijg", "independent jpeg", "independent jpeg group licen[cs]e", 0.9),
    ("freetype", "freetype", "freetype (?:project )?licen[cs]e", 0.9),
    ("w3c", "w3c", "w3c software (?:notice and )?licen[cs]e", 0.9),
    ("sleepycat", "sleepycat", "sleepycat licen[cs]e", 0.9),
    ("qpl", "q public", "q public licen[cs]e", 0.9),
    ("elastic", "elastic", "elastic licen[cs]e", 0.9),
    ("sspl", "server side public", "server side public licen[cs]e", 1.0),
    ("busl", "business source", "business source licen[cs]e", 1.0),
    ("commons-clause", "commons clause", "commons clause licen[cs]e condition", 1.0),
    ("ogl", "open government", "open government licen[cs]e", 0.9),
    ("rail", "responsible ai", "responsible ai licen[cs]e", 0.9),
)

_TAG = "spdx licen[cs]e identifier"
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def rules() -> list[tuple[str, str, str, float]]:
    """All signatures in order of priority: label, keyword, pattern over words, confidence."""
    later, exact, tags, bare = [], [], [], []
    for label, keyword, name, versions in FAMILIES:
        for version in versions.split():
            spaced = version.replace(".", " ")
            full = rf"{name}(?: (?:public |software |source )?licen[cs]e)?(?: international| unported)?(?: version| v)? ?{spaced}"
            later.append((f"{label}-{version}-or-later", keyword, rf"{full} or (?:\(?at your option\)? )?(?:any )?later", 1.0))
            exact.append((f"{label}-{version}", keyword, full, 1.0))
            tag = rf"{_TAG} {label.replace('-', ' ')} {spaced}"
            tags += [(f"{label}-{version}-or-later", "spdx", f"{tag} or later", 1.0), (f"{label}-{version}", "spdx", f"{tag}(?: only)?", 1.0)]
            if label.startswith("cc-by"):
                tags.append((f"{label}-{version}", "creativecommons", rf"creativecommons org licenses {label[3:].replace('-', ' ')} {spaced}", 1.0))
        bare.append((label, keyword, rf"{name} (?:public |software )?licen[cs]e" if "cc" not in label else name, 0.8))
    tags += [(label, "spdx", f"{_TAG} {label.replace('-', ' ').replace('.', ' ')}", 1.0) for label, *_ in NOTICES]
    return [*dict.fromkeys(tags), *later, *exact, *NOTICES, *bare]


def _gate() -> str:
    """A pattern over lower-case text that every text with a rule or phrase matches.

    It holds the name that each rule begins with, after any separator and with any between its words.
    """
    # Creative Commons names with more terms begin like the one without.
    names = [name for label, _, name, _ in FAMILIES if not label.startswith("cc-by-")]
    heads = "|".join(dict.fromkeys(["spdx", "creativecommons org licenses", *names, *(pattern for _, _, pattern, _ in NOTICES), *PHRASES]))
    return f"[^0-9a-z](?:{heads.replace(' ?', f'(?:{_NOT_WORD})?').replace(' ', _NOT_WORD)})"


def _rule_table() -> Column:
    rows = [
        F.struct(F.lit(n).alias("priority"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                 F.lit(f"(?<= ){pattern}(?= )").alias("pattern"), F.lit(confidence).alias("confidence"))
        for n, (label, keyword, pattern, confidence) in enumerate(rules())
    ]
    return F.array(*rows)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


#: What is known of a text beside its detections.
FACTS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base")


def detected(docs: DataFrame) -> DataFrame:
    """One row per detection of a rule: ``row``, ``doc_id``, facts on phrases, and the detection.

    Texts without detection have one row whose ``label`` is null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    gated = F.concat(F.lit(" "), F.lower("text")).rlike(_gate())
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")).select(
        "row", "doc_id", F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"),
        # All words with one space around each, or null where no rule can apply.
        F.when(gated, F.concat(F.lit(" "), F.trim(F.regexp_replace(lowered, _NOT_WORD, " ")), F.lit(" "))).alias("words"),
    )
    pieces = {label: F.split("words", f" {phrase}(?= )", -1) for phrase, label in PHRASES.items()}
    rows = rows.withColumns({f"in_{label}": p for label, p in pieces.items()})
    counts, firsts, lasts, names = [], [], [], []
    for phrase, label in PHRASES.items():
        parts = F.col(f"`in_{label}`")
        n = F.coalesce(F.size(parts) - 1, F.lit(0))
        counts.append(n)
        firsts.append(F.when(n > 0, _spaces(F.element_at(parts, 1)).cast("long")))
        lasts.append(F.when(n > 0, F.col("n_words") - (_spaces(F.element_at(parts, -1)) - 1) - len(phrase.split())))
        names.append(F.when(n > 0, F.lit(label)))
    rows = rows.select(
        "row", "doc_id", "n_words", "words", sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        F.least(*firsts).alias("first_word"), F.greatest(*lasts).alias("last_word"),
        F.array_sort(F.array_compact(F.array(*names))).alias("base"),
    )
    applies = F.filter(_rule_table(), _applies)
    rows = rows.select("*", F.explode_outer(F.when(F.col("words").isNotNull(), applies)).alias("rule"))
    between = F.split("words", F.col("rule.pattern"), -1)
    found = F.regexp_extract_all("words", F.col("rule.pattern"), F.lit(0))
    steps = F.zip_with(between, found, lambda b, m: F.struct(F.length(b).alias("gap"), F.length(m).alias("size")))
    rows = rows.select(*(c for c in rows.columns if c not in ("words", "rule")), "rule.priority", "rule.label", "rule.confidence", F.posexplode_outer(steps))
    so_far = Window.partitionBy("row", "priority").orderBy("pos")
    end = F.sum(F.col("col.gap") + F.coalesce("col.size", F.lit(0))).over(so_far)
    return rows.withColumn("end", end).where("priority is null or col.size is not null").withColumn("start", F.col("end") - F.col("col.size")).drop("pos", "col")


def _applies(rule: Column) -> Column:
    return F.contains(F.col("words"), rule.keyword) & F.call_function("rlike", F.col("words"), rule.pattern)


def resolved(detections: DataFrame) -> DataFrame:
    """Detections that stay, as arrays ``kept`` of those that lie close together, with the facts of their row."""
    by_start = Window.partitionBy("row").orderBy("start", F.desc("end"), "priority")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    outer = detections.withColumn("before", before).where("label is null or before is null or end > before")
    # Only neighbours that cross share a cluster, so clusters are short however long the text is.
    apart = F.coalesce(F.col("start") >= F.col("before"), F.lit(True)).cast("long")
    clustered = outer.withColumn("cluster", F.sum(apart).over(by_start))
    found = F.array_sort(F.collect_list(F.struct("priority", "start", "end", "label", "confidence")))
    clusters = clustered.groupBy("row", "cluster").agg(*(F.first(c).alias(c) for c in FACTS), found.alias("found"))

    def settle(kept: Column, new: Column) -> Column:
        crosses = F.exists(kept, lambda old: (old.start < new.end) & (new.start < old.end))
        return F.when(crosses, kept).otherwise(F.array_append(kept, new))

    nothing = F.filter("found", lambda x: F.lit(False))
    return clusters.select("row", *FACTS, F.aggregate("found", nothing, settle).alias("kept"))


def scanned(docs: DataFrame) -> DataFrame:
    """Licences of every whole text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where PHRASES stand;
    ``labels`` adds those of the rules, and ``score`` is the confidence of the surest one. Null and
    empty texts have no words and no labels; repeated rows are scanned each; an empty table gives
    an empty result; other columns are ignored.
    """
    rows = resolved(detected(docs))
    labels = F.array_sort(F.array_distinct(F.array_compact(F.col("kept.label"))))
    more = F.array_distinct(F.flatten(F.collect_set(labels))).alias("more")
    sure = F.max(F.array_max("kept.confidence")).alias("sure")
    joined = rows.groupBy("row").agg(*(F.first(c).alias(c) for c in FACTS), more, sure)
    surest = F.greatest(F.coalesce("sure", F.lit(0.0)), F.when(F.col("n_base") > 0, 0.8).otherwise(0.0))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "more")), ",").alias("labels"), surest.alias("score"),
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in all documents."""
    return scanned(tables.read(spark, root, "documents"))
