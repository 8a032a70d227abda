"""Find licences stated in documents, by full text, notice or name, whole or slightly changed, at any place.

1. Texts that hold none of the ``ANCHORS``, and not both a part of a licence name and a word that gives a licence, are
   passed over, as no template or pattern can match them.
2. Full licence texts: documents are read in overlapping windows of ``WINDOW`` 5-word shingles, each with
   the MinHash value of its shingles. Where four fifths of a template stand, ``WINDOW`` shingles in a row
   are unchanged somewhere, so a shared value retrieves every match. Around each retrieved place the
   exact share of the template's shingles is counted.
3. Notices and names are patterns over the words alone. A pattern fixes the words that tell the licence
   and leaves those between them open, so that a changed, added or missing word does no harm; long
   notices are known by either half. A statement of fewer than five words counts by its exact words.

All steps are built-in expressions and joins.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import SHINGLE_WORDS
from strata.session import cut_lineage
from strata.sources.tables import read_table

CONTAINMENT = 0.8
WINDOW = 4
ANCHORS = (
    "licen", "copyright", "permi", "redistribut", "charge", "software", "warrant", "librar", "affirmer",
    "reserved", "domain", "gpl", "gnu", "commons", "cc0", "cc by", "cc-by", "compile",
)
#: Licence name and full text.
TEMPLATES = tuple(
    (path.name.removesuffix(".txt"), path.read_text("utf-8"))
    for path in sorted((files("strata.llm") / "license_texts").iterdir(), key=lambda path: path.name) if path.name.endswith(".txt")
)

_GIVEN = r"(?:licen[cs]\w*|released|distributed|available|published|provided|offered|covered|governed|issued|shared|subject|redistribute|modify|terms|under)"
# Before a name: none of the four words ahead of it denies the statement.
_STATED = r"(?<! (?:not|never|neither|cannot|isn t|aren t) (?:" + "|".join(r"\S{1,30} " * words for words in range(4)) + "))"
_UNDER = r"(?:licen[cs]ed|released|distributed|available|published|provided|offered) under"
_CC = r"(?:cc|creative \S+|\S+ commons) (?!licen|zero|public)\S+"
_NC, _SA, _ND = r" (?:nc|non ?commercial)", r" (?:sa|share ?alike)", r" (?:nd|no ?deriv\w*)"
#: Licence name, the words that name it, and whether its version belongs to the name.
NAMES = (
    ("AGPL", r"(?:affero (?:general )?public|agpl(?:v?\d)?)", True),
    ("Apache", r"apache", True),
    ("Artistic", r"artistic", True),
    ("BSD", r"(?:\d ?clause )?bsd", False),
    ("BSL", r"boost software", True),
    ("CC-BY", rf"{_CC}(?!{_NC}|{_SA}|{_ND})", True),
    ("CC-BY-NC", rf"{_CC}{_NC}(?!{_SA}|{_ND})", True),
    ("CC-BY-NC-ND", rf"{_CC}{_NC}{_ND}", True),
    ("CC-BY-NC-SA", rf"{_CC}{_NC}{_SA}", True),
    ("CC-BY-ND", rf"{_CC}{_ND}", True),
    ("CC-BY-SA", rf"{_CC}{_SA}", True),
    ("CC0-1.0", r"(?:cc0|(?:cc|creative commons) zero)", False),
    ("EPL", r"eclipse public", True),
    ("EUPL", r"(?:european union public|eupl)", True),
    ("GFDL", r"(?:gnu free documentation|gfdl)", True),
    ("GPL", r"(?:(?<!lesser )(?<!library )(?<!affero )general public|gnu general|gpl(?:v?\d)?)", True),
    ("ISC", r"isc", False),
    ("LGPL", r"(?:(?:lesser|library) (?:general )?public|lgpl(?:v?\d)?)", True),
    ("MIT", r"(?:mit|expat)", False),
    ("MPL", r"(?:mozilla public|mpl)", True),
    ("Unlicense", r"unlicense", False),
    ("Zlib", r"zlib", False),
)
#: Licence name and wordings that tell it without naming it.
WORDINGS = (
    ("All-rights-reserved", r"all rights reserved"),
    ("Apache-2.0", r"use this file except in compliance with the license|you may obtain a copy of the license at"),
    ("BSD", r"redistribution and use in source and binary forms|are permitted provided that the following conditions are met"),
    ("ISC", r"copy modify and or distribute this software|software for any purpose with or without fee is hereby granted"),
    ("MIT", r"permission is hereby granted free of charge(?! to any person or organi)|person obtaining a copy of this software"),
    ("Public-domain", rf"(?:released|dedicated|placed|put|is) (?:\S+ ){{0,3}}(?=public domain){_STATED}public domain"),
    ("Unlicense", r"free and unencumbered software|anyone is free to copy modify publish use compile sell or distribute"),
)
#: Every name holds one of these, and every statement by name one of the words that give it or "licen".
NAME_PARTS = (
    "affero", "agpl", "apache", "artistic", "bsd", "boost", "cc", "creative", "commons", "eclipse", "european", "eupl", "gfdl",
    "general", "gpl", "isc", "public", "mit", "expat", "mozilla", "mpl", "unlicense", "zlib", "gnu",
)
GIVING_PARTS = ("under", "released", "distributed", "available", "published", "provided", "offered", "covered", "governed", "issued", "shared", "subject", "redistribute", "modify", "terms")
_VERSION = r"(?:version|v) ?v?(\d)\b(?: (\d)\b)?"


def _plain(text: str) -> Column:
    """The words of a text with single spaces between and around them."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _shingles(plain: str) -> Column:
    """The hashes of all 5-word runs of a plain text, in order."""
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - (SHINGLE_WORDS - 1)), lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)))
    # The one-element array names the words, so that they are split once.
    several = F.transform(F.array(F.split(F.trim(plain), " ")), lambda w: F.when(F.size(w) >= SHINGLE_WORDS, runs(w)).otherwise(F.array().cast("array<bigint>")))
    return F.element_at(several, 1)


def _windows(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per window: ``place, value``."""
    value = lambda i: F.least(*[F.get("shingles", i + k) for k in range(WINDOW)])
    places = F.sequence(F.lit(0), F.greatest(F.size("shingles") - WINDOW, F.lit(0)))
    return rows.where(F.size("shingles") > 0).select(*keep, F.posexplode(F.transform(places, value)).alias("place", "value"))


def _full_texts(texts: DataFrame, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    """``row, license, containment, first_word, last_word`` of the templates found in ``texts``."""
    known = cut_lineage(
        texts.sparkSession.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, license string, text string")
        .select("template", "license", _plain("text").alias("plain")).select("template", "license", _shingles("plain").alias("shingles"))
        .withColumn("length", F.size("shingles"))
    )
    wanted = _windows(known, "template", "length").select("template", "length", "value").distinct()
    found = (
        _windows(texts, "row").join(F.broadcast(wanted), "value")  # one value for each word of the templates
        .select("row", "template", F.floor(F.col("place") / F.col("length")).alias("stretch")).distinct()
    )
    told = found.join(texts.select("row", "shingles"), "row").join(
        F.broadcast(known.select("template", "license", "length", F.array_distinct("shingles").alias("wanted"))), "template"
    )
    begin = F.greatest((F.col("stretch") - 1) * F.col("length"), F.lit(0)).cast("int")
    near = F.slice("shingles", begin + 1, F.col("length") * 3)
    part = told.withColumn("near", near).withColumn("both", F.array_intersect("near", "wanted")).withColumn(
        "containment", F.size("both") / F.size("wanted")
    ).where(F.col("containment") >= CONTAINMENT)
    # The shared shingles stand in the order of the document.
    place = lambda at: (begin + F.array_position("near", F.element_at("both", at)) - 1).cast("int")
    return part.select("row", "license", "containment", place(1).alias("first_word"), (place(-1) + SHINGLE_WORDS - 1).alias("last_word"))


def _named(name: str) -> str:
    """A pattern for the statement that the licence called ``name`` holds, with the words that may tell its version."""
    stated = f"(?={name}){_STATED}{name}"  # the name is looked for first, as that is cheaper
    return (
        rf"(?<= )(?:{_GIVEN} (?:\S+ ){{0,7}}?{stated}(?: \S+){{0,3}}? (?:licen[cs]e|v?\d)|{_UNDER} (?:\S+ ){{0,3}}?{stated}"
        rf"|licen[cs]e (?:identifier |is |type )?(?:the )?{stated}|{stated} licen[cs]ed|the {name} licen[cs]e {name})(?= )(?: \S+){{0,12}}"
    )


def _statements(texts: DataFrame) -> DataFrame:
    """``row, license, first_word`` of the notices and names found in ``texts``."""
    def found(license: str, pattern: str, name: str | None) -> Column:
        def one(said: Column) -> Column:
            label = F.lit(license)
            if name:
                after = F.regexp_extract(said, rf"{name}(?: \S+){{0,2}}? ?v?(\d)\b(?: (\d)\b)?", 1)
                minor = F.regexp_extract(said, rf"{name}(?: \S+){{0,2}}? ?v?(\d)\b(?: (\d)\b)?", 2)
                spelt, spelt_minor = F.regexp_extract(said, _VERSION, 1), F.regexp_extract(said, _VERSION, 2)
                major = F.when(spelt != "", spelt).otherwise(after)
                minor = F.when(spelt != "", spelt_minor).otherwise(minor)
                label = F.when(major == "", label).otherwise(F.concat(label, F.lit("-"), major, F.lit("."), F.when(minor == "", "0").otherwise(minor)))
            before = F.substring("plain", F.lit(1), F.position(said, F.col("plain")) - 1)
            return F.struct(label.alias("license"), (F.length(before) - F.length(F.replace(before, F.lit(" "))) - 1).alias("first_word"))

        return F.transform(F.array_distinct(F.regexp_extract_all("plain", F.lit(pattern), F.lit(0))), one)

    every = [found(label, _named(name), name if versioned else None) for label, name, versioned in NAMES]
    every += [found(label, rf"(?<= )(?:{wording})(?= )", None) for label, wording in WORDINGS]
    return texts.select("row", F.explode(F.flatten(F.array(*every))).alias("one")).select("row", "one.*")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``id, license, containment, first_word``: every licence stated in each document, and where first.

    A full text counts if at least ``CONTAINMENT`` of its template's shingles stand within a stretch of
    three times its length; of several that overlap the one with the largest share counts, and what is
    said inside it is no statement of its own. Notices and names have a containment of 1. Documents
    without a statement, NULL and empty texts give no row; rows that repeat an id give their own.
    Templates have 100 words or more, and one of ``ANCHORS`` in over a fifth of their shingles.
    """
    holds = lambda low, parts: reduce(lambda a, b: a | b, [F.contains(low, F.lit(part)) for part in parts])
    # The one-element array names the lower-cased text, so that it is made once.
    may_state = F.exists(F.array(F.lower("text")), lambda low: holds(low, ANCHORS) | (holds(low, GIVING_PARTS) & holds(low, NAME_PARTS)))
    texts = cut_lineage(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(may_state)
        .select(F.monotonically_increasing_id().alias("row"), "id", _plain("text").alias("plain"))
        .select("*", _shingles("plain").alias("shingles"))
    )
    full = cut_lineage(_full_texts(texts, templates))
    said = full.withColumn("rank", F.col("containment")).unionByName(
        _statements(texts).select("row", "license", F.lit(1.0).alias("containment"), "first_word", F.col("first_word").alias("last_word"), F.lit(0.0).alias("rank"))
    )
    better = full.select(F.col("row").alias("_row"), F.col("containment").alias("_rank"), F.col("first_word").alias("_first"), F.col("last_word").alias("_last"))
    covered = (F.col("row") == F.col("_row")) & (F.col("_rank") > F.col("rank")) & (F.col("_first") <= F.col("last_word")) & (F.col("first_word") <= F.col("_last"))
    return (
        said.join(better, covered, "left_anti").groupBy("row", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
        .join(texts.select("row", "id"), "row").select(F.col("id").alias(id_col), "license", "containment", "first_word")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in all documents."""
    return scan_licenses(read_table(spark, root, "documents", ["doc_id", "text"]))
