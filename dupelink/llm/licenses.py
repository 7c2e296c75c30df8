"""Find licence notices in texts by diagonal voting.

Every run of three words in a text is looked up among those of the known notices.
A hit votes for a diagonal: the place in the text less the place in the notice.
Hits of one notice fall on one diagonal, or on neighbouring ones where words were
added or left out, so votes on close diagonals are merged and the spans they cover
are held against the length of the notice.  Short phrases and names count only
where all their words stand in a row.

Licences of one family share most of their words.  Of places that lie within each
other only the longest gives its label, so "GNU Lesser General Public License" is
no GPL and "Attribution-ShareAlike" no plain Attribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
# All of ASCII but letters and digits parts words.  Listed one by one, these are looked up in a table, ranges are not.
WORD = "[^" + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()) + "]+"
# The one sign beyond ASCII whose small letter is a plain one.
KELVIN = "\u212A"
# Diagonals this close together belong to one place; the part of a notice that may
# be missing; and how much longer than the notice its span may be.
SLACK = 3
MOST_MISSING = 0.3
LONGEST_SPAN = 1.5

# Phrases that name a licence, which must stand word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Names of licences, which must stand word for word too.
NAMES = {
    "the mit license": "mit", "the mit licence": "mit", "spdx license identifier mit": "mit",
    "apache license 2 0": "apache-2", "apache 2 0 license": "apache-2", "apache licence version 2": "apache-2",
    "spdx license identifier apache 2 0": "apache-2",
    "the bsd license": "bsd", "the bsd licence": "bsd", "a bsd license": "bsd", "bsd style license": "bsd",
    "new bsd license": "bsd", "modified bsd license": "bsd", "simplified bsd license": "bsd",
    "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "2 clause bsd": "bsd", "3 clause bsd": "bsd",
    "the isc license": "isc", "spdx license identifier isc": "isc",
    "gnu general public": "gpl", "gnu gpl version": "gpl", "the gnu gpl": "gpl", "spdx license identifier gpl": "gpl",
    "gnu lesser general public": "lgpl", "gnu library general public": "lgpl", "the gnu lgpl": "lgpl",
    "spdx license identifier lgpl": "lgpl",
    "gnu affero general public": "agpl", "the gnu agpl": "agpl", "spdx license identifier agpl": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl", "mozilla public licence": "mpl", "spdx license identifier mpl": "mpl",
    "eclipse public license": "epl", "spdx license identifier epl": "epl",
    "boost software license": "boost", "cc0 1 0": "cc0", "creative commons zero": "cc0",
    "cc by 2 0": "cc-by", "cc by 2 5": "cc-by", "cc by 3 0": "cc-by", "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd",
}
# Opening words of the notices that come with common licences.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted": "isc",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at "
    "http www apache org licenses license 2 0": "apache-2",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this program and the accompanying materials are made available under the terms of the "
    "eclipse public license": "epl",
    "permission is granted to copy distribute and or modify this document under the terms of the "
    "gnu free documentation license": "gfdl",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
    "and accompanying documentation covered by this license": "boost",
    "this software is provided as is without any express or implied warranty in no event will the authors "
    "be held liable for any damages arising from the use of this software": "zlib",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "has waived all copyright and related or neighboring rights to": "cc0",
}
for _kind, _label in {"": "gpl", "lesser ": "lgpl", "library ": "lgpl", "affero ": "agpl"}.items():
    _name = f"gnu {_kind}general public license"
    NOTICES[f"free software you can redistribute it and or modify it under the terms of the {_name} "
            "as published by the free software foundation"] = _label
    NOTICES[f"this work is licensed under the {_name}"] = _label
for _terms, _label in {
    "": "cc-by", " sharealike": "cc-by-sa", " share alike": "cc-by-sa",
    " noderivatives": "cc-by-nd", " noderivs": "cc-by-nd", " no derivatives": "cc-by-nd",
    " noncommercial": "cc-by-nc", " non commercial": "cc-by-nc",
    " noncommercial sharealike": "cc-by-nc-sa", " non commercial share alike": "cc-by-nc-sa",
    " noncommercial noderivatives": "cc-by-nc-nd", " noncommercial noderivs": "cc-by-nc-nd",
    " non commercial no derivatives": "cc-by-nc-nd",
}.items():
    NAMES[f"creative commons attribution{_terms}"] = _label
    NOTICES[f"this work is licensed under a creative commons attribution{_terms}"] = _label
# Words that lines on any licence share.  Without two others in three words, a place tells of no licence.
COMMON = set("this work is licensed under a the terms of license".split())


def words_of(text: str | Column) -> Column:
    """Words of the text in lower case; none for null."""
    low = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit("\u00E9")))
    return F.regexp_extract_all(low, F.lit(WORD), F.lit(0))


def template_grams(df: DataFrame, phrases: dict[str, str], names: dict[str, str],
                   notices: dict[str, str]) -> DataFrame:
    """The runs of words of all templates, and how many of them a place needs; about a thousand rows.

    One changed word breaks three runs, which a notice of any length may lack.
    """
    rows = []
    templates = [(*item, kind) for kind, given in enumerate([phrases, names, notices]) for item in given.items()]
    for number, (text, label, kind) in enumerate(templates):
        words = text.split()
        grams = len(words) - GRAM + 1
        if grams < 1:
            raise ValueError(f"a template needs {GRAM} words: {text}")
        needed = max(grams - max(GRAM, int(MOST_MISSING * grams)), (grams + 1) // 2) if kind == 2 else grams
        for at in range(grams):
            gram = words[at:at + GRAM]
            telling = kind < 2 or sum(word not in COMMON for word in gram) > 1
            rows.append((*gram, at, number, label, kind == 0, kind < 2, grams, needed, telling))
    return df.sparkSession.createDataFrame(
        rows, "t0 string, t1 string, t2 string, at int, template int, label string, phrase boolean, exact boolean, "
        "grams int, needed int, telling boolean").withColumn("gram", F.xxhash64("t0", "t1", "t2"))


def find_licenses(df: DataFrame, text: str = "text", row_id: str = "doc_id",
                  phrases: dict[str, str] = PHRASES, names: dict[str, str] = NAMES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per place: ``row_id``, ``text_key``, ``label``, ``phrase``, ``first_word``,
    ``last_word``, ``cover``, the part of the template that is there, and ``inner``,
    whether the place lies within another one that fits better.

    ``text_key`` hashes the text, so texts that share an id stay apart; rows that
    repeat both are one text.  Texts shorter than three words hold nothing.
    """
    words = words_of(text)
    rolling = F.arrays_zip(F.col("words").alias("w0"), F.expr("slice(words, 2, size(words))").alias("w1"),
                           F.expr("slice(words, 3, size(words))").alias("w2"))
    grams = (df.select(F.col(row_id).alias("id"), F.xxhash64(text).alias("text_key"), words.alias("words"))
             .select("id", "text_key", F.posexplode(rolling).alias("place", "w"))
             .select("id", "text_key", "place", F.col("w").getField("w0").alias("w0"),
                     F.col("w").getField("w1").alias("w1"), F.col("w").getField("w2").alias("w2"))
             .withColumn("gram", F.xxhash64("w0", "w1", "w2")))
    hits = (grams.join(F.broadcast(template_grams(df, phrases, names, notices)), "gram")
            .where("w0 = t0 and w1 = t1 and w2 = t2")
            .select("id", "text_key", "template", "label", "phrase", "exact", "grams", "needed", "telling", "place",
                    (F.col("place") - F.col("at")).alias("diagonal")).distinct())
    of_text = ["id", "text_key", "template", "label", "phrase", "exact", "grams", "needed"]
    lines = hits.groupBy(*of_text, "diagonal").agg(
        F.count(F.lit(1)).alias("votes"), F.max("telling").alias("telling"), F.min("place").alias("first_word"),
        (F.max("place") + GRAM - 1).alias("last_word"))
    in_order = Window.partitionBy(*of_text).orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > SLACK)
    merged = (lines.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("group", F.sum("new").over(in_order))
              .groupBy(*of_text, "group").agg(
                  F.sum("votes").alias("votes"), F.max("telling").alias("telling"),
                  F.min("first_word").alias("first_word"),
                  F.max("last_word").alias("last_word")))
    cover = F.least(F.lit(1.0), F.col("votes") / F.col("grams"))
    longest = LONGEST_SPAN * (F.col("grams") + GRAM - 1)
    places = (merged.withColumn("cover", cover)
              .where((F.col("votes") >= F.col("needed")) & F.col("telling")
                     & (F.col("exact") | (F.col("last_word") - F.col("first_word") + 1 <= longest))))
    # Before a place come all that hold it: those that start earlier, or there and end later or fit better.
    before = (Window.partitionBy("id", "text_key")
              .orderBy("first_word", F.desc("last_word"), F.desc("votes"), F.desc("cover"), "template")
              .rowsBetween(Window.unboundedPreceding, -1))
    inner = F.coalesce(F.max("last_word").over(before) >= F.col("last_word"), F.lit(False))
    return places.select(F.col("id").alias(row_id), "text_key", "label", "phrase", "first_word", "last_word", "cover",
                         inner.alias("inner"))


def _listed(label: Column) -> Column:
    return F.concat_ws(",", F.sort_array(F.collect_set(label)))


def license_summary(df: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """One row per row of ``df``: its words, phrases found and licence labels.

    A notice within a longer one gives no label of its own, but a phrase always does.
    """
    places = find_licenses(df, text, row_id)
    phrase = F.when(F.col("phrase"), F.col("first_word"))
    found = places.groupBy(F.col(row_id).alias("id"), F.col("text_key").alias("key")).agg(
        F.count(phrase).alias("n_base"), F.min(phrase).cast("long").alias("first_word"),
        F.max(phrase).cast("long").alias("last_word"),
        _listed(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        _listed(F.when(F.col("phrase") | ~F.col("inner"), F.col("label"))).alias("labels"), F.max("cover").alias("score"))
    n_words = F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)))
    rows = df.select(row_id, F.xxhash64(text).alias("text_key"), n_words.cast("long").alias("n_words"))
    joined = rows.join(found, rows[row_id].eqNullSafe(found["id"]) & (rows["text_key"] == found["key"]), "left")
    return joined.select(
        row_id, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
