"""Find the licence that each file of a source tree is under.

Notices in a file are compared with licence templates by the cosine of their
TF-IDF vectors, kept sparse as rows of terms. A file without a notice inherits
from the nearest directory above it that has a licence file, found by joining
directories with the paths above them. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.session import run_dir

_FREE = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
    "Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
#: Notices by which licences are recognised: titles and headers of licence files, standard file headers and short mentions.
_NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License.",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ],
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
        _FREE.format("This program", "General Public License", "2"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
        _FREE.format("This program", "General Public License", "3"),
    ],
    "LGPL-2.1": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU Lesser General Public License Version 2.1, February 1999",
        _FREE.format("This library", "Lesser General Public License", "2.1"),
    ],
    "LGPL-3.0": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        _FREE.format("This library", "Lesser General Public License", "3"),
    ],
    "AGPL-3.0": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License Version 3, 19 November 2007",
        _FREE.format("This program", "Affero General Public License", "3"),
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}
#: Licences of the GNU family, whose tags also say whether later versions are allowed.
_VERSIONED = ("GPL", "LGPL", "AGPL")


def _tags(licence: str) -> list[str]:
    ends = ["", "-only", "-or-later"] if licence.startswith(_VERSIONED) else [""]
    return [f"SPDX-License-Identifier: {licence}{end}" for end in ends]


#: Licence and text of every template. A licence has several.
TEMPLATES = [(licence, text) for licence, texts in _NOTICES.items() for text in texts + _tags(licence)]
#: A licence whose text holds all of another one's, and more.
_EXTENDS = ("BSD-3-Clause", "BSD-2-Clause")

_NOTICE = r"(?i)licen[cs]e|copyright|permission|redistribut"
_TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"


def _weights(passages: DataFrame, key: list[str], text: str, idf: DataFrame, rare: float) -> DataFrame:
    """Sparse unit vectors: ``key``, ``term`` and ``weight``."""
    terms = passages.select(*key, F.explode(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))).alias("term"))
    counts = terms.groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n"))
    raw = counts.join(idf, "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(rare)))
    norms = raw.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return raw.join(norms, key).select(*key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def match_notices(notices: DataFrame, notice: str = "notice", least: float = 0.6, templates=TEMPLATES) -> DataFrame:
    """The best licence of each distinct notice whose cosine with a template is at least ``least``.

    One row for each such notice: ``key`` (its SHA-256), ``licence`` and ``score``. Ties go to the
    licence that comes first in the alphabet.
    """
    spark = notices.sparkSession
    known = _template_table(spark, templates)
    terms = known.select("template", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))).alias("term"))
    count = F.lit(1.0 + len(templates))
    idf = terms.groupBy("term").agg((F.log(count / (1 + F.count(F.lit(1)))) + 1).alias("idf"))
    rare = spark.range(1).select(F.log(count) + 1).first()[0]
    ours = _weights(known, ["template", "licence"], "text", idf, rare).withColumnRenamed("weight", "expected")
    keyed = notices.select(_key(F.col(notice)).alias("key"), F.col(notice).alias("notice")).where("notice is not null")
    theirs = _weights(keyed.dropDuplicates(["key"]), ["key"], "notice", idf, rare)
    cosine = theirs.join(ours, "term").groupBy("key", "template", "licence").agg(F.sum(F.col("weight") * F.col("expected")).alias("score"))
    best = F.min(F.struct(-F.round("score", 9), "licence"))
    found = cosine.where(F.col("score") >= least).groupBy("key").agg(best.alias("best"))
    return found.select("key", F.col("best.licence").alias("licence"), (-F.col("best.col1")).alias("score"))


def _template_table(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(a).alias("licence"), F.lit(b).alias("text")) for i, (a, b) in enumerate(templates)])
    return spark.range(1).select(F.inline(rows))


def _key(notice: Column) -> Column:
    return F.unhex(F.sha2(notice, 256))


def notices(text: Column) -> Column:
    """Lines of a text that speak of rights, each alone and with the two and the four lines after it."""
    lines = F.split(text, "\n")
    numbered = F.transform(lines, lambda line, i: F.struct(line.alias("line"), i.alias("i")))
    found = F.filter(numbered, lambda x: x["line"].rlike(_NOTICE))

    def joined(count: int) -> Column:
        return F.transform(found, lambda x: F.trim(F.array_join(F.slice(lines, x["i"] + 1, count), " ")))

    return F.when(text.rlike(_NOTICE), F.array_distinct(F.concat(joined(1), joined(3), joined(5))))


def _directory(path: Column) -> Column:
    return F.when(path.contains("/"), F.regexp_replace(path, "/[^/]*$", "")).when(path.isNotNull(), "")


def scan_licences(files: DataFrame, file_id: str, path: str = "path", text: str = "text") -> DataFrame:
    """One row for each file: ``file_id``, ``path``, ``licence``, ``score`` and ``licence_path``.

    ``licence_path`` is the file's own path if it has a notice itself, else that of the directory
    whose licence file it inherits from. Of several licences, in a file or in a directory's licence
    files, the one with the best score counts. A file without a path inherits nothing; one
    without any licence has null in the last three columns. Rows with the same id are one file
    and should have the same path. The notices found are written under the session's checkpoint folder.
    """
    rows = files.select(F.col(file_id).alias("file_id"), F.col(path).alias("path"), notices(F.col(text).cast("string")).alias("notices"))
    folder = run_dir(files.sparkSession, "licences")
    rows.write.parquet(folder)
    rows = files.sparkSession.read.parquet(folder)
    stated = rows.select("file_id", "path", F.explode("notices").alias("notice"))
    best = F.min(F.struct(-F.col("score"), "licence"))
    longer, shorter = _EXTENDS

    def extended(licence: Column) -> Column:
        return F.when(F.col("extended") & (licence == shorter), longer).otherwise(licence)

    own = (
        stated.select("file_id", "path", _key(F.col("notice")).alias("key"))
        .join(match_notices(stated), "key")
        .groupBy("file_id", "path")
        .agg(best.alias("best"), F.max(F.col("licence") == longer).alias("extended"))
        .select("file_id", "path", extended(F.col("best.licence")).alias("licence"), (-F.col("best.col1")).alias("score"))
    )
    holders = (
        own.where(F.col("path").rlike(_LICENCE_FILE))
        .groupBy(_directory(F.col("path")).alias("above"))
        .agg(best.alias("best"))
    )
    # Every distinct directory once, with itself and all directories above it.
    parts = F.split("directory", "/")
    ups = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    directories = rows.where("path is not null").select(_directory(F.col("path")).alias("directory")).distinct()
    nearest = (
        directories.select("directory", F.explode(F.array_distinct(ups)).alias("above"))
        .join(holders, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above"), "above", "best")).alias("near"))
        .select("directory", "near.above", "near.best")
    )
    inherited = rows.select("file_id", "path").distinct().withColumn("directory", _directory(F.col("path")))
    found = inherited.join(nearest, "directory", "left").join(
        own.select("file_id", F.col("licence").alias("own"), F.col("score").alias("own_score")), "file_id", "left"
    )
    has_own = F.col("own").isNotNull()
    return found.select(
        "file_id",
        "path",
        F.coalesce("own", "best.licence").alias("licence"),
        F.when(has_own, F.col("own_score")).otherwise(-F.col("best.col1")).alias("score"),
        F.when(has_own, F.col("path")).otherwise(F.col("above")).alias("licence_path"),
    )
