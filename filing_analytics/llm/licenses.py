"""Search for licence statements by MinHash bands over text windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filing_analytics.llm.common import table

# Wording by which programs and libraries are put under a GNU licence.
_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation, either version {} of the License")
# Identifier, kind, version, and the date in the title of the licence text.
_GNU_LICENSES = (("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"), ("LGPL-2.0", "Library General", "2", "June 1991"),
                 ("LGPL-2.1", "Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
                 ("AGPL-3.0", "Affero General", "3", "19 November 2007"))
_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_NAMED = (("MIT", "MIT License"), ("Apache-2.0", "Apache License, Version 2.0"), ("BSD-2-Clause", "BSD 2-Clause License"),
          ("BSD-3-Clause", "BSD 3-Clause License"), ("ISC", "ISC License"), ("MPL-2.0", "Mozilla Public License 2.0"))
_PUTTING = ("Released under", "Licensed under", "Available under", "Distributed under", "Under the terms of")
# Identifiers of at least two words; with a shorter one, as MIT, the line has too few words to be looked for.
_TAGGED = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
# Licence statements looked for by default: identifier and wording.
TEMPLATES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((name, f"{putting} the {title}") for name, title in _NAMED for putting in _PUTTING),
    *((name, f"SPDX-License-Identifier: {name}") for name in _TAGGED),
    *((name, _GNU.format(what, kind, version)) for name, kind, version, _ in _GNU_LICENSES for what in ("program", "library")),
    *((name, f"Licensed under the GNU {kind} Public License, version {version}.") for name, kind, version, _ in _GNU_LICENSES),
    *((name, f"GNU {kind} Public License Version {version}, {date}") for name, kind, version, date in _GNU_LICENSES),
    *((f"CC-{short}-{version}", f"{putting} CC {short} {version}") for short, _ in _CREATIVE_COMMONS for version in _COMMONS_VERSIONS for putting in _PUTTING[:4]),
    *((f"CC-{short}-{version}", f"Creative Commons {long} {version}") for short, long in _CREATIVE_COMMONS for version in _COMMONS_VERSIONS),
)
SHINGLE = 5
# One MinHash per band. A window with four fifths of a statement and shifted by an eighth of it shares over 0.4 of
# their union: all 24 bands miss it with a probability below 5e-6.
BANDS = 24
CONTAINED = 0.8


def _words(text: str) -> Column:
    """Lower-case words of letters and digits; none for null or blank text."""
    return F.filter(F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")


def _runs(words: Column) -> Column:
    """All runs of five words."""
    return F.when(F.size(words) >= SHINGLE, F.transform(
        F.sequence(F.lit(1), F.size(words) - SHINGLE + 1), lambda i: F.slice(words, i, SHINGLE))).otherwise(F.array().cast("array<array<string>>"))


def _hashes(words: Column) -> Column:
    return F.transform(_runs(words), lambda run: F.xxhash64(run))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _bands(hashes: Column) -> Column:
    """Key of each band: the run that comes first in the band's own order of all runs."""
    return F.array(*[F.struct(F.lit(i).alias("band"), F.array_min(F.transform(
        hashes, lambda h: F.struct(F.xxhash64(F.lit(i), h).alias("place"), h.alias("run"))))["run"].alias("run")) for i in range(BANDS)])


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licence statements in ``docs`` (``doc_id``, ``text``): one row per row of ``docs`` and licence.

    Returns ``doc_id``, ``license``, ``containment`` (largest share of a
    statement's five-word runs that a window holds, at least 0.8) and
    ``at_word`` (first word of the earliest such window). Case and punctuation don't
    count. Null and short texts have no match. Other columns are ignored.
    ``templates`` are pairs of identifier and wording; one of fewer than five words is refused.

    Windows are as long as the statements and overlap by seven eighths. The
    bands of the statements serve as the index: the key of a band is one run of
    the statement, so only windows that hold a key can share a band, and only
    those are hashed. Windows that share a band are verified on the words
    themselves. Where statements of several licences match the same
    place, that with the highest containment counts.
    """
    spark = docs.sparkSession
    wordings = (spark.createDataFrame(list(templates), "license string, wording string").withColumn("words", _words("wording"))
                .withColumns({"runs": F.array_distinct(_runs(F.col("words"))), "bands": _bands(_hashes(F.col("words"))), "length": F.size("words")}))
    known = wordings.select("length", F.array_distinct("bands.run").alias("keys")).collect()
    if any(row["length"] < SHINGLE for row in known):
        raise ValueError(f"a licence statement needs at least {SHINGLE} words")
    by_length = {n: sorted({h for row in known if row["length"] == n for h in row["keys"]}) for n in {row["length"] for row in known}}
    literal = lambda values: F.array(*map(F.lit, values))
    any_key = literal(sorted({h for keys in by_length.values() for h in keys}))

    hashed = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col("text"))
    found = hashed.where(F.arrays_overlap(_bound(_words("text"), _hashes), any_key)).select("doc_id", "row", F.explode(F.array(_words("text"))).alias("words"))

    def windows(length: int) -> Column:
        step = max(1, length // 8)
        runs = length - SHINGLE + 1
        return _bound(_hashes(F.col("words")), lambda hashes: F.filter(F.transform(
            F.sequence(F.lit(1), F.size(hashes), F.lit(step)),
            lambda i: F.struct(F.lit(length).alias("length"), i.alias("at"), F.slice(hashes, i, runs).alias("hashes"),
                               F.slice(F.col("words"), F.greatest(F.lit(1), i - step), length + 2 * step).alias("words"))),
            lambda w: F.arrays_overlap(w["hashes"], literal(by_length[length]))))

    spread = found.select("doc_id", "row", F.explode(F.concat(*map(windows, sorted(by_length)))).alias("window"))
    banded = spread.select("doc_id", "row", "window", F.explode(_bands(F.col("window.hashes"))).alias("key"))
    stated = wordings.select("license", "runs", "length", F.explode("bands").alias("key"))
    # As many rows as the given statements have bands.
    hits = banded.join(F.broadcast(stated), (banded["key"] == stated["key"]) & (banded["window.length"] == stated["length"]))
    share = F.size(F.array_intersect("runs", _runs(F.col("window.words")))) / F.size("runs")
    matched = hits.select("doc_id", "row", "license", "window.at", "window.length", share.alias("share")).where(F.col("share") >= CONTAINED).distinct()
    reach = max((row["length"] for row in known), default=0) // 2
    nearby = Window.partitionBy("row").orderBy("at").rangeBetween(-reach, reach)
    # Two matches are at the same place if they begin within half of the shorter statement.
    better = F.exists("rivals", lambda r: (r["license"] != F.col("license")) & (r["share"] > F.col("share"))
                      & (2 * F.abs(r["at"] - F.col("at")) <= F.least(r["length"], F.col("length"))))
    return (matched.withColumn("rivals", F.collect_set(F.struct("license", "at", "length", "share")).over(nearby)).where(~better)
            .groupBy("row", "doc_id", "license").agg(F.max("share").alias("containment"), F.min("at").alias("at_word")).drop("row"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return find_licenses(table(spark, data_dir, "documents"))
