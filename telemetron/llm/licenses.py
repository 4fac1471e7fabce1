"""Name the licence of every file, from its own notices or its folder's licence file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.expressions import let
from telemetron.llm.staging import stage


def _gnu_names(kind: str, version: str) -> list[str]:
    name = f"GNU {kind} General Public License"
    return [f"{name} version {version}", f"{name} v{version}", f"version {version} of the {name}"]


def _gnu_headers(kind: str, version: str) -> list[str]:
    """The usual source headers of a GNU licence."""
    name = f"GNU {kind} General Public License"
    return [f"is free software; you can redistribute it and/or modify it under the terms of the {name} as published by "
            f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version",
            f"under the terms of the {name} version {version} as published by the Free Software Foundation"]


_GNU = {"GPL-1.0": ("", "1"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "AGPL-3.0": ("Affero", "3"),
        "LGPL-2.0": ("Library", "2"), "LGPL-2.1": ("Lesser", "2.1"), "LGPL-3.0": ("Lesser", "3")}
#: What each licence is called in notices, by SPDX identifier where there is one.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
} | {name: _gnu_names(*which) for name, which in _GNU.items()} | {
    f"CC-{short}-4.0": [f"CC {short} 4.0", f"Creative Commons {name} 4.0"] for short, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}
#: Further notices and standard headers.
HEADERS = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["MIT License Copyright"],
    "ISC": ["ISC License Copyright"],
    "public-domain": [f"{how} the public domain" for how in ("is in", "placed in", "released into", "released to", "dedicated to")],
    "proprietary": ["All rights reserved"],
} | {name: _gnu_headers(*which) for name, which in _GNU.items()}
#: Phrases that name a licence without granting it.  Where one fits better than a notice, the text has no such notice.
MENTIONS = {name: [f"{how} {called}" for called in some for how in ("under", "not under", "not licensed under")]
            for name, some in NAMES.items()} | {"public-domain": ["is not in the public domain", "not in the public domain"]}
# For comparison only: AGPL-3.0, Unlicense and the permissive licences lack some of their official wording.
_TEXTS = {path.stem: path.read_text() for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}
#: Headers, identifier tags and full texts of each licence.
TEMPLATES = {name: [*(f"licensed under {called}" for called in NAMES.get(name, [])), *HEADERS.get(name, []),
                    f"SPDX-License-Identifier: {name}", *([_TEXTS[name]] if name in _TEXTS else [])]
             for name in sorted({*NAMES, *HEADERS, *_TEXTS})}
#: Wordings that mean the same, as patterns over lower-case words with single spaces.
SAME_MEANING = {
    r"\b(?:isn t|aren t|never|no longer)\b": "not",
    r"\b(?:released|distributed|available|published|provided|licenced) under\b": "licensed under",
    r"\bunder (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?": "under ",
}
#: Stands beside the notices of many licences, so it counts only where no licence is found.
LAST_RESORT = "proprietary"
NOTICE = (r"(?i)licen[cs]|copyright|rights reserved|permission is hereby|redistribution and use|public domain|creative commons"
          r"|\bcc0\b|\bcc[ -]by\b")
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.(txt|md|rst|html?))?$"


def _runs(text: Column) -> Column:
    """A hash of every three consecutive words; case, line ends, comment marks and common synonyms don't count."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    for pattern, meaning in SAME_MEANING.items():
        plain = F.regexp_replace(plain, pattern, meaning)
    words = F.array_remove(F.split(plain, " "), "")
    return let(words, lambda w: F.when(F.size(w) >= 3, F.transform(
        F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.hash(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)))))


def _template_runs(templates: DataFrame) -> DataFrame:
    """Runs that occur once in their template, with what the comparison needs to know about it.

    ``weight`` is the square of a run's inverse document frequency, so runs
    that few licences have weigh more; ``foreign`` is that of a run that none
    has.  ``total`` and ``size`` are the weight and number of the template's
    runs.  ``reach`` is how far a block may shift against its template by words
    that were added or left out.
    """
    placed = templates.select("template", "license", "grants", F.posexplode(_runs(F.col("text"))).alias("at", "run"))
    once = placed.groupBy("template", "license", "grants", "run").agg(F.min("at").alias("at"), F.count("*").alias("n")).where("n = 1")
    rarity = placed.groupBy("run").agg(F.count_distinct("license").alias("often"))
    count = templates.agg(F.count_distinct("license").alias("licenses"))

    def weight(often: Column) -> Column:
        return F.pow(F.log((F.col("licenses") + 1) / (often + 1)) + 1, 2)

    weighted = stage(once.join(rarity, "run").join(F.broadcast(count)).select(
        "run", "template", "license", "grants", "at", weight(F.col("often")).alias("weight"), weight(F.lit(0)).alias("foreign")),
        "template-runs")
    totals = weighted.groupBy("template").agg(F.sum("weight").alias("total"), F.count("*").alias("size"),
                                              F.greatest(F.lit(8), F.floor(F.max("at") / 4)).alias("reach"))
    return stage(weighted.join(totals, "template"), "templates")


def match_blocks(texts: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = 0.7,
                 mentions: Mapping[str, Sequence[str]] = MENTIONS) -> DataFrame:
    """Best licence of each text (columns ``row`` and ``runs``) that holds a block like one of the templates.

    A block is as long as its template and may begin anywhere.  The TF-IDF
    cosine of the two over runs of three words must reach ``least``; each run
    of the block that the template lacks weighs as much as one that no template
    has.  Of several licences the one with most matching text wins, less what
    it misses.  A licence that the text only mentions or denies, because one of
    ``mentions`` fits it better than any template does, is left out.

    Returns ``row`` and ``own``, a struct of ``order``, ``license`` and ``cosine``.
    """
    spark = texts.sparkSession
    every = [(name, grants, text) for grants, named in ((True, templates), (False, mentions))
             for name, some in named.items() if name in templates for text in some]
    known = _template_runs(spark.createDataFrame(
        [(i, *x) for i, x in enumerate(every)], "template int, license string, grants boolean, text string"))
    shift = F.floor((F.col("place") - F.col("at")) / F.col("reach"))
    template = ["template", "license", "grants", "total", "size", "foreign"]
    # Neighbouring bands overlap, so that no block is cut in two.
    met = texts.select("row", F.size("runs").alias("length"), F.posexplode("runs").alias("place", "run")).join(
        F.broadcast(known), "run").select("row", "length", *template, "at", "weight", F.explode(F.array(shift, shift + 1)).alias("band")).distinct()
    blocks = met.groupBy("row", "length", *template, "band").agg(F.sum("weight").alias("shared"), F.count("*").alias("runs"))
    others = F.greatest(F.least("size", "length") - F.col("runs"), F.lit(0)) * F.col("foreign")
    cosine = F.least(F.col("shared") / F.sqrt(F.col("total") * (F.col("shared") + others)), F.lit(1.0))
    order = F.struct((F.col("license") == LAST_RESORT).alias("last"), F.round(F.col("total") - 2 * F.col("shared"), 6).alias("lacks"))
    best = blocks.withColumn("cosine", cosine).where(F.col("cosine") >= least).groupBy("row", "license").agg(
        F.min(F.struct(order.alias("order"), "grants", "cosine")).alias("best")).where("best.grants")
    return best.groupBy("row").agg(F.min(F.struct("best.order", "license", "best.cosine")).alias("own"))


def license_scan(files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = 0.7) -> DataFrame:
    """The licence of every file.

    ``files`` needs ``doc_id``, ``path`` (with ``/`` between folders) and
    ``text``; other columns are ignored.  Every text that speaks of licences
    or rights is searched for blocks like the notices, headers and full texts
    in ``templates``, wherever they stand and however they are wrapped; see
    :func:`match_blocks`.  Naming or denying a licence is no notice.  "All rights reserved" counts only without a licence.
    A file without one takes that of the licence file (``LICENSE``,
    ``COPYING`` or ``NOTICE``) in its nearest ancestor folder.

    Returns one row per input row: ``doc_id``, ``path``, ``license`` (null if
    none applies), ``cosine`` and ``inherited_from`` (a folder, or null).  Null
    texts have no notice; files with a null path inherit nothing.  If a folder
    has several licence files, the best match counts.  Rows may repeat.

    Texts never move, only the hashed runs that they share with a template.
    """
    text = F.col("text").cast("string")
    found = stage(files.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("path").cast("string"),
                               F.when(text.rlike(NOTICE), _runs(text)).alias("runs")), "notices")
    own = stage(match_blocks(found.where("runs is not null").select("row", "runs"), templates, least), "licenses")
    owned = stage(found.select("row", "doc_id", "path").join(own, "row", "left"), "owned")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    folders = stage(owned.where(F.col("path").rlike(LICENSE_FILE) & F.col("own").isNotNull()).groupBy(
        folder.alias("folder")).agg(F.min("own").alias("theirs")), "folders")
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = owned.where("own is null and path is not null").select("row", F.explode(F.array_distinct(above)).alias("folder")).join(
        folders, "folder").groupBy("row").agg(F.max(F.struct(F.length("folder"), "folder", "theirs")).alias("near"))
    return owned.join(stage(inherited, "inherited"), "row", "left").select(
        "doc_id", "path", F.coalesce("own.license", "near.theirs.license").alias("license"),
        F.coalesce("own.cosine", "near.theirs.cosine").alias("cosine"), F.col("near.folder").alias("inherited_from"))
