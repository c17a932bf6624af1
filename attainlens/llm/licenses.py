"""Licence scan: which licence applies to each file of a source tree.

Notices (lines, comments and paragraphs that speak of rights, and whole licence
files) are compared with full licence texts, standard headers and one-line
notices.  They become sparse TF-IDF vectors and get the licence of the template with the highest cosine.  A
file without a notice of its own inherits from the licence file in the nearest
directory above it.  All steps are built-in expressions, joins and grouping.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attainlens.llm.common import materialised, sorted_join

#: Licence identifiers and the usual wording of one-line notices.
LINES = (
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Proprietary", "All rights reserved."),
)
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} General
Public License for more details. You should have received a copy of the GNU {name} General Public License along with
this program. If not, see <https://www.gnu.org/licenses/>."""
#: Standard headers of source files; the other licences put their full text there.
HEADERS = (
    *((f"{short}-{version}", part.format(name=name, version=version.removesuffix(".0")))
      for short, name, version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser", "2.1"),
                                   ("LGPL", "Lesser", "3.0"), ("AGPL", "Affero", "3.0"))
      for part in (GNU_HEADER, GNU_HEADER.partition(" This program is distributed")[0])),  # whole, and its first paragraph
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
)
NOTICE = r"(?i)licen[sc]e|copyright|rights reserved|permission is hereby|redistribution and use|public domain"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[sc]e|copying)[^/]*$"
#: Ends a comment: a line break before a line that is no comment.
COMMENT_END = r"\n(?![ \t]*(?:#|//|/?\*|--|;|%))"
#: A line that names the holder of the rights, which is no part of a licence's wording.
HOLDER = r"(?im)^.{0,9}\bcopyright\s+(?:\(c\)|©|[0-9]{4}).*$"


def standard_templates(spark: SparkSession) -> DataFrame:
    """The known wordings: ``license`` and ``words``, one row for each full text, header and one-line notice."""
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
             for f in package_files("attainlens.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    # the two differ in little but the name
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace(
        "GNU GENERAL", "GNU AFFERO GENERAL")
    # worked out once: the texts would otherwise stand many times in every plan, and so in the event log
    return materialised(spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("words"))
        for name, text in (*sorted(texts.items()), *HEADERS, *LINES))))))


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^a-z0-9.+-]+|\.(?![0-9])"), "")


def _counts(units: DataFrame) -> DataFrame:
    """How often each term stands in each text: ``unit``, ``term``, ``tf``.  The empty term stands once in every text."""
    terms = F.array_append(_terms(F.col("words")), "")
    # texts move to where they are counted, as their terms would take more room
    return (units.repartition("unit").select("unit", F.explode_outer(terms).alias("term"))
            .groupBy("unit", "term").agg(F.count("*").alias("tf")))


def classify_notices(notices: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.6) -> DataFrame:
    """The licence of each distinct text in column ``words``, by its digest ``unit``: ``unit``, ``license``, ``cosine``.

    ``templates`` has columns ``license`` and ``words``, by default those of ``standard_templates``.  Texts whose best cosine is below ``min_cosine`` are left out; ties go to the first name in the alphabet.

    Terms that no template has only make a text's vector longer.  Each weighs at least its count, which shows most texts
    to be too far from every template; these terms are looked up for the other texts alone.
    """
    known = materialised((standard_templates(notices.sparkSession) if templates is None else templates).select(
        "license", "words", F.sha2("words", 256).alias("unit")))
    units = materialised(notices.select("unit", "words").union(known.select("unit", "words")).dropDuplicates(["unit"]))
    seen = materialised(_counts(units).groupBy("term").agg(F.count("*").alias("df")))
    total = seen.where("term = ''").select(F.col("df").alias("total"))
    idf = seen.where("term != ''").join(F.broadcast(total)).select(
        "term", (F.log((1 + F.col("total")) / (1 + F.col("df"))) + 1).alias("idf"))

    # as many rows as the templates have terms
    raw = materialised(idf.join(F.broadcast(_counts(known.dropDuplicates(["unit"]))), "term").select(
        F.col("unit").alias("template"), "term", "idf", (F.col("tf") * F.col("idf")).alias("weight")))
    length = raw.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    wording = materialised(raw.join(length, "template").groupBy("term", "idf").agg(
        F.collect_list(F.struct("template", (F.col("weight") / F.col("length")).alias("w"))).alias("uses")))

    # a text's product with itself, in the row without a template, is its squared length; other terms' idf counts as 1
    weight = F.coalesce("idf", F.lit(1.0))
    itself = F.struct(F.lit(None).cast("string").alias("template"), (F.col("tf") * weight).alias("w"))
    products = (_counts(units).where("term != ''").join(F.broadcast(wording), "term", "left")
                .select("unit", (F.col("tf") * weight).alias("weight"),
                        F.explode_outer(F.when(F.col("uses").isNull(), F.array(itself))
                                        .otherwise(F.array_append("uses", itself))).alias("use"))
                .groupBy("unit", F.col("use.template").alias("template"))
                .agg(F.sum(F.col("weight") * F.col("use.w")).alias("product")))
    near = materialised(
        products.groupBy("unit").agg(F.max(F.when(F.col("template").isNull(), F.col("product"))).alias("least"),
                                     F.collect_list(F.when(F.col("template").isNotNull(), F.struct("template", "product")))
                                     .alias("products"))
        .select("unit", "least", F.filter("products", lambda p: p["product"] >= (min_cosine - 1e-9) * F.sqrt("least"))
                .alias("products"))
        .where(F.size("products") > 0))
    others = (_counts(units.join(near.select("unit"), "unit", "left_semi")).where("term != ''")
              .join(F.broadcast(wording.select("term")), "term", "left_anti"))
    more = sorted_join(others, idf, "term").groupBy("unit").agg(
        F.sum(F.col("tf") * F.col("tf") * (F.col("idf") * F.col("idf") - 1)).alias("more"))
    close = (near.join(more, "unit", "left")
             .select("unit", F.sqrt(F.col("least") + F.coalesce("more", F.lit(0.0))).alias("length"), F.inline("products"))
             .withColumn("cosine", F.col("product") / F.col("length")).where(F.col("cosine") >= min_cosine)
             .join(F.broadcast(known.select(F.col("unit").alias("template"), "license")), "template"))
    top = close.groupBy("unit").agg(F.min(F.struct((-F.round("cosine", 9)).alias("c"), "license")).alias("m"))
    return top.select("unit", F.col("m.license").alias("license"), (-F.col("m.c")).alias("cosine"))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.6) -> DataFrame:
    """Per row of ``files`` (``file_id``, ``path``, ``text``): ``file_id``, ``path``, ``license``, ``cosine``, ``origin``.

    ``origin`` is ``notice`` for a file's own best notice, ``directory`` for an inherited licence, and null where no
    licence was found; ``cosine`` is that of the notice it rests on.  Null texts have no notice, and a null path is a
    file in the top directory.  Repeated rows get equal answers.
    """
    path, text = F.coalesce("path", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.regexp_replace(text, HOLDER, "")
    parts = F.array_distinct(F.filter(F.concat(
        F.split(text, "\n"), F.split(whole, COMMENT_END), F.split(whole, r"\n\s*\n")), lambda x: x.rlike(NOTICE)))
    is_licence, folder = path.rlike(LICENCE_FILE), F.regexp_replace(path, "/?[^/]*$", "")
    notices = (files.where(is_licence | text.rlike(NOTICE))
               .select("file_id", "path", F.xxhash64(text).alias("text_hash"),
                       F.explode_outer(F.when(is_licence, F.array_append(parts, whole)).otherwise(parts)).alias("words"))
               .withColumn("unit", F.sha2("words", 256)))  # whole texts would be repeated with each of their terms
    found = notices.drop("words").join(classify_notices(notices.where("unit is not null"), templates, min_cosine), "unit")
    # reserved rights stand beside most licences, so they count only where nothing is granted
    best = F.min(F.struct((F.col("license") == "Proprietary").alias("reserved"), (-F.col("cosine")).alias("c"),
                          "license")).alias("own")
    own = materialised(found.groupBy("file_id", "path", "text_hash").agg(best).select(
        F.col("file_id").alias("f"), F.col("path").alias("p"), F.col("text_hash").alias("h"), "own"))

    rows = files.select("file_id", "path", folder.alias("dir"), F.xxhash64(text).alias("text_hash"))
    granted = (own.withColumn("path", F.coalesce("p", F.lit(""))).where(F.col("path").rlike(LICENCE_FILE))
               .groupBy(F.regexp_replace("path", "/?[^/]*$", "").alias("above")).agg(F.min("own").alias("own")))
    names = F.split("dir", "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(names)), lambda i: F.struct(
        i.alias("depth"), F.array_join(F.slice(names, F.lit(1), i), "/").alias("above")))
    nearest = (rows.select("dir").distinct().select("dir", F.inline(levels)).join(granted, "above")
               .groupBy("dir").agg(F.max_by("own", "depth").alias("inherited")))
    chosen = F.coalesce("own", "inherited")
    return (rows
            .join(own, F.col("file_id").eqNullSafe(F.col("f")) & F.col("path").eqNullSafe(F.col("p"))
                  & (F.col("text_hash") == F.col("h")), "left")
            .join(nearest, "dir", "left")
            .select("file_id", "path", chosen["license"].alias("license"), (-chosen["c"]).alias("cosine"),
                    F.when(F.col("own").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory")
                    .alias("origin")))
