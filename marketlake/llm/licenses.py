"""Which licence covers each file: passages by TF-IDF similarity, then inheritance along directories.

A passage is a whole text, the comment at its head, a paragraph or a line, if
it speaks of a licence or grants something.  Its words are weighted by how rare
they are among all passages and templates, and the template at the highest
cosine names the licence.  Templates are short notices, standard file headers
and whole licence texts.  A file that is a licence text or little more than a
notice is a licence file: it covers the files of its directory and of those
below that have no notice themselves, up to the next licence file.  Everything
runs as DataFrame operations.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.texts import light, matched, saved

#: Folder of whole licence texts, each named by its licence.
TEXTS = Path(__file__).parent / "license_texts"

#: Licences worded like another one but for a name: licence, the other one, its name there, the name here.
SIBLINGS = (
    ("AGPL-3.0", "GPL-3.0", "General Public License", "Affero General Public License"),
    ("CC-BY-4.0", "CC-BY-SA-4.0", "ShareAlike", ""),
    ("CC-BY-NC-4.0", "CC-BY-SA-4.0", "ShareAlike", "NonCommercial"),
)

_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'
_APACHE_REST = ' Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'
_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
_GNU_REST = " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0} along with this program."
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

#: Standard file headers: the paragraph that names the licence, and the whole header.
HEADERS = (
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + _APACHE_REST),
    *[(name, text.format(title, version)) for name, title, version in _GNU_LICENSES for text in (_GNU, _GNU + _GNU_REST)],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
)

#: Notices by which common licences are known.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT license"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-clause license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
)

#: What a line must hold to count as a notice, and what a longer passage must hold to be compared.
NOTICE = r"(?i)licen[cs]e|public domain"
GRANT = NOTICE + r"|permission|permitted|redistribut"

#: The comments at the head of a text, and what parts paragraphs: a line without letters and digits.
HEAD = r'^(?:\s+|(?s:/\*.*?\*/)|(?s:<!--.*?-->)|(?s:""".*?""")|(?:#|//|;|--|%).*)++'
BREAK = r"\n[^\p{L}\p{N}]*\n"

#: Least cosine at which a passage names a template, at which a whole text is a licence text, and least share of a licence file's characters that stand in notices.
LEAST_COSINE, LICENCE_TEXT_COSINE, LICENCE_FILE_SHARE = 0.6, 0.65, 0.5


def whole_texts() -> tuple[tuple[str, str], ...]:
    """(license, text) of every whole licence text."""
    texts = {path.stem: path.read_text(encoding="utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    return (*texts.items(), *[(name, texts[other].replace(there, here)) for name, other, there, here in SIBLINGS])


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)"), lambda w: w != "")


def passage_matches(passages: DataFrame, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    """(key, license, cosine) of the nearest template, for a table of ``key``, ``passage`` and ``count``.

    Among equally near templates the first licence by name counts.
    """
    templates = sorted(templates)
    rows = [F.struct(F.lit(i).alias("template"), F.lit(words).alias("words")) for i, (_, words) in enumerate(templates)]
    known = passages.sparkSession.range(1).select(F.inline(F.array(*rows)))
    model = saved(known.select("template", F.explode(_words(F.col("words"))).alias("word")).groupBy("template", "word").agg(F.count("*").alias("tf")))
    words = saved(passages.select("key", "count", F.explode(_words(F.col("passage"))).alias("word")).groupBy("key", "count", "word").agg(F.count("*").alias("tf")))
    total = passages.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first()["n"] + len(templates)
    seen = words.select("word", "count").unionByName(model.select("word", F.lit(1).cast("long").alias("count"))).groupBy("word").agg(F.sum("count").alias("df"))
    idf = saved(seen.select("word", (F.log((F.lit(total) + 1) / (F.col("df") + 1)) + 1).alias("idf")))
    weight = (1 + F.log("tf")) * F.col("idf")
    weighed = model.join(idf, "word").select("template", "word", weight.alias("weight"))
    norms = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    parts = weighed.join(norms, "template").groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("template", F.col("weight") / F.col("norm")))).alias("parts"))
    vectors = saved(parts.select("word", F.transform(F.sequence(F.lit(0), F.lit(len(templates) - 1)), lambda i: F.coalesce(F.col("parts")[i], F.lit(0.0))).alias("vector")))
    rated = words.join(light(idf), "word").join(light(vectors), "word", "left").withColumn("weight", weight)
    dots = [F.coalesce(F.sum(F.col("weight") * F.col("vector")[i]), F.lit(0.0)) for i in range(len(templates))]
    found = rated.groupBy("key").agg(F.array(*dots).alias("dots"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    names = F.array(*[F.lit(name) for name, _ in templates])
    highest = F.array_max("dots")
    return found.select("key", F.element_at(names, F.array_position("dots", highest).cast("int")).alias("license"), (highest / F.col("norm")).alias("cosine"))


def scan_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", templates: tuple[tuple[str, str], ...] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """Per file its id, path, license, how it is known (``notice``, ``inherited`` or ``none``), the cosine and the directory inherited from.

    Every passage of every text is looked at.  Of a file's passages the one with
    the highest cosine counts, then the first licence by name; a file that is a
    licence text as a whole is named by that.  The nearest directory above with
    a licence file decides for files without a notice; if it holds several, the
    licence with the highest cosine, then the first by name.  A null path has no
    directory and inherits nothing; null and empty texts have no notice.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    part = lambda kind, passage: F.struct(F.lit(kind).alias("kind"), F.trim(passage).alias("passage"))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(NOTICE)), lambda line: part("line", line))
    blocks = F.transform(F.filter(F.split(text, BREAK), lambda block: block.rlike(GRANT) & block.contains("\n")), lambda block: part("block", block))
    head = F.filter(F.array(part("head", F.regexp_extract(text, HEAD, 0))), lambda p: p["passage"].rlike(GRANT))
    passages = F.when(text.rlike(GRANT), F.concat(F.array(part("text", text)), head, blocks, lines))
    directory = F.when(F.col(path_col).contains("/"), F.regexp_replace(F.col(path_col).cast("string"), r"/[^/]*$", "")).when(F.col(path_col).isNotNull(), F.lit(""))
    rows = saved(files.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(path_col).alias("path"), directory.alias("directory"), F.length(text).alias("chars"), passages.alias("passages")))
    noted = rows.where("passages is not null").select("row", "directory", "chars", F.inline("passages")).withColumn("key", F.unhex(F.sha2("passage", 256)))
    distinct = saved(noted.groupBy("key").agg(F.first("passage").alias("passage"), F.count("*").alias("count")))
    best = passage_matches(distinct, templates or (*TEMPLATES, *HEADERS, *whole_texts())).where(F.col("cosine") >= least)
    whole = (F.col("kind") == "text") & (F.col("cosine") >= LICENCE_TEXT_COSINE)
    rank = F.struct(whole, "cosine", _descending("license"))
    rated = noted.select("row", "directory", "chars", "kind", "key", F.length("passage").alias("length")).join(best, "key").groupBy("row", "directory", "chars").agg(
        F.max_by("license", rank).alias("license"), F.max_by("cosine", rank).alias("cosine"), F.max(whole).alias("whole"), F.greatest(*[F.sum(F.when(F.col("kind") == kind, F.col("length")).otherwise(0)) for kind in ("line", "block")]).alias("noted")
    )
    rated = saved(rated)
    licence_files = rated.where((F.col("whole") | (F.col("noted") >= LICENCE_FILE_SHARE * F.col("chars"))) & F.col("directory").isNotNull())
    covers = licence_files.groupBy("directory").agg(F.max_by("license", F.struct("cosine", _descending("license"))).alias("inherited"), F.max("cosine").alias("from_cosine"))
    nearest = nearest_ancestor(rows.where("directory is not null").select("directory").distinct(), covers)
    found = matched(rows.drop("passages", "chars").join(rated.select("row", "license", "cosine"), "row", "left"), nearest, ["directory"])
    how = F.when(F.col("license").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "inherited").otherwise("none")
    return found.select(
        F.col("id").alias(id_col), "path", F.coalesce("license", "inherited").alias("license"), how.alias("found_by"), F.coalesce("cosine", "from_cosine").alias("cosine"), F.when(how == "inherited", F.col("ancestor")).alias("inherited_from")
    )


def _descending(name: str) -> Column:
    """A sort key under which, at a maximum, the first name wins."""
    return F.transform(F.split(F.col(name), ""), lambda c: -F.ascii(c))


def nearest_ancestor(directories: DataFrame, covers: DataFrame) -> DataFrame:
    """Join each directory with the row of ``covers`` for itself or the nearest one above it, as ``ancestor``.

    The root is the empty path.
    """
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    steps = directories.select("directory", F.explode(F.array_distinct(above)).alias("ancestor"))
    hits = steps.join(covers.withColumnRenamed("directory", "ancestor"), "ancestor")
    near = Window.partitionBy("directory").orderBy(F.length("ancestor").desc())
    return hits.withColumn("n", F.row_number().over(near)).where("n = 1").drop("n")
