"""Which licence each file of a source tree is under.

Lines, paragraphs and comments of a file, and licence files as a whole, are
compared with the usual statements, headers and texts of known licences by the
cosine of their TF-IDF vectors. A file without a statement of its own inherits
from the licence file in the nearest directory above it. Everything is built
from SQL functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Statements by which files say that they are under a licence, by SPDX identifier.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("ISC", "Released under the ISC License."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
)
#: How files name a licence by its SPDX identifier.
BY_IDENTIFIER = ("SPDX-License-Identifier: {}", "Distributed under the terms of the {} license", "{} License")
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details. "
    "You should have received a copy of the GNU {0}General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.",
)
_CREATIVE_COMMONS = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons "
    "{0} 4.0 International Public License (\"Public License\"). To the extent this Public License may be interpreted as a contract, You are "
    "granted the Licensed Rights in consideration of Your acceptance of these terms and conditions, and the Licensor grants You such rights in "
    "consideration of benefits the Licensor receives from making the Licensed Material available under these terms and conditions.",
)
#: The paragraphs of standard headers. The first names the licence, and may stand alone.
HEADERS = (
    ("Apache-2.0", (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    )),
    ("CC-BY-4.0", tuple(t.format("Attribution") for t in _CREATIVE_COMMONS)),
    ("CC-BY-NC-4.0", tuple(t.format("Attribution-NonCommercial") for t in _CREATIVE_COMMONS)),
    ("CC-BY-SA-4.0", tuple(t.format("Attribution-ShareAlike") for t in _CREATIVE_COMMONS)),
    ("GPL-2.0", tuple(t.format("", 2) for t in _GNU)),
    ("GPL-3.0", tuple(t.format("", 3) for t in _GNU)),
    ("LGPL-2.1", tuple(t.format("Lesser ", 2.1) for t in _GNU)),
    ("LGPL-3.0", tuple(t.format("Lesser ", 3) for t in _GNU)),
    ("MPL-2.0", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    )),
)
#: Licences whose whole texts files carry as headers.
SHORT = ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")
#: Licences whose whole texts only licence files carry.
LONG = ("Apache-2.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0")
#: Block comments, and lines outside comments.
COMMENTS = r"(?s)/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?'''"
CODE = r"(?md)^(?![ \t\r]*+(?:#|//|--|;|%|\*|\n|\z))[^\n]++"
#: Files that state the licence of all that lies beside and below them.
LICENSE_FILES = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"


def _words(text: Column) -> Column:
    """Lower-case words, and numbers with their dots."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"), F.lit(0))


def license_text(name: str) -> str:
    """The whole text of a licence in ``SHORT`` or ``LONG``."""
    return (Path(__file__).parent / "license_texts" / f"{name}.txt").read_text(encoding="utf-8")


def _pieces(text: Column) -> Column:
    """A file's lines, its paragraphs, its block comments and its runs of comment lines."""
    comments = F.regexp_extract_all(text, F.lit(COMMENTS), F.lit(0))
    return F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n[^\p{L}0-9]*\n"), comments, F.split(text, CODE)))


def _counted(text: str) -> Counter[str]:
    """The words of a statement, as ``_words`` finds them."""
    return Counter(re.findall(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*", text.lower()))


def _rarity(held: int, total: int) -> float:
    """Smoothed inverse frequency: 1 for what all hold, more for what fewer do."""
    return 1 + math.log((total + 1) / (held + 1))


def _telling(vector: dict[str, float], least: float) -> set[str]:
    """Words of a vector of length 1 of which any text must hold one for a cosine of ``least``."""
    chosen: set[str] = set()
    rest = 1.0
    for word, weight in sorted(vector.items(), key=lambda w: (-w[1], w[0])):
        if rest < least * least - 1e-6:
            break
        chosen.add(word)
        rest -= weight * weight
    return chosen


def _weighed(pieces: DataFrame, weights: dict[str, float], other: float) -> DataFrame:
    """Each piece's distinct words with their ``count`` and ``weight``, counted within its row; ``piece`` becomes a hash."""
    by_weight: dict[float, list[str]] = {}
    for word, weight in weights.items():
        by_weight.setdefault(weight, []).append(word)

    def weight_of(word: Column) -> Column:
        return F.coalesce(*(F.when(word.isin(words), F.lit(weight)) for weight, words in by_weight.items()), F.lit(other))

    # In sorted words, a word's count is the distance from its start to the next word's.
    ordered = pieces.select("path", F.md5("piece").alias("piece"), F.sort_array("words").alias("words"))
    starts = F.filter(
        F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("start"))),
        lambda s: ~s["word"].eqNullSafe(F.get("words", s["start"] - 1)))
    counted = ordered.select("path", "piece", F.size("words").alias("end"), starts.alias("starts"))
    return counted.select("path", "piece", F.transform("starts", lambda s, i: F.struct(
        s["word"].alias("word"), (F.coalesce(F.get("starts", i + 1)["start"], "end") - s["start"]).alias("count"), weight_of(s["word"]).alias("weight"))).alias("words"))


def _squares(words: Column) -> Column:
    """The squared length of a vector of weighed words."""
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.pow(w["count"] * w["weight"], F.lit(2)))


def stated_licenses(files: DataFrame, least: float = 0.7) -> DataFrame:
    """The licence that a piece of each file states best: ``path``, ``license``, ``similarity``.

    Pieces are lines, paragraphs and comments, and the whole of a licence file.

    ``similarity`` is the cosine, at least ``least``; of equal ones the first
    identifier counts. A word weighs more the fewer licences' statements hold
    it, whatever the files hold, so a file's licence doesn't depend on the
    other files. Files without a path or a statement are not in the result. Files with one path count as one file.
    """
    spark = files.sparkSession
    headers = [(name, text) for name, parts in HEADERS for text in dict.fromkeys((parts[0], " ".join(parts)))]
    named = [(name, form.format(name)) for name in sorted({name for name, _ in STATEMENTS}) for form in BY_IDENTIFIER]
    anywhere = [*STATEMENTS, *named, *headers, *((name, license_text(name)) for name in SHORT)]
    statements = [(name, _counted(text)) for name, text in [*anywhere, *((name, license_text(name)) for name in LONG)]]
    users = Counter(w for _, w in {(name, w) for name, words in statements for w in words})
    names = len({name for name, _ in statements})
    weights = {w: _rarity(n, names) for w, n in users.items()}
    other = _rarity(0, names)
    vectors = []
    for _, words in statements:
        length = math.sqrt(sum((n * weights[w]) ** 2 for w, n in words.items()))
        vectors.append({w: n * weights[w] / length for w, n in words.items()})
    stated = F.broadcast(spark.createDataFrame(
        [(i, name, w, x) for i, ((name, _), vector) in enumerate(zip(statements, vectors, strict=True)) for w, x in vector.items()], "statement int, license string, word string, share double"))
    telling = F.array(*map(F.lit, sorted(set().union(*(_telling(v, least) for v in vectors[: len(anywhere)])))))

    # Only pieces with a telling word of some statement can be like it, and few have one. Licence files are read whole.
    whole = F.substring_index("path", "/", -1).rlike(LICENSE_FILES)
    likely = files.where("path is not null").where(whole | F.arrays_overlap(_words(F.col("text")), telling))
    pieces = likely.select("path", F.explode(_pieces(F.col("text"))).alias("piece")).select("path", "piece", _words(F.col("piece")).alias("words")).where(F.arrays_overlap("words", telling))
    pieces = pieces.unionByName(likely.where(whole).select("path", F.col("text").alias("piece"), _words(F.col("text")).alias("words")))
    # Only words of some statement can be shared with one, so a piece that is mostly other words is like none.
    words = _weighed(pieces, weights, other).withColumn("size", F.sqrt(_squares(F.col("words"))))
    shared = F.filter("words", lambda w: w["weight"] < other)
    plausible = F.sqrt(_squares(shared)) >= F.col("size") * (least - 1e-6)
    # Copies of a file have equal pieces, of which one counts.
    words = words.select("path", "piece", "size", F.when(plausible, shared).alias("shared")).groupBy("path", "piece").agg(F.first("size").alias("size"), F.first("shared").alias("shared"))
    alike = words.select("path", "piece", "size", F.explode("shared").alias("of")).select("path", "piece", "size", "of.word", (F.col("of.count") * F.col("of.weight")).alias("own")).join(stated, "word")
    alike = alike.groupBy("path", "piece", "statement", "license").agg(F.round(F.sum(F.col("own") * F.col("share")) / F.first("size"), 6).alias("similarity"))
    return (
        alike.where(F.col("similarity") >= least).groupBy("path").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license")).alias("best"))
        .select("path", "best.license", (-F.col("best.order")).alias("similarity"))
    )


def folder_of(path: Column) -> Column:
    """The path up to its last slash; empty at the top."""
    return F.substring(path, F.lit(1), F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)


def scan_licenses(files: DataFrame) -> DataFrame:
    """The licence of every file (``doc_id``, ``path``, ``text``), its own or an inherited one.

    ``origin`` is ``stated``, ``inherited`` or null where no licence is known;
    ``similarity`` is that of the statement. Of several licence files in one
    directory the most similar counts. A file without a path has no licence.
    Repeated rows give repeated results.
    """
    files = files.select("doc_id", "path", "text")
    stated = stated_licenses(files)
    folders = stated.where(F.substring_index("path", "/", -1).rlike(LICENSE_FILES)).groupBy(folder_of(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("similarity")).alias("order"), "license")).alias("given"))
    # Each folder looks once for the nearest licence above it, not each file.
    own = files.select(folder_of(F.col("path")).alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = own.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))).alias("up"))
    inherited = above.select("folder", "up.depth", "up.above").join(folders, "above").groupBy("folder").agg(F.max_by("given", "depth").alias("given"))
    own_license = F.col("license").isNotNull()
    return (
        files.select("doc_id", "path", folder_of(F.col("path")).alias("folder")).join(stated, "path", "left").join(inherited, "folder", "left")
        .select(
            "doc_id", "path", F.coalesce("license", "given.license").alias("license"), F.coalesce("similarity", -F.col("given.order")).alias("similarity"),
            F.when(own_license, "stated").when(F.col("given").isNotNull(), "inherited").alias("origin"),
        )
    )
