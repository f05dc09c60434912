"""Licence scans by digest: canonical texts are hashed and joined to the digests of known licences.

Canonical form: lower case, no copyright statements, one spelling for words with several, and single
spaces in place of punctuation and white space. Only built-in column functions are used.

Long texts are in the folder licence_texts, one file per licence: its titles, its terms and what may
follow them. Lines of %% part these three, lines of %| part alternatives. Titles and endings may be
left out.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word, once punctuation is gone: spelling and word.
SPELLINGS = (
    ("licenc", "licens"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("acknowledgement", "acknowledgment"),
    ("favour", "favor"),
    ("https", "http"),
    ("copyright owner", "copyright holder"),
    ("copyright holders", "copyright holder"),
)

#: Licence names as notices write them, by SPDX identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MIT": ("MIT License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "ISC": ("ISC License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "GPL-2.0-only": ("GNU General Public License, version 2",),
    "GPL-3.0-only": ("GNU General Public License, version 3",),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
}

#: How a notice of one line names its licence.
NOTICES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
)

#: Lines that state a copyright: with a sign, a year or a holder. Licence terms also have lines that
#: begin with the word, or with (c) as a list mark.
STATEMENT = (
    r"^[\s*#/;-]*(?:(?i:copyright|\(c\))[\s:,]*(?i:\(c\)|©|[\[<{(]*(?:year|yyyy|\d{4}))|©"
    r"|Copyright:?\s+(?:by\s+)?(?!(?:Licen[cs]e|Notice|Holder|Owner|Law|Act|Treaty)s?\b)\p{Lu}"
    r"|(?i:all rights reserved)\W*$)"
)
#: Lines with an address of the Free Software Foundation, which differs between copies of one text.
ADDRESS = r"^\W*(?:51 Franklin St|59 Temple Pl|675 Mass Ave|https?://fsf\.org/\W*$)"

#: Other titles of the short texts below; each may also stand without one.
TITLES = {
    "MIT": ("", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
}

#: Short texts, without their copyright lines.
TEXTS = {
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
}


def _one_spelling(plain: Column) -> Column:
    for spelling, word in SPELLINGS:
        plain = F.replace(plain, F.lit(spelling), F.lit(word))
    return plain


def canonical_line(line: Column) -> Column:
    """A line without what may differ between two copies of one licence; empty for copyright statements."""
    plain = _one_spelling(F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")))
    return F.when(line.rlike(STATEMENT) | line.rlike(ADDRESS), "").otherwise(plain)


def canonical_lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, "\n"), canonical_line), lambda line: line != "")


def _whole(lines: Column) -> Column:
    """The lines as one text; words that a line break parted get their one spelling here."""
    return _one_spelling(F.array_join(lines, " "))


def _parts(lines: Column) -> Column:
    """The whole text and each line, with their digests."""
    part = lambda whole, text: F.struct(F.lit(whole).alias("whole"), F.sha2(text, 256).alias("digest"))
    whole = F.array(part(True, _whole(lines)))
    return F.concat(whole, F.transform(lines, lambda line: part(False, line)))


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of every known way to write a whole licence."""
    texts = list(TEXTS.items())
    for key, titles in TITLES.items():
        texts += [(key, f"{title}\n{TEXTS[key].removeprefix('MIT License')}") for title in titles]
    for file in files("reelstats.llm").joinpath("licence_texts").iterdir():
        heads, terms, ends = (x.split("\n%|\n") for x in file.read_text("utf-8").split("\n%%\n"))
        ways = product({"", *heads}, terms, {"", *ends})
        texts += [(file.name.removesuffix(".txt"), "\n".join(way)) for way in ways]
    return texts


def known_licences(spark: SparkSession) -> DataFrame:
    """One row per known notice or text: its digest and the licence's SPDX identifier."""
    texts = [(key, notice.format(name)) for key, names in NAMES.items() for name in names for notice in NOTICES]
    rows = spark.createDataFrame(texts + full_texts(), "licence string, text string")
    whole = _whole(canonical_lines(F.col("text")))
    return rows.groupBy(F.sha2(whole, 256).alias("digest")).agg(
        F.min("licence").alias("licence")
    )


def scan_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Licences found in each document, one row per row of `documents` (doc_id, text).

    licence: the known licence whose text or notice the whole document is, else null. notices: the
    licences that a single line names in full, sorted and without repeats, empty if there are none.
    Null and empty texts have neither. `known` (digest, licence) is small enough to send to all
    tasks: it holds one row per licence text.
    """
    digests = (
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"),
        )
        .select("row", "doc_id", F.explode(_parts(F.col("lines"))).alias("part"))
        .select("row", "doc_id", "part.*")
    )
    return (
        digests.join(F.broadcast(known), "digest", "left")
        .groupBy("row", "doc_id")
        .agg(
            F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
        )
        .drop("row")
    )
