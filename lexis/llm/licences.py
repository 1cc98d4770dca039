"""Licence scan: canonical texts joined to known licences by digest.

Two copies of a licence rarely agree byte for byte: the case, the punctuation,
the copyright line and the spelling of "licence" differ. The canonical form
removes those differences, so one digest per licence finds every copy.
"""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.staging import read_documents

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n"
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    'the Software.\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
    "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.\n"
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE "
    "OR PERFORMANCE OF THIS SOFTWARE."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0\n"
    'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on '
    'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
    "specific language governing permissions and limitations under the License."
)

# Whole licence texts: a folder for each SPDX identifier, with a file for each wording.
TEXTS = Path(__file__).with_name("licence_texts")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Short licence texts and the notices by which a work names its licence, with their SPDX identifiers.
KNOWN_LICENCES = [
    ("MIT", "MIT License\n" + _PERMISSION),
    ("MIT", _PERMISSION),
    ("ISC", "ISC License\n" + _ISC),
    ("ISC", _ISC),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

# Spellings that name the same thing, between spaces in lower-case text without punctuation.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("https", "http"),
    ("v1", "version 1"),
    ("v2", "version 2"),
    ("v3", "version 3"),
    ("v4", "version 4"),
]
COPYRIGHT_SIGNS = ["©", "(c)"]
# What follows "copyright" where a sentence of a licence is wrapped before it, and not in a copyright line.
IN_SENTENCES = (
    "notices?|holders?|owners?|ownership|laws?|licenses?|disclaimers?|interests?|permission|patent|statements?|treaty|doctrines|"
    "representations|resulting|including|and|or|on|of|in|to|under|are|if|then|also|like|those|you|more|line|the software"
)


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in canonical form; blank and copyright lines become empty."""
    text = F.lower(F.coalesce(text, F.lit("")))
    for sign in COPYRIGHT_SIGNS:
        text = F.replace(text, F.lit(sign), F.lit(" copyright "))
    text = F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\n]+", " ")
    text = F.replace(text, F.lit("\n"), F.lit(" \n "))
    text = F.concat(F.lit(" "), text, F.lit(" "))
    for spelling, same in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {same} "))
    is_notice = rf"^ *(copyright (?!(?:{IN_SENTENCES}) )|all rights reserved *$)"
    return F.transform(F.split(text, "\n"), lambda line: F.when(line.rlike(is_notice), "").otherwise(F.trim(line)))


def digest_known(licences: DataFrame) -> DataFrame:
    """One row per distinct digest of ``licences`` (licence_id, text): digest, licence_id, length.

    Entries whose canonical text is empty are left out. When two identifiers
    share a canonical text, the first in order stands for it.
    """
    canonical = licences.select("licence_id", _joined(canonical_lines(F.col("text"))).alias("canonical"))
    return (
        canonical.where("canonical <> ''")
        .groupBy(F.sha2("canonical", 256).alias("digest"))
        .agg(F.min("licence_id").alias("licence_id"), F.max(F.length("canonical")).alias("length"))
    )


def layouts(text: str) -> set[str]:
    """A licence text as copies lay it out: with and without its appendix and item numbers, and one line a paragraph."""
    terms, end, _ = text.partition(END_OF_TERMS)
    found = {text, terms, terms + end}
    found |= {re.sub(r"(?m)^\s*[0-9]\.\s", "", one) for one in found}
    return found | {re.sub(r"(?<!\n)\n(?!\n)", " ", one) for one in found}


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licences as a table (licence_id, text).

    They are the common ones, not all that exist; ``scan_licences`` takes any table.
    """
    rows = KNOWN_LICENCES + [(file.parent.name, text) for file in sorted(TEXTS.glob("*/*.txt")) for text in sorted(layouts(file.read_text("utf-8")))]
    return spark.createDataFrame(pa.table({"licence_id": [row[0] for row in rows], "text": [row[1] for row in rows]}))


def scan_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """Find documents that are a known licence or hold one as a line of its own.

    ``documents`` needs doc_id and text, ``licences`` licence_id and text; other
    columns are ignored. Every whole text is looked up, and every line of a
    text of several lines. One row per find: doc_id, scope ('document' or
    'line'), line_no (from 0; null for a whole document), licence_id, digest.
    A null, empty or all-copyright text finds nothing, repeated rows are each
    reported, and a null doc_id is kept as it is.
    """
    known = digest_known(licences)
    lines = documents.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.struct(F.lit("document").alias("scope"), F.lit(None).cast("int").alias("line_no"), _joined(F.col("lines")).alias("canonical"))
    parts = F.transform(
        F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.array().cast("array<string>")),
        lambda line, at: F.struct(F.lit("line").alias("scope"), at.alias("line_no"), line.alias("canonical")),
    )
    units = lines.select("doc_id", F.inline(F.filter(F.concat(F.array(whole), parts), lambda unit: unit["canonical"] != "")))
    digests = units.select("doc_id", "scope", "line_no", F.sha2("canonical", 256).alias("digest"))
    return digests.join(known.select("digest", "licence_id"), "digest").select("doc_id", "scope", "line_no", "licence_id", "digest")


def _joined(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence text and licence notice in the ``documents`` table."""
    return scan_licences(read_documents(spark, tables_dir), known_licences(spark))
