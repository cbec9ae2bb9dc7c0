"""Licences and licence notices, found by the digest of their canonical text.

A text is canonical once case, punctuation, copyright lines, white space and
equivalent spellings are gone.  The whole text of every document and each of
its lines are brought into that form, digested, and hash-joined to the digests
of known licences, so wording counts and formatting does not.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Spellings that licence texts use interchangeably, and the form they are given.
SPELLINGS = (
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("organisation", "organization"), ("favour", "favor"), ("per cent", "percent"), ("https", "http"),
    ("creative commons", "cc"), ("version ", ""),
)
# Marks that vanish from a text, and those that part words like a space.
DROPPED = r"[.'\u2019\u00ae\u2122]"
PARTING = r"[\x00-\x1f!-&(-\-/:-@\[-`{-\u00a0\u00ab\u00bb\u2013\u2014\u201c-\u201e]+"

# Names under which works are licensed, by SPDX identifier.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
} | {
    f"{short}-{number}": (f"{name}, version {number}", f"{name} version {number}", f"{short} {number}", f"{short}v{number}",
                           f"{name} v{number}")
    for short, name, numbers in (
        ("Apache", "Apache License", ("1.1", "2.0")), ("GPL", "GNU General Public License", ("2", "3")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3")), ("AGPL", "GNU Affero General Public License", ("3",)),
        ("MPL", "Mozilla Public License", ("1.1", "2.0"))) for number in numbers
} | {
    f"CC-{kind}-{number}": (f"CC {kind} {number}", f"Creative Commons {kind} {number}")
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for number in ("2.0", "3.0", "4.0")
}

# Sentences that put a work under one of them.
NOTICES = (
    "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}", "Distributed under the {}",
    "Available under the {}", "Published under the {}", "This work is licensed under {}", "This work is licensed under the {}",
    "This project is licensed under the {}", "This file is licensed under the {}", "{}",
)

# Full texts of short licences; those of others lie in the folder licenses, named by identifier.
FULL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}


def canonical(text: Column) -> Column:
    """A text in small letters without punctuation and copyright lines, with
    single spaces and equivalent spellings made one."""
    text = F.lower(text)
    claims = text.contains("copyright") | text.contains("(c)") | text.contains("\u00a9")
    text = F.when(claims, F.regexp_replace(text, r"(?m)^[^\w\n(]*(copyright\b|\(c\)|\u00a9)(?! notice| holder| owner| law| license| interest).*$", " ")).otherwise(text)
    text = F.regexp_replace(F.regexp_replace(text, DROPPED, ""), PARTING, " ")
    text = F.regexp_replace(text, " {2,}", " ")
    for spelling, form in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(form))
    return F.trim(text)


def full_texts() -> list[tuple[str, str]]:
    """Identifier and full text of licences, in the forms they are handed on
    in: with and without a heading, list numbers, and advice after the terms."""
    texts = FULL_TEXTS | {path.stem: path.read_text("utf-8") for path in sorted(Path(__file__).with_name("licenses").glob("*.txt"))}
    rows = []
    for license_id, text in texts.items():
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = [text, terms, terms + end]
        if license_id.startswith("BSD"):
            forms += [re.sub(r"(?m)^\d\. ", "", text)]
            forms += [f"All rights reserved.\n{form}" for form in forms]
        names = [*NAMES[license_id], license_id]
        headings = [""]
        if len(text) < 3000:  # longer ones begin with their own title
            headings += [*names, *(f"The {name}" for name in names), *(f"{start}{names[0]} ({license_id})" for start in ("", "The "))]
        rows += [(license_id, f"{heading}\n{form}") for heading in headings for form in dict.fromkeys(forms)]
    return rows


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licence texts and notices: license_id, text."""
    rows = [(i, notice.format(name)) for i, names in NAMES.items() for name in names for notice in NOTICES]
    rows += full_texts()
    return spark.createDataFrame(rows, "license_id string, text string")


def license_matches(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """One row per licence or notice in `docs` (doc_id, text): doc_id,
    `line_no` (from 1; 0: the whole text), `license_id` and `digest`.

    `licenses` (license_id, text) replaces the built-in ones; of several with
    one canonical text the smallest id counts.  Null, empty and wholly
    punctuation texts match nothing; repeated rows give repeated matches.
    """
    if licenses is None:
        licenses = known_licenses(docs.sparkSession)
    digest = F.coalesce(F.sha2(canonical(F.col("text")), 256), F.lit(""))
    known = (licenses.where(canonical(F.col("text")) != "").select("license_id", digest.alias("digest"))
             .groupBy("digest").agg(F.min("license_id").alias("license_id")))
    text = F.col("text").cast("string")
    whole = F.when(F.instr(text, "\n") > 0, text)  # else its only line says it all
    parts = docs.select("doc_id", F.posexplode(F.concat(F.array(whole), F.split(text, "\r?\n"))).alias("line_no", "text"))
    return parts.select("doc_id", "line_no", digest.alias("digest")).join(known, "digest").select(
        "doc_id", "line_no", "license_id", "digest")
