"""Licence texts and notices found by canonical digests.

A text is brought to one form: lower case, no copyright lines, one spelling for
words that licences spell differently, no punctuation, single spaces.  Its
digest is then looked up among those of known licences by an equi-join.  Whole
texts and single lines are both looked up, as a notice often ends a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.tables import table

# Public licence identifiers with the names that notices use.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License",),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    **{f"CC-{x}-4.0": (f"CC {x} 4.0", f"CC-{x}-4.0", f"Creative Commons {x} 4.0") for x in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
}
NOTICES = ("{}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}", "This work is licensed under {}", "This work is licensed under the {}", "Distributed under the {}")

_WARRANTY = 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.'
# Public licence texts without their copyright lines.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": f"Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n{_WARRANTY}",
    "0BSD": f"Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n{_WARRANTY}",
}

# Spellings that licence matching treats as equal.
SPELLINGS = {"licence": "license", "sub-license": "sublicense", "sub license": "sublicense", "non-commercial": "noncommercial", "copyright owner": "copyright holder", "merchantibility": "merchantability", "https://": "http://"}


def canonical(text: Column) -> Column:
    """One form for all ways to write a licence; line feeds stay."""
    text = F.regexp_replace(F.lower(text), r"(?m)^\W*(copyright|\(c\)|©)[^\n]*\d{4}[^\n]*$", "")
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(usual))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def digest(text: Column) -> Column:
    """Digest of a canonical text; all white space counts alike."""
    return F.sha2(F.trim(F.regexp_replace(text, r"\s+", " ")), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``(known_digest, license_id)`` of all known texts and notices; a fixed, small number of rows."""
    texts = [*TEXTS.items(), *((i, notice.format(name)) for i, names in NAMES.items() for name in names for notice in NOTICES)]
    known = spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(i).alias("license_id"), F.lit(x).alias("known")) for i, x in texts))))
    return known.select(digest(canonical(F.col("known"))).alias("known_digest"), "license_id").dropDuplicates(["known_digest"])


def licence_matches(documents: DataFrame) -> DataFrame:
    """Known licences in ``documents(doc_id, text)``.

    One row per match: ``doc_id, license_id, line``, where ``line`` counts from 1 and
    0 stands for the whole text.  Null and blank texts match nothing; rows that
    repeat are matched each.
    """
    # One lambda holds the canonical text, so that it is made once for a row.
    units = F.element_at(F.transform(F.array(canonical(F.col("text"))), lambda plain: F.concat(F.array(plain), F.split(plain, "\n"))), 1)
    parts = documents.select("doc_id", F.posexplode(units).alias("line", "part")).where("part <> ''")
    found = parts.select("doc_id", "line", digest(F.col("part")).alias("known_digest")).join(F.broadcast(known_licences(documents.sparkSession)), "known_digest")
    return found.select("doc_id", "license_id", "line")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences and notices in all documents."""
    return licence_matches(table(spark, tables_dir, "documents"))
