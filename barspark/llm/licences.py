"""Known licences in texts, by digests of their canonical form.

A licence is looked up as a whole: the text, and each of its lines, is brought
to a canonical form and hashed, and the digests are joined to those of known
licences and licence notices.  There is no partial matching, so a text that only
mentions a licence is left alone.  Titles, copyright statements, line breaks and
the names of holders make no difference to a whole text.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.tables import read_table

#: Spellings that mean the same, as the canonical one after the other.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"), ("organisation", "organization"),
    ("merchantibility", "merchantability"), ("whilst", "while"), ("acknowledgement", "acknowledgment"),
    ("v2", "version 2"), ("v3", "version 3"), ("noninfringement", "non infringement"), ("wilful", "willful"),
    ("and or", "and"), ("http", "https"),
)

_NO_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.\n\n"
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.\n\n"
)
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the copyright holder.\n\n"
)
_BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Short licences and the notices that stand for licences, by SPDX identifier.  Long ones are files in ``licence_texts``.
KNOWN_LICENCES = (
    ("MIT", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
     "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
     "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above "
     "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\n"
     + _NO_WARRANTY),
    ("ISC", "ISC License\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
     "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _ISC_WARRANTY),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted.\n\n" + _ISC_WARRANTY),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_WARRANTY),
    ("BSD-4-Clause", _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

# A copyright statement names a year or a holder; a line of a wrapped sentence that only begins with the word does not.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?i:copyright[\s:,]*(?:\(c\)|©|by\s|[\d<\[{])|\(c\)\s*(?:copyright|[\d<\[{])|all rights reserved\W*$)|©"
    r"|Copyright\s+(?!Holder|Notice|Licen[cs]e|Owner|Law|Act|Statement)\p{Lu})[^\n]*$"
)
_TITLE = (
    r"^(?:(?:the )?(?:license )?(?:(?:mit|expat|x11|isc|0bsd|(?:(?:new|modified|revised|simplified|original|zero clause|[0234] clause) )?bsd"
    r"(?: (?:zero|[0234]) clause)?)(?: (?:new|modified|revised|simplified|original)(?: or (?:new|revised|simplified))?)?)"
    r" license (?:(?:mit|expat|isc|0bsd|bsd [0234] clause) )?|license )+(?=permission |redistribution )"
)
#: What may differ between copies of a licence, in its canonical words, and what stands for it.
VARIABLE_PARTS = (
    (_TITLE, ""),
    (r"\b[1-4a-d] (?=redistributions (?:of|in) |neither the names? of |all advertising materials )", ""),
    (r"neither the names? of .{1,200}? nor the names of (?:its |their |any |other )*contributors", "neither the name of the holder nor the names of its contributors"),
    (r"this product includes software developed by .{1,200}? neither the name", "this product includes software developed by the holder neither the name"),
    (r"software is provided by .{1,200}? as is and", "software is provided by the holder as is and"),
    (r"as is and .{1,100}? disclaims? all warranties", "as is and the holder disclaims all warranties"),
    (r"in no event shall .{1,200}? be liable", "in no event shall the holder be liable"),
    (r"(?:51 franklin st(?:reet)? (?:fifth|5th) floor|59 temple place (?:suite 330)?|675 mass ave) ?(?:boston|cambridge) ma [0-9]{5}(?: [0-9]{4})?(?: usa)? ?", ""),
)
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Lower-case words without marks, copyright statements and differences of spelling."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " ")
    plain = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    for spelling, usual in EQUIVALENT_SPELLINGS:
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(plain)


def without_variable_parts(lines: Column) -> Column:
    """The canonical ``lines`` of a text as one, without its title and with one name for every holder."""
    plain = F.concat_ws(" ", F.array_remove(lines, ""))
    for pattern, usual in VARIABLE_PARTS:
        plain = F.regexp_replace(plain, pattern, usual)
    return F.trim(plain)


def digests(licences: DataFrame) -> DataFrame:
    """``licence_id`` and ``digest`` of a table of ``licence_id`` and ``text``; texts without words have none."""
    plain = without_variable_parts(F.transform(F.split("text", "\n"), canonical))
    return licences.select("licence_id", plain.alias("plain")).where("plain <> ''").select(F.sha2("plain", 256).alias("digest"), "licence_id").distinct()


def whole_licences() -> list[tuple[str, str]]:
    """Identifier and text of the licences in ``licence_texts``, with and without what follows their terms."""
    texts = []
    for file in resources.files("barspark.llm").joinpath("licence_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(_END_OF_TERMS)
        texts += [(file.name.removesuffix(".txt"), t) for t in {text, terms, terms + end}]
    return texts


def known_licences(spark: SparkSession) -> DataFrame:
    return digests(spark.createDataFrame([*KNOWN_LICENCES, *whole_licences()], "licence_id string, text string"))


def licensed(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The known licences of each ``doc_id``: ``whole``, which its entire text is, and ``notices``, which are lines of it.

    ``known`` comes from :func:`digests`.  Without a licence ``whole`` is null
    and ``notices`` is empty, as for null and empty texts.  ``notices`` is sorted
    and names each licence once.  There is a row per input row, also for rows
    that share an id or lack one.
    """
    # Canonical lines make up the canonical text, so each is worked out once.
    plain = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.transform(F.split("text", "\n"), canonical).alias("lines"))
    hashed = F.transform("lines", lambda line: F.struct(F.lit(False).alias("entire"), F.sha2(line, 256).alias("digest")))
    entire = F.struct(F.lit(True).alias("entire"), F.sha2(without_variable_parts(F.col("lines")), 256).alias("digest"))
    units = plain.select("doc_id", "row", F.explode_outer(F.array_append(hashed, entire)).alias("unit")).select("doc_id", "row", "unit.entire", "unit.digest")
    found = units.join(known, "digest", "left")
    return found.groupBy("row", "doc_id").agg(
        F.min(F.when(F.col("entire"), F.col("licence_id"))).alias("whole"),
        F.sort_array(F.collect_set(F.when(~F.col("entire"), F.col("licence_id")))).alias("notices"),
    ).drop("row")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Known licences of every document: as its entire text, and as notices on lines of their own."""
    return licensed(read_table(spark, root, "documents"), known_licences(spark))
