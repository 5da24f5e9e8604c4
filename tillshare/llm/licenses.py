"""Licence notices in documents, found by votes along diagonals."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever their words follow one another.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words of common notices, which documents often reword a little.  Words in capitals tell the
# licence from others and may not be missing.
NOTICES = {
    "released under the MIT license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the APACHE license version 2 0": "apache-2",
    "you may not use this file except in compliance with the license": "apache-2",
    "this work is licensed under the GNU GENERAL public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the GNU GENERAL public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the MOZILLA public license v 2 0": "mpl-2",
    "licensed under CC BY NC 4 0": "cc-by-nc",
    "licensed under a CREATIVE COMMONS attribution NONCOMMERCIAL 4 0 international license": "cc-by-nc",
    "licensed under a CREATIVE COMMONS attribution SHAREALIKE 4 0 international license": "cc-by-sa",
}


# Whole licence texts, as projects copy them.
TEXTS = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""": "mit",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""": "isc",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""": "bsd",
}

# Neighbouring words that whole texts are compared by.
_RUN = 4


def _templates(phrases: dict[str, str], notices: dict[str, str], texts: dict[str, str], slack: int) -> list[tuple]:
    """(gram, place, gap, places, template, exact, label, length, names, slack): the word grams of every template.

    Phrases and notices have pairs of words next to each other or one apart, whole texts have runs of words.
    ``places`` are the words of the gram, ``names`` those that must be found: words of a notice in capitals and
    numbers that are part of the label.
    """
    rows = []
    short = [(t, v, True) for t, v in phrases.items()] + [(t, v, False) for t, v in notices.items()]
    for number, (text, label, exact) in enumerate(short):
        words = text.split()
        names = [i for i, w in enumerate(words) if w.isupper() or w.isdigit() and w in label.split("-")]
        rows += [(f"{words[i]} {words[i + gap]}".lower(), i, gap, [i, i + gap], number, exact, label, len(words), names, slack) for gap in (1, 2) for i in range(len(words) - gap)]
    for number, (text, label) in enumerate(texts.items(), len(short)):
        words = re.findall(WORD, text.lower())
        wide = max(slack, len(words) // 10)
        rows += [(" ".join(words[i : i + _RUN]), i, _RUN - 1, list(range(i, i + _RUN)), number, False, label, len(words), [], wide) for i in range(len(words) - _RUN + 1)]
    return rows


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, texts: dict[str, str] = TEXTS, slack: int = 3, coverage: float = 0.7) -> DataFrame:
    """One row per document: id, n_words, and ``spans``, an array of (begin, end, label, exact, score).

    Words are runs of ASCII digits, letters in lower case and anything beyond ASCII.  Words of the text
    next to each other or one apart are joined with the templates' pairs; a hit at word p of the text
    and q of the template votes for diagonal p - q.  A phrase is found where one diagonal has all of
    its neighbouring pairs.  For a notice, the hits of a diagonal and of those up to ``slack`` beyond it
    count together, which bridges words put in or left out.  It is found if they hold at least
    ``coverage`` of its words, all that name the licence among them, within one and a half times its
    length; that share is the score.  So every notice of four words or more may have one other word put in or
    replaced.  ``texts`` are whole licences of any length, compared by runs of four words; their diagonals
    count together up to a tenth of their length apart.  NULL and empty texts have no words and no spans; repeated
    rows are scanned each for itself, and an empty table gives an empty result.  The templates are a fixed, small table and are broadcast.
    """
    # The Kelvin sign is the one other letter whose lower case is a single ASCII letter.
    plain = F.lower(F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("K"), F.lit("ĸ")))
    read = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)).alias("words"))
    n_words = F.size("words")
    templates = _templates(phrases, notices, texts, slack)
    begins = sorted({t[0].split()[0] for t in templates})
    known = F.filter(F.sequence(F.lit(0), n_words - 2), lambda i: F.get("words", i).isin(begins))
    pair = lambda i, ahead: F.struct(i.alias("at"), F.lit(ahead).alias("ahead"), F.concat_ws(" ", F.get("words", i), F.get("words", i + ahead)).alias("text_pair"))
    # Beyond the end of the text a run is NULL and found nowhere.
    run = lambda i: F.struct(i.alias("at"), F.lit(_RUN - 1).alias("ahead"), F.concat(F.get("words", i), *[F.concat(F.lit(" "), F.get("words", i + n)) for n in range(1, _RUN)]).alias("text_pair"))
    pairs = F.flatten(F.transform(known, lambda i: F.array(pair(i, 1), pair(i, 2), run(i))))
    pairs = F.filter(pairs, lambda p: p["text_pair"].isin(sorted({t[0] for t in templates})))
    document, template = ["row", "id", "n_words"], ["template", "exact", "label", "length", "names", "slack"]
    pairs = read.select("row", "id", n_words.cast("long").alias("n_words"), F.explode_outer(F.when(n_words >= 2, pairs)).alias("pair")).select(*document, "pair.*")
    templates = documents.sparkSession.createDataFrame(templates, "pair string, place int, gap int, places array<int>, template int, exact boolean, label string, length int, names array<int>, slack int")
    hits = pairs.join(F.broadcast(templates), F.col("text_pair") == F.col("pair"), "left")
    diagonal = (F.col("at") - F.col("place")).alias("diagonal")
    next_to = F.count_if((F.col("ahead") == 1) & (F.col("gap") == 1)).alias("next_to")
    votes = hits.groupBy(*document, *template, diagonal).agg(next_to, F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.min("at").alias("begin"), F.max(F.col("at") + F.col("ahead") + 1).alias("end"))
    # Diagonals in millionths of the template's slack, so that one window serves all templates.
    votes = votes.withColumn("scaled", F.floor(F.col("diagonal").cast("long") * 1_000_000 / (F.col("slack") + 0.5)))
    along = Window.partitionBy(*document, "template").orderBy("scaled").rangeBetween(0, 1_000_000)
    seen = F.array_distinct(F.flatten(F.collect_list("places").over(along)))
    begin, end = F.min("begin").over(along), F.max("end").over(along)
    score = F.size(seen) / F.col("length")
    reworded = (score >= coverage) & (F.size(F.array_except("names", seen)) == 0) & (end - begin <= 1.5 * F.col("length"))
    whole = F.struct(F.col("diagonal").cast("long").alias("begin"), (F.col("diagonal") + F.col("length")).cast("long").alias("end"), "label", "exact", F.lit(1.0).alias("score"))
    near = F.struct(begin.cast("long").alias("begin"), end.cast("long").alias("end"), "label", "exact", score.alias("score"))
    span = F.when(F.col("exact"), F.when(F.col("next_to") == F.col("length") - 1, whole)).otherwise(F.when(reworded, near))
    spans = votes.select(*document, "template", "diagonal", "scaled", span.alias("span"))
    # One notice may be found from several diagonals: the best of them stands for it.
    around = Window.partitionBy(*document, "template").orderBy("scaled").rangeBetween(-1_000_000, 1_000_000)
    rank = F.when(F.col("span").isNotNull(), F.struct("span.score", -F.col("diagonal")))
    spans = spans.withColumn("best", F.col("span.exact") | (rank == F.max(rank).over(around)))
    return spans.groupBy(*document).agg(F.array_sort(F.collect_list(F.when(F.col("best"), F.col("span")))).alias("spans")).drop("row").withColumnRenamed("id", id_col)
