"""License notices in texts, found by diagonal voting.

Every run of two words of every text is joined to the places where it stands in
the templates. Hits of one notice lie on one diagonal, the text's place minus
the template's; a word added or left out moves the rest to a neighbouring one.
Hits are gathered per diagonal, neighbouring diagonals are merged, and a merged
span counts if the words under its hits are enough of its template. So a replaced
word costs little more than itself, not every run that it is part of.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triscore.llm import words

RUN = 2

# Short phrases that must stand word for word, and the label each gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening or standard sentences of common license notices. The two words that begin at a
# star must stand side by side, as it tells the license from one with nearly the same notice.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "*gnu general public license as published by the free software foundation either *version 3 of the license": "gpl-3",
    "*gnu general public license as published by the free software foundation either *version 2 of the license": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "licensed under the apache license": "apache-2",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "gnu affero general public license": "agpl-3",
    "gnu free documentation license": "gfdl",
    "gnu library general public license": "lgpl",
    "*gnu general public license as published by the free software foundation either *version 1 or at your option any "
    "later version": "gpl-1",
    "under the terms of the artistic license": "artistic",
    "has waived all copyright and related or neighboring rights to": "cc0",
    "creative commons *attribution 4 0 international": "cc-by",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without "
    "specific prior written permission": "bsd-3-clause",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement": "bsd-4-clause",
    "eclipse public license v 1 0": "epl-1",
    "eclipse public license v 2 0": "epl-2",
    "boost software license version 1 0": "boost",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "in no event will the authors be held liable for any damages arising from the use of this software": "zlib",
}

TEMPLATE = "hash long, template int, place int, runs int, length int, needed array<int>, label string, base boolean"
GRAM = "row long, doc_id long, place long, hash long, n_words long"


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    coverage: float = 0.85,
    drift: int = 3,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the licenses its text names.

    ``n_words``; ``n_base``, the places of ``phrases``; ``first_word`` and ``last_word``,
    their smallest and largest start; ``base_labels`` and, with the notices too,
    ``labels``; ``score``, the largest share of a template found. A notice counts
    when ``coverage`` of its words stand in runs on diagonals at most ``drift``
    apart; words added in between count against it. Null and empty texts have no
    words and no labels.
    """
    numbered = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    runs = numbered.mapInArrow(_runs, GRAM)
    templates = docs.sparkSession.createDataFrame(_templates(phrases, notices), TEMPLATE)
    # The templates are fixed and few; the row at place -1 stands for the text itself.
    hits = runs.join(F.broadcast(templates.withColumnRenamed("place", "at")), "hash", "left")
    hits = hits.where("template is not null or place = -1").withColumn("diagonal", F.col("place") - F.col("at"))
    fixed = ["row", "doc_id", "template", "runs", "length", "needed", "label", "base"]
    lines = hits.groupBy(*fixed, "diagonal").agg(F.collect_set("at").alias("held"), F.max("n_words").alias("n_words"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("base") | (F.col("diagonal") - F.lag("diagonal").over(order) > drift)
    lines = lines.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
    spans = lines.groupBy(*fixed, "span").agg(
        F.array_distinct(F.flatten(F.collect_list("held"))).alias("held"),
        F.min("diagonal").alias("start"),
        F.min(F.col("diagonal") + F.array_min("held")).alias("begin"),
        F.max(F.col("diagonal") + F.array_max("held") + F.least("length", F.lit(RUN))).alias("end"),
        F.max("n_words").alias("n_words"),
    )
    under = F.transform("held", lambda at: F.sequence(at, at + F.least("length", F.lit(RUN)) - 1))
    share = F.size(F.array_distinct(F.flatten(under))) / F.greatest("length", F.col("end") - F.col("begin"))
    spans = spans.withColumn("share", F.coalesce(share, F.lit(0.0)))
    base = F.col("base") & (F.size("held") == F.col("runs"))
    whole = (F.col("share") >= coverage) & (F.size(F.array_except("needed", "held")) == 0)
    found = F.when(base | (~F.col("base") & whole), F.col("label"))
    listed = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return (
        spans.groupBy("row", "doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).alias("first_word"),
            F.max(F.when(base, F.col("start"))).alias("last_word"),
            listed(F.when(base, F.col("label"))).alias("base_labels"),
            listed(found).alias("labels"),
            F.max("share").alias("score"),
        )
        .drop("row")
    )


def _text_runs(texts: pa.Array) -> tuple[words.Words, np.ndarray, np.ndarray]:
    found = words.find_words(*words.text_bytes(texts), words.ALPHANUMERIC)
    return found, *words.shingles(found.hashes, found.offsets, RUN)


def _templates(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    both = [*phrases.items(), *notices.items()]
    _, hashes, offsets = _text_runs(pa.array([text for text, _ in both]))
    rows = []
    for number, (text, label) in enumerate(both):
        held = hashes[offsets[number] : offsets[number + 1]].astype(np.int64).tolist()
        needed = [place for place, word in enumerate(text.split()) if word.startswith("*")]
        for place, value in enumerate(held):
            rows.append((value, number, place, len(held), len(text.split()), needed, label, number < len(phrases)))
    return rows


def _runs(batches):
    for batch in batches:
        for part in words.batches_by_size(batch, "text", 1 << 20):
            found, hashes, offsets = _text_runs(part["text"])
            counts = np.diff(offsets)
            text = np.repeat(np.arange(part.num_rows), counts)
            place = np.arange(len(hashes)) - offsets[text]
            every = pa.array(np.append(text, np.arange(part.num_rows)))
            own = np.full(part.num_rows, -1)
            n_words = np.append(np.zeros(len(hashes), np.int64), np.diff(found.offsets))
            yield pa.record_batch(
                {
                    "row": part["row"].take(every),
                    "doc_id": part["doc_id"].take(every),
                    "place": pa.array(np.append(place, own)),
                    "hash": pa.array(np.append(hashes.astype(np.int64), 0 * own)),
                    "n_words": pa.array(n_words),
                }
            )
