"""License notices in documents, found with DataFrame functions alone.

Every pair of neighbouring words is hashed and joined with the word pairs of known
notices.  Pairs that belong to one copy of a notice lie on a diagonal: their place in
the document less their place in the notice is the same.  Votes are counted by diagonal;
neighbouring diagonals are merged, as an inserted or missing word shifts the rest; and
a notice counts as found if the merged span holds enough of it and is not much longer.

The notices are a short fixed list, so the join needs no shuffle of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Short names of licenses, which must stand in a text word for word.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Opening or standard sentences of license notices, which may be slightly changed.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc", "This work is licensed under a Creative Commons Attribution"),
]
#: Diagonals merged into one span, and the part of a notice that a span must hold.
NEIGHBOURS, LEAST_HELD = 4, 0.7
#: Stands for the end of a document among its word pairs, so that each has at least one.
END = 0
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and all characters beyond ASCII.

    The Kelvin sign is the only character beyond ASCII that lower-casing would turn into an
    ASCII letter, so it is replaced by another one first.
    """
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u00e5")))
    return F.filter(F.split(lower, _SEPARATORS), lambda w: w != "")


def _pairs(found: Column) -> Column:
    last = F.size(found) - 1
    places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.element_at(found, i), F.element_at(found, i + 1)))


def _templates(spark: SparkSession) -> DataFrame:
    """The word pairs of all phrases and notices, and one row for END, which ends every document."""
    rows = [(i, *r, i < len(PHRASES)) for i, r in enumerate(PHRASES + NOTICES)]
    found = spark.createDataFrame(rows, "template int, label string, text string, exact boolean").withColumn("pairs", _pairs(words(F.col("text"))))
    found = found.select("template", "label", "exact", F.size("pairs").alias("size"), F.posexplode("pairs").alias("at", "pair"))
    return found.union(spark.createDataFrame([(-1, None, False, 1, 0, END)], found.schema))


def scan_licenses(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words and the licenses found.

    ``n_base`` counts the places of PHRASES, ``first_word`` and ``last_word`` are the first and
    last of them (words from 0), ``base_labels`` their labels.  ``labels`` adds those of
    NOTICES.  ``score`` is the largest part of any phrase or notice found: 1 for a phrase, 0
    for nothing.  A null text has no words; rows that repeat id and text have equal results.
    """
    key = ["doc_id", "code", "n_words"]
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("code"), words(docs[text_col]).alias("words"))
    pairs = own.select("doc_id", "code", F.size("words").cast("long").alias("n_words"), F.posexplode(F.concat(_pairs(F.col("words")), F.array(F.lit(END).cast("long")))).alias("place", "pair"))
    hits = pairs.join(F.broadcast(_templates(docs.sparkSession)), "pair")
    diagonals = hits.groupBy(*key, "template", "label", "exact", "size", F.when(F.col("template") >= 0, F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("place").alias("low"), F.max("place").alias("high")
    )
    copies = F.max(F.when(F.col("template") < 0, F.col("votes"))).over(Window.partitionBy(*key))
    near = Window.partitionBy(*key, "template").orderBy("diagonal").rangeBetween(0, NEIGHBOURS)
    spans = diagonals.withColumn("copies", copies).select(
        *key, "template", "label", "exact", "size", "diagonal", "copies", (F.col("votes") / F.col("copies")).alias("single"),
        F.least(F.lit(1.0), F.sum("votes").over(near) / F.col("copies") / F.col("size")).alias("held"),
        (F.max("high").over(near) - F.min("low").over(near) + 1).alias("length"),
    )
    phrase = F.expr("template >= 0 AND exact AND single = size")
    notice = F.expr(f"template >= 0 AND NOT exact AND held >= {LEAST_HELD} AND length <= size + {2 * NEIGHBOURS}")
    found = spans.groupBy(*key).agg(
        F.max("copies").alias("copies"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("diagonal"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(phrase | notice, F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max(F.when(phrase, F.lit(1.0)).when(notice, F.col("held"))), F.lit(0.0)).alias("score"),
    )
    return found.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copies", "copy", "code")
