"""Find licence statements in documents by diagonal voting, in Spark SQL only.

Every pair of neighbouring words of a document is joined by its hash to the
places where known statements have that pair. Hits whose distance between the
two places is equal lie on one diagonal: one alignment of the statement.
Neighbouring diagonals are merged, which forgives words that were put in or
left out. Each span found this way is then verified: enough different places of
the statement must be in it, and words that tell related licences apart, such
as NonCommercial, decide which one it is.

Odd input: a null or empty text has no words and no labels; rows that repeat
are scanned each; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbline.functions.decoding import compute_once

#: Short names of licences, found only where all their words stand together.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Sentences by which public licences are granted or named, of at most 64 words.
STATEMENTS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("cc-by", "is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "licensed under the creative commons attribution license"),
    ("cc-by", "licensed under cc by 4 0"),
]
#: Words that tell licences of one family apart: the family, the words, and what they put before or after its name.
VARIANTS = [
    ("gpl", ["lesser", "library"], "l", ""), ("gpl", ["affero"], "a", ""),
    ("cc-by", ["nc", "noncommercial"], "", "-nc"), ("cc-by", ["sa", "sharealike"], "", "-sa"),
    ("cc-by", ["nd", "noderivatives", "noderivs"], "", "-nd"),
]
TELLING = [word for _, words, _, _ in VARIANTS for word in words]
#: Without any of these words, too few pairs are left to match a statement of such a family.
FAMILY_WORDS = ["attribution", "cc", "commons", "creative", "foundation", "general", "gnu", "license", "licensed", "modify", "public",
                "published", "redistribute", "software"]
#: Share of a statement's word pairs that must be found, and how far apart diagonals may lie to count as one.
LEAST_SHARE, NEAR = 0.6, 3
#: Marks that are no statements: one for each document, and one for telling words.
DOCUMENT, TELLS = -1, -2


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters and digits, ASCII capitals in small letters."""
    # The only two other characters whose small letter is ASCII are kept apart.
    text = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("İ"), F.lit("ı")), F.lit("K"), F.lit("ĸ"))
    return F.array_remove(F.split(F.lower(text), r"[\x00-/:-`{-\x7f]+"), "")


def pair_hashes(words: Column) -> Column:
    """Hash of each word and the next; the last word has no pair."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def statement_pairs(spark: SparkSession) -> DataFrame:
    """The places of all known word pairs: one row per statement and place."""
    rows = [(i, label, i < len(PHRASES), text) for i, (label, text) in enumerate(PHRASES + STATEMENTS)]
    known = spark.createDataFrame(rows, "statement int, label string, phrase boolean, text string")
    words = F.split("text", " ")
    return (known.withColumn("pairs", F.size(words) - 1)
            .select("statement", "label", "phrase", "pairs", F.posexplode(pair_hashes(words)).alias("place", "hash"))
            .where("place < pairs"))


def _hits(documents: DataFrame) -> DataFrame:
    """Every place where a document and a statement share a word pair, and all telling words."""
    spark = documents.sparkSession
    words = compute_once(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), ["doc_id", "row"],
                         {"words": words_of(F.col("text"))})
    telling = F.array(*map(F.lit, TELLING))
    tells = F.when(F.arrays_overlap("words", F.array(*map(F.lit, FAMILY_WORDS))), F.transform("words", lambda word: F.when(F.array_contains(telling, word), F.xxhash64(word)))) \
        .otherwise(F.array().cast("array<bigint>"))
    # A mark of its own keeps every document, also those without a hit.
    mark = F.lit(0).cast("bigint")
    marks = spark.createDataFrame([(DOCUMENT, None), *[(TELLS, word) for word in TELLING]], "statement int, label string").select(
        "statement", "label", F.lit(False).alias("phrase"), F.lit(0).alias("pairs"), F.lit(0).alias("place"),
        F.when(F.col("label").isNull(), mark).otherwise(F.xxhash64("label")).alias("hash"))
    known = statement_pairs(spark).unionByName(marks)
    hashes = compute_once(words, ["doc_id", "row"], {"n_words": F.size("words").cast("bigint"),
                                                     "hashes": F.concat(F.array(mark), pair_hashes(F.col("words")), tells)})
    return (hashes.select("doc_id", "row", "n_words", F.posexplode("hashes").alias("word", "hash"))
            .join(F.broadcast(known), "hash")  # some 300 rows
            .withColumn("word", F.col("word") - 1 - F.when(F.col("statement") == TELLS, F.col("n_words")).otherwise(0)))


def license_spans(documents: DataFrame) -> DataFrame:
    """Spans of every row of ``documents`` (doc_id, text) that match a licence: row, doc_id, n_words and
    an array ``spans`` of label, phrase, share, first and last word, which may be empty."""
    row = ["row", "doc_id", "n_words"]
    diagonals = (_hits(documents).groupBy(*row, "statement", "label", "phrase", "pairs", (F.col("word") - F.col("place")).alias("start"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.min("word").alias("first"), (F.max("word") + 1).alias("last"))
                 .where("statement < 0 OR bit_count(places) >= IF(phrase, pairs, 1)"))
    near = Window.partitionBy("row", "statement", "label").orderBy("start").rangeBetween(-NEAR, NEAR)
    merged = lambda find, name: F.when(F.col("phrase") | (F.col("statement") < 0), F.col(name)).otherwise(find(name).over(near)).alias(name)
    spans = (diagonals.select(*row, "statement", "label", "phrase", "pairs", merged(F.bit_or, "places"), merged(F.min, "first"), merged(F.max, "last"))
             .withColumn("share", F.bit_count("places") / F.greatest("pairs", F.lit(1))).where(f"statement < 0 OR share >= {LEAST_SHARE}"))
    span = F.struct("label", "phrase", "share", "first", "last")
    found = spans.groupBy(*row).agg(F.collect_set(F.when(F.col("statement") >= 0, span)).alias("spans"),
                                    F.collect_list(F.when(F.col("statement") == TELLS, F.struct("first", "label"))).alias("tells"))

    def verified(span: Column) -> Column:
        """The span with the name of the licence that its telling words make it."""
        def told(family: str, words: list[str], part: str) -> Column:
            inside = F.exists("tells", lambda word: word["label"].isin(words) & word["first"].between(span["first"], span["last"]))
            return F.when((span["label"] == family) & ~span["phrase"] & inside, part).otherwise("")

        name = F.concat(*[told(f, words, before) for f, words, before, _ in VARIANTS if before], span["label"],
                        *[told(f, words, after) for f, words, _, after in VARIANTS if after])
        return F.struct(name.alias("label"), *[span[x].alias(x) for x in ("phrase", "share", "first", "last")])

    return compute_once(found, row, {"spans": F.transform("spans", verified)})


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence labels of every row of ``documents`` (doc_id, text).

    n_base, first_word, last_word and base_labels describe the short names;
    labels adds the statements; score is the largest share found of any.
    """
    base = F.filter("spans", lambda span: span["phrase"])
    starts = F.transform(base, lambda span: span["first"].cast("bigint"))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    return license_spans(documents).select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["share"])), F.lit(0.0)).alias("score"))
