"""License notices in documents: set phrases, and passages that contain a known notice.

Notices are found by an exact set-similarity join.  A text matches a
notice when some window of it, twice as long as the longest notice, holds at least
``THRESHOLD`` of the notice's distinct words, wherever its lines break, and also what
tells the notice from others like it, such as the version.  Blocks of two
windows' length overlap so that each window is in one.  With the
words of a notice ordered from rare to common in the corpus, a matching block must
hold one of the first few; only blocks that do are joined to the notice by that word,
and of those only the ones whose size and first common word leave enough words to
match are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.words import spaced_words, words_of
from fundlens.sources.storage import stored

THRESHOLD = 0.85

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common notices, each with the label it gives.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "licensed under the GNU General Public License, version 2": "gpl-2.0",
    "GNU Lesser General Public License": "lgpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Licensed under CC BY 4.0": "cc-by-4.0",
    "Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Mozilla Public License, version 2.0": "mpl-2.0",
}


def _version(name: str, number: int) -> str:
    """The first version named after a license, one joined to it by "or" or "and", or one "of the" license."""
    other = r"(?: (?:version )?\d (?:or|and))?"
    return rf"\b{number}(?: 0)? of the {name}\b|\b{name}(?: (?!version |\d)[^ ]+)*{other} (?:version )?{number}\b"


#: What tells apart notices that share most of their words: a pattern for the words of a text, by label.
TELLING = {
    "apache-2.0": _version("apache", 2),
    "gpl-3.0": _version("gnu general public license", 3),
    "gpl-2.0": _version("gnu general public license", 2),
    "mpl-2.0": _version("mozilla public license", 2),
    "cc-by-nc-4.0": r"\bby nc(?: version| international| license)* 4\b",
    "cc-by-sa-4.0": r"\bby sa(?: version| international| license)* 4\b",
    "cc-by-4.0": r"\b(?:by|attribution)(?: version| international| license)* 4\b",
}


def _strings(values) -> Column:
    return F.array(*(F.lit(v) for v in values)).cast("array<string>")


def _places(words: Column, phrase: str) -> Column:
    """Word numbers, from 0, at which a phrase starts."""
    parts = phrase.split(" ")
    starts = F.sequence(F.lit(0), F.size(words) - 1)
    return F.filter(starts, lambda i: F.slice(words, i + 1, len(parts)) == _strings(parts))


def window_words(notices: dict[str, str]) -> int:
    """Words among which those of a notice must stand."""
    return 2 * max((len(words_of(n)) for n in notices), default=1)


def _prefixes(texts: DataFrame, notices: dict[str, str]) -> list[tuple]:
    """(token, place, notice, label, words, least, telling) for each notice's words that a matching block needs one of."""
    known = sorted({w for n in notices for w in words_of(n)})
    held = F.array_intersect(F.split(F.col("words"), " "), _strings(known))
    counts = texts.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    common = {r["word"]: r["count"] for r in counts}
    rows = []
    for number, (notice, label) in enumerate(notices.items()):
        words = sorted(set(words_of(notice)), key=lambda w: (common.get(w, 0), w))
        least = -int(-len(words) * THRESHOLD // 1)
        rows += [(w, i, number, label, words, least, TELLING.get(label, "")) for i, w in enumerate(words[: len(words) - least + 1])]
    return rows


def license_scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per document: its words, the places of set phrases, and the labels of both searches.

    Returns doc_id, n_words, n_base (places of all phrases), first_word and last_word
    (their smallest and largest start, null without places), base_labels and labels
    (arrays, sorted, each label once) and score: the largest share of a notice found in
    one window, 1 where a phrase stands, else 0.  Null and empty texts have no words and
    no labels.  Each row is judged for itself, repeated or not; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", spaced_words(F.col("text")).alias("words"))
    prefixes = _prefixes(texts, notices)
    table = spark.createDataFrame(
        prefixes, "token string, place int, notice int, label string, notice_words array<string>, least int, telling string"
    )
    tokens = sorted({p[0] for p in prefixes})

    has_phrase = F.lit(False)
    for phrase in phrases:
        has_phrase |= F.contains("words", F.lit(phrase))
    split_words = F.when(has_phrase, F.split("words", " "))
    found = F.array(*(_places(F.col("split_words"), p) for p in phrases))
    any_token = F.col("words").rlike(rf"(?:^| )(?:{'|'.join(tokens)})(?: |$)")
    span = window_words(notices)
    parts = F.regexp_extract_all("words", F.lit(rf"(?:[^ ]++(?: |$)){{1,{span}}}+"), F.lit(0))
    pairs = F.zip_with(
        parts, F.slice(parts, 2, F.size(parts)), lambda a, b: F.split(F.trim(F.concat(a, F.coalesce(b, F.lit("")))), " ")
    )
    blocks = F.when(any_token, F.filter(pairs, lambda b: F.arrays_overlap(b, _strings(tokens))))
    scanned = stored(
        texts.select("doc_id", "words", blocks.alias("blocks"), split_words.alias("split_words")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "))) + 1)
            .cast("long").alias("n_words"),
            F.when(F.col("split_words").isNotNull(), found).alias("found"),
            "blocks",
        ),
        "licenses",
    )
    block = (
        scanned.where(F.size("blocks") > 0)
        .select("row", F.posexplode("blocks").alias("block", "block_words"))
        .select("*", F.explode(F.array_intersect("block_words", _strings(tokens))).alias("token"))
    )

    def shared_in(window: Column) -> Column:
        told = F.regexp_like(F.array_join(window, " "), F.col("telling"))
        n = F.size(F.array_intersect(window, "notice_words"))
        return F.when((n >= F.col("least")) & told, n)

    starts = F.sequence(F.lit(1), F.lit(span))
    shared = F.array_max(F.transform(starts, lambda i: shared_in(F.slice("block_words", i, span))))
    matches = (
        block.join(F.broadcast(table), "token")  # one row for each word of the notices given
        .where((F.size("block_words") >= F.col("least")) & (F.size("notice_words") - F.col("place") >= F.col("least")))
        .where(F.size(F.array_intersect("block_words", "notice_words")) >= F.col("least"))
        .withColumn("shared", shared)
        .where(F.col("shared").isNotNull())
        .groupBy("row")
        .agg(F.collect_set("label").alias("notice_labels"), F.max(F.col("shared") / F.size("notice_words")).alias("share"))
    )
    labels = _strings(phrases.values())
    none = F.array().cast("array<string>")
    base = F.coalesce(
        F.filter(F.transform("found", lambda p, i: F.when(F.size(p) > 0, labels[i])), lambda x: x.isNotNull()), none
    )
    starts = F.flatten("found")
    return (
        scanned.join(matches, "row", "left")
        .select("*", F.array_sort(F.array_distinct(base)).alias("base_labels"))
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.size(F.when(F.col("found").isNotNull(), starts)), F.lit(0)).cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"),
            F.array_max(starts).cast("long").alias("last_word"),
            "base_labels",
            F.array_sort(F.array_union("base_labels", F.coalesce("notice_labels", none))).alias("labels"),
            F.when(F.size("base_labels") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )
