"""Licence notices in documents, found by their rarest words, with DataFrame functions alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, the key phrase that must stand in full, and the words usual around it."""

    label: str
    phrase: str
    before: str = ""
    after: str = ""


#: Phrases that name a licence by themselves.
PHRASES = (
    Template("mit", "under the mit license", before="released"),
    Template("apache-2", "apache license version 2", before="licensed under the", after="0"),
    Template("cc-by-nc", "cc by nc", before="licensed under", after="4 0"),
)
#: Opening words of full licence texts and usual notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", after="of this software"),
    Template("bsd", "redistribution and use in source and binary forms", after="with or without modification are permitted"),
    Template("isc", "permission to use copy modify and or distribute this software", after="for any purpose"),
    Template("gpl-3", "gnu general public license version 3", before="licensed under the"),
    Template("gpl-2", "gnu general public license version 2", before="licensed under the"),
    Template("lgpl", "gnu lesser general public license", before="under the terms of the"),
    Template("agpl-3", "gnu affero general public license", before="under the terms of the"),
    Template("mpl-2", "mozilla public license", before="subject to the terms of the", after="v 2 0"),
    Template("cc-by-sa", "cc by sa", before="licensed under", after="4 0"),
    Template("cc-by-nc", "creative commons attribution noncommercial", before="licensed under a"),
)


def _words(text_col: str) -> Column:
    """Words of letters, digits and non-ASCII characters, A to Z lower-cased.

    The Kelvin sign is the one character outside ASCII whose lower case is an ASCII letter.
    """
    text = F.lower(F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("K"), F.lit("ĸ")))
    plain = F.trim(F.regexp_replace(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Every document with the licence notices in it.

    How many documents hold each licence word decides which word of a key phrase is its
    rarest; only these are looked up in a text. Each hit names the templates that have the
    word, and where they would start. There the key phrase must stand word for word.
    ``share`` then is the part of the whole template, weighted by rarity, that stands at
    the same relative position.

    Returns the id, ``n_words`` and ``places``: ``start`` (first word of the key phrase,
    from 0), ``label``, ``base`` (found by one of ``phrases``) and ``share``. A null or
    empty text has no words and no places. Rows that repeat an id are each returned.
    """
    templates = [*phrases, *notices]
    split = docs.select(F.col(id_col).alias("id"), _words(text_col).alias("words"))
    vocabulary = sorted({w for t in templates for w in f"{t.before} {t.phrase} {t.after}".split()})
    seen = {row.word: row["count"] for row in split.select(
        F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word")).groupBy("word").count().collect()}
    total = 1 + max(seen.values(), default=0)

    def index_entry(template: Template, base: bool) -> Column:
        phrase, before = template.phrase.split(), template.before.split()
        rarest = min(phrase, key=lambda w: seen.get(w, 0))
        words = before + phrase + template.after.split()
        return F.struct(
            F.lit(template.label).alias("label"), F.lit(base).alias("base"), F.lit(rarest).alias("rarest"),
            F.lit(phrase.index(rarest)).alias("at"), _strings(phrase).alias("phrase"), F.lit(len(before)).alias("before"),
            F.array(*(F.struct(F.lit(w).alias("word"), F.log(F.lit(1 + total / (1 + seen.get(w, 0)))).alias("weight"))
                      for w in words)).alias("words"))

    index = F.array(*(index_entry(t, t in phrases) for t in templates))
    rare = sorted({min(t.phrase.split(), key=lambda w: seen.get(w, 0)) for t in templates})

    def weight(words: Column) -> Column:
        return F.aggregate(words, F.lit(0.0), lambda total, word: total + word["weight"])

    def place(template: Column, start: Column) -> Column:
        there = F.filter(template["words"], lambda word, k: F.get("words", start - template["before"] + k) == word["word"])
        return F.struct(start.alias("start"), template["label"].alias("label"), template["base"].alias("base"),
                        (weight(there) / weight(template["words"])).alias("share"))

    def found(at: Column) -> Column:
        stands = F.filter(index, lambda t: (t["rarest"] == F.get("words", at)) & (at >= t["at"]) & (
            F.slice("words", F.greatest(at - t["at"] + 1, F.lit(1)), F.size(t["phrase"])) == t["phrase"]))
        return F.transform(stands, lambda t: place(t, at - t["at"]))

    hits = F.filter(F.transform("words", lambda word, at: F.when(word.isin(rare), at)), lambda at: at.isNotNull())
    none = F.array().cast("array<int>")
    return split.withColumn("hits", F.when(F.arrays_overlap("words", _strings(rare)), hits).otherwise(none)).select(
        F.col("id").alias(id_col), F.size("words").cast("bigint").alias("n_words"),
        F.flatten(F.transform("hits", found)).alias("places"))
