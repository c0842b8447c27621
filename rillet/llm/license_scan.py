"""License scan: find license statements in whole texts with ordered signature rules.

A text is reduced to its words: A-Z lower-cased, then runs of letters, digits and
non-ASCII characters.  Signatures are regular expressions over the numbered words,
so a match tells which words it spans.  Each signature has a keyword, and runs
only on texts that contain it.  Of overlapping detections, one that lies inside
another gives way; of equal spans, the signature of higher priority wins.

Four plain phrases (``BASE_PHRASES``) are always counted and always labelled.

Defined results for odd input: a null or empty text has no words, no places and
empty label lists; repeated rows are scanned alike.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import with_results
from rillet.llm.text_stats import let

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: License names as they are written in prose; (a|b) and ? as in regular expressions.
NAMES = {
    "afl": "academic free license",
    "agpl": "(gnu )?affero general public license",
    "apache": "apache (software )?license",
    "artistic": "(perl )?artistic license",
    "beerware": "beerware license",
    "boost": "boost software license",
    "bsd": "(simplified |modified |new |revised |original )?bsd( [0-4] clause| style)? license",
    "cc-by": "creative commons attribution( [1-4] [05])?( international| unported)?( public)? license",
    "cc-by-nc": "creative commons attribution (non commercial|noncommercial)( [1-4] [05])?( international| unported)?( public)? license",
    "cc-by-nd": "creative commons attribution (no derivatives|noderivatives)( [1-4] [05])?( international| unported)?( public)? license",
    "cc-by-sa": "creative commons attribution (share alike|sharealike)( [1-4] [05])?( international| unported)?( public)? license",
    "cc0": "cc0( 1 0)?( universal)?( public domain dedication| license)?",
    "cddl": "common development and distribution license",
    "cecill": "cecill( [abc])?( free software)? license",
    "cpl": "common public license",
    "curl": "curl license",
    "ecl": "educational community license",
    "efl": "eiffel forum license",
    "epl": "eclipse public license",
    "eupl": "european union public licen[cs]e",
    "fdl": "(gnu )?free documentation license",
    "ftl": "freetype (project )?license",
    "gpl": "(gnu )?general public license",
    "hpnd": "historical permission notice and disclaimer",
    "ibm-public": "ibm public license",
    "icu": "icu license",
    "ijg": "independent jpeg group license",
    "isc": "isc license",
    "json": "json license",
    "lgpl": "(gnu )?(lesser|library) general public license",
    "libpng": "libpng license",
    "lppl": "latex project public license",
    "mit": "(mit|expat|x11)( style)? license",
    "mpl": "mozilla public license",
    "ms-pl": "microsoft public license",
    "ms-rl": "microsoft reciprocal license",
    "ncsa": "(university of illinois )?ncsa( open source)? license",
    "odbl": "open (data commons open )?database license",
    "ofl": "(sil )?open font license",
    "openssl": "openssl license",
    "osl": "open software license",
    "php": "php license",
    "postgresql": "postgresql licen[cs]e",
    "python": "(python software foundation|psf|python) license",
    "qpl": "q public license",
    "ruby": "ruby license",
    "sleepycat": "sleepycat license",
    "unlicense": "(the )?unlicense",
    "upl": "universal permissive license",
    "vim": "vim license",
    "w3c": "w3c software( notice and)?( document)? license",
    "wtfpl": "do what the fuck you want to public license",
    "zlib": "zlib( libpng)? license",
    "zope": "zope public license",
}

#: Short identifiers, as in a file header's tag, after lower-casing and splitting into words.
IDENTIFIERS = {
    "afl": "afl", "agpl": "agpl", "apache": "apache", "artistic": "artistic", "boost": "bsl", "bsd": "bsd",
    "cc-by": "cc by", "cc-by-nc": "cc by nc", "cc-by-nd": "cc by nd", "cc-by-sa": "cc by sa", "cc0": "cc0",
    "cddl": "cddl", "cecill": "cecill", "cpl": "cpl", "ecl": "ecl", "epl": "epl", "eupl": "eupl", "fdl": "gfdl",
    "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "lppl": "lppl", "mit": "mit", "mpl": "mpl", "ms-pl": "ms pl",
    "ncsa": "ncsa", "odbl": "odbl", "ofl": "ofl", "osl": "osl", "php": "php", "postgresql": "postgresql",
    "python": "(psf|python)", "qpl": "qpl", "ruby": "ruby", "unlicense": "unlicense", "upl": "upl", "wtfpl": "wtfpl",
    "zlib": "zlib",
}

#: Sentences of license texts and notices that name no license.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "nor the names of its contributors may be used to endorse": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "(dedicated to|placed in|released into) the public domain": "public-domain",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify": "gpl",
    "this library is free software you can redistribute it and or modify": "lgpl",
    "this software is provided as is without any express or implied warranty": "zlib",
    "subject to the terms of the mozilla public": "mpl",
    "creative commons zero": "cc0",
    "all rights reserved": "all-rights-reserved",
}

#: Ways to refer to a license, with priority and confidence; X is its name, I its identifier.
WORDINGS = (
    (5, 1.0, "spdx license identifier I( [0-9]+)*( only| or later)?"),
    (4, 0.95, "(licensed|released|distributed|available|published|provided|covered) (under|by) (the )?(terms of )?"
              "(the )?X( version)?( v?[0-9]+){0,2}"),
    (3, 0.9, "X version( v?[0-9]+){1,2}"),
    (3, 0.85, "(licensed|released|distributed|available|published|provided) under (the )?I( v?[0-9]+){0,2}"),
    (2, 0.8, "I( v?[0-9]+){0,2} license"),
    (1, 0.7, "X"),
)

#: Words that many texts hold; a signature is looked up by another of its words if it can be.
_COMMON = {"and", "are", "by", "for", "free", "general", "in", "is", "license", "of", "or", "public", "software",
           "source", "style", "the", "this", "to", "under", "version"}


def _keyword(pattern: str) -> str:
    """A word that every match holds: not in an optional or alternative part."""
    plain = pattern
    while "(" in plain:
        plain = re.sub(r"\([^()]*\)[?*]?(\{[^}]*\})?", " ", plain)
    found = [word for word in plain.split() if re.fullmatch("[a-z0-9]+", word)]
    return max(found, key=lambda word: (word not in _COMMON, len(word)))


def _on_numbered_words(pattern: str) -> str:
    """The same signature over words written as ``number:word``."""
    return "(?<= )" + re.sub(r"(^|[ (|]|\)\?)(?=[a-z0-9\[])", r"\1[0-9]+:", pattern) + "(?= )"


def signatures() -> list[tuple[int, float, str, str, str]]:
    """All rules: priority, confidence, label, keyword, pattern over numbered words."""
    rules = [(6, 0.9, label, sentence) for sentence, label in SENTENCES.items()]
    for priority, confidence, wording in WORDINGS:
        sign, table = ("X", NAMES) if "X" in wording else ("I", IDENTIFIERS)
        rules += [(priority, confidence, label, wording.replace(sign, name)) for label, name in table.items()]
    return [(p, c, label, _keyword(pattern), _on_numbered_words(pattern)) for p, c, label, pattern in rules]


def normalized(text: Column) -> Column:
    """The words of a text, each between single spaces.

    ``lower`` turns two non-ASCII letters into ASCII ones; they are set aside first.
    """
    apart = F.replace(F.replace(text, F.lit("\u212a"), F.lit("\u0138")), F.lit("\u0130"), F.lit("\u0138"))
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(apart), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def _numbered(words: Column) -> Column:
    listed = F.transform(F.split(F.trim(words), " "), lambda word, i: F.concat_ws(":", i.cast("string"), word))
    return F.concat(F.lit(" "), F.array_join(listed, " "), F.lit(" "))


def _places(numbered: Column, pattern: str) -> Column:
    """Word numbers at which a plain phrase starts."""
    return F.transform(F.regexp_extract_all(numbered, F.lit(_on_numbered_words(pattern)), F.lit(0)),
                       lambda hit: F.substring_index(hit, ":", 1).cast("long"))


def _detections(keywords: Column, numbered: Column) -> Column:
    """Labels and confidence of the detections that lie inside no other.

    Sorted by start, longest and highest priority first, a detection lies
    inside an earlier one exactly if it ends no later than the latest end so far.
    """
    rules = F.array(*[F.struct(F.lit(-p).alias("rank"), F.lit(c).alias("score"), F.lit(label).alias("label"),
                               F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"))
                      for p, c, label, keyword, pattern in signatures()])
    hits = F.flatten(F.transform(
        F.filter(rules, lambda rule: F.array_contains(keywords, rule["keyword"])),
        lambda rule: F.transform(F.regexp_extract_all(numbered, rule["pattern"], F.lit(0)), lambda hit: F.struct(
            F.substring_index(hit, ":", 1).cast("long").alias("start"),
            (-F.regexp_extract(hit, r"([0-9]+):[^ ]*$", 1).cast("long")).alias("minus_end"),
            rule["rank"].alias("rank"), rule["label"].alias("label"), rule["score"].alias("score")))))
    start = F.struct(F.lit(-1).cast("long").alias("end"), F.array().cast("array<string>").alias("labels"),
                     F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("found"))
    return F.aggregate(F.sort_array(hits), start, lambda seen, hit: F.when(-hit["minus_end"] <= seen["end"], seen).otherwise(
        F.struct((-hit["minus_end"]).alias("end"), F.array_union(seen["labels"], F.array(hit["label"])).alias("labels"),
                 F.greatest(seen["score"], hit["score"]).alias("score"), (seen["found"] + 1).alias("found"))))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what the scan finds in each text.

    Columns: n_words; n_base, first_word and last_word (places of the base
    phrases, and the smallest and largest word number at which one starts);
    base_labels and labels (distinct, sorted, joined by commas); n_detections
    and score (signatures found, and the highest confidence among them).
    """
    known = "(?<= )(?:" + "|".join(sorted({s[3] for s in signatures()} | {p.split()[0] for p in BASE_PHRASES})) + ")(?= )"
    words = let(normalized(F.coalesce(F.col(f"`{text}`"), F.lit(""))), lambda w: F.struct(
        F.when(F.trim(w) == "", 0).otherwise(F.length(w) - F.length(F.replace(w, F.lit(" "), F.lit(""))) - 1)
        .cast("long").alias("n_words"),
        let(F.array_distinct(F.regexp_extract_all(w, F.lit(known), F.lit(0))), lambda keywords: F.when(
            F.size(keywords) > 0, let(_numbered(w), lambda numbered: F.struct(
                *[_places(numbered, phrase).alias(f"base_{i}") for i, phrase in enumerate(BASE_PHRASES)],
                _detections(keywords, numbered).alias("found"))))).alias("scan")))
    told = with_results(docs, {"_scan": words})
    empty = F.array().cast("array<string>")
    base = [F.coalesce(F.col(f"_scan.scan.base_{i}"), F.array().cast("array<long>")) for i in range(len(BASE_PHRASES))]
    base_labels = F.array_distinct(F.flatten(F.array(*[
        F.when(F.size(places) > 0, F.array(F.lit(label))).otherwise(empty)
        for places, label in zip(base, BASE_PHRASES.values())])))
    places = F.flatten(F.array(*base))
    found = F.coalesce(F.col("_scan.scan.found.labels"), empty)
    score = F.coalesce(F.col("_scan.scan.found.score"), F.lit(0.0))
    return with_results(told, {
        "n_words": F.col("_scan.n_words"), "n_base": F.size(places).cast("long"),
        "first_word": F.array_min(places), "last_word": F.array_max(places),
        "base_labels": F.array_join(F.sort_array(base_labels), ","),
        "labels": F.array_join(F.sort_array(F.array_union(base_labels, found)), ","),
        "n_detections": F.coalesce(F.col("_scan.scan.found.found"), F.lit(0)).cast("long"),
        "score": F.when(F.size(places) > 0, F.greatest(score, F.lit(0.7))).otherwise(score)}).drop("_scan")
