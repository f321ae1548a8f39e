"""License scans: Dice coefficient over word bigrams between passages and license templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.text import documents, let

#: Usual notices of public licenses: (license, text).
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License. You may obtain a copy of "
                   "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or (at your option) any later "
                "version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
                "2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "All rights reserved."),
)
#: Lowest Dice coefficient, in percent, at which a passage counts as a template's text.
LEAST = 80
#: Passages of more words are too long for any template at any coefficient from 0.5 up.
LONGEST = 3 * max(len(text.split()) for _, text in TEMPLATES) + 20


def bigrams(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words; case and punctuation don't count."""
    plain = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return let(plain, lambda w: F.when(F.size(w) <= LONGEST, F.zip_with(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))),
        F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.xxhash64(a, b))))


def best_template(pairs: Column, least: int) -> Column:
    """(dice, license) of the template closest to a passage's bigrams, or null.

    A coefficient of d needs sizes within d / (2 - d) of each other, so templates of other
    sizes are not compared.
    """
    def closeness(name: str, text: str) -> Column:
        known = bigrams(F.lit(text))
        near = ((F.size(pairs) * (200 - least) >= F.size(known) * least)
                & (F.size(known) * (200 - least) >= F.size(pairs) * least))
        dice = 2 * F.size(F.array_intersect(pairs, known)) / (F.size(pairs) + F.size(known))
        return F.when(near, F.struct(dice.alias("dice"), F.lit(name).alias("license")))

    best = F.greatest(*[closeness(*t) for t in TEMPLATES])
    return F.when(best["dice"] * 100 >= least, best)


def find_licenses(docs: DataFrame, text: str = "text", least: int = LEAST) -> DataFrame:
    """Add the license notices of every whole text.

    Each line and each paragraph is a passage. ``licenses`` lists the distinct (dice, license,
    passage) of matching passages, closest first; null, empty and other texts get an empty
    list. No row is dropped, and a column named ``licenses`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    passages = F.array_distinct(F.concat(F.split(whole, "\n"), F.split(whole, r"\n\s*\n")))

    def matched(passage: Column) -> Column:
        return let(bigrams(passage), lambda pairs: let(
            best_template(pairs, least), lambda best: F.when(best.isNotNull(), F.struct(
                best["dice"].alias("dice"), best["license"].alias("license"),
                passage.alias("passage")))))

    return docs.withColumn("licenses", F.sort_array(
        F.array_compact(F.transform(passages, matched)), asc=False))


def scan_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License notices in every document, to keep or clear text by its terms."""
    return find_licenses(documents(spark, base).select("doc_id", "text")).select(
        "doc_id", F.get("licenses", F.lit(0))["license"].alias("license"), "licenses")
