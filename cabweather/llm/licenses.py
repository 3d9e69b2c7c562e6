"""Licences of files, from their own notices or the nearest folder above that has one.

Passages of a file are compared with known notices and whole licence texts of the
same length by the cosine of their TF-IDF vectors.  A file without a notice of its own takes the
licence of the licence file in its folder, or in the nearest folder above.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabweather.llm.tables import stored

# Notices as projects write them, with SPDX names.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                   "except in compliance with the License."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the "
                   "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either "
                   "express or implied. See the License for the specific language governing permissions and "
                   "limitations under the License."),
    *[(name, f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind} License as published by the Free Software Foundation; either version {version} of the License, "
             "or (at your option) any later version.")
      for name, kind, version in (
          ("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"),
          ("LGPL-2.1", "Lesser General Public", "2.1"), ("LGPL-3.0", "Lesser General Public", "3"),
          ("AGPL-3.0", "Affero General Public", "3"))],
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met. BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
SPEAKS = r"(?i)licen[cs]e|copyright|permission|redistribut|public domain|spdx"
SPEAKING_TERM = re.compile("licen[cs]e|copyright|permission|redistribut|domain|spdx")
IDENTIFIER = re.compile(r"(?i)spdx-license-identifier:[\s(]*([a-z0-9.-]+?)(?:-only|-or-later)?\+?(?=[\s)*/<\"']|$)")
NEGATIONS = {"not", "never", "isn", "aren", "wasn", "cannot"}     # just before or at the start of a notice
TERM = re.compile(r"(?:[^\W_]|\.(?=\d))+")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
LEAST_COSINE = 0.6         # of a passage with a notice
LEAST_TEXT_COSINE = 0.9    # with a whole licence text, as long English texts share their common words
TEXT_TERMS = 90            # terms from which a template counts as a whole text


def licence_texts() -> list[tuple[str, str]]:
    """Whole licence texts with their SPDX names."""
    folder = resources.files("cabweather.llm").joinpath("licence_texts")
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    # The Affero licence is the general one under its own name, but for one section.
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU General Public", "GNU Affero General Public", texts["GPL-3.0"])
    return sorted(texts.items())


class Templates:
    """Known notices and texts as term vectors.

    The weight of a term falls with the number of templates that have it, so a
    file's licence does not depend on the other files.
    """

    def __init__(self, known: list[tuple[str, str]]):
        terms = [TERM.findall(text.lower()) for _, text in known]
        self.names, self.lengths = [name for name, _ in known], [len(t) for t in terms]
        held = Counter(term for t in terms for term in set(t))
        self.ids = {term: i for i, term in enumerate(held)}
        # The last weight is that of terms no template has.
        self.squares = (1 + np.log((len(known) + 1) / np.array([*held.values(), 1.0]))) ** 2
        self.gains, self.norms = [], []
        for t in terms:
            tf = np.bincount([self.ids[term] for term in t], minlength=len(held) + 1)
            self.gains.append(tf * self.squares)
            self.norms.append(float(np.sqrt((tf * tf * self.squares).sum())))

    def best(self, text: str) -> tuple[bool, float, str] | None:
        """Whether a whole text matches, the cosine and the name of the best passage's licence.

        Whole texts go before notices, which they may quote from other licences.  An SPDX
        identifier of a known licence settles it.  "Not licensed under ..." is no notice.
        """
        named = {name.lower(): name for name in self.names}
        for identifier in IDENTIFIER.findall(text):
            if identifier.lower() in named:
                return False, 1.0, named[identifier.lower()]
        terms = TERM.findall(text.lower())
        own: dict[str, int] = {}
        # Equal terms have equal numbers; those no template has come after the known ones.
        numbers = np.array([self.ids[t] if t in self.ids else len(self.ids) + own.setdefault(t, len(own))
                            for t in terms], dtype=np.int64)
        known = np.minimum(numbers, len(self.ids))
        sums = lambda values: np.concatenate(([0.0], np.cumsum(values)))
        least_norms = sums(self.squares[known])
        speaking = sums([bool(SPEAKING_TERM.search(t)) for t in terms])
        found = []
        for name, length, gain, norm in zip(self.names, self.lengths, self.gains, self.norms, strict=True):
            size = min(length, len(terms))
            within = lambda total, size=size: total[size:] - total[:len(total) - size]
            products = within(sums(gain[known])) * (within(speaking) > 0)
            # A passage's norm is least when no term repeats, which bounds its cosine.
            bounds = products / norm / np.sqrt(np.maximum(within(least_norms), 1e-9))
            whole = length >= TEXT_TERMS
            best = LEAST_TEXT_COSINE if whole else LEAST_COSINE
            starts = np.flatnonzero(bounds >= best)
            if whole:
                # Neighbouring passages of this length hardly differ.
                starts = np.union1d(starts[starts % (length // 16) == 0], [np.argmax(products)])
            matched = False
            for start in starts[np.argsort(-bounds[starts], kind="stable")]:
                if bounds[start] < best:
                    break
                if not whole and NEGATIONS.intersection(terms[max(0, start - 2):start + 2]):
                    continue
                passage = numbers[start:start + size]
                ids, tf = np.unique(passage, return_counts=True)
                own_norm = np.sqrt((tf * tf * self.squares[np.minimum(ids, len(self.ids))]).sum())
                cosine = products[start] / norm / own_norm
                if cosine >= best:
                    best, matched = cosine, True
            if matched:
                found.append((not whole, -round(float(best), 6), name))
        if not found:
            return None
        notice, cosine, name = min(found)
        return not notice, -cosine, name


FOUND = pa.schema([("path", pa.string()), ("whole", pa.bool_()), ("cosine", pa.float64()), ("license", pa.string())])


def notices(files: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``path``, ``license`` and ``cosine`` of files (path, text) with a known notice or text.

    Of equal cosines the first name in the alphabet wins.
    """
    known = NOTICES + licence_texts() if known is None else known

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(known)
        for batch in batches:
            rows = []
            for path, text in zip(batch["path"], batch["text"], strict=True):
                best = templates.best(text.as_py())
                if best:
                    rows.append(dict(zip(FOUND.names, (path.as_py(), *best), strict=True)))
            yield pa.RecordBatch.from_pylist(rows, FOUND)

    found = files.where(F.col("text").rlike(SPEAKS)).select("path", "text").mapInArrow(
        compared, "path string, whole boolean, cosine double, license string")
    best = found.groupBy("path").agg(
        F.min(F.struct((~F.col("whole")).alias("notice"), (-F.col("cosine")).alias("c"), "license")).alias("best"))
    return best.select("path", "best.license", (-F.col("best.c")).alias("cosine"))


def file_licenses(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``cosine`` and ``licensed_by`` for every file (path, text).

    ``licensed_by`` is the file whose notice counts: itself, or a licence file in
    the nearest folder above.  All three are null where there is none.  Null texts
    have no notice, and a null path inherits nothing.
    """
    own = stored(notices(files.where("path is not null")), "file-notices")
    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    folders = (own.where(F.col("path").rlike(LICENCE_FILE))
               .groupBy(folder("path").alias("folder"))
               .agg(F.min(F.struct((-F.col("cosine")).alias("c"), "path", "license")).alias("by")))
    folders = stored(folders, "licence-folders")
    parts = F.split(folder("path"), "/")
    above = files.where("path is not null").select("path").distinct().select(
        "path", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)),
                                      lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("folder"))
    inherited = above.distinct().join(folders, "folder").groupBy("path").agg(
        F.max_by("by", F.length("folder")).alias("by"))
    return (files.select("path").join(own, "path", "left").join(inherited, "path", "left").select(
        "path", F.coalesce("license", "by.license").alias("license"),
        F.coalesce("cosine", -F.col("by.c")).alias("cosine"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("by.path")).alias("licensed_by")))
