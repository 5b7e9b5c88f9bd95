"""Licence notices in texts, found by matching words against a suffix automaton.

One automaton holds all substrings of the known phrases and templates.  A text streams
through it word by word, which gives the longest known run of words that ends at each
word.  Phrases count where they stand whole; templates, which are edited and re-wrapped
in practice, count where long runs chain up to most of their words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from logweave.llm.tables import texts_of

# Wordings that name a licence outright.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_PHRASES = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2": "apache-2",
}
# Opening passages of licences and of the notices that they ask for.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the "
    "License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer",
}

# ASCII letters become lower case; all other ASCII characters but digits separate words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """The text's words: runs of ASCII letters, digits and characters outside ASCII."""
    return text.encode("utf-8").translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Span:
    """A notice: its label, first word, length in words, and the share of its wording found."""

    label: str
    first: int
    words: int
    share: float
    phrase: str | None


class LicenseAutomaton:
    """The generalised suffix automaton of ``phrases`` (text to label) and ``templates`` (label to text)."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str], min_run: int = 4, min_share: float = 0.7, max_gap: int = 12):
        self.min_run, self.min_share, self.max_gap = min_run, min_share, max_gap
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[list[tuple[int, int]]] = [[]]
        self.whole: list[list[tuple[int, str, str]]] = [[]]
        self.templates = [(label, words_of(text)) for label, text in templates.items()]
        for text, label in phrases.items():
            words = words_of(text)
            self.whole[self._add(words, None)].append((len(words), label, text))
        for i, (_, words) in enumerate(self.templates):
            self._add(words, i)
        # What holds for a run of words holds for every longer run that ends with it; places go the other way.
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for v in reversed(by_length):
            self.places[self.link[v]] += self.places[v]
        for v in by_length:
            self.whole[v] = self.whole[v] + self.whole[self.link[v]]

    def _state(self, length: int, follow: dict, link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.places.append([])
        self.whole.append([])
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, old: int) -> int:
        """A state for the runs of ``old`` that are no longer than those reached from ``at``."""
        if self.length[old] == self.length[at] + 1:
            return old
        new = self._state(self.length[at] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _add(self, words: list[bytes], template: int | None) -> int:
        last = 0
        for i, word in enumerate(words):
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
            else:
                new, at = self._state(self.length[last] + 1, {}, 0), last
                while at >= 0 and word not in self.next[at]:
                    self.next[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    self.link[new] = self._split(at, word, self.next[at][word])
                last = new
            if template is not None:
                self.places[last].append((template, i + 1))
        return last

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: ``end, length, state`` of the longest known run before each word ``end``."""
        follow, link, lengths, known = self.next, self.link, self.length, self.next[0]
        state = length = 0
        for i, word in enumerate(words):
            if word not in known:
                state = length = 0
                continue
            while word not in follow[state]:
                state = link[state]
                length = lengths[state]
            state = follow[state][word]
            length += 1
            yield i + 1, length, state

    def spans(self, words: list[bytes]) -> list[Span]:
        """All whole phrases and all sufficiently covered templates, in order of their ends."""
        found, matches, last = [], defaultdict(list), (0, 0, 0)
        for run in self.runs(words):
            end, length, state = run
            found += [Span(label, end - n, n, 1.0, phrase) for n, label, phrase in self.whole[state] if n <= length]
            if last[1] >= self.min_run and (end, length) != (last[0] + 1, last[1] + 1):
                self._keep(matches, last)
            last = run
        if last[1] >= self.min_run:
            self._keep(matches, last)
        for template, runs in matches.items():
            found += self._chain(template, runs)
        return found

    def _keep(self, matches: dict, run: tuple[int, int, int]) -> None:
        end, length, state = run
        for template, at in self.places[state]:
            matches[template].append((end - length, end, at - length, at))

    def _chain(self, template: int, runs: list[tuple[int, int, int, int]]) -> list[Span]:
        """Chain runs that follow each other in text and template; the best chain of each stretch counts."""
        label, wording = self.templates[template]
        chains: list[tuple[int, int, int, int]] = []
        stretches: list[tuple[int, int, int]] = []
        for first, end, t_first, t_end in runs:
            best = (end - first, first)
            chains = [c for c in chains if c[0] + self.max_gap >= first]
            for c_end, c_t_end, covered, c_first in chains:
                # Neighbouring runs may share words; those count once.
                shared = max(0, c_end - first, c_t_end - t_first)
                if c_end < end and c_t_end < t_end and shared < end - first:
                    best = max(best, (covered + end - first - shared, c_first))
            chains.append((end, t_end, *best))
            if stretches and best[1] < stretches[-1][1]:
                stretches[-1] = max(stretches[-1], (best[0], end, best[1]))
            else:
                stretches.append((best[0], end, best[1]))
        return [
            Span(label, first, end - first, covered / len(wording), None)
            for covered, end, first in stretches
            if covered >= self.min_share * len(wording)
        ]


def license_spans(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    templates: dict[str, str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence notices of every document: ``doc_id, n_words, notices``, one row per input row.

    ``notices`` lists ``label, first, words, share, phrase``: where a notice starts, its
    length in words, the share of the known wording that it holds, and the phrase if it is
    one (null for templates).  A null text counts as empty; it has no words and no notices.  Repeated
    rows are scanned once each, null ids stay null, and an empty table gives no rows.
    """
    phrases = PHRASES | MORE_PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    rows = texts_of(docs, id_col, text_col)
    notice = pa.struct([("label", pa.string()), ("first", pa.int64()), ("words", pa.int64()), ("share", pa.float64()), ("phrase", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenseAutomaton(phrases, templates)
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                counts.append(len(words))
                found.append([vars(s) for s in automaton.spans(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(notice))], ["doc_id", "n_words", "notices"]
            )

    return rows.mapInArrow(
        scan,
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "notices array<struct<label:string,first:long,words:long,share:double,phrase:string>>",
    )
