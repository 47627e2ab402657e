"""Detect license notices using conditional compression.

A block of text that contains a template compresses much better with that template as a raw
Zstandard dictionary than without. Blocks around cue words are compressed with each template, the
templates are ranked by size reduction, and the best candidates are aligned with the block word by
word. A notice is reported only if the edit distance is small and the edits do not change its
meaning. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.llm.batches import Columns, computed_columns
from weftline.llm.corpus import Corpus
from weftline.llm.license_templates import (
    ARTICLES,
    CUE_WORDS,
    NEGATIONS,
    QUALIFIERS,
    SPDX_TAG,
    SPELLING_VARIANTS,
    TEMPLATES,
)

# Matches a dotted number, a license condition that may be spelled as two words, or a run of
# letters up to any version prefix "v". List item numbers are skipped.
_WORD_PATTERN = re.compile(
    r"^[ \t*#/]*\d+[.)][ \t]|(\d+(?:\.\d+)*"
    r"|share[ -]alike|non[ -]commercial|no[ -]deriv[a-z]+|[^\W\d_]+?(?=v\d)|[^\W\d_]+)",
    re.MULTILINE | re.IGNORECASE,
)

# Matches one identifier in an SPDX expression, along with the preceding colon or operator.
_SPDX_TERM_PATTERN = re.compile(
    r"(?:[ \t]*:|[ \t)]+(?P<operator>and|or|with)\b)[ \t(]*"
    r"(?P<name>[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?)",
    re.IGNORECASE,
)

# A notice is discarded if a negation precedes it within this many words in the same sentence.
NEGATION_WINDOW = 3

_NOTICES_SCHEMA = (
    "notices array<struct<license string, start int, stop int, reduction double, "
    "missing array<string>, added array<string>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    *,
    cue_words: Collection[str] = CUE_WORDS,
    min_reduction: float = 0.5,
    max_difference: float = 0.1,
) -> DataFrame:
    """Add each row's ``notices`` in text order, and their distinct ``licenses`` in sorted order.

    ``templates`` are ``(license, template_text)`` pairs. Case, punctuation, articles and line
    breaks are ignored. A notice has the ``license``, its ``start`` and ``stop`` character offsets,
    the words ``missing`` from or ``added`` to the template, and the ``reduction``: the bytes the
    template saves when compressing the block, as a fraction of the bytes it saves on itself. The
    SPDX tag is always included as a template, and produces one notice per license in its
    expression, including unknown licenses.

    A match must reach ``min_reduction`` and may differ from the template in at most a
    ``max_difference`` fraction of its words. Among overlapping notices, the one with the most
    matching words is kept, with ties broken by license name. Both arrays are empty for a null or
    empty text.
    """
    scanner_args = list(templates), frozenset(cue_words), min_reduction, max_difference
    for license, template_text in scanner_args[0]:
        if scanner_args[1].isdisjoint(_tokenize(template_text)[0]):
            raise ValueError(f"a template of {license} holds none of the cue words")
    cues = [
        *cue_words,
        *(variant for variant, word in SPELLING_VARIANTS.items() if word in cue_words),
    ]
    cue_pattern = (
        f"(?:^|[^a-z])(?:{'|'.join(sorted(map(re.escape, cues)))})v?(?:[^a-z]|$)"
    )

    def scan_batches(batches: Iterator[pa.StructArray]) -> Iterator[Columns]:
        scanner = LicenseScanner(*scanner_args)
        for batch in batches:
            texts = batch.field(0)
            notices = [[] for _ in range(len(texts))]
            has_cue = pc.match_substring_regex(texts, cue_pattern, ignore_case=True)
            for row in np.flatnonzero(has_cue.fill_null(False)):
                notices[row] = [
                    asdict(notice) for notice in scanner.scan(texts[row].as_py())
                ]
            yield {"notices": notices}

    corpus = Corpus(documents, keyed=False)
    scanned = corpus.rows.select(
        "*", computed_columns(scan_batches, _NOTICES_SCHEMA, F.make_valid_utf8("text"))
    )
    licenses = F.sort_array(F.array_distinct("notices.license"))
    return corpus.restore(scanned, licenses=licenses, notices=F.col("notices"))


@dataclass(frozen=True)
class Notice:
    """A verified match of a license template."""

    license: str
    start: int
    stop: int
    reduction: float
    missing: list[str]
    added: list[str]

    def merit(self) -> tuple:
        n_matching = self.stop - self.start - len(self.added) - len(self.missing)
        return -n_matching, self.license, self.start


def _tokenize(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the normalized words of ``text`` and their character spans."""
    matches = [match for match in _WORD_PATTERN.finditer(text) if match[1]]
    matches = [match for match in matches if match[1].lower() not in ARTICLES]
    words = [match[1].lower().replace(" ", "").replace("-", "") for match in matches]
    return [SPELLING_VARIANTS.get(word, word) for word in words], [
        match.span() for match in matches
    ]


class _Compressor:
    """Measures compressed sizes, optionally using the ``known`` words as a dictionary."""

    def __init__(self, known: Sequence[str] = ()):
        # With entropy coding of literals disabled, a match saves its length even in a short block.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4, hash_log=14
        )
        dictionary = zstandard.ZstdCompressionDict(
            self._framed(known), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._context = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def size(self, words: Sequence[str]) -> int:
        return len(self._context.compress(self._framed(words)))

    @staticmethod
    def _framed(words: Sequence[str]) -> bytes:
        """Encode and pad ``words``, as Zstandard leaves short inputs and trailing bytes uncompressed."""
        return f" {' '.join(words)} ".encode() + bytes(64)


class _Template:
    def __init__(self, license: str, template_text: str, baseline: _Compressor):
        self.license = license
        self.words, _ = _tokenize(template_text)
        self._compressor = _Compressor(self.words)
        self._own_saving = max(
            1, baseline.size(self.words) - self._compressor.size(self.words)
        )

    def reduction(self, block: Sequence[str], baseline_size: int) -> float:
        return (baseline_size - self._compressor.size(block)) / self._own_saving


class LicenseScanner:
    """Scans one text at a time for license notices; see ``scan_licenses``.

    Templates are grouped by *stride*, a power of two no shorter than their longest possible match.
    Blocks are sliding windows two strides long and one stride apart, so every notice is fully
    contained in at least one block.
    """

    def __init__(
        self,
        templates: Iterable[tuple[str, str]],
        cue_words: Collection[str],
        min_reduction: float,
        max_difference: float,
    ):
        self._cue_words = cue_words
        self._min_reduction = min_reduction
        self._max_difference = max_difference
        self._plain = _Compressor()
        self._by_stride: dict[int, list[_Template]] = {}
        self._names: dict[str, str] = {}
        for license, template_text in [*templates, (SPDX_TAG, SPDX_TAG)]:
            self._names[license.lower()] = license
            template = _Template(license, template_text, self._plain)
            max_length = max(int(len(template.words) * (1 + max_difference)), 8)
            self._by_stride.setdefault(2 ** max_length.bit_length(), []).append(
                template
            )

    def scan(self, text: str) -> list[Notice]:
        words, spans = _tokenize(text)
        covered = np.zeros(len(words), dtype=bool)
        notices = []
        for notice in sorted(self._all_notices(words), key=Notice.merit):
            if not covered[notice.start : notice.stop].any():
                covered[notice.start : notice.stop] = True
                start = spans[notice.start][0]
                stop = spans[notice.stop - 1][1]
                preceding_text = text[
                    spans[max(notice.start - NEGATION_WINDOW, 0)][0] : start
                ]
                if notice.license == SPDX_TAG:
                    notices += self._identified(
                        replace(notice, start=start, stop=stop), text
                    )
                elif NEGATIONS.isdisjoint(
                    _tokenize(re.split("[.!?;]", preceding_text)[-1])[0]
                ):
                    notices.append(replace(notice, start=start, stop=stop))
        return sorted(notices, key=lambda notice: notice.start)

    def _identified(self, tag: Notice, text: str) -> Iterator[Notice]:
        """Yield a notice per license in the SPDX expression, skipping ``WITH`` exceptions.

        Each notice spans from the start of ``tag`` to the end of its license identifier.
        """
        stop = tag.stop
        while term := _SPDX_TERM_PATTERN.match(text, stop):
            if (term["operator"] is None) != (stop == tag.stop):
                return
            name, stop = term["name"], term.end()
            if (term["operator"] or "").lower() != "with":
                yield replace(
                    tag, license=self._names.get(name.lower(), name), stop=stop
                )

    def _all_notices(self, words: list[str]) -> Iterator[Notice]:
        """Yield the verified matches in all blocks, with ``start`` and ``stop`` as word offsets."""
        cue_indices = [
            index for index, word in enumerate(words) if word in self._cue_words
        ]
        for stride, templates in self._by_stride.items():
            offsets = {
                max(cue // stride - lookback, 0) * stride
                for cue in cue_indices
                for lookback in (0, 1)
            }
            for offset in sorted(offsets):
                block = words[offset : offset + 2 * stride]
                baseline_size = self._plain.size(block)
                candidates = [
                    (template.reduction(block, baseline_size), template)
                    for template in templates
                ]
                for reduction, template in sorted(
                    candidates, key=lambda candidate: -candidate[0]
                ):
                    if reduction < self._min_reduction:
                        break
                    yield from self._confirm(template, reduction, list(block), offset)

    def _confirm(
        self, template: _Template, reduction: float, block: list[str], offset: int
    ) -> Iterator[Notice]:
        """Yield each valid match of ``template``, masking aligned spans in ``block`` in place."""
        while True:
            n_edits, start, stop, missing, added = _align(template.words, block)
            if start == stop or n_edits > self._max_difference * len(template.words):
                return
            if not any(map(_changes_meaning, [*missing, *added])):
                span = offset + start, offset + stop
                yield Notice(template.license, *span, reduction, missing, added)
            block[start:stop] = [""] * (stop - start)


def _changes_meaning(word: str) -> bool:
    return word in NEGATIONS or word in QUALIFIERS or not word.isalpha()


def _align(
    template_words: list[str], block: list[str]
) -> tuple[int, int, int, list[str], list[str]]:
    """Find the span of ``block`` closest to ``template_words`` by edit distance (Sellers, 1980).

    Returns the word-level edit distance, the span's start and stop, and its missing and added words.
    """
    mismatches = np.array(template_words, dtype=object)[:, None] != np.array(
        block, dtype=object
    )
    positions = np.arange(len(block) + 1)
    distances = np.zeros((len(template_words) + 1, len(block) + 1), dtype=int)
    for row, previous_row in enumerate(distances[:-1]):
        costs = np.append(
            row + 1,
            np.minimum(previous_row[:-1] + mismatches[row], previous_row[1:] + 1),
        )
        distances[row + 1] = np.minimum.accumulate(costs - positions) + positions

    row = len(template_words)
    stop = int(distances[-1].argmin())
    start, missing, added = stop, [], []
    while row:
        distance = distances[row, start]
        if (
            start
            and distance
            == distances[row - 1, start - 1] + mismatches[row - 1, start - 1]
        ):
            row, start = row - 1, start - 1
            if mismatches[row, start]:
                missing.append(template_words[row])
                added.append(block[start])
        elif distance == distances[row - 1, start] + 1:
            row -= 1
            missing.append(template_words[row])
        else:
            start -= 1
            added.append(block[start])
    return int(distances[-1, stop]), start, stop, missing[::-1], added[::-1]
