"""License detection using conditional compression.

A text block that contains a license compresses better with that license as the dictionary. Each
candidate block is therefore compressed with every template as a raw zstandard dictionary, and the
templates are ranked by bytes saved. Compression is insensitive to small edits such as a changed
version or an added "not", so candidate templates are then verified with a word-level diff.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from difflib import Match, SequenceMatcher
from functools import cached_property
from itertools import pairwise
from typing import Any

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.llm.batches import decoded, map_slices, share
from tipsight.llm.columns import make_struct, utf8_bytes, with_struct_fields
from tipsight.llm.license_templates import (
    LICENSE_KEYWORDS,
    DECISIVE_WORDS,
    NEGATIONS,
    TEMPLATES,
    LicenseTemplate,
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "verdict": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int32(),
            "missing_words": pa.list_(pa.string()),
            "added_words": pa.list_(pa.string()),
        }
    )
)
# Matches alphanumeric tokens. A version number such as 2.0 is a single token.
_TOKEN_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_MAX_GAP = 12
_MIN_SAVINGS_RATIO = 0.25
_MAX_CHANGED_RATIO = 0.25
_MAX_CACHED_BLOCKS = 2048


@dataclass(frozen=True)
class _Alignment:
    """An alignment of a template to the word range [`first`, `end`)."""

    license: str
    saved_bytes: int
    first: int
    end: int
    missing: tuple[str, ...]
    added: tuple[str, ...]

    @property
    def merit(self) -> tuple[int, int]:
        """Ranking score: matched words minus differing words, with bytes saved as the tiebreaker."""
        return (
            self.end - self.first - 2 * len(self.added) - len(self.missing),
            self.saved_bytes,
        )


class LicenseScanner:
    """Finds license templates in text, ignoring case, punctuation and line breaks."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        keywords: Sequence[str] = LICENSE_KEYWORDS,
    ) -> None:
        self._cues = [keyword.lower() for keyword in keywords]
        self._licenses = [template.license for template in templates]
        self._wordings = [_split_words(template.wording) for template in templates]
        for template, words in zip(templates, self._wordings):
            if len(words) < 2 or not self._has_cue(" ".join(words)):
                raise ValueError(
                    f"A template of {template.license} needs two words and a cue"
                )
        self._pairs = {bigram for words in self._wordings for bigram in pairwise(words)}
        self._decisive = DECISIVE_WORDS.union(
            *(
                _split_words(name)
                for name in self._licenses
                if not name.startswith("LicenseRef-")
            )
        )
        self._memo: dict[tuple[str, ...], list[_Alignment]] = {}

    def scan(self, text: str) -> list[dict[str, Any]]:
        if not self._has_cue(text.lower()):
            return []
        tokens = list(_TOKEN_PATTERN.finditer(text))
        words = [token[0].lower() for token in tokens]
        hits = [
            replace(hit, first=start + hit.first, end=start + hit.end)
            for start, end in self._blocks(words)
            for hit in self._scan_block(tuple(words[start:end]))
        ]
        findings = []
        for hit in _remove_overlaps(hits, len(words)):
            # A negation just before a notice, in the same sentence, counts as part of the notice.
            preceding_text = text[
                tokens[max(hit.first - 2, 0)].start() : tokens[hit.first].start()
            ]
            negations = [
                w
                for w in _split_words(re.split(r"[.!?\n]", preceding_text)[-1])
                if w in NEGATIONS
            ]
            added = [*negations, *hit.added]
            findings.append(
                {
                    "license": hit.license,
                    "verdict": self._verdict(hit.missing, added),
                    "start": tokens[hit.first].start(),
                    "end": tokens[hit.end - 1].end(),
                    "saved_bytes": hit.saved_bytes,
                    "missing_words": list(hit.missing),
                    "added_words": added,
                }
            )
        return findings

    def rank(self, block: Sequence[str]) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) for each candidate template, largest savings first.

        A template is a candidate if it saves at least `_MIN_SAVINGS_RATIO` of the bytes it saves
        when compressing its own text.
        """
        data = " ".join(block).encode()
        baseline_compressor, template_compressors = self._compressors
        baseline_size = len(baseline_compressor.compress(data))
        candidates = [
            (saved_bytes, template_index)
            for template_index, (compressor, reference_savings) in enumerate(
                template_compressors
            )
            if (saved_bytes := baseline_size - len(compressor.compress(data)))
            >= _MIN_SAVINGS_RATIO * reference_savings
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    @cached_property
    def _compressors(self) -> tuple[Any, list[tuple[Any, int]]]:
        """A baseline compressor, and one per template paired with its savings on that template."""
        baseline_compressor = _build_compressor(None)
        template_compressors = []
        for words in self._wordings:
            data = " ".join(words).encode()
            compressor = _build_compressor(data)
            reference_savings = len(baseline_compressor.compress(data)) - len(
                compressor.compress(data)
            )
            template_compressors.append((compressor, reference_savings))
        return baseline_compressor, template_compressors

    def __getstate__(self) -> dict[str, Any]:
        return {
            name: value for name, value in vars(self).items() if name != "_compressors"
        }

    def _has_cue(self, lowercase_text: str) -> bool:
        return any(keyword in lowercase_text for keyword in self._cues)

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield word spans that contain a keyword and are dense in template bigrams.

        Long spans are split into sliding windows whose overlap is longer than any template.
        """
        spans: list[list[int]] = []
        for index, bigram in enumerate(pairwise(words)):
            if bigram in self._pairs:
                if not spans or index - spans[-1][1] > _MAX_GAP:
                    spans.append([index, index])
                spans[-1][1] = index + 2
        overlap = 2 * max(map(len, self._wordings), default=0)
        for start, end in spans:
            start = max(start - 1, 0)
            end = min(end + 2, len(words))
            if self._has_cue(" ".join(words[start:end])):
                for window_start in range(
                    start, max(end - overlap, start + 1), overlap
                ):
                    yield window_start, min(window_start + 2 * overlap, end)

    def _scan_block(self, block: tuple[str, ...]) -> list[_Alignment]:
        """Find the best-aligned candidate template, then repeat on the words on either side."""
        if block not in self._memo:
            if len(self._memo) >= _MAX_CACHED_BLOCKS:
                self._memo.clear()
            hits, pending_spans = [], [(0, len(block))]
            while pending_spans:
                start, end = pending_spans.pop()
                segment = block[start:end]
                candidates = (
                    self.rank(segment) if self._has_cue(" ".join(segment)) else []
                )
                alignments = filter(
                    None, (self._align(segment, *candidate) for candidate in candidates)
                )
                if best := max(alignments, key=lambda hit: hit.merit, default=None):
                    hits.append(
                        replace(best, first=start + best.first, end=start + best.end)
                    )
                    pending_spans += [(start, hits[-1].first), (hits[-1].end, end)]
            self._memo[block] = hits
        return self._memo[block]

    def _align(
        self, block: Sequence[str], saved_bytes: int, template_index: int
    ) -> _Alignment | None:
        """Diff a template against the block. Return None if too many template words are missing."""
        template_words = self._wordings[template_index]
        runs = _find_densest_runs(
            SequenceMatcher(None, template_words, block, False).get_matching_blocks()[
                :-1
            ]
        )
        matched_indices = {
            index for run in runs for index in range(run.a, run.a + run.size)
        }
        missing = tuple(
            word
            for index, word in enumerate(template_words)
            if index not in matched_indices
        )
        if len(missing) > _MAX_CHANGED_RATIO * len(template_words):
            return None
        added = tuple(
            w
            for left, right in pairwise(runs)
            for w in block[left.b + left.size : right.b]
        )
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        return _Alignment(
            self._licenses[template_index], saved_bytes, start, end, missing, added
        )

    def _verdict(self, missing: Sequence[str], added: Sequence[str]) -> str:
        # Ignore added integers: they are clause numbers, not versions.
        changes = [*missing, *(word for word in added if not word.isdigit())]
        if self._decisive.intersection(changes):
            return "conflicting"
        return "reworded" if changes else "exact"


def scan_licenses(
    docs_df: DataFrame, scanner: LicenseScanner | None = None, text_col: str = "text"
) -> DataFrame:
    """Scan each document's full text and add its `findings` and sorted, confirmed `licenses`.

    A finding has a `license`, zero-based `start` and `end` code point offsets, `saved_bytes`, and
    the `missing_words` and `added_words` relative to the template. Its `verdict` is `exact`,
    `reworded` or, if a name, version or negation differs, `conflicting`. Conflicting findings do
    not count towards `licenses`.

    Overlaps are resolved by closest match, then bytes saved, then template order. Null or empty
    text has no findings. Rows are scanned independently without a shuffle, and empty input
    produces empty output. Existing `findings` and `licenses` columns are overwritten; all other
    columns are preserved.
    """
    broadcast_scanner = share(docs_df.sparkSession, scanner or LicenseScanner())

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_scanner.value.scan(text) for text in decoded(texts)],
            _FINDINGS_TYPE,
        )

    scanned_df = with_struct_fields(
        docs_df,
        make_struct(
            findings=map_slices(utf8_bytes(text_col), scan_batch, _FINDINGS_TYPE)
        ),
    )
    confirmed = F.filter(
        "findings", lambda finding: finding["verdict"] != "conflicting"
    )
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_distinct(confirmed["license"]))
    )


def _split_words(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text.lower())


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    """Build a compressor that saves bytes only on matched text.

    A negative compression level stores literals uncompressed. Entropy coding would switch on and
    off depending on a short block's length, masking the savings from a short notice.
    """
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        -1, source_size=4096, min_match=4
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _find_densest_runs(runs: list[Match]) -> list[Match]:
    """Return the consecutive runs that maximize matched words minus a gap penalty."""
    best_runs, best_score, start, score = [], 0, 0, 0
    for index, run in enumerate(runs):
        if index:
            score -= (run.b - runs[index - 1].b - runs[index - 1].size) / 2
        if score < 0:
            start, score = index, 0
        score += run.size
        if score > best_score:
            best_runs = runs[start : index + 1]
            best_score = score
    return best_runs


def _remove_overlaps(hits: list[_Alignment], num_words: int) -> list[_Alignment]:
    covered, selected_hits = bytearray(num_words), []
    for hit in sorted(hits, key=lambda hit: hit.merit, reverse=True):
        if not any(covered[hit.first : hit.end]):
            covered[hit.first : hit.end] = b"\1" * (hit.end - hit.first)
            selected_hits.append(hit)
    return sorted(selected_hits, key=lambda hit: hit.first)
