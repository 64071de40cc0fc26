"""Detect license notices and license texts anywhere in a document."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.batches import ALPHANUMERIC_TABLE, TextBuffer, make_text_udf
from loanbook.llm.documents import text_or_empty, with_derived_columns
from loanbook.llm.license_templates import LICENSE_TEMPLATES, Template
from loanbook.llm.templates import Automaton

MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
)
SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "matches": pa.list_(MATCH_TYPE), "share": pa.float64()}
)

PREFILTER_BITS = 16


class LicenseScanner:
    """Matches license templates, running each automaton only where a leading bigram occurs."""

    def __init__(self, templates: Sequence[Template]):
        self._by_opening: dict[int, list[tuple[Template, Automaton]]] = defaultdict(
            list
        )
        self._sieve = np.zeros(1 << PREFILTER_BITS, bool)
        for template in templates:
            automaton = Automaton(template.markup)
            leading_bigrams = TextBuffer(
                [b" ".join(bigram) for bigram in automaton.openings()]
            )
            _, bigram_hashes = leading_bigrams.words(ALPHANUMERIC_TABLE).grams(2)
            self._sieve[bigram_hashes >> 64 - PREFILTER_BITS] = True
            for bigram_hash in bigram_hashes.tolist():
                self._by_opening[bigram_hash].append((template, automaton))

    def scan(self, texts: TextBuffer) -> dict:
        """Return the `SCAN_RESULT_TYPE` fields for each text."""
        words = texts.words(ALPHANUMERIC_TABLE, lower=True)
        bigram_starts, bigram_hashes = words.grams(2)
        is_candidate = self._sieve[bigram_hashes >> 64 - PREFILTER_BITS]
        matches = [[] for _ in texts.items]
        is_matched = np.zeros(len(words.starts), bool)
        for bigram_start, bigram_hash in zip(
            bigram_starts[is_candidate].tolist(), bigram_hashes[is_candidate].tolist()
        ):
            for template, automaton in self._by_opening.get(bigram_hash, ()):
                doc_index = words.owners[bigram_start]
                remaining_words = (
                    words[i] for i in range(bigram_start, words.bounds[doc_index + 1])
                )
                if length := automaton.longest_match(remaining_words):
                    start = bigram_start - words.bounds[doc_index]
                    matches[doc_index].append(
                        (template.label, template.kind, start, length)
                    )
                    is_matched[bigram_start : bigram_start + length] = True
        matched_fraction = np.bincount(
            words.owners[is_matched], minlength=len(texts)
        ) / words.counts.clip(1)
        return {"n_words": words.counts, "matches": matches, "share": matched_fraction}


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = LICENSE_TEMPLATES
) -> DataFrame:
    """Add `n_words`, `license_matches`, sorted `licenses` and `license_share` without a shuffle.

    A match is the longest word sequence a template accepts from `start`, a zero-based word index.
    Matches may overlap. `license_share` is the fraction of words covered by any match.

    Null or empty text has no words, no matches and a share of 0; long texts are not truncated. Rows
    are scanned independently, so ids, ties and duplicates have no effect. Other columns pass through
    unless they share a name with an output column. Empty input produces empty output.
    """
    scan_udf = make_text_udf(
        docs.sparkSession, LicenseScanner(templates).scan, SCAN_RESULT_TYPE
    )
    return with_derived_columns(
        docs,
        scan_udf(text_or_empty()),
        lambda result: {
            "n_words": result.n_words,
            "license_matches": result.matches,
            "licenses": F.sort_array(F.array_distinct(result.matches.label)),
            "license_share": result.share,
        },
    )
