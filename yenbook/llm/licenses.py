"""Detect licence statements with an ordered list of signature rules, using only Spark SQL functions.

Texts are tokenized into lower-case words, so punctuation, comment markers and line breaks are ignored. Each rule
has a keyword, and its regular expression runs only on the context window around that keyword. The cost is therefore
one set lookup per word, regardless of the number of rules. Overlaps are resolved in two passes: first suppress
detections contained in a longer one, then suppress remaining detections that overlap one from an earlier rule.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.text import ColumnOrName
from yenbook.llm.columns import (
    nested_literal,
    let,
    lower_ascii,
    with_struct_fields,
    extract_words,
)

LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum number of words a rule can match.
MAX_SIGNATURE_WORDS = 24

_KEYWORD_PATTERN = re.compile(r"<([^<>()=! ]+)>")
_RULE_TYPE = (
    "struct<rule:int,label:string,evidence:string,confidence:double,regex:string>"
)
_DETECTION_FIELDS = ("start", "end", "rule", "label", "evidence", "confidence")


class LicenseSignature(NamedTuple):
    """A detection rule whose pattern marks its keyword as ``<word>`` or ``<word|other>``.

    A rule without a label only suppresses other detections.
    """

    label: str | None
    evidence: str
    confidence: float
    pattern: str

    @property
    def keywords(self) -> list[str]:
        """The keywords that trigger this rule."""
        markers = _KEYWORD_PATTERN.findall(self.pattern)
        if len(markers) != 1:
            raise ValueError(f"a signature must mark one keyword: {self.pattern}")
        return markers[0].split("|")

    @property
    def regex(self) -> str:
        """The regex to match against space-separated words, with the keyword enclosed in angle brackets."""
        grouped = _KEYWORD_PATTERN.sub(r"<(?:\1)>", self.pattern)
        return f"(?<![^ ])(?:{grouped})(?![^ ])"


def load_default_signatures() -> list[LicenseSignature]:
    """Load the rules from ``license_signatures.txt`` in priority order."""
    signatures, evidence, confidence = [], "", ""
    for line in (
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            evidence, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            label, pattern = line.split(maxsplit=1)
            signatures.append(
                LicenseSignature(
                    None if label == "-" else label,
                    evidence,
                    float(confidence),
                    pattern,
                )
            )
    return signatures


def scan_licenses(
    docs: DataFrame,
    text: ColumnOrName = "text",
    signatures: Sequence[LicenseSignature] | None = None,
) -> DataFrame:
    """Scan each document's full text and add licence detection columns, in one pass without a shuffle.

    ``detections`` lists every match in text order, with its ``start`` and exclusive ``end`` (zero-based offsets into
    the ``n_words`` words), ``rule`` index, ``label``, ``evidence`` type, ``confidence`` and ``suppressed`` flag.
    ``licenses`` holds the sorted labels of the unsuppressed detections, and ``score`` is their highest confidence.

    Null and empty texts have no words, no detections and a score of 0. For equal spans, the earlier rule takes priority.
    Duplicate rows are preserved, empty input returns no rows, and existing columns with the four output names are
    overwritten.
    """
    signatures = load_default_signatures() if signatures is None else signatures

    def summarize_detections(words: Column, detections: Column) -> Column:
        active = F.filter(
            detections, lambda one: ~one["suppressed"] & one["label"].isNotNull()
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            detections.alias("detections"),
            F.array_sort(F.array_distinct(active["label"])).alias("licenses"),
            F.coalesce(F.array_max(active["confidence"]), F.lit(0.0)).alias("score"),
        )

    def scan_words(words: Column) -> Column:
        resolved = _suppress_overlaps(
            _suppress_overlaps(_match_signatures(words, signatures), _contains),
            _outranks,
        )
        return let(
            F.sort_array(F.flatten(resolved)),
            lambda detections: summarize_detections(words, detections),
        )

    return with_struct_fields(
        docs, let(extract_words(lower_ascii(text), LICENSE_WORD_PATTERN), scan_words)
    )


def _map_nearby_indices(
    items: Column, center: Column, radius: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each index within ``radius`` of ``center``. Unlike ``slice``, this avoids copying the whole array."""
    return F.transform(
        F.sequence(
            F.greatest(center - radius, F.lit(0)),
            F.least(center + radius, F.size(items) - 1),
        ),
        func,
    )


def _match_signatures(words: Column, signatures: Sequence[LicenseSignature]) -> Column:
    """Return an array of detections for each keyword occurrence where a rule matches, in text order."""
    rules_by_keyword = defaultdict(list)
    for rule_index, signature in enumerate(signatures):
        for keyword in signature.keywords:
            rules_by_keyword[keyword].append(
                {"rule": rule_index, "regex": signature.regex, **signature._asdict()}
            )
    rule_lookup = nested_literal(rules_by_keyword, f"map<string,array<{_RULE_TYPE}>>")

    def build_detection(rule: Column, pos: Column, matched_text: Column) -> Column:
        start = pos - F.regexp_count(
            F.substring_index(matched_text, "<", 1), F.lit(" ")
        )
        span = start.alias("start"), (
            start + F.regexp_count(matched_text, F.lit(" ")) + 1
        ).alias("end")
        rule_fields = (rule[name].alias(name) for name in _DETECTION_FIELDS[2:])
        return F.when(
            matched_text != "",
            F.struct(*span, *rule_fields, F.lit(False).alias("suppressed")),
        )

    def detect_at(pos: Column) -> Column:
        def format_word(index: Column) -> Column:
            word = F.get(words, index)
            return F.when(
                index == pos, F.concat(F.lit("<"), word, F.lit(">"))
            ).otherwise(word)

        def apply_rule(context: Column, rule: Column) -> Column:
            match = F.call_function("regexp_extract", context, rule["regex"], F.lit(0))
            return let(
                match, lambda matched_text: build_detection(rule, pos, matched_text)
            )

        rules = F.element_at(rule_lookup, F.get(words, pos))
        context = F.array_join(
            _map_nearby_indices(words, pos, MAX_SIGNATURE_WORDS - 1, format_word), " "
        )
        detections = let(
            context,
            lambda text: F.transform(rules, lambda rule: apply_rule(text, rule)),
        )
        return F.filter(detections, lambda one: one.isNotNull())

    positions = F.filter(
        F.transform(words, lambda word, pos: F.when(word.isin(*rules_by_keyword), pos)),
        lambda pos: pos.isNotNull(),
    )
    return F.filter(
        F.transform(positions, detect_at), lambda detections: F.size(detections) > 0
    )


def _contains(one: Column, other: Column) -> Column:
    is_longer = one["end"] - one["start"] > other["end"] - other["start"]
    return is_longer & (one["start"] <= other["start"]) & (other["end"] <= one["end"])


def _outranks(one: Column, other: Column) -> Column:
    return (
        (one["rule"] < other["rule"])
        & (one["start"] < other["end"])
        & (other["start"] < one["end"])
    )


def _suppress_overlaps(
    matches: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Flag each detection that an unsuppressed detection ``suppresses``.

    Only matches at nearby keywords can overlap, so this runs in linear time.
    """

    def flag_detection(one: Column, neighbors: Column) -> Column:
        is_suppressed = one["suppressed"] | F.exists(
            neighbors,
            lambda neighbor: ~neighbor["suppressed"] & suppresses(neighbor, one),
        )
        return F.struct(
            *(one[name].alias(name) for name in _DETECTION_FIELDS),
            is_suppressed.alias("suppressed"),
        )

    def flag_group(groups: Column, group: Column, pos: Column) -> Column:
        nearby = F.flatten(
            _map_nearby_indices(
                groups, pos, 2 * MAX_SIGNATURE_WORDS, lambda index: F.get(groups, index)
            )
        )
        return let(
            nearby,
            lambda neighbors: F.transform(
                group, lambda one: flag_detection(one, neighbors)
            ),
        )

    return let(
        matches,
        lambda groups: F.transform(
            groups, lambda group, pos: flag_group(groups, group, pos)
        ),
    )
