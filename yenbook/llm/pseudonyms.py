"""Format-preserving pseudonymization of PII in text, using only Spark SQL functions.

Each validated value is replaced using a keyed permutation over all values of its format. A card number becomes
another number with a valid check digit, and a date becomes another valid date. Equal values get equal pseudonyms
in every document regardless of punctuation, and no mapping table is ever built or shuffled.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.text import null_to_empty
from yenbook.llm.columns import let, array_scan, with_struct_fields
from yenbook.llm.feistel import permute_fields
from yenbook.llm.personal_formats import STANDARD_FORMATS, PiiFormat

_REPLACEMENTS_TYPE = "array<struct<kind: string, value: string>>"


def pseudonymize(
    docs: DataFrame,
    secret: str,
    text_col: str = "text",
    formats: Sequence[PiiFormat] = STANDARD_FORMATS,
) -> DataFrame:
    """Replace PII in each document and add a ``pseudonyms`` column listing each new ``value`` and its ``kind``.

    Matching is attempted at every position. If valid values overlap, the leftmost is replaced. Matches that fail
    validation are left unchanged, as is all other text.

    Texts are processed in full; null and empty texts are unchanged and have no pseudonyms. Rows are independent, so
    duplicates are preserved and empty input produces empty output. An existing ``pseudonyms`` column is overwritten.

    Anyone with the secret can reverse the pseudonymization. A key derived from it appears in the query plan, so plans
    and event logs need the same protection as the secret.
    """
    return with_struct_fields(
        docs, _rewrite_text(text_col, secret, formats, "pseudonyms", inverse=False)
    )


def depseudonymize(
    docs: DataFrame,
    secret: str,
    text_col: str = "text",
    formats: Sequence[PiiFormat] = STANDARD_FORMATS,
) -> DataFrame:
    """Reverse ``pseudonymize`` and list the restored values in an ``originals`` column.

    A date whose pseudonym also matches an earlier format is parsed with that format: 3/5/2024 may be restored as
    03/05/2024. For a corpus of day-first dates, omit the month-first formats. Similarly, a grouped card number next to
    other digit groups is parsed incorrectly if its pseudonym happens to form a valid number with them.
    """
    return with_struct_fields(
        docs, _rewrite_text(text_col, secret, formats, "originals", inverse=True)
    )


def _build_search_pattern(formats: Sequence[PiiFormat]) -> str:
    """Combine all formats into one regex, sharing identical lookarounds between consecutive formats."""
    return "|".join(
        f"{before}(?:{'|'.join(dict.fromkeys(fmt.pattern for fmt in group))}){after}"
        for (before, after), group in groupby(
            formats, lambda fmt: (fmt.before, fmt.after)
        )
    )


def _rewrite_text(
    text_col: str,
    secret: str,
    formats: Sequence[PiiFormat],
    replacements_col: str,
    *,
    inverse: bool,
) -> Column:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = _build_search_pattern(formats)

    def rewrite_matches(matches: Column) -> Column:
        # Prepend a sentinel so that split keeps the leading segment when the text starts with a candidate.
        segments = F.split(F.concat(F.lit("\n"), text_col), f"(?={pattern})")
        rewritten = let(
            segments,
            lambda parts: _apply_replacements(
                parts,
                matches,
                lambda match: _compute_replacement(match, key, formats, inverse),
            ),
        )
        unchanged = F.struct(
            F.col(text_col).alias("text"),
            F.array().cast(_REPLACEMENTS_TYPE).alias("listing"),
        )
        return F.when(
            F.exists(matches, lambda match: match.isNotNull()), rewritten
        ).otherwise(unchanged)

    # A lookahead consumes no text, so an invalid candidate cannot hide a valid value that starts inside it.
    candidates = F.regexp_extract_all(
        null_to_empty(text_col), F.lit(f"(?=({pattern}))")
    )
    result = let(
        F.transform(candidates, lambda candidate: _parse_candidate(candidate, formats)),
        rewrite_matches,
    )
    return let(
        result,
        lambda output: F.struct(
            output["text"].alias(text_col), output["listing"].alias(replacements_col)
        ),
    )


def _parse_candidate(candidate: Column, formats: Sequence[PiiFormat]) -> Column:
    """Parse a candidate into ``format``, ``kind``, ``value`` and ``fields``, or return null if no format accepts it."""

    def parse_as(format_index: int, fmt: PiiFormat, value: Column) -> Column:
        metadata = (
            F.lit(format_index).alias("format"),
            F.lit(fmt.kind).alias("kind"),
            value.alias("value"),
        )
        fields = F.when(value.rlike(rf"\A(?:{fmt.pattern})\z"), fmt.read(value))
        return let(
            fields,
            lambda parsed: F.when(
                parsed.isNotNull(), F.struct(*metadata, parsed.alias("fields"))
            ),
        )

    attempts = []
    for format_index, fmt in enumerate(formats):
        if fmt.optional_end:
            attempts.append(
                let(
                    F.regexp_replace(candidate, rf"{fmt.optional_end}\z", ""),
                    partial(parse_as, format_index, fmt),
                )
            )
        attempts.append(parse_as(format_index, fmt, candidate))
    return F.coalesce(*attempts)


def _compute_replacement(
    match: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return the ``kind`` and replacement ``value`` for a valid match."""

    def format_value(numbers: Column) -> Column:
        original = match["value"]
        format_index = match["format"]
        return F.coalesce(
            *(
                F.when(format_index == index, fmt.write(original, numbers))
                for index, fmt in enumerate(formats)
            )
        )

    permuted = permute_fields(
        match["fields"], F.concat(F.lit(key), match["kind"]), inverse=inverse
    )
    return F.struct(
        match["kind"].alias("kind"), let(permuted, format_value).alias("value")
    )


def _apply_replacements(
    segments: Column, matches: Column, get_replacement: Callable[[Column], Column]
) -> Column:
    """Return the rewritten ``text`` and its replacements (``listing``), given text split at each candidate's start.

    Scanning left to right, a valid candidate is replaced unless it starts inside one that was already replaced. The
    only scan state is therefore the ``overlap``: how many characters from the next segment onward are already consumed.
    """
    lengths = F.transform(
        matches,
        lambda match, index: F.struct(
            F.length(match["value"]).alias("value"),
            F.length(F.get(segments, index + 1)).alias("piece"),
        ),
    )

    def update_overlap(overlap: Column, length: Column) -> Column:
        return F.greatest(
            F.when(overlap > 0, overlap).otherwise(length["value"]) - length["piece"],
            F.lit(0),
        )

    def build_edits(overlaps: Column) -> Column:
        def build_edit(match: Column, index: Column) -> Column:
            should_replace = (F.get(overlaps, index) == 0) & match.isNotNull()
            consumed_length = F.when(
                should_replace, F.length(match["value"])
            ).otherwise(F.get(overlaps, index))
            rest = F.substr(F.get(segments, index + 1), consumed_length + 1)
            return F.struct(
                F.when(should_replace, get_replacement(match)).alias("new"),
                rest.alias("rest"),
            )

        return F.transform(matches, build_edit)

    def assemble_result(edits: Column) -> Column:
        suffix = F.array_join(
            F.transform(
                edits, lambda edit: F.concat_ws("", edit["new"]["value"], edit["rest"])
            ),
            "",
        )
        text = F.concat(F.substr(F.get(segments, 0), F.lit(2)), suffix)
        return F.struct(
            text.alias("text"),
            F.filter(edits["new"], lambda replacement: replacement.isNotNull()).alias(
                "listing"
            ),
        )

    return let(
        let(
            let(lengths, lambda values: array_scan(values, F.lit(0), update_overlap)),
            build_edits,
        ),
        assemble_result,
    )
