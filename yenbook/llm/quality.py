"""Text quality scoring with a sparse rule ensemble over text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.text import ColumnOrName, null_to_empty
from yenbook.llm.columns import (
    let,
    pack_row,
    unpack_row,
    with_struct_fields,
    extract_words,
)
from yenbook.llm.rule_ensemble import RuleEnsemble, fit_rules
from yenbook.llm.samples import sample_labelled_texts
from yenbook.sources.scratch import materialize

DEFAULT_QUALITY_THRESHOLD = 0.5


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of language-agnostic features of the full text. All are 0 for null or empty text."""
    text = null_to_empty(text)

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def duplicate_ratio(items: Column) -> Column:
        return let(
            items,
            lambda arr: safe_ratio(
                F.size(arr) - F.size(F.array_distinct(arr)), F.size(arr)
            ),
        )

    def build_features(
        words: Column, lines: Column, marks: Column, characters: Column
    ) -> Column:
        def character_ratio(pattern: str) -> Column:
            return safe_ratio(F.regexp_count(marks, F.lit(pattern)), characters)

        def word_ratio(predicate) -> Column:
            return safe_ratio(F.size(F.filter(words, predicate)), F.size(words))

        trigrams = F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )
        features = {
            "words": F.size(words),
            "characters_per_word": safe_ratio(characters, F.size(words)),
            "words_per_line": safe_ratio(F.size(words), F.size(lines)),
            "capital_share": character_ratio(r"\p{Lu}"),
            "digit_share": character_ratio(r"\p{N}"),
            "stop_share": character_ratio("[.,。、]"),
            "symbol_share": character_ratio(r"[^\p{L}\p{N}.,。、]"),
            "short_word_share": word_ratio(lambda word: F.length(word).between(2, 3)),
            "lone_character_share": word_ratio(lambda word: F.length(word) == 1),
            "stutter_share": word_ratio(lambda word, i: word == F.get(words, i + 1)),
            "repeated_word_share": duplicate_ratio(
                F.transform(words, lambda word: F.xxhash64(word))
            ),
            "repeated_triple_share": duplicate_ratio(trigrams),
            "repeated_line_share": duplicate_ratio(lines),
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

    inputs = {
        "words": extract_words(text),
        "lines": F.array_remove(F.split(text, "\n"), ""),
        # Strip lowercase letters and whitespace first, so each character count scans much less text.
        "marks": F.regexp_replace(text, r"[\p{Ll}\s\p{Lo}\p{M}]+", ""),
        "characters": F.length(text),
    }
    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    return let(
        input_struct,
        lambda fields: build_features(**{name: fields[name] for name in inputs}),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    most_examples: int = 30_000,
    seed: int = 0,
) -> RuleEnsemble:
    """Train a model that predicts the ``label`` column of ``labels`` (1: good, 0: bad) from document text alone.

    At most ``most_examples`` labelled documents are sampled by key hash, so the model does not depend on input
    partitioning. Null keys, labels other than 0 or 1, and keys with conflicting labels are ignored, and rows are
    deduplicated. If there are no labels, every text scores 0.5.
    """
    labelled = sample_labelled_texts(
        docs, labels, label, key, text, most_examples, seed
    )
    examples = (
        with_struct_fields(labelled, text_statistics("text")).drop("text").distinct()
    )
    training_df = materialize(examples.orderBy(*examples.columns).limit(most_examples))
    return fit_rules(training_df.drop("key"), seed=seed)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text: ColumnOrName = "text"
) -> DataFrame:
    """Add a quality ``score`` between 0 and 1, in a single pass with no Python UDF or shuffle.

    Texts are not truncated, and null is scored as empty text. Identical texts get the same score, duplicate rows
    are preserved, and empty input gives empty output. An existing ``score`` column is overwritten.
    """
    return with_struct_fields(
        docs, F.struct(let(text_statistics(text), model.probability).alias("score"))
    )


def drop_low_quality_texts(
    docs: DataFrame,
    model: RuleEnsemble,
    text: str = "text",
    min_score: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep documents whose ``score_quality`` score is at least ``min_score``, leaving their columns unchanged."""
    return unpack_row(
        score_quality(pack_row(docs, text=F.col(text)), model).filter(
            F.col("score") >= min_score
        )
    )
