"""Detection of periodic word runs, such as the repetition loops produced by text generators and broken crawlers.

A run is a maximal span in which words one period apart are identical. Runs of all periods are found at once
using Lyndon roots; see ``lyndon``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.llm.arrow_texts import (
    Words,
    binary_array,
    covered,
    flat_bytes,
    split_words,
    true_spans,
)
from yenbook.llm.columns import with_struct_fields
from yenbook.llm.lyndon import compute_runs
from yenbook.llm.workers import map_texts

_RUN_ANALYSIS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_runs(
    docs: DataFrame, text: str = "text", least_words: int = 6, least_periods: int = 4
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns, in a single pass with no shuffle.

    Words are split on ASCII whitespace, indexed from 0 and compared bytewise. Each run has a ``start``, a
    ``length`` and its smallest ``period``, and is reported if it spans at least ``least_words`` words and
    ``least_periods`` full periods. Runs may overlap or nest, and are sorted by start, then period. Collapsing
    removes every word after a run's first period, along with its preceding whitespace. Other text is unchanged.

    Texts are not truncated. Null and empty texts have no words or runs, and remain null or empty. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. Existing columns with
    one of the three output names are overwritten; all others pass through.
    """
    return with_struct_fields(
        docs, _analyze_runs(docs, text, least_words, least_periods)
    )


def collapse_runs(
    docs: DataFrame, text: str = "text", least_words: int = 6, least_periods: int = 4
) -> DataFrame:
    """Replace the text column with the ``collapsed`` output of ``find_runs``, leaving other columns unchanged."""
    return with_struct_fields(
        docs,
        F.struct(
            _analyze_runs(docs, text, least_words, least_periods)["collapsed"].alias(
                text
            )
        ),
    )


def _analyze_runs(
    docs: DataFrame, text: str, least_words: int, least_periods: int
) -> Column:
    if least_periods < 2:
        raise ValueError("a run has at least two periods")
    analyze_batch = partial(
        examine_texts, least_words=least_words, least_periods=least_periods
    )
    return map_texts(docs.sparkSession, text, analyze_batch, _RUN_ANALYSIS_SCHEMA)


def examine_texts(
    texts: pa.Array, least_words: int, least_periods: int
) -> pa.StructArray:
    """Compute the three output columns of ``find_runs`` for a batch of texts."""
    data, offsets = flat_bytes(texts)
    words = split_words(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    symbols, word_indices = _encode_words(words, least_words, least_periods)
    runs = compute_runs(symbols)
    positions, periods, lengths = runs[
        runs[:, 2] >= np.maximum(least_periods * runs[:, 1], least_words)
    ].T
    starts = word_indices[positions]
    run_offsets = np.searchsorted(starts, words.offsets)
    relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )
    collapsed = _remove_spans(
        data,
        offsets,
        words.ends[starts + periods - 1],
        words.ends[starts + lengths - 1],
    )
    columns = {
        "n_words": np.diff(words.offsets),
        "runs": pa.ListArray.from_arrays(run_offsets, run_structs),
        "collapsed": pc.if_else(texts.is_valid(), collapsed.cast(texts.type), None),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _encode_words(
    words: Words, least_words: int, least_periods: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode all texts as one zero-delimited symbol sequence, and return it with the word index at each position.

    Every word in a run recurs in each period, so words that are too infrequent within their text are also replaced
    by a zero delimiter. The same applies to spans between such words that are too short to contain a run.
    """
    doc_word_ids = (
        pa.array(words.owners * len(words.spellings) + words.numbers)
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts, ends = true_spans(
        np.bincount(doc_word_ids)[doc_word_ids] >= least_periods, words.offsets
    )
    starts, ends = (bounds[ends - starts >= least_words] for bounds in (starts, ends))
    candidates = np.flatnonzero(covered(starts, ends, len(doc_word_ids)))
    span_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return np.insert(
        words.numbers[candidates].astype(np.int64) + 1, span_offsets, 0
    ), np.insert(candidates, span_offsets, -1)


def _remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given byte ranges from the texts."""
    is_dropped = covered(starts, ends, len(data))
    return binary_array(
        data[~is_dropped],
        offsets - np.searchsorted(np.flatnonzero(is_dropped), offsets),
    )
