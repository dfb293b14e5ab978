"""Column expressions for cleaning and normalizing free text."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Every character with Unicode's White_Space property. By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace nulls with an empty string."""
    return F.coalesce(text, F.lit(""))


def match_or_empty(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches the regex, otherwise ``''``, which never parses as a number or date."""
    return F.regexp_extract(text, rf"\A(?:{pattern})\z", 0)


def map_values(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up the text in a small mapping, returning null for missing keys."""
    # Passing one string, which Spark constant-folds into a map, is much faster than passing a literal per item.
    pairs = "\n".join(f"{key}\t{value}" for key, value in mapping.items())
    return F.try_element_at(
        F.str_to_map(F.lit(pairs), F.lit("\n"), F.lit("\t")), to_column(text)
    )


def folded_name(text: ColumnOrName) -> Column:
    """Normalize a name's width, case and spacing: apply NFKC, lowercase it and remove whitespace."""

    @F.pandas_udf("string")
    def normalize_nfkc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC")

    return F.translate(F.lower(normalize_nfkc(text)), WHITE_SPACE, "")
