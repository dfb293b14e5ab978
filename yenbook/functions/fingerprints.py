"""Content hashes used to deduplicate incoming rows against the ledger."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yenbook.functions.numbers import number_text
from yenbook.functions.text import ColumnOrName

_DIGEST_BYTES = 16


def _hash_fields(*fields: ColumnOrName) -> Column:
    return F.md5(F.array_join(F.array(*fields), ":", null_replacement=""))


def statement_hash() -> Column:
    """Hash a statement row using its values as staged.

    The hash includes the file name but not ``category2``: correcting a category updates the entry in place,
    while renaming a file causes its rows to be loaded again.
    """
    return _hash_fields(
        "source_file",
        F.col("row_num").cast("string"),
        "trade_date",
        "account_name",
        "flow_type",
        "category_name",
        number_text("amount"),
        "currency",
        number_text("rate"),
        number_text("jpy_amount"),
        "content",
        "memo",
        "segment",
    )


def entry_hash() -> Column:
    """Hash a manual entry using its normalized fields and the exchange rate applied to it."""
    return _hash_fields(
        F.lit("manual"),
        F.col("trade_date").cast("string"),
        "account_name",
        "flow_type",
        "category_name",
        "category2_name",
        number_text("amount"),
        "currency",
        number_text("rate"),
        "content",
        "memo",
        "segment",
    )


def pack_hash(col_name: str) -> Column:
    """Convert a hex digest to binary, since hex compresses poorly in shuffles.

    Any other string is padded to be longer than a digest, so the two can be distinguished.
    """
    text, digest = F.col(col_name), F.unhex(col_name)
    is_digest = (F.octet_length(text) == 2 * _DIGEST_BYTES) & (
        F.lower(F.hex(digest)) == text
    )
    return F.when(is_digest, digest).otherwise(
        F.concat(F.lit(bytes(_DIGEST_BYTES + 1)), text.cast("binary"))
    )


def unpack_hash(col_name: str) -> Column:
    """Restore the original string encoded by ``pack_hash``."""
    unpadded_text = F.substr(col_name, F.lit(_DIGEST_BYTES + 2)).cast("string")
    return F.when(
        F.length(col_name) == _DIGEST_BYTES, F.lower(F.hex(col_name))
    ).otherwise(unpadded_text)
