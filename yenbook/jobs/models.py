"""Jobs that train models on the ledger and store their predictions and evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from yenbook.operators import account_models, label_prediction
from yenbook.sources.books import Books, Replace

_log = logging.getLogger(__name__)


def propose_categories(books: Books, train_before: date) -> DataFrame:
    """Store and return ``category_proposals``. Write their accuracy on later, held-out entries to ``category_accuracy``."""
    ledger = books.read("ledger")
    predictions = _store(
        books,
        "category_proposals",
        label_prediction.predict_categories(ledger, train_before),
    )
    accuracy = label_prediction.prediction_accuracy(
        predictions, ledger, "category_id", "predicted_id", train_before
    )
    _store_and_log(books, "category_accuracy", accuracy)
    return predictions


def propose_segments(books: Books, train_before: date) -> DataFrame:
    """Store and return ``segment_proposals``. Write their accuracy on later, held-out entries to ``segment_accuracy``."""
    ledger = books.read("ledger")
    predictions = _store(
        books,
        "segment_proposals",
        label_prediction.predict_segments(ledger, train_before),
    )
    accuracy = label_prediction.prediction_accuracy(
        predictions, ledger, "segment", "predicted_segment", train_before
    )
    _store_and_log(books, "segment_accuracy", accuracy)
    return predictions


def forecast_spending(
    books: Books, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Store and return ``spending_forecast``. Write the model and naive baseline errors to ``forecast_errors``."""
    forecast = account_models.forecast_spending(
        books.read("ledger"), first_month, horizon_months
    )
    stored = _store(books, "spending_forecast", forecast)
    _store_and_log(books, "forecast_errors", account_models.forecast_errors(stored))
    return stored


def _store(books: Books, table_name: str, df: DataFrame) -> DataFrame:
    books.commit(**{table_name: Replace(df)})
    return books.read(table_name)


def _store_and_log(books: Books, table_name: str, metrics: DataFrame) -> None:
    _log.info("%s: %s", table_name, _store(books, table_name, metrics).first().asDict())
