"""Pluggable model backends for sentiment labels and entity spans.

The built-in backends (the cue-word lexicon and the entity dictionary) run as
Spark expressions.  A neural model plugs in here instead: pass a picklable
factory that returns a batch callable,

* sentiment: ``model(list_of_texts) -> list of (negative, neutral, positive) scores``
* classes: ``model(list_of_texts) -> list of class names`` in any letter case
* entities:  ``model(list_of_texts) -> list of [(span_text, label), ...]``

The callable is built once per Python worker and fed Arrow batches of texts
(``spark.sql.execution.arrow.maxRecordsPerBatch``), in `batch_size` chunks.
Select the text column alone before calling, and filter posts first: Catalyst
cannot push work through a Python UDF.
"""

from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from orgpulse import config
from orgpulse.functions import model_udfs, rule_models
from orgpulse.functions.text import strip_ws

cloudpickle.register_pickle_by_value(model_udfs)
cloudpickle.register_pickle_by_value(rule_models)


def model_sentiment(text, factory, labels=config.LABELS, batch_size: int = 100) -> Column:
    """Struct of class probabilities (in `labels` order) and the most probable label.

    Ties go to the earlier label.  Labels are lower-cased names.
    """
    schema = ", ".join(f"{lab} double" for lab in labels) + ", label string"

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from model_udfs.label_batches(batches, factory, tuple(labels), batch_size)

    c = F.col(text) if isinstance(text, str) else text
    return run(c)


def model_label(text, factory, batch_size: int = 100) -> Column:
    """The class name that the model answers for each text, in lower case."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from model_udfs.class_batches(batches, factory, batch_size)

    return run(F.col(text) if isinstance(text, str) else text)


def model_spans(text, factory, batch_size: int = 32) -> Column:
    """Array of struct(text, label) spans found by the model in each text."""

    @F.pandas_udf("array<struct<text: string, label: string>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from model_udfs.span_batches(batches, factory, batch_size)

    c = F.col(text) if isinstance(text, str) else text
    return run(c)


def spans_of_type(spans, label: str = config.ORG_TYPE) -> Column:
    """Span texts of one label, stripped of outer white space, case kept."""
    s = F.col(spans) if isinstance(spans, str) else spans
    return F.transform(F.filter(s, lambda x: x["label"] == F.lit(label)), lambda x: strip_ws(x["text"]))
