"""Get predictions by calling predictors on the executors or by parsing saved model replies."""

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    substring_index,
    transform,
    try_element_at,
)

from shelfscope.functions.binding import bind, make_struct
from shelfscope.functions.json_values import elements, object_at, parse_json, string_at
from shelfscope.functions.text import trim_whitespace
from shelfscope.operators.extraction.fetches import (
    filter_successful_fetches,
    explode_records,
)
from shelfscope.operators.imputation import predictors as predictors_module
from shelfscope.operators.imputation.predictors import Predictor, predict_in_batches
from shelfscope.schemas import to_ddl

BATCH_SIZE = 50
MAX_CALLERS = 8

_REQUEST_COLUMNS = ("target_field", "cache_key", "product_name")
_PREDICTION_COLUMNS = (*_REQUEST_COLUMNS, "predicted_value")
_PREDICTIONS_PER_ARROW_BATCH = 10_000


def predict_missing(
    misses: DataFrame,
    predictors: Sequence[Predictor],
    batch_size: int = BATCH_SIZE,
    max_concurrency: int = MAX_CALLERS,
) -> DataFrame:
    """Run the predictors on the output of ``cache_misses``, returning each predicted key with its ``predicted_value``.

    Calls are made from the executors, at most ``max_concurrency`` at a time. Spark may evaluate a plan more than once,
    so materialize the result before using it.
    """
    cloudpickle.register_pickle_by_value(predictors_module)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        predictions = predict_in_batches(rows, predictors, batch_size)
        while chunk := list(
            itertools.islice(predictions, _PREDICTIONS_PER_ARROW_BATCH)
        ):
            yield pa.record_batch(
                [pa.array(column, pa.string()) for column in zip(*chunk, strict=True)],
                _PREDICTION_COLUMNS,
            )

    requests = misses.select(*_REQUEST_COLUMNS).repartition(
        max_concurrency, "cache_key"
    )
    return requests.sortWithinPartitions("target_field").mapInArrow(
        predict_partition, to_ddl(dict.fromkeys(_PREDICTION_COLUMNS, "string"))
    )


def parse_model_replies(payloads: DataFrame) -> DataFrame:
    """Parse saved model replies into one row per prediction, plus one ``problem`` row per unparseable reply.

    A reply is a JSON array or an object whose first member is an array, optionally wrapped in a code fence.
    """

    def extract_predictions(reply: Column) -> Column:
        first_member = try_element_at(
            object_at(reply), get(json_object_keys("body"), 0)
        )
        return coalesce(elements(reply), elements(first_member))

    def parse_prediction(prediction: Column, index: Column) -> Column:
        values = {
            name: string_at(prediction, f"$.{name}")
            for name in ("input_key", "predicted_value")
        }
        return make_struct(answer_index=index, **values)

    json_body = regexp_replace(btrim(trim_whitespace("body"), lit("`")), r"\Ajson", "")
    predictions = transform(
        bind(parse_json("body"), extract_predictions), parse_prediction
    )
    valid_predictions = F.filter(
        predictions, lambda prediction: prediction["input_key"].isNotNull()
    )
    replies = filter_successful_fetches(payloads, "model_reply").withColumn(
        "body", json_body
    )
    return explode_records(replies, valid_predictions, "unreadable reply").select(
        "fetch_id",
        "record.answer_index",
        substring_index("url", "/", -1).alias("target_field"),
        "record.input_key",
        "record.predicted_value",
        "problem",
    )
