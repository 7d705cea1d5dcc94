"""Check that Python memory use during JSON parsing does not grow with a task's row count."""

import json
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from funnelhouse.functions.json_values import make_text_udf

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_udf_converts_batch_to_python_objects_in_slices(spark):
    words = [[f"word {n} {position}" for position in range(100)] for n in range(5000)]
    texts = pa.array([None, *map(json.dumps, words), None])
    parse_batch = make_text_udf(
        lambda text: text and json.loads(text), "array<string>"
    ).func
    assert parse_batch(texts[:0]).to_pylist() == []

    tracemalloc.start()
    parsed = parse_batch(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert parsed.to_pylist() == [None, *words, None]
    assert peak_bytes < texts.nbytes / 2


def test_arrow_batch_size_is_bounded_for_long_strings(spark):
    spark.conf.unset(BATCH_SETTING)
    texts_df = spark.range(0, 300, 1, 1).select(
        F.expr("rpad(id, 100000, 'x')").alias("text")
    )
    batch_bytes = F.arrow_udf(
        lambda batch: pa.repeat(batch.nbytes, len(batch)), "bigint"
    )
    sizes = texts_df.select(
        make_text_udf(len, "int")("text"), batch_bytes("text")
    ).collect()
    assert [length for length, _ in sizes] == [100_000] * 300
    assert max(num_bytes for _, num_bytes in sizes) < 9_000_000
