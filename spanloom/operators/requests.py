"""Parse W3C ``traceparent`` headers of client requests and measure their trace coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    conv,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    split,
    when,
)

from spanloom.functions.ids import span_id_from_hex, trace_id_from_hex
from spanloom.operators.skew import skew_aware_join

# Format: version-traceid-parentid-flags. Version ff and all-zero ids are invalid.
_TRACEPARENT = (
    r"\A(?!ff)[0-9a-f]{2}-(?!0{32})[0-9a-f]{32}-(?!0{16})[0-9a-f]{16}-[0-9a-f]{2}\z"
)

_CALLER_KEY = ["trace_id", "parent_span_id"]


def extract_trace_context(
    requests: DataFrame, header_col: str = "traceparent"
) -> DataFrame:
    """Parse the header into ``version``, ``trace_id``, ``parent_span_id`` and ``sampled`` columns.

    All four are null if the header is malformed. The two ids use the span log's format and form
    the join key to the request's first span.
    """
    fields = when(col(header_col).rlike(_TRACEPARENT), split(header_col, "-"))
    version, trace_hex, parent_hex, flags = (
        get("_fields", index) for index in range(4)
    )
    context_cols = {
        "version": version,
        "trace_id": trace_id_from_hex(trace_hex),
        "parent_span_id": span_id_from_hex(parent_hex),
        "sampled": conv(flags, 16, 10).cast("int").bitwiseAND(1) == 1,
    }
    return (
        requests.withColumn("_fields", fields).withColumns(context_cols).drop("_fields")
    )


def request_trace_coverage(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Count each client's requests: total, with a header, valid, sampled, traced and lost.

    A request is lost if it was sampled but has no logged span. A ``trace_count`` far below
    ``valid`` indicates that the client reuses trace ids.
    """
    distinct_requests = requests.select(
        "request_id", "client_name", "traceparent"
    ).distinct()
    traced_keys = log.select(*_CALLER_KEY, lit(True).alias("traced")).distinct()
    return (
        skew_aware_join(
            extract_trace_context(distinct_requests), traced_keys, _CALLER_KEY, "left"
        )
        .groupBy("client_name")
        .agg(
            count("*").alias("requests"),
            count("traceparent").alias("with_header"),
            count("trace_id").alias("valid"),
            count_if("sampled").alias("sampled"),
            count("traced").alias("traced"),
            expr("count_if(sampled AND traced IS NULL) AS lost"),
            count_distinct("trace_id").alias("trace_count"),
        )
    )
