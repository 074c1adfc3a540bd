"""Tests for row-level expressions: IDs, headers, fingerprints, validation, filters and sampling."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from spanloom.functions import ids
from spanloom.functions.text import fingerprint
from spanloom.operators import app_spans, export, requests, sampling, search
from spanloom.plans.defaults import NOW
from tests.support.compare import normalize_rows
from tests.support.rows import app_span, make_df, span, trace

pytestmark = pytest.mark.in_parallel


def evaluate(spark, expression, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return [result for (result,) in normalize_rows(df.select(expression("value")))]


def test_exported_ids_are_padded_to_whole_bytes_or_sixteen_digits(spark):
    span_log = make_df(spark, "span_log", [span(n, n) for n in (0, 10, 256, 2**64 - 1)])
    short_ids = normalize_rows(export.export_spans(span_log).select("id", "parentId"))
    assert short_ids == [
        ("00", ""),
        ("0a", "0a"),
        ("0100", "0100"),
        ("f" * 16, "f" * 16),
    ]
    padded_ids = normalize_rows(
        export.export_spans(span_log, pad_ids=True).select("id", "parentId")
    )
    assert padded_ids[:2] == [("0" * 16, ""), ("0" * 15 + "a",) * 2]


def test_id_conversions_round_trip(spark):
    span_ids = [0, 1, 2**53 + 1, 2**63 - 1, 2**63, 2**64 - 1]
    converted_df = make_df(spark, "span_log", map(span, span_ids)).select(
        ids.span_id_from_hex(ids.span_id_to_hex("span_id")).alias("through_hex"),
        ids.span_id_from_key(ids.span_id_to_key("span_id")).alias("through_key"),
        ids.span_id_to_key("span_id").alias("key"),
        ids.trace_id_from_hex(ids.trace_id_to_hex("trace_id")).alias("trace"),
    )
    assert normalize_rows(converted_df) == [
        (n, n, n - 2**63, trace(1)) for n in span_ids
    ]


def test_fingerprints(spark):
    cases = {
        "SELECT a FROM t1 WHERE b IN (1, 22,3.5)": "select a from t1 where b in (?)",
        "SELECT a WHERE c='x''y'": "select a where c=?",
        "  Select\r\n\t2x, _3, é4, 'ÉÉ', É '": "select 2x, _3, é?, É '",
        "1,2, ": "?,",
        ",".join(["7"] * 30_000): "?",
        "": "",
    }
    assert evaluate(spark, fingerprint, list(cases)) == list(cases.values())


def test_extracts_trace_context_from_headers(spark):
    # Synthetic headers; all but the first two are deliberately malformed.
    valid = f"00-{1:032x}-{2**64 - 1:016x}-0b"
    malformed = [
        None,
        "",
        valid.upper(),
        f"{valid}\n",
        f" {valid}",
        f"ff{valid[2:]}",
        f"{valid}-00",
    ]
    malformed += [f"00-{0:032x}-{1:016x}-01", f"00-{1:032x}-{0:016x}-01"]
    headers = spark.createDataFrame(
        pa.table({"header": [valid, f"{valid[:-1]}a", *malformed]})
    )
    assert normalize_rows(
        requests.extract_trace_context(headers, "header").drop("header")
    ) == [
        ("00", trace(1), 2**64 - 1, True),
        ("00", trace(1), 2**64 - 1, False),
        *[(None,) * 4] * len(malformed),
    ]


def test_each_validation_rule_reports_its_rejection_reason(spark):
    # Synthetic spans with deliberately invalid fields.
    cases = {
        "null status_message": {"status_message": None},
        "null value in resource_attributes": {"resource_attributes": {"k": None}},
        "malformed trace_id": {"trace_id": "unset"},
        "malformed span_id": {"span_id": "0" * 16 + "\n"},
        "malformed parent_span_id": {"parent_span_id": "abc"},
        "negative duration_ns": {"duration_ns": -1},
        None: {"span_id": "ABCDEF0123456789", "service_name": "", "duration_ns": 0},
    }
    raw_df = make_df(
        spark, "app_spans", [app_span(1, **overrides) for overrides in cases.values()]
    )
    assert [
        row[0] for row in raw_df.select(app_spans.rejection_reason()).collect()
    ] == list(cases)


def test_end_time_is_floored_to_microseconds_and_can_cross_midnight(spark):
    row = app_span(
        1, started_at=datetime(2025, 3, 1, 23, 59, 59, 999_999), duration_ns=1999
    )
    records_df = app_spans.build_app_span_records(make_df(spark, "app_spans", [row]))
    assert normalize_rows(records_df.select("End", "finish_date")) == [
        (datetime(2025, 3, 2), date(2025, 3, 2))
    ]


@pytest.mark.parametrize(
    ("trace_ids", "expected"), [(None, 2), ([], 0), ([trace(1), "other"], 1)]
)
def test_search_distinguishes_none_from_empty_trace_ids(spark, trace_ids, expected):
    spans = make_df(
        spark,
        "app_spans",
        [app_span(1), app_span(2, trace_id=None), app_span(3, service="x")],
    )
    result_df = search.search_spans(
        spans, ["shop", "x"], NOW - timedelta(hours=1), NOW, trace_ids, ["x"]
    )
    assert result_df.count() == expected


def test_unset_filter_conditions_match_all_spans(spark):
    spans = make_df(
        spark,
        "app_spans",
        [
            app_span(1, resource_attributes={"k": "v"}),
            app_span(2, service=None, span_attributes=None),
        ],
    )

    def get_match_flags(**conditions) -> list[bool]:
        return [
            row.is_match for row in search.match_spans(spans, **conditions).collect()
        ]

    assert get_match_flags() == [True, True]
    assert (
        get_match_flags(service="shop")
        == get_match_flags(tags={"k": "v"})
        == [True, False]
    )
    assert get_match_flags(service="shop", name="serve", matches_only=True) == [True]


def test_samples_are_nested_subsets_of_complete_traces(spark):
    span_log = make_df(
        spark,
        "span_log",
        [span(n, in_trace=number) for number in range(400) for n in (1, 2, 3)],
    )

    def sample_trace_ids(probability: float) -> set[str]:
        span_counts = dict(
            sampling.sample_traces(span_log, probability)
            .groupBy("trace_id")
            .agg(count("*"))
            .collect()
        )
        assert set(span_counts.values()) <= {3}
        return set(span_counts)

    empty, quarter, half, full = map(sample_trace_ids, (0, 0.25, 0.5, 1))
    assert empty < quarter < half < full
    assert (len(empty), len(full)) == (0, 400) and 70 < len(quarter) < 130
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_traces(span_log, 25)
