from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, current_date, datediff, expr, lit

from notecast.functions import dates, frequencies, text


@pytest.fixture
def evaluate(spark):
    """Return a helper that checks a column function against an input-to-expected mapping."""

    def assert_cases(column_fn, data_type: str, cases: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        results = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_heading_date(evaluate):
    valid = ["June 07, 2021", "June 7, 2021", "JUNE 7, 2021", "june\xa07,\n\u3000 2021"]
    invalid = [
        *[
            "Jun 7, 2021",
            "June 7,2021",
            "June 7 2021",
            "June 7 , 2021",
            "June 007, 2021",
        ],
        *[
            " June 7, 2021",
            "June 7, 2021\n",
            "June 7, 21",
            "June 7, 20211",
            "June 7, 0000",
        ],
        *["February 29, 2021", "June 0, 2021", "June 31, 2021", "2021-06-07", "", None],
    ]
    edge_cases = {
        "February 29, 2020": date(2020, 2, 29),
        "October 10, 1582": date(1582, 10, 10),
    }
    cases = dict.fromkeys(valid, date(2021, 6, 7)) | dict.fromkeys(invalid) | edge_cases
    evaluate(dates.parse_heading_date, "string", cases)


def test_strip(evaluate):
    evaluate(
        text.strip,
        "string",
        {"\t a  b\r\n": "a  b", "\xa0a\u2003": "a", " ": "", None: None},
    )


def test_links_split_on_last_hash(evaluate):
    cases = {"a#b#c": ["a#b", "c"], "#": ["", ""], "é#ü": ["é", "ü"], "a": [None, None]}
    evaluate(
        lambda link: array(text.link_base_url(link), text.link_anchor(link)),
        "string",
        cases,
    )


def test_recode_type_requires_exact_match(evaluate):
    cases = {
        " release-fixed\twide": "Fix",
        "Release-Fixed": "Release-Fixed",
        " ": None,
        None: None,
    }
    evaluate(
        lambda c: text.recode_type(text.first_class(text.class_tokens(c))),
        "string",
        cases,
    )


def test_decode_message(evaluate):
    # The malformed payloads are synthetic test data.
    invalid_cases = dict.fromkeys(["/w==", "YQ", "Y Q==", "====", "YQ==YQ==", None])
    evaluate(
        text.decode_message,
        "string",
        {"c2Now7Zu": "schön", "YQ==": "a", "": ""} | invalid_cases,
    )


def test_add_fractional_days_has_microsecond_precision(evaluate):
    start = lit("2021-03-14 00:00:00").cast("timestamp_ntz")
    cases = {
        1 / 7: datetime(2021, 3, 14, 3, 25, 42, 857143),
        0.1: datetime(2021, 3, 14, 2, 24),
        -0.25: datetime(2021, 3, 13, 18),
    } | dict.fromkeys([float("nan"), float("-inf"), 36500.5, 1e300, None])
    evaluate(
        lambda days: dates.add_fractional_days(start, dates.valid_days_or_null(days)),
        "double",
        cases,
    )


def test_hour_start_and_chart_date_ignore_daylight_saving(evaluate):
    def format_hour_and_date(value):
        timestamp = value.cast("timestamp_ntz")
        return array(
            dates.hour_start(timestamp).cast("string"),
            dates.format_chart_date(timestamp),
        )

    evaluate(
        format_hour_and_date,
        "string",
        {"2021-03-14 02:59:59.999999": ["2021-03-14 02:00:00", "03/14/2021"]},
    )


def test_cutoff_defaults_to_seven_days_after_current_date(spark):
    assert (
        spark.range(1).select(datediff(dates.cutoff_date(), current_date())).first()[0]
        == 7
    )


def test_frequency_lower_bounds_are_inclusive(evaluate):
    cases = {
        6.5: "day",
        7.0: "week",
        27.5: "week",
        28.0: "month",
        89.0: "quarter",
        365.0: "year",
    }
    evaluate(lambda _: expr(frequencies.frequency_for("value")), "double", cases)
