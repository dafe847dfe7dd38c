from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallydock.functions import file_names, name_weeks, numbers, periods, text
from tests.support.plain_intake import parse_week_from_name

RUN_DATE = date(2024, 8, 21)
WEEK_PARSERS = {
    "folder": name_weeks.folder_week,
    "basic_folder": name_weeks.basic_folder_week,
    "mail": name_weeks.mail_week,
    "basic_mail": name_weeks.basic_mail_week,
}

# Expected week IDs per file name, in WEEK_PARSERS order; None where the parser finds no week in the name.
EXPECTED_WEEKS = {
    "report_W7.csv": (20245207, 20245207, 20245207, 20245207),
    "SALES2024.csv": (20245220, 20245220, 20245220, 20245220),
    "Sales 12.csv": (None, 20245212, None, None),
    "ventes_SEM9.csv": (None, None, None, 20245209),
    "x_202428_202430.csv": (20245230, None, 20245230, None),
    "x_202352_202401.csv": (None, None, None, None),
    "x_202430.csv": (None, None, None, None),
    "x 01.07 au 07.07.csv": (20245227, None, 20245227, None),
    "x 01.07 au 31.06 07-15-24.csv": (None, None, 20245228, None),
    "x_07-15-24.csv": (20245228, None, 20245228, None),
    "x_01-02-24.csv": (20245200, None, 20245200, None),
    "x_2024-07-15.csv": (20245229, 20245229, 20245229, None),
    "x_20230715.csv": (20245228, 20245228, 20245228, 20245228),
    "x_20220715.csv": (None, None, 20245228, 20245228),
    "x_25072024.csv": (20245230, 20245230, None, None),
    "x_20240231-20240730.csv": (20245231, 20245231, 20245231, 20245231),
    "x_20241230.csv": (20255201, 20255201, 20255201, 20255201),
    "x_2024-12-30.csv": (20255201, 20255201, 20245201, None),
}


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    "function, cases",
    [
        (text.trimmed, {"\t\xa0a b\N{EM SPACE}\r\n": "a b", None: None}),
        (text.trimmed, {"\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}"}),
        (text.has_text, {"a": True, " \xa0": False, None: False}),
        (text.real_code, {"000": None, "": None, "0010": "0010", None: None}),
        (text.csv_field, {" a;b ": " a;b ", 'a"b': '"a""b"', "a\r": '"a\r"'}),
        (lambda value: text.normalize_spelling(value, {}), {"a": "a", None: None}),
        (file_names.clean_name, {"été (1)🎬.csv": "t (1).csv"}),
        (file_names.safe_name, {"été (1)/売上²🎬.csv": "été _1__売上²_.csv"}),
        (
            file_names.archive_kind,
            {"a.tar.gz": "tar.gz", "tar.gz": "gz", "a.ZIP": None, "a.zip\n": None},
        ),
        (
            file_names.escapes_folder,
            {"/a": True, "a/../b": True, "..": True, "a..b/..c": False},
        ),
        (
            numbers.parse_amount,
            {
                "-0.00005": Decimal("-0.0001"),
                "+007": 7,
                "1." + "4" * 60: Decimal("1.4444"),
                "9" * 13 + ".99995": 10**13,
            }
            | dict.fromkeys(["", "-", "1.", ".5", "1e3", "1\n", "٣", "1" * 14, None]),
        ),
        (
            numbers.parse_french_amount,
            {"1 234,50": 1234.5, "- 1.5": -1.5, "1\xa0234": None, "1.234,5": None},
        ),
        (
            numbers.parse_finite,
            {"1E-3": 0.001, "5.": 5.0}
            | dict.fromkeys(["NaN", "-1e999", "1d", "0x1", "Infinity"]),
        ),
        (
            periods.week_id_from_text,
            {"202433": 20245233}
            | dict.fromkeys(["20243", "2024333", "+20243", "002433", ""]),
        ),
        (
            periods.month_id_from_file_name,
            {"20241203_.CSV": 20241203, "20241200_a.csv": None, "19991203_a.csv": None},
        ),
    ],
)
def test_column_functions_return_expected_values(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


def test_formats_fixed_point_with_decimal_comma(spark):
    values = [0.125, -1234.5, 1.23456785e17, 1e-9, None]
    actual = apply_column_function(
        spark,
        lambda value: numbers.format_decimal_comma(
            numbers.format_fixed_point(value, 2)
        ),
        values,
        "double",
    )
    assert actual == ["0,13", "-1234,50", "123456785000000000,00", "0,00", None]


def test_weeks_since_release_treats_week_53_as_week_1_of_next_year(spark):
    elapsed_weeks = apply_column_function(
        spark,
        lambda week: periods.weeks_since_release(week, F.lit(20205251)),
        [20205253, 20215201],
        "int",
    )
    assert elapsed_weeks == [2, 2]


@settings(max_examples=3, deadline=None)
@given(
    st.lists(
        st.datetimes(
            datetime(1960, 1, 1), datetime(2100, 1, 1), timezones=st.just(UTC)
        ),
        min_size=50,
    )
)
def test_production_week_matches_between_python_and_spark(spark, timestamps):
    timestamps = [
        datetime(2025, 1, 2, tzinfo=UTC),
        datetime(2025, 1, 8, tzinfo=UTC),
        *timestamps,
    ]
    weeks = [periods.get_production_week(timestamp.date()) for timestamp in timestamps]
    assert weeks[:2] == [(2024, 52), (2025, 1)]
    assert apply_column_function(
        spark, periods.production_week_id, timestamps, "timestamp"
    ) == [int(f"{y}52{w:02}") for y, w in weeks]


def parse_weeks(spark, names):
    def apply_parsers(name):
        weeks = [parser(name, RUN_DATE) for parser in WEEK_PARSERS.values()]
        return F.transform(
            F.array(weeks),
            lambda week: F.struct(
                week.week_rule,
                week.week_no,
                name_weeks.build_week_prefix(week, RUN_DATE),
            ),
        )

    return apply_column_function(spark, apply_parsers, names)


def test_week_parsers_return_expected_week_ids(spark):
    actual = [
        tuple(
            None if rule in (None, "default") else int(prefix.removesuffix("__"))
            for rule, _, prefix in weeks
        )
        for weeks in parse_weeks(spark, EXPECTED_WEEKS)
    ]
    assert dict(zip(EXPECTED_WEEKS, actual)) == EXPECTED_WEEKS


@settings(max_examples=4, deadline=None)
@given(st.randoms(use_true_random=True))
def test_week_parsers_match_reference_on_random_names(spark, rng):
    tokens = "2024 2023 2019 0000 00 01 02 07 12 13 24 29 30 31 - - - - _ . W SEM x 9 ٣".split() + [
        " au ",
        "Sales ",
    ]
    names = ["".join(rng.choices(tokens, k=rng.randrange(3, 12))) for _ in range(5000)]
    assert parse_weeks(spark, names) == [
        [parse_week_from_name(name, style) for style in WEEK_PARSERS] for name in names
    ]
