import csv
import io
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wagecurve.functions import csv_text, labels, numbers

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, build_expr, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(build_expr(F.col("value"))).collect()]


def test_whole_number_parses_valid_formats_and_rejects_invalid_input(spark):
    cases = {
        "-12": -12,
        "+012": 12,
        " 1.0 ": 1,
        "950.0e1": 9500,
        "1500e-2": 15,
        "5.": 5,
        ".5e1": 5,
        "-0.0": 0,
        "0e999999999999": 0,
        "0" * 40 + "7": 7,
        "-9223372036854775808": -(2**63),
        "9.223372036854775807e18": 2**63 - 1,
    }
    invalid = [
        "9223372036854775808",
        "1." + "0" * 40 + "1",
        "1e999999999999",
        "1e-400",
        "1.5",
    ]
    invalid += ["", " ", ".", "e3", "1\n", "\t1", "NaN", "1d", "0x10", "١٢", None]
    cases |= dict.fromkeys(invalid)
    assert dict(zip(cases, evaluate(spark, numbers.whole_number, cases))) == cases


@HYPOTHESIS_SETTINGS
@given(st.randoms(use_true_random=True))
def test_whole_number_matches_decimal_reference(spark, rng):
    texts = [
        "".join(rng.choices("0001599.e+- ", k=rng.randint(1, 7))) for _ in range(2000)
    ]

    def parse_with_decimal(text: str) -> int | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        value = Decimal(text)
        return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None

    assert evaluate(spark, numbers.whole_number, texts) == list(
        map(parse_with_decimal, texts)
    )


@HYPOTHESIS_SETTINGS
@given(st.randoms(use_true_random=True))
def test_split_fields_matches_stdlib_csv_reader(spark, rng):
    records = [
        "".join(rng.choices('ab,,""" \\', k=rng.randint(1, 12))) for _ in range(2000)
    ]
    expected = [next(csv.reader([record])) for record in records]
    assert evaluate(spark, csv_text.split_fields, records) == expected


def test_split_fields_preserves_very_long_quoted_field(spark):
    field = 'x",\n' * 200_000
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow([1, field])
    assert evaluate(spark, csv_text.split_fields, [buffer.getvalue()]) == [["1", field]]
    assert evaluate(spark, csv_text.ends_inside_quotes, [buffer.getvalue()]) == [False]


def test_whole_year_rounds_half_to_even(spark):
    years = [2022.5, 2023.5, 2023.25, float("nan"), float("inf")]
    assert evaluate(spark, numbers.whole_year, years, "double") == [
        2022,
        2024,
        2023,
        None,
        None,
    ]


def test_differs_beyond_tolerance_handles_nulls_and_infinities(spark):
    inf = float("inf")
    cases = {
        (1.0, 1.0 + 1e-12): False,
        (1.0, 1.1): True,
        (None, None): False,
        (None, 0.0): True,
    }
    cases |= {(inf, inf): False, (inf, 1.0): True, (0.0, 0.0): False}
    actual = evaluate(
        spark,
        lambda pair: numbers.differs_beyond_tolerance(pair.a, pair.b, 1e-9),
        cases,
        "struct<a:double,b:double>",
    )
    assert actual == list(cases.values())


def test_equation_rounds_half_away_from_zero_and_avoids_negative_zero(spark):
    actual = evaluate(
        spark, lambda a: labels.equation(a, -a), [0.03125, -0.00001], "double"
    )
    assert actual == ["ln(S) = 0.0313t + -0.0313", "ln(S) = 0.0000t + 0.0000"]


def test_chart_file_name_preserves_spaces_only_in_location(spark):
    actual = evaluate(
        spark, lambda text: labels.chart_file_name(text, text, text), ["a b"]
    )
    assert actual == ["a b_a_b_a_b_log_salary_model.png"]
