import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions import numbers, text
from ledgerloom.functions.categories import by_category, only_for_categories
from ledgerloom.functions.sql import literal, is_in
from tests.helpers import make_df


def evaluate(spark, expr, data_type, values):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in values])
        .selectExpr(expr)
        .collect()
    ]


def test_normalise_text_only_changes_case_accents_and_outer_whitespace(spark):
    values = [None, "\t\xa0ação  çñ \N{IDEOGRAPHIC SPACE}", "Ýå"]
    assert evaluate(spark, text.normalise_text("x"), "string", values) == [
        "",
        "ACAO  CN",
        "ÝÅ",
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("aáãAÀcçÇoõ/.sß ", max_size=8), min_size=50, max_size=200
    )
)
def test_contains_any_phrase_matches_substring_search_on_normalised_text(spark, values):
    normalised_expr = text.normalise_text("x")
    search_expr = f"contains({normalised_expr}, 'AC') OR contains({normalised_expr}, 'S/ O') OR contains({normalised_expr}, '.S')"
    assert all(
        evaluate(
            spark,
            f"{text.contains_any_phrase('upper(x)', ['áç', 'S/ O', '.s'])} = ({search_expr})",
            "string",
            values,
        )
    )


def test_contains_any_phrase_supports_case_and_accent_insensitive_regex(spark):
    search_expr = text.contains_any_phrase(
        "upper(x)", [r"re:juros? s(obre|/)?\s+capital", r"re:^crédito\b", "JCP"]
    )
    matching = [
        "Juro sobre  capital",
        "os JUROS S/ CAPITAL",
        "\xa0Credito rural",
        "CRÉDITO",
        "jcp pago",
    ]
    non_matching = ["juros de capital", "sem crédito", "creditos", "", None]
    assert (
        evaluate(spark, search_expr, "string", matching + non_matching)
        == [True] * 5 + [False] * 5
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {"1": 1.0, "-1.50": -1.5, "+.5": 0.5, "7.": 7.0, "1E3": 1000.0, "2e-1": 0.2}
    invalid = [
        None,
        "",
        ".",
        "-",
        " 1",
        "1\n",
        "1d",
        "NaN",
        "inf",
        "1,5",
        "1e",
        "e5",
        "1-1",
        "1.2.3",
        "0x1p3",
        "1e999",
    ]
    parsed = evaluate(
        spark,
        numbers.finite_or_null(numbers.parse_double("x")),
        "string",
        [*valid, *invalid],
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]
    versions = [
        "007",
        "999999999",
        "1000000000",
        "+1",
        "1.0",
        " 1",
        "1 ",
        "",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    assert evaluate(spark, numbers.parse_int("x"), "string", versions) == [
        7,
        999999999,
        *[None] * 7,
    ]


def test_rounding_is_half_to_even_and_never_returns_negative_zero(spark):
    rounded = evaluate(
        spark, numbers.round_half_even("x", 2), "double", [0.125, 0.375, -0.001, None]
    )
    assert list(map(repr, rounded)) == ["0.12", "0.38", "0.0", "None"]


def test_division_guards(spark):
    values = [0.0, -2.0, 4.0, None]
    assert evaluate(spark, numbers.ratio("8D", "x"), "double", values) == [
        None,
        -4.0,
        2.0,
        None,
    ]
    assert evaluate(spark, numbers.positive_ratio("8D", "x"), "double", values) == [
        None,
        None,
        2.0,
        None,
    ]
    assert evaluate(spark, numbers.clamp("x", 0.0, 1.0), "double", values) == [
        0.0,
        0.0,
        1.0,
        None,
    ]
    assert evaluate(spark, numbers.percentage("1", "x"), "bigint", [0, 3]) == [
        0.0,
        33.3,
    ]


def test_sql_literals_round_trip(spark):
    values = ["it's", "back\\slash\\", "line\nbreak", 0.1, 1e300, 7]
    assert list(
        spark.sql(f"SELECT {', '.join(map(literal, values))}, {is_in('1', [])}").first()
    ) == [*values, False]


def test_category_expressions(spark):
    df = make_df(spark, "category string", [("BANK",), ("INSURER",)])
    result_df = df.selectExpr(
        only_for_categories(["BANK"], "1"), by_category({"INSURER": "2"}, "3")
    )
    assert list(map(tuple, result_df.collect())) == [(1, 3), (None, 2)]
