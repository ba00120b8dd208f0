import sys
from decimal import Decimal

import pytest

from crossfoot.functions import html
from crossfoot.functions.amounts import MONEY_TYPE, RATE_TYPE
from crossfoot.functions.parsing import clean_number, parse
from crossfoot.functions.text import WHITE_SPACE, display_name, normalise, strip_label
from tests.support import evaluate_expression

ZERO_WIDTH_NON_JOINER = "\N{ZERO WIDTH NON-JOINER}"


def check(spark, column_fn, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, column_fn, cases, "string")))
        == cases
    )


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )


def test_strip_label_removes_only_leading_and_trailing_whitespace(spark):
    padded = f"{WHITE_SPACE}a b{WHITE_SPACE}"
    unchanged = [
        f"USD{ZERO_WIDTH_NON_JOINER}",
        "\N{LATIN SMALL LETTER A WITH GRAVE}",
        "",
        None,
    ]
    check(
        spark,
        strip_label,
        {padded: "a b", "\tUSD\xa0": "USD", "  ": ""} | dict(zip(unchanged, unchanged)),
    )


def test_normalise_unifies_case_spacing_and_persian_arabic_variants(spark):
    persian = (
        f"\N{ARABIC LETTER KEHEH}{ZERO_WIDTH_NON_JOINER}\N{ARABIC LETTER FARSI YEH}"
    )
    check(
        spark,
        normalise,
        {
            " Iraqi\xa0Dinar": "iraqidinar",
            persian: "\N{ARABIC LETTER KAF}\N{ARABIC LETTER YEH}",
        },
    )


def test_display_name_uses_placeholder_for_null_or_empty(spark):
    check(spark, display_name, {None: "Null", "": "Null", " ": " ", "Alpha": "Alpha"})


def test_html_is_escaped_once(spark):
    check(
        spark,
        html.escape,
        {'<a href="x">&lt;\'': "&lt;a href=&quot;x&quot;&gt;&amp;lt;&#x27;"},
    )


def test_clean_number_returns_rounded_integer_or_null(spark):
    persian_twelve = (
        "\N{EXTENDED ARABIC-INDIC DIGIT ONE}\N{EXTENDED ARABIC-INDIC DIGIT TWO}"
    )
    valid_cases = {
        "1,234.5": 1234,
        "$ -7.5": -8,
        "1e5": 15,
        "(100)": 100,
        "5.": 5,
        "-.6": -1,
        f"{persian_twelve} rial": 12,
        "\N{MATHEMATICAL BOLD DIGIT NINE}": 9,
        "2.5" + "0" * 60: 2,
        "2.5" + "0" * 60 + "1": 3,
        "3.4" + "9" * 60: 3,
        "0" * 60 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.5": -(2**63),
    }
    invalid_inputs = [
        "1.2.3",
        "12-",
        "--1",
        "-",
        ".",
        "n/a",
        "",
        None,
        f"{2**63 - 1}.5",
        "9" * 60,
    ]
    check(spark, clean_number, valid_cases | dict.fromkeys(invalid_inputs))


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            "int",
            {"0" * 30 + "7": 7, "2147483647": 2**31 - 1},
            ["2147483648", "-1", "+1", " 1", "1\n", "1.0", "1/2"],
        ),
        (
            "bigint",
            {str(2**63 - 1): 2**63 - 1},
            [str(2**63), "\N{EXTENDED ARABIC-INDIC DIGIT ONE}"],
        ),
        (
            MONEY_TYPE,
            {"-0.0001": Decimal("-0.0001"), "9" * 18: 10**18 - 1},
            ["1.00001", "1.", ".5", "1e5", "9" * 19],
        ),
        (
            RATE_TYPE,
            {"2.5E-12": Decimal("3E-12"), "1e2": 100, ".5": Decimal("0.5")},
            ["1000", "n/a", "NaN", "1e999"],
        ),
    ],
)
def test_parse_returns_null_for_malformed_or_out_of_range_values(
    spark, data_type, fitting, misfits
):
    check(spark, lambda text: parse(text, data_type), fitting | dict.fromkeys(misfits))
