"""Test the parser exhaustively against the reference grammar, since it relies on Spark's cast behavior.

All input lines are synthetic.
"""

from itertools import product

import numpy as np
import pyarrow as pa

from tests.brute_force import data
from tests.compare import collect_rows
from yearfit.sources.lines import LineFormat, parse_lines


def check_token_parsing(spark, tokens):
    lines = [line for token in tokens for line in (f"{token},1", f"1,{token}")]
    parsed_df = parse_lines(
        spark.createDataFrame(pa.table({"raw_line": lines})), LineFormat(width=1)
    )
    actual = {line: fields for line, *fields in collect_rows(parsed_df)}
    assert actual == {
        line: list(data.parse_line(line, width=1).values()) for line in lines
    }


def test_short_tokens_match_reference_parser(spark):
    check_token_parsing(
        spark,
        ["".join(t) for length in range(6) for t in product("01+-.e ", repeat=length)],
    )


def test_unexpected_characters_match_reference_parser(spark):
    chars = [*map(chr, range(256)), "\u2003", "\ufeff", "\uff11"]
    check_token_parsing(
        spark,
        [
            template.format(char)
            for char in chars
            for template in ("{}1", "1{}", "1{}1")
        ],
    )


def test_extreme_numbers_round_to_nearest_double(spark):
    rng = np.random.default_rng(0)
    tokens = [
        f"{rng.integers(10**17)}.{rng.integers(10**9)}E{exponent}"
        for exponent in range(-360, 310)
    ]
    tokens += [str(sign * 2**31 + offset) for sign in (1, -1) for offset in (-1, 0, 1)]
    tokens += [
        "1.7976931348623158e308",
        "1.7976931348623159e308",
        "1e99999999999999999999",
        "0e99999999999999999999",
    ]
    check_token_parsing(
        spark, [*tokens, "0" * 3000 + "7", " " * 200_000 + "7", "9007199254740993"]
    )
