"""Scalar expressions: tokenizer, list rendering, long codec, UTF-8 decoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.text import (
    append_if_absent,
    bytes_to_long,
    join_label,
    long_to_bytes,
    render_list,
    tokenize,
    utf8_text,
)
from keyedflow.plans.word_count import word_tokens

TOKEN_CASES = [
    ("a_value", ["a_value"]),
    ("Hello, hello WORLD!", ["hello", "hello", "world"]),
    (" lead", ["", "lead"]),
    ("trail. ", ["trail"]),
    ("", [""]),
    ("!!!", []),
    ("café olé", ["caf", "ol"]),
    ("don't", ["don", "t"]),
    ("¿qué?", ["", "qu"]),
    ("a_b", ["a_b"]),
    ("\tTab\nnew", ["", "tab", "new"]),
    ("İstanbul", ["i", "stanbul"]),
]


def python_tokens(text: str) -> list[str]:
    """Plain Python split: lower-case, split on non-word runs, drop trailing empties."""
    import re

    parts = re.split(r"[^A-Za-z0-9_]+", text.lower())
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("text,tokens", TOKEN_CASES)
def test_plain_split_agrees_with_cases(text, tokens):
    assert python_tokens(text) == tokens


def test_tokenize_golden_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "id int, text string")
    got = {r["id"]: r["tokens"] for r in df.select("id", tokenize("text").alias("tokens")).collect()}
    for i, (_, tokens) in enumerate(TOKEN_CASES):
        assert got[i] == tokens


def test_token_positions_and_null(spark):
    df = spark.createDataFrame([(1, " lead x"), (2, None), (3, "!!!"), (4, "")], "id int, text string")
    rows = sorted((r["id"], r["pos"], r["token"]) for r in word_tokens(df).collect())
    assert rows == [(1, 0, ""), (1, 1, "lead"), (1, 2, "x"), (4, 0, "")]


def test_render_list_and_label(spark):
    df = spark.createDataFrame([(["b", "a"], "L", "O")], "arr array<string>, l string, o string")
    row = df.select(render_list("arr").alias("r"), join_label("l", "o").alias("j")).first()
    assert row["r"] == "[b, a]"
    assert row["j"] == "L: O"


def test_long_codec_golden(spark):
    df = spark.createDataFrame([(0,), (258,), (-1,), (None,)], "n long")
    rows = df.select("n", F.hex(long_to_bytes("n")).alias("h"),
                     bytes_to_long(long_to_bytes("n")).alias("back")).collect()
    got = {r["n"]: (r["h"], r["back"]) for r in rows}
    assert got[0] == ("0000000000000000", 0)
    assert got[258] == ("0000000000000102", 258)
    assert got[-1] == ("FFFFFFFFFFFFFFFF", -1)
    assert got[None] == (None, None)


def test_utf8_decoding_matches_replacement_rule(spark):
    cases = [b"abc", b"\xff", b"a\xe2\x82b", b"\xf0\x9f\x98", b"\xed\xa0\x80x",
             b"\xef\xbb\xbfhi", b"\xc0\xafz", None]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    got = [r["t"] for r in df.select(utf8_text("b").alias("t")).collect()]
    assert got == [None if c is None else c.decode("utf-8", "replace") for c in cases]


def test_record_codec_round_trip(spark):
    from keyedflow.sources.topics import decode_records, encode_records
    df = spark.createDataFrame([("a", 258), ("", -1), (None, None)], "key string, value long")
    back = decode_records(encode_records(df, "long"), "long")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    text = spark.createDataFrame([("k", "caf\u00e9"), (None, None)], "key string, value string")
    assert sorted(map(tuple, decode_records(encode_records(text)).collect()), key=repr) == \
        sorted(map(tuple, text.collect()), key=repr)


def test_append_if_absent_keeps_order(spark):
    df = spark.createDataFrame([(["b", "a"], "a"), (["b", "a"], "c"), ([], "x")], "list array<string>, value string")
    got = df.select(append_if_absent(F.col("list"), F.col("value"))).collect()
    assert [r[0] for r in got] == [["b", "a"], ["b", "a", "c"], ["x"]]
