from pyspark.sql import functions as F

from tests.builders import make_df, make_text_df
from tests.comparing import collect_column
from tonewatch.functions.text import (
    has_content,
    format_preview,
    sql_in,
    extract_web_host,
    words,
)


def test_has_content_matches_python_whitespace_definition():
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code <= 0xDFFF]
    whitespace_df = make_text_df(*characters).filter(~has_content(F.col("text")))
    assert collect_column(whitespace_df, "text") == [
        char for char in characters if char.isspace()
    ]


def test_words_extracts_lowercase_letter_sequences():
    actual = collect_column(
        make_text_df("It's NAÏVE_2go", "İyi", "42 !", None), words("text")
    )
    assert actual == [["it", "s", "naïve", "go"], ["İyi".lower()], [], None]


def test_format_preview_prefixes_source_and_truncates_by_code_point():
    posts = make_df(
        "n int, source string, text string", [(0, None, "😀" * 61), (1, "", "a")]
    )
    assert collect_column(posts, format_preview("source", "text")) == [
        "[?] " + "😀" * 60,
        "[] a",
    ]


def test_extract_web_host():
    host_by_url = {
        "HTTPS://WWW.News.Example:8080/a": "news.example",
        "http://www.www.a.example?x=1": "www.a.example",
        "http://a.example#top": "a.example",
        "http://www./a": None,
        "ftp://a.example": None,
        " http://a.example": None,
        None: None,
    }
    assert collect_column(make_text_df(*host_by_url), extract_web_host("text")) == list(
        host_by_url.values()
    )


def test_sql_in_prevents_sql_injection():
    values = ["it's", "a\\", "${env:HOME}", "') OR true --"]
    df = make_text_df(*values, "other")
    assert collect_column(df.filter(sql_in("text", values)), "text") == values
    assert df.filter(sql_in("text", [])).isEmpty()
