"""Text expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character except Unicode whitespace and the four ASCII separator control characters.
_NON_WHITESPACE_PATTERN = r"[^\p{IsWhite_Space}\x1C-\x1F]"
_WEB_HOST_PATTERN = r"(?i)\Ahttps?://(?:www\.)?([^/?#:]*)"


def has_content(text: Column) -> Column:
    """Check whether ``text`` contains a non-whitespace character. Null input returns null."""
    return text.rlike(_NON_WHITESPACE_PATTERN)


def is_null_or_empty(text: Column) -> Column:
    return text.isNull() | (text == "")


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase words, each a sequence of consecutive letters.

    Tokens are lowercased after extraction because lowercasing can expand a letter into a letter
    and a combining mark, which would split the token.
    """
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), lambda token: F.lower(token)
    )


def format_preview(
    source: Column | str, text: Column | str, max_length: int = 60
) -> Column:
    """Format a post for logging as '[source] truncated text'."""
    source_label = F.coalesce(source, F.lit("?"))
    return F.concat(
        F.lit("["), source_label, F.lit("] "), F.substring(text, 1, max_length)
    )


def extract_web_host(url: Column | str) -> Column:
    """Return the lowercase host without the port or 'www.', or null if the URL is not HTTP(S)."""
    return F.lower(F.nullif(F.regexp_extract(url, _WEB_HOST_PATTERN, 1), F.lit("")))


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Build a SQL string literal, also escaping ``$`` to prevent variable substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def sql_in(operand: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over string values, which Spark runs as a hash lookup.

    ``Column.isin`` produces the same plan but makes several JVM calls per value.
    """
    literals = ", ".join(map(sql_string, values))
    return f"{operand} IN ({literals})" if literals else "false"
