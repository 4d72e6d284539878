"""Column expressions for review length, word counts and tokenization.

Tokenization is defined as SQL strings so that saved models can embed the same logic.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    collate,
    concat,
    expr,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    substr,
    upper,
)

from starsift.functions.columns import ColumnOrName

# ASCII whitespace other than the space character, as SQL escapes.
_CONTROL_WHITESPACE = (r"\t", r"\n", r"\u000B", r"\u000C", r"\r")
# Characters to escape in SQL string literals. A dollar sign could trigger variable substitution.
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def review_length(text: ColumnOrName = "review_body") -> Column:
    """Return the text length in code points, or 0 for null."""
    return coalesce(length(text), lit(0))


def occurrences(text: ColumnOrName, ascii_character: str) -> Column:
    """Count occurrences of an ASCII character without decoding or splitting the text."""
    return octet_length(text) - octet_length(replace(text, lit(ascii_character)))


def word_count(text: ColumnOrName = "review_body") -> Column:
    """Return the word count used for training: spaces plus one, so empty tokens are counted."""
    return occurrences(text, " ") + 1


def nonblank_word_count(text: ColumnOrName = "review_body") -> Column:
    """Count non-empty words separated by Unicode whitespace, for profiles and scoring requests."""
    return coalesce(regexp_count(text, lit(r"(?U)\S+")), lit(0))


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` depends on each executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def capitalised(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    first_char = collate(upper(collate(left(text, lit(1)), "UNICODE")), "UTF8_BINARY")
    return concat(first_char, lower_case(substr(text, lit(2))))


def tokens_sql(column: str) -> str:
    """Build the SQL expression for ``tokens``."""
    trimmed = (
        f"nullif(trim(TRAILING ' {''.join(_CONTROL_WHITESPACE)}' FROM {column}), '')"
    )
    lowercased = f"lower({trimmed} COLLATE UNICODE) COLLATE UTF8_BINARY"
    # Most texts have no whitespace other than spaces, and splitting on a space skips the regex engine.
    has_control_chars = " OR ".join(
        f"contains({column}, '{char}')" for char in _CONTROL_WHITESPACE
    )
    return (
        rf"coalesce(split({lowercased}, if({has_control_chars}, '\\s', ' ')), array())"
    )


def not_in_sql(value: str, words: Sequence[str]) -> str:
    """Build a SQL predicate that checks ``value`` is not in ``words``."""
    literals = ", ".join(f"'{word.translate(_SQL_ESCAPES)}'" for word in words)
    return f"{value} NOT IN ({literals})" if words else "true"


def remove_stop_words_sql(tokens_expr: str, stop_words: Sequence[str]) -> str:
    """Build a SQL expression that removes stop words from the array ``tokens_expr``."""
    return f"filter({tokens_expr}, token -> {not_in_sql('token', stop_words)})"


def bigrams_sql(words_column: str) -> str:
    """Build the SQL expression for ``bigrams``."""
    next_words = f"slice({words_column}, 2, size({words_column}))"
    return f"transform({next_words}, (word, i) -> concat({words_column}[i], ' ', word))"


def tokens(column: str = "review_body") -> Column:
    """Lowercase the text and split it on each ASCII whitespace character.

    Like ``pyspark.ml``'s ``Tokenizer``, this keeps leading and interior empty tokens and drops
    trailing ones, but the result does not depend on the locale.
    """
    return expr(tokens_sql(column))


def tokenize_without_stop_words(
    stop_words: Sequence[str], column: str = "review_body"
) -> Column:
    """Tokenize the text and remove the lowercase ``stop_words``, keeping order and duplicates."""
    return expr(remove_stop_words_sql(tokens_sql(column), stop_words))


def words(column: str = "review_body") -> Column:
    """Return the non-empty tokens."""
    return array_remove(tokens(column), "")


def bigrams(words_column: str) -> Column:
    """Join each pair of adjacent words in an array with a space."""
    return expr(bigrams_sql(words_column))
