"""Counts for detecting low-quality text, computed as column expressions with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.llm.columns import text_or_empty

WORD = r"[^\x20\x09-\x0D]+"

# The regex character class for each count column.
_CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\x20\x09-\x0D\p{M}]",
}

_TRIGRAM_FIELDS = ("first", "second", "third")


def text_counts(docs: DataFrame, **passthrough: Column) -> DataFrame:
    """Return the `passthrough` columns and these counts, as longs, over each row's full ``text``.

    - ``n_words`` and ``word_chars``: words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``, ``n_capitals`` and ``n_non_letters``: word characters in each class.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    text, words = F.col("text"), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        **{
            name: _count_chars(text, char_class)
            for name, char_class in _CHARACTER_COUNTS.items()
        },
    }
    repeat_counts = {
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    # Compute each array in its own projection; otherwise Spark re-evaluates it for every reference.
    return (
        docs.select(*_alias_columns(passthrough), text_or_empty().alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD), 0))
        .select(
            *passthrough,
            text,
            *_alias_columns(counts),
            _sorted_trigrams(words).alias("windows"),
        )
        .withColumn("lines", lines)
        .select(*passthrough, *counts, *_alias_columns(repeat_counts))
        .withColumns(
            {name: F.col(name).cast("long") for name in (*counts, *repeat_counts)}
        )
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(
        F.concat_ws("", F.regexp_extract_all(text, F.lit(f"{char_class}+"), 0))
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their ``start``, sorted so that duplicates are adjacent."""
    num_trigrams = F.greatest(F.size(words) - len(_TRIGRAM_FIELDS) + 1, F.lit(1))
    shifted = (
        F.slice(words, i, num_trigrams).alias(name)
        for i, name in enumerate(_TRIGRAM_FIELDS, 1)
    )
    return F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), num_trigrams).alias("start"))
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        is_equal = i > 0
        # Compare the last word first, since adjacent sorted trigrams most often differ there.
        for name in reversed(_TRIGRAM_FIELDS):
            is_equal &= F.get(trigrams, i)[name] == F.get(trigrams, i - 1)[name]
        return is_equal

    def get_word_positions(i: Column) -> Column:
        starts = (F.get(trigrams, i - lag)["start"] for lag in (0, 1))
        return F.array(
            *(
                start + offset
                for start in starts
                for offset in range(len(_TRIGRAM_FIELDS))
            )
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(0), F.size(trigrams) - 1), equals_previous
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )
