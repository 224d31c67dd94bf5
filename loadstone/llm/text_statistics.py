"""Document-level text statistics as Spark expressions, with cost roughly linear in text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from loadstone.llm.frames import WORD, let

SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts for a non-null text.

    The fields are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``,
    the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words in trigrams
    that occur more than once, including the first occurrence.
    """

    def compute_counts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            )
        )

    # Splitting on a single literal character is several times faster than regex-matching every word.
    return let(
        array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""),
        compute_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, sorting by hash so that only a few candidates are compared as text."""

    def build_trigram_key(third_word: Column, start: Column) -> Column:
        return shiftleft(
            F.hash(words[start], words[start + 1], third_word).cast("long"), 32
        ).bitwiseOR(start)

    def get_trigram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("window"), start.alias("start"))

    keys = transform(F.slice(words, 3, size(words)), build_trigram_key)
    candidates = transform(
        _items_with_duplicate_keys(keys, lambda key: shiftright(key, 32)), get_trigram
    )
    starts = _items_with_duplicate_keys(
        candidates, lambda candidate: candidate["window"]
    )["start"]
    return size(
        array_distinct(flatten(transform(starts, lambda i: array(i, i + 1, i + 2))))
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' leading sort key."""

    def filter_to_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: key(x).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return let(sort_array(items), filter_to_duplicates)
