"""Search for words that differ by few edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_words(words: DataFrame, most_edits: int = 2) -> DataFrame:
    """Every pair of different words at most ``most_edits`` insertions, deletions or replacements apart.

    Returns ``word``, ``other`` (the alphabetically later one) and ``edits``. Two such words turn
    into one text when up to ``most_edits`` characters are left out of each, so only words that
    share such a text are compared. Their number grows with the length of a word to the power of
    ``most_edits``.
    """
    forms = "array(word)"
    for _ in range(most_edits):
        # Leaving out the character behind the last one keeps the form itself.
        left_out = "transform(sequence(0, length(form)), i -> concat(left(form, i), substr(form, i + 2)))"
        forms = f"array_distinct(flatten(transform({forms}, form -> {left_out})))"
    variants = words.select("word").where("word is not null").distinct().select("word", F.explode(F.expr(forms)).alias("variant"))
    pairs = variants.join(variants.withColumnRenamed("word", "other"), "variant").where("word < other")
    edits = F.levenshtein("word", "other", most_edits)
    return pairs.select("word", "other", edits.alias("edits")).where("edits >= 0").distinct()
