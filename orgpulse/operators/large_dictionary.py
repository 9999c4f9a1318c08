"""Entity matching for dictionaries too large to compile into one expression.

A name's key is its first words, up to three, with what stands between them.  Names
end and begin at word boundaries, so wherever a name occurs, its key is a run of whole
words of the text.  The runs of all texts are joined with the keys, which gives each
text the few names that may occur in it.  These make a pattern for that text alone,
longest name first, and it is scanned like with a small dictionary.  Names without a
word are keyed by their first character.

Texts are told apart by their digest, so equal texts are looked up once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgpulse import config
from orgpulse.functions.text import WORD_CHAR_CLASS

KEY_WORDS = 3

_WORD_THEN_GAP = rf"({WORD_CHAR_CLASS}+)([^{WORD_CHAR_CLASS[1:]}*)"
_NO_WORD_CHAR = f"[^{WORD_CHAR_CLASS[1:]}"


def _runs(text: Column, longest_only: bool) -> Column:
    """Runs of one to KEY_WORDS words of a text, or only the longest one that it starts with."""
    words = F.regexp_extract_all(text, F.lit(_WORD_THEN_GAP), 1)
    gaps = F.regexp_extract_all(text, F.lit(_WORD_THEN_GAP), 2)

    def run(first: Column, n: int) -> Column:
        parts = [part for i in range(n) for part in (F.get(gaps, first + i - 1), F.get(words, first + i))]
        return F.concat(*parts[1:])  # NULL beyond the last word

    if longest_only:
        return F.coalesce(*[run(F.lit(0), n) for n in range(KEY_WORDS, 0, -1)])
    starts = F.sequence(F.lit(0), F.size(words) - 1)
    found = F.flatten(F.transform(starts, lambda i: F.array(*[run(i, n) for n in range(1, KEY_WORDS + 1)])))
    return F.when(F.size(words) > 0, F.array_compact(found)).otherwise(F.array().cast("array<string>"))


class LargeDictionary:
    """A dictionary (name, type) of any size, matched by a join."""

    def __init__(self, dictionary: DataFrame):
        self.names = (dictionary.where((F.length("name") > 0) & F.col("type").isNotNull())
                      .groupBy("name").agg(F.collect_set("type").alias("types")))

    def with_patterns(self, df: DataFrame, text: str, boundaries: tuple) -> DataFrame:
        """Adds `_pattern`, which matches the names in each row's text, and `_names` with their types."""
        digest = F.sha2(F.col(text), 256)
        keys = self.names.select("name", "types", F.coalesce(
            _runs(F.col("name"), True), F.substring("name", 1, 1)).alias("_key"))
        symbols = F.regexp_extract_all(F.col(text), F.lit(_NO_WORD_CHAR), 0)
        asked = df.select(digest.alias("_digest"), F.explode(F.array_distinct(
            F.concat(_runs(F.col(text), False), symbols))).alias("_key")).distinct()
        found = (asked.join(keys, "_key").groupBy("_digest")
                 .agg(F.collect_list(F.struct(F.length("name").alias("length"), "name", "types")).alias("_names")))
        quoted = F.transform(F.sort_array("_names", asc=False), lambda n: F.concat(
            F.lit(r"\Q"), F.replace(n["name"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
        before, after = boundaries
        pattern = F.concat(F.lit(f"{before}(?:"), F.array_join(quoted, "|"), F.lit(f"){after}"))
        patterns = found.select("_digest", pattern.alias("_pattern"), "_names")
        return (df.withColumn("_digest", digest).join(patterns, "_digest", "left").drop("_digest")
                .withColumn("_pattern", F.coalesce("_pattern", F.lit("(?!)"))))


def names_with_type(names: Column, typed: Column, entity_type: str = config.ORG_TYPE) -> Column:
    """The names that have a type, by the (name, types) list `typed`."""
    wanted = F.transform(F.filter(typed, lambda n: F.array_contains(n["types"], entity_type)), lambda n: n["name"])
    return F.filter(names, lambda n: F.array_contains(wanted, n))
