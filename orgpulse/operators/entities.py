"""Dictionary entity matching over post texts.

An occurrence is a substring equal to a dictionary name (exact case and
characters) that is neither preceded nor followed by a letter, digit or
underscore of any script.  Texts are scanned from the start: where names occur
the longest one is taken and the scan resumes after it; elsewhere it moves one
character on.  Every occurrence is one row per type of its name.

A dictionary of up to `config.MAX_COMPILED_NAMES` rows is read once on the Spark
driver and compiled into one Java regular expression shaped as
a trie, so each text position costs one character-class test plus a walk down
the trie.  Trie branches try longer continuations before ending a name, which
gives the leftmost-longest, non-overlapping scan with Java's matcher.  The
matching itself runs inside Spark's JVM, row by row, with no shuffle.  Larger
dictionaries are joined instead (see `operators.large_dictionary`).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgpulse import config
from orgpulse.functions.sql import ident, in_list
from orgpulse.functions.text import WORD_CHAR_CLASS, strip_ws
from orgpulse.operators.large_dictionary import LargeDictionary, names_with_type

# A name is neither preceded nor followed by a word character.  Java looks behind by
# whole characters only if the look-behind has one beyond 16 bits.
_BOUNDARIES = "(?<!" + WORD_CHAR_CLASS[:-1] + "\U0001D400])", "(?!" + WORD_CHAR_CLASS + ")"

_END = None
_GATHERED = 256


def _escape(ch: str) -> str:
    if ch.isascii() and ch.isalnum():
        return ch
    return "\\x{%x}" % ord(ch)


def trie_regex(names) -> str:
    """Regex matching any of `names` on word boundaries, longest name first."""
    root: dict = {}
    for name in names:
        if not name:
            continue
        node = root
        for ch in name:
            node = node.setdefault(ch, {})
        node[_END] = True
    if not root:
        return "(?!)"  # matches nothing
    boundary_before, boundary_after = _BOUNDARIES

    def emit(node: dict) -> str:
        alts = [_escape(ch) + emit(child)
                for ch, child in sorted((k, v) for k, v in node.items() if k is not _END)]
        if _END in node:
            alts.append(boundary_after)
        return alts[0] if len(alts) == 1 else "(?:" + "|".join(alts) + ")"

    firsts = "".join(_escape(ch) for ch in sorted(root))
    # Cheap first-character test, then the boundary before, then the trie.
    return "(?=[" + firsts + "])" + boundary_before + emit(root)


@dataclass(frozen=True)
class EntityMatcher:
    """Compiled dictionary: the trie regex plus the (name, type) pairs."""

    pattern: str
    types: tuple  # distinct (name, type) pairs

    @classmethod
    def from_table(cls, dictionary: DataFrame, limit: int = None) -> "EntityMatcher | LargeDictionary":
        """The matcher for a dictionary: compiled up to `limit` rows, joined beyond."""
        limit = config.MAX_COMPILED_NAMES if limit is None else limit
        rows = (dictionary.where(F.col("name").isNotNull() & (F.length("name") > 0)
                                 & F.col("type").isNotNull())
                .select("name", "type").limit(limit + 1).collect())
        if len(rows) > limit:
            return LargeDictionary(dictionary)
        pairs = tuple(sorted({(r.name, r.type) for r in rows}))
        return cls(trie_regex({n for n, _ in pairs}), pairs)

    def names_of_type(self, entity_type: str) -> list:
        return sorted({n for n, t in self.types if t == entity_type})

    def type_table(self, spark) -> DataFrame:
        """(name, type) pairs as a small DataFrame, for a broadcast join."""
        return spark.createDataFrame(list(self.types), "name string, type string")

    # ---- column expressions --------------------------------------------

    def names(self, text) -> Column:
        """Array of the matched names of a text, in text order."""
        t = F.col(text) if isinstance(text, str) else text
        return F.regexp_extract_all(t, F.lit(self.pattern), 0)

    def occurrences(self, text) -> Column:
        """Array of struct(pos, name): 0-based code-point offset and matched name."""
        return matches_of(text, F.lit(self.pattern))


def matches_of(text, pattern: Column) -> Column:
    """Array of struct(pos, name): 0-based code-point offset and name of every match of `pattern`."""
    t = F.col(text) if isinstance(text, str) else text
    # Each match is (gap before the name, name); the gap is possessive so
    # every text position is tried once.  The last piece holds the tail.
    scan = F.concat(F.lit("(?s)((?:(?!"), pattern, F.lit(").)*+)("), pattern, F.lit("|\\z)"))
    pieces = F.arrays_zip(F.regexp_extract_all(t, scan, 1).alias("gap"),
                          F.regexp_extract_all(t, scan, 2).alias("name"))

    # One pass adds up the lengths.  Appending copies an array, so
    # occurrences are gathered in short arrays that are joined at the end.
    def add(acc, piece):
        start = acc["length"] + F.length(piece["gap"])
        found = F.array(F.struct(start.alias("pos"), piece["name"].alias("name")))
        full = F.size(acc["open"]) >= _GATHERED
        return F.struct((start + F.length(piece["name"])).alias("length"),
                        F.when(full, F.concat(acc["done"], F.array(acc["open"])))
                        .otherwise(acc["done"]).alias("done"),
                        F.when(full, found).otherwise(F.concat(acc["open"], found)).alias("open"))

    none = F.array().cast("array<struct<pos:int,name:string>>")
    nothing = F.struct(F.lit(0).alias("length"),
                       F.array().cast("array<array<struct<pos:int,name:string>>>").alias("done"),
                       none.alias("open"))
    return F.aggregate(pieces, nothing, add, lambda acc: F.filter(
        F.flatten(F.concat(acc["done"], F.array(acc["open"]))), lambda o: o["name"] != F.lit("")))


def mentions_of(posts: DataFrame, matcher: EntityMatcher, text_col: str = "text") -> DataFrame:
    """Rows (id, pos, entity, type): every occurrence, once per type of its name."""
    if isinstance(matcher, LargeDictionary):
        found = matcher.with_patterns(posts.select("id", text_col), text_col, _BOUNDARIES)
        found = found.select("id", "_names", F.explode(matches_of(text_col, F.col("_pattern"))).alias("o"))
        own = F.filter("_names", lambda n: n["name"] == F.col("o.name"))
        return found.select("id", F.col("o.pos").alias("pos"), F.col("o.name").alias("entity"),
                            F.explode(own[0]["types"]).alias("type"))
    occ = (posts.select("id", F.explode(matcher.occurrences(text_col)).alias("o"))
           .select("id", F.col("o.pos").alias("pos"), F.col("o.name").alias("entity")))
    types = F.broadcast(matcher.type_table(posts.sparkSession).withColumnRenamed("name", "entity"))
    return occ.join(types, "entity").select("id", "pos", "entity", "type")


def typed_mentions(mentions: DataFrame, entity_type: str = config.ORG_TYPE) -> DataFrame:
    """Occurrences of one type, names stripped of outer white space, case kept."""
    return (mentions.where(F.col("type") == entity_type)
            .select("id", "pos", strip_ws("entity").alias("entity")))


def with_typed_names(df: DataFrame, matcher: EntityMatcher, text_col: str = "text",
                     out: str = "orgs", entity_type: str = config.ORG_TYPE) -> DataFrame:
    """Adds `out`: the text's occurrences whose name has `entity_type`, stripped, in order.

    The type test is an IN list over the dictionary's names (as SQL text),
    which Spark plans as a hash-set lookup (INSET): O(1) per occurrence.
    """
    if isinstance(matcher, LargeDictionary):
        if df.isStreaming:
            raise ValueError(f"streams find at most {config.MAX_COMPILED_NAMES} dictionary names; pass a recogniser")
        names = F.regexp_extract_all(F.col(text_col), F.col("_pattern"), 0)
        kept = names_with_type(names, F.col("_names"), entity_type)
        found = matcher.with_patterns(df, text_col, _BOUNDARIES)
        return (found.withColumn(out, F.coalesce(F.transform(kept, lambda n: strip_ws(n)), F.array().cast("array<string>")))
                .select(*df.columns, out))
    wanted = matcher.names_of_type(entity_type)
    raw = "_" + out + "_names"
    df = df.withColumn(raw, matcher.names(text_col))
    if not wanted:
        kept = F.array().cast("array<string>")
    elif len(wanted) < len({n for n, _ in matcher.types}):
        kept = F.expr(f"filter({ident(raw)}, n -> n IN {in_list(wanted)})")
    else:
        kept = F.col(raw)
    return df.withColumn(out, F.transform(kept, lambda n: strip_ws(n))).drop(raw)


def typed_name_mentions(posts: DataFrame, matcher: EntityMatcher, keep=("id",),
                        text_col: str = "text",
                        entity_type: str = config.ORG_TYPE) -> DataFrame:
    """One row per occurrence of a name of `entity_type`: the `keep` columns plus `entity`.

    Positions are not needed for totals, so this uses the single regex pass of
    `EntityMatcher.names`.  The entity is the name stripped of outer white
    space, case kept.
    """
    named = with_typed_names(posts.select(*keep, text_col), matcher, text_col, "_orgs", entity_type)
    return named.select(*keep, F.explode("_orgs").alias("entity"))
