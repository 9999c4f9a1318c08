"""Stored organisation totals that follow changes of the entity dictionary.

The store holds the totals, in exact parts, together with the dictionary they were
counted with.  When another dictionary comes, only posts that hold a name which one of
the two lacks, or gives another type, can have other occurrences.  These posts alone
are searched again, with both dictionaries, and the totals are corrected by the
difference.  Since the store then holds the new dictionary, the same update finds
nothing to do when it is applied again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse import config, session
from orgpulse.operators.entities import EntityMatcher, mentions_of, typed_mentions, with_typed_names
from orgpulse.operators.exact_totals import PART_KEYS, exact_parts, totals_of_parts
from orgpulse.schemas import TOTALS_COLUMNS


def changed_names(old: DataFrame, new: DataFrame) -> DataFrame:
    """Names with a type that only one of two dictionaries gives them."""
    both = old.select("name", "type", F.lit(1).alias("side")).unionByName(
        new.select("name", "type", F.lit(2).alias("side")))
    return (both.groupBy("name", "type").agg(F.countDistinct("side").alias("sides"))
            .where("sides = 1").select("name").distinct())


def moved_occurrences(posts: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Organisation occurrences that only one dictionary gives: label, weight, entity, sign.

    `posts` are (id, text, label, weight).  The sign is 1 for what only the new
    dictionary gives and -1 for what only the old one gives.
    """
    # Names of any type count here, since a person's longer name takes the place of an organisation's.
    changed = EntityMatcher.from_table(changed_names(old, new).withColumn("type", F.lit(config.ORG_TYPE)))
    # The scores travel inside the id, so that occurrences needn't be joined with the posts again.
    affected = (with_typed_names(posts, changed, "text", "_changed").where(F.size("_changed") > 0)
                .select(F.struct("id", "label", "weight").alias("id"), "text").checkpoint())
    found = [typed_mentions(mentions_of(affected, EntityMatcher.from_table(names))).withColumn("sign", F.lit(sign))
             for names, sign in ((new, 1), (old, -1))]
    moved = found[0].unionByName(found[1]).groupBy("id", "pos", "entity").agg(F.sum("sign").cast("int").alias("sign"))
    return moved.where("sign != 0").select("id.label", "id.weight", "entity", "sign")


class CountedTotals:
    """Totals and their dictionary under `folder`, one version per update.

    A version counts once it is listed, which is the last step of writing it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _version(self) -> int:
        listed = session.read_if_written(self.spark, f"{self.folder}/versions")
        return 0 if listed is None else listed.agg(F.max("version")).first()[0]

    def _table(self, version: int, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/version={version}/{name}")

    def _write(self, version: int, dictionary: DataFrame, parts: DataFrame) -> None:
        dictionary.select("name", "type").write.mode("overwrite").parquet(f"{self.folder}/version={version}/dictionary")
        parts.write.mode("overwrite").parquet(f"{self.folder}/version={version}/parts")
        self.spark.range(version, version + 1).toDF("version").coalesce(1).write.mode("append").parquet(
            f"{self.folder}/versions")

    def count(self, posts: DataFrame, dictionary: DataFrame) -> None:
        """Starts the store with the totals of (id, text, label, weight) posts."""
        named = with_typed_names(posts, EntityMatcher.from_table(dictionary), "text", "orgs")
        self._write(self._version() + 1, dictionary, exact_parts(named.withColumn("sign", F.lit(1))))

    def read(self) -> DataFrame:
        """Totals of all organisations with occurrences."""
        return totals_of_parts(self._table(self._version(), "parts")).select(*TOTALS_COLUMNS)

    def update(self, posts: DataFrame, dictionary: DataFrame) -> DataFrame:
        """Corrects the totals of the same posts to `dictionary`; returns the organisations that moved.

        Columns: entity, gained and lost occurrences, and the new totals, which are 0
        for an organisation without occurrences.  Such organisations leave the store.
        """
        version = self._version()
        moved = moved_occurrences(posts, self._table(version, "dictionary"), dictionary).checkpoint()
        changes = exact_parts(moved.withColumn("orgs", F.array("entity")))
        parts = (self._table(version, "parts").unionByName(changes).groupBy(*PART_KEYS)
                 .agg(F.sum("mentions").cast("bigint").alias("mentions"),
                      F.sum("units").cast("decimal(38,0)").alias("units"))
                 .where("mentions != 0 OR units != 0"))
        self._write(version + 1, dictionary, parts)
        counts = moved.groupBy("entity").agg(F.count_if(F.col("sign") > 0).alias("gained"),
                                             F.count_if(F.col("sign") < 0).alias("lost"))
        totals = counts.join(self.read(), "entity", "left")
        return totals.select("entity", "gained", "lost", F.coalesce("mentions", F.lit(0)).alias("mentions"),
                             *[F.coalesce(label, F.lit(0.0)).alias(label) for label in config.LABELS])
