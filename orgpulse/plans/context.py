"""Inputs shared by the jobs of one tables folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orgpulse.functions.sentiment import Lexicon
from orgpulse.operators.entities import EntityMatcher
from orgpulse.sources.tables import read_table


class Tables:
    """Lazy access to the tables of a folder and the compiled lookup tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    @cached_property
    def lexicon_rules(self) -> Lexicon:
        return Lexicon.from_table(read_table(self.spark, self.folder, "lexicon"))

    @cached_property
    def matcher(self) -> EntityMatcher:
        return EntityMatcher.from_table(read_table(self.spark, self.folder, "entity_dictionary"))
