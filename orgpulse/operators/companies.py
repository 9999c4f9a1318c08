"""Companies: organisation names that a listing ties together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgpulse.functions.text import strip_ws
from orgpulse.operators.components import connected_components
from orgpulse.operators.ranking import global_rank
from orgpulse.operators.report import filter_min_mentions, filter_nonzero_weight, with_advice
from orgpulse.schemas import TOTALS_COLUMNS


def same_name(name) -> Column:
    """What names have in common that differ only in case and outer white space."""
    return F.lower(strip_ws(name))


def company_of_names(listing: DataFrame) -> DataFrame:
    """(name, company) of every name and ticker that a chain of listing rows ties to another.

    Names are in the form of `same_name`, and the company is the smallest of them.
    Empty names and tickers tie nothing.
    """
    links = listing.select(same_name("entity").alias("name"), same_name("ticker").alias("ticker"))
    return connected_components(links.where("name != '' AND ticker != ''")).select(
        F.col("id").alias("name"), F.col("component").alias("company"))


def company_report(totals: DataFrame, listing: DataFrame) -> DataFrame:
    """The advice report per company: `totals` added up over all names that posts use for it.

    A company goes by its most mentioned name.  Filters and advice apply to the sums.
    """
    named = totals.withColumn("name", same_name("entity")).join(company_of_names(listing), "name", "left")
    most_mentioned = F.min_by("entity", F.struct(-F.col("mentions"), F.col("entity")))
    sums = named.groupBy(F.coalesce("company", "name").alias("_key")).agg(
        most_mentioned.alias("company"), F.array_sort(F.collect_list("entity")).alias("names"),
        *[F.sum(c).alias(c) for c in TOTALS_COLUMNS[1:]])
    advised = with_advice(filter_nonzero_weight(filter_min_mentions(sums)))
    return global_rank(advised, [F.desc("positive"), F.asc("company")]).select(
        "company", "names", *TOTALS_COLUMNS[1:], "advice", "rank")
