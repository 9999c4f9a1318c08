"""Report operators: filters, advice, ranking, text rendering, listing joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgpulse import config
from orgpulse.functions.advice import advice_text, investment_advice, ratios
from orgpulse.functions.text import strip_ws
from orgpulse.operators.ranking import global_rank
from orgpulse.schemas import TOTALS_COLUMNS

BANNER = "========== ACCUMULATED REPORT (ALL BATCHES) WITH WEIGHTING =========="
EMPTY_LINE = "No companies with >= 10 comments yet."


def filter_min_mentions(totals: DataFrame, min_mentions: int = config.MIN_MENTIONS) -> DataFrame:
    return totals.where(F.col("mentions") >= F.lit(min_mentions))


def filter_nonzero_weight(totals: DataFrame) -> DataFrame:
    """Drop rows whose three sums are all exactly 0.0."""
    z = F.lit(0.0)
    return totals.where((F.col("negative") != z) | (F.col("neutral") != z)
                        | (F.col("positive") != z))


def rank_order(*partition: str) -> Window:
    """Positive sum descending, ties by entity in code-point (binary) order."""
    w = Window.orderBy(F.desc("positive"), F.asc("entity"))
    return w.partitionBy(*partition) if partition else w


def rank_by_positive(totals: DataFrame, *partition: str) -> DataFrame:
    """Adds rank = 1..n by positive descending, entity ascending.

    Without `partition` the ranking is global and distributed
    (`ranking.global_rank`).  Within `partition` a window ranks each group;
    a group holds one row per organisation of that group.
    """
    if not partition:
        return global_rank(totals, [F.desc("positive"), F.asc("entity")])
    return totals.withColumn("rank", F.row_number().over(rank_order(*partition)))


def with_ratios(totals: DataFrame) -> DataFrame:
    r = ratios()
    return totals.select("entity", r["total"].alias("total"),
                         r["positive_ratio"].alias("positive_ratio"),
                         r["negative_ratio"].alias("negative_ratio"))


def with_advice(totals: DataFrame, margin: float = config.ADVICE_MARGIN,
                min_mentions: int = config.MIN_MENTIONS) -> DataFrame:
    return totals.withColumn("advice", investment_advice(margin=margin, min_mentions=min_mentions))


def build_report(totals: DataFrame, *partition: str, min_mentions: int = config.MIN_MENTIONS,
                 margin: float = config.ADVICE_MARGIN) -> DataFrame:
    """Filters, advice and rank of the sentiment report (within `partition` if given)."""
    kept = filter_nonzero_weight(filter_min_mentions(totals, min_mentions))
    advised = with_advice(kept, margin, min_mentions)
    ranked = rank_by_positive(advised, *partition)
    return ranked.select(*TOTALS_COLUMNS, "advice", "rank", *partition)


def _fmt(c: str) -> Column:
    return F.format_string("%.6f", F.col(c))


def render_lines(report: DataFrame) -> DataFrame:
    """The text report as (line_no, line): banner, then five lines per row in rank order."""
    spark = report.sparkSession
    sums = F.concat(F.lit("  Weighted Sentiment counts: {'negative': "), _fmt("negative"),
                    F.lit(", 'neutral': "), _fmt("neutral"),
                    F.lit(", 'positive': "), _fmt("positive"), F.lit("}"))
    block = F.array(F.concat(F.lit("Company: "), F.col("entity")),
                    F.concat(F.lit("  Comment numbers: "), F.col("mentions").cast("string")),
                    sums,
                    F.concat(F.lit("  Investment Advice: "), advice_text("advice")),
                    F.lit(""))
    body = (report.select("rank", F.posexplode(block).alias("k", "line"))
            .select(((F.col("rank") - 1) * 5 + F.col("k") + 3).cast("int").alias("line_no"),
                    "line"))
    header = spark.createDataFrame([(1, ""), (2, BANNER)], "line_no int, line string")
    lines = header.unionByName(body)
    if report.isEmpty():
        fallback = spark.createDataFrame([(3, EMPTY_LINE), (4, "")], "line_no int, line string")
        lines = lines.unionByName(fallback)
    return lines


def listed_names(listing: DataFrame) -> DataFrame:
    """Listing names stripped of outer white space, with their distinct sorted tickers."""
    return (listing.select(strip_ws("entity").alias("entity"), "ticker")
            .groupBy("entity").agg(F.array_sort(F.collect_set("ticker")).alias("tickers")))


def mark_listed(report: DataFrame, listing: DataFrame) -> DataFrame:
    names = listed_names(listing).select("entity", F.lit(True).alias("is_listed"))
    return (report.join(names, "entity", "left")
            .withColumn("is_listed", F.coalesce(F.col("is_listed"), F.lit(False))))


def listed_report(report: DataFrame, listing: DataFrame) -> DataFrame:
    joined = report.drop("rank").join(listed_names(listing), "entity")
    return rank_by_positive(joined).select(*TOTALS_COLUMNS, "advice", "rank", "tickers")


def ticker_report(totals: DataFrame, listing: DataFrame) -> DataFrame:
    """The report per ticker: `totals` added up over the organisations listed under it.

    An organisation counts once per ticker however often it is listed, and in
    full under each of its tickers.  Filters and advice apply to the sums.
    """
    names = listing.select(strip_ws("entity").alias("entity"), "ticker").distinct()
    sums = (totals.join(names, "entity").groupBy("ticker")
            .agg(F.array_sort(F.collect_list("entity")).alias("entities"),
                 *[F.sum(c).alias(c) for c in TOTALS_COLUMNS[1:]]))
    kept = with_advice(filter_nonzero_weight(filter_min_mentions(sums)))
    return global_rank(kept, [F.desc("positive"), F.asc("ticker")]).select(
        "ticker", "entities", *TOTALS_COLUMNS[1:], "advice", "rank")


def advice_groups(report: DataFrame) -> DataFrame:
    """Numbered lists per advice, in report order.

    Positions come from one distributed ranking by (advice, rank): a row's
    position is its rank there minus the rank of its group's first row.  The
    per-advice table (at most four rows) gives the group sizes.
    """
    ranked = global_rank(report.select("advice", "entity", "rank"), ["advice", "rank"], "_g")
    groups = ranked.groupBy("advice").agg(F.min("_g").alias("_first"),
                                          F.count(F.lit(1)).alias("group_size"))
    return (ranked.join(F.broadcast(groups), "advice")
            .select("advice", (F.col("_g") - F.col("_first") + 1).cast("int").alias("position"),
                    "entity", "group_size"))
