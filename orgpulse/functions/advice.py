"""Sentiment shares and the Buy / Sell / Hold rule.

total = positive + negative + neutral, added in that order.  An organisation
with fewer than 10 mentions or a zero total is 'insufficient'; otherwise Buy
when positive/total - negative/total > 0.15, Sell when the mirror difference
exceeds 0.15, else Hold.  Both comparisons are strict and take the difference
of the two ratios as doubles; simplifying it to (positive - negative)/total
changes results at the boundary.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgpulse import config

# Long forms of the advice used by the text report.
ADVICE_TEXT = {
    "Buy": "Suggestions: Buy",
    "Sell": "Suggestions: Sell",
    "Hold": "Suggestions: Hold",
    "insufficient": "Data insufficient for analysis",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_weight(negative="negative", neutral="neutral", positive="positive") -> Column:
    return (_col(positive) + _col(negative)) + _col(neutral)


def ratios(negative="negative", neutral="neutral", positive="positive") -> Column:
    """Struct(total, positive_ratio, negative_ratio); ratios NULL on a zero total."""
    total = total_weight(negative, neutral, positive)
    nonzero = total != F.lit(0.0)
    return F.struct(total.alias("total"),
                    F.when(nonzero, F.try_divide(_col(positive), total)).alias("positive_ratio"),
                    F.when(nonzero, F.try_divide(_col(negative), total)).alias("negative_ratio"))


def investment_advice(mentions="mentions", negative="negative", neutral="neutral",
                      positive="positive", margin: float = config.ADVICE_MARGIN,
                      min_mentions: int = config.MIN_MENTIONS) -> Column:
    total = total_weight(negative, neutral, positive)
    pr = F.try_divide(_col(positive), total)
    nr = F.try_divide(_col(negative), total)
    m = F.lit(float(margin))
    return (F.when((_col(mentions) < min_mentions) | (total == F.lit(0.0)), F.lit("insufficient"))
            .when(pr - nr > m, F.lit("Buy"))
            .when(nr - pr > m, F.lit("Sell"))
            .otherwise(F.lit("Hold")))


def advice_text(advice="advice") -> Column:
    c = _col(advice)
    out = F.lit(None).cast("string")
    for short, long in ADVICE_TEXT.items():
        out = F.when(c == short, F.lit(long)).otherwise(out)
    return out
