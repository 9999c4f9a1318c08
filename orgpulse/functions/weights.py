"""Engagement and recency weight of a post.

weight = (1 + min(score, 500)/500) * (1 + min(comms_num, 100)/100)
         * 2 ** (-max(0, as_of - created_utc) / 604800)

NULL score, comms_num and created_utc read as 0.  The score has no lower cap,
so a score below -500 gives a negative weight; a NULL creation time underflows
the decay to 0.0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgpulse import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_weight(score="score", cap: int = config.SCORE_CAP) -> Column:
    s = F.coalesce(_col(score), F.lit(0))
    return F.lit(1.0) + F.least(s, F.lit(cap)).cast("double") / F.lit(float(cap))


def comment_weight(comms_num="comms_num", cap: int = config.COMMENT_CAP) -> Column:
    c = F.coalesce(_col(comms_num), F.lit(0))
    return F.lit(1.0) + F.least(c, F.lit(cap)).cast("double") / F.lit(float(cap))


def time_decay(created_utc="created_utc", as_of=config.DEFAULT_AS_OF,
               half_life: int = config.HALF_LIFE_SECONDS) -> Column:
    """2 ** (-age / half_life); posts newer than as_of get 1.

    as_of is epoch seconds, a number or a Column (e.g. from current_timestamp()).
    """
    now = as_of if isinstance(as_of, Column) else F.lit(float(as_of))
    t = F.coalesce(_col(created_utc), F.lit(0.0))
    age = F.greatest(F.lit(0.0), now - t)
    return F.pow(F.lit(2.0), -age / F.lit(float(half_life)))


def post_weight(score="score", comms_num="comms_num", created_utc="created_utc",
                as_of=config.DEFAULT_AS_OF) -> Column:
    return score_weight(score) * comment_weight(comms_num) * time_decay(created_utc, as_of)
