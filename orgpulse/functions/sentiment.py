"""Lexicon sentiment: one label per post from cue words among its first tokens.

Tokens are the maximal runs of a-z in the lower-cased post text; only the first
512 count.  polarity = hits of +1 words minus hits of -1 words, each occurrence
counted; label = positive / negative / neutral by its sign.  The class
probabilities are the softmax of the logits (-d, 0.5, d).

The lexicon is a small fixed table.  It is read once on the Spark driver, with
its size checked, and becomes a literal array inside the expression, so the
per-post work runs in the JVM without a join or shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgpulse import config
from orgpulse.functions.sql import ident, in_list


@dataclass(frozen=True)
class Lexicon:
    positive: tuple
    negative: tuple

    @classmethod
    def from_table(cls, lexicon: DataFrame, limit: int = config.MAX_LEXICON_WORDS) -> "Lexicon":
        """Read (word, polarity) rows; polarity +1 or -1.  Refuses more than `limit` rows."""
        rows = (lexicon.where(F.col("polarity").isin(1, -1) & F.col("word").isNotNull())
                .select("word", "polarity").limit(limit + 1).collect())
        if len(rows) > limit:
            raise ValueError(f"lexicon has more than {limit} rows; refusing to inline it")
        pos = tuple(sorted({r.word for r in rows if r.polarity == 1}))
        neg = tuple(sorted({r.word for r in rows if r.polarity == -1}))
        return cls(pos, neg)

    def swapped(self) -> "Lexicon":
        return Lexicon(self.negative, self.positive)


def polarity(text, lexicon: Lexicon, token_limit: int = config.SENTIMENT_TOKEN_LIMIT) -> Column:
    """Positive minus negative cue-word hits among the first `token_limit` tokens.

    `text` is a column name.  The cue-word tests are IN lists, planned as
    hash-set lookups, folded over the tokens in one pass.
    """
    score = "0"
    if lexicon.negative:
        score = f"CASE WHEN t IN {in_list(lexicon.negative)} THEN -1 ELSE {score} END"
    if lexicon.positive:
        score = f"CASE WHEN t IN {in_list(lexicon.positive)} THEN 1 ELSE {score} END"
    tokens = f"slice(regexp_extract_all(lower({ident(text)}), '[a-z]+', 0), 1, {int(token_limit)})"
    return F.expr(f"CAST(aggregate({tokens}, 0, (acc, t) -> acc + {score}) AS INT)")


def label_of(polarity_col) -> Column:
    p = F.col(polarity_col) if isinstance(polarity_col, str) else polarity_col
    return (F.when(p > 0, F.lit("positive")).when(p < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def softmax3(neg: Column, neu: Column, pos: Column) -> Column:
    """Struct(negative, neutral, positive) of the softmax of three logits."""
    m = F.greatest(neg, neu, pos)
    en, eu, ep = F.exp(neg - m), F.exp(neu - m), F.exp(pos - m)
    total = en + eu + ep
    return F.struct((en / total).alias("negative"), (eu / total).alias("neutral"),
                    (ep / total).alias("positive"))


def argmax_label(probs: Column) -> Column:
    """Most probable label; ties go to negative, then neutral."""
    n, u, p = probs["negative"], probs["neutral"], probs["positive"]
    return (F.when((n >= u) & (n >= p), F.lit("negative"))
            .when(u >= p, F.lit("neutral")).otherwise(F.lit("positive")))


def lexicon_probs(polarity_col) -> Column:
    """Class probabilities from the logits (-d, 0.5, d) of a polarity d."""
    d = (F.col(polarity_col) if isinstance(polarity_col, str) else polarity_col).cast("double")
    return softmax3(-d, F.lit(0.5), d)
