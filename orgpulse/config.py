"""Fixed parameters of the scoring and report rules.

The numbers below define the results, so they are stated once here.
"""

# Fixed clock of the repeatable jobs: 2024-01-31 00:00:00 UTC, epoch seconds.
DEFAULT_AS_OF = 1706659200

# Engagement caps and recency half-life of the post weight.
SCORE_CAP = 500
COMMENT_CAP = 100
HALF_LIFE_SECONDS = 604800  # seven days

# Report rules: minimum mentions and the strict Buy / Sell margin.
MIN_MENTIONS = 10
ADVICE_MARGIN = 0.15

# Only the first this-many word tokens of a post count for its sentiment.
SENTIMENT_TOKEN_LIMIT = 512

# Entity type that counts as an organisation.
ORG_TYPE = "ORG"

# Topic names of the message transport.
POSTS_TOPIC = "investing"
TOTALS_TOPIC = "aggregated_results"

# Sentiment labels in class order (negative, neutral, positive).
LABELS = ("negative", "neutral", "positive")

# Larger dictionaries are joined with the texts instead of compiled into an expression.
MAX_COMPILED_NAMES = 200_000

# Most cue words that are compiled into an expression; jobs refuse a larger lexicon.
MAX_LEXICON_WORDS = 100_000
