"""Small rule-based models with the interface of user-supplied ones.

They need no libraries, so they serve to try out jobs that take a model.
"""

import re

from orgpulse.config import ORG_TYPE, SENTIMENT_TOKEN_LIMIT


class CueWordClassifier:
    """Answers Positive, Negative or Neutral by the cue words among a text's first tokens."""

    def __init__(self, positive, negative):
        self.hits = {**dict.fromkeys(positive, 1), **dict.fromkeys(negative, -1)}

    def __call__(self, texts: list) -> list:
        tokens = [re.findall("[a-z]+", text.lower())[:SENTIMENT_TOKEN_LIMIT] for text in texts]
        sums = [sum(self.hits.get(t, 0) for t in own) for own in tokens]
        return ["Positive" if s > 0 else "Negative" if s < 0 else "Neutral" for s in sums]


class TickerRecogniser:
    """Takes every word of three to five capitals A-Z for an organisation."""

    def __call__(self, texts: list) -> list:
        return [[(m[0], ORG_TYPE) for m in re.finditer(r"(?<!\w)[A-Z]{3,5}(?!\w)", text)] for text in texts]
