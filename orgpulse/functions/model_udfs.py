"""Pandas UDF bodies that call user-supplied models (run in Python workers).

Pickled by value, so executors need only the model's own libraries.  A model
is built once per Python worker from a picklable factory and reused for every
Arrow batch of texts.
"""

import pandas as pd

_MODELS: dict = {}


def _model(factory):
    key = id(factory), getattr(factory, "__qualname__", repr(factory))
    if key not in _MODELS:
        _MODELS[key] = factory()
    return _MODELS[key]


def label_batches(batches, factory, labels, batch_size):
    """Iterator of text Series -> iterator of DataFrames of class probabilities and label.

    The model maps a list of texts to a list of score sequences in `labels`
    order; scores are turned into probabilities by normalising them.
    """
    model = _model(factory)
    for texts in batches:
        rows = []
        values = texts.fillna("").tolist()
        for start in range(0, len(values), batch_size):
            for scores in model(values[start:start + batch_size]):
                total = float(sum(scores)) or 1.0
                probs = [float(s) / total for s in scores]
                best = max(range(len(labels)), key=lambda i: (probs[i], -i))
                rows.append(probs + [labels[best]])
        yield pd.DataFrame(rows, columns=list(labels) + ["label"])


def class_batches(batches, factory, batch_size):
    """Iterator of text Series -> iterator of Series of lower-cased class names."""
    model = _model(factory)
    for texts in batches:
        values, out = texts.fillna("").tolist(), []
        for start in range(0, len(values), batch_size):
            out += [answer and answer.lower() for answer in model(values[start:start + batch_size])]
        if len(out) != len(values):
            raise ValueError(f"the model gave {len(out)} answers for {len(values)} texts")
        yield pd.Series(out, dtype=object)


def span_batches(batches, factory, batch_size):
    """Iterator of text Series -> iterator of Series of [(text, label), ...] spans."""
    model = _model(factory)
    for texts in batches:
        out = []
        values = texts.fillna("").tolist()
        for start in range(0, len(values), batch_size):
            for spans in model(values[start:start + batch_size]):
                out.append([{"text": t, "label": lab} for t, lab in spans])
        yield pd.Series(out)
