"""Cleans a corpus of documents and packs it into training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last return the columns of ``documents``.  `run` writes every stage's result as
Parquet under the session's checkpoint folder and reads it again for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from orgpulse import session
from orgpulse.llm import stages
from orgpulse.llm.jobs import read

STAGES = [
    ("drop low quality", stages.drop_low_quality),
    ("drop exact copies", stages.drop_exact_copies),
    ("drop near copies", stages.drop_near_copies),
    ("mask secrets", stages.mask_secrets),
    ("pack sequences", stages.pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    out = session.run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = session.write_table(stage(spark, docs, folder), f"{out}/{number}")
    return docs
