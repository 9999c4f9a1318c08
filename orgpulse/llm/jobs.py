"""The operators applied to the tables of a corpus folder.

Every job takes ``(spark, folder)``, reads whole tables and returns its full
result.  Vocabularies come from the folder that TOKENIZER_DIR names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse import session
from orgpulse.llm import (byte_pairs, exact_duplicates, lexical_search, licenses, near_duplicates, packing, quality,
                          secret_scan, simhash, token_alignment, token_files, vector_search, warc)
from orgpulse.llm.tokens import vocabulary_path
from orgpulse.sources.tables import table_path

END_OF_DOCUMENT = 50256  # free in byte_bpe_50k.tiktoken


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents to flat token files and counts each document's tokens in them."""
    path = session.run_folder(spark, "token_files")
    token_files.write_token_files(read(spark, folder, "documents"), "doc_id", "text",
                                  vocabulary_path("byte_bpe_50k.tiktoken"), END_OF_DOCUMENT, path)
    return (token_files.count_tokens(spark, path, END_OF_DOCUMENT)
            .select(F.col("key").alias("doc_id"), "n_tokens", F.element_at(F.split("file", "/"), -1).alias("file"),
                    "first_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the documents in training sequences of at most 1024 tokens."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), "doc_id", "text",
                                    vocabulary_path("byte_bpe_50k.tiktoken"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def is_held_out(key: Column) -> Column:
    """A third of all documents, chosen by their ids, that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_weights(spark: SparkSession, folder: str):
    """Quality model learnt from the labelled documents that aren't held out."""
    labels = read(spark, folder, "labels").select("doc_id", "quality").filter(~is_held_out(F.col("doc_id")))
    return quality.train(read(spark, folder, "documents"), labels, "text", "quality", "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it reaches 0.5."""
    weights = quality_weights(spark, folder)
    return (read(spark, folder, "documents")
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                    quality.quality_score(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates.mark_duplicates(read(spark, folder, "documents"), "doc_id", "text")


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and returns digests of both."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_documents(read(spark, folder, "documents"), "doc_id", "text", ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, reads the archives back and returns one row per capture."""
    path = session.run_folder(spark, "warc")
    warc.write_archives(read(spark, folder, "pages"), "page_id", "url", "html", path)
    captures = warc.assemble_captures(warc.read_records(spark, path, payloads=False))
    page = F.regexp_extract  # record names end in the page's id
    return captures.select(
        page("response.record_id", r":(-?\d+)>$", 1).cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        page("response.refers_to", r":(-?\d+)>$", 1).cast("long").alias("refers_to"),
        F.col("response.target_uri").alias("url"),
        F.substring_index("request.http_head", "\r\n", 1).alias("request_line"),
        F.substring_index("response.http_head", "\r\n", 1).alias("status_line"),
        F.transform("metadata", lambda m: F.decode(m["payload"], "UTF-8")).alias("metadata"))


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many stand openly, and where all of them are."""
    scanned = read(spark, folder, "documents").select("doc_id", secret_scan.scan_secrets(F.col("text")).alias("found"))

    def count(kind):
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return scanned.select("doc_id", *[count(k) for k in secret_scan.KINDS],
                          F.sha2(listed("found.base"), 256).alias("base_sha256"),
                          listed("found.spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates.group_near_duplicates(read(spark, folder, "documents"), "doc_id", "text")


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases, labels and score of every document."""
    return licenses.scan_licenses(read(spark, folder, "documents"), "doc_id", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, among all others."""
    return vector_search.nearest(read(spark, folder, "embeddings"), "vec_id", "embedding",
                                 is_query=F.col("vec_id") % 50 == 0)


def similar_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint in hexadecimal digits and its group."""
    found = simhash.group_similar_fingerprints(read(spark, folder, "documents"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary align in every document."""
    return token_alignment.align_documents(read(spark, folder, "documents"), "doc_id", "text",
                                           vocabulary_path("byte_bpe_50k.tiktoken"),
                                           vocabulary_path("piece_bpe_32k.model"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical_search.search_documents(read(spark, folder, "documents"), "doc_id", "text",
                                           read(spark, folder, "benchmark"), "item_id", "text")
