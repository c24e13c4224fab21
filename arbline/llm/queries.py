"""Named jobs over a data folder's documents and embeddings, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbline.llm import bit_sliced, byte_bpe, curve_search, licenses, mixing, near_duplicates, packing, token_counts, token_files, toxicity
from arbline.llm.subwords import vocabulary
from arbline.session import new_workspace
from arbline.sources.tables import read_table


def fold_of(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside fold 1 of 3."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold_of(3) != 1)
    model = toxicity.learn_toxicity(documents, labels)
    scored = documents.select("doc_id", (fold_of(3) == 1).alias("held_out"),
                              toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and describe each as read back from them."""
    target = new_workspace(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), target)
    return token_files.id_checksums(token_files.read_token_files(spark, target))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest integer inner products of every hundredth vector with all others."""
    table = read_table(spark, folder, "embeddings")
    return bit_sliced.top_k_products(table, table.where("vec_id % 100 = 0"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten nearest neighbours of every hundredth vector."""
    table = read_table(spark, folder, "embeddings")
    return curve_search.nearest_neighbours(table, table.where("vec_id % 100 = 0"))


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Words and subword tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The tempered mix of all sources: one row for each time a document is used."""
    mixed, _ = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix.*")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and statements found in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, 85 per cent alike."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by bytes, decode its ids again, and give digests of both."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.decode_ids(byte_bpe.encode_texts(read_table(spark, folder, "documents"), path), path)
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("data", 256).alias("decoded_sha256"))
