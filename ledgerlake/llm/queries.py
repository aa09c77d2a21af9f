"""Ready-to-run corpus jobs over a data folder's ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    bpe,
    exact_search,
    language,
    language_model,
    main_text,
    manifest,
    mixing,
    near_duplicates,
    nearest,
    passages,
    whitening,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: 85 % of the 3-word shingles in common."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir), shingle_words=3, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_sources(_documents(spark, data_dir))


def vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    definition = vocabulary()
    decoded = bpe.decode_texts(bpe.encode_texts(_documents(spark, data_dir), definition), definition)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit_languages(documents.where(~held_out))
    predicted = language.identify_languages(documents, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), most=20)


def highest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every hundredth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return exact_search.highest_products(vectors, vectors.where("vec_id % 100 = 0"), most=10)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat 50-word passages of earlier ones, and a digest of the rest."""
    return passages.remove_repeated_passages(_documents(spark, data_dir), window=50)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of nine tenths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    scores = language_model.score_texts(_documents(spark, data_dir).withColumn("learn", ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def tamper_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in a manifest of all, checked against a copy in which a third of the texts is lower-cased."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = manifest.leaf_digest(columns)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = manifest.leaf_digest(columns, text=F.translate("text", capitals, capitals.lower()))
    third = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    rows = _documents(spark, data_dir).select(
        F.col("doc_id").alias("id"), F.col("lang").alias("group"), leaf.alias("leaf"), F.when(third, tampered).alias("tampered")
    )
    proved = manifest.prove_rows(rows.select("id", "group", "leaf", F.coalesce("tampered", "leaf").alias("claimed")))
    return proved.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all, each with a variance of one."""
    x = whitening.grid_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    model = whitening.fit_whitening(x, components=4)
    n, error = (model.count, model.identity_error) if model else (0, 0.0)
    return whitening.whiten(x, model).select(
        "vec_id",
        "component",
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )
