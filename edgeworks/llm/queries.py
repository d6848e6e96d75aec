"""The corpus operators applied to a folder of tables, each with its production parameters.

Every job takes ``(spark, folder)`` and covers all rows and whole texts of ``documents``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeworks.llm import (
    bpe,
    fingerprints,
    language_id,
    mixing,
    quality,
    repeated_windows,
    secret_scan,
    simhash_dedup,
    spelling,
    token_files,
    toxicity,
    vector_codes,
    vector_dedup,
)
from edgeworks.session import checkpoint_root, work_dir
from edgeworks.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _remainder(divisor: int) -> Column:
    """Splits documents into parts to learn from and to hold out."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    checkpoint_root(spark)
    documents, held_out = _table(spark, folder, "documents"), F.coalesce(_remainder(3) == 1, F.lit(False))
    model = toxicity.learn(documents.filter(~held_out), _table(spark, folder, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return toxicity.score(documents, model).select("doc_id", held_out.alias("held_out"), "score", predicted)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    documents, held_out = _table(spark, folder, "documents"), F.coalesce(_remainder(5) == 0, F.lit(False))
    found = language_id.predict(documents, language_id.learn(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with their likeness.

    For every twentieth id, ``n_similar`` counts the documents with a similar fingerprint.
    """
    checkpoint_root(spark)
    found = fingerprints.compare_with_edit(_table(spark, folder, "documents")).checkpoint()
    asks = F.coalesce(F.col("doc_id") % 20 == 0, F.lit(False))
    similar = fingerprints.count_similar(found, asks)
    digits = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0").alias(c)
    return found.join(similar, "fingerprint", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        digits("fingerprint"),
        digits("edited_fingerprint"),
        "near_edited",
        "near_next",
        F.when(asks, F.col("n_similar")).alias("n_similar"),
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat an earlier passage, and a digest of the words that stay."""
    found = repeated_windows.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, and where all of them are."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    plain = F.filter("secrets", lambda x: x["kind"].isin(*secret_scan.PATTERN_KINDS))
    return found.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{k}") for k in secret_scan.PATTERN_KINDS],
        F.sha2(places(plain), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by target weight takes."""
    return mixing.mixed_sizes(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, the base rule, and whether the calibrated rules keep it."""
    checkpoint_root(spark)
    counts = quality.counts_by_text(_table(spark, folder, "documents")).checkpoint()
    marks = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))
    cutoffs = quality.risk_controlled_cutoffs(counts.join(marks, "doc_id"))
    return counts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.base_failed().alias("base_failed"),
        quality.keeps(cutoffs).alias("kept"),
    )


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    ``tokenizer_dir`` holds the vocabulary; it defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return bpe.round_trip_digests(_table(spark, folder, "documents"), file.read())


def token_positions(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from compressed files."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = f"{work_dir(spark, 'token_files')}/files"
    with open(path, encoding="utf-8") as file:
        token_files.write_token_files(_table(spark, folder, "documents"), target, file.read())
    size = F.expr("octet_length(ids) div 4").cast("long")
    found = token_files.read_token_files(spark, target)
    return found.select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def vector_codes_and_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every usable vector, its error, and the error of all vectors with its label."""
    checkpoint_root(spark)
    vectors = _table(spark, folder, "embeddings")
    books = vector_codes.train(vectors, parts=16, entries=64, rounds=2)
    found = vector_codes.encode(vectors.select("vec_id", "embedding", "label"), books).drop("embedding").checkpoint()
    by_label = found.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(books.text().encode()).hexdigest()).alias("codebooks_sha256"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents with their near words and most frequent form; one word in 97 loses a letter first."""
    found = spelling.word_counts(_table(spark, folder, "documents"), shortest=5, least=3, change=spelling.slip_of_pen)
    return spelling.variants(found).select("word", "form", "root", "n", "n_near", "form_n")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector among those with a cosine of 0.95 or more; the first of a group is kept."""
    found = vector_dedup.near_vectors(_table(spark, folder, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
