"""The operators applied to the tables of a corpus folder.

Every job takes a session and the folder that holds ``documents.parquet`` and
its companions, reads whole tables, and returns one compact row for each
document, page or finding.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import default_ranks, encode_texts
from strata.llm.centroid_clustering import cluster_vectors
from strata.llm.decontamination import find_leaks
from strata.llm.jaccard_join import similar_groups
from strata.llm.language_id import fit_language_model, predict_language
from strata.llm.license_scan import scan_licenses, summarise_licenses
from strata.llm.lm_score import score_texts
from strata.llm.quality_rules import measure_quality
from strata.llm.storage import shared_folder
from strata.llm.substring_dedup import remove_repeats
from strata.llm.token_counts import count_tokens
from strata.llm.toxicity import fit_toxicity, toxic_passages
from strata.llm.url_filter import judge_urls
from strata.llm.whitening import whiten

#: From this score on, a text counts as toxic.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int, held_out: int) -> Column:
    """Whether an id falls in the fold that no model learns from; ids that are null do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(True))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url, by the editors' rules or else by the model they train."""
    return judge_urls(_table(spark, folder, "pages"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the licence phrases of every document and name the licences it mentions."""
    return summarise_licenses(scan_licenses(_table(spark, folder, "documents")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; labels of the held-out quarter are never read."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~_fold(4, 2)))
    found = docs.select("doc_id", toxic_passages(F.col("text"), model).alias("toxicity"))
    score = F.col("toxicity.score")
    return found.select(
        "doc_id",
        _fold(4, 2).alias("held_out"),
        score.alias("score"),
        (score >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 35 words that stands anywhere else too, and digest what is left."""
    kept = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=35)
    words = F.trim(F.regexp_replace("kept", r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark questions that documents leak, word for word or with other values."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("copy")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return similar_groups(_table(spark, folder, "documents"), shingle=4, percent=85).select(
        "doc_id", "n_shingles", "component_id"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a held-out fifth is never learned from."""
    docs = _table(spark, folder, "documents")
    model = fit_language_model(docs.where(~_fold(5, 0)))
    found = docs.select("doc_id", predict_language(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", _fold(5, 0).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE tokens and back, and digest both."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", encode_texts(spark, F.col("text"), default_ranks(), decoded=True).alias("found"))
    return found.select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    scores = score_texts(docs, docs.where(~_fold(7, 2)))
    return scores.select(
        "doc_id", _fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document's repetition and symbols, and keep those that read like prose."""
    return measure_quality(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings around eight centroids, with each cluster's inertia and a digest of its centroid."""
    found = cluster_vectors(_table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids]
    inertia = [found.inertia.get(cluster, 0) for cluster in range(len(digests))]
    return found.rows.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(F.array(*map(F.lit, inertia)).cast("array<long>"), F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project all embeddings on their four strongest uncorrelated directions."""
    return whiten(_table(spark, folder, "embeddings"))


def token_counts(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Count every document's tokens, and mark those that a context of 2,048 tokens doesn't hold.

    Counts are kept in the shared folder, so a later run encodes new texts only.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    found = count_tokens(docs, path, f"{shared_folder(spark)}/token-counts")
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
