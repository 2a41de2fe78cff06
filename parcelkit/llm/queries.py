"""Corpus reports over a folder of tables: each takes the session and the folder's path."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from parcelkit.llm import conversation_repair, exact_dedup, mixing, ngram_join, packing, pii, quality_classifier, quality_rules, ranked_search, repeated_text, secret_scan, simhash_groups, toxicity
from parcelkit.llm.linear_model import fold_of, labelled_sample
from parcelkit.session import tune

FLAG_FROM = 0.3  # scores from here on count as label 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, whether it fails the base rules, and whether all rules keep it."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", "source")
    rules = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return quality_rules.judge(docs, keep_text=False).select(
        "doc_id", *(F.col(f"_rules.{r}") for r in rules), F.col("_kept").alias("kept")
    )


def _scored(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select(
        "doc_id",
        F.coalesce(fold_of(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= FLAG_FROM).cast("int").alias("predicted"),
    )


def _training_labels(spark: SparkSession, folder: str, folds: int, held_out: int) -> DataFrame:
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return labels.where(fold_of(F.col("doc_id"), folds) != held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score; a fifth of the ids is held out of the training."""
    docs, labels = read_documents(spark, folder), _training_labels(spark, folder, 5, 0)
    sample = labelled_sample(docs, labels, "quality", "doc_id", "text", quality_classifier.SAMPLE)
    return _scored(quality_classifier.score_quality(docs, quality_classifier.train(sample)), 5, 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score; a quarter of the ids is held out of the training."""
    docs, labels = read_documents(spark, folder), _training_labels(spark, folder, 4, 2)
    sample = labelled_sample(docs, labels, "toxic", "doc_id", "text", toxicity.SAMPLE)
    return _scored(toxicity.score_toxicity(docs, toxicity.train(sample)), 4, 2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_sources(read_documents(spark, folder))[0]


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets by kind, a digest of the known ones' places, and all places."""
    found = secret_scan.scan(read_documents(spark, folder))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", _sha256(F.col("known")).alias("base_sha256"), "spans"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best, as candidates for contamination."""
    docs = read_documents(spark, folder)
    return ranked_search.best_texts(spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"), docs)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_documents(read_documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all equal to it."""
    groups = exact_dedup.duplicate_groups(read_documents(spark, folder))
    return groups.withColumnRenamed("digest", "text_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its number of word n-grams and the smallest id it is linked to."""
    return ngram_join.near_duplicates(read_documents(spark, folder))


def close_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its SimHash fingerprint and the smallest id reachable over close ones."""
    return simhash_groups.simhash_groups(read_documents(spark, folder))


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its personal data replaced by surrogates.

    The key comes from the session setting ``parcelkit.pii.key``. Without it each run draws its own,
    so that nobody can undo the surrogates, but those of two runs differ.
    """
    key = spark.conf.get("parcelkit.pii.key", None)
    return pii.pseudonymize(read_documents(spark, folder), key.encode() if key else secrets.token_bytes(32))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur more than once.

    ``text`` leaves out characters that a cut went through; the digest is of all remaining bytes.
    """
    found = repeated_text.remove_repeats(read_documents(spark, folder))
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    valid = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    return found.withColumn("text", valid).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, the cheapest edits that repair it, and a digest of the repaired text.

    The text is ``role:text`` of each turn, joined by line feeds. It is read turn by turn.
    """
    repaired = conversation_repair.repair(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, open_ = [], None
        for batch in batches:
            conv_ids, places, roles, texts, reports = (c.to_pylist() for c in batch.columns)
            for conv_id, place, role, text, report in zip(conv_ids, places, roles, texts, reports, strict=True):
                if place == 0:
                    if open_:
                        done.append((*open_[:2], open_[2].hexdigest()))
                    open_ = conv_id, report, hashlib.sha256()
                else:
                    open_[2].update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
            if done:
                yield batch_of(done)
                done = []
        if open_:
            yield batch_of([(*open_[:2], open_[2].hexdigest())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "report", "repaired_sha256"])

    schema = repaired.select("conv_id", "report").schema.add("repaired_sha256", "string")
    types = to_arrow_schema(schema).types
    return repaired.mapInArrow(digest, schema).select("conv_id", "report.*", "repaired_sha256")
