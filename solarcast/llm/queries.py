"""The corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.llm import (alignment, decontamination, language, language_model, lattice, packing, pseudonyms, quality,
                           secret_scan, simhash, whitening)
from solarcast.llm.texts import crc_remainder, read_table
from solarcast.llm.token_files import read_token_files, write_token_files
from solarcast.plans.run import Run
from solarcast.session import ship_package


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics, and whether fixed limits and trained trees keep it."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return quality.score(docs, model, ["doc_id"])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    ship_package(spark)
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), Run(spark, "near_duplicates"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document's text repeats benchmark items, and which items."""
    tables = [read_table(spark, tables_dir, name) for name in ("documents", "benchmark")]
    found = decontamination.contamination(*tables, Run(spark, "contamination"))
    ids = F.array_join(F.array_sort("item_ids"), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), "contaminated",
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets, by kind and place."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs), ["doc_id"])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and where it was."""
    ship_package(spark)
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), pseudonym_key(spark), ["doc_id"])


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the pseudonyms, from ``spark.solarcast.pseudonym.key``.

    Without the setting a known key is used: fine for trying things out, but
    then anyone can undo the pseudonyms, and a warning says so.
    """
    key = spark.conf.get("spark.solarcast.pseudonym.key", None)
    if not key:
        logging.getLogger(__name__).warning("spark.solarcast.pseudonym.key is not set: anyone can undo these pseudonyms")
    return key or "not-a-secret"


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", crc_remainder("doc_id", 4) == 2)
    return language.predict(docs, language.train(docs.filter(~F.col("held_out"))), ["doc_id", "held_out"])


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under models learned from nine tenths of the documents."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", crc_remainder("doc_id", 10) == 0)
    run = Run(spark, "language_model")
    return language_model.score(docs, docs.filter(~F.col("held_out")), run, ["doc_id", "held_out"])


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids, written to compressed files and read back."""
    ship_package(spark)
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    manifest = write_token_files(read_table(spark, tables_dir, "documents"), path, Run(spark, "token_files"))
    return read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    ship_package(spark)
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return with_checksums(packing.pack_documents(read_table(spark, tables_dir, "documents"), path))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the 32 directions in which embeddings vary most, each with variance one."""
    ship_package(spark)
    levels = whitening.fixed_point(read_table(spark, tables_dir, "embeddings"), "embedding", 64, 1_000_000, ["vec_id"])
    levels = whitening.usual_length(levels, Run(spark, "whitening"))
    model = whitening.fit(levels, 32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    share = F.lit([float(v / model.total_variance) for v in model.variances])
    rows = whitening.whiten(levels, model, ["vec_id"]).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        share[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's near-duplicates with the same label: how many, and the first of their group."""
    ship_package(spark)
    rows = read_table(spark, tables_dir, "embeddings")
    found = lattice.near_duplicates(rows, Run(spark, "linked_embeddings"), "vec_id", "embedding", "label", 0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document correspond, and how common these links are."""
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    run = Run(spark, "aligned_tokens")
    docs = read_table(spark, tables_dir, "documents")
    aligned = run.save(alignment.align(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", ["doc_id"]), "aligned")
    counts = run.save(alignment.pair_counts(aligned), "pair_counts")
    counts = run.save(alignment.with_best(counts), "pairs")
    keep = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    found = alignment.score_links(aligned, counts, run, keep)
    return found.select(*keep[:-1], "n_best", "count_sum", keep[-1])
