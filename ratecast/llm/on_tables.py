"""The operators applied to the tables of a data folder.

Every function takes (spark, folder), reads the whole ``documents`` or
``embeddings`` table and returns one result; ``folder`` holds one Parquet table per name.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import curve_search, examples, packing, personal_data, pivot_clusters, quality_model, quality_rules
from ratecast.llm import simhash_dedup, source_mixing, term_fingerprints, token_attribution, token_records, toxicity, vector_codes
from ratecast.llm.storage import read_table, stored
from ratecast.llm.tokens import tokenizer_file
from ratecast.operators.joins import entity_join
from ratecast.session import run_folder

END_ID = 2
TRAINING_ROWS = 12_000  # labelled documents a classifier is fitted on, at most
TRAINING_CHARS = 50_000  # and the longest text among them


def _fold(parts: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.withColumns({"held_out": held_out, "predicted": (F.col("score") >= 0.5).cast("int")})


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its worst sentence; a fifth of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    sample = examples.labelled_texts(docs, read_table(spark, folder, "labels"), "toxic", _fold(5) != 0, rows=TRAINING_ROWS, chars=TRAINING_CHARS)
    model = toxicity.fit_sentences([r[1] for r in sample], np.array([r[2] for r in sample]))
    return _judged(toxicity.score_toxicity(docs, model), _fold(5) == 0).select(
        "doc_id", "held_out", "score", "predicted", "worst_start", "worst_end", "worst_score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the factorisation machine; a third of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    sample = examples.labelled_texts(docs, read_table(spark, folder, "labels"), "quality", _fold(3) != 1, rows=TRAINING_ROWS, chars=TRAINING_CHARS)
    model = quality_model.fit_factors([quality_model.features(r[1], r[3]) for r in sample], np.array([r[2] for r in sample], dtype=float))
    return _judged(quality_model.score_quality(docs, model), _fold(3) == 1).select("doc_id", "held_out", "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes of every document."""
    mixed = source_mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, and of words that reveal it."""
    found = personal_data.personal_spans(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
                        _listed(F.concat("spans", "terms")).alias("spans"), F.size("terms").cast("long").alias("n_terms"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary records, and report what the files hold."""
    target = run_folder(spark, "token-records")
    index = token_records.write_records(read_table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_records.read_records(index, target)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in a sequence of 1024 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the learned rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"stats.{n}" for n in names], quality_rules.base_failed().alias("base_failed"), "kept")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", token_attribution.line_lengths(F.col("text")).alias("lengths"))
    return token_attribution.section_tokens(docs, tokenizer_file("byte_bpe_50k.json"))


def edit_fingerprints(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited versions, and how alike they are.

    ``edits`` has columns run, doc_id, text and edited and is in order (see
    ``term_fingerprints.compare_in_order``); the lexicon comes from ``docs``.
    """
    measured = edits.withColumns({"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)})
    return term_fingerprints.compare_in_order(measured, term_fingerprints.build_lexicon(docs))


def _hex_codes(codes: Column) -> Column:
    return F.lower(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), 2, "0")), ""))


def _digest(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four code bytes per embedding, and what they lose of it and of its label's vectors."""
    coded, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"), keep=("vec_id", "label"))
    coded = stored(coded.withColumn("_label", F.coalesce(F.col("label").cast("string"), F.lit("none"))), "embedding-codes")
    losses = coded.groupBy("_label").agg(F.sum("error").alias("label_error"))
    return entity_join(coded, losses, "_label").select(
        "vec_id", _hex_codes(F.col("codes")).alias("code"), "error", "label_error", F.lit(_digest(books)).alias("codebooks_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all."""
    members, centroids = pivot_clusters.cluster_vectors(read_table(spark, folder, "embeddings"))
    members = stored(members, "embedding-clusters")
    losses = {r["cluster"]: r["loss"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("loss")).collect()}  # one per centroid
    known = [(n, losses.get(n, 0), sum(losses.values()), _digest(c)) for n, c in enumerate(centroids)]
    clusters = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return curve_search.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
