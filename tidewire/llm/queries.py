"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewire.llm.alignment import align_tokens, load_tokenizers
from tidewire.llm.exact_dedup import mark_duplicates
from tidewire.llm.html_text import extract_text
from tidewire.llm.language import predict_language
from tidewire.llm.line_dedup import drop_shared_lines
from tidewire.llm.merkle import build_manifest, folded, proof_digest, prove, row_digest, stored_rows
from tidewire.llm.mixing import mix_sources
from tidewire.llm.nearest import top_k
from tidewire.llm.pieces import encode_samples, load_vocabulary
from tidewire.llm.secrets import LEARNED, find_secrets, learn as learn_secrets
from tidewire.llm.sharding import assign_shards
from tidewire.llm.simhash import near_duplicates
from tidewire.llm.text import held_out, read
from tidewire.llm.toxicity import Classifier, learn as learn_toxicity, score_toxicity

# Sources weigh 1, 2, 3, repeating, over the whole training; the first of each
# three is drawn mostly early, the third mostly late.
CURRICULUM = ((0.5, (1.5, 2.0, 2.5)), (1.0, (0.5, 2.0, 3.5)))
SHARD_BYTES = 128 << 20


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the training mix takes of every document, in training order."""
    mixed = mix_sources(read(spark, data_dir, "documents"), CURRICULUM)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "position").orderBy("position", "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none above 128 MB of text."""
    shards = assign_shards(read(spark, data_dir, "documents"), SHARD_BYTES)
    return shards.select("doc_id", "n_bytes", "shard", "shard_size")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    marked = mark_duplicates(read(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses, and a digest of what stays."""
    kept = drop_shared_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learned from the documents that aren't held out."""
    return learn_toxicity(docs.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is."""
    docs = read(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_classifier(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read(spark, data_dir, "documents")
    found = predict_language(docs, docs.where(~held_out("doc_id")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products, in steps of 1/1024, of every hundredth vector with all others."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id",
        F.when(
            F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
            F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))),
        ).alias("vector"),
    )
    return top_k(vectors, "vec_id % 100 = 0")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_text(read(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def sampled_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Two distinct segmentations of every document into the pieces of a public model."""
    vocabulary = load_vocabulary(model_file or piece_model())
    samples = encode_samples(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return samples.select("doc_id", "sample", "piece_ids", F.size("piece_ids").alias("n_pieces"), "log_prob", "log_inclusion")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document against the root of all, checked on documents of
    which one in seven was tampered with: its character count grew by one."""
    docs = read(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    changed = row_digest(*fields[:3], F.col("n_chars") + 1, F.col("text"))
    leaf = row_digest(*fields)
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, changed).otherwise(leaf).alias("found_leaf"))
    manifest = build_manifest(leaves, "lang", "doc_id")
    proved = prove(manifest, stored_rows(spark, manifest)).withColumn("folded_root", folded(F.col("found_leaf"), F.col("proof")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many each rule finds, and where all of them are."""
    docs = read(spark, data_dir, "documents")
    found = find_secrets(docs.select("doc_id", "text"), learn_secrets(docs)).select("doc_id", "findings")
    places = lambda some: F.array_join(F.transform(some, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    by_rule = F.filter("findings", lambda x: x["kind"] != LEARNED)
    of_kind = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(of_kind, ("assign", "access", "hex")),
        F.sha2(places(by_rule), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str, byte_bpe_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    tokenizers = load_tokenizers(byte_bpe_file or byte_bpe(), piece_file or piece_model())
    return align_tokens(read(spark, data_dir, "documents"), tokenizers)


def byte_bpe() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
