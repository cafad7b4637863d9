"""The jobs of this package over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import tokenizer_path
from martlet.llm.byte_bpe import decode_texts, encode_texts
from martlet.llm.divergence import source_divergence
from martlet.llm.lexical_search import best_documents
from martlet.llm.packing import pack_documents
from martlet.llm.quality import likeness_model, quality_of
from martlet.llm.sentence_pieces import decode_pieces, encode_pieces
from martlet.llm.sharding import assign_shards
from martlet.llm.simhash import near_duplicate_groups
from martlet.llm.token_counts import count_tokens
from martlet.llm.token_files import read_token_files, write_token_files
from martlet.llm.toxicity import THRESHOLD, labelled_rows, toxicity_scores, train_toxicity
from martlet.llm.vector_search import top_vectors, whole_numbers
from martlet.session import materialize, scratch_path
from martlet.sources.tables import load_table


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents as binary files, end each document with id 2, and list what the files hold."""
    path = scratch_path(spark, "token-ids")
    write_token_files(load_table(spark, root, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return count_tokens(load_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=512)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones; the rest are held out."""
    docs = load_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(labelled_rows(docs, load_table(spark, root, "labels").where(~held_out), "toxic"))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to eight shards by their ids, with the size and checksum of their texts."""
    rows = load_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(rows, 8).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, repeats and the verdict of the quality rules for every document."""
    docs = load_table(spark, root, "documents")
    model = likeness_model(docs, load_table(spark, root, "labels").where("quality = 1"))
    found = docs.select("doc_id", quality_of(docs["text"], model).alias("found"))
    return found.select("doc_id", *[f"found.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")])


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each ended by id 1."""
    return pack_documents(load_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), 4096, end_id=1)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicate_groups(load_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded into SentencePiece ids and decoded again: ids, their checksum and that of the text read back."""
    model = tokenizer_path("piece_bpe_32k.model")
    back = decode_pieces(encode_pieces(load_table(spark, root, "documents"), model), model)
    return back.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.crc32(F.array_join("ids", " ")).alias("ids_crc32"),
                       F.char_length("text").cast("bigint").alias("n_chars"), F.crc32("text").alias("text_crc32"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding, the five others of highest inner product."""
    table = load_table(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("values"))
    return top_vectors(table, F.col("vec_id") % 50 == 0, k=5)


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """For every benchmark item, the 50 documents whose words match it best."""
    return best_documents(load_table(spark, root, "benchmark"), load_table(spark, root, "documents"), k=50)


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words are from those of the other sources in its language, and which words set it apart."""
    return source_divergence(load_table(spark, root, "documents"))


def document_byte_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's byte-level BPE ids, decode them, and return checksums of both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    back = decode_texts(materialize(encode_texts(load_table(spark, root, "documents"), ranks), "byte-ids"), ranks)
    return back.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
