"""Ready-made jobs: each applies one operator to its whole table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.llm import byte_bpe, embedding_dedup, harmonic_packing, licenses, main_text, packing, personal_data, quality, simhash, token_files, url_filter
from hostmetrics.llm.packed_ids import with_list_crc32
from hostmetrics.llm.tables import new_folder, read

#: Sites whose pages are allowed or blocked: verdict, host, beginning of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents as a token store and read every document's place and checksum back."""
    path = new_folder(spark, "tokens")
    token_files.write_token_store(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return with_list_crc32(token_files.read_token_store(spark, path))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with byte-level BPE, decode the ids, and give the digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    pieces = packing.cut_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, max_tokens=4096)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_tokens=4096)


def harmonic_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens with little padding, cutting them where it helps."""
    ids = tokenizer_file("word_bpe_49k.json")
    pieces = harmonic_packing.pack_documents(read(spark, data_dir, "documents"), ids, end_id=1, max_tokens=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the fixed forms, and every span as text."""
    docs = read(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_patterns(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of_kinds(*personal_data.BASE_KINDS)
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash over three-word shingles."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, score and verdict of the quality rules for every document."""
    docs = read(spark, data_dir, "documents")
    return quality.assess(docs, quality.fit(docs, read(spark, data_dir, "labels")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding: equal label and cosine of at least 0.98."""
    return embedding_dedup.near_duplicates(read(spark, data_dir, "embeddings"), similarity=0.98)


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states or contains."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.judge_urls(read(spark, data_dir, "pages"), rules)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"))
