"""Ready jobs `(spark, data_dir) -> DataFrame` over the `documents` table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import alignment, exact_dedup, jaccard_join, language, licenses, mixing, packing, quality_rules, secrets, tokens
from tablescope.session import Scratch
from tablescope.sources.tables import read_table

#: Weights of the sources in their order, repeated as often as needed.
SOURCE_WEIGHTS = [5, 2, 1]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def new_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty digest index for one run; a job that receives new documents again and again keeps one of its own."""
    return exact_dedup.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", f"{Scratch(spark, 'digest-index').folder}/index")


def word_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, and how large the group is."""
    index = new_index(spark)
    found = exact_dedup.find_copies(documents(spark, data_dir), index)
    index.forget()
    return found


def held_out() -> Column:
    """Whether a document is of the fifth that no network is trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a network trained on four fifths of the labelled ones; `held_out` marks the rest."""
    docs = documents(spark, data_dir)
    network = language.fit(docs.where(~held_out()))
    found = language.with_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "agreement")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 4096 tokens."""
    return pack_documents(documents(spark, data_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = tokens.tokenized_pieces(docs, word_tokenizer_file()).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, ["doc_id", "piece", "start", "ids_crc32"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    docs = documents(spark, data_dir)
    sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    found = mixing.repetitions(sizes, mixing.cycling_weights(docs, "source", SOURCE_WEIGHTS))
    return found.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or over others."""
    return jaccard_join.similar_groups(documents(spark, data_dir), width=4, percent=85)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in each document."""
    return licenses.with_licenses(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "licenses")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials lie in each document, and how many of each kind."""
    found = secrets.with_secrets(documents(spark, data_dir).select("doc_id", "text")).drop("text")

    def of(kinds: tuple[str, ...]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of((k,))).cast("long").alias(f"n_{k}") for k in secrets.PATTERN_KINDS),
        F.sha2(secrets.span_list(of(secrets.PATTERN_KINDS)).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list("secrets").alias("spans"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers lie over each other in each document, and how usual that is in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = alignment.Vocabularies(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    return alignment.with_alignment(documents(spark, data_dir), vocabularies)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, by fixed rules and by likeness to those labelled as good."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules.judged(documents(spark, data_dir), trusted)
