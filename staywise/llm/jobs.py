"""Ready-to-run jobs on a folder of Parquet tables, ``job(spark, folder)``, with the parameters used in production.

Tables: ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, quality, toxic``),
``pages`` (``page_id, url``), ``embeddings`` (``vec_id, embedding``) and ``benchmark`` (``item_id, text``).

Jobs that use tokenizers read their files from a folder on the driver, by default the one that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import benchmark_hits
from .languages import document_language, train_language_model
from .mixing import mix_sources, square_root_weights
from .near_duplicates import Similarity, near_duplicate_groups
from .near_vectors import near_vector_groups
from .quality import quality_score, train_quality_model
from .repeated_lines import drop_repeated_lines
from .repeated_passages import repeated_passages
from .token_alignment import TokenizerPair, align_texts, count_links
from .token_counts import token_count
from .toxicity import toxicity, train_toxicity_model
from .url_filters import UrlRule, judge_urls
from .whitening import whiten

URL_RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in an order that mixes sources by the square root of their size."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, square_root_weights(docs))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), Similarity(words=4, percent=85))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are part of 10-word passages of benchmark items, and of which items."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", benchmark_hits(docs["text"], _table(spark, folder, "benchmark")).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; the fifth part of them by ``held_out`` takes no part in training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), document_language(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; the fourth part of them by ``held_out`` takes no part in training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, folder, "labels").filter(~held_out)
    model = train_quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every document is toxic, and the probability of each kind: any abuse, and abuse within junk text."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    kinds = labels.select("doc_id", F.col("toxic").alias("abuse"), (F.col("toxic") * (1 - F.col("quality"))).alias("abusive_junk"))
    model = train_toxicity_model(docs, kinds, ["abuse", "abusive_junk"])
    judged = docs.select("doc_id", toxicity(docs["text"], model).alias("found"))
    return judged.select("doc_id", "found.*", (F.col("found.abuse") >= 0.5).alias("toxic"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier line already says."""
    return drop_repeated_lines(_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of all documents that repeat an earlier one."""
    return repeated_passages(_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vector_groups(_table(spark, folder, "embeddings"))


def _tokenizer(folder: str | None, file: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4,096 tokens."""
    docs = _table(spark, folder, "documents")
    tokens = token_count(docs["text"], _tokenizer(tokenizers, "piece_bpe_32k.model"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def white_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, which is rounded down to 256ths first.

    Embeddings that are NULL or hold NULL or non-finite numbers are left out. ``n`` is the number of different
    rounded vectors, and ``deviation`` the squared distance from their mean in 256ths of ``1 / n``.
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = _table(spark, folder, "embeddings").filter(finite)
    found = whiten(rows.select("vec_id", F.transform(entries, lambda x: F.floor(x * 256)).alias("x")), "x", components=4)
    each = found.select("vec_id", "white", F.posexplode(F.arrays_zip("white.coordinates", "white.explained")).alias("place", "found"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.col("white.fitted").alias("n"),
        "white.deviation",
        F.col("found.coordinates").alias("whitened"),
        "found.explained",
        "white.identity_error",
    )


def token_groups(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document.

    A link joins two tokens that end at the same byte. ``n_best`` counts the links that are the most frequent
    ones of their piece in all documents, ``count_sum`` adds up how frequent each link is, and
    ``groups_sha256`` tells whether two alignments are the same.
    """
    docs = _table(spark, folder, "documents")
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    links = count_links(docs, TokenizerPair.load(*(_tokenizer(tokenizers, name) for name in names)))
    digest = F.arrow_udf(lambda texts: pa.concat_arrays(list(map(_digest, align_texts(texts, links)))), _DIGEST)
    return docs.select("doc_id", digest(docs["text"].cast("string")).alias("found")).select("doc_id", "found.*")


_DIGEST = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def _digest(texts: pa.ListArray) -> pa.StructArray:
    """Sums over the groups of each text, and a hash of them written as ``a1,a2|b1;a3|b2,b3``."""
    groups, bounds = texts.flatten(), np.append(0, np.cumsum(pc.list_value_length(texts)))

    def total(values) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds]))

    written = pc.binary_join_element_wise(*(pc.binary_join(groups.field(side).cast(pa.list_(pa.string())), ",") for side in "ab"), "|")
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), written), ";")
    columns = {
        "n_a": total(pc.list_value_length(groups.field("a"))),
        "n_b": total(pc.list_value_length(groups.field("b"))),
        "n_groups": pa.array(np.diff(bounds)),
        "n_links": pa.array(np.diff(bounds)),
        "n_best": total(groups.field("best").to_numpy(zero_copy_only=False)),
        "count_sum": total(groups.field("count")),
        "groups_sha256": pa.array([sha256(text).hexdigest() if text else "" for text in whole.cast(pa.binary()).to_pylist()], pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
