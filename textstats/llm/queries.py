"""Training-data jobs over the corpus tables in one folder.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet, and works on whole tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textstats.llm.collision_search import nearest_vectors
from textstats.llm.decontamination import benchmark_leaks
from textstats.llm.license_scan import license_notices
from textstats.llm.mixing import mix_sources
from textstats.llm.ngram_join import ngram_jaccard_join
from textstats.llm.quality_classifier import fit_quality_model, score_quality
from textstats.llm.quality_rules import quality_verdicts
from textstats.llm.repeats import kept_content, repeated_spans
from textstats.llm.scratch import Scratch
from textstats.llm.secret_scan import scan_secrets
from textstats.llm.sharding import kd_shards
from textstats.llm.vector_codes import compress_vectors
from textstats.llm.warc import read_warc, write_warc
from textstats.plans.workspace import output_dir
from textstats.sources.tables import read_table

#: Words a source gets in the mix, against the others; repeats in source order.
SOURCE_WEIGHTS = (5, 2, 1)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its edit distance."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies: 3-word shingles with a Jaccard index of 0.9 or more."""
    return ngram_jaccard_join(read_table(spark, folder, "documents"), words=3, percent=90)


def quality_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with each document's slot."""
    return kd_shards(read_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that a mix by source weights takes, repeats counted."""
    mixed = mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by a model fitted on four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality_model(docs, labels.where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: numbers by pattern, a digest of those spans, and all spans."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere too.

    A string can end inside a character; ``text`` has a replacement character there.
    """
    found = kept_content(repeated_spans(read_table(spark, folder, "documents"), length=400))
    size = F.octet_length("content").cast("long")
    return found.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives under the shared checkpoint folder, as read back from them."""
    archive = output_dir(spark, "warc-pages")
    write_warc(read_table(spark, folder, "pages"), archive, shard_bytes=32 << 20, roll_bytes=4 << 20)
    return read_warc(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a license notice, and how much of the notice they have."""
    return license_notices(read_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings, with the error of each and of all with its label."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    coded = Scratch(spark, "vector-codes").save(coded, "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for x in codebooks.ravel().tolist()).encode()).hexdigest()
    with_totals = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return with_totals.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"))
