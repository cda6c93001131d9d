"""Corpus jobs, each applying one operator to a full table with production settings."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    when,
)

from offerloom.llm import exact_dedup, mixing, url_filter
from offerloom.llm.documents import document_key, text_or_empty
from offerloom.llm.multi_index import find_nearest_neighbours
from offerloom.llm.near_dedup import find_near_duplicates
from offerloom.llm.packing import pack_documents
from offerloom.llm.quality import score_quality
from offerloom.llm.sharding import assign_shards
from offerloom.llm.staging import materialise_compacted
from offerloom.llm.tokens import Vocabulary
from offerloom.llm.url_filter import ALLOW, BLOCK, UrlRule, build_site_rules
from offerloom.llm.warc_reader import read_archives, resolve_revisits
from offerloom.llm.warc_writer import PAGE_ID_FIELD, write_archives
from offerloom.runtime import new_run_path
from offerloom.sources.tables import read_table

SITE_RULES = (
    *build_site_rules(BLOCK, "net", "/"),
    *build_site_rules(ALLOW, "example.net", "/en/"),
    *build_site_rules(BLOCK, "example.com", "/de/"),
    *build_site_rules(ALLOW, "org", "/fr/"),
)

# Spam hosts and non-text files, blocked only when no site rule matches.
SPAM_PATTERNS = (
    "*casino**",
    "*cheap-pills**",
    "*viagra**",
    "*porn**",
    "*/**.exe",
    "*/**.apk",
)

QUERY_STRIDE = 20
N_NEIGHBOURS = 20
N_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
SOURCE_WEIGHTS = mixing.cyclic_weights([5, 2, 1])
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""

URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(verdict, CASE WHEN regexp_matches(host, 'casino|cheap-pills|viagra|porn')
                                OR ends_with(path, '.exe') OR ends_with(path, '.apk')
                              THEN 'block' ELSE 'allow' END) AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the exact duplicate that is kept, with their normalised text digest."""

    @arrow_udf("string")
    def sha256(texts: pa.Array) -> pa.Array:
        digests = (
            hashlib.sha256(exact_dedup.normalise_bytes(text.as_py())) for text in texts
        )
        return pa.array([digest.hexdigest() for digest in digests], pa.string())

    documents = read_table(spark, input_dir, "documents")
    digest = sha256(text_or_empty().cast("binary")).alias("text_sha256")
    digests = documents.select(document_key(), digest).distinct()
    duplicates = exact_dedup.find_exact_duplicates(documents).join(digests, "document")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by its URL; ``rule`` is the site rule that applied, if any."""
    spam_rules = [UrlRule(pattern, BLOCK, pattern) for pattern in SPAM_PATTERNS]
    pages = read_table(spark, input_dir, "pages").select("page_id", "url")
    verdicts = url_filter.apply_url_rules(pages, [*SITE_RULES, *spam_rules])
    site_rule = when(~col("rule").isin(*SPAM_PATTERNS), col("rule"))
    return verdicts.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the quality model from the labelled documents, then score and classify all of them."""
    documents, labels = [
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    ]
    return score_quality(documents, labels).drop("document")


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the document that is kept."""
    clusters = find_near_duplicates(read_table(spark, input_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding by maximum inner product."""
    is_query = col("vec_id") % QUERY_STRIDE == 0
    return find_nearest_neighbours(
        read_table(spark, input_dir, "embeddings"), is_query, N_NEIGHBOURS
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to shards of near-equal byte size, co-locating identical texts."""
    text = text_or_empty()
    documents = read_table(spark, input_dir, "documents").select(
        document_key(),
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    key = col("document")
    sharded = assign_shards(
        documents, N_SHARDS, group=key["text_hash"], size=col("size"), identity=key
    )
    # Balancing by bytes does not define where a row moves when a shard is added, hence the null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "document.doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many words to sample from each document to match the source weights."""
    plan = mixing.plan_mix(read_table(spark, input_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack related documents into sequences and return the chunks with a token ID checksum."""
    chunks = pack_documents(
        read_table(spark, input_dir, "documents"), load_training_vocabulary()
    )
    crc = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, in the shared directory by default, and read them back."""
    archive_dir = f"{output_dir or new_run_path(spark)}/archives"
    pages = read_table(spark, input_dir, "pages")
    write_archives(pages, archive_dir)
    fields = col("fields")
    records = read_archives(spark, archive_dir).select(
        fields[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("refers_to"),
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(
        materialise_compacted(records, like=pages), "page_id", *payload_cols
    ).select(
        "page_id",
        *[coalesce(f"original.{name}", name).alias(name) for name in payload_cols],
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the training tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Vocabulary.load(path, END_OF_DOCUMENT)
