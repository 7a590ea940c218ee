"""Queries that run each operator on a directory of Parquet tables with typical settings, alongside DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.llm.chat import format_conversations
from rillwork.llm.exact_dedup import find_exact_duplicates
from rillwork.llm.fingerprints import fingerprint_documents, match_fingerprints
from rillwork.llm.line_dedup import remove_frequent_lines
from rillwork.llm.minhash import JaccardSimilarity
from rillwork.llm.mixing import MixPlan, mix_sources
from rillwork.llm.near_dedup import find_near_duplicates
from rillwork.llm.packing import pack_pieces
from rillwork.llm.quality import train_quality_model
from rillwork.llm.substring_dedup import remove_repeated_passages
from rillwork.llm.tokens import tokenize_documents
from rillwork.llm.url_filter import classify_urls
from rillwork.llm.warc import parse_page_id, write_archives
from rillwork.llm.warc_salvage import read_archives
from rillwork.llm.whitening import fit_whitening, is_valid_vector
from rillwork.session import new_scratch_path

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
REPEATING_WEIGHTS = (3, 1, 2)
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a weighted mix of 1.5 times the corpus size, with at most two passes over any source."""
    return mix_sources(
        docs,
        lambda rank: REPEATING_WEIGHTS[rank % len(REPEATING_WEIGHTS)],
        share=1.5,
        most_passes=2,
    )


def without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and return per-document counts and checksums."""
    cleaned = remove_frequent_lines(
        read_table(spark, data_dir, "documents"), min_documents=10
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


WITHOUT_FREQUENT_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that appear in earlier documents, and return per-document counts and checksums."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams and a Jaccard threshold of 80%."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(width=2, percent=80)
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix takes from each document."""
    return weighted_mix(read_table(spark, data_dir, "documents")).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and allow/block verdict for each page's URL."""
    rules = spark.sql(f"VALUES {', '.join(map(str, URL_RULES))}").toDF(
        "host", "path", "verdict"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every twentieth document's spot signatures against all documents, at a similarity of at least 80%."""
    fingerprints = fingerprint_documents(read_table(spark, data_dir, "documents"))
    return match_fingerprints(
        fingerprints.filter("doc_id % 20 = 0"), fingerprints, threshold=0.8
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversation turns as ChatML, excluding conversations that are a prefix of a longer one."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(
        read_table(spark, data_dir, "documents"), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH plain AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM plain WINDOW same AS (PARTITION BY text)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probabilities of being high quality and non-toxic, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return train_quality_model(docs, read_table(spark, data_dir, "labels")).score(docs)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto eight whitened components and report each component's explained variance ratio.

    Values are first converted to fixed point, with a scale of 1,024 and an offset. This makes ``deviation``,
    the squared distance from the mean times ``n`` squared, an exact integer; it is null on 64-bit overflow.
    """
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    fixed_point_df = valid_df.selectExpr(
        "vec_id",
        "transform(embedding, c -> try_add(floor(1024 * double(c)), 100000)) AS x",
    )
    model = fit_whitening(fixed_point_df, "x", components=8)
    whitened_df = model.apply(fixed_point_df, "x")
    totals = (
        whitened_df.select(F.posexplode("x"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    totals = F.lit([total for _, total in sorted(totals)]).cast("array<long>")
    n = F.lit(model.n).cast("long")
    scaled_diffs = F.zip_with(
        "x", totals, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.expr("0L"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    deviation_df = whitened_df.select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return (
        deviation_df.select("vec_id", "deviation", F.posexplode_outer("whitened"))
        .dropna(subset="pos")
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
                "explained"
            ),
            F.lit(model.identity_error(fixed_point_df, "x")).alias("identity_error"),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back and return each page's record."""
    path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).records.select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )
