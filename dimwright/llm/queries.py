"""Queries that run each corpus operator on a full table with its production settings.

Every query takes a Spark session and the directory containing the tables. Where an operator's output is large, such as
token ids or cleaned texts, the query returns a digest instead so that runs can be compared.
"""

import zlib
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2, trim

from dimwright.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    make_sliced_udf,
)
from dimwright.llm.bpe import BytePairEncoder, decode_documents, decode_token_ids
from dimwright.llm.exact_dedup import find_exact_duplicates
from dimwright.llm.frames import normalize_whitespace
from dimwright.llm.jaccard_join import find_similarity_classes
from dimwright.llm.licenses import LicenseClassifier, scan_licenses
from dimwright.llm.neighbours import VectorIndex
from dimwright.llm.packing import split_into_pieces, pack_pieces, choose_stream_count
from dimwright.llm.quality import score_quality
from dimwright.llm.substring_dedup import find_repeats, remove_repeats
from dimwright.llm.token_store import read_token_store, write_token_store
from dimwright.llm.tokens import (
    ID_TYPE,
    JsonTokenizer,
    encode_documents,
    token_count,
    resolve_tokenizer_path,
)
from dimwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlClassifier,
    classify_urls,
    label_by_host_words,
)
from dimwright.queries.workspace import Workspace

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 0

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def flag_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    groups = find_exact_duplicates(spark, Workspace(spark, sf_dir).input("documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
WINDOW copies AS (PARTITION BY spaced)
"""


def run_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary to show that the round trip is lossless."""
    encoder = BytePairEncoder.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    decoded = decode_documents(
        encode_documents(Workspace(spark, sf_dir).read("documents"), encoder), encoder
    )
    id_strings = pa.array(
        [f"{rank}," for rank in range(len(encoder.vocabulary.keys_by_rank()))]
    )

    def hash_token_ids(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                sha256(ids_csv[:-1]).hexdigest()
                for ids_csv in decode_token_ids(ids, id_strings).to_pylist()
            ]
        )

    return decoded.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        make_sliced_udf(spark, hash_token_ids, "string")("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise documents, split them into pieces of at most the sequence length, and checksum each piece's ids."""
    pieces = split_into_pieces(
        encode_documents(docs, JsonTokenizer(resolve_tokenizer_path(TOKENIZER)), END_ID)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def plan_packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document, or each piece of a long one, to a position in a packed training sequence."""
    docs = Workspace(spark, sf_dir).read("documents")
    return pack_pieces(
        build_document_pieces(docs).drop("ids"), choose_stream_count(docs)
    )


def classify_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL by the allow/block rules, falling back to a tree-based model if no rule matches."""
    pages = Workspace(spark, sf_dir).read("pages")
    return classify_urls(
        pages, URL_RULES, UrlClassifier.fit(label_by_host_words(pages))
    )


URL_VERDICTS_BY_RULE_SQL = r"""
WITH rules(ruling, domain, prefix) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, ruling AS verdict
FROM parts JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
QUALIFY length(rule) = max(length(rule)) OVER (PARTITION BY page_id)
"""


def detect_document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the licence notices in each document."""
    docs = Workspace(spark, sf_dir).read("documents")
    return scan_licenses(docs, LicenseClassifier.fit(docs))


def is_held_out() -> Column:
    """Return true for the 25% of documents whose labels are held out to evaluate the quality scores."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the quality labels, excluding the held-out set."""
    labels = Workspace(spark, sf_dir).read("labels")
    return labels.where(~is_held_out()).select("doc_id", col("quality").alias("label"))


def score_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of each document."""
    scored = score_quality(
        Workspace(spark, sf_dir).read("documents"), read_training_labels(spark, sf_dir)
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id."""
    docs = Workspace(spark, sf_dir).read("documents").select("doc_id", "text")
    digest = sha2(trim(normalize_whitespace("text")), 256).alias("kept_sha256")
    return remove_repeats(docs, find_repeats(docs)).select(
        "row.doc_id", "n_words", "n_removed", digest
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead = 13 AS whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT doc_id, place, word, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows),
covered AS (
    SELECT doc_id, place, word, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def find_near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8, and count their edges."""
    return find_similarity_classes(Workspace(spark, sf_dir).read("documents"))


def find_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding the query itself."""
    embeddings = Workspace(spark, sf_dir).read("embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % 20 == 0), 20
    )


def run_token_store_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to a store, then read them back and checksum them."""
    workspace = Workspace(spark, sf_dir)
    store_path = workspace.output("token_store")
    write_token_store(
        workspace.read("documents"),
        store_path,
        JsonTokenizer(resolve_tokenizer_path(TOKENIZER)),
        END_ID,
    )

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = batch["ids"].flatten().to_numpy(), lengths_to_offsets(
                batch["ids"].value_lengths().to_numpy()
            )
            checksums = [
                zlib.crc32(ids[start:end].astype(ID_TYPE))
                for start, end in pairwise(offsets)
            ]
            yield batch.set_column(3, "ids_crc32", pa.array(checksums, pa.int64()))

    tokens_df = read_token_store(spark, store_path)
    return map_batches(
        tokens_df,
        compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )
