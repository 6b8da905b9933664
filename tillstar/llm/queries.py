"""Run each text operator on a corpus directory, summarizing large results as counts and digests for auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import bpe, licenses
from tillstar.llm.compression import score_by_compression, train_compression_model
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.language import identify_languages, train_language_model
from tillstar.llm.near_duplicates import near_duplicate_groups
from tillstar.llm.pieces import tokenizer_path
from tillstar.llm.pii import find_personal_data
from tillstar.llm.quality_rules import (
    REPORTED_STATISTICS,
    apply_quality_rules,
    train_quality_rules,
)
from tillstar.llm.tables import read_table
from tillstar.llm.token_records import read_token_records, write_token_records
from tillstar.llm.url_filter import filter_urls
from tillstar.operators.frames import literal_table
from tillstar.schemas import TEXT, schema_of
from tillstar.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(documents.filter("not held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed thresholds and the quality model."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_rules(documents, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(documents, model).select(
        "doc_id", *REPORTED_STATISTICS, "base_failed", "kept", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token records, then read them back and return each one's offset, length and checksum."""
    records_dir = out_dir or create_scratch_folder(spark, "tokens")
    write_token_records(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        records_dir,
    )
    return read_token_records(spark, records_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) as ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is high quality. Training omits the 20% of labels in ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_compression_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_by_compression(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and top score. The base columns cover only license family mentions."""
    families = [template.label for template in licenses.MENTION_TEMPLATES]
    mentions = F.filter("notices", lambda notice: notice["label"].isin(families))

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["word"]).cast("long").alias("first_word"),
        F.array_max(mentions["word"]).cast("long").alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, along with the matching rule or blocked word."""
    rules = literal_table(
        spark, URL_RULES, schema_of(verdict=TEXT, host=TEXT, path=TEXT)
    )
    classified = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_word"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a digest of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.load_word_bpe(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
