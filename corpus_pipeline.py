"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII masking and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, including any extra ones. Empty input produces empty output at every stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.files import Folder, join
from tillstar.llm import bpe
from tillstar.llm.batches import limit_arrow_batch_size
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.language import filter_by_language, train_language_model
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.pieces import tokenizer_path
from tillstar.llm.pii import mask_personal_data
from tillstar.llm.queries import WORD_TOKENIZER
from tillstar.llm.tables import read_table
from tillstar.scratch import create_scratch_folder, scratch_scope
from tillstar.session import build_session

# By the last stage, shuffles have grown the executor heaps, leaving less memory for the Python workers.
_ENCODE_CHUNK_BYTES = 8 << 20
# Marker file that records which corpus an output directory was built from.
_SOURCE_FILE = "_source"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not confidently match a labelled language."""
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows, exact duplicates and near-duplicates, keeping one row with the lowest ID per group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Documents with null or empty text are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and set ``n_chars`` to the masked text length. Null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Append ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    limit_arrow_batch_size(spark)
    encoded_df = bpe.encode(
        docs,
        bpe.load_word_bpe(tokenizer_path(WORD_TOKENIZER)),
        chunk_bytes=_ENCODE_CHUNK_BYTES,
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage.

    If ``out_dir`` is set, each output is committed there under its stage name only once fully written, and a rerun
    resumes after the last completed stage. Raises ``FileExistsError`` if ``out_dir`` belongs to a different corpus.
    Without ``out_dir``, each output is deleted once the next is written. A stage's scratch tables are always
    deleted when the stage ends.
    """

    def run_stages(stages: Sequence[tuple]) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (name, stage) = stages
        folder = Folder(spark, out_dir or create_scratch_folder(spark, name))
        if not folder.exists(name):
            with scratch_scope(), folder.staging() as staging_dir:
                stage(spark, run_stages(upstream_stages), sf_dir).write.parquet(
                    join(folder.path, staging_dir)
                )
                folder.rename(staging_dir, name)
        return spark.read.parquet(join(folder.path, name))

    if out_dir:
        _register_output_source(Folder(spark, out_dir), Folder(spark, sf_dir).uri())
    return run_stages(STAGES)


def _register_output_source(output: Folder, corpus_uri: str) -> None:
    if not output.exists(_SOURCE_FILE):
        output.write_text(_SOURCE_FILE, corpus_uri)
    elif (registered_uri := output.read_text(_SOURCE_FILE)) != corpus_uri:
        raise FileExistsError(f"{output.path} holds the results of {registered_uri}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the table of each stage"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    print("documents", read_table(spark, args.input, "documents").count())
    run(spark, args.input, args.output)
    for name, _ in STAGES:
        if Folder(spark, args.output).exists(name):
            print(name, spark.read.parquet(join(args.output, name)).count())


if __name__ == "__main__":
    main()
