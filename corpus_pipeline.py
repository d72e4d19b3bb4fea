"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Stage output is
written to Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.llm import credentials, jobs, languages, mixing, packing
from quotewell.llm.columns import restore_input_columns, stash_input_columns
from quotewell.llm.markov import fit_randomness, generate_synthetic_samples
from quotewell.llm.near_copies import drop_near_duplicates
from quotewell.llm.staging import staging
from quotewell.llm.tokens import resolve_tokenizer_path
from quotewell.workspace import resolve_output_dir, write_and_reload


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents, and drop texts that match none or contain no letters."""
    return languages.drop_rejected(docs, languages.fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity 0.8), keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents, and recompute `n_chars` where the text changes."""
    scanner = credentials.Scanner(fit_randomness(generate_synthetic_samples(docs)))
    if "n_chars" not in docs.columns:
        return credentials.redact_secrets(docs, scanner)
    redacted = credentials.redact_secrets(
        stash_input_columns(docs, "text", "n_chars").withColumn(
            "original", F.col("text")
        ),
        scanner,
    )
    length = F.length("text").cast(redacted.schema["n_chars"].dataType)
    n_chars = F.when(F.col("text") != F.col("original"), length).otherwise(
        F.col("n_chars")
    )
    return restore_input_columns(
        redacted.withColumn("n_chars", n_chars), docs, "text", "n_chars"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled rows are exact duplicates."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, jobs.WEIGHT_CYCLE),
        jobs.MIX_SCALE,
        jobs.MAX_EPOCHS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ids and position in a sequence."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path(jobs.TOKENIZER), jobs.SEQUENCE_TOKENS, jobs.END_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, and write the result to a new table at `output`.

    `output` defaults to a new path in the shared directory. Empty input produces an empty table.
    """
    docs = jobs.read_documents(spark, sf_dir)
    with staging(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        _, final_stage = STAGES[-1]
        return write_and_reload(
            final_stage(spark, docs, sf_dir),
            resolve_output_dir(spark, "sequences", output),
        )
