"""Ready-made corpus jobs over a folder that holds `documents.parquet` and `embeddings.parquet`.

Each applies one operator to a whole table and reports on every row, with digests in place of texts.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.llm import credentials, languages, mixing, packing
from quotewell.llm.embeddings import group_similar_vectors
from quotewell.llm.fingerprints import add_fingerprints
from quotewell.llm.lattice import Vocabulary
from quotewell.llm.likelihood import score_documents
from quotewell.llm.markov import fit_randomness, generate_synthetic_samples
from quotewell.llm.near_copies import Likeness, group_near_duplicates
from quotewell.llm.sharding import assign_shards
from quotewell.llm.substrings import remove_repeated_substrings
from quotewell.llm.texts import split_words
from quotewell.llm.tokens import resolve_tokenizer_path
from quotewell.sources.tables import table_path

# Training data settings: source weighting, oversampling and sequence packing.
WEIGHT_CYCLE = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2

SUBWORD_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 35) -> DataFrame:
    """Remove repeated substrings and return each document's word counts and a digest of the remaining words."""
    deduplicated_text = F.array_join(split_words("text"), " ")
    return remove_repeated_substrings(read_documents(spark, data_dir), window).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(deduplicated_text, 256).alias("kept_sha256"),
    )


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return group_similar_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings")), threshold
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under a subword model trained with a 1/7 holdout."""
    vocabulary = Vocabulary.read(
        resolve_tokenizer_path(SUBWORD_MODEL_FILE, tokenizer_dir)
    )
    return score_documents(
        read_documents(spark, data_dir), vocabulary, _is_held_out(one_in=7)
    )


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    The sharding strategy (`law`) is `bytes`. It cannot predict a row's shard after another shard is added,
    so `grown_shard` is null.
    """
    docs = read_documents(spark, data_dir)
    checksummed = docs.select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    return assign_shards(checksummed, n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_copy_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return group_near_duplicates(read_documents(spark, data_dir), Likeness(threshold))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    docs = read_documents(spark, data_dir)
    chunks = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(
        checksummed, SEQUENCE_TOKENS, packing.compute_pool_count(docs)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Order MinHash fingerprint, which can be stored for comparison with later versions."""
    return add_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target size."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE),
        MIX_SCALE,
        MAX_EPOCHS,
        seed,
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end` spans, with counts and a digest of the pattern matches."""

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    docs = read_documents(spark, data_dir)
    pattern_kinds = credentials.SECRET_KINDS[:-1]
    return credentials.scan_secrets(
        docs, credentials.Scanner(fit_randomness(generate_synthetic_samples(docs)))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained with a 1/4 holdout."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(one_in=4).alias("held_out")
    )
    models = languages.fit_languages(docs.filter("NOT held_out"))
    return languages.identify_languages(docs, models).drop("text", "lang")


JOBS = {
    job.__name__: job
    for job in (
        substring_dedup,
        embedding_dedup,
        lattice_scores,
        balanced_shards,
        near_copy_dedup,
        sequence_packing,
        document_fingerprints,
        source_mix,
        secret_scan,
        language_id,
    )
}


def load_sql(name: str) -> str:
    """Load a job's equivalent DuckDB query. Available only for the two jobs fully expressible in SQL."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out(one_in: int) -> Column:
    """Flag holdout rows by the CRC32 of their id, so other tools can reproduce the split. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % one_in).eqNullSafe(2)
