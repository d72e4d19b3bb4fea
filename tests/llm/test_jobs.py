"""Test the built-in jobs and the corpus pipeline on sample and empty tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotewell.llm import jobs
from quotewell.llm.__main__ import main
from quotewell.workspace import write_and_reload
from tests.builders import make_df
from tests.compare import assert_same_table
from tests.jobs.runs import side_by_side
from tests.llm import plain

JOBS = {
    jobs.substring_dedup: "doc_id n_words n_removed kept_sha256",
    jobs.embedding_dedup: "vec_id n_links component_id kept",
    jobs.lattice_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    jobs.balanced_shards: "doc_id size text_crc32 law shard slot grown_shard",
    jobs.near_copy_dedup: "doc_id n_shingles component_id kept",
    jobs.sequence_packing: "doc_id piece start length ids_crc32 sequence_id offset",
    jobs.document_fingerprints: "doc_id fingerprint",
    jobs.source_mix: "doc_id size source_size target taken",
    jobs.secret_scan: "doc_id n_assign n_access n_hex base_sha256 spans",
    jobs.language_id: "doc_id held_out lang_pred score",
    corpus_pipeline.run: "doc_id piece start length ids sequence_id offset",
}


@pytest.fixture(scope="module")
def sample(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def on_empty_tables(spark, data_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), empty_dir / name
        )
    with side_by_side(
        spark,
        lambda job: job(spark.newSession(), str(empty_dir)).toArrow(),
        reversed(JOBS),
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_expected_columns_and_no_rows(on_empty_tables, job):
    result = on_empty_tables[job].result()
    assert " ".join(result.column_names).startswith(JOBS[job]) and result.num_rows == 0


@pytest.mark.parametrize("name", ["substring_dedup", "near_copy_dedup"])
def test_cli_job_matches_reference_sql(spark, larger_data_dir, tmp_path, name):
    main([name, "--data", larger_data_dir, "--save", str(tmp_path / name)])
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_table(
            pq.read_table(tmp_path / name),
            connection.sql(jobs.load_sql(name)).to_arrow_table(),
        )


def test_secret_scan_flags_only_documents_with_secrets(spark, data_dir, sample):
    rows_by_id = {
        row.doc_id: row for row in jobs.secret_scan(spark, data_dir).collect()
    }
    for doc in sample:
        row, spans = rows_by_id[doc["doc_id"]], [
            ":".join(map(str, finding))
            for finding in plain.find_secrets_by_pattern(doc["text"])
        ]
        assert row.base_sha256 == sha256(
            ",".join(spans)
        ) and row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )


def test_language_id_is_accurate_on_held_out_documents(spark, larger_data_dir):
    rows = (
        jobs.language_id(spark, larger_data_dir)
        .join(jobs.read_documents(spark, larger_data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) > 0.97 * len(correct) and not any(row.rejected for row in rows)


def test_each_pipeline_stage_produces_expected_output(
    spark, data_dir, sample, tmp_path
):
    longest_doc = max(sample, key=lambda doc: len(doc["text"]))
    # The noise and the password are synthetic test data.
    noise = "zqxj vkwq jjqz xxvk " * 30
    secret = "The password = hunter2hunter2 of the thing."
    texts = [None, noise, longest_doc["text"] + " and more", secret]
    injected_rows = [
        (10_000 + n, text, None, "planted", len(text or ""))
        for n, text in enumerate(texts)
    ]
    docs_df = jobs.read_documents(spark, data_dir)
    stage_dfs = [docs_df.union(make_df(spark, injected_rows, docs_df.schema.toDDL()))]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_and_reload(
                stage(spark, stage_dfs[-1], data_dir), str(tmp_path / name)
            )
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, masked, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    assert {row.doc_id for row in set(raw) - set(filtered)} == {10_000, 10_001}
    groups = plain.near_copy_groups([(row.doc_id, row.text) for row in filtered], 80)
    assert sorted(deduplicated) == sorted(
        row for row, (*_, is_kept) in zip(filtered, groups) if is_kept
    )
    assert {row.doc_id for row in set(masked) - set(deduplicated)} == {
        row.doc_id for row in deduplicated if plain.find_secrets_by_pattern(row.text)
    }
    assert all(
        not plain.find_secrets_by_pattern(row.text) and row.n_chars == len(row.text)
        for row in masked
    )
    masked_word_count, mixed_word_count = (
        sum(len(plain.split_words(row.text)) for row in rows)
        for rows in (masked, mixed)
    )
    assert set(mixed) <= set(masked) and mixed_word_count == pytest.approx(
        1.5 * masked_word_count, rel=0.05
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
