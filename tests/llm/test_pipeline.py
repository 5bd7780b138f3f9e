"""Test the effect of each pipeline stage and that every job handles empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from doorward.llm import jobs, pieces
from doorward.llm.__main__ import JOBS, main
from doorward.plans.lineage import materialize
from doorward.sources.literals import create_literal_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    create_literal_df(spark, [], "vec_id long, embedding array<float>").write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(1)
    clean = {doc_id: generate_text(rng, 200) for doc_id in range(80)}
    boilerplate = generate_text(rng, 60, per_line=60)
    unique_text = generate_text(rng, 80)
    single_line = generate_text(rng, 300, per_line=300)
    # Inject corrupted text, an exact duplicate, a shared passage and a near-duplicate.
    injected = {
        100: clean[0].upper(),
        101: clean[1],
        102: boilerplate,
        103: f"{unique_text}\n{boilerplate}",
    }
    injected |= {104: single_line, 105: f"{single_line} Ed."}
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}")
        for doc_id, text in (clean | injected).items()
    ]
    docs = source_df = documents(
        spark, rows + [row for row in make_edge_case_rows() if row[0] != 9012]
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := materialize(stage(spark, docs, "")))
    assert all(output.columns == source_df.columns for output in outputs[:-1])
    filtered, trimmed, deduplicated, mixed = (
        collect_tuples(output, "doc_id", "text") for output in outputs[:-1]
    )

    assert dict(filtered).keys() & {*clean, *injected, 9001, 9003, 9005} == {
        *clean,
        *injected,
    } - {100}
    assert dict(filtered).keys() - dict(trimmed).keys() == {101}
    assert (
        dict(trimmed).items() >= (clean | {102: boilerplate, 103: unique_text}).items()
    )
    assert outputs[1].where("n_chars <> length(text)").isEmpty()
    assert {doc_id for doc_id, _ in Counter(trimmed) - Counter(deduplicated)} == {
        105,
        9009,
    }
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(text.split()) for _, text in stage_rows)
        for stage_rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    model = pieces.load_piece_model(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))
    assert (
        collect_tuples(pieces.decode_documents(docs, model), "doc_id", "text") == mixed
    )


@pytest.mark.parametrize("name", JOBS)
def test_command_writes_empty_result_for_empty_input(spark, empty_dir, tmp_path, name):
    main([name, "--input", empty_dir, "--result", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").isEmpty()


def test_end_to_end_run_encodes_most_sample_documents(spark, small_dir):
    doc_counts = Counter(
        collect_tuples(corpus_pipeline.run(spark, small_dir), "doc_id", "round_trip")
    )
    assert (
        len(doc_counts) > 100
        and max(doc_counts.values()) == 2
        and all(round_trip for _, round_trip in doc_counts)
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    calls = []

    def keep_even(spark, docs, sf_dir):
        calls.append("keep_even")
        return docs.where("doc_id % 2 = 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("fail_once")
        if calls.count("fail_once") == 1:
            raise OSError("interrupted")
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("keep_even", keep_even), ("fail_once", fail_once)]
    )
    with pytest.raises(OSError, match="interrupted"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    resumed_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert calls == ["keep_even", "fail_once", "fail_once"]
    assert collect_tuples(resumed_df) == collect_tuples(
        jobs.read_documents(spark, small_dir).where("doc_id % 2 = 0")
    )


def test_pipeline_handles_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()
