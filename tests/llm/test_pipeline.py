import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import (
    WORDS,
    count_contiguous_sequences,
    compute_expected_pieces,
)
from tests.support import assert_same_rows, collect_rows


def write_inputs(spark, input_dir, doc_rows: list[tuple], benchmark_rows: list[tuple]):
    docs_df = with_conflicting_columns(
        create_df(spark, doc_rows).withColumn("n_chars", length("text").cast("long"))
    )
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    return docs_df


def test_applies_all_stages_and_skips_them_on_rerun(spark, tmp_path, monkeypatch):
    clean_rows = [
        (n, f"{generate_prose(n)}\nFollow us for more", "en", f"site{n}")
        for n in range(12)
    ]
    duplicate_text = generate_prose(100, 3000)
    benchmark_text = generate_prose(101, 30)
    dirty_rows = [
        (20, generate_prose(20).replace(" ", "### "), "en", "a"),
        *(
            (n, duplicate_text + suffix, "en", "a")
            for n, suffix in ((30, ""), (31, ""), (32, " more"))
        ),
        (40, f"{generate_prose(40)} {benchmark_text}", "en", "a"),
        *((n, generate_prose(50), "en", f"mirror{n}") for n in range(50, 62)),
    ]
    docs_df = write_inputs(
        spark,
        tmp_path,
        clean_rows + dirty_rows + make_edge_case_documents(),
        [(1, benchmark_text)],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    remaining_ids = [
        *range(12),
        30,
        31,
        32,
        40,
        *range(50, 62),
        9004,
        9006,
        9006,
        9006,
        None,
    ]
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [[], [], [31, 32, *range(51, 62), 9006], [40]]
    ):
        stage_output = pq.read_table(tmp_path / "out" / name / "1")
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert stage_output.column_names == docs_df.columns
        assert_same_rows(
            stage_output.select(["doc_id"]), [(doc_id,) for doc_id in remaining_ids]
        )
    output_rows = [
        (doc["doc_id"], doc["text"], doc["n_chars"]) for doc in stage_output.to_pylist()
    ]
    assert (0, generate_prose(0), len(generate_prose(0))) in output_rows
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        compute_expected_pieces(output_rows, WORDS, 4096),
    )
    assert count_contiguous_sequences(collect_rows(packed_df), 4096)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")),
        collect_rows(packed_df),
    )


def test_changed_input_invalidates_previous_stage_outputs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, lambda _, docs_df, __: docs_df) for name in ("first", "second")],
    )
    for name, doc_id in (("a", 1), ("b", 2)):
        write_inputs(spark, tmp_path / name, [(doc_id, "text")], [])
        result_df = corpus_pipeline.run(
            spark, str(tmp_path / name), str(tmp_path / "out")
        )
        assert_same_rows(result_df.select("doc_id"), [(doc_id,)])
    result_df.write.parquet(str(tmp_path / "b/documents.parquet"), mode="append")
    assert (
        corpus_pipeline.run(spark, str(tmp_path / "b"), str(tmp_path / "out")).count()
        == 2
    )


def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, tmp_path):
    rows = make_edge_case_documents()
    docs_df = write_inputs(spark, tmp_path, rows, [(1, "again again")])
    doc_ids = [row[0] for row in rows]
    expected = {
        "line_dedup": doc_ids,
        "simhash_near_dedup": [9003, 9004, 9005, 9006, 9006, None, 9000],
        "benchmark_decontamination": [doc_id for doc_id in doc_ids if doc_id != 9005],
    }
    for name, expected_ids in expected.items():
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
        assert result_df.columns == docs_df.columns
        assert_same_rows(result_df.select("doc_id"), list(zip(expected_ids)))
    packed_df = corpus_pipeline.best_fit_packing(spark, docs_df, str(tmp_path))
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        compute_expected_pieces(rows, WORDS, 4096),
    )


def test_empty_tables(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
