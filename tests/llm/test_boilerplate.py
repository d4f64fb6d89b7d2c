from collections import defaultdict

from pyspark.sql.functions import col, concat_ws, lit, when

from priceproof.llm.boilerplate import (
    drop_boilerplate,
    hash_lines,
    remove_boilerplate,
    build_site_sketches,
    find_frequent_lines,
)
from priceproof.llm.queries import texts_without_boilerplate
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    run_reference_sql,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_query_matches_reference_sql_and_brute_force(spark, corpus):
    docs = read_table_rows(corpus, "documents")
    sites = defaultdict(set)
    for doc in docs:
        for line in filter(None, map(str.strip, doc["text"].split("\n"))):
            sites[line].add(doc["source"])
    retained = {
        doc["doc_id"]: [
            line for line in doc["text"].split("\n") if len(sites[line.strip()]) < 10
        ]
        for doc in docs
    }
    expected = run_reference_sql(corpus, "texts_without_boilerplate")
    assert {row["doc_id"]: row["text"] for row in expected} == {
        doc_id: "\n".join(retained[doc_id]) for doc_id in retained
    }
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(texts_without_boilerplate(spark, str(corpus)), expected)


def test_threshold_is_exact_despite_approximate_merged_sketches(spark):
    site_counts = [100, 4000, *range(4990, 5011), 6000]
    text = concat_ws(
        "\n",
        *(when(col("id") < n_sites, f"on {n_sites} sites") for n_sites in site_counts),
    )
    lines = hash_lines(
        spark.range(6000).select(col("id").alias("doc_id"), text.alias("text")),
        site="doc_id",
    )
    sketches = build_site_sketches(lines.filter("doc.doc_id < 3000")).union(
        build_site_sketches(lines.filter("doc.doc_id >= 2000"))
    )
    actual = lines.filter("doc.doc_id = 0").join(
        find_frequent_lines(lines, sketches, 5000), "line_hash"
    )
    assert_same_rows(
        actual.select("line_no"),
        [(n,) for n, n_sites in enumerate(site_counts) if n_sites >= 5000],
    )


def test_edge_case_rows(spark, without_broadcasts):
    changed = [
        (
            (1, "Share this\nown one\n\n Share this\r\nend\n", "en", "a"),
            "own one\n\nend\n",
            2,
        ),
        ((2, "Share this", "en", "b"), "", 1),
        ((2, "own two\nShare this", "en", "c"), "own two", 1),
        ((None, "Share this\ntwo sites\n\n", None, None), "two sites\n\n", 1),
    ]
    unchanged = [
        *make_edge_case_documents(),
        *[(3, "two sites\n\n", "en", "a")] * 5,
        (4, "two sites\n\n", "en", "b"),
    ]
    cases = changed + [(row, row[1], 0) for row in unchanged]
    docs = with_conflicting_columns(
        create_df(spark, [row for row, _, _ in cases])
    ).withColumn("n_removed", lit("other"))
    result = remove_boilerplate(docs, min_sites=3)
    assert result.columns == [*docs.columns, "n_lines"]
    assert_same_rows(
        result.select("doc_id", "text", "n_removed"),
        [(row[0], text, n) for row, text, n in cases],
    )
    mirrored = [(5, "Share this\nmirrored", "en", site) for site in "abc"]
    cleaned_docs = drop_boilerplate(
        docs.unionByName(create_df(spark, mirrored), allowMissingColumns=True),
        min_sites=3,
    )
    assert cleaned_docs.dtypes == docs.dtypes
    expected = [(row[0], text) for row, text, _ in cases] + [
        row[:2] for row in mirrored
    ]
    assert_same_rows(cleaned_docs.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert remove_boilerplate(create_df(spark, [])).count() == 0
