"""Tests for the corpus queries against the snapshot tables."""

import html
import re

import pytest

from orderlake.llm import queries
from orderlake.plain_sql import load_statement

SQL_STATEMENT_NAMES = {
    queries.repeated_passages: "repeated_passages",
    queries.similar_documents: "similar_documents",
    queries.document_likelihoods: "unigram_scores",
    queries.document_verdicts: "quality_signals",
}


@pytest.mark.parametrize("query", SQL_STATEMENT_NAMES)
def test_query_matches_reference_sql_on_shared_columns(
    spark, small_data, corpus_sql, query
):
    expected = (
        corpus_sql.sql(load_statement(SQL_STATEMENT_NAMES[query]))
        .to_arrow_table()
        .sort_by("doc_id")
    )
    actual = (
        query(spark, small_data)
        .toArrow()
        .select(range(expected.num_columns))
        .sort_by("doc_id")
    )
    assert actual.schema.types == expected.schema.types
    for column, values in expected.to_pydict().items():
        compare_exactly = not isinstance(values[0], float)
        assert actual[column].to_pylist() == (
            values if compare_exactly else pytest.approx(values, rel=1e-9)
        )


def test_page_texts_match_article_content(spark, small_data):
    def extract_article_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    pages = queries.read_table(spark, small_data, "pages").collect()
    actual = {
        row.page_id: row.text for row in queries.page_texts(spark, small_data).collect()
    }
    assert actual == {page.page_id: extract_article_text(page.html) for page in pages}


@pytest.mark.parametrize("query", [queries.mixed_sources, queries.document_verdicts])
def test_native_query_plans_avoid_python_udfs_and_cross_joins(
    spark, small_data, query, capsys
):
    query(spark, small_data).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
