"""SQL parity tests for the corpus jobs whose results can be fully expressed in SQL."""

import pytest

from lateline.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, write_corpus
from tests.llm.test_url_filter import EXPECTED_RULE_BY_URL
from tests.support import assert_same_rows, run_sql, read_table_rows

STATEMENTS = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Sample corpus plus edge-case texts and URLs, and a chain in which only adjacent documents are near-duplicates."""
    words = prose(1, 160).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 60, 10)]
    documents = read_table_rows(sample_dir, "documents") + make_documents(
        [*EDGE_CASE_TEXTS, "ONE", *chain], first_id=-100
    )
    edge_case_pages = [
        {"page_id": page_id, "url": url}
        for page_id, url in enumerate(EXPECTED_RULE_BY_URL, -100)
    ]
    pages = read_table_rows(sample_dir, "pages") + edge_case_pages
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, pages=pages
    )


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_same_rows(job(spark, corpus_dir), run_sql(corpus_dir, STATEMENTS[job]))
