"""Test the corpus reports that are expressible in SQL against reference queries in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import queries
from tests.helpers import assert_tables_equal
from tests.llm.corpora import make_edge_case_documents, generate_overlapping_documents

SQL_BY_REPORT = {
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
}

parametrize_reports = pytest.mark.parametrize(
    "report", SQL_BY_REPORT, ids=lambda report: report.__name__
)


def run_reference_sql(data_dir, report):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(SQL_BY_REPORT[report]).to_arrow_table()


@parametrize_reports
def test_report_matches_sql_on_typical_data(spark, medium_dir, report):
    assert_tables_equal(
        report(spark, medium_dir), run_reference_sql(medium_dir, report)
    )


@parametrize_reports
def test_report_matches_sql_on_edge_cases(spark, tmp_path, report):
    ids, texts = zip(
        *make_edge_case_documents(), *generate_overlapping_documents(1, 40)
    )
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    pages = {"page_id": ids, "url": pa.nulls(len(ids), pa.string()), "html": texts}
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    assert_tables_equal(
        report(spark, str(tmp_path)), run_reference_sql(tmp_path, report)
    )
