import math

import duckdb
import pytest
from pyspark.sql.types import StructType

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, write_parquet
from wattmill.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.exact_copy_groups: queries_sql.EXACT_COPY_GROUPS,
    queries.repeated_line_report: queries_sql.REPEATED_LINE_REPORT,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    line = "A line that is long enough to count as a repeat"
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(f"{text or ''}\n\t{line.upper()} \r\n{line}" for text in EDGE_CASE_TEXTS),
    ]
    vectors = [
        [0.5, -0.5],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [0.0, 0.0],
        [-0.01, 0.3],
    ] * 9
    write_parquet(
        corpus_dir / "documents.parquet",
        StructType.fromDDL("doc_id bigint, text string"),
        enumerate(texts),
    )
    embeddings_schema = StructType.fromDDL("vec_id bigint, embedding array<float>")
    write_parquet(
        corpus_dir / "embeddings.parquet", embeddings_schema, enumerate(vectors)
    )
    return str(corpus_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
