import pytest

from tests.llm.corpus import SCHEMA, make_edge_case_rows, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    add_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), SCHEMA)
    ).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id = 999")
