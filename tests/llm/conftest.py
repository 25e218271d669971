import pyarrow.parquet as pq
import pytest

from tests.llm.samples import COLUMNS, make_documents, make_edge_case_rows


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def folder(spark, rows, tmp_path_factory):
    """Path to a data directory whose documents table contains ``rows``."""
    path = str(tmp_path_factory.mktemp("corpus"))
    make_documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("no-corpus"))
    make_documents(spark, []).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Realistic documents from ``sample_dir``, in the same tuple format as ``rows``."""
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/documents.parquet", columns=COLUMNS)
            .to_pydict()
            .values()
        )
    )
