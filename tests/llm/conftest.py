import pytest

from skyledger.llm.corpus import TABLE_SCHEMAS
from skyledger.sources.snapshot import table_path
from tests.llm.support import make_df


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for name, schema in TABLE_SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(table_path(corpus_dir, name))
    return corpus_dir
