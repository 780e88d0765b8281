"""Edge-case corpus fixtures shared by the operator tests."""

import pyarrow.parquet as pq
import pytest

from presslens.llm.queries import WORD_TOKENIZER
from presslens.llm.tokenizing import LibraryEncoder, get_tokenizer_path
from tests.llm.texts import create_documents_df, edge_case_texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return edge_case_texts()


@pytest.fixture(scope="session")
def odd_corpus(spark, texts, tmp_path_factory) -> str:
    """Write the edge-case texts as an unordered `documents` table with IDs starting at 0, and return its folder."""
    folder = tmp_path_factory.mktemp("odd-corpus")
    sources = ["a", "https://www.A/x", "b", None, ""]
    rows = [
        (doc_id, text, "en", sources[doc_id % 5]) for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        create_documents_df(spark, rows).toArrow(), folder / "documents.parquet"
    )
    return str(folder)


@pytest.fixture(scope="session")
def encoder() -> LibraryEncoder:
    return LibraryEncoder.from_file(get_tokenizer_path(WORD_TOKENIZER))
