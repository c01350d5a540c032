import pytest

from equipoise.llm.main_text import fit_content_model
from equipoise.llm.page_examples import generate_example_pages
from equipoise.llm.personal_data import fit_span_model
from equipoise.llm.personal_examples import generate_example_texts


@pytest.fixture(scope="session")
def span_model(spark):
    return fit_span_model(generate_example_texts(spark))


@pytest.fixture(scope="session")
def content_model(spark):
    return fit_content_model(generate_example_pages(spark))
