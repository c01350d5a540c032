"""Operators that turn raw text into training data for language models.

Documents are DataFrames with an integer `doc_id` and a `text` column; pages have `page_id`, `url` and
`html`. Unless documented otherwise:

- null text is treated as empty, and empty input produces an empty result with the usual schema;
- reports return one row per input row, including duplicate rows and null or duplicate ids, and
  ignore any other input columns;
- filters preserve all input columns, regardless of their names.

This package is not imported by the rest of the project.
"""

from equipoise.plans.staging import register_module_by_value

register_module_by_value(__name__)
