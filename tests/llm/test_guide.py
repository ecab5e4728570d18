"""Smoke test for the example in the `burnish.llm` README."""

import re
from importlib import resources

from tests.helpers import values
from tests.llm.corpus import DOCS_SCHEMA, generate_text


def test_readme_example_runs(spark, table, tmp_path):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (resources.files("burnish.llm") / "README.md").read_text(),
        re.S,
    )
    namespace = {
        "spark": spark,
        "docs": table(
            DOCS_SCHEMA, (1, generate_text(1, 30)), (2, generate_text(2, 30))
        ),
        "benchmark": table("item_id bigint, text string", (1, generate_text(2, 20))),
        "output_folder": str(tmp_path / "ids"),
    }
    exec(example, namespace)
    assert values(namespace["tokens"], "doc_id") == [1]
