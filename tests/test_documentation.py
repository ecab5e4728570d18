"""Test that the README examples run and the example settings match the defaults."""

import re
from dataclasses import asdict, fields
from pathlib import Path

from burnish.settings import Settings

ROOT = Path(__file__).parents[1]


def test_example_settings_list_every_field_with_its_default():
    path = ROOT / "settings.example.toml"
    defaults = {
        name: list(value) if isinstance(value, tuple) else value
        for name, value in asdict(Settings()).items()
    }
    assert asdict(Settings.from_file(path)) == defaults
    assert all(field.name in path.read_text() for field in fields(Settings))


def test_readme_python_examples_run(spark, table, tmp_path):
    # Synthetic customer record.
    raw = table(
        "customer_id string, email string, signup_date string, country string",
        ("K", "a@b.c", "20240101", "x"),
    )
    raw.write.parquet(str(tmp_path / "inbox"))
    examples = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    assert examples
    for example in examples:
        namespace = {
            "spark": spark,
            "raw": raw,
            "inbox": tmp_path / "inbox",
            "output_folder": str(tmp_path / "out"),
        }
        exec(example, namespace)
        assert namespace["cleaned"].count() == 1
