import re
from pathlib import Path


def test_readme_examples_run(spark, tmp_path):
    readme = Path(__file__).parents[1] / "README.md"
    examples = re.findall(r"```python\n(.*?)```", readme.read_text(), re.DOTALL)
    exec("\n".join(examples), {"folder": str(tmp_path)})
    spark.catalog.uncacheTable("released_members")
