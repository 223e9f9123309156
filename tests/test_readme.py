"""Check that the README example runs unmodified."""

import re
from pathlib import Path

from tests.compare import collect_sorted_rows

README = Path(__file__).parents[1] / "README.md"
FILES = {
    "shops": "shop_id,town\nS1,North\n",
    "sales": "sale_id,shop_id,amount\n1,S1,9\n1,S1,5\n2,S2,7\n,S1,1\n",
}


def test_readme_example_loads_landing_files(spark, tmp_path):
    for source, csv_text in FILES.items():
        (tmp_path / "landing" / source).mkdir(parents=True)
        (tmp_path / "landing" / source / "first.csv").write_text(csv_text, "utf-8")
    example, *_ = re.findall(
        r"```python\n(.*?)```", README.read_text("utf-8"), re.DOTALL
    )
    namespace = {"spark": spark, "root": tmp_path}
    exec(example, namespace)
    expected = [("1", 5.0, 1), ("2", 7.0, None)]
    assert (
        collect_sorted_rows(namespace["sales"], "sale_id", "amount", "shop_key")
        == expected
    )
