"""Tests for the stored table of similar SMEs."""

import pyarrow.parquet as pq

from offerloom.plans.similarity import similar_smes
from offerloom.sources.store import Store


def test_output_files_are_ordered_by_sorting_before_explode(
    spark, odd_data, tmp_path, monkeypatch, capsys
):
    original_write = Store.write

    def explain_and_write(store, name, df):
        df.explain()
        return original_write(store, name, df)

    monkeypatch.setattr(Store, "write", explain_and_write)
    similar_smes(spark, odd_data, str(tmp_path))
    plan = capsys.readouterr().out
    assert plan.index("Generate posexplode") < plan.index("Sort [sme_id")
    tables = [pq.read_table(path) for path in tmp_path.rglob("*.parquet")]
    assert sum(map(len, tables))
    for table in tables:
        assert table == table.sort_by([("sme_id", "ascending"), ("rank", "ascending")])
