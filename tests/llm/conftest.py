import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def plans_of(monkeypatch, capsys):
    """Capture the physical plans of a DataFrame and its intermediate Parquet writes as a string."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    def capture_plans(build_df):
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        build_df().explain()
        return capsys.readouterr().out

    return capture_plans
