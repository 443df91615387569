"""The warehouse refresh counts what it publishes without reading it again."""

from pyspark.sql.readwriter import DataFrameReader

from hearth.jobs import refresh


def test_rows_are_counted_as_they_are_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "SOURCES", [])
    monkeypatch.setattr(refresh, "PARTITIONS", {"days": ["day"]})
    monkeypatch.setattr(refresh, "STEPS", [
        ("days", lambda s, t, p: s.range(50).selectExpr("id", "nullif(id % 3, 0) as day").repartition(4)),
        ("none", lambda s, t, p: p("days").where("id < 0").groupBy("day").count()),
        ("empty", lambda s, t, p: s.range(5).where("false")),
        ("twice", lambda s, t, p: p("days").unionByName(p("days")).where("day is null")),
    ])
    reads, parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, path: reads.append(path.split("/")[-2]) or parquet(self, path))
    counts = refresh.refresh_warehouse(spark, "unused", str(tmp_path))
    assert counts == [("days", 50), ("none", 0), ("empty", 0), ("twice", 34)]
    assert reads == ["days"] * 3
