"""Index documents: the written files are small and hold every document."""

from __future__ import annotations

import os
from collections import Counter

from cellpulse.plans.ingest import export_index_documents
from cellpulse.schema import KPI_COLUMNS


def test_documents_are_written_compressed_and_whole(spark, tmp_path):
    columns = [f"CAST(id * 1.5 AS DOUBLE) AS {c}" if kind == "d" else f"CAST(id % 7 AS STRING) AS {c}" for _, c, kind in KPI_COLUMNS]
    spark.range(3000).selectExpr("id AS row_id", *columns).write.parquet(str(tmp_path / "cell_readings.parquet"))
    out = str(tmp_path / "documents")
    documents = [r.document for r in export_index_documents(spark, str(tmp_path), out).collect()]
    assert len(documents) == 3000
    assert Counter(r.value for r in spark.read.text(out).collect()) == Counter(documents)
    written = sum(os.path.getsize(os.path.join(out, name)) for name in os.listdir(out))
    assert written < sum(map(len, documents)) / 4
