"""Streams of landed files, on sale lines made up for these tests."""

from __future__ import annotations

import os

from hearth.schemas import SALE_RECORDS
from hearth.streaming import lake


def test_a_backlog_is_one_micro_batch(spark, tmp_path):
    """Each micro-batch costs seconds, so their number must not grow with the files that wait."""
    landing, silver, checkpoint = (str(tmp_path / x) for x in ("landing", "silver", "checkpoint"))

    def land(numbers):
        for i in numbers:
            line = {"file_path": f"s3a://lake/dvf/2020/{i}.txt", "date_mutation": "31/01/2020", "valeur_fonciere": f"{i}000,00",
                    "code_departement": "59", "surface_reelle_bati": "10"}
            row = tuple(line.get(c) for c in SALE_RECORDS.fieldNames())
            spark.createDataFrame([row], SALE_RECORDS).coalesce(1).write.mode("append").parquet(landing)

    land(range(1, 5))
    assert lake.stream_clean_sales(spark, landing, silver, checkpoint).count() == 4
    land(range(5, 8))
    stored = lake.stream_clean_sales(spark, landing, silver, checkpoint)
    assert sorted(r.prix_m2 for r in stored.collect()) == [100.0 * i for i in range(1, 8)]
    assert sorted(f for f in os.listdir(f"{checkpoint}/commits") if not f.startswith(".")) == ["0", "1"]
