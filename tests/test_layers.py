"""Shared layers follow their input."""

import shutil

from orrery.plans import series
from orrery.sources.layers import input_version
from orrery.sources.tables import read_table


def test_replaced_table_gives_new_layers(spark, tiny, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("plays", "songs", "albums"):
        shutil.copyfile(f"{tiny}/{name}.parquet", root / f"{name}.parquet")
    total = lambda: series.monthly_play_series(spark, str(root)).where("series = 'total'").groupBy().sum("y").first()[0]
    before, version = total(), input_version(spark, str(root))
    assert version == input_version(spark, str(root))
    few = read_table(spark, tiny, "plays").where("play_id % 3 = 0")
    (root / "plays.parquet").unlink()
    few.repartition(3).write.parquet(str(root / "plays.parquet"))
    spark.catalog.refreshByPath(str(root))
    assert input_version(spark, str(root)) != version
    assert 0 < total() < before
