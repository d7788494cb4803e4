"""The shared folder comes from the session's checkpoint setting; written copies keep their rows."""

from __future__ import annotations

from basketlens.session import CHECKPOINT_DIR_KEY, cut_lineage, new_output_dir, recommended_conf, shared_dir


def test_shared_folder_is_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert shared_dir(spark) == configured.rstrip("/")
    first, second = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert first != second and first.startswith(configured.rstrip("/"))


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(0, 1000).selectExpr("id", "id % 7 AS k")
    copied = cut_lineage(df)
    assert sorted(map(tuple, copied.collect())) == sorted(map(tuple, df.collect()))


def test_recommended_settings_turn_on_adaptive_execution():
    conf = recommended_conf(64)
    assert conf["spark.sql.shuffle.partitions"] == "64"
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
