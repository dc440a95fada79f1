"""Session sizing for cluster runs."""

from __future__ import annotations

from tracelens.session import MB, recommended_conf


def test_partitions_follow_input_volume():
    small = recommended_conf(input_bytes=10 * MB, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    huge = recommended_conf(input_bytes=100 * 1024**4, total_cores=8000)
    # 5 TB shuffled in 256 MB slices, unless more cores want work.
    assert int(huge["spark.sql.shuffle.partitions"]) == 24000
    wide = recommended_conf(100 * 1024**4, 1000, shuffled_bytes=10 * 1024**4)
    assert int(wide["spark.sql.shuffle.partitions"]) == 40960
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 * MB)
