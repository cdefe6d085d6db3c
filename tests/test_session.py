import pytest

from tillhouse.session import map_concurrently, start_session, with_settings


def test_derived_session_inherits_runtime_conf_without_modifying_parent(
    spark, set_conf
):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    set_conf("spark.sql.shuffle.partitions", 9)
    derived = with_settings(spark, {"spark.sql.shuffle.partitions": "2"})
    assert derived.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert derived.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "9"


def test_can_derive_from_session_reopened_with_cluster_conf(spark):
    reopened = start_session(settings={"spark.executor.memory": "2g"})
    derived = with_settings(reopened, {"spark.sql.shuffle.partitions": "2"})
    assert derived.conf.get("spark.sql.shuffle.partitions") == "2"


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 1, 2]
    ) == [30, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])
