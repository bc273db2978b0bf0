"""The streaming ledger load when movements land in any order and copies land late."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from txrisk.operators.quality import valid_movements
from txrisk.sources.tables import MOVEMENT_SCHEMA
from txrisk.streaming import aggregates, alerts, ledger


def made_up_movements(count):
    """Movements made up for the test, loaded over two months; some are invalid, some lack ``loaded_at``."""
    rnd = random.Random(3)
    return [
        (
            txn, rnd.randint(0, 5), "TRANSFER", Decimal(txn), f"C{txn}", None, None, f"C{txn % 7}", None, None, txn % 2, 0,
            None if txn % 50 == 0 else datetime(2026, 1, 1) + timedelta(hours=rnd.randint(0, 1400)),
        )
        for txn in range(count)
    ]


def test_no_movement_is_lost_or_repeated_in_any_order(spark, tmp_path):
    rows = made_up_movements(400)
    landed = rows + random.Random(4).choices(rows, k=300)
    random.Random(5).shuffle(landed)
    landing, sink, result = (str(tmp_path / name) for name in ("landing", "ledger", "alerts"))
    for wave in range(3):
        part = spark.createDataFrame(landed[wave::3], MOVEMENT_SCHEMA)
        part.repartition(2).write.mode("append").parquet(landing)
        stream = ledger.movement_stream(spark, landing, files_per_trigger=1)
        ledger.drain(ledger.start_ledger_load(stream, sink, str(tmp_path / "load")))
        ledger.drain(alerts.start_mule_alerts(ledger.ledger_stream(spark, sink), result, str(tmp_path / "mules")))
    want = valid_movements(spark.createDataFrame(rows, MOVEMENT_SCHEMA))
    assert sorted(ledger.curated_ledger(spark, sink).collect(), key=str) == sorted(want.collect(), key=str)
    assert ledger.ledger_table(spark, sink).count() == len(rows)
    raised = alerts.raised_mule_alerts(spark, result)
    assert raised.count() == alerts.mule_alerts(spark, result).count() == 7


def test_no_alert_without_fraud(spark, tmp_path):
    landing, result = str(tmp_path / "landing"), str(tmp_path / "alerts")
    rows = [(*row[:10], 0, *row[11:]) for row in made_up_movements(20)]
    spark.createDataFrame(rows, MOVEMENT_SCHEMA).write.parquet(landing)
    ledger.drain(alerts.start_mule_alerts(ledger.movement_stream(spark, landing), result, str(tmp_path / "mules")))
    assert alerts.mule_alerts(spark, result).isEmpty()
    assert alerts.raised_mule_alerts(spark, result).isEmpty()


def test_a_load_writes_one_file_for_each_day(spark, tmp_path):
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "ledger")
    spark.createDataFrame(made_up_movements(400), MOVEMENT_SCHEMA).repartition(6).write.parquet(landing)
    ledger.drain(ledger.start_ledger_load(ledger.movement_stream(spark, landing), sink, str(tmp_path / "load")))
    parts = ledger.ledger_table(spark, sink).select("quality", "loaded_day").distinct().count()
    assert len(list((tmp_path / "ledger").glob("*/*/*.parquet"))) == parts


def test_micro_batches_follow_the_size_of_files(spark, tmp_path):
    landing = tmp_path / "landing"
    spark.createDataFrame(made_up_movements(400), MOVEMENT_SCHEMA).repartition(6).write.parquet(str(landing))
    size = max(file.stat().st_size for file in landing.glob("*.parquet"))
    for limit, batches in ((100 * size, 1), (size, 6)):
        stream = ledger.movement_stream(spark, str(landing), bytes_per_trigger=limit)
        query = ledger.start_ledger_load(stream, str(tmp_path / f"ledger-{limit}"), str(tmp_path / f"load-{limit}"))
        ledger.drain(query)
        assert len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == batches


def test_tier_counts_keep_their_state_in_few_partitions(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), tmp_path / "tiers"
    spark.createDataFrame(made_up_movements(50), MOVEMENT_SCHEMA).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        stream = ledger.movement_stream(spark, landing)
        ledger.drain(aggregates.start_tier_counts(stream, str(tmp_path / "result"), str(checkpoint)))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(list((checkpoint / "state" / "0").glob("[0-9]*"))) == aggregates.MEASURE_PARTITIONS


def test_mule_alerts_keep_accounts_in_the_partitions_asked_for(spark, tmp_path):
    landing, result, checkpoint = str(tmp_path / "landing"), str(tmp_path / "alerts"), tmp_path / "mules"
    spark.createDataFrame(made_up_movements(100), MOVEMENT_SCHEMA).write.parquet(landing)
    stream = ledger.movement_stream(spark, landing)
    ledger.drain(alerts.start_mule_alerts(stream, result, str(checkpoint), partitions=3))
    assert alerts.mule_alerts(spark, result).count() == 7
    assert len(list((checkpoint / "state" / "0").glob("[0-9]*"))) == 3
