"""Ledgers as published, with eleven columns and no movement id; feed lines; balance checks."""

import pytest
from pyspark.sql import functions as F

from txrisk.operators import balances, summaries
from txrisk.sources.feed import judged_lines
from txrisk.sources.tables import load_ledger

HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
)
# Made-up movements; the first two look alike but are two movements.
LINES = [
    "1,TRANSFER,50.00,C1,50.00,0.00,C2,0.00,0.00,1,0",
    "1,TRANSFER,50.00,C1,50.00,0.00,C2,0.00,0.00,1,0",
    "2,CASH_IN,10.00,C3,5.00,15.00,C4,30.00,20.00,0,0",
    "2,CASH_IN,10.00,C3,15.00,5.00,C4,20.00,30.00,0,0",
]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_ledger_without_ids_counts_every_row(spark, tmp_path, fmt):
    source = tmp_path / "ledger.csv"
    source.write_text("\n".join([HEADER, *LINES]) + "\n")
    if fmt == "parquet":
        target = str(tmp_path / "ledger.parquet")
        spark.read.option("header", "true").csv(str(source)).write.parquet(target)
        source = target
    ledger = load_ledger(spark, str(source), fmt)
    row = summaries.fraud_overview(ledger).first()
    assert (row["total_transactions"], row["total_fraud_cases"]) == (4, 2)
    errors = {r["type"]: (r["sender_errors"], r["receiver_errors"]) for r in balances.balance_errors(ledger).collect()}
    assert errors == {"TRANSFER": (0, 0), "CASH_IN": (1, 1)}


def test_csv_keeps_texts_as_they_are(spark, tmp_path):
    source = tmp_path / "ledger.csv"
    # Made-up account names: quoted empty, missing, with blanks, and with a comma, a quote and a line break.
    names = ['""', "", " C1 ", '"C,""1""\nC2"']
    source.write_text("\n".join(["nameOrig,type,step,amount", *[f"{name},PAYMENT,{step},1.00" for step, name in enumerate(names)]]))
    rows = load_ledger(spark, str(source), "csv").orderBy("step").collect()
    assert [row["nameOrig"] for row in rows] == ["", None, " C1 ", 'C,"1"\nC2']


def test_large_csv_file_is_split_unless_a_text_holds_a_line_break(spark, tmp_path):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        for name, text in (("plain", '"C,""1"""'), ("broken", '"C\n1"')):
            source = tmp_path / f"{name}.csv"
            source.write_text("\n".join([HEADER, *LINES * 100, LINES[0].replace("C1", text)]) + "\n")
            ledger = load_ledger(spark, str(source), "csv")
            assert (ledger.rdd.getNumPartitions() > 1) == (name == "plain")
            assert ledger.select("txn_id").distinct().count() == 401
            assert ledger.where(F.col("nameOrig") == text[1:-1].replace('""', '"')).count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_step_beyond_integer_is_rejected(spark):
    lines = [(LINES[0],), (LINES[0].replace("1,", "99999999999,", 1),)]
    feed = spark.createDataFrame(lines, "line string").select(
        F.monotonically_increasing_id().alias("line_id"), F.lit("f").alias("file_name"), F.lit(1).alias("line_no"), "line",
        F.current_timestamp().alias("file_loaded_at"),
    )
    assert sorted(str(r["reason"]) for r in judged_lines(feed).collect()) == ["None", "bad_step"]
