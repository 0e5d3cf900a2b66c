"""CSV export and checked re-import."""

import glob
import os

from pyspark.sql import functions as F

from edge_tables import edge_sources
from tallyspark.operators.export import export_reports
from tallyspark.operators.ledger import processed_ledger
from tallyspark.schemas import LEDGER
from tallyspark.sources.csv_files import read_csv_checked, write_csv


def test_ledger_round_trip_keeps_values(spark, scratch):
    ledger = processed_ledger(edge_sources(spark))
    # Made-up awkward names: commas, quotes, outer spaces and an empty string.
    odd_names = F.when(F.col("transaction_id") == 8, F.lit('Mensah, "Ama"')) \
                 .when(F.col("transaction_id") == 9, F.lit("  spaced  ")) \
                 .when(F.col("transaction_id") == 12, F.lit("")) \
                 .otherwise(F.col("customer_name"))
    ledger = ledger.withColumn("customer_name", odd_names)
    path = os.path.join(scratch, "ledger")
    write_csv(ledger, path)
    rows, bad = read_csv_checked(spark, path, LEDGER)
    assert bad.count() == 0
    assert rows.exceptAll(ledger).count() == 0 and ledger.exceptAll(rows).count() == 0
    assert rows.filter(F.col("breakage_fee_applied").isNull()).count() == 3


def test_unparsable_lines_are_quarantined(spark, scratch):
    ledger = processed_ledger(edge_sources(spark))
    path = os.path.join(scratch, "ledger")
    write_csv(ledger, path)
    header = open(glob.glob(os.path.join(path, "*.csv"))[0]).readline()
    with open(os.path.join(path, "part-hand-edited.csv"), "w") as fh:
        fh.write(header)
        fh.write("1,deposit,too,few\n")
        fh.write("not-a-number" + ",x" * 22 + "\n")
    rows, bad = read_csv_checked(spark, path, LEDGER)
    assert rows.count() == ledger.count()
    quarantined = bad.collect()
    assert len(quarantined) == 2
    assert all(q.file_name.endswith("part-hand-edited.csv") for q in quarantined)
    assert {q.raw_line for q in quarantined} == {"1,deposit,too,few", "not-a-number" + ",x" * 22}


def test_reporting_run_writes_three_stamped_outputs(spark, scratch):
    out = os.path.join(scratch, "reports")
    counts = {r.report_name: r.row_count for r in
              export_reports(spark, edge_sources(spark), out, "2025-01-01 00:00:00", "20250101_000000").collect()}
    assert counts == {"final_processed_transactions": 21, "final_transaction_summary_report": 1,
                      "final_transaction_cohort_analysis": 4}
    names = sorted(os.listdir(out))
    assert names == ["final_processed_transactions_20250101_000000",
                     "final_transaction_cohort_analysis_20250101_000000",
                     "final_transaction_summary_report_20250101_000000"]
    summary_files = glob.glob(os.path.join(out, "final_transaction_summary_report_*", "*.csv"))
    assert len(summary_files) == 1
    assert open(summary_files[0]).readline().startswith("Report_Generation_Date,Total_Transactions,")
    # A second run with the same stamp must not overwrite the first.
    try:
        export_reports(spark, edge_sources(spark), out, None, "20250101_000000")
        raise AssertionError("an existing output was overwritten")
    except Exception as err:  # the writer refuses existing folders
        assert "already exists" in str(err).lower() or "path_already_exists" in str(err).lower()


def test_catalog_sources_give_the_same_ledger(spark, data_root):
    from tallyspark.sources.tables import (
        SOURCE_TABLES, catalog_tables, load_catalog_sources, load_ledger_sources, read_table,
    )
    folder = os.path.join(data_root, "sf0.001")
    for name in SOURCE_TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    listed = {r.table_name for r in catalog_tables(spark).collect()}
    assert set(SOURCE_TABLES) <= listed
    a = processed_ledger(load_catalog_sources(spark))
    b = processed_ledger(load_ledger_sources(spark, folder))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_files_are_small_enough_for_one_task(spark, scratch):
    ledger = processed_ledger(edge_sources(spark)).coalesce(1)
    path = os.path.join(scratch, "ledger")
    write_csv(ledger, path, file_records=5)
    assert [spark.read.csv(f, header=True, multiLine=True).count() <= 5 for f in glob.glob(os.path.join(path, "*.csv"))] == [True] * 5
    rows, bad = read_csv_checked(spark, path, LEDGER)
    assert bad.count() == 0
    assert rows.exceptAll(ledger).count() == 0 and ledger.exceptAll(rows).count() == 0
