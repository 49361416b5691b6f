"""Load jobs: year replacement, failing before any write, restart after a stopped run."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from builders import deduction, payout_line, process, report_row, table
from conftest import rows_of
from royalty_mart.functions.dates import duration_seconds
from royalty_mart.plans import loads
from royalty_mart.plans.dimensions import dim_work
from royalty_mart.schemas import INPUT_SCHEMAS
from royalty_mart.sources import store
from royalty_mart.sources.store import LockLost, exclusive
from royalty_mart.streaming import payout_stream


def write_inputs(spark, root, **tables):
    for name in INPUT_SCHEMAS:
        table(spark, name, tables.get(name, [])).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))


def small_inputs(years=(2016, 2017)):
    procs, lines, rows, deds = [], [], [], []
    for i, y in enumerate(years):
        procs.append(process(10 + i, y))
        rows.append(report_row(10 + i, y))
        lines.append(payout_line(10 + i, y))
        deds.append(deduction(10 + i, y, 3, 5))
    return {"processes": procs, "payout_lines": lines, "report_rows": rows, "deductions": deds}


def store_rows(spark, store, table_name):
    return rows_of(spark.read.parquet(store.path(table_name)))


def test_reloading_a_year_without_rows_empties_it_and_keeps_others(spark, scratch_dir):
    root, store = os.path.join(scratch_dir, "in"), loads.MartStore(os.path.join(scratch_dir, "mart"))
    write_inputs(spark, root, **small_inputs())
    loads.run_load_year(spark, root, store=store)
    years = {r.load_year for r in spark.read.parquet(store.path("fact_payout")).collect()}
    assert years == {2016, 2017}
    only_2016 = small_inputs(years=(2016,))
    write_inputs(spark, root, **only_2016)
    result = {(r.table_name, r.load_year): r.row_count
              for r in loads.run_load_year(spark, root, years=[2017], store=store).collect()}
    assert result[("fact_payout", 2017)] == 0
    fact = spark.read.parquet(store.path("fact_payout"))
    assert {r.load_year for r in fact.collect()} == {2016}


def test_repeated_member_fails_before_any_write(spark, scratch_dir):
    root, store = os.path.join(scratch_dir, "in"), loads.MartStore(os.path.join(scratch_dir, "mart"))
    # a member with two main domestic addresses, made up for the test
    address = {"adadnr": 1, "adadtp": "01", "asort": "Ort", "asponr": "100 00", "auland": None}
    member = {"mdmdnr": 5, "mdmdty": "01", "mdnamn": "Berg", "addresses": [address, address]}
    write_inputs(spark, root, members=[member], **small_inputs())
    assert [tuple(r) for r in loads.check_unique_keys(spark, root).collect()] == [
        ("stg_member", 5, 2)]
    with pytest.raises(loads.UniqueKeyViolation):
        loads.run_load_year(spark, root, store=store)
    assert not os.path.exists(store.root)


def test_full_commission_fails_before_any_write(spark, scratch_dir):
    root, store = os.path.join(scratch_dir, "in"), loads.MartStore(os.path.join(scratch_dir, "mart"))
    inputs = small_inputs()
    inputs["processes"] = [process(10, 2016, commissions=((100, 1),)), process(11, 2017)]
    write_inputs(spark, root, **inputs)
    with pytest.raises(loads.FullCommissionError):
        loads.run_load_year(spark, root, store=store)
    assert not os.path.exists(store.root)
    loads.run_load_year(spark, root, years=[2017], store=store)
    assert os.path.exists(store.path("fact_payout"))


def test_restart_after_a_stopped_run_matches_a_clean_load(spark, sf0001, scratch_dir):
    clean = loads.MartStore(os.path.join(scratch_dir, "clean"))
    broken = loads.MartStore(os.path.join(scratch_dir, "broken"))
    expected = rows_of(loads.run_load_year(spark, sf0001, store=clean))
    loads.run_load_year(spark, sf0001, store=broken)
    # Leftovers a stopped run could leave: an extra data file in a year, a
    # partial task folder, and a table holding only part of its rows.
    year_dir = os.path.join(broken.path("fact_payout"), "load_year=2017")
    spark.read.parquet(year_dir).limit(5).write.mode("append").parquet(year_dir)
    os.makedirs(os.path.join(broken.path("stg_report_rows"), "load_year=2016", "_temporary", "0"))
    spark.read.parquet(clean.path("dim_work")).limit(3).write.mode("overwrite").parquet(
        broken.path("dim_work"))
    first = rows_of(loads.run_restart_year_load(spark, sf0001, store=broken))
    second = rows_of(loads.run_restart_year_load(spark, sf0001, store=broken))
    assert first == expected and second == expected
    for name in [*loads.YEAR_STAGING_KEYS, *loads.FACT_KEYS, *loads.WHOLE_TABLE_KEYS]:
        assert store_rows(spark, broken, name) == store_rows(spark, clean, name), name


def test_load_result_counts_match_the_written_tables(spark, sf0001, scratch_dir):
    store = loads.MartStore(os.path.join(scratch_dir, "mart"))
    result = loads.run_load_year(spark, sf0001, store=store)
    for r in result.collect():
        df = spark.read.parquet(store.path(r.table_name))
        if r.load_year is not None:
            df = df.where(F.col("load_year") == r.load_year)
        assert df.count() == r.row_count, r.table_name


def test_loads_started_together_on_one_store_both_finish(spark, scratch_dir):
    root, store = os.path.join(scratch_dir, "in"), loads.MartStore(os.path.join(scratch_dir, "mart"))
    write_inputs(spark, root, **small_inputs())
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(lambda: loads.run_load_staging(spark, root, store=store).collect()) for _ in range(2)]
        first, second = (sorted(map(tuple, r.result()), key=str) for r in runs)
    assert first == second
    assert not os.path.exists(store.root + ".lock")


def test_a_lock_is_held_by_one_at_a_time(spark, scratch_dir):
    held, most = [], []

    def hold(i):
        with exclusive(spark, os.path.join(scratch_dir, "mart")):
            held.append(i)
            most.append(len(held))
            held.remove(i)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(hold, range(16)))
    assert most == [1] * 16


def test_loads_waiting_on_an_abandoned_lock_run_one_after_the_other(spark, scratch_dir, monkeypatch):
    """Each lock here is made as another application would, without the lock within this process."""
    path, inside, most = os.path.join(scratch_dir, "mart.lock"), [], []
    with open(path, "w") as file:
        file.write("made up for the test: a load that died")
    os.utime(path, (0, 0))

    def run(i):
        lock = store._LockFile(spark, path)
        lock.acquire()
        inside.append(i)
        most.append(len(inside))
        time.sleep(0.3)
        inside.remove(i)
        assert lock.is_mine()
        os.remove(path)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(run, range(2)))
    assert most == [1, 1]


def test_a_store_that_cannot_be_locked_fails_at_once(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "file"), "w"):
        pass
    with pytest.raises(Py4JJavaError), exclusive(spark, os.path.join(scratch_dir, "file", "mart")):
        pass


def test_a_load_that_lost_its_lock_says_so(spark, scratch_dir):
    root = os.path.join(scratch_dir, "mart")
    with pytest.raises(LockLost), exclusive(spark, root):
        with open(root + ".lock", "w") as file:
            file.write("made up for the test: another load")


def test_a_new_store_loads_without_deductions_or_any_row_of_the_year(spark, scratch_dir):
    root, store = os.path.join(scratch_dir, "in"), loads.MartStore(os.path.join(scratch_dir, "mart"))
    write_inputs(spark, root, **(small_inputs() | {"deductions": []}))
    result = {(r.table_name, r.load_year): r.row_count
              for r in loads.run_load_year(spark, root, years=[2016, 2030], store=store).collect()}
    assert result[("stg_deduction_shares", 2016)] == 0
    assert (result[("fact_payout", 2016)], result[("fact_payout", 2030)]) == (1, 0)


def test_streams_read_a_dataset_of_part_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in")
    write_inputs(spark, root, **small_inputs())
    assert os.path.isdir(os.path.join(root, "payout_lines.parquet"))
    assert payout_stream.stream_fact_payout(spark, root).count() == 2
    assert sum(r["lines"] for r in payout_stream.stream_payout_totals(spark, root).collect()) == 2


def test_a_work_with_two_gradings_stops_the_work_dimension(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in")
    grades = [{"localattributetype": 2, "localattributevalue": v} for v in "ab"]
    write_inputs(spark, root, work_versions=[{"iceworkkey": 1, "distributionkey": 1101, "attributes": grades}])
    with pytest.raises(loads.UniqueKeyViolation):
        dim_work(spark, root)


@pytest.mark.parametrize("text", [" 1:02:03", "-1:00:00", "1"])
def test_durations_take_digits_only(spark, text):
    with pytest.raises(Exception, match="not a duration"):
        spark.createDataFrame([(text,)], "t string").select(duration_seconds("t")).collect()
