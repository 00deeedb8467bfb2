"""Streaming jobs equal their batch twins across several micro-batches and
a stop and restart."""

import datetime
import os

import pyspark.sql.functions as F
from curvelab.plans import stream_jobs
from curvelab.sources.train_log import clean_train_log
from curvelab.streaming import batch_store, metric_store, monitor
from tests.compare import spark_rows


def _split_into_files(df, folder, name, n_parts, order):
    """Write ``df`` as ``n_parts`` files in ``order`` so a file stream sees
    several micro-batches, late rows included."""
    ordered = df.withColumn("_part", F.ntile(n_parts).over(__import__("pyspark").sql.Window.orderBy(*order)))
    for i in range(1, n_parts + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:03d}", f"{name}.parquet")
        )


def _stream(spark, folder, name, schema):
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(folder)
    )


def test_upsert_survives_restart(spark, sf001, tmp_dir):
    raw = spark.read.parquet(os.path.join(sf001, "train_log.parquet"))
    src = os.path.join(tmp_dir, "src")
    _split_into_files(raw, src, "train_log", 4, ["logged_at", "run_id", "epoch"])
    store, ckpt = os.path.join(tmp_dir, "store"), os.path.join(tmp_dir, "ckpt")
    q = metric_store.upsert_stream(_stream(spark, src, "train_log", raw.schema), store, ckpt)
    q.awaitTermination()
    # Replay the last micro-batch as a restart would, then resume.
    last = spark.read.parquet(os.path.join(src, "part004", "train_log.parquet")).select(raw.columns)
    metric_store.write_batch(last, 3, store)
    q = metric_store.upsert_stream(_stream(spark, src, "train_log", raw.schema), store, ckpt)
    q.awaitTermination()
    got = metric_store.current_table(spark, store)
    want = clean_train_log(raw)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_monitor_emits_one_event_per_run(spark, sf001, tmp_dir):
    raw = spark.read.parquet(os.path.join(sf001, "train_log.parquet"))
    src = os.path.join(tmp_dir, "src")
    _split_into_files(raw, src, "train_log", 3, ["logged_at", "run_id", "epoch"])
    store, ckpt = os.path.join(tmp_dir, "store"), os.path.join(tmp_dir, "ckpt")
    monitor.monitor_stream(_stream(spark, src, "train_log", raw.schema), store, ckpt).awaitTermination()
    events = monitor.stop_events(spark, store)
    assert events.count() == events.select("run_id").distinct().count()
    table = monitor.monitor_table(clean_train_log(raw))
    assert spark_rows(monitor.run_table(spark, store)) == spark_rows(table)
    stopped = table.filter(F.col("stop_epoch").isNotNull()).select("run_id")
    assert spark_rows(events.select("run_id")) == spark_rows(stopped)


def test_monitor_resumes_and_touches_only_changed_blocks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(monitor, "BLOCK_EPOCHS", 10)
    monkeypatch.setattr(batch_store, "FOLD", 2)
    nan = float("nan")
    # (run, epoch, logged_at in seconds, accuracy); run 1 is corrected late, run 2 stays without an accuracy
    files = [
        [(1, e, e, 50.0 + e % 7) for e in range(40)] + [(2, e, e, nan) for e in range(3)],
        [(1, 40, 100, 99.0), (1, 5, 101, 60.0), (1, 5, 101, 61.0), (3, 0, 9, 98.0)],
        [(1, 40, 102, 10.0), (1, 6, 7, 99.9), (1, 12, 50, None), (3, 700, 11, 98.5)],
    ]
    schema = "run_id bigint, epoch bigint, logged_at timestamp, val_loss double, val_accuracy double"
    rows = [[(r, e, datetime.datetime.fromtimestamp(t), 0.5, a) for r, e, t, a in f] + [(1, 90, datetime.datetime.fromtimestamp(1), nan, 99.0)] for f in files]
    src, store, ckpt = (os.path.join(tmp_dir, name) for name in ("src", "store", "ckpt"))
    for k, part in enumerate(rows):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(src, f"part{k}"))
        frame = spark.createDataFrame(part, schema)
        monitor.monitor_stream(_stream(spark, src, "train_log", frame.schema), store, ckpt).awaitTermination()
    blocks = [{(r.run_id, r.block) for r in spark.read.parquet(f"{store}/batches/batch_id={k}").collect()} for k in range(3)]
    assert blocks[1:] == [{(1, 4), (1, 0), (3, 0)}, {(1, 4), (1, 0), (1, 1), (3, 70)}]
    raw = spark.createDataFrame([r for part in rows for r in part], schema).withColumns({"step": F.lit(1), "train_loss": F.lit(None).cast("double")})
    clean = clean_train_log(raw)
    for threshold, patience in ((98.0, 50000), (98.0, 8), (60.5, 3), (99.0, 20), (99.0, 35), (99.0, 34)):
        got = monitor.summarize_runs(monitor._latest_blocks(batch_store.read_rows(spark, store)), threshold, patience)
        assert spark_rows(got) == spark_rows(monitor.monitor_table(clean, threshold, patience)), (threshold, patience)
    events = {r.run_id: (r.stop_epoch, r.batch_id) for r in monitor.stop_events(spark, store).collect()}
    assert events == {1: (40, 1), 3: (700, 2)}


def test_monitor_keeps_the_newest_check_of_every_epoch(spark, tmp_dir):
    nan, at = float("nan"), datetime.datetime.fromtimestamp
    schema = "run_id bigint, epoch bigint, logged_at timestamp, val_loss double, val_accuracy double"
    batches = [
        [(None, 0, at(5), 1.0, 10.0), (None, 1, None, 1.0, 20.0), (1, 3, at(5), 1.0, 30.0), (1, 3, at(5), 1.0, None), (1, None, at(5), 1.0, 99.0)],
        [(None, 1, at(1), 1.0, 15.0), (None, 2, at(1), 1.0, nan), (1, 3, at(4), 1.0, 99.0), (1, 4, at(4), nan, 99.0), (2, 7, at(4), 1.0, float("-inf"))],
        [],
        [(1, 3, at(6), 1.0, None), (1, 3, at(6), 1.0, None)],
    ]
    store = os.path.join(tmp_dir, "store")
    for batch_id in (0, 1, 1, 2, 3):  # one batch comes twice, as after a restart
        monitor.process_batch(spark.createDataFrame(batches[batch_id], schema), batch_id, store)
    blocks = monitor._latest_blocks(batch_store.read_rows(spark, store))
    got = {r.run_id: (r.n_rows, r.latest_epoch, r.latest_accuracy, r.epochs, [tuple(x) for x in r.records]) for r in blocks.collect()}
    assert got == {
        None: (3, 2, None, [0, 1], [(0, 0, 10.0), (1, 1, 15.0)]),
        1: (1, 3, None, [], []),
        2: (1, 7, float("-inf"), [7], []),
    }


def test_monitor_updates_blocks_with_one_shuffle_and_no_python(spark, sf001):
    checks = monitor.validation_checks(spark.read.parquet(os.path.join(sf001, "train_log.parquet")))
    plan = monitor.block_updates(checks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Pandas" not in plan and "Python" not in plan


def test_store_folds_old_batches(spark, sf001, tmp_dir, monkeypatch):
    monkeypatch.setattr(batch_store, "FOLD", 2)
    raw = spark.read.parquet(os.path.join(sf001, "train_log.parquet"))
    store = os.path.join(tmp_dir, "store")
    part = lambda k: raw.filter(F.pmod(F.xxhash64("run_id", "epoch", "logged_at"), F.lit(5)) == k)
    for k in (0, 1, 2, 3, 4, 4):  # the last batch comes twice, as after a restart
        metric_store.write_batch(part(k), k, store)
    files = batch_store.read_rows(spark, store).inputFiles()
    assert {f.split("/")[-2] for f in files} == {"batch_id=4", "upto=4"}
    want = clean_train_log(raw)
    got = metric_store.current_table(spark, store)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
    some = want.select("run_id").distinct().orderBy("run_id").limit(2)
    got = metric_store.current_table(spark, store, some)
    assert spark_rows(got) == spark_rows(want.join(some, "run_id", "left_semi").select(*got.columns))


def test_a_row_is_folded_once_per_level(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(batch_store, "FOLD", 2)
    store = os.path.join(tmp_dir, "store")
    for k in range(11):
        batch_store.write_batch(spark.createDataFrame([(k,)], "run_id bigint").coalesce(1), k, store, lambda rows: rows, ["run_id"])
        assert sorted(r.run_id for r in batch_store.read_rows(spark, store).collect()) == list(range(k + 1))
    folds = spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/base")
    written = {r.run_id: r["count"] for r in folds.groupBy("run_id").count().collect()}
    # Folds end at 2, 4, 6, 8 and 10 and take 2, 4, 2, 8 and 2 batches.
    assert written == {0: 3, 1: 3, 2: 2, 3: 2, 4: 2, 5: 2, 6: 1, 7: 1, 8: 1, 9: 1}


def test_batches_follow_the_amount_of_data(spark, sf001, tmp_dir, monkeypatch):
    raw = spark.read.parquet(os.path.join(sf001, "train_log.parquet"))
    raw.repartitionByRange(4, "logged_at").write.parquet(os.path.join(tmp_dir, "train_log.parquet"))
    want = spark_rows(monitor.monitor_table(clean_train_log(raw)))
    for size, batches in ((stream_jobs.BATCH_BYTES, 1), (1, 4)):
        monkeypatch.setattr(stream_jobs, "BATCH_BYTES", size)
        store = os.path.join(tmp_dir, f"store{size}")
        assert spark_rows(stream_jobs.stream_run_monitor(spark, tmp_dir, store)) == want
        assert batch_store.last_batch(spark, store) + 1 == batches
