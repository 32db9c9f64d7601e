"""The verification run: report contents, JSON round trip, manifest, drift and the
notebook's check run."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from sector_accounts.plans import report
from tests.conftest import data_root


def test_report_round_trip_and_status(spark):
    root = data_root("sf0.01")
    saved = report.write_report(spark, root)
    fresh = report.verification_report(spark, root)
    assert saved.schema.simpleString() == fresh.schema.simpleString()
    assert saved.exceptAll(fresh).count() == 0 and fresh.exceptAll(saved).count() == 0
    run = saved.where(F.col("geo").isNull()).collect()
    assert len(run) == 1 and run[0].scope.tolerance == 0.5
    countries = saved.where(F.col("geo").isNotNull())
    worst = countries.agg(F.max("status")).first()[0]
    assert run[0].status == worst
    assert report.run_verification(spark, root) == (2 if worst == 2 else 0)


def test_manifest_hashes_match_files(spark):
    root = data_root("sf0.01")
    rows = report.artifact_manifest(spark, root).collect()
    paths = [r.path for r in rows]
    assert paths == sorted(paths)
    for r in rows[:5]:
        local = r.path.replace("file:", "")
        with open(local, "rb") as fh:
            data = fh.read()
        assert r.n_bytes == len(data) == os.path.getsize(local)
        assert r.sha256 == hashlib.sha256(data).hexdigest()


def test_drift_shows_only_what_changed_since_the_previous_run(spark, tmp_path):
    root = str(tmp_path)
    for name in ("nf_tr", "f_tr", "f_bs", "f_gl", "f_oc", "w2w"):
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    assert not report.snapshot_drift(spark, root).where("drifted").count()
    assert not report.snapshot_drift(spark, root).where("drifted").count()
    one = spark.read.parquet(f"{root}/f_gl.parquet").where("geo = 'PL'").limit(1)
    one.selectExpr("* except (time)", "date'1990-01-01' as time").select(*one.columns).write.mode("append").parquet(f"{root}/f_gl.parquet")
    drifted = report.snapshot_drift(spark, root).where("drifted").collect()
    assert {(r.table_name, r.geo, r.metric) for r in drifted} == {("f_gl", "PL", "n_rows"), ("f_gl", "PL", "first_quarter")}
