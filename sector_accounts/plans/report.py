"""The verification run: current views stored once, every check run on them, and one
report saved as JSON with a pass/fail status; plus the manifest of stored files, drift
against a saved snapshot, and the generated notebook's own run of its checks.
"""

from __future__ import annotations

import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.operators import identities, profile, quality, slices, stocks, summaries, symmetry
from sector_accounts.operators.current import join_on_keys
from sector_accounts.operators.model import map_model_variables
from sector_accounts.plans.identity_checks import store_current_views
from sector_accounts.schemas import OBSERVATION_TABLES, RESIDENT_SECTORS, TOLERANCE, observation_schema
from sector_accounts.sources import datasets, fetch_log, reports, sdmx_csv
from sector_accounts.sources.tables import kept_path, read_table, scratch_path, store


def artifact_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Existence, size and SHA-256 of each data file stored by a verification run."""
    folder = scratch_path(spark, "current")
    store_current_views(spark, root, folder=folder)
    return reports.artifact_manifest(spark, _view_paths(folder))


def _view_paths(folder: str) -> dict[str, str]:
    return {name: f"{folder}/{name}" for name in OBSERVATION_TABLES}


def _per_geo(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
    return df.groupBy("geo").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def verification_report(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """The verification snapshot: one row per country and one run row (geo NULL).

    Country rows hold schema flags, coverage, the identity scoreboard, loan symmetry,
    anchors, the content fingerprint and the gate rules with their status. The run row
    holds the fetch summary, the stored datasets, the scope and the overall status.
    """
    raw = {n: read_table(spark, root, n) for n in OBSERVATION_TABLES}
    folder = scratch_path(spark, "current")
    cur = store_current_views(spark, root, folder=folder)
    nf, ft, fb, gl, oc, w2w = (cur[n] for n in OBSERVATION_TABLES)

    schema_flags = profile.schema_checks(raw["nf_tr"], raw["f_tr"], raw["f_bs"]).select(
        "geo", F.struct("nf_columns_ok", "f_columns_ok", "no_time_period", "stock_codes", "has_b9f").alias("schema")
    )
    cov = None
    for name, df in raw.items():
        part = profile.coverage(df, name, "ref_sector" if name == "w2w" else "sector")
        cov = part if cov is None else cov.unionByName(part)
    coverage = _per_geo(cov, "coverage", ["table_name", "n_rows", "n_columns", "first_quarter", "last_quarter", "n_sectors", "units"])
    board = summaries.scoreboard(
        {
            "resources_uses": identities.resources_uses(nf),
            "resources_uses_full": identities.resources_uses_full(nf),
            "net_lending": identities.net_lending(nf, ft),
            "net_lending_by_unit": identities.net_lending_by_unit(nf, ft),
            "stocks_bridge": stocks.stocks_bridge(fb, ft, gl, oc),
            "stocks_bridge_by_instrument": stocks.stocks_bridge_by_instrument(fb, ft, gl, oc),
            "totals_check": identities.totals_check(nf),
        },
        {"totals_check": "max_gap"},
    )
    identity_rows = _per_geo(board, "identities", ["check_name", "n_rows", "n_null", "n_breach", "max_abs"])
    sym = symmetry.w2w_symmetry(w2w).select("geo", F.struct("time", "asset", "liability", "residual").alias("w2w_symmetry"))
    anchors = _per_geo(quality.anchor_row(nf, ft), "anchors", ["anchor", "time", "unit", "side", "s_adj", "value"])
    finger = quality.sample_fingerprint(raw["nf_tr"]).select("geo", F.struct("n_rows", "sha256").alias("fingerprint"))
    gate_rows = store(quality.quality_gate(nf, ft, fb), "quality_gate")
    gate = gate_rows.groupBy("geo").agg(
        F.array_sort(F.collect_list(F.struct("rule", "passed"))).alias("gate"), F.max("status").alias("status")
    )
    geos = None
    for df in raw.values():
        g = df.select("geo")
        geos = g if geos is None else geos.unionByName(g)
    per_geo = geos.distinct()
    for part in (schema_flags, coverage, identity_rows, sym, anchors, finger, gate):
        per_geo = join_on_keys(per_geo, part, ["geo"], "left")

    if run_ts is None:
        events = read_table(spark, root, "fetch_events")
        run_time = events.agg(F.max("started_at").cast("timestamp_ntz").alias("run_ts"))
    else:
        run_time = spark.createDataFrame([(run_ts,)], "run_ts timestamp_ntz")
    fetch = fetch_log.fetch_summary(read_table(spark, root, "fetch_events")).agg(
        F.array_sort(F.collect_list(F.struct("dataset", "attempted", "ok", "failed"))).alias("fetch")
    )
    files = reports.artifact_manifest(spark, _view_paths(folder)).groupBy("dataset").agg(
        F.count("path").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    )
    artifacts = files.agg(F.array_sort(F.collect_list(F.struct("dataset", "n_files", "n_bytes"))).alias("artifacts"))
    overall = gate_rows.agg(F.coalesce(F.max("status"), F.lit(0)).alias("status"))
    scope = F.struct(
        F.array(*[F.lit(t) for t in OBSERVATION_TABLES]).alias("tables"),
        F.lit(TOLERANCE).alias("tolerance"),
        F.array(*[F.lit(s) for s in RESIDENT_SECTORS]).alias("resident_sectors"),
    ).alias("scope")
    key = F.lit(1).alias("_run")
    run_row = (
        run_time.select(key, "run_ts")
        .join(fetch.select(key, "fetch"), "_run")
        .join(artifacts.select(key, "artifacts"), "_run")
        .join(overall.select(key, "status"), "_run")
        .select(F.lit(None).cast("string").alias("geo"), "fetch", "artifacts", scope, "status", "run_ts")
    )
    # The run time is one row, joined to every country row on a constant key.
    per_geo = per_geo.withColumn("_run", F.lit(1)).join(run_time.select(key, "run_ts"), "_run", "left").drop("_run")
    return per_geo.unionByName(run_row, allowMissingColumns=True).select(
        "run_ts", "geo", "status", "schema", "coverage", "identities", "w2w_symmetry", "anchors", "fingerprint",
        "gate", "fetch", "artifacts", "scope",
    )


def write_report(spark: SparkSession, root: str) -> DataFrame:
    """Save the verification report with its scope as JSON and return it as read back."""
    report = verification_report(spark, root)
    path = scratch_path(spark, "report", "verification")
    reports.write_report(report, path)
    return reports.read_report(spark, path, report.schema)


def run_verification(spark: SparkSession, root: str) -> int:
    """The whole verification run: store views, save the report, apply the gate.

    Returns 0 when every country passes; else the run fails with all failing rules, after the
    report is saved.
    """
    saved = write_report(spark, root).where(F.col("geo").isNotNull())
    quality.enforce_quality_gate(saved.select("geo", "status", F.inline("gate")))
    return 0


def _coverage_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    cov = None
    for name, df in tables.items():
        part = profile.coverage(df, name, "ref_sector" if name == "w2w" else "sector")
        cov = part if cov is None else cov.unionByName(part)
    return cov.select(
        "table_name",
        "geo",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                    for m in ("n_rows", "first_quarter", "last_quarter", "n_sectors")
                ],
                F.struct(F.lit("units").alias("metric"), F.array_join("units", ",").alias("value")),
            )
        ).alias("_m"),
    ).select("table_name", "geo", "_m.metric", "_m.value")


def snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    """Dataset metrics of the current views against those saved by the previous run over the
    same root; differing metrics are warnings, not failures.

    The metrics are then added to the saved ones for the next run. A first run has nothing to
    compare with and reports its own metrics as saved.
    """
    now = store(_coverage_metrics(store_current_views(spark, root)), "coverage_metrics")
    path = kept_path(spark, root, "report", "metrics")
    history = now.withColumn("saved_at", F.current_timestamp())
    try:
        earlier = spark.read.schema(history.schema).parquet(path)
        last = earlier.agg(F.max("saved_at")).first()[0]
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        last = None
    saved = now if last is None else store(earlier.where(F.col("saved_at") == F.lit(last)).drop("saved_at"), "previous_metrics")
    history.write.mode("append").parquet(path)
    keys = ["table_name", "geo", "metric"]
    s = saved.withColumnRenamed("value", "saved")
    c = now.withColumnRenamed("value", "current")
    out = s.join(c, keys, "full_outer")
    drifted = ~F.col("saved").eqNullSafe(F.col("current"))
    return out.select(
        *keys, "saved", "current", drifted.alias("drifted"),
        F.when(drifted, F.lit("warning")).alias("severity"),
    )


def notebook_checks_run(spark: SparkSession, root: str) -> DataFrame:
    """The generated notebook's run: decode the fetched replies, choose units, label model
    variables, run its five checks, store the datasets and a JSON summary.

    Returns the summary: one row per country and check with rows compared, failures above
    the tolerance, the largest absolute residual and whether the check could run.
    """
    decoded = sdmx_csv.decode_lines(sdmx_csv.payload_lines(read_table(spark, root, "payloads")))
    fetched = sdmx_csv.observations(decoded)
    cur = store_current_views(spark, root)
    chosen = {n: slices.filter_preferred_units(df) for n, df in cur.items()}
    labelled_nf = map_model_variables(chosen["nf_tr"])
    labelled_f = map_model_variables(chosen["f_tr"], exact_first=False)
    folder = scratch_path(spark, "notebook")
    datasets.write_dataset(labelled_nf, f"{folder}/nf_tr")
    datasets.write_dataset(labelled_f, f"{folder}/f_tr")
    nf = spark.read.parquet(f"{folder}/nf_tr")
    ft = spark.read.parquet(f"{folder}/f_tr")
    checks = {
        "resources_uses_full": identities.resources_uses_full(nf),
        "net_lending_by_unit": identities.net_lending_by_unit(nf, ft),
        "stocks_bridge_by_instrument": stocks.stocks_bridge_by_instrument(
            chosen["f_bs"], ft, chosen["f_gl"], chosen["f_oc"]
        ),
        "totals_check_by_item": identities.totals_check_by_item(nf).withColumnRenamed("max_gap", "residual"),
        "w2w_symmetry_summed": symmetry.w2w_symmetry_summed(chosen["w2w"]),
    }
    board = summaries.scoreboard(checks)
    fetched_rows = fetched.groupBy("geo").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
    ).select("geo", F.lit("fetched_observations").alias("check_name"), "n_rows", "n_null",
             F.lit(0).cast("long").alias("n_breach"), F.lit(None).cast("double").alias("max_abs"))
    summary = board.unionByName(fetched_rows).withColumn("available", F.col("n_rows") > F.col("n_null"))
    path = f"{folder}/summary"
    reports.write_report(summary, path)
    return reports.read_report(spark, path, summary.schema)


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m sector_accounts.plans.report <tables folder>``."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        print("usage: python -m sector_accounts.plans.report <folder of delivered tables>", file=sys.stderr)
        return 1
    spark = SparkSession.builder.appName("sector-accounts-verification").getOrCreate()
    try:
        return run_verification(spark, args[0])
    except quality.QualityGateFailed as failure:
        print(failure, file=sys.stderr)
        return 2


if __name__ == "__main__":
    raise SystemExit(main())
