"""Monitoring of the statistics API through its request log.

The log can hold a line twice (identical rows, same ``fetch_id``), misses a
few successful requests, and some answers arrive hours or days late. All
reports first collapse repeated lines by ``fetch_id``; times are reported in
UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.keys import null_safe_condition, null_safe_join
from rentlens.functions.parsing import seconds_between, utc_wall_clock, whole_days_between

TARGET = ["source", "indicator_id", "series", "region"]
LATE_AFTER_SECONDS = 3600


def distinct_requests(fetches: DataFrame) -> DataFrame:
    """The request log with repeated lines collapsed (one row per fetch_id)."""
    return fetches.dropDuplicates(["fetch_id"])


def is_late(limit_seconds: int = LATE_AFTER_SECONDS):
    return seconds_between("requested_at", "received_at") > limit_seconds


def health_report(requests: DataFrame) -> DataFrame:
    """Daily outcomes per source: requests, failures, retries, late answers,
    mean latency of successful requests and bytes received."""
    ok = F.col("http_status") == 200
    latency = seconds_between("requested_at", "received_at")
    return requests.groupBy("source", F.to_date(utc_wall_clock("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit(1))).alias("failures"),
        F.count(F.when(F.col("attempt") > 1, F.lit(1))).alias("retries"),
        F.count(F.when(is_late(), F.lit(1))).alias("late"),
        F.avg(F.when(ok, latency)).alias("mean_latency_s"),
        F.sum("n_bytes").cast("bigint").alias("bytes"),
    )


def latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of answer latency per source and month.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches map-side; with ``accuracy`` 10 000 the rank error is at most
    0.01% of the group size.
    """
    answered = requests.where((F.col("http_status") == 200) & F.col("received_at").isNotNull())
    latency = seconds_between("requested_at", "received_at")
    return answered.groupBy("source", F.date_format(utc_wall_clock("requested_at"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(latency, 0.5, accuracy).alias("p50_s"),
        F.percentile_approx(latency, 0.99, accuracy).alias("p99_s"),
    )


def unanswered(requests: DataFrame) -> DataFrame:
    """Failed requests never followed by a successful request for the same target.

    The last success per target is one aggregate row per target; failures
    meet it in a null-safe equi-join.
    """
    ok = F.col("http_status") == 200
    last_success = requests.where(ok).groupBy(*TARGET).agg(F.max("requested_at").alias("_last_ok"))
    failures = requests.where(~ok | F.col("http_status").isNull())
    joined = failures.join(last_success, null_safe_condition(failures, last_success, TARGET), "left")
    return joined.where(
        last_success["_last_ok"].isNull() | (last_success["_last_ok"] <= failures["requested_at"])
    ).select(
        failures["fetch_id"],
        *[failures[k] for k in TARGET],
        failures["requested_at"],
        failures["http_status"],
        failures["attempt"],
    )


def stale_extracts(requests: DataFrame, used_fetch_ids: DataFrame, limit_days: int = 180) -> DataFrame:
    """Indicator extracts whose newest landed fetch is older than ``limit_days``
    before the newest request of the whole log (a scalar subquery)."""
    now = requests.select(F.max("requested_at")).scalar()
    landed = requests.where((F.col("source") == "indicator") & (F.col("http_status") == 200)).join(
        used_fetch_ids, "fetch_id", "left_semi"
    )
    newest = landed.groupBy("indicator_id", "region").agg(F.max("requested_at").alias("newest"))
    aged = newest.withColumn("now", now)
    return aged.where(F.col("newest") < F.col("now") - F.expr(f"INTERVAL {int(limit_days)} DAYS")).select(
        "indicator_id",
        "region",
        "newest",
        whole_days_between("newest", "now").alias("age_days"),
    )


def refetch_plan(requests: DataFrame, landed_ids: DataFrame, limit_days: int = 180) -> DataFrame:
    """Targets that must be requested again, and why.

    A request is usable if it succeeded and what it brought is among ``landed_ids``.
    ``reason`` is 'never' without any usable request, 'failed' if the newest request is not
    usable, and 'stale' if the newest usable one is over ``limit_days`` older than the log's end.
    """
    now = requests.select(F.max("requested_at")).scalar()
    landed = landed_ids.select("fetch_id").distinct().withColumn("landed", F.lit(True))
    moment = F.struct("requested_at", "fetch_id")
    usable = (F.col("http_status") == 200) & F.col("landed")
    log = requests.join(landed, "fetch_id", "left").select(*TARGET, moment.alias("moment"), F.when(usable, moment).alias("usable"))
    newest = log.groupBy(*TARGET).agg(F.max("usable").alias("good"), F.max("moment").alias("newest"))
    since = F.count_if(F.col("good").isNull() | (F.col("moment") > F.col("good")))
    counted = null_safe_join(log.drop("usable"), newest, TARGET).groupBy(*TARGET, "good", "newest").agg(since.alias("attempts_since"))
    old = F.col("good.requested_at") < now - F.expr(f"INTERVAL {int(limit_days)} DAYS")
    reason = F.when(F.col("good").isNull(), "never").when(F.col("newest") > F.col("good"), "failed").when(old, "stale")
    return counted.select(
        *TARGET, reason.alias("reason"), F.col("good.requested_at").alias("last_usable"), "attempts_since"
    ).where("reason is not null")


def orphan_references(known: DataFrame, used: dict[str, DataFrame]) -> DataFrame:
    """Fetch ids used by a landed table but unknown to the log, with row counts."""
    known_ids = known.select("fetch_id").distinct()
    parts = []
    for name, df in used.items():
        counts = df.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.join(known_ids, "fetch_id", "left_anti").select(
                F.lit(name).alias("source_table"), "fetch_id", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outcome():
    """'ok' for HTTP 200, 'timeout' without a status, 'error' otherwise."""
    return (
        F.when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") == 200, F.lit("ok"))
        .otherwise(F.lit("error"))
    )


def hourly_outcomes(requests: DataFrame) -> DataFrame:
    """Requests per hour window of ``requested_at`` and outcome, with retries and late answers."""
    return requests.groupBy(F.window("requested_at", "1 hour").alias("w"), outcome().alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("attempt") > 1, F.lit(1))).alias("retries"),
        F.count(F.when(is_late(), F.lit(1))).alias("late"),
    ).select(F.col("w.start").alias("window_start"), "outcome", "requests", "retries", "late")
