"""Data quality reports and Prometheus gauges."""

import html
import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat, lit

from gaugewell.operators.offsets import compute_group_lag
from gaugewell.operators.quality import Thresholds, run_daily_checks, quality_report
from gaugewell.sources.storage import Storage, materialize

# Maps each gauge to the Prometheus label name for its subject and to its help text.
_GAUGES = {
    "consumer_lag": (
        "partition",
        "Offsets between the end of the partition and the consumer's position.",
    ),
    "null_rate_passed": ("day", "1 if the day passes the null-rate check."),
    "range_passed": ("day", "1 if the day passes the range check."),
    "duplicate_keys_passed": ("day", "1 if the day passes the duplicate-key check."),
    "stream_failures": ("branch", "How often the streaming query has failed."),
    "stream_batches": (
        "branch",
        "Micro-batches that the streaming query has committed.",
    ),
    "stream_input_rows": ("branch", "Messages that the streaming query has read."),
    "stream_max_state_rows": (
        "branch",
        "The most rows that the streaming query has held as state.",
    ),
    "stream_dropped_rows": (
        "branch",
        "Rows of state that came too late for the streaming query's watermark.",
    ),
}


@dataclass(frozen=True)
class QualityResult:
    """Individual check results and the overall pass/fail status."""

    checks: DataFrame
    passed: bool


def _render_html_report(
    checks: list[Row], columns: list[str], status: str, as_of: datetime
) -> Iterator[str]:
    def render_cells(tag: str, cells) -> str:
        return "".join(
            f"<{tag}>{html.escape('' if cell is None else str(cell))}</{tag}>"
            for cell in cells
        )

    yield '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>Data quality</title>'
    yield "<style>td, th {padding: 0.2em 1em; text-align: left} .failed {background: #fdd}</style></head><body>"
    yield f"<h1>Data quality: {status}</h1><p>As of {as_of.isoformat(' ')}</p><table>"
    yield f"<tr>{render_cells('th', columns)}</tr>"
    for check in checks:
        yield f"<tr class={'passed' if check.passed else 'failed'}>{render_cells('td', check)}</tr>"
    yield "</table></body></html>"


def publish_quality_report(
    lake_rows: DataFrame,
    specs: DataFrame,
    folder: str,
    as_of: datetime,
    thresholds: Thresholds = Thresholds(),
) -> QualityResult:
    """Run the checks and write ``report.json`` and ``report.html`` into ``folder``.

    The lake passes only if at least one check ran and all checks pass. The report has five rows per metric in ``specs``.
    """
    report = materialize(quality_report(lake_rows, specs, as_of, thresholds))
    checks = sorted(report.collect(), key=attrgetter("subject", "check_name"))
    passed = bool(checks) and all(check.passed for check in checks)
    document = {
        "as_of": as_of.isoformat(),
        "passed": passed,
        "checks": [check.asDict() for check in checks],
    }
    storage = Storage(lake_rows.sparkSession, folder)
    storage.publish_text(
        f"{folder}/report.json", [json.dumps(document, indent=2)], replace=True
    )
    html_lines = _render_html_report(
        checks, report.columns, "passed" if passed else "failed", as_of
    )
    storage.publish_text(f"{folder}/report.html", html_lines, replace=True)
    return QualityResult(report, passed)


def build_monitoring_gauges(
    bounds: DataFrame,
    commits: DataFrame,
    group: str,
    lake_rows: DataFrame,
    specs: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Build gauges for the consumer lag of ``group`` per partition and for daily quality checks (1 = pass, 0 = fail).

    ``bounds`` holds the topic's ``offset_bounds``.
    """
    lag = compute_group_lag(bounds, commits, group).select(
        lit("consumer_lag").alias("gauge"),
        col("partition_id").cast("string").alias("subject"),
        col("lag").alias("gauge_value"),
    )
    check_results = run_daily_checks(lake_rows, specs, thresholds).unpivot(
        "day", None, "gauge", "passed"
    )
    return lag.union(check_results.select("gauge", "day", col("passed").cast("bigint")))


def build_health_gauges(summary: DataFrame) -> DataFrame:
    """Convert the counts from ``summarize_health`` to gauges with the same schema as ``build_monitoring_gauges``."""
    count_columns = [
        "failures",
        "batches",
        "input_rows",
        "max_state_rows",
        "dropped_rows",
    ]
    unpivoted = summary.unpivot("branch", count_columns, "name", "gauge_value")
    return unpivoted.select(
        concat(lit("stream_"), "name").alias("gauge"),
        col("branch").alias("subject"),
        "gauge_value",
    ).dropna()


def _render_prometheus_lines(gauges: DataFrame, prefix: str) -> Iterator[str]:
    for gauge, samples in groupby(
        gauges.orderBy("gauge", "subject").toLocalIterator(), attrgetter("gauge")
    ):
        label, description = _GAUGES[gauge]
        yield f"# HELP {prefix}{gauge} {description}"
        yield f"# TYPE {prefix}{gauge} gauge"
        for sample in samples:
            label_value = (
                sample.subject.replace("\\", r"\\")
                .replace('"', r"\"")
                .replace("\n", r"\n")
            )
            yield f'{prefix}{gauge}{{{label}="{label_value}"}} {sample.gauge_value}'


def export_gauges(gauges: DataFrame, path: str, prefix: str = "sensor_") -> DataFrame:
    """Replace the Prometheus text file at ``path`` with one sample per gauge and subject, and return those gauges."""
    exported = materialize(gauges)
    Storage(gauges.sparkSession, path).publish_text(
        path, _render_prometheus_lines(exported, prefix), replace=True
    )
    return exported
