"""Small input tables built inside tests; every record they make is made up for the test."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from feedline.schemas import ENVELOPE

UTC = datetime.timezone.utc


def at(hh: int, mm: int = 0, ss: int = 0, day: int = 1) -> datetime.datetime:
    """A UTC instant on 2024-01-<day>."""
    return datetime.datetime(2024, 1, day, hh, mm, ss, tzinfo=UTC)


def envelope(spark: SparkSession, records: list[tuple], topic: str = "wiki-changes") -> DataFrame:
    """Topic records from (key, value, partition, offset, record time) tuples; text is UTF-8 encoded."""
    rows = []
    for key, value, partition, offset, ts in records:
        rows.append((None if key is None else key.encode(), None if value is None else value.encode(),
                     topic, partition, offset, ts, 0))
    return spark.createDataFrame(rows, ENVELOPE)


def change_json(user: str, server: str = "s", id_: int | None = 1, ts: int | None = 5, title: str = "t",
                bot: bool = False) -> str:
    import json

    doc = {"bot": bot, "id": id_, "server_name": server, "timestamp": ts, "title": title, "user": user}
    return json.dumps({k: v for k, v in doc.items() if v is not None}, separators=(",", ":"), ensure_ascii=False)


def step_metrics(df, metric, step=None):
    """Values of a metric in all steps of a collected DataFrame's plan, or in those named ``step``. Adaptive execution must be off."""
    found, steps = [], [df._jdf.queryExecution().executedPlan()]
    while steps:
        plan = steps.pop()
        steps += [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.metrics().contains(metric) and step in (None, plan.nodeName()):
            found.append(plan.metrics().apply(metric).value())
    return found
