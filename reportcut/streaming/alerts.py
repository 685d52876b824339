"""Alerts on accounts of monitored consumers, raised as their reports land.

The state of an account is one number, the highest 90-day counter it has shown. A batch
may hold its reports in any order, and only a counter's first report can raise an alert.
So what an account sends to its state is at most one row for each value of the counter,
however many reports show it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reportcut import layouts as L
from reportcut.functions import rules as R
from reportcut.plans import histories as H
from reportcut.session import state_on_disk

COUNTER = "day_counter_90"
_LANDED = ["landed", "id"]
_LINE = "subjects_sin string, member_number string, account_number string, id string, file_date date, landed long"


def _first_of_each(lines: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return lines.sort_values(_LANDED, kind="stable").drop_duplicates(keys)


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each account, the first line with each counter."""
    for lines in batches:
        yield _first_of_each(lines, [*H.ACCOUNT, COUNTER])


def _rises(account: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The lines of one account, in the order they landed, that exceed all before."""
    seen = None
    for lines in batches:
        seen = _first_of_each(lines if seen is None else pd.concat([seen, lines]), [COUNTER])
    # Of a report that shows the account twice the higher counter comes first, and the other can't exceed it.
    seen = seen.sort_values([*_LANDED, COUNTER], ascending=[True, True, False])
    highest = state.get[0] if state.exists else None
    rows = []
    for line in seen.itertuples(index=False):
        counter = int(getattr(line, COUNTER))
        if highest is not None and counter > highest:
            rows.append((*account, line.id, line.file_date, line.landed, highest, counter))
        highest = counter if highest is None else max(highest, counter)
    state.update((highest,))
    yield pd.DataFrame(rows, columns=[*H.ACCOUNT, "id", "file_date", "landed", "previous_counter", "new_counter"])


def arrears_alerts(stream: DataFrame) -> DataFrame:
    """One row per report of the stream in which an account's 90-day counter exceeds every
    counter it had on reports landed before; its first counter raises no alert.

    Files must arrive in the order of ``loaded_at``. Inside a batch reports are taken by
    ``loaded_at`` and ``id``. A report that lands again raises nothing new."""
    bodies = H.report_bodies(stream).where(F.col("subjects_sin").isNotNull())
    numbers = {name: R.strip(F.col(name)) for name in H.ACCOUNT[1:]}
    lines = (
        H.typed_rows(bodies, L.TRADE_CHECK)
        .withColumns(numbers)
        .where((F.length("member_number") > 0) & (F.length("account_number") > 0) & F.col(COUNTER).isNotNull())
        .select(*H.ACCOUNT, "id", "file_date", F.unix_micros("loaded_at").alias("landed"), F.col(COUNTER).cast("long").alias(COUNTER))
    )
    alerts = (
        lines.mapInPandas(_first_lines, f"{_LINE}, {COUNTER} long")
        .groupBy(*H.ACCOUNT)
        .applyInPandasWithState(
            _rises, f"{_LINE}, previous_counter long, new_counter long", "highest long", "append", GroupStateTimeout.NoTimeout
        )
    )
    return alerts.select(*H.ACCOUNT, "id", "file_date", F.timestamp_micros("landed").alias("loaded_at"), "previous_counter", "new_counter")


def run_arrears_alerts(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Raise the alerts of all reports that have landed, and return those in ``sink``.
    Its commit log takes each batch once, so a restart neither loses nor repeats any."""
    spark = stream.sparkSession
    state_on_disk(spark)
    alerts = arrears_alerts(stream)
    query = alerts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(alerts.schema).parquet(sink)
