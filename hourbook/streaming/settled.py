"""Daily hours as an append-only feed, for consumers that cannot handle updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    datediff,
    lit,
    to_date,
    unix_date,
)

from hourbook.functions.columns import any_null, first_matching_rule, all_not_null
from hourbook.functions.exact import sum_hours
from hourbook.operators.joins import union_by_name
from hourbook.sources.firm import Firm
from hourbook.sources.schemas import SCHEMAS
from hourbook.sources.storage import Folder
from hourbook.sources.tables import BatchLog
from hourbook.streaming.hours import (
    to_daily_totals,
    open_daily_totals_table,
    is_too_late,
)
from hourbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    await_termination,
    read_stream,
    start,
)

_DAILY_KEYS = ["consultant_id", "work_date"]
_SETTLED_HOURS_SCHEMA = (
    "consultant_id string, work_date date, total_hours decimal(18,1), line_count bigint"
)

# Dates are stored as 32-bit day offsets from the Unix epoch, so this precedes every other date.
_MIN_EPOCH_DAY = -(2**31)


def stream_settled_hours(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grace_days: int = 30,
    pace: TriggerConfig = AVAILABLE_NOW,
    today: date | None = None,
    witnesses: int = 2,
) -> DataFrame:
    """Append each consultant's daily total to ``settled_hours`` exactly once, when it is final.

    A day is settled once an accepted line is recorded more than ``grace_days`` after it. The
    watermark only advances when the stream has caught up, so a backlog settles the same days
    regardless of batch boundaries. Lines that are incomplete, recorded too late, or delivered after
    their day was settled go to ``set_aside_lines`` with a reject reason. So do lines timestamped
    more than a day after ``today``, which defaults to the current date.

    A bad timestamp before that date could still settle every day permanently. A timestamp is
    therefore trusted only once the daily totals last recorded in the ``grace_days`` up to it contain
    at least ``witnesses`` lines. Until then, its line is counted but does not advance the watermark.

    Returns the hours per consultant, day and ``day_status`` (settled, open or set_aside). The line
    counts sum to the number of input rows.
    """
    firm = Firm(spark, source, output)
    feed = _SettledFeed(firm)
    rejected_log = _open_late_lines_log(firm)
    feed.publish()

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        reject_rules = {
            "missing_value": any_null([*_DAILY_KEYS, "hours_worked"]),
            "future_stamp": datediff("recorded_at", lit(today or date.today())) > 1,
            "too_late": is_too_late(grace_days),
            "day_settled": unix_date("work_date") <= feed.horizon,
        }
        validated_df = batch_df.withColumn(
            "reject_reason", first_matching_rule(reject_rules)
        )
        # Skip replayed batches, since the watermark may have advanced after they were applied.
        if not feed.days.has_applied(batch_id):
            rejected_log.write(
                validated_df.filter(all_not_null("reject_reason")), batch_id
            )
            feed.days.add(
                to_daily_totals(validated_df.filter("reject_reason is null")), batch_id
            )

    def aggregate_and_settle(batch_df: DataFrame, batch_id: int) -> None:
        aggregate_batch(batch_df, batch_id)
        feed.advance(grace_days, witnesses)

    def run_query(process_batch, pace: TriggerConfig) -> None:
        stream_df = read_stream(spark, source, "timesheet", pace)
        await_termination(
            start(
                stream_df, process_batch, firm.path("checkpoints/settled_hours"), pace
            )
        )

    run_query(aggregate_batch, TriggerConfig(pace.files_per_batch))
    feed.advance(grace_days, witnesses)
    if pace.every:
        run_query(
            aggregate_and_settle, TriggerConfig(files_per_batch=None, every=pace.every)
        )
    return read_settled_hours(spark, firm.output)


def read_settled_hours(spark: SparkSession, output: str) -> DataFrame:
    """Return the settled, open and rejected daily totals from ``stream_settled_hours`` so far."""
    firm = Firm.of_output(spark, output)
    feed = _SettledFeed(firm)
    rejected_df = (
        _open_late_lines_log(firm).read().filter(col("batch_id") < feed.days.batches)
    )
    settled_df, open_df = feed.published_and_open()
    rejected_aggs = [
        sum_hours("hours_worked").alias("total_hours"),
        count("*").alias("line_count"),
    ]
    dfs_by_status = {
        "settled": settled_df,
        "open": open_df,
        "set_aside": rejected_df.groupBy(*_DAILY_KEYS).agg(*rejected_aggs),
    }
    return union_by_name(
        df.select(
            *_DAILY_KEYS, lit(status).alias("day_status"), "total_hours", "line_count"
        )
        for status, df in dfs_by_status.items()
    )


def _open_late_lines_log(firm: Firm) -> BatchLog:
    schema = f"{SCHEMAS['timesheet'].toDDL()}, reject_reason string"
    return firm.batch_log("set_aside_lines", schema)


class _SettledFeed:
    """Tracks daily totals (``days``) and the watermark (``horizon``) through which they are final.

    Each watermark is persisted before its days are published. Those days are immutable from then
    on, so republishing after a crash is idempotent.
    """

    def __init__(self, firm: Firm):
        self._log = firm.batch_log("settled_hours", _SETTLED_HOURS_SCHEMA)
        self._marks = Folder(firm.spark, firm.path("settled_hours.log"))
        markers = (name.removeprefix("through_") for name in self._marks.names())
        self._horizons = sorted(
            [_MIN_EPOCH_DAY, *(int(m) for m in markers if "_" not in m)]
        )
        self.days = open_daily_totals_table(firm, "counted_hours")

    @property
    def horizon(self) -> int:
        return self._horizons[-1]

    def advance(self, grace_days: int, witnesses: int) -> None:
        """Advance the watermark based on the latest trusted timestamp.

        The unpartitioned window only processes one row per date.
        """
        recorded_day = unix_date(to_date("last_recorded_at")).alias("recorded")
        grace_window = Window.orderBy("recorded").rangeBetween(-grace_days, 0)
        trusted_days_df = (
            self._days_after(self.horizon)
            .groupBy(recorded_day)
            .agg(F.sum("line_count").alias("lines"))
            .withColumn("lines", F.sum("lines").over(grace_window))
            .filter(col("lines") >= witnesses)
        )
        new_watermark = trusted_days_df.agg(F.max("recorded") - grace_days - 1).first()[
            0
        ]
        if new_watermark is not None and new_watermark > self.horizon:
            self._marks.mark(f"through_{new_watermark}")
            self._horizons.append(new_watermark)
            self.publish()

    def publish(self) -> None:
        """Append the days settled by the latest watermark, unless already published."""
        batch_id = self._issues_done()
        if batch_id < len(self._horizons) - 1:
            unpublished_df = self._days_after(self._horizons[batch_id])
            self._log.write(
                unpublished_df.filter(unix_date("work_date") <= self.horizon), batch_id
            )
            self._marks.mark(f"published_{batch_id}")

    def published_and_open(self) -> tuple[DataFrame, DataFrame]:
        """Return the published and open days. Days in an uncommitted batch count as open."""
        n_committed = self._issues_done()
        published_df = self._log.read().filter(col("batch_id") < n_committed)
        return published_df, self._days_after(self._horizons[n_committed])

    def _issues_done(self) -> int:
        n_started = len(self._horizons) - 1
        return (
            n_started
            if not n_started or self._marks.has(f"published_{n_started - 1}")
            else n_started - 1
        )

    def _days_after(self, watermark: int) -> DataFrame:
        if watermark == _MIN_EPOCH_DAY:
            return self.days.read()
        is_after_watermark = col("work_date") > date_from_unix_date(lit(watermark))
        return self.days.read(lambda df: df.filter(is_after_watermark))
