"""Streaming detection of cash withdrawal bursts per account.

A session window would keep a session's distinct ids in one state entry, which grows without bound
for a busy account. This job sessionizes without storing ids per session.

Time is bucketed into slots the length of the maximum gap, so an account's messages in one slot
always share a session. An *observation* is a withdrawal in a slot; its ``seen_before`` is the
previous slot in which that withdrawal appeared. A session's distinct withdrawal count is the number
of its observations whose ``seen_before`` precedes the session start. These counts are additive when
sessions merge.

The state store holds the observations, keyed by id. The output table holds the sessions,
partitioned by end month. A micro-batch touches only the months that its messages can affect.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from ledgermart.functions.dates import (
    MICROS_PER_DAY,
    month_key,
    time_bucket_index,
    utc_day,
)
from ledgermart.functions.measures import to_cents, from_cents
from ledgermart.operators.upsert import store_partitioned, upsert
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.warehouse import LIVE, Warehouse
from ledgermart.staging.ledger import is_cash_payout
from ledgermart.streaming.job import StreamJob
from ledgermart.streaming.state import NULL_SENTINEL, STATE_SCHEMA, merge_into_state

MAX_GAP_MICROS = MICROS_PER_DAY
MIN_WITHDRAWALS = 3

# Each state entry covers a block of 2^15 consecutive transaction ids within one account shard.
_BLOCK_BITS = 15
_ACCOUNT_SHARDS = 8

_WITHDRAWAL_KEYS = ["account_id", "transaction_id"]
_MIN_MAX_AGGREGATES = {"first_micros": "min", "last_micros": "max", "cents": "max"}
_OBSERVATION_COLUMNS = [*_WITHDRAWAL_KEYS, "slot", *_MIN_MAX_AGGREGATES]
_CHANGE_COLUMNS = [*_OBSERVATION_COLUMNS, "seen_before", "withdrawals"]
_SESSION_KEYS = ["account_id", "first_sent_at", "last_sent_at"]


class WithdrawalBursts(StreamJob):
    """Detect sessions of at least three withdrawals, each sent within 24 hours of the previous."""

    name = "withdrawal_bursts"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        withdrawals = messages.where(is_cash_payout()).dropna(subset=_WITHDRAWAL_KEYS)
        encoded_df = withdrawals.select(
            *_WITHDRAWAL_KEYS,
            _time_slot("sent_at").alias("slot"),
            F.unix_micros("sent_at").alias("first_micros"),
            F.unix_micros("sent_at").alias("last_micros"),
            F.coalesce(to_cents(F.col("amount")), F.lit(NULL_SENTINEL)).alias("cents"),
        )
        # Pre-aggregate redeliveries before the shuffle to avoid skew from heavily repeated messages.
        preaggregated_df = encoded_df.mapInPandas(
            lambda chunks: map(_aggregate_observations, chunks), encoded_df.schema
        )
        state_keys = {
            "block": F.shiftright("transaction_id", _BLOCK_BITS),
            "share": F.pmod(F.hash("account_id"), F.lit(_ACCOUNT_SHARDS)),
        }
        state_groups = preaggregated_df.withColumns(state_keys).groupBy(*state_keys)
        changes = state_groups.applyInPandasWithState(
            _update_observation_state,
            outputStructType=", ".join(f"{name} bigint" for name in _CHANGE_COLUMNS),
            stateStructType=STATE_SCHEMA,
            outputMode="append",
            timeoutConf="NoTimeout",
        )
        return changes.writeStream.foreachBatch(self.add_changes)

    def add_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's changes into the stored sessions that they may affect.

        Each session records the last batch id applied to it, which makes retries idempotent.
        """
        warehouse = Warehouse(changes.sparkSession, self.warehouse.root)
        partial_sessions = checkpoint(_build_partial_sessions(changes))
        if not warehouse.exists(LIVE, self.name):
            store_partitioned(
                warehouse,
                LIVE,
                self.name,
                _merge_sessions(partial_sessions, batch_id),
                "month_key",
            )
            return
        lookback_start = F.timestamp_micros(
            F.unix_micros(F.min("first_sent_at")) - MAX_GAP_MICROS
        )
        (first_month,) = partial_sessions.agg(
            month_key(utc_day(lookback_start))
        ).first()
        recent_df = warehouse.table(LIVE, self.name).where(
            F.col("month_key") >= F.lit(first_month)
        )
        affected_df = checkpoint(recent_df.join(partial_sessions, "account_id", "semi"))
        if affected_df.where(F.col("batch_id") == batch_id).isEmpty():
            sessions = checkpoint(
                _merge_sessions(
                    partial_sessions.union(
                        affected_df.select(partial_sessions.columns)
                    ),
                    batch_id,
                )
            )
            upsert(
                warehouse,
                LIVE,
                self.name,
                sessions,
                _SESSION_KEYS,
                "month_key",
                affected_df,
            )

    def result(self) -> DataFrame:
        sessions = (
            self.warehouse.table(LIVE, self.name)
            .groupBy(_SESSION_KEYS)
            .agg(*_session_aggregates())
        )
        return sessions.where(F.col("withdrawals") >= MIN_WITHDRAWALS)


def _aggregate_observations(rows: pd.DataFrame) -> pd.DataFrame:
    """Aggregate to one row per withdrawal and slot, sorted by those keys."""
    return rows.groupby([*_WITHDRAWAL_KEYS, "slot"], as_index=False).agg(
        _MIN_MAX_AGGREGATES
    )


def _update_observation_state(
    entry: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a state entry and emit changes: ``withdrawals`` is -1 for old rows and 1 for new."""

    def to_change_rows(observations: pd.DataFrame, sign: int) -> pd.DataFrame:
        previous_slot = observations.groupby(_WITHDRAWAL_KEYS)["slot"].shift(
            fill_value=NULL_SENTINEL
        )
        return observations.assign(seen_before=previous_slot, withdrawals=sign)

    before, after = merge_into_state(
        state, chunks, _OBSERVATION_COLUMNS, _aggregate_observations
    )
    changes = pd.concat([to_change_rows(before, -1), to_change_rows(after, 1)])
    yield changes.drop_duplicates([*_OBSERVATION_COLUMNS, "seen_before"], keep=False)


def _build_partial_sessions(changes: DataFrame) -> DataFrame:
    """Aggregate changes by account and slot pair, so rows per account are bounded by time span."""
    partial_sessions = changes.groupBy("account_id", "slot", "seen_before").agg(
        F.timestamp_micros(F.min("first_micros")).alias("first_sent_at"),
        F.timestamp_micros(F.max("last_micros")).alias("last_sent_at"),
        F.sum("withdrawals").alias("withdrawals"),
        from_cents(F.nullif(F.max("cents"), F.lit(NULL_SENTINEL))).alias(
            "largest_amount"
        ),
    )
    return partial_sessions.drop("slot")


def _merge_sessions(partial_sessions: DataFrame, batch_id: int) -> DataFrame:
    """Merge partial sessions within the maximum gap into a row per session and ``seen_before``."""
    account_window = Window.partitionBy("account_id").orderBy("first_sent_at")
    previous_end = F.max("last_sent_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = partial_sessions.withColumn(
        "gap", F.unix_micros("first_sent_at") - F.unix_micros(previous_end)
    )
    sessionized_df = gaps.withColumn(
        "session", F.count_if(F.col("gap") > MAX_GAP_MICROS).over(account_window)
    )

    session_window = Window.partitionBy("account_id", "session")
    session_spans = sessionized_df.withColumns(
        {
            "first_sent_at": F.min("first_sent_at").over(session_window),
            "last_sent_at": F.max("last_sent_at").over(session_window),
        }
    )
    # Sessions only grow, so a duplicate within a session can never count as distinct again.
    is_first_in_session = F.col("seen_before") < _time_slot("first_sent_at")
    adjusted_df = session_spans.withColumns(
        {
            "seen_before": F.when(is_first_in_session, F.col("seen_before")).otherwise(
                NULL_SENTINEL
            ),
            "withdrawals": F.when(is_first_in_session, F.col("withdrawals")).otherwise(
                0
            ),
        }
    )
    return adjusted_df.groupBy(*_SESSION_KEYS, "seen_before").agg(
        *_session_aggregates(),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        month_key(utc_day(F.col("last_sent_at"))).alias("month_key"),
    )


def _session_aggregates() -> list[Column]:
    return [
        F.sum("withdrawals").alias("withdrawals"),
        F.max("largest_amount").alias("largest_amount"),
    ]


def _time_slot(timestamp_col: str) -> Column:
    return time_bucket_index(F.col(timestamp_col), MAX_GAP_MICROS)
