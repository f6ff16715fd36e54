"""Test the stream-stream join and batch handoff matching against a brute-force reference."""

import random
from datetime import datetime, timedelta

import pytest

from notecast import schemas
from notecast.operators.handoffs import (
    RESPONSE_TIMEOUT,
    match_run_responses,
    classify_handoffs,
)
from notecast.sources.files import CommitLog
from notecast.streaming.handoffs import refresh_handoffs
from tests.support.compare import assert_same_rows
from tests.support.inbox import Inbox
from tests.support.stops import stopped_at

# Just before the daylight saving transition skips an hour in the test time zone.
START = datetime(2021, 3, 14, 1, 58)


def message(message_id: int, topic: str, offset_seconds: float) -> tuple:
    return message_id, topic, START + timedelta(seconds=offset_seconds), None


EDGE_CASE_MESSAGES = [
    *(message(1, "timeline", 0), message(2, "forecast", 240)),
    *(message(3, "timeline", 1000), message(4, "forecast", 1240.000001)),
    *(
        message(7, "timeline", 2000),
        message(6, "forecast", 2000),
        message(5, "forecast", 2000),
    ),
    *(message(8, "timeline", 1999.999999), message(9, "forecast", 1999.999998)),
    *(message(10, "Timeline", 1200), message(11, "other", 1001)),
    *(message(12, "timeline", -2e9), message(13, "forecast", -2e9 + 100)),
]


def generate_messages(count: int) -> list[tuple]:
    rng = random.Random(count)
    topics = rng.choices(["timeline", "forecast"], k=count)
    return [
        message(100 + n, t, 9000 + 20 * rng.randrange(3000))
        for n, t in enumerate(topics)
    ]


def reference_handoffs(
    rows: list[tuple], timeout: timedelta = RESPONSE_TIMEOUT
) -> list[tuple]:
    forecasts = {(ts, msg_id) for msg_id, topic, ts, _ in rows if topic == "forecast"}
    result, matched = [], set()
    for msg_id, ts in {
        (msg_id, ts) for msg_id, topic, ts, _ in rows if topic == "timeline"
    }:
        if response := min(
            (msg for msg in forecasts if ts <= msg[0] <= ts + timeout), default=None
        ):
            matched.add(response)
            result.append(
                (
                    msg_id,
                    ts,
                    "answered",
                    response[1],
                    (response[0] - ts).total_seconds(),
                )
            )
        else:
            result.append((msg_id, ts, "unanswered", None, None))
    return result + [
        (msg_id, ts, "unprompted", None, None) for ts, msg_id in forecasts - matched
    ]


@pytest.mark.parametrize("limit", [RESPONSE_TIMEOUT, timedelta(0), timedelta(days=2)])
def test_batch_and_streaming_match_reference_for_each_timeout(spark, tmp_path, limit):
    rows = (EDGE_CASE_MESSAGES + generate_messages(300)) * 2
    inbox = Inbox(spark, tmp_path, "run_triggers")
    batch_df = classify_handoffs(
        match_run_responses(spark.createDataFrame(rows, schemas.TRIGGERS), limit)
    )
    assert_same_rows(batch_df, reference_handoffs(rows, limit))
    inbox.deliver(*rows)
    stream_result = inbox.refresh(
        lambda stream, folder: refresh_handoffs(stream, folder, limit)
    )
    assert_same_rows(stream_result, reference_handoffs(rows, limit))


def test_handles_late_and_duplicate_messages_across_restarts(spark, tmp_path):
    rows = EDGE_CASE_MESSAGES + generate_messages(400)
    inbox = Inbox(spark, tmp_path, "run_triggers")
    inbox.deliver(*rows[1::3])
    assert_same_rows(inbox.refresh(refresh_handoffs), reference_handoffs(rows[1::3]))
    inbox.deliver(*rows[2::3], *rows[1:2] * 5000)
    with stopped_at(CommitLog, "write"):
        inbox.refresh(refresh_handoffs)
    inbox.forget_last_batch()
    inbox.deliver(*rows[0::3], *rows[2::6], days_old=400)
    for _ in range(2):
        assert_same_rows(inbox.refresh(refresh_handoffs), reference_handoffs(rows))
