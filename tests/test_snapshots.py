from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import median

from notecast import schemas
from notecast.operators import replay
from notecast.operators.charts import FORECAST_TYPE
from notecast.queries import notes, pages, streams
from notecast.sources.files import materialize
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.odd_tables import FIRST_NOTE, START, make_page, snapshot


def versions_by_page(folder):
    return by_hand.fetches_by_page(
        by_hand.table(folder, "page_snapshots"), need_section=True
    )


def test_note_changes(spark, folder):
    expected = [
        (new["snapshot_id"], old["snapshot_id"], new["fetched_at"], *note, delta)
        for versions in versions_by_page(folder).values()
        for old, new in pairwise(versions)
        for note in old["notes"] | new["notes"]
        if (delta := new["notes"][note] - old["notes"][note])
    ]
    assert_same_rows(pages.note_changes(spark, folder), expected)


def test_note_history(spark, folder):
    expected = []
    for versions in versions_by_page(folder).values():
        fetch_times = [version["fetched_at"] for version in versions] + [None]
        for note in set().union(*[version["notes"] for version in versions]):
            presence = [note in version["notes"] for version in versions]
            for is_present, indexes in groupby(
                range(len(versions)), presence.__getitem__
            ):
                run = list(indexes)
                if is_present:
                    first_id = versions[run[0]]["snapshot_id"]
                    expected.append(
                        (
                            *note,
                            first_id,
                            fetch_times[run[0]],
                            fetch_times[run[-1] + 1],
                            len(run),
                        )
                    )
    assert_same_rows(pages.note_history(spark, folder), expected)


def test_publication_lag(spark, folder):
    lags = defaultdict(list)
    backdated = defaultdict(int)
    for (product, _), versions in versions_by_page(folder).items():
        seen = set()
        for old, new in pairwise(versions):
            seen |= set(old["notes"])
            for day, *_ in set(new["notes"]) - seen:
                lags[product].append((new["fetched_at"].date() - day).days)
                backdated[product] += day < old["fetched_at"].date()
    expected = [
        (
            product,
            len(days),
            min(days),
            float(median(days)),
            max(days),
            backdated[product],
        )
        for product, days in lags.items()
    ]
    assert_same_rows(pages.publication_lag(spark, folder), expected)


def test_merge_page_updates(spark, folder):
    updates = {
        page: versions[-1] for page, versions in versions_by_page(folder).items()
    }
    unchanged_notes = [
        tuple(row.values())
        for row in by_hand.table(folder, "release_notes")
        if "#" not in (row["hyperlink"] or "")
        or (row["product"], row["hyperlink"].rpartition("#")[0]) not in updates
    ]
    assert_same_rows(
        notes.merge_page_updates(spark, folder),
        unchanged_notes + by_hand.extract_all_notes(updates.values()),
    )


def test_refresh_notes_stream(spark, folder):
    latest_fetches = by_hand.get_latest_fetches(by_hand.table(folder, "page_snapshots"))
    assert_same_rows(
        streams.refresh_notes_stream(spark, folder),
        by_hand.extract_all_notes(latest_fetches),
    )


def test_stream_new_notes(spark, folder):
    snapshots = by_hand.table(folder, "page_snapshots")
    feed = collect_tuples(streams.stream_new_notes(spark, folder))
    assert_same_rows(
        [row[:-1] for row in feed], set(by_hand.extract_all_notes(snapshots))
    )
    assert set(feed) <= {
        (*note, row["snapshot_id"]) for row in snapshots for note in by_hand.notes(row)
    }


def test_replay_triggered_runs(spark, folder):
    snapshots = by_hand.table(folder, "page_snapshots")
    expected = set()
    for trigger in by_hand.table(folder, "run_triggers"):
        if trigger["topic"] == "timeline":
            published_at = trigger["published_at"]
            latest_fetches = by_hand.get_latest_fetches(
                [row for row in snapshots if row["received_at"] <= published_at]
            )
            extracted_notes = by_hand.extract_all_notes(latest_fetches)
            counts = (
                len(latest_fetches),
                len(extracted_notes),
                len({note[-1] for note in extracted_notes}),
            )
            latest_date = max((note[0] for note in extracted_notes), default=None)
            message = by_hand.decode_payload(trigger["payload"])
            expected.add(
                (trigger["message_id"], published_at, message, *counts, latest_date)
            )
    assert_same_rows(streams.replay_triggered_runs(spark, folder), expected)


def test_replay_intermediates_scale_linearly_with_messages_and_fetches(
    spark, monkeypatch
):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(replay, "materialize", materialize_and_count)
    days = [FIRST_NOTE[0] - timedelta(n) for n in range(1000)]
    fetches = [
        snapshot(n, f"p{n}", n, make_page((day, "Text."))) for n, day in enumerate(days)
    ]
    fetches += [snapshot(1000 + n, f"p{n}", n + 600, "Gone.") for n in range(1000)]
    messages = [(n, START + timedelta(hours=n + 1)) for n in range(1000)]
    runs_df = replay.replay_runs(
        spark.createDataFrame(messages, "message_id long, published_at timestamp_ntz"),
        spark.createDataFrame(fetches, schemas.SNAPSHOTS),
    )
    note_counts = [min(n + 1, 600) for n in range(1000)]
    assert_same_rows(
        runs_df,
        [
            (n, ts, n + 1, note_counts[n], note_counts[n], days[n + 1 - note_counts[n]])
            for n, ts in messages
        ],
    )
    assert max(row_counts) <= 2 * len(fetches) + len(messages)


def test_refresh_charts_stream(spark, folder):
    parts = defaultdict(list)
    for row in streams.refresh_charts_stream(spark, folder).collect():
        parts[row.part].append(row)
    extracted_notes = by_hand.extract_all_notes(
        by_hand.get_latest_fetches(by_hand.table(folder, "page_snapshots"))
    )
    extracted_notes.sort(key=lambda note: (-note[0].toordinal(), note[1]))
    catalog_products = {
        row["product"] for row in by_hand.table(folder, "product_catalog")
    }

    points = [
        (row.date, row.release, row.tip, row.url, row.product) for row in parts["note"]
    ]
    assert_same_rows(
        points, [note for note in extracted_notes if note[4] in catalog_products]
    )
    types = [*dict.fromkeys(note[1] for note in extracted_notes)] + [
        FORECAST_TYPE
    ] * bool(parts["forecast"])
    assert_same_rows(
        [(row.position, row.release) for row in parts["type"]], enumerate(types)
    )
    assert {row.product for row in parts["product"]} == {
        note[4] for note in extracted_notes
    } & catalog_products
    visible_dates = [note[0] for note in extracted_notes[:101]] or [None]
    range_bounds = parts["range_start"] + parts["timeline_end"]
    assert [row.date for row in range_bounds] == [visible_dates[-1], visible_dates[0]]
    forecast_end = max((row.target_upper for row in parts["forecast"]), default=None)
    assert [row.target_upper for row in parts["forecast_end"]] == [forecast_end]
