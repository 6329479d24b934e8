"""Tests for publishing to a topic and reading it back. Hand-written API responses are synthetic."""

import json
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.faults import Stopped, stopping_at
from tests.tables import make_dataframe, utc_datetime, message, watchlist
from tickerlake.model.feeds import FEEDS
from tickerlake.plans import producer, producer_sql, topic_audit, topic_audit_sql
from tickerlake.plans.responses import (
    FailedResponseError,
    get_failed_responses,
    extract_listing_records,
)
from tickerlake.sources.appended import DeliveryConflictError
from tickerlake.sources.captures import read_capture
from tickerlake.sources.quarantine import read_quarantine
from tickerlake.sources.topics import (
    MAX_RUN_ID,
    FolderTopic,
    KafkaTopic,
    PartitionedFolderTopic,
    from_kafka_rows,
)


def answers(spark, *rows):
    columns = ("feed", "request_key", "status", "body")
    responses = [
        dict(zip(columns, row), seq=seq, fetched_at=utc_datetime(0))
        for seq, row in enumerate(rows)
    ]
    return make_dataframe(spark, "api_responses", responses)


def test_published_records(spark, any_data):
    records = producer.publish_feed_messages_query(spark, any_data).drop(
        "category", "message_bytes"
    )
    assert_matches_sql(
        records, producer_sql.PUBLISHED_RECORDS, any_data, json_columns=["record"]
    )


def test_topic_records(spark, any_data):
    records = topic_audit.unpack_topic_records_query(spark, any_data)
    assert_matches_sql(
        records, topic_audit_sql.TOPIC_RECORDS, any_data, json_columns=["record"]
    )


def test_replayed_quotes_preserve_precision_and_nulls(spark, any_data):
    decoded = (
        producer.encode_quote_messages_query(spark, any_data).drop("category").collect()
    )
    assert Counter(map(tuple, decoded)) == Counter(
        fetch_sql_rows(producer_sql.REPLAYED_QUOTES, any_data)
    )


def test_replay_round_trips_extreme_doubles_exactly(spark, tmp_path):
    values = {
        "c": 5e-324,
        "d": -0.0,
        "dp": 1.7976931348623157e308,
        "h": 0.1 + 0.2,
        "l": 1e23,
        "t": 2**63 - 1,
    }
    quotes = make_dataframe(
        spark,
        "quote_polls",
        [{"seq": 1, "symbol": "AAA", "fetched_at": utc_datetime(0)} | values],
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    producer.replay_quotes(quotes, topic, str(tmp_path / "quarantine"), "replay")
    decoded = producer.quotes_in_messages(topic.read(spark)).first()
    assert [repr(decoded[name]) for name in values] == list(map(repr, values.values()))


def test_planned_chunks_respect_byte_limits(spark, data):
    rows = producer.chunk_by_bytes_query(spark, data).collect()
    sizes = {row[1:4] for row in fetch_sql_rows(producer_sql.CHUNKS_BY_COUNT, data)}
    assert sorted(row[:4] for row in rows) == sorted(
        (limit, *size) for limit in (10**5, 10**6) for size in sizes
    )
    assert any(row.oversize for row in rows)
    chunk_bytes = Counter()
    for row in rows:
        assert (
            row.oversize
            == (row.record_bytes > row.max_bytes - 64)
            == (row.chunk is None)
        )
        chunk_bytes[row.max_bytes, row.feed, row.chunk] += row.record_bytes
    assert all(
        num_bytes <= limit - 64
        for (limit, _, chunk), num_bytes in chunk_bytes.items()
        if chunk
    )


def test_messages_respect_size_limit_chunk_numbering_and_feed_order(
    spark, data, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    inputs = read_capture(spark, data, "api_responses"), read_capture(
        spark, data, "watchlist"
    )
    receipts = producer.publish(
        *inputs, topic, str(tmp_path / "quarantine"), max_bytes=5000, run=1
    )

    feeds = []
    chunks = defaultdict(list)
    sent_keys = []
    for row in topic.read(spark).orderBy("msg_offset").collect():
        assert len(row.msg_value) <= 5000
        payload = json.loads(row.msg_value)
        feed, _, chunk = payload.pop("category").rpartition("_")
        feeds.append(feed)
        chunks[feed].append(int(chunk))
        sent_keys += [(feed, symbol) for symbol in payload]
    assert feeds == sorted(feeds, key=FEEDS.index)
    assert all(
        len(chunk_ids) > 1 and chunk_ids == list(range(1, len(chunk_ids) + 1))
        for chunk_ids in chunks.values()
    )
    assert sorted(sent_keys) == sorted(row[:2] for row in receipts.collect())

    unsent_df = read_quarantine(
        spark, str(tmp_path / "quarantine"), "unsent_records"
    ).filter("reason = 'oversize'")
    all_keys = sent_keys + [(row.feed, row.symbol) for row in unsent_df.collect()]
    assert sorted(all_keys) == sorted(
        row[:2] for row in fetch_sql_rows(producer_sql.PUBLISHED_RECORDS, data)
    )


def test_rejects_have_reasons_and_oversize_record_does_not_fall_back_to_older_response(
    spark, tmp_path
):
    responses = answers(
        spark,
        ("price", "AAA", 200, '{"c": 1}'),
        ("price", "AAA", 429, "slow down"),
        ("price", "BIG", 200, "{}"),
        ("price", "BIG", 200, json.dumps("x" * 500)),
        ("price", "category", 200, "{}"),
        ("news", "AAA", None, None),
        ("news", "AAA", 200, "[{"),
        ("dividends", "AAA", 200, "{}"),
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine = str(tmp_path / "quarantine")
    receipts = producer.publish(
        responses,
        watchlist(spark, "AAA", "BIG", "category"),
        topic,
        quarantine,
        300,
        run=1,
    )

    assert receipts.collect() == [("price", "AAA", 0)]
    failed_df = read_quarantine(spark, quarantine, "responses").select("seq", "reason")
    assert dict(failed_df.collect()) == {
        1: "http_error",
        5: "no_answer",
        6: "invalid_json",
        7: "unknown_feed",
    }
    unsent_df = read_quarantine(spark, quarantine, "unsent_records").select(
        "symbol", "reason"
    )
    assert dict(unsent_df.collect()) == {
        "BIG": "oversize",
        "category": "reserved_symbol",
    }


def test_publish_is_idempotent_and_preserves_run_order(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for run_id, feed in [(1, "news"), (1, "news"), (MAX_RUN_ID, "price")]:
        responses = answers(spark, (feed, "AAA", 200, "null"))
        producer.publish(
            responses,
            watchlist(spark, "AAA"),
            topic,
            str(tmp_path / "quarantine"),
            run=run_id,
        )
    tags = [
        json.loads(row.msg_value)["category"]
        for row in topic.read(spark).orderBy("msg_offset").collect()
    ]
    assert tags == ["news_1", "price_1"]


def test_strict_mode_fails_with_the_error_text_before_sending(spark, tmp_path):
    responses = answers(
        spark, ("price", "AAA", 200, "{}"), ("price", "BBB", 429, "slow down")
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    with pytest.raises(FailedResponseError, match="^Error 429: slow down$"):
        producer.publish(
            responses,
            watchlist(spark, "AAA"),
            topic,
            str(tmp_path / "quarantine"),
            run=1,
            strict=True,
        )
    assert topic.read(spark).isEmpty()
    with pytest.raises(FailedResponseError, match="^Error 429: slow down$"):
        get_failed_responses(responses, strict=True)
    assert get_failed_responses(responses.filter("status = 200"), strict=True).isEmpty()


def test_quarantined_messages_preserve_raw_bytes(spark, awkward_data, tmp_path):
    messages = read_capture(spark, awkward_data, "topic_messages")
    rejected_df = topic_audit.quarantine_bad_messages(messages, str(tmp_path))
    assert {row.reason for row in rejected_df.collect()} == {
        "no_value",
        "not_json_object",
        "no_tag",
        "bad_tag",
    }
    quarantined_df = read_quarantine(spark, str(tmp_path), "messages").select(
        *messages.columns
    )
    assert quarantined_df.exceptAll(messages).isEmpty()


@pytest.mark.parametrize(
    "topic_at", [FolderTopic, lambda path: PartitionedFolderTopic(path, "feeds")]
)
def test_publish_rejects_conflicting_or_out_of_range_run_id(spark, tmp_path, topic_at):
    def publish(symbol, run_id):
        inputs = answers(spark, ("price", symbol, 200, "{}")), watchlist(
            spark, "AAA", "BBB"
        )
        producer.publish(
            *inputs,
            topic_at(str(tmp_path / "topic")),
            str(tmp_path / "quarantine"),
            run=run_id,
        )

    publish("AAA", 1)
    with pytest.raises(DeliveryConflictError, match="run-1"):
        publish("BBB", 1)
    with pytest.raises(ValueError, match="20240701"):
        publish("BBB", 20240701)


def test_replay_quarantines_oversize_quotes(spark, tmp_path):
    polls = [
        {"seq": seq, "symbol": symbol, "fetched_at": utc_datetime(0)}
        for seq, symbol in enumerate(["AAA", "B" * 200])
    ]
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine = str(tmp_path / "quarantine")
    producer.replay_quotes(
        make_dataframe(spark, "quote_polls", polls),
        topic,
        quarantine,
        "replay",
        max_bytes=300,
    )
    assert producer.quotes_in_messages(topic.read(spark)).select(
        "symbol"
    ).collect() == [("AAA",)]
    assert read_quarantine(spark, quarantine, "unsent_records").select(
        "seq", "reason"
    ).collect() == [(1, "oversize")]


def test_extracts_all_records_from_listing_over_128_mib(spark):
    record = json.dumps({"symbol": "AAA", "description": "x" * 10_000})
    # Reference a column to prevent constant folding, which would embed the whole string in the plan.
    body_expr = f"concat('[', repeat('{record},', 13300 + status), '{record}]') AS body"
    responses = (
        answers(spark, ("stock_info", "X", 200, None))
        .repartition(1)
        .selectExpr("* EXCEPT (body)", body_expr)
    )
    assert get_failed_responses(responses).isEmpty()
    assert extract_listing_records(responses).count() == 13_501


def test_extreme_json_numbers_round_trip_verbatim(spark, tmp_path):
    record = (
        '{"n":[1e999,-2E-999,0.'
        + "123456789" * 6
        + ',7],"note":"\\"1e999","symbol":"AAA"}'
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    responses = answers(spark, ("stock_info", "X", 200, f"[{record}]"))
    producer.publish(
        responses, watchlist(spark), topic, str(tmp_path / "quarantine"), run=1
    )
    assert producer.published_records(topic.read(spark)).first().record == record

    invalid_df = make_dataframe(
        spark, "topic_messages", [message(1, '{"category": "price_1", 1e999: {}}')]
    )
    assert topic_audit.topic_records(topic.read(spark).union(invalid_df)).select(
        "record"
    ).collect() == [(record,)]


def test_keyed_topic_preserves_all_records_and_per_symbol_order_across_runs(
    spark, any_data
):
    df = producer.kafka_frame_round_trip_query(spark, any_data)
    assert_matches_sql(
        df.select(df.columns[:5]),
        producer_sql.DAILY_RECORDS,
        any_data,
        json_columns=["record"],
    )

    symbol_positions, key_partitions, position_tags, chunks = defaultdict(list), *(
        defaultdict(set) for _ in range(3)
    )
    for row in sorted(df.collect()):
        symbol_positions[row.feed, row.symbol].append(
            (row.topic_partition, row.topic_offset)
        )
        key_partitions[row.message_key].add(row.topic_partition)
        position_tags[row.topic_partition, row.topic_offset].add(
            (row.run_day, row.category)
        )
        chunks[row.run_day, row.feed].add(int(row.category.rpartition("_")[2]))
    assert all(
        len(values) == 1
        for values in [*key_partitions.values(), *position_tags.values()]
    )
    assert all(
        pos == sorted(set(pos)) and pos[0][0] == pos[-1][0]
        for pos in symbol_positions.values()
    )
    assert all(max(chunk_ids) == len(chunk_ids) for chunk_ids in chunks.values())
    feed_sizes = Counter(feed for feed, _ in symbol_positions)
    partition_sizes = Counter(
        (feed, pos[0][0]) for (feed, _), pos in symbol_positions.items()
    )
    assert all(
        3 * size <= feed_sizes[feed]
        for (feed, _), size in partition_sizes.items()
        if feed_sizes[feed] >= 100
    )


def test_interrupted_kafka_delivery_resumes_at_first_unsent_feed(
    spark, tmp_path, monkeypatch
):
    sent_rows = []
    monkeypatch.setattr(
        KafkaTopic, "send", lambda _, df: sent_rows.extend(df.collect())
    )
    topic = KafkaTopic("nowhere", "feeds", outbox=str(tmp_path / "outbox"))
    inputs = answers(
        spark, ("news", "AAA", 200, "[]"), ("price", "AAA", 200, "{}")
    ), watchlist(spark, "AAA")
    with stopping_at(KafkaTopic, "send", call=len(FEEDS)), pytest.raises(Stopped):
        producer.publish(*inputs, topic, str(tmp_path / "quarantine"), run=1)
    producer.publish(*inputs, topic, str(tmp_path / "quarantine"), run=1)
    assert [(row.topic, row.key.split(b"-")[0]) for row in sent_rows] == [
        ("feeds", b"price"),
        ("feeds", b"news"),
    ]


def test_kafka_rows_from_external_producers_preserve_partition_order(spark):
    rows = [
        (partition, offset, utc_datetime(0), b"{}", None)
        for offset in (0, 1, 7)
        for partition in (0, 1)
    ]
    headers = "headers array<struct<key:string,value:binary>>"
    schema = (
        f"partition int, offset bigint, timestamp timestamp, value binary, {headers}"
    )
    offsets = [
        row.msg_offset
        for row in from_kafka_rows(spark.createDataFrame(rows, schema)).collect()
    ]
    assert offsets == sorted(set(offsets))
