"""Request validation on payloads built here, one planted fault each.
All names and addresses below are made up for the test."""

import datetime as dt

import pytest

from airtime.operators.requests import parse_requests, request_rejections, repeated_requests
from airtime.sources.schemas import REPORT_REQUESTS

GOOD = '{"year":"2024","month":"3","advertiser":"42","no_po":"UE8vMQ==","type_order":"REG","client":["a@example.com"],"cc":["b@example.com","b@example.com"]}'

CASES = [
    (1, GOOD, None, None),
    (2, '{"year":"2024","month":"13","advertiser":"42","no_po":"UE8vMQ==","type_order":"REG","client":[],"cc":[]}', "month", "unparsable"),
    (3, '{"year":"2024","month":" 3","advertiser":"42","no_po":"UE8vMQ==","type_order":"REG","client":[],"cc":[]}', "month", "unparsable"),
    (4, '{"year":"2024","month":"03","advertiser":42,"no_po":"UE8vMQ==","type_order":"REG","client":[],"cc":[]}', "advertiser", "wrong_type"),
    (5, '{"year":"2024","month":"03","advertiser":"4x2","no_po":"UE8vMQ==","type_order":"REG","client":[],"cc":[]}', "advertiser", "unparsable"),
    (6, '{"year":"2024","month":"03","advertiser":"42","no_po":"UE8vMQ","type_order":"REG","client":[],"cc":[]}', "no_po", "unparsable"),
    (7, '{"year":"2024","month":"03","advertiser":"42","no_po":"w6k=","type_order":"REG","client":[],"cc":[]}', "no_po", "unparsable"),
    (8, '{"year":"2024","month":"03","advertiser":"42","type_order":"REG","client":[],"cc":[]}', "no_po", "missing"),
    (9, '{"year":"2024","month":"03","advertiser":"42","no_po":"UE8vMQ==","type_order":"REG","client":"a","cc":[]}', "client", "wrong_type"),
    (10, '{"year":"2024","month":"03","advertiser":"42","no_po":"UE8vMQ==","type_order":"REG","client":[1],"cc":[]}', "client", "wrong_type"),
    (11, '{"year":"2024","month":"03","advertiser":"42","no_po":"UE8vMQ=="', None, "not_object"),
    (12, '[1, 2]', None, "not_object"),
    (13, '{ "year" : "2024" , "month" : "03" , "advertiser" : "42" , "no_po" : "UE8vMQ==" , "type_order" : " reg" , "client" : [ ] , "cc" : [ ] }', None, None),
    (14, '{"month":"03","advertiser":"42","no_po":"UE8vMQ==","type_order":"REG","client":[],"cc":[]}', "year", "missing"),
    (15, '{"year":null,"month":"03","advertiser":"42","no_po":"UE8vMQ==","type_order":"REG","client":[],"cc":[]}', "year", "wrong_type"),
]


@pytest.fixture(scope="module")
def raw(spark):
    at = dt.datetime(2024, 4, 2, 9, 0, 0)
    rows = [(rid, at + dt.timedelta(minutes=rid), payload) for rid, payload, _, _ in CASES]
    rows.append(rows[0])  # an exact repeat of request 1
    rows.append((16, at + dt.timedelta(hours=5), GOOD))  # the payload of request 1 resent
    return spark.createDataFrame(rows, REPORT_REQUESTS)


def test_valid_requests_are_typed(raw):
    parsed = {r.request_id: r for r in parse_requests(raw).collect()}
    assert len(parsed) == 16
    first = parsed[1]
    assert first.is_valid and first.month_start == dt.date(2024, 3, 1) and first.advertiser_id == 42
    assert first.po_no == "PO/1" and first.order_type == "REG"
    assert first.client == ["a@example.com"] and first.cc == ["b@example.com", "b@example.com"]
    assert parsed[13].is_valid and parsed[13].order_type == " reg" and parsed[13].client == []
    for rid in (2, 4, 11):
        assert not parsed[rid].is_valid and parsed[rid].month_start is None and parsed[rid].po_no is None


def test_rejections_name_the_first_fault(raw):
    got = {r.request_id: (r.field, r.reason) for r in request_rejections(raw).collect()}
    expected = {rid: (field, reason) for rid, _, field, reason in CASES if reason is not None}
    assert got == expected


def test_resent_payload_is_found(raw):
    assert [tuple(r) for r in repeated_requests(raw).collect()] == [(16, 1)]


def test_final_line_breaks_and_year_zero_fail_their_request_only(spark):
    fields = [("year", '"2024"', '"2024\\n"'), ("year", '"2024"', '"0000"'), ("month", '"3"', '"03\\n"'), ("advertiser", '"42"', '"42\\n"'), ("no_po", '"UE8vMQ=="', '"UE8vMQ==\\n"')]
    at = dt.datetime(2024, 4, 2)
    rows = [(i, at, GOOD.replace(f'"{name}":{good}', f'"{name}":{bad}')) for i, (name, good, bad) in enumerate(fields)]
    raw = spark.createDataFrame([*rows, (9, at, GOOD)], REPORT_REQUESTS)
    got = {r.request_id: (r.field, r.reason) for r in request_rejections(raw).collect()}
    assert got == {i: (name, "unparsable") for i, (name, _, _) in enumerate(fields)}
    assert [r.request_id for r in parse_requests(raw).where("is_valid").collect()] == [9]
