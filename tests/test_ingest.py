"""Loaders over landed responses. Every body below is made up for the tests."""

import datetime as dt
from hearth.sources.responses import snake_case

SCHEMA = "response_id bigint, source string, resource string, request_key string, fetched_at timestamp, " \
         "status bigint, body string"
T0 = dt.datetime(2024, 1, 1)


def _resp(spark, rows):
    return spark.createDataFrame(
        [(i, s, r, k, T0 + dt.timedelta(hours=i), st, b) for i, s, r, k, st, b in rows], SCHEMA)


def test_snake_case():
    assert snake_case("AccountName") == "account_name"
    assert snake_case("højde") == "h_jde"
    assert snake_case("urlId") == "url_id"
